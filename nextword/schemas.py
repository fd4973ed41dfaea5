"""Schemas and fixed values shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Key of the corpus-total line stored among the unigram counts.
SENTINEL = "@6xrY~"

# Letter classes for the acceptance filter, written as Java regex character classes.
# Hebrew letters U+05D0 (alef) to U+05EA (tav), final forms included.
HEBREW_LETTERS = r"[\x{05D0}-\x{05EA}]"
# Any Unicode letter of any script.
ANY_LETTER = r"\p{L}"

# The most frequent word of the corpora (dalet, mem): the default key of point lookups.
HOT_WORD = "דמ"

# Names of the six formula inputs of a trigram, in the order the wide table lists them.
ROLES = ["c0", "c1", "n1", "c2", "n2", "n3"]
# Roles produced by the unigram join (step 4) and the bigram join (step 5).
UNIGRAM_ROLES = ["c1", "n1", "c0"]
BIGRAM_ROLES = ["c2", "n2"]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("rec_id", T.LongType(), False),
        T.StructField("ngram", T.StringType(), False),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("occurrences", T.LongType(), True),
        T.StructField("pages", T.LongType(), True),
        T.StructField("books", T.LongType(), True),
    ]
)

CORPUS_LINE_SCHEMA = T.StructType(
    [
        T.StructField("rec_id", T.LongType(), False),
        T.StructField("order_n", T.IntegerType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

COUNT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("order_n", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

MODEL_LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType(), False)])

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType(), False),
        T.StructField("text", T.StringType(), True),
    ]
)

# Input tables read with a fixed schema: a file that lacks one of the columns is refused.
TABLE_SCHEMAS = {
    "gram1_records": RECORD_SCHEMA,
    "gram2_records": RECORD_SCHEMA,
    "gram3_records": RECORD_SCHEMA,
    "corpus_lines": CORPUS_LINE_SCHEMA,
    "count_lines": COUNT_LINE_SCHEMA,
    "model_lines": MODEL_LINE_SCHEMA,
    "documents": DOCUMENT_SCHEMA,
}
