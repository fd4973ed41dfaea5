"""Single operators of the model build, each run over whole input tables.

These expose one step of the pipeline at a time, for inspection and testing of the
steps on real data: the acceptance filter, the projection, the trigram split, the count
lookups, the corpus total and the completeness rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.functions.text import rtrim_spaces
from nextword.jobs.tables import saved_count_table, table
from nextword.operators import components, counting, filtering, joins, scoring
from nextword.plans.model import corpus_counts
from nextword.schemas import HOT_WORD
from nextword.plans import workspace
from nextword.sources.counts import counts_of_order, scoring_counts, total_of

RECORD_COLUMNS = ["rec_id", "ngram", "year", "occurrences", "pages", "books"]


def filter_valid_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-gram records whose n-gram passes the alphabet, length and word-count test."""
    return filtering.filter_valid_ngrams(table(spark, data_dir, "gram3_records"), 3).select(*RECORD_COLUMNS)


def project_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted 3-gram records reduced to (trimmed ngram, occurrences), malformed ones dropped."""
    accepted = filtering.filter_valid_ngrams(table(spark, data_dir, "gram3_records").select("ngram", "occurrences"), 3)
    return filtering.project_occurrences(accepted, "drop")


def split_trigram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accepted trigrams with their words and the two word-pair keys."""
    accepted = filtering.filter_valid_ngrams(table(spark, data_dir, "gram3_records").select("ngram"), 3)
    distinct = accepted.select(rtrim_spaces("ngram").alias("ngram")).distinct()
    return joins.split_trigram(distinct)


def lookup_ngram(spark: SparkSession, data_dir: str, key: str = f"{HOT_WORD} {HOT_WORD} {HOT_WORD}") -> DataFrame:
    """All 3-gram records of one n-gram (by default the hot word three times)."""
    return filtering.lookup_ngram(table(spark, data_dir, "gram3_records"), key).select(*RECORD_COLUMNS)


def _corpus(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    return corpus_counts(table(spark, data_dir, f"gram{n}_records"), n)


def join_unigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counted trigram with c1 (count of w2) and n1 (count of w3), NULL when missing."""
    tri = joins.split_trigram(_corpus(spark, data_dir, 3).select("ngram"))
    return joins.join_unigram_counts(tri, _corpus(spark, data_dir, 1)).select("ngram", "c1", "n1")


def join_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counted trigram with c2 (count of 'w1 w2') and n2 (count of 'w2 w3'), NULL when missing."""
    tri = joins.split_trigram(_corpus(spark, data_dir, 3).select("ngram"))
    return joins.join_bigram_counts(tri, _corpus(spark, data_dir, 2)).select("ngram", "c2", "n2")


def attach_corpus_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counted trigram with its count n3 and the corpus total c0 (accepted 1-gram records)."""
    tri = _corpus(spark, data_dir, 3).select("ngram", F.col("cnt").alias("n3"))
    total = counting.corpus_total(_corpus(spark, data_dir, 1), "records")
    return joins.attach_corpus_total(tri, total).select("ngram", "n3", "c0")


def corpus_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus total in both modes: accepted 1-gram records and their summed occurrences."""
    return counting.corpus_total_both(_corpus(spark, data_dir, 1))


def _complete_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    summed = saved_count_table(spark, data_dir, workspace.new_run_folder(spark, "complete_trigrams"))
    usable = scoring_counts(summed)
    wide = joins.attach_all_counts(
        counts_of_order(usable, 3),
        counts_of_order(usable, 1),
        counts_of_order(usable, 2),
        total_of(summed),
        how="inner",
    )
    return components.drop_incomplete(wide)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved trigrams with all six formula inputs present and positive denominators."""
    return _complete_from_counts(spark, data_dir).select("ngram", "c0", "c1", "n1", "c2", "n2", "n3")


def interpolation_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete saved trigrams with their interpolation weights k2 and k3."""
    wide = scoring.interpolation_weights(_complete_from_counts(spark, data_dir))
    return wide.select("ngram", "n2", "n3", "k2", "k3")
