"""The next-word model as lazy DataFrame plans.

`build_model` goes from the three corpora to scored trigrams; `model_from_counts` starts
from saved counts. Both return unsorted rows; `sort_model` and `number_rows` give the
ordered, positioned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.operators.components import drop_incomplete
from nextword.operators.counting import corpus_total, count_ngrams
from nextword.operators.filtering import filter_valid_ngrams, project_occurrences
from nextword.operators.joins import attach_all_counts, word_pair_counts
from nextword.operators.scoring import collapse_ties, trigram_probability
from nextword.schemas import HEBREW_LETTERS
from nextword.sources.counts import counts_of_order, scoring_counts, summed_counts, total_of


def corpus_counts(
    records: DataFrame,
    n: int,
    letter: str = HEBREW_LETTERS,
    min_len: int = 2,
    on_malformed: str = "drop",
) -> DataFrame:
    """Steps 1 to 3: accepted, well-formed records of order n summed per n-gram.

    Returns (ngram, cnt, records). Only the two columns needed are read from the scan.
    """
    accepted = filter_valid_ngrams(records.select("ngram", "occurrences"), n, letter, min_len)
    return count_ngrams(project_occurrences(accepted, on_malformed))


def score_counts(
    unigram_counts: DataFrame,
    bigram_counts: DataFrame,
    trigram_counts: DataFrame,
    total: DataFrame,
    collapse: bool = True,
    pairs_path: str | None = None,
) -> DataFrame:
    """Steps 4 to 6 (and the tie rule of step 7): scored complete trigrams, unsorted.

    With `pairs_path` the word pairs and their counts are put together once and saved there.
    """
    pairs = word_pair_counts(unigram_counts, bigram_counts)
    if pairs_path is not None:
        pairs.write.mode("errorifexists").parquet(pairs_path)
        pairs = pairs.sparkSession.read.parquet(pairs_path)
    wide = attach_all_counts(trigram_counts, unigram_counts, bigram_counts, total, how="inner", pairs=pairs)
    model = trigram_probability(drop_incomplete(wide))
    return collapse_ties(model) if collapse else model


def build_model(
    gram1: DataFrame,
    gram2: DataFrame,
    gram3: DataFrame,
    letter: str = HEBREW_LETTERS,
    min_len: int = 2,
    c0_mode: str = "records",
    collapse: bool = True,
    on_malformed: str = "drop",
) -> DataFrame:
    """Corpora -> scored trigrams (w1, w2, w3, prob), unsorted."""
    uni = corpus_counts(gram1, 1, letter, min_len, on_malformed)
    bi = corpus_counts(gram2, 2, letter, min_len, on_malformed)
    tri = corpus_counts(gram3, 3, letter, min_len, on_malformed)
    return score_counts(uni, bi, tri, corpus_total(uni, c0_mode), collapse)


def model_from_count_table(
    counts: DataFrame, collapse: bool = True, context: tuple[str, str] | None = None, pairs_path: str | None = None
) -> DataFrame:
    """Summed counts (order_n, ngram, cnt), total on the sentinel key -> scored trigrams, unsorted.

    With `context=(w1, w2)` only the trigrams of that context are scored: the prefix
    test on the trigram keys runs before any join, so a point lookup joins only the
    context's rows.
    """
    usable = scoring_counts(counts)
    total = total_of(counts).select(F.coalesce(F.col("c0"), F.lit(0)).cast("bigint").alias("c0"))
    trigrams = counts_of_order(usable, 3)
    if context is not None:
        trigrams = trigrams.where(F.col("ngram").startswith(f"{context[0]} {context[1]} "))
    return score_counts(counts_of_order(usable, 1), counts_of_order(usable, 2), trigrams, total, collapse, pairs_path)


def model_from_counts(count_lines: DataFrame, collapse: bool = True) -> DataFrame:
    """Saved count lines (order_n, line) -> scored trigrams (w1, w2, w3, prob), unsorted."""
    return model_from_count_table(summed_counts(count_lines), collapse)

