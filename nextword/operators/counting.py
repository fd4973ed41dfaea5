"""Summing occurrences per n-gram, and the corpus total.

The sum is a partial-then-final hash aggregate, so each map task collapses its own
repeats of a hot n-gram before the shuffle. Overflow of a 64-bit sum stops the job
instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

C0_MODES = ("records", "tokens")


def checked_sum(column: str, label: str = "sum") -> Column:
    """Exact 64-bit sum that raises on overflow whatever the session's ANSI setting."""
    total = F.try_sum(F.col(column))
    return F.when(
        total.isNull() & (F.count(F.col(column)) > 0),
        F.raise_error(F.lit(f"64-bit overflow in {label}")),
    ).otherwise(total)


def count_ngrams(projected: DataFrame) -> DataFrame:
    """(ngram, occurrences) -> (ngram, cnt, records): summed count and number of records."""
    return projected.groupBy("ngram").agg(
        checked_sum("occurrences", "n-gram count").cast("bigint").alias("cnt"),
        F.count(F.lit(1)).alias("records"),
    )


def corpus_total(unigram_counts: DataFrame, mode: str = "records") -> DataFrame:
    """One-row table `c0` from the unigram counts.

    `"records"` counts the accepted unigram records (the default, which lets n1/c0
    and the score exceed 1), `"tokens"` sums their occurrences. Reading the per-word `records`
    column avoids a second scan of the corpus. An empty corpus gives 0.
    """
    if mode not in C0_MODES:
        raise ValueError(f"c0 mode must be one of {C0_MODES}")
    column = "records" if mode == "records" else "cnt"
    return unigram_counts.agg(F.coalesce(checked_sum(column, "corpus total"), F.lit(0)).cast("bigint").alias("c0"))


def corpus_total_both(unigram_counts: DataFrame) -> DataFrame:
    """One row with the total in both modes: `c0_records` and `c0_tokens`."""
    return unigram_counts.agg(
        F.coalesce(checked_sum("records", "corpus total"), F.lit(0)).cast("bigint").alias("c0_records"),
        F.coalesce(checked_sum("cnt", "corpus total"), F.lit(0)).cast("bigint").alias("c0_tokens"),
    )
