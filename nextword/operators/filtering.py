"""Acceptance filter and record projection.

A corpus record is kept when its n-gram, after trailing spaces are removed, is exactly
`n` words joined by single spaces, each made of `min_len` or more letters of the chosen
alphabet. The filter is one anchored regular expression, so it runs in the scan stage
right above the Parquet reader and nothing else about a rejected record is read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.functions.text import accepted, rtrim_spaces
from nextword.schemas import HEBREW_LETTERS

ON_MALFORMED = ("drop", "fail")


def filter_valid_ngrams(
    records: DataFrame, n: int, letter: str = HEBREW_LETTERS, min_len: int = 2, column: str = "ngram"
) -> DataFrame:
    """Keep the records whose n-gram is accepted for order `n`; columns are unchanged."""
    return records.where(accepted(column, n, letter, min_len))


def _malformed(occurrences: str = "occurrences"):
    return F.col(occurrences).isNull() | (F.col(occurrences) < 0)


def project_occurrences(accepted_records: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Reduce accepted records to (trimmed ngram, occurrences).

    A missing or negative count is malformed: `"drop"` skips the record, `"fail"` stops
    the job with an error naming the n-gram.
    """
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}")
    ngram = rtrim_spaces("ngram").alias("ngram")
    if on_malformed == "drop":
        return accepted_records.where(~_malformed()).select(ngram, F.col("occurrences"))
    checked = F.when(
        _malformed(),
        F.raise_error(F.concat(F.lit("malformed occurrences for n-gram: "), F.col("ngram"))),
    ).otherwise(F.col("occurrences"))
    return accepted_records.select(ngram, checked.cast("bigint").alias("occurrences"))


def classify_records(
    records: DataFrame, n: int, letter: str = HEBREW_LETTERS, min_len: int = 2
) -> DataFrame:
    """Add `status`: 'rejected' by the filter, else 'malformed' (bad count), else 'accepted'."""
    status = (
        F.when(~accepted("ngram", n, letter, min_len), F.lit("rejected"))
        .when(_malformed(), F.lit("malformed"))
        .otherwise(F.lit("accepted"))
    )
    return records.withColumn("status", status)


def filter_acceptance_stats(records_by_order: dict[int, DataFrame], **filter_args) -> DataFrame:
    """Per order: records, and how many are accepted, malformed and rejected."""
    parts = []
    for n, records in sorted(records_by_order.items()):
        s = F.col("status")
        parts.append(
            classify_records(records.select("ngram", "occurrences"), n, **filter_args).agg(
                F.lit(n).alias("order_n"),
                F.count(F.lit(1)).alias("records"),
                F.count(F.when(s == "accepted", 1)).alias("accepted"),
                F.count(F.when(s == "malformed", 1)).alias("malformed"),
                F.count(F.when(s == "rejected", 1)).alias("rejected"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def malformed_records(records_by_order: dict[int, DataFrame], **filter_args) -> DataFrame:
    """Accepted records with a missing or negative count: the rows 'fail' mode stops on."""
    parts = [
        filter_valid_ngrams(records, n, **filter_args)
        .where(_malformed())
        .select(F.lit(n).alias("order_n"), "rec_id", "ngram", "occurrences")
        for n, records in sorted(records_by_order.items())
    ]
    return reduce(DataFrame.unionByName, parts)


def lookup_ngram(records: DataFrame, key: str) -> DataFrame:
    """All records of one n-gram, compared code point for code point (pushed to the scan)."""
    return records.where(F.col("ngram") == F.lit(key))
