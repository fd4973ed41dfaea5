"""Checks of corpora, saved counts and saved models, over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextword.jobs.tables import records_by_order, table
from nextword.operators import filtering, inspect


def filter_acceptance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus order: records, accepted, malformed (bad count) and rejected by the filter."""
    return filtering.filter_acceptance_stats(records_by_order(spark, data_dir))


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted corpus records with a missing or negative count."""
    return filtering.malformed_records(records_by_order(spark, data_dir))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys delivered more than once per corpus order, and whether the copies agree."""
    return inspect.duplicate_records(records_by_order(spark, data_dir))


def incomplete_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved trigrams lacking a word or word-pair count, with the missing lookups flagged."""
    return inspect.incomplete_trigrams(table(spark, data_dir, "count_lines"))


def dropped_tie_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved model lines that the tie rule removes."""
    return inspect.dropped_tie_rows(table(spark, data_dir, "model_lines"))


def unusual_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved model lines scored above 1, NaN or infinite."""
    return inspect.unusual_scores(table(spark, data_dir, "model_lines"))


def validate_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved count lines that break the count layout, with the first reason."""
    return inspect.validate_count_lines(table(spark, data_dir, "count_lines"))


def validate_model_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved model lines that break the model layout, with the first reason."""
    return inspect.validate_model_lines(table(spark, data_dir, "model_lines"))
