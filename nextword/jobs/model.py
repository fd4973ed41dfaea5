"""Whole model builds over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextword.jobs.tables import grams, saved_count_table, table_path
from nextword.plans import workspace
from nextword.plans.steps import ResumableModelBuild, build_model_job, min_count_model_job, publish_from_counts

MODEL_COLUMNS = ["pos", "w1", "w2", "w3", "prob"]


def build_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpora to the sorted next-word table, ties reduced to the smallest next word."""
    out = workspace.new_run_folder(spark, "build_model")
    return build_model_job(*grams(spark, data_dir), out).select(*MODEL_COLUMNS)


def build_model_keep_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpora to the sorted next-word table, keeping every next word of a tie."""
    out = workspace.new_run_folder(spark, "build_model_keep_ties")
    return build_model_job(*grams(spark, data_dir), out, collapse=False).select(*MODEL_COLUMNS)


def build_model_token_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job with the corpus total counted in tokens rather than records."""
    out = workspace.new_run_folder(spark, "build_model_token_total")
    return build_model_job(*grams(spark, data_dir), out, c0_mode="tokens").select(*MODEL_COLUMNS)


def min_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted next-word table without the rarer half of the trigrams."""
    out = workspace.new_run_folder(spark, "min_count_model")
    return min_count_model_job(*grams(spark, data_dir), out).select(*MODEL_COLUMNS, "min_count")


def model_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved count lines to the sorted next-word table."""
    out = workspace.new_run_folder(spark, "model_from_counts")
    return publish_from_counts(saved_count_table(spark, data_dir, out), out).select(*MODEL_COLUMNS)


def resume_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven steps with saved outputs, stopped after step three and then resumed."""
    run_dir = workspace.new_run_folder(spark, "resume_model_build")
    paths = [table_path(data_dir, f"gram{n}_records") for n in (1, 2, 3)]
    ResumableModelBuild(spark, paths, run_dir).run(stop_after="trigram_count")
    return ResumableModelBuild(spark, paths, run_dir).run().select(*MODEL_COLUMNS)
