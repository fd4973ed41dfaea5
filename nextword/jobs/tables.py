"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextword.schemas import TABLE_SCHEMAS
from nextword.sources.counts import save_summed_counts


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table; the known tables are read with their fixed schema."""
    path = table_path(data_dir, name)
    found = spark.read.parquet(path)
    if name not in TABLE_SCHEMAS:
        return found
    if missing := set(TABLE_SCHEMAS[name].names) - set(found.columns):
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def grams(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(table(spark, data_dir, f"gram{n}_records") for n in (1, 2, 3))


def records_by_order(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    return {n: table(spark, data_dir, f"gram{n}_records") for n in (1, 2, 3)}


def saved_count_table(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Saved count lines parsed and summed once, written to `run_dir/summed_counts` and read back.

    Every later lookup (words, word pairs, trigrams, the total) reads this table instead
    of parsing the text lines again, and of its folders only that of the order it needs.
    """
    return save_summed_counts(table(spark, data_dir, "count_lines"), f"{run_dir}/summed_counts")
