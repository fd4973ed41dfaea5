"""Component lines `trigram<TAB>role<TAB>value`, the long layout of the join steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.functions.text import strict_long, tab_fields


def component_lines_text(long: DataFrame) -> DataFrame:
    return long.select(
        F.concat_ws("\t", F.col("ngram"), F.col("role"), F.col("value").cast("string")).alias("value")
    )


def write_components_tsv(long: DataFrame, path: str) -> None:
    """Write long component rows as text; NULL values must already be removed."""
    component_lines_text(long).write.mode("errorifexists").text(path)


def parse_component_lines(lines: DataFrame) -> DataFrame:
    f = tab_fields("line")
    return lines.select(
        F.get(f, 0).alias("ngram"), F.get(f, 1).alias("role"), strict_long(F.get(f, 2), signed=True).alias("value")
    )


def read_components_tsv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the outputs of both join steps as one long table."""
    return parse_component_lines(spark.read.text(paths, lineSep="\n").withColumnRenamed("value", "line"))
