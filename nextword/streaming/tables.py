"""Per-batch outputs of streaming jobs and how to read them back.

An append table keeps every batch's rows. An update table receives, in each batch, the
new values of the keys that changed; reading it takes the value from the latest batch
per key (merge on read), so a batch writes only what changed rather than the whole
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.plans import workspace


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under `path/batch_id=<id>`, replacing an earlier attempt of it."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def has_batches(spark: SparkSession, path: str) -> bool:
    return any(n.startswith("batch_id=") for n in workspace.list_names(spark, path))


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of every written batch (an empty table before the first batch)."""
    if not has_batches(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """Per key, the row of the latest batch that wrote it.

    A partial aggregate per key (max_by over the batch id), so a key updated in every
    batch is reduced map-side before the shuffle. A batch writes a key once, so each
    column can be taken on its own, which needs no sort.
    """
    if not has_batches(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    return rows.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])
