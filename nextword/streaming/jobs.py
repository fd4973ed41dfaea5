"""Streaming jobs over delivered corpus lines.

Each `start_*` function starts a query on a landing folder and returns it; pass
`available_now=True` to process everything that has landed and stop (a scheduled run),
or leave it False for a continuously running job. The matching `read_*` function gives
the job's current table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nextword.operators.scoring import read_numbered
from nextword.plans.delivery import count_delivery, counting_lines, ingest_lines, line_reason, quarantine_lines
from nextword.plans import workspace
from nextword.plans.steps import publish_from_counts
from nextword.schemas import CORPUS_LINE_SCHEMA, SENTINEL
from nextword.streaming.tables import read_appended, read_latest, write_batch

RECORD_SCHEMA = (
    "rec_id bigint, order_n int, ngram string, year int, occurrences bigint, pages bigint, books bigint"
)
QUARANTINE_SCHEMA = "rec_id bigint, order_n int, reason string, line string"
COUNT_SCHEMA = "order_n int, ngram string, cnt bigint, records bigint"
WINDOW_SCHEMA = "hour_start timestamp, hour_end timestamp, order_n int, valid boolean, lines bigint"


def read_delivery_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivered lines as a stream from the Parquet files of a landing folder."""
    reader = spark.readStream.schema(CORPUS_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _start(df_writer, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint).queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# -- ingestion ------------------------------------------------------------------------------
def start_ingest(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Parse landed lines: valid ones appended to `out_dir/records`, others to `out_dir/quarantine`."""
    lines = read_delivery_stream(spark, landing, files_per_batch)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(ingest_lines(batch), f"{out_dir}/records", batch_id)
        write_batch(quarantine_lines(batch), f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    return _start(lines.writeStream.foreachBatch(each_batch), checkpoint, available_now, "ingest")


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, f"{out_dir}/records", RECORD_SCHEMA)


def read_quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)


# -- running counts -------------------------------------------------------------------------
def running_counts(lines: DataFrame) -> DataFrame:
    """Streaming (order_n, ngram, cnt, records) over counting lines, identical lines counted once.

    The set of lines already seen lives in the state store (RocksDB recommended for
    large deliveries); the counts are a streaming aggregate whose changed keys are
    emitted after every batch.
    """
    counting = counting_lines(lines.select("order_n", "line")).dropDuplicates(["order_n", "line"])
    return count_delivery(counting)


def start_running_counts(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep `out_dir/updates` current: each batch writes the counts of the keys it changed."""
    counts = running_counts(read_delivery_stream(spark, landing, files_per_batch))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/updates", batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(each_batch)
    return _start(writer, checkpoint, available_now, "running_counts")


def read_running_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(order_n, ngram, cnt, records): the latest running count of every key."""
    return read_latest(spark, f"{out_dir}/updates", ["order_n", "ngram"], COUNT_SCHEMA)


# -- model updates --------------------------------------------------------------------------
def merged_with(base_counts: DataFrame, delivery_counts: DataFrame) -> DataFrame:
    """Base (order_n, ngram, cnt) plus the delivery's counts and its order-1 record total."""
    total = delivery_counts.where(F.col("order_n") == 1).agg(
        F.lit(1).alias("order_n"), F.lit(SENTINEL).alias("ngram"), F.coalesce(F.sum("records"), F.lit(0)).alias("cnt")
    )
    return (
        base_counts.select("order_n", "ngram", "cnt")
        .unionByName(delivery_counts.select("order_n", "ngram", "cnt"))
        .unionByName(total)
        .groupBy("order_n", "ngram")
        .agg(F.sum("cnt").cast("bigint").alias("cnt"))
    )


def start_model_updates(
    spark: SparkSession,
    landing: str,
    base_counts: str,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep a published next-word table current while a delivery streams in.

    `base_counts` is a Parquet table of saved counts (order_n, ngram, cnt) with the total
    on the sentinel key. After each batch the running delivery counts are merged with
    it, the model is rebuilt into a new folder and a commit record naming that folder is
    added to `out_dir/_log`; readers follow the latest record, so they only ever see a
    complete table.
    """
    counts = running_counts(read_delivery_stream(spark, landing, files_per_batch))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/updates", batch_id)
        latest = workspace.latest_commit(spark, f"{out_dir}/_log")
        if latest is not None and latest["batch_id"] >= batch_id:
            return  # this batch's model was published before a restart
        delivery = read_latest(spark, f"{out_dir}/updates", ["order_n", "ngram"], COUNT_SCHEMA)
        merged = merged_with(spark.read.parquet(base_counts), delivery)
        folder = f"{out_dir}/model/batch-{batch_id}-{uuid.uuid4().hex}"
        publish_from_counts(merged, folder)
        workspace.next_commit(spark, f"{out_dir}/_log", {"batch_id": batch_id, "model": folder})

    writer = counts.writeStream.outputMode("update").foreachBatch(each_batch)
    return _start(writer, checkpoint, available_now, "model_updates")


def read_published_model(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest complete next-word table (pos, w1, w2, w3, prob)."""
    latest = workspace.latest_commit(spark, f"{out_dir}/_log")
    if latest is None:
        raise RuntimeError(f"no model has been published under {out_dir}")
    return read_numbered(spark, f"{latest['model']}/model").select("pos", "w1", "w2", "w3", "prob")


# -- landing windows ------------------------------------------------------------------------
def landing_windows(lines: DataFrame, lateness: str = "48 hours") -> DataFrame:
    """Streaming hourly line counts by landing time, order and validity.

    An hour stays open for `lateness` past the latest landing time seen; a line landing
    in an hour closed by then is not counted.
    """
    valid = line_reason().isNull()
    return (
        lines.withWatermark("landed_at", lateness)
        .groupBy(F.window("landed_at", "1 hour"), "order_n", valid.alias("valid"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            F.col("window.start").alias("hour_start"),
            F.col("window.end").alias("hour_end"),
            "order_n",
            "valid",
            "lines",
        )
    )


def start_landing_windows(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    lateness: str = "48 hours",
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep hourly landing counts in `out_dir/updates`, updated as late lines arrive."""
    windows = landing_windows(read_delivery_stream(spark, landing, files_per_batch), lateness)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/updates", batch_id)

    writer = windows.writeStream.outputMode("update").foreachBatch(each_batch)
    return _start(writer, checkpoint, available_now, "landing_windows")


def read_landing_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/updates", ["hour_start", "hour_end", "order_n", "valid"], WINDOW_SCHEMA)
