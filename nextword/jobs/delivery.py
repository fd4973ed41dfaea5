"""Jobs over a newly delivered batch of raw corpus lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.functions.scoring import probability
from nextword.jobs.tables import saved_count_table, table
from nextword.operators.components import complete
from nextword.operators.joins import attach_all_counts
from nextword.plans import workspace
from nextword.plans.delivery import count_delivery, counting_lines, delivery_total, distinct_counting_lines
from nextword.plans.stores import CountStore, IngestStore
from nextword.plans.suggestions import suggest_next_words as suggest
from nextword.sources.counts import (
    count_lines_text,
    counts_of_order,
    parse_count_lines,
    scoring_counts,
    summed_counts,
    total_of,
)
from nextword.sources.lines import read_lines

MODEL_COLUMNS = ["pos", "w1", "w2", "w3", "prob"]


def _ingested(spark: SparkSession, data_dir: str) -> IngestStore:
    store = IngestStore(spark, workspace.new_run_folder(spark, "ingest"))
    delivery = table(spark, data_dir, "corpus_lines")
    store.ingest(delivery)
    store.ingest(delivery)  # a rerun of the same delivery is recognised and adds nothing
    return store


def ingest_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid delivered lines as typed records, stored once however often the delivery is run."""
    return _ingested(spark, data_dir).records()


def corpus_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid delivered lines with the first reason they fail."""
    return _ingested(spark, data_dir).quarantine()


def count_delivery_lines_job(spark: SparkSession, data_dir: str, on_malformed: str = "drop") -> DataFrame:
    """Steps 1 to 3 on a delivery: per-order count lines (total in order 1), as written."""
    out = workspace.new_run_folder(spark, "count_delivery")
    counts = count_delivery(counting_lines(table(spark, data_dir, "corpus_lines"), on_malformed=on_malformed))
    counts.write.mode("errorifexists").parquet(f"{out}/counts")
    saved = spark.read.parquet(f"{out}/counts")
    parts = []
    for n in (1, 2, 3):
        total = delivery_total(saved).select(F.col("cnt").alias("c0")) if n == 1 else None
        count_lines_text(saved.where(F.col("order_n") == n), total).write.mode("errorifexists").text(
            f"{out}/{n}gram"
        )
        parts.append(parse_count_lines(read_lines(spark, f"{out}/{n}gram")).select(F.lit(n).alias("order_n"), "*"))
    return reduce(DataFrame.unionByName, parts)


def _merged(spark: SparkSession, data_dir: str) -> CountStore:
    store = CountStore(spark, workspace.new_run_folder(spark, "count_store"))
    store.init(summed_counts(table(spark, data_dir, "count_lines")))
    delivery = table(spark, data_dir, "corpus_lines")
    store.merge(delivery)
    return store


def merge_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved counts with a delivery's counting lines added (identical lines once) and the total raised."""
    return _merged(spark, data_dir).counts()


def refresh_model_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next-word table rebuilt from the merged counts, published only when complete."""
    store = _merged(spark, data_dir)
    return store.refresh_model().select(*MODEL_COLUMNS)


def score_delivery_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery's distinct counting trigrams scored with the saved counts; NULL when not scorable."""
    lines = distinct_counting_lines(counting_lines(table(spark, data_dir, "corpus_lines")))
    trigrams = lines.where(F.col("order_n") == 3).select("ngram").distinct().select("ngram", F.lit(0).alias("cnt"))
    summed = saved_count_table(spark, data_dir, workspace.new_run_folder(spark, "score_delivery"))
    usable = scoring_counts(summed)
    total = total_of(summed).select(F.coalesce("c0", F.lit(0)).cast("bigint").alias("c0"))
    wide = attach_all_counts(trigrams, counts_of_order(usable, 1), counts_of_order(usable, 2), total, how="left")
    n3 = counts_of_order(usable, 3).select("ngram", F.col("cnt").alias("_n3"))
    wide = wide.drop("n3").join(n3, "ngram", "left").withColumnRenamed("_n3", "n3")
    return wide.select("w1", "w2", "w3", F.when(complete(), probability()).alias("prob"))


def suggest_next_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """A next word for every word pair of a delivery, from the saved counts, with the level of context it needed."""
    pairs = counting_lines(table(spark, data_dir, "corpus_lines").where("order_n = 2")).select("ngram").distinct()
    contexts = pairs.select(*(F.split_part("ngram", F.lit(" "), F.lit(i)).alias(f"w{i}") for i in (1, 2)))
    return suggest(contexts, saved_count_table(spark, data_dir, workspace.new_run_folder(spark, "suggestions")))
