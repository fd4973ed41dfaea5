"""Scoring, tie removal, ordering and ranking of the next-word table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextword.functions.scoring import interpolation_weight, probability


def model_order() -> list:
    """w1, w2 ascending, prob descending, w3 ascending."""
    return [F.col("w1").asc(), F.col("w2").asc(), F.col("prob").desc(), F.col("w3").asc()]


def interpolation_weights(wide: DataFrame) -> DataFrame:
    """Add k2 = k(n2) and k3 = k(n3) to every trigram."""
    return wide.withColumn("k2", interpolation_weight("n2")).withColumn("k3", interpolation_weight("n3"))


def trigram_probability(wide: DataFrame) -> DataFrame:
    """Score complete trigrams: (w1, w2, w3, prob), unsorted and unnormalised."""
    return wide.select("w1", "w2", "w3", probability().alias("prob"))


def collapse_ties(model: DataFrame) -> DataFrame:
    """Keep one next word per (w1, w2, prob): the smallest w3 by code point.

    The grouping aggregates partially on the map side, so repeated lines and large
    contexts are reduced before the shuffle.
    """
    return model.groupBy("w1", "w2", "prob").agg(F.min("w3").alias("w3")).select("w1", "w2", "w3", "prob")


def sort_model(model: DataFrame) -> DataFrame:
    """Total order: w1, w2 ascending by code point, prob descending, w3 ascending.

    Spark range-partitions on the whole key, so one very large context is spread over
    several partitions by its probabilities, and part files come out in key order.
    """
    return model.orderBy(*model_order())


def sort_without_ties(model: DataFrame) -> DataFrame:
    """`sort_model(collapse_ties(model))` with one shuffle and one sort for both.

    Contexts are dealt out whole, in ranges. In model order a tie stands right behind the row it repeats. A context
    has each next word once, so it can't outgrow the vocabulary.
    """
    before = Window.partitionBy("w1", "w2").orderBy(F.col("prob").desc(), F.col("w3").asc())
    rows = model.repartitionByRange("w1", "w2").select(
        "w1", "w2", "w3", "prob", F.lag("w3").over(before).alias("_w3"), F.lag("prob").over(before).alias("_prob")
    )
    kept = rows.where(F.col("_w3").isNull() | ~F.col("_prob").eqNullSafe(F.col("prob")))
    return kept.select("w1", "w2", "w3", "prob").sortWithinPartitions(*model_order())


def number_rows(ordered: DataFrame, pos: str = "pos") -> DataFrame:
    """Add the 1-based position of every row in the order of `ordered`.

    The ordered rows are first saved with a reliable checkpoint (in the cluster's
    `spark.checkpoint.dir`), which fixes their partitions and order. A row's place is
    then its index inside its partition plus the number of rows in earlier partitions;
    the per-partition sizes form a table with one row per partition, the only data that
    is broadcast. No single task sees all rows.
    """
    return _positions(_with_places(ordered.checkpoint(eager=True)), pos)


def save_numbered(ordered: DataFrame, path: str) -> DataFrame:
    """Write ordered rows to a new Parquet folder and return them as `read_numbered` does.

    The saved rows hold their place (`_part`, `_idx`) in the order. Their positions follow from these, so the table
    is written once.
    """
    _with_places(ordered).write.mode("errorifexists").parquet(path)
    return read_numbered(ordered.sparkSession, path)


def read_numbered(spark: SparkSession, path: str, pos: str = "pos") -> DataFrame:
    """A table saved by `save_numbered`, with the 1-based position of every row."""
    return _positions(spark.read.parquet(path), pos)


def _with_places(ordered: DataFrame) -> DataFrame:
    return ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    )


def _positions(tagged: DataFrame, pos: str) -> DataFrame:
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_part")
    cols = [c for c in tagged.columns if c not in ("_part", "_idx")]
    return numbered.select((F.col("_offset") + F.col("_idx") + 1).cast("bigint").alias(pos), *cols)


def rank_in_context(numbered: DataFrame) -> DataFrame:
    """Add `rank`, the 1-based place of a row within its context (w1, w2).

    Works on a table numbered in model order: a context's rows are contiguous, so the
    rank is pos minus the context's first pos. The first positions come from a partial
    aggregate, and joining them back is a many-to-one join that AQE can split when a
    context is very large; no window has to hold a whole context in one task.
    """
    first = numbered.groupBy("w1", "w2").agg(F.min("pos").alias("_first"))
    return numbered.join(first, ["w1", "w2"]).withColumn(
        "rank", (F.col("pos") - F.col("_first") + 1).cast("int")
    ).drop("_first")


def top_next_words(numbered: DataFrame, k: int = 5) -> DataFrame:
    """The `k` most likely next words of every context, with their ranks."""
    return rank_in_context(numbered).where(F.col("rank") <= k).select("w1", "w2", "rank", "w3", "prob")


def next_words_for_context(numbered: DataFrame, w1: str, w2: str) -> DataFrame:
    """Ranked next words of one context (a point lookup on the numbered model)."""
    rows = numbered.where((F.col("w1") == F.lit(w1)) & (F.col("w2") == F.lit(w2)))
    first = rows.agg(F.min("pos").alias("_first"))
    return rows.crossJoin(F.broadcast(first)).select(
        "w3", "prob", (F.col("pos") - F.col("_first") + 1).cast("int").alias("rank")
    )


def _best_key():
    # greatest prob first, then the smallest w3
    return F.struct((-F.col("prob")).alias("p"), F.col("w3").alias("w"))


def best_next_words(model: DataFrame, word: str = "best_w3", prob: str = "best_prob") -> DataFrame:
    """Per context, the next word with the greatest prob (smallest w3 on a tie)."""
    return model.groupBy("w1", "w2").agg(
        F.min_by("w3", _best_key()).alias(word), F.max("prob").alias(prob)
    )


def context_summary(model: DataFrame) -> DataFrame:
    """Per context: number of next words, sum of their scores, and the best next word."""
    return model.groupBy("w1", "w2").agg(
        F.count(F.lit(1)).alias("n_words"),
        F.sum("prob").alias("score_sum"),
        F.min_by("w3", _best_key()).alias("best_w3"),
        F.max("prob").alias("best_prob"),
    )
