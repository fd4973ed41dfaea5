"""A next-word table of true probabilities: interpolated Kneser-Ney smoothing.

Every context has a row for each next word seen in it, and a back-off weight for all others. How likely a word is
in a shorter context follows from how many different words it has been seen behind, not from how often: a
word that is frequent in one phrase alone seldom continues another. Each order is one aggregate of the longer one and
one join with the shorter one; contexts' sums are aggregated before they are joined, so a very common context is
split like any other skewed key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = ["context", "word", "prob", "backoff"]


def _smoothed(seen: DataFrame, shorter: DataFrame, context: list[str], discount: float) -> DataFrame:
    """`seen(*context, word, v)` with prob and backoff. `shorter` has the same without the context's first word."""
    sums = seen.groupBy(*context).agg(F.sum("v").alias("s"), F.count("*").alias("k"))
    rows = seen.join(sums, context).join(shorter.withColumnRenamed("prob", "shorter"), [*context[1:], "word"])
    backoff = discount * F.col("k") / F.col("s")
    return rows.select(*context, "word", ((F.col("v") - discount) / F.col("s") + backoff * F.col("shorter")).alias("prob"), backoff.alias("backoff"))


def kneser_ney_model(trigram_counts: DataFrame, out_dir: str, discount: float = 0.75) -> DataFrame:
    """From `trigram_counts(ngram, cnt)` to the table (context, word, prob, backoff), saved by context under `out_dir`.

    The context is two words, one, or empty. A word without a row in its context has the context's `backoff` times its
    probability in the context without its first word; the empty context has a row for every word. Over those words
    each context's probabilities sum to 1. Trigrams counted below 1 are left out.
    """
    word = lambda n: F.split_part("ngram", F.lit(" "), F.lit(n))
    save = lambda df, name: df.write.mode("errorifexists").parquet(f"{out_dir}/{name}") or df.sparkSession.read.parquet(f"{out_dir}/{name}")
    three = trigram_counts.where("cnt >= 1").select(word(1).alias("w1"), word(2).alias("w2"), word(3).alias("word"), F.col("cnt").alias("v"))
    three = save(three, "trigrams")
    two = save(three.groupBy("w2", "word").agg(F.count("*").alias("v")), "pairs")
    one = two.groupBy("word").agg(F.count("*").alias("v"))
    total = one.agg(F.sum("v").alias("s"))  # one row
    one = save(one.crossJoin(F.broadcast(total)).select("word", (F.col("v") / F.col("s")).alias("prob")), "words")
    two = save(_smoothed(two, one, ["w2"], discount), "smoothed_pairs")
    three = _smoothed(three, two.select("w2", "word", "prob"), ["w1", "w2"], discount)
    parts = [
        one.select(F.lit("").alias("context"), "word", "prob", F.lit(None).cast("double").alias("backoff")),
        two.select(F.col("w2").alias("context"), "word", "prob", "backoff"),
        three.select(F.concat_ws(" ", "w1", "w2").alias("context"), "word", "prob", "backoff"),
    ]
    return save(reduce(DataFrame.union, parts).orderBy("context", F.desc("prob"), "word"), "model").select(*COLUMNS)


def pruned_model(model: DataFrame, out_dir: str, least_cost: float = 10.0, discount: float = 0.75) -> DataFrame:
    """The table of `kneser_ney_model` without the two-word contexts' rows that hardly matter, saved under `out_dir`.

    A row's cost is what its removal alone does to the predictions: the relative entropy, in bits, of the context's
    distribution before it from the one after, times the context's summed count. Rows below `least_cost` go. Their words
    are scored by backing off then, and the contexts' `backoff` grows so that probabilities sum to 1 again. A context
    that lost all rows predicts as its second word does. `discount` is the one that `model` was made with.
    """
    read = lambda name: model.sparkSession.read.parquet(f"{out_dir}/{name}")
    second = F.split_part("context", F.lit(" "), F.lit(2))
    shorter = model.where("context <> '' AND NOT contains(context, ' ')").select(F.col("context").alias("w2"), "word", F.col("prob").alias("q"))
    rows = model.where("contains(context, ' ')").withColumn("w2", second).join(shorter, ["w2", "word"]).select(*COLUMNS, "q")
    rows.write.mode("errorifexists").parquet(f"{out_dir}/rows")
    # free: how likely the words without a row are in the shorter context. The context gives them backoff * free.
    contexts = read("rows").groupBy("context").agg(F.count("*").alias("k"), F.greatest(1 - F.sum("q"), F.lit(0.0)).alias("free"))
    free, backoff, prob, q = (F.col(c) for c in ("free", "backoff", "prob", "q"))
    after = (backoff * free + prob) / (free + q)
    entropy = prob * F.log2(prob / (after * q)) + backoff * free * F.log2(backoff / after)
    costs = read("rows").join(contexts, "context").withColumn("cost", discount * F.col("k") / backoff * entropy)
    costs.write.mode("errorifexists").parquet(f"{out_dir}/costs")
    low = F.col("cost") < least_cost
    lost = read("costs").where(low).groupBy("context").agg(F.sum("prob").alias("lost"), F.sum("q").alias("lost_q"))
    kept = read("costs").where(~low).join(lost, "context", "left")
    kept = kept.withColumn("backoff", F.when(F.col("lost").isNull(), backoff).otherwise((backoff * free + F.col("lost")) / (free + F.col("lost_q"))))
    table = model.where("NOT contains(context, ' ')").select(*COLUMNS).union(kept.select(*COLUMNS))
    table.orderBy("context", F.desc("prob"), "word").write.mode("errorifexists").parquet(f"{out_dir}/model")
    return read("model")
