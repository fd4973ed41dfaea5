"""Predictions from the next-word table: the next word of given contexts, and whole phrases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextword.operators.scoring import best_next_words
from nextword.plans.model import score_counts
from nextword.schemas import SENTINEL
from nextword.sources.counts import counts_of_order, scoring_counts, total_of


def _most_frequent(word: str) -> Column:
    """The word with the greatest count, the smallest such word on a tie."""
    return F.min_by(word, F.struct((-F.col("cnt").cast("decimal(20,0)")).alias("n"), F.col(word).alias("w")))


def suggest_next_words(contexts: DataFrame, counts: DataFrame) -> DataFrame:
    """(w1, w2, next_word, level) for the distinct `contexts(w1, w2)`, from summed counts.

    Level 3 is the best scored trigram of the context, level 2 the word seen most often after w2, level 1 the
    most frequent word of all; the highest level that has an answer is used. Only trigrams of the given contexts
    are scored, and only pairs that start with their last words are compared.
    """
    usable = scoring_counts(counts)
    word = lambda i: F.split_part("ngram", F.lit(" "), F.lit(i))
    pairs, trigrams = counts_of_order(usable, 2), counts_of_order(usable, 3)
    asked = trigrams.withColumn("w1", word(1)).withColumn("w2", word(2)).join(contexts, ["w1", "w2"], "left_semi")
    total = total_of(counts).select(F.coalesce("c0", F.lit(0)).cast("bigint").alias("c0"))
    scored = score_counts(counts_of_order(usable, 1), pairs, asked.select("ngram", "cnt"), total, collapse=False)
    best = best_next_words(scored, "third", "_prob").drop("_prob")
    followers = pairs.select(word(1).alias("w2"), word(2).alias("x"), "cnt").join(contexts.select("w2").distinct(), "w2", "left_semi")
    after = followers.groupBy("w2").agg(_most_frequent("x").alias("second"))
    words = counts.where((F.col("order_n") == 1) & (F.col("ngram") != F.lit(SENTINEL)))
    first = words.agg(_most_frequent("ngram").alias("first"))  # one row
    found = contexts.join(best, ["w1", "w2"], "left").join(after, "w2", "left").crossJoin(F.broadcast(first))
    level = F.when(F.col("third").isNotNull(), 3).when(F.col("second").isNotNull(), 2).when(F.col("first").isNotNull(), 1)
    return found.select("w1", "w2", F.coalesce("third", "second", "first").alias("next_word"), level.alias("level"))


def phrase_completions(model: DataFrame, folder: str) -> DataFrame:
    """(w1, w2, completion): each context continued by its best next word until no context follows or a word pair repeats.

    Every pair has one successor, so phrases double: a phrase is joined with that of its own last two words. The
    rounds grow with the logarithm of the longest phrase. Once a pair repeats, all that follows is a repetition,
    so the phrase ends one pair after its distinct ones. Each round is written under `folder`.
    """
    spark = model.sparkSession
    pair = lambda i: F.concat_ws(" ", F.get("words", i), F.get("words", i + 1))
    pairs = F.transform(F.sequence(F.lit(0), F.size("words") - 2), pair)

    def settled(phrases: DataFrame, ended: Column) -> DataFrame:
        """Cut phrases(w1, w2, words) behind their first repeated pair; `done` tells which grow no more."""
        known = phrases.withColumn("ended", ended).withColumn("distinct", F.size(F.array_distinct(pairs)))
        looped = F.col("distinct") < F.size("words") - 1
        return known.select(
            "w1", "w2", F.when(looped, F.slice("words", F.lit(1), F.col("distinct") + 2)).otherwise(F.col("words")).alias("words"),
            (looped | F.col("ended")).alias("done"),
        )

    def save(phrases: DataFrame, number: int) -> DataFrame:
        phrases.write.mode("errorifexists").parquet(f"{folder}/phrases-{number}")
        return spark.read.schema(phrases.schema).parquet(f"{folder}/phrases-{number}")

    best = best_next_words(model, "word", "_prob")
    phrases, number = save(settled(best.select("w1", "w2", F.array("w1", "w2", "word").alias("words")), F.lit(False)), 0), 0
    while not phrases.where("NOT done").isEmpty():
        end = lambda i: F.element_at("words", i)
        growing = phrases.where("NOT done").select("w1", "w2", "words", end(-2).alias("e1"), end(-1).alias("e2"))
        then = phrases.select(F.col("w1").alias("e1"), F.col("w2").alias("e2"), F.col("words").alias("more"), F.col("done").alias("last"))
        joined = growing.join(then, ["e1", "e2"], "left")
        added = F.coalesce(F.slice("more", F.lit(3), F.size("more")), F.array().cast("array<string>"))
        longer = joined.select("w1", "w2", F.concat("words", added).alias("words"), F.coalesce("last", F.lit(True)).alias("last"))
        number += 1
        phrases = save(phrases.where("done").unionByName(settled(longer, F.col("last")).select("w1", "w2", "words", "done")), number)
    return phrases.select("w1", "w2", F.array_join(F.slice("words", F.lit(3), F.size("words")), " ").alias("completion"))
