"""Attaching word and word-pair counts to trigrams.

Each lookup is a many-to-one equi-join of the trigram table with a count table that has
one row per key. No broadcast is forced: adaptive query execution measures the count
table at run time and broadcasts it only when it is below
`spark.sql.adaptive.autoBroadcastJoinThreshold`; otherwise both sides are shuffled on the
key and a sort-merge join runs, and AQE's skew-join rule splits the partition of a hot
key (a very common middle word) into several tasks. The one-row corpus total is the only
side broadcast explicitly, since its size is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_trigram(trigrams: DataFrame, column: str = "ngram") -> DataFrame:
    """Add w1, w2, w3 and the two pair keys: context 'w1 w2' and suffix 'w2 w3'."""
    g = F.col(column)
    w1 = F.split_part(g, F.lit(" "), F.lit(1))
    w2 = F.split_part(g, F.lit(" "), F.lit(2))
    w3 = F.split_part(g, F.lit(" "), F.lit(3))
    return trigrams.select(
        "*",
        w1.alias("w1"),
        w2.alias("w2"),
        w3.alias("w3"),
        F.concat_ws(" ", w1, w2).alias("context"),
        F.concat_ws(" ", w2, w3).alias("suffix"),
    )


def _lookup(counts: DataFrame, key: str, value: str) -> DataFrame:
    return counts.select(F.col("ngram").alias(key), F.col("cnt").alias(value))


def join_unigram_counts(split_trigrams: DataFrame, unigram_counts: DataFrame, how: str = "left") -> DataFrame:
    """Add c1 (count of w2) and n1 (count of w3); NULL when the word has no count."""
    return split_trigrams.join(_lookup(unigram_counts, "w2", "c1"), "w2", how).join(
        _lookup(unigram_counts, "w3", "n1"), "w3", how
    )


def join_bigram_counts(split_trigrams: DataFrame, bigram_counts: DataFrame, how: str = "left") -> DataFrame:
    """Add c2 (count of 'w1 w2') and n2 (count of 'w2 w3'); NULL when the pair has no count."""
    return split_trigrams.join(_lookup(bigram_counts, "context", "c2"), "context", how).join(
        _lookup(bigram_counts, "suffix", "n2"), "suffix", how
    )


def attach_corpus_total(trigrams: DataFrame, total: DataFrame) -> DataFrame:
    """Give every trigram the corpus total c0 (a one-row table, broadcast to every task)."""
    return trigrams.crossJoin(F.broadcast(total.select("c0")))


def word_pair_counts(unigram_counts: DataFrame, bigram_counts: DataFrame) -> DataFrame:
    """Every word pair with its count and that of its last word: first, last, of_pair, of_word."""
    word = lambda i: F.split_part("ngram", F.lit(" "), F.lit(i))
    pairs = bigram_counts.select(word(1).alias("first"), word(2).alias("last"), F.col("cnt").alias("of_pair"))
    return pairs.join(_lookup(unigram_counts, "last", "of_word"), "last").select("first", "last", "of_pair", "of_word")


def attach_lookups(
    trigram_counts: DataFrame,
    unigram_counts: DataFrame,
    bigram_counts: DataFrame,
    how: str = "inner",
    pairs: DataFrame | None = None,
    by_context: bool = False,
) -> DataFrame:
    """ngram, w1, w2, w3 and the five count lookups n3, c1, n1, c2, n2 (no corpus total).

    The last word of 'w1 w2' is w2 and that of 'w2 w3' is w3. For complete trigrams the word
    counts therefore travel with the word pairs, and the much larger trigram table is
    shuffled twice, never by a single hot word. It travels as its three words alone, and ends up dealt out by
    context, as the tie rule needs it. With `how="left"` a word's count has to
    survive a missing pair, so words are looked up on their own. `pairs` is the result of
    `word_pair_counts` where a job has saved it; it is read twice.

    `by_context` gives context ('w1 w2'), w3 and the lookups instead, complete trigrams only. A pair then travels as one
    text, which shuffles less, and the rows end up dealt out by `context`, ready to be grouped by it.
    """
    tri = split_trigram(trigram_counts.select("ngram", F.col("cnt").alias("n3")))
    if how == "inner":
        pairs = pairs if pairs is not None else word_pair_counts(unigram_counts, bigram_counts)
        if by_context:
            pairs = pairs.select(F.concat_ws(" ", "first", "last"), "of_pair", "of_word")
            tri = tri.select("w1", "suffix", "n3").join(pairs.toDF("suffix", "n2", "n1"), "suffix")
            context = F.concat_ws(" ", "w1", F.substring_index("suffix", " ", 1)).alias("context")
            tri = tri.select(context, F.substring_index("suffix", " ", -1).alias("w3"), "n3", "n2", "n1")
            return tri.join(pairs.toDF("context", "c2", "c1"), "context")
        tri = tri.select("w1", "w2", "w3", "n3").join(pairs.toDF("w2", "w3", "n2", "n1"), ["w2", "w3"])
        tri = tri.join(pairs.toDF("w1", "w2", "c2", "c1"), ["w1", "w2"])
        return tri.withColumn("ngram", F.concat_ws(" ", "w1", "w2", "w3"))
    tri = join_bigram_counts(tri, bigram_counts, how)
    return join_unigram_counts(tri, unigram_counts, how)


def attach_all_counts(
    trigram_counts: DataFrame,
    unigram_counts: DataFrame,
    bigram_counts: DataFrame,
    total: DataFrame,
    how: str = "inner",
    pairs: DataFrame | None = None,
) -> DataFrame:
    """The wide component table: ngram, w1, w2, w3, c0, c1, n1, c2, n2, n3.

    `how="inner"` keeps only trigrams with all five lookups present (the scoring input);
    `how="left"` keeps every trigram with NULLs where a count is missing.
    """
    tri = attach_corpus_total(attach_lookups(trigram_counts, unigram_counts, bigram_counts, how, pairs), total)
    return tri.select("ngram", "w1", "w2", "w3", "c0", "c1", "n1", "c2", "n2", "n3")
