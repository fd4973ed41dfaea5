"""One-pass approximate statistics for vocabulary and threshold choices at scale.

* distinct n-grams: HyperLogLog++ (`approx_count_distinct`) per hash bucket of the
  n-grams, small fixed-size sketches merged by one reducer per bucket, so no n-gram is
  shuffled;
* count quantiles: Greenwald-Khanna summaries (`percentile_approx`) over exact counts;
* frequent words: sums that aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextword.functions.text import rtrim_spaces
from nextword.operators.filtering import filter_valid_ngrams
from nextword.plans.model import corpus_counts
from nextword.schemas import HEBREW_LETTERS


def approx_distinct_ngrams(
    records: DataFrame,
    n: int,
    rsd: float = 0.02,
    buckets: int = 32,
    letter: str = HEBREW_LETTERS,
    min_len: int = 2,
) -> DataFrame:
    """Estimated number of distinct accepted, well-formed n-grams.

    The n-grams are split into `buckets` disjoint groups by a hash independent of the
    sketch's own; each group gets its own HyperLogLog++ sketch (relative standard error
    `rsd`) and the estimates are added. The error of the sum is about rsd / sqrt(buckets)
    (0.35% by default), and the sketches are merged by `buckets` reducers instead of
    one task receiving a large sketch from every map task.
    """
    ok = filter_valid_ngrams(records.select("ngram", "occurrences"), n, letter, min_len).where(
        F.col("occurrences") >= 0
    )
    g = rtrim_spaces("ngram")
    per_bucket = ok.groupBy(F.pmod(F.hash(g), F.lit(buckets)).alias("_b")).agg(
        F.approx_count_distinct(g, rsd).alias("_d")
    )
    return per_bucket.agg(F.coalesce(F.sum("_d"), F.lit(0)).cast("double").alias(f"distinct_{n}grams"))


def approx_count_quantiles(
    records: DataFrame,
    n: int,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
    accuracy: int = 1_000,
    letter: str = HEBREW_LETTERS,
    min_len: int = 2,
) -> DataFrame:
    """(q, value): approximate quantiles of the per-n-gram counts, rank error at most 1/accuracy.

    Each task keeps a Greenwald-Khanna summary whose size grows with `accuracy`, not with
    the data; 1,000 keeps the rank error at 0.1%, ten times inside a 1% target.
    """
    counts = corpus_counts(records, n, letter, min_len)
    qs = F.array(*[F.lit(q) for q in quantiles])
    values = counts.agg(F.percentile_approx("cnt", qs, accuracy).alias("v"))
    return values.select(F.posexplode("v").alias("i", "value")).select(
        qs[F.col("i")].alias("q"), F.col("value").cast("bigint")
    )


def approx_top_words(records: DataFrame, top: int = 100, letter: str = HEBREW_LETTERS, min_len: int = 2) -> DataFrame:
    """(rank, ngram, cnt_low, cnt_high): the most frequent accepted words and bounds of their counts.

    One scan. Summing before the shuffle leaves a row per word and task, fewer than any summary with a
    useful bound would need on a vocabulary, so the counts are exact and both bounds equal them.
    """
    best = corpus_counts(records, 1, letter, min_len).orderBy(F.desc("cnt"), "ngram").limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("cnt"), "ngram")).cast("int")
    return best.select(rank.alias("rank"), "ngram", F.col("cnt").alias("cnt_low"), F.col("cnt").alias("cnt_high"))
