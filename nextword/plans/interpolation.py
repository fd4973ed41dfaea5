"""A next-word table whose interpolation weights are learned from later text.

Probabilities come from the years up to a cut, and the weights are those under which the text after it is likeliest. A context
seen often can be trusted more than one seen once, so each number of digits of a context's count has weights of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.functions.text import rtrim_spaces
from nextword.operators.filtering import filter_valid_ngrams

STEPS = np.append(0, np.geomspace(1, 1e-4, 10))
SUMS = 13  # of the logarithms, of 3 first and of 9 second derivatives


def split_counts(records: DataFrame, n: int, last_year: int, **filter_args) -> DataFrame:
    """(ngram, count, held): occurrences up to `last_year` and after it. Records without a year are in neither."""
    good = filter_valid_ngrams(records.select("ngram", "year", "occurrences"), n, **filter_args).where("year IS NOT NULL AND occurrences >= 0")
    part = lambda rows: F.sum(F.when(rows, F.col("occurrences")).otherwise(0))
    early = F.col("year") <= last_year
    return good.groupBy(rtrim_spaces("ngram").alias("ngram")).agg(part(early).alias("count"), part(~early).alias("held"))


def _best_quadratic(a: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The weights that maximise first.(x - a) - (x - a).second.(x - a) / 2: tried for each choice of weights above 0."""
    best, value = a, 0.0
    for used in (list(c) for size in (1, 2, 3) for c in combinations(range(3), size)):
        size = len(used)
        left = np.ones((size + 1, size + 1))
        left[:size, :size], left[size, size] = second[np.ix_(used, used)], 0
        x = np.zeros(3)
        x[used] = np.linalg.lstsq(left, np.append((first + second @ a)[used], 1), rcond=None)[0][:size]
        if x.min() < 0 or abs(x.sum() - 1) > 1e-9:
            continue
        if (gain := first @ (x - a) - (x - a) @ second @ (x - a) / 2) > value:
            best, value = x, gain
    return best


def fitted_weights(held: DataFrame, gap: float = 5e-6) -> dict[int, np.ndarray]:
    """For each `digits` of `held(digits, p3, p2, p1, held)` the weights of p3, p2 and p1 that maximise the mean logarithm
    of the weighted sum, to within `gap`. Rows count `held` times; p1 has to be above 0.

    Each round is one pass over the rows, which sums up how good some weights are and how that changes around them. Tried
    are a step of expectation maximisation, which never makes it worse, and Newton steps of several lengths. The mean
    can't rise by more than the greatest first derivative less 1, which tells when to stop.
    """
    groups = [row.digits for row in held.select("digits").distinct().collect()]  # at most 19
    tried = {d: np.full((len(STEPS), 3), 1 / 3) for d in groups}
    weights = {}
    while tried:

        def work(batches: Iterator[pa.RecordBatch], tried=tried) -> Iterator[pa.RecordBatch]:
            sums = {d: np.zeros((len(STEPS), SUMS)) for d in tried}
            size = dict.fromkeys(tried, 0.0)
            for batch in batches:
                digits, *p, times = (c.to_numpy() for c in batch.columns)
                p = np.stack(p, 1)
                for d in set(digits.tolist()) & set(tried):
                    x, n = p[digits == d], times[digits == d].astype(float)
                    mixed = x @ tried[d].T
                    with np.errstate(divide="ignore", invalid="ignore"):
                        squares = (x[:, :, None] * x[:, None, :]).reshape(-1, 9)
                        sums[d] += np.column_stack([n @ np.log(mixed), (n[:, None] / mixed).T @ x, (n[:, None] / mixed**2).T @ squares])
                    size[d] += n.sum()
            rows = [(d, i, v) for d in tried for i, v in enumerate([size[d], *sums[d].ravel().tolist()])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["digits", "i", "v"])

        found = held.select("digits", "p3", "p2", "p1", "held").mapInArrow(work, "digits long, i long, v double")
        totals = {(r.digits, r.i): r.v for r in found.groupBy("digits", "i").agg(F.sum("v").alias("v")).collect()}
        later = {}
        for d, points in tried.items():
            means = np.array([totals[d, i + 1] for i in range(points.shape[0] * SUMS)]).reshape(-1, SUMS) / totals[d, 0]
            at = int(np.nan_to_num(means[:, 0], nan=-np.inf, neginf=-np.inf).argmax())
            a, first, second = points[at], means[at, 1:4], means[at, 4:].reshape(3, 3)
            if first.max() - 1 <= gap:
                weights[d] = a
                continue
            later[d] = a + STEPS[:, None] * (_best_quadratic(a, first, second) - a)
            later[d][0] = a * first / (a @ first)
        tried = later
    return weights


def fitted_interpolation(gram1: DataFrame, gram2: DataFrame, gram3: DataFrame, out_dir: str, last_year: int = 1990, **filter_args) -> DataFrame:
    """The next-word table of the years up to `last_year`, its weights fitted to the years after; saved under `out_dir`.

    Returns w1, w2, w3, digits (of the context's count), a3, a2, a1 and prob = a3*p3 + a2*p2 + a1*p1, where p3, p2 and p1 are
    the word's shares after two words, after one, and in all text. A group of contexts without later text has equal weights.
    """
    read = lambda name: gram1.sparkSession.read.parquet(f"{out_dir}/{name}")
    word = lambda n: F.split_part("ngram", F.lit(" "), F.lit(n))
    ones, twos, threes = (split_counts(g, n, last_year, **filter_args) for n, g in enumerate((gram1, gram2, gram3), 1))
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    threes.select(word(1).alias("w1"), word(2).alias("w2"), word(3).alias("w3"), "count", "held").write.mode("errorifexists").parquet(f"{out_dir}/trigrams")
    ones = ones.select(F.col("ngram").alias("w3"), "count").crossJoin(F.broadcast(ones.agg(F.sum("count").alias("total")))).select("w3", share("count", "total").alias("p1"))
    twos = twos.select(word(1).alias("w2"), word(2).alias("w3"), "count")
    twos = twos.join(twos.groupBy("w2").agg(F.sum("count").alias("total")), "w2").select("w2", "w3", share("count", "total").alias("p2"))
    # Words' shares travel with the pairs, so that no trigram is shuffled by a single common word.
    pairs = read("trigrams").select("w2", "w3").distinct().join(twos, ["w2", "w3"], "left").join(ones, "w3", "left").na.fill(0.0)
    contexts = read("trigrams").groupBy("w1", "w2").agg(F.sum("count").alias("total")).where("total > 0")
    rows = read("trigrams").join(contexts, ["w1", "w2"]).join(pairs, ["w2", "w3"])
    rows = rows.select("w1", "w2", "w3", "count", "held", F.length(F.col("total").cast("string")).alias("digits"), share("count", "total").alias("p3"), "p2", "p1")
    rows.write.mode("errorifexists").parquet(f"{out_dir}/shares")

    fitted = fitted_weights(read("shares").where("held > 0 AND p1 > 0"))
    fitted = [(d, *fitted.get(d, np.full(3, 1 / 3)).tolist()) for d in range(1, 20)]
    weights = F.broadcast(gram1.sparkSession.createDataFrame(fitted, "digits int, a3 double, a2 double, a1 double"))
    table = read("shares").where("count > 0").join(weights, "digits").withColumn("prob", F.expr("a3 * p3 + a2 * p2 + a1 * p1"))
    table.select("w1", "w2", "w3", "digits", "a3", "a2", "a1", "prob").orderBy("w1", "w2", F.desc("prob"), "w3").write.mode("errorifexists").parquet(f"{out_dir}/model")
    return read("model")
