"""When the use of a word changed for good."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.functions.text import rtrim_spaces
from nextword.operators.filtering import filter_valid_ngrams

TIE = 1e-9


def best_cuts(series: np.ndarray, least: int = 10, price: float = 0.1) -> list[int]:
    """Where to cut a series into segments of at least `least` values.

    The best cuts minimise the squared distances from the segments' means plus, for each cut, `price` times the
    distances without cuts. Of equally good ones the fewest are taken, then those with the earliest first cut, and so on.
    """
    n, x = len(series), series - series.mean()
    whole = (x * x).sum()
    if n < 2 * least or whole <= 0:
        return []
    x = x / np.sqrt(whole)
    sums, squares = (np.append(0, np.cumsum(v)) for v in (x, x * x))
    start, end = np.ogrid[: n + 1, : n + 1]
    size = end - start
    # cost[i, j]: distances within the segment from i up to j.
    cost = np.where(size >= least, squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / np.maximum(size, 1), np.inf)
    # rest[m][i]: the least cost from i to the end with m cuts. Each cut has to save `price`, so there are few.
    rest = [cost[:, n]]
    while len(rest) <= min(1 / price, n // least - 1):
        rest.append((cost + rest[-1]).min(1))
    totals = np.array([r[0] + price * m for m, r in enumerate(rest)])
    best = totals.min() + TIE
    cuts, at, spent = [], 0, price * (count := int(np.flatnonzero(totals <= best)[0]))
    for left in range(count - 1, -1, -1):
        cut = int(np.flatnonzero(spent + cost[at] + rest[left] <= best)[0])
        spent, at = spent + cost[at, cut], cut
        cuts.append(cut)
    return cuts


def usage_change_points(records: DataFrame, **filter_args) -> DataFrame:
    """(word, year, share_before, share_after): the first year of each lasting change in a word's share of the text.

    `records` is a 1-gram corpus. A word's series has its share of all accepted occurrences for every year that has any.
    Records without a year or with a missing or negative count are left out. Only sums by word and year are
    shuffled; a word's series is as long as the corpus has years.
    """
    good = filter_valid_ngrams(records.select("ngram", "year", "occurrences"), 1, **filter_args).where("year IS NOT NULL AND occurrences >= 0")
    counts = good.groupBy(rtrim_spaces("ngram").alias("word"), "year").agg(F.sum("occurrences").alias("n"))
    # One row per year.
    totals = dict(map(tuple, good.groupBy("year").agg(F.sum("occurrences")).where("sum(occurrences) > 0").collect()))
    years = np.array(sorted(totals), np.int64)
    total = np.array([totals[y] for y in years.tolist()], float)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, found in zip(batch["word"].to_pylist(), batch["found"]):
                year, n = (found.values.field(i).to_numpy() for i in (0, 1))
                series, seen = np.zeros(len(years)), n > 0
                series[np.searchsorted(years, year[seen])] = n[seen]
                series /= total
                ends = [0, *(cuts := best_cuts(series)), len(years)]
                means = [float(series[a:b].mean()) for a, b in zip(ends, ends[1:])] if cuts else []
                rows += [(word, int(years[cut]), *pair) for cut, pair in zip(cuts, zip(means, means[1:]))]
            columns = list(zip(*rows)) or [[]] * 4
            types = (pa.string(), pa.int32(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "year", "share_before", "share_after"])

    series = counts.groupBy("word").agg(F.collect_list(F.struct("year", "n")).alias("found"))
    return series.mapInArrow(work, "word string, year int, share_before double, share_after double")
