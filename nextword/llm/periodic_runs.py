"""Stretches of a text that repeat a few words over and over, found through string synchronising sets.

A synchronising set of scale t (Kempa and Kociumaka, 2019) picks positions by the hashes of the t words that follow:
a position is in it if the smallest hash within reach is at its own place or t words further on. Whether a position
is picked depends on the 2t words from there alone, so a stretch of period p picks the same places in each
repetition. Two neighbouring picks with equal words after them therefore propose their distance as a period. At scale t
these are the periods from t to below 2t; t doubles until it covers the longest text. Positions within runs of far
smaller periods, known from the scales before, are left out, or sets would be dense there. Periods below four
words are found by comparing neighbours. Every proposal is verified on the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.llm.shared import mix, text_batches, with_columns

SPACE = "[\\x20\\x09-\\x0D]"
REPEATS = 4  # a run holds its period at least this often; the scales below rely on it
SMALL = 4  # periods below this are found by comparing neighbours
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Where each text's words start (one more than texts), and the words of all texts. Null texts have none."""
    lists = pc.split_pattern_regex(pc.fill_null(texts, "").cast(pa.large_string()), f"{SPACE}+")
    starts, words = np.asarray(lists.offsets, np.int64), lists.flatten()
    # Space at either end of a text leaves an empty word there.
    full = np.asarray(pc.not_equal(words, ""))
    return np.append(0, np.cumsum(full))[starts - starts[0]], words.filter(pa.array(full))


def _least_ahead(values: np.ndarray, reach: int) -> np.ndarray:
    """The least of the `reach` + 1 values from each position on, as far as there are so many."""
    least, size = values, 1
    while 2 * size <= reach + 1:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    rest = reach + 1 - size
    return np.minimum(least[: len(least) - rest], least[rest:])


def _stretches(codes: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the maximal stretches in which words `period` apart are equal, REPEATS periods long or more."""
    edge = np.flatnonzero(np.diff(np.concatenate([[0], (codes[:-period] == codes[period:]).view(np.int8), [0]])))
    start, length = edge[::2], edge[1::2] - edge[::2] + period
    long = length >= REPEATS * period
    return start[long], length[long]


def find_runs(starts: np.ndarray, words: pa.Array, least: int) -> np.ndarray:
    """Rows (text, start, length, period) of all runs of at least `least` words, by text, start and period.

    A run is a maximal stretch with this smallest period that holds it at least REPEATS times.
    """
    sizes, n = np.diff(starts), len(words)
    found: list[np.ndarray] = []
    if n:
        # The texts in a row, each followed by a code of its own: no run goes past it.
        codes = np.full(n + len(sizes), -1, np.int64)
        text = np.repeat(np.arange(len(sizes)), sizes + 1)
        begins = starts[:-1] + np.arange(len(sizes))
        codes[np.arange(n) + np.repeat(np.arange(len(sizes)), sizes)] = words.dictionary_encode().indices.to_numpy()
        ends = begins + sizes
        codes[ends] = n + np.arange(len(sizes))

        def add(base: int, period: int, stretches: tuple[np.ndarray, np.ndarray]) -> None:
            start, length = stretches
            found.append(np.column_stack([start + base, length, np.full(len(start), period)]))

        for period in range(1, min(SMALL, len(codes))):
            add(0, period, _stretches(codes, period))
        scale, longest = 1, sizes.max()
        place, hashes = np.arange(len(codes)), mix(codes.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
        while REPEATS * scale <= longest:
            # Texts too short for this scale's periods leave.
            stay = REPEATS * scale <= sizes[text[place[: len(hashes)]]]
            place, hashes = place[: len(hashes)][stay], hashes[stay]
            if len(hashes) <= 2 * scale:
                break
            context = mix(hashes[:-scale] * np.uint64(3) + hashes[scale:])
            if scale >= SMALL:
                picked = _synchronising(hashes, place, np.concatenate(found), scale, len(codes))
                picked = picked[picked < len(context)]
                picked = picked[np.argsort(context[picked], kind="stable")]
                gap = np.diff(picked)
                near = (context[picked[1:]] == context[picked[:-1]]) & (gap >= scale) & (gap < 2 * scale)
                at = text[place[picked[:-1][near]]]
                for i, period in np.unique(np.column_stack([at, gap[near]]), axis=0).tolist():
                    add(begins[i], period, _stretches(codes[begins[i] : ends[i]], period))
            hashes, scale = context, 2 * scale
    rows = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    # The same stretch also has the multiples of its smallest period.
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    first = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(1))[: len(rows)]
    rows = rows[first & (rows[:, 1] >= least)]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    if not len(rows):
        return np.empty((0, 4), np.int64)
    of = text[rows[:, 0]]
    return np.column_stack([of, rows[:, 0] - begins[of], rows[:, 1:]])


def _synchronising(hashes: np.ndarray, place: np.ndarray, runs: np.ndarray, scale: int, size: int) -> np.ndarray:
    """Positions of the synchronising set. Those whose next `scale` words lie in a run that holds its period
    REPEATS times within them don't count."""
    runs = runs[runs[:, 2] * REPEATS <= scale]
    runs = runs[runs[:, 1] >= scale]
    cover = np.zeros(size + 1, np.int64)
    np.add.at(cover, runs[:, 0], 1)
    np.add.at(cover, runs[:, 0] + runs[:, 1] - scale + 1, -1)
    value = np.where(np.cumsum(cover)[place] > 0, NONE, hashes)
    least = _least_ahead(value, scale)
    there = slice(0, len(least))
    return np.flatnonzero((least < NONE) & ((value[there] == least) | (value[scale : scale + len(least)] == least)))


def periodic_runs(docs: DataFrame, least: int = 6) -> DataFrame:
    """`docs(text)` with the columns `runs` and `collapsed`, which replace others of these names.

    `runs` lists each text's runs (start and length in words, period) by start, then period: maximal stretches of at
    least `least` words in which a group of words stands four times or more in a row. A last repetition may be cut short.
    `collapsed` is the text without repetitions: every run keeps its first period, and the words left are joined by one
    space. Words are what white space (ASCII) parts. Null and empty texts have no runs and collapse to an empty text.
    Rows stay as they are otherwise, repeated ones and those with nulls elsewhere too.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            starts, words = words_of(batch["text"])
            runs = find_runs(starts, words, least)
            dropped = np.zeros(len(words) + 1, np.int64)
            np.add.at(dropped, starts[runs[:, 0]] + runs[:, 1] + runs[:, 3], 1)
            np.add.at(dropped, starts[runs[:, 0]] + runs[:, 1] + runs[:, 2], -1)
            keep = np.cumsum(dropped)[:-1] == 0
            kept = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(keep))[starts], words.filter(pa.array(keep)))
            fields = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1)), pa.int32()), fields)
            text = pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, text], [*batch.schema.names, "runs", "collapsed"])

    return with_columns(docs, work, "runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of `docs(doc_id, text)`: n_runs, the run that repeats most often (start, length, period, and a thousand
    times length by period), and digests of all runs and of the text without repetitions."""
    found = periodic_runs(docs.select("doc_id", "text"))
    # Compared in whole numbers: the first of equal ones stays.
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.reduce("runs", F.try_element_at("runs", F.lit(1)), lambda so_far, run: F.when(more(run, so_far), run).otherwise(so_far))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")),
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
