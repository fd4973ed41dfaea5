"""Quality scores by a generalised additive model with pairwise interactions.

A text is measured by a few numbers, each put into one of some tens of bins. The model holds a lookup table per measure
and one per chosen pair of measures; the sum of a text's entries is the logit of its score, so a score can be read
entry by entry. Tables are learned by cyclic boosting (Lou, Caruana, Gehrke and Hooker, 2013): round after
round each measure in turn gets a shallow tree on what is still unexplained, at a low rate. Then the pairs that explain
most of the rest get tables in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.jobs.tables import table_path
from nextword.llm.shared import text_batches, with_columns, word_codes

# Bytes by kind. A letter of several bytes counts once, by its first.
SPACE, UPPER, LOWER, DIGIT, MARK, SYMBOL, LINE = range(1, 8)
KINDS = np.zeros(256, np.uint8)
KINDS[33:127] = SYMBOL
KINDS[[9, 11, 12, 13, 32]] = SPACE
KINDS[10] = LINE
KINDS[ord("A") : ord("Z") + 1] = UPPER
KINDS[ord("a") : ord("z") + 1] = KINDS[0xC0:] = LOWER
KINDS[ord("0") : ord("9") + 1] = DIGIT
KINDS[[ord(c) for c in ".,;:!?'\"-()"]] = MARK

MEASURES = """words, word length, capitals, digits, sentence marks, symbols, lines, distinct words, distinct pairs,
commonest word, words said twice""".replace("\n", " ").split(", ")


def measure(texts: pa.Array) -> np.ndarray:
    """One row per text, one column per entry of MEASURES. Most are shares of the text's words or characters."""
    n = len(texts)
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    kinds = KINDS[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]]
    count = lambda kind: np.diff(np.searchsorted(np.flatnonzero(kinds == kind), ends - ends[0]))
    capital, letter, digit, mark, symbol, line = map(count, (UPPER, LOWER, DIGIT, MARK, SYMBOL, LINE))

    starts, codes, hashes = word_codes(texts)
    text, codes, size = np.repeat(np.arange(n), np.diff(starts)), codes.astype(np.int64), len(hashes)
    word, times = np.unique(text * size + codes, return_counts=True)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, word // max(size, 1), times)
    first = np.flatnonzero(text[1:] == text[:-1])  # of two words that follow each other
    pair = np.sort((text[first] * size + codes[first]) * size + codes[first + 1])
    pair = pair[np.diff(pair, prepend=-1) > 0]
    twice = text[first[codes[first] == codes[first + 1]]]

    per_text = lambda of: np.bincount(of, minlength=n)
    words, letters = np.maximum(np.diff(starts), 1), np.maximum(capital + letter, 1)
    signs = letters + digit + mark + symbol
    distinct = per_text(word // max(size, 1)), per_text(pair // max(size * size, 1))
    shares = [letters / words, capital / letters, digit / signs, mark / words, symbol / signs, line / words]
    return np.column_stack([np.log(words), *shares, *(x / words for x in (*distinct, most, per_text(twice)))])


@dataclass
class AdditiveModel:
    """`edges` part each measure into bins; `tables` hold a value per bin, `pairs` one per pair of bins."""

    bias: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, x.T)]

    def logits(self, bins: list[np.ndarray], n: int) -> np.ndarray:
        total = np.full(n, self.bias)
        for table, at in zip(self.tables, bins):
            total += table[at]
        for (i, j), table in self.pairs.items():
            total += table[bins[i], bins[j]]
        return total

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(self.bins(x), len(x)), -30, 30)))


SMOOTH = 2.0  # weight that pulls a leaf towards zero


def _leaf(error: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The step that lowers the logistic loss most, by the sums of errors and weights."""
    return error / (weight + SMOOTH)


def _tree(error: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """A value per bin: bins are cut into up to `leaves` ranges, each time where it helps most."""
    cuts = [0, len(error)]
    e, w = np.append(0, np.cumsum(error)), np.append(0, np.cumsum(weight))
    gain = lambda a, b: (e[b] - e[a]) * _leaf(e[b] - e[a], w[b] - w[a])
    for _ in range(leaves - 1):
        best = (1e-9, 0)
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                middle = np.arange(a + 1, b)
                gains = gain(a, middle) + gain(middle, b) - gain(a, b)
                best = max(best, (gains.max(), int(middle[gains.argmax()])))
        if not best[1]:
            break
        cuts = sorted([*cuts, best[1]])
    cuts = np.array(cuts)
    return np.repeat(_leaf(np.diff(e[cuts]), np.diff(w[cuts])), np.diff(cuts))


def _quarters(error: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts each of two measures once: how much it helps, and a value per pair of bins."""
    e, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (error, weight))
    sums = lambda s: np.array([s[1:-1, 1:-1], s[1:-1, -1:] - s[1:-1, 1:-1], s[-1:, 1:-1] - s[1:-1, 1:-1], s[-1, -1] - s[1:-1, -1:] - s[-1:, 1:-1] + s[1:-1, 1:-1]])
    if min(error.shape) < 2:
        return 0.0, np.zeros_like(error)
    e, w = sums(e), sums(w)
    gains = (e * _leaf(e, w)).sum(0)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    value = np.empty_like(error)
    low, high = slice(None, i + 1), slice(i + 1, None)
    left, right = slice(None, j + 1), slice(j + 1, None)
    for part, leaf in zip(((low, left), (low, right), (high, left), (high, right)), _leaf(e[:, i, j], w[:, i, j])):
        value[part] = leaf
    return float(gains[i, j]), value


def fit_additive(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 150, rate: float = 0.1, leaves: int = 3, pairs: int = 8) -> AdditiveModel:
    """Learn from measures `x` and labels `y` (0 or 1). Bins hold about equally many rows; `pairs` pairs get tables."""
    model = AdditiveModel(float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))))
    if not 0 < y.sum() < len(y):
        return model
    model.edges = [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in x.T]
    sizes, at = [len(edges) + 1 for edges in model.edges], model.bins(x)
    model.tables = [np.zeros(size) for size in sizes]
    logit = np.full(len(y), model.bias)

    def grid(key: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Errors and weights of the rows so far, summed by the bins of one or two measures."""
        p = 1 / (1 + np.exp(-logit))
        shape = [sizes[i] for i in key]
        flat = np.ravel_multi_index([at[i] for i in key], shape)
        return tuple(np.bincount(flat, v, minlength=np.prod(shape)).reshape(shape) for v in (y - p, p * (1 - p)))

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            step = rate * _tree(*grid((i,)), leaves)
            table += step
            logit += step[at[i]]
    helps = {key: _quarters(*grid(key))[0] for key in combinations(range(len(sizes)), 2)}
    model.pairs = {key: np.zeros([sizes[i] for i in key]) for key in sorted(helps, key=helps.get, reverse=True)[:pairs]}
    for _ in range(rounds // 2):
        for (i, j), table in model.pairs.items():
            step = rate * _quarters(*grid((i, j)))[1]
            table += step
            logit += step[at[i], at[j]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> AdditiveModel:
    """Train on `docs(doc_id, text)` and `labels(doc_id, quality)`.

    About `most` labelled texts at most are used, chosen by a hash of their ids. Null ids, null labels and labels without
    a text teach nothing; of several labels of a text the highest counts. Without labels of both kinds every text gets
    the same score."""
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = int(1_000_000 * min(1.0, most / max(labels.count(), 1)))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)) < share)
    # The chosen labels are few, `most` or so.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], pa.array(list(measure(batch["text"])))], ["doc_id", "quality", "x"])

    rows = texts.mapInArrow(work, "doc_id long, quality int, x array<double>").toArrow().sort_by("doc_id")
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(MEASURES))
    return fit_additive(x, (rows["quality"].to_numpy() == 1).astype(float))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """`docs(text)` with `score` (0 to 1, higher: good text is likelier), which replaces a column of that name. Null
    texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of a fixed size

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.scores(measure(batch["text"])))], [*batch.schema.names, "score"])

    return with_columns(docs, work, "score double")


def documents_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, by a model that never saw the labels of the held-out third."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "quality")
    scored = score_quality(docs, fit_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
