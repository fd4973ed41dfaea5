"""Toxicity scores from confirmed toxic examples and unlabelled text.

The classifier is linear over the presence of hashed words and is trained by non-negative
positive-unlabelled learning (Kiryo et al., 2017): unlabelled text stands in for the negative class, and
the share of toxic texts in it, the class prior, corrects the risk. Where the corrected negative risk
would turn negative, the step goes the other way, which keeps the model from overfitting the positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.jobs.tables import table_path
from nextword.llm.shared import mix, text_batches, with_columns, word_codes

FEATURES = 1 << 18
PUNCTUATION = ".,;:!?\"'()[]{}<>*_-"


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words of each text: the text's number and the feature, both sorted."""
    starts, codes, hashes = word_codes(texts, PUNCTUATION)
    text = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(starts))
    feature = (hashes % np.uint64(FEATURES)).astype(np.int64)
    pairs = np.sort(text * FEATURES + feature[codes])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs // FEATURES, pairs % FEATURES


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        text, feature = _features(batch["text"])
        ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(feature.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([batch["positive"], batch["drawn"], lists], ["positive", "drawn", "features"])


def _scores(weights: np.ndarray, text: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(text, weights[feature], minlength=n) + weights[-1]


def _one_of_copies(rows: list[np.ndarray]) -> list[np.ndarray]:
    """One text of each group of near copies, told by the four features that hash lowest: a text copied a
    hundred times would otherwise make its own words look telling."""
    first = {tuple(np.sort(mix(row.astype(np.uint64)))[:4].tolist()): row for row in reversed(rows)}
    return list(first.values())


def train_nnpu(
    positive: list[np.ndarray],
    unlabelled: list[np.ndarray],
    prior: float,
    epochs: int = 30,
    rate: float = 0.3,
    decay: float = 1e-4,
    seed: int = 7,
) -> np.ndarray:
    """Weights of the features, the bias last: logistic loss, gradient steps with momentum.

    Only features whose frequency among the positives differs from that in the unlabelled texts by over four
    standard errors are used; the many rare words of a corpus would let the model learn the examples by
    heart. Features are scaled by their spread, so that a rare telling word moves as fast as a frequent one.
    Each step takes a share of either set. In the end the bias is set so that of the unlabelled texts as large a share
    as the prior is called toxic: the risk alone ranks texts well but is shy of calling them toxic."""
    corpus, positive, unlabelled = unlabelled, _one_of_copies(positive), _one_of_copies(unlabelled)
    rng = np.random.default_rng(seed)
    weights = np.zeros(FEATURES + 1)
    weights[-1] = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
    if not positive or not unlabelled:
        return weights
    found = np.bincount(np.concatenate(unlabelled), minlength=FEATURES + 1) / len(unlabelled)
    scale = 1 / np.sqrt(found * (1 - found) + 0.002)
    seen = np.bincount(np.concatenate(positive), minlength=FEATURES + 1) / len(positive)
    scale[abs(seen - found) < 4 * np.sqrt((found * (1 - found) + 1 / len(positive)) / len(positive))] = 0
    positive, unlabelled = ([row[scale[row] > 0] for row in rows] for rows in (positive, unlabelled))
    scale[-1] = 1.0
    pace = np.zeros_like(weights)
    steps = max(1, min(len(positive), len(unlabelled)) // 500)

    def risk(rows: list[np.ndarray], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text the loss of calling it clean; the gradient of their mean, and that of the mean value."""
        text = np.repeat(np.arange(len(chosen)), [len(rows[i]) for i in chosen])
        feature = np.concatenate([rows[i] for i in chosen]).astype(np.int64)
        value = np.clip(_scores(weights, text, feature, len(chosen)), -30, 30)
        high = 1 / (1 + np.exp(-value))
        of_loss = np.bincount(feature, high[text], minlength=FEATURES + 1)
        of_value = np.bincount(feature, minlength=FEATURES + 1).astype(float)
        of_loss[-1], of_value[-1] = high.sum(), len(chosen)
        return np.log1p(np.exp(value)).mean(), of_loss / len(chosen), of_value / len(chosen)

    for _ in range(epochs):
        order = [np.array_split(rng.permutation(len(rows)), steps) for rows in (positive, unlabelled)]
        for p, u in zip(*order):
            p_loss, p_gradient, p_value = risk(positive, p)
            u_loss, u_gradient, _ = risk(unlabelled, u)
            if u_loss - prior * p_loss >= 0:
                gradient = u_gradient - prior * p_value  # the positives' own loss has the gradient p_gradient - p_value
            else:
                gradient = prior * p_gradient - u_gradient
            pace = 0.9 * pace - rate * 0.1 * scale * (gradient + decay * weights)
            weights += scale * pace
    values = np.array([weights[row].sum() for row in corpus])
    clean = np.quantile(values, 1 - prior, method="lower")  # texts that tie with this one are clean too
    weights[-1] = -clean - 1e-3 * max(1.0, abs(clean))
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 12_000) -> np.ndarray:
    """Train on `docs(doc_id, text)` and `labels(doc_id, toxic)`.

    Of the toxic examples and of the unlabelled texts, at most about `most` each are used, chosen by a
    hash of their ids; the class prior comes from all labels. Every text counts as unlabelled here, whether
    or not it has a label. Null ids, null labels and labels without a text teach nothing. Without toxic
    examples every text is scored as clean.
    """
    labels = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known, toxic = labels.agg(F.count("*"), F.coalesce(F.sum(F.when(F.col("toxic") == 1, 1)), F.lit(0))).first()
    if not toxic:
        return train_nnpu([], [], 0.0)
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    number = texts.count()
    share = lambda n: F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most / max(n, 1)))
    positive = labels.where((F.col("toxic") == 1) & share(toxic)).select("doc_id", F.lit(True).alias("positive"))
    # The ids are few, `most` or so. The unlabelled texts are drawn from all, or the prior would not hold for them.
    sample = texts.join(F.broadcast(positive), "doc_id", "left").select(F.coalesce("positive", F.lit(False)).alias("positive"), share(number).alias("drawn"), "text")
    rows = sample.where("positive OR drawn").mapInArrow(_feature_rows, "positive boolean, drawn boolean, features array<int>").toArrow()
    features = rows["features"].combine_chunks()
    values, ends = features.values.to_numpy(), features.offsets.to_numpy()
    chosen = lambda flag: [values[ends[i] : ends[i + 1]] for i in np.flatnonzero(rows[flag].to_numpy())]
    return train_nnpu(chosen("positive"), chosen("drawn"), toxic / known)


def score_toxicity(docs: DataFrame, weights: np.ndarray, column: str = "score") -> DataFrame:
    """`docs` with the score in `column` (0 to 1, higher: toxic is likelier), which replaces one of that name. Null and
    empty texts get the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))  # of a fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value.astype(np.float64)
        for batch in text_batches(batches):
            text, feature = _features(batch["text"])
            value = np.clip(_scores(w, text, feature, batch.num_rows), -700, 700)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-value)))], [*batch.schema.names, column])

    return with_columns(docs, score, f"`{column}` double")


def held_out() -> F.Column:
    """Whether a document's label is kept back for testing: a fifth of them, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that never saw the labels of the held-out fifth."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "toxic")
    weights = fit_toxicity(docs, labels.where(~held_out()))
    scored = score_toxicity(docs, weights).drop("text")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
