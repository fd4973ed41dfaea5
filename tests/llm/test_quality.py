"""Quality scores: held-out accuracy, measures counted by hand, tables against plain sums. Texts are made up."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from nextword.llm import quality
from nextword.llm.quality import MEASURES, fit_additive, measure

ODD = [None, "", " \n ", "|", "a", "A b! a b\na, b $$ 12 B", "é È ß", "same " * 50, "\x00\x01", "中文 中文"]


def test_measures_are_counts():
    for text, row in zip(ODD, measure(pa.array(ODD))):
        text, found = text or "", dict(zip(MEASURES, row))
        words = text.lower().split()
        n, counts, pairs = max(len(words), 1), Counter(words), list(zip(words, words[1:]))
        letters = max(sum(c.isalpha() for c in text), 1)
        assert found["words"] == pytest.approx(np.log(n)) and found["word length"] == letters / n
        assert found["capitals"] == sum("A" <= c <= "Z" for c in text) / letters and found["lines"] == text.count("\n") / n
        assert found["distinct words"] == len(counts) / n and found["distinct pairs"] == len(set(pairs)) / n
        assert found["commonest word"] == max(counts.values(), default=0) / n and found["words said twice"] == sum(a == b for a, b in pairs) / n
    slices = np.vstack([measure(pa.array(ODD)[i : i + 3]) for i in range(0, len(ODD), 3)])
    assert np.array_equal(slices, measure(pa.array(ODD)))


def test_model_learns_an_interaction():
    rng = np.random.default_rng(3)
    x = rng.random((6000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = fit_additive(x[:4000], y[:4000], pairs=2)
    assert (0, 2) in model.pairs and ((model.scores(x[4000:]) >= 0.5) == y[4000:]).mean() > 0.95
    one = x[4000]
    at = [int(np.searchsorted(edges, v, "right")) for edges, v in zip(model.edges, one)]
    total = model.bias + sum(t[i] for t, i in zip(model.tables, at)) + sum(t[at[i], at[j]] for (i, j), t in model.pairs.items())
    assert model.scores(one[None])[0] == pytest.approx(1 / (1 + np.exp(-total)))


def test_quality_on_held_out_documents(spark, data_dir):
    found = quality.documents_by_quality(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    right = {kind: np.mean([r.predicted == kind for r in rows if r.quality == kind]) for kind in (0, 1)}
    assert found.count() == 10_000 and right[1] > 0.99 and right[0] > 0.97


def test_quality_of_odd_texts(spark):
    rng = random.Random(1)
    rows = [*enumerate(ODD), (3, "again"), (None, "no id")] + [(100 + i, " ".join(rng.choices("ab|", k=9))) for i in range(30)]
    docs = spark.createDataFrame([(i, text, 5, "x") for i, text in rows], "doc_id long, text string, Score int, `a.b` string")
    for labels in ([], [(1, 1), (None, 0)], [(i, i % 2) for i in range(120)] + [(2, None), (3, 0), (3, 1), (999, 1)]):
        model = quality.fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        found = quality.score_quality(docs, model)
        assert found.columns == ["doc_id", "text", "a.b", "score"]
        assert len(found.collect()) == len(rows) and all(0 <= r.score <= 1 for r in found.collect())
