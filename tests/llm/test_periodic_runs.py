"""Runs against comparing all pairs of positions; all texts are made up for the tests."""

import random
import re
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pyarrow as pa

from nextword.llm.periodic_runs import find_runs, periodic_runs, run_report, words_of


def brute_force(words, least=6):
    """Every period at every position; a stretch keeps its smallest."""
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 4 * period):
                runs.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in runs.items())


def made_up_texts(n, seed=5):
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        words = []
        for _ in range(rng.randint(0, 6)):
            alphabet = "abcdefghijklmnop"[: rng.choice([1, 2, 3, 16])]
            unit = rng.choices(alphabet, k=rng.choice([1, 2, 3, 4, 5, 7, 8, 13, 16, 31, 40]))
            if rng.random() < 0.3:
                unit = (unit[: 1 + len(unit) // 5] * 6)[: len(unit)]  # a period with a small period inside
            words += (unit * 7)[: rng.randint(1, 7 * len(unit))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts


def test_runs_equal_brute_force():
    texts = made_up_texts(1500)
    found = find_runs(*words_of(pa.array(texts)), 6).tolist()
    assert found == [[i, *run] for i, text in enumerate(texts) for run in brute_force(text.split())]


def test_one_long_text_and_none():
    words = ["x"] * 50_000 + [str(i) for i in range(3_000)] * 5 + ["y", "z"] * 9
    found = find_runs(*words_of(pa.array([" ".join(words), None])), 6).tolist()
    assert found == [[0, 0, 50_000, 1], [0, 50_000, 15_000, 3_000], [0, 65_000, 18, 2]]
    assert find_runs(*words_of(pa.array([], pa.string())), 6).shape == (0, 4)
    assert np.array_equal(words_of(pa.array([" a\x1cb  c\x0b", "", None, "\xa0"]))[0], [0, 2, 2, 2, 3])


def test_report_of_runs(spark):
    odd = [None, "", " \n", "one", "a a a a a a", "a a a a a", "b c " * 4 + "b", "x\x85y " * 9, "a b c a b c a b c a b c d d d d d d d d"]
    rows = list(enumerate(odd + made_up_texts(40, 6))) + [(3, "one"), (None, "no id " * 5)]
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in rows], "doc_id long, text string, runs int, `a.b` string")
    hexed = lambda text: sha256(text.encode()).hexdigest()
    expected = []
    for i, text in rows:
        words = [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]
        runs = brute_force(words)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        dropped = {x for s, n, p in runs for x in range(s + p, s + n)}
        kept = " ".join(w for x, w in enumerate(words) if x not in dropped)
        milli = best and 1000 * best[1] // best[2]
        expected.append((i, len(runs), *(best or (None,) * 3), milli, hexed("".join("%d,%d,%d\n" % r for r in runs)), hexed(kept)))
    key = lambda row: (row[0] is None, row[0] or 0)
    assert sorted(map(tuple, run_report(docs).collect()), key=key) == sorted(expected, key=key)
    assert periodic_runs(docs).columns == ["doc_id", "text", "a.b", "runs", "collapsed"]
    assert run_report(docs.limit(0)).count() == 0
