"""Fitted weights against a fine grid of weights, on words and counts made up for the tests."""

import math
import random
from collections import Counter

import pytest

from nextword.plans.interpolation import fitted_interpolation


def test_weights_are_the_best_and_shares_are_right(spark, scratch):
    rng = random.Random(3)
    words = ["אב", "גד", "הו", "זח", "טי"]
    draw = lambda n: " ".join(rng.choices(words, [9, 5, 3, 2, 1], k=n))
    grams = {n: [(draw(n), rng.choice([1950, 1990, 1991, 2000, None]), rng.choice([0, 1, 3, 40])) for _ in range(size)] for n, size in ((1, 40), (2, 60), (3, 200))}
    grams[3] += [("אב אב כל", 2000, 7), ("כל כל אב", 1980, 5_000_000), ("אב xy גד", 1980, 5), ("אב גד הו", 1980, -1)]
    frames = [spark.createDataFrame(grams[n], "ngram string, year int, occurrences long") for n in (1, 2, 3)]
    table = {(r.w1, r.w2, r.w3): r for r in fitted_interpolation(*frames, scratch).collect()}

    early, late = {n: Counter() for n in grams}, Counter()
    for n, rows in grams.items():
        for gram, year, times in rows:
            if year and times > 0 and "x" not in gram:
                (early[n] if year <= 1990 else late if n == 3 else Counter())[tuple(gram.split())] += times
    share = lambda g: early[len(g)][g] / (sum(v for k, v in early[len(g)].items() if k[:-1] == g[:-1]) or 1)
    size = lambda g: sum(v for k, v in early[3].items() if k[:2] == g[:2])
    assert set(table) == set(early[3])
    for gram, row in table.items():
        assert row.digits == len(str(size(gram)))
        assert row.prob == pytest.approx(row.a3 * share(gram) + row.a2 * share(gram[1:]) + row.a1 * share(gram[2:]))

    groups = {row.digits: (row.a3, row.a2, row.a1) for row in table.values()}
    assert groups[7] == pytest.approx((1 / 3,) * 3) and len(groups) > 2
    for digits, weights in groups.items():
        held = [(n, share(g), share(g[1:]), share(g[2:])) for g, n in late.items() if size(g) and len(str(size(g))) == digits and share(g[2:])]
        if not held:
            continue
        mean = lambda a: sum(n * math.log(max(a[0] * x + a[1] * y + a[2] * z, 1e-300)) for n, x, y, z in held) / sum(h[0] for h in held)
        assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
        assert mean(weights) >= max(mean((i / 50, j / 50, (50 - i - j) / 50)) for i in range(51) for j in range(51 - i)) - 1e-5


def test_corpora_without_records(spark, scratch):
    empty = spark.createDataFrame([], "ngram string, year int, occurrences long")
    assert fitted_interpolation(empty, empty, empty, scratch).isEmpty()
