"""Smoothed probabilities and comparisons of words against plain restatements. All words are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from nextword.plans.backoff import kneser_ney_model, pruned_model
from nextword.plans.usage import best_cuts, usage_change_points


def test_probabilities_of_every_context_sum_to_one(spark, scratch):
    rng = random.Random(4)
    counts = Counter(" ".join(rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=3)) for _ in range(150))
    rows = [*counts.items(), ("a b unseen", 0)]
    table = kneser_ney_model(spark.createDataFrame(rows, "ngram string, cnt long"), scratch).collect()
    prob = {(r.context, r.word): r.prob for r in table}
    backoff = {r.context: r.backoff for r in table}
    words = {g.split()[2] for g in counts}
    assert {w for c, w in prob if c == ""} == words and len(prob) == len(table)

    def of(context, word):
        return prob[context, word] if (context, word) in prob else backoff[context] * of(" ".join(context.split()[1:]), word)

    for context in backoff:
        assert sum(of(context, word) for word in words) == pytest.approx(1)
    # One of them by hand: seen v times, s in all, among k words.
    v, s, k = counts["a a b"], sum(n for g, n in counts.items() if g.startswith("a a ")), sum(g.startswith("a a ") for g in counts)
    assert prob["a a", "b"] == pytest.approx((v - 0.75) / s + 0.75 * k / s * prob["a", "b"])
    behind = {(g.split()[1], g.split()[2]) for g in counts}
    assert prob["", "b"] == pytest.approx(sum(w == "b" for _, w in behind) / len(behind))


def predictions(prob, backoff, words, context):
    """Every word's probability in a context, by backing off where it has no row."""
    if context not in {c for c, _ in prob}:
        return predictions(prob, backoff, words, context.split()[1])
    if context == "":
        return {w: prob[context, w] for w in words}
    shorter = predictions(prob, backoff, words, " ".join(context.split()[1:]))
    return {w: prob.get((context, w), backoff[context] * shorter[w]) for w in words}


def test_pruned_rows_cost_little_by_full_recalculation(spark, scratch):
    rng = random.Random(8)
    counts = Counter(" ".join(rng.choices("abcde", [9, 5, 3, 2, 1], k=3)) for _ in range(400))
    counts.update({f"a e {w}": 3 for w in "abcde"})  # a context that has seen every word
    full = kneser_ney_model(spark.createDataFrame(list(counts.items()), "ngram string, cnt long"), f"{scratch}/full")
    prob = {(r.context, r.word): r.prob for r in full.collect()}
    backoff = {r.context: r.backoff for r in full.collect()}
    words = {w for c, w in prob if c == ""}
    kept = set()
    for context, word in prob:
        if " " not in context:
            kept.add((context, word))
            continue
        before, shorter = predictions(prob, backoff, words, context), predictions(prob, backoff, words, context.split()[1])
        rows = {w for c, w in prob if c == context} - {word}
        weight = (1 - sum(before[w] for w in rows)) / (1 - sum(shorter[w] for w in rows))
        after = {w: before[w] if w in rows else weight * shorter[w] for w in words}
        size = sum(n for g, n in counts.items() if g.startswith(context + " "))
        if size * sum(before[w] * math.log2(before[w] / after[w]) for w in words) >= 1:
            kept.add((context, word))
    pruned = pruned_model(full, f"{scratch}/pruned", least_cost=1).collect()
    assert {(r.context, r.word) for r in pruned} == kept and len(pruned) == len(kept) < len(prob)
    assert all(r.prob == prob[r.context, r.word] for r in pruned)
    left, weights = {(r.context, r.word): r.prob for r in pruned}, {r.context: r.backoff for r in pruned}
    assert any(" " in c and weights[c] != backoff[c] for c in weights)
    for context in backoff:
        assert sum(predictions(left, weights, words, context).values()) == pytest.approx(1)


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def tried_cuts(series, least, price):
    """Every way to cut, the best by cost, number of cuts and their places."""
    def costs(start, cuts):
        tail = sum((x - sum(series[start:]) / len(series[start:])) ** 2 for x in series[start:])
        yield tail, cuts
        for cut in range(start + least, len(series) - least + 1):
            part = series[start:cut]
            here = sum((x - sum(part) / len(part)) ** 2 for x in part)
            yield from ((here + cost, found) for cost, found in costs(cut, (*cuts, cut)))

    whole = next(costs(0, ()))[0]
    return list(min((round((cost / whole if whole else 0) + price * len(cuts), 8), len(cuts), cuts) for cost, cuts in costs(0, ()))[2])


def test_cuts_equal_trying_all():
    rng = random.Random(2)
    for _ in range(150):
        series = [rng.choice([0, 0, 1, 5]) + level for level in rng.choices([0, 3, 8], k=4) for _ in range(rng.randint(1, 5))]
        assert best_cuts(np.array(series, float), 3) == tried_cuts(series, 3, 0.1)


def test_a_word_that_comes_into_use(spark):
    rows = [("אב", year, 10) for year in range(1900, 1940)] + [("גד", year, 30 if year >= 1917 else 1) for year in range(1900, 1940)]
    rows += [("אב", None, 99), ("גד ", 1920, 0), ("xy", 1901, 5), ("הו", 1905, -1)]
    found = usage_change_points(spark.createDataFrame(rows, "ngram string, year int, occurrences long")).collect()
    assert sorted(tuple(r) for r in found) == [
        ("אב", 1917, pytest.approx(10 / 11), pytest.approx(0.25)), ("גד", 1917, pytest.approx(1 / 11), pytest.approx(0.75))
    ]
