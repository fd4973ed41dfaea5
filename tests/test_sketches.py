"""Approximate statistics checked against exact answers computed from the same rows."""

import os

import pytest

from nextword.plans.model import corpus_counts
from nextword.plans.sketches import approx_count_quantiles, approx_distinct_ngrams, approx_top_words


@pytest.fixture(scope="module")
def gram(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return {n: spark.read.parquet(f"{root}/gram{n}_records.parquet") for n in (1, 3)}


def test_distinct_trigrams_within_two_percent(gram):
    exact = corpus_counts(gram[3], 3).count()
    est = approx_distinct_ngrams(gram[3], 3).collect()[0][0]
    assert abs(est - exact) <= 0.02 * exact


def test_count_quantiles_rank_error(gram):
    values = sorted(r.cnt for r in corpus_counts(gram[3], 3).collect())
    n = len(values)
    for r in approx_count_quantiles(gram[3], 3).collect():
        at_or_below = sum(v <= r.value for v in values) / n
        below = sum(v < r.value for v in values) / n
        assert below - 0.01 <= r.q <= at_or_below + 0.01


@pytest.mark.parametrize("parts", [1, 7])
def test_top_words_bounds_hold(spark, gram, parts):
    exact = {r.ngram: r.cnt for r in corpus_counts(gram[1], 1).collect()}
    got = approx_top_words(gram[1].repartition(parts), top=20).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert r.cnt_low <= exact[r.ngram] <= r.cnt_high
    # the true most frequent word has a count far above any error bound here, so it is first
    best = max(exact, key=lambda w: (exact[w], -ord(w[0])))
    assert got[0].ngram == best


def test_top_words_small_input_is_exact(spark):
    rows = [(i, w, 2000, c, 1, 1) for i, (w, c) in enumerate([("אב", 5), ("גד", 3), ("אב", 1), ("xx", 9), ("הו", None)])]
    df = spark.createDataFrame(rows, "rec_id long, ngram string, year int, occurrences long, pages long, books long")
    got = [(r.rank, r.ngram, r.cnt_low, r.cnt_high) for r in approx_top_words(df, top=10).collect()]
    assert got == [(1, "אב", 6, 6), (2, "גד", 3, 3)]
