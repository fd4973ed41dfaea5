"""Saved files with odd lines, and deliveries that overlap; the rows are made up for the tests."""

import math

import pytest

from nextword.operators.inspect import dropped_tie_rows, incomplete_trigrams
from nextword.plans import workspace
from nextword.plans.analysis import context_entropy, word_pair_association, yearly_counts
from nextword.plans.stores import CountStore, IngestStore
from nextword.schemas import DOCUMENT_SCHEMA
from nextword.jobs.tables import table
from nextword.sources.components import read_components_tsv, write_components_tsv


def test_component_keys_keep_carriage_returns(spark, scratch):
    rows = spark.createDataFrame([("a b c\r", "n3", 4)], "ngram string, role string, value long")
    write_components_tsv(rows, f"{scratch}/x")
    assert [tuple(r) for r in read_components_tsv(spark, [f"{scratch}/x"]).collect()] == [("a b c\r", "n3", 4)]


def test_a_key_with_an_unreadable_count_is_not_missing(spark):
    lines = [(3, "a b c\t1"), (1, "b\tx"), (2, "a b\t1"), (2, "b c\t1")]
    found = incomplete_trigrams(spark.createDataFrame(lines, "order_n int, line string")).collect()
    assert [tuple(r) for r in found] == [("a b c", False, True, False, False)]


def test_a_single_line_without_three_words_is_no_tie(spark):
    lines = [("a b\t0.5\t",), ("a b c\t0.5\t",), ("a b d\t0.5\t",), ("a b c\t0.5\t",)]
    found = dropped_tie_rows(spark.createDataFrame(lines, "line string"))
    assert sorted(r.w3 for r in found.collect()) == ["c", "d"]


def test_a_missing_column_is_an_error(spark, scratch):
    spark.createDataFrame([(1,)], "doc_id long").write.parquet(f"{scratch}/documents.parquet")
    assert "text" in DOCUMENT_SCHEMA.names
    with pytest.raises(ValueError, match="no column text"):
        table(spark, scratch, "documents")


DELIVERY = "rec_id long, order_n int, line string"


def _delivery(spark, n):
    return spark.createDataFrame([(n, 1, f"אב\t2010\t{n}\t1\t1")], DELIVERY)


def _overlap(monkeypatch, other):
    """Let `other` run just before the first commit."""
    commit, waiting = workspace.commit_after, [other]

    def late(*args):
        if waiting:
            waiting.pop()()
        return commit(*args)

    monkeypatch.setattr(workspace, "commit_after", late)


def test_overlapping_merges_both_count(spark, scratch, monkeypatch):
    store = CountStore(spark, scratch)
    store.init(spark.createDataFrame([(1, "אב", 10)], "order_n int, ngram string, cnt long"))
    _overlap(monkeypatch, lambda: CountStore(spark, scratch).merge(_delivery(spark, 7)))
    assert store.merge(_delivery(spark, 5))
    assert {r.ngram: r.cnt for r in store.counts().collect()}["אב"] == 22
    assert len(store.state()["deliveries"]) == 2


def test_overlapping_ingests_both_stay(spark, scratch, monkeypatch):
    store = IngestStore(spark, scratch)
    _overlap(monkeypatch, lambda: IngestStore(spark, scratch).ingest(_delivery(spark, 7)))
    assert store.ingest(_delivery(spark, 5))
    assert sorted(r.rec_id for r in store.records().collect()) == [5, 7]


def test_decades_entropy_and_association(spark):
    records = [("אב ", 1999, 2), ("אב", 1990, 3), ("אב", 2000, 1), ("אב", None, 9), ("אב", 2001, -1), ("x", 2000, 5)]
    found = yearly_counts({1: spark.createDataFrame(records, "ngram string, year int, occurrences long")})
    assert sorted(tuple(r) for r in found.collect()) == [(1, "אב", 1990, 5), (1, "אב", 2000, 1)]

    model = [("a", "b", "x", 0.2), ("a", "b", "y", 0.2), ("a", "c", "x", 3.0), ("a", "d", "x", 0.0)]
    found = context_entropy(spark.createDataFrame(model, "w1 string, w2 string, w3 string, prob double"))
    assert {r.w2: r.entropy for r in found.collect()} == {"b": pytest.approx(1.0), "c": pytest.approx(0.0), "d": None}

    pairs = [("a b", 2), ("c d", 1), ("c e", 1), ("f g", 0)]
    found = {r.w1 + r.w2: r.npmi for r in word_pair_association(spark.createDataFrame(pairs, "ngram string, cnt long")).collect()}
    assert found == {"ab": pytest.approx(1.0), "cd": pytest.approx(math.log(2) / math.log(4)), "ce": pytest.approx(0.5)}
