import math
import re

import pytest
from pyspark.sql import functions as F

from golden import EXPECTED, A, B, C, D, E, SCHEMA, frames
from nextword.operators.counting import corpus_total_both
from nextword.operators.scoring import collapse_ties, number_rows, sort_model, sort_without_ties
from nextword.plans.analysis import c0_mode_rank_changes
from nextword.plans.model import build_model, corpus_counts, model_from_counts
from nextword.plans.steps import build_model_job


def _rows(df):
    return [(r.w1, r.w2, r.w3, r.prob) for r in df.collect()]


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-12)


def test_counts_and_totals(spark):
    g1, g2, g3 = frames(spark)
    uni = {r.ngram: (r.cnt, r.records) for r in corpus_counts(g1, 1).collect()}
    assert uni == {"אב": (10, 2), "גד": (20, 2), "הו": (9, 1),
                   "זח": (9, 1), "טי": (40, 1)}
    tot = corpus_total_both(corpus_counts(g1, 1)).collect()[0]
    assert (tot.c0_records, tot.c0_tokens) == (7, 88)
    tri = {r.ngram: r.cnt for r in corpus_counts(g3, 3).collect()}
    assert len(tri) == 6


@pytest.mark.parametrize("mode,idx", [("records", 3), ("tokens", 4)])
def test_keep_ties_probabilities(spark, mode, idx):
    model = build_model(*frames(spark), c0_mode=mode, collapse=False)
    got = {(r.w1, r.w2, r.w3): r.prob for r in model.collect()}
    assert set(got) == {(e[0], e[1], e[2]) for e in EXPECTED}
    for e in EXPECTED:
        assert _close(got[(e[0], e[1], e[2])], e[idx])


def test_sorted_model_collapses_ties(spark):
    ordered = number_rows(sort_model(build_model(*frames(spark))))
    rows = ordered.orderBy("pos").collect()
    assert [r.pos for r in rows] == [1, 2, 3]
    assert [(r.w1, r.w2, r.w3) for r in rows] == [(e[0], e[1], e[2]) for e in (EXPECTED[0], EXPECTED[1], EXPECTED[3])]


def test_token_total_changes_rank(spark):
    rows = number_rows(sort_model(build_model(*frames(spark), c0_mode="tokens"))).orderBy("pos").collect()
    # with the token total the next word E falls from first to last in its context
    assert [r.w3 for r in rows if r.w1 == EXPECTED[0][0]] == [EXPECTED[1][2], EXPECTED[0][2]]


def test_build_model_job_writes_outputs(spark, scratch):
    out = f"{scratch}/job"
    model = build_model_job(*frames(spark), out)
    assert model.count() == 3
    lines = [r.value for r in spark.read.text(f"{out}/1gram/text").collect()]
    assert "@6xrY~\t7" in lines
    text = [r.value for r in spark.read.text(f"{out}/model_text").collect()]
    assert text[0].endswith("\t1.1480656688817081\t")
    with pytest.raises(Exception):
        build_model_job(*frames(spark), out)


def test_ties_are_removed_in_the_sort(spark):
    rows = [(f"a{i % 3}", f"b{i % 4}", f"c{i:03}", [0.5, 0.25, None, 0.0, -0.0][i % 5]) for i in range(600)]
    model = spark.createDataFrame(rows, "w1 string, w2 string, w3 string, prob double").repartition(5)
    once = sort_without_ties(model)
    want = [tuple(r) for r in sort_model(collapse_ties(model)).collect()]
    assert len(want) == 48 and [tuple(r) for r in once.collect()] == want
    plan = once._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("rangepartitioning") == 1 and "hashpartitioning" not in plan


@pytest.fixture
def shuffling(spark):
    """A session that joins small tables as it does large ones."""
    session = spark.newSession()
    for name in ("autoBroadcastJoinThreshold", "adaptive.autoBroadcastJoinThreshold"):
        session.conf.set(f"spark.sql.{name}", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


def _ran(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_both_pair_lookups_share_one_table(shuffling):
    counts = [(1, f"{w}\t{n}") for w, n in ((A, 10), (B, 20), (C, 5), (D, 0), (E, 7), ("@6xrY~", 3))]
    counts += [(2, f"{w}\t{n}") for w, n in ((f"{A} {B}", 4), (f"{B} {C}", 0), (f"{B} {E}", 2), (f"{C} {D}", 2), (f"{D} {E}", 1))]
    counts += [(3, f"{w}\t1") for w in (f"{A} {B} {C}", f"{A} {B} {E}", f"{B} {C} {D}", f"{C} {D} {E}", f"{E} {A} {B}")]
    model = model_from_counts(shuffling.createDataFrame(counts, "order_n int, line string"))
    plan = _ran(model)
    assert plan.count("SortMergeJoin") == 3 and len(re.findall("ReusedExchange.*c2", plan)) == 1
    # A count of 0 rules out a context, but not a next word.
    assert sorted((r.w1, r.w2, r.w3) for r in model.collect()) == [(A, B, C), (A, B, E)]


def test_best_words_that_change_with_the_total(shuffling, scratch):
    odd = [(90, A, 1990, None, 1, 1), (91, f"{A} {B}", 1990, -4, 1, 1), (92, f"{A} {B} {C}", None, None, 1, 1), (93, "", 1990, 1, 1, 1)]
    records = [f.union(shuffling.createDataFrame(odd, SCHEMA)) for f in frames(shuffling)]
    changes = c0_mode_rank_changes(*records, f"{scratch}/changes")
    plan = _ran(changes)
    assert [tuple(r) for r in changes.collect()] == [(A, B, E, C)]
    # One shuffle for each lookup; the rows of a context then are together.
    assert len(re.findall(r"Exchange hashpartitioning\((?:suffix|context)#\d+, 4\)", plan)) == 4 and "ReusedExchange" in plan
    empty = [f.where("false") for f in records]
    assert c0_mode_rank_changes(*empty, f"{scratch}/none").collect() == []
