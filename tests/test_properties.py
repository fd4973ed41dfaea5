"""The whole model against a plain-Python restatement of the rules, on generated corpora, and
independence from the input's partitioning."""

import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nextword.plans.model import build_model
from nextword.plans.steps import ResumableModelBuild

LETTERS = ["אב", "גד", "הו", "זח"]
JUNK = ["ab", "א", "אב ", " אב", "אב\r"]
SCHEMA = "rec_id long, ngram string, year int, occurrences long, pages long, books long"


def ngram_strategy(n):
    word = st.sampled_from(LETTERS)
    good = st.lists(word, min_size=n, max_size=n).map(" ".join)
    return st.one_of(good, good.map(lambda s: s + " "), st.sampled_from(JUNK))


def records(n):
    occ = st.one_of(st.integers(0, 50), st.none(), st.just(-1))
    return st.lists(st.tuples(ngram_strategy(n), st.integers(1990, 1995), occ), max_size=25)


def accepted(g, n):
    words = g.rstrip(" ").split(" ")
    return len(words) == n and all(len(w) >= 2 and all("א" <= ch <= "ת" for ch in w) for w in words)


def brute_force(g1, g2, g3, c0_mode="records"):
    counts, recs = [{}, {}, {}], 0
    for n, rows in ((1, g1), (2, g2), (3, g3)):
        for g, _, occ in rows:
            if accepted(g, n) and occ is not None and occ >= 0:
                key = g.rstrip(" ")
                counts[n - 1][key] = counts[n - 1].get(key, 0) + occ
                recs += n == 1
    c0 = recs if c0_mode == "records" else sum(counts[0].values())

    def k(x):
        return (math.log10(x + 1) + 1) / (math.log10(x + 1) + 2)

    out = {}
    for tri, n3 in counts[2].items():
        w1, w2, w3 = tri.split(" ")
        c1, n1 = counts[0].get(w2), counts[0].get(w3)
        c2, n2 = counts[1].get(f"{w1} {w2}"), counts[1].get(f"{w2} {w3}")
        if None in (c1, n1, c2, n2) or c0 <= 0 or c1 <= 0 or c2 <= 0:
            continue
        k2, k3 = k(n2), k(n3)
        out[(w1, w2, w3)] = k3 * n3 / c2 + (1 - k3) * k2 * n2 / c1 + (1 - k3) * (1 - k2) * n1 / c0
    return out


def frame(spark, rows, parts):
    data = [(i, g, y, o, 1, 1) for i, (g, y, o) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA).repartition(parts)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(records(1), records(2), records(3), st.sampled_from(["records", "tokens"]), st.integers(1, 4))
def test_model_equals_brute_force(spark, g1, g2, g3, mode, parts):
    model = build_model(frame(spark, g1, parts), frame(spark, g2, parts), frame(spark, g3, parts), c0_mode=mode, collapse=False)
    got = {(r.w1, r.w2, r.w3): r.prob for r in model.collect()}
    want = brute_force(g1, g2, g3, mode)
    assert got.keys() == want.keys()
    for key, p in want.items():
        assert math.isclose(got[key], p, rel_tol=1e-12)


def test_resume_ignores_a_half_written_step(spark, scratch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    paths = [f"{root}/gram{n}_records.parquet" for n in (1, 2, 3)]
    run = f"{scratch}/run"
    ResumableModelBuild(spark, paths, run).run(stop_after="bigram_count")
    # a step stopped half-way leaves an attempt folder without a completion marker
    spark.createDataFrame([("junk", 1)], "ngram string, cnt long").write.parquet(f"{run}/trigram_count/attempt-stale/out")
    resumed = ResumableModelBuild(spark, paths, run).run()
    fresh = ResumableModelBuild(spark, paths, f"{scratch}/fresh").run()
    cols = ["pos", "w1", "w2", "w3", "prob"]
    assert sorted(map(tuple, resumed.select(*cols).collect())) == sorted(map(tuple, fresh.select(*cols).collect()))
