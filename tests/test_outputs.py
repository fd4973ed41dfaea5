"""Writers, ordering, exactly-once stores, resumable runs and rankings, on small inputs."""

import decimal
import random

import pytest
from pyspark.sql import functions as F

from golden import frames
from nextword.operators.inspect import dropped_tie_rows, duplicate_records
from nextword.operators.scoring import number_rows
from nextword.plans.analysis import model_with_rank, ranked_context, top_next_words
from nextword.plans.steps import ResumableModelBuild, build_model_job
from nextword.plans.stores import CountStore, IngestStore
from nextword.sources.corpus import read_ngram_sequencefile, write_ngram_sequencefile
from nextword.sources.counts import summed_counts
from nextword.sources.model import model_lines_text

A, B, C, D = "אב", "גד", "הו", "זח"


def java_text(x: float) -> str:
    """Java's Double.toString layout for the shortest digits that read back to x."""
    digits = "".join(map(str, decimal.Decimal(repr(abs(x))).as_tuple().digits))
    exp = decimal.Decimal(repr(abs(x))).as_tuple().exponent
    point = len(digits) + exp  # value = 0.<digits> * 10**point
    digits = digits.rstrip("0") or "0"
    sign = "-" if x < 0 else ""
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            return f"{sign}0.{'0' * -point}{digits}"
        return f"{sign}{digits[:point].ljust(point, '0')}.{digits[point:] or '0'}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{point - 1}"


def test_model_text_uses_java_double_layout(spark):
    random.seed(7)
    values = [0.5, 1.2e-4, 1e7, 9999999.5, 0.001, 0.0009999, 1.148, 123456.789, 2.0 / 3]
    values += [random.uniform(0, 2) * 10 ** random.randint(-9, 9) for _ in range(300)]
    df = spark.createDataFrame([(A, B, C, v) for v in values], "w1 string, w2 string, w3 string, prob double")
    got = [r.value for r in model_lines_text(df).collect()]
    assert got == [f"{A} {B} {C}\t{java_text(v)}\t" for v in values]


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_number_rows_positions(spark, parts):
    data = [(random.random(),) for _ in range(2000)]
    numbered = number_rows(spark.createDataFrame(data, "x double").repartition(parts).orderBy("x"))
    rows = numbered.orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, 2001))
    assert [r.x for r in rows] == sorted(x for (x,) in data)


def test_sequencefile_round_trip_keeps_bytes(spark, scratch):
    lines = [f"{A}\t1990\t5\t2\t1", f"{A} \t1990\t5\t2\t1\r", "  \t\t", f"{A}\t1\t2\t3\t4\t5", f"{A}\t1990\t5\t2\t1"]
    df = spark.createDataFrame([(2**40 + i, s) for i, s in enumerate(lines)] + [(1, lines[0])], "rec_id long, line string")
    write_ngram_sequencefile(df, f"{scratch}/seq")
    assert sorted(r.line for r in read_ngram_sequencefile(spark, f"{scratch}/seq").collect()) == sorted(lines + [lines[0]])
    with open(next(p for p in __import__("glob").glob(f"{scratch}/seq/part-*")), "rb") as fh:
        assert b"org.apache.hadoop.io.LongWritable" in fh.read(200)


def test_dropped_tie_rows_against_brute_force(spark):
    lines = [
        f"{A} {B} {C}\t0.5\t", f"{A} {B} {D}\t0.5\t", f"{A} {B} {C}\t0.5\t", f"{A} {B} {C}\t0.5\t",
        f"{A} {B} {D}\t0.25\t", f"{A} {C} {D}\t0.5\t", f"{A} {B} {B}\tNaN\t", f"{A} {B} {A}\tNaN\t",
    ]
    got = sorted((r.w1, r.w2, r.w3, r.prob) for r in dropped_tie_rows(spark.createDataFrame([(s,) for s in lines], "line string")).collect())
    # group (A, B, 0.5) holds C three times and D once: C is kept once, two C copies and D are removed
    assert got == sorted([(A, B, C, 0.5), (A, B, C, 0.5), (A, B, D, 0.5)])


def test_duplicate_records_with_nulls(spark):
    rows = [(1, A, 1990, None, 1, 1), (1, A, 1990, None, 1, 1), (2, A, 1990, 5, 1, 1), (2, A, 1991, 5, 1, 1), (3, B, None, 1, 1, 1)]
    df = spark.createDataFrame(rows, "rec_id long, ngram string, year int, occurrences long, pages long, books long")
    got = sorted((r.rec_id, r.copies, r.identical) for r in duplicate_records({1: df}).collect())
    assert got == [(1, 2, True), (2, 2, False)]


def _count_lines(spark):
    rows = [(1, f"{A}\t10"), (1, f"{B}\t20"), (1, f"{C}\t5"), (1, "@6xrY~\t3"), (2, f"{A} {B}\t4"), (2, f"{B} {C}\t2"),
            (3, f"{A} {B} {C}\t1")]
    return spark.createDataFrame(rows, "order_n int, line string")


def test_count_store_merges_a_delivery_once(spark, scratch):
    store = CountStore(spark, f"{scratch}/store")
    store.init(summed_counts(_count_lines(spark)))
    delivery = spark.createDataFrame(
        [(1, 1, f"{A}\t2010\t7\t1\t1"), (2, 1, f"{A}\t2010\t7\t1\t1"), (3, 1, f"{D}\t2011\t2\t1\t1"),
         (4, 3, f"{A} {B} {C}\t2010\t9\t1\t1"), (5, 1, f"x{A}\t2010\t7\t1\t1")],
        "rec_id long, order_n int, line string",
    )
    assert store.merge(delivery) is True
    assert store.merge(delivery) is False
    got = {(r.order_n, r.ngram): r.cnt for r in store.counts().collect()}
    assert got[(1, A)] == 17 and got[(1, D)] == 2 and got[(1, "@6xrY~")] == 5 and got[(3, f"{A} {B} {C}")] == 10
    first = [tuple(r) for r in store.refresh_model().collect()]
    assert [tuple(r) for r in store.refresh_model().collect()] == first and len(first) == 1


def test_ingest_store_rerun_adds_nothing(spark, scratch):
    store = IngestStore(spark, f"{scratch}/ingest")
    delivery = spark.createDataFrame([(1, 1, f"{A}\t2010\t7\t1\t1"), (2, 1, "bad")], "rec_id long, order_n int, line string")
    assert store.ingest(delivery) and not store.ingest(delivery)
    assert store.records().count() == 1 and store.quarantine().collect()[0].reason == "fields"


def test_resumable_build_refuses_other_parameters_and_resumes(spark, scratch):
    paths = []
    for n, df in zip((1, 2, 3), frames(spark)):
        df.write.parquet(f"{scratch}/g{n}")
        paths.append(f"{scratch}/g{n}")
    full = build_model_job(*[spark.read.parquet(p) for p in paths], f"{scratch}/full")
    ResumableModelBuild(spark, paths, f"{scratch}/run").run(stop_after="unigram_join")
    with pytest.raises(RuntimeError, match="other inputs or parameters"):
        ResumableModelBuild(spark, paths, f"{scratch}/run", c0_mode="tokens").run()
    resumed = ResumableModelBuild(spark, paths, f"{scratch}/run").run()
    assert sorted(tuple(r) for r in resumed.select("pos", "w1", "w2", "w3", "prob").collect()) == sorted(
        tuple(r) for r in full.select("pos", "w1", "w2", "w3", "prob").collect()
    )


def _random_model(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    words = [chr(0x5D0 + i) + chr(0x5D0 + j) for i in range(4) for j in range(4)]
    rows = {(rnd.choice(words[:3]), rnd.choice(words[:4]), rnd.choice(words)): rnd.choice([0.1, 0.2, 0.3, rnd.random()])
            for _ in range(n)}
    return spark.createDataFrame([(*k, v) for k, v in rows.items()], "w1 string, w2 string, w3 string, prob double"), rows


def _brute_ranks(rows):
    ctx = {}
    for (w1, w2, w3), p in rows.items():
        ctx.setdefault((w1, w2), []).append((-p, w3))
    return {(w1, w2, w3): i + 1 for (w1, w2), v in ctx.items() for i, (_, w3) in enumerate(sorted(v))}


def test_ranks_against_brute_force(spark):
    model, rows = _random_model(spark)
    ranks = _brute_ranks(rows)
    got = {(r.w1, r.w2, r.w3): r.rank for r in model_with_rank(model.repartition(5)).collect()}
    assert got == ranks
    top = {(r.w1, r.w2, r.w3): r.rank for r in top_next_words(model.repartition(5), 5).collect()}
    assert top == {k: v for k, v in ranks.items() if v <= 5}
    w1, w2 = next(iter(rows))[:2]
    ctx = {r.w3: r.rank for r in ranked_context(model.where((F.col("w1") == w1) & (F.col("w2") == w2))).collect()}
    assert ctx == {k[2]: v for k, v in ranks.items() if k[:2] == (w1, w2)}
