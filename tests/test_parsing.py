"""Acceptance filter, strict numbers and line checks on small hand-made rows, odd ones included."""

import pytest
from pyspark.sql import functions as F

from nextword.operators.counting import count_ngrams
from nextword.operators.filtering import filter_valid_ngrams, project_occurrences
from nextword.operators.inspect import validate_count_lines, validate_model_lines
from nextword.plans.delivery import counting_lines, ingest_lines, quarantine_lines
from nextword.sources.corpus import parse_ngram_records
from nextword.sources.counts import read_corpus_total, read_counts_tsv
from nextword.sources.model import read_model_tsv

A, B, C = "אב", "גד", "הו"
TRI = f"{A} {B} {C}"


@pytest.mark.parametrize(
    "ngram,ok",
    [
        (TRI, True),
        (TRI + "  ", True),               # trailing spaces are trimmed
        (" " + TRI, False),               # leading space
        (f"{A}  {B} {C}", False),         # doubled space
        (TRI + "\r", False),              # carriage return
        (f"{A}\t{B} {C}", False),         # tab between words
        (f"{A} {B}", False),              # two words
        (f"{TRI} {A}", False),            # four words
        (f"{A} {B} א", False),            # one-letter word
        (f"{A} {B} הּו", False),           # vowel point
        (f"{A} {B} ab", False),           # Latin
        (f"{A} {B} ג1", False),           # digit
        (f'{A} {B} ג"ד', False),          # quote mark inside a word
        ("", False),
        ("   ", False),
        (f"{A} {B} " + "ש" * 400, True),  # very long word
    ],
)
def test_acceptance_for_order_three(spark, ngram, ok):
    df = spark.createDataFrame([(1, ngram, 2000, 5)], "rec_id long, ngram string, year int, occurrences long")
    assert (filter_valid_ngrams(df, 3).count() == 1) is ok


def test_project_drops_or_fails_on_bad_counts(spark):
    rows = [(TRI, 5), (TRI + " ", 2), (TRI, None), (TRI, -1)]
    df = spark.createDataFrame(rows, "ngram string, occurrences long")
    kept = project_occurrences(df, "drop").collect()
    assert sorted((r.ngram, r.occurrences) for r in kept) == [(TRI, 2), (TRI, 5)]
    with pytest.raises(Exception, match="malformed"):
        project_occurrences(df, "fail").collect()


def test_sum_overflow_raises(spark):
    df = spark.createDataFrame([(A, 2**62), (A, 2**62)], "ngram string, occurrences long")
    with pytest.raises(Exception, match="overflow"):
        count_ngrams(df).collect()


def test_lenient_record_parsing(spark):
    lines = [
        (1, f"{A}\t1990\t5\t2\t1"),
        (2, f"{A}\t+1990\t-5\t 2\t1\r"),      # sign allowed; a space or CR gives NULL
        (3, f"{A}\t19x0\t5"),                 # missing fields are NULL
        (4, f"{A}\t99999999999\t9223372036854775808\t1\t1\textra"),  # beyond 32 / 64 bits
    ]
    got = {r.rec_id: r for r in parse_ngram_records(spark.createDataFrame(lines, "rec_id long, line string")).collect()}
    assert (got[1].year, got[1].occurrences, got[1].pages, got[1].books) == (1990, 5, 2, 1)
    assert (got[2].year, got[2].occurrences, got[2].pages, got[2].books) == (1990, -5, None, None)
    assert (got[3].year, got[3].occurrences, got[3].pages) == (None, 5, None)
    assert (got[4].year, got[4].occurrences, got[4].pages) == (None, None, 1)


def test_delivery_line_reasons(spark):
    rows = [
        (1, 3, f"{TRI}\t2010\t5\t3\t2"),
        (2, 3, f"{TRI}  \t2010\t5\t3\t2"),       # trailing spaces pass and are trimmed
        (3, 3, f"{TRI}\t2010\t5\t3"),            # four fields
        (4, 3, f"{TRI}\t2010\t5\t3\t2\tx"),      # six fields
        (5, 2, f"{TRI}\t2010\t5\t3\t2"),         # three words in the 2-gram corpus
        (6, 3, f"{TRI}\t2010\t5.0\t3\t2"),
        (7, 3, f"{TRI}\t2010\t5\t3\t2\r"),
        (8, 3, f"{TRI}\t20a0\t5\t3\t2"),
        (9, 3, f"{TRI}\t2010\t99999999999999999999\t3\t2"),
        (10, 1, f"{A}\t2010\t٥\t3\t2"),          # Arabic-Indic digit
    ]
    df = spark.createDataFrame(rows, "rec_id long, order_n int, line string")
    valid = {r.rec_id: r for r in ingest_lines(df).collect()}
    assert set(valid) == {1, 2} and valid[2].ngram == TRI
    reasons = {r.rec_id: r.reason for r in quarantine_lines(df).collect()}
    assert reasons == {3: "fields", 4: "fields", 5: "ngram", 6: "number", 7: "number", 8: "number", 9: "number", 10: "number"}
    counting = {r.line.split("\t")[0] for r in counting_lines(df).collect()}
    # counting looks only at fields 1 and 3: rows 3, 4, 7 and 8 count; 5, 6, 9 and 10 do not
    assert len(counting_lines(df).collect()) == 6 and counting == {TRI, TRI + "  "}


def test_count_line_readers(spark):
    rows = [(1, f"{A}\t5"), (1, f"{A}\t7"), (1, "@6xrY~\t10"), (1, "@6xrY~\t2"), (2, "@6xrY~\t99"), (1, "\t3"), (1, "nokey")]
    df = spark.createDataFrame(rows, "order_n int, line string")
    assert read_corpus_total(df).collect()[0].c0 == 12
    got = sorted((r.order_n, r.ngram, r.cnt) for r in read_counts_tsv(df).collect())
    assert got == sorted([(1, "", 3), (1, A, 5), (1, A, 7), (1, "nokey", None)])
    assert read_corpus_total(df.where(F.col("order_n") == 2)).collect()[0].c0 == 0


def test_count_line_validation(spark):
    rows = [
        (1, f"{A}\t5"), (1, "nokey"), (1, f"{A}\t0"), (1, f"{A}\t-4"), (1, f"{A}\t9223372036854775808"),
        (1, "\t3"), (2, "@6xrY~\t4"), (2, f"{A}\t4"), (2, f"{A}  {B}\t4"), (1, "@6xrY~\t4"), (3, f"{TRI}\t1"),
    ]
    got = sorted((r.order_n, r.line, r.reason) for r in validate_count_lines(spark.createDataFrame(rows, "order_n int, line string")).collect())
    assert got == sorted([
        (1, "nokey", "no_tab"), (1, f"{A}\t0", "count"), (1, f"{A}\t-4", "count"),
        (1, f"{A}\t9223372036854775808", "count"), (1, "\t3", "empty_key"), (2, "@6xrY~\t4", "total_misplaced"),
        (2, f"{A}\t4", "words"), (2, f"{A}  {B}\t4", "words"),
    ])


def test_model_line_validation_and_reading(spark):
    rows = [
        f"{TRI}\t0.5\t", f"{TRI}\t1.2E-4\t", f"{TRI}\t0.5", f"{TRI}\t0.5\tx", f"{A} {B}\t0.5\t",
        f"{TRI}\tInfinity\t", f"{TRI}\tNaN\t", f"{TRI}\tabc\t", f"{TRI}\t1E400\t",
    ]
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    got = {r.line: r.reason for r in validate_model_lines(df).collect()}
    assert got == {
        f"{TRI}\t0.5": "fields", f"{TRI}\t0.5\tx": "fields", f"{A} {B}\t0.5\t": "words",
        f"{TRI}\tInfinity\t": "prob", f"{TRI}\tNaN\t": "prob", f"{TRI}\tabc\t": "prob", f"{TRI}\t1E400\t": "prob",
    }
    read = read_model_tsv(df).collect()
    assert len(read) == len(rows)
    assert [r.prob for r in read][:2] == [0.5, 1.2e-4]
    assert read[4].w1 is None and read[7].prob is None


def test_counting_fail_mode_stops_on_bad_count(spark):
    rows = [(1, 1, f"{A}\t2010\t5\t1\t1"), (2, 1, f"{A}\t2010\tx\t1\t1"), (3, 1, f"x{A}\t2010\tx\t1\t1")]
    df = spark.createDataFrame(rows, "rec_id long, order_n int, line string")
    assert [r.occurrences for r in counting_lines(df).collect()] == [5]
    with pytest.raises(Exception, match="malformed count"):
        counting_lines(df, on_malformed="fail").collect()
