"""One small corpus gives one model, whether it comes as a table, as SequenceFiles or as saved count lines."""

from pathlib import Path

import pytest

from golden import EXPECTED, A, B, C, frames
from nextword.__main__ import main
from nextword.operators.scoring import read_numbered
from nextword.plans.steps import min_count_model_job
from nextword.sources.corpus import read_ngram_sequencefile, write_ngram_sequencefile

# Of two next words with one score, the smaller stays.
ROWS = [(i + 1, *row[:3], pytest.approx(row[3])) for i, row in enumerate([EXPECTED[0], EXPECTED[1], EXPECTED[3]])]


def _rows(spark, folder):
    found = read_numbered(spark, f"{folder}/model").select("pos", "w1", "w2", "w3", "prob")
    return [tuple(r) for r in found.orderBy("pos").collect()]


def test_command_builds_from_corpora_and_from_their_counts(spark, scratch):
    for n, frame in enumerate(frames(spark), 1):
        lines = frame.selectExpr("rec_id", "concat_ws('\t', ngram, year, occurrences, pages, books) AS line")
        # Made-up lines that can't be counted: no third field, a signed number, no field at all.
        odd = spark.createDataFrame([(97, f"{A}\t1990"), (98, f"{A}\t1990\t+4\t1\t1"), (99, "")], "rec_id long, line string")
        write_ngram_sequencefile(lines.union(odd), f"{scratch}/corpus-{n}")
    main(["corpora", *(f"{scratch}/corpus-{n}" for n in (1, 2, 3)), f"{scratch}/first"])
    assert _rows(spark, f"{scratch}/first") == ROWS

    saved = [f"{scratch}/first/{n}gram/text" for n in (1, 2, 3)]
    main(["counts", *saved, f"{scratch}/second"])
    assert _rows(spark, f"{scratch}/second") == ROWS
    with pytest.raises(FileExistsError):
        main(["counts", *saved, f"{scratch}/second"])


def test_rare_trigrams_are_left_out(spark, scratch):
    # The trigrams' counts are 1, 1, 1, 2, 3 and 3.
    found = min_count_model_job(*frames(spark), f"{scratch}/high", quantile=0.9).collect()
    assert [(r.pos, r.w1, r.w2, r.w3, r.prob, r.min_count) for r in found] == [(1, A, B, C, pytest.approx(EXPECTED[1][3]), 3)]
    empty = [frame.where("false") for frame in frames(spark)]
    assert min_count_model_job(*empty, f"{scratch}/none").collect() == []


def test_sequencefiles_are_compressed(spark, scratch):
    lines = spark.range(5000).selectExpr("id AS rec_id", f"'{A}\t1990\t4\t1\t1' AS line")
    write_ngram_sequencefile(lines, f"{scratch}/corpus")
    assert sum(f.stat().st_size for f in Path(f"{scratch}/corpus").glob("part-*")) < 5000 * 10
    assert read_ngram_sequencefile(spark, f"{scratch}/corpus").distinct().count() == 1
