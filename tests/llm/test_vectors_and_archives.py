"""Operators on embeddings and web pages against plain restatements; all rows are made up for the tests."""

import base64
import gzip
import hashlib
import io

import numpy as np
import pytest

from nextword.llm import near_vectors, nearest, warc
from nextword.llm.shared import file_system

ODD = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] + [1.0] * 15), (9005, [float("inf")] * 16), (9006, [1.0]), (None, [1.0] * 16)]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(6)
    base = rng.normal(size=(500, 16))
    near = base[:100].repeat(3, 0) + rng.normal(size=(300, 16)) * 0.2
    x = np.vstack([base, near, near[:40], base[:1].repeat(60, 0)]).astype(np.float32)
    return np.arange(len(x)) * 5, x.astype(float)


def frame(spark, ids, x, odd):
    rows = [(i, row) for i, row in zip(ids.tolist(), x.tolist())] + odd
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


@pytest.mark.parametrize("per_cell,block", [(512, 2048), (16, 10)])
def test_links_equal_brute_force(spark, scratch, vectors, monkeypatch, per_cell, block):
    monkeypatch.setattr(near_vectors, "PER_CELL", per_cell)
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    ids, x = vectors
    found = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(frame(spark, ids, x, ODD), scratch).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    least = ids
    for _ in ids:
        least = np.where(linked, least, ids.max()).min(1)
    np.fill_diagonal(linked, False)
    links = np.array([found[i].n_links for i in ids.tolist()])
    assert (links <= linked.sum(1)).all() and links.sum() >= 0.99 * linked.sum()
    assert np.mean([found[i].component_id == c for i, c in zip(ids.tolist(), least.tolist())]) > 0.99
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in ODD)


def test_nearest_reach_the_recall(spark, scratch, vectors):
    ids, x = vectors
    rows = frame(spark, ids, x, ODD)
    found = {}
    for r in nearest.nearest_vectors(rows, rows.where("vec_id % 20 = 0"), scratch).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for query in np.flatnonzero(ids % 20 == 0):
        score = np.cumsum(x * x[query], axis=1)[:, -1]
        others = np.flatnonzero(ids != ids[query])
        best = others[np.lexsort((ids[others], -score[others]))][:20]
        mine = found[ids[query]]
        assert len(mine) == 20 and mine == sorted(mine, key=lambda r: (-r[1], r[0]))
        assert all(s == pytest.approx(score[i // 5]) for i, s in mine)
        hits += len({i for i, _ in mine} & set(ids[best].tolist()))
    assert hits >= 0.9 * 20 * len(found)


def test_few_or_no_vectors(spark, scratch):
    for n in (0, 1, 3):
        rows = frame(spark, np.arange(n), np.eye(3)[:n], ODD[:1])
        assert near_vectors.near_duplicate_vectors(rows, f"{scratch}/a{n}").count() == n + 1
        assert nearest.nearest_vectors(rows, rows, f"{scratch}/b{n}").count() == n * max(0, n - 1)


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/ü b", "<p>é</p>"), (2, None, None), (3, "http://c", ""), (4, "http://d\r\nX: y", "<p>é</p>"), (5, "e", "x\r\n\r\n" * 200_000), (None, "f", "")]
    rows = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, payload string")
    for least, again in ((0, {3: 2, 4: 1}), (5, {4: 1})):
        files = warc.write_archives(rows, f"{scratch}/{least}", least)
        found = {r.page_id: r for r in warc.read_archives(files).collect()}
        for page_id, _, html in pages:
            data = (html or "").encode()
            r = found[page_id]
            assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
            assert r.refers_to == again.get(page_id) and r.record_type == ("revisit" if page_id in again else "response")
            assert r.html == (None if page_id in again else html or "")
        assert found[1].url == "http://a/%C3%BC%20b" and found[2].url is None
    assert warc.read_archives(warc.write_archives(rows.limit(0), f"{scratch}/none")).count() == 0


def test_damaged_archives_are_refused(spark, scratch):
    rows = spark.createDataFrame([(1, "a", "some text")], "page_id long, url string, html string")
    _, path = file_system(warc.write_archives(rows, scratch).first().file)
    with open(path, "rb") as file:
        whole = file.read()
    assert len(list(warc.read_records(io.BytesIO(whole + whole), piece=7))) == 2
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(whole[:-9])))
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(gzip.compress(gzip.decompress(whole).replace(b"some", b"same")))))
