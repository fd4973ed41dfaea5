"""Operators on documents against plain restatements; all texts are made up for the tests."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from nextword.llm import bpe, lines, near_documents, packing, token_counts, token_files, toxicity
from nextword.llm.shared import saved, tokenizer_file
from nextword.llm.components import connected_components

PARTS = ["a", "The", " ", "  ", "\n", "\t", "é", "ß", "中", "\x1c", "\x85", "　", "'s", "1", "½", "!", "ing", "<|endoftext|>", "😀", "é", "\x00"]
SCHEMA = "doc_id long, text string, file string, first string, score string, band long"


def documents(spark, texts):
    """Rows with further columns, whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "x", "y", "z", 1) for i, text in texts], SCHEMA)


def odd_texts(n=60):
    rng = random.Random(4)
    texts = [None, "", " ", "\n\n", "word " * 20_000, "x" * 5_000] + ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(n)]
    return list(enumerate(texts))


def read(name):
    with open(tokenizer_file(name), encoding="utf-8") as file:
        return file.read()


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch):
    definition, texts = read("word_bpe_49k.json"), odd_texts()
    index = token_files.write_token_files(documents(spark, reversed(texts)), scratch, definition, end_id=1)
    found = sorted(map(tuple, token_files.read_documents(index, "crc", token_files.checksum, token_files.pa.int64()).collect()))
    tokenizer, start, expected = Tokenizer.from_str(definition), 0, []
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == expected


def test_token_files_of_no_documents(spark, scratch):
    index = token_files.write_token_files(documents(spark, []), scratch, read("word_bpe_49k.json"), end_id=1)
    assert token_files.read_documents(index, "crc", token_files.checksum, token_files.pa.int64()).count() == 0


def test_byte_pairs_equal_the_tokenizer(spark):
    definition = read("byte_bpe_50k.json")
    texts = odd_texts(2000) + [(9000, "thing" * 300), (9001, " " * 300 + "x")]
    found = {r.doc_id: r for r in bpe.decode_ids(bpe.encode_texts(documents(spark, texts), definition), definition).collect()}
    tokenizer = Tokenizer.from_str(definition)
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[doc_id].ids == ids and found[doc_id].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_long_white_space():
    encoder = token_counts.encoding(read("byte_bpe_multi_50k.tiktoken"))
    for space in (" ", "\n", "\t \u3000", " \n", "\x85"):
        text = "a" + space * 1200 + "b " + space * 1200 + "! c" + space * 500
        assert token_counts.token_ids(encoder, text, 100) == encoder.encode_ordinary(text)
        assert len(token_counts.token_ids(encoder, "x" + space * 1_000_000 + "y")) > 1_000_000


@pytest.mark.parametrize("block", [1, 7, 1 << 20])
def test_token_counts_across_blocks(spark, scratch, block):
    ranks, texts = read("byte_bpe_multi_50k.tiktoken"), [(i, t and t[:50]) for i, t in odd_texts(20)]
    names = token_counts.write_unindexed(documents(spark, texts), scratch, ranks)
    counts = names.join(token_counts.count_tokens(names, token_counts.END_ID, block=block), ["file", "doc"])
    assert {r.doc_id: r.n_tokens for r in counts.collect()} == {i: len(token_counts.encoding(ranks).encode_ordinary(t or "")) for i, t in texts}


def test_token_counts_with_an_open_end(spark, scratch):
    np.array([5, 9, 9, 5, 5], "<u2").tofile(f"{scratch}/a.bin")
    open(f"{scratch}/b.bin", "w").close()
    files = spark.createDataFrame([(f"{scratch}/a.bin",), (f"{scratch}/b.bin",)], "file string")
    assert sorted((r.doc, r.n_tokens) for r in token_counts.count_tokens(files, 9, block=2).collect()) == [(0, 1), (1, 0), (2, 2)]


def kept_lines(texts):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(str.maketrans(lines.UPPER, lines.LOWER))
    first = {}
    for doc_id, text in sorted(texts):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), doc_id)
    return {i: "\n".join(x for x in (t or "").split("\n") if len(key(x)) < 10 or first[key(x)] == i) for i, t in texts}


@pytest.mark.parametrize("batches", [1, 3, 7])
def test_repeated_lines(spark, scratch, batches):
    some = ["A repeated line", "a REPEATED line ", "short", "", "Größe ÄÖ zehn", "größe äö zehn", "only here", "\tanother long line\r", "Another Long Line"]
    rng = random.Random(2)
    texts = [(i, "\n".join(rng.choices(some, k=rng.randint(0, 6)))) for i in range(40)] + [(40, None), (41, "own line of 41\nown line of 41")]
    found = lines.drop_repeated_lines(documents(spark, texts), scratch, batches).collect()
    assert {r.doc_id: r.text for r in found} == kept_lines(texts)
    assert all(r.file == "x" and r.n_lines == (dict(texts)[r.doc_id] or "").count("\n") + 1 for r in found)


def test_repeated_lines_of_no_documents_and_without_ids(spark, scratch):
    assert lines.drop_repeated_lines(documents(spark, []), f"{scratch}/a").count() == 0
    twice = documents(spark, [(None, "a repeated line"), (None, "a repeated line")])
    assert [r.n_dropped for r in lines.drop_repeated_lines(twice, f"{scratch}/b").collect()] == [0, 0]


def similarity(a, b):
    """The probability Jaccard similarity by its definition."""
    sets = []
    for text in (a, b):
        words = text.lower().split()
        sets.append(Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))))
    x, y = sets
    return sum(1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in {*x, *y}) for i in x.keys() & y.keys())


def test_near_duplicates_equal_brute_force(spark, scratch):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(80)]
        for edits in (0, 0, 1, 1, 2, 3, 6):
            copy = base.copy()
            for at in rng.sample(range(80), edits):
                copy[at] = word()
            texts.append(" ".join(copy))
    texts += ["one two three", "One two  three", "one two", "", "", "again " * 300, "again " * 400]
    rows = list(enumerate(texts))
    found = near_documents.near_duplicate_documents(documents(spark, [*rows, (900, None)]), scratch)
    found = {r.doc_id: (r.class_id, r.kept) for r in found.collect()}
    least = list(range(len(texts)))
    links = [(i, j) for i, a in rows for j, b in rows[:i] if a == b or a.split() and b.split() and similarity(a, b) >= 0.8]
    for _ in texts:
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
    assert found.pop(900) == (texts.index(""), False)
    assert found == {i: (c, i == c) for i, c in enumerate(least)}


def test_near_duplicates_of_a_large_group(spark, scratch, monkeypatch):
    """Comparisons stay in proportion to the documents, and links end within one class."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    base, seen = [word() for _ in range(150)], []
    texts = []
    for _ in range(2500):
        copy = base.copy()
        for at in rng.sample(range(150), rng.randint(0, 9)):
            copy[at] = word()
        texts.append(" ".join(copy))
    check = near_documents.verified
    monkeypatch.setattr(near_documents, "verified", lambda pairs, *rest: seen.append(pairs.count()) or check(pairs, *rest))
    found = {r.doc_id: r.class_id for r in near_documents.near_duplicate_documents(documents(spark, enumerate(texts)), scratch).collect()}
    pairs = [rng.sample(range(2500), 2) for _ in range(1000)]
    links = [(a, b) for a, b in pairs if similarity(texts[a], texts[b]) >= 0.8]
    assert sum(seen) < 4 * len(texts) and len(links) > 50
    assert all(found[a] == found[b] for a, b in links)


def test_near_duplicates_between_members_of_large_classes(spark, scratch, monkeypatch):
    """Two groups are one class if a single document links them, and no rare shingle is its own."""
    monkeypatch.setattr(near_documents, "BLOCK", 7)
    rng = random.Random(3)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    texts, bridges = [], []
    for _ in range(4):
        passage, one, other = words(200), words(11), words(44)
        texts += [passage + one + words(1) for _ in range(16)] + [passage + other + words(1) for _ in range(5)]
        bridges.append(passage + one[:2])
    texts = [" ".join(text) for text in texts + bridges]
    found = near_documents.near_duplicate_documents(documents(spark, enumerate(texts)), scratch)
    shingles = [{tuple(text[i : i + 5]) for i in range(len(text) - 4)} for text in map(str.split, texts)]
    similar = lambda i, j: len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j])
    assert not similar(0, 16) and similar(0, 84) and similar(16, 84)
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: i // 21 * 21 if i < 84 else (i - 84) * 21 for i in range(88)}


def test_few_of_the_pairs_below_the_threshold_are_compared(spark, scratch):
    """In a large group whose members are all somewhat alike, the similar pairs are found and most others ruled out."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    base, texts = [word() for _ in range(400)], []
    for i in range(250):
        copy = base.copy()
        for at in rng.sample(range(400), 7 if i > 1 else 1):
            copy[at] = word()
        texts.append(" ".join(copy))
    rows = documents(spark, enumerate(texts)).select("doc_id", "text")
    sets = rows.mapInArrow(near_documents._shingle_rows, "doc_id long, shingles array<long>, counts array<int>")
    rare = near_documents.rarest_shingles(saved(sets.selectExpr("*", "doc_id AS class"), f"{scratch}/sets"), 0.8)
    found = {(r.a, r.b) for r in near_documents.pairs_between_classes(saved(rare, f"{scratch}/rare"), 0.8).collect()}
    shingles = [{tuple(text[i : i + 5]) for i in range(len(text) - 4)} for text in map(str.split, texts)]
    links = {(i, j) for j, b in enumerate(shingles) for i, a in enumerate(shingles[:j]) if len(a & b) >= 0.8 * len(a | b)}
    assert len(links) > 400 and links <= found
    assert len(found) < len(texts) ** 2 / 2 / 8


def test_near_duplicates_of_no_documents(spark, scratch):
    assert near_documents.near_duplicate_documents(documents(spark, []), scratch).count() == 0


def test_components(spark, scratch):
    chain = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 300)] + [(400, 400), (None, 3), (500, 499)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long"), scratch)
    expected = {i: 0 for i in range(51)} | {i: 100 for i in range(100, 300)} | {499: 499, 500: 499}
    assert {r.node: r.component for r in found.collect()} == expected


def test_best_widths_equal_brute_force():
    from itertools import combinations

    rng = np.random.default_rng(1)
    for _ in range(100):
        longest = np.sort(rng.choice(30, rng.integers(1, 8), replace=False))
        count, most = rng.integers(1, 9, len(longest)), int(rng.integers(1, 5))
        size = lambda widths: sum(n * min(w for w in widths if w >= x) for x, n in zip(longest, count))
        best = min(size([*inner, longest[-1]]) for k in range(min(most, len(longest))) for inner in combinations(longest[:-1], k))
        widths = packing.best_widths(longest, count, most)
        assert len(widths) <= most and size(widths) == best


def test_packing_keeps_all_within_budget(spark, scratch, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 20)
    rng = random.Random(3)
    lengths = [(i, rng.choice([None, 0, 3, 50, 51, 900])) for i in range(300)] + [(7, 3), (7, 3), (None, 3), (999, 5000)]
    found = packing.pack(saved(spark.createDataFrame(lengths, "doc_id long, n_tokens long"), f"{scratch}/x"), 3, 1000).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in found) == Counter((i, n or 0) for i, n in lengths)
    batches = Counter((r.width, r.batch) for r in found)
    assert len({(r.width, r.batch, r.slot) for r in found}) == len(found) and all(r.n_tokens <= r.width for r in found)
    assert all(n == 1 or n * width <= 1000 for (width, _), n in batches.items())
    full = {width: max(1, 1000 // max(width, 1)) for width, _ in batches}
    last = {width: max(b for w, b in batches if w == width) for width in full}
    assert all(n == full[width] for (width, batch), n in batches.items() if batch < last[width])
    assert packing.pack(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0


def test_toxicity_on_held_out_documents(spark, data_dir):
    found = toxicity.toxic_documents(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    right = {kind: np.mean([r.predicted == kind for r in rows if r.toxic == kind]) for kind in (0, 1)}
    assert found.count() == 10_000 and right[0] > 0.97 and right[1] >= 0.9


def test_toxicity_of_odd_texts(spark):
    docs = documents(spark, odd_texts())
    for labels in ([], [(1, 1), (None, 1), (2, None), (77, 1), (3, 0)]):
        weights = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        scores = [r.score for r in toxicity.score_toxicity(docs, weights).collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
