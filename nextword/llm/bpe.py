"""Byte-level byte-pair encoding and decoding, many words at a time.

A word is a row of token ids and a row of the ranks of its adjacent pairs, both contiguous. Each round finds
the lowest rank, deletes the boundary there and looks up the two neighbouring ranks again. Words of equal
length go through the rounds together. A word longer than LONG bytes uses a heap, as scanning its ranks again
and again would take time in the square of its length. Encoded words are remembered, so a task encodes each once.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.jobs.tables import table_path
from nextword.llm.shared import tokenizer_file

LONG = 64
NONE = np.iinfo(np.int32).max
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# No piece of a text reaches across a space that a visible character follows.
CUT = re.compile(r" (?=\S)")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary, and the byte: printable Latin-1
    characters stand for themselves, the other bytes for the characters from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


class BytePairCoder:
    """Encodes and decodes by the definition of a byte-level BPE tokenizer (the tokenizers library's JSON)."""

    def __init__(self, definition: str, most: int = 700_000):
        told = json.loads(definition)
        vocabulary, byte = told["model"]["vocab"], byte_characters()
        added = {x["content"]: x["id"] for x in told["added_tokens"]}
        self.token_bytes = [b""] * (1 + max([*vocabulary.values(), *added.values()]))
        for token, number in [*vocabulary.items(), *added.items()]:
            known = all(c in byte for c in token)
            self.token_bytes[number] = bytes(map(byte.get, token)) if known else token.encode()
        pairs = [x.split(" ") if isinstance(x, str) else x for x in told["model"]["merges"]]
        self.size = len(self.token_bytes)
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs] or [-1], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs] or [0], np.int32)
        self.ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.ranks]
        self.of_byte = np.zeros(256, np.int32)
        for character, b in byte.items():
            self.of_byte[b] = vocabulary.get(character, 0)
        self.added = added
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.first: dict[str, bytes] = {}  # encoded parts of texts, at a text's start
        self.later: dict[str, bytes] = {}  # and those that a space precedes
        self.most = most

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def merge_words(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge words of one length (a row of byte ids each); gives the rows that are done and their ids."""
        word, ranks = np.arange(len(ids)), self.rank(ids[:, :-1], ids[:, 1:])
        while ids.shape[1] > 1:
            at = ranks.argmin(1)
            low = ranks[np.arange(len(at)), at]
            if (done := low == NONE).any():
                yield word[done], ids[done]
                word, ids, ranks, at, low = (x[~done] for x in (word, ids, ranks, at, low))
                if not len(word):
                    return
            row = np.arange(len(word))
            ids[row, at] = self.merged[low]
            kept = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, kept + (kept > at[:, None]), 1)
            ranks = np.take_along_axis(ranks, kept[:-1] + (kept[:-1] >= at[:, None]), 1)
            for side in (at - 1, at):
                inside = (side >= 0) & (side < ranks.shape[1])
                r, s = row[inside], side[inside]
                ranks[r, s] = self.rank(ids[r, s], ids[r, s + 1])
        yield word, ids

    def merge_long_word(self, ids: np.ndarray) -> np.ndarray:
        ids, after, before = ids.tolist(), [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        pair = dict(zip(self.keys.tolist(), self.ranks.tolist()))
        rank = lambda i: pair.get(ids[i] * self.size + ids[after[i]]) if i >= 0 and after[i] >= 0 else None
        heap = [(r, i) for i in range(len(ids)) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        while heap:
            low, i = heapq.heappop(heap)
            if ids[i] < 0 or rank(i) != low:
                continue  # its tokens have been merged otherwise meanwhile
            gone = after[i]
            ids[i], ids[gone], after[i] = int(self.merged[low]), -1, after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            for j in (before[i], i):
                if (r := rank(j)) is not None:
                    heapq.heappush(heap, (r, j))
        return np.array([x for x in ids if x >= 0], np.int32)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as bytes of 32-bit integers."""
        out, by_length = [b""] * len(words), defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word)].append(i)
        for length, chosen in by_length.items():
            ids = self.of_byte[np.frombuffer(b"".join(words[i] for i in chosen), np.uint8)].reshape(len(chosen), length)
            if length > LONG:
                for i, row in zip(chosen, ids):
                    out[i] = self.merge_long_word(row).tobytes()
                continue
            for rows, found in self.merge_words(ids):
                raw, width = found.tobytes(), found.shape[1] * 4
                for k, row in enumerate(rows.tolist()):
                    out[chosen[row]] = raw[k * width : (k + 1) * width]
        return out

    def learn(self, known: dict[str, bytes], parts: set[str], lead: str) -> None:
        """Encode the parts that aren't known yet."""
        new = [part for part in parts if part not in known]
        pieces: list[list[str]] = [PIECES.findall(lead + part) for part in new]
        words = list({piece for some in pieces for piece in some})
        ids = dict(zip(words, self.merge([word.encode() for word in words])))
        known.update((part, b"".join(map(ids.__getitem__, some))) for part, some in zip(new, pieces))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as bytes of 32-bit integers; a null text counts as empty."""
        if len(self.first) + len(self.later) > self.most:
            self.first.clear()
            self.later.clear()
        runs = []  # per text: its added tokens' ids, and the parts of what lies between them
        for text in texts:
            between = self.split_added.split(text or "") if self.split_added else [text or ""]
            runs.append([self.added[x] if i % 2 else CUT.split(x) for i, x in enumerate(between)])
        lists = [x for run in runs for x in run[::2]]
        self.learn(self.first, {x[0] for x in lists}, "")
        self.learn(self.later, {part for x in lists for part in x[1:]}, " ")
        later = self.later.__getitem__
        join = lambda x: np.int32(x).tobytes() if isinstance(x, int) else self.first[x[0]] + b"".join(map(later, x[1:]))
        return [b"".join(map(join, run)) for run in runs]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@cache
def coder(definition: str) -> BytePairCoder:
    """One coder for all tasks of a Python worker."""
    return BytePairCoder(definition)


def encode_texts(docs: DataFrame, definition: str) -> DataFrame:
    """`docs(doc_id, text)` as doc_id and ids. Null texts have no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                raw = coder(definition).encode(part["text"].to_pylist())
                ends = np.cumsum([0, *map(len, raw)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(raw), np.int32)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(tokens: DataFrame, definition: str) -> DataFrame:
    """`tokens(doc_id, ids)` with the text of the ids in the column decoded. Null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [coder(definition).decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded text."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    return decode_ids(encode_texts(docs, definition), definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
