"""Documents as token ids in flat binary files, for readers that memory-map them.

One data file per partition holds the ids of its documents, end id included, as little-endian unsigned
integers of the smallest width that fits the vocabulary. An offsets file beside it holds 64-bit document
offsets within the data file, one more than it has documents. Files follow the documents' order; a file's
first position in the whole collection, its base, is the sum of the lengths of the files before it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextword.jobs.tables import table_path
from nextword.llm.shared import FlatFile, file_system, new_file, saved, text_batches, tokenizer_file
from nextword.plans.workspace import new_run_folder


class WordEncoder:
    """Encodes with a tokenizer that drops white space, so that the ids of a text are those of its words.

    Each word goes through the tokenizers library once and is then remembered, up to `most` words.
    """

    def __init__(self, definition: str, most: int = 900_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.most = most

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def __call__(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by `end_id`, and how many each has with it. Null texts count as empty."""
        texts = pc.fill_null(texts, "")
        # Arrow also splits at these four control characters, which aren't white space to the tokenizer.
        whole = pc.match_substring_regex(texts, "[\x1c-\x1f]")
        lists = pc.utf8_split_whitespace(pc.if_else(whole, "", texts))
        words, starts = lists.flatten().dictionary_encode(), np.asarray(lists.offsets)
        names, codes = words.dictionary.to_pylist(), words.indices.to_numpy().copy()

        if len(self.known) > self.most:
            self.known.clear()
        new = [name for name in names if name not in self.known]
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            self.known.update(zip(part, self._encode(part)))
        entries = [self.known[name] for name in names]
        # A text taken whole is an entry of its own, in the place of the one empty word it was split into.
        odd = np.flatnonzero(whole)
        codes[starts[odd]] = len(entries) + np.arange(len(odd))
        entries += self._encode(texts.take(pa.array(odd)).to_pylist()) if len(odd) else []
        entries.append(np.array([end_id], self.dtype).tobytes())

        codes = np.insert(codes, starts[1:] - starts[0], len(entries) - 1)
        sizes = np.array([len(entry) for entry in entries]) // self.dtype.itemsize
        ids = pa.array(np.frombuffer(b"".join(entries), self.dtype))
        table = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), ids)
        ends = np.append(0, np.cumsum(sizes[codes]))[starts - starts[0] + np.arange(len(starts))]
        return table.take(pa.array(codes)).flatten().to_numpy(), np.diff(ends)


@cache
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(definition)


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int) -> DataFrame:
    """Encode `docs(doc_id, text)` and write the ids in ascending order of doc_id under `folder`.

    `definition` is the tokenizer's JSON, `end_id` the id that closes each document. Returns the saved list of
    documents: shard, file, dtype, doc (number within the file), doc_id, base (ids in all files before).
    Null texts are written as empty ones; null ids come first; repeated rows are written again.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(definition)
        shard, data, done, ends = TaskContext.get().partitionId(), None, 0, [np.zeros(1, np.int64)]
        for batch in text_batches(batches):
            first = data is None
            if first:
                name = new_file(f"{folder}/data", "bin")
                system, path = file_system(name)
                data = system.open_output_stream(path)
            ids, sizes = encode(batch["text"], end_id)
            data.write(ids.tobytes())
            ends.append(ends[-1][-1] + np.cumsum(sizes))
            n = batch.num_rows
            # A file's first document alone names it: the list is long, the files are few.
            files = pa.array([name] + [None] * (n - 1) if first else [None] * n, pa.string())
            columns = [pa.array(np.full(n, shard), pa.int32()), files, pa.array(np.arange(done, done + n)), batch["doc_id"]]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "file", "doc", "doc_id"])
            done += n
        if data is not None:
            data.close()
            with system.open_output_stream(f"{path}.offsets") as out:
                out.write(np.concatenate(ends).astype("<u8").tobytes())

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = saved(ordered.mapInArrow(write, "shard int, file string, doc long, doc_id long"), f"{folder}/index")
    # A row per file: the window goes over these few rows alone.
    files = index.groupBy("shard").agg(F.max("file").alias("file"), F.count("*").alias("docs"))
    sizes = saved(files.mapInArrow(_file_sizes, "shard int, file string, ids long"), f"{folder}/files")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("shard", "file", F.lit(word_encoder(definition).dtype.str).alias("dtype"), F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    # With a number of partitions, the few small rows of the list aren't put together into one or two tasks.
    spread = index.drop("file").repartition(max(1, sizes.count()), "shard").sortWithinPartitions("shard", "doc")
    return spread.join(F.broadcast(bases), "shard")


def _file_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [int(FlatFile(f"{name}.offsets", "<u8").read(n, n + 1)[0]) for name, n in zip(batch["file"].to_pylist(), batch["docs"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["shard"], batch["file"], pa.array(ids, pa.int64())], ["shard", "file", "ids"])


def read_documents(index: DataFrame, result: str, make: Callable[[np.ndarray], object], kind: pa.DataType) -> DataFrame:
    """Read documents back from the files: doc_id, start (ids of all documents before it), n_tokens, and
    `make(ids)` in the column `result`."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = None
        for batch in batches:
            starts, sizes, made = [], [], []
            for file, dtype, doc, base in zip(*(batch[c].to_pylist() for c in ("file", "dtype", "doc", "base"))):
                if file != name:
                    name, data, offsets = file, FlatFile(file, dtype), FlatFile(f"{file}.offsets", "<u8")
                start, stop = map(int, offsets.read(doc, doc + 2))
                starts.append(base + start)
                sizes.append(stop - start)
                made.append(make(data.read(start, stop)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(made, kind)], names)

    names = ["doc_id", "start", "n_tokens", result]
    types = {pa.int64(): "long", pa.list_(pa.int64()): "array<long>"}
    return index.mapInArrow(read, f"doc_id long, start long, n_tokens long, {result} {types[kind]}")


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list where each one lies, with a checksum of its ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        index = write_token_files(docs, new_run_folder(spark, "tokens"), file.read(), end_id=1)
    return read_documents(index, "ids_crc32", checksum, pa.int64())
