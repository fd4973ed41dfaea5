"""Token counts of documents in flat token files that have no index.

The files are searched in blocks for the id that ends a document. A document may begin in one block and end
in another, so each block's summary (how many ends it has, and where the last one is) goes through a running
sum and maximum over the file's blocks, which numbers the documents and finds where the first of a block began.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextword.jobs.tables import table_path
from nextword.llm.shared import FlatFile, file_system, new_file, saved, tokenizer_file
from nextword.plans.workspace import new_run_folder

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 50256
SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")


@cache
def encoding(ranks: str):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def token_ids(encoder, text: str | None, most: int = 100_000) -> list[int]:
    """The ids of a text, null counting as empty.

    More white space than `most` in a row would take the splitter more stack than it has. It is encoded in parts; its last
    character, which can belong to the word after it, begins a part in any case."""
    text, ids, start = text or "", [], 0
    for space in SPACES.finditer(text) if len(text) > most else ():
        if space.end() - space.start() > most:
            for cut in [*range(space.start() + most, space.end() - 1, most), space.end() - 1]:
                ids += encoder.encode_ordinary(text[start:cut])
                start = cut
    return ids + encoder.encode_ordinary(text[start:])


def write_unindexed(docs: DataFrame, folder: str, ranks: str) -> DataFrame:
    """Encode `docs(doc_id, text)` into flat 16-bit files, each document followed by END_ID, as the rows come.

    `ranks` is the text of a rank file. Returns the saved list (file, doc, doc_id) that names the documents
    in their order; the files themselves say nothing of where one begins. Null texts count as empty.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, data, done = encoding(ranks), None, 0
        for batch in batches:
            if data is None:
                name = new_file(f"{folder}/data", "bin")
                system, path = file_system(name)
                data = system.open_output_stream(path)
            for text in batch["text"]:
                data.write(np.array([*token_ids(encoder, text.as_py()), END_ID], "<u2").tobytes())
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays([pa.array([name] * n), pa.array(range(done, done + n), pa.int64()), batch["doc_id"]], ["file", "doc", "doc_id"])
            done += n
        if data is not None:
            data.close()

    return saved(docs.select("doc_id", "text").mapInArrow(write, "file string, doc long, doc_id long"), f"{folder}/names")


def count_tokens(files: DataFrame, end_id: int, dtype: str = "<u2", block: int = 1 << 22) -> DataFrame:
    """Tokens of each document in `files(file)`: file, doc (number within the file), n_tokens without the end.

    Blocks hold `block` ids. Ids after a file's last end id count as one more document; an empty file has none.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [FlatFile(name, dtype).size for name in batch["file"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["file"], pa.array(sizes, pa.int64())], ["file", "size"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = []
            for name, size, start in zip(*(batch[c].to_pylist() for c in ("file", "size", "start"))):
                ids = FlatFile(name, dtype).read(start, min(start + block, size))
                found = np.flatnonzero(ids == end_id) + start
                open_end = start + block >= size and ids[-1] != end_id
                ends.append(np.append(found, size) if open_end else found)
            lists = pa.array(ends, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["file"], batch["start"], lists], ["file", "start", "ends"])

    sized = files.select("file").distinct().mapInArrow(blocks, "file string, size long").where("size > 0")
    parts = sized.select("file", "size", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(block))).alias("start"))
    # With a number of partitions, the few small rows aren't put together into one task.
    found = parts.repartition(max(1, parts.count()), "file", "start").mapInArrow(search, "file string, start long, ends array<long>")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "file",
        "ends",
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("docs_before"),
        F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before), F.lit(-1)).alias("last_end"),
    )
    begins = F.concat(F.array("last_end"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    sizes = F.zip_with("ends", begins, lambda end, begin: end - begin - 1)
    return stitched.where(F.size("ends") > 0).select("file", "docs_before", F.posexplode(sizes).alias("at", "n_tokens")).select(
        "file", (F.col("docs_before") + F.col("at")).alias("doc"), "n_tokens"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, counted in flat token files: doc_id, n_tokens."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), encoding="ascii") as file:
        names = write_unindexed(docs, new_run_folder(spark, "token_counts"), file.read())
    counts = count_tokens(names, END_ID)
    # File names are long; their hashes do for the join.
    short = lambda df, column: df.select(F.xxhash64("file").alias("file"), "doc", column)
    return short(names, "doc_id").join(short(counts, "n_tokens"), ["file", "doc"]).select("doc_id", "n_tokens")
