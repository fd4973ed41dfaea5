"""Pieces that several operators use: saved tables, binary files on shared storage, word codes."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet folder and return a reader of it: later steps start from the files."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def named(names: list[str]) -> list[F.Column]:
    """Columns by their exact names, which may hold dots."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in names]


def with_columns(df: DataFrame, work: Callable, added: str) -> DataFrame:
    """`df` through `work`, a function of Arrow batches that appends the columns `added` (a schema). They replace
    columns of the same names. Column names with dots, which mapInArrow can't take, come back as they were."""
    new = StructType.fromDDL(added)
    df = df.select(*named([c for c in df.columns if c.lower() not in {f.name.lower() for f in new}]))
    plain = df.toDF(*(f"{i} {c.replace('.', ' ')}" if "." in c else c for i, c in enumerate(df.columns)))
    return plain.mapInArrow(work, StructType([*plain.schema, *new])).toDF(*df.columns, *new.names)


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or absolute path, and the path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str) -> str:
    """A name in `folder` that no other attempt of a task uses. Readers take names only from the saved
    list of files, so what a lost or repeated attempt leaves behind is never read."""
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}.{suffix}"


class FlatFile:
    """Unsigned integers in a flat little-endian file: memory-mapped on a mounted disk, else read by range."""

    def __init__(self, uri: str, dtype: str):
        system, path = file_system(uri)
        self.dtype = np.dtype(dtype)
        self.size = system.get_file_info(path).size // self.dtype.itemsize
        local = isinstance(system, fs.LocalFileSystem)
        self.values = np.memmap(path, self.dtype, "r") if local and self.size else None
        self.file = None if local else system.open_input_file(path)

    def read(self, start: int, stop: int) -> np.ndarray:
        if self.file is None:
            return self.values[start:stop] if self.size else np.empty(0, self.dtype)
        item = self.dtype.itemsize
        return np.frombuffer(self.file.read_at((stop - start) * item, start * item), self.dtype)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers whose output bits look random (SplitMix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_codes(texts: pa.Array, strip: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words of each text: the words' start per text (one more than texts), each word's code,
    and the 64-bit hash of each code. Null texts have no words. `strip`: characters cut off words' ends."""
    words = pc.utf8_split_whitespace(pc.utf8_lower(pc.utf8_trim_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))))
    flat = words.flatten().dictionary_encode()
    names = pc.utf8_trim(flat.dictionary, strip) if strip else flat.dictionary
    hashes = pd.util.hash_array(names.to_numpy(zero_copy_only=False), categorize=False)
    starts = np.asarray(words.offsets, dtype=np.int64)
    codes = flat.indices.to_numpy()
    # An empty text splits into one empty word.
    empty = np.flatnonzero(pc.equal(flat.dictionary, "").to_numpy(zero_copy_only=False))
    if len(empty):
        keep = codes != empty[0]
        starts = np.concatenate([[0], np.cumsum(keep)])[starts]
        codes = codes[keep]
    return starts - starts[0], codes, hashes


def text_batches(batches, size: int = 2 << 20):
    """The rows of Arrow batches in batches of about `size` bytes: array operations pay off, memory stays bounded.

    What a batch needed is given back to the system after it: workers live on, and Arrow would keep its peak for them.
    """
    pool, held, waiting = pa.default_memory_pool(), [], 0
    for batch in batches:
        step = max(1, batch.num_rows * size // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, step):
            held.append(batch.slice(start, step))
            waiting += held[-1].nbytes
            if waiting >= size:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, waiting = [], 0
                pool.release_unused()
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        pool.release_unused()
