"""What the operators on embeddings share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """`vectors(vec_id, embedding)` without rows that have no direction: those whose id or embedding is null,
    all zero, or holds a null or non-finite component, and those of another length than most."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    )
    usual = some.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return some.where(F.size("embedding") == (usual["n"] if usual else 0))


def sample(vectors: DataFrame, most: int) -> np.ndarray:
    """The vectors of up to `most` rows, chosen by a hash of their ids."""
    rows = vectors.orderBy(F.xxhash64("vec_id", F.lit("sample"))).select("embedding").limit(most).toArrow()
    return matrix(rows["embedding"].combine_chunks())


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of equal length as rows, in double precision."""
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1 if len(lists) else 0)


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # against overflow and underflow of the squares
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))
