"""Nearest neighbours by a permutation index.

A vector is described by the pivots nearest to it, in their order (Chavez, Figueroa and Navarro, 2008; Amato and
Savino, 2008). Each pivot's posting list holds the vectors that have it among their nearest, by position. A query adds
up, over its own pivots' lists, how close the positions are: that orders the vectors by the footrule distance
between the permutations. The best share of them is ranked again by the exact measure.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextword.jobs.tables import table_path
from nextword.llm.shared import saved
from nextword.llm.vectors import matrix, sample, unit, usable
from nextword.plans.workspace import new_run_folder

SHARD = 8_192  # vectors of an index shard
QUERIES = 4_096  # queries that a task answers


def permutations(x: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The numbers of each row's nearest pivots, nearest first."""
    return np.argsort(-(unit(x) @ pivots.T), axis=1, kind="stable")[:, :length]


def choose_pivots(x: np.ndarray, most: int) -> np.ndarray:
    """Up to `most` directions of the sampled rows, none close to another: copies would all say the same."""
    pivots = np.empty((0, x.shape[1]))
    for row in unit(x) if len(x) else x:
        if len(pivots) < most and not (pivots @ row > 0.9).any():
            pivots = np.vstack([pivots, row])
    return pivots


class PermutationIndex:
    def __init__(self, ids: np.ndarray, x: np.ndarray, pivots: np.ndarray, length: int):
        self.ids, self.x, self.pivots, self.length = ids, x, pivots, length
        order = permutations(x, pivots, length)
        by_pivot = np.argsort(order, axis=None, kind="stable")
        row, position = np.divmod(by_pivot, order.shape[1])
        cuts = np.searchsorted(order.ravel()[by_pivot], np.arange(1, len(pivots)))
        self.postings = list(zip(np.split(row, cuts), np.split(position, cuts)))

    def search(self, query_id: int, query: np.ndarray, order: np.ndarray, k: int, share: float) -> tuple[np.ndarray, np.ndarray]:
        """Positions and inner products of the k best rows other than the query's own, ties by id."""
        close = np.zeros(len(self.ids), np.int64)
        for at, pivot in enumerate(order):
            row, position = self.postings[pivot]
            # The footrule distance is a constant less twice the sum of these.
            close[row] += self.length - np.maximum(position, at)
        close[self.ids == query_id] = -1
        most = min(len(close), max(4 * k, int(share * len(close))))
        worst = np.partition(close, len(close) - most)[len(close) - most]
        near = np.flatnonzero((close >= worst) & (close >= 0))  # with all that tie at the end
        rough = self.x[near] @ query
        if len(near) > k:
            least = np.partition(rough, len(rough) - k)[len(rough) - k]
            near = near[rough >= least - 1e-9 * max(1.0, abs(least))]
        # Summed alike for every row, so that equal vectors tie exactly.
        score = np.cumsum(self.x[near] * query, axis=1)[:, -1]
        best = np.lexsort((self.ids[near], -score))[:k]
        return near[best], score[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, folder: str, k: int = 20, pivots: int = 256, length: int = 64, share: float = 0.2) -> DataFrame:
    """The k rows of `vectors` with the largest inner product for each of `queries` (both vec_id, embedding).

    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id, and a row is no neighbour of the
    query with its own id. The pivots are `pivots` vectors out of a sample of eight times as many; `length` of them describe a
    vector, and `share` of each shard is ranked exactly. Larger values find more. Vectors without a direction take
    no part. Each shard of the vectors meets the queries in blocks and returns k rows for each.
    """
    vectors = saved(usable(vectors), f"{folder}/vectors")
    queries = saved(usable(queries), f"{folder}/queries")
    shards, blocks = (max(1, -(-table.count() // size)) for table, size in ((vectors, SHARD), (queries, QUERIES)))
    shared = vectors.sparkSession.sparkContext.broadcast(choose_pivots(sample(vectors, 8 * pivots), pivots))  # of a fixed size

    def answer(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if rows.num_rows and asked.num_rows:
            index = PermutationIndex(rows["vec_id"].to_numpy(), matrix(rows["embedding"].combine_chunks()), shared.value, length)
            x = matrix(asked["embedding"].combine_chunks())
            for query_id, query, order in zip(asked["vec_id"].to_pylist(), x, permutations(x, shared.value, length)):
                at, score = index.search(query_id, query, order, k, share)
                out["query_id"].append(np.full(len(at), query_id))
                out["vec_id"].append(index.ids[at])
                out["score"].append(score)
        return pa.table({c: pa.array(np.concatenate(v) if v else [], pa.float64() if c == "score" else pa.int64()) for c, v in out.items()})

    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("vec_id", "embedding", part(shards).alias("shard"), every(blocks).alias("block"))
    right = queries.select("vec_id", "embedding", every(shards).alias("shard"), part(blocks).alias("block"))
    key = ["shard", "block"]
    best = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(answer, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest of all embeddings for every twentieth one."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), new_run_folder(spark, "nearest"))
