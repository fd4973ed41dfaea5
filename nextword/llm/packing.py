"""Batches of documents of similar length, with as little padding as possible.

A batch is padded to the width of its length bucket. The bucket widths come from the histogram of all lengths:
dynamic programming finds the ones with the least padding in total. Inside a bucket, documents fill batches up to
a token budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextword.jobs.tables import table_path
from nextword.llm.shared import saved, tokenizer_file
from nextword.llm.token_counts import encoding, token_ids
from nextword.plans.workspace import new_run_folder

GROUP = 10_000  # documents numbered by one task at a time


def token_lengths(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id and n_tokens of `docs(doc_id, text)` by a rank file's text; null and empty texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        for batch in batches:
            sizes = [len(token_ids(encoder, text.as_py())) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long")


def best_widths(longest: np.ndarray, count: np.ndarray, buckets: int) -> list[int]:
    """Widths of at most `buckets` buckets with the least padding.

    `longest` and `count` describe length classes, shortest first: the longest length in each, and how many
    documents have one. A bucket takes whole neighbouring classes; its width is the longest length among them.
    """
    n, before = len(longest), np.concatenate([[0], np.cumsum(count)])
    # best[i]: padded size of the first i classes in the buckets so far. What they hold is the same in any case.
    best, cuts = np.concatenate([[0.0], np.full(n, np.inf)]), []
    for _ in range(min(buckets, n)):
        cut = np.zeros(n + 1, np.int64)
        new = np.concatenate([[0.0], np.full(n, np.inf)])
        for i in range(1, n + 1):
            size = best[:i] + float(longest[i - 1]) * (before[i] - before[:i])
            cut[i] = size.argmin()
            new[i] = size[cut[i]]
        best, cuts = new, [*cuts, cut]
    widths, i = [], n
    for cut in reversed(cuts):
        if i:
            widths.append(int(longest[i - 1]))
            i = cut[i]
    return widths[::-1]


def pack(lengths: DataFrame, buckets: int = 16, budget: int = 65_536) -> DataFrame:
    """`lengths(doc_id, n_tokens)` with the width, batch and slot of each document.

    A batch holds as many documents as fit the token budget at its bucket's width, one at least: a document
    longer than the budget is a batch of its own and stays whole. Only a bucket's last batch may have room left.
    Null lengths count as 0; repeated rows are packed each. `lengths` is read several times, so save it first.
    """
    lengths = lengths.select("doc_id", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"))
    # Lengths up to 256 are classes of their own, then each doubling has 128: a few thousand classes at any size.
    step = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))) - 7))
    classes = lengths.groupBy(F.ceil(F.col("n_tokens") / step) * step).agg(F.max("n_tokens").alias("longest"), F.count("*").alias("n"))
    found = np.array(sorted(tuple(row)[1:] for row in classes.collect()), np.int64).reshape(-1, 2)
    widths = best_widths(found[:, 0], found[:, 1], buckets) or [0]
    width = F.coalesce(*(F.when(F.col("n_tokens") <= w, F.lit(w).cast("long")) for w in widths))
    # Documents are numbered within groups of bounded size, whose own first numbers are running sums.
    groups = max(1, int(found[:, 1].sum()) // GROUP)
    order = F.xxhash64("doc_id", F.lit("order"))
    rows = lengths.select("doc_id", "n_tokens", width.alias("width"), order.alias("order"), F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(groups)).alias("group"))
    sizes = rows.groupBy("width", "group").agg(F.count("*").alias("n"))
    before = Window.partitionBy("width").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("width", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("width", "group").orderBy("order", "doc_id", "n_tokens")) - 1
    number = F.col("first") + F.col("within")
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest("width", F.lit(1)))).cast("long")
    return rows.withColumn("within", within).join(firsts, ["width", "group"]).select(
        "doc_id", "n_tokens", "width", F.floor(number / per_batch).alias("batch"), (number % per_batch).alias("slot")
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Measure the documents in tokens and pack them."""
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), encoding="ascii") as file:
        lengths = token_lengths(docs, file.read())
    return pack(saved(lengths, f"{new_run_folder(docs.sparkSession, 'packing')}/lengths"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in length buckets and token-budget batches."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")))
