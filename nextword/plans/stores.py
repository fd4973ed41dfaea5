"""Saved tables that deliveries are applied to exactly once.

Each store is a folder on the shared file system with an append-only commit log
(`_log/NNNNNNNNN.json`). Data is always written to a fresh folder first; a commit record
naming it is added only after the whole output exists, so readers never see a partial
table, and a crash before the commit leaves the previous state in force. Every commit
lists the deliveries applied so far, identified by a digest of their content, so
applying the same delivery again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.operators.scoring import read_numbered
from nextword.plans import workspace
from nextword.plans.delivery import (
    count_delivery,
    counting_lines,
    distinct_counting_lines,
    ingest_lines,
    merge_counts,
    quarantine_lines,
)
from nextword.plans.steps import publish_from_counts
from nextword.sources.counts import count_lines_text


def delivery_digest(lines: DataFrame) -> str:
    """Content digest of a delivery: row count, key range and an order-free hash of all rows.

    One partial aggregate over the delivery; the same rows in any order or file layout
    give the same digest.
    """
    h = F.xxhash64(*[F.col(c) for c in sorted(lines.columns)])
    row = lines.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(h).alias("x"),
        F.sum(h.cast("decimal(38,0)")).alias("s"),
    ).collect()[0]
    return f"{row.n}-{row.x}-{row.s}"


class _Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log(self) -> str:
        return f"{self.root}/_log"

    def state(self) -> dict | None:
        return workspace.latest_commit(self.spark, self.log)

    def _new_folder(self, kind: str) -> str:
        return f"{self.root}/{kind}/{uuid.uuid4().hex}"

    def _read_state(self) -> tuple[int, dict | None]:
        return workspace.latest_state(self.spark, self.log)

    def _commit(self, number: int, record: dict) -> bool:
        """Follow commit `number`; False if another writer did so first, whose state then counts."""
        return workspace.commit_after(self.spark, self.log, number, record)


class CountStore(_Store):
    """Saved n-gram counts (order_n, ngram, cnt; total on the sentinel key) and their model.

    Layout: `counts/<id>/table` (Parquet) and `counts/<id>/text/order=<n>` (count lines,
    the total in order 1); `model/<id>/` as written by `publish_from_counts`.
    """

    def init(self, counts: DataFrame) -> dict:
        """Start the store from summed counts unless it already holds a state."""
        state = self.state()
        if state is not None:
            return state
        folder = self._write_counts(counts)
        record = {"counts": folder, "deliveries": [], "model": None}
        return record if self._commit(0, record) else self.state()

    def _write_counts(self, counts: DataFrame) -> str:
        folder = self._new_folder("counts")
        counts.select("order_n", "ngram", "cnt").write.mode("errorifexists").partitionBy("order_n").parquet(f"{folder}/table")
        saved = self.spark.read.parquet(f"{folder}/table")
        for n in (1, 2, 3):
            count_lines_text(saved.where(F.col("order_n") == n)).write.mode("errorifexists").text(
                f"{folder}/text/order={n}"
            )
        return folder

    def counts(self) -> DataFrame:
        state = self.state()
        if state is None:
            raise RuntimeError(f"{self.root} holds no counts yet")
        return self._saved_counts(state)

    def _saved_counts(self, state: dict) -> DataFrame:
        return self.spark.read.parquet(f"{state['counts']}/table").select("order_n", "ngram", "cnt")

    def merge(self, delivery: DataFrame) -> bool:
        """Add a delivery's counting lines (identical lines once); False if already merged.

        If another delivery is committed meanwhile, this one is merged again with its result.
        """
        digest = delivery_digest(delivery.select("order_n", "line"))
        new = count_delivery(distinct_counting_lines(counting_lines(delivery)))
        while True:
            number, state = self._read_state()
            if state is None:
                raise RuntimeError(f"{self.root} holds no counts yet")
            if digest in state["deliveries"]:
                return False
            folder = self._write_counts(merge_counts(self._saved_counts(state), new))
            if self._commit(number, {"counts": folder, "deliveries": state["deliveries"] + [digest], "model": None}):
                return True

    def refresh_model(self, collapse: bool = True) -> DataFrame:
        """Rebuild the model from the current counts unless it is already built for them."""
        while True:
            number, state = self._read_state()
            if state is None:
                raise RuntimeError(f"{self.root} holds no counts yet")
            if state.get("model") is None:
                folder = self._new_folder("model")
                publish_from_counts(self._saved_counts(state), folder, collapse)
                state = dict(state, model=folder)
                if not self._commit(number, state):
                    continue  # the counts have changed meanwhile
            return read_numbered(self.spark, f"{state['model']}/model")


class IngestStore(_Store):
    """Typed records and quarantined lines of ingested deliveries.

    Layout: `batches/<id>/records` and `batches/<id>/quarantine` (Parquet); the latest
    commit lists every committed batch folder and the digests of ingested deliveries.
    """

    def ingest(self, delivery: DataFrame) -> bool:
        """Parse and store one delivery; False when it was ingested before."""
        digest = delivery_digest(delivery.select("rec_id", "order_n", "line"))
        folder = None
        while True:
            number, state = self._read_state()
            state = state or {"batches": [], "deliveries": []}
            if digest in state["deliveries"]:
                return False
            if folder is None:
                folder = self._new_folder("batches")
                ingest_lines(delivery).write.mode("errorifexists").parquet(f"{folder}/records")
                quarantine_lines(delivery).write.mode("errorifexists").parquet(f"{folder}/quarantine")
            record = {"batches": state["batches"] + [folder], "deliveries": state["deliveries"] + [digest]}
            if self._commit(number, record):
                return True

    def _read(self, part: str) -> DataFrame:
        state = self.state()
        if not state or not state["batches"]:
            raise RuntimeError(f"{self.root} holds no ingested delivery yet")
        return self.spark.read.parquet(*[f"{b}/{part}" for b in state["batches"]])

    def records(self) -> DataFrame:
        return self._read("records")

    def quarantine(self) -> DataFrame:
        return self._read("quarantine")
