"""Removal of lines that an earlier document has already.

Documents come in batches, by ascending id. The keys of all lines seen so far lie in sorted runs of hashes: each
batch is anti-joined with the runs and adds its own new keys as one more run. Runs are kept in levels; once a
level holds FAN of them, they are merged into one run of the next level, so that a batch never meets many runs.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.jobs.tables import table_path
from nextword.llm.shared import named, saved
from nextword.plans.workspace import new_run_folder

FAN = 3
LEAST = 10  # shorter keys may repeat freely
HASHES = ["h1", "h2"]  # 128 bits: no two of many billions of lines share them
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """Levels of sorted runs of line hashes in `folder`."""

    def __init__(self, folder: str):
        self.folder, self.levels, self.written = folder, [[]], 0

    def _write(self, keys: DataFrame) -> DataFrame:
        self.written += 1
        ordered = keys.select(*HASHES).repartitionByRange(*HASHES).sortWithinPartitions(*HASHES)
        return saved(ordered, f"{self.folder}/run-{self.written}")

    def seen(self, keys: DataFrame) -> DataFrame:
        """`keys`, distinct, with whether a run holds each."""
        runs = [run for level in self.levels for run in level]
        if not runs:
            return keys.withColumn("seen", F.lit(False))
        held = reduce(DataFrame.union, runs).withColumn("held", F.lit(True))  # runs have no key in common
        return keys.join(held, HASHES, "left").withColumn("seen", F.coalesce("held", F.lit(False))).drop("held")

    def add(self, keys: DataFrame) -> None:
        """Add keys that no run holds; merge the runs of a full level."""
        self.levels[0].append(self._write(keys))
        for i, level in enumerate(self.levels):
            if len(level) >= FAN:
                self.levels[i : i + 2] = [[], [*(self.levels[i + 1] if i + 1 < len(self.levels) else []), self._write(reduce(DataFrame.union, level))]]


def line_key(line: F.Column) -> F.Column:
    """What makes lines equal: the line without ASCII white space at its ends, A to Z in lower case."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    # lower() changes letters of all scripts, translate() only the given ones but takes longer.
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def drop_repeated_lines(docs: DataFrame, folder: str, batches: int = 4, counts: bool = True) -> DataFrame:
    """`docs` with each repeated line kept only in the document with the smallest doc_id that has it.

    Lines are parted by line feeds. Keys of at least LEAST characters found in several documents lose their lines in
    all but the first of these; other lines stay as they are. A null text is an empty one, with a single line.
    Rows with one doc_id count as one document; rows without one keep all lines. With `counts`, columns n_lines (before)
    and n_dropped are added, or replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines, row = F.split(text, "\n", -1), F.xxhash64(text)
    cuts = docs.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    batch = reduce(lambda a, b: a + b, [(F.col("doc_id") > cut).cast("int") for cut in cuts], F.lit(0))
    found = docs.where("doc_id IS NOT NULL").select("doc_id", row.alias("row"), batch.alias("batch"), F.posexplode(lines).alias("at", "line"))
    key = found.select("doc_id", "row", "batch", "at", line_key(F.col("line")).alias("key")).where(F.length("key") >= LEAST)
    hashed = key.select("doc_id", "row", "batch", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    hashed.write.partitionBy("batch").parquet(f"{folder}/lines")
    hashed = docs.sparkSession.read.schema(hashed.schema).parquet(f"{folder}/lines")

    runs, dropped = LineRuns(f"{folder}/runs"), []
    for i in range(batches):
        own = hashed.where(F.col("batch") == i)
        keys = own.groupBy(*HASHES).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        keys = saved(runs.seen(keys), f"{folder}/keys-{i}")
        if i < batches - 1:
            runs.add(keys.where("NOT seen"))
        repeated = keys.where("seen OR first <> last")
        dropped.append(own.join(repeated, HASHES).where("seen OR doc_id <> first").select("doc_id", "row", "at"))
    gone = reduce(DataFrame.union, dropped).groupBy("doc_id", "row").agg(F.collect_set("at").alias("gone"))

    own = [c for c in docs.columns if not counts or c not in ("n_lines", "n_dropped")]
    whole = docs.select(F.struct(*named(own)).alias("doc"), F.col("doc_id"), row.alias("row")).join(gone, ["doc_id", "row"], "left")
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    lines = F.split(text, "\n", -1)
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    kept = F.when(F.col("gone").isNull(), text).otherwise(F.array_join(F.transform(stay, lambda at: F.get(lines, at)), "\n"))
    counted = [F.size(lines).cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped")]
    return whole.select(*(kept.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in own), *(counted if counts else []))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document, and the digest of what is left of its text."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    kept = drop_repeated_lines(docs, new_run_folder(spark, "lines"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
