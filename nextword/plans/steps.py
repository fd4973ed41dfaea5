"""Jobs that save their outputs: the counting steps, whole model builds and a resumable run.

Every job writes into a folder it is given and fails if an output folder already
exists (Spark's `errorifexists` mode), so a result is never silently replaced. Working
copies are Parquet; the text layouts are written beside them for exchange. Later steps
read the saved outputs back, which cuts the lineage between steps: a lost executor
recomputes at most the step it was running.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.operators.components import drop_incomplete
from nextword.operators.counting import corpus_total
from nextword.operators.joins import join_bigram_counts, join_unigram_counts, split_trigram
from nextword.operators.scoring import collapse_ties, number_rows, save_numbered, sort_model, sort_without_ties, trigram_probability
from nextword.plans import workspace
from nextword.plans.model import corpus_counts, model_from_count_table, score_counts
from nextword.schemas import HEBREW_LETTERS
from nextword.sources.counts import write_counts_tsv
from nextword.sources.model import write_model_tsv


def save(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table (never over an existing folder) and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def count_step(
    records: DataFrame,
    n: int,
    out_dir: str,
    letter: str = HEBREW_LETTERS,
    min_len: int = 2,
    on_malformed: str = "drop",
    text: bool = True,
    c0_mode: str = "records",
) -> DataFrame:
    """Steps 1 to 3: count one corpus order into `out_dir/counts` (Parquet) and `out_dir/text`.

    For order 1 the corpus total is written as the sentinel line of the text output and
    as `out_dir/total`. Returns the saved (ngram, cnt, records) table.
    """
    counts = save(corpus_counts(records, n, letter, min_len, on_malformed), f"{out_dir}/counts")
    total = None
    if n == 1:
        total = save(corpus_total(counts, c0_mode), f"{out_dir}/total")
    if text:
        write_counts_tsv(counts, f"{out_dir}/text", total)
    return counts


def publish_model(model: DataFrame, out_dir: str, text: bool = True, collapse: bool = False) -> DataFrame:
    """Order, number and save a model: `out_dir/model` (for `read_numbered`) and `out_dir/model_text`.

    With `collapse`, only the smallest next word of a context's equal scores is kept.

    The text part files, read in name order, give the lines in model order.
    """
    ordered = sort_without_ties(model) if collapse else sort_model(model)
    numbered = save_numbered(ordered, f"{out_dir}/model")
    if text:
        # The lines hold no positions, so the saved rows are enough.
        write_model_tsv(model.sparkSession.read.parquet(f"{out_dir}/model"), f"{out_dir}/model_text")
    return numbered


def publish_from_counts(counts: DataFrame, out_dir: str, collapse: bool = True) -> DataFrame:
    """Score a summed count table and publish the model under `out_dir`."""
    scored = model_from_count_table(counts, collapse=False, pairs_path=f"{out_dir}/pairs")
    return publish_model(scored, out_dir, collapse=collapse)


def build_model_job(
    gram1: DataFrame,
    gram2: DataFrame,
    gram3: DataFrame,
    out_dir: str,
    letter: str = HEBREW_LETTERS,
    min_len: int = 2,
    c0_mode: str = "records",
    collapse: bool = True,
    on_malformed: str = "drop",
    count_text: bool = True,
) -> DataFrame:
    """The whole job: count the three corpora, then score, sort and save the model.

    `count_text=False` keeps the counts in Parquet only (no count text lines).
    """
    uni = count_step(gram1, 1, f"{out_dir}/1gram", letter, min_len, on_malformed, count_text, c0_mode)
    bi = count_step(gram2, 2, f"{out_dir}/2gram", letter, min_len, on_malformed, count_text)
    tri = count_step(gram3, 3, f"{out_dir}/3gram", letter, min_len, on_malformed, count_text)
    total = uni.sparkSession.read.parquet(f"{out_dir}/1gram/total")
    return publish_model(score_counts(uni, bi, tri, total, False, f"{out_dir}/pairs"), out_dir, collapse=collapse)


def min_count_model_job(
    gram1: DataFrame, gram2: DataFrame, gram3: DataFrame, out_dir: str, quantile: float = 0.5, accuracy: int = 1_000
) -> DataFrame:
    """The model of the trigrams whose count reaches the approximate `quantile` of all trigram counts.

    The rank error of the threshold is at most 1/accuracy; it is in the column min_count. Word and pair
    counts still come from all records, so a trigram that stays keeps its score.
    """
    uni, bi, tri = (count_step(g, n, f"{out_dir}/{n}gram", text=False) for n, g in enumerate((gram1, gram2, gram3), 1))
    least = F.lit(tri.agg(F.percentile_approx("cnt", quantile, accuracy)).first()[0]).cast("bigint")
    frequent = tri.where(F.col("cnt") >= least)
    model = score_counts(uni, bi, frequent, corpus_total(uni), collapse=False, pairs_path=f"{out_dir}/pairs")
    return publish_model(model, out_dir, collapse=True).withColumn("min_count", least)


# ---------------------------------------------------------------------------------------
# Resumable seven-step run
# ---------------------------------------------------------------------------------------

STEPS = ("unigram_count", "bigram_count", "trigram_count", "unigram_join", "bigram_join", "probability", "sort")


def _fingerprint(spark: SparkSession, paths: list[str]) -> list[dict]:
    """Names, sizes and modification times of every file under the input paths."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        it = fs.listFiles(p, True)
        files = []
        while it.hasNext():
            st = it.next()
            files.append([str(st.getPath()), int(st.getLen()), int(st.getModificationTime())])
        out.append({"path": path, "files": sorted(files)})
    return out


class ResumableModelBuild:
    """The seven steps with saved outputs, restartable after a stop at any point.

    Layout of `run_dir`:
        manifest.json             inputs (with file sizes and times) and parameters
        <step>/attempt-<id>/      output of one attempt at a step
        <step>/_COMPLETE.json     names the attempt whose whole output was written

    A step is complete only once its marker exists; the marker is created after the
    output is fully written. On restart, complete steps are skipped and read from their
    marked attempt; an attempt without a marker (a step stopped half-way) is ignored and
    the step runs again into a new attempt folder, so no output mixes two attempts.
    A run folder made from other inputs or parameters is refused.
    """

    def __init__(
        self,
        spark: SparkSession,
        gram_paths: list[str],
        run_dir: str,
        letter: str = HEBREW_LETTERS,
        min_len: int = 2,
        c0_mode: str = "records",
        collapse: bool = True,
        on_malformed: str = "drop",
    ):
        if len(gram_paths) != 3:
            raise ValueError("three corpus paths are needed: orders 1, 2 and 3")
        self.spark = spark
        self.paths = list(gram_paths)
        self.run_dir = run_dir.rstrip("/")
        self.params = {
            "letter": letter,
            "min_len": min_len,
            "c0_mode": c0_mode,
            "collapse": collapse,
            "on_malformed": on_malformed,
        }

    # -- bookkeeping --------------------------------------------------------------------
    def _manifest(self) -> dict:
        manifest = {"inputs": _fingerprint(self.spark, self.paths), "params": self.params}
        manifest["id"] = hashlib.sha256(json.dumps(manifest, sort_keys=True).encode()).hexdigest()
        return manifest

    def _check_manifest(self) -> None:
        path = f"{self.run_dir}/manifest.json"
        current = self._manifest()
        if workspace.exists(self.spark, path):
            saved = workspace.read_json(self.spark, path)
            if saved.get("id") != current["id"]:
                raise RuntimeError(
                    f"{self.run_dir} holds a run made from other inputs or parameters; use a new folder"
                )
        else:
            workspace.write_json(self.spark, path, current)

    def _marker(self, step: str) -> str:
        return f"{self.run_dir}/{step}/_COMPLETE.json"

    def is_complete(self, step: str) -> bool:
        return workspace.exists(self.spark, self._marker(step))

    def output(self, step: str) -> str:
        return workspace.read_json(self.spark, self._marker(step))["output"]

    def _read(self, step: str, name: str = "out") -> DataFrame:
        return self.spark.read.parquet(f"{self.output(step)}/{name}")

    def _run_step(self, step: str, body) -> None:
        if self.is_complete(step):
            return
        attempt = f"{self.run_dir}/{step}/attempt-{uuid.uuid4().hex}"
        body(attempt)
        workspace.write_json(self.spark, self._marker(step), {"output": attempt})

    # -- steps --------------------------------------------------------------------------
    def _count(self, n: int):
        def body(out: str) -> None:
            records = self.spark.read.parquet(self.paths[n - 1])
            p = self.params
            counts = save(
                corpus_counts(records, n, p["letter"], p["min_len"], p["on_malformed"]), f"{out}/out"
            )
            if n == 1:
                save(corpus_total(counts, p["c0_mode"]), f"{out}/total")

        return body

    def _unigram_join(self, out: str) -> None:
        tri = split_trigram(self._read("trigram_count").select("ngram"))
        wide = join_unigram_counts(tri, self._read("unigram_count"), how="inner")
        total = self._read("unigram_count", "total")
        save(wide.crossJoin(F.broadcast(total)).select("ngram", "c1", "n1", "c0"), f"{out}/out")

    def _bigram_join(self, out: str) -> None:
        tri = split_trigram(self._read("trigram_count").select("ngram"))
        wide = join_bigram_counts(tri, self._read("bigram_count"), how="inner")
        save(wide.select("ngram", "c2", "n2"), f"{out}/out")

    def _probability(self, out: str) -> None:
        tri = self._read("trigram_count").select("ngram", F.col("cnt").alias("n3"))
        wide = tri.join(self._read("unigram_join"), "ngram").join(self._read("bigram_join"), "ngram")
        scored = trigram_probability(split_trigram(drop_incomplete(wide)))
        save(scored, f"{out}/out")

    def _sort(self, out: str) -> None:
        model = self._read("probability")
        if self.params["collapse"]:
            model = collapse_ties(model)
        numbered = number_rows(sort_model(model))
        numbered.write.mode("errorifexists").parquet(f"{out}/out")
        write_model_tsv(numbered, f"{out}/text")

    def run(self, stop_after: str | None = None) -> DataFrame | None:
        """Run the missing steps in order; with `stop_after`, stop once that step is done."""
        self._check_manifest()
        bodies = {
            "unigram_count": self._count(1),
            "bigram_count": self._count(2),
            "trigram_count": self._count(3),
            "unigram_join": self._unigram_join,
            "bigram_join": self._bigram_join,
            "probability": self._probability,
            "sort": self._sort,
        }
        for step in STEPS:
            self._run_step(step, bodies[step])
            if step == stop_after:
                return None
        return self._read("sort")
