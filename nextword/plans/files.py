"""Whole model builds from stored files to a new output folder, as a command starts them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.functions.text import strict_long, tab_fields
from nextword.plans import workspace
from nextword.plans.steps import build_model_job, publish_from_counts
from nextword.sources.corpus import read_ngram_sequencefile
from nextword.sources.counts import save_summed_counts
from nextword.sources.lines import read_lines


def _refuse_existing(spark: SparkSession, out_dir: str) -> None:
    if workspace.exists(spark, out_dir):
        raise FileExistsError(f"{out_dir} exists already; name a new folder")


def model_from_sequencefiles(spark: SparkSession, corpora: list[str], out_dir: str) -> DataFrame:
    """The sorted next-word table of the 1-, 2- and 3-gram corpora stored as SequenceFiles of text lines.

    A line counts if its first field is an accepted n-gram and its third a plain number; the others are
    skipped. Counts, model and their text lines are saved under `out_dir`, which must not exist.
    """
    _refuse_existing(spark, out_dir)
    field = tab_fields("line")
    records = [
        read_ngram_sequencefile(spark, path).select(
            F.get(field, 0).alias("ngram"), strict_long(F.get(field, 2)).alias("occurrences")
        )
        for path in corpora
    ]
    return build_model_job(*records, out_dir)


def model_from_count_folders(spark: SparkSession, folders: list[str], out_dir: str) -> DataFrame:
    """The sorted next-word table from the text folders of saved 1-, 2- and 3-gram counts.

    The order of a line is that of its folder; the corpus total is on its own key in the first one. The
    model and its text lines are saved under `out_dir`, which must not exist.
    """
    _refuse_existing(spark, out_dir)
    lines = [read_lines(spark, path).select(F.lit(n).alias("order_n"), "line") for n, path in enumerate(folders, 1)]
    counts = save_summed_counts(reduce(DataFrame.union, lines), f"{out_dir}/summed_counts")
    return publish_from_counts(counts, out_dir)
