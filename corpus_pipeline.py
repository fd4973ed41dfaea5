"""From raw documents to training batches: toxic texts out, repeated lines out, near copies out, then packing.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with their columns, whatever their names; the
last returns the batches. Null texts count as empty ones, and none are left out for that. Rows without a doc_id pass all
stages. Rows of one doc_id are one document to the stages that compare documents. Tables without rows stay so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.jobs.tables import table_path
from nextword.llm.lines import drop_repeated_lines
from nextword.llm.near_documents import near_duplicate_documents
from nextword.llm.packing import pack_documents
from nextword.llm.shared import saved
from nextword.llm.toxicity import fit_toxicity, held_out, score_toxicity
from nextword.plans.workspace import new_run_folder

SCORE = "toxicity of the text"  # beside the documents' own columns


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier doesn't call toxic."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "toxic")
    weights = fit_toxicity(docs, labels.where(~held_out()))
    return score_toxicity(docs, weights, SCORE).where(F.col(SCORE) < 0.5).drop(SCORE)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, without the lines that an earlier one has; n_chars follows the text."""
    kept = drop_repeated_lines(docs, new_run_folder(spark, "lines"), counts=False)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    folder = new_run_folder(spark, "near_documents")
    copies = saved(near_duplicate_documents(docs, folder).where("NOT kept").select("doc_id").distinct(), f"{folder}/removed")
    return docs.join(copies, docs["doc_id"] == copies["doc_id"], "left_anti")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The width, batch and slot of each document left."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each one's result is saved and read by the next."""
    docs, folder = spark.read.parquet(table_path(data_dir, "documents")), new_run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
