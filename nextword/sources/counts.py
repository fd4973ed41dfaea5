"""Saved n-gram counts: `ngram<TAB>count` lines, with the corpus total on a sentinel key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.functions.text import after_first_tab, before_first_tab, strict_long, word_count
from nextword.operators.counting import checked_sum
from nextword.schemas import SENTINEL


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Split each line at its first tab: key (whole line if no tab) and base-10 count.

    The count accepts ASCII digits with an optional sign; anything else is NULL.
    Other columns (such as `order_n`) are kept.
    """
    keep = [c for c in lines.columns if c != "line"]
    return lines.select(
        *keep,
        before_first_tab("line").alias("ngram"),
        strict_long(after_first_tab("line"), signed=True).alias("cnt"),
    )


def read_counts_tsv(lines: DataFrame) -> DataFrame:
    """Typed count rows, one per line, with the corpus-total lines set apart."""
    return parse_count_lines(lines).where(F.col("ngram") != F.lit(SENTINEL))


def read_corpus_total(lines: DataFrame) -> DataFrame:
    """One row `c0`: the summed counts of order-1 sentinel lines (0 when there is none)."""
    parsed = parse_count_lines(lines)
    if "order_n" in parsed.columns:
        parsed = parsed.where(F.col("order_n") == 1)
    return parsed.where(F.col("ngram") == F.lit(SENTINEL)).agg(
        F.coalesce(checked_sum("cnt", "corpus total"), F.lit(0)).cast("bigint").alias("c0")
    )


def summed_counts(lines: DataFrame) -> DataFrame:
    """(order_n, ngram, cnt): counts of lines with the same order and key added up.

    The empty key and lines whose count is not a number are ignored; the sentinel key
    stays, so the corpus total travels with the counts.
    """
    parsed = parse_count_lines(lines)
    return (
        parsed.where((F.col("ngram") != F.lit("")) & F.col("cnt").isNotNull())
        .groupBy("order_n", "ngram")
        .agg(checked_sum("cnt", "saved count").cast("bigint").alias("cnt"))
    )


def save_summed_counts(lines: DataFrame, path: str) -> DataFrame:
    """`summed_counts` written to a new folder and read back: a lookup reads only the part of its order."""
    summed_counts(lines).write.mode("errorifexists").partitionBy("order_n").parquet(path)
    return lines.sparkSession.read.parquet(path).select("order_n", "ngram", "cnt")


def scoring_counts(counts: DataFrame) -> DataFrame:
    """Rows of a summed count table usable as n-gram counts: the key is exactly order_n
    non-empty words joined by single spaces, and not the sentinel."""
    key = F.col("ngram")
    ok = (
        (key != F.lit(SENTINEL))
        & (key != F.lit(""))
        & ~(key.startswith(" ") | key.endswith(" ") | key.contains("  "))
        & (word_count(key) == F.col("order_n"))
    )
    return counts.where(ok)


def total_of(counts: DataFrame) -> DataFrame:
    """One row `c0`: the order-1 sentinel count of a summed table, or NULL without one."""
    return counts.where((F.col("order_n") == 1) & (F.col("ngram") == F.lit(SENTINEL))).agg(
        checked_sum("cnt", "corpus total").cast("bigint").alias("c0")
    )


def saved_counts(lines: DataFrame) -> DataFrame:
    """Counts per (order_n, ngram), adding up repeated keys; the total and the empty key removed.

    Keys of an order must have that order's number of non-empty words; lines with a
    count that is not a number are ignored.
    """
    return scoring_counts(summed_counts(lines))


def counts_of_order(counts: DataFrame, n: int) -> DataFrame:
    """(ngram, cnt) of one order from a (order_n, ngram, cnt) table."""
    return counts.where(F.col("order_n") == n).select("ngram", "cnt")


def count_lines_text(counts: DataFrame, total: DataFrame | None = None) -> DataFrame:
    """Text lines `ngram<TAB>count`; the total, when given, becomes the sentinel line."""
    lines = counts.select(F.concat_ws("\t", F.col("ngram"), F.col("cnt").cast("string")).alias("value"))
    if total is not None:
        lines = lines.unionByName(
            total.select(F.concat_ws("\t", F.lit(SENTINEL), F.col("c0").cast("string")).alias("value"))
        )
    return lines


def write_counts_tsv(counts: DataFrame, path: str, total: DataFrame | None = None) -> None:
    """Write counts (and the total line) as UTF-8 text; an existing folder is an error."""
    count_lines_text(counts, total).write.mode("errorifexists").text(path)
