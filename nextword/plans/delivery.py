"""New corpus deliveries: raw lines checked, counted and merged into saved counts.

A delivery is a table of raw corpus lines `ngram<TAB>year<TAB>occurrences<TAB>pages<TAB>books`
with the corpus order of the file each came from. Two readings of a line exist:

* ingestion (typed records) is strict: exactly five fields, an accepted n-gram and
  plain ASCII digits in fields 2 to 5; other lines go to quarantine with a reason;
* counting follows the counting jobs: a line counts when it has three or more fields,
  an accepted n-gram and a plain count in field 3; the other fields are not looked at.

Every function is a lazy DataFrame plan; shuffles are keyed by n-gram and aggregate
partially on the map side, so a very common n-gram is collapsed before it travels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextword.functions.text import accepted_for_order, rtrim_spaces, strict_int, strict_long, tab_fields
from nextword.operators.counting import checked_sum
from nextword.schemas import HEBREW_LETTERS, SENTINEL

QUARANTINE_REASONS = ("fields", "ngram", "number")


def _field(i: int) -> Column:
    return F.get(tab_fields("line"), i)


def _ngram_ok(letter: str, min_len: int) -> Column:
    return accepted_for_order(_field(0), "order_n", letter, min_len)


def line_reason(letter: str = HEBREW_LETTERS, min_len: int = 2) -> Column:
    """First reason a delivered line is not a valid record, or NULL for a valid line.

    'fields': not exactly five tab-separated fields; 'ngram': field 1 is not accepted
    for the line's order; 'number': a field of 2 to 5 is not plain digits fitting its
    type (32 bits for the year, 64 for the counts). A carriage return fails field 5.
    """
    numbers_ok = strict_int(_field(1)).isNotNull()
    for i in (2, 3, 4):
        numbers_ok = numbers_ok & strict_long(_field(i)).isNotNull()
    return (
        F.when(F.size(tab_fields("line")) != 5, F.lit("fields"))
        .when(~_ngram_ok(letter, min_len), F.lit("ngram"))
        .when(~numbers_ok, F.lit("number"))
    )


def ingest_lines(lines: DataFrame, letter: str = HEBREW_LETTERS, min_len: int = 2) -> DataFrame:
    """Valid delivered lines as typed records (rec_id, order_n, ngram, year, occurrences, pages, books)."""
    return lines.where(line_reason(letter, min_len).isNull()).select(
        "rec_id",
        "order_n",
        rtrim_spaces(_field(0)).alias("ngram"),
        strict_int(_field(1)).alias("year"),
        strict_long(_field(2)).alias("occurrences"),
        strict_long(_field(3)).alias("pages"),
        strict_long(_field(4)).alias("books"),
    )


def quarantine_lines(lines: DataFrame, letter: str = HEBREW_LETTERS, min_len: int = 2) -> DataFrame:
    """Invalid delivered lines, unchanged, with the first reason: (rec_id, order_n, reason, line)."""
    return (
        lines.select("rec_id", "order_n", line_reason(letter, min_len).alias("reason"), "line")
        .where(F.col("reason").isNotNull())
    )


def counting_lines(
    lines: DataFrame, letter: str = HEBREW_LETTERS, min_len: int = 2, on_malformed: str = "drop"
) -> DataFrame:
    """Delivered lines as the counting jobs read them: (order_n, line, ngram, occurrences).

    A line counts when it has three or more fields, field 1 is accepted for its order
    and field 3 is plain ASCII digits within 64 bits. With `on_malformed="fail"`, an
    accepted line whose count is not such a number stops the job.
    """
    occ = strict_long(_field(2))
    accepted = lines.where((F.size(tab_fields("line")) >= 3) & _ngram_ok(letter, min_len))
    if on_malformed == "fail":
        occ = F.when(
            occ.isNull(), F.raise_error(F.concat(F.lit("malformed count in delivered line: "), F.col("line")))
        ).otherwise(occ)
    elif on_malformed != "drop":
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    return accepted.select(
        "order_n", "line", rtrim_spaces(_field(0)).alias("ngram"), occ.cast("bigint").alias("occurrences")
    ).where(F.col("occurrences").isNotNull())


def count_delivery(counting: DataFrame) -> DataFrame:
    """(order_n, ngram, cnt, records) summed over counting lines, repeats included."""
    return counting.groupBy("order_n", "ngram").agg(
        checked_sum("occurrences", "delivery count").cast("bigint").alias("cnt"),
        F.count(F.lit(1)).alias("records"),
    )


def distinct_counting_lines(counting: DataFrame) -> DataFrame:
    """Counting lines with identical (order_n, line) kept once (a line sent again adds nothing)."""
    return counting.dropDuplicates(["order_n", "line"])


def delivery_total(delivery_counts: DataFrame) -> DataFrame:
    """One row (order_n 1, sentinel, number of counting order-1 lines)."""
    return delivery_counts.where(F.col("order_n") == 1).agg(
        F.lit(1).alias("order_n"),
        F.lit(SENTINEL).alias("ngram"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("cnt"),
    )


def counts_with_total(delivery_counts: DataFrame) -> DataFrame:
    """(order_n, ngram, cnt) of a delivery plus its sentinel total row."""
    return delivery_counts.select("order_n", "ngram", "cnt").unionByName(delivery_total(delivery_counts))


def merge_counts(old: DataFrame, delivery_counts: DataFrame) -> DataFrame:
    """Upsert: (order_n, ngram, cnt) = old count (0 if absent) + delivery count.

    `old` holds (order_n, ngram, cnt) with the total on the sentinel key of order 1;
    `delivery_counts` holds (order_n, ngram, cnt, records). The delivery's record count
    of order 1 raises the total. One aggregate over the union, keyed by (order_n, ngram).
    """
    new = counts_with_total(delivery_counts)
    return (
        old.select("order_n", "ngram", "cnt")
        .unionByName(new)
        .groupBy("order_n", "ngram")
        .agg(checked_sum("cnt", "merged count").cast("bigint").alias("cnt"))
    )
