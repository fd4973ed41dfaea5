"""Checks of corpora, saved counts and saved models before they are used.

Each check lists offending rows with a reason; good rows give nothing. All of them are
single scans or partial aggregates, so they run at the size of the data they check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextword.functions.text import (
    after_first_tab,
    before_first_tab,
    has_tab,
    is_finite_decimal,
    tab_fields,
)
from nextword.operators.rows import repeat_rows
from nextword.schemas import SENTINEL
from nextword.sources.counts import parse_count_lines, scoring_counts
from nextword.sources.model import read_model_tsv


def duplicate_records(records_by_order: dict[int, DataFrame]) -> DataFrame:
    """Per (order_n, rec_id) delivered more than once: number of copies and whether all agree.

    Copies agree when the smallest and largest whole row are equal (NULL equal to NULL),
    which a partial aggregate decides without gathering the copies.
    """
    parts = []
    for n, records in sorted(records_by_order.items()):
        row = F.struct(*[F.col(c) for c in records.columns])
        parts.append(
            records.groupBy("rec_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .where(F.col("copies") > 1)
            .select(
                F.lit(n).alias("order_n"),
                "rec_id",
                "copies",
                F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def incomplete_trigrams(count_lines: DataFrame) -> DataFrame:
    """Saved trigrams lacking a word or word-pair count, with a flag per missing lookup.

    A key counts as present whatever its line's count says; unreadable counts have a check of their own.
    """
    counts = scoring_counts(parse_count_lines(count_lines)).select("order_n", "ngram").distinct()

    def keys(n: int, name: str) -> DataFrame:
        return counts.where(F.col("order_n") == n).select(
            F.col("ngram").alias(name), F.lit(True).alias(f"_has_{name}")
        )

    def w(i: int) -> Column:
        return F.split_part(F.col("ngram"), F.lit(" "), F.lit(i))

    tri = counts.where(F.col("order_n") == 3).select("ngram")
    tri = tri.select(
        "ngram",
        w(2).alias("w2"),
        w(3).alias("w3"),
        F.concat_ws(" ", w(1), w(2)).alias("context"),
        F.concat_ws(" ", w(2), w(3)).alias("suffix"),
    )
    joined = (
        tri.join(keys(1, "w2"), "w2", "left")
        .join(keys(1, "w3"), "w3", "left")
        .join(keys(2, "context"), "context", "left")
        .join(keys(2, "suffix"), "suffix", "left")
    )
    flags = [
        F.col("_has_w2").isNull().alias("missing_c1"),
        F.col("_has_w3").isNull().alias("missing_n1"),
        F.col("_has_context").isNull().alias("missing_c2"),
        F.col("_has_suffix").isNull().alias("missing_n2"),
    ]
    out = joined.select("ngram", *flags)
    return out.where(F.col("missing_c1") | F.col("missing_n1") | F.col("missing_c2") | F.col("missing_n2"))


def finite(prob: Column) -> Column:
    return prob.isNotNull() & ~F.isnan(prob) & (F.abs(prob) != float("inf"))


def dropped_tie_rows(model_lines: DataFrame) -> DataFrame:
    """Saved model lines the tie rule removes.

    Lines with equal (w1, w2, prob) form a group; one line with the smallest w3 is kept
    and every other line is listed, repeats included. Identical lines are first counted
    (a partial aggregate), then each group's smallest next word is joined back, so a
    group holding a large share of all lines never has to fit in one task.
    """
    rows = read_model_tsv(model_lines).where(finite(F.col("prob")))
    group = ["w1", "w2", "prob"]
    copies = rows.groupBy(*group, "w3").agg(F.count(F.lit(1)).alias("_n"))
    smallest = rows.groupBy(*group).agg(F.min("w3").alias("_min"))
    cond = [copies[c].eqNullSafe(smallest[c]) for c in group]
    joined = copies.join(smallest, cond).select(*[copies[c] for c in group], "w3", "_n", "_min")
    extra = joined.select(
        "w1", "w2", "w3", "prob",
        F.when(F.col("w3").eqNullSafe(F.col("_min")), F.col("_n") - 1).otherwise(F.col("_n")).alias("_times"),
    )
    return repeat_rows(extra, "_times").select("w1", "w2", "w3", "prob")


def unusual_scores(model_lines: DataFrame) -> DataFrame:
    """Saved model lines whose prob is above 1, NaN or infinite, with the kind."""
    rows = read_model_tsv(model_lines)
    p = F.col("prob")
    kind = (
        F.when(F.isnan(p), F.lit("nan"))
        .when(F.abs(p) == float("inf"), F.lit("infinite"))
        .when(p > 1, F.lit("above_one"))
    )
    return rows.withColumn("kind", kind).where(F.col("kind").isNotNull())


def validate_model_lines(model_lines: DataFrame) -> DataFrame:
    """Bad saved model lines with the first reason: 'fields', 'words' or 'prob'."""
    f = tab_fields("line")
    fields_ok = (F.size(f) == 3) & (F.get(f, 2) == F.lit(""))
    words_ok = F.get(f, 0).rlike(r"\A[^ ]+ [^ ]+ [^ ]+\z")
    prob_ok = is_finite_decimal(F.get(f, 1))
    reason = (
        F.when(~fields_ok, F.lit("fields")).when(~words_ok, F.lit("words")).when(~prob_ok, F.lit("prob"))
    )
    return model_lines.select("line", reason.alias("reason")).where(F.col("reason").isNotNull())


def validate_count_lines(count_lines: DataFrame) -> DataFrame:
    """Bad saved count lines with the first reason.

    'no_tab', 'count' (not digits for 1 to 2^63-1), 'empty_key', 'total_misplaced'
    (total key outside order 1) or 'words' (not exactly order_n non-empty words).
    """
    key = before_first_tab("line")
    value = after_first_tab("line")
    count = F.when(value.rlike(r"\A[0-9]+\z"), value.try_cast("bigint"))
    order = F.col("order_n")
    n_words = F.size(F.split(key, " ", -1))
    words_ok = key.rlike(r"\A[^ ]+(?: [^ ]+)*\z") & (n_words == order)
    reason = (
        F.when(~has_tab("line"), F.lit("no_tab"))
        .when(count.isNull() | (count < 1), F.lit("count"))
        .when(key == F.lit(""), F.lit("empty_key"))
        .when((key == F.lit(SENTINEL)) & (order != 1), F.lit("total_misplaced"))
        .when((key != F.lit(SENTINEL)) & ~words_ok, F.lit("words"))
    )
    return count_lines.select("order_n", "line", reason.alias("reason")).where(F.col("reason").isNotNull())
