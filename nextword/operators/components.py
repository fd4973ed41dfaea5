"""The long (trigram, role, value) interchange layout and its wide form.

The exchange layout carries a trigram's six formula inputs as one text line per role.
Inside Spark the inputs are columns of one row; these operators convert between the two
and apply the completeness rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextword.schemas import ROLES


def components_long(wide: DataFrame, roles: list[str]) -> DataFrame:
    """Wide rows -> one (ngram, role, value) row per role that has a value."""
    return (
        wide.select("ngram", *[F.col(r).cast("bigint").alias(r) for r in roles])
        .unpivot("ngram", roles, "role", "value")
        .where(F.col("value").isNotNull())
    )


def union_components(*parts: DataFrame) -> DataFrame:
    """UNION ALL of long component tables; nothing is merged or removed."""
    return reduce(DataFrame.unionByName, [p.select("ngram", "role", "value") for p in parts])


def trigram_counts_as_component(trigram_counts: DataFrame) -> DataFrame:
    """Trigram counts labelled with the role n3."""
    return trigram_counts.select("ngram", F.lit("n3").alias("role"), F.col("cnt").alias("value"))


def assemble_components(long: DataFrame) -> DataFrame:
    """One wide row per trigram with c0, c1, n1, c2, n2, n3; a repeated role takes its max.

    A conditional aggregate per role (rather than `pivot`) keeps the role list fixed, so
    no extra job is run to discover the pivot values, and it aggregates partially before
    the shuffle.
    """
    return long.groupBy("ngram").agg(
        *[F.max(F.when(F.col("role") == r, F.col("value"))).cast("bigint").alias(r) for r in ROLES]
    )


def complete() -> Column:
    """Condition: all six inputs present and the denominators c0, c1, c2 above zero.

    The denominators are tested together. Tests of c1 and c2 alone would be moved into the lookup of the first word pair,
    which could then no longer share its word pairs, already joined and shuffled, with the lookup of the last one.
    """
    cond = reduce(lambda a, b: a & b, [F.col(r).isNotNull() for r in ROLES])
    return cond & (F.least("c0", "c1", "c2") > 0)


def drop_incomplete(wide: DataFrame) -> DataFrame:
    """Keep trigrams that can be scored; others have no probability."""
    return wide.where(complete())


def concat_values(long: DataFrame) -> DataFrame:
    """Per trigram, its 'role<TAB>value' texts sorted by code point and joined, no separator.

    A trigram has at most one row per role, so each group is small and bounded.
    """
    text = F.concat_ws("\t", F.col("role"), F.col("value").cast("string"))
    return long.groupBy("ngram").agg(F.array_join(F.array_sort(F.collect_list(text)), "").alias("joined"))
