"""Model lines `w1 w2 w3<TAB>prob<TAB>`, with the probability in Java double text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.functions.text import after_first_tab, before_first_tab, double_text, java_double

_THREE_WORDS = r"\A[^ ]+ [^ ]+ [^ ]+\z"


def read_model_tsv(lines: DataFrame) -> DataFrame:
    """One row per line: w1, w2, w3 (NULL unless the key is three words) and prob.

    prob is the text between the first and second tab; decimal and exponent forms,
    `Infinity`, `-Infinity` and `NaN` are read, other text is NULL.
    """
    key = before_first_tab("line")
    rest = after_first_tab("line")
    prob_text = F.substring_index(rest, "\t", 1)
    three = key.rlike(_THREE_WORDS)
    return lines.select(
        F.when(three, F.split_part(key, F.lit(" "), F.lit(1))).alias("w1"),
        F.when(three, F.split_part(key, F.lit(" "), F.lit(2))).alias("w2"),
        F.when(three, F.split_part(key, F.lit(" "), F.lit(3))).alias("w3"),
        java_double(prob_text).alias("prob"),
    )


def scorable_model_rows(lines: DataFrame) -> DataFrame:
    """Model rows with a three-word key and a finite probability."""
    rows = read_model_tsv(lines)
    return rows.where(
        F.col("w1").isNotNull()
        & F.col("prob").isNotNull()
        & ~F.isnan("prob")
        & (F.abs(F.col("prob")) != float("inf"))
    )


def model_lines_text(model: DataFrame) -> DataFrame:
    """`w1 w2 w3<TAB>prob<TAB>` per row, in the DataFrame's order."""
    return model.select(
        F.concat(
            F.concat_ws(" ", "w1", "w2", "w3"), F.lit("\t"), double_text("prob"), F.lit("\t")
        ).alias("value")
    )


def write_model_tsv(ordered_model: DataFrame, path: str) -> None:
    """Write model lines; with an ordered input, part files in name order follow the order."""
    model_lines_text(ordered_model).write.mode("errorifexists").text(path)
