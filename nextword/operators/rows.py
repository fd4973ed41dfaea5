"""Row helpers that stay bounded when one group is huge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeat_rows(df: DataFrame, times: str, chunk: int = 100_000) -> DataFrame:
    """Emit each row `times` times (0 or more), dropping the `times` column.

    Copies are produced in chunks of at most `chunk`: first one row per chunk, then the
    rows of each chunk, so no single array holds all copies of a heavily repeated row
    and the chunks can be spread over tasks.
    """
    cols = [c for c in df.columns if c != times]
    k = F.col(times)
    chunks = df.where(k > 0).select(
        *cols,
        k.alias("_k"),
        F.explode(F.sequence(F.lit(0), F.floor((k - 1) / chunk).cast("bigint"))).alias("_c"),
    )
    size = F.least(F.lit(chunk), F.col("_k") - F.col("_c") * chunk)
    return chunks.select(*cols, F.explode(F.sequence(F.lit(1), size.cast("bigint"))).alias("_i")).drop("_i")
