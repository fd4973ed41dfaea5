"""N-gram records from prose, and what a model build from them leaves behind. The texts are made up for the tests."""

import os

from pyspark.sql import functions as F

from nextword.plans import workspace


def test_shuffle_files_are_removed_after_a_save(spark, scratch):
    files = lambda: {f for top in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString() for _, _, names in os.walk(top) for f in names if f.startswith("shuffle_")}
    before = files()
    with workspace.brief_shuffles(spark):
        spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().write.parquet(f"{scratch}/counts")
    assert not files() - before
    assert spark.read.parquet(f"{scratch}/counts").count() == 7
