"""Command for spark-submit: build the next-word table from stored corpora or from saved counts."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from nextword.plans.files import model_from_count_folders, model_from_sequencefiles
from nextword.plans.workspace import checkpoint_root

BUILDS = {"corpora": model_from_sequencefiles, "counts": model_from_count_folders}


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="nextword", description=__doc__)
    parser.add_argument("source", choices=BUILDS, help="corpora: SequenceFiles of n-gram lines; counts: folders of count lines")
    parser.add_argument("inputs", nargs=3, metavar="INPUT", help="paths for the orders 1, 2 and 3")
    parser.add_argument("output", help="a new folder")
    given = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("nextword").getOrCreate()
    checkpoint_root(spark)  # an error now rather than after the counting
    BUILDS[given.source](spark, given.inputs, given.output)


if __name__ == "__main__":
    main()
