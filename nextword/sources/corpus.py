"""Corpus records: typed tables, raw value lines and Hadoop SequenceFiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.functions.text import strict_int, strict_long, tab_fields
from nextword.schemas import RECORD_SCHEMA


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet corpus with its five-field record schema (plus the file key)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_ngram_sequencefile(spark: SparkSession, path: str) -> DataFrame:
    """Scan a SequenceFile corpus of (64-bit key, text value) records; keep the values.

    Spark's SequenceFile reader converts the records inside the JVM, so nothing passes through Python.
    """
    jvm = spark.sparkContext._jvm
    module = lambda package, name: getattr(getattr(package, f"{name}$"), "MODULE$")
    tags, converters = module(jvm.scala.reflect, "ClassTag"), module(jvm.org.apache.spark, "WritableConverter")
    context = spark.sparkContext._jsc.sc()
    pairs = context.sequenceFile(
        path,
        context.defaultMinPartitions(),
        tags.Long(),
        tags.apply(jvm.java.lang.Class.forName("java.lang.String")),
        converters.longWritableConverterFn(),
        converters.stringWritableConverterFn(),
    )
    encoders = jvm.org.apache.spark.sql.Encoders
    typed = spark._jsparkSession.createDataset(pairs, encoders.tuple(encoders.LONG(), encoders.STRING()))
    return DataFrame(typed.toDF(), spark).select(F.col("_2").alias("line"))


def write_ngram_sequencefile(lines: DataFrame, path: str, key: str = "rec_id", value: str = "line") -> None:
    """Store (64-bit key, text line) rows as a Hadoop SequenceFile of LongWritable and Text.

    The rows go from the DataFrame to Hadoop's writer inside the JVM tasks: the typed
    Dataset of (Long, String) pairs is handed to Spark's SequenceFile writer with its
    Long and String Writable factories, so nothing passes through Python. Blocks of records are
    compressed, which every reader of SequenceFiles undoes. The folder must not exist.
    """
    spark = lines.sparkSession
    jvm = spark.sparkContext._jvm
    enc = jvm.org.apache.spark.sql.Encoders
    pairs = lines.select(F.col(key).cast("bigint"), F.col(value).cast("string"))
    typed = getattr(pairs._jdf, "as")(enc.tuple(enc.LONG(), enc.STRING()))
    factories = getattr(getattr(jvm.org.apache.spark, "WritableFactory$"), "MODULE$")
    class_tag = getattr(getattr(jvm.scala.reflect, "ClassTag$"), "MODULE$")
    functions = jvm.org.apache.spark.rdd.RDD.rddToSequenceFileRDDFunctions(
        typed.rdd(),
        class_tag.Long(),
        class_tag.apply(jvm.java.lang.Class.forName("java.lang.String")),
        factories.longWritableFactory(),
        factories.stringWritableFactory(),
    )
    codec = jvm.java.lang.Class.forName("org.apache.hadoop.io.compress.DefaultCodec")
    functions.saveAsSequenceFile(path, jvm.scala.Option.apply(codec))


def parse_ngram_records(lines: DataFrame) -> DataFrame:
    """Split `ngram<TAB>year<TAB>occurrences<TAB>pages<TAB>books` lines leniently.

    Every line gives a row. A field that is missing, or is not an optional sign followed
    by ASCII digits fitting its type, becomes NULL; fields after the fifth are ignored.
    Other columns of `lines` (such as a file key) are kept in front.
    """
    f = tab_fields("line")
    keep = [c for c in lines.columns if c not in ("line",)]
    return lines.select(
        *keep,
        F.get(f, 0).alias("ngram"),
        strict_int(F.get(f, 1), signed=True).alias("year"),
        strict_long(F.get(f, 2), signed=True).alias("occurrences"),
        strict_long(F.get(f, 3), signed=True).alias("pages"),
        strict_long(F.get(f, 4), signed=True).alias("books"),
    )
