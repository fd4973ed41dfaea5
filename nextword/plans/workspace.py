"""Output folders and small marker files on the cluster's shared file system.

Jobs that save outputs put them under a folder of their own. When no folder is given,
one is made under the session's `spark.checkpoint.dir`, the shared location every
executor can reach. Small control files (step markers, commit records) go through the
Hadoop FileSystem API, so they work on HDFS, object stores and local disks alike.
Control files are only ever created, never overwritten or deleted: the latest commit
record wins.
"""

from __future__ import annotations

import json
import re
import tempfile
import time
import uuid

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    A session that runs on this machine alone gets a temporary folder if it names none.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and re.fullmatch(r"local(\[.*\])?", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
            "location all executors can reach"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one run of job `name`."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/nextword/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of the tables saved meanwhile are removed by Spark as soon as each is written.

    Otherwise they stay until the driver collects its garbage, and a job of many steps holds those of all steps.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; fails if it exists. Written under a temporary name, then renamed."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    # Unlike FileSystem.rename, this one never replaces a file.
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    none = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(fs.makeQualified(tmp), fs.makeQualified(p), none)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in str(error.java_exception):
            raise FileExistsError(path) from error
        raise


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_json(spark: SparkSession, path: str, obj) -> None:
    write_text_file(spark, path, json.dumps(obj, sort_keys=True))


def read_json(spark: SparkSession, path: str):
    return json.loads(read_text_file(spark, path))


def latest_state(spark: SparkSession, log_dir: str) -> tuple[int, dict | None]:
    """Number and record of the latest commit; 0 and None before the first."""
    names = [n for n in list_names(spark, log_dir) if n.endswith(".json")]
    return (int(max(names).split(".")[0]), read_json(spark, f"{log_dir}/{max(names)}")) if names else (0, None)


def commit_after(spark: SparkSession, log_dir: str, number: int, record: dict) -> bool:
    """Commit a record based on the state of commit `number`; False if another writer came first."""
    try:
        write_json(spark, f"{log_dir}/{number + 1:09d}.json", record)
    except FileExistsError:
        return False
    return True


def next_commit(spark: SparkSession, log_dir: str, record: dict) -> int:
    """Append a numbered commit record to a log folder; returns its number."""
    names = [n for n in list_names(spark, log_dir) if n.endswith(".json")]
    number = max((int(n.split(".")[0]) for n in names), default=0) + 1
    write_json(spark, f"{log_dir}/{number:09d}.json", record)
    return number


def latest_commit(spark: SparkSession, log_dir: str) -> dict | None:
    names = [n for n in list_names(spark, log_dir) if n.endswith(".json")]
    if not names:
        return None
    return read_json(spark, f"{log_dir}/{max(names)}")


def all_commits(spark: SparkSession, log_dir: str) -> list[dict]:
    names = sorted(n for n in list_names(spark, log_dir) if n.endswith(".json"))
    return [read_json(spark, f"{log_dir}/{n}") for n in names]
