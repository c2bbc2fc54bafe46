"""Tables kept as numbered snapshots, each written whole and shown to readers in one step."""

from __future__ import annotations

import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_NAME = "snapshot-{:08d}"


class SnapshotTaken(RuntimeError):
    """Another run wrote the snapshot that this run was to write."""


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def latest_snapshot(spark: SparkSession, table_dir: str) -> int:
    """The number of the newest snapshot, 0 if there is none."""
    folder = _hadoop_path(spark, table_dir)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return 0
    names = (re.fullmatch(r"snapshot-(\d+)", status.getPath().getName()) for status in store.listStatus(folder))
    return max((int(name[1]) for name in names if name), default=0)


def read_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest snapshot of a table."""
    return spark.read.parquet(f"{table_dir}/{_NAME.format(latest_snapshot(spark, table_dir))}")


def write_snapshot(df: DataFrame, table_dir: str, before: int) -> str:
    """Write ``df`` as the snapshot after number ``before``, which the run read when it began, and return its path.

    The files are written under a hidden name and then renamed, which fails if the snapshot exists. Use a file system that
    renames folders in one step, as HDFS and local disks do.
    """
    spark = df.sparkSession
    hidden, target = f"{table_dir}/.{uuid.uuid4().hex}", f"{table_dir}/{_NAME.format(before + 1)}"
    df.write.parquet(hidden)
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    never_replace = gateway.new_array(rename, 1)
    never_replace[0] = rename.NONE
    source = _hadoop_path(spark, hidden)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    source = source.getFileSystem(conf).makeQualified(source)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), conf).rename(source, _hadoop_path(spark, target), never_replace)
    except Py4JJavaError as error:
        source.getFileSystem(conf).delete(source, True)
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            raise SnapshotTaken(target) from error
        raise
    return target
