"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from edgeloom.session import work_dir

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Where stored() wrote its tables in this process.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and return the written table.

    This cuts the lineage, survives the loss of any executor, and lets Spark delete the
    shuffle files behind the table as soon as it is written.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/table"
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` wrote in this process, once nothing reads it any more."""
    if path := _written.pop(table, None):
        spark = table.sparkSession
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
