"""Emptying gateway inboxes: store every file, catalogue it, then remove it.

A journal table holds a row for each step that a file has completed, so a run that was stopped at any point can simply
be started again. Each step is recorded only after it has taken effect, and repeating one is harmless.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgeloom.operators.files import VOLUME_ROOT, existing_table, file_name, store_blobs, volume_path

FILE = ["path", "file_path", "digest"]
OWN_COLUMNS = ["file_path", "ingest_ts"]


def address_and_time(files: DataFrame) -> DataFrame:
    """``path, address, captured_at`` from names like ``label_001122AABBCC_1772323200.wav``; null where a part doesn't fit."""
    parts = F.split(F.regexp_replace("file_name", r"\.[^.]*\z", ""), "_")
    second, last = F.get(parts, F.lit(1)), F.element_at(parts, -1)
    return files.select("path", F.when(second.rlike(r"\A[0-9A-Fa-f]{12}\z"), F.upper(second)).alias("address"),
                        F.when(last.rlike(r"\A[0-9]{10}\z"), F.timestamp_seconds(last.try_cast("long"))).alias("captured_at"))


def fits(rows: DataFrame, table: StructType) -> Column:
    """Whether a row's values can be stored in ``table`` without loss; a column that the table lacks must be null."""
    tests = [F.lit(True)]
    for field in rows.schema:
        value = F.col(f"`{field.name}`")
        if field.name not in table.names:
            tests.append(value.isNull())
        elif field.dataType != table[field.name].dataType:
            there = value.try_cast(table[field.name].dataType)
            tests.append(value.isNull() | there.isNotNull() & there.try_cast(field.dataType).eqNullSafe(value))
    for field in table:
        if not field.nullable and field.name not in OWN_COLUMNS:
            tests.append(F.col(f"`{field.name}`").isNotNull() if field.name in rows.columns else F.lit(False))
    result = tests[0]
    for test in tests[1:]:
        result = result & test
    return result


def _removed_by(remove: Callable[[str], None]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            gone = []
            for path in batch["path"]:
                try:
                    remove(path)
                    gone.append(True)
                except OSError:
                    gone.append(False)
            yield batch[gone]

    return run


def drain_inbox(files: DataFrame, volume_dir: str, catalog_dir: str, journal_dir: str,
                metadata: Callable[[DataFrame], DataFrame] | None = None, remove: Callable[[str], None] | None = None,
                catalog_schema: StructType | None = None, root: str = VOLUME_ROOT) -> DataFrame:
    """Store and catalogue all ``files`` (``path, content``); returns ``path, file_path``, the caller's columns and ``removed``.

    ``metadata`` turns ``path, file_path, file_name, length`` into ``path`` and any columns that the catalog is to have
    beside ``file_path`` and ``ingest_ts``. ``remove`` is called in the tasks with the path of each file whose bytes are
    stored and whose row is in the catalog; without it all sources stay. It must accept a path that is gone already, and
    raise an OSError if it fails.

    The catalog keeps its schema: that of the existing table, else ``catalog_schema``, else that of the metadata. A file
    stays in the inbox without a catalog row, and with ``removed`` false, if it can't be stored, if its metadata don't fit
    the catalog or if ``metadata`` gives no row for it. So does one whose place is taken by other bytes: an earlier file,
    or the first of several paths that lead to one place. A file that the catalog has already isn't added again. Run one
    drain of a catalog at a time.
    """
    spark, run = files.sparkSession, uuid.uuid4().hex
    content = F.coalesce("content", F.lit(b""))
    listed = files.select("path", volume_path(F.col("path"), root).alias("file_path"), F.sha2(content, 256).alias("digest"),
                          F.length(content).cast("long").alias("length")).checkpoint()

    def record(rows: DataFrame, state: str) -> None:
        (rows.select(*FILE, F.lit(state).alias("state"), F.lit(run).alias("run"), F.current_timestamp().alias("at"))
         .write.mode("append").parquet(journal_dir))

    def recorded(state: str) -> DataFrame:
        return spark.read.parquet(journal_dir).where(F.col("state") == state)

    if existing_table(spark, journal_dir) is None:
        record(listed.limit(0), "stored")
    taken = recorded("stored").groupBy("file_path").agg(F.min("digest").alias("taken"))
    first = listed.groupBy("file_path").agg(F.min("path").alias("path"))
    waiting = listed.join(first, ["file_path", "path"]).join(taken, "file_path", "left").where(F.col("taken").isNull())
    status = store_blobs(files.select("path", content.alias("content")).join(waiting.select("path"), "path", "left_semi"), volume_dir, root)
    record(status.where("stored").select("path").join(listed, "path"), "stored")

    stored = listed.join(recorded("stored").select("file_path", "digest").distinct(), ["file_path", "digest"], "left_semi")
    described = stored.select("path", "file_path", file_name(F.col("path")).alias("file_name"), "length")
    described = (metadata(described) if metadata else described.select("path")).checkpoint()
    own = [c for c in described.columns if c != "path"]
    catalog = existing_table(spark, catalog_dir)
    schema = catalog.schema if catalog is not None else catalog_schema or described.select(own).schema
    fitting = described.where(fits(described.select(own), schema))
    rows = stored.select("path", "file_path").join(fitting, "path").dropDuplicates(["file_path"])
    if catalog is not None:
        rows = rows.join(catalog.select("file_path"), "file_path", "left_anti")
    values = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) if f.name in own else F.lit(None).cast(f.dataType).alias(f.name)
              for f in schema if f.name not in OWN_COLUMNS]
    rows.select("file_path", *values, F.current_timestamp().alias("ingest_ts")).write.mode("append").parquet(catalog_dir)
    catalogued = stored.join(fitting.select("path"), "path", "left_semi").join(spark.read.parquet(catalog_dir).select("file_path"), "file_path", "left_semi")
    record(catalogued, "catalogued")

    if remove is not None:
        record(catalogued.select(FILE).mapInPandas(_removed_by(remove), "path string, file_path string, digest string"), "removed")
    removed = recorded("removed").where(F.col("run") == run).select("path", F.lit(True).alias("removed"))
    return (listed.select("path", "file_path").join(described, "path", "left").join(removed, "path", "left")
            .select("path", "file_path", *[F.col(f"`{c}`") for c in own], F.coalesce("removed", F.lit(False)).alias("removed")))
