"""Continuous ingest of gateway files: sensor buffers and inbox files.

Both jobs read new files as a stream and write each micro-batch with
``foreachBatch`` into folders named by the batch id.  The file source logs
which files make up a batch before running it, so a batch replayed after a
failure holds the same files and overwrites its own folders: the tables never
lose or repeat a row, and restarting from the checkpoint resumes after the
last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from edgeloom.operators import files as file_ops
from edgeloom.sources import buffers

BUFFER_SCHEMA = "file_id long, path string, written_at timestamp, text string"
FILE_SCHEMA = "path string, modification_time timestamp, length long, content binary"
READING_COLUMNS = ["file_id", "rec_idx", "ts", "device_id", "temperature", "humidity"]
MAX_STORE_ATTEMPTS = 3


def _file_stream(spark: SparkSession, source: str, schema: str, pattern: str,
                 max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(stream: DataFrame, sink, checkpoint_dir: str) -> None:
    (stream.writeStream.foreachBatch(sink)
     .option("checkpointLocation", os.path.join(checkpoint_dir, "query"))
     .trigger(availableNow=True).start().awaitTermination())


def _batch_dir(table_dir: str, batch_id: int) -> str:
    return os.path.join(table_dir, f"batch={batch_id}")


def run_buffer_stream(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                      pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> dict:
    """Ingest the buffer-file tables arriving in folder ``source`` until all are consumed.

    Every batch's valid readings, rejected records and record-less files go to
    the ``readings``, ``rejects`` and ``failed_files`` tables under ``out_dir``.
    """
    tables = {t: os.path.join(out_dir, t) for t in ("readings", "rejects", "failed_files")}
    stream = _file_stream(spark, source, BUFFER_SCHEMA, pattern, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("file_id", "path", "text")
        recs = buffers.parse_buffer_files(files).cache()
        buffers.readings(recs).select(*READING_COLUMNS).write.mode("overwrite").parquet(
            _batch_dir(tables["readings"], batch_id))
        buffers.rejects(recs).write.mode("overwrite").parquet(_batch_dir(tables["rejects"], batch_id))
        buffers.failed_files(files, recs).write.mode("overwrite").parquet(
            _batch_dir(tables["failed_files"], batch_id))
        recs.unpersist()

    _run(stream, sink, checkpoint_dir)
    return tables


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def run_inbox_stream(spark: SparkSession, source: str, volume_dir: str, out_dir: str,
                     checkpoint_dir: str, pattern: str = "*.parquet",
                     max_files_per_trigger: int | None = None,
                     max_attempts: int = MAX_STORE_ATTEMPTS, store=None) -> dict:
    """Catalog each new inbox file once, after its bytes are stored under the volume.

    Per batch: the new files plus earlier failures still under ``max_attempts``
    are stored; stored files not yet in the catalog get a catalog row; failed
    ones are kept (with their bytes) for the next batch, and quarantined once
    they reach ``max_attempts``.  ``store`` replaces the blob writer (a function
    of the file rows returning path, stored, error), for example to write to
    object storage.
    """
    tables = {t: os.path.join(out_dir, t) for t in ("catalog", "attempts", "quarantine")}
    stream = _file_stream(spark, source, FILE_SCHEMA, pattern, max_files_per_trigger)
    store = store or (lambda files: file_ops.store_blobs(files, volume_dir))

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("path", "length", "content", F.lit(0).alias("tries"))
        history = _read_or_none(spark, tables["attempts"])
        if history is not None:
            history = history.filter(F.col("batch") != batch_id)
            done = history.filter("stored").select("path").distinct()
            last = (history.groupBy("path").agg(F.max_by(F.struct("*"), "batch").alias("a"))
                    .select("a.*").join(done, "path", "left_anti"))
            retry = last.filter(F.col("tries") < max_attempts).select(
                "path", "length", "content", "tries")
            new = new.join(done, "path", "left_anti").unionByName(retry)
        candidates = new.dropDuplicates(["path"]).cache()
        status = store(candidates.select("path", "content")).cache()
        attempts = (candidates.join(status, "path")
                    .select("path", "length",
                            F.when(F.col("stored"), F.lit(None).cast("binary"))
                            .otherwise(F.col("content")).alias("content"),
                            (F.col("tries") + 1).alias("tries"), "stored", "error"))
        attempts.write.mode("overwrite").parquet(_batch_dir(tables["attempts"], batch_id))
        stored = status.filter("stored").select("path")
        rows = file_ops.catalog_rows(candidates.join(stored, "path", "left_semi"))
        existing = _read_or_none(spark, tables["catalog"])
        if existing is not None:
            existing = existing.filter(F.col("batch") != batch_id)
        fresh = file_ops.new_catalog_rows(rows, existing).withColumn("ingest_ts", F.current_timestamp())
        fresh.write.mode("overwrite").parquet(_batch_dir(tables["catalog"], batch_id))
        (attempts.filter(~F.col("stored") & (F.col("tries") >= max_attempts))
         .select("path", "tries", "error")
         .write.mode("overwrite").parquet(_batch_dir(tables["quarantine"], batch_id)))
        status.unpersist()
        candidates.unpersist()

    _run(stream, sink, checkpoint_dir)
    return tables
