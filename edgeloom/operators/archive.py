"""Places of profiling artifacts on the volume, in one folder for each run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.functions.time import utc_day

ARCHIVE_ROOT = "/Volumes/fleet/profiling_results"


def utc_stamp(ts: Column) -> Column:
    """``YYYYMMDD_HHMMSS`` in UTC, whatever the session's zone."""
    seconds = F.unix_seconds(ts)
    day = F.date_format(utc_day(ts), "yyyyMMdd")
    rest = F.pmod(seconds, F.lit(86400))
    return F.concat(day, F.format_string("_%02d%02d%02d", F.floor(rest / 3600), F.floor(rest / 60) % 60, rest % 60))


def run_folders(runs: DataFrame, root: str = ARCHIVE_ROOT) -> DataFrame:
    """``run_id, folder``: model and start time; runs that would share a folder are numbered from the second on."""
    named = runs.select("run_id", F.concat(F.lit(f"{root}/"), "model_name", F.lit("-"), utc_stamp(F.col("started_at"))).alias("_name"))
    earlier = F.row_number().over(Window.partitionBy("_name").orderBy("run_id")) - 1
    return (named.withColumn("_earlier", earlier)
            .select("run_id", F.when(F.col("_earlier") > 0, F.concat("_name", F.lit("_"), "_earlier"))
                    .otherwise(F.col("_name")).alias("folder")))


def archived_files(runs: DataFrame, artifacts: DataFrame, root: str = ARCHIVE_ROOT) -> DataFrame:
    """``file_path, run_id, artifact_id, n_bytes`` of each file to store; the latest of those with one target counts.

    An artifact keeps the folders below the one named like its run, else only its own name.
    """
    parts = F.split("path", "/")
    below = F.array_position(parts, F.col("run_id")).cast("int")
    inner = F.when((below > 0) & (below < F.size(parts)), F.array_join(F.slice(parts, below + 1, F.size(parts)), "/")
                   ).otherwise(F.element_at(parts, -1))
    placed = (artifacts.select("run_id", "artifact_id", "modified_at", inner.alias("_inner"),
                               F.coalesce(F.octet_length("content"), F.lit(0)).cast("long").alias("n_bytes"))
              .join(run_folders(runs, root), "run_id"))
    return (placed.groupBy(F.concat("folder", F.lit("/"), "_inner").alias("file_path"))
            .agg(F.max(F.struct("modified_at", "artifact_id", "run_id", "n_bytes")).alias("_last"))
            .select("file_path", "_last.run_id", "_last.artifact_id", "_last.n_bytes"))
