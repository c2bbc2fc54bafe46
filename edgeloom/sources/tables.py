"""Readers for the raw Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from edgeloom.session import ship_package

TABLES = (
    "packets", "scores", "audio_chunks", "audio_files", "file_catalog",
    "word_hypotheses", "buffer_files", "adapter_listings", "runs",
    "run_artifacts", "event_log", "class_vocab",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def table_files(data_dir: str, name: str) -> str:
    """The source of a stream of one raw table, be it a single file or a folder of files.

    Streams take a plain path for a folder; a pattern, even one that matches a single name, may also name a file.
    """
    return os.path.join(data_dir, f"{{{name}.parquet}}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table; Catalyst prunes columns and pushes filters into the scan.

    The first read of a session also ships this package to the Python workers.
    """
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, name))
