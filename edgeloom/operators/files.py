"""Inbox files to catalog rows and stored blobs.

A gateway inbox holds WAV clips and a few other files.  Every file becomes one
catalog row: its name, a normalised volume path, a content type from the
extension and, for WAV files, the class label from the name and the rate and
duration from the 44-byte RIFF header.  Header fields are read with column
expressions, so only the catalog columns leave the scan.

Blobs are written by the tasks themselves to the shared volume folder, one
file per row; a failed write yields an error and no catalog row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from edgeloom.functions.binary import le_uint, starts_with_bytes
from edgeloom.sources.storage import qualified, write_bytes

# Volume root that stored blobs and catalog paths live under.
VOLUME_ROOT = "/Volumes/fleet/raw"
AUDIO_ROOT = "/Volumes/fleet/raw/audio"
# Defaults used when a WAV header cannot be read.
FALLBACK_RATE = 16_000
FALLBACK_DURATION_MS = 1_000
# Content type by lower-cased extension; anything else is a generic octet stream.
CONTENT_TYPES = {".wav": "audio/wav", ".json": "application/json", ".csv": "text/csv"}
OCTET_STREAM = "application/octet-stream"
WAV_HEADER_BYTES = 44

CATALOG_COLUMNS = ["file_name", "file_path", "content_type", "class_label", "sample_rate",
                   "duration_ms", "length"]


def glob_regex(pattern: str) -> str:
    """Case-insensitive, anchored regex for a file-name glob ('*' any run, '?' one character)."""
    parts = []
    for ch in pattern:
        if ch == "*":
            parts.append(".*")
        elif ch == "?":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "(?is)^" + "".join(parts) + "$"


def glob_any_case(pattern: str) -> str:
    """The glob with every letter widened to both cases, for ``pathGlobFilter``."""
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in pattern)


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def list_folder(files: DataFrame, folder: str = "/data/gw-0000/inbox",
                pattern: str = "*.wav") -> DataFrame:
    """Files of a listing table directly inside ``folder`` whose names match ``pattern``.

    The prefix test reaches the Parquet scan as a pushed filter; the exact
    parent test then drops files of subfolders.
    """
    folder = folder.rstrip("/")
    path = F.col("path")
    return (files.filter(path.startswith(folder + "/"))
            .filter(parent_folder(path) == F.lit(folder))
            .withColumn("file_name", file_name(path))
            .filter(F.col("file_name").rlike(glob_regex(pattern)))
            .select("path", "file_name", "length", "modification_time"))


def read_folder(spark: SparkSession, folder: str, pattern: str = "*.wav") -> DataFrame:
    """A real folder as a binary file table, matching names case-insensitively, not recursing.

    Spark's binary file source skips empty files and names starting with '_'
    or '.'; those never reach the table.
    """
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", glob_any_case(pattern))
            .option("recursiveFileLookup", "false")
            .load(folder))


def volume_path(path: Column, root: str = VOLUME_ROOT) -> Column:
    """``root`` + path with backslashes as slashes, no ``dbfs:`` prefix and single slashes."""
    clean = F.regexp_replace(F.regexp_replace(path, r"\\", "/"), "^dbfs:", "")
    return F.regexp_replace(F.concat(F.lit(root + "/"), clean), "/+", "/")


def content_type(name: Column) -> Column:
    lower = F.lower(name)
    expr = F.lit(OCTET_STREAM)
    for ext, ctype in reversed(list(CONTENT_TYPES.items())):
        expr = F.when(lower.endswith(ext), F.lit(ctype)).otherwise(expr)
    return expr


def wav_header_fields(content: Column) -> dict[str, Column]:
    """Rate, channels, bytes per sample and data bytes of a canonical 44-byte header."""
    valid = ((F.length(content) >= WAV_HEADER_BYTES)
             & starts_with_bytes(content, 0, b"RIFF") & starts_with_bytes(content, 8, b"WAVE"))
    rate = le_uint(content, 24, 4)
    channels = le_uint(content, 22, 2)
    sample_bytes = F.floor(le_uint(content, 34, 2) / 8)
    data_bytes = F.least(le_uint(content, 40, 4), F.length(content) - WAV_HEADER_BYTES)
    frame_rate = rate * channels * sample_bytes
    valid = valid & (frame_rate > 0)
    return {"valid": valid, "rate": rate, "channels": channels, "sample_bytes": sample_bytes,
            "data_bytes": data_bytes, "byte_rate": frame_rate}


def catalog_rows(files: DataFrame, root: str = VOLUME_ROOT, keep: tuple[str, ...] = ()) -> DataFrame:
    """One catalog row per file: the columns to ``keep``, name, volume path, content type, and WAV label, rate, duration."""
    name = file_name(F.col("path"))
    is_wav = F.lower(name).endswith(".wav")
    h = wav_header_fields(F.col("content"))
    label = F.substring_index(F.replace(name, F.lit(".wav"), F.lit("")), "_", 1)
    rate = F.when(h["valid"], h["rate"]).otherwise(F.lit(FALLBACK_RATE))
    duration = F.when(h["valid"], F.floor(F.lit(1000) * h["data_bytes"] / h["byte_rate"])
                      ).otherwise(F.lit(FALLBACK_DURATION_MS))
    return files.select(
        *keep,
        name.alias("file_name"),
        volume_path(F.col("path"), root).alias("file_path"),
        content_type(name).alias("content_type"),
        F.when(is_wav, label).alias("class_label"),
        F.when(is_wav, rate).cast("int").alias("sample_rate"),
        F.when(is_wav, duration).cast("int").alias("duration_ms"),
        F.col("length").cast("long").alias("length"))


STORE_SCHEMA = "path string, stored boolean, error string"


def _store_batches(root_uri: str):
    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            stored, errors = [], []
            for target, content in zip(pdf["file_path"], pdf["content"]):
                try:
                    write_bytes(f"{root_uri}/{target.lstrip('/')}", content if content is not None else b"")
                    stored.append(True)
                    errors.append(None)
                except (OSError, ValueError) as exc:
                    stored.append(False)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"path": pdf["path"], "stored": stored, "error": errors})
    return store


def store_blobs(files: DataFrame, root_dir: str, root: str = VOLUME_ROOT) -> DataFrame:
    """Write each file's bytes under ``root_dir`` + its volume path, overwriting.

    ``root_dir`` is a path or URI that every executor can write; a path without a
    scheme belongs to the cluster's default file system.  Returns path, stored and
    error per input row.
    """
    with_target = files.select("path", "content", volume_path(F.col("path"), root).alias("file_path"))
    return with_target.mapInPandas(_store_batches(qualified(files.sparkSession, root_dir).rstrip("/")), STORE_SCHEMA)


def existing_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_dir)
    except AnalysisException:
        return None


def new_catalog_rows(catalog: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Catalog rows whose file_path the catalog table does not hold yet (one per path)."""
    fresh = catalog.dropDuplicates(["file_path"])
    if existing is None:
        return fresh
    return fresh.join(existing.select("file_path").distinct(), "file_path", "left_anti")


def _catalog_path(file_path: Column) -> Column:
    return F.regexp_replace(file_path, "^dbfs:", "")


def repair_catalog(files: DataFrame, catalog: DataFrame, root: str = AUDIO_ROOT) -> DataFrame:
    """One catalog row for every file that exists, with rate and duration from the file itself.

    Device and label come from the file's latest catalog row that has them. ``n_rows`` counts
    its catalog rows; ``corrected`` tells whether one of them had another rate or duration.
    """
    own = (catalog_rows(files, keep=("path",)).drop("length")
           .withColumn("file_path", F.concat(F.lit(root), F.regexp_replace("path", "^/data", ""))))
    known = catalog.select(_catalog_path(F.col("file_path")).alias("file_path"), F.col("sample_rate").alias("_rate"),
                           F.col("duration_ms").alias("_duration"), F.col("class_label").alias("_label"),
                           "device_id", "device_name", "ingest_ts", F.lit(True).alias("_known"))

    def latest(name: str) -> Column:
        order = F.struct(-F.unix_micros("ingest_ts"), name)
        return F.min_by(name, F.when(F.col(name).isNotNull(), order))

    differs = ~(F.col("_rate").eqNullSafe(F.col("sample_rate")) & F.col("_duration").eqNullSafe(F.col("duration_ms")))
    merged = own.join(known, "file_path", "left").groupBy(*own.columns).agg(
        latest("_label").alias("_label"), latest("device_id").alias("device_id"), latest("device_name").alias("device_name"),
        F.count("_known").alias("n_rows"), F.max(F.coalesce(F.col("_known") & differs, F.lit(False))).alias("corrected"))
    return merged.select("path", "file_path", "file_name", "content_type", F.coalesce("_label", "class_label").alias("class_label"),
                         "device_id", "device_name", "sample_rate", "duration_ms", "n_rows", "corrected")


def rows_without_file(catalog: DataFrame, repaired: DataFrame) -> DataFrame:
    """Catalog rows that name a file which doesn't exist."""
    existing = repaired.select(F.col("file_path").alias("_existing"))
    return catalog.join(existing, _catalog_path(F.col("file_path")) == F.col("_existing"), "left_anti")
