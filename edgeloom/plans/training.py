"""Queries that build the keyword-classifier training set from the WAV corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators import training as ops
from edgeloom.sources.tables import read_table

# Reference SQL (DuckDB) for the deterministic steps.
MANIFEST_SQL = r"""
SELECT path,
       lower(coalesce(nullif(regexp_extract(regexp_extract(path, '[^/]*$'), '^([A-Za-z0-9-]+)_', 1), ''),
                      regexp_extract(regexp_extract(path, '^(.*)/[^/]*$', 1), '[^/]*$'))) AS label
FROM audio_files WHERE path LIKE '%.wav'
"""

CLASS_COUNTS_SQL = f"""
SELECT label, count(*) AS n FROM ({MANIFEST_SQL}) m GROUP BY label HAVING count(*) >= 2
"""

LABEL_IDS_SQL = f"""
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id
FROM ({CLASS_COUNTS_SQL}) c
"""

ENCODED_LABELS_SQL = f"""
SELECT label, label_id,
       list_transform(range(k), lambda i: CAST(CASE WHEN i = label_id THEN 1 ELSE 0 END AS TINYINT)) AS one_hot
FROM (SELECT *, count(*) OVER () AS k FROM ({LABEL_IDS_SQL}) i) x
"""

CLASS_SPLIT_SIZES_SQL = f"""
WITH c AS (SELECT label, n, n // 5 AS fl, n % 5 AS rem FROM ({CLASS_COUNTS_SQL}) x),
t AS (SELECT (sum(n) + 4) // 5 - sum(fl) AS owed FROM c),
r AS (SELECT c.*, row_number() OVER (ORDER BY rem DESC, label) AS rk, t.owed FROM c, t)
SELECT r.label, i.label_id,
       n - (fl + CASE WHEN rem > 0 AND rk <= owed THEN 1 ELSE 0 END) AS n_train,
       fl + CASE WHEN rem > 0 AND rk <= owed THEN 1 ELSE 0 END AS n_val
FROM r JOIN ({LABEL_IDS_SQL}) i USING (label)
"""


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.build_manifest(read_table(spark, data_dir, "audio_files").select("path"))


def build_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path and class label of every WAV file in the corpus."""
    return _manifest(spark, data_dir)


def drop_rare_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest classes with at least two examples, and their sizes."""
    return ops.class_counts(_manifest(spark, data_dir))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense id and one-hot vector of every kept class."""
    return ops.encode_labels(ops.class_counts(_manifest(spark, data_dir)))


def _split(spark: SparkSession, data_dir: str, require_files: bool = False):
    manifest = _manifest(spark, data_dir)
    if require_files and manifest.isEmpty():
        raise ValueError(f"no WAV file found under {data_dir}")
    counts = ops.class_counts(manifest)
    ids = ops.encode_labels(counts).select("label", "label_id")
    quotas = ops.split_quotas(counts.join(ids, "label"))
    return manifest, quotas, ops.stratified_split(manifest, quotas)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 train and validation split that keeps every class's share."""
    return _split(spark, data_dir)[2]


def batch_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter seed and batch number of every training example in a seeded shuffled order."""
    return ops.batch_examples(_split(spark, data_dir)[2])


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: id, training rows and validation rows of the stratified split.

    Fails when the corpus holds no WAV file.
    """
    _, quotas, _ = _split(spark, data_dir, require_files=True)
    return quotas.select("label", "label_id", (F.col("n") - F.col("n_val")).alias("n_train"),
                         "n_val")


def write_training_set(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the manifest with label ids and splits as a table; returns the class summary."""
    _, quotas, split = _split(spark, data_dir, require_files=True)
    split.write.mode("overwrite").parquet(out_dir)
    return quotas
