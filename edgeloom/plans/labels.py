"""Label refinement queries: recogniser words to per-clip labels, rename plans and catalog fixes."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators import words as ops
from edgeloom.sources.snapshots import latest_snapshot, write_snapshot
from edgeloom.sources.tables import read_table

# Reference SQL (DuckDB, raw tables as views).  TOKEN is the canonical keyword of ``word``.
TOKEN = """CASE
  WHEN lower(regexp_replace(word, '^[[:space:]]+|[[:space:]]+$', '', 'g'))
       IN ('on','one','won','awn','hon','on.','on,','on!') THEN 'on'
  WHEN lower(regexp_replace(word, '^[[:space:]]+|[[:space:]]+$', '', 'g'))
       IN ('off','of','off.','off,','off!') THEN 'off'
  WHEN regexp_full_match(lower(regexp_replace(word, '^[[:space:]]+|[[:space:]]+$', '', 'g')),
       '(?s)(on|.on|o.n|on.)') THEN 'on'
  WHEN regexp_full_match(lower(regexp_replace(word, '^[[:space:]]+|[[:space:]]+$', '', 'g')),
       '(?s)(of|ff|off|.off|o.ff|of.f|off.)') THEN 'off'
  ELSE lower(regexp_replace(word, '^[[:space:]]+|[[:space:]]+$', '', 'g')) END"""

WORD_TOKENS_SQL = f"SELECT DISTINCT word, {TOKEN} AS token FROM word_hypotheses"

VIEW_SCORES_SQL = f"""
SELECT clip_path, view, window_idx,
       CASE WHEN hint THEN greatest(on_raw, 0.55) ELSE on_raw END AS on_score,
       off_raw AS off_score
FROM (
  SELECT clip_path, view, window_idx,
         greatest(0.0,
                  coalesce(max(CASE WHEN is_final AND tok = 'on' THEN coalesce(conf, 0.0) END), 0.0),
                  coalesce(max(CASE WHEN NOT is_final AND tok = 'on' THEN 0.53 END), 0.0)) AS on_raw,
         greatest(0.0,
                  coalesce(max(CASE WHEN is_final AND tok = 'off' THEN coalesce(conf, 0.0) END), 0.0),
                  coalesce(max(CASE WHEN NOT is_final AND tok = 'off' THEN 0.50 END), 0.0)) AS off_raw,
         bool_or(contains(' ' || lower(transcript) || ' ', ' on ')) AS hint
  FROM (SELECT *, {TOKEN} AS tok FROM word_hypotheses) w
  GROUP BY clip_path, view, window_idx
) s
"""

VIEW_LABELS_SQL = f"""
SELECT clip_path, view, window_idx,
       CASE WHEN off_score >= 0.60 AND off_score >= on_score THEN 'off'
            WHEN on_score >= 0.50 THEN 'on' END AS label,
       CASE WHEN off_score >= 0.60 AND off_score >= on_score THEN off_score
            WHEN on_score >= 0.50 THEN on_score ELSE 0.0 END AS conf,
       on_score, off_score
FROM ({VIEW_SCORES_SQL}) k
"""

BEST_WINDOWS_SQL = f"""
SELECT clip_path,
       arg_max(window_idx, (conf, -window_idx)) FILTER (WHERE label IS NOT NULL) AS best_idx,
       arg_max(label, (conf, -window_idx)) FILTER (WHERE label IS NOT NULL) AS label,
       arg_max(conf, (conf, -window_idx)) FILTER (WHERE label IS NOT NULL) AS conf,
       max(on_score) AS max_on, max(off_score) AS max_off
FROM ({VIEW_LABELS_SQL}) d WHERE view = 'windowed' GROUP BY clip_path
"""

FUSED_LABELS_SQL = f"""
WITH d AS ({VIEW_LABELS_SQL}),
cands AS (
  SELECT clip_path, label, conf, view,
         CASE view WHEN 'whole' THEN 0 ELSE 1 END AS r FROM d
  WHERE view IN ('whole', 'trimmed') AND label IS NOT NULL
  UNION ALL
  SELECT clip_path, label, conf, 'windowed', 2 FROM ({BEST_WINDOWS_SQL}) b WHERE label IS NOT NULL),
win AS (
  SELECT clip_path, arg_max(label, (conf, -r)) AS label, arg_max(conf, (conf, -r)) AS conf,
         arg_max(view, (conf, -r)) AS view FROM cands GROUP BY clip_path),
mx AS (SELECT clip_path, max(on_score) AS mon, max(off_score) AS moff FROM d GROUP BY clip_path)
SELECT mx.clip_path,
       CASE WHEN win.clip_path IS NOT NULL THEN win.label
            WHEN moff >= 0.55 AND moff >= mon THEN 'off'
            WHEN mon >= 0.48 THEN 'on' END AS label,
       CASE WHEN win.clip_path IS NOT NULL THEN win.conf
            WHEN moff >= 0.55 AND moff >= mon THEN moff
            WHEN mon >= 0.48 THEN mon ELSE 0.0 END AS conf,
       coalesce(win.view, 'fallback') AS source
FROM mx LEFT JOIN win USING (clip_path)
"""

REFINED_LABELS_SQL = f"""
WITH c AS (
  SELECT clip_path, {TOKEN} AS token, coalesce(conf, 0.0) AS c, pos FROM word_hypotheses
  WHERE view = 'whole' AND is_final),
b AS (
  SELECT clip_path, arg_max(token, (c, -pos)) AS token, max(c) AS c FROM c
  WHERE token IN ('on', 'off') GROUP BY clip_path)
SELECT a.clip_path,
       CASE WHEN (b.token = 'on' AND b.c >= 0.40) OR (b.token = 'off' AND b.c >= 0.45)
            THEN b.token ELSE 'unknown' END AS label,
       b.token AS best_guess, coalesce(b.c, 0.0) AS conf
FROM (SELECT DISTINCT clip_path FROM word_hypotheses) a LEFT JOIN b USING (clip_path)
"""

UNLABELED_FILES_SQL = """
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM audio_files
WHERE starts_with(lower(regexp_extract(path, '([^/]*)$', 1)), 'unknown')
  AND ends_with(lower(regexp_extract(path, '([^/]*)$', 1)), '.wav')
"""

RELABEL_PLAN_SQL = f"""
SELECT u.path AS original_path, u.file_name AS original_name,
       r.label || substr(u.file_name, 8) AS new_name,
       regexp_extract(u.path, '^(.*/)', 1) || r.label || substr(u.file_name, 8) AS new_path,
       r.label AS refined_label
FROM ({UNLABELED_FILES_SQL}) u JOIN ({REFINED_LABELS_SQL}) r ON r.clip_path = u.path
WHERE r.label IN ('on', 'off')
"""

RELABELED_CATALOG_SQL = f"""
WITH p AS (
  SELECT original_name, arg_min(new_name, original_path) AS new_name,
         arg_min(refined_label, original_path) AS refined_label
  FROM ({RELABEL_PLAN_SQL}) x GROUP BY original_name)
SELECT device_id, device_name, coalesce(p.new_name, c.file_name) AS file_name,
       CASE WHEN p.original_name IS NOT NULL THEN p.refined_label ELSE c.class_label END AS class_label,
       content_type, sample_rate, duration_ms,
       CASE WHEN p.original_name IS NOT NULL
            THEN regexp_extract(c.file_path, '^(.*/)', 1) || p.new_name ELSE c.file_path END AS file_path,
       ingest_ts, p.original_name IS NOT NULL AS changed
FROM file_catalog c LEFT JOIN p ON c.file_name = p.original_name
"""

CORRECTED_CATALOG_SQL = f"""
SELECT device_id, device_name, file_name, class_label, content_type, sample_rate, duration_ms,
       file_path, ingest_ts
FROM ({RELABELED_CATALOG_SQL}) r
"""

CATALOG_LABEL_SUMMARY_SQL = f"""
SELECT class_label, count(*) AS n_rows, count(*) FILTER (WHERE changed) AS n_changed
FROM ({RELABELED_CATALOG_SQL}) r GROUP BY class_label
"""

LABEL_AGREEMENT_SQL = f"""
SELECT lower(c.class_label) AS catalog_label, r.label AS refined_label, count(*) AS n
FROM file_catalog c JOIN ({REFINED_LABELS_SQL}) r
  ON regexp_extract(r.clip_path, '([^/]*)$', 1) = c.file_name
GROUP BY ALL
"""

EXPORT_NAMES_SQL = f"""
WITH l AS (
  SELECT a.path, f.label,
         f.label || '_' || coalesce(nullif(regexp_replace(
             regexp_replace(regexp_extract(a.path, '([^/]*)$', 1), '\\.[^.]*$', ''),
             '[^0-9]', '', 'g'), ''), '0') AS base
  FROM audio_files a JOIN ({FUSED_LABELS_SQL}) f ON f.clip_path = a.path WHERE f.label IS NOT NULL)
SELECT path, label,
       base || CASE WHEN k = 0 THEN '' ELSE '_' || k END || '.wav' AS target_name
FROM (SELECT *, row_number() OVER (PARTITION BY base ORDER BY path) - 1 AS k FROM l) n
"""


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_hypotheses")


def _decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.decide_labels(ops.score_keywords(_words(spark, data_dir)))


def canonicalize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct recogniser word with its keyword token."""
    return ops.canonicalize_words(_words(spark, data_dir))


def score_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest on/off confidence per recogniser view of every clip."""
    return ops.score_keywords(_words(spark, data_dir))


def decide_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A label per recogniser view, with asymmetric on/off thresholds."""
    return _decisions(spark, data_dir).select(*ops.VIEW_KEYS, "label", "conf")


def best_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best labelled window per clip, with the window maxima of both keywords."""
    return ops.best_window(_decisions(spark, data_dir))


def fuse_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per clip from its three views, with a relaxed fallback."""
    return ops.fuse_decisions(_decisions(spark, data_dir))


def refine_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-pass refinement of every clip from its final whole-clip words."""
    return ops.refine_labels(_words(spark, data_dir))


def select_unlabeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """WAV files whose names mark them as still unlabelled."""
    return ops.select_unlabeled(read_table(spark, data_dir, "audio_files"))


def plan_relabels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename plan for unknown clips that refinement labelled."""
    files = read_table(spark, data_dir, "audio_files")
    return ops.plan_relabels(ops.select_unlabeled(files), ops.refine_labels(_words(spark, data_dir)))


def apply_relabels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after the rename plan: corrected name, path and label."""
    catalog = read_table(spark, data_dir, "file_catalog")
    return ops.apply_relabels(catalog, plan_relabels(spark, data_dir)).select(*ops.CATALOG_COLUMNS)


def refine_corpus_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class label of the corrected catalog: rows and rows the plan changed."""
    catalog = read_table(spark, data_dir, "file_catalog")
    fixed = ops.apply_relabels(catalog, plan_relabels(spark, data_dir))
    return fixed.groupBy("class_label").agg(F.count("*").alias("n_rows"),
                                            F.count(F.when(F.col("_changed"), 1)).alias("n_changed"))


def export_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target file name of every clip the fused decision labelled."""
    files = read_table(spark, data_dir, "audio_files")
    return ops.export_names(files, ops.fuse_decisions(_decisions(spark, data_dir)))


def write_labeled(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Copy the bytes of every labelled clip to its target name in ``out_dir``, a path or URI; a rerun changes nothing."""
    from edgeloom.plans.packets import write_files
    files = read_table(spark, data_dir, "audio_files").select("path", "content")
    write_files(export_labeled(spark, data_dir).join(files, "path"), "target_name", "content", out_dir)


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the catalog's label agrees with the recogniser's refined label."""
    catalog = read_table(spark, data_dir, "file_catalog")
    return ops.label_agreement(catalog, ops.refine_labels(_words(spark, data_dir)))


def run_refinement(spark: SparkSession, data_dir: str, out_dir: str, plan: DataFrame | None = None) -> dict:
    """The whole refinement run: write the plan, copy blobs to their new paths, write the catalog.

    Blobs are copied into ``out_dir/blobs`` under each plan row's new path. The corrected catalog becomes the next snapshot
    of ``out_dir/catalog``, so readers see the old catalog or the new one. Of two runs at once, the later to finish is refused
    with ``SnapshotTaken``. The plan is that of :func:`plan_relabels` unless another is given.
    """
    from edgeloom.plans.packets import write_files
    catalog_dir, plan_dir = os.path.join(out_dir, "catalog"), os.path.join(out_dir, "relabel_plan", uuid.uuid4().hex)
    before = latest_snapshot(spark, catalog_dir)
    files = read_table(spark, data_dir, "audio_files")
    (plan_relabels(spark, data_dir) if plan is None else plan).write.parquet(plan_dir)
    stored = spark.read.parquet(plan_dir)
    blobs = stored.join(files.select(F.col("path").alias("original_path"), "content"),
                        "original_path").select(
        F.regexp_replace("new_path", "^/+", "").alias("name"), "content")
    write_files(blobs, "name", "content", os.path.join(out_dir, "blobs"))
    catalog = read_table(spark, data_dir, "file_catalog")
    fixed = ops.apply_relabels(catalog, stored).select(*ops.CATALOG_COLUMNS)
    return {"plan": plan_dir, "catalog": write_snapshot(fixed, catalog_dir, before)}
