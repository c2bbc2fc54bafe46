"""Queries over the classifier score stream: smoothing, detections and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators import drift, replay
from edgeloom.operators import scores as ops
from edgeloom.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "scores"), read_table(spark, data_dir, "class_vocab")


def smooth_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted score row: window size, top class and its mean over the trailing 600 ms."""
    scores, vocab = _inputs(spark, data_dir)
    smoothed = ops.smooth_scores(ops.accept_scores(scores, vocab), vocab)
    return smoothed.select("device_id", "boot_id", "t_ms", "n_window", "top_class", "top_mean")


def detect_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fired keyword detections of every device, as the on-board recogniser would fire them."""
    scores, vocab = _inputs(spark, data_dir)
    return ops.detect_keywords(scores, vocab).select(
        "device_id", "boot_id", "t_ms", "class_idx", "label", "score")


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each device fired each keyword, with the first and last firing time."""
    scores, vocab = _inputs(spark, data_dir)
    return (ops.detect_keywords(scores, vocab)
            .groupBy("device_id", "label")
            .agg(F.count("*").alias("n"), F.min("t_ms").alias("first_t_ms"),
                 F.max("t_ms").alias("last_t_ms")))


def late_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: rows rejected as repeated, malformed or out of order, and rows accepted."""
    scores, vocab = _inputs(spark, data_dir)
    return ops.late_score_report(scores, ops.accept_scores(scores, vocab))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each class's scaled score per model."""
    scores, vocab = _inputs(spark, data_dir)
    return ops.score_quantiles(ops.accept_scores(scores, vocab), vocab)


def score_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device, class and day, how far the scores are distributed from those of all earlier days."""
    scores, vocab = _inputs(spark, data_dir)
    return drift.score_drift(ops.accept_scores(scores, vocab), vocab)


def compare_detector_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector setting and keyword, the detections it would add to and lose from today's."""
    return replay.compare_settings(*_inputs(spark, data_dir))


def write_detections(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the detection table and the rejected score rows (with reasons) as Parquet."""
    scores, vocab = _inputs(spark, data_dir)
    accepted = ops.accept_scores(scores, vocab)
    detections = ops.fire_detections(ops.smooth_scores(accepted, vocab))
    detections.write.mode("overwrite").parquet(f"{out_dir}/detections")
    ops.score_rejects(accepted).write.mode("overwrite").parquet(f"{out_dir}/score_rejects")
    return {"detections": f"{out_dir}/detections", "rejects": f"{out_dir}/score_rejects"}
