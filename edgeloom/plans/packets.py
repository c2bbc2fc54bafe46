"""Queries over the gateway packet log: detections, clips, loss and activity reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators import packets as ops
from edgeloom.operators import pretrigger as pre
from edgeloom.operators import scores as score_ops
from edgeloom.operators import switching
from edgeloom.functions.time import utc_day
from edgeloom.sources.storage import qualified, write_bytes
from edgeloom.sources.tables import read_table

CLIP_COLUMNS = ["device_id", "boot_id", "clip_idx", "label", "first_seq", "last_seq",
                "pcm_sha256"]


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "packets"), read_table(spark, data_dir, "class_vocab")


def decode_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, labelled rows of every accepted 8-byte result packet."""
    packets, vocab = _inputs(spark, data_dir)
    # Copies are equal, so only the short result payloads need to be compared.
    results = packets.filter((F.lower("channel") == ops.RESULT_CHANNEL) & (F.length("payload") == 8))
    dec = ops.decode_results(ops.classify_packets(results), vocab)
    return dec.select("device_id", "boot_id", "seq", "version", "class_id", "score", "flags",
                      "device_ms", "label")


def capture_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device's labelled 1 s clips, reassembled as the gateway receiver does."""
    packets, vocab = _inputs(spark, data_dir)
    return ops.capture_clips(packets, vocab).select(*CLIP_COLUMNS)


def assemble_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and boot: clips cut, labels seen, bytes dropped as partial or overflow."""
    packets, vocab = _inputs(spark, data_dir)
    return ops.assemble_summary(packets, vocab)


def packet_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: detections with a complete clip, a cut-short clip, or no audio."""
    packets, vocab = _inputs(spark, data_dir)
    return ops.packet_loss(packets, vocab)


def export_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export file name and size of every clip."""
    packets, vocab = _inputs(spark, data_dir)
    named = ops.name_clips(ops.capture_clips(packets, vocab))
    return named.select("device_id", "boot_id", "clip_idx", "file_name",
                        F.lit(44 + ops.CLIP_BYTES).alias("n_bytes"))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices sending packets per UTC day (HLL sketch, lgK 12).

    The sketch is built per partition and merged, so only small sketches move;
    it is exact while a day's devices fit its coupon list.
    """
    packets = read_table(spark, data_dir, "packets")
    return (packets.groupBy(utc_day("received_at").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("device_id", 12)).alias("n_devices")))


def device_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and UTC day: packets received, clips assembled and detections fired."""
    packets, vocab = _inputs(spark, data_dir)
    pk = (packets.dropDuplicates(["packet_id"])
          .groupBy("device_id", utc_day("received_at").alias("day"))
          .agg(F.count("*").alias("n_packets")))
    clips = (ops.capture_clips(packets, vocab)
             .groupBy("device_id", utc_day("last_received_at").alias("day"))
             .agg(F.count("*").alias("n_clips")))
    scores = read_table(spark, data_dir, "scores")
    det = (score_ops.detect_keywords(scores, vocab)
           .groupBy("device_id", utc_day("received_at").alias("day"))
           .agg(F.count("*").alias("n_detections")))
    keys = ["device_id", "day"]
    out = pk.join(clips, keys, "full").join(det, keys, "full")
    return out.select(*keys, *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                               for c in ("n_packets", "n_clips", "n_detections")])


def detection_vs_clip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and label: score-stream detections next to clips the device sent."""
    packets, vocab = _inputs(spark, data_dir)
    scores = read_table(spark, data_dir, "scores")
    det = (score_ops.detect_keywords(scores, vocab).groupBy("device_id", "label")
           .agg(F.count("*").alias("n_detections")))
    clips = (ops.capture_clips(packets, vocab).groupBy("device_id", "label")
             .agg(F.count("*").alias("n_clips")))
    out = det.join(clips, ["device_id", "label"], "full")
    return out.select("device_id", "label",
                      F.coalesce("n_detections", F.lit(0)).alias("n_detections"),
                      F.coalesce("n_clips", F.lit(0)).alias("n_clips"))


def capture_pretrigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16,000 samples before every detection, with coverage, level and hash."""
    scores = read_table(spark, data_dir, "scores")
    vocab = read_table(spark, data_dir, "class_vocab")
    chunks = read_table(spark, data_dir, "audio_chunks")
    det = score_ops.detect_keywords(scores, vocab)
    return pre.capture_pretrigger(det, chunks).select(
        "device_id", "boot_id", "t_ms", "n_known", "abs_mean", "pcm_sha256")


def gate_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections kept after the near-silence gate on non-target classes."""
    scores = read_table(spark, data_dir, "scores")
    vocab = read_table(spark, data_dir, "class_vocab")
    chunks = read_table(spark, data_dir, "audio_chunks")
    det = score_ops.detect_keywords(scores, vocab)
    kept = pre.gate_silence(det, pre.capture_pretrigger(det, chunks))
    return kept.select("device_id", "boot_id", "t_ms", "class_idx", "label", "score")


def switch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each device was switched on by voice, and for how long."""
    return switching.switch_sessions(gate_silence(spark, data_dir))


def write_clip_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Write the clip table (with PCM), the rejected result packets and one WAV file per clip.

    WAV files go under ``out_dir/wav`` (a folder every executor can reach);
    each task writes its own partition's files.
    """
    packets, vocab = _inputs(spark, data_dir)
    classified = ops.classify_packets(packets)
    clips = ops.capture_clips(packets, vocab)
    clips.write.mode("overwrite").parquet(os.path.join(out_dir, "clips"))
    ops.rejected_results(classified).write.mode("overwrite").parquet(
        os.path.join(out_dir, "result_rejects"))
    stored = spark.read.parquet(os.path.join(out_dir, "clips"))
    wav_dir = os.path.join(out_dir, "wav")
    write_files(ops.wav_objects(ops.name_clips(stored)), "file_name", "wav", wav_dir)
    return {"clips": os.path.join(out_dir, "clips"),
            "rejects": os.path.join(out_dir, "result_rejects"), "wav": wav_dir}


def write_files(df: DataFrame, name_col: str, bytes_col: str, folder: str) -> None:
    """Write each row's bytes to ``folder/<name>``, overwriting; runs inside the tasks.

    ``folder`` is a path or URI that every executor can write.
    """
    root = qualified(df.sparkSession, folder).rstrip("/")

    def write_partition(rows):
        for row in rows:
            write_bytes(f"{root}/{row[name_col]}", bytes(row[bytes_col]))
    df.select(name_col, bytes_col).foreachPartition(write_partition)
