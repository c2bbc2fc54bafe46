"""Queries over the WAV corpus: decoding, resampling, loudness, trimming, windows and quality.

Every query decodes the corpus in one Arrow-batched Python stage that runs
exactly the steps it needs; WAV rows are chosen before that stage so the
other files never reach Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators import audio as ops
from edgeloom.session import ensure_shared_dir
from edgeloom.sources.tables import read_table

DECODE = [ops.step_decode]
RESAMPLE = DECODE + [ops.step_resample]
LOUDNESS = RESAMPLE + [ops.step_loudness]
CONDITION = LOUDNESS + [ops.step_trim]


def run_chain(spark: SparkSession, data_dir: str, steps) -> DataFrame:
    files = read_table(spark, data_dir, "audio_files").select("path", "content")
    return ops.apply_steps(ops.wav_rows(files), steps)


def load_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded mono clips: rate, channel count, length, duration and a digest of the samples."""
    clips = ops.decoded(run_chain(spark, data_dir, DECODE))
    return clips.select("path", "sample_rate", "channels", "n_samples",
                        F.floor(F.col("n_samples") * 1000 / F.col("sample_rate")).cast("int")
                        .alias("duration_ms"),
                        ops.pcm_sha256(F.col("pcm")).alias("pcm_sha256"))


def resample_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable clip brought to 16 kHz by linear interpolation."""
    clips = ops.decoded(run_chain(spark, data_dir, RESAMPLE))
    return clips.select("path", F.col("n_samples").alias("n_out"),
                        ops.pcm_sha256(F.col("pcm")).alias("pcm_sha256"), "sample_sum")


def normalize_loudness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level of every 16 kHz clip in dBFS and the gain that brings it to -20 dBFS."""
    clips = ops.decoded(run_chain(spark, data_dir, LOUDNESS))
    return clips.select("path", "dbfs", "gain", F.col("peak_abs").alias("peak_out"), "sample_sum")


def trim_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept span of every normalised clip after cutting leading and trailing quiet frames."""
    clips = ops.decoded(run_chain(spark, data_dir, CONDITION))
    return clips.select("path", F.col("trim_start").alias("start"), F.col("trim_end").alias("end"),
                        "n_active")


def window_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping 500 ms recognition windows, 80 ms apart, of every normalised clip."""
    clips = ops.decoded(run_chain(spark, data_dir, LOUDNESS))
    return ops.window_starts(clips.select("path", "n_samples"))


def condition_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole conditioning chain: decode, mono, 16 kHz, -20 dBFS, trimmed."""
    clips = ops.decoded(run_chain(spark, data_dir, CONDITION))
    return clips.select("path", "n_samples", F.col("dbfs").alias("dbfs_in"),
                        ops.pcm_sha256(F.col("pcm")).alias("pcm_sha256"))


def clip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder: WAV files, decodable share, 16 kHz and stereo counts, silent clips, mean level."""
    clips = run_chain(spark, data_dir, CONDITION)
    ok = F.col("error").isNull()
    return (clips.groupBy(F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"))
            .agg(F.count(F.lit(1)).alias("n_wav"),
                 F.count(F.when(ok, 1)).alias("n_decoded"),
                 F.count(F.when(ok & (F.col("source_rate") == 16_000), 1)).alias("n_16k"),
                 F.count(F.when(ok & (F.col("channels") > 1), 1)).alias("n_stereo"),
                 F.count(F.when(ok & (F.col("n_active") < 2), 1)).alias("n_silent"),
                 F.avg(F.when(ok, F.col("dbfs"))).alias("avg_dbfs")))


def write_conditioned(files: DataFrame, clips_dir: str, rejects_dir: str, steps=None) -> None:
    """Write conditioned clips (PCM as binary) and undecodable files with their reason.

    The chain runs once: its output is checkpointed, then split into the two tables.
    """
    out = ops.apply_steps(ops.wav_rows(files.select("path", "content")), steps or CONDITION)
    ensure_shared_dir(out.sparkSession)
    out = out.checkpoint()
    ops.decoded(out).write.mode("overwrite").parquet(clips_dir)
    ops.rejected(out).write.mode("overwrite").parquet(rejects_dir)
