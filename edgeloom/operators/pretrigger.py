"""Pre-trigger audio for detections, and the silence gate that uses it.

On the board a ring buffer holds the last second of microphone samples; a
detection ships that second, oldest first, and a near-silent second drops
non-target detections.  Here the kept microphone audio (``audio_chunks``) is
joined to detections by time: both sides are cut into 1 s sample buckets and
equi-joined on (device, boot, bucket), so the join is a plain hash join that
spreads a busy device over its buckets.  Each detection meets at most the
chunks that overlap its one-second window, so grouping per detection stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.frames import small_frames

DEVICE_KEYS = ["device_id", "boot_id"]
# Samples before the detection that form its pre-trigger window (1 s at 16 kHz).
WINDOW_SAMPLES = 16_000
SAMPLES_PER_MS = 16
# Silence gate: classes from this index on are non-target; mean |x| below the floor is silent.
GATE_MIN_CLASS = 2
GATE_ABS_MEAN = 60

# Detections assembled at a time (32 KB of audio each: about 8 MB).
DETECTIONS_PER_FRAME = 256

PRETRIGGER_SCHEMA = ("device_id string, boot_id int, t_ms long, n_known int, abs_mean int, "
                     "pcm binary")


def assemble_window(end: int, chunks, window: int = WINDOW_SAMPLES) -> tuple[np.ndarray, int]:
    """The ``window`` samples before sample ``end`` from (start_sample, samples) chunks.

    Chunks are laid down in ``start_sample`` order, so where they overlap the
    later start wins; uncovered samples and those before index 0 stay 0.
    Returns the samples and how many of them came from a chunk.
    """
    start = end - window
    buf = np.zeros(window, dtype=np.int16)
    known = np.zeros(window, dtype=bool)
    for s0, samples in sorted(chunks, key=lambda c: c[0]):
        arr = np.asarray(samples, dtype=np.int16)
        lo, hi = max(int(s0), start, 0), min(int(s0) + len(arr), end)
        if hi <= lo:
            continue
        buf[lo - start:hi - start] = arr[lo - int(s0):hi - int(s0)]
        known[lo - start:hi - start] = True
    return buf, int(known.sum())


def _assemble_batches(window: int):
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in small_frames(batches, DETECTIONS_PER_FRAME):
            n_known, abs_mean, pcm = [], [], []
            for t_ms, chunks in zip(pdf["t_ms"], pdf["chunks"]):
                pieces = [(c["start_sample"], c["samples"]) for c in (chunks if chunks is not None else [])]
                buf, known = assemble_window(int(t_ms) * SAMPLES_PER_MS, pieces, window)
                n_known.append(known)
                abs_mean.append(int(np.abs(buf.astype(np.int64)).sum() // window))
                pcm.append(buf.astype("<i2").tobytes())
            yield pd.DataFrame({"device_id": pdf["device_id"], "boot_id": pdf["boot_id"],
                                "t_ms": pdf["t_ms"], "n_known": np.asarray(n_known, np.int32),
                                "abs_mean": np.asarray(abs_mean, np.int32), "pcm": pcm})
    return build


def capture_pretrigger(detections: DataFrame, audio_chunks: DataFrame,
                       window: int = WINDOW_SAMPLES) -> DataFrame:
    """Per detection: the ``window`` samples before it, zero where no chunk covers them.

    Exact repeated chunks count once; where chunks overlap, the later
    ``start_sample`` wins.  Returns n_known, abs_mean, the PCM bytes and their SHA-256.
    """
    chunks = (audio_chunks.dropDuplicates([*DEVICE_KEYS, "start_sample"])
              .withColumn("_len", F.size("samples"))
              .filter(F.col("_len") > 0)
              .withColumn("bucket", F.explode(F.sequence(
                  F.floor(F.col("start_sample") / window),
                  F.floor((F.col("start_sample") + F.col("_len") - 1) / window)))))
    detected = detections.select(*DEVICE_KEYS, "t_ms").distinct()
    det = (detected
           .withColumn("_end", F.col("t_ms") * SAMPLES_PER_MS)
           .withColumn("bucket", F.explode(F.sequence(
               F.floor((F.col("_end") - window) / window),
               F.floor((F.col("_end") - 1) / window)))))
    pairs = (det.join(chunks, [*DEVICE_KEYS, "bucket"])
             .filter((F.col("start_sample") < F.col("_end"))
                     & (F.col("start_sample") + F.col("_len") > F.col("_end") - window))
             .select(*DEVICE_KEYS, "t_ms", "start_sample", "samples")
             .dropDuplicates([*DEVICE_KEYS, "t_ms", "start_sample"]))
    # One row per detection with its few overlapping chunks, then one Arrow-batched
    # Python pass assembles many detections per batch.
    grouped = pairs.groupBy(*DEVICE_KEYS, "t_ms").agg(
        F.collect_list(F.struct("start_sample", "samples")).alias("chunks"))
    out = detected.join(grouped, [*DEVICE_KEYS, "t_ms"], "left").mapInPandas(_assemble_batches(window), PRETRIGGER_SCHEMA)
    return out.withColumn("pcm_sha256", F.sha2("pcm", 256))


def gate_silence(detections: DataFrame, pretrigger: DataFrame,
                 min_class: int = GATE_MIN_CLASS, abs_floor: int = GATE_ABS_MEAN) -> DataFrame:
    """Detections minus non-target ones whose pre-trigger audio is near silent.

    The gate runs after firing, so a dropped detection has already started its
    suppression period.
    """
    joined = detections.join(pretrigger.select(*DEVICE_KEYS, "t_ms", "abs_mean"),
                             [*DEVICE_KEYS, "t_ms"], "left")
    silent = (F.col("class_idx") >= min_class) & (F.col("abs_mean") < abs_floor)
    return joined.filter(~F.coalesce(silent, F.lit(False))).drop("abs_mean")
