"""Audio corpus conditioning: decode, mix to mono, resample, normalise loudness, trim, window.

Clips travel between steps as a ``pcm`` binary column of little-endian int16
samples, so a clip is one row and one Arrow value, never one row per sample.
The per-clip signal kernels are NumPy functions; each step is a small
function over a row's fields, and :func:`apply_steps` runs any chain of steps
in a single Arrow-batched Python stage, so a whole conditioning chain costs
one trip through Python however many steps it has.  Window starts need no
samples and stay on the JVM.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.frames import small_frames

TARGET_RATE = 16_000
TARGET_DBFS = -20.0
# Span-mode trimming as used before recognition: 20 ms frames, energy 0.0004, 120 ms padding.
FRAME_MS = 20
TRIM_THRESHOLD = 0.0004
TRIM_PAD_MS = 120
# Tail-mode trimming pads by a fixed number of samples.
TAIL_PAD_SAMPLES = 1_600
# Recognition windows: 500 ms long, 80 ms apart.
WINDOW_MS = 500
HOP_MS = 80


# ---------------------------------------------------------------- kernels

def decode_wav(data: bytes | None) -> tuple[int, int, np.ndarray] | str:
    """(rate, channels, mono int16 samples) of a 16-bit PCM RIFF/WAVE file, or a reject reason.

    Chunks are walked from byte 12; the data chunk is cut to the bytes present
    and to whole frames.  Mono is the per-frame channel mean truncated toward zero.
    """
    if not data or len(data) < 12 or data[:4] != b"RIFF" or data[8:12] != b"WAVE":
        return "not_riff_wave"
    pos, fmt, pcm = 12, None, None
    while pos + 8 <= len(data):
        cid, size = data[pos:pos + 4], struct.unpack_from("<I", data, pos + 4)[0]
        body = data[pos + 8:pos + 8 + size]
        if cid == b"fmt " and len(body) >= 16:
            fmt = struct.unpack_from("<HHIIHH", body, 0)
        elif cid == b"data":
            pcm = body
            break
        pos += 8 + size + (size & 1)
    if fmt is None:
        return "no_fmt_chunk"
    audio_format, channels, rate, _, _, bits = fmt
    if audio_format not in (1, 0xFFFE) or bits != 16:
        return "not_pcm16"
    if channels < 1 or rate < 1:
        return "bad_format"
    if pcm is None:
        return "no_data_chunk"
    frame = 2 * channels
    usable = len(pcm) - len(pcm) % frame
    samples = np.frombuffer(pcm[:usable], dtype="<i2")
    if channels == 1:
        mono = samples.astype(np.int16)
    else:
        frames = samples.reshape(-1, channels).astype(np.int64)
        mono = np.trunc(frames.sum(axis=1) / channels).astype(np.int16)
    return rate, channels, mono


def resample_linear(x: np.ndarray, rate: int, target: int = TARGET_RATE) -> np.ndarray:
    """Linear interpolation to ``target``: n_out = trunc(n*target/rate), output j reads j*n/n_out.

    Past the end the last sample is held; values are truncated toward zero.
    """
    n = len(x)
    if rate == target or n == 0:
        return x
    n_out = n * target // rate
    if n_out == 0:
        return np.zeros(0, dtype=np.int16)
    p = (np.arange(n_out, dtype=np.float64) * n) / n_out
    i = np.floor(p).astype(np.int64)
    xf = x.astype(np.float64)
    nxt = xf[np.minimum(i + 1, n - 1)]
    return np.trunc(xf[i] + (nxt - xf[i]) * (p - i)).astype(np.int16)


def rms_dbfs(x: np.ndarray) -> float:
    """RMS level in dBFS of int16 samples; -120 for an empty clip."""
    if len(x) == 0:
        return -120.0
    xf = x.astype(np.float64) / 32768.0
    return float(20.0 * np.log10(np.sqrt(np.mean(xf * xf) + 1e-12) + 1e-12))


def apply_gain(x: np.ndarray, gain: float) -> np.ndarray:
    """Scale, clamp to int16 and truncate toward zero."""
    return np.trunc(np.clip(x.astype(np.float64) * gain, -32768, 32767)).astype(np.int16)


def frame_energies(x: np.ndarray, frame: int) -> np.ndarray:
    """Mean of (s/32768)^2 per frame of ``frame`` samples; the last frame may be short."""
    n = len(x)
    if n == 0:
        return np.zeros(0)
    xf = (x.astype(np.float64) / 32768.0) ** 2
    starts = np.arange(0, n, frame)
    sums = np.add.reduceat(xf, starts)
    lengths = np.minimum(starts + frame, n) - starts
    return sums / lengths


def trim_span(x: np.ndarray, rate: int, frame_ms: int = FRAME_MS, threshold: float = TRIM_THRESHOLD,
              pad_ms: int = TRIM_PAD_MS, mode: str = "span") -> tuple[int, int, int]:
    """(start, end, n_active): the kept span from the first to the last active frame, padded.

    ``span`` mode keeps the whole clip when fewer than two frames are active.
    ``tail`` mode, used before single-pass refinement, pads by a fixed 1,600
    samples and also trims around a single active frame.
    """
    frame = max(rate * frame_ms // 1000, 1)
    pad = rate * pad_ms // 1000 if mode == "span" else TAIL_PAD_SAMPLES
    active = np.flatnonzero(frame_energies(x, frame) >= threshold)
    n = len(x)
    if len(active) < (2 if mode == "span" else 1):
        return 0, n, int(len(active))
    start = max(0, int(active[0]) * frame - pad)
    end = min(n, (int(active[-1]) + 1) * frame + pad)
    return start, end, int(len(active))


def pcm_bytes(x: np.ndarray) -> bytes:
    return x.astype("<i2").tobytes()


def pcm_array(b: bytes | None) -> np.ndarray:
    return np.frombuffer(b or b"", dtype="<i2")


def sha256_hex(x: np.ndarray) -> str:
    return hashlib.sha256(pcm_bytes(x)).hexdigest()


# ------------------------------------------------------------------ steps
# A step reads and updates one clip's fields in a dict.  ``x`` holds the current
# samples (NumPy) while a chain runs; it is written back as ``pcm`` at the end.

Step = Callable[[dict], None]


def step_decode(row: dict) -> None:
    out = decode_wav(row.pop("content"))
    if isinstance(out, str):
        row["error"] = out
        return
    rate, channels, mono = out
    row.update(sample_rate=rate, channels=channels, x=mono)


def step_resample(row: dict, target: int = TARGET_RATE) -> None:
    row["source_rate"] = row["sample_rate"]
    row["x"] = resample_linear(row["x"], row["sample_rate"], target)
    row["sample_rate"] = target


def step_loudness(row: dict, target_dbfs: float = TARGET_DBFS) -> None:
    x = row["x"]
    dbfs = rms_dbfs(x)
    gain = float(10.0 ** ((target_dbfs - dbfs) / 20.0))
    row.update(dbfs=dbfs, gain=gain, x=apply_gain(x, gain))


def step_trim(row: dict) -> None:
    start, end, n_active = trim_span(row["x"], row["sample_rate"])
    row.update(trim_start=start, trim_end=end, n_active=n_active, x=row["x"][start:end])


STEP_FIELDS = {
    step_decode: "sample_rate int, channels int",
    step_resample: "source_rate int",
    step_loudness: "dbfs double, gain double",
    step_trim: "trim_start int, trim_end int, n_active int",
}


def _schema(steps: Sequence[Step], keep: Sequence[tuple[str, str]]) -> str:
    fields = [f"{name} {kind}" for name, kind in keep]
    if steps[0] is not step_decode:
        fields.append("sample_rate int")
    for step in steps:
        if STEP_FIELDS[step]:
            fields.append(STEP_FIELDS[step])
    fields += ["n_samples int", "sample_sum long", "peak_abs int", "pcm binary", "error string"]
    return ", ".join(fields)


# Clips processed at a time, so that the samples of a few are held, not those of a whole batch.
CLIPS_PER_FRAME = 64


def _runner(steps: Sequence[Step], out_cols: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in small_frames(batches, CLIPS_PER_FRAME):
            out = []
            for row in pdf.to_dict("records"):
                if "pcm" in row:
                    row["x"] = pcm_array(row.pop("pcm"))
                row["error"] = None
                for step in steps:
                    step(row)
                    if row["error"]:
                        break
                x = row.pop("x", None)
                if row["error"] is None:
                    row["n_samples"] = len(x)
                    row["sample_sum"] = int(x.sum(dtype=np.int64))
                    row["peak_abs"] = int(np.abs(x.astype(np.int32)).max()) if len(x) else 0
                    row["pcm"] = pcm_bytes(x)
                out.append({c: row.get(c) for c in out_cols})
            frame = pd.DataFrame(out, columns=out_cols)
            for c in ("sample_rate", "source_rate", "channels", "trim_start", "trim_end", "n_active", "n_samples",
                      "sample_sum", "peak_abs"):
                if c in frame:
                    frame[c] = frame[c].astype("Int64")
            yield frame
    return run


def apply_steps(clips: DataFrame, steps: Sequence[Step],
                keep: Sequence[tuple[str, str]] = (("path", "string"),)) -> DataFrame:
    """Run ``steps`` over every clip in one Python stage.

    Input carries ``content`` (when the chain starts by decoding) or ``pcm`` and
    ``sample_rate``, plus the ``keep`` columns.  Output has the keep columns, the
    fields the steps produce, then ``n_samples``, ``sample_sum``, ``peak_abs`` and
    ``pcm`` of the final samples, and ``error`` (null when every step succeeded;
    otherwise the fields after the failing step are null).
    """
    schema = _schema(steps, keep)
    out_cols = [f.strip().split(" ")[0] for f in schema.split(",")]
    needed = [name for name, _ in keep]
    needed += ["content"] if steps[0] is step_decode else ["pcm", "sample_rate"]
    return clips.select(*needed).mapInPandas(_runner(steps, out_cols), schema)


# -------------------------------------------------------------- operators

def wav_rows(files: DataFrame) -> DataFrame:
    """Rows of a file table whose path ends in '.wav' in any case."""
    return files.filter(F.lower(F.col("path")).endswith(".wav"))


def load_clips(files: DataFrame) -> DataFrame:
    """Decoded mono clips (with ``error`` set on undecodable rows)."""
    return apply_steps(wav_rows(files).select("path", "content"), [step_decode])


def decoded(clips: DataFrame) -> DataFrame:
    return clips.filter(F.col("error").isNull()).drop("error")


def rejected(clips: DataFrame) -> DataFrame:
    return clips.filter(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))


def pcm_sha256(pcm: Column) -> Column:
    return F.sha2(pcm, 256)


def window_starts(clips: DataFrame, rate: int = TARGET_RATE, window_ms: int = WINDOW_MS,
                  hop_ms: int = HOP_MS) -> DataFrame:
    """One row per recognition window: start and length, computed without touching samples.

    Starts run 0, hop, .. up to n - win; a short clip gives one window of n
    samples and an empty clip none.
    """
    win, hop = rate * window_ms // 1000, rate * hop_ms // 1000
    n = F.col("n_samples")
    starts = F.when(n <= 0, F.array().cast("array<int>")).otherwise(
        F.sequence(F.lit(0), F.greatest(n - win, F.lit(0)), F.lit(hop)))
    return (clips.select("path", "n_samples", F.posexplode(starts).alias("window_idx", "start_sample"))
            .select("path", F.col("window_idx").cast("int"), F.col("start_sample").cast("int"),
                    F.least(n, F.lit(win)).cast("int").alias("n_samples")))


def window_pcm(windows: DataFrame, clips: DataFrame) -> DataFrame:
    """Attach each window's samples as a ``pcm`` slice of its clip (two bytes per sample)."""
    return windows.join(clips.select("path", F.col("pcm").alias("_clip")), "path").withColumn(
        "pcm", F.substring(F.col("_clip"), F.col("start_sample") * 2 + 1, F.col("n_samples") * 2)
    ).drop("_clip")
