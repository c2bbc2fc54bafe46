"""Keyword classifier: clip features, training rows, evaluation, distillation and scoring.

Features are computed per clip in one Arrow-batched Python stage (NumPy front end of
:mod:`edgeloom.operators.frontend`); the model is the convolutional network of
:mod:`edgeloom.operators.convnet`. Distillation follows Hinton, Vinyals and Dean (2015): the student is fit to a
blend of the hard labels (weight alpha) and the teacher's temperature-softened outputs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.frames import small_frames
from edgeloom.operators import audio
from edgeloom.operators import frontend as fe
from edgeloom.operators.convnet import KeywordNet, class_probabilities

FEATURE_SCHEMA = ("path string, label string, label_id int, split string, ok boolean, "
                  "n_frames int, spectrogram binary, "
                  "stretch double, gain_db double, snr_db double")
WAVEFORM_SCHEMA = ("path string, label string, label_id int, split string, ok boolean, waveform binary, "
                   "stretch double, gain_db double, snr_db double")
DISTILL_ALPHA = 0.1
DISTILL_TEMPERATURE = 10.0
SEED = 42


def _rng(seed: int) -> np.random.Generator:
    return np.random.default_rng(int(seed) & 0xFFFFFFFFFFFFFFFF)


def _prepared(row: dict, augment_train: bool) -> tuple[np.ndarray | None, dict]:
    """The row's clip prepared for training (None if it does not decode) and the draws of its augmentation."""
    draws = {"stretch": None, "gain_db": None, "snr_db": None}
    decoded = audio.decode_wav(row["content"])
    if isinstance(decoded, str) or len(decoded[2]) == 0:
        return None, draws
    try:
        x = fe.prepare_waveform(audio.resample_linear(decoded[2], decoded[0]), _rng(row["clip_seed"]))
        return fe.augment(x, _rng(row["aug_seed"])) if augment_train and row["split"] == "train" else (x, draws)
    except (ValueError, FloatingPointError):
        return None, draws


def _waveform_batches(augment_train: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in small_frames(batches, audio.CLIPS_PER_FRAME):
            rows = []
            for r in pdf.to_dict("records"):
                x, draws = _prepared(r, augment_train)
                samples = np.zeros(int(fe.RATE * (fe.PAD_SECONDS + fe.CLIP_SECONDS))) if x is None else x
                rows.append({"path": r["path"], "label": r["label"], "label_id": r["label_id"], "split": r["split"],
                             "ok": x is not None, "waveform": np.round(samples * 32767).astype("<i2").tobytes(), **draws})
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in WAVEFORM_SCHEMA.split(", ")])
    return run


def _feature_batches(augment_train: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in small_frames(batches, audio.CLIPS_PER_FRAME):
            rows = []
            for r in pdf.to_dict("records"):
                x, draws = _prepared(r, augment_train)
                ok = x is not None
                spec = fe.spectrogram(x) if ok else np.zeros((fe.N_FRAMES, fe.N_CHANNELS), np.int8)
                rows.append({"path": r["path"], "label": r["label"], "label_id": r["label_id"],
                             "split": r["split"], "ok": ok, "n_frames": spec.shape[0],
                             "spectrogram": spec.tobytes(), **draws})
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in FEATURE_SCHEMA.split(", ")])
    return run


def _seeded(files: DataFrame, seed: int, seed_by: str = "path") -> DataFrame:
    return files.select("path", "label", "label_id", "split", "content",
                        F.xxhash64(F.lit(seed), F.lit("prepare"), F.col(seed_by)).alias("clip_seed"),
                        F.xxhash64(F.lit(seed), F.lit("augment"), F.col(seed_by)).alias("aug_seed"))


def clip_waveforms(files: DataFrame, augment_train: bool = False, seed: int = SEED) -> DataFrame:
    """The audio behind :func:`clip_features`: one second of silence and one of the clip, as 16-bit PCM at 16 kHz.

    A clip that does not decode is silent throughout and has ``ok`` false.
    """
    return _seeded(files, seed).mapInPandas(_waveform_batches(augment_train), WAVEFORM_SCHEMA)


def clip_features(files: DataFrame, augment_train: bool = False, seed: int = SEED, seed_by: str = "path") -> DataFrame:
    """Spectrogram of every clip; zeros when a clip does not decode.

    ``files`` carries path, content, label, label_id and split.  Decoding,
    resampling to 16 kHz, preparation, augmentation (training rows, seeded per
    path or another column) and the front end run in one Arrow-batched pass where
    the files are, so audio bytes are never shuffled.
    """
    return _seeded(files, seed, seed_by).mapInPandas(_feature_batches(augment_train), FEATURE_SCHEMA)


# Rows per partition of a cached training table (a spectrogram of 7 KB each: about 70 MB).
ROWS_PER_PARTITION = 10_000


def cached_training_table(features: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Cache the training rows in partitions sized by their count; which rows share one depends on their paths alone."""
    first = features.select("path", "label", "label_id", "split", "spectrogram").persist()
    sized = first.repartition(max(1, -(-first.count() // rows_per_partition)), "path").persist()
    sized.count()
    first.unpersist()
    return sized


def hard_target(n_classes: int) -> Column:
    """The distribution that has all of its mass on a row's own label."""
    return F.transform(F.sequence(F.lit(0), F.lit(n_classes - 1)), lambda i: F.when(i == F.col("label_id"), 1.0).otherwise(0.0))


def predictions(net: KeywordNet, rows: DataFrame) -> DataFrame:
    """Rows with the class probabilities ``probs`` and ``predicted_id``, the most probable class; ties go to the lowest id."""
    scored = rows.withColumn("probs", class_probabilities(net, F.col("spectrogram")))
    return scored.withColumn("predicted_id", F.array_position("probs", F.array_max("probs")).cast("int") - 1)


def per_class_accuracy(pred: DataFrame) -> DataFrame:
    """Per label: validation rows and those predicted as their own label."""
    return (pred.groupBy("label", "label_id")
            .agg(F.count(F.lit(1)).alias("n_val"),
                 F.count(F.when(F.col("predicted_id") == F.col("label_id"), 1)).alias("n_correct")))


def confusion(pred: DataFrame, ids: DataFrame) -> DataFrame:
    """Counts per (label, predicted label) pair that occurs."""
    names = ids.select(F.col("label_id").alias("predicted_id"), F.col("label").alias("predicted"))
    return (pred.join(names, "predicted_id", "left")
            .groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n")))


def soft_targets(teacher_pred: DataFrame, temperature: float = DISTILL_TEMPERATURE) -> DataFrame:
    """Teacher outputs softened at ``temperature``: softmax(log p / T), computed on the JVM."""
    logits = F.transform("probs", lambda p: F.log(F.greatest(p, F.lit(1e-30))) / temperature)
    shifted = F.transform(logits, lambda v: F.exp(v - F.array_max(logits)))
    total = F.aggregate(shifted, F.lit(0.0), lambda a, v: a + v)
    return teacher_pred.withColumn("soft", F.transform(shifted, lambda v: v / total))


def blended_target(n_classes: int, alpha: float = DISTILL_ALPHA) -> Column:
    """alpha * hard label + (1 - alpha) * soft target."""
    return F.zip_with(hard_target(n_classes), "soft", lambda hard, soft: alpha * hard + (1 - alpha) * soft)


def int8_scores(pred: DataFrame) -> DataFrame:
    """Class probabilities as int8 outputs (scale 1/256, zero point -128), as on the board."""
    return pred.withColumn("scores", F.transform(
        "probs", lambda p: F.least(F.round(p * 256).cast("int") - 128, F.lit(127))))
