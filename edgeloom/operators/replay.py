"""Replays of the fleet's score log under other detector settings.

Before firmware with a new window, threshold or suppression time is built, the
recorded scores tell which detections it would add and which it would lose.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators import scores as ops
from edgeloom.session import ensure_shared_dir

# Detections of two settings at most this many milliseconds apart are the same spoken word.
SAME_WORD_MS = 1000
_WORD = ["device_id", "boot_id", "model_name", "label"]


class DetectorSettings(NamedTuple):
    window_ms: int
    min_count: int
    threshold: int
    suppression_ms: int


DEFAULT = "default"
SETTINGS = {
    DEFAULT: DetectorSettings(ops.DEFAULT_WINDOW_MS, ops.DEFAULT_MIN_COUNT, ops.DEFAULT_THRESHOLD, ops.DEFAULT_SUPPRESSION_MS),
    "trained": DetectorSettings(440, 2, 165, 900),
    "library": DetectorSettings(1000, 3, 50, 1500),
}


def replay_detections(scores: DataFrame, class_vocab: DataFrame, settings: Mapping[str, DetectorSettings]) -> DataFrame:
    """``setting, device_id, boot_id, model_name, label, t_ms``: what each setting would have fired.

    Which scores count doesn't depend on the settings, so they are chosen once and kept in the shared folder.
    """
    ensure_shared_dir(scores.sparkSession)
    accepted = (ops.accept_scores(scores, class_vocab).filter("accepted")
                .select(*ops.DEVICE_KEYS, "seq", "t_ms", "received_at", "model_name", "scores", "accepted").checkpoint())
    fired = [ops.fire_detections(ops.smooth_scores(accepted, class_vocab, s.window_ms, s.min_count), s.threshold, s.suppression_ms,
                                 carry_model=True).select(F.lit(name).alias("setting"), *_WORD, "t_ms")
             for name, s in settings.items()]
    return reduce(DataFrame.unionByName, fired)


def _unmatched(detections: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """Detections without one of ``others`` of equal ``keys`` at most ``SAME_WORD_MS`` away.

    Both sides meet by second: the others are listed under their own second and its neighbours, so a busy device's
    detections spread over all tasks.
    """
    second = F.floor(F.col("t_ms") / SAME_WORD_MS)
    left = detections.withColumn("_second", second)
    right = others.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("t_ms").alias("_t"),
                          F.explode(F.sequence(second - 1, second + 1)).alias("_near"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    near = (F.col("_second") == F.col("_near")) & (F.abs(F.col("t_ms") - F.col("_t")) <= SAME_WORD_MS)
    return left.join(right, same & near, "left_anti").drop("_second")


def compare_settings(scores: DataFrame, class_vocab: DataFrame,
                     settings: Mapping[str, DetectorSettings] = SETTINGS) -> DataFrame:
    """``setting, model_name, label, n, n_added, n_lost`` for every setting and keyword, fired or not.

    ``n`` counts a setting's detections, ``n_added`` those that ``settings['default']`` doesn't have, and ``n_lost``
    those of the default that the setting misses.
    """
    fired = replay_detections(scores, class_vocab, settings).checkpoint()
    default = fired.filter(F.col("setting") == DEFAULT).drop("setting")
    of_each = default.withColumn("setting", F.explode(F.array(*map(F.lit, settings))))
    groups = ["setting", "model_name", "label"]
    counted = [fired.select(*groups, F.lit("n").alias("kind")),
               _unmatched(fired, default, _WORD).select(*groups, F.lit("n_added").alias("kind")),
               _unmatched(of_each, fired, ["setting", *_WORD]).select(*groups, F.lit("n_lost").alias("kind"))]
    kinds = ["n", "n_added", "n_lost"]
    counts = reduce(DataFrame.unionByName, counted).groupBy(*groups).agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds])
    keywords = (class_vocab.filter(~F.col("label").startswith("_")).select("model_name", "label").distinct()
                .withColumn("setting", F.explode(F.array(*map(F.lit, settings)))))
    return keywords.join(counts, groups, "left").select(*groups, *[F.coalesce(k, F.lit(0)).alias(k) for k in kinds])
