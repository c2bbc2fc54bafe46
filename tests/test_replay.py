"""Detector settings compared on the score log, against detections matched one by one."""

import pandas as pd
from pyspark.sql import functions as F

from edgeloom.operators import replay
from edgeloom.plans import keywords as plans
from tests.test_keywords import brute_force


def test_settings_equal_a_match_of_single_detections(spark, sf001):
    scores = pd.read_parquet(f"{sf001}/scores.parquet")
    scores["scores"] = scores["scores"].map(lambda a: None if a is None else list(a))
    vocab = pd.read_parquet(f"{sf001}/class_vocab.parquet")
    model_of = {(r.device_id, r.boot_id, r.t_ms): r.model_name for r in scores.itertuples() if r.scores is not None}
    fired = {}
    for name, s in replay.SETTINGS.items():
        found = brute_force(scores, vocab, s.window_ms, s.min_count, s.threshold, s.suppression_ms)[1]
        fired[name] = [(d, b, model_of[d, b, t], label, t) for d, b, t, _, label, _ in found]

    def missing(some, others):
        near = {}
        for *word, t in others:
            near.setdefault(tuple(word), []).append(t)
        return [(d, b, m, lab) for d, b, m, lab, t in some if all(abs(t - o) > 1000 for o in near.get((d, b, m, lab), []))]

    want = {}
    for name, mine in fired.items():
        for model, label in {(r.model_name, r.label) for r in vocab.itertuples() if not r.label.startswith("_")}:
            want[name, model, label] = tuple(sum(w[2:4] == (model, label) for w in words) for words in (
                mine, missing(mine, fired["default"]), missing(fired["default"], mine)))
    got = plans.compare_detector_settings(spark, sf001).collect()
    assert {(r.setting, r.model_name, r.label): (r.n, r.n_added, r.n_lost) for r in got} == want and len(got) == len(want)
    assert any(lost for *_, lost in want.values())


def test_a_lower_threshold_adds_quiet_words(spark):
    # Made up: "on" at a mean of 80 from 2 to 4 seconds, at 220 from 8 to 10 seconds.
    vocab = spark.createDataFrame([("m", 0, "on"), ("m", 1, "_bg")], "model_name string, class_idx int, label string")
    rows = [("d", 0, t, t, "m", [(80 if t < 5000 else 220) - 128, -128]) for t in [*range(2000, 4000, 200), *range(8000, 10000, 200)]]
    scores = spark.createDataFrame(rows, "device_id string, boot_id int, seq long, t_ms long, model_name string, scores array<int>")
    got = replay.compare_settings(scores.withColumn("received_at", F.current_timestamp()), vocab).collect()
    assert sorted((r.setting, r.n, r.n_added, r.n_lost) for r in got) == [("default", 2, 0, 0), ("library", 2, 1, 1), ("trained", 2, 0, 0)]


def test_keywords_that_never_fired_are_listed(spark, sf001):
    vocab = spark.createDataFrame([("m", 0, "on"), ("m", 1, "_bg")], "model_name string, class_idx int, label string")
    scores = spark.read.parquet(f"{sf001}/scores.parquet").limit(0)
    got = sorted(tuple(r) for r in replay.compare_settings(scores, vocab).collect())
    assert got == [(name, "m", "on", 0, 0, 0) for name in ("default", "library", "trained")]
