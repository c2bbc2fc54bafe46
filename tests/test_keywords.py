"""Keyword detection against a brute-force replay of the on-board recogniser."""

import pandas as pd
import pytest
from edgeloom.plans import keywords as plans
from tests.conftest import rows_of


def brute_force(scores: pd.DataFrame, vocab: pd.DataFrame, window=600, min_count=3,
                threshold=100, suppression=1000):
    """Row-by-row replay of acceptance, smoothing and firing per device and boot."""
    n_cls = vocab.drop_duplicates(["model_name", "class_idx"]).groupby("model_name").size()
    labels = {(r.model_name, r.class_idx): r.label for r in vocab.itertuples()}
    scores = scores.drop_duplicates(["device_id", "boot_id", "seq"])
    smooth, fired = [], []
    for (dev, boot), g in scores.groupby(["device_id", "boot_id"]):
        last_t, last_fire, window_rows = None, 0, []
        for r in g.sort_values("seq").itertuples():
            arr = r.scores
            n = n_cls.get(r.model_name)
            if arr is None or n is None or len(arr) != n:
                continue
            if last_t is not None and r.t_ms <= last_t:
                continue
            last_t = r.t_ms
            window_rows.append((r.t_ms, [v + 128 for v in arr]))
            win = [v for t, v in window_rows if r.t_ms - window <= t <= r.t_ms]
            if len(win) < min_count:
                smooth.append((dev, boot, r.t_ms, len(win), None, 0))
                continue
            means = [sum(col) // len(win) for col in zip(*win)]
            top = max(means)
            idx = means.index(top)
            smooth.append((dev, boot, r.t_ms, len(win), idx, top))
            label = labels.get((r.model_name, idx))
            if top > threshold and not (label or "").startswith("_") \
                    and r.t_ms - last_fire > suppression:
                last_fire = r.t_ms
                fired.append((dev, boot, r.t_ms, idx, label, top))
    return sorted(smooth, key=str), sorted(fired, key=str)


@pytest.fixture(scope="module")
def expected(spark, sf001):
    scores = pd.read_parquet(f"{sf001}/scores.parquet")
    scores["scores"] = scores["scores"].map(lambda a: None if a is None else list(a))
    vocab = pd.read_parquet(f"{sf001}/class_vocab.parquet")
    return brute_force(scores, vocab)


def test_smooth_scores_matches_replay(spark, sf001, expected):
    got = plans.smooth_scores(spark, sf001)
    assert sorted(rows_of(got), key=str) == expected[0]


def test_detect_keywords_matches_replay(spark, sf001, expected):
    got = plans.detect_keywords(spark, sf001)
    assert sorted(rows_of(got), key=str) == expected[1]
    assert len(expected[1]) > 0


def test_late_report_counts(spark, sf001):
    rep = plans.late_score_report(spark, sf001).collect()
    raw = spark.read.parquet(f"{sf001}/scores.parquet")
    assert sum(r.n_rows for r in rep) == raw.count()
    for r in rep:
        assert r.n_rows == r.n_repeated + r.n_malformed + r.n_out_of_order + r.n_accepted


def test_suppression_fold_over_small_batches(spark, sf001, expected):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "3")
    try:
        got = plans.detect_keywords(spark, sf001)
        assert sorted(rows_of(got), key=str) == expected[1]
    finally:
        spark.conf.set(key, before)
