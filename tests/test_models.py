import os

import numpy as np
import pandas as pd
import pytest

from edgeloom.operators import audio, convnet
from edgeloom.operators import frontend as fe
from edgeloom.operators import recognize as rec
from edgeloom.plans import labels as label_plans
from edgeloom.plans import models

TONES = {"up": 400.0, "go": 1000.0, "stop": 2500.0}


def test_spectrogram_shape_and_tone_channel():
    t = np.arange(32000) / 16000
    for freq in (500.0, 3000.0):
        spec = fe.spectrogram(0.5 * np.sin(2 * np.pi * freq * t))
        assert spec.shape == (99, 68) and spec.dtype == np.int8
        energies = fe.filterbank_energies(0.5 * np.sin(2 * np.pi * freq * t))
        centre = fe.mel_filterbank()[:, int(freq * 512 / 16000)].argmax()
        assert abs(int(energies[:20].mean(axis=0).argmax()) - int(centre)) <= 1
    assert (fe.spectrogram(np.zeros(32000)) == -128).all()


def test_prepare_and_augment_are_seeded():
    rng = np.random.default_rng(0)
    pcm = (rng.normal(size=9000) * 3000).astype(np.int16)
    a = fe.prepare_waveform(pcm, np.random.default_rng(5))
    b = fe.prepare_waveform(pcm, np.random.default_rng(5))
    assert len(a) == 32000 and np.array_equal(a, b) and not a[:16000].any()
    assert np.max(np.abs(a)) <= 1.0
    y1, d1 = fe.augment(a, np.random.default_rng(9))
    y2, d2 = fe.augment(a, np.random.default_rng(9))
    assert np.array_equal(y1, y2) and d1 == d2 and len(y1) == len(a)
    assert 0.90 <= d1["stretch"] <= 1.10 and 0.95 <= d1["gain_db"] <= 1.50


def test_clip_views_shapes():
    x = np.zeros(16000, np.int16)
    views = rec.clip_views(x)
    assert [v[0] for v in views[:2]] == ["whole", "trimmed"]
    assert len([v for v in views if v[0] == "windowed"]) == 7
    assert rec.clip_views(np.zeros(0, np.int16))[2:] == []


def test_the_recogniser_hears_all_of_a_long_view():
    seen = []

    def probabilities(spectrograms):
        seen.extend(spectrograms)
        return np.full((len(spectrograms), 2), 0.5)

    t = np.arange(19_200) / 16_000
    recognize = rec.classifier_recognizer(probabilities, ["a", "b"])()
    assert len(recognize(0.5 * np.sin(2 * np.pi * 700 * t * (1 + t)))) == 1
    assert len(seen) == 2


def test_gradient_is_the_slope_of_the_loss():
    rng = np.random.default_rng(3)
    net = convnet.KeywordNet.random(3, 4, 1)
    net = net.filled(net.flat() + rng.normal(0, 0.1, net.flat().size))
    x = convnet.patches(rng.integers(-128, 127, (5, 99, 68)).astype(np.int8)).astype(np.float64)
    targets = rng.dirichlet(np.ones(3), 5)
    loss = lambda flat: -np.mean(np.sum(targets * np.log(net.filled(flat)._layers(x)[2]), axis=1))
    slope, flat = net.gradient(x, targets), net.flat()
    for i in rng.choice(flat.size, 40, replace=False):
        step = np.zeros(flat.size)
        step[i] = 1e-6
        assert slope[i] == pytest.approx((loss(flat + step) - loss(flat - step)) / 2e-6, abs=1e-5)


def test_several_partitions_train_one_network(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(120):
        spec = np.full((99, 68), -128, np.int8)
        spec[50:70, 20 if i % 2 else 50] = 100
        spec[70:90, 50 if i % 2 else 20] = 100
        rows.append((f"{i:03}", bytearray(spec.tobytes()), [1.0 - i % 2, float(i % 2)]))
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "path string, spectrogram binary, target array<double>").repartition(3, "path")
    net = convnet.fit_network(table, 2)
    specs = np.stack([np.frombuffer(bytes(r[1]), np.int8).reshape(99, 68) for r in rows])
    assert (net.probabilities(specs).argmax(axis=1) == [int(r[2][1]) for r in rows]).all()
    assert np.array_equal(net.flat(), convnet.fit_network(table, 2).flat())


def test_training_audio_of_corrected_labels(spark, scratch_dir, sf001):
    for name in ("audio_files", "word_hypotheses"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    rows = {r.path: r for r in models.build_training_audio(spark, sf001).collect()}
    assert rows == {r.path: r for r in models.build_training_audio(spark, scratch_dir).collect()}
    renamed = {r.original_path: r.refined_label for r in label_plans.plan_relabels(spark, sf001).collect()}
    assert any(path in renamed for path in rows)
    assert all(rows[path].label == label for path, label in renamed.items() if path in rows)
    assert all(len(r.waveform) == 64_000 for r in rows.values())
    assert not any(any(r.waveform[:32_000]) for r in rows.values() if r.split == "val")
    counts = {}
    for r in rows.values():
        counts[r.label] = counts.get(r.label, 0) + 1
    assert min(counts.values()) >= 2

    out, failures = f"{scratch_dir}/audio", f"{scratch_dir}/failures"
    models.write_training_audio(spark, sf001, out, failures)
    models.write_training_audio(spark, sf001, out, failures, split="val")
    assert {r.path: r.split for r in spark.read.parquet(out).collect()} == {p: r.split for p, r in rows.items()}
    silent = {p for p, r in rows.items() if not any(r.waveform)}
    assert {r.path for r in spark.read.parquet(failures).collect()} <= silent
