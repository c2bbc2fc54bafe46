"""Word decoding on made-up tones and against all paths through a few frames."""

from itertools import product

import numpy as np

from edgeloom.operators import recognize as rec

RATE = 16_000


def _tone(freq, seconds):
    return 0.5 * np.sin(2 * np.pi * freq * np.arange(int(seconds * RATE)) / RATE)


def _low_or_high(spectrograms):
    """Made-up classifier: how much of the sound is in the lower and the upper half of the channels."""
    energy = np.maximum(spectrograms.astype(float) + 128, 0).max(axis=1)
    low, high = energy[:, :34].max(axis=1), energy[:, 34:].max(axis=1)
    p = 1 / (1 + np.exp((high - low) / 10))
    return np.stack([p, 1 - p], axis=1)


def test_two_keywords_give_two_words_in_order():
    recognize = rec.classifier_recognizer(_low_or_high, ["low", "high"])()
    gap = np.zeros(RATE // 2)
    low, high = _tone(400, 0.5), 0.6 * _tone(4000, 0.4)
    for clip, want in [([low, gap, high], ["low", "high"]), ([gap, high, gap, low, gap], ["high", "low"]),
                       ([low, gap, low], ["low", "low"]), ([low], ["low"])]:
        words = recognize(np.concatenate(clip))
        assert [w for w, _, _ in words] == want
        assert all(0.5 < conf <= 1 and final for _, conf, final in words)


def test_silence_and_empty_views_have_no_words():
    recognize = rec.classifier_recognizer(_low_or_high, ["low", "high"])()
    quiet = np.random.default_rng(3).normal(size=RATE) * 1e-4
    assert recognize(np.zeros(RATE)) == recognize(np.zeros(0)) == recognize(quiet) == []


def test_the_best_path_beats_all_others():
    rng = np.random.default_rng(11)
    for _ in range(40):
        scores = rng.normal(size=(6, 3)) * 2

        def value(path):
            entered = [s for before, s in zip((0, *path), path) if s and s != before]
            return sum(scores[t, s] for t, s in enumerate(path)) - 1.5 * len(entered)

        best = max(product(range(3), repeat=6), key=value)
        found = np.zeros(6, int)
        for keyword, first, end in rec.likeliest_words(scores, 1.5):
            found[first:end] = keyword + 1
        assert tuple(found) == best
