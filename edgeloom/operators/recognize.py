"""Word hypotheses for every clip from a recogniser run over three views.

Each clip is recognised whole, trimmed to its active span, and in overlapping
500 ms windows 80 ms apart.  The recogniser is supplied by the caller as a
factory; it is built once per task (model loading stays out of the per-clip
loop) and called with float samples in [-1, 1] at 16 kHz, returning
``(word, confidence, is_final)`` tuples.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from edgeloom.operators import audio
from edgeloom.operators import frontend as fe

Recognizer = Callable[[np.ndarray], list[tuple[str, float, bool]]]
HYPOTHESIS_SCHEMA = ("clip_path string, view string, window_idx int, pos int, word string, "
                     "conf double, is_final boolean, transcript string")
# Word decoding: frames of 50 ms, pauses of more than 200 ms, a peak below -60 dB of full scale as silence, the score of a
# keyword in a pause, and the log score that a keyword must gain over filler to count.
FRAME = fe.RATE // 20
PAUSE_FRAMES = 4
SILENT_PEAK = 0.001
PAUSE_SCORE = 0.01
WORD_COST = 3.0


def clip_views(x: np.ndarray, rate: int = audio.TARGET_RATE) -> list[tuple[str, int | None, np.ndarray]]:
    """The whole clip, its trimmed span and its recognition windows."""
    start, end, _ = audio.trim_span(x, rate)
    views = [("whole", None, x), ("trimmed", None, x[start:end])]
    win, hop = rate * audio.WINDOW_MS // 1000, rate * audio.HOP_MS // 1000
    n = len(x)
    if n:
        for k, s in enumerate(range(0, max(n - win, 0) + 1, hop)):
            views.append(("windowed", k, x[s:s + win]))
    return views


def _recognize(make: Callable[[], Recognizer]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        recognizer = make()
        for pdf in batches:
            rows = []
            for path, pcm in zip(pdf["path"], pdf["pcm"]):
                x = audio.pcm_array(pcm)
                for view, idx, samples in clip_views(x):
                    words = recognizer(fe.to_float(samples))
                    text = " ".join(w for w, _, _ in words)
                    for pos, (word, conf, final) in enumerate(words):
                        rows.append((path, view, idx, pos, word, conf, final, text))
            frame = pd.DataFrame(rows, columns=[f.split()[0] for f in HYPOTHESIS_SCHEMA.split(", ")])
            frame["window_idx"] = frame["window_idx"].astype("Int64")
            yield frame
    return run


def recognize_views(clips: DataFrame, make_recognizer: Callable[[], Recognizer]) -> DataFrame:
    """Word hypotheses of every clip (``path``, 16 kHz ``pcm``) for its three views."""
    return clips.select("path", "pcm").mapInPandas(_recognize(make_recognizer), HYPOTHESIS_SCHEMA)


def stretches_of_sound(x: np.ndarray) -> list[tuple[int, int]]:
    """First frame and end of each stretch of sound; a pause of more than ``PAUSE_FRAMES`` quiet frames ends one."""
    n = -(-len(x) // FRAME)
    power = np.square(np.pad(x, (0, n * FRAME - len(x))).reshape(n, FRAME)).mean(axis=1)
    loud = np.flatnonzero(power > power.max(initial=0.0) * 10 ** (-fe.TRIM_DB / 10))
    if not len(loud):
        return []
    cuts = np.flatnonzero(np.diff(loud) > PAUSE_FRAMES)
    return [(int(loud[a]), int(loud[b]) + 1) for a, b in zip([0, *(cuts + 1)], [*cuts, len(loud) - 1])]


def likeliest_words(scores: np.ndarray, word_cost: float = WORD_COST) -> list[tuple[int, int, int]]:
    """``keyword, first frame, end`` of the words on the best path through the frames (Viterbi).

    ``scores`` has the log score of each frame for the filler, then for each keyword. Every frame takes one of them;
    beginning a keyword costs ``word_cost``, so a word isn't cut in pieces by a few frames that sound like another.
    """
    cost = np.full(scores.shape[1], word_cost)
    cost[0] = 0.0
    total, came_from = scores[0] - cost, []
    for frame in scores[1:]:
        best = int(np.argmax(total))
        change = total[best] - cost > total
        came_from.append(np.where(change, best, np.arange(len(total))))
        total = np.where(change, total[best] - cost, total) + frame
    path = [int(np.argmax(total))]
    for step in reversed(came_from):
        path.append(int(step[path[-1]]))
    path = np.array(path[::-1])
    starts = [0, *(np.flatnonzero(np.diff(path)) + 1)]
    return [(int(path[a]) - 1, int(a), int(b)) for a, b in zip(starts, [*starts[1:], len(path)]) if path[a]]


def classifier_recognizer(probabilities: Callable[[np.ndarray], np.ndarray], labels: list[str]) -> Callable[[], Recognizer]:
    """A recogniser of words in a row from the class probabilities that a fitted keyword classifier gives to spectrograms.

    The view is normalised, denoised and trimmed as the training clips were, and cut at its pauses. Each second of a
    stretch of sound, half a second apart and up to its end, is scored after one second of silence; a frame has the
    probabilities of the second whose middle is nearest. The words are those of the best path through the frames, each
    with its highest probability, to two decimals, as confidence. Silence has no words.
    """
    def stretch_scores(x: np.ndarray, frames: int) -> np.ndarray:
        last = max(len(x) - fe.RATE, 0)
        starts = np.array([*range(0, last, fe.RATE // 2), last])
        seconds = [np.concatenate([np.zeros(fe.RATE), fe.fit_length(x[start:start + fe.RATE], fe.RATE, 0.0)]) for start in starts]
        middles = (np.arange(frames) + 0.5) * FRAME
        nearest = np.abs(middles[:, None] - (starts + fe.RATE / 2)).argmin(axis=1)
        return probabilities(np.stack([fe.spectrogram(second) for second in seconds]))[nearest]

    def make() -> Recognizer:
        def recognize(x: np.ndarray) -> list[tuple[str, float, bool]]:
            if np.abs(x).max(initial=0.0) < SILENT_PEAK:
                return []
            x = fe.trim_below_peak(fe.reduce_noise(fe.peak_normalize(x)))
            # A pause is filler for certain; sound is filler if it resembles no keyword more than the others.
            p = np.full((-(-len(x) // FRAME), len(labels) + 1), PAUSE_SCORE)
            p[:, 0] = 1.0
            for first, end in stretches_of_sound(x):
                p[first:end, 0] = 1 / (len(labels) + 1)
                p[first:end, 1:] = stretch_scores(x[first * FRAME:end * FRAME], end - first)
            words = likeliest_words(np.log(np.maximum(p, 1e-9))) if len(p) else []
            return [(labels[k], round(float(p[first:end, k + 1].max()), 2), True) for k, first, end in words]
        return recognize
    return make
