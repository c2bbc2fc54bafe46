"""A small convolutional network that hears which sounds follow each other, trained in parallel on Spark.

Each partition trains its own copy of the network on its rows, starting from common weights; the copies are then averaged
by their number of rows, and the next round starts from the average (Zinkevich et al., 2010). Averages are taken in two
steps, so the driver gets a bounded number of networks however many partitions there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators import frontend as fe

# Four neighbouring channels make a band. A filter spans six frames and moves by three; its outputs are averaged over eighths of the clip.
BANDS, KERNEL, STRIDE, SEGMENTS = fe.N_CHANNELS // 4, 6, 3, 8
BATCH = 32
GROUPS = 32
# Clips scored at a time: what the filters see is several times larger than a spectrogram.
SCORED = 256


def patches(spectrograms: np.ndarray) -> np.ndarray:
    """What each filter sees at each of its places, from ``n x frames x channels`` int8 spectrograms."""
    bands = spectrograms.reshape(len(spectrograms), fe.N_FRAMES, BANDS, -1).mean(axis=3, dtype=np.float32) / 64 + 2
    seen = sliding_window_view(bands, KERNEL, axis=1)[:, ::STRIDE]
    return seen.reshape(len(seen), seen.shape[1], -1)


@dataclass
class KeywordNet:
    """Filters over time, their averages in each eighth of the clip, and a softmax over the classes."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def random(cls, n_classes: int, n_filters: int, seed: int) -> KeywordNet:
        rng, inputs = np.random.default_rng(seed), BANDS * KERNEL
        return cls(rng.normal(0, (2 / inputs) ** 0.5, (inputs, n_filters)), np.zeros(n_filters),
                   rng.normal(0, 0.01, (SEGMENTS * n_filters, n_classes)), np.zeros(n_classes))

    def parts(self) -> list[np.ndarray]:
        return [self.filters, self.bias, self.weights, self.intercepts]

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self.parts()])

    def filled(self, flat: np.ndarray) -> KeywordNet:
        """A network of this shape with the given values."""
        sizes = np.cumsum([part.size for part in self.parts()])
        return KeywordNet(*(values.reshape(part.shape) for values, part in zip(np.split(flat, sizes[:-1]), self.parts())))

    def _layers(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        heard = np.maximum(x @ self.filters + self.bias, 0)
        pooled = heard.reshape(len(x), SEGMENTS, -1, heard.shape[2]).mean(axis=2).reshape(len(x), -1)
        z = pooled @ self.weights + self.intercepts
        p = np.exp(z - z.max(axis=1, keepdims=True))
        return heard, pooled, p / p.sum(axis=1, keepdims=True)

    def probabilities(self, spectrograms: np.ndarray) -> np.ndarray:
        blocks = range(0, len(spectrograms), SCORED)
        return np.concatenate([self._layers(patches(spectrograms[first:first + SCORED]))[2] for first in blocks])

    def gradient(self, x: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Of the mean cross-entropy against target distributions, as flat as the weights."""
        heard, pooled, p = self._layers(x)
        error = (p - targets) / len(x)
        places = heard.shape[1] // SEGMENTS
        back = np.repeat((error @ self.weights.T).reshape(len(x), SEGMENTS, -1), places, axis=1) / places * (heard > 0)
        return np.concatenate([np.tensordot(x, back, ((0, 1), (0, 1))).ravel(), back.sum(axis=(0, 1)), (pooled.T @ error).ravel(), error.sum(axis=0)])


def trained(net: KeywordNet, spectrograms: np.ndarray, targets: np.ndarray, epochs: int, rate: float, decay: float,
            rng: np.random.Generator) -> KeywordNet:
    """``net`` after some passes of Adam over small batches."""
    flat, mean, square, step = net.flat(), 0.0, 0.0, 0
    for _ in range(epochs):
        order = rng.permutation(len(targets))
        for begin in range(0, len(order), BATCH):
            rows = order[begin:begin + BATCH]
            slope = net.gradient(patches(spectrograms[rows]), targets[rows]) + decay * flat
            step += 1
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            flat = flat - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            net = net.filled(flat)
    return net


def _arrays(spectrograms: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(spectrograms), np.int8).reshape(-1, fe.N_FRAMES, fe.N_CHANNELS)


def _average(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("part")  # sums of floats depend on their order
    total = rows["n"].sum()
    mean = sum(n / total * np.frombuffer(weights) for n, weights in zip(rows["n"], rows["weights"]))
    return pd.DataFrame({"part": [rows["part"].iloc[0]], "n": [total], "weights": [mean.tobytes()]})


def fit_network(rows: DataFrame, n_classes: int, n_filters: int = 16, rounds: int = 3, epochs: int = 15, rate: float = 0.01,
                decay: float = 1e-3, seed: int = 42) -> KeywordNet:
    """Fit a network to ``rows`` (``path, spectrogram, target``), where a target is a distribution over the classes.

    A partition must fit a task's memory, at about 7 KB a row. Rows are taken in order of their path, so that the same
    rows in the same partitions give the same network.
    """
    net = KeywordNet.random(n_classes, n_filters, seed)
    schema = "part int, n long, weights binary"
    for number in range(rounds):
        def train(batches: Iterator[pd.DataFrame], net: KeywordNet = net, number: int = number) -> Iterator[pd.DataFrame]:
            from pyspark import TaskContext

            mine = [batch for batch in batches if len(batch)]
            if mine:
                part, table = TaskContext.get().partitionId(), pd.concat(mine).sort_values("path")
                copy = trained(net, _arrays(table["spectrogram"]), np.stack(table["target"].to_numpy()), epochs, rate / (number + 1), decay,
                               np.random.default_rng([seed, number, part]))
                yield pd.DataFrame({"part": [part], "n": [len(table)], "weights": [copy.flat().tobytes()]})

        copies = rows.select("path", "spectrogram", "target").mapInPandas(train, schema)
        found = copies.groupBy(F.col("part") % GROUPS).applyInPandas(_average, schema).toPandas()
        if found.empty:
            raise ValueError("there are no rows to train on")
        net = net.filled(np.frombuffer(_average(found)["weights"][0]))
    return net


def class_probabilities(net: KeywordNet, spectrogram: Column) -> Column:
    """The probability of each class, as an array."""
    @F.pandas_udf("array<double>")
    def score(spectrograms: pd.Series) -> pd.Series:
        return pd.Series(list(net.probabilities(_arrays(spectrograms))) if len(spectrograms) else [], dtype=object)

    return score(spectrogram)


def save_network(spark: SparkSession, net: KeywordNet, folder: str) -> None:
    """Write the network as a table with a row for each of its arrays."""
    rows = [(i, list(part.shape), part.ravel().tolist()) for i, part in enumerate(net.parts())]
    spark.createDataFrame(rows, "place int, shape array<int>, numbers array<double>").coalesce(1).write.mode("overwrite").parquet(folder)


def load_network(spark: SparkSession, folder: str) -> KeywordNet:
    rows = spark.read.parquet(folder).orderBy("place").collect()
    return KeywordNet(*(np.array(row.numbers).reshape(row.shape) for row in rows))
