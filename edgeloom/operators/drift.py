"""Days on which a device's classifier scores were distributed unlike before.

A failing microphone or a changed place shows in the scores long before anyone
complains: whole classes shift up or down. Spark counts how often each value
occurred per device, class and day, which is a few hundred rows however many
scores there are; the comparison of a day with all days before it runs on those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.scores import class_labels

SERIES = ["device_id", "model_name", "class_idx"]


def daily_histograms(accepted: DataFrame) -> DataFrame:
    """``device_id, model_name, class_idx, day, value, n``: how often each scaled score occurred on a UTC day."""
    values = accepted.filter("accepted").select(
        "device_id", "model_name", F.to_date("received_at").alias("day"), F.posexplode("scores").alias("class_idx", "score"))
    return (values.filter(F.col("score").isNotNull())
            .groupBy(*SERIES, "day", (F.col("score") + 128).alias("value")).agg(F.count("*").alias("n")))


def _against_earlier_days(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Day by day, the largest distance between the day's cumulative shares and those of the days before."""
    counts = pd.concat(list(batches), ignore_index=True)
    values, place = np.unique(counts["value"].to_numpy(), return_inverse=True)
    before = np.zeros(len(values), np.int64)
    rows = []
    for day, at in sorted(counts.groupby("day").indices.items()):
        today = np.zeros(len(values), np.int64)
        today[place[at]] = counts["n"].to_numpy()[at]
        n, n_before = int(today.sum()), int(before.sum())
        drift = float(np.abs(np.cumsum(today) / n - np.cumsum(before) / n_before).max()) if n_before else None
        rows.append((*counts.loc[0, SERIES], day, n, n_before, drift))
        before += today
    yield pd.DataFrame(rows, columns=[*SERIES, "day", "n", "n_before", "drift"])


def score_drift(accepted: DataFrame, class_vocab: DataFrame) -> DataFrame:
    """``device_id, model_name, class_idx, day, label, n, n_before, drift`` for every day on which a class has values.

    ``drift`` is the two-sample Kolmogorov-Smirnov distance between the values of the day and those of all earlier
    days: 0 if they are distributed alike, 1 if they don't overlap, null on the first day. Later days change nothing.
    """
    found = daily_histograms(accepted).groupBy(*SERIES).applyInPandas(
        _against_earlier_days, "device_id string, model_name string, class_idx int, day date, n long, n_before long, drift double")
    return (found.join(F.broadcast(class_labels(class_vocab)), ["model_name", "class_idx"], "left")
            .select(*SERIES, "day", "label", "n", "n_before", "drift"))
