"""Periods for which a device was switched on by voice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.operators.scores import DEVICE_KEYS


def switch_sessions(detections: DataFrame) -> DataFrame:
    """One row per period between an 'on' and the next 'off' of a device and boot.

    Every boot starts switched off, and a command for the state at hand changes nothing, so a
    period begins at each 'on' that doesn't follow another. ``end_ms`` is null if the boot ends first.
    """
    in_order = Window.partitionBy(*DEVICE_KEYS).orderBy("t_ms", "class_idx")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_on = F.col("label") == "on"
    commands = (detections.where(F.col("label").isin("on", "off"))
                .withColumn("_begins", is_on & ~F.coalesce(F.lag(is_on).over(in_order), F.lit(False)))
                .withColumn("_period", F.count(F.when(F.col("_begins"), 1)).over(so_far)))
    return (commands.where(F.col("_period") > 0).groupBy(*DEVICE_KEYS, "_period")
            .agg(F.min("t_ms").alias("start_ms"), F.min(F.when(~is_on, F.col("t_ms"))).alias("end_ms"),
                 F.count(F.when(is_on, 1)).alias("n_on"))
            .select(*DEVICE_KEYS, "start_ms", "end_ms", (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"), "n_on"))
