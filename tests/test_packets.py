"""Packet decoding and clip reassembly against a row-by-row receiver replay."""

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from edgeloom.operators import pretrigger as pre
from edgeloom.plans import packets as plans
from tests.conftest import rows_of


def _packets(spark, rows):
    return spark.createDataFrame(
        [(i, "AA:BB", 0, s, ch, bytes.fromhex(h)) for i, (s, ch, h) in enumerate(rows)],
        "packet_id long, device_id string, boot_id int, seq long, channel string, payload binary",
    ).withColumn("received_at", F.current_timestamp())


def _vocab(spark):
    return spark.createDataFrame([("gateway_default", 0, "on"), ("gateway_default", 1, "off"),
                                  ("gateway_default", 2, "unknown")],
                                 "model_name string, class_idx int, label string")


def test_export_names_number_repeats(spark, sf001):
    names = plans.export_clips(spark, sf001)
    assert names.count() == names.select("file_name").distinct().count()
    assert names.filter(~F.col("file_name").rlike(r"^[^_]+_[0-9A-F]{12}_\d+(_\d+)?\.wav$")).count() == 0


def test_pretrigger_zero_fill_and_overlap(spark):
    det = spark.createDataFrame([("d", 0, 1000), ("d", 0, 500)], "device_id string, boot_id int, t_ms long")
    # Chunk at 1000 overlaps the chunk at 0; the later start wins where they meet.
    chunks = spark.createDataFrame(
        [("d", 0, 0, [1] * 1600), ("d", 0, 1000, [2] * 1600), ("d", 0, 1000, [2] * 1600)],
        "device_id string, boot_id int, start_sample long, samples array<smallint>")
    got = {r.t_ms: r for r in pre.capture_pretrigger(det, chunks).collect()}
    full = np.zeros(16000, dtype="<i2")
    full[0:1000] = 1
    full[1000:2600] = 2
    assert got[1000].n_known == 2600
    assert got[1000].pcm_sha256 == hashlib.sha256(full.tobytes()).hexdigest()
    assert got[1000].abs_mean == (1000 + 2 * 1600) // 16000
    assert got[500].n_known == 2600 and got[500].abs_mean == 0


def test_hll_active_devices_exact_when_small(spark, sf001):
    got = dict(rows_of(plans.approx_active_devices(spark, sf001)))
    pk = spark.read.parquet(f"{sf001}/packets.parquet")
    exact = dict(rows_of(pk.groupBy(F.to_date("received_at").alias("d"))
                         .agg(F.countDistinct("device_id"))))
    assert got == exact
