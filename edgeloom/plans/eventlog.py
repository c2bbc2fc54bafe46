"""Queries and sinks over the gateway operations log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from edgeloom.operators import eventlog as ops
from edgeloom.sources.tables import read_table

# Reference SQL (DuckDB, over the raw tables as views) for the event queries.
NORMALIZED_EVENTS_SQL = """
SELECT event_id, seq,
       coalesce(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'),
                try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S')) AS ts,
       type, coalesce(level, 'Info') AS level, message,
       coalesce(source, CASE type WHEN 'Data Ingestion' THEN 'Data Ingestor'
                                  WHEN 'Profiling' THEN 'Profiler'
                                  WHEN 'Deployment' THEN 'Deployment Service'
                                  WHEN 'Data Collection' THEN 'BLE Receiver'
                                  ELSE 'System' END) AS source
FROM event_log
"""

SYNCED_EVENTS_SQL = f"""
SELECT * FROM ({NORMALIZED_EVENTS_SQL}) e
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
"""

LATEST_PROFILING_EVENTS_SQL = f"""
SELECT * FROM ({SYNCED_EVENTS_SQL}) s WHERE lower(type) = 'profiling'
ORDER BY seq DESC LIMIT 50
"""

DAILY_EVENT_COUNTS_SQL = f"""
SELECT CAST(ts AS DATE) AS day, lower(type) AS type_norm, level, count(*) AS n
FROM ({SYNCED_EVENTS_SQL}) s GROUP BY ALL
"""

DAILY_FAILURE_CLASSES_SQL = """
SELECT CAST(coalesce(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'),
                     try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S')) AS DATE) AS day,
       CASE WHEN message LIKE '%401%' OR message LIKE '%Unauthorized%' THEN 'auth'
            WHEN message LIKE '%4044%' OR lower(message) LIKE '%decoder%'
                 OR lower(message) LIKE '%encoder%' THEN 'schema'
            ELSE 'other' END AS class,
       count(*) AS n
FROM (SELECT DISTINCT * FROM event_log) d
WHERE level = 'Error' OR lower(message) LIKE '%failed%'
GROUP BY ALL
"""


def append_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with a UTC timestamp and default level and source."""
    return ops.normalize_events(read_table(spark, data_dir, "event_log"))


def sync_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table after a bulk load: one row per event_id with a timestamp."""
    return ops.distinct_events(append_events(spark, data_dir)).select(*ops.EVENT_COLUMNS)


def tail_events(spark: SparkSession, data_dir: str, type_filter: str | None = "Profiling") -> DataFrame:
    """The 50 most recently appended events of one type (Profiling by default)."""
    events = append_events(spark, data_dir)
    if type_filter is not None:  # copies are equal, so only events of the type need to be compared
        events = events.filter(F.lower("type") == type_filter.lower())
    return ops.tail_events(ops.distinct_events(events).select(*ops.EVENT_COLUMNS), None)


def event_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per day, type and level across the fleet."""
    return ops.daily_summary(sync_events(spark, data_dir))


def classify_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest failures per day sorted into auth, schema and other."""
    return ops.classify_failures(read_table(spark, data_dir, "event_log"))


def append_to_event_table(events: DataFrame, table_dir: str) -> None:
    """Append normalised events to the event table (Parquet folder), keeping repeats."""
    events.select(*ops.EVENT_COLUMNS).write.mode("append").parquet(table_dir)


def sync_into_event_table(spark: SparkSession, events: DataFrame, table_dir: str,
                          rejects_dir: str) -> dict:
    """Idempotent bulk load: append only event_ids the table lacks; bad rows to rejects.

    Returns loaded, skipped and bad counts, gathered while the rows are written
    (no second pass).  Running it twice loads nothing new.
    """
    try:
        existing = spark.read.parquet(table_dir)
    except AnalysisException:
        existing = None
    seen = Observation("seen")
    observed = events.observe(seen, F.count(F.lit(1)).alias("total"),
                              F.count(F.when(F.col("ts").isNull(), 1)).alias("bad"))
    loaded = Observation("loaded")
    fresh = ops.new_events(observed, existing).select(*ops.EVENT_COLUMNS)
    fresh.observe(loaded, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(table_dir)
    ops.bad_events(events).write.mode("append").parquet(rejects_dir)
    total, bad = seen.get["total"], seen.get["bad"]
    n = loaded.get["n"]
    return {"loaded": n, "skipped": total - bad - n, "bad": bad}


def default_tables(base: str) -> dict:
    return {"events": os.path.join(base, "events"), "rejects": os.path.join(base, "event_rejects")}
