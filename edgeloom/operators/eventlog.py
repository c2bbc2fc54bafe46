"""Operations event log: normalise, de-duplicate, sync, tail and summarise.

Gateways write events with a local timestamp string, a type, a level, a
message and a source.  Jobs here give every event a UTC timestamp and default
level and source, load offline logs idempotently, and summarise them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions.time import parse_utc, utc_day

EVENT_COLUMNS = ["event_id", "seq", "ts", "type", "level", "message", "source"]
DEFAULT_LEVEL = "Info"
# Default source per event type (exact type match); any other type gets FALLBACK_SOURCE.
DEFAULT_SOURCES = {
    "Data Ingestion": "Data Ingestor",
    "Profiling": "Profiler",
    "Deployment": "Deployment Service",
    "Data Collection": "BLE Receiver",
}
FALLBACK_SOURCE = "System"


def parse_event_time(col: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' or the same with 'T', read as UTC; anything else is null."""
    return F.coalesce(parse_utc(col, "yyyy-MM-dd HH:mm:ss"), parse_utc(col, "yyyy-MM-dd'T'HH:mm:ss"))


def default_source(type_col: Column) -> Column:
    expr = None
    for type_name, source in DEFAULT_SOURCES.items():
        expr = (F.when(type_col == type_name, F.lit(source)) if expr is None
                else expr.when(type_col == type_name, F.lit(source)))
    return expr.otherwise(F.lit(FALLBACK_SOURCE))


def normalize_events(log: DataFrame) -> DataFrame:
    """One row per input row: UTC ``ts``, default level and default source by type."""
    return log.select(
        "event_id", "seq", parse_event_time(F.col("timestamp")).alias("ts"), "type",
        F.coalesce("level", F.lit(DEFAULT_LEVEL)).alias("level"), "message",
        F.coalesce("source", default_source(F.col("type"))).alias("source"))


def distinct_events(events: DataFrame) -> DataFrame:
    """Events with a timestamp, one row per event_id (copies share their event_id)."""
    return events.filter(F.col("ts").isNotNull()).dropDuplicates(["event_id"])


def bad_events(events: DataFrame) -> DataFrame:
    """Rows that cannot be synced: no readable timestamp."""
    return events.filter(F.col("ts").isNull()).withColumn("reason", F.lit("bad_timestamp"))


def new_events(events: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Distinct events whose event_id the table does not hold yet."""
    fresh = distinct_events(events)
    if existing is None:
        return fresh
    return fresh.join(existing.select("event_id"), "event_id", "left_anti")


def tail_events(events: DataFrame, type_filter: str | None = "Profiling", n: int = 50) -> DataFrame:
    """The ``n`` events with the highest seq, optionally of one type (equal ignoring case)."""
    if type_filter is not None:
        events = events.filter(F.lower("type") == type_filter.lower())
    return events.orderBy(F.desc("seq")).limit(n)


def daily_summary(events: DataFrame) -> DataFrame:
    """Events per UTC day, lower-cased type and level."""
    return (events.groupBy(utc_day("ts").alias("day"), F.lower("type").alias("type_norm"), "level")
            .agg(F.count("*").alias("n")))


def failure_class(message: Column) -> Column:
    """auth for 401/Unauthorized, schema for 4044 or a decoder/encoder error, else other."""
    lower = F.lower(message)
    return (F.when(message.contains("401") | message.contains("Unauthorized"), F.lit("auth"))
            .when(message.contains("4044") | lower.contains("decoder") | lower.contains("encoder"),
                  F.lit("schema"))
            .otherwise(F.lit("other")))


def classify_failures(log: DataFrame) -> DataFrame:
    """Ingest failures per day and class, from distinct raw log rows."""
    failures = log.distinct().filter(
        (F.col("level") == "Error") | F.lower("message").contains("failed"))
    return (failures.groupBy(utc_day(parse_event_time(F.col("timestamp"))).alias("day"),
                             failure_class(F.col("message")).alias("class"))
            .agg(F.count("*").alias("n")))
