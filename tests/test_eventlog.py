"""Event log jobs against their reference SQL and the logger's documented cases."""

import datetime as dt

import pytest

from edgeloom.operators import eventlog as ops
from edgeloom.plans import eventlog as plans
from tests.oracle import duck_rows, spark_rows

CASES = [
    (plans.append_events, plans.NORMALIZED_EVENTS_SQL),
    (plans.sync_events, plans.SYNCED_EVENTS_SQL),
    (plans.tail_events, plans.LATEST_PROFILING_EVENTS_SQL),
    (plans.event_daily_summary, plans.DAILY_EVENT_COUNTS_SQL),
    (plans.classify_failures, plans.DAILY_FAILURE_CLASSES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, query, sql, folder):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{folder}"
    got = query(spark, data_dir)
    assert spark_rows(got) == duck_rows(sql, data_dir, got.columns)


def _log(spark, rows):
    return spark.createDataFrame(rows, "event_id string, timestamp string, type string, "
                                       "level string, message string, source string, seq long")


def test_type_filter_is_case_insensitive_equality(spark):
    ev = ops.normalize_events(_log(spark, [
        ("a", "2026-03-01 10:00:00", "Profiling", None, "m", None, 1),
        ("b", "2026-03-01 10:00:01", "Deployment", None, "m", None, 2),
        ("c", "2026-03-01T10:00:02", "Data Ingestion", None, "m", None, 3)]))
    assert [r.event_id for r in ops.tail_events(ev, "profiling").collect()] == ["a"]
    assert ops.tail_events(ev, "Ingestion").count() == 0
    rows = {r.event_id: r for r in ev.collect()}
    assert rows["a"].source == "Profiler" and rows["a"].level == "Info"
    assert rows["c"].ts == dt.datetime(2026, 3, 1, 10, 0, 2)


def test_failure_classes(spark):
    log = _log(spark, [("1", "2026-03-01 00:00:00", "x", "Error", "401 Unauthorized", None, 1),
                       ("2", "2026-03-01 00:00:00", "x", "Error", "Error 4044: decoder failure", None, 2),
                       ("3", "t1", "x", "Error", "Unknown Error", None, 3)])
    got = {(r["class"], r.day) for r in ops.classify_failures(log).collect()}
    assert got == {("auth", dt.date(2026, 3, 1)), ("schema", dt.date(2026, 3, 1)), ("other", None)}


def test_sync_is_idempotent(spark, sf001, scratch_dir):
    events = plans.append_events(spark, sf001)
    first = plans.sync_into_event_table(spark, events, f"{scratch_dir}/ev", f"{scratch_dir}/rej")
    second = plans.sync_into_event_table(spark, events, f"{scratch_dir}/ev", f"{scratch_dir}/rej")
    assert first["loaded"] == plans.sync_events(spark, sf001).count()
    assert second["loaded"] == 0
    assert spark.read.parquet(f"{scratch_dir}/ev").count() == first["loaded"]
