from edgeloom.operators.switching import switch_sessions
from tests.conftest import rows_of


def test_periods_between_on_and_off(spark):
    said = [("a", 1, 100, "off"), ("a", 1, 200, "on"), ("a", 1, 300, "on"), ("a", 1, 350, "_noise"), ("a", 1, 400, "off"),
            ("a", 1, 500, "off"), ("a", 1, 600, "on"), ("a", 2, 50, "off"), ("b", 1, 10, "on"), ("b", 1, 20, "On")]
    detections = spark.createDataFrame([(*row, 0) for row in said], "device_id string, boot_id int, t_ms long, label string, class_idx int")
    assert rows_of(switch_sessions(detections)) == [
        ("a", 1, 200, 400, 200, 2), ("a", 1, 600, None, None, 1), ("b", 1, 10, None, None, 1)]
