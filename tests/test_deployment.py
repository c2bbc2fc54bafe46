from edgeloom.operators.deployment import plan_deployments
from tests.conftest import rows_of


def test_each_board_of_the_latest_capture_gets_the_best_profiled_champion(spark):
    # Made-up gateways, boards and models.
    captures = spark.createDataFrame([
        (1, "g1", 10, "-> 0 [ usb kit 1111111 OldBoard 10.0.0.1 ]"),
        (2, "g1", 20, "-> 0 [ usb kit 2222222 BoardA 10.0.0.1 ]\n-> 1 [ usb kit 2222222 BoardA 10.0.0.1 ]\n-> 2 [ usb kit 3333333 BoardB 10.0.0.1 ]"),
        (3, "g2", 10, "-> 0 [ usb kit 4444444 BoardA 10.0.0.1 ]"), (4, "g2", 10, "none")],
        "capture_id long, gateway_id string, captured_at long, text string")
    versions = spark.createDataFrame([
        ("m1", 1, "r1", None, 0.99), ("m1", 2, "r2", "champion", 0.8), ("m2", 1, "r3", "champion", 0.8),
        ("m3", 1, "r4", "champion", None), ("m4", 1, "r5", "champion", 0.95)],
        "registered_model string, version int, run_id string, alias string, accuracy double")
    profiles = spark.createDataFrame([
        ("r1", 10.0, "BoardA"), ("r2", 30.0, " boarda "), ("r3", 20.0, "BOARDA"), ("r4", 5.0, "BoardA"), ("r5", 0.0, "BoardA")],
        "run_id string, memory_kb double, board string")
    assert rows_of(plan_deployments(captures, versions, profiles)) == [
        ("g1", "2222222", "BoardA", "m2", 1, "r3"), ("g1", "3333333", "BoardB", None, None, None)]
