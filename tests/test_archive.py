import os

from edgeloom.operators.archive import archived_files
from tests.conftest import rows_of


def test_one_folder_for_each_run_and_one_file_for_each_target(spark):
    runs = spark.createDataFrame([("r2", "m", 0), ("r1", "m", 0), ("r3", "m", 86_399)], "run_id string, model_name string, s long"
                                 ).selectExpr("run_id", "model_name", "timestamp_seconds(s) AS started_at")
    artifacts = spark.createDataFrame([
        (1, "r1", "/out/r1/sub/a.txt", 5, "old"), (2, "r1", "/new/r1/sub/a.txt", 6, "né"), (3, "r2", "/x/y/b.txt", 5, ""),
        (4, "r3", "r3/r3/c", 5, "c"), (5, "gone", "gone/d", 5, "d"), (6, "r2", "b.txt", 5, "tie")],
        "artifact_id long, run_id string, path string, modified_at long, content string")
    root = "/v/m-19700101"
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = rows_of(archived_files(runs, artifacts, "/v"))
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == [(f"{root}_000000/sub/a.txt", "r1", 2, 3), (f"{root}_000000_1/b.txt", "r2", 6, 3), (f"{root}_235959/r3/c", "r3", 4, 1)]
