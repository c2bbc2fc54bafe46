import os

import pytest

from edgeloom.sources.snapshots import SnapshotTaken, latest_snapshot, read_snapshot, write_snapshot


def test_snapshots_follow_each_other_and_none_is_replaced(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    assert latest_snapshot(spark, table) == 0
    write_snapshot(spark.range(3), table, 0)
    old = read_snapshot(spark, table)
    write_snapshot(spark.range(5), table, 1)
    assert (old.count(), read_snapshot(spark, table).count(), latest_snapshot(spark, table)) == (3, 5, 2)
    with pytest.raises(SnapshotTaken):  # a run that began when the first snapshot was the newest
        write_snapshot(spark.range(7), table, 1)
    assert read_snapshot(spark, table).count() == 5
    assert sorted(os.listdir(table)) == ["snapshot-00000001", "snapshot-00000002"]
