import os

from edgeloom.session import ensure_shared_dir, shared_dir_setting, work_dir


def test_shared_dir_is_read_from_the_session(spark):
    configured = shared_dir_setting(spark)
    assert configured and ensure_shared_dir(spark) == configured
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first != second and first.startswith(os.path.join(configured, "edgeloom", "job"))
