import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgeloom.operators import inbox
from edgeloom.operators.inbox import address_and_time, drain_inbox

# Made up for the test: recordings of two gateways, odd names, an empty file, and two paths that lead to one place.
FILES = {"/in/a/on_aabbccddeeff_1772323200.wav": b"one", "/in/b/off_xyz_17723232000.wav": b"two", "/in/b/empty": b"", "/in/b//empty": b"other",
         "/in/b/x_001122334455_1.2_0000000001": b"dots"}


class Inbox:
    """A folder with working copies of the files, and the tables of a drain."""

    def __init__(self, spark, base):
        self.spark, self.base = spark, base
        self.files = {path: f"{base}/inbox/{i}" for i, path in enumerate(FILES)}
        os.makedirs(f"{base}/inbox")
        for path, place in self.files.items():
            with open(place, "wb") as file:
                file.write(FILES[path])

    def left(self):
        return {path for path, place in self.files.items() if os.path.exists(place)}

    def drain(self, metadata=address_and_time, remove=True, **options):
        places = self.files

        def delete(path):
            if os.path.exists(places[path]):
                os.unlink(places[path])

        listing = []
        for path in self.left():
            with open(places[path], "rb") as file:
                listing.append((path, bytearray(file.read())))
        listed = self.spark.createDataFrame(listing, "path string, content binary")
        done = drain_inbox(listed, f"{self.base}/volume", f"{self.base}/catalog", f"{self.base}/journal", metadata, delete if remove else None, **options)
        return {r.path: r for r in done.collect()}

    def catalog(self):
        return sorted(r.file_path for r in self.spark.read.parquet(f"{self.base}/catalog").collect())


@pytest.fixture()
def box(spark, scratch_dir):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Inbox(spark, scratch_dir)


PLACES = sorted({"/Volumes/fleet/raw" + path.replace("//", "/") for path in FILES})


def test_files_are_stored_catalogued_and_removed(box):
    done = box.drain()
    assert box.left() == {"/in/b/empty"}, "another file has its place, so it stays"
    assert {p for p, r in done.items() if not r.removed} == {"/in/b/empty"}
    assert box.catalog() == PLACES
    row = done["/in/a/on_aabbccddeeff_1772323200.wav"]
    assert (row.address, row.captured_at) == ("AABBCCDDEEFF", datetime(2026, 3, 1))
    assert {(r.address, r.captured_at) for p, r in done.items() if "off" in p or "empty" in p} == {(None, None)}
    assert done["/in/b/x_001122334455_1.2_0000000001"].captured_at is None
    for path in set(FILES) - {"/in/b/empty"}:
        with open(f"{box.base}/volume/Volumes/fleet/raw{path}", "rb") as file:
            assert file.read() == FILES[path]
    assert [r.removed for r in box.drain().values()] == [False]
    assert box.catalog() == PLACES


def test_sources_stay_unless_removal_is_asked_for(box):
    for _ in range(2):
        assert not any(r.removed for r in box.drain(remove=False).values())
        assert box.left() == set(FILES)
        assert box.catalog() == PLACES


@pytest.mark.parametrize("step", ["store_blobs", "fits", "_removed_by"])
@pytest.mark.parametrize("after", [False, True])
def test_a_stopped_run_can_be_started_again(box, monkeypatch, step, after):
    """Stopped before or after each step has taken effect but was not recorded."""
    original = getattr(inbox, step)

    def stop(*args):
        if after and step == "store_blobs":
            original(*args).collect()
        if after and step == "_removed_by":
            for batch in [box.spark.read.parquet(f"{box.base}/journal").where("state = 'catalogued'").select("path").toPandas()]:
                list(original(*args)(iter([batch])))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(inbox, step, stop)
        with pytest.raises(KeyboardInterrupt):
            box.drain()
    box.drain()
    assert box.left() == {"/in/b/empty"}
    assert box.catalog() == PLACES


def test_metadata_that_do_not_fit_keep_their_file(box):
    schema = StructType.fromDDL("file_path string, size int, note string NOT NULL, ingest_ts timestamp")

    def sizes(files):
        size = F.when(F.col("path").contains("/a/"), "many").when(F.col("length") == 0, None).otherwise(F.col("length").cast("string"))
        return files.select("path", size.alias("size"), F.when(~F.col("path").contains("off"), F.lit("n")).alias("note"))

    done = box.drain(sizes, catalog_schema=schema)
    kept = {"/in/a/on_aabbccddeeff_1772323200.wav", "/in/b/off_xyz_17723232000.wav", "/in/b/empty"}
    assert box.left() == kept == {p for p, r in done.items() if not r.removed}
    assert len(box.catalog()) == 2
    assert box.spark.read.parquet(f"{box.base}/catalog").schema["size"].dataType.simpleString() == "int"


def test_a_new_file_does_not_replace_an_older_one_of_its_name(box):
    box.drain()
    path = "/in/a/on_aabbccddeeff_1772323200.wav"
    with open(box.files[path], "wb") as file:
        file.write(b"another recording")
    assert not box.drain()[path].removed
    with open(f"{box.base}/volume/Volumes/fleet/raw{path}", "rb") as file:
        assert file.read() == b"one"


def test_an_empty_inbox(box):
    for place in box.files.values():
        os.unlink(place)
    assert box.drain() == {}
