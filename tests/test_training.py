import math

import pytest
from pyspark.sql import functions as F

from edgeloom.operators import training as ops
from edgeloom.plans import training
from tests.oracle import duck_rows, spark_rows


def test_manifest_rules(spark):
    files = spark.createDataFrame([(p,) for p in [
        "/x/Off/hello.wav", "/x/y/ON_1.wav", "/x/y/a-b_c.wav", "/x/Noise/_x.wav",
        "/x/Up/UP_2.WAV", "/x/Up/notes.csv", "/x/Go/go-1.wav",
    ]], "path string")
    got = dict((r["path"], r["label"]) for r in ops.build_manifest(files).collect())
    assert got == {"/x/Off/hello.wav": "off", "/x/y/ON_1.wav": "on", "/x/y/a-b_c.wav": "a-b",
                   "/x/Noise/_x.wav": "noise", "/x/Go/go-1.wav": "go"}


@pytest.mark.parametrize("name,sql", [
    ("build_manifest", training.MANIFEST_SQL),
    ("drop_rare_classes", training.CLASS_COUNTS_SQL),
    ("build_training_set", training.CLASS_SPLIT_SIZES_SQL),
])
def test_matches_duckdb(spark, sf001, name, sql):
    df = getattr(training, name)(spark, sf001)
    assert spark_rows(df) == duck_rows(sql, sf001, df.columns)


def test_encode_labels_matches_duckdb(spark, sf001):
    got = spark_rows(training.encode_labels(spark, sf001), ["label", "label_id"])
    assert got == duck_rows(training.LABEL_IDS_SQL, sf001, ["label", "label_id"])
    for r in training.encode_labels(spark, sf001).collect():
        assert r["one_hot"][r["label_id"]] == 1 and sum(r["one_hot"]) == 1
        assert len(r["one_hot"]) == len(got)


def _synthetic(spark, sizes):
    # Made-up corpus paths: class sizes chosen to exercise remainders and ties.
    rows = [(f"/corpus/{lab}/{lab}_{i}.wav", lab) for lab, k in sizes.items() for i in range(k)]
    return spark.createDataFrame(rows, "path string, label string")


def _quotas(spark, manifest):
    counts = ops.class_counts(manifest)
    return ops.split_quotas(counts.join(ops.encode_labels(counts).select("label", "label_id"), "label"))


def test_quota_largest_remainder(spark):
    sizes = {"a": 3, "b": 3, "c": 4, "d": 1000, "e": 7}
    q = {r["label"]: r["n_val"] for r in _quotas(spark, _synthetic(spark, sizes)).collect()}
    n = sum(v for k, v in sizes.items() if v >= 2)
    assert sum(q.values()) == math.ceil(0.2 * n)
    # floors 0,0,0,200,1 = 201; owed ceil(1017/5) - 201 = 3 -> remainders c:4, a:3, b:3 (then e:2)
    assert q == {"a": 1, "b": 1, "c": 1, "d": 200, "e": 1}


def test_split_and_batches_laws(spark):
    sizes = {"on": 2000, "off": 37, "noise": 5, "solo": 1}
    manifest = _synthetic(spark, sizes)
    quotas = _quotas(spark, manifest)
    split = ops.stratified_split(manifest, quotas).cache()
    q = {r["label"]: r["n_val"] for r in quotas.collect()}
    got = {r["label"]: r["count"] for r in split.filter("split = 'val'").groupBy("label").count().collect()}
    assert got == q and "solo" not in q
    again = ops.stratified_split(manifest, quotas)
    assert split.filter("split='val'").select("path").exceptAll(
        again.filter("split='val'").select("path")).count() == 0
    other = ops.stratified_split(manifest, quotas, seed=7).filter("split='val'").select("path")
    assert other.exceptAll(split.filter("split='val'").select("path")).count() > 0
    batches = ops.batch_examples(split).cache()
    m = split.filter("split='train'").count()
    seeds = sorted(r["seed"] for r in batches.select("seed").collect())
    assert seeds == list(range(m))
    sizes_by_batch = {r["batch"]: r["count"] for r in batches.groupBy("batch").count().collect()}
    assert sorted(sizes_by_batch) == list(range(math.ceil(m / 32)))
    assert all(v == 32 for b, v in sizes_by_batch.items() if b != max(sizes_by_batch))
    assert batches.agg(F.max("seed")).first()[0] == m - 1


def test_training_set_fails_without_wav(spark, scratch_dir):
    spark.createDataFrame([("/a/readme.txt", 1)], "path string, length long").write.parquet(
        f"{scratch_dir}/audio_files.parquet")
    with pytest.raises(ValueError):
        training.build_training_set(spark, scratch_dir)


def test_row_local_split_equals_numbered_split(spark):
    sizes = {"on": 300, "off": 41, "noise": 6, "pair": 2, "solo": 1}
    manifest = _synthetic(spark, sizes)
    quotas = _quotas(spark, manifest)
    numbered = ops.stratified_split(manifest, quotas)
    local = ops.split_of(ops.split_thresholds(manifest, quotas), manifest)
    cols = ["path", "label", "label_id", "split"]
    assert sorted(numbered.select(*cols).collect()) == sorted(local.select(*cols).collect())
