"""Label refinement against reference SQL and the documented boundary cases."""

import pytest
from pyspark.sql import functions as F

from edgeloom.operators import words as ops
from edgeloom.plans import labels as plans
from tests.conftest import data_root
from tests.oracle import duck_rows, spark_rows

CASES = [
    (plans.canonicalize_words, plans.WORD_TOKENS_SQL),
    (plans.score_keywords, plans.VIEW_SCORES_SQL),
    (plans.decide_labels, plans.VIEW_LABELS_SQL),
    (plans.best_window, plans.BEST_WINDOWS_SQL),
    (plans.fuse_decisions, plans.FUSED_LABELS_SQL),
    (plans.refine_labels, plans.REFINED_LABELS_SQL),
    (plans.select_unlabeled, plans.UNLABELED_FILES_SQL),
    (plans.plan_relabels, plans.RELABEL_PLAN_SQL),
    (plans.apply_relabels, plans.CORRECTED_CATALOG_SQL),
    (plans.refine_corpus_labels, plans.CATALOG_LABEL_SUMMARY_SQL),
    (plans.label_agreement, plans.LABEL_AGREEMENT_SQL),
    (plans.export_labeled, plans.EXPORT_NAMES_SQL),
]


def _round(rows):
    return [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, query, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    got = query(spark, data_dir)
    assert _round(spark_rows(got)) == _round(duck_rows(sql, data_dir, got.columns))


def test_canonical_tokens(spark):
    words = ["Won", "awn", "son", "of", "ff", "no", "  On! ", "\toff,", "onn", "offf", "öff"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = {r.word: r.token for r in ops.canonicalize_words(df).collect()}
    assert [got[w] for w in words] == ["on", "on", "on", "off", "off", "no", "on", "off",
                                       "on", "off", "öff"]


def _scores(spark, rows):
    return spark.createDataFrame(
        [("c", "whole", None, on, off) for on, off in rows],
        "clip_path string, view string, window_idx int, on_score double, off_score double")


def test_decide_thresholds(spark):
    sc = _scores(spark, [(0.53, 0.58)])
    assert ops.decide_labels(sc).collect()[0].label == "on"
    assert ops.decide_labels(_scores(spark, [(0.60, 0.60)])).collect()[0].label == "off"
    assert ops.decide_labels(_scores(spark, [(0.49, 0.0)])).collect()[0].label is None


@pytest.mark.parametrize("on,off,label", [(0.49, 0.0, "on"), (0.20, 0.56, "off"), (0.47, 0.54, None)])
def test_fallback(spark, on, off, label):
    sc = _scores(spark, [(on, off)]).withColumn("view", F.lit("trimmed"))
    fused = ops.fuse_decisions(ops.decide_labels(sc)).collect()[0]
    assert (fused.label, fused.source) == (label, "fallback")


def test_refine_keeps_best_guess(spark):
    # Made-up recogniser output for one clip.
    words = spark.createDataFrame(
        [("c", "whole", None, 0, "on", 0.41, True, "on off"),
         ("c", "whole", None, 1, "off", 0.44, True, "on off")],
        "clip_path string, view string, window_idx int, pos int, word string, conf double, "
        "is_final boolean, transcript string")
    r = ops.refine_labels(words).collect()[0]
    assert (r.label, r.best_guess, r.conf) == ("unknown", "off", 0.44)


def test_export_names_number_collisions(spark):
    files = spark.createDataFrame([("/in/unknown_12.wav",), ("/in/unknown_a1_b2.wav",)], "path string")
    fused = spark.createDataFrame([("/in/unknown_12.wav", "on"), ("/in/unknown_a1_b2.wav", "on")],
                                  "clip_path string, label string")
    got = {r.path: r.target_name for r in ops.export_names(files, fused).collect()}
    assert got == {"/in/unknown_12.wav": "on_12.wav", "/in/unknown_a1_b2.wav": "on_12_1.wav"}


def test_refinement_run_is_repeatable(spark, sf001, scratch_dir):
    out = plans.run_refinement(spark, sf001, scratch_dir)
    first = spark_rows(spark.read.parquet(out["catalog"]))
    assert len(first) == spark.read.parquet(f"{sf001}/file_catalog.parquet").count()
    plan = spark.read.parquet(out["plan"])
    fixed = spark.read.parquet(out["catalog"])
    again = ops.apply_relabels(fixed, plan).select(*ops.CATALOG_COLUMNS)
    assert spark_rows(again) == first
