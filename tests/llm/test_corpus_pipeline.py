import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.conftest import prose


def test_copies_are_spread_and_odd_rows_survive(spark, rng, scratch_dir):
    # Made up for the test: a small source next to a large one, so that its documents are repeated.
    rows = [(i, prose(rng, 60), "small" if i % 40 == 0 else "large") for i in range(400)]
    rows += [(400, None, "large"), (401, "", None), (None, prose(rng, 50), "large"), (3, rows[3][1], "large"), (500, rows[7][1], "large")]
    leaked = prose(rng, 60)
    rows.append((600, f"{prose(rng, 20)} {leaked} {prose(rng, 20)}", "small"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "'en' AS lang", "1L AS n_chars")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(0, leaked)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    index = corpus_pipeline.run(spark, scratch_dir).orderBy("start").collect()
    ids = [r.doc_id for r in index]
    assert len(set(ids)) < len(ids), "some documents are repeated"
    assert sum(a == b for a, b in zip(ids, ids[1:])) < len(ids) / 20, "copies are not neighbours"
    assert ids != sorted(ids, key=lambda i: (i is not None, i or 0))
    assert 600 not in ids and not {7, 500} <= set(ids)
    assert [r.start for r in index] == [sum(r.n_tokens for r in index[:i]) for i in range(len(index))]


def test_an_empty_table(spark, scratch_dir):
    schemas = {"documents": "doc_id long, text string, lang string, source string, n_chars long", "benchmark": "item_id long, text string",
               "labels": "doc_id long, quality int, toxic int"}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).where(F.lit(True)).collect() == []
