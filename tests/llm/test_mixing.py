import math
from collections import Counter

from pyspark.sql import functions as F

from edgeloom.llm.mixing import mix_sources


def test_sources_reach_their_target_weights(spark):
    docs = (spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("ten chars!").alias("text"),
                                     F.when(F.col("id") < 4000, "big").when(F.col("id") < 5900, "small").otherwise("tiny").alias("source"),
                                     F.lit("x").alias("copy_no")))
    mixed = mix_sources(docs, {"big": 1, "small": 1, "tiny": 2}).collect()
    sizes = Counter(r.source for r in mixed)
    assert len(set((r.doc_id, r.copy_no) for r in mixed)) == len(mixed)
    for source, want in (("big", 1500), ("small", 1500), ("tiny", 3000)):
        assert abs(sizes[source] - want) < 5 * math.sqrt(want)
    # Counts of one source follow the Poisson distribution of its rate.
    rate, counts = 1500 / 4000, Counter(Counter(r.doc_id for r in mixed if r.source == "big").values())
    for k in (1, 2, 3):
        want = 4000 * math.exp(-rate) * rate ** k / math.factorial(k)
        assert abs(counts[k] - want) < 5 * math.sqrt(want)
    assert [r.doc_id for r in mixed] != sorted(r.doc_id for r in mixed)
    again = mix_sources(docs.repartition(7), {"big": 1, "small": 1, "tiny": 2}).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, mixed))


def test_odd_rows(spark):
    rows = [(None, None, None), (1, "", None), (2, "x" * 100_000, "a"), (2, "x" * 100_000, "a")]
    docs = spark.createDataFrame(rows * 20, "doc_id long, text string, source string")
    mixed = mix_sources(docs)
    assert mixed.columns == ["doc_id", "text", "source", "copy_no"]
    assert {tuple(r)[:3] for r in mixed.collect()} <= set(rows)
    assert mix_sources(docs.limit(0)).collect() == []
    assert mix_sources(docs, {"absent": 1.0}).collect() == []
