import math

import numpy as np

from edgeloom.llm import nearest


def brute(rows, every, k=5):
    sound = {i: [math.floor(256 * float(x)) for x in v] for i, v in rows
             if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in (i for i in sound if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(sound[q], v)), i) for i, v in sound.items() if i != q and len(v) == len(sound[q]))
        scores = [(s, i) for s, i in scores if abs(s) < 1 << 63]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_results_equal_a_full_comparison_over_several_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 300)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 20)
    monkeypatch.setattr(nearest, "_LEAF", 16)
    values = np.random.default_rng(5).normal(0, 0.2, (1500, 8)).astype("float32")
    values[200:600] = values[7]  # one vector many times: ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    rows += [(2000, None), (2010, []), (2020, [None] * 8), (2030, [float("nan")] * 8), (2040, [float("inf")] * 8), (2050, [0.5] * 3),
             (2060, [40_000.0] * 8), (2070, [-1e6] + [0.25] * 7), (2080, [3e6] * 8), (2085, [-0.5] * 7 + [2.0 ** 39]), (None, rows[0][1]), rows[0]]
    table = nearest.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = nearest.top_products(table, table.where("vec_id % 10 = 0"))
    assert sorted(map(tuple, got.collect())) == brute(rows[:-1], 10)


def test_scores_beyond_64_bits(spark):
    rows = [(0, [1e12, 1e12]), (1, [1e12, 1e12]), (2, [1e12, -1e12]), (3, [1e3, 2.0])]
    table = nearest.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert [tuple(r) for r in nearest.top_products(table, table.where("vec_id = 0")).collect()] == [(0, 1, 2, 0)]


def test_few_rows_and_an_empty_table(spark):
    table = nearest.integer_vectors(spark.createDataFrame([(0, [1.0]), (1, [-0.001])], "vec_id long, embedding array<double>"))
    assert [tuple(r) for r in nearest.top_products(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, -256)]
    assert nearest.top_products(table.limit(0), table).collect() == []
    assert nearest.top_products(table, table.limit(0)).collect() == []
