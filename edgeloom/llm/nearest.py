"""Exact search for the highest inner products with a KD-tree per shard."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeloom.llm.stages import stored
from edgeloom.sources.tables import read_table

SHARD_ROWS = 16_384
QUERY_BLOCK = 1_024
_LEAF = 512
_LONG = 1 << 63


@dataclass
class Node:
    """A box around its points; leaves hold the points."""

    low: np.ndarray
    high: np.ndarray
    ids: np.ndarray | None = None
    points: np.ndarray | None = None
    children: tuple = ()


def build_tree(ids: np.ndarray, points: np.ndarray) -> Node:
    """Split at the median of the widest side until a leaf is small or all of its points are equal."""
    low, high = points.min(axis=0), points.max(axis=0)
    side = int(np.argmax(high - low))
    if len(ids) <= _LEAF or high[side] == low[side]:
        return Node(low, high, ids, points)
    order = np.argsort(points[:, side], kind="stable")
    halves = order[:len(order) // 2], order[len(order) // 2:]
    return Node(low, high, children=tuple(build_tree(ids[h], points[h]) for h in halves))


def search_tree(tree: Node, query_id: int, query: np.ndarray, k: int, floor: int | None) -> list[tuple[int, int]]:
    """The best ``k`` of ``(score, -vec_id)`` in the tree that can still count when ``floor`` is the kth score elsewhere.

    Boxes are visited by their highest possible score, until none can reach the kth score. If 64 bits may not hold all
    scores, they are Python's integers; those that are no long in the end are left out.
    """
    farthest = np.maximum(np.abs(tree.low.astype(float)), np.abs(tree.high.astype(float)))
    wide = farthest @ np.abs(query.astype(float)) >= _LONG / 2
    query = query.astype(object) if wide else query

    def bound(node: Node) -> int:
        return int(np.maximum(query * node.low, query * node.high).sum())

    best: list[tuple[int, int]] = []
    open_boxes = [(-bound(tree), 0, tree)]
    count = 1
    while open_boxes:
        most, _, node = heapq.heappop(open_boxes)
        least = best[-1][0] if len(best) == k else None
        least = floor if least is None or floor is not None and floor > least else least
        if least is not None and -most < least:
            break
        if node.children:
            for child in node.children:
                heapq.heappush(open_boxes, (-bound(child), count, child))
                count += 1
            continue
        scores, ids = node.points @ query, node.ids
        if wide:
            held = (np.abs(scores) < _LONG).astype(bool)
            scores, ids = scores[held].astype(np.int64), ids[held]
        if least is not None:
            near = np.flatnonzero(scores >= least)
        else:
            near = np.arange(len(scores))
        near = near[ids[near] != query_id]
        near = near[np.lexsort((ids[near], -scores[near]))[:k]]
        best = sorted(best + [(int(scores[i]), -int(ids[i])) for i in near], reverse=True)[:k]
    return best


def _search_shard(k: int):
    def search(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(points) and len(queries):
            tree = build_tree(points["vec_id"].to_numpy(), np.stack(points["vector"].to_numpy()))
            for query_id, vector, floor in zip(queries["query_id"], queries["vector"], queries["floor"]):
                known = None if pd.isna(floor) else int(floor)
                rows += [(query_id, -i, s) for s, i in search_tree(tree, query_id, np.asarray(vector), k, known)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")

    return search


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` other vectors with the highest inner product for each query.

    Both tables have ``vec_id`` and an integer ``vector``; ties go to the smaller vec_id. Vectors are dealt to shards of
    bounded size by a hash. Each query first searches one shard, and the kth score found there prunes the boxes of all
    others. Queries are searched in blocks, so neither side of a task grows with the data. Only vectors of equal
    length are compared. Null ids take no part, and of rows that repeat an id the smallest vector counts.
    """
    def unique(table: DataFrame) -> DataFrame:
        return (table.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0))
                .groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector")))

    points = stored(unique(vectors), "nearest")
    asked = stored(unique(queries).withColumnRenamed("vec_id", "query_id"), "nearest")
    shards = max(1, -(-points.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    keys = ["size", "shard", "block"]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    points = (points.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
              .withColumn("block", every(blocks)))
    asked = (asked.withColumn("block", F.pmod(F.xxhash64(F.lit(1), "query_id"), F.lit(blocks)).cast("int"))
             .withColumn("home", F.pmod("block", F.lit(shards)).cast("int")))

    def search(those: DataFrame) -> DataFrame:
        return points.groupBy(*keys).cogroup(those.groupBy(*keys)).applyInPandas(
            _search_shard(k), "query_id long, vec_id long, score long")

    first = stored(search(asked.withColumn("shard", F.col("home")).withColumn("floor", F.lit(None).cast("long"))), "nearest")
    kth = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    others = asked.join(kth, "query_id", "left").withColumn("shard", every(shards)).where(F.col("shard") != F.col("home"))
    found = first.union(search(others)) if shards > 1 else first
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` with each component x as floor(256 * x).

    Vectors that are null, or hold a null or non-finite component or one that no long can hold, are left out.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < _LONG / 256))
    return (embeddings.where(F.coalesce(sound, F.lit(False)))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"))
    return top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
