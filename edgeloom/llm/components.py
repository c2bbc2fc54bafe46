"""Connected components of a link table by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.stages import stored


def _signature(links: DataFrame):
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root`` for every linked node that is not the smallest of its component.

    Each round links all neighbours of a node to the smallest of them, first the larger and then
    the smaller neighbours, until every component is one star around its smallest node. Minima are
    combined before the shuffle, and a node with very many links is split by the skew join. Only
    a count and a checksum of the links come to the driver.
    """
    stars = stored(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                   .distinct(), "components")
    before = _signature(stars)
    while before[0]:
        both = stars.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(stars.select("lo", "hi"))
        nearest = both.groupBy("node").agg(F.min("other").alias("least"))
        large = (both.where(F.col("other") > F.col("node")).join(nearest, "node")
                 .select(F.col("other").alias("hi"), F.least("least", "node").alias("lo")).distinct())
        large = stored(large, "components")
        roots = large.groupBy("hi").agg(F.min("lo").alias("root"))
        small = (large.join(roots, "hi").where(F.col("lo") != F.col("root")).select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
                 .union(roots.select("hi", F.col("root").alias("lo"))).distinct())
        stars = stored(small, "components")
        after = _signature(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
