"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.stages import stored
from edgeloom.sources.tables import read_table

# A mean is split into equal parts of at most this size. Sums of Poisson counts are Poisson again,
# and the distribution of a part has under 64 steps that a double can tell from 1.
PART = 8.0
STEPS = 64
# A row of the rate table takes about 600 bytes, so this many fit in every executor's memory.
BROADCAST_SOURCES = 20_000


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5) -> DataFrame:
    """``_source, _rate``: how often a document of each source is to occur on average.

    Sizes are characters of text. With ``weights``, a source gets that share of the mix, sources not named get none.
    Without, its share is its size to the power ``smoothing``, which lifts small sources against a
    dominant one. The mix is as large as its input. A null source is a source of its own, with the name "".
    """
    sizes = (docs.groupBy(F.coalesce("source", F.lit("")).alias("_source"))
             .agg(F.sum(F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1))).cast("double").alias("_size")))
    if weights is None:
        weighed = sizes.withColumn("_weight", F.pow("_size", F.lit(smoothing)))
    else:
        named = docs.sparkSession.createDataFrame([(k or "", float(w)) for k, w in weights.items()], "_source string, _weight double")
        weighed = sizes.join(named, "_source", "left").fillna(0.0, ["_weight"])
    total = weighed.agg(F.sum("_size").alias("_all"), F.sum("_weight").alias("_weights"))
    return (weighed.join(F.broadcast(total))  # one row
            .select("_source", F.when(F.col("_weights") > 0, F.col("_weight") / F.col("_weights") * F.col("_all") / F.col("_size"))
                    .otherwise(0.0).alias("_rate")))


def poisson_count(seed: Column, rate: Column, distribution: Column) -> Column:
    """The Poisson count that a hash-seeded uniform number picks from ``distribution``, summed over the parts of ``rate``."""
    parts = F.greatest(F.ceil(rate / PART), F.lit(1)).cast("int")

    def picked(total: Column, part: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(seed, part), 11) / float(1 << 53)
        return total + F.size(F.filter(distribution, lambda step: step <= uniform))

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), picked)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5, seed: int = 42) -> DataFrame:
    """``docs`` with each row repeated by its Poisson count, in a global pseudo-random order, and its ``copy_no`` from 1.

    The count depends only on the seed, doc_id, text and source, so a lost task gives the same rows again, and
    equal rows get equal counts. A ``copy_no`` column of the input is replaced. Null and empty texts count as one character. An empty table stays empty.
    """
    rates = repetition_rates(docs, weights, smoothing)
    mean = F.col("_rate") / F.greatest(F.ceil(F.col("_rate") / PART), F.lit(1))
    # Cumulative probabilities of 0, 1, 2, ... for one part of the rate.
    terms = F.array(*[F.exp(-mean + F.log(mean) * k - math.lgamma(k + 1)) for k in range(STEPS)])
    steps = F.transform(F.sequence(F.lit(1), F.lit(STEPS)),
                        lambda n: F.aggregate(F.slice("_terms", 1, n), F.lit(0.0), lambda a, b: a + b))
    tables = stored(rates.where(F.col("_rate") > 0).withColumn("_terms", terms)
                    .select("_source", "_rate", steps.alias("_distribution")), "source_rates")
    if tables.count() <= BROADCAST_SOURCES:
        tables = F.broadcast(tables)
    picked = (docs.select(F.struct(*docs.columns).alias("_row"), F.coalesce("source", F.lit("")).alias("_source"),
                          F.xxhash64(F.lit(seed), "doc_id", "text", "source").alias("_seed"))
              .join(tables, "_source")
              .withColumn("_count", poisson_count(F.col("_seed"), F.col("_rate"), F.col("_distribution")))
              .where(F.col("_count") > 0))
    copies = picked.select("_row", "_seed", F.explode(F.sequence(F.lit(1), F.col("_count"))).alias("_copy"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shuffled = (copies.select("_row", "_copy", F.xxhash64("_seed", "_copy").alias("_order"))
                .repartition(partitions, "_order").sortWithinPartitions("_order"))
    return shuffled.select("_row.*", "_copy").select(*[c for c in docs.columns if c != "copy_no"], F.col("_copy").alias("copy_no"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that small sources weigh more than their size."""
    return mix_sources(read_table(spark, data_dir, "documents"))
