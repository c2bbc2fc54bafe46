"""SimHash near-duplicate groups found by meet-in-the-middle ball hashing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeloom.llm.components import connected_components
from edgeloom.llm.fingerprints import distance, flips, simhash
from edgeloom.llm.stages import stored
from edgeloom.llm.words import ascii_lower, shingle_hash, shingle_starts, word_list
from edgeloom.sources.tables import read_table


def document_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` over the word shingles of every whole text, repeats included.

    A text with fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = docs.select("doc_id", word_list(ascii_lower(F.col("text"))).alias("_words"))
    starts = words.select("doc_id", "_words", F.explode(shingle_starts(F.col("_words"), shingle)).alias("_at"))
    hashes = starts.select("doc_id", F.when(F.size("_words") > 0, shingle_hash(F.col("_words"), F.col("_at"), shingle))
                           .otherwise(F.lit(0)).alias("_hash"))
    return simhash(hashes, ["doc_id"], "_hash")


def link_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints at most ``max_bits`` (an even number) apart.

    Every distinct fingerprint emits all variants within half the distance. Two fingerprints in
    reach of each other share a variant, and all that share one are in reach of each other, so each
    is linked to the smallest of its variant instead of to every other. The size of such a group is
    bounded by the number of variants, whatever the data.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: both sides meet at half the distance")
    masks = F.array(*[F.lit(m).cast("long") for m in flips(64, max_bits // 2)])
    balls = (fingerprints.select("fingerprint").distinct()
             .select("fingerprint", F.explode(masks).alias("_mask"))
             .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("_mask")).alias("_variant")))
    met = balls.withColumn("_least", F.min("fingerprint").over(Window.partitionBy("_variant")))
    return (met.where((F.col("_least") != F.col("fingerprint")) & (distance(F.col("_least"), F.col("fingerprint")) <= max_bits))
            .select(F.col("fingerprint").alias("a"), F.col("_least").alias("b")))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every distinct doc_id of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest doc_id that can be reached over links of at most ``max_bits``
    differing bits. Null and empty texts have fingerprint 0 and are linked like any other; rows that
    repeat a doc_id count as one document; a null doc_id is a document of its own without influence
    on ``component_id``, unless all of its group are null. Other columns are ignored.
    """
    prints = stored(document_fingerprints(docs, shingle), "near_duplicates")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("_first"))
    roots = connected_components(link_fingerprints(distinct, max_bits), "a", "b")
    rooted = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("_root", F.coalesce("root", "fingerprint")))
    smallest = rooted.groupBy("_root").agg(F.min("_first").alias("component_id"))
    groups = rooted.join(smallest, "_root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest doc_id.

    Of rows that repeat this doc_id, the one with the smallest text stays. Rows without a doc_id are documents told apart by
    their text; one of them stays only if no document of its group has a doc_id.
    """
    unnamed = F.col("doc_id").isNull()
    key = F.struct(unnamed.alias("unnamed"), "doc_id", F.when(unnamed, F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text"))
    keyed = docs.select(key.alias("_key"), *docs.columns)
    groups = near_duplicate_groups(keyed.select(F.col("_key").alias("doc_id"), "text"), shingle, max_bits)
    later = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_key"))
    repeated = stored(keyed.groupBy("_key").count().where("count > 1").select("_key"), "repeated_ids")
    row = F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("_row")
    firsts = keyed.join(repeated, "_key", "left_semi").groupBy("_key").agg(row).select("_key", "_row.*")
    single = keyed.join(repeated, "_key", "left_anti").union(firsts)
    return single.join(later, "_key", "left_anti").select(*docs.columns)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
