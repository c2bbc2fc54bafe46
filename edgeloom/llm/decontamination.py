"""Benchmark passages in documents: SimHash of item-sized windows, then an exact similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeloom.llm.fingerprints import distance, flips, simhash
from edgeloom.llm.stages import stored
from edgeloom.llm.words import shingle_hash, shingle_starts, word_list
from edgeloom.sources.tables import read_table

SHINGLE = 5
# Fingerprint bits: four blocks of 16. Two fingerprints at most 19 bits apart differ by at most
# four bits in one of the blocks; each side flips up to two of them.
RADIUS, BLOCKS, ITEM_FLIPS, WINDOW_FLIPS = 19, 4, 2, 2
# An anchor row takes well under 100 bytes, so this many fit in every executor's memory.
BROADCAST_ROWS = 500_000


def _shingles(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, _hash, _tag``: the shingles of ``_words``; tags tell repeats of one shingle apart."""
    hashes = (rows.select(*keys, "_words", F.explode(shingle_starts(F.col("_words"), SHINGLE)).alias("_at"))
              .select(*keys, "_at", shingle_hash(F.col("_words"), F.col("_at"), SHINGLE).alias("_hash")))
    repeat = F.row_number().over(Window.partitionBy(*keys, "_hash").orderBy("_at"))
    return hashes.withColumn("_tag", F.xxhash64("_hash", repeat))


def _fingerprinted(rows: DataFrame, keys: list[str]) -> DataFrame:
    shingles = _shingles(rows, keys)
    return simhash(shingles, keys, "_hash").join(
        shingles.groupBy(*keys).agg(F.collect_list("_tag").alias("_tags")), keys)


def _block_keys(prints: DataFrame, column: str, at_most: int) -> DataFrame:
    """A row for every block of a fingerprint and every variant of that block."""
    width = 64 // BLOCKS
    blocks = F.array(*[F.shiftrightunsigned(column, b * width).bitwiseAND(F.lit((1 << width) - 1)) for b in range(BLOCKS)])
    masks = F.array(*[F.lit(mask) for mask in flips(width, at_most)])
    return (prints.select("*", F.posexplode(blocks).alias("_block", "_bits")).select("*", F.explode(masks).alias("_mask"))
            .withColumn("_bits", F.col("_bits").bitwiseXOR(F.col("_mask"))).drop("_mask"))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, item_id, start_word, n_words, distance, similarity``: the best place of each item in each document.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other columns are ignored.
    A window is as long as an item and lies where the two have a five-word shingle in common; no
    other window can be similar. Windows and items are fingerprinted, a multi-index over blocks of the
    fingerprint finds every pair of them within the radius, and a pair counts if the shingles, weighted
    by how often they occur, are similar enough: shared weight over joint weight. The fingerprints of fewer than
    one in a thousand pairs at a similarity of 0.8 are further apart than the radius; these pairs are missed.

    Items of fewer than five words take no part, as such phrases occur in clean text; nor do null or
    empty texts. Repeated rows count once. Empty tables give an empty result.
    """
    words = benchmark.select("item_id", word_list(F.lower("text")).alias("_words")).where(F.size("_words") >= SHINGLE)
    items = stored(_fingerprinted(words.distinct(), ["item_id", "_words"])
                   .withColumn("_n", F.size("_words")), "benchmark_items")
    anchors = stored(items.select("_words", "_n", F.explode(shingle_starts(F.col("_words"), SHINGLE)).alias("_offset"))
                     .select("_n", "_offset", shingle_hash(F.col("_words"), F.col("_offset"), SHINGLE).alias("_hash"))
                     .distinct(), "benchmark_anchors")
    if anchors.count() <= BROADCAST_ROWS:
        anchors = F.broadcast(anchors)

    text = docs.select("doc_id", word_list(F.lower("text")).alias("_text"))
    places = (text.where(F.size("_text") >= SHINGLE)
              .select("doc_id", "_text", F.explode(shingle_starts(F.col("_text"), SHINGLE)).alias("_at"))
              .withColumn("_hash", shingle_hash(F.col("_text"), F.col("_at"), SHINGLE)))
    start = F.greatest(F.lit(0), F.least(F.col("_at") - F.col("_offset"), F.size("_text") - F.col("_n")))
    windows = (places.join(anchors, "_hash").withColumn("_start", start)
               .select("doc_id", "_start", "_n", F.slice("_text", F.col("_start") + 1, F.col("_n")).alias("_words"))
               .distinct())
    windows = stored(windows, "benchmark_windows")
    passages = stored(_fingerprinted(windows.select("_n", "_words").distinct(), ["_n", "_words"]), "benchmark_windows")

    item_prints = items.select("_n", F.col("fingerprint").alias("_item_print"))
    near = (_block_keys(passages.select("_n", "fingerprint").distinct(), "fingerprint", WINDOW_FLIPS)
            .join(_block_keys(item_prints.distinct(), "_item_print", ITEM_FLIPS), ["_n", "_block", "_bits"])
            .withColumn("distance", distance(F.col("fingerprint"), F.col("_item_print")))
            .where(F.col("distance") <= RADIUS).drop("_block", "_bits").distinct())
    texts = items.select("_n", "item_id", F.col("fingerprint").alias("_item_print"), F.col("_tags").alias("_item_tags"))
    shared = F.size(F.array_intersect("_tags", "_item_tags"))
    pairs = (near.join(passages, ["_n", "fingerprint"]).join(texts, ["_n", "_item_print"])
             .withColumn("similarity", shared / (F.size("_tags") + F.size("_item_tags") - shared))
             .where(F.col("similarity") >= similarity)
             .select("_n", "_words", "item_id", "distance", "similarity"))
    best = F.max_by(F.struct(F.col("_start").alias("start_word"), F.size("_words").alias("n_words"), "distance", "similarity"),
                    F.struct("similarity", -F.col("_start")))
    return (windows.join(pairs, ["_n", "_words"]).groupBy("doc_id", "item_id").agg(best.alias("_best"))
            .select("doc_id", "item_id", "_best.*"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; rows without a doc_id stay."""
    found = benchmark_passages(docs.select("doc_id", "text"), benchmark, similarity)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    return benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
