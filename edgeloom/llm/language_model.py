"""Stupid-backoff scores of documents from n-gram counts of the whole corpus."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.runs import parts
from edgeloom.llm.stages import stored
from edgeloom.llm.words import word_list
from edgeloom.sources.tables import read_table

# Words of documents that a task counts together, and n-grams of all blocks in one part of the count table.
BLOCK_WORDS = 1 << 19
BUCKET_GRAMS = 1 << 21


def _mixed(values: np.ndarray, seed: np.ndarray | np.uint64) -> np.ndarray:
    """XXH64 of 8-byte values, as Spark computes it."""
    def turned(x: np.ndarray, bits: int) -> np.ndarray:
        return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))

    p1, p2, p3 = np.uint64(0x9E3779B185EBCA87), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
    h = (seed + np.uint64(0x27D4EB2F165667C5 + 8)) ^ (turned(values * p2, 31) * p1)
    h = turned(h, 27) * p1 + np.uint64(0x85EBCA77C2B2AE63)
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    return h ^ (h >> np.uint64(32))


def packed(values: np.ndarray) -> bytes:
    """Integers compressed with their first bytes side by side, then their second ones and so on: neighbours are close or small."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def _heads(*sorted_columns: np.ndarray) -> np.ndarray:
    """Places at which a row differs from the one before, and the number of rows."""
    n = len(sorted_columns[0])
    changes = np.ones(n + 1, bool)
    changes[1:n] = np.logical_or.reduce([c[1:] != c[:-1] for c in sorted_columns])
    return np.flatnonzero(changes) if n else np.zeros(1, np.int64)


class Block:
    """Documents whose n-grams are counted together. All arrays have one value for each word."""

    def __init__(self, row: dict):
        self.doc_ids, lengths = row["doc_ids"], np.array(row["lengths"], np.int64)
        self.words = unpacked(row["hashes"], np.uint64)[unpacked(row["codes"], np.int32)]
        self.doc = np.repeat(np.arange(len(lengths)), lengths)
        self.lengths, self.place = lengths, np.arange(len(self.doc)) - np.repeat(np.cumsum(lengths) - lengths, lengths)

    def ends(self, n: int) -> np.ndarray:
        """The words at which an n-gram of one document ends."""
        return np.flatnonzero(self.place >= n - 1)

    def grams(self, n: int) -> np.ndarray:
        """A 64-bit key of the n words that end at each of ``ends(n)``."""
        keys = self.words
        for _ in range(n - 1):  # from the keys of its first and its last n - 1 words
            keys = np.concatenate([keys[:1], _mixed(keys[1:], _mixed(keys[:-1], np.uint64(42)))])
        return keys[self.ends(n)]


def word_blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """``block, doc_ids, lengths, hashes, codes``: documents in blocks of at least ``block_words`` words, with hashes for words."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        n_waiting = 0

        def block() -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            lists = rows.column("words").combine_chunks()
            coded = lists.flatten().dictionary_encode()
            lengths = lists.value_lengths().cast(pa.int64())
            lists_of = [pa.ListArray.from_arrays([0, len(rows)], c) for c in (rows.column("doc_id").combine_chunks(), lengths)]
            data = packed(coded.dictionary.to_numpy()), packed(coded.indices.to_numpy())
            return pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), *lists_of, *[pa.array([d], pa.binary()) for d in data]],
                                              ["block", "doc_ids", "lengths", "hashes", "codes"])

        for batch in batches:
            for some in parts(batch, batch.column("words").value_lengths().to_numpy(), block_words):
                waiting.append(some)
                n_waiting += len(some.column("words").flatten())
                if n_waiting >= block_words:
                    yield block()
                    waiting, n_waiting = [], 0
        if waiting:
            yield block()

    words = F.transform(word_list(F.lower("text")), lambda word: F.xxhash64(word)).alias("words")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", words).mapInArrow(
        build, f"block string, doc_ids array<{kind}>, lengths array<long>, hashes binary, codes binary")


def counts_elsewhere(blocks: DataFrame, n: int, buckets: int) -> DataFrame:
    """``block, n, bucket, elsewhere``: how often the other blocks have each n-gram of a block, in ascending order of their keys.

    The count table is partitioned by the key's range. A block sends each different n-gram once, with its count, to the
    bucket that holds its key, and gets back one number for it; so a frequent n-gram does not overfill a bucket.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, counts = np.unique(Block(row).grams(n), return_counts=True)
                bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                cuts = _heads(bucket)
                sent = [(int(bucket[a]), row["block"], packed(keys[a:b]), packed(counts[a:b])) for a, b in zip(cuts, cuts[1:])]
                if sent:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*sent)], ["bucket", "block", "grams", "counts"])

    def count(rows: pa.Table) -> pa.Table:
        runs = [unpacked(data, np.uint64) for data in rows.column("grams").to_pylist()]
        keys, counts = np.concatenate(runs), np.concatenate([unpacked(data, np.int64) for data in rows.column("counts").to_pylist()])
        order = np.argsort(keys, kind="stable")
        heads = _heads(keys[order])
        elsewhere = np.empty(len(keys), np.int64)
        elsewhere[order] = np.repeat(np.add.reduceat(counts[order], heads[:-1]), np.diff(heads))
        cuts = np.cumsum([len(run) for run in runs])[:-1]
        return pa.table({"block": rows.column("block"), "n": pa.array([n] * len(rows), pa.int32()), "bucket": rows.column("bucket"),
                         "elsewhere": pa.array([packed(part) for part in np.split(elsewhere - counts, cuts)], pa.binary())})

    sent = blocks.mapInArrow(send, "bucket long, block string, grams binary, counts binary")
    return sent.groupBy("bucket").applyInArrow(count, "block string, n int, bucket long, elsewhere binary")


def block_scores(block: Block, elsewhere: dict[int, np.ndarray], total: int, backoff: float) -> np.ndarray:
    """The summed log score of each document of a block, given ``counts_elsewhere`` for each n and the number of all words."""
    shorter = np.maximum(total - block.lengths, 1)[block.doc]  # words of all other texts
    score = np.zeros(len(block.doc))
    for n, counts in sorted(elsewhere.items()):
        ends, keys = block.ends(n), block.grams(n)
        order = np.argsort(keys, kind="stable")  # documents stay in order
        grams, texts = _heads(keys[order]), _heads(keys[order], block.doc[ends][order])
        others = np.empty(len(keys), np.int64)
        others[order] = np.repeat(np.diff(grams) + counts, np.diff(grams)) - np.repeat(np.diff(texts), np.diff(texts))
        if n == 1:
            score = np.log(np.maximum(others, 1)) - np.log(shorter)
        else:
            found = others > 0
            score[ends] += math.log(backoff)
            score[ends[found]] = np.log(others[found]) - np.log(shorter[ends[found] - 1])
        shorter = np.ones(len(block.doc), np.int64)
        shorter[ends] = np.maximum(others, 1)
    return np.bincount(block.doc, score, len(block.lengths)).astype(float)  # whole numbers if there are no words


def score_documents(docs: DataFrame, order: int = 3, backoff: float = 0.4, block_words: int = BLOCK_WORDS,
                    bucket_grams: int = BUCKET_GRAMS) -> DataFrame:
    """``doc_id, n_words, log_score, mean_log_score`` of every distinct doc_id, each text under the counts of all others.

    Each word is scored by the longest n-gram that ends with it and occurs in another text: its share of its context,
    times ``backoff`` for every word by which it is shorter than it could be. A text's own occurrences are taken off all
    counts; a word that no other text has counts as if it occurred once. Every n-gram of every text is counted.

    Documents are read once into blocks. For each n, the blocks' n-grams meet their count table, partitioned by hash, and
    each block then scores its documents. A task holds one block or one part of a table. The two exchange blocks x buckets
    rows: beyond some terabytes of text, raise both sizes with the memory of the executors to keep these rows long.

    Null and empty texts have no words and score 0; rows that repeat a doc_id are texts of their own, and their scores are
    added up. An empty table gives no rows.
    """
    blocks = stored(word_blocks(docs, block_words), "word_blocks")
    total = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    buckets = max(1, -(-total // bucket_grams))
    found = [stored(counts_elsewhere(blocks, n, buckets), "ngram_counts") for n in range(1, order + 1)]
    counts = found[0]
    for more in found[1:]:
        counts = counts.union(more)

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        found: dict[int, list[np.ndarray]] = {n: [np.zeros(0, np.int64)] for n in range(1, order + 1)}
        for row in counts.sort_by("bucket").to_pylist():
            found[row["n"]].append(unpacked(row["elsewhere"], np.int64))
        documents = Block(block.to_pylist()[0])
        scores = block_scores(documents, {n: np.concatenate(p) for n, p in found.items()}, total, backoff)
        return pa.table({"doc_id": block.column("doc_ids").combine_chunks().flatten(), "n_words": documents.lengths, "log_score": scores})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = (blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, f"doc_id {kind}, n_words long, log_score double")
              .groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score")))
    return scored.select("doc_id", "n_words", "log_score",
                         F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).otherwise(0.0).alias("mean_log_score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return score_documents(read_table(spark, data_dir, "documents"))
