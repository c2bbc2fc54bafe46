"""Removal of passages that an earlier document already has, by a distributed sort of suffixes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.stages import discard, stored
from edgeloom.llm.suffix_runs import Run, repeated_places
from edgeloom.sources.tables import read_table

WIDTH = 50
_GRAM = 16
_REACH = WIDTH - _GRAM
_BASE = 0x9E3779B97F4A7C15
# Suffixes sorted at a time in a task: 40 MB of them and of the bytes before them.
_RUN = 500_000
# Suffixes that one bucket merges on average, in a corpus with more of them than the shuffle partitions hold.
_BUCKET = 2_000_000


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive bytes, joined from hashes of powers of two."""
    part, width, done, joined = data.astype(np.uint64) + np.uint64(7), 1, 0, None
    while True:
        if length & width:
            if joined is None:
                joined = part
            else:
                n = len(part) - done
                joined = joined[:n] * np.uint64(pow(_BASE, width, 1 << 64)) + part[done:]
            done += width
        if done == length:
            break
        part = part[:len(part) - width] * np.uint64(pow(_BASE, width, 1 << 64)) + part[width:]
        width *= 2
    joined = (joined ^ (joined >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return joined ^ (joined >> np.uint64(32))


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``places, hashes`` of the smallest 16-byte gram of every 50-byte string, the leftmost if several are equal.

    The choice depends on the string alone, so two equal strings in any documents have the same anchor.
    """
    if len(data) < WIDTH:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = rolling_hashes(data, _GRAM)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span, grams = 1, WIDTH - _GRAM + 1
    while span < grams:
        step = min(span, grams - span)
        least = np.minimum(least[:len(least) - step], least[step:])
        span += step
    places = np.unique(least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return places, hashes[places].view(np.int64)


def _text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), dtype=np.uint8)


def _document_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
                            "grams": [np.unique(anchors(_text_bytes(t))[1]) for t in batch["text"]]})


def _sides(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each place the bytes from it on and the bytes before it, nearest first, padded; then how many of each are text."""
    padded = np.concatenate([np.zeros(_REACH, np.uint8), data, np.zeros(WIDTH, np.uint8)])
    around = np.lib.stride_tricks.sliding_window_view(padded, _REACH + WIDTH)[places]
    spans = np.stack([np.minimum(places, _REACH), np.minimum(len(data) - places, WIDTH)], axis=1).astype(np.uint8)
    return np.concatenate([around[:, _REACH:], around[:, :_REACH][:, ::-1], spans], axis=1)


def _sorted_runs(buckets: int):
    """Sorts the suffixes at the common anchors of a task's documents, in runs of bounded size.

    Where an earlier document of the same run has the same bytes on both sides, the case is decided here, and of a
    document's equal suffixes only one is sent with all their places. Each bucket gets a front-coded run of what is left.
    """
    def one_run(texts: list[tuple[tuple[int, int], np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pd.DataFrame]:
        texts.sort(key=lambda t: t[0])
        rows = np.concatenate([t[1] for t in texts])
        docs = np.repeat(np.array([d for d, *_ in texts], dtype=np.int64), [len(t[2]) for t in texts], axis=0)
        places, grams = (np.concatenate([t[i] for t in texts]) for i in (2, 3))
        order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel(), kind="stable")
        rows, docs, places, grams = rows[order], docs[order], places[order], grams[order]
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
        later = docs[:, 0] > docs[np.flatnonzero(new), 0][np.cumsum(new) - 1]  # documents are in order within equal rows
        if later.any():
            before, after = rows[later, -2:].T.astype(np.int64)
            found = pd.DataFrame({"doc_id": docs[later, 0], "text_hash": docs[later, 1], "first": places[later] - before,
                                  "last": places[later] - np.maximum(WIDTH - after, 0)})
            found = found[found["first"] <= found["last"]]
            yield found.assign(bucket=np.arange(len(found)) % buckets, run=None)
        rows, docs, places, grams, new = rows[~later], docs[~later], places[~later], grams[~later], new[~later]
        new[1:] |= docs[1:, 1] != docs[:-1, 1]  # other texts with the same id keep their own places
        bucket = (grams.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
        for b in np.unique(bucket):
            mine = np.flatnonzero(bucket == b)
            one = mine[new[mine]]
            counts = np.diff(np.append(np.flatnonzero(new[mine]), len(mine)))
            run = Run.of(rows[one, :WIDTH], rows[one, WIDTH:-2], rows[one, -2:], docs[one], counts, places[mine])
            yield pd.DataFrame({"bucket": [b], "run": [run.pack()], "doc_id": 0, "text_hash": 0, "first": 0, "last": 0})

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, n = [], 0
        for batch in batches:
            for doc_id, text_hash, text, common in zip(batch["doc_id"], batch["text_hash"], batch["text"], batch["grams"]):
                data = _text_bytes(text)
                places, grams = anchors(data)
                shared = np.isin(grams, common)
                places, grams = places[shared], grams[shared]
                for begin in range(0, len(places), _RUN):  # a very long text may fill several runs
                    part = slice(begin, begin + _RUN)
                    texts.append(((doc_id, text_hash), _sides(data, places[part]), places[part], grams[part]))
                    n += len(texts[-1][2])
                    if n >= _RUN:
                        yield from one_run(texts)
                        texts, n = [], 0
        if texts:
            yield from one_run(texts)

    return build


def _merge_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    runs = rows["run"].notna()
    docs, first, last = repeated_places([Run.unpack(r) for r in rows.loc[runs, "run"]], WIDTH, _REACH)
    return pd.concat([pd.DataFrame({"doc_id": docs[:, 0], "text_hash": docs[:, 1], "first": first, "last": last}),
                      rows.loc[~runs, ["doc_id", "text_hash", "first", "last"]]])


def _texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text, text_hash``: the hash tells texts apart whose rows repeat a doc_id."""
    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))


def repeated_intervals(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, first, last``: from the first to the last start of 50-byte strings that also start in a document with a smaller doc_id.

    The strings from ``first`` to ``last`` overlap, and every byte from the first to the end of the last is repeated.
    Of equal texts only the first takes part; the others are repeated as a whole. Every 50-byte string has an anchor, a gram
    chosen by its content, so equal strings meet at equal anchors. Grams that only one document has are left out.
    At the others, the suffixes are sorted in runs, the front-coded runs are exchanged by gram, and each bucket is merged.
    """
    one = ["doc_id", "text_hash"]
    known = _texts(docs).where(F.col("doc_id").isNotNull())
    firsts = stored(known.groupBy(F.sha2(F.coalesce("text", F.lit("")), 256), "text_hash").agg(F.min("doc_id").alias("doc_id")).select(one),
                    "first_texts")
    copies = (known.where(F.octet_length("text") >= WIDTH).select(*one, (F.octet_length("text") - WIDTH).cast("long").alias("last"))
              .join(firsts, one, "left_anti").select(*one, F.lit(0).cast("long").alias("first"), "last"))
    by_doc = stored(known.mapInPandas(_document_grams, "doc_id long, text_hash long, grams array<long>").join(firsts, one, "left_semi"),
                    "document_grams")
    grams = by_doc.select(*one, F.explode("grams").alias("gram"))
    # A document lists a gram once, so a gram listed twice has two documents.
    common = stored(grams.groupBy("gram").count().where("count > 1"), "common_grams")
    of_doc = stored(grams.join(common.select("gram"), "gram").groupBy(one).agg(F.collect_list("gram").alias("grams")), "repeated_grams")
    suffixes = common.agg(F.sum("count")).first()[0] or 0
    discard(by_doc)
    discard(common)
    buckets = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), suffixes // _BUCKET)
    places = "doc_id long, text_hash long, first long, last long"
    runs = known.join(of_doc, one).mapInPandas(_sorted_runs(buckets), f"bucket long, run binary, {places}")
    found = stored(runs.groupBy("bucket").applyInPandas(_merge_bucket, places).union(copies), "repeated_intervals")
    discard(of_doc)
    discard(firsts)
    return found


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, found in zip(batch["text"], batch["found"]):
            data = _text_bytes(text)
            edges = np.zeros(len(data) + 1, dtype=np.int64)
            if found is not None and len(found):
                spans = np.array([(f["first"], f["last"] + WIDTH) for f in found]).clip(max=len(data))
                np.add.at(edges, spans[:, 0], 1)
                np.add.at(edges, spans[:, 1], -1)
            gone = np.cumsum(edges)[:len(data)] > 0
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
            kept = data[~gone].tobytes()
            rows.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
        out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
        yield out


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row of ``docs`` (``doc_id, text``).

    Removed is every byte of a 50-byte string that also starts in a document with a smaller doc_id; ``kept`` has the other
    bytes, which may cut a character in two. A null text is empty. A row without doc_id is kept whole and is nobody's
    earlier document. Rows that repeat a doc_id are compared with smaller ids only, each by its own text.
    """
    one = ["doc_id", "text_hash"]
    found = repeated_intervals(docs).groupBy(one).agg(F.collect_list(F.struct("first", "last")).alias("found"))
    return (_texts(docs).join(found, one, "left").select("doc_id", "text", "found")
            .mapInPandas(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of earlier ones, as lengths and a digest."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept")
