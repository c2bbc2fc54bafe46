"""The prefix tree of a table of conversations: what they have in common before they part."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.llm.stages import stored
from edgeloom.llm.words import word_list

_KEY = ["depth", "key1", "key2"]
# Conversation ids that are joined into one string before the strings of a group are hashed in turn.
_IDS = 1024
EMPTY_SHA256 = hashlib.sha256().hexdigest()


def prefix_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, depth, key1, key2, parent1, parent2, words, words_before`` for every prefix of every conversation.

    The two 64-bit keys stand for the roles and texts of the first ``depth`` turns; depth 0 has none. Texts are hashed
    where they are read, so only numbers are shuffled and sorted.
    """
    content = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.lit(1).alias("kind"), "turn", F.xxhash64(F.lit(1), *content).alias("hash1"),
                        F.xxhash64(F.lit(2), *content).alias("hash2"), F.size(word_list(F.col("text"))).cast("long").alias("words"))
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    tops = ids.distinct().select("conv_id", F.lit(0), F.lit(None), zero, zero, zero)
    order = Window.partitionBy("conv_id").orderBy("kind", F.asc_nulls_first("turn"), "hash1", "hash2")
    placed = rows.union(tops).where(F.col("conv_id").isNotNull()).withColumn("depth", F.row_number().over(order).cast("long") - 1)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = [F.bit_xor(F.when(F.col("kind") == 1, F.xxhash64("depth", h)).otherwise(zero)).over(so_far).alias(k)
             for h, k in [("hash1", "key1"), ("hash2", "key2")]]
    paths = placed.select("conv_id", "depth", "words", (F.sum("words").over(so_far) - F.col("words")).alias("words_before"), *keyed)
    return paths.withColumns({"parent1": F.lag("key1").over(Window.partitionBy("conv_id").orderBy("depth")),
                              "parent2": F.lag("key2").over(Window.partitionBy("conv_id").orderBy("depth"))})


def id_list_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ``conv_id`` of each group of ``_KEY``, in ascending order and joined by commas.

    A group may hold much of the table. Its ids are sorted and joined in many small parts, and one task hashes these in
    order without keeping them.
    """
    part = F.floor(F.col("conv_id") / _IDS).alias("part")
    joined = members.groupBy(*_KEY, part).agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        done: list[tuple] = []
        for key, group in groupby(rows, key=lambda row: row[:3]):
            state = hashlib.sha256(next(group)[3].encode())
            for row in group:
                state.update(f",{row[3]}".encode())
            done.append((*key, state.hexdigest()))
            if len(done) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*_KEY, "ends_sha256"])
                done = []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*_KEY, "ends_sha256"])

    ordered = joined.repartition(*_KEY).sortWithinPartitions(*_KEY, "part").select(*_KEY, "ids")
    return ordered.mapInArrow(digest, "depth long, key1 long, key2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different sequence of first turns that a conversation starts with, down from the empty one.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name more ids, which have no turns. Columns:

    - ``conv_id, depth``: the smallest conversation that starts this way, and the number of turns
    - ``parent_conv_id``: the ``conv_id`` of the node that is a turn shorter; null at depth 0
    - ``n_convs, n_children, n_leaves``: conversations that start this way, nodes one turn longer, childless nodes from here down
    - ``saved_tokens``: words that need not be processed again from here down if each node is processed once
    - ``ends_sha256``: digest of the ids, ascending and joined by commas, of the conversations that end here

    Equal conversations are first collapsed into one weighted sequence. Sequences that no other one continues are the
    leaves. The sequence with the smallest id owns each node; it owns all that follows on its path too, so sums over
    nodes are sums over sequences, and one aggregation of the prefixes gives every column.

    A null role or text is empty. Null turns come first; turns that share a number, repeated rows included, follow each
    other in an order fixed by their content. Rows without a conv_id take no part. An empty table gives no rows.
    """
    paths = stored(prefix_paths(turns, conversations), "conversation_paths")
    last = F.max_by(F.struct(*_KEY, (F.col("words_before") + F.col("words")).alias("words")), "depth").alias("last")
    whole = paths.groupBy("conv_id").agg(last).select("conv_id", "last.*")
    sequences = stored(whole.groupBy(*_KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.max("words").alias("all_words"))
                       .join(id_list_digests(whole), _KEY), "conversation_sequences")

    lengths = sequences.select("conv_id", F.col("depth").alias("n_turns"), "weight", "all_words", "ends_sha256")
    steps = paths.join(lengths, "conv_id")
    nodes = stored(steps.groupBy(*_KEY).agg(F.min("conv_id").alias("owner"), F.max("words").alias("words"),
                                            F.max(F.col("depth") < F.col("n_turns")).alias("continued")), "conversation_nodes")
    leaves = sequences.join(nodes.where("continued"), _KEY, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.min("depth").alias("first_owned"), F.sum("words").alias("owned_words"))

    ends_here, below = F.col("depth") == F.col("n_turns"), F.col("depth") + 1
    words_left = F.col("all_words") - F.col("words_before")
    counted = (steps.join(leaves, "conv_id", "left").join(owned, "conv_id", "left").groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"),
        F.min_by(F.struct("first_owned", "parent1", "parent2"), "conv_id").alias("owner"),
        F.sum("weight").alias("n_convs"),
        F.count_if((below >= F.col("first_owned")) & (below <= F.col("n_turns"))).alias("n_children"),
        F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * words_left - F.when(F.col("depth") >= F.col("first_owned"), words_left)
              .otherwise(F.coalesce("owned_words", F.lit(0)))).alias("saved_tokens"),
        F.coalesce(F.max(F.when(ends_here, F.col("ends_sha256"))), F.lit(EMPTY_SHA256)).alias("ends_sha256")))

    # A node has its parent's owner unless it is the first that its own owner owns.
    counted = stored(counted, "conversation_counts")
    is_first = F.col("depth") == F.col("owner.first_owned")
    parents = nodes.where("continued").select((F.col("depth") + 1).alias("depth"), F.col("key1").alias("parent1"),
                                              F.col("key2").alias("parent2"), F.col("owner").alias("parent_conv_id"))
    first = (counted.where(is_first).select("*", "owner.parent1", "owner.parent2")
             .join(parents, ["depth", "parent1", "parent2"], "left"))
    rest = counted.where(~is_first).withColumn("parent_conv_id", F.col("conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return first.select(columns).union(rest.select(columns))
