import hashlib

import pytest

from edgeloom.llm import conversation_trie
from edgeloom.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def brute(conversations):
    """Node by node over all conversations, which are lists of (role, text)."""
    nodes = {tuple(turns[:d]) for turns in conversations.values() for d in range(len(turns) + 1)}
    members = {n: sorted(c for c, turns in conversations.items() if tuple(turns[:len(n)]) == n) for n in nodes}
    children = {n: [m for m in nodes if len(m) == len(n) + 1 and m[:-1] == n] for n in nodes}
    rows = []
    for n in nodes:
        below = [m for m in nodes if m[:len(n)] == n]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m)
        ends = ",".join(str(c) for c in members[n] if len(conversations[c]) == len(n))
        rows.append((members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]),
                     sum(not children[m] for m in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def turns_of(conversations):
    return [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("ids", [2, 1024])
def test_equals_the_plain_version(spark, rng, monkeypatch, ids):
    monkeypatch.setattr(conversation_trie, "_IDS", ids)
    # Made up for the test: few different turns, so that conversations share prefixes, end inside others and repeat.
    said = [("user", "a b"), ("user", "c"), ("assistant", "a b"), ("", ""), ("user", "é\x0bü  x\n")]
    conversations = {c: rng.choices(said, weights=[9, 2, 1, 1, 1], k=rng.randint(0, 4)) for c in rng.sample(range(-50, 900), 150)}
    conversations[1000] = [said[0]] * 300
    rows = turns_of(conversations)
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS depth", "2 AS words")
    got = prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=repr) == brute(conversations)


def test_odd_turns(spark):
    # Made up for the test. Null turns come first, null texts are empty, and rows without an id take no part.
    rows = [(1, 5, "user", "b"), (1, None, None, None), (2, 0, "", ""), (2, 1, "user", "b"), (None, 0, "user", "x"), (3, 0, "u", "r"), (3, 0, "u", "r")]
    same = {1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b")], 3: [("u", "r"), ("u", "r")]}
    assert sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr) == brute(same)


def test_order_of_turns_with_one_number_is_fixed(spark):
    # Made up for the test: both conversations have the same turns under one number, stored in different order.
    rows = [(1, 0, "user", "a"), (1, 0, "user", "b"), (2, 0, "user", "b"), (2, 0, "user", "a")]
    assert [r.n_convs for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()] == [2, 2, 2]


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
