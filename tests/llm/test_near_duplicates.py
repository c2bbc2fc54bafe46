import re

import xxhash

from edgeloom.llm.near_duplicates import keep_first_of_groups, near_duplicate_groups
from tests.llm.conftest import prose

ODD = [(None, None, "x"), (900, None, "x"), (901, "", "x"), (902, " \t\n", "x"), (903, "one", "x"), (904, "ONE", "x"),
       (905, "Éa two", "x"), (906, "éa two", "x")]


def brute_fingerprint(text, length=3):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + length]) for i in range(max(1, len(words) - length + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    root = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                low = min(root[a], root[b])
                if bin(prints[a] ^ prints[b]).count("1") <= 2 and (root[a], root[b]) != (low, low):
                    root[a] = root[b] = low
                    changed = True
    return root


def documents(spark, rng):
    rows = []
    for base in range(12):
        words = prose(rng, rng.choice([4, 60, 400])).split()
        for _ in range(rng.choice([1, 2, 5])):
            rows.append((len(rows) + 1, " ".join(words), "a"))
            words[rng.randrange(len(words))] = "changed"
    rows.append((len(rows) + 1, prose(rng, 20_000), "long"))
    return spark.createDataFrame(rows + ODD, "doc_id long, text string, fingerprint string")


def test_groups_equal_a_comparison_of_all_pairs(spark, rng):
    docs = documents(spark, rng)
    prints = {r.doc_id: brute_fingerprint(r.text) for r in docs.collect() if r.doc_id is not None}
    want = brute_groups(prints)
    got = {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got.pop(None) == (0, 900)
    assert got == {d: (p, want[d]) for d, p in prints.items()}
    assert len(set(want.values())) < len(want)


def test_one_document_of_each_group_stays(spark, rng):
    docs = documents(spark, rng)
    groups = {r.component_id for r in near_duplicate_groups(docs).collect()}
    kept = keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)


def test_one_row_of_each_group_stays_if_ids_repeat_or_are_missing(spark, rng):
    named, unnamed, both = (prose(rng, 60) for _ in range(3))
    rows = [(1, named, "a"), (2, named, "a"), (None, unnamed, "a"), (None, both, "a"), (3, both, "a"), (4, None, "a")]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, source string")
    kept = keep_first_of_groups(docs).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[4], rows[5]], key=str)


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()) == [(1, 1), (2, 1)]
    assert near_duplicate_groups(docs.limit(0)).collect() == []
