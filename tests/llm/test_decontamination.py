from collections import Counter

from edgeloom.llm.decontamination import benchmark_passages, drop_contaminated
from tests.llm.conftest import prose
from tests.llm.test_near_duplicates import brute_fingerprint


def weighted_similarity(a, b):
    """Shared over joint weight of the five-word shingles, by plain counting."""
    a, b = (Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in (a, b))
    return sum((a & b).values()) / sum((a | b).values())


def best_window(text, item):
    words, item = text.lower().split(), item.lower().split()
    n = min(len(item), len(words))
    return max((weighted_similarity(words[i:i + n], item) for i in range(len(words) - n + 1)), default=0)


def test_passages_equal_a_search_of_all_windows(spark, rng):
    items = [prose(rng, n) for n in (6, 15, 40, 60, 110)] + ["repeat it again and " * 6]
    edited = items[4].split()
    edited[50] = "other"
    texts = [prose(rng, 300), f"{prose(rng, 50)} {items[1].upper()} {prose(rng, 80)}", items[2],
             f"{items[3]} {prose(rng, 9)} {items[0]}", f"{prose(rng, 30)}\n{' '.join(edited)} {prose(rng, 5)}",
             " ".join(items[3].split()[:40]), " ".join(items[4].split()[3:]), items[5] + items[5], None, "", "few words here",
             prose(rng, 20_000) + " " + items[2]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (92, "few words here"), (0, items[0])],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in benchmark_passages(docs, benchmark).collect()}
    want = {(d, i): round(s, 9) for d, t in enumerate(texts) for i, item in enumerate(items)
            if len(t or "") < 50_000 and (s := best_window(t or "", item)) >= 0.8}
    want[(11, 2)] = 1.0
    assert found == want
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in want}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert benchmark_passages(docs.limit(0), items).collect() == []
    assert benchmark_passages(docs, items.limit(0)).collect() == []


def test_similar_passages_with_distant_fingerprints_are_found(spark, rng):
    pairs = []
    while len(pairs) < 3:
        words = prose(rng, 52).split()
        edited = [*words[:26], "other", *words[27:]]
        a, b = (brute_fingerprint(" ".join(w), 5) for w in (words, edited))
        if 15 < (a ^ b).bit_count() < 20:
            pairs.append((len(pairs), " ".join(words), " ".join(edited)))
    table = spark.createDataFrame(pairs, "item_id long, text string, edited string")
    found = benchmark_passages(table.selectExpr("item_id AS doc_id", "edited AS text"), table)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (1, 1), (2, 2)]
