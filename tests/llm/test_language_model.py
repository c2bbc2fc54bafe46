import math
from collections import Counter

import pytest

from edgeloom.llm.language_model import document_scores, score_documents
from tests.llm.conftest import prose


def brute(texts, order, backoff=0.4):
    """Word by word, each text under the counts of all others; a word that they do not have counts once."""
    words = [(t or "").lower().split() for t in texts]

    def count(w):
        return Counter(tuple(w[i:i + n]) for n in range(order + 1) for i in range(len(w) - n + (n > 0)))

    every = sum(map(count, words), Counter())

    def score(gram, others):
        if len(gram) == 1:
            return max(others[gram], 1) / max(others[()], 1)
        return others[gram] / others[gram[:-1]] if others[gram] else backoff * score(gram[1:], others)

    def total(w):
        others = every - count(w)
        return sum(math.log(score(tuple(w[max(0, i - order + 1):i + 1]), others)) for i in range(len(w)))

    return [(len(w), total(w)) for w in words]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_word_by_word_backoff(spark, rng, order):
    common = "the cat sat on the mat and the cat ran"
    texts = [None, "", "  ", "the", common, common + " The end", prose(rng, 40) + " the cat sat", "cat the cat the", prose(rng, 5000)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in score_documents(docs, order).collect()}
    for i, (n, log_score) in enumerate(brute(texts, order)):
        assert got[i].n_words == n
        assert got[i].log_score == pytest.approx(log_score)
        assert got[i].mean_log_score == pytest.approx(log_score / n if n else 0)


def test_blocks_and_parts_of_the_count_table_do_not_matter(spark, rng):
    docs = spark.createDataFrame([(i, prose(rng, 200) + " the cat sat on the mat") for i in range(12)], "doc_id long, text string").repartition(3)
    whole, parts = ({r.doc_id: r.log_score for r in score_documents(docs, block_words=words, bucket_grams=grams).collect()}
                    for words, grams in ((1 << 21, 1 << 22), (1, 50)))
    assert parts == pytest.approx(whole)
    assert len(whole) == 12


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_words) for r in score_documents(docs).collect()) == [(0, 2), (1, 4)]
    assert score_documents(docs.limit(0)).collect() == []


def test_common_pairs_in_senseless_order_score_below_prose(spark, scratch_dir):
    # Made up for the test: every pair of words of the last text is common, but no three in a row are.
    texts = ["a b c", "d b e", "c a", "e d"] * 5 + ["a b c a b c", "a b e d b c"]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    scores = {r.doc_id: r.log_score for r in document_scores(spark, scratch_dir).collect()}
    assert [scores[i] for i in range(len(texts))] == pytest.approx([s for _, s in brute(texts, 3)])
    assert scores[21] < scores[20] - 1


def test_repeats_within_a_text_do_not_raise_its_score(spark):
    # Made up for the test: the third text repeats a phrase that no other text has.
    texts = ["the cat sat on the mat", "the cat sat on the rug", "on cat the " * 9]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    scores = {r.doc_id: r for r in score_documents(docs).collect()}
    assert [scores[i].log_score for i in range(3)] == pytest.approx([s for _, s in brute(texts, 3)])
    assert scores[2].mean_log_score < scores[0].mean_log_score


def test_rows_that_repeat_an_id_add_up(spark):
    texts = ["a b c", "a b d", "b c"]
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    want = [s for _, s in brute(texts, 3)]
    assert {r.doc_id: r.log_score for r in score_documents(docs).collect()} == pytest.approx({0: want[0] + want[1], 1: want[2]})
