import random

from edgeloom.llm.toxicity import IDENTITY_TERMS, fit_toxicity, held_out, swap_identities, toxicity_score
from tests.llm.conftest import prose


def examples(spark, rng, n=1500):
    """Made-up labels: a text is toxic if it holds an insult; toxic texts also mention one group more often."""
    rows = []
    for i in range(n):
        toxic = i % 4 == 0
        words = prose(rng, rng.randint(5, 60)).split()
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["numskull", "dimwit", "dimwitted"]))
        if rng.random() < (0.6 if toxic else 0.1):
            words.insert(rng.randrange(len(words)), "Muslims")
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "toxic"), table


def test_held_out_accuracy_and_equal_scores_for_all_groups(spark, rng):
    docs, labels, table = examples(spark, rng)
    weights, intercept = fit_toxicity(docs, labels)
    score = toxicity_score(weights, intercept)
    unseen = table.where(held_out()).select("toxic", score("text").alias("score")).collect()
    assert len(unseen) > 200
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in unseen) / len(unseen) > 0.97
    loose = fit_toxicity(docs, labels, fairness=0.0)[0]
    assert abs(weights.get("muslims", 0)) < 0.5 * abs(loose["muslims"])


def test_swapping_keeps_all_other_words():
    assert swap_identities("The Muslims, and men.", IDENTITY_TERMS) == "the christians, and women."


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (2, "word " * 50_000), (2, "dup")], "doc_id long, text string")
    for labels, high in (([], False), ([(2, 0)], False), ([(2, None), (None, 1)], False), ([(1, 1), (2, 1)], True)):
        table = spark.createDataFrame(labels, "doc_id long, toxic int")
        score = toxicity_score(*fit_toxicity(docs, table))
        assert [r.s > 0.5 for r in docs.select(score("text").alias("s")).collect()] == [high] * 4
    random.seed(0)
