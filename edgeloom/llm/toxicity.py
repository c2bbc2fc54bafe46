"""Toxicity scores from a classifier that does not mind which group a text mentions."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.sources.tables import read_table

_WORD = re.compile(r"[^\W\d_]+")
_STEM = 5
# Terms of one tuple can stand for each other: a text means the same towards each group.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "atheists"), ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "natives"), ("frauen", "männer"), ("mujeres", "hombres"), ("femmes", "hommes"),
)


def text_features(text: str | None) -> set[str]:
    """The distinct lower-cased words of a whole text, and the first letters of the longer ones as ``stem*``."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {f"{w[:_STEM]}*" for w in words if len(w) > _STEM}


def swap_identities(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """``text`` in lower case with each identity term replaced by the next of its kind."""
    following = {t: group[(i + 1) % len(group)] for group in terms for i, t in enumerate(group)}
    return _WORD.sub(lambda m: following.get(m[0], m[0]), text.lower())


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text, toxic`` of up to ``rows`` labelled documents, the same ones each time.

    Documents whose CRC-32 of the doc_id leaves no remainder by 5 are held out.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out())
             .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")


def held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[toxic].update(text_features(text))
        names = list(counts[0] | counts[1])
        yield pd.DataFrame({"feature": names, "clean": [counts[0][n] for n in names], "toxic": [counts[1][n] for n in names]})


def _telling_features(sample: DataFrame, clean: int, toxic: int, size: int) -> list[str]:
    """The features whose share of texts differs most, in standard errors, between toxic and clean ones."""
    counts = (sample.mapInPandas(_count_features, "feature string, clean long, toxic long")
              .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    share = (F.col("clean") + F.col("toxic")) / (clean + toxic)
    error = F.sqrt(share * (1 - share) * (1 / clean + 1 / toxic))
    gap = F.abs(F.col("toxic") / toxic - F.col("clean") / clean)
    told = counts.where((F.col("clean") + F.col("toxic") >= 3) & (share < 1)).withColumn("z", gap / error).where("z >= 4")
    return [r.feature for r in told.orderBy(F.desc("z"), "feature").limit(size).collect()]


def _fit(pairs: list[tuple[list[int], list[int] | None]], y: np.ndarray, size: int, fairness: float,
         steps: int = 400, ridge: float = 1e-3) -> np.ndarray:
    """Weights and intercept of a logistic model; ``fairness`` weighs the squared score change when identities are swapped."""
    def sparse(rows):
        return (np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.array([i for r in rows for i in r], dtype=np.int64))

    r, c = sparse([a for a, _ in pairs])
    twins = [i for i, (_, b) in enumerate(pairs) if b is not None]
    r2, c2 = sparse([pairs[i][1] for i in twins])
    own = np.array(twins, dtype=np.int64)
    w = np.zeros(size + 1)
    m, v = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        z = w[-1] + np.bincount(r, w[c], len(y))
        g = (1 / (1 + np.exp(-z)) - y) / len(y)
        grad = np.append(np.bincount(c, g[r], size) + ridge * w[:-1], g.sum())
        if twins:
            change = 2 * fairness * (z[own] - w[-1] - np.bincount(r2, w[c2], len(own))) / len(own)
            back = np.zeros(len(y))
            back[own] = change
            grad[:-1] += np.bincount(c, back[r], size) - np.bincount(c2, change[r2], size)
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad ** 2
        w = w - 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, features: int = 2_000,
                 fairness: float = 1.0, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> tuple[dict[str, float], float]:
    """Feature weights and intercept, learnt from at most ``sample_rows`` labelled documents.

    The driver gets the ``features`` most telling words and, for each sampled document, which of them it has:
    both are bounded by these parameters, not by the data. Without labels of both kinds, every score is the
    share of toxic labels.
    """
    sample = labelled_sample(docs, labels, sample_rows)
    seen = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = seen.get(0, 0), seen.get(1, 0)
    if not clean or not toxic:
        return {}, 40.0 if toxic else -40.0
    names = _telling_features(sample, clean, toxic, features)
    index = {n: i for i, n in enumerate(names)}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = set(index)
        pick = lambda text: sorted(index[f] for f in text_features(text) & known)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            swapped = [swap_identities(t, terms) for t in texts]
            yield pd.DataFrame({"has": [pick(t) for t in texts], "toxic": batch["toxic"],
                                "twin": [pick(s) if s != t.lower() else None for t, s in zip(texts, swapped)]})

    rows = sample.mapInPandas(encode, "has array<int>, toxic int, twin array<int>").collect()
    weights = _fit([(r.has, r.twin) for r in rows], np.array([r.toxic for r in rows], dtype=float), len(names), fairness)
    return dict(zip(names, weights[:-1].tolist())), float(weights[-1])


def toxicity_score(weights: dict[str, float], intercept: float):
    """A column function that scores whole texts from 0 to 1; null is scored like an empty text."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known = set(weights)
        z = np.array([intercept + sum(weights[f] for f in sorted(text_features(t) & known)) for t in texts], dtype=float)
        return pd.Series(1 / (1 + np.exp(-np.clip(z, -40, 40))))

    return score


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents whose score is 0.5 or more. Null and empty texts are judged as empty ones."""
    score = toxicity_score(*fit_toxicity(docs, labels))
    return docs.where(score("text") < 0.5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, one row for each input row."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity_score(*fit_toxicity(docs, read_table(spark, data_dir, "labels")))
    return (docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
