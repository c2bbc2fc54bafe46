"""URL verdicts: host and path rules, and boosted trees for the URLs without a rule."""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.sources.tables import read_table

# Verdict, host and path. A rule holds for its host, all hosts below it, and all paths that begin with its own.
RULES = (
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"), ("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct ``length, rule, verdict`` of the longest rule that fits, or null."""
    fits = [F.when(F.concat(F.lit("."), host).endswith(f".{h}") & path.startswith(p),
                   F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, h, p in rules]
    return F.array_max(F.array(*fits))


def lexical_features(url: str | None, suffix_share: dict[str, float], share: float) -> list[float]:
    """Length, depth, digit share, character entropy, numbers of parameters, hyphens and host labels, and
    how often URLs of the host's last label are blocked."""
    url = url or ""
    host, path = (re.match(r"(?s:.*?)://([^/?#]*)([^?#]*)", url) or re.match("()()", "")).groups()
    counts = Counter(url)
    entropy = -sum(n / len(url) * math.log2(n / len(url)) for n in counts.values())
    digits = sum(n for c, n in counts.items() if c.isdigit())
    query = url.partition("#")[0].partition("?")[2]
    return [float(len(url)), float(len([p for p in path.split("/") if p])), digits / max(1, len(url)), entropy,
            float(len([p for p in query.split("&") if p])), float(host.count("-")), float(host.count(".")),
            suffix_share.get(host.rpartition(".")[2].lower(), share)]


def judge_urls(pages: DataFrame, rules=RULES, sample_rows: int = 20_000, trees: int = 10, suffixes: int = 1_000) -> DataFrame:
    """``page_id, host, path, rule, verdict``, one row for each input row.

    URLs that a rule fits are the labelled ones. Boosted trees learn from up to ``sample_rows`` of them
    how allowed and blocked URLs look, and judge the rest. The share of blocked URLs is kept for the ``suffixes``
    most common last host labels; others get the overall share. Without both kinds of labels, all other URLs
    get the one verdict there is, or ``allow``. Null and malformed URLs have an empty host and path.
    """
    urls = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = urls.withColumn("_fit", longest_rule(F.col("host"), F.col("path"), rules))
    label = (F.col("_fit.verdict") == "block").cast("double")
    labelled = ruled.where(F.col("_fit").isNotNull()).select("url", "host", label.alias("label"))
    kinds = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    columns = ["page_id", "host", "path", F.col("_fit.rule").alias("rule")]
    if len(kinds) < 2:
        only = "block" if 1.0 in kinds else "allow"
        return ruled.select(*columns, F.coalesce("_fit.verdict", F.lit(only)).alias("verdict"))

    share = kinds[1.0] / sum(kinds.values())
    common = (labelled.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(F.avg("label").alias("share"), F.count("*").alias("n"))
              .orderBy(F.desc("n"), "suffix").limit(suffixes).collect())
    shares = {r.suffix: r.share for r in common}

    @F.pandas_udf("array<double>")
    def features(values: pd.Series) -> pd.Series:
        return values.map(lambda url: lexical_features(url, shares, share))

    sample = labelled.orderBy(F.xxhash64("url"), "url", "label").limit(sample_rows)
    model = GBTClassifier(maxIter=trees, maxDepth=4, seed=7).fit(
        sample.select("label", array_to_vector(features("url")).alias("features")))
    judged = model.transform(ruled.withColumn("features", array_to_vector(features("url"))))
    guess = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return judged.select(*columns, F.coalesce("_fit.verdict", guess).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"))
