"""URL filter: explicit host and path rules, and a learned judge for everything else.

Rules decide the urls they fit. All other urls are judged by logistic regression
on hashed character n-grams of host and path, trained from a small table of
labelled urls. Everything runs as Spark expressions and Spark ML.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.groups import bounded_choice
from shelfwright.session import materialize

GRAM_SIZES = (2, 3, 4)
BUCKETS = 1 << 13
TRAINING_URLS = 5_000
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host and all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    allow: bool


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def apply_rules(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule`` as text and whether it allows, both null without one."""
    parted = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rule, allow = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, allow = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.allow).otherwise(allow)
    return parted.withColumns({"rule": rule, "allow": allow})


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``labelled`` has ``url`` and ``allow``; at most ``TRAINING_URLS`` different
    ones are used, chosen by hash. Without it, the urls that a rule decides serve
    as labelled ones, so the judge carries the rules over to similar hosts and
    paths. If all labels agree, so do the verdicts; without any, urls are allowed.
    Null urls have an empty host and path and are judged like any other.
    """
    ruled = apply_rules(pages.select("page_id", "url"), rules)
    known = ruled if labelled is None else apply_rules(labelled.select("url", F.col("allow").alias("_allow")), []).withColumn("allow", F.col("_allow"))
    known = known.filter(F.col("allow").isNotNull()).groupBy("host", "path").agg(F.min("allow").alias("allow"))
    training = materialize(bounded_choice(known, ["host", "path"], TRAINING_URLS))
    answers = {r["allow"] for r in training.select("allow").distinct().collect()}
    if len(answers) == 2:
        judged = train_judge(training).transform(with_grams(ruled)).withColumn("guess", F.col("prediction") == 1.0)
    else:
        judged = ruled.withColumn("guess", F.lit(answers != {False}))
    verdict = F.when(F.coalesce("allow", "guess"), "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def with_grams(urls: DataFrame) -> DataFrame:
    """Add ``features``: hashed counts of the character n-grams of host and path, told apart by a mark."""

    def grams(name: str, size: int) -> Column:
        text = F.concat(F.lit(name[0] + "^"), F.col(name), F.lit("$"))
        starts = F.sequence(F.lit(2), F.greatest(F.length(text) - size + 1, F.lit(2)))
        return F.transform(starts, lambda i: F.concat(F.lit(name[0]), F.substring(text, i, F.lit(size))))

    words = F.concat(*[grams(name, size) for name in ("host", "path") for size in GRAM_SIZES])
    hashing = HashingTF(numFeatures=BUCKETS, inputCol="grams", outputCol="features", binary=True)
    return hashing.transform(urls.withColumn("grams", words)).drop("grams")


def train_judge(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the regression on (host, path, allow)."""
    rows = with_grams(labelled).select("features", F.col("allow").cast("double").alias("label"))
    return LogisticRegression(maxIter=30, regParam=0.01).fit(rows)
