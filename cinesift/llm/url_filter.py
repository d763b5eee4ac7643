"""URL filter: rules for hosts and paths, and a classifier for what no rule covers.

The classifier is a logistic regression on hashed character n-grams of host and path. It
learns from a small table of labelled URLs.
"""

from __future__ import annotations

import csv
from importlib import resources
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.session import materialize, scratch_path

MAX_LABELLED = 20_000  # labelled URLs that a classifier is fitted on at most, chosen by a hash
FEATURES = 1 << 16
NGRAMS = (3, 4, 5)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Blocks or allows a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty without ``://``."""
    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return (urls.withColumn("host", F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")))
            .withColumn("path", F.coalesce(path, F.lit(""))))


def matching_rule(rules: list[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits ``host`` and ``path``, null if none does.

    Each rule is a condition of its own: this is for the short lists that people keep.
    """
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        same_host = (F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))
        fits = same_host & F.startswith("path", F.lit(rule.path))
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _with_ngrams(urls: DataFrame) -> DataFrame:
    """Add the n-grams of host and path as ``ngrams``; short addresses have a mark at each end."""
    text = F.concat(F.lit("^"), "host", "path", F.lit("$"))
    whole = urls.withColumn("address", text)
    grams = [f"transform(sequence(1, greatest(1, length(address) - {n - 1})), i -> substr(address, i, {n}))" for n in NGRAMS]
    return whole.withColumn("ngrams", F.expr(f"concat({', '.join(grams)})")).drop("address")


def fit_url_classifier(labelled: DataFrame) -> PipelineModel | None:
    """Fit on ``host``, ``path`` and ``blocked`` (0.0 or 1.0); null if there is no labelled row.

    Repeated rows count once. Of more than ``MAX_LABELLED``, those with the smallest hashes are taken.
    """
    order = F.xxhash64("host", "path")
    rows = labelled.select("host", "path", "blocked").distinct().orderBy(order, "host", "path").limit(MAX_LABELLED)
    rows = materialize(_with_ngrams(rows), "labelled-urls")
    if rows.isEmpty():
        return None
    model = Pipeline(stages=[
        HashingTF(inputCol="ngrams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(labelCol="blocked", regParam=0.01, maxIter=50),
    ]).fit(rows)
    # A fitted model holds its session, which can't be sent to executors once it has observed
    # metrics. A stored and reloaded one doesn't.
    path = scratch_path(labelled.sparkSession, "url-classifier")
    model.save(path)
    return PipelineModel.load(path)


def classify_urls(urls: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``guess``, the classifier's verdict; without a classifier every URL is allowed."""
    if model is None:
        return urls.withColumn("guess", F.lit("allow"))
    guessed = model.transform(_with_ngrams(urls))
    return guessed.select(*urls.columns, F.when(F.col("prediction") > 0.5, "block").otherwise("allow").alias("guess"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled table that comes with the library: ``url`` and ``blocked`` (0.0 or 1.0).

    Its made-up hosts lie under the same domains, good and bad ones alike, so only names differ.
    """
    table = resources.files(__package__).joinpath("labelled_urls.csv").read_text("utf-8")
    rows = [(r["url"], float(r["blocked"])) for r in csv.DictReader(table.splitlines())]
    return spark.createDataFrame(rows, "url string, blocked double")


def filter_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame) -> DataFrame:
    """Judge the ``url`` of every row of ``pages``: the longest rule decides, else the classifier.

    The classifier learns from ``labelled`` alone (``url`` and ``blocked``), not from the rules,
    which say nothing about hosts that they do not cover. Returns ``page_id``, ``host``,
    ``path``, ``rule`` and ``verdict``. Null URLs have an empty host and path and are judged
    like others; repeated rows each come back.
    """
    name, verdict = matching_rule(rules)
    judged = with_host_and_path(pages.select("page_id", "url")).select(
        "page_id", "host", "path", name.alias("rule"), verdict.alias("ruled"))
    model = fit_url_classifier(with_host_and_path(labelled))
    return classify_urls(judged, model).select("page_id", "host", "path", "rule", F.coalesce("ruled", "guess").alias("verdict"))
