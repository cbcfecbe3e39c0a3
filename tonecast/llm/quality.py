"""Document quality from the text and from the site it comes from.

A logistic model reads each text's make-up (symbols, capitals, repetition) and gives
the odds that it is good. A site's record then shifts those odds: the mean over a
host is shrunk towards the mean over all documents, the mean over a path within it
towards its host, each the more the fewer documents there are. How far sites really
differ, and so how strongly to shrink, is estimated from the same grouped sums.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.llm.labelled import fit_logistic, labelled_sample
from tonecast.storage import materialize, run_folder

# Labelled documents that the text model is fitted on, at most.
LABELLED_ROWS = 20_000
# A document is good when the odds, after the site's record, are at least even.
GOOD = 0.5
# Shrinkage is as if a site had this many more documents of the wider mean, at most.
MOST_PRIOR_DOCUMENTS = 1_000_000.0

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
MARKS = b".,;:!?'\"()-"
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"


def text_make_up(text: str) -> list[float]:
    """Shares of capitals, digits, marks and symbols; repetition of words; word and text length."""
    raw = text.encode("utf-8", "replace")
    size = max(len(raw), 1)
    words = raw.split()
    count = max(len(words), 1)
    shares = [(len(raw) - len(raw.translate(None, kind))) / size for kind in (UPPER, DIGITS, MARKS, SYMBOLS)]
    repeated = sum(map(bytes.__eq__, words, words[1:])) / count
    single = sum(map((1).__eq__, map(len, words))) / count
    return [*(np.sqrt(share) for share in shares), repeated, single, len(set(words)) / count ** 0.9,
            min(size / count, 40.0) / 10, np.log10(size)]


def quality_model(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Callable[[Column], Column]:
    """Fits the text model on labelled documents; returns it as a column function of the text."""

    def features(batches):
        for batch in batches:
            yield pd.DataFrame({"features": [text_make_up(t or "") for t in batch["text"]], "quality": batch["quality"]})

    sample = labelled_sample(docs.select("doc_id", "text"), labels.select("doc_id", "quality"), "quality", rows)
    fitted_on = sample.select("text", F.col("quality").cast("double").alias("quality")).mapInPandas(
        features, "features array<double>, quality double").toPandas()
    x = np.array(fitted_on["features"].tolist()).reshape(-1, len(text_make_up("")))
    centre, spread = (x.mean(0), x.std(0) + 1e-6) if len(x) else (0.0, 1.0)
    weights = fit_logistic((x - centre) / spread, fitted_on["quality"].to_numpy(float))

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        rows = np.array([text_make_up(t or "") for t in texts]).reshape(len(texts), -1)
        logit = (rows - centre) / spread @ weights[:-1] + weights[-1]
        return pd.Series(1 / (1 + np.exp(-np.clip(logit, -12, 12))))

    return probability


def _shrunk(groups: DataFrame, wider: Column, name: str) -> DataFrame:
    """Adds ``name``: the group's mean, shrunk towards ``wider`` by the strength that the groups show."""
    noise = wider * (1 - wider)
    seen = groups.agg(
        F.sum(F.col("n") * (F.col("total") / F.col("n") - wider) ** 2).alias("between"),
        F.sum("within").alias("within"), F.count("*").alias("groups"), F.sum("n").alias("n"), F.avg(noise).alias("noise"),
    ).first()
    prior = MOST_PRIOR_DOCUMENTS
    if seen["n"] and seen["n"] > seen["groups"]:
        within = seen["within"] / (seen["n"] - seen["groups"])
        variance = (seen["between"] - seen["groups"] * within) / seen["n"]
        if variance > 0:
            prior = min(prior, within / variance)
    return groups.withColumn(name, (F.col("total") + prior * wider) / (F.col("n") + prior))


def site_records(scored: DataFrame) -> DataFrame:
    """``host``, ``path``, ``overall``, ``host_quality`` and ``path_quality`` from documents' ``text_quality``.

    The sums per path are written once, so that texts are not rated again for each mean.
    """
    sums = scored.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.sum("text_quality").alias("total"), F.sum(F.col("text_quality") ** 2).alias("squares"))
    sums = materialize(sums, run_folder(scored.sparkSession, "site_records"))
    within = (F.col("squares") - F.col("total") ** 2 / F.col("n")).alias("within")
    paths = sums.select("host", "path", "n", "total", within)
    hosts = sums.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")]).select(
        "host", "n", "total", within)
    overall = sums.agg(F.sum("total") / F.sum("n")).first()[0]
    hosts = _shrunk(hosts, F.lit(overall if overall is not None else 0.5), "host_quality").select("host", "host_quality")
    return _shrunk(paths.join(hosts, "host"), F.col("host_quality"), "path_quality").select(
        "host", "path", F.lit(overall).alias("overall"), "host_quality", "path_quality")


def rate_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """Adds ``text_quality``, ``host_quality``, ``path_quality``, ``quality`` and ``good`` to every row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and the columns named by ``host`` and ``path``
    (a section within the host). ``labels`` has ``doc_id`` and ``quality`` (1 good, 0
    bad). Null and empty texts are rated like any other, by their make-up; rows without
    a host or path form a site of their own. Columns of these names in ``docs`` are
    replaced. Without labels every text is as good as the next.
    """
    own = ["text_quality", "host_quality", "path_quality", "quality", "good"]
    rated = _with_rating(docs, labels, host, path)
    return rated.select(*docs.drop(*own).columns, *[F.col(f"__rating.{name}").alias(name) for name in own])


def _with_rating(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """``docs`` as they are, and the struct ``__rating``."""
    model = quality_model(docs, labels)
    site = F.struct(F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                    F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"))
    rated = docs.select("*", site.alias("__site"), model(F.col("text")).alias("__text"))
    sites = site_records(rated.select("__site.*", F.col("__text").alias("text_quality")))
    sites = sites.select(F.struct("host", "path").alias("__site"), F.struct("overall", "host_quality", "path_quality").alias("__record"))
    odds = lambda p: F.log(p / (1 - p))
    quality = 1 / (1 + F.exp(odds(F.col("__record.overall")) - odds(F.col("__text")) - odds(F.col("__record.path_quality"))))
    return rated.join(sites, "__site").withColumn("__rating", F.struct(
        F.col("__text").alias("text_quality"), "__record.host_quality", "__record.path_quality", quality.alias("quality"),
        (quality >= GOOD).alias("good")))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The rows of ``docs`` that are rated good, with the columns they came with."""
    rated = _with_rating(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return rated.where("__rating.good").select(*docs.columns)


def rate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, with the parts that text, host and path have in it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source", "lang")
    return rate_quality(docs, spark.read.parquet(f"{tables}/labels.parquet")).drop("text")
