"""Rates at which to repeat documents so that domains reach target shares of the tokens.

A document belongs to each domain in part: a naive Bayes classifier, fitted on a
labelled table, gives its posteriors. The rates solve a nonnegative least-squares
problem: the expected tokens of each domain, summed over all documents at their rates,
should match the target, while rates stay close to one. Each step of the projected
gradient is one aggregation to as many numbers as there are domains; a document's rate
follows from those numbers alone, so no table of rates is kept between steps.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.llm.labelled import labelled_sample
from tonecast.llm.token_files import WordEncoder, load_vocabulary
from tonecast.storage import materialize, run_folder, working_folder

# Labelled documents that the classifier is fitted on, and words it knows, at most.
LABELLED_ROWS = 5_000
KNOWN_WORDS = 2_000
# Evidence of a text counts as that of this many words, which keeps posteriors soft.
EVIDENCE_WORDS = 20.0

CLOSENESS = 0.001  # weight of keeping rates near one
TOLERANCE = 0.002  # largest error of a domain's share of the tokens
STEPS = 200
STEP = 1 / (1 + CLOSENESS)  # inverse of the steepest curvature once each domain is scaled by its own

TARGET_SHARES = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}


class DomainClassifier:
    """Word weights per domain, and the posteriors they give a text."""

    def __init__(self, domains: list[str], words: list[str], weights: np.ndarray, prior: np.ndarray):
        self.domains, self._weights, self._prior = domains, weights, prior
        self._index = {word: row for row, word in enumerate(words)}

    def posteriors(self, text: str | None) -> np.ndarray:
        """One probability per domain."""
        words = (text or "").lower().split()
        known = [row for row in map(self._index.get, words) if row is not None]
        logit = np.log(self._prior)
        if known:
            counts = np.bincount(known, minlength=len(self._weights))
            logit = logit + counts @ self._weights * (min(len(known), EVIDENCE_WORDS) / len(known))
        odds = np.exp(logit - logit.max())
        return odds / odds.sum()


def fit_domains(docs: DataFrame, labels: DataFrame, domains: list[str]) -> DomainClassifier:
    """Fits the classifier on ``labels`` (``doc_id``, ``domain``); domains without labels have no words."""
    sample = labelled_sample(
        docs.select("doc_id", "text"), labels.where(F.col("domain").isin(domains)).select("doc_id", "domain"), "domain",
        LABELLED_ROWS)
    counts = (
        sample.select("domain", F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).where("word != ''")
        .groupBy("word").pivot("domain", domains).count().fillna(0)
    )
    top = counts.withColumn("total", sum(F.col(f"`{d}`") for d in domains)).orderBy(F.desc("total"), "word").limit(
        KNOWN_WORDS).toPandas()
    table = top[domains].to_numpy(float).reshape(-1, len(domains)) + 0.5
    weights = np.log(table / table.sum(0)) if len(table) else table
    return DomainClassifier(domains, top["word"].tolist(), weights, np.full(len(domains), 1 / len(domains)))


def _rate(errors: list[np.ndarray], floor: float) -> Column:
    """A document's rate after the steps that ``errors`` (share minus target, over the domain's share) led to."""
    history = F.array(*[F.array(*[F.lit(float(e)) for e in error]) for error in errors]) if errors else None
    if history is None:
        return F.lit(max(1.0, floor))

    def move(rate: Column, error: Column) -> Column:
        pull = F.aggregate(F.zip_with("posteriors", error, lambda p, e: p * e), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(F.lit(floor), rate - STEP * (pull + CLOSENESS * (rate - 1)))

    return F.aggregate(history, F.lit(max(1.0, floor)), move)


def mixing_rates(
    docs: DataFrame, labels: DataFrame, targets: dict[str, float], folder: str, least_rate: float = 0.0,
    vocabulary: str | None = None,
) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``posteriors``, ``rate`` and ``copies``, one row per row of ``docs``.

    ``labels`` has ``doc_id`` and ``domain``; ``targets`` maps every domain to its share
    of the tokens, end marks included, that the tokenizer ``vocabulary`` (see ``token_files``) makes of the texts. With a ``least_rate`` above zero no document falls below it; the whole
    mixture is then enlarged until every domain can reach its share by repetition alone.
    ``copies`` rounds the rate up or down by the checksum of the id, so that the expected
    number is the rate. Null and empty texts have one token and the prior's posteriors, so
    they hardly weigh. A warning tells how far the shares are off if the targets can't be
    reached. ``folder`` is a new folder in shared storage.
    """
    domains = sorted(targets)
    classifier = fit_domains(docs, labels, domains)
    encoder = docs.sparkSession.sparkContext.broadcast(WordEncoder(vocabulary or load_vocabulary()))

    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = [len(ids) // 4 for ids in encoder.value.encode(batch["text"].fillna("").tolist())]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_tokens": tokens,
                                "posteriors": [classifier.posteriors(text) for text in batch["text"]]})

    members = materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
            classify, "doc_id long, n_tokens long, posteriors array<double>"), f"{folder}/members")

    def tokens_by_domain(rate: Column) -> np.ndarray:
        weighted = members.select(F.col("n_tokens"), "posteriors", (rate * F.col("n_tokens")).alias("w"))
        row = weighted.agg(F.sum("n_tokens"), *[F.sum(F.col("w") * F.col("posteriors")[k]) for k in range(len(domains))]).first()
        return np.array(row[1:], float) / row[0] if row[0] else np.zeros(len(domains))

    goal = np.array([targets[d] for d in domains], float) / sum(targets.values())
    shares = tokens_by_domain(F.lit(1.0))
    if least_rate > 0:
        goal = goal * least_rate * max((shares / goal).max(), 1.0)
    # Errors count relative to the domain's share, so that small domains move as fast as large ones.
    scale = np.maximum(shares, 1e-9)
    errors: list[np.ndarray] = []
    error = tokens_by_domain(_rate(errors, least_rate)) - goal
    while shares.any() and len(errors) < STEPS and np.abs(error).max() > TOLERANCE * goal.sum():
        errors.append(error / scale)
        error = tokens_by_domain(_rate(errors, least_rate)) - goal
    if shares.any() and np.abs(error).max() > TOLERANCE * goal.sum():
        missed = ", ".join(f"{d} by {e:+.3f}" for d, e in zip(domains, error / goal.sum(), strict=True))
        warnings.warn(f"After {STEPS} steps the rates still miss the target shares: {missed}", stacklevel=2)
    fraction = (F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) + 0.5) / 1_000_003
    return members.withColumn("rate", _rate(errors, least_rate)).withColumn(
        "copies", F.floor(F.col("rate") + fraction).cast("int"))


def _language_labels(spark: SparkSession, tables: str) -> DataFrame:
    """The language of the documents that reviewers have labelled."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", F.col("lang").alias("domain"))
    return documents.join(spark.read.parquet(f"{tables}/labels.parquet").select("doc_id"), "doc_id", "left_semi")


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``docs`` with rows repeated until languages have their target shares; no document is dropped."""
    with working_folder(spark, "mixing") as folder:
        rates = mixing_rates(docs, _language_labels(spark, tables), TARGET_SHARES, folder, least_rate=1.0)
        copies = materialize(rates.groupBy("doc_id").agg(F.max("copies").alias("__copies")), run_folder(spark, "mixing"))
    repeated = F.explode(F.sequence(F.lit(1), F.greatest(F.coalesce("__copies", F.lit(1)), F.lit(1))))
    return docs.join(copies, "doc_id", "left").select(*docs.columns, repeated.alias("__copy")).drop("__copy")


def rate_documents_for_mixing(spark: SparkSession, tables: str) -> DataFrame:
    """The rate of every document at which languages reach their target shares of the tokens."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return mixing_rates(docs, _language_labels(spark, tables), TARGET_SHARES, run_folder(spark, "mixing"))
