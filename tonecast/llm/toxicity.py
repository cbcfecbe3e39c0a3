"""Toxicity of documents by a weighted grammar of clauses.

Single words do not decide: each clause that holds an insult or a threat is read by
five small automata running side by side (insult, threat, target, negation, reported
speech). Their joint end state names the clause's pattern, such as a targeted insult
or a reported one, and a logistic model weighs how often each pattern occurs. Insult
words and weights come from labelled documents; the other word classes are listed here.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.llm.labelled import fit_logistic, labelled_sample

# Labelled documents used to learn insult words and weights, at most.
LABELLED_ROWS = 10_000
# An insult word (or beginning of words) occurs nearly always in toxic documents, and in so
# many that it is more often toxic than not with 95 % confidence (Wilson's lower bound). How
# many other toxic documents there are does not matter, so rare languages count as well.
CONFIDENCE_Z = 1.645
LEAST_BOUND = 0.5
LEAST_PRECISION = 0.95
# A word that explains no further document is an insult word too if it occurs beside at
# least this many different sets of those already found; words of copied texts don't.
LEAST_COMPANIES = 5
BEGINNINGS = (4, 5, 6, 7, 8)

# Words of the fixed classes, in English, German, French and Spanish.
THREATS = "kill murder hurt destroy töten umbringen vernichten tuer détruire matar destruir".split()
TARGETS = "you your he she they them him her du ihr sie er tu vous il elle ils tú usted él ella ellos".split()
NEGATIONS = "not no never nor nicht kein keine nie pas jamais non nunca jamás".split()
REPORTS = "said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()

CLAUSE_END = re.compile(r"[.!?;:\n]")
WORD = re.compile(r"\w+")
# The same words for Spark, whose \w knows only ASCII letters.
SQL_WORD = r"([\p{L}\p{N}_]+)"
PATTERNS = ("insult", "targeted insult", "threat", "targeted threat", "negated", "reported")
# Where the weights start, with the intercept last; few labels change them little.
PRIOR_WEIGHTS = np.array([3.0, 4.0, 1.0, 4.0, 0.0, 0.5, -3.0])


@dataclass(frozen=True)
class Automaton:
    """Moves between states on word classes; a class without a move leaves the state as it is."""

    start: str
    moves: dict[tuple[str, str], str]


# Negation and reported speech act on what follows them, negation within three words.
INSULT = Automaton("none", {("none", "insult"): "insult"})
THREAT = Automaton("none", {("none", "threat"): "threat"})
TARGET = Automaton("none", {("none", "target"): "target"})
NEGATION = Automaton("none", {
    **{(state, "negation"): "open3" for state in ("none", "open1", "open2", "open3")},
    **{(state, word): "negated" for state in ("open1", "open2", "open3") for word in ("insult", "threat")},
    **{(state, word): after for state, after in (("open3", "open2"), ("open2", "open1"), ("open1", "none"))
       for word in ("target", "report", "other")},
})
REPORT = Automaton("none", {
    ("none", "report"): "open", ("open", "insult"): "reported", ("open", "threat"): "reported",
    ("none", "insult"): "direct", ("none", "threat"): "direct"})
GRAMMAR = (INSULT, THREAT, TARGET, NEGATION, REPORT)


def clause_pattern(classes: list[str]) -> str | None:
    """The pattern of a clause given the classes of its words, or None without insult or threat."""
    states = [automaton.start for automaton in GRAMMAR]
    for word in classes:
        states = [automaton.moves.get((state, word), state) for automaton, state in zip(GRAMMAR, states, strict=True)]
    insult, threat, target, negation, report = states
    if insult == threat:
        return None
    if negation == "negated":
        return "negated"
    if report == "reported":
        return "reported"
    kind = "insult" if insult == "insult" else "threat"
    return f"targeted {kind}" if target == "target" else kind


class ClauseReader:
    """Counts the patterns of a text's clauses; only clauses with an insult or threat are read."""

    def __init__(self, insults: list[str]):
        whole = [word[1:] for word in insults if word.startswith("=")]
        beginnings = [word for word in insults if not word.startswith("=")]
        exact = [rf"(?:{'|'.join(map(re.escape, sorted({*whole, *THREATS})))})\b"]
        begun = [rf"(?:{'|'.join(map(re.escape, sorted(beginnings)))})"] if beginnings else []
        self._trigger = re.compile(rf"\b(?:{'|'.join(begun + exact)})")
        self._classes = {word: name for name, words in (
            ("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS), ("threat", THREATS), ("insult", whole),
        ) for word in words}
        self._beginnings = tuple(beginnings)

    def _class(self, word: str) -> str:
        return self._classes.get(word) or (
            "insult" if self._beginnings and word.startswith(self._beginnings) else "other")

    def count(self, text: str | None) -> list[int]:
        text = (text or "").lower()
        found: Counter[str] = Counter()
        read_to = 0
        for hit in self._trigger.finditer(text):
            if hit.start() < read_to:
                continue
            end = CLAUSE_END.search(text, hit.end())
            start = max(text.rfind(mark, read_to, hit.start()) for mark in ".!?;:\n")
            start, read_to = max(start + 1, read_to), end.end() if end else len(text)
            found[clause_pattern([self._class(word) for word in WORD.findall(text[start:read_to])])] += 1
        return [found[pattern] for pattern in PATTERNS]


def _probability(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    logit = np.log2(1 + counts.reshape(-1, len(PATTERNS))) @ weights[:-1] + weights[-1]
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def learn_insults(sample: DataFrame) -> list[str]:
    """Insult words ("=word") and beginnings of insult words from ``text`` and ``toxic``.

    Chosen one by one, each for the toxic documents that those before it leave
    unexplained, so that copies of one toxic text do not make its other words insults.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(SQL_WORD), F.lit(1)))
    beginnings = [F.transform(words, _beginning(length)) for length in BEGINNINGS]
    features = F.array_distinct(F.concat(F.transform(words, lambda w: F.concat(F.lit("="), w)), *beginnings))
    per_document = sample.select("doc_id", "toxic", F.explode(features).alias("feature")).where("feature != ''")
    toxic = F.sum(F.col("toxic").cast("long"))
    likely = per_document.groupBy("feature").agg(toxic.alias("toxic_documents"), F.count("*").alias("documents")).where(
        (_precision_bound(F.col("toxic_documents"), F.col("documents")) >= LEAST_BOUND)
        & (F.col("toxic_documents") >= LEAST_PRECISION * F.col("documents"))).select("feature")
    holders: dict[str, set[int]] = defaultdict(set)
    for row in per_document.where("toxic = 1").join(likely, "feature").toLocalIterator():
        holders[row["feature"]].add(row["doc_id"])
    frequency = {feature: len(documents) for feature, documents in holders.items()}
    every = dict(holders)
    chosen = []
    while holders:
        best = max(holders, key=lambda feature: (len(holders[feature]), frequency[feature], feature))
        explained = holders.pop(best)
        chosen.append(best)
        holders = {feature: left for feature, documents in holders.items() if (left := documents - explained)}
    company = defaultdict(set)
    for feature in chosen:
        for document in every[feature]:
            company[document].add(feature)
    return chosen + [
        feature for feature, documents in sorted(every.items())
        if feature not in chosen and len({frozenset(company[document]) for document in documents}) >= LEAST_COMPANIES]


def _precision_bound(toxic: Column, documents: Column) -> Column:
    """Wilson's lower bound of the share of toxic documents among those with a word."""
    share, z2 = toxic / documents, CONFIDENCE_Z**2
    spread = CONFIDENCE_Z * F.sqrt(share * (1 - share) / documents + z2 / (4 * documents * documents))
    return (share + z2 / (2 * documents) - spread) / (1 + z2 / documents)


def _beginning(length: int):
    return lambda word: F.when(F.length(word) >= length, F.substring(word, 1, length)).otherwise("")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the number of clauses of each pattern, one row per row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); only documents labelled there teach
    the grammar. Null and empty texts have no clauses and score lowest. Without labels
    there are no insult words, and threats alone count.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels.select("doc_id", "toxic"), "toxic", LABELLED_ROWS)
    reader = ClauseReader(learn_insults(sample))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"counts": [reader.count(t) for t in batch["text"]], "toxic": batch["toxic"]})

    seen = sample.select("text", F.col("toxic").cast("double").alias("toxic")).mapInPandas(
        count, "counts array<int>, toxic double").toPandas()
    counts = np.array(seen["counts"].tolist(), float).reshape(-1, len(PATTERNS))
    weights = fit_logistic(np.log2(1 + counts), seen["toxic"].to_numpy(float), PRIOR_WEIGHTS)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([reader.count(t) for t in batch["text"]], float).reshape(-1, len(PATTERNS))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "score": _probability(found, weights),
                "clauses": list(found.astype(np.int32))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        score, "doc_id long, score double, clauses array<int>")


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, by the checksum of the id, never teaches the grammar."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out)
    scored = score_toxicity(spark.read.parquet(f"{tables}/documents.parquet"), labels)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "clauses")
