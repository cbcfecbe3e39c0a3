"""Log-probability of texts under a log-bilinear neural model and a word-count base.

The most frequent words, and classes of all others by their last two bytes, are the
model's vocabulary. A token's
class is predicted from the vectors of the two classes before it. Noise-contrastive
estimation fits the vectors in numpy on every partition of the training texts at once;
their weighted average starts the next round. As there are only so many pairs of
classes, the normaliser of every context is computed once, by batched matrix products,
and goes to all tasks with the model. A rare word's probability is that of its class
times its smoothed share of the counts within it, so probabilities over all words sum
to one. Counts cover every training token: those of frequent words travel with the
model, which bounds their size, those of all others are joined in.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.storage import materialize, run_folder

RARE_CLASSES = 64  # of words by their ending
END = RARE_CLASSES  # the end of a text; classes above it are single words
CLASSES = 512
WIDTH = 16
ROUNDS = 2
BATCH = 4096
NOISE = 64  # noise classes shared by a batch
LEARNING_RATE = 0.2
# Words whose counts go to every task; the rest are joined.
FREQUENT_WORDS = 100_000


def words_of(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8, A to Z in lower case, split at ASCII white space."""
    return (text or "").encode("utf-8", "replace").lower().split()


class LogBilinear:
    """Vectors of context classes per place, of predicted classes, and biases."""

    def __init__(self, shares: np.ndarray):
        rng = np.random.default_rng(7)
        self.context = [rng.normal(0, 0.1, (CLASSES, WIDTH)) for _ in range(2)]
        self.output = rng.normal(0, 0.1, (CLASSES, WIDTH))
        self.bias = np.log(shares)
        self.noise = shares

    def parameters(self) -> np.ndarray:
        return np.concatenate([*self.context, self.output, self.bias[:, None]], axis=1).ravel()

    def load(self, parameters: np.ndarray) -> None:
        table = parameters.reshape(CLASSES, 3 * WIDTH + 1)
        self.context = [table[:, :WIDTH].copy(), table[:, WIDTH:2 * WIDTH].copy()]
        self.output, self.bias = table[:, 2 * WIDTH:3 * WIDTH].copy(), table[:, -1].copy()

    def fit_batch(self, before: np.ndarray, last: np.ndarray, token: np.ndarray, rng: np.random.Generator) -> None:
        """One step of noise-contrastive estimation; the batch shares its noise classes."""
        noise = rng.choice(CLASSES, NOISE, p=self.noise)
        hidden = self.context[0][before] + self.context[1][last]
        log_noise = np.log(NOISE * self.noise)
        true = np.einsum("ij,ij->i", hidden, self.output[token]) + self.bias[token] - log_noise[token]
        false = hidden @ self.output[noise].T + (self.bias[noise] - log_noise[noise])
        pull = 1 / (1 + np.exp(np.clip(true, -30, 30)))
        push = -1 / (1 + np.exp(-np.clip(false, -30, 30)))
        to_hidden = pull[:, None] * self.output[token] + push @ self.output[noise]
        output = _sum_rows(token, np.column_stack([pull[:, None] * hidden, pull]))
        np.add.at(output, noise, np.column_stack([push.T @ hidden, push.sum(0)]))
        rate = LEARNING_RATE / len(token) * 20
        self.output += np.clip(rate * output[:, :-1], -0.1, 0.1)
        self.bias += np.clip(rate * output[:, -1], -0.1, 0.1)
        self.context[0] += np.clip(rate * _sum_rows(before, to_hidden), -0.1, 0.1)
        self.context[1] += np.clip(rate * _sum_rows(last, to_hidden), -0.1, 0.1)

    def normalisers(self) -> np.ndarray:
        """Natural log of the sum over all classes, for every pair of context classes."""
        result = np.empty((CLASSES, CLASSES), np.float32)
        for before in range(CLASSES):
            scores = (self.context[0][before] + self.context[1]) @ self.output.T + self.bias
            top = scores.max(1)
            result[before] = top + np.log(np.exp(scores - top[:, None]).sum(1))
        return result


def _sum_rows(index: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(index, column, CLASSES) for column in rows.T])


def _contexts(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes two and one places before each token; before a text stands its end mark."""
    padded = np.concatenate([[END, END], classes])
    return padded[:-2], padded[1:-1]


class WordClasses(dict):
    """The class of each word: its own if it is frequent, else that of its ending."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word[-2:]) % RARE_CLASSES

    def of(self, words: list[bytes]) -> np.ndarray:
        """The classes of a text's tokens, its end included."""
        return np.append(np.fromiter(map(self.__getitem__, words), np.int64, len(words)), END)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``occurrences`` over all rows of ``text``."""

    def table(counts: Counter[bytes]) -> pd.DataFrame:
        return pd.DataFrame({"word": pd.Series([word.decode() for word in counts], dtype=object),
                             "occurrences": np.array([*counts.values()], np.int64)})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text))
            if len(counts) > 500_000:
                yield table(counts)
                counts = Counter()
        yield table(counts)

    return texts.select("text").mapInPandas(count, "word string, occurrences long").groupBy("word").agg(
        F.sum("occurrences").alias("occurrences"))


def frequent_words(counts: DataFrame, most: int) -> pd.DataFrame:
    """The most frequent words, most frequent first: all that occur often enough for at most ``most`` to do so.

    How many words reach each level of counts is found first, so no more than ``most`` ever leave the executors.
    """
    level = F.floor(F.log2("occurrences") * 16)
    least, words = None, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        words += row["count"]
        if words > most:
            break
        least = row["level"]
    top = counts.where(level >= least if least is not None else F.lit(False)).toPandas()
    return top.sort_values(["occurrences", "word"], ascending=[False, True])


def train(texts: DataFrame, vocabulary: WordClasses, shares: np.ndarray) -> LogBilinear:
    """Fits the model on every token of ``text``, partition by partition, in ``ROUNDS`` rounds.

    Each round takes the texts whose checksum falls to it; its result is the average over
    partitions, weighted by their tokens, and is all that reaches the driver.
    """
    model = LogBilinear(shares)

    for number in range(ROUNDS):
        def fit(batches: Iterator[pd.DataFrame], start: np.ndarray = model.parameters()) -> Iterator[pd.DataFrame]:
            own, rng, tokens = LogBilinear(shares), np.random.default_rng(11), 0
            own.load(start)
            for batch in batches:
                parts = [[], [], []]
                for text in batch["text"]:
                    classes = vocabulary.of(words_of(text))
                    for part, values in zip(parts, (*_contexts(classes), classes), strict=True):
                        part.append(values)
                before, last, token = map(np.concatenate, parts)
                order = rng.permutation(len(token))
                for first in range(0, len(order), BATCH):
                    chosen = order[first:first + BATCH]
                    own.fit_batch(before[chosen], last[chosen], token[chosen], rng)
                tokens += len(token)
            if tokens:
                yield pd.DataFrame({"place": np.arange(start.size), "value": own.parameters() * tokens, "tokens": tokens})

        turn = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == number).select("text")
        fitted = turn.mapInPandas(fit, "place int, value double, tokens long").groupBy("place").agg(
            (F.sum("value") / F.sum("tokens")).alias("value")).toPandas()
        if len(fitted):
            model.load(fitted.sort_values("place")["value"].to_numpy())
    return model


def score_texts(docs: DataFrame, learn_from: DataFrame, folder: str) -> DataFrame:
    """Base and model log10-probability of every row of ``docs``, learning from ``learn_from``.

    Both have ``text``, ``docs`` also ``doc_id``. Returns ``doc_id``, ``n_tokens`` (words
    and one end), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (smoothed counts) and ``score`` (the model). Null and empty texts hold the end alone.
    ``folder`` is a new folder in shared storage.
    """
    counts = materialize(count_words(learn_from), f"{folder}/counts")
    texts = learn_from.count()
    totals = counts.agg(F.sum("occurrences"), F.count("*")).first()
    n, v = (totals[0] or 0) + texts, totals[1] + (texts > 0)
    top = frequent_words(counts, FREQUENT_WORDS)
    frequent = {word.encode(): count for word, count in zip(top["word"], top["occurrences"].tolist(), strict=True)}
    vocabulary = WordClasses({word: place for place, word in zip(range(END + 1, CLASSES), frequent)})

    # Smoothed weights of the classes; each class of rare words has room for unseen ones.
    weights = np.full(CLASSES, 1e-3)
    weights[:RARE_CLASSES] = 1
    ending = F.pmod(F.crc32(F.substring(F.col("word").cast("binary"), -2, 2)), F.lit(RARE_CLASSES))
    for row in counts.groupBy(ending.alias("place")).agg(F.sum(F.col("occurrences") + 1).alias("weight")).collect():
        weights[row["place"]] += row["weight"]
    for word, place in vocabulary.items():
        weights[place] = frequent[word] + 1
        weights[vocabulary.__missing__(word)] -= frequent[word] + 1
    weights[END] = texts + 1
    model = train(learn_from, vocabulary, weights / weights.sum())

    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast((frequent, vocabulary, model, model.normalisers()))
    base_total = math.log10(n + v + 1)
    # What a word's count is divided by within its class; the end mark has no count there.
    within = np.log10(weights)
    within[END] = 0

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, places, fitted, normalisers = shared.value
        logs = {word: math.log10(count + 1) for word, count in known.items()}
        for batch in batches:
            rows = []
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"], strict=True):
                words = words_of(text)
                classes = places.of(words)
                before, last = _contexts(classes)
                hidden = fitted.context[0][before] + fitted.context[1][last]
                scores = np.einsum("ij,ij->i", hidden, fitted.output[classes]) + fitted.bias[classes]
                model_log = float((scores - normalisers[before, last]).sum()) / math.log(10)
                own = list(map(logs.get, words))
                others = Counter(word for word, log in zip(words, own, strict=True) if log is None)
                seen = sum(filter(None, own))
                rows.append((row, doc_id, len(words) + 1, len(words) - others.total(), seen,
                             model_log + seen - float(within[classes].sum()),
                             [word.decode() for word in others], list(others.values())))
            yield pd.DataFrame(rows, columns=["row", "doc_id", "n_tokens", "n_frequent", "logs", "partial", "words", "times"])

    scored = materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInPandas(score, "row long, doc_id long, n_tokens long, n_frequent long, logs double, partial double, "
                            "words array<string>, times array<long>"), f"{folder}/scored")
    others = scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select(
        "row", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    tail = others.join(counts, "word").groupBy("row").agg(
        F.sum("times").alias("found"), F.sum(F.col("times") * F.log10(F.col("occurrences") + 1)).alias("tail"))
    found, tail_logs = F.coalesce("found", F.lit(0)), F.coalesce("tail", F.lit(0.0))
    return scored.drop("words", "times").join(tail, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_frequent") + found + F.lit(int(texts > 0))).alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") + tail_logs + F.lit(math.log10(texts + 1)) - F.col("n_tokens") * base_total).alias("base_score"),
        (F.col("partial") + tail_logs).alias("score"))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of every document; a seventh of them, by the checksum of the id, teaches nothing."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scored = score_texts(documents, documents.where(~held_out), run_folder(spark, "language_model"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
