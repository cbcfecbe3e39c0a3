"""Phrases whose words stand together far more often than they would by chance.

Prefix polynomials over a block of texts give the fingerprint of every run of one to five words in a few array
operations. A first pass counts fingerprints in a table of cells; a run can only be frequent if its cell is. The
second pass sends on just those runs: fingerprint, a checksum of the run's own text, count, and a pointer to one
occurrence. The shuffle adds them up, and runs with one fingerprint but different texts stay apart by their checksums.
Only for frequent phrases are the words themselves read again, from the texts that the pointers name.

A run can only be frequent if both runs that lack its first or last word are, so it is sent on only with them. The
first pass saves work but never loses a phrase. It stops saving once an average cell reaches ``min_count``, so
the table grows with the corpus, up to a size that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonecast.llm.hashing import BASE, INVERSE, LETTERS, mix, powers
from tonecast.storage import materialize, run_folder

LONGEST = 5  # words
CELL_BITS = 26, 28  # fewest and most; a task holds a byte per cell if ``min_count`` fits in one
BLOCKS = 64  # parts in which the table of cells is added up
BLOCK_BYTES = 1 << 20  # of text handled together
HELD_RUNS = 600_000  # rows that a task adds up before it sends them on
SENT_RUNS = 100_000  # rows sent on together
UNKNOWN_LANGUAGE = "und"

GAP, BREAK = 1, 2
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = GAP
KIND[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


class Runs:
    """All words of some texts: where they are, and fingerprints of the runs that they form."""

    def __init__(self, texts: list[bytes], language: str):
        self.raw = b"\n" + b"\n".join(texts) + b"\n"
        letters = np.frombuffer(self.raw, np.uint8)
        kind = KIND[letters]
        edges = np.flatnonzero((kind[1:] > 0) != (kind[:-1] > 0)) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self._piece = np.cumsum(kind == BREAK)[self.starts]
        self._words = mix(self._spans(LETTERS[letters], self.starts, self.ends))
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(self._words * powers(BASE, len(self._words)))])
        self._seed = hash_of(language.encode())

    @staticmethod
    def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Polynomial over each span of ``values``, from prefix sums over all of them."""
        sums = np.concatenate([[np.uint64(0)], np.cumsum(values * powers(BASE, len(values)))])
        return (sums[ends] - sums[starts]) * powers(INVERSE, len(values))[starts]

    def fingerprints(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word of every run of ``length`` words within a piece, and the runs' fingerprints."""
        count = max(len(self._words) - length + 1, 0)
        first = np.flatnonzero(self._piece[:count] == self._piece[length - 1:length - 1 + count])
        values = (self._sums[length:] - self._sums[:count]) * powers(INVERSE, count) if count else self._sums[:0]
        return first, mix(values[first] + np.uint64(self._seed * length % (1 << 64)))

    def likely(self, cells: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, first words and fingerprints of all runs that may be frequent, as all runs within them may.

        ``cells`` has a bit per cell.
        """
        passing = np.ones(len(self._words) + 1, bool)
        for length in range(1, LONGEST + 1):
            first, prints = self.fingerprints(length)
            chosen = np.flatnonzero(passing[first] & (passing[first + 1] | (length == 1)))
            chosen = chosen[is_set(cells, cell_of(prints[chosen], len(cells) * 8))]
            first, prints = first[chosen], prints[chosen]
            passing = np.zeros(len(passing), bool)
            passing[first] = True
            yield length, first, prints

    def same_words(self, first: np.ndarray, other: np.ndarray, length: int) -> np.ndarray:
        """Whether the runs that begin at ``first`` and ``other`` agree word by word."""
        return np.all([self._words[first + k] == self._words[other + k] for k in range(length)], axis=0)

    def phrase(self, first: int, length: int) -> bytes:
        return b" ".join(self.raw[self.starts[first]:self.ends[first + length - 1]].translate(TO_LOWER).split())


def cell_of(prints: np.ndarray, cells: int) -> np.ndarray:
    """The cell of every fingerprint among ``cells``, a power of two."""
    return (prints >> np.uint64(65 - cells.bit_length())).astype(np.int64)


def is_set(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).astype(bool)


def cells_for(text_bytes: int, min_count: int) -> int:
    """How many cells keep an average one well below ``min_count`` runs, as far as a task can hold them."""
    fewest, most = CELL_BITS
    return 1 << min(max((2 * text_bytes // min_count).bit_length(), fewest), most)


def add_up_to(limit: int, counts: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Sums that stop at ``limit``, in the narrow type of ``counts``."""
    return np.minimum(counts.astype(np.int64) + more, limit).astype(counts.dtype)


def hash_of(text: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(text)


def _blocks(batch: pd.DataFrame) -> Iterator[tuple[str, pd.DataFrame, list[bytes]]]:
    """Rows of one language each, with their texts in UTF-8, of about ``BLOCK_BYTES`` together."""
    for language, rows in batch.groupby("lang"):
        texts = [text.encode("utf-8", "replace") for text in rows["text"]]
        block = np.cumsum([len(text) + 1 for text in texts]) // BLOCK_BYTES
        for number in np.unique(block):
            low, high = np.searchsorted(block, [number, number + 1])
            yield language, rows.iloc[low:high], texts[low:high]


def frequent_cells(texts: DataFrame, min_count: int) -> np.ndarray:
    """A bit for each cell of fingerprints: whether it holds ``min_count`` runs or more."""
    cells = cells_for(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0, min_count)
    size = cells // BLOCKS
    narrow = np.min_scalar_type(min_count)  # a cell that is frequent in one task needs no exact count

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(cells, narrow)
        for batch in batches:
            for language, _, block in _blocks(batch):
                runs = Runs(block, language)
                for length in range(1, LONGEST + 1):
                    found, times = np.unique(cell_of(runs.fingerprints(length)[1], cells), return_counts=True)
                    counts[found] = add_up_to(min_count, counts[found], times)
        if counts.any():
            for block, part in enumerate(counts.reshape(BLOCKS, size)):
                yield pd.DataFrame({"block": [block], "cells": [part.tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"], batch["cells"], strict=True):
                counts = np.frombuffer(counts, narrow)
                sums[block] = add_up_to(min_count, sums[block], counts) if block in sums else counts.copy()
        for block, total in sums.items():
            yield pd.DataFrame({"block": [block], "cells": [np.packbits(total >= min_count).tobytes()]})

    schema = "block int, cells binary"
    frequent = np.zeros((BLOCKS, size // 8), np.uint8)
    for row in texts.select("lang", "text").mapInPandas(count, schema).repartition("block").mapInPandas(add, schema).collect():
        frequent[row["block"]] = np.frombuffer(row["cells"], np.uint8)
    return frequent.ravel()


RUN = ["lang", "words", "fingerprint", "checksum"]
POINTER = ["doc_id", "text_key", "start", "length"]
RUN_SCHEMA = ("lang string, words int, fingerprint long, checksum long, occurrences long, "
              "doc_id long, text_key long, start int, length int")


def _added_up(counts: list[pd.DataFrame]) -> pd.DataFrame:
    """One row per run, with the first of its pointers."""
    return pd.concat(counts).groupby(RUN, as_index=False, sort=False).agg(
        {"occurrences": "sum"} | dict.fromkeys(POINTER, "first"))


def _in_slices(runs: pd.DataFrame) -> Iterator[pd.DataFrame]:
    for start in range(0, len(runs), SENT_RUNS):
        yield runs.iloc[start:start + SENT_RUNS]


def runs_by_task(texts: DataFrame, min_count: int, kept_bits: int = 64) -> DataFrame:
    """What each task counts of the runs that may occur ``min_count`` times or more; see ``count_runs``.

    Every task sends a table of cells and a row for each run it meets, and most frequent runs occur in every part of a
    corpus. There is therefore one task per core, not one per split of the input.
    """
    texts = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_cells(texts, min_count))
    mask = np.uint64((1 << kept_bits) - 1)

    def found_in(runs: Runs, cells: np.ndarray) -> Iterator[pd.DataFrame]:
        """The runs of each length that may be frequent, with their first and last word."""
        yield pd.DataFrame({"words": [0], "fingerprint": [0], "checksum": [0], "occurrences": [len(runs.starts)],
                            "first": [0], "last": [0]})
        for length, first, prints in runs.likely(cells):
            prints = prints & mask
            _, example, group, times = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
            # Runs that only share the fingerprint of the example count by themselves.
            other = np.flatnonzero(~runs.same_words(first, first[example][group], length)) if len(first) else example
            times = times - np.bincount(group[other], minlength=len(times))
            chosen = np.concatenate([example, other])
            begin = first[chosen]
            yield pd.DataFrame({
                "words": length, "fingerprint": prints[chosen].view(np.int64),
                "checksum": np.array([hash_of(runs.phrase(k, length)) for k in begin.tolist()], np.uint64).view(np.int64),
                "occurrences": np.concatenate([times, np.ones(len(other), np.int64)]),
                "first": begin, "last": begin + length - 1})

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells, held = frequent.value, []
        for batch in batches:
            for language, rows, block in _blocks(batch):
                runs = Runs(block, language)
                if not len(runs.starts):
                    continue
                offsets = np.cumsum([1] + [len(text) + 1 for text in block])
                for found in found_in(runs, cells):
                    start, end = runs.starts[found["first"]], runs.ends[found["last"]]
                    row = np.searchsorted(offsets, start, "right") - 1
                    held.append(found.drop(columns=["first", "last"]).assign(
                        lang=language, doc_id=rows["doc_id"].to_numpy()[row], text_key=rows["text_key"].to_numpy()[row],
                        start=start - offsets[row], length=end - start))
                    if sum(map(len, held)) > HELD_RUNS:
                        held = [_added_up(held)]
                        if len(held[0]) > HELD_RUNS // 2:  # few runs repeat
                            yield from _in_slices(held.pop())
        if held:
            yield from _in_slices(_added_up(held))

    return texts.mapInPandas(emit, RUN_SCHEMA)


def count_runs(texts: DataFrame, min_count: int, kept_bits: int = 64) -> DataFrame:
    """Runs of words that occur ``min_count`` times or more in their language, each with a pointer to one occurrence.

    ``texts`` has ``lang``, ``doc_id``, ``text_key`` and ``text``. All words of a language are counted in a row with
    no fingerprint and ``words`` 0. ``kept_bits`` shortens fingerprints.
    """
    pointer = [F.first(name).alias(name) for name in POINTER]
    return runs_by_task(texts, min_count, kept_bits).groupBy(*RUN).agg(F.sum("occurrences").alias("occurrences"), *pointer).where(
        (F.col("occurrences") >= min_count) | (F.col("words") == 0))


def read_phrases(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``f`` (occurrences) of ``runs``, read where their pointers point."""
    pointers = runs.where("words > 0").groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("lang", "words", "occurrences", "start", "length")).alias("runs"))
    at = lambda run: F.substring(F.col("text").cast("binary"), run["start"] + 1, run["length"]).cast("string")
    lower = lambda text: F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = texts.select("doc_id", "text_key", "text").join(pointers, ["doc_id", "text_key"]).select(
        F.explode(F.transform("runs", lambda run: F.struct(
            run["lang"].alias("lang"), F.regexp_replace(lower(at(run)), "[ \t]+", " ").alias("phrase"),
            run["words"].alias("words"), run["occurrences"].alias("f")))).alias("run")).select("run.*")
    return found.dropDuplicates(["lang", "phrase"])  # a pointer names all rows that repeat its document


def _joined(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def association(whole: Column, total: Column, left: Column, right: Column) -> Column:
    """How many thousandths of the number expected by chance a phrase occurs, rounded down; exact for any counts."""
    exact = lambda count: count.cast("decimal(19,0)")
    return F.call_function("div", F.lit(1000) * exact(whole) * exact(total), exact(left) * exact(right))


def score_phrases(phrases: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of every language by their weakest cut.

    ``phrases`` has ``lang``, ``phrase``, ``words`` and ``f`` for all frequent runs, ``totals`` the number ``n`` of words
    per ``lang``. A phrase that never stands outside a longer one is left out.
    """
    split = F.split("phrase", " ")
    candidates = phrases.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"), split.alias("split"))
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
            k.alias("k"), _joined(F.col("split"), F.lit(1), k).alias("left"),
            _joined(F.col("split"), k + 1, F.col("words") - k).alias("right")))).alias("cut")).select("lang", "phrase", "a", "cut.*")
    part = lambda name, f: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    score = association(F.col("a"), F.col("n"), F.col("l"), F.col("r"))
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = candidates.where("words > 2").select("lang", "a", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1), lambda length: F.transform(
            F.sequence(F.lit(1), F.col("words") - length + 1), lambda start: _joined(F.col("split"), start, length))))).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    free = weakest.join(inner, ["lang", "phrase"], "left").where("within IS NULL OR within < a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, folder: str, min_count: int = 100, top: int = 2_000, kept_bits: int = 64) -> DataFrame:
    """The strongest phrases of two to five words per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``docs`` has ``doc_id``, ``lang`` and ``text``. Words are separated by spaces and tabs, A to Z count in lower case,
    and no phrase crosses a punctuation mark or a line end. ``a`` occurrences are compared with those expected from
    the phrase's parts ``l`` and ``r`` among ``n`` words. Documents without a language count as ``und``; null
    and empty texts have no words; repeated rows count each time. A language without frequent phrases has no rows.
    ``folder`` is a new folder in shared storage.
    """
    texts = docs.select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
        F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    runs = materialize(count_runs(texts, min_count, kept_bits), f"{folder}/runs")
    phrases = materialize(read_phrases(runs, texts), f"{folder}/phrases")
    totals = runs.where("words = 0").groupBy("lang").agg(F.sum("occurrences").alias("n"))
    return score_phrases(phrases, totals, top)


def mine_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"), run_folder(spark, "collocations"))
