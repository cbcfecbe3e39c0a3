"""Benchmark items that leaked into documents, also with numbers, names or units changed.

Texts are brought to templates: a number, a capitalised word and a unit after a number
each become a typed slot. A second form keeps capitalised words, for copies in other case. Windows of consecutive template words are joined with
those of the benchmark by hash. Around each match the item is aligned with the document
word by word, so that a changed, added or missing word costs no more than itself. It is
a leak when nearly all of the item's words are there and the slots were refilled
consistently: the same value in the item always became the same value in the document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.storage import materialize, run_folder, working_folder

LEAST_COVERAGE = 0.8  # of an item's words
# Template words that must agree in a row before texts are aligned. When a fifth of at least 20 words
# are changed, some 4 in a row are still as they were, so that no such leak is missed.
WINDOW = 4
LEAST_WORDS = 8  # of an item; shorter ones can't be told from ordinary prose
SHIFT = 8  # places by which added or missing words may move the rest of an item
# Worth of two aligned words: equal ones go before slots with different values.
SAME_FORM, SAME_WORD = 8, 9

UNITS = frozenset("""
    % $ € £ km m cm mm mi ft in kg g mg lb oz l ml h hr hrs min s sec ms c f
    meter meters metre metres kilometer kilometers kilometre kilometres mile miles foot feet inch inches
    gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres
    second seconds minute minutes hour hours day days week weeks month months year years
    dollar dollars euro euros cent cents percent degree degrees""".split())

# Filter over hashes that goes to every executor: fixed in size whatever the benchmark's.
FILTER_BITS = 24

NUMBER, NAME, UNIT = (np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
IS_NUMBER, IS_CAPITAL, IS_UNIT, ENDS_SENTENCE = 1, 2, 4, 8
REMEMBERED_WORDS = 500_000


def _hash(text: str) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(text)


class Words(dict):
    """What each distinct word is: (hash of its lower-case letters, flags)."""

    def __missing__(self, word: str) -> tuple[int, int]:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        core = word.strip(".,;:!?\"'()[]") or word
        flags = ENDS_SENTENCE if word[-1] in ".!?:" else 0
        if any(map(str.isdigit, core)) and not any(map(str.isalpha, core)):
            flags |= IS_NUMBER
        elif core.lower() in UNITS:
            flags |= IS_UNIT
        elif core[0].isupper():
            flags |= IS_CAPITAL
        self[word] = found = (_hash(core.lower()), flags)
        return found


def template(text: str, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word: hash of its template form, of its form if it is no name, of the word itself, and whether it is a slot.

    A capitalised word at the start of a sentence may be a name or not, so it is no certain slot.
    """
    found = [words[word] for word in text.split()]
    own = np.array([word for word, _ in found], np.uint64)
    flags = np.array([flag for _, flag in found], np.uint8)
    before = np.concatenate([[ENDS_SENTENCE], flags[:-1]]) if len(flags) else flags
    number, name = flags & IS_NUMBER > 0, flags & IS_CAPITAL > 0
    unit = (flags & IS_UNIT > 0) & (before & IS_NUMBER > 0)
    plain = np.select([number, unit], [NUMBER, UNIT], own)
    return np.where(name, NAME, plain), plain, own, number | unit | name & (before & ENDS_SENTENCE == 0)


def window_hashes(form: np.ndarray) -> np.ndarray:
    """Hash of the template words at each place and the ``WINDOW`` - 1 after it."""
    count = max(len(form) - WINDOW + 1, 0)
    total = np.zeros(count, np.uint64)
    for offset in range(WINDOW):
        total = total * np.uint64(0x9DDFEA08EB382D69) + form[offset:offset + count]
        total ^= total >> np.uint64(29)
    return total


def _windows(texts: DataFrame, key: str, keep: np.ndarray | None = None) -> DataFrame:
    """The template windows of every text; with ``keep``, only those that pass the filter."""
    sc = texts.sparkSession.sparkContext
    words, passing = sc.broadcast(Words()), sc.broadcast(keep)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, bits = words.value, passing.value
        for batch in batches:
            rows = []
            for owner, text in zip(batch["id"], batch["text"], strict=True):
                form, plain, *_ = template(text, known)
                named, unnamed = window_hashes(form), window_hashes(plain)
                for hashes, wanted in ((named, True), (unnamed, named != unnamed)):
                    places = np.flatnonzero(wanted & (_passes(bits, hashes) if bits is not None else np.ones(len(hashes), bool)))
                    rows.extend((owner, *row) for row in zip(
                        places.tolist(), hashes[places].view(np.int64).tolist(), strict=True))
            yield pd.DataFrame(rows, columns=["id", "position", "window"])

    return _texts(texts, key).mapInPandas(cut, "id long, position long, window long")


def _texts(texts: DataFrame, key: str) -> DataFrame:
    return texts.select(F.col(key).cast("long").alias("id"), "text").where("id IS NOT NULL AND text IS NOT NULL")


def align(worth: np.ndarray) -> list[tuple[int, int]]:
    """The most valuable pairs of (item's word, shift) in the order of both texts.

    ``worth`` has a row per word of the item and a column per shift of the document's
    place against the item's; 0 means that the two words differ.
    """
    last = worth.shape[1] - 1
    best = np.zeros((len(worth) + 1, last + 2), np.int64)
    for row, gain in enumerate(worth):
        best[row + 1, :-1] = np.maximum.accumulate(np.maximum(best[row, :-1] + gain, best[row, 1:]))
    pairs, row, shift = [], len(worth), last
    while row:
        if shift and best[row, shift - 1] == best[row, shift]:
            shift -= 1
            continue
        row -= 1
        if worth[row, shift] and best[row, shift] + worth[row, shift] == best[row + 1, shift]:
            pairs.append((row, shift))
        else:
            shift = min(shift + 1, last)
    return pairs[::-1]


def _bands(starts: list[int]) -> Iterator[tuple[int, int]]:
    """Lowest and highest start of each group of nearby ones."""
    starts = sorted(starts)
    while starts:
        near = [start for start in starts if start <= starts[0] + SHIFT]
        yield near[0], near[-1]
        starts = starts[len(near):]


def compare(item: tuple[np.ndarray, ...], text: tuple[np.ndarray, ...], low: int, high: int) -> tuple[int, float, bool] | None:
    """Start, coverage and whether slots were refilled, for an item that starts near ``low`` to ``high`` in a text.

    Both are templates. None when too few words are there or slots were refilled inconsistently.
    """
    (form, _, own, slot), (text_form, _, text_own, _) = item, text
    low, high = low - SHIFT, high + SHIFT
    places = np.arange(len(form))[:, None] + np.arange(low, high + 1)
    inside = (places >= 0) & (places < len(text_form))
    places = places.clip(0, len(text_form) - 1)
    equal = text_own[places] == own[:, None]
    pairs = align(inside * np.where(equal, SAME_WORD, SAME_FORM * (text_form[places] == form[:, None])))
    if len(pairs) < LEAST_COVERAGE * len(form):
        return None
    values: dict[int, int] = {}
    others = defaultdict(list)
    for word, shift in pairs:
        value, filled = int(own[word]), int(text_own[word + low + shift])
        if not slot[word]:
            others[value].append(filled)
        elif values.setdefault(value, filled) != filled:
            return None
    # A word that starts a sentence was a name if it became the same word everywhere; else it was edited.
    edited = 0
    for value, found in others.items():
        if len({*found, values.get(value, found[0])}) == 1:
            values[value] = found[0]
        else:
            edited += sum(filled != value for filled in found)
    covered = len(pairs) - edited
    if covered < LEAST_COVERAGE * len(form):
        return None
    # A word aligned apart from the rest does not tell where the item starts.
    start = next((shift for (_, shift), (_, following) in pairwise(pairs) if shift == following), pairs[0][1])
    return start + low, covered / len(form), any(value != filled for value, filled in values.items())


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell = hashes >> np.uint64(64 - FILTER_BITS)
    return bits[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1 > 0


def _filter_of(windows: DataFrame) -> np.ndarray:
    """One bit per range of hashes: set when the benchmark has a window in it."""
    bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    cells = windows.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("cell"))
    bytes_ = cells.groupBy(F.shiftright("cell", 3).alias("byte")).agg(
        F.expr("bit_or(shiftleft(1, CAST(cell % 8 AS INT)))").alias("bits"))
    for row in bytes_.toLocalIterator():
        bits[row["byte"]] = row["bits"]
    return bits


def find_leaks(docs: DataFrame, benchmark: DataFrame, folder: str) -> DataFrame:
    """One row per document and leaked item: ``doc_id``, ``item_id``, ``position`` (word), ``coverage``, ``refilled``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; rows
    with a null id or text match nothing. ``refilled`` tells whether any slot holds
    another value than in the item. Of several places in one document the best is given.
    Items of fewer than ``LEAST_WORDS`` words match nothing. ``folder`` is a new folder in shared storage.
    """
    benchmark = benchmark.where(F.size(F.filter(F.split("text", r"\s+"), lambda word: word != "")) >= LEAST_WORDS)
    items = materialize(_windows(benchmark, "item_id").distinct(), f"{folder}/items")
    found = _windows(docs, "doc_id", _filter_of(items)).select(
        F.col("id").alias("doc_id"), F.col("position").alias("at"), "window")
    candidates = found.join(items, "window").groupBy("doc_id", "id").agg(
        F.collect_set(F.col("at") - F.col("position")).alias("starts"))
    candidates = candidates.join(_texts(benchmark, "item_id").distinct(), "id").groupBy("doc_id").agg(
        F.collect_list(F.struct("id", "text", "starts")).alias("items"))
    words = docs.sparkSession.sparkContext.broadcast(Words())

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = words.value
        for batch in batches:
            rows = []
            for doc_id, text, ids, texts, starts in batch.itertuples(index=False):
                document = template(text, known)
                for item_id, item, places in zip(ids, texts, starts, strict=True):
                    form = template(item, known)
                    for low, high in _bands(places.tolist()):
                        if leak := compare(form, document, low, high):
                            rows.append((doc_id, item_id, *leak))
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "position", "coverage", "refilled"])

    leaks = _texts(docs, "doc_id").withColumnRenamed("id", "doc_id").join(candidates, "doc_id").select(
        "doc_id", "text", "items.id", F.col("items.text").alias("texts"), "items.starts",
    ).mapInPandas(check, "doc_id long, item_id long, position long, coverage double, refilled boolean")
    return (
        leaks.groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("coverage", ~F.col("refilled"), (-F.col("position")).alias("before"), "refilled")).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.before")).alias("position"), "best.coverage", "best.refilled")
    )


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, and the item."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"),
                      run_folder(spark, "leaks"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The rows of ``docs`` without benchmark items."""
    with working_folder(spark, "leaks") as folder:
        leaks = find_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"), folder)
        dropped = materialize(leaks.select("doc_id").distinct(), run_folder(spark, "leaks"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
