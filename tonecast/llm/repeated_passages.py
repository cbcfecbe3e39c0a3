"""Removes passages that already stood earlier in the corpus, to the byte.

A byte goes when a 100-byte string that covers it also starts at an earlier place.
Equal strings have the same anchor, the smallest hash of 32 bytes within them, so texts
are cut into fragments: the strings that share an anchor. Fragments meet by anchor.
Equal ones settle by their digests alone; only those that differ around the same anchor
are fetched. A Burrows-Wheeler transform over them is extended backwards breadth first:
intervals of suffixes with a common prefix grow by one byte at a time, those left with
a single suffix are dropped, and the search stops at 100 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.llm.hashing import BASE, BLOCK_BYTES, INVERSE, mix, powers
from tonecast.storage import materialize, run_folder

LEAST = 100  # bytes of a repeated string
GRAM = 32  # bytes of an anchor
REACH = LEAST - GRAM + 1  # places at which an anchor can stand in a string
# Strings whose anchor stands at similar places share even more bytes, which tells
# true repeats from short common phrases before any suffix is sorted.
BAND = 23
# Fragments whose suffixes are sorted together; groups are never split.
CHUNK_BYTES = 1 << 18

BYTES = np.random.default_rng(77).integers(0, 1 << 64, 256, np.uint64)
LOW = np.uint64(0xFFFFFFFF)


def fragments(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Per text: anchor hash, digest, first string, number of strings and place of the anchor of each fragment."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) < BLOCK_BYTES):
            size += len(texts[last])
            last += 1
        yield from _block(texts[first:last])
        first = last


def _sums(raw: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTES[raw] * powers(BASE, len(raw)), out=sums[1:])
    return sums


def _block(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    raw = np.frombuffer(b"".join(texts), np.uint8)
    none = np.zeros(0, np.int64)
    if len(raw) < LEAST:
        yield from ((none.view(np.uint64), none.view(np.uint64), none, none, none) for _ in texts)
        return
    sums, inverse = _sums(raw), powers(INVERSE, len(raw))
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(raw) - GRAM + 1])
    # The smallest gram of each string, the first of equal ones: hash above, place below.
    least = (grams & ~LOW) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(raw) - LEAST + 1], least[REACH - width:])
    anchors = (least & LOW).astype(np.int64)
    start = 0
    for text in texts:
        count = len(text) - LEAST + 1
        if count <= 0:
            yield none.view(np.uint64), none.view(np.uint64), none, none, none
        else:
            own = anchors[start:start + count]
            begin = np.concatenate([[0], np.flatnonzero(own[1:] != own[:-1]) + 1])
            strings = np.diff(np.append(begin, count))
            low, place = begin + start, own[begin]
            digest = mix((sums[low + strings + LEAST - 1] - sums[low]) * inverse[low]
                         + strings.astype(np.uint64) * BYTES[1] + (place - low).astype(np.uint64) * BYTES[2])
            yield grams[place], digest, begin, strings, place - start
        start += len(text)


def suffix_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """The rank of every suffix of ``data``, ordered by its first ``depth`` bytes at least, then by place."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.zeros(len(data), np.uint64)
    for offset in range(8):
        key = (key << np.uint64(8)) | padded[offset:offset + len(data)]
    known = 8
    while True:
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        group = np.concatenate([[0], np.cumsum(sorted_key[1:] != sorted_key[:-1])])
        rank = np.empty(len(data), np.int64)
        if known >= depth or group[-1] == len(data) - 1:
            rank[order] = np.arange(len(data))
            return rank
        rank[order] = group + 1
        after = np.concatenate([rank[known:], np.zeros(min(known, len(data)), np.int64)])
        key = (rank.astype(np.uint64) << np.uint64(32)) | after.astype(np.uint64)
        known *= 2


def repeated_strings(texts: list[bytes], least: int = LEAST) -> tuple[np.ndarray, np.ndarray]:
    """Places in the joined ``texts`` (one separator after each) of strings of ``least`` bytes that
    occur more than once, and for each place the number of its group of equal strings."""
    data = np.frombuffer(b"\x00".join(texts) + b"\x00", np.uint8)
    separator = np.zeros(len(data), bool)
    separator[np.cumsum([len(text) + 1 for text in texts]) - 1] = True
    rank = suffix_ranks(data, least)
    suffix = np.empty(len(data), np.int64)
    suffix[rank] = np.arange(len(data))

    by_rank = np.zeros(len(data), np.int64)
    # Intervals of equal prefixes, first those of length one, as suffixes in rank order.
    place = suffix[~separator[suffix]]
    interval = data[place].astype(np.int64)
    for length in range(1, least + 1):
        if length > 1:
            # Extend by the byte before: it and the interval name the new interval.
            open_ = (place > 0) & ~separator[place - 1]
            place = place[open_] - 1
            by_rank[rank[place]] = interval[open_] * 256 + data[place]
            ranks = np.flatnonzero(by_rank)
            place, interval = suffix[ranks], by_rank[ranks]
            by_rank[ranks] = 0
        if not len(place):
            break
        new = np.concatenate([[True], interval[1:] != interval[:-1]])
        alone = new & np.append(new[1:], True)
        interval = np.cumsum(new)[~alone]
        place = place[~alone]
    return place, interval


def _copies_within(rows: pd.DataFrame) -> pd.DataFrame:
    """Combines the fragments of one batch before they are sent on.

    ``rows`` follow ids and places. Fragments that stood earlier in the batch are settled:
    neighbours become one row each, with a random anchor that spreads them evenly.
    """
    copy = rows.duplicated(["anchor", "digest"]).to_numpy()
    settled = rows[copy]
    at = np.flatnonzero(copy)
    doc_id = settled["doc_id"].to_numpy()
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(doc_id) != 0)
    begin = np.flatnonzero(new)
    if len(begin):
        strings = np.add.reduceat(settled["strings"].to_numpy(), begin)
        spread = mix(settled["digest"].to_numpy().view(np.uint64)[begin] + doc_id.view(np.uint64)[begin])
        settled = settled.iloc[begin].assign(strings=strings, anchor=spread.view(np.int64))
    return pd.concat([rows[~copy].assign(open=True), settled.assign(open=False)])


def _settle(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Splits fragments that share an anchor into later copies and those that must be compared."""
    yield rows[~rows["open"]]
    rows = rows[rows["open"]].sort_values(["anchor", "digest", "doc_id", "start"], ignore_index=True)
    same = (rows["anchor"].diff() == 0) & (rows["digest"].diff() == 0)
    first = rows[["doc_id", "start"]].where(~same).ffill().astype(np.int64)
    copies = rows[same & ((rows["doc_id"] != first["doc_id"]) | (rows["start"] != first["start"]))]
    yield copies.assign(open=False)
    distinct = rows[~same]
    yield distinct[distinct["anchor"].duplicated(keep=False)]


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Later occurrences of equal strings among fragments: ``doc_id``, ``start``, ``strings``."""
    texts = rows["fragment"].tolist()
    place, group = repeated_strings(texts)
    begins = np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts])])
    owner = np.searchsorted(begins, place, "right") - 1
    found = pd.DataFrame({
        "group": group, "doc_id": rows["doc_id"].to_numpy()[owner],
        "start": rows["start"].to_numpy()[owner] + place - begins[owner], "strings": 1,
    }).sort_values(["group", "doc_id", "start"])
    return found[found["group"].duplicated()][["doc_id", "start", "strings"]]


def repeated_spans(docs: DataFrame, folder: str) -> DataFrame:
    """Where strings of ``LEAST`` bytes start that stood earlier: ``doc_id`` and ``spans`` (start, strings)."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("doc_id").drop_duplicates(["doc_id", "text"])
            found = list(fragments([text.encode("utf-8", "replace") for text in batch["text"]]))
            columns = [np.concatenate(values) for values in zip(*found, strict=True)]
            yield _copies_within(pd.DataFrame({
                "anchor": columns[0].view(np.int64), "digest": columns[1].view(np.int64),
                "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(f[0]) for f in found]),
                "start": columns[2], "strings": columns[3], "place": columns[4] - columns[2]}))

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            yield from _settle(pd.concat(parts, ignore_index=True))

    fragment = "anchor long, digest long, doc_id long, start int, strings int, place int, open boolean"
    settled = materialize(
        docs.mapInPandas(cut, fragment).repartition("anchor").mapInPandas(settle, fragment)
        .drop("digest", "anchor"), f"{folder}/settled")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, wanted in zip(batch["doc_id"], batch["text"], batch["wanted"], strict=True):
                raw = text.encode("utf-8", "replace")
                for start, strings, place in ((w["start"], w["strings"], w["place"]) for w in wanted):
                    anchor = start + place
                    # Bands of distances between a string's start and its anchor.
                    for band in range((place - strings + 1) // BAND, place // BAND + 1):
                        low = max(anchor - band * BAND - BAND + 1, start)
                        high = min(anchor - band * BAND, start + strings - 1)
                        core = raw[anchor - band * BAND:anchor - band * BAND - BAND + 1 + LEAST]
                        key = hashlib.blake2b(core, digest_size=8, salt=bytes([band])).digest()
                        rows.append((int.from_bytes(key, "little", signed=True), doc_id, low, raw[low:high + LEAST]))
            yield pd.DataFrame(rows, columns=["key", "doc_id", "start", "fragment"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        rows = rows[rows["key"].duplicated(keep=False)].drop_duplicates(["key", "doc_id", "start"])
        rows = rows.sort_values(["key", "doc_id", "start"], ignore_index=True)
        copy = rows.duplicated(["key", "fragment"])
        copies = rows[copy]
        yield copies[["doc_id", "start"]].assign(strings=copies["fragment"].str.len().astype(np.int64) - LEAST + 1)
        rows = rows[~copy]
        rows = rows[rows["key"].duplicated(keep=False)]
        # Chunks end between groups of equal keys.
        size = rows["fragment"].str.len().cumsum()
        chunk = (size.groupby(rows["key"]).transform("first") // CHUNK_BYTES) if len(rows) else size
        for _, part in rows.groupby(chunk):
            yield _compare(part)

    wanted = settled.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings", "place")).alias("wanted"))
    compared = (
        docs.join(wanted, "doc_id").mapInPandas(fetch, "key long, doc_id long, start int, fragment binary")
        .repartition("key").mapInPandas(compare, "doc_id long, start int, strings int")
    )
    later = settled.where("NOT open").select("doc_id", "start", "strings").union(compared)
    return later.groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("spans"))


def without_repeats(text: str | None, spans) -> tuple[bytes, int, int]:
    """The remaining bytes, the number of bytes removed and of runs removed."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if spans is None or not len(spans):
        return raw.tobytes(), 0, 0
    change = np.zeros(len(raw) + 1, np.int64)
    starts = np.array([span["start"] for span in spans])
    ends = starts + np.array([span["strings"] for span in spans]) + LEAST - 1
    np.add.at(change, np.minimum(starts, len(raw)), 1)
    np.add.at(change, np.minimum(ends, len(raw)), -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return raw[~gone].tobytes(), int(gone.sum()), runs


def remove_repeats(docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes), one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``. Of equal strings the one in the document with
    the smallest id stays, within a document the first. A null text is an empty one. Rows
    without an id keep all they have and take nothing from others. Ids should be unique:
    rows that repeat one count as the same document, and what goes from one goes from all.
    ``folder`` is a new folder in shared storage.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(docs.where(f"doc_id IS NOT NULL AND octet_length(text) >= {LEAST}"), folder)

    def strip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, removed in zip(batch["text"], batch["spans"], strict=True):
                kept, n_removed, n_spans = without_repeats(text, removed)
                rows.append((len(kept) + n_removed, n_removed, n_spans, kept))
            result = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            yield result.assign(doc_id=batch["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None))

    return docs.join(spans, "doc_id", "left").mapInPandas(
        strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is removed from every document, and a digest of what remains."""
    removed = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"), run_folder(spark, "repeated_passages"))
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
