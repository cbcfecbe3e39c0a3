"""Exact copies, near copies and repeated passages against brute force on small tables."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from sqlcheck import mismatch

from tonecast.llm import exact_copies, near_copies, repeated_passages

RANDOM = random.Random(5)
WORDS = ["ab", "cde", "fgh", "ij", "klmno", "pq", "rst", "uvw", "xyz", "É", "\t", "\n"]


def _text(words: int) -> str:
    return " ".join(RANDOM.choice(WORDS) + str(RANDOM.randrange(300)) for _ in range(words))


BASE = _text(120)
# Made up for the test: nulls, empties, copies, edited copies, joined passages, runs of one letter.
TEXTS = [
    None, "", " ", BASE, BASE, BASE.replace("ab", "zz", 1), BASE.upper(), _text(90) + BASE[50:400] + _text(40),
    _text(3), "one two", "one two", "a" * 700, "xy" * 400 + "a" * 150, BASE[:300] + BASE[:300], _text(5000), "\x00" * 250,
]


def test_exact_copies_match_sql(spark, sf0001):
    found = exact_copies.find_exact_copies(spark, sf0001)
    assert mismatch(found, exact_copies.EXACT_COPIES_SQL, sf0001) is None


@pytest.mark.parametrize("identify", [F.xxhash64, lambda chunk: F.length(chunk).cast("long")])
def test_exact_copies_survive_colliding_identifiers(make_docs, folder, identify):
    texts = [None, "", "aaa", "bbb", "aaa", BASE, BASE, "x" * 9000, "x" * 8999 + "y"]
    rows = {r.doc_id: r for r in exact_copies.exact_copies(make_docs(texts), folder, identify).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in rows.items()} == {
        0: (1, 2, False), 1: (1, 2, True), 2: (4, 2, False), 3: (3, 1, True), 4: (4, 2, True),
        5: (6, 2, False), 6: (6, 2, True), 7: (7, 1, True), 8: (8, 1, True)}
    assert rows[0].text_sha256 == hashlib.sha256(b"").hexdigest()


def _components(texts: list[str | None]) -> list[tuple[int, int]]:
    sets = []
    for text in texts:
        words = near_copies_words(text)
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, first in enumerate(sets):
        for b, second in enumerate(sets[:a]):
            if first and second and 100 * len(first & second) >= 80 * len(first | second):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return [(len(s), root(i)) for i, s in enumerate(sets)]


def near_copies_words(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    return [word for word in lowered.split(" ") if word]


def test_near_copies_match_brute_force(make_docs, folder):
    # Edited copies of short and long texts, so that some pairs lie just above and below the threshold.
    edited = []
    for base in (BASE, _text(45), _text(30)):
        for _ in range(12):
            words = base.split(" ")
            for _ in range(RANDOM.randrange(3)):
                words[RANDOM.randrange(len(words))] = "edit"
            edited.append(" ".join(words))
    texts = TEXTS + edited
    rows = near_copies.near_copies(make_docs(texts), folder).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == _components(texts)


def test_components_of_a_long_chain(spark, folder):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in near_copies.connected_components(links, folder).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_repeated_passages_match_brute_force(make_docs, folder):
    rows = repeated_passages.remove_repeats(make_docs(TEXTS), folder).orderBy("doc_id").collect()
    seen = set()
    for row, text in zip(rows, TEXTS, strict=True):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for start in range(len(raw) - 99):
            if raw[start:start + 100] in seen:
                gone[start:start + 100] = [True] * 100
            seen.add(raw[start:start + 100])
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(raw), sum(gone), runs)
        assert bytes(row.kept) == bytes(b for b, g in zip(raw, gone, strict=True) if not g)


def test_repeated_rows_and_missing_ids_do_no_harm(make_docs, folder):
    docs = make_docs([BASE, BASE, BASE, "short", None], [1, 1, None, 2, 2])
    removed = repeated_passages.remove_repeats(docs, f"{folder}/a").collect()
    assert [r.n_removed for r in removed] == [0] * 5
    assert near_copies.near_copies(docs, f"{folder}/b").count() >= 4
    assert exact_copies.exact_copies(docs, f"{folder}/c").count() == 5


def test_empty_tables(make_docs, folder):
    docs = make_docs([])
    assert exact_copies.exact_copies(docs, f"{folder}/a").count() == 0
    assert near_copies.near_copies(docs, f"{folder}/b").count() == 0
    assert repeated_passages.remove_repeats(docs, f"{folder}/c").count() == 0


def test_tables_with_nulls_and_repeated_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no table with odd rows")
    rows = spark.read.parquet(f"{odd}/documents.parquet").count()
    assert repeated_passages.remove_repeated_passages(spark, odd).count() == rows
    assert near_copies.link_near_copies(spark, odd).count() >= rows
    assert exact_copies.find_exact_copies(spark, odd).count() == rows


def test_only_groups_without_any_possible_partner_are_left_out():
    rows = [(RANDOM.randrange(9), size := RANDOM.randrange(1, 60), RANDOM.randrange(1, size + 1)) for _ in range(300)]
    token, size, rest = np.array(rows, np.int64).T
    kept = near_copies.has_partner(token, size, rest)
    for i, (t, s, r) in enumerate(rows):
        others = [row for j, row in enumerate(rows) if j != i and row[0] == t]
        if any(near_copies.similar(min(r, other_rest), s, other) for _, other, other_rest in others):
            assert kept[i]
    assert not kept.all()
    assert not near_copies.has_partner(*np.zeros((3, 0), np.int64)).size


def test_cells_of_shingles_are_counted_in_a_byte_each():
    text = "a made up text of seven words"
    tracemalloc.start()
    counts = near_copies.cell_counts(iter([[text] * 200, [None, "", text], [text] * 100]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(counts[counts > 0].tolist()) == [255, 255, 255]
    assert near_copies.cell_counts(iter([[text, text]])).sum() == 6
    assert peak < 2 * len(counts)
