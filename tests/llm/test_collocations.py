"""Phrases against a plain count of every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tonecast.llm import collocations


def _expected(rows, min_count, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                for k in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[k:k + size])] += 1
    result = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        rows = []
        for phrase, a in found.items():
            longer = (b for other, b in found.items() if len(other) > len(phrase) and any(
                other[k:k + len(phrase)] == phrase for k in range(len(other) - len(phrase) + 1)))
            if max(longer, default=0) >= a:
                continue
            score, _, l, r = min((1000 * a * totals[lang] // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                 for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


def _rows():
    # Made up for the test: chance words, set phrases, odd spacing and punctuation, nulls, one long text.
    pick = random.Random(3)
    words = ["red", "Sea", "NEW", "york", "of", "the", "é", "日本", "a" * 50]
    text = lambda n: "".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t", "  ", ". ", "\n", "\x0b"]) for _ in range(n))
    rows = [(pick.choice(["en", "de", None, "und"]), text(pick.randrange(60)) + pick.choice(["", "in the New York Sea port", "once upon A time"]))
            for _ in range(400)]
    return [*rows, ("en", None), ("en", ""), ("fr", "one text only"), ("en", text(6000)), *rows[:40]]


@pytest.mark.parametrize("kept_bits", [64, 3])
def test_collocations_match_a_plain_count(spark, folder, kept_bits):
    rows = _rows()
    ids = [None if k % 50 == 3 else k % 300 for k in range(len(rows))]  # missing and repeated ids
    docs = spark.createDataFrame([(i, *row, "x") for i, row in zip(ids, rows, strict=True)], "doc_id long, lang string, text string, phrase string")
    found = collocations.collocations(docs, folder, min_count=12, top=50, kept_bits=kept_bits).collect()
    assert len(found) > 60
    assert sorted(tuple(row) for row in found) == _expected(rows, 12, 50)


def test_the_table_of_cells_grows_with_the_corpus():
    fewest, most = collocations.CELL_BITS
    assert collocations.cells_for(0, 100) == collocations.cells_for(500_000_000, 100) == 1 << fewest
    for size in (2_000_000_000, 6_000_000_000):
        runs = size * collocations.LONGEST // 6  # words of five letters
        assert runs / collocations.cells_for(size, 100) < 50
    assert collocations.cells_for(10**15, 100) == 1 << most


def test_phrases_are_the_same_where_tasks_send_their_runs_early(spark, folder, monkeypatch):
    monkeypatch.setattr(collocations, "HELD_RUNS", 50)
    monkeypatch.setattr(collocations, "CELL_BITS", (9, 9))  # so few that every cell is frequent
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(_rows())], "doc_id long, lang string, text string")
    found = collocations.collocations(docs, folder, min_count=12, top=50).collect()
    assert sorted(tuple(row) for row in found) == _expected(_rows(), 12, 50)


def test_more_splits_of_the_input_send_no_more_runs(spark):
    cores = spark.sparkContext.defaultParallelism
    texts = spark.range(cores * 40).selectExpr("'en' lang", "id doc_id", "id text_key", "'once upon a time' text").repartition(cores * 10)
    sent = collocations.runs_by_task(texts, 12)
    assert sent.count() <= cores * 11  # ten runs and the number of words
    assert sent.where("words = 4").agg({"occurrences": "sum"}).first()[0] == cores * 40


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, l, r = 987_654_321_987, 98_765_432_109_876, 1_234_567_890_123, 2_345_678_901_234
    row = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long")
    assert row.select(collocations.association(row.a, row.n, row.l, row.r)).first()[0] == 1000 * a * n // (l * r)


def test_no_documents(spark, folder):
    assert collocations.collocations(spark.createDataFrame([], "doc_id long, lang string, text string"), folder).count() == 0
