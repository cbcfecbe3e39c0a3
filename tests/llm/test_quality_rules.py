"""Measures and verdicts of the quality rules against a plain count."""

from __future__ import annotations

import random
import re

from tonecast.llm import quality_rules
from tonecast.llm.quality_rules import Threshold

PICK = random.Random(4)
PROSE = "The wind came over the hills and it was cold, so we sat by the fire with a book that nobody had read before."
# Made up for the test: nulls, empties, white space of all kinds, repeated lines and runs, symbols, one very long text.
TEXTS = [
    None, "", " \t\n\x0b\x0c\r", "one", "\n\n\n", PROSE, f"{PROSE}\n{PROSE}", "a b c d e a b c d e", "a b c d a b c d", "x " * 9, "x " * 40,
    "é ü\x85z 日本 🙂 # * $ % & | < > \x00", "same\nsame\n same\nsame\r\nother", PROSE.replace(" ", "&&& "), "x" * 300_000,
    " ".join(PICK.choice("abcd") for _ in range(600)), " ".join(str(PICK.random()) for _ in range(20_000)),
]


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs, repeated = {}, set()
    for k in range(len(words) - 4):
        runs.setdefault(tuple(words[k:k + 5]), []).append(k)
    for starts in runs.values():
        if len(starts) > 1:
            repeated.update(k + offset for k in starts for offset in range(5))
    stop = {form for word in quality_rules.STOP_WORDS for form in (word, word.capitalize())}
    return {"n_texts": 1, "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_stop_words": sum(word in stop for word in words), "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated)}


def test_measures_match_a_plain_count(make_docs):
    rows = quality_rules.judge(make_docs(TEXTS)).orderBy("doc_id").collect()
    assert [row.measures.asDict() for row in rows] == [_measures(text) for text in TEXTS]
    for row in rows:
        m = row.measures
        assert row.base_failed == (m.n_words < 10 or 100 * m.n_repeat_words > 20 * m.n_words)
        assert row.kept == (not row.broken)


def test_verdicts(make_docs):
    broken = {r.doc_id: r.broken for r in quality_rules.judge(make_docs([PROSE, PROSE.replace(" ", "&&& "), "Top page\n" * 20])).collect()}
    assert broken == {0: [], 1: ["n_symbols", "n_stop_words"], 2: ["n_repeat_words", "n_stop_words", "n_dup_lines"]}


def test_thresholds_are_a_parameter_and_bounds_are_inclusive(make_docs):
    rules = (Threshold("word_chars", "n_words", least=200, most=300),)
    rows = quality_rules.judge(make_docs(["a aa", "aa aa", "aaa aaa", "aaa aaaa"]), rules, ()).orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [False, True, True, False]


def test_no_documents(make_docs):
    assert quality_rules.judge(make_docs([])).count() == 0
