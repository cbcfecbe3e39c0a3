"""Term statistics against brute-force Python over the same corpus.

The corpus is rebuilt here without Spark: current versions picked with
pandas, text cleaned by a separate regex implementation of the chain.
"""

from __future__ import annotations

import functools
import math
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import HashingTF

from tonecast.functions.porter import stem
from tonecast.plans import cleaning, profiles, terms, vectors

WS = "[ \t\n\r\x0b\x0c]"


def python_clean(text: str, english: set[str]) -> str:
    t = text.lower()
    t = re.sub(r"<[^>]+>", "", t)
    t = re.sub(r"[!-/:-@\[-`{-~]+", " ", t)
    t = re.sub(WS + "+", " ", t)
    t = re.sub(r"[0-9]+", "", t)
    words = [w for w in re.split(WS + "+", t) if w and w not in english]
    words = [w for w in words if len(w) >= 3]
    return " ".join(stem(w) for w in words)


@pytest.fixture(scope="module")
def corpus(sf001):
    reviews = pd.read_parquet(os.path.join(sf001, "reviews.parquet"))
    stops = pd.read_parquet(os.path.join(sf001, "stop_terms.parquet"))
    english = set(stops.loc[stops.list_name == "english", "term"])
    markup = set(stops.loc[stops.list_name == "markup", "term"])
    current = reviews.sort_values("ingested_at").groupby("review_id").tail(1)
    current = current[current.review.notna()]
    tokens = {
        r.review_id: [w for w in python_clean(r.review, english).split(" ") if w and w not in markup]
        for r in current.itertuples()
    }
    return {"tokens": tokens, "current": current, "english": english, "reviews": reviews}


def test_clean_reviews_matches_python_chain(spark, sf001, corpus):
    got = {(r.review_id, r.ingested_at): r.clean_text for r in cleaning.clean_reviews(spark, sf001).collect()}
    versions = corpus["reviews"].drop_duplicates(["review_id", "ingested_at"])
    assert len(got) == len(versions)
    for r in versions.itertuples():
        expected = None if r.review is None else python_clean(r.review, corpus["english"])
        assert got[(r.review_id, r.ingested_at.to_pydatetime())] == expected


def test_vocabulary_counts_and_index(spark, sf001, corpus):
    rows = terms.build_vocabulary(spark, sf001).collect()
    df, tf = Counter(), Counter()
    for toks in corpus["tokens"].values():
        tf.update(toks)
        df.update(set(toks))
    assert {r.term: (r.doc_freq, r.term_freq) for r in rows} == {t: (df[t], tf[t]) for t in tf}
    ordered = sorted(rows, key=lambda r: r.term_index)
    assert [r.term_index for r in ordered] == list(range(len(rows)))
    assert all(a.term_freq >= b.term_freq for a, b in zip(ordered, ordered[1:]))


def test_idf_and_tfidf(spark, sf001, corpus):
    n = len(corpus["tokens"])
    df = Counter()
    for toks in corpus["tokens"].values():
        df.update(set(toks))
    idf = {r.term: r.idf for r in terms.idf_weights(spark, sf001).collect()}
    assert idf.keys() == df.keys()
    for t, d in df.items():
        assert math.isclose(idf[t], math.log((n + 1) / (d + 1)), rel_tol=1e-12, abs_tol=1e-12)
    got = {(r.review_id, r.term): (r.tf, r.tfidf) for r in terms.tfidf_review_terms(spark, sf001).collect()}
    expected = {}
    for rid, toks in corpus["tokens"].items():
        for t, c in Counter(toks).items():
            expected[(rid, t)] = (c, c * math.log((n + 1) / (df[t] + 1)))
    assert got.keys() == expected.keys()
    for k, (c, w) in expected.items():
        assert got[k][0] == c and math.isclose(got[k][1], w, rel_tol=1e-9, abs_tol=1e-12)


def test_hashed_counts_and_weights(spark, sf001, corpus):
    n = len(corpus["tokens"])
    term_bucket = functools.cache(HashingTF(numFeatures=1 << 18).indexOf)
    expected = Counter()
    for rid, toks in corpus["tokens"].items():
        for t in toks:
            expected[(rid, term_bucket(t))] += 1
    got = {(r.review_id, r.bucket): r.tf for r in terms.hash_review_terms(spark, sf001).collect()}
    assert got == dict(expected)
    bucket_df = Counter(b for (_, b) in expected)
    weighted = terms.hashed_tfidf_review_terms(spark, sf001).collect()
    for r in weighted:
        assert math.isclose(r.tfidf, r.tf * math.log((n + 1) / (bucket_df[r.bucket] + 1)), rel_tol=1e-9, abs_tol=1e-12)


def test_top_terms_by_sentiment(spark, sf001, corpus):
    current = corpus["current"].set_index("review_id")
    per_class = {"positive": Counter(), "negative": Counter()}
    for rid, toks in corpus["tokens"].items():
        s = current.loc[rid, "sentiment"]
        label = None if s is None else s.strip(" \t\n\r\x0b\x0c").lower()
        if label in per_class:
            per_class[label].update(set(toks))
    got = terms.top_terms_by_sentiment(spark, sf001).collect()
    for label, counts in per_class.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:25]
        mine = sorted((r for r in got if r.sentiment == label), key=lambda r: r.rank)
        assert [(r.term, r.doc_freq) for r in mine] == ranked
        assert [r.rank for r in mine] == list(range(1, len(ranked) + 1))


def test_embeddings_with_fixed_vectors(spark, sf001, corpus):
    tv = pd.read_parquet(os.path.join(sf001, "term_vectors.parquet"))
    vec = {r.term: np.asarray(r.vector, dtype=np.float64) for r in tv.itertuples()}
    got = {r.review_id: r for r in vectors.embed_reviews_fixed_vectors(spark, sf001).collect()}
    assert got.keys() == corpus["tokens"].keys()
    for rid, toks in corpus["tokens"].items():
        known = [vec[t] for t in toks if t in vec]
        expected = np.sum(known, axis=0) / len(toks) if known and toks else np.zeros(30)
        row = got[rid]
        assert row.tokens == len(toks) and row.known_tokens == len(known)
        assert np.allclose(row.embedding, expected, rtol=1e-9, atol=1e-12)


def test_approximate_vocabulary_size(spark, sf001, corpus):
    exact = len({t for toks in corpus["tokens"].values() for t in toks})
    row = terms.approx_distinct_terms(spark, sf001).first()
    assert abs(row.distinct_terms - exact) <= 0.02 * exact
    assert row.corpus_reviews == len(corpus["tokens"])


def test_approximate_top_terms_within_bounds(spark, sf001, corpus):
    counts = Counter(t for toks in corpus["tokens"].values() for t in toks)
    total = sum(counts.values())
    got = terms.approx_top_terms(spark, sf001).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.occurrences - counts[r.term]) <= 0.001 * total
    twentieth = sorted(counts.values(), reverse=True)[19]
    listed = {r.term for r in got}
    assert all(t in listed for t, c in counts.items() if c > twentieth + 0.002 * total)


def test_approximate_length_quantiles(spark, sf001, corpus):
    lengths = np.sort(corpus["current"].review.str.len().to_numpy())
    n = len(lengths)
    for r in profiles.approx_review_length_quantiles(spark, sf001).collect():
        rank_lo = np.searchsorted(lengths, r.chars, side="left")
        rank_hi = np.searchsorted(lengths, r.chars, side="right")
        target = r.q * n
        assert rank_lo - 0.01 * n <= target <= rank_hi + 0.01 * n


def test_distinctive_terms_count_rarity_in_movies_per_language(spark, tmp_path):
    from tonecast.plans.terms import distinctive_terms

    tokens = spark.createDataFrame(
        [(1, "en", ["film", "robot", "robot"]), (1, "en", ["film"]), (2, "en", ["film", "love"]), (3, "en", []),
         (1, None, ["film"]), (2, None, ["robot"])],
        "movie_id long, lang string, tokens array<string>")
    got = {(r.movie_id, r.lang, r["rank"]): (r.term, r.tf, r.tfidf)
           for r in distinctive_terms(tokens, str(tmp_path), k=2).collect()}
    assert got == {
        (1, "en", 1): ("robot", 2, round(2 * math.log(4 / 2), 6)),
        (1, "en", 2): ("film", 2, round(2 * math.log(4 / 3), 6)),
        (2, "en", 1): ("love", 1, round(math.log(4 / 2), 6)),
        (2, "en", 2): ("film", 1, round(math.log(4 / 3), 6)),
        (1, None, 1): ("film", 1, round(math.log(3 / 2), 6)),
        (2, None, 1): ("robot", 1, round(math.log(3 / 2), 6)),
    }


def test_unknown_share_by_month(spark):
    from tonecast.plans.terms import unknown_share_by_month

    requests = spark.createDataFrame(
        [("2024-01", ["film", "new", "new"]), ("2024-01", []), ("2024-02", []), ("2024-03", ["film"])],
        "month string, tokens array<string>")
    known = spark.createDataFrame([("film",)], "term string")
    rows = {tuple(r) for r in unknown_share_by_month(requests, known).collect()}
    assert rows == {("2024-01", 2, 1, 3, 2, 2 / 3), ("2024-02", 1, 1, 0, 0, None), ("2024-03", 1, 0, 1, 0, 0.0)}
