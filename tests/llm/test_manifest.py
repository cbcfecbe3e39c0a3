"""Manifests against a tree built one document at a time."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tonecast.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place long"


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    return _digest("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:5]))


def _climb(nodes):
    """The top and, per node, its siblings on the way up."""
    siblings = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for node, place in enumerate(places):
            siblings[node] += [nodes[k] for k in range(place // 2 * 2, min(place // 2 * 2 + 2, len(nodes))) if k != place]
            places[node] = place // 2
        nodes = [_digest("".join(nodes[k:k + 2])) for k in range(0, len(nodes), 2)]
    return (nodes or [None])[0], siblings


def _expected(rows):
    langs = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        leaves = sorted(((row[0] is not None, row[0] or 0), _leaf(row), row[0]) for row in rows if row[2] == lang)
        trees[lang] = leaves, *_climb([leaf for _, leaf, _ in leaves])
    root, above = _climb([top for _, top, _ in trees.values()])
    return sorted(
        (str(doc_id), leaf, top, root, _digest("".join([*own, *others])))
        for (leaves, top, siblings), others in zip(trees.values(), above, strict=True)
        for (_, leaf, doc_id), own in zip(leaves, siblings, strict=True))


# Made up for the test: nulls anywhere, repeated ids and rows, negative and far apart ids, one very long text.
ODD = [
    (7, "a", None, 3, "x"), (None, None, None, None, None), (None, "a", "en", 3, "y"), (7, "a", "en", 3, "x"), (7, "a", "en", 3, "x"),
    (7, "b", "en", 3, "x"), (-5, "a", "en", 3, "é"), (1 << 62, "a", "en", 3, ""), (63, "a", "zz", 3, "x" * 200_000), (1, "a", "", 3, "*")]
MANY = [(i * 3, "site", "en" if i % 5 else "é", i, f"text {i}") for i in range(1500)]


@pytest.mark.parametrize("rows", [ODD, MANY, MANY[:1], MANY[:256], []])
def test_manifest_matches_a_plain_tree(spark, folder, rows):
    docs = spark.createDataFrame([(*row, 0) for row in rows], SCHEMA)
    found = manifest.build_manifest(docs, folder).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == _expected(rows)
    assert all(r.verified and manifest.fold(r.leaf, r.steps) == r.root for r in found)


def test_changed_documents_fail_the_proof(spark, folder):
    docs = spark.createDataFrame([(*row, 0) for row in MANY], SCHEMA)
    changed = manifest.leaf_digest(n_chars=F.when(F.col("doc_id") % 2 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    found = manifest.build_manifest(docs, folder, changed).collect()
    assert {r.doc_id for r in found if not r.verified} == {row[0] for row in MANY if row[0] % 2 == 0}
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_every_proof_is_followed_to_its_end(spark, folder, monkeypatch):
    monkeypatch.setattr(manifest, "fold", lambda leaf, steps: f"{leaf} after {len(steps)} steps")
    docs = spark.createDataFrame([(*row, 0) for row in MANY[:20]], SCHEMA)
    found = manifest.build_manifest(docs, folder).collect()
    assert all(r.folded_root == f"{r.leaf} after {len(r.steps)} steps" and not r.verified for r in found)
