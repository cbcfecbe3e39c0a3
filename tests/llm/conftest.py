from __future__ import annotations

import uuid

import pytest

SCHEMA = "doc_id long, text string, source string, lang string, size long, token string"


@pytest.fixture
def folder(spark):
    return f"{spark.sparkContext.getCheckpointDir()}/test-{uuid.uuid4().hex}"


@pytest.fixture
def make_docs(spark):
    """A documents table from a list of texts, ids from 0, with columns whose names operators use inside."""

    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        return spark.createDataFrame(
            [(i, t, "site", None, 1, "x") for i, t in zip(ids, texts, strict=True)], SCHEMA)

    return make
