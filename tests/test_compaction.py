"""Compaction of an upsert target: readers leave the merged batch files alone, later batches still count."""

from __future__ import annotations

import datetime as dt
import os
from urllib.parse import unquote, urlparse

from tonecast.plans.ingest import compact_batches, current_table, replaced_files, upsert_batches

COLUMNS = ["review_id", "review", "ingested_at"]
SCHEMA = "review_id long, review string, ingested_at timestamp_ntz, batch string"


def _upsert(spark, target, *rows):
    stamped = [(key, text, dt.datetime(2024, 5, day), batch) for key, text, day, batch in rows]
    upsert_batches(spark.createDataFrame(stamped, SCHEMA), target, "batch")


def _current(spark, target):
    return {r.review_id: r.review for r in current_table(spark, target, COLUMNS).collect()}


def _remove_replaced(spark, target):
    """Removes files that this test wrote, to prove that nobody reads them."""
    paths = [unquote(urlparse(row.path).path) for row in replaced_files(spark, target).collect()]
    present = [path for path in paths if os.path.exists(path)]
    for path in present:
        os.remove(path)
    return len(present)


def test_compaction_replaces_the_batches_it_merged(spark, tmp_path):
    target = str(tmp_path / "kept reviews")
    _upsert(spark, target, (1, "first", 1, "a b"), (2, "second", 1, "a b"), (1, "revised", 3, "c"))
    assert replaced_files(spark, target).count() == 0
    compact_batches(spark, target, COLUMNS)
    assert _remove_replaced(spark, target) >= 2
    assert _current(spark, target) == {1: "revised", 2: "second"}

    # A later batch, a stale row, and one more delivery of a batch that is merged already.
    _upsert(spark, target, (3, "third", 4, "d"), (1, "stale", 2, "d"), (2, "second again", 5, "a b"))
    expected = {1: "revised", 2: "second again", 3: "third"}
    assert _current(spark, target) == expected
    compact_batches(spark, target, COLUMNS)
    assert _remove_replaced(spark, target) >= 3
    assert _current(spark, target) == expected


def test_repeated_batches_change_nothing_after_a_compaction(spark, tmp_path):
    target = str(tmp_path / "target")
    rows = [(1, "first", 1, "a"), (1, "revised", 2, "b"), (2, None, 2, "b")]
    _upsert(spark, target, *rows)
    compact_batches(spark, target, COLUMNS)
    _upsert(spark, target, *rows[:1])
    assert _current(spark, target) == {1: "revised", 2: None}
