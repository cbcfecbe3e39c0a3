"""The command-line runner."""

from __future__ import annotations

import os

import pandas as pd

from tonecast import cli


def test_every_listed_job_is_a_function():
    registry = cli.jobs()
    assert len(registry) >= 60
    assert all(callable(fn) for fn in registry.values())


def test_run_writes_the_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    assert cli.main(["run", "sentiment_class_counts", "--tables", sf0001, "--output", out]) == 0
    written = pd.read_parquet(out)
    raw = pd.read_parquet(os.path.join(sf0001, "reviews.parquet"))
    assert written["rows"].sum() == len(raw)


def test_train_on_a_delimited_file(spark, tmp_path):
    # Made-up texts in a tab-separated file with column names of its own.
    rows = [(i, "great fun" if i % 2 else "awful, dull", "positive" if i % 2 else "negative") for i in range(80)]
    source, out = str(tmp_path / "texts.tsv"), str(tmp_path / "out")
    pd.DataFrame(rows, columns=["number", "body", "tone"]).to_csv(source, sep="\t", index=False)
    assert cli.main(["train", source, "--sep", "\t", "--id", "number", "--text", "body", "--label", "tone",
                     "--features", "count_idf", "--output", out]) == 0
    scored = pd.read_parquet(f"{out}/predictions")
    assert 5 <= len(scored) <= 45
    assert (scored["prediction"] == scored["label"]).all() and (scored["label"] == scored["review_id"] % 2).all()
