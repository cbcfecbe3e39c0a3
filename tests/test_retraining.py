"""Comparing the default model with others, and aspects of movies."""

from __future__ import annotations

import glob
import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tonecast.operators.cleaning import ReviewCleaner
from tonecast.plans import retraining, sentiment
from tonecast.storage import checkpoint_base


def test_models_per_language(spark, sf001):
    rows = retraining.train_model_per_language(spark, sf001).collect()
    by_lang = {r.lang: r for r in rows}
    assert len(by_lang) == len(rows) and None in by_lang and "en" in by_lang
    tested = sentiment.prepare_run(spark, sf001, "split_sizes")
    assert sum(r.test_reviews for r in rows) == tested.test.count()
    assert sum(r.train_reviews for r in rows) == tested.train.count()
    assert by_lang[None].own_correct is None and by_lang[None].own_is_better is None
    for r in rows:
        assert r.shared_correct <= r.test_reviews
        if r.own_correct is not None:
            assert r.own_correct <= r.test_reviews and r.own_is_better == (r.own_correct > r.shared_correct)
    assert by_lang["en"].own_correct > 0.6 * by_lang["en"].test_reviews


def test_the_better_model_is_promoted_and_saved(spark, sf001):
    saved = lambda: set(glob.glob(checkpoint_base(spark).removeprefix("file:") + "/tonecast/*/*/promoted_model"))
    before = saved()
    rows = {(r.model, r.source): r for r in retraining.retrain_and_promote_model(spark, sf001).collect()}
    assert sorted(rows) == [(m, s) for m in ("current", "retrained") for s in ("requests", "reviews")]
    total = {m: rows[m, "reviews"].correct + rows[m, "requests"].correct for m in ("current", "retrained")}
    best = "retrained" if total["retrained"] > total["current"] else "current"
    assert all(r.promoted == (r.model == best) and r.accuracy == r.correct / r.test_texts for r in rows.values())
    assert rows["current", "reviews"].test_texts == rows["retrained", "reviews"].test_texts
    assert rows["retrained", "reviews"].train_texts > rows["current", "reviews"].train_texts
    path, = saved() - before
    smoke = spark.createDataFrame([("anything",), (None,)], "review string")
    assert PipelineModel.load(path).transform(smoke).where(F.col("prediction").isin(0.0, 1.0)).count() == 2


def test_texts_kept_for_testing_are_not_learned(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "A"), (3, "b"), (4, "")], "id long, review string")
    apart = spark.createDataFrame([("a",), ("a",), ("",), (None,)], "review string")
    assert sorted(r.id for r in retraining.without_texts(rows, apart).collect()) == [2, 3]
