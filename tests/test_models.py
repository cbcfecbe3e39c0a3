"""Classifier families, scoring and search on small made-up corpora.

The reviews below are invented for the tests: each class uses its own
words, so every model family should separate the training rows.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.ml.linalg import Vectors

from tonecast.plans import sentiment
from tonecast.sources import tables

POSITIVE_WORDS = ["like", "love", "great", "wonderful", "superb", "delight", "charming", "brilliant"]
NEGATIVE_WORDS = ["bad", "awful", "terrible", "boring", "worst", "dull", "clumsy", "tedious"]
STOP_WORDS = ["i", "it", "is", "so", "this", "the", "a"]


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    rng = random.Random(5)
    rows = []
    t0 = dt.datetime(2024, 1, 1)
    for i in range(60):
        positive = i % 2 == 0
        pool = POSITIVE_WORDS if positive else NEGATIVE_WORDS
        words = rng.sample(pool, 4) + ["movie", "the"]
        rng.shuffle(words)
        rows.append((1000 + i, 77, " ".join(words).capitalize() + ".", "positive" if positive else "negative",
                     "en", t0, t0 + dt.timedelta(hours=i)))
    folder = str(tmp_path_factory.mktemp("labelled"))
    spark.createDataFrame(rows, tables.REVIEWS_SCHEMA).write.parquet(tables.table_path(folder, "reviews"))
    stops = [(w, "english") for w in STOP_WORDS] + [("<br />", "markup"), ("amp", "markup")]
    spark.createDataFrame(stops, tables.STOP_TERMS_SCHEMA).write.parquet(tables.table_path(folder, "stop_terms"))
    requests = [(1, "I like this movie", None, t0), (2, "It is so bad", "en", t0), (3, None, None, t0),
                (2, "It is so bad", "en", t0)]
    spark.createDataFrame(requests, tables.SCORE_REQUESTS_SCHEMA).write.parquet(
        tables.table_path(folder, "score_requests"))
    return folder


def training_accuracy(model, frame):
    return sentiment.accuracy_of(model.transform(frame))


def test_every_family_separates_the_training_rows(spark, fixture_dir):
    run = sentiment.fit_run(spark, fixture_dir, "count_idf")
    train = run.features_model.transform(run.train)
    for name, make in sentiment.COMPARED_MODELS:
        acc = training_accuracy(make().fit(train), train)
        assert acc >= (0.9 if name == "random_forest" else 1.0), name


def test_smoke_sentences_through_the_whole_model(spark, fixture_dir):
    for mode in ("count_idf", "hash_idf"):
        run = sentiment.fit_run(spark, fixture_dir, mode)
        smoke = spark.createDataFrame([("I like this movie",), ("It is so bad",)], "review string")
        assert [r.prediction for r in run.model.transform(smoke).collect()] == [1.0, 0.0]


def test_new_texts_are_scored_once_each(spark, fixture_dir):
    rows = {r.request_id: r for r in sentiment.score_new_texts(spark, fixture_dir).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert all(r.prediction in (0.0, 1.0) for r in rows.values())
    assert all(r.predicted_sentiment == ("positive" if r.prediction == 1.0 else "negative") for r in rows.values())


def test_logistic_probabilities_follow_the_coefficients(spark, fixture_dir):
    run = sentiment.fit_run(spark, fixture_dir, "count_idf")
    scored = run.classifier.transform(run.features_model.transform(run.prepared)).collect()
    w = run.classifier.coefficients.toArray()
    b = run.classifier.intercept
    for r in scored:
        p = 1.0 / (1.0 + np.exp(-(r.features.toArray() @ w + b)))
        assert abs(p - r.probability[1]) < 1e-9
        assert r.prediction == (1.0 if p > 0.5 else 0.0)


def test_test_rows_and_labels(spark, fixture_dir):
    run = sentiment.fit_run(spark, fixture_dir, "word2vec")
    preds = run.predictions.collect()
    ids = {r.review_id for r in run.test.collect()}
    assert {r.review_id for r in preds} == ids
    assert all(r.label in (0.0, 1.0) and r.prediction in (0.0, 1.0) for r in preds)


def test_confusion_matrix_laws(spark, fixture_dir):
    run = sentiment.fit_run(spark, fixture_dir, "count_idf")
    rows = sentiment.confusion_matrix(run.predictions).collect()
    n = run.predictions.count()
    assert sum(r.test_rows for r in rows) == n and sum(r.predicted_rows for r in rows) == n
    assert abs(sum(r.correct_rows for r in rows) / n - run.accuracy) < 1e-12


def test_saved_model_scores_identically(spark, fixture_dir):
    rows = sentiment.persist_sentiment_model(spark, fixture_dir).collect()
    assert rows and all(r.prediction_fitted == r.prediction_loaded for r in rows)


def test_boosted_trees_reject_three_classes(spark):
    df = spark.createDataFrame([(Vectors.dense([float(i)]), float(i % 3)) for i in range(9)], ["features", "label"])
    with pytest.raises(Exception):
        GBTClassifier().fit(df)


def test_min_weight_fraction_must_stay_below_half(spark):
    df = spark.createDataFrame([(Vectors.dense([float(i)]), float(i % 2)) for i in range(8)], ["features", "label"])
    with pytest.raises(Exception):
        DecisionTreeClassifier(minWeightFractionPerNode=0.5).fit(df)
    DecisionTreeClassifier(minWeightFractionPerNode=0.49).fit(df)


def test_each_tree_is_scored_on_its_own_predictions(spark):
    rows = [(Vectors.dense([float(a), float(b)]), float(a and b)) for a in (0, 1) for b in (0, 1) for _ in range(5)]
    df = spark.createDataFrame(rows, ["features", "label"])
    shallow = sentiment.decision_tree(max_depth=1).fit(df)
    deep = sentiment.decision_tree(max_depth=2).fit(df)
    assert training_accuracy(deep, df) == 1.0
    assert training_accuracy(shallow, df) < 1.0




def test_a_changed_table_changes_the_run(spark, fixture_dir, tmp_path):
    folder = str(tmp_path / "changing")
    for part in (20, 60):
        for name in ("reviews", "stop_terms"):
            table = spark.read.parquet(tables.table_path(fixture_dir, name))
            table = table.where(f"review_id < {1000 + part}") if name == "reviews" else table
            table.write.mode("overwrite").parquet(tables.table_path(folder, name))
        assert sentiment.prepare_run(spark, folder, "changing").prepared.count() == part


def test_network_has_a_thousand_inputs_on_a_small_vocabulary(spark, fixture_dir, monkeypatch):
    layers = []
    fit = sentiment.MultilayerPerceptronClassifier.fit

    def fit_and_note(self, *args):
        layers.append(self.getLayers())
        return fit(self, *args)

    monkeypatch.setattr(sentiment.MultilayerPerceptronClassifier, "fit", fit_and_note)
    rows = sentiment.train_mlp_classifier(spark, fixture_dir, max_iter=3).collect()
    assert layers == [[1000, 512, 512, 2]] and rows


def test_backtest_learns_only_from_what_was_known(spark, fixture_dir, tmp_path):
    # Made up: 40 reviews of 2022 and 20 of 2023. One of 2022 arrived in 2023, and one was
    # revised then to a blank text, so it counts for training but not as a current review.
    folder = str(tmp_path / "years")
    reviews = spark.read.parquet(tables.table_path(fixture_dir, "reviews")).collect()
    rows = []
    for i, r in enumerate(reviews):
        posted = dt.datetime(2022 if i < 40 else 2023, 6, 1)
        rows.append((*r[:5], posted, posted if i else dt.datetime(2023, 2, 1)))
    rows.append((reviews[1].review_id, 77, " ", "positive", "en", dt.datetime(2022, 6, 1), dt.datetime(2023, 3, 1)))
    spark.createDataFrame(rows, tables.REVIEWS_SCHEMA).write.parquet(tables.table_path(folder, "reviews"))
    spark.read.parquet(tables.table_path(fixture_dir, "stop_terms")).write.parquet(
        tables.table_path(folder, "stop_terms"))
    result = [tuple(r) for r in sentiment.backtest_sentiment_by_year(spark, folder).collect()]
    assert [row[:3] for row in result] == [(2023, 39, 20)]


def test_requests_are_judged_by_their_latest_label(spark):
    at = lambda hour: dt.datetime(2024, 5, 1, hour)
    scored = spark.createDataFrame([(i, 1.0, "positive") for i in range(1, 7)],
                                   "request_id long, prediction double, predicted_sentiment string")
    requests = spark.createDataFrame(
        [(1, "a", "en", at(1)), (1, "a", "en", at(1)), (2, "b", None, at(1)), (3, "c", None, at(1)),
         (4, "d", "fr", at(1)), (5, "e", "en", at(1)), (6, "f", "en", at(1))], tables.SCORE_REQUESTS_SCHEMA)
    labels = spark.createDataFrame(
        [(1, "negative", at(2)), (1, "positive\t", at(3)), (1, "positive\t", at(3)), (2, "NEGATIVE", at(2)),
         (3, " Positive", at(2)), (4, "positive", at(2)), (4, "unclear", at(3)), (5, None, at(4)),
         (99, "positive", at(2))], tables.REQUEST_LABELS_SCHEMA)
    rows = {tuple(r) for r in sentiment.accuracy_by_language(scored, requests, labels).collect()}
    assert rows == {("en", 1, 1, 1, 1.0), (None, 2, 1, 1, 0.5)}


def test_uploads_train_a_model_without_cleaning(spark, tmp_path):
    folder = str(tmp_path / "uploads")
    # Made-up uploads: the second repeats the first, and one record has an unknown label.
    lines = [f"{'GREAT fun' if i % 2 else 'awful, dull'!r} {i},{'positive' if i % 2 else 'negative'}"
             .replace("awful, dull", "awful dull") for i in range(60)]
    body = "\n".join(["review,sentiment", *lines, "odd,neutral"])
    at = dt.datetime(2024, 5, 1)
    feeds = [(1, "a.csv", "csv", at, body), (2, "a.csv", "csv", at + dt.timedelta(days=1), body)]
    spark.createDataFrame(feeds, tables.FEED_FILES_SCHEMA).write.parquet(tables.table_path(folder, "feed_files"))
    rows = sentiment.train_score_uploads(spark, folder).collect()
    assert 5 <= len(rows) <= 35
    assert {r.file_id for r in rows} == {1} and len({r.record_no for r in rows}) == len(rows)
    assert all(r.label == float(r.record_no % 2 == 0) for r in rows)


def test_uncleaned_tokens_keep_punctuation_and_lose_markup(spark):
    cleaner = sentiment.ReviewCleaner(cleaning=False, markupWords=["amp"])
    texts = spark.createDataFrame([("The <b>Film</b> AMP  it's",), (None,)], "review string")
    assert [r.tokens for r in cleaner.transform(texts).collect()] == [["the", "<b>film</b>", "", "it's"], [""]]


@pytest.fixture(scope="module")
def folds(spark):
    rng = random.Random(8)
    rows = [(i, Vectors.dense([rng.random(), rng.random()]), float(rng.random() < 0.5), i % 3) for i in range(90)]
    return spark.createDataFrame(rows, ["review_id", "features", "label", "fold"]).coalesce(1)
