"""Properties of whole jobs on the test tables."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from sqlcheck import duckdb_rows
from tonecast.plans import common, ingest, profiles, sentiment, terms, vectors


def test_word_vectors_cover_exactly_the_repeated_terms(spark, sf001):
    learned = {r.term: r.vector for r in vectors.train_word_vectors(spark, sf001).collect()}
    repeated = {r.term for r in terms.build_vocabulary(spark, sf001).where("term_freq >= 2").collect()}
    assert set(learned) == repeated
    assert all(len(v) == 30 and all(math.isfinite(x) for x in v) for v in learned.values())


def test_ingested_rows_match_the_report(spark, sf001):
    good = ingest.ingest_feed_files(spark, sf001)
    report = ingest.feed_file_validation_report(spark, sf001)
    expected = report.where(~F.col("is_repeat")).agg(F.sum("good_records")).first()[0]
    assert good.count() == expected
    repeats = {r.file_id for r in report.where("is_repeat").collect()}
    assert not repeats & {r.file_id for r in good.select("file_id").distinct().collect()}
    assert good.where(~F.col("sentiment").isin("positive", "negative")).count() == 0


def test_every_current_non_blank_review_is_scored_once(spark, sf001):
    got = {r.movie_id: r.reviews_scored for r in sentiment.movie_predicted_sentiment(spark, sf001).collect()}
    _, rows = duckdb_rows(
        f"SELECT movie_id, count(*) FROM ({common.SQL_CURRENT_REVIEWS}) "
        f"WHERE review IS NOT NULL AND regexp_replace(review, '{common.SQL_WS}', '', 'g') <> '' GROUP BY movie_id",
        sf001,
    )
    assert got == dict(rows)


def test_scoring_is_row_wise(spark, sf001):
    run = sentiment.fit_run(spark, sf001, "word2vec")
    requests = spark.read.parquet(os.path.join(sf001, "score_requests.parquet")).dropDuplicates(["request_id"])
    full = {r.request_id: r.prediction for r in sentiment.score_texts(run.model, requests).collect()}
    some = requests.where(F.col("lang_hint") == "en")
    alone = {r.request_id: r.prediction for r in sentiment.score_texts(run.model, some).collect()}
    assert alone and all(full[k] == v for k, v in alone.items())


def test_split_folds_and_sample_tolerances(spark, data_root):
    sf01 = os.path.join(data_root, "sf0.1")
    split = profiles.split_reviews_train_test(spark, sf01)
    n = split.count()
    assert n >= 10_000
    assert abs(split.where("split = 'train'").count() / n - 0.7) <= 0.01
    for row in profiles.assign_cv_folds(spark, sf01).groupBy("fold").count().collect():
        assert abs(row["count"] / n - 0.2) <= 0.01
    sample = profiles.sample_reviews_by_class(spark, sf01).groupBy("sentiment").count()
    valid = profiles.movie_sentiment_summary(spark, sf01).agg(F.sum("positive"), F.sum("negative")).first()
    sizes = {"positive": valid[0], "negative": valid[1]}
    for row in sample.collect():
        m = sizes[row.sentiment]
        assert abs(row["count"] - 0.1 * m) <= 3 * math.sqrt(m * 0.09)


def test_test_share_of_the_end_to_end_split(spark, sf001):
    run = sentiment.fit_run(spark, sf001, "word2vec")
    total = run.prepared.count()
    assert total >= 1000
    assert abs(run.test.count() / total - 0.3) <= 0.02


def test_stop_lists_are_read_together(spark, sf001):
    from tonecast.sources import tables

    lists = tables.stop_lists_by_name(spark, sf001, ["english", "markup", "absent"])
    assert lists["markup"] == ["<br />", "amp"]
    assert "the" in lists["english"] and lists["english"] == sorted(lists["english"])
    assert lists["absent"] == []
    assert lists["english"] == tables.stop_list(spark, sf001, "english")
