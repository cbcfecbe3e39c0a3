"""Streaming jobs on small made-up deliveries, stopped and restarted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tonecast.sources import tables
from tonecast.streaming import reviews as review_streams

T0 = dt.datetime(2024, 3, 1, 12, 0)


def row(rid, text, sentiment, posted_days, ingested_hours):
    posted = T0 + dt.timedelta(days=posted_days)
    return (rid, 9, text, sentiment, "en", posted, posted + dt.timedelta(hours=ingested_hours))


FIRST = [
    row(1, "good film", "positive", 0, 1),
    row(2, "bad film", "negative", 0, 2),
    row(2, "bad film", "negative", 0, 2),  # re-delivered copy
    row(3, "", "positive", 1, 1),  # blank review: not counted
]
SECOND = [
    row(1, "good film, on reflection awful", "negative", 0, 500),  # revision flips the label
    row(4, "fine", " Positive ", 2, 3),
    row(2, "bad film (old)", "positive", 0, 1),  # stale version arrives late
]


def land(spark, rows, folder):
    spark.createDataFrame(rows, tables.REVIEWS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_upserts_survive_a_restart(spark, tmp_path):
    landing, target, ckpt = (str(tmp_path / n) for n in ("landing", "target", "ckpt"))
    land(spark, FIRST, landing)
    review_streams.start_review_upserts(spark, landing, target, ckpt).awaitTermination()
    land(spark, SECOND, landing)
    review_streams.start_review_upserts(spark, landing, target, ckpt).awaitTermination()
    current = {r.review_id: r for r in review_streams.current_reviews(spark, target).collect()}
    assert sorted(current) == [1, 2, 3, 4]
    assert current[1].sentiment == "negative" and current[2].review == "bad film"
    assert current[4].sentiment == " Positive "


def test_daily_counts_follow_revisions(spark, tmp_path):
    landing, target, ckpt = (str(tmp_path / n) for n in ("landing", "target", "ckpt"))
    land(spark, FIRST, landing)
    review_streams.start_daily_counts(spark, landing, target, ckpt).awaitTermination()
    first = {(str(r.day), r.sentiment): r.reviews for r in review_streams.daily_counts(spark, target).collect()}
    assert first == {("2024-03-01", "positive"): 1, ("2024-03-01", "negative"): 1}
    land(spark, SECOND, landing)
    review_streams.start_daily_counts(spark, landing, target, ckpt).awaitTermination()
    final = {(str(r.day), r.sentiment): r.reviews for r in review_streams.daily_counts(spark, target).collect()}
    assert final == {("2024-03-01", "negative"): 2, ("2024-03-03", "positive"): 1}


def test_scoring_is_exactly_once_across_a_restart(spark, tmp_path):
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF

    from tonecast.operators.cleaning import ReviewCleaner
    from tonecast.streaming import scoring

    # Made-up labelled sentences, enough to fit a tiny model.
    train = spark.createDataFrame(
        [("loved it, great", 1.0), ("great fun", 1.0), ("awful and dull", 0.0), ("dull, awful", 0.0)] * 3,
        "review string, label double",
    )
    model = Pipeline(stages=[
        ReviewCleaner(inputCol="review", outputCol="tokens", stopWords=["and", "it"]),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=64),
        LogisticRegression(maxIter=20),
    ]).fit(train)
    model_path = str(tmp_path / "model")
    model.write().save(model_path)

    t = dt.datetime(2024, 6, 1, 9)
    first = [(1, "great fun", None, t), (2, "awful", "en", t), (2, "awful", "en", t)]
    second = [(2, "awful", "en", t), (3, None, None, t + dt.timedelta(hours=1)),
              (4, "loved it", "en", t + dt.timedelta(hours=2))]
    landing, output, ckpt = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    for batch in (first, second):
        spark.createDataFrame(batch, tables.SCORE_REQUESTS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        scoring.start_scoring(spark, model_path, landing, output, ckpt).awaitTermination()
    # Made up: a request three days behind the others, and a copy of it later still.
    for late in ([(5, "dull", None, t - dt.timedelta(days=3))], [(5, "dull", None, t - dt.timedelta(days=3))]):
        spark.createDataFrame(late, tables.SCORE_REQUESTS_SCHEMA).write.mode("append").parquet(landing)
        scoring.start_scoring(spark, model_path, landing, output, ckpt).awaitTermination()
    # Each request stands in the output of the batch that first saw it, and in no other.
    per_batch = spark.read.parquet(output).groupBy("batch").agg(F.sort_array(F.collect_list("request_id")).alias("ids"))
    assert [r.ids for r in per_batch.orderBy("batch").collect()] == [[1, 2], [3, 4], [5]]
    rows = scoring.scored_requests(spark, output).collect()
    assert sorted(r.request_id for r in rows) == [1, 2, 3, 4, 5]
    loaded = PipelineModel.load(model_path)
    direct = {r.request_id: r.prediction for r in loaded.transform(
        spark.createDataFrame([(1, "great fun"), (2, "awful"), (3, ""), (4, "loved it"), (5, "dull")],
                              "request_id long, review string")).collect()}
    assert {r.request_id: r.prediction for r in rows} == direct
