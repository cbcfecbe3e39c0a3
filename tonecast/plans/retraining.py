"""Whether another model would serve better than the default one.

One job trains a model per language, the other learns afresh from every labelled source.
Both compare the candidates with the default model on texts that neither has seen.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.operators.sampling import split_column
from tonecast.operators.versions import CLASS_LABELS, current_versions, label_of
from tonecast.plans.ingest import ingest_uploads
from tonecast.plans.sentiment import (
    SPLIT_SEED,
    SentimentRun,
    current_request_labels,
    fit_feature_model,
    fit_run,
    logistic_regression,
    save_model,
)
from tonecast.sources import tables
from tonecast.storage import materialize, write_table


def fit_default_model(train: DataFrame, key: str) -> PipelineModel:
    """The default job's features and classifier, learned from ``(key, label, tokens)``."""
    features = fit_feature_model(train, "word2vec", (key,))
    return PipelineModel(stages=[features, logistic_regression().fit(features.transform(train))])


def score_per_language(run: SentimentRun, languages: DataFrame) -> DataFrame:
    """Test reviews as ``(review_id, lang, label, shared_prediction, own_prediction)``.

    ``languages`` has ``review_id`` and ``lang``. A language gets a model of its own if its
    training reviews hold both labels; elsewhere, and for a null language, the own
    prediction is null.
    """
    texts = materialize(run.prepared.join(languages, "review_id").hint("rebalance", "lang"), f"{run.folder}/by_language")
    train, test = (texts.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    both_labels = F.count_distinct("label") == len(CLASS_LABELS)
    found = train.where(F.col("lang").isNotNull()).groupBy("lang").agg(both_labels.alias("both")).where("both")
    shared = run.predictions.select("review_id", F.col("prediction").alias("shared_prediction"))
    columns = ("review_id", F.col("prediction").alias("own_prediction"))
    own = test.select("review_id", F.lit(None).cast("double").alias("own_prediction")).limit(0)
    for lang, in found.select("lang").orderBy("lang").collect():
        model = fit_default_model(train.where(F.col("lang") == lang), "review_id")
        own = own.unionByName(model.transform(test.where(F.col("lang") == lang)).select(*columns))
    scored = test.select("review_id", "lang", "label").join(shared, "review_id").join(own, "review_id", "left")
    return materialize(scored, f"{run.folder}/language_predictions")


def train_model_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right predictions of the shared and of each language's own model on that language's test reviews."""
    run = fit_run(spark, data_dir, "word2vec")
    languages = current_versions(tables.reviews(spark, data_dir).select("review_id", "ingested_at", "lang")).select(
        "review_id", "lang")
    scored = score_per_language(run, languages)
    tested = scored.groupBy("lang").agg(
        F.count(F.lit(1)).alias("test_reviews"),
        F.count_if(F.col("shared_prediction") == F.col("label")).alias("shared_correct"),
        F.sum((F.col("own_prediction") == F.col("label")).cast("long")).alias("own_correct"))
    texts = spark.read.parquet(f"{run.folder}/by_language")
    trained = texts.groupBy(F.col("lang").alias("train_lang")).agg(
        F.count_if(F.col("split") == "train").alias("train_reviews"))
    report = tested.join(trained, F.col("lang").eqNullSafe(F.col("train_lang"))).select(
        "lang", "train_reviews", "test_reviews", "shared_correct", "own_correct",
        (F.col("own_correct") > F.col("shared_correct")).alias("own_is_better"))
    return materialize(report, f"{run.folder}/language_report")


def without_texts(rows: DataFrame, kept_apart: DataFrame) -> DataFrame:
    """``rows`` whose ``review`` equals none of ``kept_apart``; digests are compared, so that no text is shuffled."""
    digest: Column = F.sha2("review", 256)
    return rows.withColumn("digest", digest).join(kept_apart.select(digest.alias("digest")), "digest", "left_anti").drop("digest")


def retrain_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default model with one learned from reviews, uploads and judged requests.

    Both score the same test reviews and test requests. The one with more right predictions
    is saved for scoring jobs in the run's folder ``promoted_model``; on a tie the current
    one stays. Texts that equal a test text are not learned from.
    """
    run = fit_run(spark, data_dir, "word2vec")
    requests = tables.score_requests(spark, data_dir).dropDuplicates(["request_id"])
    judged = materialize(
        requests.join(current_request_labels(tables.request_labels(spark, data_dir)), "request_id").select(
            F.concat(F.lit("request "), "request_id").alias("text_id"), F.coalesce("text", F.lit("")).alias("review"),
            label_of("true_sentiment").alias("label"), split_column("request_id", SPLIT_SEED).alias("split")),
        f"{run.folder}/judged_requests")
    test_requests = judged.where(F.col("split") == "test")
    reviews = current_versions(tables.reviews(spark, data_dir).select("review_id", "ingested_at", "review"))
    test_texts = reviews.join(run.test.select("review_id"), "review_id").select("review").unionByName(
        test_requests.select("review"))

    uploads = ingest_uploads(tables.feed_files(spark, data_dir), f"{run.folder}/uploads").select(
        F.concat_ws(" ", F.lit("upload"), "file_id", "record_no").alias("text_id"), "review", "label")
    added = without_texts(
        uploads.unionByName(judged.where(F.col("split") == "train").drop("split")), test_texts)
    learned = run.train.select(F.concat(F.lit("review "), "review_id").alias("text_id"), "label", "tokens").unionByName(
        added.select("text_id", "label", run.cleaner.tokens(F.col("review")).alias("tokens")))
    learned = materialize(learned.hint("rebalance"), f"{run.folder}/all_training_texts")

    models = {
        "current": (PipelineModel(stages=[run.features_model, run.classifier]), run.train.count()),
        "retrained": (fit_default_model(learned, "text_id"), learned.count()),
    }
    tests = materialize(
        run.test.select(F.lit("reviews").alias("source"), "label", "tokens").unionByName(test_requests.select(
            F.lit("requests").alias("source"), "label", run.cleaner.tokens(F.col("review")).alias("tokens"))),
        f"{run.folder}/test_texts")
    results = []
    for name, (model, train_texts) in models.items():
        right = F.count_if(F.col("prediction") == F.col("label"))
        found = model.transform(tests).groupBy("source").agg(F.count(F.lit(1)).alias("texts"), right.alias("right"))
        counts = {row.source: (row.texts, row.right) for row in found.collect()}
        results += [(name, source, train_texts, *counts.get(source, (0, 0))) for source in ("reviews", "requests")]
    total = {name: sum(row[4] for row in results if row[0] == name) for name in models}
    best = "retrained" if total["retrained"] > total["current"] else "current"
    save_model(PipelineModel(stages=[run.cleaner, *models[best][0].stages]), f"{run.folder}/promoted_model")
    report = spark.createDataFrame(
        results, "model string, source string, train_texts long, test_texts long, correct long").select(
        "*", F.when(F.col("test_texts") > 0, F.col("correct") / F.col("test_texts")).alias("accuracy"),
        (F.col("model") == best).alias("promoted"))
    return materialize(report, f"{run.folder}/model_report")


# Jobs of this module that read a tables folder (see tonecast.cli).
JOBS = ("train_model_per_language", "retrain_and_promote_model")
