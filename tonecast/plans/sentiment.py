"""End-to-end sentiment jobs: prepare, featurize, train, score and report.

One run of a job:

1. reads the review table with its declared schema and writes the input's
   null counts and class counts;
2. keeps the current version of each review, counts the invalid ones by
   reason and drops them;
3. cleans the text, assigns the 70/30 split from the review id and writes
   ``(review_id, label, split, tokens)`` once, so cleaning never reruns;
4. fits the features (word vectors, counted vocabulary + IDF, or hashed
   counts + IDF) and the classifier on training rows only;
5. writes the test predictions, an accuracy row and the scores of two smoke
   sentences, pushed through the whole cleaning-to-classifier model.

Each job fits only what it returns: some need the prepared corpus alone, some its
features, some the whole model. Nothing is kept between jobs, so a changed table
gives changed results.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import IDF, CountVectorizer, CountVectorizerModel, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.operators.cleaning import ReviewCleaner
from tonecast.operators.sampling import split_column
from tonecast.operators.terms import DEFAULT_BUCKETS
from tonecast.operators.versions import (
    CLASS_LABELS,
    current_versions,
    is_blank,
    label_of,
    normalized_sentiment,
    with_validation,
)
from tonecast.plans.common import stop_lists
from tonecast.plans.ingest import ingest_uploads
from tonecast.plans.profiles import label_profile, reports_from_label_profile
from tonecast.plans.vectors import WORD2VEC_PARTITIONS, word2vec, word2vec_partitions
from tonecast.sources import tables
from tonecast.storage import materialize, run_folder, write_table

MODES = ("word2vec", "count_idf", "hash_idf")
SEED = 42
SPLIT_SEED = 1
# CountVectorizer keeps at most this many terms; set to the largest array
# size so that the vocabulary holds every training term.
UNBOUNDED_VOCABULARY = 2**31 - 1
SMOKE_SENTENCES = ("I like this movie", "It is so bad")


def feature_pipeline(mode: str, partitions: int = WORD2VEC_PARTITIONS) -> Pipeline:
    """Tokens in, ``features`` out, for one feature mode; word vectors are learned in ``partitions``."""
    if mode == "word2vec":
        stages = [word2vec(seed=SEED, partitions=partitions)]
    elif mode == "count_idf":
        stages = [
            CountVectorizer(inputCol="tokens", outputCol="tf", vocabSize=UNBOUNDED_VOCABULARY, minDF=1.0),
            IDF(inputCol="tf", outputCol="features"),
        ]
    elif mode == "hash_idf":
        stages = [
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=DEFAULT_BUCKETS),
            IDF(inputCol="tf", outputCol="features"),
        ]
    else:
        raise ValueError(f"unknown feature mode {mode!r}; expected one of {MODES}")
    return Pipeline(stages=stages)


def logistic_regression(max_iter: int = 100, reg: float = 0.0, elastic_net: float = 0.0) -> LogisticRegression:
    """Logistic regression with intercept and threshold 0.5."""
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg,
                              elasticNetParam=elastic_net, threshold=0.5, fitIntercept=True)


def decision_tree(max_depth: int = 5, max_bins: int = 32, impurity: str = "gini") -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth,
                                  maxBins=max_bins, impurity=impurity, seed=SEED)


def random_forest(num_trees: int = 20, max_depth: int = 5, max_bins: int = 32,
                  impurity: str = "gini") -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees,
                                  maxDepth=max_depth, maxBins=max_bins, impurity=impurity,
                                  featureSubsetStrategy="auto", seed=SEED)


def boosted_trees(max_iter: int = 20, step_size: float = 0.1, max_depth: int = 5,
                  max_bins: int = 32) -> GBTClassifier:
    """Gradient-boosted trees with logistic loss (binary labels only)."""
    return GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter, stepSize=step_size,
                         maxDepth=max_depth, maxBins=max_bins, lossType="logistic", seed=SEED)


@dataclass
class PreparedRun:
    """The cleaned, split texts of one job; ``keys`` identify a text."""

    folder: str
    keys: tuple[str, ...]
    cleaner: ReviewCleaner
    prepared: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.prepared.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.prepared.where(F.col("split") == "test")


@dataclass
class FeaturesRun(PreparedRun):
    """Prepared texts and the features fitted on the training ones."""

    features_model: PipelineModel

    def features(self) -> DataFrame:
        """Features of every prepared row, written for reuse by many fits."""
        return materialize(
            self.features_model.transform(self.prepared).select(*self.keys, "label", "split", "features"),
            f"{self.folder}/features")


@dataclass
class SentimentRun(FeaturesRun):
    """A fitted sentiment job and the tables it wrote."""

    classifier: object
    model: PipelineModel
    predictions: DataFrame
    accuracy: float


def cleaner_for(spark: SparkSession, data_dir: str) -> ReviewCleaner:
    lists = stop_lists(spark, data_dir)
    return ReviewCleaner(inputCol="review", outputCol="tokens", stopWords=lists.english,
                         markupWords=lists.markup, minLength=3, stem=True)


def write_input_reports(texts: DataFrame, folder: str) -> None:
    """Write null counts per column and rows per stored label, both from one scan."""
    profile = materialize(label_profile(texts, "sentiment"), f"{folder}/input_profile")
    nulls, classes = reports_from_label_profile(profile, "sentiment", texts.columns)
    write_table(nulls, f"{folder}/input_null_counts")
    write_table(classes, f"{folder}/input_class_counts")


def prepare_texts(texts: DataFrame, cleaner: ReviewCleaner, folder: str, keys: tuple[str, ...] = ("review_id",),
                  train_fraction: float = 0.7) -> PreparedRun:
    """Validate, split and tokenize any labelled texts.

    ``texts`` has one row per ``keys``, with a ``review`` and its ``sentiment``. Unusable
    rows are counted by reason and dropped. The rest are written once as
    ``(*keys, label, split, tokens)``; the split is a function of the keys alone.
    """
    split_key = F.col(keys[0]) if len(keys) == 1 else F.struct(*keys)
    staged = with_validation(texts).select(
        *keys,
        "reason",
        label_of(normalized_sentiment("sentiment")).alias("label"),
        split_column(split_key, SPLIT_SEED, train_fraction).alias("split"),
        cleaner.tokens(F.col("review")).alias("tokens"),
    )
    # Spark sizes the written partitions by bytes; the fits read them as they are.
    staged = materialize(staged.hint("rebalance"), f"{folder}/staged")
    write_table(
        staged.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows")),
        f"{folder}/dropped_invalid",
    )
    return PreparedRun(folder, keys, cleaner, staged.where(F.col("reason").isNull()).drop("reason"))


def accuracy_of(predictions: DataFrame) -> float:
    """Share of rows whose prediction equals the label."""
    row = predictions.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()
    return float(row.a) if row.a is not None else float("nan")


def score_and_write(model, features: DataFrame, folder: str, name: str,
                    keys: tuple[str, ...] = ("review_id",)) -> tuple[DataFrame, float]:
    """Write ``(*keys, label, prediction)`` and one accuracy row."""
    scored = model.transform(features).select(*keys, "label", "prediction")
    predictions = materialize(scored, f"{folder}/{name}_predictions")
    acc = accuracy_of(predictions)
    write_table(
        features.sparkSession.createDataFrame([(name, predictions.count(), acc)],
                                              "model string, test_rows long, accuracy double"),
        f"{folder}/{name}_accuracy",
    )
    return predictions, acc


def prepare_run(spark: SparkSession, data_dir: str, job: str) -> PreparedRun:
    """Clean and split the current reviews of ``data_dir``; no model is fitted."""
    folder = run_folder(spark, job)
    raw = tables.reviews(spark, data_dir)
    write_input_reports(raw, folder)
    current = current_versions(raw.select("review_id", "ingested_at", "review", "sentiment"))
    return prepare_texts(current, cleaner_for(spark, data_dir), folder)


def fit_feature_model(train: DataFrame, mode: str, keys: tuple[str, ...] = ("review_id",)) -> PipelineModel:
    """Fit the features of ``mode`` on tokenized rows."""
    if mode != "word2vec":
        return feature_pipeline(mode).fit(train)
    partitions = word2vec_partitions(train)
    # A fixed row order keeps the word-vector fit repeatable.
    ordered = train.repartition(partitions, *keys).sortWithinPartitions(*keys)
    return feature_pipeline(mode, partitions).fit(ordered)


def with_features(run: PreparedRun, mode: str = "word2vec") -> FeaturesRun:
    """Fit the features of ``mode`` on the training rows of ``run``."""
    return FeaturesRun(run.folder, run.keys, run.cleaner, run.prepared, fit_feature_model(run.train, mode, run.keys))


def with_classifier(run: FeaturesRun) -> SentimentRun:
    """Fit the logistic regression, write test predictions, accuracy and the smoke sentences' scores."""
    classifier = logistic_regression().fit(run.features_model.transform(run.train))
    predictions, acc = score_and_write(
        PipelineModel(stages=[run.features_model, classifier]), run.test, run.folder, "logistic_regression", run.keys
    )
    model = PipelineModel(stages=[run.cleaner, run.features_model, classifier])
    smoke = tables.literal_texts(run.prepared.sparkSession, SMOKE_SENTENCES)
    write_table(model.transform(smoke).select("review", "prediction"), f"{run.folder}/smoke_sentences")
    return SentimentRun(run.folder, run.keys, run.cleaner, run.prepared, run.features_model, classifier, model,
                        predictions, acc)


def fit_features(spark: SparkSession, data_dir: str, mode: str = "word2vec") -> FeaturesRun:
    """Prepare the reviews and fit the features of ``mode`` on the training rows."""
    return with_features(prepare_run(spark, data_dir, f"sentiment_{mode}"), mode)


def fit_run(spark: SparkSession, data_dir: str, mode: str = "word2vec") -> SentimentRun:
    """Fit the sentiment job of ``mode`` on the tables in ``data_dir`` as they are now."""
    return with_classifier(fit_features(spark, data_dir, mode))


# The markup list's only word that can stand as a token of uncleaned text.
UNCLEANED_MARKUP = ("amp",)


def train_on_texts(texts: DataFrame, folder: str, keys: tuple[str, ...], mode: str = "word2vec",
                   cleaner: ReviewCleaner | None = None) -> SentimentRun:
    """The sentiment job on any table or file of labelled texts.

    ``texts`` has the columns ``keys``, ``review`` and ``sentiment``, one row per ``keys``.
    Without a ``cleaner``, cleaning is off.
    """
    cleaner = cleaner or ReviewCleaner(cleaning=False, markupWords=list(UNCLEANED_MARKUP))
    write_input_reports(texts, folder)
    return with_classifier(with_features(prepare_texts(texts, cleaner, folder, keys), mode))


def train_score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default job straight from uploaded files, with cleaning off: held-out predictions."""
    folder = run_folder(spark, "train_score_uploads")
    records = ingest_uploads(tables.feed_files(spark, data_dir), f"{folder}/uploads")
    bad = spark.read.parquet(f"{folder}/uploads/quarantine")
    write_table(bad.agg(F.count(F.lit(1)).alias("bad_records")), f"{folder}/bad_records")
    return train_on_texts(records.drop("label"), folder, ("file_id", "record_no")).predictions


def train_score_sentiment_word2vec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default job: cleaned reviews, word vectors, logistic regression."""
    return fit_run(spark, data_dir, "word2vec").predictions


def train_score_sentiment_count_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted-vocabulary job: term counts times IDF, logistic regression."""
    return fit_run(spark, data_dir, "count_idf").predictions


def train_score_sentiment_hash_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed job: 262,144 hashed term counts times IDF, logistic regression."""
    return fit_run(spark, data_dir, "hash_idf").predictions


def _fit_on_features(spark: SparkSession, data_dir: str, estimator, name: str) -> DataFrame:
    run = fit_features(spark, data_dir, "word2vec")
    feats = run.features()
    model = estimator.fit(feats.where(F.col("split") == "train"))
    predictions, _ = score_and_write(model, feats.where(F.col("split") == "test"), run.folder, name)
    return predictions


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Gini tree of depth 5 on the default job's word-vector features."""
    return _fit_on_features(spark, data_dir, decision_tree(), "decision_tree")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty Gini trees of depth 5 on the default job's features."""
    return _fit_on_features(spark, data_dir, random_forest(), "random_forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty boosting rounds of depth-5 trees on the default job's features."""
    return _fit_on_features(spark, data_dir, boosted_trees(), "gradient_boosted_trees")


COMPARED_MODELS = (
    ("logistic_regression", logistic_regression),
    ("decision_tree", decision_tree),
    ("random_forest", random_forest),
    ("gradient_boosted_trees", boosted_trees),
)


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each classifier family's held-out accuracy from its own predictions."""
    run = fit_features(spark, data_dir, "word2vec")
    feats = run.features()
    train = feats.where(F.col("split") == "train").persist()
    test = feats.where(F.col("split") == "test")
    rows = []
    try:
        for name, make in COMPARED_MODELS:
            start = time.perf_counter()
            model = make().fit(train)
            seconds = time.perf_counter() - start
            predictions, acc = score_and_write(model, test, run.folder, f"compare_{name}")
            rows.append((name, predictions.count(), acc, seconds))
    finally:
        train.unpersist()
    table = spark.createDataFrame(rows, "model string, test_rows long, accuracy double, fit_seconds double")
    return materialize(table, f"{run.folder}/model_comparison")


def evaluate_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, precision and recall per class of the default job's test rows."""
    predictions = fit_run(spark, data_dir, "word2vec").predictions
    return confusion_matrix(predictions)


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """``(sentiment, label, test_rows, predicted_rows, correct_rows, precision, recall)``."""
    aggs = []
    for name, label in CLASS_LABELS.items():
        aggs += [
            F.count_if(F.col("label") == label).alias(f"{name}_test"),
            F.count_if(F.col("prediction") == label).alias(f"{name}_pred"),
            F.count_if((F.col("label") == label) & (F.col("prediction") == label)).alias(f"{name}_ok"),
        ]
    counts = predictions.agg(*aggs)
    per_class = [
        F.struct(
            F.lit(name).alias("sentiment"),
            F.lit(label).alias("label"),
            F.col(f"{name}_test").alias("test_rows"),
            F.col(f"{name}_pred").alias("predicted_rows"),
            F.col(f"{name}_ok").alias("correct_rows"),
        )
        for name, label in CLASS_LABELS.items()
    ]
    rows = counts.select(F.explode(F.array(*per_class)).alias("c")).select("c.*")
    return rows.select(
        "*",
        F.when(F.col("predicted_rows") > 0, F.col("correct_rows") / F.col("predicted_rows")).alias("precision"),
        F.when(F.col("test_rows") > 0, F.col("correct_rows") / F.col("test_rows")).alias("recall"),
    )


def logistic_top_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most positive and k most negative terms of the count-IDF model.

    Coefficients and vocabulary are fitted model state, already held by the
    Spark driver; only the 2k selected rows become a DataFrame.
    """
    run = fit_run(spark, data_dir, "count_idf")
    vocab = run.features_model.stages[0].vocabulary
    coef = run.classifier.coefficients.toArray()
    order_pos = sorted(range(len(vocab)), key=lambda i: (-coef[i], vocab[i]))[:k]
    order_neg = sorted(range(len(vocab)), key=lambda i: (coef[i], vocab[i]))[:k]
    rows = []
    for direction, picked in (("positive", order_pos), ("negative", order_neg)):
        ranked = sorted(picked, key=lambda i: (-abs(coef[i]), vocab[i]))
        rows += [(direction, r + 1, vocab[i], float(coef[i])) for r, i in enumerate(ranked)]
    return spark.createDataFrame(rows, "direction string, rank int, term string, coefficient double")


MLP_INPUTS = 1000
MLP_HIDDEN = (512, 512)


def top_training_terms(train: DataFrame, k: int) -> list[str]:
    """The k most frequent training terms, ties by term; k rows reach the Spark driver."""
    freq = train.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return [r.term for r in freq.orderBy(F.desc("n"), F.asc("term")).limit(k).collect()]


def train_mlp_classifier(spark: SparkSession, data_dir: str, max_iter: int = 100) -> DataFrame:
    """Feed-forward network (1,000 inputs, 512, 512, 2) on term counts."""
    run = prepare_run(spark, data_dir, "mlp")
    vocab = top_training_terms(run.train, MLP_INPUTS)
    # Inputs without a term stay at zero: no token holds a space.
    vocab += [f"unused input {i}" for i in range(len(vocab), MLP_INPUTS)]
    counts = CountVectorizerModel.from_vocabulary(vocab, inputCol="tokens", outputCol="features")
    mlp = MultilayerPerceptronClassifier(
        featuresCol="features", labelCol="label", layers=[MLP_INPUTS, *MLP_HIDDEN, 2],
        seed=SEED, maxIter=max_iter, blockSize=128,
    )
    # The dense layers make every row costly, so rows are spread over all partitions.
    train = run.train.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "review_id")
    model = mlp.fit(counts.transform(train))
    predictions, _ = score_and_write(
        PipelineModel(stages=[counts, model]), run.test, run.folder, "mlp"
    )
    return predictions


def movie_predicted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted positive share per movie over every current non-blank review."""
    run = fit_run(spark, data_dir, "word2vec")
    current = current_versions(
        tables.reviews(spark, data_dir).select("review_id", "ingested_at", "movie_id", "review")
    ).where(F.col("review").isNotNull() & ~is_blank("review"))
    scored = run.model.transform(current).select("review_id", "movie_id", "prediction")
    scored = materialize(scored, f"{run.folder}/movie_review_predictions")
    per_movie = scored.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("reviews_scored"),
        F.count_if(F.col("prediction") == 1.0).alias("predicted_positive"),
    ).withColumn("predicted_share", F.col("predicted_positive") / F.col("reviews_scored"))
    return materialize(per_movie, f"{run.folder}/movie_predicted_sentiment")


def score_texts(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """``(request_id, prediction, predicted_sentiment)``; null text is empty text."""
    texts = requests.select("request_id", F.coalesce(F.col("text"), F.lit("")).alias("review"))
    scored = model.transform(texts)
    return scored.select(
        "request_id",
        "prediction",
        F.when(F.col("prediction") == 1.0, F.lit("positive")).otherwise(F.lit("negative")).alias(
            "predicted_sentiment"
        ),
    )


def score_new_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct scoring request with the default model."""
    run = fit_run(spark, data_dir, "word2vec")
    requests = tables.score_requests(spark, data_dir).dropDuplicates(["request_id"])
    return materialize(score_texts(run.model, requests), f"{run.folder}/scored_requests")


def current_request_labels(labels: DataFrame) -> DataFrame:
    """``(request_id, true_sentiment)``: the latest label of each request, where it is usable."""
    latest = current_versions(labels.select("request_id", "sentiment", "labelled_at"), "request_id", "labelled_at")
    return latest.select("request_id", normalized_sentiment("sentiment").alias("true_sentiment")).where(
        F.col("true_sentiment").isin(*CLASS_LABELS))


def accuracy_by_language(scored: DataFrame, requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled, positive and correctly scored requests per ``lang_hint``; null is its own group."""
    languages = requests.select("request_id", "lang_hint").dropDuplicates(["request_id"])
    judged = scored.join(current_request_labels(labels), "request_id").join(languages, "request_id")
    return judged.groupBy("lang_hint").agg(
        F.count(F.lit(1)).alias("labelled_requests"),
        F.count_if(F.col("true_sentiment") == "positive").alias("labelled_positive"),
        F.count_if(F.col("true_sentiment") == F.col("predicted_sentiment")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("labelled_requests"))


def evaluate_scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the default model agrees with readers' labels of new texts, per language.

    The accuracy over all languages is written beside the result.
    """
    folder = run_folder(spark, "evaluate_scored_requests")
    per_language = materialize(
        accuracy_by_language(score_new_texts(spark, data_dir), tables.score_requests(spark, data_dir),
                             tables.request_labels(spark, data_dir)),
        f"{folder}/by_language")
    totals = per_language.agg(F.sum("labelled_requests").alias("labelled_requests"), F.sum("correct").alias("correct"))
    write_table(totals.withColumn("accuracy", F.col("correct") / F.col("labelled_requests")), f"{folder}/overall")
    return per_language


def backtest_sentiment_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each year's reviews with the default model as it could have been trained before that year.

    Training takes the versions posted and delivered before the year began. Versions are
    cleaned once for all years. The predictions of every year are written with it.
    """
    folder = run_folder(spark, "backtest_sentiment_by_year")
    cleaner = cleaner_for(spark, data_dir)
    versions = materialize(
        with_validation(tables.reviews(spark, data_dir)).select(
            "review_id", "ingested_at", "posted_at", F.year("posted_at").alias("year"), "reason",
            label_of(normalized_sentiment("sentiment")).alias("label"),
            cleaner.tokens(F.col("review")).alias("tokens"),
        ), f"{folder}/versions")
    usable = lambda rows: current_versions(rows).where(F.col("reason").isNull())
    current = materialize(usable(versions), f"{folder}/current")
    results = []
    for year, in current.select("year").distinct().orderBy("year").collect():
        start = F.lit(f"{year:04d}-01-01").cast("timestamp_ntz")
        known = versions.where((F.col("posted_at") < start) & (F.col("ingested_at") < start))
        train = materialize(usable(known).hint("rebalance"), f"{folder}/train/{year}")
        if train.select("label").distinct().count() < len(CLASS_LABELS):
            continue
        features = fit_feature_model(train, "word2vec")
        model = PipelineModel(stages=[features, logistic_regression().fit(features.transform(train))])
        scored = model.transform(current.where(F.col("year") == year)).select("review_id", "label", "prediction")
        predictions = materialize(scored, f"{folder}/predictions/year={year}")
        results.append((year, train.count(), predictions.count(), accuracy_of(predictions)))
    return spark.createDataFrame(results, "year int, train_reviews long, test_reviews long, accuracy double")


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def persist_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cleaning-to-classifier model, reload it and score test rows with both."""
    run = fit_run(spark, data_dir, "word2vec")
    path = f"{run.folder}/model"
    save_model(run.model, path)
    loaded = PipelineModel.load(path)
    test_ids = run.test.select("review_id")
    current = current_versions(
        tables.reviews(spark, data_dir).select("review_id", "ingested_at", "review")
    )
    test = current.join(test_ids, "review_id")
    first = run.model.transform(test).select("review_id", "review", F.col("prediction").alias("prediction_fitted"))
    both = loaded.transform(first).select("review_id", "prediction_fitted",
                                          F.col("prediction").alias("prediction_loaded"))
    return materialize(both, f"{run.folder}/persisted_model_check")


NOISE_MODEL_BUCKETS = 1 << 16


def label_noise_candidates(spark: SparkSession, data_dir: str, threshold: float = 0.1,
                           num_folds: int = 5) -> DataFrame:
    """Current valid reviews whose text contradicts their stored label.

    Every review is scored by a model that never saw it: the reviews are cut
    into folds by review id, and a hashed TF-IDF logistic model (65,536
    buckets, L2 penalty 0.01) fitted on the other folds gives each review the
    probability of its own label. The fold models are fitted concurrently.
    Reviews under ``threshold`` are returned:
    ``(review_id, sentiment, label, label_probability)``.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml.functions import vector_to_array

    from tonecast.operators.sampling import fold_column

    run = prepare_run(spark, data_dir, "label_noise")
    data = materialize(
        run.prepared.withColumn("fold", fold_column("review_id", num_folds, seed=7)),
        f"{run.folder}/noise_folds",
    )

    def fit_fold(fold: int):
        pipeline = Pipeline(stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NOISE_MODEL_BUCKETS),
            IDF(inputCol="tf", outputCol="features"),
            logistic_regression(max_iter=50, reg=0.01),
        ])
        return fold, pipeline.fit(data.where(F.col("fold") != fold))

    with ThreadPoolExecutor(max_workers=num_folds) as pool:
        models = dict(pool.map(fit_fold, range(num_folds)))
    out_of_fold = None
    for fold, model in sorted(models.items()):
        held_out = model.transform(data.where(F.col("fold") == fold)).select(
            "review_id", "label",
            F.element_at(vector_to_array("probability"), F.col("label").cast("int") + 1).alias("label_probability"),
        )
        out_of_fold = held_out if out_of_fold is None else out_of_fold.unionByName(held_out)
    suspects = out_of_fold.where(F.col("label_probability") < threshold).select(
        "review_id",
        F.when(F.col("label") == 1.0, F.lit("positive")).otherwise(F.lit("negative")).alias("sentiment"),
        "label",
        "label_probability",
    )
    return materialize(suspects, f"{run.folder}/label_noise_candidates")


# Jobs of this module that read a tables folder (see tonecast.cli).
JOBS = (
    "train_score_sentiment_word2vec",
    "train_score_sentiment_count_idf",
    "train_score_sentiment_hash_idf",
    "train_score_uploads",
    "train_decision_tree",
    "train_random_forest",
    "train_boosted_trees",
    "train_mlp_classifier",
    "compare_classifiers",
    "evaluate_confusion_matrix",
    "logistic_top_terms",
    "movie_predicted_sentiment",
    "score_new_texts",
    "evaluate_scored_requests",
    "backtest_sentiment_by_year",
    "persist_sentiment_model",
    "label_noise_candidates",
)
