"""Profiling, validation and key-based assignment jobs over the review table.

All counts are single aggregations with a map-side partial step, so a hot
key (one title holds about a tenth of all reviews) is combined on every
mapper before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.feature import StringIndexer

from tonecast.functions.text import words
from tonecast.operators import sampling
from tonecast.operators.ranking import with_global_index
from tonecast.operators.versions import (
    current_versions,
    distinct_versions,
    label_of,
    normalized_sentiment,
    valid_current_reviews,
    with_validation,
)
from tonecast.plans.common import (
    SQL_CURRENT_REVIEWS,
    SQL_REVIEW_VERSIONS,
    SQL_VALID_CURRENT_REVIEWS,
    SQL_WS,
    reviews,
)
from tonecast.storage import run_folder, write_table


def null_counts(df: DataFrame) -> DataFrame:
    """``(position, column_name, null_count)`` for every column, in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stack = ", ".join(f"{i + 1}, '{c}', `{c}`" for i, c in enumerate(df.columns))
    return counts.selectExpr(
        f"stack({len(df.columns)}, {stack}) as (position, column_name, null_count)"
    ).select(F.col("position").cast("int"), "column_name", F.col("null_count").cast("long"))


def label_profile(df: DataFrame, label_column: str) -> DataFrame:
    """Rows and nulls of every column per label value, in one aggregation.

    The result is small (one row per distinct label) and carries both input
    reports; see :func:`reports_from_label_profile`.
    """
    return df.groupBy(label_column).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)],
    )


def reports_from_label_profile(profile: DataFrame, label_column: str,
                               columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(null_counts, class_counts)`` read off a :func:`label_profile` table."""
    totals = profile.agg(*[F.sum(f"_null_{i}").alias(c) for i, c in enumerate(columns)])
    stack = ", ".join(f"{i + 1}, '{c}', `{c}`" for i, c in enumerate(columns))
    nulls = totals.selectExpr(
        f"stack({len(columns)}, {stack}) as (position, column_name, null_count)"
    ).select(F.col("position").cast("int"), "column_name", F.col("null_count").cast("long"))
    return nulls, profile.select(label_column, "rows")


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null values per column of the raw review table, copies included."""
    return null_counts(reviews(spark, data_dir))


def class_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per stored value of ``column``; null is its own group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def sentiment_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per stored sentiment value, spelling variants apart."""
    return class_counts(reviews(spark, data_dir), "sentiment")


def _valid_current(spark: SparkSession, data_dir: str, *extra: str, **measures: Column) -> DataFrame:
    cols = ["review_id", "ingested_at", "review", "sentiment", *extra]
    return valid_current_reviews(reviews(spark, data_dir).select(*dict.fromkeys(cols)), **measures)


def language_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current valid reviews per language and sentiment."""
    return (
        _valid_current(spark, data_dir, "lang")
        .groupBy("lang", "sentiment")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )


def review_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length statistics per sentiment in code points and words."""
    valid = _valid_current(
        spark, data_dir, chars=F.char_length("review").cast("long"), words=F.size(words("review")))
    return valid.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.min("chars").alias("min_chars"),
        F.max("chars").alias("max_chars"),
        F.avg("chars").alias("avg_chars"),
        F.avg("words").alias("avg_words"),
    )


# Lag buckets of the ingestion report: label and exclusive upper bound in
# seconds (the last bucket is open).
LAG_BUCKETS = [
    ("<1h", 3600),
    ("1h-1d", 86400),
    ("1d-7d", 7 * 86400),
    ("7d-30d", 30 * 86400),
    (">=30d", None),
]


def ingestion_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions and largest lag per posting-to-ingestion delay bucket."""
    versions = distinct_versions(reviews(spark, data_dir).select("review_id", "ingested_at", "posted_at"))
    lag_us = F.expr("timestampdiff(MICROSECOND, posted_at, ingested_at)")
    bucket = None
    for label, upper in LAG_BUCKETS:
        if upper is None:
            bucket = bucket.otherwise(F.lit(label))
        else:
            cond = F.col("lag_us") < F.lit(upper * 1_000_000)
            bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    per_bucket = (
        versions.select(lag_us.alias("lag_us"))
        .withColumn("bucket", bucket)
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("versions"), F.max("lag_us").alias("max_lag_us"))
    )
    all_buckets = (
        versions.sparkSession.createDataFrame([(b, i) for i, (b, _) in enumerate(LAG_BUCKETS)], "bucket string, ord int")
    )
    return (
        all_buckets.join(F.broadcast(per_bucket), "bucket", "left")
        .select(
            "bucket",
            F.coalesce("versions", F.lit(0)).cast("long").alias("versions"),
            F.floor(F.col("max_lag_us") / 1_000_000).cast("long").alias("max_lag_seconds"),
        )
    )


def review_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of ingestion: versions, first versions, revisions, label flips.

    A revision is a later version of an already delivered review; it flips
    the label when its normalised label differs from the previous version's.
    Exact re-deliveries count once. Each version finds its predecessor by a
    global sort on (review_id, ingested_at) and an equi-join on the position
    minus one, so even a review with a huge number of versions is spread
    over many tasks instead of one window partition.
    """
    versions = distinct_versions(reviews(spark, data_dir).select("review_id", "ingested_at", "sentiment"))
    labelled = versions.select("review_id", "ingested_at", normalized_sentiment("sentiment").alias("label"))
    ordered = with_global_index(
        labelled, [F.asc("review_id"), F.asc("ingested_at")], "pos", run_folder(spark, "review_revision_report")
    )
    previous = ordered.select(
        (F.col("pos") + 1).alias("pos"), F.col("review_id").alias("prev_id"), F.col("label").alias("prev_label")
    )
    paired = ordered.join(previous, "pos", "left").select(
        F.to_date("ingested_at").alias("day"),
        F.coalesce(F.col("prev_id") == F.col("review_id"), F.lit(False)).alias("is_revision"),
        (~F.col("label").eqNullSafe(F.col("prev_label"))).alias("changed"),
    )
    return paired.groupBy("day").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(~F.col("is_revision")).alias("first_versions"),
        F.count_if(F.col("is_revision")).alias("revisions"),
        F.count_if(F.col("is_revision") & F.col("changed")).alias("label_flips"),
    )


def movie_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled totals per movie over current valid reviews."""
    per_movie = (
        _valid_current(spark, data_dir, "movie_id")
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if(F.col("label") == 1.0).alias("positive"),
            F.count_if(F.col("label") == 0.0).alias("negative"),
        )
    )
    return per_movie.withColumn("positive_share", F.col("positive") / F.col("reviews"))


def movie_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and posting month: current valid reviews and positive share.

    Spots titles whose reception shifts over time. One partial aggregation,
    so the most reviewed title is combined on every mapper.
    """
    valid = _valid_current(spark, data_dir, "movie_id", "posted_at")
    monthly = valid.groupBy("movie_id", F.date_trunc("month", "posted_at").cast("date").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("label") == 1.0).alias("positive"),
    )
    return monthly.withColumn("positive_share", F.col("positive") / F.col("reviews"))


def majority_class_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always answering the larger class; a tie goes negative."""
    counts = _valid_current(spark, data_dir).agg(
        F.count(F.lit(1)).alias("valid_reviews"),
        F.count_if(F.col("label") == 1.0).alias("pos"),
    )
    majority = F.when(F.col("pos") > F.col("valid_reviews") - F.col("pos"), F.lit("positive")).otherwise(
        F.lit("negative")
    )
    return counts.select(
        majority.alias("majority_sentiment"),
        label_of(majority).alias("majority_label"),
        "valid_reviews",
        (
            F.greatest(F.col("pos"), F.col("valid_reviews") - F.col("pos")) / F.col("valid_reviews")
        ).alias("baseline_accuracy"),
    )


def preview(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``order_by``; a distributed top-n sort."""
    return df.orderBy(*order_by).limit(n)


def preview_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """First twenty raw rows by key, review cut to twenty characters."""
    rows = preview(reviews(spark, data_dir), ["review_id", "ingested_at"])
    return rows.select("review_id", F.substring("review", 1, 20).alias("review_head"), "sentiment", "ingested_at")


def index_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class index per stored sentiment value, as ``StringIndexer`` assigns it:
    by falling frequency, ties in ascending code-point order."""
    current = current_versions(
        reviews(spark, data_dir).select("review_id", "ingested_at", "sentiment")
    ).where(F.col("sentiment").isNotNull())
    counts = class_counts(current, "sentiment")
    indexer = StringIndexer(inputCol="sentiment", outputCol="label", stringOrderType="frequencyDesc")
    model = indexer.fit(current.select("sentiment"))
    return model.transform(counts).select("sentiment", "rows", "label")


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined versions with the first failing rule.

    One pass writes every distinct version to a table partitioned by outcome:
    ``outcome=clean`` holds the passing versions with the normalised label,
    ``outcome=quarantine`` the failing ones with their reason. Returns the
    quarantine.
    """
    checked = with_validation(distinct_versions(reviews(spark, data_dir)))
    folder = run_folder(spark, "validate_reviews")
    passing = F.col("reason").isNull()
    normalized = normalized_sentiment("sentiment")
    split = checked.select(
        "*",
        F.when(passing, F.lit("clean")).otherwise(F.lit("quarantine")).alias("outcome"),
        F.when(passing, label_of(normalized)).alias("label"),
        F.when(passing, normalized).alias("clean_sentiment"),
    )
    write_table(split, folder, partition_by=["outcome"])
    written = spark.read.schema(split.schema).parquet(folder)
    quarantine = written.where(F.col("outcome") == "quarantine")
    return quarantine.select("review_id", "ingested_at", "reason", "sentiment")


def clean_reviews_table(spark: SparkSession, folder: str) -> DataFrame:
    """The passing versions written by :func:`validate_reviews` under ``folder``."""
    clean = spark.read.parquet(folder).where(F.col("outcome") == "clean")
    return clean.drop("reason", "sentiment", "outcome").withColumnRenamed("clean_sentiment", "sentiment")


def split_reviews_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """'train' or 'test' per review id, 70/30, from the id and seed 1 alone."""
    ids = reviews(spark, data_dir).select("review_id").distinct()
    return ids.select("review_id", sampling.split_column("review_id", seed=1, train_fraction=0.7).alias("split"))


def assign_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold 0..4 per review id, independent of the train/test split."""
    ids = reviews(spark, data_dir).select("review_id").distinct()
    return ids.select("review_id", sampling.fold_column("review_id", 5).alias("fold"))


def sample_reviews_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable tenth of each sentiment's current valid reviews."""
    valid = _valid_current(spark, data_dir)
    return valid.where(sampling.keep_column("review_id", 0.1, seed=7)).select("review_id", "sentiment")


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of review length.

    ``percentile_approx`` merges fixed-size sketches, so the estimate costs
    one partial aggregation whatever the corpus size; accuracy 10,000 bounds
    the rank error by n / 10,000.
    """
    lengths = current_versions(
        reviews(spark, data_dir).select("review_id", "ingested_at", F.char_length("review").alias("chars"))
    ).where(F.col("chars").isNotNull())
    qs = [0.5, 0.9, 0.99]
    est = lengths.agg(F.percentile_approx("chars", qs, 10_000).alias("v"))
    return est.select(
        F.posexplode("v").alias("i", "chars")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("chars").cast("long"),
    )



# DuckDB reference statements of the jobs above.

NULL_COUNTS_PER_COLUMN_SQL = """
SELECT 1 AS position, 'review_id' AS column_name, count(*) FILTER (WHERE review_id IS NULL) AS null_count FROM reviews
UNION ALL SELECT 2, 'movie_id', count(*) FILTER (WHERE movie_id IS NULL) FROM reviews
UNION ALL SELECT 3, 'review', count(*) FILTER (WHERE review IS NULL) FROM reviews
UNION ALL SELECT 4, 'sentiment', count(*) FILTER (WHERE sentiment IS NULL) FROM reviews
UNION ALL SELECT 5, 'lang', count(*) FILTER (WHERE lang IS NULL) FROM reviews
UNION ALL SELECT 6, 'posted_at', count(*) FILTER (WHERE posted_at IS NULL) FROM reviews
UNION ALL SELECT 7, 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL) FROM reviews
"""

ROWS_PER_STORED_SENTIMENT_SQL = "SELECT sentiment, count(*) AS rows FROM reviews GROUP BY sentiment"

VALID_REVIEWS_PER_LANGUAGE_SQL = f"""
SELECT lang, sentiment, count(*) AS reviews FROM ({SQL_VALID_CURRENT_REVIEWS}) GROUP BY lang, sentiment
"""

REVIEW_LENGTHS_PER_SENTIMENT_SQL = f"""
SELECT sentiment, count(*) AS reviews, min(length(review)) AS min_chars, max(length(review)) AS max_chars,
       avg(length(review)) AS avg_chars,
       avg(len(list_filter(regexp_split_to_array(review, '{SQL_WS}+'), lambda w: w <> ''))) AS avg_words
FROM ({SQL_VALID_CURRENT_REVIEWS}) GROUP BY sentiment
"""

INGESTION_LAG_BUCKETS_SQL = f"""
WITH lag AS (
  SELECT epoch_us(ingested_at) - epoch_us(posted_at) AS us FROM ({SQL_REVIEW_VERSIONS})
), b AS (
  SELECT CASE WHEN us < 3600000000 THEN '<1h' WHEN us < 86400000000 THEN '1h-1d'
              WHEN us < 604800000000 THEN '1d-7d' WHEN us < 2592000000000 THEN '7d-30d'
              ELSE '>=30d' END AS bucket, us FROM lag
)
SELECT k.bucket, count(b.us) AS versions, floor(max(b.us) / 1000000)::BIGINT AS max_lag_seconds
FROM (VALUES ('<1h'), ('1h-1d'), ('1d-7d'), ('7d-30d'), ('>=30d')) k(bucket)
LEFT JOIN b ON b.bucket = k.bucket GROUP BY k.bucket
"""

MOVIE_LABEL_TOTALS_SQL = f"""
SELECT movie_id, count(*) AS reviews, count(*) FILTER (WHERE label = 1.0) AS positive,
       count(*) FILTER (WHERE label = 0.0) AS negative,
       (count(*) FILTER (WHERE label = 1.0))::DOUBLE / count(*) AS positive_share
FROM ({SQL_VALID_CURRENT_REVIEWS}) GROUP BY movie_id
"""

MONTHLY_MOVIE_POSITIVE_SHARE_SQL = f"""
SELECT movie_id, CAST(date_trunc('month', posted_at) AS DATE) AS month, count(*) AS reviews,
       count(*) FILTER (WHERE label = 1.0) AS positive,
       (count(*) FILTER (WHERE label = 1.0))::DOUBLE / count(*) AS positive_share
FROM ({SQL_VALID_CURRENT_REVIEWS}) GROUP BY 1, 2
"""

MAJORITY_CLASS_ACCURACY_SQL = f"""
WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1.0) AS pos FROM ({SQL_VALID_CURRENT_REVIEWS}))
SELECT CASE WHEN pos > n - pos THEN 'positive' ELSE 'negative' END AS majority_sentiment,
       CASE WHEN pos > n - pos THEN 1.0 ELSE 0.0 END AS majority_label,
       n AS valid_reviews, greatest(pos, n - pos)::DOUBLE / n AS baseline_accuracy
FROM c
"""

FIRST_TWENTY_REVIEWS_SQL = """
SELECT review_id, substr(review, 1, 20) AS review_head, sentiment, ingested_at
FROM reviews ORDER BY review_id, ingested_at LIMIT 20
"""

SENTIMENT_INDEX_BY_FREQUENCY_SQL = f"""
SELECT sentiment, count(*) AS rows,
       (row_number() OVER (ORDER BY count(*) DESC, sentiment) - 1)::DOUBLE AS label
FROM ({SQL_CURRENT_REVIEWS}) WHERE sentiment IS NOT NULL GROUP BY sentiment
"""

QUARANTINED_VERSIONS_SQL = f"""
SELECT review_id, ingested_at,
       CASE WHEN review IS NULL THEN 'missing_review'
            WHEN regexp_replace(review, '{SQL_WS}', '', 'g') = '' THEN 'blank_review'
            ELSE 'bad_label' END AS reason,
       sentiment
FROM ({SQL_REVIEW_VERSIONS})
WHERE review IS NULL OR regexp_replace(review, '{SQL_WS}', '', 'g') = '' OR sentiment IS NULL
   OR lower(regexp_replace(sentiment, '^{SQL_WS}+|{SQL_WS}+$', '', 'g')) NOT IN ('positive', 'negative')
"""

REVISIONS_PER_DAY_SQL = f"""
WITH v AS (
  SELECT CAST(ingested_at AS DATE) AS day,
         lag(ingested_at) OVER w IS NOT NULL AS is_revision,
         lower(regexp_replace(sentiment, '^{SQL_WS}+|{SQL_WS}+$', '', 'g')) IS DISTINCT FROM
           lag(lower(regexp_replace(sentiment, '^{SQL_WS}+|{SQL_WS}+$', '', 'g'))) OVER w AS changed
  FROM ({SQL_REVIEW_VERSIONS}) WINDOW w AS (PARTITION BY review_id ORDER BY ingested_at)
)
SELECT day, count(*) AS versions, count(*) FILTER (WHERE NOT is_revision) AS first_versions,
       count(*) FILTER (WHERE is_revision) AS revisions,
       count(*) FILTER (WHERE is_revision AND changed) AS label_flips
FROM v GROUP BY day
"""


# Jobs of this module that read a tables folder (see tonecast.cli).
JOBS = (
    "movie_sentiment_trend",
    "profile_null_counts",
    "sentiment_class_counts",
    "language_class_counts",
    "review_length_profile",
    "ingestion_lag_report",
    "review_revision_report",
    "movie_sentiment_summary",
    "majority_class_baseline",
    "preview_reviews",
    "index_sentiment_labels",
    "validate_reviews",
    "split_reviews_train_test",
    "assign_cv_folds",
    "sample_reviews_by_class",
    "approx_review_length_quantiles",
)
