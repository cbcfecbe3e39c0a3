"""Review versions: de-duplication, current versions and validation.

A review may be delivered more than once: exact re-deliveries repeat a row,
and revisions repeat a ``review_id`` with a later ``ingested_at``. Rows with
equal ``(review_id, ingested_at)`` are identical, so either pair of columns
identifies one version and the latest ``ingested_at`` is the current one.

Both reductions below are single aggregations keyed by ``review_id`` with a
map-side partial step, so copies collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonecast.functions.text import WHITESPACE, WHITESPACE_RUN

POSITIVE = "positive"
NEGATIVE = "negative"
CLASS_LABELS = {NEGATIVE: 0.0, POSITIVE: 1.0}

REASON_MISSING = "missing_review"
REASON_BLANK = "blank_review"
REASON_BAD_LABEL = "bad_label"


def distinct_versions(df: DataFrame) -> DataFrame:
    """One row per ``(review_id, ingested_at)``."""
    return df.dropDuplicates(["review_id", "ingested_at"])


def current_versions(
    df: DataFrame, key: str | list[str] = "review_id", order: str = "ingested_at"
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Implemented as ``max(struct(order, ...))`` per key: ties on ``order``
    are identical rows, so the result does not depend on row order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in (*keys, order)]
    latest = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest)
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [order, *others]])
        .select(*df.columns)
    )


def normalized_sentiment(c: Column | str) -> Column:
    """Sentiment trimmed of outer white space and lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(col, f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")
    return F.lower(trimmed)


def is_blank(c: Column | str) -> Column:
    """True when the text is empty or only white space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.length(F.regexp_replace(col, WHITESPACE, "")) == 0


def quarantine_reason(review: str = "review", sentiment: str = "sentiment") -> Column:
    """The first failing rule, or null for a usable training row."""
    norm = normalized_sentiment(sentiment)
    return (
        F.when(F.col(review).isNull(), F.lit(REASON_MISSING))
        .when(is_blank(review), F.lit(REASON_BLANK))
        .when(F.col(sentiment).isNull() | ~norm.isin(POSITIVE, NEGATIVE), F.lit(REASON_BAD_LABEL))
    )


def label_of(sentiment: Column | str) -> Column:
    """0.0 for negative and 1.0 for positive, whatever the class sizes."""
    col = F.col(sentiment) if isinstance(sentiment, str) else sentiment
    return F.when(col == POSITIVE, 1.0).when(col == NEGATIVE, 0.0).cast("double")


def with_validation(df: DataFrame) -> DataFrame:
    """Add ``reason`` (null when valid) to review rows."""
    return df.withColumn("reason", quarantine_reason())


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows that pass validation, with the normalised label.

    ``sentiment`` becomes 'negative' or 'positive' and ``label`` 0.0 or 1.0.
    """
    return (
        with_validation(df)
        .where(F.col("reason").isNull())
        .drop("reason")
        .withColumn("sentiment", normalized_sentiment("sentiment"))
        .withColumn("label", label_of("sentiment"))
    )


def valid_current_reviews(reviews: DataFrame, **measures: Column) -> DataFrame:
    """Current versions that pass validation, with ``label`` but without the text.

    Every version is judged where it is read, so that no text is shuffled. What a
    caller needs of the text comes as ``measures``, columns computed there too.
    """
    judged = with_validation(reviews).withColumns({"sentiment": normalized_sentiment("sentiment"), **measures})
    return (
        current_versions(judged.drop("review")).where(F.col("reason").isNull()).drop("reason")
        .withColumn("label", label_of("sentiment"))
    )
