"""Shared inputs of the review jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tonecast.sources import tables


@dataclass(frozen=True)
class StopLists:
    english: list[str]
    markup: list[str]


def stop_lists(spark: SparkSession, data_dir: str) -> StopLists:
    """The 'english' and 'markup' lists of the ``stop_terms`` table, read in one job."""
    lists = tables.stop_lists_by_name(spark, data_dir, ["english", "markup"])
    return StopLists(english=lists["english"], markup=lists["markup"])


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.reviews(spark, data_dir)


# Fragments of the DuckDB reference statements below each job. They run over
# the tables registered as views under their own names.

# White space: space, tab, LF, CR, vertical tab, form feed.
SQL_WS = "[ \\t\\n\\r\\x0B\\f]"
# Current version of every review.
SQL_CURRENT_REVIEWS = (
    "SELECT * FROM reviews "
    "QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1"
)
# Sentiment trimmed of outer white space and lower-cased.
SQL_NORMALIZED_SENTIMENT = f"lower(regexp_replace(sentiment, '^{SQL_WS}+|{SQL_WS}+$', '', 'g'))"
# Current reviews that pass validation, with their normalised sentiment.
SQL_VALID_CURRENT_REVIEWS = f"""
SELECT * REPLACE ({SQL_NORMALIZED_SENTIMENT} AS sentiment),
       CASE WHEN {SQL_NORMALIZED_SENTIMENT} = 'positive' THEN 1.0 ELSE 0.0 END AS label
FROM ({SQL_CURRENT_REVIEWS})
WHERE review IS NOT NULL
  AND regexp_replace(review, '{SQL_WS}', '', 'g') <> ''
  AND sentiment IS NOT NULL
  AND {SQL_NORMALIZED_SENTIMENT} IN ('positive', 'negative')
"""
# One row per (review_id, ingested_at) version.
SQL_REVIEW_VERSIONS = (
    "SELECT * FROM reviews "
    "QUALIFY row_number() OVER (PARTITION BY review_id, ingested_at ORDER BY review_id) = 1"
)
