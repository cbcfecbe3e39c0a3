"""Readers for the review tables, each with a declared schema.

A table is one Parquet dataset named ``<name>.parquet`` under a base folder.
Declaring the schema skips footer-based inference and pins the column types
the jobs rely on; Catalyst still prunes columns and pushes filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVIEWS_SCHEMA = (
    "review_id BIGINT, movie_id BIGINT, review STRING, sentiment STRING, "
    "lang STRING, posted_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ"
)
FEED_FILES_SCHEMA = (
    "file_id BIGINT, file_name STRING, fmt STRING, received_at TIMESTAMP_NTZ, body STRING"
)
SCORE_REQUESTS_SCHEMA = (
    "request_id BIGINT, text STRING, lang_hint STRING, received_at TIMESTAMP_NTZ"
)
REQUEST_LABELS_SCHEMA = "request_id BIGINT, sentiment STRING, labelled_at TIMESTAMP_NTZ"
TERM_VECTORS_SCHEMA = "term STRING, vector ARRAY<FLOAT>"
STOP_TERMS_SCHEMA = "term STRING, list_name STRING"

SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "feed_files": FEED_FILES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "request_labels": REQUEST_LABELS_SCHEMA,
    "term_vectors": TERM_VECTORS_SCHEMA,
    "stop_terms": STOP_TERMS_SCHEMA,
}

REVIEW_COLUMNS = [
    "review_id", "movie_id", "review", "sentiment", "lang", "posted_at", "ingested_at",
]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def reviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "reviews")


def feed_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_files")


def score_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "score_requests")


def request_labels(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "request_labels")


def term_vectors(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "term_vectors")


def stop_terms(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stop_terms")


def stop_list(spark: SparkSession, base: str, list_name: str) -> list[str]:
    """Terms of one stop list, as a sorted Python list."""
    return stop_lists_by_name(spark, base, [list_name])[list_name]


def stop_lists_by_name(spark: SparkSession, base: str, names: list[str]) -> dict[str, list[str]]:
    """Several stop lists in one read, each a sorted list (empty if absent).

    Stop lists are fixed word lists that don't grow with the corpus; they become
    literal ``IN`` sets, which generated code looks up by hash.
    """
    rows = stop_terms(spark, base).where(F.col("list_name").isin(names)).select("list_name", "term").collect()
    lists: dict[str, list[str]] = {name: [] for name in names}
    for row in rows:
        lists[row.list_name].append(row.term)
    return {name: sorted(terms) for name, terms in lists.items()}


def literal_texts(spark: SparkSession, texts, column: str = "review") -> DataFrame:
    """A one-column table of supplied sentences, with an explicit schema."""
    return spark.createDataFrame([(t,) for t in texts], f"{column} string")
