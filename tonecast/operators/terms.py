"""Corpus terms: tokens, vocabulary, document frequency, TF-IDF, hashing.

The corpus is the current version of every review whose text is not null,
cleaned by the full chain and split into tokens (markup terms removed).
Jobs write the token table once and explode it from there: exploding the
output of the stemming UDF directly would let Spark's inferred
``size(tokens) > 0`` filter evaluate the UDF a second time. Per-review
counts and corpus-wide statistics are partial aggregations, so repeated
tokens and common terms combine map-side before each shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonecast.functions.text import clean_text, corpus_tokens
from tonecast.operators.joins import join_lookup
from tonecast.operators.ranking import with_global_index
from tonecast.operators.versions import current_versions


DEFAULT_BUCKETS = 1 << 18


def corpus_tokens_table(
    reviews: DataFrame,
    english: Sequence[str],
    markup: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """``(review_id, *extra_columns, tokens)`` for every current, non-null review."""
    cols = ["review_id", "ingested_at", "review", *extra_columns]
    current = current_versions(reviews.select(*dict.fromkeys(cols)))
    return current.where(F.col("review").isNotNull()).select(
        "review_id",
        *extra_columns,
        corpus_tokens(clean_text("review", english), markup).alias("tokens"),
    )


def _counts_within_rows(rows: DataFrame, name: str) -> DataFrame:
    """``(review_id, name, tf)`` from rows of ``review_id`` and an array ``items``, without a shuffle.

    Equal items stand together once sorted, so a count is the distance between the
    places where runs of them start.
    """
    ordered = rows.select("review_id", F.sort_array("items").alias("items"))
    new_run = lambda item, place: F.when((place == 0) | (item != F.get("items", place - 1)), place)
    runs = ordered.select("review_id", "items", F.array_compact(F.transform("items", new_run)).alias("starts"))
    counted = F.transform("starts", lambda start, run: F.struct(
        F.get("items", start).alias(name),
        (F.coalesce(F.get("starts", run + 1), F.size("items")) - start).cast("long").alias("tf")))
    # The outer form: a plain one would add an inferred size filter that evaluates
    # the items, and any UDF in them, a second time.
    return runs.select("review_id", F.inline_outer(counted)).where(F.col("tf").isNotNull())


def doc_term_counts(tokens: DataFrame) -> DataFrame:
    """``(review_id, term, tf)``: occurrences of each term in each review; ``tokens`` has one row per review."""
    return _counts_within_rows(tokens.select("review_id", F.col("tokens").alias("items")), "term")


def term_statistics(counts: DataFrame) -> DataFrame:
    """``(term, doc_freq, term_freq)`` from per-review term counts."""
    return counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"),
        F.sum("tf").alias("term_freq"),
    )


def vocabulary(counts: DataFrame, folder: str) -> DataFrame:
    """Term statistics with ``term_index``: 0-based rank by falling term_freq."""
    return with_global_index(
        term_statistics(counts),
        [F.desc("term_freq"), F.asc("term")],
        "term_index",
        folder,
    ).withColumn("term_index", F.col("term_index").cast("int"))


def idf_column(doc_freq: str, num_docs: int):
    """``ln((N + 1) / (doc_freq + 1))``, as MLlib's ``IDF`` computes it."""
    return F.log((F.lit(num_docs) + 1.0) / (F.col(doc_freq) + 1.0))


def idf_table(counts: DataFrame, num_docs: int) -> DataFrame:
    """``(term, doc_freq, idf)``."""
    return (
        counts.groupBy("term")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
        .withColumn("idf", idf_column("doc_freq", num_docs))
    )


def tfidf(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """``(review_id, term, tf, tfidf)`` with raw counts times IDF."""
    joined = join_lookup(counts, idf.select("term", "idf"), ["term"], spread_by=["review_id"])
    return joined.select(
        "review_id", "term", "tf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def doc_bucket_counts(tokens: DataFrame, num_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``(review_id, bucket, tf)``: tokens per hash bucket, collisions summed; one row of ``tokens`` per review."""
    filled = tokens.select("review_id", F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens"))
    hashed = HashingTF(inputCol="tokens", outputCol="counts", numFeatures=num_buckets).transform(filled)
    counts = hashed.select("review_id", F.unwrap_udt("counts").alias("counts"))
    pairs = F.arrays_zip(F.col("counts.indices").alias("bucket"), F.col("counts.values").alias("tf"))
    return counts.select("review_id", F.inline_outer(pairs)).where(F.col("bucket").isNotNull()).select(
        "review_id", "bucket", F.col("tf").cast("long").alias("tf"))


def hashed_tfidf(bucket_counts: DataFrame, num_docs: int) -> DataFrame:
    """``(review_id, bucket, tf, tfidf)``; a bucket's df counts reviews using it.

    The bucket table has at most ``num_buckets`` rows, a fixed bound, so it is
    always broadcast.
    """
    bucket_df = (
        bucket_counts.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
        .withColumn("idf", idf_column("doc_freq", num_docs))
        .select("bucket", "idf")
    )
    return bucket_counts.join(F.broadcast(bucket_df), "bucket").select(
        "review_id", "bucket", "tf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )
