"""Corpus vocabulary, document frequency, TF-IDF and hashed-term jobs.

Every job cleans the corpus once and writes its tokens as a table; the
document count and the term statistics then read that table instead of
re-running the cleaning chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.functions.text import clean_text, corpus_tokens
from tonecast.operators import terms
from tonecast.operators.joins import join_lookup
from tonecast.operators.ranking import top_k_per_group
from tonecast.operators.versions import normalized_sentiment
from tonecast.plans.common import reviews, stop_lists
from tonecast.sources.tables import score_requests
from tonecast.storage import materialize, run_folder


def corpus(spark: SparkSession, data_dir: str, job: str, extra_columns=()) -> tuple[DataFrame, str]:
    """The written token table of the corpus and the run folder holding it."""
    lists = stop_lists(spark, data_dir)
    folder = run_folder(spark, job)
    tokens = terms.corpus_tokens_table(reviews(spark, data_dir), lists.english, lists.markup, extra_columns)
    return materialize(tokens, f"{folder}/tokens"), folder


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus term with doc_freq, term_freq and its frequency rank."""
    tokens, folder = corpus(spark, data_dir, "build_vocabulary")
    vocab = terms.vocabulary(terms.doc_term_counts(tokens), f"{folder}/vocabulary")
    return vocab.select("term", "doc_freq", "term_freq", "term_index")


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ln((N + 1) / (doc_freq + 1))`` for every corpus term."""
    tokens, _ = corpus(spark, data_dir, "idf_weights")
    return terms.idf_table(terms.doc_term_counts(tokens), tokens.count())


def tfidf_review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw count times IDF for every (review, term) of the corpus."""
    tokens, folder = corpus(spark, data_dir, "tfidf_review_terms")
    counts = materialize(terms.doc_term_counts(tokens), f"{folder}/counts")
    idf = materialize(terms.idf_table(counts, tokens.count()), f"{folder}/idf")
    return terms.tfidf(counts, idf)


def hash_review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per review and hash bucket (262,144 buckets)."""
    tokens, _ = corpus(spark, data_dir, "hash_review_terms")
    return terms.doc_bucket_counts(tokens)


def hashed_tfidf_review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket counts times the bucket's IDF, per review and bucket."""
    tokens, folder = corpus(spark, data_dir, "hashed_tfidf_review_terms")
    counts = materialize(terms.doc_bucket_counts(tokens), f"{folder}/bucket_counts")
    return terms.hashed_tfidf(counts, tokens.count())


def top_terms_by_sentiment(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The k terms found in most positive and most negative reviews."""
    tokens, _ = corpus(
        spark, data_dir, "top_terms_by_sentiment", extra_columns=("sentiment",)
    )
    # Blank reviews clean to no tokens, so they add nothing to any count.
    labelled = tokens.select(
        normalized_sentiment("sentiment").alias("sentiment"), F.array_distinct("tokens").alias("terms")
    ).where(F.col("sentiment").isin("positive", "negative"))
    doc_freq = (
        labelled.select("sentiment", F.explode("terms").alias("term"))
        .groupBy("sentiment", "term")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
    )
    ranked = top_k_per_group(doc_freq, ["sentiment"], [F.desc("doc_freq"), F.asc("term")], k)
    return ranked.select("sentiment", F.col("rank").cast("int"), "term", "doc_freq")


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the vocabulary size, plus the exact corpus size.

    The sketch is merged from per-partition registers, so no term is shuffled.
    Relative standard deviation 0.5% keeps the estimate well within 2%.
    """
    tokens, _ = corpus(spark, data_dir, "approx_distinct_terms")
    # posexplode_outer keeps one row (position null) for a review without
    # tokens, so each review has exactly one row at position 0 or null.
    exploded = tokens.select(F.posexplode_outer("tokens").alias("pos", "term"))
    return exploded.agg(
        F.approx_count_distinct("term", rsd=0.005).cast("long").alias("distinct_terms"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("corpus_reviews"),
    )


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """Most frequent terms, estimated in one pass by sketches that track ``tracked`` terms."""
    tokens, _ = corpus(spark, data_dir, "approx_top_terms")
    found = tokens.select(F.explode("tokens").alias("term")).select(
        F.expr(f"approx_top_k(term, {k}, {tracked})").alias("top"))
    ordered = F.array_sort(F.transform("top", lambda t: F.struct((-t["count"]).alias("n"), t["item"].alias("term"))))
    return found.select(F.posexplode(ordered).alias("place", "t")).select(
        (F.col("place") + 1).alias("rank"), "t.term", (-F.col("t.n")).alias("occurrences"))


def distinctive_terms(tokens: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """The k terms with the highest TF-IDF per movie and language; rarity is counted in movies.

    ``tokens`` has ``movie_id``, ``lang`` and ``tokens`` of each review. A movie's reviews in
    one language are one document, and a null language is a language of its own.
    """
    # A key that is never null, so that rows without a language find each other in joins.
    language = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("lang_key")
    counts = materialize(
        tokens.select("movie_id", "lang", F.explode("tokens").alias("term"))
        .groupBy("movie_id", "lang", "term").agg(F.count(F.lit(1)).alias("tf"))
        .select("*", language), f"{folder}/movie_terms")
    movies = tokens.select("movie_id", language).distinct().groupBy("lang_key").agg(F.count(F.lit(1)).alias("movies"))
    spread = counts.groupBy("lang_key", "term").agg(F.count(F.lit(1)).alias("df"))
    weights = materialize(
        join_lookup(spread, movies, ["lang_key"]).select(
            "lang_key", "term", F.log((F.col("movies") + 1) / (F.col("df") + 1)).alias("idf")),
        f"{folder}/term_weights")
    weighed = join_lookup(counts, weights, ["lang_key", "term"], spread_by=["movie_id"]).select(
        "movie_id", "lang", "term", "tf", F.round(F.col("tf") * F.col("idf"), 6).alias("tfidf"))
    ranked = top_k_per_group(weighed, ["movie_id", "lang"], [F.desc("tfidf"), F.asc("term")], k)
    return ranked.select("movie_id", "lang", F.col("rank").cast("int"), "term", "tf", "tfidf")


def movie_distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten terms that set each movie's reviews apart from other movies', per language."""
    tokens, folder = corpus(spark, data_dir, "movie_distinctive_terms", extra_columns=("movie_id", "lang"))
    return distinctive_terms(tokens, folder)


def unknown_share_by_month(requests: DataFrame, known: DataFrame) -> DataFrame:
    """Requests, tokens and tokens missing from ``known`` (``term``), per month of arrival.

    ``requests`` has one row per request with ``month`` and ``tokens``. Terms are counted
    per month before they are looked up, so a common word is one row.
    """
    totals = requests.groupBy("month").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.size("tokens") == 0).alias("empty_requests"),
        F.coalesce(F.sum(F.size("tokens")), F.lit(0)).alias("tokens"),
    )
    used = requests.select("month", F.explode("tokens").alias("term")).groupBy("month", "term").agg(
        F.count(F.lit(1)).alias("n"))
    unknown = used.join(known.select("term"), "term", "left_anti").groupBy("month").agg(F.sum("n").alias("unknown"))
    return totals.join(unknown, "month", "left").select(
        "month", "requests", "empty_requests", "tokens",
        F.coalesce("unknown", F.lit(0)).alias("unknown_tokens"),
        F.when(F.col("tokens") > 0, F.coalesce("unknown", F.lit(0)) / F.col("tokens")).alias("unknown_share"),
    )


def request_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of request words that the review corpus holds less than twice.

    The default model has no vector for them, so a rising share says that new texts
    drift away from what it was trained on.
    """
    tokens, folder = corpus(spark, data_dir, "request_vocabulary_drift")
    known = (
        tokens.select(F.explode("tokens").alias("term")).groupBy("term")
        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    )
    lists = stop_lists(spark, data_dir)
    cleaned = clean_text(F.coalesce("text", F.lit("")), lists.english)
    requests = score_requests(spark, data_dir).dropDuplicates(["request_id"]).select(
        F.trunc("received_at", "month").alias("month"), corpus_tokens(cleaned, lists.markup).alias("tokens"))
    return unknown_share_by_month(materialize(requests, f"{folder}/requests"), known)


# Jobs of this module that read a tables folder (see tonecast.cli).
JOBS = (
    "build_vocabulary",
    "idf_weights",
    "tfidf_review_terms",
    "hash_review_terms",
    "hashed_tfidf_review_terms",
    "top_terms_by_sentiment",
    "approx_distinct_terms",
    "approx_top_terms",
    "movie_distinctive_terms",
    "request_vocabulary_drift",
)
