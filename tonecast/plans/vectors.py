"""Word-vector jobs: learning vectors, embedding reviews and querying vectors."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.operators import vectors as vec
from tonecast.plans.terms import corpus
from tonecast.sources import tables
from tonecast.storage import materialize

VECTOR_SIZE = 30


# Word2Vec trains one copy of the model per partition and averages them after each
# iteration. The number of partitions follows the corpus, so that a task learns from about as
# many words however large the corpus is, but never the cluster: a corpus gives the same vectors
# everywhere. This session setting names another number for every word-vector job.
PARTITIONS_SETTING = "spark.tonecast.word2vec.partitions"
WORD2VEC_PARTITIONS = 4  # at least
WORDS_PER_PARTITION = 1_000_000
WORD2VEC_ITERATIONS = 4


def word2vec_partitions(texts: DataFrame, tokens_col: str = "tokens") -> int:
    """In how many partitions word vectors are learned from ``texts``."""
    named = texts.sparkSession.conf.get(PARTITIONS_SETTING, None)
    if named:
        return int(named)
    words = texts.agg(F.sum(F.size(tokens_col))).first()[0] or 0
    return max(WORD2VEC_PARTITIONS, -(-words // WORDS_PER_PARTITION))


def word2vec(tokens_col: str = "tokens", output_col: str = "features", seed: int = 42,
             partitions: int = WORD2VEC_PARTITIONS) -> Word2Vec:
    """MLlib skip-gram Word2Vec: 30 wide, words seen at least twice."""
    return Word2Vec(
        vectorSize=VECTOR_SIZE,
        minCount=2,
        inputCol=tokens_col,
        outputCol=output_col,
        seed=seed,
        numPartitions=partitions,
        maxIter=WORD2VEC_ITERATIONS,
    )


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a vector for every corpus term seen at least twice; write them."""
    tokens, folder = corpus(spark, data_dir, "train_word_vectors")
    partitions = word2vec_partitions(tokens)
    # A fixed row order makes the fit repeatable for a given partitioning.
    ordered = tokens.repartition(partitions, "review_id").sortWithinPartitions("review_id")
    model = word2vec(partitions=partitions).fit(ordered)
    learned = model.getVectors().select(
        F.col("word").alias("term"), vector_to_array("vector", "float32").alias("vector")
    )
    return materialize(learned, f"{folder}/vectors")


def embed_reviews_fixed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average of the given term vectors over each corpus review's tokens."""
    tokens, _ = corpus(spark, data_dir, "embed_reviews_fixed_vectors")
    return vec.embed_with_vectors(tokens, tables.term_vectors(spark, data_dir), VECTOR_SIZE)


SIMILAR_QUERIES = ("great", "boring")


def similar_terms(spark: SparkSession, data_dir: str, queries=SIMILAR_QUERIES, k: int = 10) -> DataFrame:
    """The k nearest other terms to each query word, by cosine."""
    vectors = tables.term_vectors(spark, data_dir)
    found = vec.lookup_vectors(vectors, queries)
    parts = [
        vec.nearest_terms(vectors, found[q], k, exclude=[q]).select(
            F.lit(q).alias("query_term"), "rank", "term", "cosine"
        )
        for q in queries
        if q in found
    ]
    if not parts:
        return spark.createDataFrame([], "query_term string, rank int, term string, cosine double")
    return reduce(DataFrame.unionByName, parts)


ANALOGY_POSITIVE = ("brilliant", "story")
ANALOGY_NEGATIVE = ("awful",)


def term_analogies(spark: SparkSession, data_dir: str, positive=ANALOGY_POSITIVE,
                   negative=ANALOGY_NEGATIVE, k: int = 10) -> DataFrame:
    """Terms nearest to the sum of positive minus negative unit directions."""
    vectors = tables.term_vectors(spark, data_dir)
    words = [*positive, *negative]
    found = vec.lookup_vectors(vectors, words)
    if any(w not in found for w in words):
        return spark.createDataFrame([], "rank int, term string, cosine double")
    target = [0.0] * VECTOR_SIZE
    for w, sign in [*[(p, 1.0) for p in positive], *[(n, -1.0) for n in negative]]:
        target = [t + sign * u for t, u in zip(target, vec.unit(found[w]))]
    return vec.nearest_terms(vectors, target, k, exclude=words)


# DuckDB reference statements of the vector queries above.

NEAREST_TERMS_TO_QUERIES_SQL = """
WITH q AS (SELECT term AS query_term, vector::DOUBLE[] AS qv FROM term_vectors WHERE term IN ('great', 'boring')),
scored AS (
  SELECT q.query_term, t.term, list_dot_product(t.vector::DOUBLE[], q.qv)
         / (sqrt(list_dot_product(t.vector::DOUBLE[], t.vector::DOUBLE[])) * sqrt(list_dot_product(q.qv, q.qv))) AS cosine
  FROM term_vectors t JOIN q ON t.term <> q.query_term
)
SELECT query_term, rank, term, cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY query_term ORDER BY cosine DESC NULLS LAST, term) AS rank FROM scored
) WHERE rank <= 10
"""

ANALOGY_TERMS_SQL = """
WITH words AS (
  SELECT vector::DOUBLE[] AS v, CASE WHEN term = 'awful' THEN -1.0 ELSE 1.0 END AS sign
  FROM term_vectors WHERE term IN ('brilliant', 'story', 'awful')
), parts AS (
  SELECT unnest(range(1, len(v) + 1)) AS i, unnest(v) / sqrt(list_dot_product(v, v)) * sign AS x FROM words
), target AS (
  SELECT list(s ORDER BY i) AS tv FROM (SELECT i, sum(x) AS s FROM parts GROUP BY i)
), scored AS (
  SELECT t.term, list_dot_product(t.vector::DOUBLE[], tv)
         / (sqrt(list_dot_product(t.vector::DOUBLE[], t.vector::DOUBLE[])) * sqrt(list_dot_product(tv, tv))) AS cosine
  FROM term_vectors t, target WHERE t.term NOT IN ('brilliant', 'story', 'awful')
)
SELECT row_number() OVER (ORDER BY cosine DESC NULLS LAST, term) AS rank, term, cosine
FROM scored ORDER BY rank LIMIT 10
"""


# Jobs of this module that read a tables folder (see tonecast.cli).
JOBS = (
    "train_word_vectors",
    "embed_reviews_fixed_vectors",
    "similar_terms",
    "term_analogies",
)
