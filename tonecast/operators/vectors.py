"""Word-vector operators: document embeddings, nearest terms and analogies.

Vectors are ``array<float>`` columns. Dot products and norms are built-in
higher-order functions (``zip_with``, ``aggregate``), so they run in
generated code next to the scan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonecast.operators.joins import join_lookup


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v * v))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two vectors; null when either has length 0."""
    denom = norm(a) * norm(b)
    return F.when(denom > 0, dot(a, b) / denom)


def literal_vector(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def embed_with_vectors(tokens: DataFrame, vectors: DataFrame, dim: int) -> DataFrame:
    """``(review_id, tokens, known_tokens, embedding)`` from given word vectors.

    The embedding sums the vectors of known tokens, repeats counted, and
    divides by the number of all tokens; it is ``dim`` zeros when nothing is
    known. Tokens are counted per review first, so each (review, term) pair
    is joined to the vector table once, and each place of the vectors is a sum
    of its own, so that reviews combine before the shuffle.
    """
    counts = (
        tokens.select("review_id", F.explode_outer("tokens").alias("term"))
        .groupBy("review_id", "term")
        .agg(F.count("term").alias("tf"))
    )
    vecs = vectors.select("term", F.col("vector").alias("_vec"))
    joined = join_lookup(counts, vecs, ["term"], how="left", spread_by=["review_id"])
    sums = [f"_sum_{place}" for place in range(dim)]
    per_review = joined.groupBy("review_id").agg(
        F.sum("tf").cast("int").alias("tokens"),
        F.coalesce(F.sum(F.when(F.col("_vec").isNotNull(), F.col("tf"))), F.lit(0)).cast("int").alias("known_tokens"),
        *[F.sum(F.get("_vec", F.lit(place)).cast("double") * F.col("tf")).alias(name) for place, name in enumerate(sums)],
    )
    embedding = F.when(
        F.col("known_tokens") > 0, F.array(*[F.col(name) / F.col("tokens") for name in sums])
    ).otherwise(F.array_repeat(F.lit(0.0), dim))
    return per_review.select("review_id", "tokens", "known_tokens", embedding.alias("embedding"))


def nearest_terms(
    vectors: DataFrame,
    target: Sequence[float],
    k: int,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """The ``k`` terms closest in direction to ``target``: ``(rank, term, cosine)``.

    A distributed top-k: each partition keeps its best ``k`` before the merge.
    Ties go to the smaller term.
    """
    as_double = F.col("vector").cast("array<double>")
    scored = vectors.select("term", cosine(as_double, literal_vector(target)).alias("cosine"))
    if exclude:
        scored = scored.where(~F.col("term").isin(list(exclude)))
    top = scored.orderBy(F.desc_nulls_last("cosine"), F.asc("term")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("cosine"), F.asc("term")))
    return top.select(rank.cast("int").alias("rank"), "term", "cosine")


def unit(values: Sequence[float]) -> list[float]:
    length = math.sqrt(sum(v * v for v in values))
    return [v / length for v in values] if length > 0 else [0.0 for _ in values]


def lookup_vectors(vectors: DataFrame, words: Sequence[str]) -> dict[str, list[float]]:
    """Vectors of a short, fixed list of query words (bounded by the list)."""
    rows = vectors.where(F.col("term").isin(list(words))).select("term", "vector").limit(len(words)).collect()
    return {r.term: [float(x) for x in r.vector] for r in rows}
