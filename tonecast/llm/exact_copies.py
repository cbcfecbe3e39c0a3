"""Exact duplicates found by comparing chunk recipes instead of whole texts.

Every text is cut where its own content says so (a sentence or line end after a
minimum length), and its recipe is the ordered list of its chunks' identifiers.
Texts are equal when their recipes are. Recipes are a few numbers per document,
so long texts stay where they are; only texts whose recipe occurs more than once
are moved, once, to verify that no identifier stands for two different chunks.
All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.storage import materialize, run_folder

# A chunk ends at the first sentence or line end after 400 characters, and after
# 8,000 characters at the latest.
CHUNK_PATTERN = r"(?s).{400,8000}?[.!?\n]|.{1,8000}"

EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS keep_id,
       count(*) OVER (PARTITION BY coalesce(text, '')) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
"""


def chunks(text: Column) -> Column:
    """The content-defined chunks of ``text``, in order; they concatenate to it."""
    return F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))


def _with_recipe(docs: DataFrame, identify: Callable[[Column], Column]) -> DataFrame:
    return docs.withColumn("recipe", F.transform(chunks(F.col("text")), lambda chunk: identify(chunk)))


def _unverified_recipes(docs: DataFrame, repeated: DataFrame, identify: Callable[[Column], Column]) -> DataFrame:
    """Recipes in which one identifier stands for two different chunks."""
    pieces = (
        _with_recipe(docs.join(repeated, "doc_id", "left_semi"), identify)
        .select("recipe", F.posexplode(chunks(F.col("text"))).alias("position", "chunk"))
        .groupBy("recipe", "position", "chunk").agg(F.lit(1).alias("one"))
    )
    return pieces.groupBy("recipe", "position").count().where("count > 1").select("recipe").distinct()


def exact_copies(
    docs: DataFrame,
    folder: str,
    identify: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Groups documents of equal text and keeps the one with the largest id.

    ``docs`` needs ``doc_id`` and ``text``; ``folder`` is a new folder in shared
    storage for the recipes. Returns one row per input row: ``doc_id``,
    ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    A null text counts as an empty one. Rows that repeat both id and text share
    one decision, so both are marked as kept; a row without an id is kept only if
    no row of its group has one. An empty table gives an empty result. Identifiers
    may collide: documents with a colliding recipe are grouped by their whole text.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    recipes = materialize(
        _with_recipe(docs, identify).select("doc_id", "recipe", F.sha2("text", 256).alias("text_sha256")),
        f"{folder}/recipes")

    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.where("group_size > 1")
    repeated = recipes.join(groups, "recipe", "left_semi").select("doc_id")
    unverified = materialize(_unverified_recipes(docs, repeated, identify), f"{folder}/unverified")

    verified = recipes
    by_text = None
    if not unverified.isEmpty():
        verified = recipes.join(unverified, "recipe", "left_anti")
        clashing = _with_recipe(docs, identify).join(unverified, "recipe", "left_semi")
        by_text = _decide(
            clashing.select("doc_id", "text", F.sha2("text", 256).alias("text_sha256")),
            clashing.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
            "text")
    result = _decide(verified, groups, "recipe")
    return result if by_text is None else result.unionByName(by_text)


def _decide(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    joined = rows.join(groups, key, "left")
    keep_id = F.coalesce("keep_id", "doc_id")
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def find_exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the copy that stays in its place and the size of its group."""
    return exact_copies(spark.read.parquet(f"{tables}/documents.parquet"), run_folder(spark, "exact_copies"))
