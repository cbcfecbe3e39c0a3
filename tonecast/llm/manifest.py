"""A Merkle manifest: one digest that vouches for every document, and a short proof for each.

Every language has a tree over its documents in ascending order of their ids. To place a document in its tree,
nothing is sorted: the ids of a language form a compressed bitmap (64 ids a word, only words that hold any) with a
directory of how many stand before each word, so that a document's rank is one lookup and a count of bits.

Trees are reduced in slot arrays: up to ``SLOTS`` neighbouring nodes, keyed by their place, become one node for the
next round. No array is longer, however large a language is. On the way back down, each array hands its members the
digests that they need to reach the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonecast.storage import materialize, run_folder

WORD_BITS = 6  # a bitmap word holds 64 ids
DIRECTORY_BITS = 10  # entries of the directory that are added up together
FAN_OUT = 2
LEVELS = 8  # reduced within one slot array
SLOTS = FAN_OUT ** LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 over the fields of a document, each with its length in bytes; ``changed`` replaces fields."""
    fields = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(field).cast("string"), F.lit(":"), field), F.lit("-")) for field in fields]), 256)


def _with_rows_before(words: DataFrame, lowest: int, highest: int) -> DataFrame:
    """Adds ``before``, the number of ``rows`` in earlier words of the same tree, to ``tree``, ``word``, ``rows``."""
    whole = highest - lowest < 1 << DIRECTORY_BITS
    part = F.lit(0) if whole else F.shiftright("word", DIRECTORY_BITS)
    earlier = Window.partitionBy("tree", part).orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    words = words.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    if whole:
        return words
    parts = words.groupBy("tree", part.alias("word")).agg(F.sum("rows").alias("rows"))
    parts = _with_rows_before(parts, lowest >> DIRECTORY_BITS, highest >> DIRECTORY_BITS)
    parts = parts.select("tree", F.col("word").alias("part"), F.col("before").alias("before_part"))
    return words.withColumn("part", part).join(parts, ["tree", "part"]).withColumn(
        "before", F.col("before") + F.col("before_part")).drop("part", "before_part")


def place_leaves(leaves: DataFrame, folder: str) -> DataFrame:
    """Adds ``place`` (from 0, by ``key``) and the ``size`` of its tree to every row of ``leaves``.

    ``leaves`` has ``tree``, ``key`` and ``digest``. Rows that repeat a key are placed by their digests.
    """
    bit = F.col("key").bitwiseAND(63)
    power = lambda exponent: F.call_function("shiftleft", F.lit(1).cast("long"), exponent.cast("int"))
    word = F.shiftright("key", WORD_BITS)
    bitmap = materialize(
        leaves.groupBy("tree", word.alias("word")).agg(F.bit_or(power(bit)).alias("bits"), F.count("*").alias("rows")),
        f"{folder}/bitmap")
    lowest, highest = bitmap.agg(F.min("word"), F.max("word")).first()
    directory = _with_rows_before(bitmap, lowest or 0, highest or 0)
    sizes = bitmap.groupBy("tree").agg(F.sum("rows").alias("size"))
    found = leaves.withColumn("word", word).join(directory.join(sizes, "tree"), ["tree", "word"])
    # All bits below the key's own; Java's shift of -1 by 64 would be no shift at all.
    below = F.when(bit == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", F.lit(-1).cast("long"), (64 - bit).cast("int")))
    single = F.col("rows") == F.bit_count("bits")
    placed = found.where(single).withColumn("place", F.col("before") + F.bit_count(F.col("bits").bitwiseAND(below)))
    if not bitmap.where(~single).isEmpty():
        within = F.row_number().over(Window.partitionBy("tree", "word").orderBy("key", "digest")) - 1
        placed = placed.union(found.where(~single).withColumn("place", F.col("before") + within))
    return placed.select(*leaves.columns, "place", "size")


def digest_of(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str], levels: int) -> tuple[list[str], list[list[str]]]:
    """Reduces ``nodes`` by ``levels``; returns what is left and every node's steps on the way.

    A step is the input of a digest with * in place of the node's own digest: it names the
    siblings and tells where they stand.
    """
    steps = [[] for _ in nodes]
    families = [[place] for place in range(len(nodes))]
    for _ in range(levels):
        parents, merged = [], []
        for first in range(0, len(nodes), FAN_OUT):
            run = nodes[first:first + FAN_OUT]
            for place in range(len(run)):
                step = "".join([*run[:place], "*", *run[place + 1:]])
                for member in families[first + place]:
                    steps[member].append(step)
            parents.append(digest_of("".join(run)))
            merged.append([member for family in families[first:first + FAN_OUT] for member in family])
        nodes, families = parents, merged
    return nodes, steps


def fold(leaf: str, steps: list[str]) -> str:
    """The root that a leaf and its steps lead to."""
    for step in steps:
        leaf = digest_of(step.replace("*", leaf))
    return leaf


def levels_of(size: int) -> int:
    """By how many levels the slot arrays of a tree with ``size`` nodes are reduced: to one node, or all alike."""
    levels = 0
    while size > 1 and levels < LEVELS:
        size, levels = -(-size // FAN_OUT), levels + 1
    return levels


def _slot_arrays(nodes: DataFrame, *columns: str) -> DataFrame:
    """Neighbouring ``nodes`` in arrays: ``tree``, ``array`` (its place among the arrays), ``size``, ``nodes``."""
    return nodes.groupBy("tree", F.floor(F.col("place") / SLOTS).alias("array")).agg(
        F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "digest", *columns))).alias("nodes"))


def reduce_trees(nodes: DataFrame, folder: str) -> tuple[DataFrame, list[DataFrame]]:
    """The top of every tree (``tree``, ``digest``), and the nodes that each round began with.

    ``nodes`` has ``tree``, ``place``, ``size`` and ``digest``. Every round is one written table.
    """

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tops = [climb([node["digest"] for node in members], levels_of(size))[0][0]
                    for members, size in zip(batch["nodes"], batch["size"], strict=True)]
            yield pd.DataFrame({"tree": batch["tree"], "place": batch["array"], "size": -(-batch["size"] // SLOTS), "digest": tops})

    rounds = [nodes]
    while True:
        tops = materialize(
            _slot_arrays(rounds[-1]).mapInPandas(reduce, "tree string, place long, size long, digest string"),
            f"{folder}/{len(rounds)}")
        if (tops.agg(F.max("size")).first()[0] or 1) == 1:
            return tops.select("tree", "digest"), rounds
        rounds.append(tops)


def _with_steps(nodes: DataFrame, above: DataFrame, *columns: str) -> DataFrame:
    """The slot arrays of ``nodes`` with ``subroot`` and ``steps`` of the node that each became."""
    above = above.select("tree", F.col("place").alias("array"), "subroot", "steps")
    return _slot_arrays(nodes, *columns).join(above, ["tree", "array"]).select("tree", "size", "nodes", "subroot", "steps")


def steps_to_root(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree``, ``place``, ``subroot`` and ``steps`` of the nodes of the first of ``rounds``, from those of the tops."""

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for tree, size, members, subroot, steps in batch.itertuples(index=False):
                own = climb([node["digest"] for node in members], levels_of(size))[1]
                rows.extend((tree, node["place"], subroot, [*path, *steps]) for node, path in zip(members, own, strict=True))
            yield pd.DataFrame(rows, columns=["tree", "place", "subroot", "steps"])

    for nodes in reversed(rounds):
        above = _with_steps(nodes, above).mapInPandas(extend, "tree string, place long, subroot string, steps array<string>")
    return above


def build_manifest(docs: DataFrame, folder: str, found: Column | None = None) -> DataFrame:
    """One row per row of ``docs``: its ``leaf``, the ``subroot`` of its language, the ``root``, and its proof.

    ``docs`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; any may be null. ``found`` is the leaf of
    the document as it is found at a later time (by default unchanged): ``folded_root`` is what it leads to, and
    ``verified`` whether that is the root. ``steps`` lists the digests' inputs from leaf to root, with * for
    the document's own branch; ``proof_sha256`` is the digest of all siblings in them.

    Rows without a language form a tree of their own, and rows without an id come first in theirs. Every row is a
    leaf, also where rows repeat an id. An empty table has no rows and no root. ``folder`` is a new folder in
    shared storage.
    """
    leaf = leaf_digest()
    leaves = materialize(docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-")).alias("tree"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"), F.col("doc_id").cast("long").alias("doc_id"),
        leaf.alias("digest"), (leaf if found is None else found).alias("found")), f"{folder}/leaves")
    placed = materialize(place_leaves(leaves, folder), f"{folder}/placed")
    subroots, rounds = reduce_trees(placed, f"{folder}/languages")

    # The languages' tops are the leaves of one more tree.
    subroots = materialize(subroots.select(
        F.lit("").alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place"),
        F.lit(subroots.count()).cast("long").alias("size"), "digest", F.col("tree").alias("language")), f"{folder}/subroots")
    tops, last_rounds = reduce_trees(subroots, f"{folder}/all")
    top = tops.first()
    root = top["digest"] if top else None
    above = steps_to_root(last_rounds, tops.select(
        "tree", F.lit(0).cast("long").alias("place"), F.lit("").alias("subroot"), F.array().cast("array<string>").alias("steps")))
    above = subroots.join(above.select("place", "steps"), "place").select(
        F.col("language").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "steps")
    above = materialize(steps_to_root(rounds[1:], above), f"{folder}/steps")

    def prove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, size, members, subroot, steps in batch.itertuples(index=False):
                rows = []
                own = climb([node["digest"] for node in members], levels_of(size))[1]
                for node, path in zip(members, own, strict=True):
                    path = [*path, *steps]
                    folded = fold(node["found"], path)
                    rows.append((node["doc_id"], node["digest"], subroot, root, digest_of("".join(path).replace("*", "")),
                                 folded, folded == root, path))
                result = pd.DataFrame(rows, columns=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                                                     "verified", "steps"])
                yield result.astype({"doc_id": "Int64"})

    return _with_steps(placed, above, "doc_id", "found").mapInPandas(
        prove, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
               "verified boolean, steps array<string>")


def prove_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Proofs of all documents, a seventh of which are checked after their length was raised by one."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    found = leaf_digest(n_chars=F.when(altered, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return build_manifest(docs, run_folder(spark, "manifest"), found).drop("steps")
