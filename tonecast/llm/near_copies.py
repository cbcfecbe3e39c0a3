"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard similarity of
at least 0.8. Such sets share a shingle among the first fifth of each in any common
order; with rare shingles first, few others do. Documents with the same such prefix
and size form one group. Groups are candidates when they share a prefix shingle that
leaves both enough shingles, from there on, to reach the threshold: the first shingle
that similar sets share always does.

Large groups of near copies would make a candidate of every pair. Instead, each
candidate is first compared with one leader per shared shingle; what that links needs
no further comparison, since only connected documents matter. Pairs that are still
unconnected are then compared one by one, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonecast.llm.hashing import mix, shingles, word_hashes
from tonecast.storage import materialize, run_folder, working_folder

WORDS = 5
# The order of shingles follows how often they occur, counted in cells of hashes. The
# number of cells is fixed, so the table that goes to every task never grows.
CELL_BITS = 24
BLOCKS = 64
# Unconnected candidates are compared in all their pairs once these are few for the rows
# they come from, or after this many rounds of comparing with some leaders each. Leaders
# have few rare shingles, so they are close to the text that a group's copies come from.
PAIRS_PER_ROW = 4
LEADER_ROUNDS = 2
LEADERS = 8


def similar(common: np.ndarray | Column, first: np.ndarray | Column, second: np.ndarray | Column):
    """Whether sets of the sizes ``first`` and ``second`` with ``common`` members link."""
    return 100 * common >= 80 * (first + second - common)


def _may_link(prefix: str) -> Column:
    """Whether enough shingles follow a shared one, itself included, in this and the ``prefix`` row."""
    return similar(F.least("rest", f"{prefix}_rest"), F.col("size"), F.col(f"{prefix}_size"))


def early(rest: pd.Series | Column, size: pd.Series | Column):
    """Whether a shingle stands early enough to link sets of equal size; of two rows that link, one does."""
    return 9 * rest >= 8 * size


def has_partner(token: np.ndarray, size: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """For each row, whether another row of its token has a size that it could link with.

    With ``rest`` shingles left, a set of ``size`` links at most with sets from 4/5 of its
    size up to 9/4 of ``rest`` less its size. That range holds the row itself if it is early.
    """
    place = np.unique(token, return_inverse=True)[1].astype(np.int64) << 32
    sizes = np.sort(place + size)
    least, most = place + (4 * size + 4) // 5, place + np.maximum((9 * rest - 4 * size) // 4, 0)
    found = np.searchsorted(sizes, most, "right") - np.searchsorted(sizes, least, "left")
    return found > early(rest, size)


def cell_counts(texts: Iterator[list[str | None]]) -> np.ndarray:
    """For each cell, how many shingles of ``texts`` fall in it, counted up to 255.

    Higher counts of one task make no difference to the order that matters, and a byte a cell keeps the task small.
    """
    counts = np.zeros(1 << CELL_BITS, np.uint8)
    for some in texts:
        for words in word_hashes(some):
            cells, times = np.unique((shingles(words, WORDS) >> np.uint64(64 - CELL_BITS)).astype(np.int64), return_counts=True)
            counts[cells] = np.minimum(counts[cells] + times, 255)
    return counts


def shingle_levels(docs: DataFrame) -> np.ndarray:
    """For each cell of shingle hashes, how far its count lies above the average, in powers of two."""
    size = (1 << CELL_BITS) // BLOCKS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = cell_counts(batch["text"].tolist() for batch in batches)
        if counts.any():
            yield pd.DataFrame({"block": range(BLOCKS), "counts": [part.tobytes() for part in counts.reshape(BLOCKS, size)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"], batch["counts"], strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.uint8).astype(np.int64)
        for block, total in sums.items():
            average = total.mean()
            noise = 5 * np.sqrt(average) + 8
            levels = np.log2(np.maximum((total - average) / noise, 0.5)) + 1
            yield pd.DataFrame({"block": [block], "counts": [levels.astype(np.uint8).tobytes()]})

    schema = "block int, counts binary"
    rows = docs.select("text").mapInPandas(count, schema).repartition("block").mapInPandas(add, schema).collect()
    levels = np.zeros((BLOCKS, size), np.uint8)
    for row in rows:
        levels[row["block"]] = np.frombuffer(row["counts"], np.uint8)
    return levels.ravel()


def _signatures(docs: DataFrame, levels) -> DataFrame:
    """Per document: set size, digest of the set, group (digest of size and prefix) and the prefix."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        level = levels.value
        for batch in batches:
            rows = []
            for doc_id, words in zip(batch["doc_id"], word_hashes(batch["text"].tolist()), strict=True):
                members = shingles(words, WORDS)
                size = len(members)
                if not size:
                    rows.append((doc_id, 0, 0, 0, members))
                    continue
                rank = level[(members >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
                prefix = members[np.argsort(rank, kind="stable")[:size - (4 * size + 4) // 5 + 1]]
                digests = [int(mix(part + np.uint64(size)).sum().view(np.int64)) for part in (members, prefix)]
                rows.append((doc_id, size, *digests, prefix.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "size", "members", "group", "prefix"])

    return docs.mapInPandas(sign, "doc_id long, size long, members long, group long, prefix array<long>")


def _shared_prefixes(tokens: DataFrame) -> DataFrame:
    """Groups that share a prefix shingle: ``token``, ``group``, ``size``, ``rest`` and the earliest group as leader.

    Groups whose sizes rule out every link at a shingle are left out there.
    """
    columns = ["token", "group", "size", "rest"]

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({column: [] for column in columns}, dtype=np.int64), *batches])
        rows = rows[has_partner(*(rows[column].to_numpy(np.int64) for column in ("token", "size", "rest")))]
        rows = rows.assign(late=~early(rows["rest"], rows["size"]), place=rows["size"] - rows["rest"])
        rows = rows.sort_values(["token", "late", "place", "group"])
        first = rows.groupby("token")[["group", "size", "rest", "late"]].transform("first")
        rows = rows.assign(leader=first["group"], leader_size=first["size"], leader_rest=first["rest"])
        yield rows[~first["late"].astype(bool)].drop(columns=["late", "place"])

    return tokens.repartition("token").mapInPandas(
        match, "token long, group long, size long, rest long, leader long, leader_size long, leader_rest long")


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are similar; their shingle sets are compared exactly."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = zip(word_hashes(batch["text_a"].tolist()), word_hashes(batch["text_b"].tolist()), strict=True)
            keep = []
            for first, second in sets:
                first, second = shingles(first, WORDS), shingles(second, WORDS)
                keep.append(bool(similar(len(np.intersect1d(first, second, True)), len(first), len(second))))
            yield batch.loc[keep, ["a", "b"]]

    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInPandas(
        compare, "a long, b long")


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    Alternates between linking every node's larger and smaller neighbours to its smallest
    one, until all links are stars. Each round is one written table.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, before, number = materialize(edges, f"{folder}/0"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before, number = state, number + 1
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = materialize(small.union(smallest).distinct(), f"{folder}/{number}")


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs with the larger id first."""
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _unconnected(runs: DataFrame, components: DataFrame) -> DataFrame:
    """The rows of ``runs`` whose token occurs in more than one component, with their component."""
    placed = runs.join(components.withColumnRenamed("node", "class"), "class", "left").select(
        "token", "class", "size", "rest", F.coalesce("component", "class").alias("component"),
        early(F.col("rest"), F.col("size")).alias("early"))
    mixed = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(mixed.where("low < high").select("token"), "token", "left_semi")


def near_copies(docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id among connected documents).

    ``docs`` needs ``doc_id`` and ``text``. Texts without words, null ones included, have
    no shingles and link with nothing; shorter texts than five words have one. Of rows
    that repeat an id all are returned, and their texts count as that document's.
    Rows without an id are left out. ``folder`` is a new folder in shared storage.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    levels = docs.sparkSession.sparkContext.broadcast(shingle_levels(docs))
    signed = materialize(_signatures(docs, levels), f"{folder}/signed")
    # One row per group goes on, however many documents it has: they are combined before the shuffle.
    groups = signed.where("size > 0").groupBy("group", "size").agg(F.first("prefix").alias("prefix"))
    shared = materialize(
        _shared_prefixes(groups.select("group", "size", F.posexplode("prefix").alias("place", "token")).select(
            "token", "group", "size", (F.col("size") - F.col("place")).alias("rest"))), f"{folder}/shared")
    signed = signed.drop("prefix")

    # Documents with equal sets are one class, named by its smallest id.
    classes = signed.where("size > 0").groupBy("group", "members", "size").agg(F.min("doc_id").alias("class"))
    classes = materialize(classes, f"{folder}/classes")
    leaders = classes.groupBy("group").agg(F.min("class").alias("b"), F.count("*").alias("classes"))
    own_group = leaders.where("classes > 1").select("group", F.col("group").alias("leader"))
    # Each group begins with one leader, the same for most that belong together.
    to_leaders = shared.where((F.col("group") != F.col("leader")) & _may_link("leader")).groupBy("group").agg(
        F.min("leader").alias("leader")).union(own_group)
    first = materialize(
        to_leaders.join(classes, "group").join(leaders.select(F.col("group").alias("leader"), "b"), "leader")
        .select(F.col("class").alias("a"), "b").where("a != b"), f"{folder}/first")

    involved = shared.select("group").union(own_group.select("group")).distinct()
    involved = classes.join(involved, "group", "left_semi").select(F.col("class").alias("doc_id"))
    texts = materialize(docs.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]), f"{folder}/texts")
    links = materialize(_linked(first, texts), f"{folder}/links")
    components = connected_components(links, f"{folder}/components")

    # Classes that share a prefix shingle, or a group, and are not connected yet. While
    # there are many such pairs, further leaders connect most of them in few comparisons.
    runs = shared.select("token", "group", "rest").union(
        own_group.select(F.col("group").alias("token"), "group", F.lit(None)))
    runs = runs.join(classes, "group").select("token", "class", "size", F.coalesce("rest", "size").alias("rest"))
    tested = materialize(_ordered(first), f"{folder}/tested_0")
    for number in range(1, LEADER_ROUNDS + 2):
        placed = materialize(_unconnected(runs, components), f"{folder}/placed_{number}")
        each = placed.groupBy("token", "component").agg(F.count("*").alias("n"), F.count_if("early").alias("early"))
        rows, pairs = each.groupBy("token").agg(
            F.sum("n").alias("rows"), (F.sum("n") * F.sum("early") - F.sum(F.col("n") * F.col("early"))).alias("pairs")
        ).agg(F.sum("rows"), F.sum("pairs")).first()
        if not rows:
            break
        last = number > LEADER_ROUNDS or pairs <= PAIRS_PER_ROW * rows
        other = placed.where("early")
        if not last:
            turn = F.xxhash64("class", F.lit(number))
            other = other.groupBy("token", F.pmod(turn, F.lit(LEADERS))).agg(F.min_by(
                F.struct("class", "size", "rest", "component"), F.struct(F.col("size") - F.col("rest"), turn)).alias("leader")
            ).select("token", "leader.*")
        other = other.select("token", *(F.col(c).alias(f"other_{c}") for c in ("class", "size", "rest", "component")))
        apart = F.col("component") != F.col("other_component")
        if last:  # two early rows meet twice
            apart &= ~F.col("early") | (F.col("component") < F.col("other_component"))
        pairs = placed.join(other, "token").where(apart & _may_link("other"))
        pairs = _ordered(pairs.select(F.col("class").alias("a"), F.col("other_class").alias("b")))
        pairs = materialize(pairs.join(tested, ["a", "b"], "left_anti"), f"{folder}/pairs_{number}")
        links = links.union(materialize(_linked(pairs, texts), f"{folder}/links_{number}"))
        components = connected_components(links, f"{folder}/components_{number}")
        if last:
            break
        tested = tested.union(pairs)

    named = signed.join(classes, ["group", "members", "size"], "left")
    return named.join(components.withColumnRenamed("node", "class"), "class", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "class", "doc_id").alias("component_id"))


def link_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near copies."""
    with working_folder(spark, "near_copies") as folder:
        found = near_copies(spark.read.parquet(f"{tables}/documents.parquet"), folder)
        return materialize(found, run_folder(spark, "near_copies"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The rows of ``docs`` that come first in their group of near copies; rows without an id stay."""
    with working_folder(spark, "near_copies") as folder:
        found = near_copies(docs, folder).where("doc_id != component_id").select("doc_id").distinct()
        dropped = materialize(found, run_folder(spark, "near_copies"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
