"""Joins against lookup tables whose keys are skewed in the large side.

Token tables are heavily skewed: a handful of common terms occur in most
documents, so a plain sort-merge join on ``term`` would send a large share of
all rows to a single task. A lookup table is therefore joined either by
broadcast, when its size in bytes is measured to be small, or by a shuffle
join that spreads the frequent keys: their rows in the large side go to
``salts`` sub-keys taken from a deterministic hash of other columns, and only
their rows of the lookup side are copied, once per sub-key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_BYTES = 256 << 20  # as held in memory by every executor
DEFAULT_SALTS = 32
# A key is frequent from this share of the large side's rows on, so there are at most 1,000.
FREQUENT_SHARE = 0.001
TRACKED_KEYS = 20_000  # by the sketch that finds them

ROW_BYTES = 64  # of a hash table's entry, besides its values


def bytes_in_memory(df: DataFrame) -> int:
    """About how much memory the rows of ``df`` take once they are broadcast."""

    def width(column: Column, kind: T.DataType) -> Column:
        if isinstance(kind, (T.StringType, T.BinaryType)):
            return F.octet_length(column) + 16
        if isinstance(kind, T.ArrayType):
            if isinstance(kind.elementType, (T.NumericType, T.BooleanType, T.DatetimeType)):
                return F.size(column) * 8 + 16
            return F.aggregate(column, F.lit(16), lambda total, item: total + F.coalesce(width(item, kind.elementType), F.lit(8)))
        if isinstance(kind, T.StructType):
            return sum((F.coalesce(width(column[f.name], f.dataType), F.lit(8)) for f in kind.fields), F.lit(16))
        return F.lit(8)

    row = sum((F.coalesce(width(F.col(f"`{f.name}`"), f.dataType), F.lit(8)) for f in df.schema.fields), F.lit(ROW_BYTES))
    return df.agg(F.sum(row.cast("long"))).first()[0] or 0


def frequent_keys(df: DataFrame, key: Column, share: float = FREQUENT_SHARE) -> list[int]:
    """Values of the long column ``key`` that hold at least about ``share`` of the rows.

    One pass with a sketch of bounded size; at most ``1 / share`` values are returned.
    """
    top = F.expr(f"approx_top_k(_key, {int(1 / share)}, {TRACKED_KEYS})")
    found = df.select(key.alias("_key")).agg(F.count(F.lit(1)).alias("rows"), top.alias("top")).first()
    return [item["item"] for item in found.top or [] if item["count"] >= share * found.rows]


def join_lookup(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Join ``big`` to the lookup table ``small`` on the columns ``on``.

    ``small`` should be a written table or otherwise cheap to measure. Up to
    ``max_broadcast_bytes`` it is broadcast; above it, ``big`` is read once more
    to find its frequent keys, which are then salted on both sides. ``spread_by``
    names the columns of ``big`` whose hash picks a row's salt (the whole row when
    empty); the choice is deterministic, so a recomputed partition lands on the
    same sub-keys. A key that the sketch misses is joined just as rightly, in one task.
    """
    if how not in ("inner", "left"):
        raise ValueError("join_lookup supports inner and left joins")
    on = list(on)
    if bytes_in_memory(small) <= max_broadcast_bytes:
        return big.join(F.broadcast(small), on, how)
    key = F.xxhash64(*on)
    frequent = key.isin(frequent_keys(big, key))
    spread = [F.col(c) for c in (spread_by or big.columns)]
    salt = F.when(frequent, F.pmod(F.xxhash64(*spread), F.lit(salts)).cast("int")).otherwise(0)
    copies = F.when(frequent, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    return big.withColumn("_salt", salt).join(
        small.withColumn("_salt", F.explode(copies)), [*on, "_salt"], how).drop("_salt")
