"""Repeatable, key-based splits, folds and samples.

``randomSplit`` and ``sample`` draw per row in partition order, so their
result changes with partitioning, and a recomputed partition after an
executor loss can land differently. Here every decision is a pure function
of the key and a seed: a 64-bit xxHash of (purpose, seed, key) cut into
buckets. It runs inside generated code, needs no shuffle, puts every
version of a review on the same side, and gives independent assignments for
different purposes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RESOLUTION = 1_000_000


def _unit_bucket(key: Column | str, purpose: str, seed: int) -> Column:
    col = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(purpose), F.lit(seed), col), F.lit(_RESOLUTION))


def split_column(
    key: Column | str = "review_id",
    seed: int = 1,
    train_fraction: float = 0.7,
) -> Column:
    """'train' or 'test' for each key, with ``train_fraction`` going to train."""
    cut = int(round(train_fraction * _RESOLUTION))
    return F.when(_unit_bucket(key, "split", seed) < cut, F.lit("train")).otherwise(F.lit("test"))


def fold_column(key: Column | str = "review_id", num_folds: int = 5, seed: int = 1) -> Column:
    """Fold number 0 .. num_folds - 1, independent of :func:`split_column`."""
    return F.pmod(F.xxhash64(F.lit("fold"), F.lit(seed), F.col(key) if isinstance(key, str) else key),
                  F.lit(num_folds)).cast("int")


def keep_column(key: Column | str = "review_id", fraction: float = 0.1, seed: int = 7) -> Column:
    """True for a repeatable Bernoulli(``fraction``) sample of keys."""
    cut = int(round(fraction * _RESOLUTION))
    return _unit_bucket(key, "sample", seed) < cut
