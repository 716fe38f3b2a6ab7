"""Repeatable splits and samples keyed by a hash of the row's id.

Unlike `randomSplit` and `rand()`, a keyed hash gives the same rows for any
partitioning, row order or cluster size, and needs no shuffle to split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.hashing import hash_fraction, hash_order
from cardlens.settings import HELD_OUT_FROM, SPLIT_SEED


def with_split(df: DataFrame, key: str = "id", seed: int = SPLIT_SEED,
               held_out_from: float = HELD_OUT_FROM) -> DataFrame:
    """Add `bucket` in [0, 1) and `is_test` (bucket >= held_out_from)."""
    return (df.withColumn("bucket", hash_fraction(seed, key))
              .withColumn("is_test", F.col("bucket") >= F.lit(held_out_from)))


def split(df: DataFrame, key: str = "id", seed: int = SPLIT_SEED,
          held_out_from: float = HELD_OUT_FROM) -> tuple[DataFrame, DataFrame]:
    """Training and held-out rows: disjoint, complete, independent of partitioning."""
    marked = df.withColumn("__b", hash_fraction(seed, key))
    train = marked.where(F.col("__b") < held_out_from).drop("__b")
    test = marked.where(F.col("__b") >= held_out_from).drop("__b")
    return train, test


def sample_by_hash(df: DataFrame, n: int, key: str = "id", salt=0,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """The `n` rows with the smallest md5 of '<salt>:<key>' (all rows if fewer).

    A distributed top-n: each partition keeps n candidates, so nothing is sorted
    in full.  A different salt gives an independent sample.
    """
    out = df.orderBy(hash_order(salt, key), F.col(key)).limit(n)
    return out.select(*columns) if columns else out
