"""Joining a large table to a small lookup table without a hot-key task.

A plain shuffle join sends every row of one key to one task, so a key that holds a
third of the rows (one download, one rarity) makes one task do a third of the work.
`lookup_join` broadcasts the small side after checking its size, so no shuffle by key
happens at all; beyond the size limit it salts the key, spreading each key of the
large side over many tasks and copying the small side once per salt value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table that is broadcast, in rows.
MAX_BROADCAST_ROWS = 1_000_000
# Salt values per key when the lookup table is too large to broadcast.
SALT_BUCKETS = 64


def lookup_join(large: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
                max_broadcast_rows: int = MAX_BROADCAST_ROWS, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Join `large` to `small` on equal `on` columns (inner or left), skew-safe."""
    if how not in ("inner", "left"):
        raise ValueError("lookup_join supports inner and left joins")
    on = list(on)
    if small.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return large.join(F.broadcast(small), on, how)
    salted_large = large.withColumn("__salt", F.floor(F.rand(17) * salt_buckets).cast("int"))
    salted_small = small.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_large.join(salted_small, [*on, "__salt"], how).drop("__salt")
