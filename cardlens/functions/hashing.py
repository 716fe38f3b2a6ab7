"""Keyed, seeded hashing for repeatable splits and samples.

A row's place depends only on its key and the seed, never on partitioning or row
order, so a split or sample is the same on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_order(salt, key) -> Column:
    """md5 hex text of '<salt>:<key>'; ordering by it gives a repeatable random order."""
    return F.md5(F.concat(F.lit(f"{salt}:"), _col(key).cast("string")))


def hash_fraction(seed, key) -> Column:
    """A value in [0, 1): the first 8 hex digits of md5('<seed>:<key>') over 2**32."""
    head = F.substring(hash_order(seed, key), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(4294967296.0)
