"""Null-safe boolean flags over arrays and text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_tag(array, tag: str) -> Column:
    """True when the array holds exactly `tag`; a null array or a null element gives false."""
    return F.coalesce(F.array_contains(_col(array), F.lit(tag)), F.lit(False))


def has_none_of(array, tags: Iterable[str]) -> Column:
    """True when the array holds none of `tags`; null, empty or other tags only count as none."""
    checks = [has_tag(array, t) for t in tags]
    any_hit = checks[0]
    for c in checks[1:]:
        any_hit = any_hit | c
    return ~any_hit


def is_exactly(text, value: str) -> Column:
    """True only when the text equals `value`; null and every other text give false."""
    return _col(text).eqNullSafe(F.lit(value))
