"""Upsert download records into the catalog: every printing id keeps its newest version.

The newest version is the record with the latest fetch time; a catalog row counts
as older than any download, and ties go to the higher download id, then the higher
line number.  The kept version replaces the whole row.  Because the choice depends
only on the versions themselves, the order downloads arrive in and repeated
downloads do not change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.operators.joins import MAX_BROADCAST_ROWS
from cardlens.sources.schema import CARD_COLUMNS

VERSION_COLUMNS = ("last_drop_id", "last_fetched_at")


def as_versions(cards: DataFrame, columns: Sequence[str] = CARD_COLUMNS) -> DataFrame:
    """Catalog rows in merge form: the card columns plus an empty version."""
    return cards.select(*columns,
                        F.lit(None).cast("long").alias("last_drop_id"),
                        F.lit(None).cast("timestamp").alias("last_fetched_at"),
                        F.lit(None).cast("long").alias("__line_no"))


def records_as_versions(records: DataFrame, columns: Sequence[str] = CARD_COLUMNS) -> DataFrame:
    """Download records in merge form."""
    return records.select(*columns,
                          F.col("drop_id").alias("last_drop_id"),
                          F.col("fetched_at").alias("last_fetched_at"),
                          F.col("line_no").alias("__line_no"))


def newest_first() -> list:
    """Version order, newest first; a row without a version (from the catalog) is oldest."""
    return [F.col("last_fetched_at").desc_nulls_last(), F.col("last_drop_id").desc_nulls_last(),
            F.col("__line_no").desc_nulls_last()]


def keep_newest(versions: DataFrame) -> DataFrame:
    """One row per id: its newest version (shuffle by id; groups are one id's versions)."""
    w = Window.partitionBy("id").orderBy(*newest_first())
    return (versions.withColumn("__n", F.row_number().over(w))
                    .where(F.col("__n") == 1)
                    .drop("__n"))


def merge_records(catalog: DataFrame, records: DataFrame, keep_line_no: bool = False,
                  max_broadcast_ids: int = MAX_BROADCAST_ROWS, columns: Sequence[str] = CARD_COLUMNS) -> DataFrame:
    """Merge download records into catalog rows; the result has the card columns and
    `last_drop_id`, `last_fetched_at` (null for rows that come from the catalog).

    `catalog` may be a plain catalog (card columns only) or an earlier merge result.
    With `keep_line_no` the result also keeps `last_line_no`, so that a later merge
    into it breaks ties within one download exactly as a single merge would.
    `columns` names the card columns to merge, `id` among them, for callers that use few.

    The records are reduced to one newest version per id first.  When those ids fit a
    broadcast (checked against `max_broadcast_ids`), only the catalog rows they touch
    are shuffled and merged; every other row passes through without a shuffle.
    Otherwise the whole catalog is merged by id in one shuffle.
    """
    if set(VERSION_COLUMNS) <= set(catalog.columns):
        line = F.col("last_line_no") if "last_line_no" in catalog.columns else F.lit(None).cast("long")
        base = catalog.select(*columns, *VERSION_COLUMNS, line.alias("__line_no"))
    else:
        base = as_versions(catalog, columns)
    newest = keep_newest(records_as_versions(records, columns))
    ids = newest.select("id")
    if ids.limit(max_broadcast_ids + 1).count() <= max_broadcast_ids:
        ids = F.broadcast(ids)
        untouched = base.join(ids, "id", "left_anti")
        touched = keep_newest(base.join(ids, "id", "left_semi").unionByName(newest))
        merged = untouched.unionByName(touched)
    else:
        merged = keep_newest(base.unionByName(newest))
    extra = [F.col("__line_no").alias("last_line_no")] if keep_line_no else []
    return merged.select(*columns, *VERSION_COLUMNS, *extra)
