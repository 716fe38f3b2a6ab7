"""Frequency tables of array elements and text tokens.

Counting is one exploded `groupBy`: Spark aggregates partially on the map side, so a
value held by a third of all rows still reaches the shuffle as one partial count per
partition.  Ranks over a whole frequency table are assigned without moving the table
into one task (see `with_global_rank`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.operators.joins import lookup_join
from cardlens.session import shared_root

# Frequency order: most frequent first, then value ascending by code point.
def frequency_order(count: str = "count", value: str = "value") -> list[Column]:
    return [F.col(count).desc(), F.col(value).asc()]


def element_counts(df: DataFrame, array, value: str = "value") -> DataFrame:
    """Occurrences of each non-null array element: a repeat in one array counts twice."""
    arr = F.col(array) if isinstance(array, str) else array
    return (df.select(F.explode(arr).alias(value))
              .where(F.col(value).isNotNull())
              .groupBy(value).count())


def family_counts(df: DataFrame, families: Mapping[str, Column]) -> DataFrame:
    """Element counts of several array expressions in one scan and one shuffle.

    Returns (family, value, count); `families` maps a family name to an array column.
    """
    def tag(name: str):
        return lambda v: F.struct(F.lit(name).alias("family"), v.alias("value"))

    tagged = [F.transform(F.coalesce(arr, F.array().cast("array<string>")), tag(name))
              for name, arr in families.items()]
    return (df.select(F.inline(F.concat(*tagged)))
              .where(F.col("value").isNotNull())
              .groupBy("family", "value").count())


def with_global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add the 0-based position of each row in a total order, computed in parallel.

    The rows are range-partitioned and sorted, then checkpointed so the layout is fixed;
    each row's rank is its offset inside its partition plus the sizes of the partitions
    before it.  Only one small row per partition is combined in a single place.  The
    order must be total (no ties) for ranks to be repeatable.
    """
    shared_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    pos = (ordered.withColumn("__pid", F.spark_partition_id())
                  .withColumn("__local", F.monotonically_increasing_id()
                              - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    sizes = pos.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    return (pos.join(F.broadcast(offsets), "__pid")
               .withColumn(name, (F.col("__off") + F.col("__local")).cast("int"))
               .drop("__pid", "__local", "__off"))


def ranked_counts(counts: DataFrame, value: str = "value", count: str = "count", name: str = "rank") -> DataFrame:
    """A frequency table with each value's 0-based rank by count, then value."""
    return with_global_rank(counts, frequency_order(count, value), name)


def top_values(counts: DataFrame, k: int, value: str = "value", count: str = "count",
               name: str = "rank") -> DataFrame:
    """The `k` most frequent values with their rank; k = -1 keeps all.

    A bounded k is a distributed top-k (each partition keeps k rows).
    """
    if k < -1:
        raise ValueError(f"k must be -1 (all) or at least 0, got {k}")
    if k == -1:
        return ranked_counts(counts, value, count, name)
    top = counts.orderBy(*frequency_order(count, value)).limit(k)
    return top.withColumn(name, (F.row_number().over(Window.orderBy(*frequency_order(count, value))) - 1).cast("int"))


def collect_top_values(counts: DataFrame, k: int, value: str = "value", count: str = "count") -> list[tuple[str, int]]:
    """The `k` most frequent (value, count) pairs on the driver, most frequent first.

    k = -1 asks for all values, which then become part of a model and must fit in memory.
    """
    if k < -1:
        raise ValueError(f"k must be -1 (all) or at least 0, got {k}")
    ordered = counts.orderBy(*frequency_order(count, value))
    rows = (ordered if k == -1 else ordered.limit(k)).collect()
    return [(r[value], int(r[count])) for r in rows]


def support_size(counts: DataFrame, min_count: int, count: str = "count") -> Column:
    """Aggregate expression: the number of values occurring at least `min_count` times."""
    return F.count_if(F.col(count) >= min_count)


def with_rank_within(df: DataFrame, group: str, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add the 0-based position of each row inside its group, computed in parallel.

    One global rank over (group, order) is taken, then each group's first rank is
    subtracted; the table of first ranks has one row per group.  Group values must
    not be null.
    """
    ranked = with_global_rank(df, [F.col(group).asc(), *order], "__r")
    starts = ranked.groupBy(group).agg(F.min("__r").alias("__start"))
    return (lookup_join(ranked, starts, [group])
                  .withColumn(name, (F.col("__r") - F.col("__start")).cast("int"))
                  .drop("__r", "__start"))
