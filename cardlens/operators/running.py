"""Running totals and maxima over a whole table in a total order, computed in parallel.

The table is range-partitioned and sorted by the order, then checkpointed so its
layout is fixed.  Each partition computes its own running value; the values carried
in from earlier partitions come from a table with one row per partition.  No task
ever holds more than one partition of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.session import shared_root

_AGGS = {"sum": F.sum, "max": F.max}


def with_running(df: DataFrame, order: Sequence[Column], value: str, name: str, how: str = "sum",
                 include_current: bool = True) -> DataFrame:
    """Add `name`: the running sum or max of `value` over rows up to this one in `order`.

    With include_current=False the current row is left out (null before the first
    value).  The order should be total, so that ties cannot reorder rows.
    """
    if how not in _AGGS:
        raise ValueError(f"how must be one of {sorted(_AGGS)}")
    agg = _AGGS[how]
    shared_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True).withColumn("__pid", F.spark_partition_id())
    upto = 0 if include_current else -1
    local_window = Window.partitionBy("__pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    local = ordered.withColumn("__local", agg(value).over(local_window))
    parts = ordered.groupBy("__pid").agg(agg(value).alias("__part"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("__pid", agg("__part").over(before).alias("__carried"))
    if how == "sum":
        combined = F.when(F.col("__local").isNull() & F.col("__carried").isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("__carried"), F.lit(0)) + F.coalesce(F.col("__local"), F.lit(0)))
    else:
        combined = F.greatest(F.col("__carried"), F.col("__local"))
    return (local.join(F.broadcast(carried), "__pid")
                 .withColumn(name, combined)
                 .drop("__pid", "__local", "__carried"))
