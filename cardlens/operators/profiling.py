"""Column profiles and missing-value summaries, each in one pass over the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for a floating-point column."""
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def table_profile(df: DataFrame) -> DataFrame:
    """One row per top-level column: column, position, data_type, non_null, rows.

    All counts come from a single aggregation; names and types come from the schema.
    A NaN double counts as missing; an empty array or text counts as present.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(~is_missing(df, f.name)).alias(f"__c{i}") for i, f in enumerate(fields)],
    )
    return counts.select(F.explode(F.array(*[
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(i).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"__c{i}").alias("non_null"),
            F.col("__rows").alias("rows"),
        )
        for i, f in enumerate(fields)
    ])).alias("r")).select("r.*")


def missing_summary(df: DataFrame, columns: Sequence[str], label: str = "field") -> DataFrame:
    """Per column: null_count over all rows; pct_valid over rows with any value; all_null_rows.

    pct_valid is 100 * present / rows with at least one present column, null when no
    row has one.  One aggregation computes every figure.
    """
    missing = [is_missing(df, c) for c in columns]
    all_missing = missing[0]
    for m in missing[1:]:
        all_missing = all_missing & m
    agg = df.agg(
        F.count_if(all_missing).alias("all_null_rows"),
        F.count_if(~all_missing).alias("__any"),
        *[F.count_if(m).alias(f"__n{i}") for i, m in enumerate(missing)],
        *[F.count_if(~m).alias(f"__p{i}") for i, m in enumerate(missing)],
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias(label), F.lit(i).alias("__pos"), F.col(f"__n{i}").alias("null_count"),
                 F.col(f"__p{i}").alias("__present"))
        for i, c in enumerate(columns)
    ])).alias("r")
    return agg.select("all_null_rows", "__any", rows).select(
        F.col(f"r.{label}").alias(label),
        F.col("r.null_count").alias("null_count"),
        F.when(F.col("__any") > 0, F.col("r.__present") * F.lit(100.0) / F.col("__any")).alias("pct_valid"),
        "all_null_rows",
    )


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact mean and count of the usable (non-null, non-NaN) values of each column, in one pass."""
    usable = {c: F.when(~is_missing(df, c), F.col(c).cast("double")) for c in columns}
    agg = df.agg(*[F.avg(u).alias(f"__m{i}") for i, u in enumerate(usable.values())],
                 *[F.count(u).alias(f"__u{i}") for i, u in enumerate(usable.values())])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"__m{i}").alias("mean"), F.col(f"__u{i}").alias("used"))
        for i, c in enumerate(columns)
    ])).alias("r")).select("r.*")
