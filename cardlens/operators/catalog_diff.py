"""What differs between two versions of catalog rows, field by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.sources.schema import CARD_SCHEMA


def _plain(value: Column, kind: T.DataType) -> Column:
    """value with NaN as null, and with a record of nulls for each null record in an array."""
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(value), value)
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
        return F.transform(value, lambda v: F.struct(*(v.getField(f.name).alias(f.name) for f in kind.elementType)))
    return value


def _shown(value: Column, kind: T.DataType) -> Column:
    """Text as it is, anything else as JSON."""
    if isinstance(kind, T.StringType):
        return value
    return F.to_json(value if isinstance(kind, T.ArrayType) else value.cast("variant"))


def _parts(schema: T.StructType, prefix: str = "") -> list[tuple[str, T.DataType]]:
    """Path and type of every column, with the parts of a record in its place."""
    found = []
    for f in schema:
        own = prefix + f.name
        found += _parts(f.dataType, f"{own}.") if isinstance(f.dataType, T.StructType) else [(own, f.dataType)]
    return found


def changed_fields(before: DataFrame, after: DataFrame, schema: T.StructType = CARD_SCHEMA, key: str = "id") -> DataFrame:
    """key, change, field, old and new for each row of `after` that is not in `before` or differs from it.

    A new row is 'added', without a field.  A row in both is 'changed' once for each field with another
    value; records count by their parts, such as prices.eur.  Rows only in `before` are ignored, so `after`
    may hold just the rows that may have changed.  The key must be unique on both sides.
    """
    own = [f.name for f in schema if f.name != key]
    both = (after.select(key, F.struct(*own).alias("_new"))
            .join(before.select(key, F.struct(*own).alias("_old")), key, "left"))

    def entry(path: str, kind: T.DataType) -> Column:
        old, new = (_plain(F.col(f"{side}.{path}"), kind) for side in ("_old", "_new"))
        return F.when(~old.eqNullSafe(new), F.struct(
            F.lit("changed").alias("change"), F.lit(path).alias("field"),
            _shown(old, kind).alias("old"), _shown(new, kind).alias("new")))

    nothing = F.lit(None).cast("string")
    added = F.array(F.struct(F.lit("added").alias("change"), nothing.alias("field"), nothing.alias("old"), nothing.alias("new")))
    changes = F.array_compact(F.array(*(entry(*part) for part in _parts(schema) if part[0] != key)))
    return both.select(key, F.inline(F.when(F.col("_old").isNull(), added).otherwise(changes)))
