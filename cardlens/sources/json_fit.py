"""Tell whether JSON values fit a schema, at any depth.

Spark's JSON reader turns an object or array into its JSON text where the schema has a text field, so
such a value looks like a good one.  A schema from `open_texts` reads each text as a variant instead,
which keeps the value's own kind; `fits` then checks every one of them, and a cast to the wanted
schema gives the texts.  All other types are checked by the reader itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def open_texts(kind: T.DataType) -> T.DataType:
    """`kind` with a variant in place of every text."""
    if isinstance(kind, T.StringType):
        return T.VariantType()
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(open_texts(kind.elementType))
    if isinstance(kind, T.MapType):
        return T.MapType(kind.keyType, open_texts(kind.valueType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, open_texts(f.dataType)) for f in kind])
    return kind


def fits(value: Column, kind: T.DataType, only_text: bool = False) -> Column:
    """Whether each text of `kind` is one in `value`, which was read with `open_texts(kind)`.

    Nulls fit.  Numbers and booleans fit a text as they are written, but not in a map: its names are
    open, so nothing else tells what a value is.
    """
    if isinstance(kind, T.StringType):
        found = F.schema_of_variant(value)
        good = found.isin("STRING", "VOID") if only_text else ~found.rlike(r"\A(OBJECT|ARRAY)")
    elif isinstance(kind, T.ArrayType):
        good = F.forall(value, lambda v: fits(v, kind.elementType, only_text))
    elif isinstance(kind, T.MapType):
        good = F.forall(F.map_values(value), lambda v: fits(v, kind.valueType, True))
    elif isinstance(kind, T.StructType):
        good = reduce(Column.__and__, (fits(value.getField(f.name), f.dataType, only_text) for f in kind))
    else:
        return F.lit(True)
    return F.coalesce(good, F.lit(True))
