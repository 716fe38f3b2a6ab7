"""Learn the fields of JSON documents that come without a schema.

Each task sums up its documents as one row per path: the kinds of value seen there and the number of
documents that have one.  Such rows merge by a plain grouping, so the documents are read once and only
the summaries are shuffled.

A path is the names from the top joined by ``.``, with ``[]`` for the elements of an array.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One bit for each kind of value, so that a bitwise or merges two summaries.
BOOLEAN, BIGINT, DOUBLE, STRING, ARRAY, STRUCT = (1 << k for k in range(6))
_KINDS = {bool: BOOLEAN, float: DOUBLE, str: STRING, list: ARRAY, dict: STRUCT}
TYPE_NAMES = {0: "string", BOOLEAN: "boolean", BIGINT: "bigint", DOUBLE: "double", BIGINT | DOUBLE: "double",
              STRING: "string", ARRAY: "array", STRUCT: "struct"}
_SUMMARY = "path string, above array<string>, reason string, kinds int, documents long"


def _not_a_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def kinds_by_path(value: object, path: str = "", above: tuple[str, ...] = (), found: dict | None = None) -> dict:
    """{path: (kinds, paths above it)} for everything inside `value`; a null or an absent element has no kind."""
    found = {} if found is None else found
    inner = value.items() if isinstance(value, dict) else ((None, v) for v in value)
    if isinstance(value, list):
        found.setdefault(f"{path}[]", (0, above + (path,)))
    for name, child in inner:
        at = f"{path}[]" if name is None else f"{path}.{name}" if path else name
        over = above + (path,) if path else above
        if isinstance(child, int) and not isinstance(child, bool):
            kind = BIGINT if -2**63 <= child < 2**63 else DOUBLE
        else:
            kind = _KINDS.get(type(child), 0)
        found[at] = (found.get(at, (0,))[0] | kind, over)
        if isinstance(child, (dict, list)):
            kinds_by_path(child, at, over, found)
    return found


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fields: dict[str, list] = {}
        failed = {"not_json": 0, "not_object": 0}
        for text in batch.column(0).to_pylist():
            try:
                document = json.loads(text or "", parse_constant=_not_a_number)
                found = kinds_by_path(document) if isinstance(document, dict) else None
            except (ValueError, RecursionError):
                failed["not_json"] += 1
                continue
            if found is None:
                failed["not_object"] += 1
                continue
            for path, (kinds, above) in found.items():
                entry = fields.setdefault(path, [above, 0, 0])
                entry[1] |= kinds
                entry[2] += kinds > 0
        rows = [(p, list(a), None, k, n) for p, (a, k, n) in fields.items()]
        rows += [(None, None, reason, 0, n) for reason, n in failed.items() if n]
        # A name may hold half of a surrogate pair, which UTF-8 cannot express.
        clean = [tuple(_utf8(v) for v in row) for row in rows]
        yield pa.RecordBatch.from_pylist([dict(zip(("path", "above", "reason", "kinds", "documents"), r)) for r in clean],
                                         pa.schema([("path", pa.string()), ("above", pa.list_(pa.string())),
                                                    ("reason", pa.string()), ("kinds", pa.int32()),
                                                    ("documents", pa.int64())]))


def _utf8(value: object) -> object:
    if isinstance(value, list):
        return [_utf8(v) for v in value]
    return value.encode(errors="replace").decode() if isinstance(value, str) else value


def summarize(documents: DataFrame) -> DataFrame:
    """The merged summary of a table with one column of JSON texts.

    One row per path: `kinds` and `documents`, and the paths `above` it.  Texts that are no JSON object
    are counted in a row for each `reason`, whose path is null.
    """
    return (documents.mapInArrow(_summaries, _SUMMARY).groupBy("path", "reason")
            .agg(F.min("above").alias("above"), F.bit_or("kinds").alias("kinds"), F.sum("documents").alias("documents")))


def fields_of(summary: DataFrame) -> DataFrame:
    """path, type and documents of every field; where kinds differ the type is string and nothing below counts."""
    fields = summary.where(F.col("path").isNotNull())
    names = F.create_map(*(F.lit(x) for pair in TYPE_NAMES.items() for x in pair))
    mixed = fields.where(~F.col("kinds").isin(*TYPE_NAMES)).select(F.col("path").alias("over"))
    below = fields.select("path", F.explode("above").alias("over")).join(mixed, "over").select("path")
    return fields.join(below, "path", "left_anti").select(
        "path", F.coalesce(names[F.col("kinds")], F.lit("string")).alias("type"), "documents")


def rejected_of(summary: DataFrame) -> dict[str, int]:
    """How many texts were no JSON object, by reason."""
    return {r.reason: r.documents for r in summary.where(F.col("path").isNull()).collect()}
