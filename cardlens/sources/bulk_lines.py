"""Classify and parse the raw lines of bulk-download files.

A bulk file is a JSON array written one object per line.  Each line is cleaned
(leading byte-order mark, surrounding white space and one trailing comma removed),
array brackets and empty lines are skipped, and every other line is parsed once
with the fixed catalog schema.  A line is a record when it is a JSON object with a
string `id` whose fields fit the schema; any other line is bad, with a reason:

* ``not_json``   - the text does not parse as JSON;
* ``not_object`` - it parses to something other than an object (such as ``null``);
* ``no_id``      - the object has no string ``id``;
* ``bad_field``  - a field does not fit its column type.

The reason is worked out only for lines that fail, so good lines are parsed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.sources.json_fit import fits, open_texts
from cardlens.sources.schema import CARD_COLUMNS, CARD_SCHEMA, LINE_COLUMNS

_CORRUPT = "_corrupt"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                  "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_schema(schema: T.StructType) -> T.StructType:
    """A line as the only element of an array with a field behind it.

    Spark's parser stops after the first complete value, so text after a line's object would else go unnoticed.
    """
    return T.StructType([
        T.StructField("lines", T.ArrayType(open_texts(schema))),
        T.StructField("end", T.IntegerType()),
        T.StructField(_CORRUPT, T.StringType()),
    ])


RECORD = "record"
BAD = "bad"
SKIP = "skip"


def clean_line(line: Column) -> Column:
    """Strip a leading byte-order mark, surrounding white space and one trailing comma."""
    no_bom = F.regexp_replace(line, "\\A\ufeff", "")
    trimmed = F.regexp_replace(no_bom, r"\A\s+|\s+\z", "")
    return F.regexp_replace(trimmed, r",\z", "")


def _kept(df: DataFrame, name: str, value: Column) -> DataFrame:
    """df with `value` as a column that is worked out once, before any filter or column that uses it.

    Spark would copy the expression of a plain column into every later filter.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def classify_lines(lines: DataFrame, keep: Sequence[str] = (), schema: T.StructType = CARD_SCHEMA) -> DataFrame:
    """Add `outcome` (record, bad or skip), `reason` (bad lines only) and the columns of `schema`.

    The schema says which fields a record has, at any depth, and must name a text field `id`.  Fields
    that it lacks are ignored; `json_fit` says what fits those that it has.

    `lines` has drop_id, line_no, fetched_at and line, and the `keep` columns are
    carried along.  The schema's columns are null on lines that are not records.
    """
    text = F.col("__text")
    whole = F.concat(F.lit('{"lines":['), text, F.lit('],"end":1}'))
    skip = text.isin("[", "]", "")
    parsed = F.col("__p.lines")[0]
    alone = (F.size("__p.lines") == 1) & F.col("__p.end").isNotNull() & F.col(f"__p.{_CORRUPT}").isNull()
    is_record = F.coalesce(
        text.startswith("{") & alone & (F.schema_of_variant(parsed.getField("id")) == F.lit("STRING"))
        & fits(parsed, schema), F.lit(False))
    outcome = F.when(skip, F.lit(SKIP)).when(is_record, F.lit(RECORD)).otherwise(F.lit(BAD))
    checked = F.try_parse_json(whole)
    single = F.try_variant_get(checked, "$.end", "int").isNotNull() & F.try_variant_get(checked, "$.lines[1]", "variant").isNull()
    value = F.when(single, F.try_variant_get(checked, "$.lines[0]", "variant"))
    value_id_type = F.schema_of_variant(F.try_variant_get(value, "$.id", "variant"))
    reason = (F.when(value.isNull(), F.lit("not_json"))
               .when(~F.schema_of_variant(value).startswith("OBJECT"), F.lit("not_object"))
               .when(F.coalesce(value_id_type != F.lit("STRING"), F.lit(True)), F.lit("no_id"))
               .otherwise(F.lit("bad_field")))
    cleaned = lines.select(*LINE_COLUMNS, "line", *keep, clean_line(F.col("line")).alias("__text"))
    read = _kept(cleaned, "__p", F.when(~skip, F.from_json(whole, _parse_schema(schema), _PARSE_OPTIONS)))
    judged = _kept(read, "outcome", outcome)
    record = F.when(F.col("outcome") == RECORD, parsed)
    return judged.select(
        *LINE_COLUMNS, "line", *keep, "outcome",
        F.when(F.col("outcome") == BAD, reason).alias("reason"),
        *[record.getField(f.name).cast(f.dataType).alias(f.name) for f in schema],
    )


def without_brackets(lines: DataFrame) -> DataFrame:
    """The lines that hold more than an array bracket, told by their text before any is parsed."""
    return lines.where(~F.coalesce(clean_line(F.col("line")).isin("[", "]", ""), F.lit(False)))


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per (drop_id, line_no): repeated rows are re-delivered copies."""
    return lines.dropDuplicates(["drop_id", "line_no"])


def records_of(classified: DataFrame, columns: Sequence[str] = CARD_COLUMNS) -> DataFrame:
    """Record lines as rows of the schema's columns plus their drop_id, line_no and fetched_at."""
    return classified.where(F.col("outcome") == RECORD).select(*columns, *LINE_COLUMNS)


def quarantine_of(classified: DataFrame) -> DataFrame:
    """Bad lines with their original text and the reason they failed."""
    return classified.where(F.col("outcome") == BAD).select(*LINE_COLUMNS, "line", "reason")
