"""Read bulk JSON files from a folder into catalog rows.

Two layouts are supported:

* ``lines`` - JSON Lines, or a JSON array written one object per line.  Files are
  read as text and split across tasks.
* ``array`` - an indented (pretty-printed) JSON array per file.  Such a file is one
  JSON document, which one task reads whole and takes apart into its elements.

Both classify each record by the same rule as a download line, so bad ones never become
rows.  A file that is not one complete array is bad as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlens.sources.bulk_lines import RECORD, classify_lines, clean_line, without_brackets
from cardlens.sources.schema import CARD_SCHEMA

LAYOUTS = ("lines", "array")


def _elements(files: DataFrame) -> DataFrame:
    """One line for each element of each file's array; a file that is no array stays one line."""
    # Spark's parser stops after the first complete value; the field behind it shows that nothing follows.
    whole = F.concat(F.lit('{"all":'), clean_line(F.col("value")), F.lit(',"end":1}'))
    parsed = files.select("value", "source_file", F.from_json(whole, "all array<variant>, end int").alias("p"))
    complete = F.col("p.all").isNotNull() & F.col("p.end").isNotNull()
    texts = F.transform("p.all", lambda v: F.coalesce(F.to_json(v), F.lit("null")))
    return parsed.select(F.explode(F.when(complete, texts).otherwise(F.array("value"))).alias("value"), "source_file")


def read_bulk_files(spark: SparkSession, folder: str, layout: str = "lines", with_bad_lines: bool = False,
                    schema: StructType = CARD_SCHEMA) -> DataFrame:
    """Rows of `schema` from every JSON file under `folder`, plus `source_file`.

    With `with_bad_lines` every line or element is kept with its text, `outcome` and
    `reason`, not only the records.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, got {layout!r}")
    text = spark.read.text(folder, wholetext=layout == "array").select("value", F.input_file_name().alias("source_file"))
    lines = (text if layout == "lines" else _elements(text)).select(
        F.lit(None).cast("long").alias("drop_id"),
        F.lit(None).cast("long").alias("line_no"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.col("value").alias("line"),
        "source_file",
    )
    classified = classify_lines(without_brackets(lines), keep=["source_file"], schema=schema)
    if with_bad_lines:
        return classified
    return classified.where(F.col("outcome") == RECORD).select(*schema.names, "source_file")
