"""Readers of the catalog's Parquet tables.

Each reader returns a lazy DataFrame; Catalyst prunes the columns a job does not use
and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlens.sources.schema import DROP_LINE_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(table_path(folder, name))


def read_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog: one row per printing."""
    return read_table(spark, folder, "cards")


def read_drop_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the bulk downloads: drop_id, line_no, fetched_at, line."""
    return read_table(spark, folder, "card_drops").select(*DROP_LINE_SCHEMA.fieldNames())


def read_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per bulk download, as the source announced it."""
    return read_table(spark, folder, "drop_manifests")


def stream_drop_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the download-line table of `folder` as a stream.

    The table is one Parquet file, a folder of part files, or several of either that are
    numbered (`card_drops-1.parquet`).  At least one must be there at the start.
    """
    path = f"{folder.rstrip('/')}/card_drops{{,-[0-9]*}}.parquet"
    spark.read.schema(DROP_LINE_SCHEMA).parquet(path)  # fails if there is no such table
    reader = spark.readStream.schema(DROP_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
