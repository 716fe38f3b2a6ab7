"""Jobs over downloads whose fields are not all known: infer them, or read them as open maps."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.operators.features import CatalogFeatures
from cardlens.operators.selection import eligible, with_price
from cardlens.plans.drops import load_drops
from cardlens.plans.features import named_features
from cardlens.session import fresh_path
from cardlens.sources.bulk_lines import clean_line, dedupe_lines, without_brackets
from cardlens.sources.json_schema import fields_of, rejected_of, summarize
from cardlens.sources.schema import CARD_SCHEMA
from cardlens.sources.tables import read_drop_lines

_OPEN = T.MapType(T.StringType(), T.StringType())
OPEN_MAPS = ("prices", "legalities")
#: Records by id, with every price and format the source may send.
OPEN_SCHEMA = T.StructType([T.StructField("id", T.StringType())] + [T.StructField(m, _OPEN) for m in OPEN_MAPS])
#: The card catalog's fields, with the same two as open maps.
OPEN_CARD_SCHEMA = T.StructType([T.StructField(f.name, _OPEN if f.name in OPEN_MAPS else f.dataType) for f in CARD_SCHEMA])


def inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every field in the downloads' JSON objects: its path, type and number of documents.

    Lines that are no JSON object are counted in a warning; `drop_quarantine` lists them.
    """
    lines = without_brackets(dedupe_lines(read_drop_lines(spark, folder)))
    path = fresh_path(spark, "json-fields")
    summary = summarize(lines.select(clean_line(F.col("line"))))
    summary.write.parquet(path)
    summary = spark.read.schema(summary.schema).parquet(path)
    for reason, lines_lost in sorted(rejected_of(summary).items()):
        logging.getLogger(__name__).warning("%d lines hold no JSON object (%s)", lines_lost, reason)
    return fields_of(summary)


def map_entries(records: DataFrame, maps: tuple[str, ...] = OPEN_MAPS) -> DataFrame:
    """One row per record and entry of its map columns: field, name and value."""
    def entry(field: str):
        return lambda e: F.struct(F.lit(field).alias("field"), e["key"].alias("name"), e["value"].alias("value"))

    entries = [F.coalesce(F.transform(F.map_entries(m), entry(m)),
                          F.array().cast("array<struct<field:string,name:string,value:string>>")) for m in maps]
    return records.select("drop_id", "line_no", "id", F.inline(F.concat(*entries)))


def custom_schema_load(spark: SparkSession, folder: str, schema: T.StructType = OPEN_SCHEMA) -> DataFrame:
    """Download records read with a schema of the caller's, as one row per entry of their maps."""
    maps = tuple(f.name for f in schema if isinstance(f.dataType, T.MapType))
    return map_entries(load_drops(spark, folder, schema).records(spark), maps)


def open_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The price model's features of each id's newest download record, with a flag for every format found."""
    newest = Window.partitionBy("id").orderBy(*(F.col(c).desc() for c in ("fetched_at", "drop_id", "line_no")))
    records = load_drops(spark, folder, OPEN_CARD_SCHEMA).records(spark)
    current = records.withColumn("_version", F.row_number().over(newest)).where("_version = 1")
    path = fresh_path(spark, "open-cards")
    with_price(eligible(current)).drop("_version").write.parquet(path)
    cards = spark.read.parquet(path)
    return named_features(cards, CatalogFeatures().fit(cards))
