"""Streaming jobs over the download-line table of a folder.

Each job reads the folder's download lines as a stream, runs until every available
file is processed (the `availableNow` trigger), and returns the table it keeps.  Output
and checkpoint live in a fresh folder under the session's shared root; started again
on the same paths, a job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators.catalog_merge import VERSION_COLUMNS, merge_records
from cardlens.plans.model import fit_and_save_scorer
from cardlens.session import fresh_path
from cardlens.sources.schema import CARD_COLUMNS
from cardlens.sources.tables import read_cards, stream_drop_lines
from cardlens.streaming import drops, versioned
from cardlens.streaming.drops import StreamPaths


def new_paths(spark: SparkSession, name: str) -> StreamPaths:
    root = fresh_path(spark, name)
    return StreamPaths(output=f"{root}/output", checkpoint=f"{root}/checkpoint")


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _latest(spark: SparkSession, root: str, empty_schema: str) -> DataFrame:
    out = versioned.latest_version(spark, root)
    return out if out is not None else spark.createDataFrame([], empty_schema)


# -- readers of the kept tables ------------------------------------------------

def drop_counts_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    counts = _latest(spark, f"{paths.output}/counts",
                     "drop_id bigint, lines bigint, records bigint, bad_lines bigint, distinct_ids bigint, "
                     "fetched_at timestamp")
    return counts.select("drop_id", "fetched_at", "lines", "records", "bad_lines", "distinct_ids")


def price_coverage_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    t = _latest(spark, paths.output, "field string, position int, null_count bigint, records bigint, any_price bigint")
    return t.orderBy("position").select(
        "field", "records", "null_count",
        F.when(F.col("any_price") > 0,
               (F.col("records") - F.col("null_count")) * F.lit(100.0) / F.col("any_price")).alias("pct_valid"))


def keyword_counts_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _latest(spark, paths.output, "keyword string, count bigint").select("keyword", "count")


def daily_prices_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    t = _latest(spark, paths.output, "day date, records bigint, eur_present bigint, eur_sum double, eur_n bigint")
    return t.select("day", "records", "eur_present",
                    F.when(F.col("eur_n") > 0, F.col("eur_sum") / F.col("eur_n")).alias("mean_eur"))


def merged_catalog_table(spark: SparkSession, paths: StreamPaths, initial: DataFrame) -> DataFrame:
    root = f"{paths.output}/catalog"
    latest = versioned.latest_buckets(spark, root)
    if latest is None:
        return merge_records(initial, initial.limit(0).select(
            *CARD_COLUMNS, F.lit(None).cast("long").alias("drop_id"),
            F.lit(None).cast("long").alias("line_no"), F.lit(None).cast("timestamp").alias("fetched_at")))
    return versioned.read_buckets(spark, root, latest).select(*CARD_COLUMNS, *VERSION_COLUMNS)


def merge_quarantine_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Bad lines set aside while merging, from every batch."""
    out = versioned.all_versions(spark, f"{paths.output}/quarantine")
    if out is None:
        return spark.createDataFrame([], "drop_id bigint, line_no bigint, fetched_at timestamp, line string, "
                                         "reason string")
    return out.select("drop_id", "line_no", "fetched_at", "line", "reason")


# -- jobs ------------------------------------------------------------------------

def stream_catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the download lines, appended as they arrive."""
    paths = new_paths(spark, "stream-load")
    _await(drops.start_catalog_load(stream_drop_lines(spark, folder), paths))
    return drops.loaded_records(spark, paths)


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Bad download lines with their reason, set aside as they arrive."""
    paths = new_paths(spark, "stream-quarantine")
    _await(drops.start_catalog_load(stream_drop_lines(spark, folder), paths))
    return drops.loaded_quarantine(spark, paths)


def stream_drop_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-download counts of lines, records, bad lines and distinct ids."""
    paths = new_paths(spark, "stream-drop-counts")
    _await(drops.start_running_counts(stream_drop_lines(spark, folder), paths,
                                      drops.drop_counts_batch(paths.output), columns=drops.COUNTED_COLUMNS))
    return drop_counts_table(spark, paths)


def stream_price_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of missing price fields over arriving records."""
    paths = new_paths(spark, "stream-price-coverage")
    _await(drops.start_running_counts(stream_drop_lines(spark, folder), paths,
                                      drops.price_coverage_batch(paths.output)))
    return price_coverage_table(spark, paths)


def stream_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running keyword counts over arriving eligible records."""
    paths = new_paths(spark, "stream-keyword-counts")
    _await(drops.start_running_counts(stream_drop_lines(spark, folder), paths,
                                      drops.keyword_counts_batch(paths.output)))
    return keyword_counts_table(spark, paths)


def daily_download_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of fetch: records, eur present and mean eur price, late downloads included."""
    paths = new_paths(spark, "daily-download-prices")
    _await(drops.start_running_counts(stream_drop_lines(spark, folder), paths,
                                      drops.daily_prices_batch(paths.output)))
    return daily_prices_table(spark, paths)


def drop_stream_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog kept current by upserting every arriving record."""
    paths = new_paths(spark, "stream-merge")
    cards = read_cards(spark, folder)
    _await(drops.start_running_counts(stream_drop_lines(spark, folder), paths,
                                      drops.catalog_merge_batch(paths.output, cards)))
    return merged_catalog_table(spark, paths, cards)


def stream_price_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted prices for arriving eligible records without one, from the saved model."""
    model_path = fresh_path(spark, "price-scorer")
    fit_and_save_scorer(spark, read_cards(spark, folder), model_path)
    model = PipelineModel.load(model_path)
    paths = new_paths(spark, "stream-price-scoring")
    _await(drops.start_scoring(stream_drop_lines(spark, folder), model, paths))
    return spark.read.parquet(paths.output)
