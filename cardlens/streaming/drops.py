"""Streaming jobs over bulk-download lines.

Every stream first drops repeated (drop_id, line_no) rows with Structured
Streaming's deduplication state, then classifies lines exactly as the batch load
does.  Sinks are exactly-once: the Parquet file sink with its commit log for
appended rows, and per-batch versioned tables (see `versioned`) for running
counts and the merged catalog.  Stopping and restarting from the checkpoint
resumes at the first uncommitted batch.

Late downloads are never dropped: no watermark discards rows, so the
deduplication state keeps one key per distinct line.  Unless the session names a
state store, the jobs keep that state in RocksDB rather than in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardlens.functions.text import parse_number
from cardlens.operators.catalog_merge import merge_records
from cardlens.operators.selection import eligible, unpriced_eligible
from cardlens.sources.bulk_lines import BAD, RECORD, SKIP, classify_lines, quarantine_of, records_of
from cardlens.sources.schema import DROP_LINE_SCHEMA, PRICE_FIELDS
from cardlens.streaming import versioned


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its output and its checkpoint."""

    output: str
    checkpoint: str


def classified_stream(lines: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Deduplicate arriving lines on (drop_id, line_no) and classify them; `columns` (default: all) are kept.

    With few columns, repeated lines go after the parse, so the shuffle carries no line text.
    """
    if columns:
        return classify_lines(lines).select(*columns).dropDuplicates(["drop_id", "line_no"])
    return classify_lines(lines.dropDuplicates(["drop_id", "line_no"]))


_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a provider is set.

    The deduplication state grows with the number of distinct lines; the default
    provider holds it all in executor memory.
    """
    if spark.conf.get(_STATE_STORE_KEY, None) is None:
        spark.conf.set(_STATE_STORE_KEY, _ROCKSDB)


def _run(writer, available_now: bool, spark: SparkSession) -> StreamingQuery:
    prefer_disk_state(spark)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# -- record and quarantine tables ------------------------------------------

def start_catalog_load(lines: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Append records and bad lines to one Parquet table partitioned by outcome."""
    out = (classified_stream(lines).where(F.col("outcome") != SKIP)
           .withColumn("line", F.when(F.col("outcome") == BAD, F.col("line"))))
    writer = (out.writeStream.format("parquet").partitionBy("outcome")
              .option("path", paths.output).option("checkpointLocation", paths.checkpoint)
              .outputMode("append"))
    return _run(writer, available_now, lines.sparkSession)


def _loaded(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The written lines; a stream without any leaves no file to take a schema from."""
    schema = classify_lines(spark.createDataFrame([], DROP_LINE_SCHEMA)).schema
    return spark.read.schema(schema).parquet(paths.output)


def loaded_records(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return records_of(_loaded(spark, paths))


def loaded_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return quarantine_of(_loaded(spark, paths))


# -- running counts ----------------------------------------------------------

def _accumulate(spark: SparkSession, root: str, batch_id: int, delta: DataFrame,
                keys: list[str], sums: list[str], mins: list[str] = ()) -> None:
    previous = versioned.latest_version(spark, root, before=batch_id)
    combined = delta if previous is None else previous.unionByName(delta)
    total = combined.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums],
                                        *[F.min(c).alias(c) for c in mins])
    versioned.write_version(total, root, batch_id)


def start_running_counts(lines: DataFrame, paths: StreamPaths,
                         per_batch: Callable[[SparkSession, DataFrame, int], None],
                         available_now: bool = True, columns: Sequence[str] = ()) -> StreamingQuery:
    """Feed each deduplicated, classified micro-batch to `per_batch(spark, batch, id)`, with the `columns` it uses."""
    classified = classified_stream(lines, columns)

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_batch(batch.sparkSession, batch, batch_id)

    writer = (classified.writeStream.foreachBatch(handle)
              .option("checkpointLocation", paths.checkpoint).outputMode("append"))
    return _run(writer, available_now, lines.sparkSession)


#: What `drop_counts_batch` reads of each line.
COUNTED_COLUMNS = ("drop_id", "line_no", "fetched_at", "outcome", "id")
#: A download's ids are written in one file for so many of its lines.
LINES_PER_FILE = 1_000_000


def drop_counts_batch(root: str) -> Callable[[SparkSession, DataFrame, int], None]:
    """Per download: lines, records, bad lines and distinct record ids, kept up to date.

    Distinct ids are counted exactly: a batch's (drop_id, id) pairs are checked against
    the pairs of earlier batches, and only new pairs add to the count.  The pairs are
    stored partitioned by download, which lets the join on the batch's downloads prune.
    """
    counts_root, pairs_root = f"{root}/counts", f"{root}/pairs"

    def per_batch(spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*COUNTED_COLUMNS).persist()
        pairs = (batch.where(F.col("outcome") == RECORD).groupBy("drop_id", "id")
                 .agg(F.floor(F.min("line_no") / LINES_PER_FILE).alias("part")))
        earlier = versioned.all_versions(spark, pairs_root, before=batch_id)
        if earlier is not None:
            touched = pairs.select("drop_id").distinct()
            earlier = earlier.select("drop_id", "id").join(touched, "drop_id", "left_semi")
            pairs = pairs.join(earlier, ["drop_id", "id"], "left_anti")
        # Else every task would write a file for each download.
        pairs = pairs.repartition("drop_id", "part").drop("part")
        pairs.write.mode("overwrite").partitionBy("drop_id").parquet(versioned.version_path(pairs_root, batch_id))
        new_ids = spark.read.schema(pairs.schema).parquet(versioned.version_path(pairs_root, batch_id)).groupBy("drop_id").agg(
            F.count(F.lit(1)).alias("distinct_ids"))
        delta = (batch.groupBy("drop_id").agg(
                    F.min("fetched_at").alias("fetched_at"),
                    F.count(F.lit(1)).alias("lines"),
                    F.count_if(F.col("outcome") == RECORD).alias("records"),
                    F.count_if(F.col("outcome") == BAD).alias("bad_lines"))
                 .join(new_ids, "drop_id", "left").na.fill(0, ["distinct_ids"]))
        _accumulate(spark, counts_root, batch_id, delta, ["drop_id"],
                    ["lines", "records", "bad_lines", "distinct_ids"], ["fetched_at"])
        batch.unpersist()

    return per_batch


def price_coverage_batch(root: str) -> Callable[[SparkSession, DataFrame, int], None]:
    """Per price field: records, null count and records with any price, kept up to date."""
    def per_batch(spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        recs = batch.where(F.col("outcome") == RECORD)
        missing = [F.col("prices").getField(f).isNull() for f in PRICE_FIELDS]
        all_missing = missing[0]
        for m in missing[1:]:
            all_missing = all_missing & m
        agg = recs.agg(F.count(F.lit(1)).alias("records"), F.count_if(~all_missing).alias("any_price"),
                       *[F.count_if(m).alias(f) for f, m in zip(PRICE_FIELDS, missing)])
        delta = agg.select("records", "any_price", F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.lit(i).alias("position"), F.col(f).alias("null_count"))
            for i, f in enumerate(PRICE_FIELDS)])).alias("r")).select("r.*", "records", "any_price")
        _accumulate(spark, root, batch_id, delta, ["field", "position"], ["null_count", "records", "any_price"])

    return per_batch


def keyword_counts_batch(root: str) -> Callable[[SparkSession, DataFrame, int], None]:
    """Keyword occurrences over eligible records, kept up to date."""
    def per_batch(spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        recs = eligible(batch.where(F.col("outcome") == RECORD))
        delta = (recs.select(F.explode("keywords").alias("keyword")).where(F.col("keyword").isNotNull())
                     .groupBy("keyword").agg(F.count(F.lit(1)).alias("count")))
        _accumulate(spark, root, batch_id, delta, ["keyword"], ["count"])

    return per_batch


def daily_prices_batch(root: str) -> Callable[[SparkSession, DataFrame, int], None]:
    """Per UTC day of fetch: records, eur present, and the sum and count of parsed prices."""
    def per_batch(spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        recs = batch.where(F.col("outcome") == RECORD)
        day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
        price = parse_number(F.col("prices.eur"))
        delta = recs.groupBy(day.alias("day")).agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("prices.eur").isNotNull()).alias("eur_present"),
            F.sum(price).alias("eur_sum"), F.count(price).alias("eur_n"))
        _accumulate(spark, root, batch_id, delta, ["day"], ["records", "eur_present", "eur_sum", "eur_n"])

    return per_batch


#: Rows of the first catalog in a bucket, about: what one changed card makes a batch write again.
ROWS_PER_BUCKET = 100_000


def catalog_merge_batch(root: str, initial: DataFrame,
                        rows_per_bucket: int = ROWS_PER_BUCKET) -> Callable[[SparkSession, DataFrame, int], None]:
    """Upsert each batch's records into the catalog, starting from `initial`, and set its bad
    lines aside.

    The catalog (`<root>/catalog`) is split into buckets by id.  The first batch writes all of
    them, later ones only those that their records fall into; the bad lines go to
    `<root>/quarantine`.  Both are written under the batch id, so a batch that runs again
    rebuilds the same versions; a late download never beats a newer version.  Older versions
    of a bucket stay on disk.
    """
    catalog_root, quarantine_root = f"{root}/catalog", f"{root}/quarantine"

    def per_batch(spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        versioned.write_version(quarantine_of(batch), quarantine_root, batch_id)
        records = records_of(batch)
        latest = versioned.latest_buckets(spark, catalog_root, before=batch_id)
        if latest is None:
            buckets, current = initial.count() // rows_per_bucket + 1, initial
        else:
            buckets = latest[0]
            touched = [r.bucket for r in records.select(versioned.bucket_of("id", buckets).alias("bucket")).distinct().collect()]
            current = versioned.read_buckets(spark, catalog_root, latest, touched)
            current = initial.limit(0) if current is None else current
        if latest is None or touched:
            merged = merge_records(current, records, keep_line_no=True)
            versioned.write_buckets(merged, catalog_root, batch_id, "id", buckets)
        batch.unpersist()

    return per_batch


def start_scoring(lines: DataFrame, model: PipelineModel, paths: StreamPaths,
                  available_now: bool = True) -> StreamingQuery:
    """Predict a price for arriving eligible records without one, appending to a Parquet table."""
    recs = records_of(classified_stream(lines))
    scored = model.transform(unpriced_eligible(recs)).select("drop_id", "line_no", "id", "prediction")
    writer = (scored.writeStream.format("parquet").option("path", paths.output)
              .option("checkpointLocation", paths.checkpoint).outputMode("append"))
    return _run(writer, available_now, lines.sparkSession)
