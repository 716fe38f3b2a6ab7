"""Bulk-download jobs: load and quarantine lines, audit downloads, merge and replay them.

Lines are deduplicated on (drop_id, line_no) once, classified in one parse, and
written to one table partitioned by outcome; records and quarantined lines are
both read back from it, so a load parses every line exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlens.operators.catalog_diff import changed_fields
from cardlens.operators.catalog_merge import keep_newest, merge_records, records_as_versions
from cardlens.operators.joins import lookup_join
from cardlens.operators.running import with_running
from cardlens.operators.vocabulary import with_global_rank
from cardlens.operators.profiling import missing_summary
from cardlens.operators.selection import TRAINING_SOURCES, eligible, flatten_struct
from cardlens.plans.model import train_price_model
from cardlens.session import fresh_path
from cardlens.sources.bulk_lines import (
    BAD, RECORD, classify_lines, dedupe_lines, quarantine_of, records_of, without_brackets,
)
from cardlens.sources.schema import CARD_COLUMNS, CARD_SCHEMA, LINE_COLUMNS, PRICE_FIELDS
from cardlens.sources.tables import read_cards, read_drop_lines, read_manifests


@dataclass(frozen=True)
class LoadedDrops:
    """A written load of download lines: records and bad lines, partitioned by outcome."""

    path: str
    schema: StructType
    fields: tuple[str, ...] = CARD_COLUMNS

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)

    def records(self, spark: SparkSession) -> DataFrame:
        return records_of(self.table(spark), self.fields)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return quarantine_of(self.table(spark))


def classified_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated download lines with their outcome, reason and card columns."""
    return classify_lines(dedupe_lines(read_drop_lines(spark, folder)))


def load_lines(classified: DataFrame, path: str, fields: tuple[str, ...] = CARD_COLUMNS) -> LoadedDrops:
    """Write classified lines to one table partitioned by outcome.

    A record keeps no raw text; a bad line keeps its text and reason.
    """
    out = classified.withColumn("line", F.when(F.col("outcome") == BAD, F.col("line")))
    out.write.partitionBy("outcome").parquet(path)
    return LoadedDrops(path, out.schema, fields)


def load_drops(spark: SparkSession, folder: str, schema: StructType = CARD_SCHEMA) -> LoadedDrops:
    """Load the download lines of a folder as records of `schema` and bad lines."""
    lines = without_brackets(dedupe_lines(read_drop_lines(spark, folder)))
    return load_lines(classify_lines(lines, schema=schema), fresh_path(spark, "drop-load"), tuple(schema.names))


def record_columns(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Some columns of every record with its drop_id, line_no and fetched_at, parsed and written once."""
    lines = without_brackets(read_drop_lines(spark, folder))
    rows = classify_lines(lines).select(*LINE_COLUMNS, "outcome", *columns)
    path = fresh_path(spark, "record-columns")
    # Repeated lines go after the parse, so the shuffle carries no line text.
    rows.dropDuplicates(["drop_id", "line_no"]).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path).where(F.col("outcome") == RECORD).drop("outcome")


def catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every record line of the downloads as a catalog row with its drop, line and fetch time."""
    return load_drops(spark, folder).records(spark)


def drop_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Download lines that are neither records nor brackets, with the reason each failed."""
    bad = quarantine_of(classified_lines(spark, folder))
    path = fresh_path(spark, "quarantine")
    bad.write.parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def drop_counts(classified: DataFrame) -> DataFrame:
    """Per download: fetch time, distinct lines, records, bad lines and distinct record ids."""
    return classified.groupBy("drop_id").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("outcome") == RECORD).alias("records"),
        F.count_if(F.col("outcome") == BAD).alias("bad_lines"),
        F.count_distinct(F.when(F.col("outcome") == RECORD, F.col("id"))).alias("distinct_ids"),
    )


def drop_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each download's line counts against its manifest's declared record count."""
    # Repeated lines go after the parse, so the shuffle carries no line text.
    lines = classify_lines(read_drop_lines(spark, folder)).select("drop_id", "line_no", "fetched_at", "outcome", "id")
    counts = drop_counts(dedupe_lines(lines)).drop("fetched_at")
    manifests = (read_manifests(spark, folder).dropDuplicates(["drop_id"])
                 .select("drop_id", "fetched_at", "declared_records"))
    joined = manifests.join(counts, "drop_id", "full_outer")
    zero = F.lit(0).cast("long")
    return joined.select(
        "drop_id", "fetched_at", "declared_records",
        *[F.coalesce(c, zero).alias(c) for c in ("lines", "records", "bad_lines", "distinct_ids")],
        (F.coalesce("records", zero) == F.col("declared_records")).alias("complete"),
    )


def _downloads(lines: DataFrame) -> DataFrame:
    """One row per download: drop_id, fetched_at and its distinct line count.

    Only line numbers are counted, so the line text is never read or shuffled.
    """
    return lines.groupBy("drop_id").agg(F.min("fetched_at").alias("fetched_at"),
                                        F.count_distinct("line_no").alias("lines"))


def late_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Downloads whose fetch time is earlier than that of some download with a smaller id.

    The latest fetch time before each download is a running maximum over the
    per-download table in drop_id order, computed partition by partition.
    """
    drops = _downloads(read_drop_lines(spark, folder))
    marked = with_running(drops, [F.col("drop_id")], "fetched_at", "newest_before", how="max",
                          include_current=False)
    return (marked.where(F.col("newest_before") > F.col("fetched_at"))
                  .select("drop_id", "fetched_at", "newest_before",
                          (F.unix_seconds("newest_before") - F.unix_seconds("fetched_at")).alias("lag_seconds"),
                          "lines"))


def merged_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalog with every download merged in and read it back."""
    loaded = load_drops(spark, folder)
    path = fresh_path(spark, "merged-catalog")
    merge_records(read_cards(spark, folder), loaded.records(spark)).write.parquet(path)
    return spark.read.parquet(path)


def drop_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog after upserting every download record: each id's newest version."""
    return merged_catalog(spark, folder)


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What merging the downloads changes: each printing added, and each field with its old and new value.

    Only the newest record of each id is compared, so the catalog itself is not merged or written.
    """
    newest = keep_newest(records_as_versions(load_drops(spark, folder).records(spark)))
    return changed_fields(read_cards(spark, folder), newest)


def drop_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog's size, new, replaced and eur-priced ids after each download, in fetch order.

    Downloads are applied in (fetched_at, drop_id) order, so each step's record of an
    id is newer than every earlier version and always replaces it.  The whole replay
    is therefore computed at once: per id, its versions ordered by step show when it
    first appears and how its eur presence changes; per step these are summed and the
    running totals are taken partition by partition over the per-download table.
    """
    cards = read_cards(spark, folder)
    records = record_columns(spark, folder, "id", "prices.eur")
    drops = _downloads(read_drop_lines(spark, folder))
    steps = with_global_rank(drops.select("drop_id", "fetched_at"), [F.col("fetched_at"), F.col("drop_id")], "step") \
        .select("drop_id", (F.col("step") + 1).alias("step"))

    per_id_step = lookup_join(
        records.groupBy("id", "drop_id").agg(F.max_by(F.col("eur").isNotNull(), F.col("line_no")).alias("eur")),
        steps, ["drop_id"])
    base = cards.select("id", F.col("prices.eur").isNotNull().alias("__base_eur"))
    history = per_id_step.join(base, "id", "left")
    w = Window.partitionBy("id").orderBy("step")
    previous = F.lag("eur").over(w)
    first = F.row_number().over(w) == 1
    is_new = first & F.col("__base_eur").isNull()
    prior_eur = F.when(first, F.coalesce(F.col("__base_eur"), F.lit(False))).otherwise(previous)
    changes = history.select(
        "step",
        is_new.alias("is_new"),
        (F.col("eur").cast("int") - prior_eur.cast("int")).alias("eur_delta"),
    )
    per_step = changes.groupBy("step").agg(
        F.count_if("is_new").alias("new_ids"),
        F.count_if(~F.col("is_new")).alias("replaced_ids"),
        F.sum("eur_delta").alias("eur_delta"),
    )
    rows0, eur0 = cards.agg(F.count(F.lit(1)), F.count_if(F.col("prices.eur").isNotNull())).first()
    table = steps.join(per_step, "step", "left").na.fill(0, ["new_ids", "replaced_ids", "eur_delta"])
    table = with_running(table, [F.col("step")], "new_ids", "__new_total")
    table = with_running(table, [F.col("step")], "eur_delta", "__eur_total")
    return table.select(
        "step", "drop_id",
        (F.lit(rows0) + F.col("__new_total")).cast("long").alias("catalog_rows"),
        F.col("new_ids").cast("long"), F.col("replaced_ids").cast("long"),
        (F.lit(eur0) + F.col("__eur_total")).cast("long").alias("eur_rows"),
    )


def merged_price_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Price coverage of the catalog after every download is merged in."""
    records = record_columns(spark, folder, "id", "prices")
    newest = records.groupBy("id").agg(F.max_by("prices", F.struct("fetched_at", "drop_id", "line_no")).alias("prices"))
    # A download record always replaces the catalog's row.
    untouched = read_cards(spark, folder).select("id", "prices").join(newest, "id", "left_anti")
    return missing_summary(flatten_struct(untouched.unionByName(newest), "prices"), PRICE_FIELDS)


def merged_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The eligible cards of the merged catalog, written with only the columns that the price model uses."""
    records = record_columns(spark, folder, *TRAINING_SOURCES)
    rows = eligible(merge_records(read_cards(spark, folder), records, columns=TRAINING_SOURCES))
    path = fresh_path(spark, "merged-training-rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def merged_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain and evaluate the price model on the merged catalog."""
    run = train_price_model(merged_training_rows(spark, folder))
    metrics = spark.createDataFrame(run.metrics().collect(), run.metrics().schema)
    run.release()
    return metrics
