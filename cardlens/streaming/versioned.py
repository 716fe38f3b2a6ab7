"""Per-batch versioned tables: exactly-once results from `foreachBatch`.

A micro-batch writes its result to `<root>/batch=<id>` with overwrite, computed only
from its own rows and from versions of earlier batches.  When a batch runs again
after a failure it reads the same inputs and overwrites the same folder, so a restart
neither loses nor doubles an effect.  Readers take the latest version.

A large table is split into buckets by a hash of its key.  A batch then writes only the
buckets that it changes, and readers take the latest version of each bucket.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def version_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, batch_id))


def _versions(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(root)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # nothing written yet
            return None
        raise


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The newest version (optionally older than batch `before`), or None when there is none."""
    versions = _versions(spark, root)
    if versions is None:
        return None
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    newest = versions.agg(F.max("batch")).first()[0]
    if newest is None:
        return None
    return spark.read.parquet(version_path(root, newest))


def all_versions(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """Every version together, with its `batch` column (optionally only older ones)."""
    versions = _versions(spark, root)
    if versions is not None and before is not None:
        versions = versions.where(F.col("batch") < before)
    return versions


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_buckets(df: DataFrame, root: str, batch_id: int, key: str, buckets: int) -> None:
    """Write the buckets that df has rows of; df holds each of them in full."""
    (df.withColumns({"buckets": F.lit(buckets), "bucket": bucket_of(key, buckets)}).repartition("bucket")
       .write.mode("overwrite").partitionBy("buckets", "bucket").parquet(version_path(root, batch_id)))


def latest_buckets(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, dict[int, int]] | None:
    """The table's number of buckets and the newest batch of each, or None when nothing is written."""
    versions = all_versions(spark, root, before)
    rows = [] if versions is None else versions.groupBy("buckets", "bucket").agg(F.max("batch").alias("batch")).collect()
    return (rows[0].buckets, {r.bucket: r.batch for r in rows}) if rows else None


def read_buckets(spark: SparkSession, root: str, latest: tuple[int, dict[int, int]],
                 wanted: Iterable[int] | None = None) -> DataFrame | None:
    """The newest rows of the wanted buckets (default: all), or None when none of them has rows."""
    buckets, batches = latest
    paths = [f"{version_path(root, batches[b])}/buckets={buckets}/bucket={b}"
             for b in (batches if wanted is None else wanted) if b in batches]
    return spark.read.parquet(*paths) if paths else None
