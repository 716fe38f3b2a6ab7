"""A uniform shuffle of all rows into shards whose sizes differ by one row at most.

Rows lie in partitions by a hash. Shuffling all rows at once and looking at where each partition's rows
go would give a matrix of counts with the multivariate hypergeometric law; that matrix is drawn first.
Each partition then permutes its rows and deals them out by its counts, the shards exchange them, and
each shard permutes what it got. Every order of all rows is equally likely, and no sort sees them all.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.llm.tables import read_documents, text_or_empty, written

SHARDS = 8
SEED = 42
#: Partitions of the matrix. Their number decides the order, so it does not follow the cluster's settings.
PARTS = 1024


def communication_matrix(rows: list[int], columns: list[int], seed: int) -> np.ndarray:
    """How many rows each partition sends to each shard; both lists have the same sum."""
    draw = np.random.default_rng(seed)
    left = np.array(columns, np.int64)
    out = np.zeros((len(rows), len(columns)), np.int64)
    for i, size in enumerate(rows):
        # One shard after another, since numpy's joint draw stops at a thousand million rows.
        rest = int(left.sum())
        for j in range(len(left)):
            rest -= int(left[j])
            out[i, j] = _hypergeometric(draw, int(left[j]), rest, size)
            size -= out[i, j]
        left -= out[i]
    return out


def _hypergeometric(draw: np.random.Generator, good: int, bad: int, size: int) -> int:
    most = 10**9 - 1
    if good < most and bad < most:
        return int(draw.hypergeometric(good, bad, size)) if size else 0
    half = size // 2  # a draw of two parts, the second from what the first has left
    if size <= 1:
        return int(size and draw.random() * (good + bad) < good)
    first = _hypergeometric(draw, good, bad, half)
    return first + _hypergeometric(draw, good - first, bad - (half - first), size - half)


def shuffled(df: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """df with `shard`, from 0, and `slot`, the row's place in its shard, without gaps.

    The order comes from hashes of whole rows and the seed, so reruns agree; equal rows are
    interchangeable. Columns of these two names are replaced.
    """
    df = df.drop("shard", "slot")
    content = [F.col(c) for c, kind in df.dtypes if "map<" not in kind]

    def order(step: int) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(step), *content)

    keyed = (df.withColumn("_first", order(1)).withColumn("_second", order(2))
             .withColumn("_part", F.pmod(F.xxhash64("_first"), F.lit(PARTS)).cast("int")))
    sizes = dict(keyed.groupBy("_part").count().collect())
    total = sum(sizes.values())
    even = [total // shards + (k < total % shards) for k in range(shards)]
    names = sorted(sizes)
    matrix = communication_matrix([sizes[k] for k in names], even, seed).cumsum(axis=1)
    # A row for each partition and a number for each shard: small at any size of the table.
    cuts = df.sparkSession.createDataFrame(list(zip(names, matrix.tolist())), "_part int, _cuts array<long>")
    place = F.row_number().over(Window.partitionBy("_part").orderBy("_first", "_second"))
    dealt = (keyed.withColumn("_place", place).join(F.broadcast(cuts), "_part")
             .withColumn("shard", F.size(F.filter("_cuts", lambda c: c < F.col("_place"))))
             .withColumn("_range", F.shiftrightunsigned("_second", 40) % PARTS))
    # Each shard's new order is sorted range by range.
    counts = written(dealt.groupBy("shard", "_range").count(), "shard-ranges")
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    slot = F.row_number().over(Window.partitionBy("shard", "_range").orderBy("_second", "_first"))
    return (dealt.join(offsets, ["shard", "_range"]).withColumn("slot", F.col("_before") + slot - 1)
            .select(*df.columns, "shard", "slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal row counts, each in random order."""
    text = text_or_empty()
    return shuffled(read_documents(spark, folder)).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
