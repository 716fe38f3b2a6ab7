"""Merging batches into a catalog split by id: only the buckets that a batch touches are written."""

from __future__ import annotations

import glob
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from cardlens.plans import drops as batch
from cardlens.sources.bulk_lines import classify_lines
from cardlens.streaming import drops, jobs, versioned
from tests.conftest import tables


def written_buckets(root, number):
    return {int(p.rsplit("=", 1)[1]) for p in glob.glob(f"{root}/catalog/batch={number}/buckets=*/bucket=*")}


def test_batches_write_only_what_they_touch(spark):
    folder = tables("sf0.001")
    cards = spark.read.parquet(f"{folder}/cards.parquet")
    lines = classify_lines(spark.read.parquet(f"{folder}/card_drops.parquet").dropDuplicates(["drop_id", "line_no"])).cache()
    root = os.path.join(tempfile.mkdtemp(prefix="cardlens-merge-"), "out")
    merge = drops.catalog_merge_batch(root, cards, rows_per_bucket=20)

    part = F.pmod(F.xxhash64("drop_id", "line_no"), F.lit(10))
    merge(spark, lines.where(part < 5), 0)
    every = written_buckets(root, 0)
    assert len(every) > 10

    one = lines.where((part >= 5) & (F.col("outcome") == "record")).orderBy("id").limit(1)
    merge(spark, one, 1)
    assert len(written_buckets(root, 1)) == 1 and written_buckets(root, 0) == every

    merge(spark, lines.where("outcome = 'skip'"), 2)  # no records, nothing to write
    assert not written_buckets(root, 2)

    # The last batch runs twice, as after a failure, and brings the earlier line once more.
    for _ in range(2):
        merge(spark, lines.where(part >= 5), 3)
    key = ["id", "last_drop_id", "last_fetched_at", "name", "prices"]
    got = jobs.merged_catalog_table(spark, drops.StreamPaths(root, ""), cards).select(*key)
    want = batch.drop_merge(spark, folder).select(*key)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_an_empty_catalog_fills_up(spark):
    cards = spark.read.parquet(f"{tables('sf0.001')}/cards.parquet").limit(0)
    lines = classify_lines(spark.read.parquet(f"{tables('sf0.001')}/card_drops.parquet")).cache()
    root = os.path.join(tempfile.mkdtemp(prefix="cardlens-merge-"), "out")
    merge = drops.catalog_merge_batch(root, cards)
    merge(spark, lines.where("outcome = 'skip'"), 0)
    assert versioned.latest_buckets(spark, f"{root}/catalog") is None
    merge(spark, lines, 1)
    ids = lines.where("outcome = 'record'").select("id").distinct().count()
    assert jobs.merged_catalog_table(spark, drops.StreamPaths(root, ""), cards).count() == ids
