"""Streaming jobs: arriving in several files and batches, restarted midway, they end
with the same tables as the batch jobs."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardlens.plans import drops as batch
from cardlens.sources.tables import stream_drop_lines
from cardlens.streaming import drops as live
from cardlens.streaming import jobs
from cardlens.streaming.drops import StreamPaths
from tests.conftest import tables


def _split_files(folder: str, parts: int = 4) -> tuple[str, list[str]]:
    """Copy the download lines into `parts` files, shuffled, with some rows repeated in a later file."""
    table = pq.read_table(f"{folder}/card_drops.parquet")
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    staging = tempfile.mkdtemp(prefix="cardlens-stream-src-")
    files = []
    for p in range(parts):
        idx = order[p::parts]
        if p > 0:
            idx = idx + order[(p - 1)::parts][:25]   # re-delivered rows from the previous file
        path = os.path.join(staging, f"card_drops-{p}.parquet")
        pq.write_table(table.take(pa.array(idx)), path)
        files.append(path)
    return staging, files


def _run_in_two_starts(spark, files, start):
    """Stream the first half of the files, stop, then the rest on the same checkpoint."""
    watched = tempfile.mkdtemp(prefix="cardlens-stream-in-")
    root = tempfile.mkdtemp(prefix="cardlens-stream-out-")
    paths = StreamPaths(os.path.join(root, "output"), os.path.join(root, "checkpoint"))
    half = len(files) // 2
    for group in (files[:half], files[half:]):
        for f in group:
            os.link(f, os.path.join(watched, os.path.basename(f)))
        q = start(stream_drop_lines(spark, watched, max_files_per_trigger=1), paths)
        q.awaitTermination()
        assert q.exception() is None
    return paths


@pytest.fixture(scope="module")
def split_sf(spark):
    return _split_files(tables("sf0.01"))[1]


def test_stream_load_equals_batch_load(spark, split_sf):
    paths = _run_in_two_starts(spark, split_sf, live.start_catalog_load)
    folder = tables("sf0.01")
    loaded = batch.load_drops(spark, folder)
    key = ["drop_id", "line_no", "id", "name", "cmc"]
    assert Counter(tuple(r) for r in live.loaded_records(spark, paths).select(*key).collect()) == \
        Counter(tuple(r) for r in loaded.records(spark).select(*key).collect())
    qkey = ["drop_id", "line_no", "reason", "line"]
    assert Counter(tuple(r) for r in live.loaded_quarantine(spark, paths).select(*qkey).collect()) == \
        Counter(tuple(r) for r in loaded.quarantine(spark).select(*qkey).collect())


def test_stream_drop_counts_equal_audit(spark, split_sf):
    holder = {}

    def start(lines, paths):
        holder["paths"] = paths
        return live.start_running_counts(lines, paths, live.drop_counts_batch(paths.output))

    paths = _run_in_two_starts(spark, split_sf, start)
    got = {r["drop_id"]: tuple(r)[2:] for r in jobs.drop_counts_table(spark, paths).collect()}
    audit = batch.drop_audit(spark, tables("sf0.01"))
    want = {r["drop_id"]: (r["lines"], r["records"], r["bad_lines"], r["distinct_ids"]) for r in audit.collect()
            if r["lines"] > 0}
    assert got == want


def test_running_counts_write_one_file_for_each_download(spark, tmp_path):
    folder, paths = tables("sf0.01"), StreamPaths(f"{tmp_path}/output", f"{tmp_path}/checkpoint")
    live.start_running_counts(stream_drop_lines(spark, folder), paths, live.drop_counts_batch(paths.output),
                              columns=live.COUNTED_COLUMNS).awaitTermination()
    found = {r.drop_id: r for r in jobs.drop_counts_table(spark, paths).collect()}
    assert found == {r.drop_id: r for r in batch.drop_audit(spark, folder).where("lines > 0").select(*jobs.drop_counts_table(spark, paths).columns).collect()}
    downloads = [*(tmp_path / "output" / "pairs").glob("batch=*/drop_id=*")]
    assert downloads and all(len([*d.glob("*.parquet")]) == 1 for d in downloads)


def test_stream_merge_equals_batch_merge(spark, split_sf):
    folder = tables("sf0.01")
    cards = spark.read.parquet(f"{folder}/cards.parquet")

    def start(lines, paths):
        return live.start_running_counts(lines, paths, live.catalog_merge_batch(paths.output, cards))

    paths = _run_in_two_starts(spark, split_sf, start)
    key = ["id", "last_drop_id", "last_fetched_at", "name", "cmc"]
    got = jobs.merged_catalog_table(spark, paths, cards).select(*key)
    want = batch.drop_merge(spark, folder).select(*key)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())
    qkey = ["drop_id", "line_no", "reason"]
    bad = jobs.merge_quarantine_table(spark, paths).select(*qkey)
    assert Counter(tuple(r) for r in bad.collect()) == Counter(
        tuple(r) for r in batch.drop_quarantine(spark, folder).select(*qkey).collect())


def test_stream_counts_equal_batch_counts(spark, split_sf):
    folder = tables("sf0.01")
    records = batch.load_drops(spark, folder).records(spark)

    def start_kw(lines, paths):
        return live.start_running_counts(lines, paths, live.keyword_counts_batch(paths.output))

    paths = _run_in_two_starts(spark, split_sf, start_kw)
    from cardlens.operators.selection import eligible

    want = Counter({r["k"]: r["n"] for r in eligible(records).select(F.explode("keywords").alias("k"))
                    .where(F.col("k").isNotNull()).groupBy("k").agg(F.count("*").alias("n")).collect()})
    assert Counter({r["keyword"]: r["count"] for r in jobs.keyword_counts_table(spark, paths).collect()}) == want

    def start_day(lines, paths):
        return live.start_running_counts(lines, paths, live.daily_prices_batch(paths.output))

    paths = _run_in_two_starts(spark, split_sf, start_day)
    got = {r["day"]: (r["records"], r["eur_present"]) for r in jobs.daily_prices_table(spark, paths).collect()}
    day = F.to_date(F.col("fetched_at"))
    want = {r["d"]: (r["n"], r["e"]) for r in records.groupBy(day.alias("d")).agg(
        F.count("*").alias("n"), F.count("prices.eur").alias("e")).collect()}
    assert got == want


def test_stream_scoring_equals_batch_scoring(spark, split_sf):
    from pyspark.ml import PipelineModel

    from cardlens.operators.regression import ForestSettings
    from cardlens.operators.selection import unpriced_eligible
    from cardlens.plans.model import fit_and_save_scorer

    folder = tables("sf0.01")
    cards = spark.read.parquet(f"{folder}/cards.parquet")
    path = os.path.join(tempfile.mkdtemp(prefix="cardlens-scorer-"), "model")
    fit_and_save_scorer(spark, cards, path, ForestSettings(num_trees=8, max_depth=5, seed=42))
    model = PipelineModel.load(path)

    paths = _run_in_two_starts(spark, split_sf, lambda lines, p: live.start_scoring(lines, model, p))
    got = {(r["drop_id"], r["line_no"]): (r["id"], r["prediction"])
           for r in spark.read.parquet(paths.output).collect()}
    records = batch.load_drops(spark, folder).records(spark)
    want = {(r["drop_id"], r["line_no"]): (r["id"], r["prediction"])
            for r in model.transform(unpriced_eligible(records)).select("drop_id", "line_no", "id", "prediction")
            .collect()}
    assert got == want and got


def test_state_store_choice_is_left_to_the_caller(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    hdfs = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    try:
        spark.conf.set(key, hdfs)
        live.prefer_disk_state(spark)
        assert spark.conf.get(key) == hdfs
        spark.conf.unset(key)
        live.prefer_disk_state(spark)
        assert spark.conf.get(key).endswith("RocksDBStateStoreProvider")
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
