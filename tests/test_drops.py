"""Download jobs against a plain-Python reading of the same lines."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardlens.operators.catalog_merge import merge_records
from cardlens.plans import drops
from cardlens.sources.bulk_lines import classify_lines, quarantine_of, records_of
from tests import drop_reference as ref
from tests.conftest import tables

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("which", FOLDERS)
def test_catalog_load_and_quarantine(spark, which):
    folder = tables(which)
    lines = ref.read_lines(folder)
    loaded = drops.load_drops(spark, folder)
    got = {(r["drop_id"], r["line_no"], r["id"], r["name"]) for r in loaded.records(spark).collect()}
    want = {(x["drop_id"], x["line_no"], x["obj"]["id"], x["obj"].get("name")) for x in lines if x["outcome"] == "record"}
    assert got == want
    bad = {(r["drop_id"], r["line_no"], r["reason"], r["line"]) for r in loaded.quarantine(spark).collect()}
    assert bad == {(x["drop_id"], x["line_no"], x["reason"], x["line"]) for x in lines if x["outcome"] == "bad"}


@pytest.mark.parametrize("which", FOLDERS)
def test_drop_audit(spark, which):
    folder = tables(which)
    lines = ref.read_lines(folder)
    got = {r["drop_id"]: r for r in drops.drop_audit(spark, folder).collect()}
    for drop_id in {x["drop_id"] for x in lines}:
        mine = [x for x in lines if x["drop_id"] == drop_id]
        row = got[drop_id]
        assert row["lines"] == len(mine)
        assert row["records"] == sum(x["outcome"] == "record" for x in mine)
        assert row["bad_lines"] == sum(x["outcome"] == "bad" for x in mine)
        assert row["distinct_ids"] == len({x["obj"]["id"] for x in mine if x["outcome"] == "record"})
        if row["declared_records"] is not None:
            assert row["complete"] == (row["records"] == row["declared_records"])


@pytest.mark.parametrize("which", FOLDERS)
def test_drop_merge(spark, which):
    folder = tables(which)
    want = ref.merged(folder)
    rows = drops.drop_merge(spark, folder).select("id", "last_drop_id", "name", "prices.eur").collect()
    assert len(rows) == len(want)
    assert {r["id"]: (r["last_drop_id"], r["name"], r["eur"]) for r in rows} == want


@pytest.mark.parametrize("which", FOLDERS)
def test_drop_replay_ends_at_merge(spark, which):
    folder = tables(which)
    replay = drops.drop_replay(spark, folder).orderBy("step").collect()
    merged = drops.drop_merge(spark, folder)
    last = replay[-1]
    assert last["catalog_rows"] == merged.count()
    assert last["eur_rows"] == merged.where(F.col("prices.eur").isNotNull()).count()
    assert [r["step"] for r in replay] == list(range(1, len(replay) + 1))


def test_drop_replay_step_by_step(spark):
    folder = tables("sf0.01")
    lines = ref.read_lines(folder)
    import pyarrow.parquet as pq

    cards = pq.read_table(f"{folder}/cards.parquet", columns=["id", "prices"]).to_pylist()
    state = {c["id"]: (c["prices"] or {}).get("eur") is not None for c in cards}
    order = sorted({(x["fetched_at"], x["drop_id"]) for x in lines})
    expected = []
    for step, (_, drop_id) in enumerate(order, 1):
        recs = sorted((x for x in lines if x["drop_id"] == drop_id and x["outcome"] == "record"),
                      key=lambda x: x["line_no"])
        latest = {x["obj"]["id"]: (x["obj"].get("prices") or {}).get("eur") is not None for x in recs}
        new = sum(1 for i in latest if i not in state)
        state.update(latest)
        expected.append((step, drop_id, len(state), new, len(latest) - new, sum(state.values())))
    got = [tuple(r) for r in drops.drop_replay(spark, folder).orderBy("step").collect()]
    assert got == expected


def test_made_up_lines_are_classified(spark):
    # Made-up download lines covering each outcome; none comes from a real download.
    texts = [
        "﻿[",
        '  {"id":"a1","name":"Caf\\u00e9","cmc":2.0},',
        '{"id":"a2","name":"Café","keywords":["Flying"]}',
        "null,",
        '{"id":5,"name":"number id"}',
        '{"name":"no id at all"}',
        '{"id":"a3","cmc":"abc"}',
        '{"id":"a4","name":"cut off',
        "<html><body>502</body></html>",
        '{"error":"rate limited"}',
        "   ",
        "]",
    ]
    df = spark.createDataFrame([(1, i, None, t) for i, t in enumerate(texts)],
                               "drop_id long, line_no long, fetched_at timestamp, line string")
    classified = classify_lines(df)
    recs = {r["id"]: r["name"] for r in records_of(classified).collect()}
    assert recs == {"a1": "Café", "a2": "Café"}
    reasons = {r["line_no"]: r["reason"] for r in quarantine_of(classified).collect()}
    assert reasons == {3: "not_object", 4: "no_id", 5: "no_id", 6: "bad_field", 7: "not_json",
                       8: "not_json", 9: "no_id"}
    for i, t in enumerate(texts):
        outcome, reason, _ = ref.classify(t)
        assert reasons.get(i) == reason, (i, t)


def test_merge_is_order_independent_and_idempotent(spark):
    folder = tables("sf0.01")
    cards = spark.read.parquet(f"{folder}/cards.parquet")
    records = drops.load_drops(spark, folder).records(spark)
    ids = [r["drop_id"] for r in records.select("drop_id").distinct().orderBy("drop_id").collect()]
    once = merge_records(cards, records)
    stepwise = cards
    for d in reversed(ids):
        stepwise = merge_records(stepwise, records.where(F.col("drop_id") == d), keep_line_no=True)
    twice = merge_records(merge_records(cards, records, keep_line_no=True), records)
    key = ["id", "last_drop_id", "name"]
    a = Counter(tuple(r) for r in once.select(*key).collect())
    assert a == Counter(tuple(r) for r in stepwise.select(*key).collect())
    assert a == Counter(tuple(r) for r in twice.select(*key).collect())


def test_merge_paths_agree(spark):
    folder = tables("odd")
    cards = spark.read.parquet(f"{folder}/cards.parquet")
    records = drops.load_drops(spark, folder).records(spark)
    key = ["id", "last_drop_id", "last_fetched_at", "name"]
    small = merge_records(cards, records).select(*key)
    whole = merge_records(cards, records, max_broadcast_ids=0).select(*key)
    assert Counter(tuple(r) for r in small.collect()) == Counter(tuple(r) for r in whole.collect())
