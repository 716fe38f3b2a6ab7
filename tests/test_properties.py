"""Properties of the split, the fills, the one-hot encoding and the metrics on generated rows."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardlens.functions.text import parse_digits
from cardlens.operators.features import numeric_features, rarity_features, rarity_index
from cardlens.operators.regression import regression_metrics
from cardlens.operators.sampling import split

_SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

ids = st.lists(st.text(min_size=1, max_size=12), min_size=1, max_size=60, unique=True)


@_SETTINGS
@given(keys=ids, parts=st.integers(min_value=1, max_value=7))
def test_split_is_disjoint_complete_and_stable(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "id string")
    train, test = split(df)
    a_train = {r["id"] for r in train.collect()}
    a_test = {r["id"] for r in test.collect()}
    assert a_train.isdisjoint(a_test) and a_train | a_test == set(keys)
    train2, test2 = split(df.repartition(parts))
    assert {r["id"] for r in train2.collect()} == a_train
    assert {r["id"] for r in test2.collect()} == a_test


texts = st.one_of(st.none(), st.sampled_from(["*", "1+*", "X", "-1", "1.5", "", "99999999999"]),
                  st.integers(min_value=0, max_value=20).map(str))


@_SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.floats(0, 16), st.just(float("nan"))), texts, texts),
                     min_size=1, max_size=40))
def test_filled_numbers_have_no_gaps(spark, rows):
    df = spark.createDataFrame(rows, "cmc double, power string, toughness string").withColumn(
        "edhrec_rank", F.lit(None).cast("long"))
    out = df.select(*[e.alias(n) for n, e in numeric_features(2.5, 3, 4)]).collect()
    for r in out:
        assert all(v is not None for v in r) and r["cmc"] == r["cmc"]
    parsed = df.select(parse_digits("power").alias("p")).collect()
    for (_, raw, _), r in zip(rows, parsed):
        assert r["p"] == (int(raw) if raw is not None and raw.isdigit() and int(raw) < 2**31 else None)


@_SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.sampled_from(["common", "rare", "mythic", "odd"])), min_size=1,
                       max_size=30))
def test_one_hot_rows_set_exactly_one_slot(spark, values):
    rarities = ["common", "rare", "mythic"]
    df = spark.createDataFrame([(v,) for v in values], "rarity string")
    out = df.select(rarity_index(rarities).alias("i"),
                    *[e.cast("int").alias(n) for n, e in rarity_features(rarities)]).collect()
    for r in out:
        slots = list(r)[1:]
        assert sum(slots) == 1 and slots[r["i"]] == 1


@_SETTINGS
@given(pairs=st.lists(st.tuples(st.floats(0, 100), st.floats(0, 100)), min_size=2, max_size=40))
def test_metrics_ignore_row_order(spark, pairs):
    df = spark.createDataFrame(pairs, "price double, prediction double")
    a = regression_metrics(df).first()
    b = regression_metrics(df.orderBy(F.rand(3)).repartition(3)).first()
    assert a["n"] == b["n"]
    assert a["rmse"] == pytest.approx(b["rmse"], rel=1e-9, abs=1e-12)
    if a["r2"] is None:
        assert b["r2"] is None
    else:
        assert a["r2"] == pytest.approx(b["r2"], rel=1e-9, abs=1e-9)
