"""Price ranges, estimates by models that never saw a card, and model drift.  Cards and prices are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cardlens.operators.price_ranges import range_stage
from cardlens.operators.regression import ForestSettings
from cardlens.plans.valuation import drift, fit_ranges, priced_rows, unseen_estimates
from tests.conftest import tables

SMALL = ForestSettings(num_trees=3, max_depth=3)


def scored(spark, seed: int, n: int):
    """Predictions whose errors grow with the price."""
    draw = random.Random(seed)
    rows = [(p, p * draw.lognormvariate(0, 0.5)) for p in (draw.lognormvariate(0, 1) for _ in range(n))]
    return spark.createDataFrame(rows, "prediction double, price double")


def test_ranges_hold_nine_in_ten_new_prices(spark):
    held = range_stage(scored(spark, 1, 4000)).transform(scored(spark, 2, 4000))
    assert held.where("low <= prediction and prediction <= high").count() == 4000
    inside = F.avg(F.expr("int(price between low and high)"))
    assert held.agg(inside).first()[0] == pytest.approx(0.9, abs=0.025)
    dear = held.orderBy(F.desc("prediction")).limit(400)
    assert dear.agg(inside).first()[0] > 0.8


@pytest.mark.parametrize("rows", [[(1.0, 3.0)], [(1.0, 2.0)] * 500, [(1.0, 2.0)] * 300 + [(2.0, 2.0)] * 5])
def test_few_or_equal_calibration_rows(spark, rows):
    stage = range_stage(spark.createDataFrame(rows, "prediction double, price double"))
    found = stage.transform(spark.createDataFrame([(0.5,), (1.0,), (9.0,)], "prediction double")).collect()
    assert all(r.low <= r.prediction <= r.high for r in found)
    assert found[1].high == rows[0][1]


def test_no_calibration_rows(spark):
    with pytest.raises(ValueError):
        range_stage(spark.createDataFrame([], "prediction double, price double"))


@pytest.fixture(scope="module")
def priced(spark):
    return priced_rows(spark.read.parquet(f"{tables('sf0.001')}/cards.parquet"), "oracle_id").cache()


def test_ranges_are_part_of_the_saved_model(spark, priced, tmp_path):
    from pyspark.ml import PipelineModel

    model = fit_ranges(priced, SMALL)
    model.write().save(str(tmp_path / "model"))
    again = PipelineModel.load(str(tmp_path / "model"))
    first, second = ({r.id: (r.low, r.high) for r in m.transform(priced).collect()} for m in (model, again))
    assert first == second and len(first) == priced.count()


def test_no_printing_teaches_its_own_estimate(priced):
    found = {r.id: r for r in unseen_estimates(priced, SMALL).collect()}
    assert len(found) == priced.count()
    folds = {}
    for r in found.values():
        assert folds.setdefault(r.oracle_id, r.fold) == r.fold
        others = [o.price for o in found.values() if o.fold != r.fold]
        assert min(others) <= r.estimate <= max(others)
    one = priced.first().oracle_id
    dearer = priced.withColumn("price", F.when(F.col("oracle_id") == one, F.col("price") * 1000).otherwise(F.col("price")))
    for r in unseen_estimates(dearer, SMALL).collect():
        if r.fold == folds[one]:
            assert r.estimate == found[r.id].estimate


def test_no_printing_teaches_a_sparse_forest(priced, monkeypatch):
    monkeypatch.setitem(globals(), "SMALL", ForestSettings(num_trees=3, max_depth=3, sparse=True))
    test_no_printing_teaches_its_own_estimate(priced)


def test_no_estimate_without_other_cards(priced):
    found = unseen_estimates(priced.limit(1), SMALL).collect()
    assert [r.estimate for r in found] == [None]


def test_drift(spark):
    rows = [(1, True, "t", 2.0, 1.0), (1, True, "t", 4.0, 5.0), (1, False, "t", 3.0, 1.0), (2, True, "u", 1.0, 1.0)]
    found = drift(spark.createDataFrame(rows, "drop_id long, known boolean, fetched_at string, price double, prediction double"), 3.0)
    assert {tuple(r) for r in found.collect()} == {
        (1, True, "t", 2, 3.0, 0.0, 1.0, 1.0), (1, False, "t", 1, 3.0, 2.0, 2.0, 0.0), (2, True, "u", 1, 1.0, 0.0, 0.0, 2.0)}
