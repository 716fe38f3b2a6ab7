"""Cross-validation, model errors on held-out cards, and flags for rules-text words.  Cards are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from cardlens.operators.model_selection import FOLDS, held_out_errors, tune_forest, with_fold
from cardlens.operators.regression import ForestSettings, forest
from cardlens.operators.selection import eligible
from cardlens.plans.comparison import priced_vectors, rules_text_words, with_text_flags
from cardlens.plans.model import train_price_model
from tests.conftest import tables


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(6)
    made = []
    for i in range(240):
        x = [float(draw.randint(0, 9)) for _ in range(4)]
        made.append((f"card-{i}", 3 * x[0] + (x[1] > 4) * 5 + draw.random(), Vectors.dense(x)))
    return spark.createDataFrame(made, ["id", "price", "features"]).repartition(2, "id").cache()


def test_each_row_is_predicted_without_its_fold(rows):
    candidates = [ForestSettings(3, 1), ForestSettings(5, 5)]
    found, errors = tune_forest(rows, candidates)
    marked = with_fold(rows)
    assert {r.fold for r in marked.select("fold").distinct().collect()} == set(range(FOLDS))
    for settings, error in zip(candidates, errors):
        squares = []
        for fold in range(FOLDS):
            model = forest(settings).fit(marked.where(F.col("fold") != fold))
            squares += [(r.price - r.prediction) ** 2 for r in model.transform(marked.where(F.col("fold") == fold)).collect()]
        assert len(squares) == 240
        assert error == pytest.approx((sum(squares) / 240) ** 0.5, rel=0.15)
    assert errors[1] < errors[0]
    assert (found.bestModel.getNumTrees, found.bestModel.getOrDefault("maxDepth")) == (5, 5)


def test_errors_of_all_models(rows):
    train, test = rows.where("id < 'card-5'"), rows.where("id >= 'card-5'")
    found = {name: (rmse, r2) for name, rmse, r2 in held_out_errors({"linear": LinearRegression(labelCol="price")}, train, test)}
    prices = [r.price for r in test.collect()]
    mean = train.agg(F.avg("price")).first()[0]
    assert found["mean"][0] == pytest.approx((sum((p - mean) ** 2 for p in prices) / len(prices)) ** 0.5)
    assert found["mean"][1] <= 0 < found["linear"][1]
    assert found["linear"][0] < found["mean"][0]


def test_without_training_or_held_out_rows(rows):
    models = {"linear": LinearRegression(labelCol="price")}
    nothing = rows.where("false")
    assert held_out_errors(models, nothing, rows) == [("mean", None, None), ("linear", None, None)]
    assert held_out_errors(models, rows, nothing) == [("mean", None, None), ("linear", None, None)]


def test_text_flags(spark):
    texts = ["Draw a card. Draw TWO", "draw", None, "", "Füll a card's", "a a a"]
    made = spark.createDataFrame([(t, Vectors.dense([7.0])) for t in texts], ["oracle_text", "features"])
    assert rules_text_words(made, 3) == ["a", "draw"]
    flagged = with_text_flags(made, ["a", "draw", "ll"]).collect()
    assert [r.features.toArray().tolist() for r in flagged] == [
        [7, 1, 1, 0], [7, 0, 1, 0], [7, 0, 0, 0], [7, 0, 0, 0], [7, 1, 0, 1], [7, 1, 0, 0]]
    assert with_text_flags(made, []).schema == made.schema


def test_rows_are_those_of_the_price_model(spark):
    cards = spark.read.parquet(f"{tables('sf0.001')}/cards.parquet")
    vectors, stage = priced_vectors(cards)
    run = train_price_model(eligible(cards), settings=ForestSettings(2, 2))
    assert vectors.where("not is_test").count() == run.n_train and vectors.where("is_test").count() == run.n_test
    assert stage.slots() == run.model.stages[0].slots()
