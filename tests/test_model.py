"""The feature stage and the price model, checked by their invariants."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from cardlens.operators.features import CatalogFeatures, CatalogFeaturesModel
from cardlens.operators.regression import ForestSettings, regression_metrics
from cardlens.operators.selection import eligible
from cardlens.plans import features as feature_jobs
from cardlens.plans.model import fit_and_save_scorer, score_unpriced, train_price_model
from tests.conftest import tables

SMALL = ForestSettings(num_trees=12, max_depth=6, seed=42)


@pytest.fixture(scope="module")
def cards(spark):
    return spark.read.parquet(f"{tables('sf0.01')}/cards.parquet")


@pytest.fixture(scope="module")
def run(cards):
    return train_price_model(eligible(cards), settings=SMALL)


def test_vector_width_and_layout(spark, cards):
    model = CatalogFeatures().fit(feature_jobs.eligible_priced(spark, tables("sf0.01")))
    g = model.getOrDefault
    slots = model.slots()
    assert len(slots) == 15 + len(g(model.rarities)) + 1 + len(g(model.keywords)) + len(g(model.typeTokens)) + 10
    assert [s.column for s in slots[:4]] == ["cmc", "power", "toughness", "edhrec_rank"]
    assert slots[4 + len(g(model.rarities))].column == "rarity__other"
    assert "color_identity" not in {s.column for s in slots}
    assert len(g(model.keywords)) == 50 and len(g(model.typeTokens)) == 120


def test_features_model_saves_and_loads(spark, cards):
    rows = feature_jobs.eligible_priced(spark, tables("sf0.01"))
    model = CatalogFeatures(keywordTopK=5, typeTokenTopK=5).fit(rows)
    path = os.path.join(tempfile.mkdtemp(prefix="cardlens-model-"), "features")
    model.write().save(path)
    again = CatalogFeaturesModel.load(path)
    assert again.slots() == model.slots()
    a = model.transform(rows).select("id", "features").orderBy("id").collect()
    b = again.transform(rows).select("id", "features").orderBy("id").collect()
    assert a == b


def test_vectors_of_wide_vocabularies_are_sparse(spark, cards):
    rows = feature_jobs.eligible_priced(spark, tables("sf0.01"))
    model = CatalogFeatures(keywordMinCount=1, typeTokenMinCount=1).fit(rows)
    # A made-up card without keywords.
    some = rows.orderBy("id").limit(50).unionByName(rows.limit(1).withColumn("keywords", F.lit(None).cast("array<string>")))
    found = model.transform(model.with_feature_array(some)).select("features", "feature_values").collect()
    assert len(found) == 51
    for vector, values in found:
        assert vector.toArray().tolist() == values
        assert len(vector.indices) == sum(v != 0 for v in values) < model.width() / 3


def test_unseen_values_are_scored(spark, cards):
    rows = feature_jobs.eligible_priced(spark, tables("sf0.01"))
    model = CatalogFeatures(keywordTopK=5, typeTokenTopK=5).fit(rows)
    # A made-up card with a rarity, keyword and type word the stage has never seen.
    odd = rows.limit(1).withColumn("rarity", F.lit("unheard-of")).withColumn("keywords", F.array(F.lit("Zzz")))
    vec = model.transform(odd).first()["features"].toArray()
    names = [s.column for s in model.slots()]
    assert vec[names.index("rarity__other")] == 1.0
    assert all(math.isfinite(v) for v in vec)


def test_predictions_are_finite_and_within_training_labels(run):
    lo, hi = run.train.agg(F.min("price"), F.max("price")).first()
    preds = [r["prediction"] for r in run.scored.select("prediction").collect()]
    assert preds and all(math.isfinite(p) and lo <= p <= hi for p in preds)


def test_metrics_agree_with_spark_evaluator(run):
    mine = regression_metrics(run.scored).first()
    ev = RegressionEvaluator(labelCol="price", predictionCol="prediction")
    assert mine["rmse"] == pytest.approx(ev.setMetricName("rmse").evaluate(run.scored), rel=1e-9)
    assert mine["r2"] == pytest.approx(ev.setMetricName("r2").evaluate(run.scored), rel=1e-9)


def test_forest_beats_the_mean_predictor(run):
    mean = run.train.agg(F.avg("price")).first()[0]
    baseline = regression_metrics(run.scored.withColumn("prediction", F.lit(mean))).first()["rmse"]
    assert run.metrics().first()["rmse"] < baseline


def test_train_only_constants_score_every_held_out_row(cards):
    leak_free = train_price_model(eligible(cards), constants_from="train", settings=SMALL)
    assert leak_free.scored.where(F.col("prediction").isNull()).count() == 0
    assert leak_free.scored.count() == leak_free.n_test


def test_saved_scorer_reloads_with_same_predictions(spark, cards):
    path = os.path.join(tempfile.mkdtemp(prefix="cardlens-model-"), "scorer")
    model = fit_and_save_scorer(spark, cards, path, SMALL)
    a = {r["id"]: r["prediction"] for r in score_unpriced(model, cards).collect()}
    b = {r["id"]: r["prediction"] for r in score_unpriced(PipelineModel.load(path), cards).collect()}
    assert a and a == b


def test_scores_do_not_depend_on_partitioning(run):
    a = {r["id"]: r["prediction"] for r in run.model.transform(run.scored.drop("prediction").repartition(5)).collect()}
    b = {r["id"]: r["prediction"] for r in run.scored.collect()}
    assert a == b


def test_error_by_band_covers_every_held_out_row(run):
    from cardlens.plans.pricing import error_by_band

    bands = error_by_band(run.scored).collect()
    assert sum(r["rows"] for r in bands) == run.n_test
    for r in bands:
        inside = run.scored.where(f"price >= {r['lower']}" + (f" and price < {r['upper']}" if r["upper"] else ""))
        assert inside.count() == r["rows"]
        assert r["rmse"] >= 0


def test_fit_names_a_column_without_usable_values(spark, cards):
    rows = feature_jobs.eligible_priced(spark, tables("sf0.01")).limit(20).withColumn("power", F.lit("*"))
    with pytest.raises(ValueError, match="power"):
        CatalogFeatures().fit(rows)


def test_merged_catalog_model_beats_the_mean(spark):
    from cardlens.plans.drops import merged_catalog

    merged = train_price_model(eligible(merged_catalog(spark, tables("sf0.01"))), settings=SMALL)
    mean = merged.train.agg(F.avg("price")).first()[0]
    baseline = regression_metrics(merged.scored.withColumn("prediction", F.lit(mean))).first()["rmse"]
    row = merged.metrics().first()
    assert 0 <= row["rmse"] < baseline and row["r2"] <= 1


def test_merged_training_rows_are_those_of_the_merged_catalog(spark):
    from cardlens.operators.selection import TRAINING_SOURCES
    from cardlens.plans.drops import merged_catalog, merged_training_rows

    found, whole = merged_training_rows(spark, tables("sf0.001")), eligible(merged_catalog(spark, tables("sf0.001")))
    assert "oracle_text" not in found.columns
    rows = [sorted(map(repr, df.select(*TRAINING_SOURCES).collect())) for df in (found, whole)]
    assert rows[0] and rows[0] == rows[1]
