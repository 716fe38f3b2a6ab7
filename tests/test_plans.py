"""Physical plans: no Python evaluation, filters at the scan, one scan per profile."""

from __future__ import annotations

import pytest

from cardlens.plans import evaluation, exploration, features, vocabulary
from tests.conftest import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [exploration.training_rows, exploration.price_coverage, exploration.catalog_profile,
        vocabulary.keyword_counts, vocabulary.vocabulary_sizing, vocabulary.approx_top_type_words,
        features.color_flags, features.legality_flags, features.feature_vectors,
        evaluation.train_test_split, evaluation.price_rmse]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, tables("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", [exploration.price_coverage, exploration.catalog_profile], ids=lambda j: j.__name__)
def test_profiles_scan_once(spark, job):
    assert _plan(job(spark, tables("sf0.01"))).count("FileScan parquet") == 1


def test_training_filter_reaches_the_scan(spark):
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "10000")  # print the scan's pushed filters in full
    try:
        plan = _plan(exploration.training_rows(spark, tables("sf0.01")))
    finally:
        spark.conf.set(key, before)
    for pushed in ("IsNotNull(prices.eur)", "StringContains(type_line,Creature)", "IsNull(card_faces)"):
        assert pushed in plan


def test_attach_predictions_is_one_to_one(spark):
    from cardlens.operators.regression import attach_predictions, predict_group_mean
    from cardlens.plans.evaluation import labelled_split

    train, test = labelled_split(spark, tables("sf0.01"))
    scored = predict_group_mean(test, train, "rarity")
    joined = attach_predictions(scored, test)
    assert joined.count() == test.count()
    assert joined.where("prediction is null").count() == 0
