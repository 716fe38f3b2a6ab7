"""Training, scoring and evaluating the price model.

The feature stage and the forest form one `pyspark.ml` Pipeline, so the fitted model
(constants and trees) saves and loads as a unit.  Metrics are computed in one
aggregation over the scored rows; the rows of a residual report are chosen, by a keyed
top-n, before they are scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.features import CatalogFeatures, CatalogFeaturesModel
from cardlens.operators.sampling import sample_by_hash
from cardlens.operators.sparse_forest import SparseForest
from cardlens.settings import (
    FOREST_DEPTH, FOREST_SEED, FOREST_TREES, RESIDUAL_SAMPLE_SALT, RESIDUAL_SAMPLE_SIZE,
)


@dataclass(frozen=True)
class ForestSettings:
    """The forest's settings; the rest are Spark's defaults (32 bins, variance, bootstrap)."""

    num_trees: int = FOREST_TREES
    max_depth: int = FOREST_DEPTH
    seed: int = FOREST_SEED
    #: Fit the trees by what is set in a row, not by all its features: for wide vectors and many forests.
    sparse: bool = False


def forest(settings: ForestSettings = ForestSettings(), label: str = "price") -> RandomForestRegressor | SparseForest:
    """The regressor.  Caching node ids only changes how deep levels are computed (each
    level reads a cached node-id column instead of walking every tree again), not
    the trees that grow."""
    if settings.sparse:
        return SparseForest(labelCol=label, featuresCol="features", predictionCol="prediction",
                            numTrees=settings.num_trees, maxDepth=settings.max_depth, seed=settings.seed)
    return RandomForestRegressor(labelCol=label, featuresCol="features", predictionCol="prediction",
                                 numTrees=settings.num_trees, maxDepth=settings.max_depth, seed=settings.seed,
                                 cacheNodeIds=True)


def fit_forest_on_features(features_model: CatalogFeaturesModel, train: DataFrame,
                           settings: ForestSettings = ForestSettings(), label: str = "price") -> PipelineModel:
    """A pipeline model from feature constants learned elsewhere and a forest fitted on `train`.

    Used when the constants come from more rows than the forest learns from.
    """
    assembled = (features_model.transform(train.where(F.col(label).isNotNull()))
                 .select(label, "features").persist(StorageLevel.MEMORY_AND_DISK))
    trees = forest(settings, label).fit(assembled)
    assembled.unpersist()
    return PipelineModel(stages=[features_model, trees])


def fit_price_model(train: DataFrame, settings: ForestSettings = ForestSettings(), label: str = "price",
                    features: CatalogFeatures | None = None) -> PipelineModel:
    """Learn the constants and the forest from the same rows (those with a label)."""
    labelled = train.where(F.col(label).isNotNull())
    return fit_forest_on_features((features or CatalogFeatures()).fit(labelled), labelled, settings, label)


def feature_stage(model: PipelineModel) -> CatalogFeaturesModel:
    return next(s for s in model.stages if isinstance(s, CatalogFeaturesModel))


def regression_metrics(scored: DataFrame, label: str = "price", prediction: str = "prediction") -> DataFrame:
    """One row: n, rmse and r2 over rows with a label and a prediction.

    rmse = sqrt(mean((y - p)^2)); r2 = 1 - sum((y - p)^2) / sum((y - mean y)^2).  rmse is
    null without rows; r2 is null without rows or when every label is equal.
    """
    rows = scored.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(label) - F.col(prediction)
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("__mse"),
        F.var_pop(F.col(label)).alias("__var"),
    )
    return agg.select(
        "n",
        F.sqrt("__mse").alias("rmse"),
        F.when(F.col("__var") > 0, F.lit(1.0) - F.col("__mse") / F.col("__var")).alias("r2"),
    )


def predict_group_mean(rows: DataFrame, train: DataFrame, group: str, label: str = "price") -> DataFrame:
    """Add `prediction`: the training mean of the row's group, else the overall training mean.

    A null group value is a group of its own.  The means are joined; Spark broadcasts them
    while they are small, and splits a group that holds most rows when they are not.
    """
    means = train.groupBy(F.col(group).alias("__group")).agg(F.avg(label).alias("__mean"))
    overall = train.agg(F.avg(label)).first()[0]
    return (rows.join(means, F.col(group).eqNullSafe(F.col("__group")), "left")
                .withColumn("prediction", F.coalesce("__mean", F.lit(overall).cast("double")))
                .drop("__group", "__mean"))


def rounded_cents(value: Column) -> Column:
    """Round half away from zero to 2 decimals of the value's shortest decimal text."""
    return F.round(value, 2)


def residual_rows(rows: DataFrame, n: int = RESIDUAL_SAMPLE_SIZE, salt: str = RESIDUAL_SAMPLE_SALT,
                  key: str = "id") -> DataFrame:
    """The repeatable sample of `n` rows whose residuals are reported, chosen before any is scored."""
    return sample_by_hash(rows, n, key=key, salt=salt)


def residuals(scored: DataFrame, key: str = "id", label: str = "price", prediction: str = "prediction") -> DataFrame:
    """id, name, price, prediction and difference of scored rows.

    prediction is rounded to cents, and difference = round(price - rounded prediction);
    a positive difference is an under-prediction.
    """
    rounded = rounded_cents(F.col(prediction))
    return scored.select(
        key, "name", F.col(label).alias("price"), rounded.alias("prediction"),
        rounded_cents(F.col(label) - rounded).alias("difference"),
    )


def attach_predictions(scored: DataFrame, rows: DataFrame, key: str = "id",
                       prediction: str = "prediction") -> DataFrame:
    """Join each scored row's prediction back to its row on a unique key.

    The key must be unique on both sides (a printing id), so the join is one-to-one;
    joining on a repeated value such as a card name would multiply rows instead.
    """
    return rows.join(scored.select(key, prediction), key, "inner")
