"""The price model: fit the feature stage and the forest, evaluate, sample residuals, score.

The eligible rows are persisted once while the constants and the forest learn from
them, so the catalog is scanned once per job rather than once per pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators.features import CatalogFeatures
from cardlens.operators.regression import (
    ForestSettings, feature_stage, fit_forest_on_features, fit_price_model, regression_metrics, residual_rows, residuals,
)
from cardlens.operators.sampling import with_split
from cardlens.operators.selection import TRAINING_COLUMNS, eligible, unpriced_eligible, with_price
from cardlens.session import fresh_path
from cardlens.settings import MIN_SUPPORT
from cardlens.sources.tables import read_cards


@dataclass
class PriceModelRun:
    """What one training run produces."""

    model: PipelineModel
    train: DataFrame
    test: DataFrame
    n_train: int
    n_test: int
    cached: DataFrame

    def release(self) -> None:
        """Drop the cached training rows; later actions recompute them from the tables."""
        self.cached.unpersist()

    @property
    def scored(self) -> DataFrame:
        """Every held-out row with its prediction."""
        return self.model.transform(self.test).drop("features")

    def residuals(self) -> DataFrame:
        """Twenty held-out rows with their residuals; no other row is scored for them."""
        return residuals(self.model.transform(residual_rows(self.test)))

    def metrics(self) -> DataFrame:
        m = regression_metrics(self.scored)
        return m.select(F.lit(self.n_train).cast("long").alias("n_train"),
                        F.lit(self.n_test).cast("long").alias("n_test"), "rmse", "r2")


def spread(rows: DataFrame) -> DataFrame:
    """Spread rows over at least the session's default parallelism.

    The forest's work per tree level runs one task per input partition, so a training
    table read from few files would leave most cores idle; the narrow training rows
    are cheap to shuffle once.
    """
    target = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(target) if rows.rdd.getNumPartitions() < target else rows


def _split_rows(cards: DataFrame) -> DataFrame:
    """Eligible cards with price, split marks, persisted for the passes of the fit."""
    rows = spread(with_split(with_price(cards).select(*TRAINING_COLUMNS)))
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def train_price_model(eligible_cards: DataFrame, constants_from: str = "all",
                      settings: ForestSettings = ForestSettings(),
                      features: CatalogFeatures | None = None) -> PriceModelRun:
    """Fit the price model on eligible cards; `features` says which vocabularies it learns.

    constants_from='all' learns the feature constants from every eligible card before
    the split, as the original job does; 'train' learns them from training rows only,
    so nothing of the held-out rows leaks into the features.
    """
    rows = _split_rows(eligible_cards)
    train = rows.where(~F.col("is_test") & F.col("price").isNotNull())
    test = rows.where(F.col("is_test") & F.col("price").isNotNull())
    if constants_from == "all":
        constants = (features or CatalogFeatures()).fit(rows)
        model = fit_forest_on_features(constants, train, settings)
    elif constants_from == "train":
        model = fit_price_model(train, settings, features=features)
    else:
        raise ValueError("constants_from must be 'all' or 'train'")
    n_train, n_test = rows.agg(F.count_if(~F.col("is_test") & F.col("price").isNotNull()),
                               F.count_if(F.col("is_test") & F.col("price").isNotNull())).first()
    return PriceModelRun(model, train, test, n_train, n_test, rows)


def run_price_model(spark: SparkSession, folder: str, constants_from: str = "all") -> PriceModelRun:
    """Train and score the price model on the eligible cards of `folder`."""
    return train_price_model(eligible(read_cards(spark, folder)), constants_from)


def price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the hashed 80% of eligible cards; held-out RMSE and R squared."""
    run = run_price_model(spark, folder)
    run.residuals().show(truncate=False)
    metrics = spark.createDataFrame(run.metrics().collect(), run.metrics().schema)
    run.release()
    return metrics


def price_model_train_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The price model with every feature constant learned from training rows only."""
    run = run_price_model(spark, folder, constants_from="train")
    metrics = spark.createDataFrame(run.metrics().collect(), run.metrics().schema)
    run.release()
    return metrics


def forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the forest, save the pipeline, and describe the fitted trees."""
    run = run_price_model(spark, folder)
    run.model.write().save(fresh_path(spark, "price-model"))
    trees = run.model.stages[-1]
    depth = max((t.depth for t in trees.trees), default=0)
    low, high = run.train.agg(F.min("price"), F.max("price")).first()
    run.release()
    labels = spark.createDataFrame([(low, high)], "label_min double, label_max double")
    return labels.select(
        F.lit(trees.getNumTrees).cast("int").alias("num_trees"),
        F.lit(depth).cast("int").alias("max_tree_depth"),
        F.lit(trees.numFeatures).cast("int").alias("num_features"),
        F.lit(run.n_train).cast("long").alias("train_rows"),
        "label_min", "label_max")


def forest_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows scored by the forest: id, price, prediction."""
    run = run_price_model(spark, folder)
    run.release()
    return run.scored.select("id", "price", "prediction")


def forest_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty held-out cards with price, rounded forest prediction and difference."""
    run = run_price_model(spark, folder)
    run.release()
    return run.residuals()


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Every slot of the feature vector with its share in the forest's reduction of price variance."""
    run = run_price_model(spark, folder)
    run.release()
    shares = run.model.stages[-1].featureImportances.toArray().tolist()
    slots = sorted(feature_stage(run.model).slots(), key=lambda s: (-shares[s.slot], s.slot))
    return spark.createDataFrame([(s.slot, s.column, shares[s.slot], rank) for rank, s in enumerate(slots)],
                                 "slot int, column string, importance double, rank int")


def price_model_min_count(spark: SparkSession, folder: str) -> DataFrame:
    """The price model with a flag for every keyword and type word that is frequent enough to learn from."""
    frequent = CatalogFeatures(keywordMinCount=MIN_SUPPORT, typeTokenMinCount=MIN_SUPPORT)
    run = train_price_model(eligible(read_cards(spark, folder)), settings=ForestSettings(sparse=True), features=frequent)
    stage = feature_stage(run.model)
    sizes = [len(stage.getOrDefault(p)) for p in (stage.keywords, stage.typeTokens)] + [stage.width()]
    found = run.metrics().first()
    run.release()
    return spark.createDataFrame(
        [(found.n_train, found.n_test, *sizes, found.rmse, found.r2)],
        "n_train long, n_test long, keywords int, type_tokens int, num_features int, rmse double, r2 double")


def fit_and_save_scorer(spark: SparkSession, cards: DataFrame, path: str,
                        settings: ForestSettings = ForestSettings()) -> PipelineModel:
    """Fit constants and forest on every priced eligible card and save the pipeline at `path`."""
    priced = with_price(eligible(cards)).select(*TRAINING_COLUMNS).where(F.col("price").isNotNull())
    priced = spread(priced).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_price_model(priced, settings)
    model.write().save(path)
    priced.unpersist()
    return model


def score_unpriced(model: PipelineModel, cards: DataFrame) -> DataFrame:
    """Predict a price for cards that meet the training filter but have no usable eur price."""
    rows = unpriced_eligible(cards)
    return model.transform(rows).select("id", "prediction")


def price_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on priced eligible cards, save, reload, and predict the unpriced ones into a table."""
    cards = read_cards(spark, folder)
    path = fresh_path(spark, "price-scorer")
    fit_and_save_scorer(spark, cards, path)
    reloaded = PipelineModel.load(path)
    out = fresh_path(spark, "price-predictions")
    score_unpriced(reloaded, cards).write.parquet(out)
    return spark.read.parquet(out)

