"""The split and the evaluation jobs, checked with a per-rarity mean as stand-in model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators.regression import predict_group_mean, regression_metrics, residual_rows, residuals
from cardlens.operators.sampling import split, with_split
from cardlens.plans.common import eligible_cards, eligible_priced


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each eligible card's hash bucket and whether it is held out."""
    return with_split(eligible_cards(spark, folder)).select("id", "bucket", "is_test")


def labelled_split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Training and held-out eligible cards that have a price."""
    return split(eligible_priced(spark, folder).where(F.col("price").isNotNull()))


def rarity_mean_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows, mean, least and greatest price per rarity."""
    train, _ = labelled_split(spark, folder)
    return train.groupBy("rarity").agg(
        F.count(F.lit(1)).alias("train_rows"), F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def _stand_in_scores(spark: SparkSession, folder: str) -> DataFrame:
    train, test = labelled_split(spark, folder)
    return predict_group_mean(test, train, "rarity")


def price_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of the per-rarity mean price on held-out cards."""
    return regression_metrics(_stand_in_scores(spark, folder)).select("n", "rmse")


def price_r2(spark: SparkSession, folder: str) -> DataFrame:
    """R squared of the per-rarity mean price on held-out cards."""
    return regression_metrics(_stand_in_scores(spark, folder)).select("n", "r2")


def residual_report(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty held-out cards with price, rounded stand-in prediction and difference."""
    return residuals(residual_rows(_stand_in_scores(spark, folder)))


def name_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per card name among held-out rows: the rows with that name and the pairs a join of
    the held-out rows to themselves by name would give (rows squared).

    It states how far a name join multiplies rows without emitting the pairs; null
    names never match and are left out.
    """
    _, test = labelled_split(spark, folder)
    counts = test.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("name", "rows", (F.col("rows") * F.col("rows")).alias("pairs"))
