"""What the price model is good for: ranges for unpriced cards, underpriced cards, and whether it still holds."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlens.functions.hashing import hash_fraction
from cardlens.operators.model_selection import with_fold
from cardlens.operators.price_ranges import with_ranges
from cardlens.operators.regression import ForestSettings, fit_price_model
from cardlens.operators.sampling import with_split
from cardlens.operators.selection import TRAINING_COLUMNS, TRAINING_SOURCES, eligible, unpriced_eligible, with_price
from cardlens.operators.vocabulary import with_global_rank
from cardlens.plans.drops import record_columns
from cardlens.plans.model import fit_and_save_scorer, spread
from cardlens.session import fresh_path
from cardlens.sources.tables import read_cards

#: Training rows kept from the forest to measure its errors, and the seed that draws them.
CALIBRATION, CALIBRATION_SEED = 0.25, 19
PRICE_FOLDS = 5


def priced_rows(cards: DataFrame, *more: str) -> DataFrame:
    """Eligible cards with a price: the price model's columns and `more`."""
    return with_price(eligible(cards)).select(*TRAINING_COLUMNS, *more).where(F.col("price").isNotNull())


def fit_ranges(priced: DataFrame, settings: ForestSettings = ForestSettings()) -> PipelineModel:
    """A price model with ranges: a quarter of the rows calibrates what the others teach."""
    rows = spread(priced.withColumn("_calibrates", hash_fraction(CALIBRATION_SEED, "id") < CALIBRATION))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    model = with_ranges(fit_price_model(rows.where("not _calibrates"), settings), rows.where("_calibrates"))
    rows.unpersist()
    return model


def price_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges that hold nine in ten prices, for cards without a price and, as a check, for held-out cards.

    The model is saved with its ranges, so that later cards can be scored without the training rows.
    """
    cards = read_cards(spark, folder)
    priced = with_split(priced_rows(cards))
    path = fresh_path(spark, "price-range-model")
    fit_ranges(priced.where(~F.col("is_test"))).write().save(path)
    columns = [c for c in TRAINING_COLUMNS if c != "price"]
    unpriced = unpriced_eligible(cards).select(*columns, F.lit(None).cast("double").alias("price"))
    scored = priced.where("is_test").select(*columns, "price").unionByName(unpriced)
    return PipelineModel.load(path).transform(scored).select("id", "price", "low", "prediction", "high")


def unseen_estimates(priced: DataFrame, settings: ForestSettings = ForestSettings(), folds: int = PRICE_FOLDS) -> DataFrame:
    """id, oracle_id, price, fold and estimate of priced cards; no printing of a card taught the model that prices it.

    The estimate is null if all cards are in one fold.  The folds' forests are fitted at the same time, since one
    alone leaves cores idle between its levels.
    """
    spark = priced.sparkSession
    rows = with_fold(priced, folds, key=F.coalesce("oracle_id", "id"))
    # A forest draws its samples by place: order by id keeps them apart from prices, and equal in each run.
    rows = rows.repartition(spark.sparkContext.defaultParallelism, "id").sortWithinPartitions("id").persist(StorageLevel.MEMORY_AND_DISK)
    root = fresh_path(spark, "unseen-estimates")

    def estimate(fold: int) -> StructType:
        own, others = rows.where(F.col("fold") == fold), rows.where(F.col("fold") != fold)
        low, high = others.agg(F.min("price"), F.max("price")).first()
        if low is None:
            scored = own.withColumn("estimate", F.lit(None).cast("double"))
        else:
            # A mean of equal prices can be off by a rounding error.
            within = F.greatest(F.lit(low), F.least(F.lit(high), F.col("prediction")))
            scored = fit_price_model(others, settings).transform(own).withColumn("estimate", within)
        scored = scored.select("id", "oracle_id", "price", "fold", "estimate")
        scored.write.parquet(f"{root}/{fold}")
        return scored.schema

    with ThreadPoolExecutor(folds) as pool:
        schemas = [*pool.map(inheritable_thread_target(spark)(estimate), range(folds))]
    rows.unpersist()
    return spark.read.schema(schemas[0]).parquet(*(f"{root}/{fold}" for fold in range(folds)))


def mispriced_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Every priced card, those first that cost least compared with the estimate of a model that never saw them."""
    found = unseen_estimates(priced_rows(read_cards(spark, folder), "oracle_id"), ForestSettings(sparse=True))
    found = found.withColumn("difference", F.col("price") - F.col("estimate"))
    return with_global_rank(found, [F.col("difference").asc_nulls_last(), F.col("id")])


def drift(scored: DataFrame, mean_price: float) -> DataFrame:
    """Per download, for known and new printings: the model's errors, and those of one mean price for all."""
    error, of_mean = F.col("price") - F.col("prediction"), F.col("price") - F.lit(mean_price)
    return scored.groupBy("drop_id", "known").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.count("*").alias("records"),
        F.avg("price").alias("mean_price"),
        F.avg(error).alias("mean_difference"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.sqrt(F.avg(of_mean * of_mean)).alias("baseline_rmse"))


def model_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the saved price model still holds for the priced records of each download."""
    cards = read_cards(spark, folder)
    path = fresh_path(spark, "price-scorer")
    fit_and_save_scorer(spark, cards, path)
    mean_price = priced_rows(cards).agg(F.avg("price")).first()[0]
    records = priced_rows(record_columns(spark, folder, *TRAINING_SOURCES), "drop_id", "fetched_at")
    scored = PipelineModel.load(path).transform(records).select("id", "drop_id", "fetched_at", "price", "prediction")
    known = cards.select("id", F.lit(True).alias("known")).distinct()
    return drift(scored.join(known, "id", "left").na.fill(False, ["known"]), mean_price)
