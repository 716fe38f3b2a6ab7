"""Is the price forest the right model?  Its settings, its rivals, and what the rules text would add.

All jobs use the price model's rows, features and split, so their errors compare with its own.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.text import letter_tokens
from cardlens.operators.features import CatalogFeatures, CatalogFeaturesModel
from cardlens.operators.model_selection import held_out_errors, tune_forest
from cardlens.operators.regression import ForestSettings, forest, regression_metrics
from cardlens.operators.sampling import with_split
from cardlens.operators.selection import TRAINING_COLUMNS, eligible, with_price
from cardlens.operators.vocabulary import collect_top_values, element_counts
from cardlens.plans.model import spread
from cardlens.session import fresh_path
from cardlens.settings import FOREST_SEED, MIN_SUPPORT
from cardlens.sources.tables import read_cards

#: Fewer trees and lesser depth first, so that they win ties.
CANDIDATES = [ForestSettings(num_trees=trees, max_depth=depth, sparse=True) for trees in (20, 100) for depth in (5, 10, 15)]


def priced_vectors(cards: DataFrame, *more: str) -> tuple[DataFrame, CatalogFeaturesModel]:
    """id, is_test, price, features and the columns `more` of eligible priced cards, kept in memory, and the feature stage."""
    rows = with_split(with_price(eligible(cards)).select(*TRAINING_COLUMNS, *more))
    stage = CatalogFeatures().fit(rows)
    vectors = stage.transform(spread(rows.where(F.col("price").isNotNull()))).select("id", "is_test", "price", "features", *more)
    return vectors.persist(StorageLevel.MEMORY_AND_DISK), stage


def split(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    return vectors.where(~F.col("is_test")), vectors.where("is_test")


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out errors of the mean price, linear regression, boosted trees and the forest."""
    vectors, _ = priced_vectors(read_cards(spark, folder))
    train, test = split(vectors)
    models = {
        "linear": LinearRegression(labelCol="price", regParam=0.1),
        "boosted_trees": GBTRegressor(labelCol="price", maxIter=30, maxDepth=4, stepSize=0.2, seed=FOREST_SEED),
        "forest": forest(),
    }
    sizes = train.count(), test.count()
    rows = [(name, *sizes, rmse, r2) for name, rmse, r2 in held_out_errors(models, train, test)]
    vectors.unpersist()
    return spark.createDataFrame(rows, "model string, n_train long, n_test long, rmse double, r2 double")


def forest_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated errors of six forests; the best one is refitted, saved and tested on held-out cards."""
    vectors, stage = priced_vectors(read_cards(spark, folder))
    train, test = split(vectors)
    found, errors = tune_forest(train, CANDIDATES)
    PipelineModel(stages=[stage, found.bestModel]).write().save(fresh_path(spark, "tuned-price-model"))
    tested = regression_metrics(found.bestModel.transform(test)).first().rmse
    best = errors.index(min(errors))
    vectors.unpersist()
    rows = [(c.num_trees, c.max_depth, error, k == best, tested if k == best else None)
            for k, (c, error) in enumerate(zip(CANDIDATES, errors))]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, cv_rmse double, chosen boolean, test_rmse double")


def rules_text_words(cards: DataFrame, least: int = MIN_SUPPORT) -> list[str]:
    """Every word that occurs at least so often in the rules texts, most frequent first."""
    counts = element_counts(cards, F.transform(letter_tokens("oracle_text"), F.lower)).where(F.col("count") >= least)
    return [word for word, _ in collect_top_values(counts, -1)]


def with_text_flags(vectors: DataFrame, words: list[str]) -> DataFrame:
    """vectors with a flag for each word appended to its features, as sparse vectors: texts have few of all words."""
    if not words:
        return vectors
    tokens = vectors.withColumn("_words", F.transform(letter_tokens("oracle_text"), F.lower))
    flags = CountVectorizerModel.from_vocabulary(words, inputCol="_words", outputCol="_flags").setBinary(True)
    joined = VectorAssembler(inputCols=["features", "_flags"], outputCol="_all").transform(flags.transform(tokens))
    return joined.withColumn("features", F.col("_all")).drop("_words", "_flags", "_all")


def rules_text_model(spark: SparkSession, folder: str) -> DataFrame:
    """The price forest's held-out error with and without flags for the words of the rules text."""
    cards = read_cards(spark, folder)
    vectors, stage = priced_vectors(cards, "oracle_text")
    words = rules_text_words(eligible(cards))
    sizes = [part.count() for part in split(vectors)]
    rows = []
    for name, own, width in (("card", vectors, stage.width()),
                             ("card_and_text", with_text_flags(vectors, words), stage.width() + len(words))):
        (_, rmse, r2) = held_out_errors({name: forest(ForestSettings(sparse=True))}, *split(own))[1]
        rows.append((name, *sizes, width, rmse, r2))
    vectors.unpersist()
    return spark.createDataFrame(
        rows, "features string, n_train long, n_test long, num_features int, rmse double, r2 double")
