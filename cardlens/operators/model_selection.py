"""Choosing between price models: cross-validated forest settings, and errors on the same held-out rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.hashing import hash_fraction
from cardlens.operators.regression import ForestSettings, forest, regression_metrics

FOLDS = 3
FOLD_SEED = 7


class SquaredErrors(Evaluator):
    """The sum of squared errors, which adds up over folds of different sizes."""

    def __init__(self, label: str = "price") -> None:
        super().__init__()
        self.label = label

    def _evaluate(self, dataset: DataFrame) -> float:
        error = F.col(self.label) - F.col("prediction")
        return dataset.agg(F.coalesce(F.sum(error * error), F.lit(0.0))).first()[0]

    def isLargerBetter(self) -> bool:
        return False


def with_fold(rows: DataFrame, folds: int = FOLDS, key: str = "id") -> DataFrame:
    """rows with `fold`, from 0, by a hash of their key: the same for every candidate and every run."""
    return rows.withColumn("fold", F.floor(hash_fraction(FOLD_SEED, key) * folds).cast("int"))


def tune_forest(train: DataFrame, candidates: Sequence[ForestSettings], folds: int = FOLDS, label: str = "price",
                parallel_fits: int = 3) -> tuple[CrossValidatorModel, list[float]]:
    """The cross-validated model and each candidate's root mean squared error over all rows of `train`.

    Each row is predicted by the forest fitted without its fold. The best candidate (the first one, if several
    tie) is fitted again on all rows and is the result's `bestModel`. train has label, features and id, and every
    fold must have rows.
    """
    trees = forest(candidates[0], label)
    grid = [{trees.numTrees: c.num_trees, trees.maxDepth: c.max_depth, trees.seed: c.seed} for c in candidates]
    rows = with_fold(train, folds).select(label, "features", "fold").persist()
    found = CrossValidator(estimator=trees, estimatorParamMaps=grid, evaluator=SquaredErrors(label), numFolds=folds,
                           foldCol="fold", parallelism=parallel_fits).fit(rows)
    errors = np.sqrt(np.array(found.avgMetrics) * folds / rows.count())
    rows.unpersist()
    return found, errors.tolist()


def held_out_errors(models: Mapping[str, Estimator], train: DataFrame, test: DataFrame,
                    label: str = "price") -> list[tuple[str, float | None, float | None]]:
    """Name, rmse and r2 on `test` of each estimator fitted on `train`, and of the mean training label.

    Without training rows, nothing can be predicted and all errors are null.
    """
    mean = train.agg(F.avg(label)).first()[0]
    of_mean = regression_metrics(test.withColumn("prediction", F.lit(mean).cast("double")), label).first()
    # One number for all rows explains nothing; only rounding could say otherwise.
    out = [("mean", of_mean.rmse, None if of_mean.r2 is None else min(of_mean.r2, 0.0))]
    for name, estimator in models.items():
        if mean is None:
            out.append((name, None, None))
        else:
            found = regression_metrics(estimator.fit(train).transform(test), label).first()
            out.append((name, found.rmse, found.r2))
    return out
