"""Price ranges around a model's predictions, calibrated on cards that the model has not seen.

Errors grow with the price, so they are measured in bands of similar predictions: a band's range reaches
from its low to its high errors.  A new card, drawn like the calibration cards, then has its price in its
range with the wanted probability, whatever the quality of the model.
"""

from __future__ import annotations

from bisect import bisect_left
from math import ceil, floor

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The share of prices that ranges hold.
COVERAGE = 0.9
#: Bands at most, and the calibration rows that each needs at least.
BANDS, BAND_ROWS = 10, 100
#: Quantiles are off by at most a rank in so many.
ACCURACY = 10_000


def range_stage(scored: DataFrame, coverage: float = COVERAGE, label: str = "price") -> SQLTransformer:
    """A pipeline stage that adds `low` and `high` to rows with a prediction.

    `scored` are rows with a label and a prediction by a model that did not learn from them.
    """
    n = scored.count()
    if not n:
        raise ValueError("ranges need calibration rows")
    bands = max(1, min(BANDS, n // BAND_ROWS))
    cuts = [k / bands for k in range(1, bands)]
    edges = sorted(set(scored.approxQuantile("prediction", cuts, 1 / ACCURACY))) if cuts else []
    # So many ranks of a band of equal rows lie outside that a further row is inside with the wanted probability.
    size, tail = n // bands, (1 - coverage) / 2
    ranks = floor(tail * (size + 1)), min(size, ceil((1 - tail) * (size + 1)))
    errors = (scored.select(F.expr(_band("prediction", edges)).alias("band"), (F.col(label) - F.col("prediction")).alias("error"))
              .groupBy("band").agg(F.percentile_approx("error", [rank / size for rank in ranks], ACCURACY).alias("ends")))
    ends = {r.band: r.ends for r in errors.collect()}
    # Equal predictions can leave a band empty; the nearest band above or below it stands in.
    known = sorted(ends)
    below, above = zip(*(ends[known[min(bisect_left(known, b), len(known) - 1)]] for b in range(len(edges) + 1)))
    band = _band("prediction", edges)
    return SQLTransformer(statement=(
        f"SELECT *, prediction + least(0D, {_array(below)}[{band}]) AS low, "
        f"prediction + greatest(0D, {_array(above)}[{band}]) AS high FROM __THIS__"))


def _array(values) -> str:
    return f"array({', '.join(f'{v!r}D' for v in values)})"


def _band(column: str, edges: list[float]) -> str:
    """The number of edges below the column's value."""
    return f"size(filter({_array(edges)}, e -> e < {column}))" if edges else "0"


def with_ranges(model: PipelineModel, calibration: DataFrame, coverage: float = COVERAGE) -> PipelineModel:
    """The model with price ranges, learned from rows that it has not seen."""
    return PipelineModel(stages=[*model.stages, range_stage(model.transform(calibration), coverage)])
