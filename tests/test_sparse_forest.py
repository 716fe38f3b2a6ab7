"""The forest for wide vectors, beside Spark's own.  Rows are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from cardlens.operators import sparse_forest
from cardlens.operators.regression import regression_metrics
from cardlens.operators.sparse_forest import SparseForest, SparseForestModel

WIDTH = 40


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(3)
    made = []
    for i in range(900):
        x = [float(draw.random() < 0.1) for _ in range(WIDTH - 4)] + [float(draw.random() < 0.8), 1.0]
        x += [float(draw.randint(-3, 9)), draw.uniform(-5, 5)]
        price = 5 * x[0] - 4 * x[WIDTH - 4] + (x[WIDTH - 2] > 4) * 6 + abs(x[WIDTH - 1]) + draw.random() / 9
        vector = Vectors.dense(x)
        made.append((i, price, vector if i % 3 else Vectors.sparse(WIDTH, [(k, v) for k, v in enumerate(x) if v])))
    return spark.createDataFrame(made, ["id", "price", "features"]).repartition(3, "id").cache()


def rmse(estimator, rows) -> float:
    model = estimator.fit(rows.where("id % 4 > 0"))
    return regression_metrics(model.transform(rows.where("id % 4 = 0"))).first().rmse


def test_errors_are_those_of_a_random_forest(rows):
    settings = {"labelCol": "price", "numTrees": 30, "maxDepth": 8, "seed": 5}
    assert rmse(SparseForest(**settings), rows) == pytest.approx(rmse(RandomForestRegressor(**settings), rows), rel=0.1)


def test_work_follows_what_is_set_and_not_the_width(spark):
    """A thousand flags, of which each row has one, add one cell a row."""
    draw = random.Random(4)
    made = [(draw.random(), Vectors.sparse(1001, [0, 1 + i % 1000], [float(i % 2), 1.0])) for i in range(2000)]
    wide = spark.createDataFrame(made, ["label", "features"])
    layout, middle = sparse_forest.learn_layout(wide, "label", "features")
    parts = sparse_forest.training_parts(wide, "label", "features", layout, middle, 1, 0).collect()
    assert sum(len(p.slot) for p in parts) == 3000


def test_a_single_feature_is_split_where_the_variance_falls_most(spark):
    for values, right in (((0, 1), 0.5), ((-2, 3, 4), 3.5), ((0.0, 0.25, 1.0), 0.625)):
        made = [(float(v == values[-1]), Vectors.dense(float(v))) for v in values for _ in range(40)]
        tree, = SparseForest(numTrees=1, maxDepth=3).fit(spark.createDataFrame(made, ["label", "features"])).trees
        assert tree["threshold"][0] == right and len(tree) == 3
        assert tree["value"][1:].tolist() == pytest.approx([0, 1])


def test_nodes_in_several_lots(rows, monkeypatch):
    """The limit holds in this process; the tasks get it with the functions that they run."""
    whole = SparseForest(labelCol="price", numTrees=3, maxDepth=1).fit(rows)
    layout, middle = sparse_forest.learn_layout(rows, "price", "features")
    part = sparse_forest.training_parts(rows, "price", "features", layout, middle, 3, 0).first()
    part.node[part.node == 0] = np.arange((part.node == 0).sum()) % 7
    sums = {}
    for cells in (sparse_forest.CELLS, 2 * (len(layout.feature) + 1)):
        monkeypatch.setattr(sparse_forest, "CELLS", cells)
        width, lot = len(layout.feature) + 1, max(1, cells // (len(layout.feature) + 1))
        found = [*sparse_forest.node_sums(part, layout, [7] * 3, 0, 1)]
        sums[cells] = {(tree, k * lot + key // width): total for (tree, k), (_, keys, _, totals) in found
                       for key, total in zip(keys.tolist(), totals.tolist()) if key % width == width - 1}
    one, several = sums.values()
    assert one == several and len(one) == 21 and len(whole.trees) == 3


def test_smaller_forests_are_cut_from_the_largest(rows):
    forest = SparseForest(labelCol="price", seed=5)
    grid = [{forest.numTrees: n, forest.maxDepth: d} for n, d in ((2, 3), (6, 7), (6, 1))]
    for k, model in forest.fitMultiple(rows, grid):
        alone = forest.fit(rows, grid[k])
        assert model.getOrDefault("maxDepth") == grid[k][forest.maxDepth]
        found = [{r.id: r.prediction for r in m.transform(rows).collect()} for m in (model, alone)]
        assert found[0] == pytest.approx(found[1])


def test_saved_forests_and_constant_labels(rows, tmp_path):
    same = rows.withColumn("price", F.lit(2.5))
    model = SparseForest(labelCol="price", numTrees=2).fit(same)
    model.write().save(str(tmp_path / "forest"))
    again = SparseForestModel.load(str(tmp_path / "forest"))
    assert {r.prediction for r in again.transform(rows).collect()} == {2.5}
    with pytest.raises(ValueError):
        SparseForest(labelCol="price").fit(rows.where("false"))
