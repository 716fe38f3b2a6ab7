"""A random forest for regression on wide feature vectors that are mostly flags, few of them set.

Spark's own forest visits every feature of a row, set or not, so its work grows with the vocabulary.  Here a row
counts only where a feature differs from its usual value; what the usual value adds up to is the node's total less
the rest.  The trees follow the same rules: bootstrapped rows, a third of the features at each node, up to 32 bins
a feature, and the split that lowers the variance most.

Every partition keeps its rows' cells and adds up, for each tree, the nodes of one level; the sums meet by tree, where
the best splits are found.  Only these splits reach the driver.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import (
    DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader,
    MLWritable, MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BINS = 32
#: Sums held at once while a partition adds up a tree's nodes, and values while it scores rows.
CELLS = 1 << 22


# -- from vectors to cells ---------------------------------------------------

@dataclass
class Layout:
    """The bins of all features.

    A slot is a bin whose rows are counted.  Those in a feature's usual bin are not: a flag's more frequent value,
    and the bin of 0 of any other feature.
    """

    usual_one: np.ndarray   # per feature: a flag that most rows have
    first: np.ndarray       # per feature: its first slot, -1 if it has the same value everywhere
    limits: dict[int, np.ndarray]  # per feature that is no flag: the greatest values of its bins but the last
    feature: np.ndarray     # per slot
    above: np.ndarray       # per slot: its bin lies above the usual one
    low: np.ndarray         # per slot: the threshold below its bin
    high: np.ndarray        # per slot: the threshold above its bin


def learn_limits(rows: DataFrame, features: str, columns: list[int]) -> dict[int, np.ndarray]:
    """Thresholds between the values of each column; between its quantiles if it has too many values."""
    if not columns:
        return {}
    few = VectorSlicer(inputCol=features, outputCol="_few", indices=columns).transform(rows)
    values = few.select(F.posexplode(vector_to_array("_few")).alias("k", "x")).distinct().persist()
    counts = {r.k: r["count"] for r in values.groupBy("k").count().collect()}
    small = [k for k, n in counts.items() if n <= MAX_BINS]
    found = defaultdict(list)
    for k, x in values.where(F.col("k").isin(small)).collect():
        found[k].append(x)
    values.unpersist()
    limits = {columns[k]: (np.sort(x)[1:] + np.sort(x)[:-1]) / 2 for k, x in found.items()}
    large = [k for k in counts if k not in found]
    if large:
        parts = few.select(*[vector_to_array("_few")[k].alias(f"c{k}") for k in large])
        at = [b / MAX_BINS for b in range(1, MAX_BINS)]
        for k, x in zip(large, parts.approxQuantile(parts.columns, at, 0.002)):
            limits[columns[k]] = np.unique(x)
    return limits


def learn_layout(rows: DataFrame, label: str, features: str) -> tuple[Layout, float]:
    """The bins of all features, and the mean label."""
    values = Summarizer.metrics("count", "min", "max", "sum", "numNonZeros").summary(F.col(features))
    mean = rows.agg(F.avg(label)).first()[0]
    if mean is None:
        raise ValueError("a forest needs training rows")
    stats = rows.select(values).first()[0]
    n, low, high, total, ones = (np.asarray(v if isinstance(v, int) else v.toArray()) for v in stats)
    varies, flag = low < high, (low == 0) & (high == 1) & (total == ones)
    limits = learn_limits(rows, features, np.flatnonzero(varies & ~flag).tolist())
    usual_one = flag & (2 * ones > n)
    first, slots = np.full(len(low), -1), []
    for f in np.flatnonzero(varies).tolist():
        first[f] = len(slots)
        if flag[f]:
            slots.append((f, False, -np.inf, 0.5) if usual_one[f] else (f, True, 0.5, np.inf))
        else:
            edges = [-np.inf, *limits[f].tolist(), np.inf]
            usual = int(np.searchsorted(limits[f], 0.0))
            slots += [(f, b > usual, edges[b], edges[b + 1]) for b in range(len(edges) - 1)]
    feature, above, below, upto = zip(*slots) if slots else ((), (), (), ())
    return Layout(usual_one, first, limits, np.array(feature, np.int32), np.array(above, bool),
                  np.array(below, float), np.array(upto, float)), mean


def entries(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of all that is not zero in sparse and dense vectors."""
    dense = vectors.field("type").to_numpy(zero_copy_only=False) == 1
    values = vectors.field("values")
    sizes = np.diff(values.offsets.to_numpy())
    row = np.repeat(np.arange(len(vectors)), sizes)
    value = values.flatten().to_numpy(zero_copy_only=False)
    column = np.arange(len(value)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    column[~dense[row]] = vectors.field("indices").flatten().to_numpy(zero_copy_only=False)
    kept = np.flatnonzero(value)
    return row[kept], column[kept], value[kept]


def cells(vectors: pa.StructArray, layout: Layout) -> tuple[np.ndarray, np.ndarray]:
    """Row and slot wherever a feature differs from its usual value, by row."""
    row, column, value = entries(vectors)
    slot = layout.first[column]
    for f, limits in layout.limits.items():
        own = np.flatnonzero(column == f)
        bins = np.searchsorted(limits, value[own])
        slot[own] = np.where(bins == np.searchsorted(limits, 0.0), -1, slot[own] + bins)
    common = np.flatnonzero(layout.usual_one)
    place = np.full(len(layout.first), -1)
    place[common] = np.arange(len(common))
    missing = np.ones((len(vectors), len(common)), bool)
    usual = layout.usual_one[column]
    missing[row[usual], place[column[usual]]] = False
    more, which = np.nonzero(missing)
    kept = ~usual & (slot >= 0)
    row, slot = np.concatenate([row[kept], more]), np.concatenate([slot[kept], layout.first[common[which]]])
    order = np.argsort(row, kind="stable")
    return row[order].astype(np.int32), slot[order].astype(np.int32)


# -- growing trees -----------------------------------------------------------

@dataclass
class Part:
    """The training rows of one partition, and the node of the current level that each is in, per tree (-1: none)."""

    number: int
    label: np.ndarray
    row: np.ndarray
    slot: np.ndarray
    weight: np.ndarray
    node: np.ndarray


@dataclass
class Step:
    """How a tree's nodes of one level split: where their rows go in the next.  The last entry is for rows in no node."""

    feature: np.ndarray
    slot: np.ndarray
    usual_left: np.ndarray
    left: np.ndarray
    right: np.ndarray


def drawn(seed: int, tree: int, level: int, lot: int, nodes: int, features: int) -> np.ndarray:
    """Which third of the features each node may split by: the same in every task."""
    draw = np.random.default_rng([seed, tree, level, lot]).random((nodes, features), np.float32)
    third = -(-features // 3)
    return draw <= np.partition(draw, third - 1, axis=1)[:, third - 1:third]


def node_sums(part: Part, layout: Layout, sizes: list[int], seed: int, level: int) -> Iterator[tuple]:
    """Per tree and lot of nodes: the weight and label sum of each slot that has rows, and, last, of each node."""
    width, features = len(layout.feature) + 1, len(layout.first)
    lot_size, cells_of = max(1, CELLS // width), np.bincount(part.row, minlength=len(part.label))
    for tree, nodes in enumerate(sizes):
        weight = part.weight[tree].astype(float)
        label = weight * part.label
        for lot, start in enumerate(range(0, nodes, lot_size)):
            n = min(lot_size, nodes - start)
            node = part.node[tree] - np.int32(start)
            node[(node < 0) | (node >= n)] = -1
            # The last line, which -1 leads to, allows nothing.
            allowed = np.zeros((n + 1, width), bool)
            allowed[:n, :-1] = drawn(seed, tree, level, lot, n, features)[:, layout.feature]
            key = np.repeat(node * np.int32(width), cells_of) + part.slot
            own = np.flatnonzero(allowed.ravel()[key])
            key, row, rows = key[own], part.row[own], np.flatnonzero(node >= 0)
            count, total = (np.bincount(key, w[row], n * width).astype(float) for w in (weight, label))
            for sums, w in ((count, weight), (total, label)):
                sums[width - 1::width] = np.bincount(node[rows], w[rows], n)
            found = np.flatnonzero(count)
            yield (tree, lot), (part.number, found.astype(np.int32), count[found].astype(np.int32), total[found])


def best_splits(parts: list[tuple], layout: Layout) -> np.ndarray | None:
    """A column for each node that can be split: node, slot, threshold, usual_left, count and sum of both sides, and feature."""
    parts = sorted(parts, key=lambda p: p[0])  # sums of floats depend on their order
    key, count, total = (np.concatenate([p[i] for p in parts]) for i in (1, 2, 3))
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    key, count, total = key[starts], np.add.reduceat(count[order], starts).astype(float), np.add.reduceat(total[order], starts)
    node, slot = np.divmod(key, len(layout.feature) + 1)
    whole = slot == len(layout.feature)
    nodes, all_count, all_total = node[whole], count[whole], total[whole]
    node, slot, count, total = node[~whole], slot[~whole], count[~whole], total[~whole]
    if not len(node):
        return None
    at = np.searchsorted(nodes, node)
    n, t = all_count[at], all_total[at]
    starts = np.flatnonzero(np.diff(node * len(layout.first) + layout.feature[slot], prepend=-1))
    sizes = np.diff(starts, append=len(node))
    above = layout.above[slot]

    def upto(sums: np.ndarray, of_all: np.ndarray) -> np.ndarray:
        """What lies in each bin and those below, the usual bin included."""
        running = np.cumsum(sums)
        running -= np.repeat(running[starts] - sums[starts], sizes)
        return running + above * (of_all - np.repeat(np.add.reduceat(sums, starts), sizes))

    after_count, after_total = upto(count, n), upto(total, t)
    # Cut above or below each bin: the usual bin may lie on either side.
    left_count = np.stack([after_count, after_count - count])
    left_total = np.stack([after_total, after_total - total])
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left_total ** 2 / left_count + (t - left_total) ** 2 / (n - left_count) - t ** 2 / n
    gain[(left_count <= 0) | (left_count >= n)] = -1
    side = np.argmax(gain, axis=0)
    gain = gain[side, np.arange(len(node))]
    starts = np.flatnonzero(np.diff(node, prepend=-1))
    best = np.flatnonzero(gain == np.repeat(np.maximum.reduceat(gain, starts), np.diff(starts, append=len(node))))
    best = best[np.unique(node[best], return_index=True)[1]]
    best = best[gain[best] > 1e-9 * (1 + t[best] ** 2 / n[best])]
    below = side[best]
    count, total = left_count[below, best], left_total[below, best]
    return np.stack([node[best], slot[best] - below, np.where(below, layout.low[slot[best]], layout.high[slot[best]]),
                     above[best], count, total, n[best] - count, t[best] - total,
                     layout.feature[slot[best]]])


def move(part: Part, layout: Layout, steps: list[Step]) -> Part:
    """Every row goes on to the node of the next level that it belongs to."""
    feature, node = layout.feature[part.slot], np.empty_like(part.node)
    cells_of = np.bincount(part.row, minlength=len(part.label))
    for tree, step in enumerate(steps):
        old = part.node[tree]
        left = step.usual_left[old]
        split = np.flatnonzero(feature == np.repeat(step.feature[old], cells_of))
        row = part.row[split]
        left[row] = part.slot[split] <= step.slot[old[row]]
        node[tree] = np.where(left, step.left[old], step.right[old])
    return replace(part, node=node)


NODE = np.dtype([("feature", "i4"), ("threshold", "f8"), ("left", "i4"), ("value", "f8"), ("level", "i2")])


def leaves(values: np.ndarray, level: int) -> np.ndarray:
    made = np.zeros(len(values), NODE)
    made["feature"], made["value"], made["level"] = -1, values, level
    return made


def grow(tree: np.ndarray, open_nodes: np.ndarray, splits: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray, Step]:
    """The tree with the splits of one level, the nodes that may split next, and where rows go."""
    node, slot, threshold, usual_left, n_left, t_left, n_right, t_right, feature = splits
    node, made = node.astype(int), len(tree) + 2 * np.arange(splits.shape[1])
    own = open_nodes[node]
    tree["feature"][own], tree["threshold"][own], tree["left"][own] = feature, threshold, made
    counts = np.stack([n_left, n_right], axis=1).ravel()
    tree = np.concatenate([tree, leaves(np.stack([t_left, t_right], axis=1).ravel() / counts, level + 1)])
    going = counts > 1
    following = np.where(going, np.cumsum(going) - 1, -1)
    step = Step(*(np.full(len(open_nodes) + 1, fill, kind) for fill, kind in
                  ((-1, np.int32), (0, np.int32), (False, bool), (-1, np.int32), (-1, np.int32))))
    step.feature[node], step.slot[node], step.usual_left[node] = feature, slot, usual_left
    step.left[node], step.right[node] = following[::2], following[1::2]
    return tree, len(tree) - len(counts) + np.flatnonzero(going), step


def training_parts(rows: DataFrame, label: str, features: str, layout: Layout, middle: float, trees: int, seed: int) -> RDD:
    """One Part for each partition with rows; labels are taken from `middle`, which keeps sums exact."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, row, slot, n = [], [], [], 0
        for batch in batches:
            r, s = cells(batch.column(1), layout)
            labels.append(batch.column(0).to_numpy(zero_copy_only=False) - middle)
            row.append(r + np.int32(n))
            slot.append(s)
            n += batch.num_rows
        if n:
            number = TaskContext.get().partitionId()
            weight = np.random.default_rng([seed, number]).poisson(1.0, (trees, n)).astype(np.uint8)
            part = Part(number, np.concatenate(labels), np.concatenate(row), np.concatenate(slot), weight,
                        np.where(weight > 0, 0, -1).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(part, 5)], pa.binary())], ["part"])

    vectors = rows.select(F.col(label).cast("double"), F.unwrap_udt(features).alias("v"))
    return vectors.mapInArrow(pack, "part binary").rdd.map(lambda r: pickle.loads(r.part))


def fit_trees(rows: DataFrame, label: str, features: str, trees: int, depth: int, seed: int) -> list[np.ndarray]:
    """The trees, each an array of NODE in order of level; a node's right child follows its left one."""
    context = rows.sparkSession.sparkContext
    layout, middle = learn_layout(rows, label, features)
    shared = context.broadcast(layout)
    parts = training_parts(rows, label, features, layout, middle, trees, seed).persist(StorageLevel.MEMORY_AND_DISK)
    before, tasks = None, min(trees, 2 * parts.getNumPartitions())
    grown, open_nodes = [leaves(np.zeros(1), 0) for _ in range(trees)], [np.zeros(1, int)] * trees
    for level in range(depth if len(layout.feature) else 0):
        sizes = [len(nodes) for nodes in open_nodes]
        if not any(sizes):
            break

        def splits(found: Iterable[tuple]) -> Iterator[tuple]:
            groups = defaultdict(list)
            for key, sums in found:
                groups[key].append(sums)
            for key in list(groups):
                yield key, best_splits(groups.pop(key), shared.value)

        sums = parts.flatMap(lambda part, sizes=sizes, level=level: node_sums(part, shared.value, sizes, seed, level))
        found = sums.partitionBy(tasks, lambda key: key[0] + key[1]).mapPartitions(splits).collect()
        if before is not None:
            before.unpersist()
        lot_size, by_tree, steps = max(1, CELLS // (len(layout.feature) + 1)), defaultdict(list), []
        for (tree, lot), best in sorted(found, key=lambda f: f[0]):
            if best is not None:
                best[0] += lot * lot_size
                by_tree[tree].append(best)
        for tree in range(trees):
            best = np.concatenate(by_tree[tree], axis=1) if by_tree[tree] else np.zeros((9, 0))
            grown[tree], open_nodes[tree], step = grow(grown[tree], open_nodes[tree], best, level)
            steps.append(step)
        sent = context.broadcast(steps)
        before = parts
        parts = before.map(lambda part, sent=sent: move(part, shared.value, sent.value)).persist(StorageLevel.MEMORY_AND_DISK)
    for kept in (before, parts):
        if kept is not None:
            kept.unpersist()
    for tree in grown:
        tree["value"] += middle
    return grown


def cut(tree: np.ndarray, depth: int) -> np.ndarray:
    """The tree as it was when it had grown to `depth`."""
    tree = tree[tree["level"] <= depth].copy()
    last = tree["level"] == depth
    tree["feature"][last] = -1
    return tree


def predict(vectors: pa.StructArray, trees: list[np.ndarray]) -> np.ndarray:
    """The mean of the trees' predictions for each vector."""
    roots = np.cumsum([0, *map(len, trees)])[:-1]
    nodes = np.concatenate(trees)
    inner = nodes["feature"] >= 0
    # A leaf leads to itself, whatever the row holds.
    used, feature = np.unique(np.where(inner, nodes["feature"], 0), return_inverse=True)
    left = np.where(inner, nodes["left"] + np.repeat(roots, [*map(len, trees)]), np.arange(len(nodes)))
    threshold = np.where(inner, nodes["threshold"], np.inf)
    row, column, value = entries(vectors)
    place = np.full(max(int(used[-1]), int(column.max(initial=0))) + 1, -1)
    place[used] = np.arange(len(used))
    kept = place[column] >= 0
    row, column, value = row[kept], place[column[kept]], value[kept]
    out, size = np.empty(len(vectors)), max(1, CELLS // max(len(used), len(trees)) // 4)
    for start in range(0, len(out), size):
        n = min(size, len(out) - start)
        lo, hi = np.searchsorted(row, [start, start + n])
        dense = np.zeros((n, len(used)))
        dense[row[lo:hi] - start, column[lo:hi]] = value[lo:hi]
        at, base = np.tile(roots, (n, 1)), np.arange(n)[:, None] * len(used)
        for _ in range(int(nodes["level"].max())):
            at = left[at] + (dense.ravel()[base + feature[at]] > threshold[at])
        out[start:start + n] = nodes["value"][at].mean(axis=1)
    return out


# -- the Estimator / Model pair ----------------------------------------------

class _ForestParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed):
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "greatest number of splits above a leaf", TypeConverters.toInt)


class SparseForest(Estimator, _ForestParams, DefaultParamsWritable, DefaultParamsReadable):
    """Fits a random forest whose work grows with what is set in the vectors, not with their width."""

    @keyword_only
    def __init__(self, *, labelCol: str = "label", featuresCol: str = "features", predictionCol: str = "prediction",
                 numTrees: int = 20, maxDepth: int = 5, seed: int = 0) -> None:
        super().__init__()
        self._setDefault(numTrees=20, maxDepth=5, seed=0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "SparseForestModel":
        g = self.getOrDefault
        label, features = self.getLabelCol(), self.getFeaturesCol()
        rows = dataset.select(label, features).persist(StorageLevel.MEMORY_AND_DISK)
        trees = fit_trees(rows, label, features, g(self.numTrees), g(self.maxDepth), self.getSeed())
        rows.unpersist()
        return self._copyValues(SparseForestModel(trees))

    def fitMultiple(self, dataset, paramMaps):
        """Forests that differ only in size are cut from the largest: its first trees, as they were at a lesser depth."""
        if any(p not in (self.numTrees, self.maxDepth) and v != paramMaps[0].get(p) for m in paramMaps for p, v in m.items()):
            return super().fitMultiple(dataset, paramMaps)
        wanted = [self.copy(m) for m in paramMaps]
        sizes = [(w.getOrDefault("numTrees"), w.getOrDefault("maxDepth")) for w in wanted]
        most, deepest = map(max, zip(*sizes))
        trees = wanted[0].copy({self.numTrees: most, self.maxDepth: deepest}).fit(dataset).trees
        return iter([(k, w._copyValues(SparseForestModel([cut(t, depth) for t in trees[:n]])))
                     for k, (w, (n, depth)) in enumerate(zip(wanted, sizes))])


class SparseForestModel(Model, _ForestParams, MLWritable, MLReadable):
    """The fitted trees."""

    def __init__(self, trees: list[np.ndarray] | None = None) -> None:
        super().__init__()
        self.trees = trees or []

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.trees

        @F.arrow_udf("double")
        def score(vectors: pa.Array) -> pa.Array:
            return pa.array(predict(vectors, trees))

        return dataset.withColumn(self.getPredictionCol(), score(F.unwrap_udt(self.getFeaturesCol())))

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, model: SparseForestModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        rows = [(k, bytearray(tree.tobytes())) for k, tree in enumerate(self.model.trees)]
        self.sparkSession.createDataFrame(rows, "tree int, nodes binary").write.parquet(f"{path}/trees")


class _ForestReader(MLReader):
    def load(self, path: str) -> SparseForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        rows = self.sparkSession.read.parquet(f"{path}/trees").orderBy("tree").collect()
        model = SparseForestModel([np.frombuffer(bytes(r.nodes), NODE) for r in rows])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
