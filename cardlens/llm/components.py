"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.tables import written


def forest(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A link from each node to the least of its component, for links that fit in memory."""
    nodes, places = np.unique(np.concatenate([x, y]), return_inverse=True)
    i, j = places[: len(x)], places[len(x):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[i], root[j])
        after = root.copy()
        np.minimum.at(after, i, low)
        np.minimum.at(after, j, low)
        after = after[after]
        if (after == root).all():
            break
        root = after
    own = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[own], nodes[root[own]]


def _to_least(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's greater neighbours (large), or its lesser ones and itself, to the least near it."""
    near = links.union(links.select("parent", "node")) if large else links
    least = near.groupBy("node").agg(F.min("parent").alias("least")).withColumn("least", F.least("least", "node"))
    moved = near.join(least, "node").where("parent > node" if large else "true")
    moved = moved.select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    if not large:
        moved = moved.union(least)
    return moved.where("node > parent").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """node and root, the least node of its component, for every node that is not a root.

    links has two columns of one type. Rounds of large-star and small-star steps shorten all paths,
    with partial minima before each shuffle, so a node with very many links stays spread out.
    """
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).where("node > parent").distinct()
    before = None
    while True:
        now = written(_to_least(_to_least(now, True), False), "components")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if state == before:
            return now.withColumnRenamed("parent", "root")
        before = state
