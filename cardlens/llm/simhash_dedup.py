"""Near-duplicate documents by SimHash, compared exactly in tiles.

Distinct fingerprints are sorted into tiles by the bit counts of their halves. Two fingerprints differ
in at least as many bits as their bit counts do, so only tiles within the radius meet. Inside a pair of
tiles, blocks with close bit counts in every byte are compared by exclusive-or. A pair of tiles yields
the components of its links, not the links, so a large group of near copies stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.components import component_roots, forest
from cardlens.llm.tables import read_documents, text_or_empty, written

SHINGLE = 4
RADIUS = 4
SEED = 42
#: Fingerprints in a tile, about, and in a block that is compared at once.
TILE = 32_768
BLOCK = 256


def simhash(text: str | None, shingle: int = SHINGLE) -> int:
    """Each bit is the majority of that bit in the hashes of all word shingles; a tie is 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        words = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    else:
        words = [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(w, SEED) for w in words], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), signed=True)


def fingerprints(text: str, shingle: int):
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype=np.int64)

    return prints(text)


def near_pairs(a: np.ndarray, b: np.ndarray, radius: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all values of two tiles which differ in at most `radius` bits."""
    def blocks(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = np.bitwise_count(x.view(np.uint8).reshape(-1, 8)).astype(np.int16)
        order = np.lexsort(counts.T)
        edges = np.arange(0, len(x), BLOCK)
        return x[order], np.minimum.reduceat(counts[order], edges), np.maximum.reduceat(counts[order], edges)

    a, low_a, high_a = blocks(a)
    b, low_b, high_b = (a, low_a, high_a) if same else blocks(b)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for i in range(len(low_a)):
        apart = np.maximum(0, np.maximum(low_a[i] - high_b, low_b - high_a[i])).sum(axis=1)
        for j in np.flatnonzero(apart <= radius).tolist():
            if same and j < i:
                continue
            x, y = a[i * BLOCK:(i + 1) * BLOCK], b[j * BLOCK:(j + 1) * BLOCK]
            p, q = np.nonzero(np.bitwise_count((x[:, None] ^ y[None, :]).view(np.uint64)) <= radius)
            if len(p) > BLOCK:
                found.append(forest(x[p], y[q]))
            elif len(p):
                found.append((x[p], y[q]))
    if not found:
        return a[:0], a[:0]
    return forest(*map(np.concatenate, zip(*found)))


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (x, y) whose components are those of all fingerprints within `radius` bits."""
    cells = prints.select(
        F.col("fingerprint").alias("x"),
        F.bit_count(F.shiftrightunsigned("fingerprint", 32)).alias("high"),
        F.bit_count(F.col("fingerprint").bitwiseAND(0xFFFFFFFF)).alias("low"))
    # At most 33 x 33 cells, so their sizes are safe to broadcast.
    sizes = cells.groupBy("high", "low").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tiles = (cells.join(F.broadcast(sizes), ["high", "low"])
             .groupBy("high", "low", F.pmod(F.xxhash64("x"), F.col("tiles")).alias("tile"))
             .agg(F.collect_list("x").alias("x")))
    ball = [(h, l) for h in range(radius + 1) for l in range(-radius, radius + 1)
            if h + abs(l) <= radius and (h > 0 or l >= 0)]
    steps = F.explode(F.array(*(F.struct(F.lit(h).alias("h"), F.lit(l).alias("l")) for h, l in ball)))
    left = tiles.select("*", steps.alias("step")).select(
        (F.col("high") + F.col("step.h")).alias("high"), (F.col("low") + F.col("step.l")).alias("low"),
        F.col("tile").alias("own"), "x", (F.col("step.h") + F.abs("step.l") == 0).alias("home"))
    pairs = (left.join(tiles.withColumnRenamed("x", "y"), ["high", "low"])
             .where("not home or own <= tile")
             .select("x", "y", F.expr("home and own = tile").alias("same")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, y, same in zip(batch["x"], batch["y"], batch["same"].to_pylist()):
                found = near_pairs(x.values.to_numpy(), y.values.to_numpy(), radius, same)
                if len(found[0]):
                    yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in found], ["x", "y"])

    return pairs.mapInArrow(compare, "x long, y long")


def near_duplicate_groups(docs: DataFrame, text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """docs without its text, with `fingerprint` and `group`, the least fingerprint linked to it.

    Links chain. Texts without words have fingerprint zero and take part like any others, null texts too.
    """
    prints = written(docs.withColumn("fingerprint", fingerprints(text, shingle)).drop(text), "fingerprints")
    roots = component_roots(near_links(prints.select("fingerprint").distinct(), radius))
    return (prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .withColumn("group", F.coalesce("root", "fingerprint")).drop("root"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One document of each group of near copies: the one of least id; null ids come last.

    Of repeated rows with that id and text, one stays.
    """
    key = F.md5(text_or_empty(text))
    groups = near_duplicate_groups(docs.select(F.col(doc_id).alias("id"), text, key.alias("key")), text, shingle, radius)
    first = groups.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first"))
    chosen = first.select(F.col("first.id").alias("_id"), F.col("first.key").alias("_key"))
    named = docs.withColumn("_text_key", key)
    return (named.join(chosen, F.col(doc_id).eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left_semi")
            .dropDuplicates([doc_id, "_text_key"]).select(*docs.columns))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest id among the documents linked to it."""
    groups = near_duplicate_groups(read_documents(spark, folder).select("doc_id", "text"))
    least = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return groups.join(least, "group").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
