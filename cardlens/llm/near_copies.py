"""Near copies by word overlap, found through SetSketch registers and confirmed on full sets.

A document is the set of its two-word shingles. Each register holds the least hash of the set, rounded to
powers of BASE, so a register of a union is the larger of its parts' registers, and two sets agree in one
about as often as they overlap. Sets that agree in a whole band of registers are candidates: with 50 bands
of 6, two sets with an overlap of 80% have no common band once in four million pairs.

In a large group of copies all pairs are candidates, so pairs are never listed. Each band leads its sets to
one of them, the best connected; most bands of a group agree on a few leaders. A set stays with a leader if
the likelihood of their registers peaks above a low bound. All sets of one leader are then compared in full,
in tiles of bounded size, and only the components of their links leave the task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructType

from cardlens.llm.components import component_roots, forest
from cardlens.llm.marks import has_mark, marked
from cardlens.llm.segments import gram_hashes
from cardlens.llm.tables import read_documents, written

#: Linked sets have at least this percentage of their union in common.
LEAST = 80
BANDS, WIDTH = 50, 6
BASE = 1.11
#: Sets stay with a leader if their most likely overlap is above this: far enough below LEAST for two copies
#: on different sides of it.
LIKELY = 0.4
#: Shingles in a tile, about, with so many added for each set, and sets and shingles compared at once.
TILE, EACH = 250_000, 100
ROWS, COLUMNS = 512, 2048
#: Shingles that all registers see at once.
CHUNK = 1024

_draw = np.random.default_rng(11)
_FACTORS = _draw.integers(0, 1 << 31, (BANDS * WIDTH, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, (BANDS * WIDTH, 1), np.uint32)


def shingles(text: str | None) -> np.ndarray:
    """The hashes of the text's different two-word shingles, sorted; a lone word counts as one."""
    words = np.array([*map(xxhash.xxh3_64_intdigest, (text or "").encode().lower().split())], np.uint64)
    return np.unique(gram_hashes(words, 2) if len(words) > 1 else words)


def registers(own: np.ndarray) -> np.ndarray:
    """The SetSketch of a set that is not empty."""
    short = (own >> np.uint64(32)).astype(np.uint32)
    least = np.min([(_FACTORS * short[i:i + CHUNK] + _SHIFTS).min(axis=1) for i in range(0, len(short), CHUNK)], axis=0)
    # Evenly spread minima as exponential ones, from 2^-33 to 23; the powers of BASE between them fit a byte.
    exponential = -np.log1p(-(least + 0.5) / 2**32)
    return np.floor((np.log(23) - np.log(exponential)) / np.log(BASE)).astype(np.uint8)


@F.pandas_udf(StructType().add("key", LongType()).add("n_shingles", LongType()).add("registers", BinaryType()))
def sketch(texts: pd.Series) -> pd.DataFrame:
    def rows():
        for text in texts:
            own = shingles(text)
            yield (xxhash.xxh3_64_intdigest(own.tobytes()) - 2**63, len(own), registers(own).tobytes()) if len(own) else (0, 0, b"")

    return pd.DataFrame(rows(), columns=["key", "n_shingles", "registers"])


def peaks_above(overlap: float, a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Whether the likelihood of two sketches, given both sizes, still rises at this overlap."""
    scale, share = (BASE - 1) / BASE, n_a / (n_a + n_b)

    def larger(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often one register exceeds the other, and the slope of that."""
        rest = 1 - np.maximum(x, 1e-9) * scale
        return -np.log(rest) / np.log(BASE), scale / rest / np.log(BASE)

    up, up_slope = larger(share - (1 - share) * overlap)
    down, down_slope = larger(1 - share - share * overlap)
    up_slope, down_slope = up_slope * (1 - share), down_slope * share
    ups, downs = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = a.shape[1] - ups - downs
    return equal * (up_slope + down_slope) / (1 - up - down) >= ups * up_slope / up + downs * down_slope / down


@F.pandas_udf(BooleanType())
def likely(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
    both = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), BANDS * WIDTH) for x in (a, b))
    return pd.Series(peaks_above(LIKELY, *both, n_a.to_numpy(), n_b.to_numpy()))


def linked(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places of sets that overlap enough, as links that connect the same sets as all such pairs do."""
    sizes = np.array([*map(len, sets)])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle of one set only is in no intersection.
    place = np.cumsum(count > 1) - 1
    shared = count[shingle] > 1
    owner, shingle = owner[shared], place[shingle[shared]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    edges = np.searchsorted(shingle, np.arange(0, int((count > 1).sum()) + COLUMNS, COLUMNS))
    common = np.zeros((len(sets), len(sets)), np.float32)  # exact for sets of up to 16 million
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[a:b], shingle[a:b] - k * COLUMNS] = 1
        common += has @ has.T
    found = []
    for i in range(0, len(sets), ROWS):
        both = common[i:i + ROWS].astype(np.int64)
        x, y = np.nonzero((100 + LEAST) * both >= LEAST * (sizes[i:i + ROWS, None] + sizes[None, :]))
        found.append(forest(x + i, y))
    return forest(*map(np.concatenate, zip(*found)))


def led(sets: DataFrame) -> DataFrame:
    """leader and key: for each band that sets have in common, the one of them with the most such company."""
    band = F.posexplode(F.array(*(F.substring("registers", 1 + k * WIDTH, WIDTH) for k in range(BANDS)))).alias("band", "part")
    buckets = written(
        sets.select("key", band).select("key", F.xxhash64("band", "part").alias("bucket"))
        .withColumn("company", F.count("*").over(Window.partitionBy("bucket"))).where("company > 1"), "buckets")
    known = buckets.groupBy("key").agg(F.sum("company").alias("all_company"))
    best = Window.partitionBy("bucket").orderBy(F.desc("all_company"), "key")
    return (buckets.select("bucket", "key").join(known, "key")
            .select(F.first("key").over(best).alias("leader"), "key").distinct())


def links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """x and y, which connect all keys whose sets overlap enough; members has leader, key and n_shingles."""
    sizes = (members.groupBy("leader").agg(F.count("*").alias("n"), F.sum(F.col("n_shingles") + EACH).alias("weight"))
             .where("n > 1").select("leader", F.ceil(F.col("weight") / TILE).alias("tiles")))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    tiled = (members.join(sizes, "leader").select("leader", "key", F.pmod("key", "tiles").alias("own"), other)
             .select("leader", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(rows: pa.Table) -> pa.Table:
        keys = rows["key"].to_numpy()
        x, y = linked([shingles(t) for t in rows["text"].to_pylist()])
        return pa.table({"x": keys[x], "y": keys[y]})

    return tiled.join(texts, "key").groupBy("leader", "low", "high").applyInArrow(compare, "x long, y long")


def with_near_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with `copies`: n_shingles, and group, the same for all texts that links connect.

    Words are compared without regard to the case of A to Z. Texts without words, null ones too, have no
    group. Repeated rows stay and share a group. A column `copies` is replaced.
    """
    sketched = written(docs.select(F.struct(*docs.columns).alias("row"), sketch(text).alias("own")), "sketched")
    sets = written(sketched.where("own.n_shingles > 0").select("own.*").dropDuplicates(["key"]), "sketches")
    members = led(sets)
    for name in ("leader", "key"):
        members = members.join(sets.select(F.col("key").alias(name), F.struct("n_shingles", "registers").alias(f"{name}_set")), name)
    close = likely("leader_set.registers", "key_set.registers", "leader_set.n_shingles", "key_set.n_shingles")
    members = written(members.where(close).select("leader", "key", "key_set.n_shingles"), "led-sets")
    bitmap = docs.sparkSession.sparkContext.broadcast(marked(members.select("key")))

    @F.pandas_udf(BooleanType())
    def wanted(keys: pd.Series) -> pd.Series:
        return pd.Series(has_mark(bitmap.value, keys.to_numpy()))

    # One text for each set: copies are reduced before they are sent, and most other texts stay where they are.
    texts = (sketched.where(wanted("own.key")).select("own.key", F.col("row").getField(text).alias("text"))
             .join(members.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.min("text").alias("text")))
    roots = component_roots(written(links(members, texts), "copies"))
    group = F.when(F.col("own.n_shingles") > 0, F.coalesce("root", "own.key"))
    return (sketched.join(roots, F.col("own.key") == F.col("node"), "left")
            .select(*(F.col("row").getField(c).alias(c) for c in docs.columns if c != "copies"),
                    F.struct(F.col("own.n_shingles").alias("n_shingles"), group.alias("group")).alias("copies")))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of shingles, the smallest id connected to it, and whether it is that one."""
    found = with_near_copies(read_documents(spark, folder).select("doc_id", "text")).select("doc_id", "copies.*")
    least = found.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    component = F.coalesce("least", "doc_id")
    return found.join(least, "group", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
