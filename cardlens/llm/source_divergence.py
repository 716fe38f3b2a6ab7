"""How far the sources of one language are apart in their words, by bitmaps of equal counts.

The divergence of two groups depends only on how often each has a term. So the terms that a group has
equally often form one bitmap, and the bits two such maps share say how many terms have that pair of
counts. Terms a group lacks are those in none of its maps. All arithmetic is exact.

Terms are dealt into slices by hash and inside a slice into blocks of like frequency, where few
different counts occur, so maps are short and few.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.llm.tables import read_documents, written

LEAST_DOCUMENTS = 3
TOP = 200
ONE = 1_000_000_000
#: Terms whose maps are compared at once, cells of one comparison, and rows of a slice, about.
BLOCK = 256
CELLS = 1 << 21
SLICE = 200_000
#: Different terms that a task counts before it passes them on.
HELD = 300_000

_LETTERS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in bytes(range(256)).lower())


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, and how often and in how many documents it occurs; docs has lang, source and text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, documents = defaultdict(Counter), defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), own in places.items():
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(own), pa.string()), pa.array([source] * len(own), pa.string()),
                    pa.array(list(own), pa.binary()).cast(pa.string()), pa.array(list(own.values()), pa.int64()),
                    pa.array([documents[lang, source][term] for term in own], pa.int64()),
                ], ["lang", "source", "term", "count", "documents"])
            places.clear()
            documents.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
                terms = text.encode().translate(_LETTERS).split()
                places[lang, source].update(terms)
                documents[lang, source].update(set(terms))
                if sum(map(len, places.values())) > HELD:
                    yield from rows()
        yield from rows()

    # Tasks have added up their counts, so rows go straight to where all sources of a term meet.
    return (docs.select("lang", "source", "text")
            .mapInArrow(count, "lang string, source string, term string, count long, documents long")
            .repartition("lang", "term").groupBy("lang", "source", "term")
            .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))


def kept_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """The counts of terms in enough documents of their language, with the language's `total`.

    `first` marks one row for each term of a language.
    """
    term = Window.partitionBy("lang", "term")
    return (term_counts(docs)
            .select("lang", "source", "term", "count", F.sum("count").over(term).alias("total"),
                    F.sum("documents").over(term).alias("documents"),
                    (F.min("source").over(term) == F.col("source")).alias("first"))
            .where(F.col("documents") >= least).drop("documents"))


def smoothed(count: Column, words: Column, terms: Column) -> Column:
    """The share of a term in a group, in parts of ONE; products may pass 64 bits."""
    return F.lit(1).cast("long") + F.call_function(
        "div", F.lit(ONE).cast("decimal(10)") * (count + 1).cast("decimal(20)"), (words + terms).cast("decimal(20)"))


def divergence(p, q):
    """Rounded down; p and q are columns of whole numbers up to ONE + 1."""
    return F.call_function("div", (p - q) * (p - q), q)


def group_sizes(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """For each lang and source: kept words `n`, those of the language `all_n`, its number of terms `v`."""
    own = kept.groupBy("lang", "source").agg(F.sum("count").alias("n"), F.sum(F.col("first").cast("long")).alias("v"))
    groups = docs.select("lang", "source").distinct().join(own, ["lang", "source"], "left").na.fill(0, ["n", "v"])
    lang = Window.partitionBy("lang")
    return groups.select("lang", "source", "n", F.sum("n").over(lang).alias("all_n"), F.sum("v").over(lang).alias("v"))


def joint_divergence(group: np.ndarray, term: np.ndarray, count: np.ndarray, p: np.ndarray, absent: np.ndarray) -> np.ndarray:
    """The summed divergence of each group (row) from each other (column) over a block of terms.

    Each entry says that a group has a term `count` times, which makes its share p; absent holds the share
    of a term that a group lacks.
    """
    levels, first, level = np.unique(np.stack([group, count]), axis=1, return_index=True, return_inverse=True)
    groups, width = len(absent), int(term.max()) + 1
    bits = np.zeros((len(first) + groups, (width + 63) // 64 * 64), bool)
    bits[level, term] = True
    # The terms that a group lacks are the complement of all its maps.
    bits[len(first):, :width] = True
    bits[len(first) + group, term] = False
    owner = np.concatenate([levels[0], np.arange(groups)])
    order = np.argsort(owner, kind="stable")
    owner, share = owner[order], np.concatenate([p[first], absent])[order]
    maps = np.packbits(bits[order], axis=1).view(np.uint64)
    starts = np.searchsorted(owner, np.arange(groups))
    out = np.zeros((groups, groups), np.int64)
    step = max(1, CELLS // len(owner))
    for i in range(0, len(owner), step):
        rows = slice(i, i + step)
        both = sum(np.bitwise_count(maps[rows, None, k] & maps[None, :, k]).astype(np.int64) for k in range(maps.shape[1]))
        apart = share[rows, None] - share[None, :]
        np.add.at(out, owner[rows], np.add.reduceat(both * (apart * apart // share[None, :]), starts, axis=1))
    return out


def pair_divergence(kept: DataFrame, sizes: DataFrame) -> DataFrame:
    """lang, source, item (another source of the language) and value, summed over all kept terms.

    The table of groups goes to every task. It has a row where the result has one for each pair of them.
    """
    share = smoothed(F.lit(0), F.col("n"), F.col("v"))
    tables = {}
    for r in sizes.where("v > 0").select("lang", "source", share.alias("absent")).orderBy("lang", "source").toLocalIterator():
        tables.setdefault(r.lang, ([], []))
        tables[r.lang][0].append(r.source)
        tables[r.lang][1].append(r.absent)
    shared = kept.sparkSession.sparkContext.broadcast(tables)

    def compare(rows: pa.Table) -> pa.Table:
        lang = rows["lang"][0].as_py()
        sources, absent = shared.value[lang]
        group = pa.compute.index_in(rows["source"], pa.array(sources, pa.string())).to_numpy().astype(np.int64)
        total, count, p = (rows[c].to_numpy() for c in ("total", "count", "p"))
        term = rows["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        # Terms by falling frequency, each with all its rows.
        order = np.lexsort([term, -total])
        group, count, p, term = group[order], count[order], p[order], term[order]
        place = np.cumsum(np.diff(term, prepend=term[:1]) != 0)
        edges = np.searchsorted(place, np.arange(0, place[-1] + BLOCK + 1, BLOCK))
        value = np.zeros((len(sources), len(sources)), np.int64)
        for a, b in zip(edges[:-1], edges[1:]):
            if a < b:
                value += joint_divergence(group[a:b], place[a:b] % BLOCK, count[a:b], p[a:b], np.array(absent))
        x, y = np.nonzero(~np.eye(len(sources), dtype=bool))
        return pa.table({"lang": pa.array([lang] * len(x), pa.string()), "source": pa.array(sources, pa.string()).take(pa.array(x)),
                         "item": pa.array(sources, pa.string()).take(pa.array(y)), "value": value[x, y]})

    slices = kept.count() // SLICE + 1
    parts = (kept.join(sizes, ["lang", "source"])
             .select("lang", "source", "term", "count", "total", smoothed(F.col("count"), F.col("n"), F.col("v")).alias("p"),
                     F.pmod(F.xxhash64("term"), F.lit(slices)).alias("slice"))
             .groupBy("lang", "slice").applyInArrow(compare, "lang string, source string, item string, value long"))
    # Languages without kept terms have pairs too.
    bare = sizes.where("v = 0").select("lang", "source")
    pairs = bare.join(bare.withColumnRenamed("source", "item"), "lang").where("source != item")
    return (parts.union(pairs.withColumn("value", F.lit(0).cast("long")))
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      least: int = LEAST_DOCUMENTS, top: int = TOP) -> DataFrame:
    """lang, source, part, item, value and rank: what sets each source apart.

    Part `pair` has the source's divergence from each other source of its language, part `term` the `top`
    terms that it has more often than the language as a whole. A null text, language or source counts as
    an empty one. A group without terms takes part in pairs; an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    kept = written(kept_terms(docs, least), "kept-terms")
    sizes = written(group_sizes(docs, kept), "group-sizes")
    p, q = smoothed(F.col("count"), F.col("n"), F.col("v")), smoothed(F.col("total"), F.col("all_n"), F.col("v"))
    terms = (kept.join(sizes, ["lang", "source"]).withColumns({"p": p, "q": q}).where("p > q")
             .select("lang", "source", F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pair_divergence(kept, sizes).select("*", F.lit("pair").alias("part"), rank).select(columns)
            .union(terms.select("*", F.lit("term").alias("part"), rank).where(F.col("rank") <= top).select(columns)))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the documents' sources are in each language, and by which terms."""
    return source_divergence(read_documents(spark, folder))
