"""Removal of passages that an earlier document has already, located by phrase automata.

Documents travel as segments to the buckets of their anchors. In each bucket, hashes of all windows
confirm which passages recur, and the first and last window of each recurring stretch become the
phrases of Aho-Corasick automata over word numbers, one for each shard of anchors. Every segment then
streams through its shard's automaton in the order of documents, which locates each occurrence and
tells the first document of a phrase from the later ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate, chain

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.segments import Segments, by_document, compare, covered, gram_hashes, pack
from cardlens.llm.tables import read_documents, text_or_empty

#: Words of the shortest passage that counts.
LENGTH = 50
GRAM = 8
#: Segments that share an automaton, which bounds its memory.
SHARD = 20_000
LAST = (1 << 63) - 1


def read_words(text: str):
    """Hashes of the words between ASCII white space, and the text from one word to another."""
    words = text.encode().split()
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    hashes = np.array([*map(xxhash.xxh3_64_intdigest, words)], np.uint64)
    return hashes, lambda a, b: joined[starts[a]:starts[b] - 1]


def later_windows(segments: Segments, length: int = LENGTH, gram: int = GRAM) -> np.ndarray:
    """For each segment, windows that together cover all it shares with documents of lower rank."""
    marks = np.zeros((len(segments.text), length - gram + 1), bool)
    by_anchor = np.argsort(segments.anchor, kind="stable")
    groups = np.split(by_anchor, np.flatnonzero(np.diff(segments.anchor[by_anchor])) + 1)
    shard: list[np.ndarray] = []
    size = 0
    for group in groups:
        if size and size + len(group) > SHARD:
            mark_shard(segments, np.concatenate(shard), marks, length)
            shard, size = [], 0
        shard.append(group)
        size += len(group)
    mark_shard(segments, np.concatenate(shard), marks, length)
    return marks


def mark_shard(segments: Segments, rows: np.ndarray, marks: np.ndarray, length: int) -> None:
    rows = rows[np.argsort(segments.rank[rows], kind="stable")]
    numbers: dict[bytes, int] = {}
    words = [tuple(numbers.setdefault(w, len(numbers)) for w in segments.text[i].split(b" ")) for i in rows.tolist()]
    phrases = recurring_phrases(words, segments.rank[rows], segments.windows[rows], length)
    if not phrases:
        return
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for k, phrase in enumerate(phrases):
        automaton.add_word(phrase, k)
    automaton.make_automaton()
    first: dict[int, int] = {}
    for i, own in zip(rows.tolist(), words):
        rank = int(segments.rank[i])
        for end, phrase in automaton.iter(own):
            if first.setdefault(phrase, rank) < rank:
                marks[i, end - length + 1] = True


def recurring_phrases(words: list[tuple], rank: np.ndarray, windows: np.ndarray, length: int) -> set[tuple]:
    """The first and last window of every stretch whose windows also begin in a document of lower rank."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    hashes = gram_hashes(np.fromiter(chain.from_iterable(words), np.uint64, sizes.sum()), length)
    row = np.repeat(np.arange(len(words)), windows)
    at = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    hashes = hashes[(np.cumsum(sizes) - sizes)[row] + at]
    _, first, group = np.unique(hashes, return_index=True, return_inverse=True)  # rows come by rank
    late = np.flatnonzero(rank[row[first[group]]] < rank[row])
    joins = (np.diff(late) == 1) & (np.diff(row[late]) == 0)
    ends = np.concatenate([late[np.concatenate([[True], ~joins])], late[np.concatenate([~joins, [True]])]]) if len(late) else late
    return {words[r][a:a + length] for r, a in zip(row[ends].tolist(), at[ends].tolist())}


def with_later_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """docs with `runs`: windows of each text that earlier documents have, or null for none.

    A document is earlier if its id is smaller. A null id comes last, and rows of equal id do not count
    as earlier than one another.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key: Column = F.unhex(F.md5(F.concat_ws(":", F.coalesce(F.col(doc_id).cast("string"), F.lit("")), text_or_empty(text))))
    rows = docs.select(key.alias("key"), F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("rank"),
                       text_or_empty(text).alias("text"))
    packets = pack(rows, read_words, length, GRAM, buckets)
    runs = compare(packets, lambda s: later_windows(s, length), buckets, keep_first=True)
    found = by_document(runs).withColumnRenamed("key", "_key")
    return docs.drop("runs").join(found, key == F.col("_key"), "left").drop("_key")


def kept_words(text: str | None, runs, length: int) -> tuple[int, list[bytes]]:
    words = (text or "").encode().split()
    bounds = [0, *(x for span in covered(runs, length) for x in span), len(words)]
    return len(words), [w for a, b in zip(bounds[::2], bounds[1::2]) for w in words[a:b]]


def remove_later_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """docs without the passages of `length` words or more that documents of smaller id have.

    A text that loses nothing stays as it is; else its remaining words are joined by single spaces.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([t if r is None else b" ".join(kept_words(t, r, length)[1]).decode()
                          for t, r in zip(texts, runs)], dtype=object)

    return with_later_passages(docs, doc_id, text, length).withColumn(text, cut(F.col(text), F.col("runs"))).select(*docs.columns)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of passages of 50 words or more leaves of each document."""
    @F.pandas_udf("n_words long, n_removed long, kept_sha256 string")
    def digest(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        def rows() -> Iterator[tuple]:
            for text, own in zip(texts, runs):
                n, left = kept_words(text, own, LENGTH)
                yield n, n - len(left), hashlib.sha256(b" ".join(left)).hexdigest()

        return pd.DataFrame(rows(), columns=["n_words", "n_removed", "kept_sha256"])

    documents = with_later_passages(read_documents(spark, folder).select("doc_id", "text"))
    return documents.select("doc_id", digest("text", "runs").alias("d")).select("doc_id", "d.*")
