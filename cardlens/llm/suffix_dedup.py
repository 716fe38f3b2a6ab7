"""Removal of long byte strings that occur more than once, by a suffix order built column by column.

Segments that share an anchor are aligned on it in a file of columns. From the last column to the
first, each round inserts one symbol of every segment: the symbols in suffix order are that column's
Burrows-Wheeler transform, a stable sort by symbol gives the next order, and the common prefixes of
neighbours follow from range minima over the old ones. Where a neighbour shares `length` bytes, the
window that begins in this column occurs elsewhere.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.segments import ROWS_AT_ONCE, Segments, by_document, compare, covered, pack
from cardlens.llm.tables import read_documents, text_or_empty

#: Bytes of the shortest string that counts as repeated.
LENGTH = 200
GRAM = 16
#: Never a byte of UTF-8, so it stands for "no symbol".
NONE = 0xFF
_ENTRIES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64)


def read_bytes(text: str):
    data = text.encode()
    return _ENTRIES[np.frombuffer(data, np.uint8)], lambda a, b: data[a:b]


def write_columns(segments: Segments, folder: str, width: int, length: int) -> np.memmap:
    """A file with one column of symbols after another; every anchor begins in column width - 1."""
    shape = width - 1 + length, len(segments.text)
    columns = np.memmap(f"{folder}/columns", np.uint8, "w+", shape=shape)
    for base in range(0, shape[1], 4096):
        rows = np.full((min(4096, shape[1] - base), shape[0]), NONE, np.uint8)
        for row, text, lead in zip(rows, segments.text[base:], segments.lead[base:].tolist()):
            at = width - 1 - lead
            row[at:at + len(text)] = np.frombuffer(text, np.uint8)
        columns[:, base:base + len(rows)] = rows.T
    return columns


def range_minima(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least value from each first to its last place."""
    if not len(first):
        return values[:0]
    level = np.frexp(last - first + 1)[1] - 1
    table = [values]
    for k in range(int(level.max())):
        below, step = table[-1], 1 << k
        table.append(np.concatenate([np.minimum(below[:-step], below[step:]), below[-step:]]))
    table = np.concatenate(table)
    base = level * len(values)
    return np.minimum(table[base + first], table[base + last - (1 << level) + 1])


def repeated_windows(segments: Segments, length: int = LENGTH, gram: int = GRAM) -> np.ndarray:
    """For each segment, which of its windows occur anywhere else."""
    width, n = length - gram + 1, len(segments.text)
    found = np.zeros((n, width), bool)
    with tempfile.TemporaryDirectory() as folder:
        columns = write_columns(segments, folder, width, length)
        order, common = np.arange(n), np.zeros(n, np.int16)
        for c in range(len(columns) - 1, -1, -1):
            transform = columns[c][order]
            by = np.argsort(transform, kind="stable")
            sorted_symbols = transform[by]
            same = np.flatnonzero((sorted_symbols[1:] == sorted_symbols[:-1]) & (sorted_symbols[1:] != NONE))
            longer = np.zeros(n, np.int16)
            longer[same + 1] = np.minimum(range_minima(common, by[same] + 1, by[same + 1]) + 1, length)
            order, common = order[by], longer
            if c < width:
                full = np.flatnonzero(common == length)
                found[order[full], c] = found[order[full - 1], c] = True
        del columns
    # Windows count from a segment's first symbol, and copies settled earlier make all of them repeated.
    places = np.arange(width)
    for base in range(0, n, ROWS_AT_ONCE):  # places in whole would take 16 bytes a window
        rows = slice(base, base + ROWS_AT_ONCE)
        at = np.minimum(places + (width - 1 - segments.lead[rows])[:, None], width - 1)
        marks = np.take_along_axis(found[rows], at, axis=1) | (segments.copies[rows] > 1)[:, None]
        found[rows] = marks & (places < segments.windows[rows, None])
    return found


def with_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """docs with `runs`: for each text, where windows begin that occur elsewhere, or null for none."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.unhex(F.md5(text_or_empty(text)))
    rows = docs.select(key.alias("key"), F.lit(0).cast("long").alias("rank"), text_or_empty(text).alias("text"))
    packets = pack(rows, read_bytes, length, GRAM, buckets)
    runs = compare(packets, lambda s: repeated_windows(s, length), buckets, keep_first=False)
    found = by_document(runs).withColumnRenamed("key", "_key")
    return docs.drop("runs").join(found, key == F.col("_key"), "left").drop("_key")


def remove_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """docs without the bytes of their texts that lie in a repeated string of `length` bytes.

    Strings are judged on the input, so all copies of a passage go. Of a character that is cut in two,
    the rest goes as well. A null text stays null.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([
            t if t is None or r is None else kept(t.encode(), covered(r, length)).decode(errors="ignore")
            for t, r in zip(texts, runs)], dtype=object)

    return with_repeats(docs, text, length).withColumn(text, cut(F.col(text), F.col("runs"))).select(*docs.columns)


def kept(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(x for span in spans for x in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated 200-byte strings takes from each document."""
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def digest(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        def rows() -> Iterator[tuple]:
            for text, own in zip(texts, runs):
                data, spans = (text or "").encode(), covered(own, LENGTH)
                rest = kept(data, spans)
                yield len(data), len(data) - len(rest), len(spans), hashlib.sha256(rest).hexdigest()

        return pd.DataFrame(rows(), columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    documents = with_repeats(read_documents(spark, folder).select("doc_id", "text"))
    return documents.select("doc_id", digest("text", "runs").alias("d")).select("doc_id", "d.*")
