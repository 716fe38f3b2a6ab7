"""Texts cut into overlapping segments so that equal windows of any two documents meet.

A window is `length` consecutive symbols (bytes or words). Each window belongs to the gram with
the smallest hash inside it, its anchor; equal windows have equal anchors at equal distances.
Consecutive windows with one anchor form a segment, and the anchor's hash names the bucket in
which a segment is compared. Only segments travel, packed and compressed for each bucket.

Before that, every task settles segments that it has seen whole already: only the first of equal
ones goes on. A passage that a third of all rows share thus reaches its bucket once a packet, not
once a row.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Long texts are cut into parts of so many symbols, with an overlap of a window.
PART = 1 << 18
#: Bytes of segment text gathered before a task packs them.
PACKET_BYTES = 20_000_000
#: Compressed bytes of a bucket that are compared at a time, except where one anchor has more.
PART_BYTES = 16_000_000
#: Segments whose windows are looked at together.
ROWS_AT_ONCE = 4096
#: Runs that leave a task in one batch.
RUNS_AT_ONCE = 50_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Rows of one bucket. key: which document; rank: its place among documents, lower first."""

    anchor: np.ndarray
    key: list[bytes]
    rank: np.ndarray
    start: np.ndarray  # the first window's place in the document
    windows: np.ndarray  # how many windows begin here
    lead: np.ndarray  # from the segment's first symbol to its anchor
    copies: np.ndarray  # 2 if the task has seen the segment again
    text: list[bytes]


def gram_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every `size` consecutive symbols, joined from powers of two."""
    def mix(x: np.ndarray) -> np.ndarray:
        x = x * _ODD
        return x ^ (x >> np.uint64(29))

    level, have, out, done = symbols, 1, None, 0
    while True:
        if size & have:
            out = level.copy() if out is None else mix(out[: len(level) - done] + np.uint64(done)) + level[done:][: len(out)]
            done += have
        if done == size:
            return mix(out[: len(symbols) - size + 1])
        level = mix(level[:-have]) + level[have:]
        have *= 2


def anchors(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For runs of windows of `width` grams with one anchor: the first window, and the anchor."""
    places = np.arange(len(hashes), dtype=np.uint64)
    low = (hashes & ~np.uint64(PART * 2 - 1)) | places
    span = 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[: len(low) - (width - span)], low[width - span:])
    at = (low & np.uint64(PART * 2 - 1)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
    return first, at[first]


def cut(symbols: np.ndarray, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Segments of one text: start, number of windows, lead and the anchor's hash."""
    width = length - gram + 1
    for base in range(0, max(0, len(symbols) - length + 1), PART):
        hashes = gram_hashes(symbols[base:base + PART + length - 1], gram)
        first, anchor = anchors(hashes, width)
        windows = np.diff(first, append=len(hashes) - width + 1)
        yield first + base, windows, anchor - first, hashes[anchor]


def pack(
    docs: DataFrame, read: Callable[[str], tuple[np.ndarray, Callable[[int, int], bytes]]], length: int, gram: int, buckets: int
) -> DataFrame:
    """Packets of segments by bucket, and the settled runs.

    docs has key (binary), rank (long) and text. read(text) gives the symbols' hashes and a
    function that returns the text from one symbol to before another.
    """
    def packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        seen: dict[bytes, int] = {}
        total = 0

        def flush() -> pa.RecordBatch:
            by: dict[int, list[tuple]] = {}
            for row in rows:
                by.setdefault(row[0] % buckets, []).append(row)
            rows.clear()
            seen.clear()
            names = [*by]
            compress = zstandard.ZstdCompressor(level=6).compress
            packed = [compress(pickle.dumps([list(column) for column in zip(*by.pop(name))])) for name in names]
            return pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int32()), pa.array(packed, pa.binary())], ["bucket", "packet"])

        for part in (batch.slice(i, 100) for batch in batches for i in range(0, len(batch), 100)):
            for key, rank, text in zip(*(part[c].to_pylist() for c in ("key", "rank", "text"))):
                symbols, piece = read(text or "")
                for start, windows, lead, anchor in cut(symbols, length, gram):
                    for row in zip(anchor.tolist(), start.tolist(), windows.tolist(), lead.tolist()):
                        own = piece(row[1], row[1] + row[2] - 1 + length)
                        at = seen.get(own)
                        if at is None:
                            seen[own] = len(rows)
                            rows.append((row[0], key, rank, *row[1:], 1, own, []))
                            total += len(own)
                        else:
                            first = rows[at]  # the lowest rank goes on, with the others' places
                            low = (key, rank, row[1]) if rank < first[2] else first[1:4]
                            high = first[1:4] if rank < first[2] else (key, rank, row[1])
                            first[8].append(high)
                            rows[at] = (first[0], *low, *first[4:6], 2, own, first[8])
                if total >= PACKET_BYTES:
                    yield flush()
                    total = 0
        if rows:
            yield flush()

    return docs.select("key", "rank", "text").mapInArrow(packets, "bucket int, packet binary")


def compare(
    packets: DataFrame, shared: Callable[[Segments], np.ndarray], buckets: int, keep_first: bool
) -> DataFrame:
    """Runs of windows to remove: key, start and windows.

    shared(segments) marks, for each segment of a bucket, the windows to remove. With keep_first, the
    document of lowest rank keeps a window that others share; else every copy goes.
    """
    def parts(packets: list[bytes]) -> Iterator[list[tuple]]:
        """The bucket's segments in parts that fit in memory; equal anchors stay together."""
        expand = zstandard.ZstdDecompressor().decompress
        count = 1 + sum(map(len, packets)) // PART_BYTES
        for part in range(count):
            rows = (row for packet in packets for row in zip(*pickle.loads(expand(packet))))
            yield [row for row in rows if row[0] // buckets % count == part]

    def work(rows: list[tuple]) -> Iterator[tuple]:
        anchor, key, rank, start, windows, lead, copies, text, settled = zip(*rows)
        for own, first, n in zip(settled, rank, windows):
            yield from ((k, at, n) for k, r, at in own if r > first or not keep_first)
        hashes = np.array(anchor, np.uint64)
        _, group, count = np.unique(hashes, return_inverse=True, return_counts=True)
        own = np.flatnonzero((count[group] > 1) | (np.array(copies) > 1))
        if not len(own):
            return
        take = own.tolist()
        marks = shared(Segments(
            hashes[own], [key[i] for i in take], np.array([rank[i] for i in take], np.int64),
            np.array(start, np.int64)[own], np.array(windows, np.int64)[own],
            np.array(lead, np.int64)[own], np.array(copies, np.int64)[own], [text[i] for i in take]))
        for base in range(0, len(marks), ROWS_AT_ONCE):
            edges = np.diff(np.pad(marks[base:base + ROWS_AT_ONCE].astype(np.int8), ((0, 0), (1, 1))), axis=1)
            (row, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            for i, a, b in zip((row + base).tolist(), begin.tolist(), end.tolist()):
                i = take[i]
                yield key[i], start[i] + a, b - a
                yield from ((k, at + a, b - a) for k, r, at in settled[i] if r == rank[i] and keep_first)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(packets: list[bytes]) -> Iterator[pa.RecordBatch]:
            for rows in filter(None, parts(packets)):
                found = work(rows)
                while some := [*islice(found, RUNS_AT_ONCE)]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*some), (pa.binary(), pa.int64(), pa.int32()))], ["key", "start", "windows"])

        now, rows = None, []
        for batch in batches:
            for bucket, packet in zip(batch["bucket"].to_pylist(), batch["packet"].to_pylist()):
                if bucket != now and rows:
                    yield from out(rows)
                    rows = []
                now = bucket
                rows.append(packet)
        if rows:
            yield from out(rows)

    return (packets.repartition(buckets, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(runs, "key binary, start long, windows int"))


def by_document(runs: DataFrame) -> DataFrame:
    """The distinct runs of each key in one row; as many as its text has segments at most."""
    return runs.distinct().groupBy("key").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))


def covered(runs: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Maximal stretches of symbols inside any window of the runs."""
    out: list[list[int]] = []
    for start, end in sorted((r["start"], r["start"] + r["windows"] - 1 + length) for r in (() if runs is None else runs)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(x) for x in out]
