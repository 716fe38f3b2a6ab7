"""I-Match fingerprints: hashes of the terms that a text shares with random parts of a lexicon.

The lexicon holds the terms whose inverse document frequency lies in a band: neither so common that all
texts have them nor so rare that a small edit makes or breaks them. Random parts of the lexicon, from
dense to sparse, each yield a hash of the text's distinct terms in them. An edit changes only the hashes
of parts that hold a changed term, so the share of equal hashes tells how alike two texts are.

Terms are known by a slot of a fixed table, so the lexicon is a bitmap of 2 MB for a corpus of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 24
#: Counts leave a task in blocks of so many slots, which keeps its memory small.
SLOTS_AT_ONCE = 1 << 18
#: A term of the lexicon is in this many documents at least, and in this share of them at most.
LEAST_DOCUMENTS, MOST_SHARE = 3, 0.1
#: Level k has parts that each hold one in 2 ** k terms; no two parts of a level share any.
LEVELS = range(2, 13)
PARTS = 12
_LEVEL = np.repeat(LEVELS, [min(PARTS, 1 << k) for k in LEVELS])
_PART = np.concatenate([np.arange(min(PARTS, 1 << k)) for k in LEVELS])
_FIRST = np.searchsorted(_LEVEL, LEVELS)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def terms(text: str | None) -> np.ndarray:
    """Hashes of the distinct lower-case words, in order."""
    return np.array([*map(xxhash.xxh3_64_intdigest, {*(text or "").lower().encode().split()})], np.uint64)


def slot_counts(texts: Iterator[list[str | None]]) -> Iterator[tuple[int, bytes]]:
    """In how many texts each slot's terms are: blocks of compressed 32-bit counts, most of them 0 or 1."""
    total = np.zeros(SLOTS, np.int32)
    for part in texts:
        for own in part:
            total[np.unique(terms(own) % SLOTS)] += 1
    compress = zstandard.ZstdCompressor().compress
    for block, counts in enumerate(total.reshape(-1, SLOTS_AT_ONCE)):
        if counts.any():
            yield block, compress(counts.tobytes())


def learn_lexicon(docs: DataFrame, text: str = "text") -> bytes:
    """The bitmap of the lexicon's slots, from the document frequencies in all of docs."""
    most = max(LEAST_DOCUMENTS, MOST_SHARE * docs.count())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, counts in slot_counts(batch[text].to_pylist() for batch in batches):
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([counts], pa.binary())], ["block", "counts"])

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        rows = ((block.as_py(), counts.as_py()) for batch in batches for block, counts in zip(*batch.columns))
        for block, own in groupby(rows, key=itemgetter(0)):
            total = np.zeros(SLOTS_AT_ONCE, np.int64)
            for _, counts in own:
                total += np.frombuffer(expand(counts), np.int32)
            bits = np.packbits((total >= LEAST_DOCUMENTS) & (total <= most), bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([bits], pa.binary())], ["block", "bits"])

    counted = docs.select(text).mapInArrow(count, "block int, counts binary")
    blocks = (counted.repartition(SLOTS // SLOTS_AT_ONCE, "block").sortWithinPartitions("block")
              .mapInArrow(select, "block int, bits binary"))
    bitmap = bytearray(SLOTS // 8)
    for block, bits in blocks.collect():
        at = block * len(bits)
        bitmap[at:at + len(bits)] = bits
    return bytes(bitmap)


def fingerprint(text: str | None, lexicon: np.ndarray) -> str:
    """Four hex digits for each part of the lexicon; zeros where the text has no term of it."""
    own = terms(text)
    slots = own % np.uint64(SLOTS)
    own = np.sort(own[lexicon[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 == 1])
    sums = np.zeros(len(_LEVEL), np.uint64)
    for k, first in zip(LEVELS, _FIRST):
        mixed = (own ^ np.uint64(k)) * _ODD
        mixed ^= mixed >> np.uint64(31)
        part = (mixed * _ODD) >> np.uint64(64 - k)
        inside = np.flatnonzero(part < min(PARTS, 1 << k))
        np.add.at(sums, part[inside].astype(np.int64) + first, mixed[inside] | np.uint64(1))
    hashes = (sums * _ODD) >> np.uint64(48)
    return np.where(sums > 0, np.maximum(hashes, 1), 0).astype(">u2").tobytes().hex()


def fingerprints(lexicon: bytes, text: str):
    """A column with the fingerprint of each text; a null text counts as an empty one."""
    @F.pandas_udf("string")
    def prints(texts: pd.Series) -> pd.Series:
        bits = np.frombuffer(lexicon, np.uint8)
        return pd.Series([fingerprint(t, bits) for t in texts], dtype=object)

    return prints(text)


def likeness(a: str, b: str):
    """The share of equal hashes among the parts of which either text has terms; 1 for equal fingerprints."""
    @F.pandas_udf("double")
    def share(a: pd.Series, b: pd.Series) -> pd.Series:
        def one(x: str, y: str) -> float:
            p, q = (np.frombuffer(bytes.fromhex(v), np.uint16) for v in (x, y))
            seen = (p | q) > 0
            return float((p == q)[seen].mean()) if seen.any() else 1.0

        return pd.Series([one(x, y) for x, y in zip(a, b)], dtype=float)

    return share(a, b)
