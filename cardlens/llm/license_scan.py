"""License notices in documents: the runs of words that a text shares with known notices and license texts.

MinHash bands over overlapping windows of a text tell which templates it may hold. Each of those is then
looked for in full: a place where the text holds at least 80 percent of the template's shingles of five words,
in about their order and distance, is a notice. A template of up to five words is one shingle, which is its
own MinHash. Templates are alike, such as those for two versions of a license: of several that fit one
place, the best match counts.

Some window holds a notice whole and is at most three times as long, so that at least a quarter of all their
shingles are common to both. Each band, of one hash function, then meets with at least that chance, and all 20
fail together for less than one notice in 300.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.license_texts import TEMPLATES, license_templates
from cardlens.llm.segments import gram_hashes
from cardlens.llm.tables import read_documents

__all__ = ["TEMPLATES", "Scanner", "document_licenses", "find_notices"]

SHINGLE = 5
CONTAINED = 0.8
#: Words inserted into a notice or left out of it may shift its parts by this share of its length.
SHIFT = 0.5
#: Small letters, and white space instead of punctuation.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
#: Hash functions, each a band of its own.
BANDS = 20
#: A window is three blocks of so many shingles, for templates of up to two blocks.
STEPS = (2, 4, 8, 16, 32)
#: Slots of the table that rules out most of a text's shingles.
SLOTS = 1 << 20

_draw = np.random.default_rng(3)
_FACTORS = _draw.integers(0, 1 << 31, (BANDS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, (BANDS, 1), np.uint32)


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def equal(values: np.ndarray, known: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of equal values, the name of the first and the place of the other in `known`, which is sorted."""
    first = np.searchsorted(known, values)
    count = np.searchsorted(known, values, "right") - first
    return np.repeat(names, count), np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


class Index(NamedTuple):
    """Where shingles of one size stand in templates, in the order of their hashes."""

    slots: np.ndarray
    hashes: np.ndarray
    template: np.ndarray
    offset: np.ndarray

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place in grams, template and offset in it, for each pair of equal shingles."""
        near = np.flatnonzero(self.slots[grams & np.uint64(SLOTS - 1)])
        near, at = equal(grams[near], self.hashes, near)
        return near, self.template[at], self.offset[at]


def windows(row: np.ndarray, place: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where blocks of `step` shingles begin, and whether the next one and the one after belong to the same text."""
    starts = np.flatnonzero(place % step == 0)
    own = np.pad(row[starts], (0, 2), constant_values=-1)
    return starts, own[:-2] == own[1:-1], own[:-2] == own[2:]


class Bands:
    """Retrieves templates for texts by the MinHash of windows that are about as long as the template.

    Long templates are cut into pieces of the greatest size; any of them retrieves the template.
    """

    def __init__(self, templates: dict[int, np.ndarray]):
        pieces: dict[int, list[tuple[int, np.ndarray]]] = {}
        for template, grams in templates.items():
            for start in range(0, len(grams), 2 * STEPS[-1]):
                piece = grams[start:start + 2 * STEPS[-1]]
                pieces.setdefault(next(s for s in STEPS if 2 * s >= len(piece)), []).append((template, piece))
        self.known = {}
        for step, own in pieces.items():
            template = np.array([t for t, _ in own])
            for band, least in enumerate(np.array([permuted(p).min(axis=1) for _, p in own]).T):
                order = np.argsort(least, kind="stable")
                slots = np.zeros(1 << 16, bool)
                slots[least & np.uint32(0xFFFF)] = True
                self.known[step, band] = slots, least[order], template[order]
        self.steps = sorted(pieces)

    def retrieve(self, grams: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text and template of each band in common; row is the text of each shingle, ascending."""
        place = np.arange(len(row)) - np.searchsorted(row, row)
        found = [(np.zeros(0, np.int64),) * 2]
        blocks = {step: windows(row, place, step) for step in self.steps}
        for band in range(BANDS):
            hashed = permuted(grams, band)
            for step, (starts, next_own, second_own) in blocks.items():
                own = np.pad(np.minimum.reduceat(hashed, starts), (0, 2))
                least = np.where(next_own, np.minimum(own[:-2], own[1:-1]), own[:-2])
                least = np.where(second_own, np.minimum(least, own[2:]), least)
                slots, known, template = self.known[step, band]
                near = np.flatnonzero(slots[least & np.uint32(0xFFFF)])
                near, at = equal(least[near], known, near)
                found.append((row[starts[near]], template[at]))
        return tuple(map(np.concatenate, zip(*found)))


def permuted(grams: np.ndarray, band: int | slice = slice(None)) -> np.ndarray:
    """The shingles' hashes by the hash function of a band, or of all."""
    return (grams >> np.uint64(32)).astype(np.uint32) * _FACTORS[band] + _SHIFTS[band]


class Place(NamedTuple):
    license: str
    share: float
    words: np.ndarray  # places of the words it explains

    def fit(self) -> float:
        """The words explained, less the more of the template is missing; 0 at the least share."""
        return len(self.words) * (self.share - CONTAINED)


class Scanner:
    """Finds templates in texts."""

    def __init__(self, templates: Iterable[tuple[str, str]]):
        self.names, self.shingle, self.own = [], [], []
        found: dict[tuple[int, bool], list[tuple]] = {}
        long: dict[int, np.ndarray] = {}
        for name, words in dict.fromkeys((name, tuple(split(text))) for name, text in templates):
            size = min(SHINGLE, len(words))
            if not size:
                continue
            grams = gram_hashes(word_hashes(words), size)
            if len(grams) > 1:
                long[len(self.names)] = grams
            hashes, offset, count = np.unique(grams, return_index=True, return_counts=True)
            once = count == 1 if (count == 1).any() else count > 0  # a shingle that recurs tells no place
            found.setdefault((size, len(grams) > 1), []).append((hashes[once], np.full(once.sum(), len(self.names)), offset[once]))
            self.names.append(name)
            self.shingle.append(size)
            self.own.append(int(once.sum()))
        self.least = np.ceil(np.array(self.own) * CONTAINED - 1e-9).astype(np.int64)
        self.bands = Bands(long)
        self.index = {}
        for kind, parts in found.items():
            hashes, template, offset = map(np.concatenate, zip(*parts))
            order = np.argsort(hashes, kind="stable")
            slots = np.zeros(SLOTS, bool)
            slots[hashes & np.uint64(SLOTS - 1)] = True
            self.index[kind] = Index(slots, hashes[order], template[order], offset[order])

    def places(self, template: int, at: np.ndarray, offset: np.ndarray) -> Iterator[Place]:
        """Places of one template in one text, from the places of its shingles."""
        begin = at - offset  # about equal for all shingles of one notice
        order = np.argsort(begin, kind="stable")
        begin, at, offset = begin[order], at[order], offset[order]
        end = np.searchsorted(begin, begin + int(self.own[template] * SHIFT), "right")
        starts = np.flatnonzero((np.diff(begin, prepend=begin[0] - 1) > 0) & (end - np.arange(len(at)) >= self.least[template]))
        done = 0
        for k, i in enumerate(starts.tolist()):
            if i < done:
                continue
            rivals = starts[k:np.searchsorted(starts, end[i])].tolist()
            held, i = max((len(np.unique(offset[j:end[j]])), j) for j in rivals)
            if held >= self.least[template]:
                done = int(end[i])
                words = np.unique(at[i:done, None] + np.arange(self.shingle[template]))
                yield Place(self.names[template], held / self.own[template], words)

    def scan(self, texts: list[str | None]) -> Iterator[tuple[int, str, float, int]]:
        """Row, license, contained share and first word of each notice."""
        words = [split(t) for t in texts]
        hashes = word_hashes(chain.from_iterable(words))
        ends = np.cumsum([len(w) for w in words])
        of_word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        hits = []
        for (size, banded), index in self.index.items():
            at = np.flatnonzero(of_word[:max(len(hashes) - size + 1, 0)] == of_word[size - 1:])
            if not len(at):
                continue
            grams = gram_hashes(hashes, size)[at]
            if banded:
                row, template = self.bands.retrieve(grams, of_word[at])
                pairs = np.unique(row * len(self.names) + template)
                some = np.isin(of_word[at], row)
                at, grams = at[some], grams[some]
            near, template, offset = index.find(grams)
            hit = of_word[at[near]], template, at[near], offset
            if banded:
                retrieved = np.isin(hit[0] * len(self.names) + template, pairs)
                hit = tuple(x[retrieved] for x in hit)
            hits.append(hit)
        if not hits:
            return
        row, template, at, offset = map(np.concatenate, zip(*hits))
        _, group, count = np.unique(row * len(self.names) + template, return_inverse=True, return_counts=True)
        enough = np.flatnonzero(count[group] >= self.least[template])
        enough = enough[np.argsort(group[enough], kind="stable")]
        found: dict[int, list[Place]] = {}
        for own in np.split(enough, np.flatnonzero(np.diff(group[enough])) + 1) if len(enough) else ():
            found.setdefault(int(row[own[0]]), []).extend(self.places(int(template[own[0]]), at[own], offset[own]))
        for k, places in found.items():
            begin = int(ends[k]) - len(words[k])
            for place in best(places, begin, len(words[k])):
                yield k, place.license, place.share, int(place.words[0]) - begin


def best(places: list[Place], begin: int, size: int) -> Iterator[Place]:
    """Of places that explain the same words, the best match; of one license's that overlap, too."""
    taken = np.zeros(size, bool)
    spans: dict[str, np.ndarray] = {}
    for place in sorted(places, key=lambda p: (-round(p.fit(), 6), -p.share, p.license)):
        own = place.words - begin
        span = spans.setdefault(place.license, np.zeros(size, bool))
        if 2 * taken[own].sum() <= len(own) and not span[own[0]:own[-1] + 1].any():
            taken[own] = span[own[0]:own[-1] + 1] = True
            yield place


def find_notices(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", templates: Iterable[tuple[str, str]] | dict[str, str] | None = None
) -> DataFrame:
    """For each document and license found in it: how often, the best contained share and the first word.

    templates are pairs of license and text, or a dict of them; the known ones if not given. Null texts have
    no notices; rows of equal id count as one document.
    """
    known = license_templates() if templates is None else templates
    scanner = Scanner(known.items() if isinstance(known, dict) else known)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [*zip(*scanner.scan(part["text"].to_pylist()))] or [[], [], [], []]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(found[0], pa.int64())), pa.array(found[1], pa.string()),
                     pa.array(found[2], pa.float64()), pa.array(found[3], pa.int64())], ["doc_id", "license", "share", "word"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    places = rows.mapInArrow(scan, f"doc_id {kind}, license string, share double, word long").distinct()
    return places.groupBy("doc_id", "license").agg(
        F.countDistinct("word").alias("places"), F.max("share").alias("contained"), F.min("word").alias("first_word"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in all documents."""
    return find_notices(read_documents(spark, folder))
