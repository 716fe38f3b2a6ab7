"""Quality rules: counts that show junk, and the distance of a text from its language's usual make-up.

Two histograms describe a text: the classes of its characters, and its most common function words.
A language's reference holds the median shares of its documents that pass the counts, so a minority of
junk does not move it. A text is kept if for some language both Jensen-Shannon distances are small. Each
histogram has a least length, below which it says too little and is not compared.

Languages with few documents, and labels whose usual text is not made of letters, have no reference. Nothing
is known of how their texts should look, so these are only held to be made of letters mostly. Texts without a
language are compared with all references, or with that of all documents together if no language has one. A
null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.segments import gram_hashes
from cardlens.llm.tables import read_documents

LEAST_WORDS = 50
#: Percent of the words that may stand in repeated three-word windows.
MOST_REPEATED = 50
#: Largest distances of a kept text, and the least characters and words for which they count.
MOST_CHARS, MOST_WORDS = 0.2, 0.28
LEAST_CHARS_SEEN, LEAST_WORDS_SEEN = 200, 100
#: A reference rests on this many documents at least.
LEAST_DOCUMENTS = 30
#: Labels that name no language.
UNKNOWN = ("", "und", "unknown")
#: Shares are counted in steps of their square root, which are finer for small ones.
STEPS = 1000
#: Tables of that many languages are kept before a task sends them on.
MOST_TABLES = 64
#: Function words of English, German, Spanish and French.
FUNCTION_WORDS = """
the of and to in is it that was for on are as with be by this at from or an
der die das und zu den von mit ist nicht ein eine des dem im auf auch es
el la los las de que y en un una por con no para su se del al
le les des et est une du dans qui pour sur pas au ce il plus avec
""".split()
PLACES = {w.encode(): i + 1 for i, w in enumerate(dict.fromkeys(FUNCTION_WORDS))}
SYMBOLS = b"#*$%&|<>"


def byte_classes() -> np.ndarray:
    """0 white space, 1 small letters, 2 capitals, 3 digits, 4 symbols, 5 other ASCII, 6 the rest."""
    classes = np.full(256, 5, np.uint8)
    classes[128:] = 6
    for k, own in enumerate((b" \t\n\v\f\r", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", SYMBOLS)):
        classes[list(own)] = k
    return classes


CLASSES = byte_classes()
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class Profile(NamedTuple):
    counts: tuple[int, ...]  # as COUNTS
    chars: np.ndarray
    words: np.ndarray


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more."""
    if len(words) < 4:
        return 0
    windows = gram_hashes(np.array([*map(xxhash.xxh3_64_intdigest, words)], np.uint64), 3)
    _, group, count = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.pad(count[group] > 1, 2)
    return int((again[2:] | again[1:-1] | again[:-2]).sum())


def profile(text: str | None) -> Profile:
    data = (text or "").encode()
    own = np.frombuffer(data, np.uint8)
    kinds = CLASSES[own]
    chars = np.bincount(kinds, minlength=7)
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    common = np.bincount([PLACES.get(w, 0) for w in data.lower().split()] or [0], minlength=len(PLACES) + 1)
    counts = (len(words), int(((kinds > 0) & (own & 0xC0 != 0x80)).sum()), int(chars[4]),
              len(lines) - len(set(lines)), repeated_words(words))
    return Profile(counts, chars, common)


def fails_counts(counts: tuple[int, ...]) -> bool:
    return counts[0] < LEAST_WORDS or 100 * counts[4] > MOST_REPEATED * counts[0]


def distance(a: np.ndarray, b: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms: 0 if alike, 1 if they share nothing."""
    a, b = a / a.sum(), b / b.sum()
    middle = (a + b) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.nansum(a * np.log2(a / middle)) + np.nansum(b * np.log2(b / middle))
    return float(np.sqrt(max(0.0, parts / 2)))


def label(lang: str | None) -> str:
    return (lang or "").strip().lower()


def references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str | None, tuple[np.ndarray, np.ndarray]]:
    """The median shares of characters and words in each well-filled language's documents that pass the counts.

    If no language is well filled, the shares of all documents together stand under None.
    """
    width = 7 + len(PLACES) + 1
    places = np.arange(width)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str | None, np.ndarray] = {}

        def flush() -> pa.RecordBatch:
            if tables:
                tables[None] = sum(tables.values())  # all documents together
            found = [(name, *np.nonzero(own), own[own > 0]) for name, own in tables.items()]
            tables.clear()
            names = [name for name, place, *_ in found for _ in range(len(place))]
            columns = [np.concatenate([own[k] for own in found]) if found else [] for k in (1, 2, 3)]
            return pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array(c, pa.int64()) for c in columns)], ["lang", "place", "step", "n"])

        for batch in batches:
            for name, own in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                found = profile(own)
                if not fails_counts(found.counts):
                    name = label(name)
                    if name not in tables:
                        if len(tables) >= MOST_TABLES:
                            yield flush()
                        tables[name] = np.zeros((width, STEPS + 1), np.int64)
                    shares = np.concatenate([found.chars / found.chars.sum(), found.words / found.words.sum()])
                    tables[name][places, np.rint(np.sqrt(shares) * STEPS).astype(int)] += 1
        yield flush()

    rows = (docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
            .mapInArrow(counts, "lang string, place long, step long, n long")
            .groupBy("lang", "place").agg(F.expr("percentile(step, 0.5, n)").alias("step"), F.sum("n").alias("documents")))
    usual = rows.where(F.col("lang").isNull() | (F.col("documents") >= LEAST_DOCUMENTS) & ~F.col("lang").isin(*UNKNOWN))
    table = usual.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "step"))).alias("own"))
    found = {r.lang: np.array([(x.step / STEPS) ** 2 for x in r.own]) for r in table.orderBy("lang").collect()}
    together = found.pop(None, None)
    known = {name: (own[:7], own[7:]) for name, own in found.items() if mostly_letters(own[:7])}
    return known or ({} if together is None else {None: (together[:7], together[7:])})


def mostly_letters(chars: np.ndarray) -> bool:
    """Whether letters are over half of what is not white space."""
    return 2 * (chars[1] + chars[2] + chars[6]) > chars[1:].sum()


def distances(found: Profile, known: list[tuple[np.ndarray, np.ndarray]]) -> tuple[float, float]:
    """From the language whose words are nearest: by characters and by words; 0 where the text is too short."""
    words = [distance(found.words, w) for _, w in known] if found.counts[0] >= LEAST_WORDS_SEEN else [0.0] * len(known)
    chars = [distance(found.chars, c) for c, _ in known] if found.chars.sum() >= LEAST_CHARS_SEEN else [0.0] * len(known)
    return min(zip(chars, words), key=lambda d: max(d[0] / MOST_CHARS, d[1] / MOST_WORDS), default=(0.0, 0.0))


def with_quality(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """docs with `quality`: the counts, base_failed, both distances and kept."""
    known = references(docs, text, lang)
    measures = list(known.values())

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS)
                  + ", base_failed boolean, char_distance double, word_distance double, kept boolean")
    def judge(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        def rows() -> Iterator[tuple]:
            for own, name in zip(texts, map(label, langs)):
                found = profile(own)
                failed = fails_counts(found.counts)
                chars, words = distances(found, measures)
                if name in known or name in UNKNOWN:
                    usual = chars <= MOST_CHARS and words <= MOST_WORDS
                else:
                    usual = mostly_letters(found.chars)
                yield *found.counts, failed, chars, words, bool(not failed and usual)

        return pd.DataFrame(rows(), columns=[*COUNTS, "base_failed", "char_distance", "word_distance", "kept"])

    return docs.withColumn("quality", judge(F.col(text), F.col(lang).cast("string")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts, its distances from the references, and whether it is kept."""
    return with_quality(read_documents(spark, folder).select("doc_id", "text", "lang")).select("doc_id", "quality.*")
