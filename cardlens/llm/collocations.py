"""Phrases whose words occur together far more often than apart, by a weighted de Bruijn graph.

The graph's edges are the longest grams, of four words; they join phrases that overlap. Each place in
the corpus counts for one edge, the gram that starts there, so a shorter phrase occurs as often as the
edges that start with it: the flow through its node, plus the places where a piece of text ends sooner.
A node that passes nearly all its flow on to one longer phrase is compacted into that phrase.

A frequent phrase has frequent word pairs only. Pairs are counted first, by hash, and texts are cut
between the words of rare ones. The frequent pairs are marked in a bitmap of fixed size; pairs that share
a mark by chance leave more edges to count, but change no count.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.llm.marks import has_mark, marked
from cardlens.llm.tables import read_documents, written

LONGEST = 4
LEAST = 30
TOP = 2000
#: A phrase goes if a longer one around it has this percentage of its occurrences.
COMPACTED = 80
#: Pairs are counted by 40 bits of their hash, which shuffle smaller than all 64.
PAIRS = np.uint64((1 << 40) - 1)
#: Grams that a task holds before it passes them on.
HELD = 600_000

_ENDS = bytes.maketrans(b".,;:!?\r\x0b\x0c", b"\n" * 9)
_TOKEN = re.compile(rb"[^ \t\n]+|\n+")


class _Hashes(dict):
    """A number for each word; 0 for the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD:
            self.clear()
        self[word] = number = 0 if word[:1] == b"\n" else xxhash.xxh64_intdigest(word) | 1
        return number


def tokens(text: str | None, hashes: _Hashes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words and piece ends of a text, the hash of each pair that starts there, and which are pairs of words."""
    found = _TOKEN.findall((text or "").encode().lower().translate(_ENDS))
    one = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    pair = (one[:-1] ^ (one[1:] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + one[1:]
    return found, (pair ^ (pair >> np.uint64(32))) & PAIRS, (one[:-1] > 0) & (one[1:] > 0)


def pair_counts(docs: DataFrame, text: str) -> DataFrame:
    """How often each hash of a word pair occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            pairs = [pair[real] for _, pair, real in (tokens(t, hashes) for t in batch.column(0).to_pylist())]
            values, counts = np.unique(np.concatenate(pairs), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts.astype(np.int64))],
                                             ["pair", "count"])

    return docs.select(text).mapInArrow(count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))


def edges(docs: DataFrame, text: str, lang: str, frequent: np.ndarray) -> DataFrame:
    """lang, gram and count: for each place the gram that starts there, as long as its pairs are frequent."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for name, grams in counts.items():
            yield pa.RecordBatch.from_arrays([
                pa.array([name] * len(grams), pa.string()), pa.array(list(grams), pa.binary()).cast(pa.string()),
                pa.array(list(grams.values()), pa.int64())], ["lang", "gram", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = _Hashes(), defaultdict(Counter)
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, pair, real = tokens(text, hashes)
                linked = np.zeros(len(words) + LONGEST, bool)
                linked[:len(real)] = real & has_mark(shared.value, pair)
                length = np.ones(len(words), np.int64)
                chain = np.ones(len(words), bool)
                for k in range(LONGEST - 1):
                    chain &= linked[k:k + len(words)]
                    length += chain
                grams = counts[name]
                grams.update(w for w, n in zip(words, length.tolist()) if n == 1 and w[:1] != b"\n")
                starts = np.flatnonzero(length > 1)
                grams.update(b" ".join(words[i:i + n]) for i, n in zip(starts.tolist(), length[starts].tolist()))
                if sum(map(len, counts.values())) > HELD:
                    yield from rows(counts)
                    counts.clear()
        yield from rows(counts)

    named = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    return (named.mapInArrow(count, "lang string, gram string, count long")
            .groupBy("lang", "gram").agg(F.sum("count").alias("count")))


def part(phrase: str, words: Column) -> Column:
    """The first words of a phrase, or the last ones for a negative number."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), words)


def phrase_counts(edges: DataFrame, least: int = LEAST) -> DataFrame:
    """lang, phrase, words and count of every phrase that occurs often enough, from the edges that start with it.

    A phrase of the greatest length has one edge, so rare ones are left out before the counts are added up.
    """
    starts = F.explode(F.sequence(F.lit(1), F.size(F.split("gram", " "))))
    return (edges.select("lang", "gram", starts.alias("words"), "count")
            .where((F.col("words") < LONGEST) | (F.col("count") >= least))
            .groupBy("lang", part("gram", F.col("words")).alias("phrase"), "words")
            .agg(F.sum("count").alias("count")).where(F.col("count") >= least))


def standing(phrases: DataFrame, share: int = COMPACTED) -> DataFrame:
    """The phrases of two words or more that are not compacted into one a word longer.

    Phrases more than one word longer need no look: those between occur at least as often.
    """
    inner = F.explode(F.array(part("phrase", F.col("words") - 1), part("phrase", 1 - F.col("words"))))
    longer = phrases.where("words > 2").select("lang", inner.alias("phrase"), F.lit(None).cast("long").alias("own"),
                                               F.col("count").alias("longer"))
    return (phrases.where("words > 1").select("lang", "phrase", F.col("count").alias("own"), F.lit(0).cast("long").alias("longer"))
            .union(longer).groupBy("lang", "phrase").agg(F.max("own").alias("a"), F.max("longer").alias("longer"))
            .where(F.expr(f"100 * cast(longer as decimal(20)) < {share} * cast(a as decimal(20))")).drop("longer"))


def scored(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """candidates with l, r and score of their weakest cut: a million times the share of a in the mean of both parts."""
    words = F.size(F.split("phrase", " "))
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), words - 1)).alias("cut")).select(
        "*", part("phrase", F.col("cut")).alias("left"),
        part("phrase", F.col("cut") - words).alias("right"))
    parts = [phrases.select("lang", F.col("phrase").alias(side), F.col("count").alias(side[0])) for side in ("left", "right")]
    score = F.expr("(cast(2000000 as decimal(7)) * cast(a as decimal(20))) div (cast(l as decimal(20)) + cast(r as decimal(20)))")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return (cuts.join(parts[0], ["lang", "left"]).join(parts[1], ["lang", "right"])
            .groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, top: int = TOP) -> DataFrame:
    """The `top` best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    a, l and r count the phrase and the two parts of its weakest cut, n all words of the language. Words are
    compared without regard to the case of A to Z and never join across a mark or line end. Null texts are
    empty; a null language is `und`; a language without frequent phrases has no rows.
    """
    frequent = marked(pair_counts(docs, text).where(F.col("count") >= least).select("pair"))
    graph = written(edges(docs, text, lang, frequent), "phrase-edges")
    phrases = written(phrase_counts(graph, least), "phrases")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each slice first, so that no task ranks all phrases of a language.
    found = scored(standing(phrases), phrases).withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for group in (["lang", "slice"], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best))).where(F.col("rank") <= top)
    totals = graph.groupBy("lang").agg(F.sum("count").alias("n"))
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return collocations(read_documents(spark, folder))
