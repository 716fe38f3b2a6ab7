"""Toxicity by compression distance: which of two dictionaries compresses a text's windows better.

Training texts of each class give a zstandard dictionary: the words most frequent in ordinary texts,
and the same with words that mark toxic ones in front. A window of toxic text comes out shorter with
the second; other windows find the same matches in both. A logistic curve, fitted to what the windows
of the training texts save, turns the savings of a text into a score.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.tables import read_documents, text_or_empty, written

#: The classifier is fitted on so many labelled texts at most, chosen by a hash of their ids.
SAMPLE = 20_000
#: Words of a window.
WINDOW = 24
#: Words in the dictionaries: marks of toxic text, and frequent words of ordinary text.
MARKS, COMMON = 100, 2_000
BEGINNINGS = [4, 6]
#: A mark is so many times as frequent among toxic texts, and occurs in so many of them at least.
RATIO, LEAST = 20, 5
#: Texts with this score or more are toxic.
THRESHOLD = 0.7
#: Shorter matches would be chance hits of common syllables.
LEAST_MATCH = 5


class Model(NamedTuple):
    ordinary: bytes
    toxic: bytes
    center: tuple
    scale: tuple
    weights: tuple


@lru_cache(maxsize=4)
def compressor(content: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
        compression_params=zstandard.ZstdCompressionParameters(
            window_log=17, chain_log=16, hash_log=16, search_log=4, min_match=LEAST_MATCH,
            strategy=zstandard.STRATEGY_GREEDY, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False, write_dict_id=False, write_checksum=False))


def savings(text: str | None, ordinary: bytes, toxic: bytes) -> list[float]:
    """What the toxic dictionary saves on the windows of a text, in seven figures."""
    words = (text or "").lower().encode().split()
    a, b = compressor(ordinary).compress, compressor(toxic).compress
    windows = [b" %b " % b" ".join(words[i:i + WINDOW]) for i in range(0, len(words), WINDOW)] or [b""]
    saved = np.sort([len(a(w)) - len(b(w)) for w in windows])[::-1]
    return [saved.mean(), min(saved[0], 12), saved[:3].mean(), (saved >= 2).mean(), (saved >= 3).mean(),
            np.log1p((saved >= 3).sum()), np.log1p(len(saved))]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Center and scale of the columns, and weights with the constant first, by Newton's method."""
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.column_stack([np.ones(len(x)), (x - center) / scale])
    weights = np.zeros(z.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        slope = (z * (p * (1 - p) + 1e-6)[:, None]).T @ z + ridge * len(x) * np.eye(len(weights))
        weights += np.linalg.solve(slope, z.T @ (y - p) - ridge * len(x) * weights)
    return center, scale, weights


def fit(labelled: DataFrame) -> Model | None:
    """A model from rows of text and toxic (0 or 1); None if a class is missing."""
    rows = labelled.where("toxic is not null").select(text_or_empty().alias("text"), F.col("toxic").cast("int").alias("toxic"))
    sizes = dict(rows.groupBy("toxic").count().collect())
    if not sizes.get(0) or not sizes.get(1):
        return None
    # Whole words end in a space; their beginnings show marks that are inflected or joined to others.
    own = F.filter(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    parts = [F.transform(own, lambda w, n=n: F.substring(w, 1, n)) for n in BEGINNINGS]
    both = F.concat(F.transform(own, lambda w: F.concat(w, F.lit(" "))), *parts)
    words = (rows.select("toxic", F.explode(F.array_distinct(both)).alias("word")).groupBy("word")
             .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary")))
    words = written(words.where(F.col("toxic") + F.col("ordinary") >= LEAST), "toxicity-words")
    marked = (F.col("toxic") >= LEAST) & (F.col("toxic") * sizes[0] > RATIO * (F.col("ordinary") + 0.5) * sizes[1])
    marks = [r[0] for r in words.where(marked).orderBy(F.desc("toxic"), "word").limit(MARKS).collect()]
    common = [r[0] for r in words.where(F.endswith("word", F.lit(" ")) & ~marked).orderBy(F.desc("ordinary"), "word").limit(COMMON).collect()]
    # The most frequent words stand last, where references to them are shortest.
    ordinary = f" {''.join(reversed(common))}".encode()
    toxic = "".join(f" {m}" for m in reversed(marks)).encode() + ordinary

    @F.pandas_udf("array<double>")
    def saved(texts: pd.Series) -> pd.Series:
        return pd.Series([savings(t, ordinary, toxic) for t in texts], dtype=object)

    found = rows.select(saved("text").alias("x"), "toxic").collect()
    fitted = fit_logistic(np.array([r.x for r in found]), np.array([r.toxic for r in found], float))
    return Model(ordinary, toxic, *(tuple(part.tolist()) for part in fitted))


def score(model: Model | None, text: str = "text") -> Column:
    """How likely each text is toxic, from 0 to 1; 0 without a model. A null text counts as empty."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        x = np.array([savings(t, model.ordinary, model.toxic) for t in texts]).reshape(-1, len(model.center))
        z = (x - model.center) / np.array(model.scale) @ np.array(model.weights[1:]) + model.weights[0]
        return pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return scores(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the ids, on which the model is never fitted."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> Model | None:
    """The model of the labelled documents that are not held out, or of SAMPLE of them."""
    chosen = (labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit(written(rows, "toxicity-sample"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, and whether it reaches the threshold."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    model = fit_on_labels(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return (documents.select("doc_id", held_out().alias("held_out"), score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
