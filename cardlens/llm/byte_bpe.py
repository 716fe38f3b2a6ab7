"""Byte-level BPE encoding and decoding with DuckDB, partition by partition.

Each task cuts its texts into pieces by the tokenizer's pattern, and a recursive DuckDB query
contracts the pieces it has not met before: token-position rows join the merge table, and every
round replaces each piece's leftmost pair of lowest rank, until no pair is left. Decoding joins
the ids to the vocabulary and aggregates the bytes in token order.

A null text counts as an empty one and has no tokens. Other columns pass through unchanged; the
column that a function adds replaces one of the same name.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardlens.llm.tables import read_documents

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters handled at once, which bounds a task's memory.
GROUP_CHARS = 2_000_000
#: Characters whose new words are contracted in one query.
LEARN_CHARS = 16_000_000
#: Pieces contracted by one query.
QUERY_PIECES = 50_000
#: Words kept with their ids between groups; beyond that, the store starts anew.
KNOWN_WORDS = 800_000
#: Contraction takes a round for each merge, so tiktoken's heap encodes longer unbroken runs.
LONG_PIECE = 256

CONTRACT = """
WITH RECURSIVE contracted(round, place, id) AS (
    SELECT 0, piece::BIGINT << 16 | pos, id FROM symbols
  UNION ALL
    (WITH best AS (
        SELECT a.place >> 16 AS piece, min(m.merged::BIGINT << 16 | (a.place & 65535)) AS pick
        FROM contracted a
        JOIN contracted b ON b.place = a.place + 1
        JOIN merges m ON m.pair = a.id::BIGINT << 32 | b.id
        GROUP BY 1)
     SELECT c.round + 1,
            c.place - ((c.place & 65535) > (pick & 65535))::INTEGER,
            CASE WHEN (c.place & 65535) = (pick & 65535) THEN (pick >> 16)::INTEGER ELSE c.id END
     FROM contracted c JOIN best ON piece = c.place >> 16
     WHERE (c.place & 65535) <> (pick & 65535) + 1)
), final AS (SELECT place >> 16 AS piece, max(round) AS round FROM contracted GROUP BY 1)
SELECT piece, id FROM contracted c JOIN final f ON f.piece = c.place >> 16 AND f.round = c.round
ORDER BY place
"""

DECODE = """
SELECT doc, list(bytes ORDER BY pos) AS bytes
FROM tokens JOIN vocabulary USING (id) GROUP BY doc
"""


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the content of a .tiktoken file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def merge_pairs(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens whose joined bytes are a token, with that token."""
    pairs, merged = [], []
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs.append(left << 32 | right)
                merged.append(rank)
    return pa.table({"pair": pa.array(pairs, pa.int64()), "merged": pa.array(merged, pa.int32())})


class Codec:
    """Encodes and decodes lists of texts on one DuckDB connection."""

    def __init__(self, ranks: dict[bytes, int]):
        import duckdb

        self.ranks = ranks
        self.pieces = regex.compile(PATTERN).findall
        self.crowded = re.compile(r" (?:(?<=\s )|(?=\s))").search
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.spill = tempfile.TemporaryDirectory()
        self.db = duckdb.connect(config={
            "threads": 1, "memory_limit": "300MB", "temp_directory": self.spill.name,
            "preserve_insertion_order": False,
        })
        for name, table in {
            "merges": merge_pairs(ranks),
            "vocabulary": pa.table({"id": pa.array(ranks.values(), pa.int32()), "bytes": pa.array(ranks.keys(), pa.binary())}),
        }.items():
            self.db.register("given", table)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self.db.unregister("given")
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def words(self, text: str) -> list[str]:
        """Cuts at which every match of the pattern ends: single spaces, or else each match."""
        if self.crowded(text):
            return self.pieces(text)
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)]

    def contract(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and the number of ids of each."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.db.register("symbols", pa.table({
            "piece": np.repeat(np.arange(len(pieces), dtype=np.int32), sizes),
            "pos": (np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32),
            "id": self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)],
        }))
        found = self.db.execute(CONTRACT).fetchnumpy()
        self.db.unregister("symbols")
        return found["id"].astype(np.int32), np.bincount(found["piece"], minlength=len(pieces))

    def encode_long(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """As contract, for unbroken runs of any length."""
        import tiktoken

        encoder = tiktoken.Encoding("runs", pat_str=r"(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})
        ids = [encoder.encode_ordinary(p.decode()) for p in pieces]
        return np.array([i for own in ids for i in own], np.int32), np.array([len(own) for own in ids], np.int64)

    def store(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids])

    def learn(self, words: list[str]) -> None:
        """Store the ids of words not met before, and of their pieces."""
        cut = {w: self.pieces(w) for w in words}
        pieces = list(set().union(*cut.values()) - self.known.keys())
        coded = [p.encode() for p in pieces]
        for encode, long in ((self.contract, False), (self.encode_long, True)):
            all_own = [i for i, p in enumerate(coded) if (len(p) > LONG_PIECE) == long]
            for k in range(0, len(all_own), QUERY_PIECES):
                own = all_own[k:k + QUERY_PIECES]
                self.store([pieces[i] for i in own], *encode([coded[i] for i in own]))
        if joined := [w for w in words if w not in self.known]:
            counts = [len(cut[w]) for w in joined]
            ids, bounds = self.gather(np.array([self.known[p] for w in joined for p in cut[w]], np.int64), counts)
            self.store(joined, ids, np.diff(bounds))

    def gather(self, at: np.ndarray, counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the stored words `at` in a row, and the bounds between groups of `counts` words."""
        sizes = self.starts[at + 1] - self.starts[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[at] - ends[:-1], sizes)]
        return ids, ends[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]

    def prepare(self, texts: list[str]) -> None:
        """Learn the new words of many texts at once, since each query has a fixed cost."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        new = {""}  # the only word of an empty text
        for text in texts:
            new.update(self.words(text))
        if new := new - self.known.keys():
            self.learn(list(new))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the bounds between them; prepare() must have seen the texts."""
        words = [self.words(text) for text in texts]
        counts = [len(own) for own in words]
        at = np.array([*map(self.known.__getitem__, chain.from_iterable(words))], np.int64)
        return self.gather(at, counts)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The bytes of each text."""
        sizes = np.diff(bounds)
        self.db.register("tokens", pa.table({
            "doc": np.repeat(np.arange(len(sizes), dtype=np.int32), sizes),
            "pos": np.arange(len(ids), dtype=np.int32), "id": ids,
        }))
        found = self.db.sql(DECODE).to_arrow_table()
        self.db.unregister("tokens")
        texts = [b""] * len(sizes)
        for batch in found.to_batches():
            parts = batch["bytes"].values
            _, ends, data = parts.buffers()
            cuts = np.frombuffer(ends, np.int32)[parts.offset:][batch["bytes"].offsets.to_numpy()].tolist()
            for doc, start, end in zip(batch["doc"].to_pylist(), cuts, cuts[1:]):
                texts[doc] = data[start:end].to_pybytes()
        return texts


@lru_cache(maxsize=1)
def codec(content: bytes) -> Codec:
    """One codec for each Python worker, with the words it has learned so far."""
    return Codec(parse_ranks(content))


def groups(sizes: list[int], most: int) -> Iterator[slice]:
    """Consecutive rows whose sizes sum to about `most`; a larger row stands alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def _map_groups(
    df: DataFrame, ranks_path: str, column: str, size: Callable, work: Callable, added: list[T.StructField],
    texts: bool = True,
) -> DataFrame:
    with open(ranks_path, "rb") as file:
        content = file.read()
    names = {field.name for field in added}
    kept = [name for name in df.columns if name not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(content)
        for batch in batches:
            values = batch[column].to_pylist()
            sizes = [size(v) for v in values]
            for many in groups(sizes, LEARN_CHARS):
                if texts:
                    coder.prepare([t for t in values[many] if t])
                for few in groups(sizes[many], GROUP_CHARS):
                    rows = slice(many.start + few.start, many.start + few.stop)
                    own = batch.slice(rows.start, rows.stop - rows.start).select(kept)
                    new = work(coder, values[rows])
                    yield pa.RecordBatch.from_arrays([*own.columns, *new], [*kept, *(f.name for f in added)])

    return df.mapInArrow(run, T.StructType([*df.select(*kept).schema.fields, *added]))


def encode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """df with each text's token ids."""
    def work(coder: Codec, texts: list) -> list:
        found, bounds = coder.encode([t or "" for t in texts])
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found, pa.int32()))]

    return _map_groups(df, ranks_path, text, lambda t: len(t or ""), work,
                       [T.StructField(ids, T.ArrayType(T.IntegerType()))])


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """df with the bytes that each row's token ids stand for."""
    def work(coder: Codec, rows: list) -> list:
        bounds = np.concatenate([[0], np.cumsum([len(r or ()) for r in rows])]).astype(np.int64)
        return [pa.array(coder.decode(np.array([i for r in rows for i in r or ()], np.int32), bounds), pa.binary())]

    return _map_groups(df, ranks_path, ids, lambda r: len(r or ()), work, [T.StructField(decoded, T.BinaryType())], texts=False)


def round_trip_digests(df: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """df with each text's token count and the digests of its ids and of the bytes decoded from them."""
    def work(coder: Codec, texts: list) -> list:
        ids, bounds = coder.encode([t or "" for t in texts])
        own = ids.astype("<u4")
        cuts = bounds.tolist()
        return [
            pa.array(np.diff(bounds), pa.int64()),
            pa.array([hashlib.sha256(own[a:b].tobytes()).hexdigest() for a, b in zip(cuts, cuts[1:])], pa.string()),
            pa.array([hashlib.sha256(b).hexdigest() for b in coder.decode(ids, bounds)], pa.string()),
        ]

    return _map_groups(df, ranks_path, text, lambda t: len(t or ""), work, [
        T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ])


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and digest both."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    return round_trip_digests(documents, default_ranks()).drop("text")
