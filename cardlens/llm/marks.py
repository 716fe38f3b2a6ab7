"""A bitmap of fixed size that marks keys, to keep most other rows out of a shuffle.

Keys that share a mark by chance pass too, so an exact step must follow. With far more keys than marks all
rows pass, which costs time but changes nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap (8 MB).
MARKS = 1 << 26


def marked(keys: DataFrame) -> np.ndarray:
    """The bitmap, as 64-bit words, of a table with one column of hashes."""
    key = F.col(keys.columns[0])
    words = (keys.groupBy(F.shiftright(key.bitwiseAND(MARKS - 1), 6).alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), key.bitwiseAND(63).cast("int"))).alias("bits"))
             .toArrow())
    bitmap = np.zeros(MARKS // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def has_mark(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    mark = keys.view(np.uint64) & np.uint64(MARKS - 1)
    return bitmap[mark >> np.uint64(6)] >> (mark & np.uint64(63)) & np.uint64(1) > 0
