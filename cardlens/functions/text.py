"""Text parsing as native column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent; no NaN, infinity or suffix.
_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def letter_tokens(text) -> Column:
    """Maximal runs of ASCII letters, case kept, in order; null text gives ``[]``.

    Dashes, apostrophes, digits, slashes and accented letters all separate tokens,
    and no token is empty.
    """
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit("[A-Za-z]+"), 0),
                      F.array().cast("array<string>"))


def parse_digits(text) -> Column:
    """All-ASCII-digit text as an int; anything else (sign, space, point, overflow) is null."""
    t = _col(text)
    return F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("int"))


def parse_number(text) -> Column:
    """Decimal text as a double, outer white space ignored; other text is null.

    '', 'N/A', '1,25', 'NaN', 'Infinity' and '1e999' give null, so a parsed value is always a
    finite number.
    """
    t = F.regexp_replace(_col(text), r"\A\s+|\s+\z", "")
    value = t.try_cast("double")
    return F.when(t.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value)


def contains_ignore_case(text, word: str) -> Column:
    """True when the text contains `word` in any letter case; null text gives null."""
    return F.lower(_col(text)).contains(word.lower())
