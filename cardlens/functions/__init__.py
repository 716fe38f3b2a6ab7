"""Column-to-column helpers, all built from Spark's native expressions."""

from cardlens.functions.text import letter_tokens, parse_digits, parse_number, contains_ignore_case
from cardlens.functions.hashing import hash_fraction, hash_order
from cardlens.functions.flags import has_tag, has_none_of, is_exactly

__all__ = [
    "letter_tokens", "parse_digits", "parse_number", "contains_ignore_case",
    "hash_fraction", "hash_order", "has_tag", "has_none_of", "is_exactly",
]
