"""The fixed schema of a catalog printing.

Bulk-download records are parsed against this schema instead of an inferred one, so
every download yields the same columns and a type mismatch is detected, not hidden.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_STRINGS = T.ArrayType(_S)

# Price fields of the `prices` record, in schema order.
PRICE_FIELDS = ("usd", "usd_foil", "usd_etched", "eur", "eur_foil", "tix")

# Play formats of the `legalities` record, in schema order.
LEGALITY_FORMATS = (
    "core", "frontier", "heritage", "eternal", "relic",
    "common_cup", "duel", "brawl_cup", "oldschool", "casual",
)

# Fields of one face of a multi-face card.
CARD_FACE_FIELDS = ("name", "mana_cost", "type_line", "oracle_text", "power", "toughness")

# Image link sizes of `image_uris`.
IMAGE_SIZES = ("small", "normal", "large", "png")


def _struct(names) -> T.StructType:
    return T.StructType([T.StructField(n, _S) for n in names])


CARD_FIELDS: list[T.StructField] = [
    T.StructField("id", _S),
    T.StructField("oracle_id", _S),
    T.StructField("name", _S),
    T.StructField("lang", _S),
    T.StructField("released_at", _S),
    T.StructField("uri", _S),
    T.StructField("set_code", _S),
    T.StructField("set_name", _S),
    T.StructField("collector_number", _S),
    T.StructField("layout", _S),
    T.StructField("mana_cost", _S),
    T.StructField("cmc", T.DoubleType()),
    T.StructField("type_line", _S),
    T.StructField("oracle_text", _S),
    T.StructField("flavor_text", _S),
    T.StructField("power", _S),
    T.StructField("toughness", _S),
    T.StructField("loyalty", _S),
    T.StructField("colors", _STRINGS),
    T.StructField("color_identity", _STRINGS),
    T.StructField("produced_mana", _STRINGS),
    T.StructField("keywords", _STRINGS),
    T.StructField("legalities", _struct(LEGALITY_FORMATS)),
    T.StructField("rarity", _S),
    T.StructField("artist", _S),
    T.StructField("illustration_id", _S),
    T.StructField("image_uris", _struct(IMAGE_SIZES)),
    T.StructField("finishes", _STRINGS),
    T.StructField("games", _STRINGS),
    T.StructField("prices", _struct(PRICE_FIELDS)),
    T.StructField("edhrec_rank", T.LongType()),
    T.StructField("market_id", T.LongType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("digital", T.BooleanType()),
    T.StructField("card_faces", T.ArrayType(_struct(CARD_FACE_FIELDS))),
]

CARD_SCHEMA = T.StructType(CARD_FIELDS)
CARD_COLUMNS = tuple(f.name for f in CARD_FIELDS)

# Columns a download line carries besides its text.
LINE_COLUMNS = ("drop_id", "line_no", "fetched_at")

DROP_LINE_SCHEMA = T.StructType([
    T.StructField("drop_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("line", _S),
])
