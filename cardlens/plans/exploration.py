"""Exploration of the catalog: projections, previews, samples and price coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.text import letter_tokens
from cardlens.operators import selection
from cardlens.operators.profiling import missing_summary, table_profile
from cardlens.operators.sampling import sample_by_hash
from cardlens.sources.schema import PRICE_FIELDS
from cardlens.sources.tables import read_cards

PREVIEW_COLUMNS = ("id", "name", "type_line", "rarity", "prices")


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible cards with the price label and the twelve columns the model uses."""
    return selection.training_rows(read_cards(spark, folder))


def creature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Creature cards in any letter case, with the columns the exploration looks at."""
    return selection.creature_rows(read_cards(spark, folder))


def price_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The price record flattened to one text column per field, next to the id."""
    return selection.flatten_struct(read_cards(spark, folder), "prices", keep=["id"])


def priced_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened prices of the cards that have at least one price field."""
    return selection.drop_all_null(price_fields(spark, folder), PRICE_FIELDS)


def usd_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The usd prices that parse as numbers."""
    return selection.present_numbers(read_cards(spark, folder), "prices.usd", "usd", keep=["id"])


def catalog_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalog column's type and non-null count, and the row total."""
    return table_profile(read_cards(spark, folder))


def catalog_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five catalog rows by id."""
    return selection.first_rows(read_cards(spark, folder), 5, ["id"], PREVIEW_COLUMNS)


def card_sample(spark: SparkSession, folder: str, n: int = 10, seed: int = 0) -> DataFrame:
    """Ten catalog rows drawn at random, repeatably, by a seeded hash of the id."""
    return sample_by_hash(read_cards(spark, folder), n, key="id", salt=seed, columns=PREVIEW_COLUMNS)


def type_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every card's type-line tokens with their positions."""
    cards = read_cards(spark, folder)
    return cards.select("id", F.posexplode(letter_tokens("type_line")).alias("position", "token"))


def price_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per price field: nulls, percentage present among priced rows, rows with no price."""
    prices = selection.flatten_struct(read_cards(spark, folder), "prices")
    return missing_summary(prices, PRICE_FIELDS)
