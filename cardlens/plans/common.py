"""Inputs shared by the catalog jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators.selection import creature_rows, eligible, with_price
from cardlens.sources.tables import read_cards


def eligible_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards the price model may learn from (the training filter), all columns."""
    return eligible(read_cards(spark, folder))


def eligible_priced(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible cards with the parsed `price` label (null when the text is not a number)."""
    return with_price(eligible_cards(spark, folder))


def creature_cards(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Cards whose type line mentions 'creature' in any case."""
    cards = read_cards(spark, folder)
    return creature_rows(cards, columns or cards.columns)
