"""Row filters and projections of the catalog."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.text import contains_ignore_case, parse_number

# Columns the price model reads, in the order the training table lists them.
TRAINING_COLUMNS = (
    "id", "name", "cmc", "power", "toughness", "colors", "color_identity", "price",
    "edhrec_rank", "keywords", "type_line", "legalities", "rarity",
)

# Catalog columns that decide whether a row is eligible, and give its price and the training columns.
TRAINING_SOURCES = (*(c for c in TRAINING_COLUMNS if c != "price"), "prices", "digital", "card_faces")

# Columns the exploration of creature cards looks at.
EXPLORATION_COLUMNS = (
    "id", "name", "lang", "mana_cost", "released_at", "color_identity", "layout", "keywords",
    "loyalty", "power", "toughness", "produced_mana", "type_line", "prices",
)


def eligible_condition(price_present: Column | None = None) -> Column:
    """The training filter: a eur price, not digital, a 'Creature' type line, one face.

    `digital` and `type_line` must be known: a null in either drops the row.  The type
    test is case-sensitive.  `price_present` replaces the eur test when given.
    """
    has_price = F.col("prices.eur").isNotNull() if price_present is None else price_present
    return (
        has_price
        & (F.col("digital") == F.lit(False))
        & F.col("type_line").contains("Creature")
        & F.col("card_faces").isNull()
    )


def eligible(df: DataFrame) -> DataFrame:
    """Keep the rows the price model may learn from (see `eligible_condition`).

    A condition that is null drops the row like false, and the plain conjunction
    reaches the Parquet scan as pushed filters.
    """
    return df.where(eligible_condition())


def unpriced_eligible(df: DataFrame) -> DataFrame:
    """Rows meeting every training condition except a usable eur price."""
    no_price = parse_number(F.col("prices.eur")).isNull()
    return df.where(eligible_condition(no_price))


def with_price(df: DataFrame, source: str = "prices.eur", name: str = "price") -> DataFrame:
    """Add the label: the eur text as a double, null when it is not a number."""
    return df.withColumn(name, parse_number(F.col(source)))


def training_rows(df: DataFrame) -> DataFrame:
    """Eligible rows with the price label and the columns the model uses."""
    return with_price(eligible(df)).select(*TRAINING_COLUMNS)


def creature_rows(df: DataFrame, columns: Sequence[str] = EXPLORATION_COLUMNS) -> DataFrame:
    """Rows whose type line mentions 'creature' in any letter case; null type lines drop."""
    return df.where(contains_ignore_case("type_line", "creature")).select(*columns)


def flatten_struct(df: DataFrame, struct_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One column per field of a record column, in schema order, next to `keep`."""
    return df.select(*keep, f"{struct_col}.*")


def drop_all_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows in which every listed column is null."""
    return df.na.drop(how="all", subset=list(columns))


def present_numbers(df: DataFrame, source: str, name: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose text column parses as a number, with that number as `name`."""
    return (df.select(*keep, parse_number(F.col(source)).alias(name))
              .where(F.col(name).isNotNull()))


def first_rows(df: DataFrame, n: int, order_by: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The first `n` rows in a repeatable order (a top-n, not a full sort)."""
    out = df.orderBy(*order_by).limit(n)
    return out.select(*columns) if columns else out
