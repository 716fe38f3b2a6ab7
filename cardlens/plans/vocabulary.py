"""Frequency tables of keywords, type-line words, colour tags, statuses and stats text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.functions.text import letter_tokens, parse_digits
from cardlens.operators.vocabulary import (
    element_counts, family_counts, frequency_order, ranked_counts, with_rank_within,
)
from cardlens.plans.common import creature_cards, eligible_cards, eligible_priced
from cardlens.settings import MIN_SUPPORT, TYPE_TOKEN_TOP_K
from cardlens.sources.tables import read_cards

# Relative standard deviation of the distinct-count sketches (2% error at four sigma).
DISTINCT_RSD = 0.005
# Items a frequent-items sketch tracks; its count error stays below N * 3.5 / 8192.
TOP_K_TRACKED = 10_000
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyword of eligible cards with its occurrences and frequency rank."""
    counts = element_counts(eligible_cards(spark, folder), "keywords", value="keyword")
    return ranked_counts(counts, value="keyword").select("keyword", "count", "rank")


def type_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every type-line word of creature cards with its occurrences and frequency rank."""
    counts = element_counts(creature_cards(spark, folder, "type_line"), letter_tokens("type_line"), value="word")
    return ranked_counts(counts, value="word").select("word", "count", "rank")


def color_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each tag in the colours and colour identities of eligible cards."""
    cards = eligible_cards(spark, folder)
    counts = family_counts(cards, {"colors": F.col("colors"), "color_identity": F.col("color_identity")})
    return counts.select(F.col("family").alias("array"), F.col("value").alias("tag"), "count")


def legality_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Eligible cards per format and status text, a null status counted as its own row."""
    cards = eligible_cards(spark, folder)
    formats = cards.schema["legalities"].dataType.fieldNames()
    pairs = F.array(*[F.struct(F.lit(f).alias("format"), F.col("legalities").getField(f).alias("status"))
                      for f in formats])
    return (cards.select(F.inline(pairs))
                 .groupBy("format", "status").agg(F.count(F.lit(1)).alias("cards"))
                 .withColumn("legal_flag", F.col("status").eqNullSafe(F.lit("legal"))))


def power_toughness_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct power and toughness text, its parsed integer and how many rows hold it."""
    cards = read_cards(spark, folder)
    pairs = F.array(F.struct(F.lit("power").alias("column"), F.col("power").alias("raw")),
                    F.struct(F.lit("toughness").alias("column"), F.col("toughness").alias("raw")))
    return (cards.select(F.inline(pairs))
                 .where(F.col("raw").isNotNull())
                 .groupBy("column", "raw").agg(F.count(F.lit(1)).alias("rows"))
                 .select("column", "raw", parse_digits(F.col("raw")).alias("parsed"), "rows"))


def _creature_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    cards = creature_cards(spark, folder, "type_line", "keywords")
    return family_counts(cards, {"type_words": letter_tokens("type_line"), "keywords": F.col("keywords")})


def vocabulary_sizing(spark: SparkSession, folder: str, min_count: int = MIN_SUPPORT) -> DataFrame:
    """Distinct, supported (count >= min_count) and largest count of type words and keywords."""
    counts = _creature_vocabularies(spark, folder)
    sizes = counts.groupBy("family").agg(
        F.count(F.lit(1)).alias("distinct"),
        F.count_if(F.col("count") >= min_count).alias("supported"),
        F.max("count").alias("max_count"),
    )
    names = spark.createDataFrame([("type_words",), ("keywords",)], "vocabulary string")
    return (names.join(sizes, names["vocabulary"] == sizes["family"], "left")
                 .select("vocabulary",
                         F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
                         F.coalesce("supported", F.lit(0)).cast("long").alias("supported"),
                         F.coalesce("max_count", F.lit(0)).cast("long").alias("max_count")))


def supported_vocabulary(spark: SparkSession, folder: str, min_count: int = MIN_SUPPORT) -> DataFrame:
    """Type words and keywords of creature cards with at least `min_count` occurrences, ranked."""
    counts = _creature_vocabularies(spark, folder).where(F.col("count") >= min_count)
    ranked = with_rank_within(counts, "family", frequency_order())
    return ranked.select(F.col("family").alias("vocabulary"), "value", "count", "rank")


# -- approximate variants ----------------------------------------------------

def approx_distinct_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of the number of distinct keywords of eligible cards."""
    cards = eligible_cards(spark, folder)
    return (cards.select(F.explode("keywords").alias("k"))
                 .agg(F.approx_count_distinct("k", DISTINCT_RSD).cast("long").alias("estimate")))


def approx_distinct_type_words(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of the number of distinct type-line words of creature cards."""
    cards = creature_cards(spark, folder, "type_line")
    return (cards.select(F.explode(letter_tokens("type_line")).alias("w"))
                 .agg(F.approx_count_distinct("w", DISTINCT_RSD).cast("long").alias("estimate")))


def _support(counts: DataFrame, family: str, min_count: int) -> DataFrame:
    return (counts.where(F.col("family") == family)
                  .agg(F.count_if(F.col("count") >= min_count).cast("long").alias("supported")))


def approx_type_word_support(spark: SparkSession, folder: str, min_count: int = MIN_SUPPORT) -> DataFrame:
    """How many type words of creature cards reach `min_count` occurrences.

    The answer may be off by 2% in the counts, but a sketch's additive error grows
    with the total, so near a fixed small threshold only exact counts keep that bound;
    the partial-aggregated count is already a shuffle of one row per value and task.
    """
    return _support(_creature_vocabularies(spark, folder), "type_words", min_count)


def approx_keyword_support(spark: SparkSession, folder: str, min_count: int = MIN_SUPPORT) -> DataFrame:
    """How many keywords of creature cards reach `min_count` occurrences (see above)."""
    return _support(_creature_vocabularies(spark, folder), "keywords", min_count)


def approx_top_type_words(spark: SparkSession, folder: str, k: int = TYPE_TOKEN_TOP_K) -> DataFrame:
    """The k most frequent type-line tokens of eligible cards, from a frequent-items sketch.

    Each task builds a bounded sketch and only sketches are merged, so no per-word
    shuffle happens.
    """
    cards = eligible_cards(spark, folder)
    top = (cards.select(F.explode(letter_tokens("type_line")).alias("w"))
                .agg(F.expr(f"approx_top_k(w, {int(k)}, {TOP_K_TRACKED})").alias("top")))
    items = top.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").cast("long").alias("estimate"))
    order = Window.orderBy(F.col("estimate").desc(), F.col("word").asc())
    return items.withColumn("rank", (F.row_number().over(order) - 1).cast("int"))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Deciles of the eur price of eligible cards from a quantile sketch, with the value count."""
    probs = [round(i / 10, 1) for i in range(1, 10)]
    prices = eligible_priced(spark, folder).where(F.col("price").isNotNull())
    agg = prices.agg(F.percentile_approx("price", probs, QUANTILE_ACCURACY).alias("q"),
                     F.count(F.lit(1)).alias("n"))
    return (agg.where(F.col("n") > 0)
               .select(F.posexplode("q").alias("i", "price"), "n")
               .select(F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
                       "price", "n"))
