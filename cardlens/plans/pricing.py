"""Price questions around the model: prices per card, keyword lift and error per price band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.functions.text import parse_number
from cardlens.operators.vocabulary import collect_top_values, element_counts
from cardlens.plans.common import eligible_priced
from cardlens.plans.drops import record_columns
from cardlens.plans.model import run_price_model
from cardlens.settings import KEYWORD_TOP_K
from cardlens.sources.tables import read_cards

# Price bands of the error report, in eur: [lower, upper), the last one open.
PRICE_BANDS = ((0.0, 1.0), (1.0, 5.0), (5.0, 20.0), (20.0, None))


def oracle_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per rules-level card (oracle_id): printings, priced printings and the eur price range.

    One card can hold a large share of all printings; the grouping aggregates
    partially in every task, so that card reaches the shuffle as one row per task.
    """
    cards = read_cards(spark, folder)
    price = parse_number(F.col("prices.eur"))
    return cards.groupBy("oracle_id").agg(
        F.min("name").alias("name"),
        F.count(F.lit(1)).alias("printings"),
        F.count(price).alias("priced_printings"),
        F.min(price).alias("min_eur"),
        F.avg(price).alias("mean_eur"),
        F.max(price).alias("max_eur"),
    )


# Rank accuracy of the per-card quantile sketches: rank error at most n / accuracy.
SPREAD_ACCURACY = 10_000


def oracle_price_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per rules-level card with priced printings: the quartiles of their eur prices and the
    interquartile range, showing how much the printing (set, language, finish) matters.

    The quartiles come from a mergeable quantile sketch per card, so a card with a
    large share of all printings is summarised in every task before the shuffle.
    """
    cards = read_cards(spark, folder)
    priced = cards.select("oracle_id", parse_number(F.col("prices.eur")).alias("price")).where(
        F.col("price").isNotNull())
    spread = priced.groupBy("oracle_id").agg(
        F.count(F.lit(1)).alias("priced_printings"),
        F.percentile_approx("price", [0.25, 0.5, 0.75], SPREAD_ACCURACY).alias("q"))
    return spread.select(
        "oracle_id", "priced_printings",
        F.col("q")[0].alias("q1_eur"), F.col("q")[1].alias("median_eur"), F.col("q")[2].alias("q3_eur"),
        (F.col("q")[2] - F.col("q")[0]).alias("iqr_eur"))


def keyword_price_lift(spark: SparkSession, folder: str, k: int = KEYWORD_TOP_K) -> DataFrame:
    """For each of the k most frequent keywords of eligible cards: how many priced cards have
    it, their mean price, the mean price of the other priced cards, and the difference.

    The per-keyword sums come from one exploded aggregation; the other cards' mean is
    the overall total minus the keyword's share, so no table is joined to itself.
    """
    cards = eligible_priced(spark, folder)
    vocab = [v for v, _ in collect_top_values(element_counts(cards, "keywords"), k)]
    priced = cards.where(F.col("price").isNotNull())
    total_n, total_sum = priced.agg(F.count(F.lit(1)), F.sum("price")).first()
    ranks = F.create_map(*[x for i, v in enumerate(vocab) for x in (F.lit(v), F.lit(i))]) if vocab \
        else F.create_map().cast("map<string,int>")
    per_kw = (priced.select(F.explode(F.array_distinct("keywords")).alias("keyword"), "price")
                    .where(F.col("keyword").isin(vocab))
                    .groupBy("keyword").agg(F.count(F.lit(1)).alias("cards_with"), F.sum("price").alias("__s")))
    others = F.lit(total_n or 0) - F.col("cards_with")
    mean_with = F.col("__s") / F.col("cards_with")
    mean_without = F.when(others > 0, (F.lit(total_sum or 0.0) - F.col("__s")) / others)
    return per_kw.select(
        "keyword", F.element_at(ranks, F.col("keyword")).alias("rank"), "cards_with",
        mean_with.alias("mean_with"), mean_without.alias("mean_without"),
        (mean_with - mean_without).alias("lift"))


def error_by_band(scored: DataFrame, label: str = "price") -> DataFrame:
    """Held-out rows, RMSE and mean signed error (prediction - price) per price band."""
    band = F.lit(len(PRICE_BANDS) - 1)
    for i in reversed(range(len(PRICE_BANDS) - 1)):
        band = F.when(F.col(label) < F.lit(PRICE_BANDS[i][1]), F.lit(i)).otherwise(band)
    lows = F.array(*[F.lit(lo) for lo, _ in PRICE_BANDS])
    highs = F.array(*[F.lit(hi).cast("double") for _, hi in PRICE_BANDS])
    err = F.col("prediction") - F.col(label)
    return (scored.withColumn("band", band.cast("int"))
                  .groupBy("band").agg(F.count(F.lit(1)).alias("rows"),
                                       F.sqrt(F.avg(err * err)).alias("rmse"),
                                       F.avg(err).alias("mean_error"))
                  .select("band", F.element_at(lows, F.col("band") + 1).alias("lower"),
                          F.element_at(highs, F.col("band") + 1).alias("upper"), "rows", "rmse", "mean_error"))


def forest_error_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """The price forest's held-out error per price band: where it errs, and in which direction."""
    run = run_price_model(spark, folder)
    run.release()
    return error_by_band(run.scored)


def set_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per set and release month: priced printings and their exact median eur price.

    A release date that is not a real YYYY-MM-DD date counts as an unknown month.
    """
    released = F.col("released_at")
    is_date = released.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & released.try_cast("date").isNotNull()
    cards = read_cards(spark, folder).select(
        "set_code", F.when(is_date, F.substring(released, 1, 7)).alias("month"),
        parse_number(F.col("prices.eur")).alias("price"))
    return cards.groupBy("set_code", "month").agg(F.count("price").alias("priced"), F.median("price").alias("median_eur"))


def oracle_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One printing for each rules-level card: the latest released, then the one with the smallest id.

    Spark keeps only the first row of each card in every task before the shuffle, so a card
    with a large share of all printings does not fill one task.
    """
    cards = read_cards(spark, folder)
    latest = Window.partitionBy("oracle_id").orderBy(F.col("released_at").desc_nulls_last(), "id")
    return cards.withColumn("__n", F.row_number().over(latest)).where(F.col("__n") == 1).drop("__n")


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each printing's eur price over all downloads, as periods in which it stayed the same.

    An id's last record at a fetch time is its price then; an unusable price is null, which
    differs from any number.
    """
    records = record_columns(spark, folder, "id", "prices.eur")
    seen = records.groupBy("id", "fetched_at").agg(
        F.max_by(F.struct(parse_number(F.col("eur")).alias("eur")), F.struct("drop_id", "line_no")).alias("last"))
    in_time = Window.partitionBy("id").orderBy("fetched_at")
    changed = F.lag("last").over(in_time).isNull() | ~F.col("last.eur").eqNullSafe(F.lag("last.eur").over(in_time))
    periods = (seen.withColumn("changed", changed)
               .withColumn("period", F.count_if("changed").over(in_time))
               .groupBy("id", "period").agg(F.min("fetched_at").alias("valid_from"), F.first("last.eur").alias("eur"),
                                            F.count(F.lit(1)).alias("observations")))
    until = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return periods.select("id", "valid_from", until.alias("valid_to"), "eur", "observations")
