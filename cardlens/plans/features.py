"""Feature jobs: each feature family alone, the learned constants and the full layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.text import letter_tokens
from cardlens.operators import features as feat
from cardlens.operators.vocabulary import collect_top_values, element_counts
from cardlens.plans.common import eligible_cards, eligible_priced
from cardlens.settings import KEYWORD_TOP_K, TYPE_TOKEN_TOP_K


def _fill(cards: DataFrame, column: str) -> float:
    row = feat.learn_means(cards).where(F.col("column") == column).first()
    if row is None or row["used"] == 0:
        raise ValueError(f"column {column!r} has no usable value to fill gaps with")
    return row["mean"]


def cmc_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Each eligible card's cmc, gaps filled with the mean cmc of eligible cards."""
    cards = eligible_cards(spark, folder)
    mean = _fill(cards, "cmc")
    (name, expr), = [(n, e) for n, e in feat.numeric_features(mean, 0, 0) if n == "cmc"]
    return cards.select("id", expr.alias("cmc"))


def power_toughness_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Power and toughness parsed to integers, gaps filled with their truncated means."""
    cards = eligible_cards(spark, folder)
    means = {r["column"]: r for r in feat.learn_means(cards).collect()}
    fills = {}
    for c in ("power", "toughness"):
        if means[c]["used"] == 0:
            raise ValueError(f"column {c!r} has no usable value to fill gaps with")
        fills[c] = int(means[c]["mean"])
    exprs = dict(feat.numeric_features(0.0, fills["power"], fills["toughness"]))
    return cards.select("id", exprs["power"].alias("power"), exprs["toughness"].alias("toughness"))


def rank_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Each eligible card's popularity rank, a missing rank as 0."""
    cards = eligible_cards(spark, folder)
    return cards.select("id", F.coalesce("edhrec_rank", F.lit(0).cast("long")).alias("edhrec_rank"))


def color_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Colour and colour-identity flags per mana colour, and whether the card is colourless."""
    cards = eligible_cards(spark, folder)
    named = feat.color_features() + feat.colorless_feature()
    return cards.select("id", *[e.alias(n) for n, e in named])


def _vocabulary_flags(cards: DataFrame, vocabulary: list[str], array, value: str) -> DataFrame:
    """One row per card and vocabulary word: the word, its rank and whether the array holds it."""
    words = F.array(*[F.struct(F.lit(v).alias("w"), F.lit(i).alias("r")) for i, v in enumerate(vocabulary)]) \
        if vocabulary else F.array().cast("array<struct<w:string,r:int>>")

    def flags(values):
        return F.transform(words, lambda s: F.struct(
            s["w"].alias(value), s["r"].alias("rank"),
            F.coalesce(F.array_contains(values, s["w"]), F.lit(False)).alias("present")))

    # The array is bound once per row, so tokenising is not repeated for every word.
    rows = F.element_at(F.transform(F.array(array), flags), 1)
    return cards.select("id", F.inline(rows))


def keyword_flags(spark: SparkSession, folder: str, k: int = KEYWORD_TOP_K) -> DataFrame:
    """For each eligible card and top-k keyword, whether the card has it."""
    cards = eligible_cards(spark, folder)
    vocab = [v for v, _ in collect_top_values(element_counts(cards, "keywords"), k)]
    return _vocabulary_flags(cards, vocab, F.col("keywords"), "keyword")


def type_flags(spark: SparkSession, folder: str, k: int = TYPE_TOKEN_TOP_K) -> DataFrame:
    """For each eligible card and top-k type-line token, whether its type line holds it."""
    cards = eligible_cards(spark, folder)
    vocab = [v for v, _ in collect_top_values(element_counts(cards, letter_tokens("type_line")), k)]
    return _vocabulary_flags(cards, vocab, letter_tokens("type_line"), "token")


def legality_flags(spark: SparkSession, folder: str) -> DataFrame:
    """For each eligible card and format, whether its status is exactly 'legal'."""
    cards = eligible_cards(spark, folder)
    formats = feat.field_names(cards, "legalities")
    rows = F.array(*[
        F.struct(F.lit(f).alias("format"), F.lit(i).alias("position"), expr.alias("is_legal"))
        for i, (f, (_, expr)) in enumerate(zip(formats, feat.legality_features(formats)))
    ])
    return cards.select("id", F.inline(rows))


def rarity_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Each eligible card's rarity index by frequency and the one-hot width."""
    cards = eligible_cards(spark, folder)
    rarities = [v for v, _ in collect_top_values(element_counts(cards, F.array("rarity")), -1)]
    return cards.select("id", "rarity", feat.rarity_index(rarities).alias("rarity_index"),
                        F.lit(len(rarities) + 1).alias("width"))


def feature_means(spark: SparkSession, folder: str) -> DataFrame:
    """Exact means of cmc and parsed power and toughness over eligible cards, in one pass."""
    return feat.learn_means(eligible_cards(spark, folder))


def fitted_features(spark: SparkSession, folder: str) -> tuple[DataFrame, feat.CatalogFeaturesModel]:
    """Eligible cards with their price, and the feature stage fitted on all of them."""
    cards = eligible_priced(spark, folder)
    return cards, feat.CatalogFeatures().fit(cards)


def constants_table(spark: SparkSession, model: feat.CatalogFeaturesModel) -> DataFrame:
    """The fitted constants as rows: kind, position, value, number."""
    g = model.getOrDefault
    rows = [("cmc_mean", 0, None, float(g(model.cmcMean))),
            ("power_fill", 0, None, float(g(model.powerFill))),
            ("toughness_fill", 0, None, float(g(model.toughnessFill)))]
    for kind, values, counts in (("keyword", model.keywords, model.keywordCounts),
                                 ("type_token", model.typeTokens, model.typeTokenCounts),
                                 ("rarity", model.rarities, model.rarityCounts)):
        rows += [(kind, i, v, float(n)) for i, (v, n) in enumerate(zip(g(values), g(counts)))]
    return spark.createDataFrame(rows, "kind string, position int, value string, number double")


def feature_constants(spark: SparkSession, folder: str) -> DataFrame:
    """The constants the feature stage learns from eligible cards."""
    _, model = fitted_features(spark, folder)
    return constants_table(spark, model)


def slots_table(spark: SparkSession, model: feat.CatalogFeaturesModel) -> DataFrame:
    return spark.createDataFrame([(s.slot, s.column, s.family, s.source) for s in model.slots()],
                                 "slot int, column string, family string, source string")


def feature_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The feature vector's slots: name, family and the value each stands for."""
    _, model = fitted_features(spark, folder)
    return slots_table(spark, model)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per eligible card and named feature, with the price label."""
    return named_features(*fitted_features(spark, folder))


def named_features(cards: DataFrame, model: feat.CatalogFeaturesModel) -> DataFrame:
    """Each card's features by name: id, price, feature, value."""
    names = F.array(*[F.lit(s.column) for s in model.slots()])
    values = model.with_feature_array(cards.select("id", "price", *_inputs()), "__v")
    return (values.select("id", "price", F.posexplode("__v").alias("__slot", "value"))
                  .select("id", "price", F.element_at(names, F.col("__slot") + 1).alias("feature"), "value"))


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each eligible card's assembled feature vector, one row per slot."""
    cards, model = fitted_features(spark, folder)
    values = model.with_feature_array(cards.select("id", *_inputs()), "__v")
    return values.select("id", F.posexplode("__v").alias("slot", "value")).select(
        "id", F.col("slot").cast("int").alias("slot"), "value")


def _inputs() -> list[str]:
    return ["cmc", "power", "toughness", "edhrec_rank", "rarity", "colors", "color_identity",
            "keywords", "type_line", "legalities"]
