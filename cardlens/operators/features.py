"""Feature engineering for the price model.

Every feature family is a list of named column expressions built from learned
constants, so the whole feature vector is one projection of native expressions
(no Python UDFs, no chain of per-column `withColumn` calls):

==========  ===================================================================
family      slots
==========  ===================================================================
numeric     cmc (gaps filled with the mean), power and toughness (digits only,
            gaps filled with the truncated mean), edhrec_rank (gaps as 0)
rarity      one slot per learned rarity by frequency, then `rarity__other`
colorless   `is_colorless`: colors holds none of W U B R G
color       `color_<c>` per mana colour in `colors`
identity    `identity_<c>` per mana colour in `color_identity`
keyword     `keyword_<v>` per learned top-K keyword
type        `types_<v>` per learned top-K type-line token
legality    `legality_<f>` per format of the `legalities` record or map: exactly 'legal'
==========  ===================================================================

`CatalogFeatures` is an Estimator: `fit` learns every constant (means and all
vocabularies) with one scan and one shuffle; the fitted
`CatalogFeaturesModel` carries the constants as params, so it saves and loads with
a `PipelineModel` and scores rows with values it has never seen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.functions.flags import has_none_of, has_tag, is_exactly
from cardlens.functions.text import letter_tokens, parse_digits
from cardlens.operators.profiling import column_means
from cardlens.operators.vocabulary import collect_top_values
from cardlens.settings import KEYWORD_TOP_K, MANA_COLORS, TYPE_TOKEN_TOP_K


@dataclass(frozen=True)
class Slot:
    """One position of the feature vector."""

    slot: int
    column: str
    family: str
    source: str | None


# ---------------------------------------------------------------------------
# Learning the constants
# ---------------------------------------------------------------------------

def numeric_inputs() -> dict[str, Column]:
    """The numeric inputs as the fill means see them: cmc, and digit-parsed power and toughness."""
    return {
        "cmc": F.col("cmc").cast("double"),
        "power": parse_digits(F.col("power")),
        "toughness": parse_digits(F.col("toughness")),
    }


def learn_means(df: DataFrame) -> DataFrame:
    """Exact means (untruncated) and usable counts of cmc, power and toughness, in one pass."""
    parsed = df.select(*[c.alias(n) for n, c in numeric_inputs().items()])
    return column_means(parsed, list(numeric_inputs()))


def vocabulary_families(keywords: str = "keywords", type_line: str = "type_line",
                        rarity: str = "rarity") -> dict[str, Column]:
    """Array expressions whose element frequencies give the learned vocabularies."""
    return {
        "keyword": F.col(keywords),
        "type_token": letter_tokens(type_line),
        "rarity": F.array(F.col(rarity)),
    }


def learn_constants(df: DataFrame, top_k: Mapping[str, int], least: Mapping[str, int] | None = None
                    ) -> tuple[dict[str, float], dict[str, list[tuple[str, int]]]]:
    """Fill constants and top-k vocabularies from one scan and one shuffle.

    Values of a family that occur less often than `least` says are left out.

    Every row is exploded into tagged entries: one per keyword, type token and rarity,
    and one per numeric column carrying its usable value.  A single grouping by
    (family, value) then yields the vocabulary counts and, for the numeric entries,
    the sums and counts of the means.  Partial aggregation collapses the entries of
    each task before the shuffle, so the extra rows cost nothing there.
    """
    def tag(family: str):
        return lambda v: F.struct(F.lit(family).alias("family"), v.alias("value"),
                                  F.lit(None).cast("double").alias("num"))

    empty = F.array().cast("array<string>")
    cmc = F.col("cmc").cast("double")
    numeric = {"cmc": F.when(~F.isnan(cmc), cmc), "power": parse_digits(F.col("power")),
               "toughness": parse_digits(F.col("toughness"))}
    families = {f: e for f, e in vocabulary_families().items() if f in top_k}
    entries = [F.transform(F.coalesce(e, empty), tag(f)) for f, e in families.items()]
    entries.append(F.array(*[F.struct(F.lit("mean").alias("family"), F.lit(n).alias("value"),
                                      v.cast("double").alias("num")) for n, v in numeric.items()]))
    stats = (df.select(F.inline(F.concat(*entries)))
               .where(F.col("value").isNotNull())
               .groupBy("family", "value")
               .agg(F.count(F.lit(1)).alias("count"), F.sum("num").alias("total"), F.count("num").alias("used"))
               .persist())
    try:
        fills: dict[str, float] = {}
        for row in stats.where(F.col("family") == "mean").collect():
            if not row["used"]:
                raise ValueError(f"column {row['value']!r} has no usable value to fill gaps with")
            mean = row["total"] / row["used"]
            fills[row["value"]] = mean if row["value"] == "cmc" else float(int(mean))
        for name in numeric:
            if name not in fills:
                raise ValueError(f"column {name!r} has no usable value to fill gaps with")
        vocab = {f: collect_top_values(stats.where((F.col("family") == f) & (F.col("count") >= (least or {}).get(f, 0)))
                                       .select("value", "count"), k)
                 for f, k in top_k.items()}
        return fills, vocab
    finally:
        stats.unpersist()


def field_names(df: DataFrame, name: str) -> list[str]:
    """The fields of a record column, or every name that a map column has in any row, in order.

    A map's names are counted in one pass; they become features, so they must fit in memory.
    """
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StructType):
        return dtype.fieldNames()
    if isinstance(dtype, T.MapType):
        return sorted(r[0] for r in df.select(F.explode(F.map_keys(name))).distinct().collect())
    raise TypeError(f"column {name!r} must be a struct or a map, found {dtype.simpleString()}")


# ---------------------------------------------------------------------------
# Feature families as named expressions
# ---------------------------------------------------------------------------

def numeric_features(cmc_mean: float, power_fill: int, toughness_fill: int) -> list[tuple[str, Column]]:
    cmc = F.col("cmc").cast("double")
    return [
        ("cmc", F.when(cmc.isNull() | F.isnan(cmc), F.lit(float(cmc_mean))).otherwise(cmc)),
        ("power", F.coalesce(parse_digits(F.col("power")), F.lit(int(power_fill)))),
        ("toughness", F.coalesce(parse_digits(F.col("toughness")), F.lit(int(toughness_fill)))),
        ("edhrec_rank", F.coalesce(F.col("edhrec_rank"), F.lit(0).cast("long"))),
    ]


def rarity_index(rarities: Sequence[str], column: str = "rarity") -> Column:
    """Index of the rarity in the learned order; null or unseen values take len(rarities)."""
    out = F.lit(len(rarities))
    for i in reversed(range(len(rarities))):
        out = F.when(F.col(column) == F.lit(rarities[i]), F.lit(i)).otherwise(out)
    return out.cast("int")


def rarity_features(rarities: Sequence[str], column: str = "rarity") -> list[tuple[str, Column]]:
    known = [(f"rarity_{r}", is_exactly(F.col(column), r)) for r in rarities]
    other = ~F.coalesce(F.col(column).isin(list(rarities)), F.lit(False)) if rarities else F.lit(True)
    return known + [("rarity__other", other)]


def colorless_feature(colors: str = "colors") -> list[tuple[str, Column]]:
    return [("is_colorless", has_none_of(colors, MANA_COLORS))]


def color_features(colors: str = "colors", identity: str = "color_identity") -> list[tuple[str, Column]]:
    return ([(f"color_{c}", has_tag(colors, c)) for c in MANA_COLORS]
            + [(f"identity_{c}", has_tag(identity, c)) for c in MANA_COLORS])


def tag_features(prefix: str, array: Column | str, vocabulary: Sequence[str]) -> list[tuple[str, Column]]:
    return [(f"{prefix}{v}", has_tag(array, v)) for v in vocabulary]


def vocabulary_flag_array(array: Column, vocabulary: Sequence[str]) -> Column:
    """array<double> with 1.0 where `array` holds the vocabulary word at that slot, else 0.0.

    The array expression is bound once per row (as the only element of an outer
    `transform`), so an expensive one, such as tokenising text, is not evaluated
    again for every vocabulary word.
    """
    if not vocabulary:
        return F.array().cast("array<double>")
    words = F.array(*[F.lit(v) for v in vocabulary])

    def flags(values: Column) -> Column:
        return F.transform(words, lambda w: F.coalesce(F.array_contains(values, w), F.lit(False)).cast("double"))

    return F.element_at(F.transform(F.array(array), flags), 1)


def legality_features(formats: Sequence[str], column: str = "legalities") -> list[tuple[str, Column]]:
    return [(f"legality_{f}", is_exactly(F.col(column).getField(f), "legal")) for f in formats]


# ---------------------------------------------------------------------------
# The Estimator / Model pair
# ---------------------------------------------------------------------------

class _CatalogFeaturesParams(HasOutputCol):
    keywordTopK = Param(Params._dummy(), "keywordTopK", "number of keywords to flag (-1: all)",
                        TypeConverters.toInt)
    typeTokenTopK = Param(Params._dummy(), "typeTokenTopK", "number of type-line tokens to flag (-1: all)",
                          TypeConverters.toInt)

    keywordMinCount = Param(Params._dummy(), "keywordMinCount",
                            "flag every keyword that occurs so often, whatever keywordTopK says (0: off)",
                            TypeConverters.toInt)
    typeTokenMinCount = Param(Params._dummy(), "typeTokenMinCount",
                              "flag every type-line token that occurs so often, whatever typeTokenTopK says (0: off)",
                              TypeConverters.toInt)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(outputCol="features", keywordTopK=KEYWORD_TOP_K, typeTokenTopK=TYPE_TOKEN_TOP_K,
                         keywordMinCount=0, typeTokenMinCount=0)


class CatalogFeatures(Estimator, _CatalogFeaturesParams, DefaultParamsWritable, DefaultParamsReadable):
    """Learns the feature constants of the price model from the rows it is given."""

    @keyword_only
    def __init__(self, *, outputCol: str = "features", keywordTopK: int = KEYWORD_TOP_K,
                 typeTokenTopK: int = TYPE_TOKEN_TOP_K, keywordMinCount: int = 0,
                 typeTokenMinCount: int = 0) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "CatalogFeaturesModel":
        least = {"keyword": self.getOrDefault(self.keywordMinCount),
                 "type_token": self.getOrDefault(self.typeTokenMinCount)}
        fills, vocab = learn_constants(dataset, {
            "keyword": -1 if least["keyword"] else self.getOrDefault(self.keywordTopK),
            "type_token": -1 if least["type_token"] else self.getOrDefault(self.typeTokenTopK),
            "rarity": -1,
        }, least)
        model = CatalogFeaturesModel()
        model._set(
            outputCol=self.getOutputCol(),
            cmcMean=fills["cmc"], powerFill=int(fills["power"]), toughnessFill=int(fills["toughness"]),
            keywords=[v for v, _ in vocab["keyword"]], keywordCounts=[float(n) for _, n in vocab["keyword"]],
            typeTokens=[v for v, _ in vocab["type_token"]],
            typeTokenCounts=[float(n) for _, n in vocab["type_token"]],
            rarities=[v for v, _ in vocab["rarity"]], rarityCounts=[float(n) for _, n in vocab["rarity"]],
            formats=field_names(dataset, "legalities"),
        )
        return model


class CatalogFeaturesModel(Model, HasOutputCol, DefaultParamsWritable, DefaultParamsReadable):
    """Adds the feature vector; holds the learned constants and the slot layout."""

    cmcMean = Param(Params._dummy(), "cmcMean", "fill value of cmc", TypeConverters.toFloat)
    powerFill = Param(Params._dummy(), "powerFill", "fill value of power", TypeConverters.toInt)
    toughnessFill = Param(Params._dummy(), "toughnessFill", "fill value of toughness", TypeConverters.toInt)
    keywords = Param(Params._dummy(), "keywords", "flagged keywords, by rank", TypeConverters.toListString)
    keywordCounts = Param(Params._dummy(), "keywordCounts", "keyword counts", TypeConverters.toListFloat)
    typeTokens = Param(Params._dummy(), "typeTokens", "flagged type tokens, by rank", TypeConverters.toListString)
    typeTokenCounts = Param(Params._dummy(), "typeTokenCounts", "type token counts", TypeConverters.toListFloat)
    rarities = Param(Params._dummy(), "rarities", "rarity index order", TypeConverters.toListString)
    rarityCounts = Param(Params._dummy(), "rarityCounts", "rarity counts", TypeConverters.toListFloat)
    formats = Param(Params._dummy(), "formats", "legality formats, in schema order", TypeConverters.toListString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(outputCol="features")

    # -- layout ------------------------------------------------------------
    def named_features(self) -> list[tuple[str, str, str | None, Column]]:
        """(column, family, source, expression) for every slot, in vector order."""
        g = self.getOrDefault
        out: list[tuple[str, str, str | None, Column]] = []
        for name, expr in numeric_features(g(self.cmcMean), g(self.powerFill), g(self.toughnessFill)):
            out.append((name, "numeric", None, expr))
        rarities = g(self.rarities)
        for (name, expr), src in zip(rarity_features(rarities), list(rarities) + [None]):
            out.append((name, "rarity", src, expr))
        for name, expr in colorless_feature():
            out.append((name, "colorless", None, expr))
        for (name, expr), src in zip(color_features(), list(MANA_COLORS) * 2):
            out.append((name, "color" if name.startswith("color_") else "identity", src, expr))
        for (name, expr), src in zip(tag_features("keyword_", "keywords", g(self.keywords)), g(self.keywords)):
            out.append((name, "keyword", src, expr))
        tokens = g(self.typeTokens)
        for (name, expr), src in zip(tag_features("types_", F.col("__tokens"), tokens), tokens):
            out.append((name, "type", src, expr))
        for (name, expr), src in zip(legality_features(g(self.formats)), g(self.formats)):
            out.append((name, "legality", src, expr))
        return out

    def slots(self) -> list[Slot]:
        return [Slot(i, name, family, src) for i, (name, family, src, _) in enumerate(self.named_features())]

    def width(self) -> int:
        return len(self.named_features())

    # -- scoring -----------------------------------------------------------
    def _plain_features(self) -> tuple[list[Column], list[Column]]:
        """The features before and after those of the two vocabularies."""
        fixed = [e.cast("double") for _, family, _, e in self.named_features()
                 if family not in ("keyword", "type", "legality")]
        return fixed, [e.cast("double") for _, e in legality_features(self.getOrDefault(self.formats))]

    def with_feature_array(self, dataset: DataFrame, name: str = "feature_values") -> DataFrame:
        """Add the features as an array<double> column, in slot order.

        The fixed families are explicit expressions; each vocabulary family is one
        `transform` over its literal vocabulary, so the generated code stays small
        however large K is.
        """
        g = self.getOrDefault
        fixed, legal = self._plain_features()
        parts = [F.array(*fixed),
                 vocabulary_flag_array(F.col("keywords"), g(self.keywords)),
                 vocabulary_flag_array(F.col("__tokens"), g(self.typeTokens)),
                 F.array(*legal) if legal else F.array().cast("array<double>")]
        tokenised = dataset.withColumn("__tokens", letter_tokens("type_line"))
        return tokenised.withColumn(name, F.concat(*parts)).drop("__tokens")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Words are looked up, and vectors may be sparse, so that a row's cost doesn't grow with the vocabularies."""
        g = self.getOrDefault
        fixed, legal = self._plain_features()
        rows, parts = dataset, []
        for name, values in (("__fixed", fixed), ("__keyword", g(self.keywords)), ("__type", g(self.typeTokens)),
                             ("__legal", legal)):
            if not values:
                continue
            parts.append(name)
            if name in ("__fixed", "__legal"):
                rows = VectorSizeHint(inputCol=name, size=len(values), handleInvalid="optimistic").transform(
                    rows.withColumn(name, array_to_vector(F.array(*values))))
            else:
                words = F.col("keywords") if name == "__keyword" else letter_tokens("type_line")
                rows = rows.withColumn("__words", F.coalesce(words, F.array().cast("array<string>")))
                flags = CountVectorizerModel.from_vocabulary(values, inputCol="__words", outputCol=name).setBinary(True)
                rows = flags.transform(rows).drop("__words")
        joined = VectorAssembler(inputCols=parts, outputCol="__all").transform(rows)
        return joined.withColumn(self.getOutputCol(), F.col("__all")).drop("__all", *parts)
