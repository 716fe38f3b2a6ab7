"""Operators on a twelve-row catalog written by hand, with hand-derived answers.

The rows are made up for the test.  Rows 1-5 pass the training filter; rows 6-12 each
fail it in one way (digital, two faces, no creature, lower-case 'creature', no eur,
unknown digital, land).  Formats and price fields are invented too, which checks
that the operators read them from the data.
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cardlens.functions.text import letter_tokens
from cardlens.operators.features import CatalogFeatures, learn_means
from cardlens.operators.profiling import missing_summary
from cardlens.operators.selection import creature_rows, drop_all_null, eligible, flatten_struct, with_price
from cardlens.operators.vocabulary import collect_top_values, element_counts, support_size
from cardlens.plans.pricing import price_history

ROWS = [
    {"id": 1, "name": "Ash Scout", "digital": False, "cmc": 1.0, "power": "1", "toughness": "1", "colors": ["W"],
     "color_identity": ["W"], "edhrec_rank": 100, "keywords": ["Flying"], "type_line": "Creature — Bird Scout",
     "legalities": {"alpha": "legal", "beta": "legal"}, "rarity": "common", "prices": {"eur": "0.10", "usd": "0.12"}},
    {"id": 2, "name": "Bog Titan", "digital": False, "cmc": 6.0, "power": "6", "toughness": "6",
     "colors": ["B", "G"], "color_identity": ["B", "G"], "edhrec_rank": 5, "keywords": ["Trample", "Flying"],
     "type_line": "Legendary Creature — Giant", "legalities": {"alpha": "legal", "beta": "banned"},
     "rarity": "mythic", "prices": {"eur": "12.50", "usd": "14.00"}},
    {"id": 3, "name": "Cog Drone", "digital": False, "power": "*", "toughness": "1", "colors": [],
     "color_identity": ["U"], "keywords": [], "type_line": "Artifact Creature — Assembly-Worker",
     "legalities": {"alpha": "not_legal", "beta": None}, "rarity": "common", "prices": {"eur": "0.25", "usd": None}},
    {"id": 4, "name": "Dune Shade", "digital": False, "cmc": 2.0, "power": "-1", "toughness": "1+*", "colors": ["B"],
     "color_identity": ["B"], "edhrec_rank": 900, "keywords": ["First strike", "Flying"],
     "type_line": "Creature — Shade", "legalities": {"alpha": "restricted", "beta": "legal"}, "rarity": "uncommon",
     "prices": {"eur": "0.40", "usd": "0.50"}},
    {"id": 5, "name": "Ash Scout", "digital": False, "cmc": 4.0, "power": "4", "toughness": "1.5", "colors": ["R"],
     "color_identity": ["R"], "edhrec_rank": 40, "keywords": ["Trample"], "type_line": "Creature — Bird",
     "legalities": {"alpha": "legal", "beta": "legal"}, "rarity": "rare", "prices": {"eur": "2.00", "usd": None}},
    {"id": 6, "name": "Echo Wisp", "digital": True, "keywords": ["Flying"], "type_line": "Creature — Spirit",
     "prices": {"eur": "0.05", "usd": None}},
    {"id": 7, "name": "Fen Twin", "digital": False, "card_faces": [{"name": "Front"}, {"name": "Back"}],
     "keywords": [], "type_line": "Creature — Elf // Creature — Wolf", "prices": {"eur": "1.00", "usd": "1.10"}},
    {"id": 8, "name": "Glass Idol", "digital": False, "keywords": [], "type_line": "Artifact",
     "prices": {"eur": "0.30", "usd": "0.35"}},
    {"id": 9, "name": "Hush", "digital": False, "keywords": [], "type_line": "creature — Spirit",
     "prices": {"eur": "0.15", "usd": None}},
    {"id": 10, "name": "Iron Ox", "digital": False, "keywords": ["Trample"], "type_line": "Creature — Ox",
     "prices": {"eur": None, "usd": "1.00"}},
    {"id": 11, "name": "Jade Moth", "keywords": ["Flying"], "type_line": "Creature — Insect",
     "prices": {"eur": "0.20", "usd": None}},
    {"id": 12, "name": "Kelp Bed", "digital": False, "keywords": [], "type_line": "Land",
     "prices": {"eur": None, "usd": None}},
]


@pytest.fixture(scope="module")
def catalog(spark):
    folder = tempfile.mkdtemp(prefix="cardlens-small-")
    with open(os.path.join(folder, "catalog.json"), "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in ROWS) + "\n")
    return spark.read.json(folder)


@pytest.fixture(scope="module")
def train(catalog):
    return eligible(catalog)


def test_filters(catalog, train):
    assert sorted(r["id"] for r in train.select("id").collect()) == [1, 2, 3, 4, 5]
    kept = {r["id"] for r in creature_rows(catalog, ["id"]).collect()}
    assert kept == set(range(1, 13)) - {8, 12}


def test_price_missingness(catalog):
    prices = flatten_struct(catalog, "prices")
    rows = {r["field"]: r for r in missing_summary(prices, ["eur", "usd"]).collect()}
    assert (rows["eur"]["null_count"], rows["usd"]["null_count"]) == (2, 6)
    assert rows["eur"]["all_null_rows"] == 1
    assert rows["eur"]["pct_valid"] == pytest.approx(90.909091, abs=1e-6)
    assert rows["usd"]["pct_valid"] == pytest.approx(54.545455, abs=1e-6)
    assert drop_all_null(prices, ["eur", "usd"]).count() == 11


def test_means_and_fills(train):
    means = {r["column"]: r for r in learn_means(train).collect()}
    assert means["cmc"]["mean"] == pytest.approx(3.25)
    assert means["power"]["mean"] == pytest.approx(11 / 3)
    assert means["toughness"]["mean"] == pytest.approx(8 / 3)
    model = CatalogFeatures().fit(with_price(train))
    assert (model.getOrDefault(model.powerFill), model.getOrDefault(model.toughnessFill)) == (3, 2)


def test_counts_and_support(catalog, train):
    assert collect_top_values(element_counts(train, "keywords"), -1) == [("Flying", 3), ("Trample", 2),
                                                                         ("First strike", 1)]
    assert collect_top_values(element_counts(train, letter_tokens("type_line")), 3) == [
        ("Creature", 5), ("Bird", 2), ("Artifact", 1)]
    tokens = element_counts(creature_rows(catalog, ["type_line"]), letter_tokens("type_line"))
    got = dict(collect_top_values(tokens, -1))
    assert got["Creature"] == 10 and got["creature"] == 1 and len(got) == 15
    assert tokens.agg(support_size(tokens, 2)).first()[0] == 3


def test_feature_vector_on_the_small_catalog(train):
    model = CatalogFeatures().fit(with_price(train))
    assert model.getOrDefault(model.rarities) == ["common", "mythic", "rare", "uncommon"]
    assert model.width() == 34
    names = [s.column for s in model.slots()]
    vectors = {r["id"]: r["features"].toArray() for r in model.transform(with_price(train)).collect()}
    assert [vectors[i][names.index("legality_alpha")] for i in range(1, 6)] == [1, 1, 0, 0, 1]
    assert [vectors[i][names.index("legality_beta")] for i in range(1, 6)] == [1, 0, 0, 1, 1]
    assert [vectors[i][names.index("is_colorless")] for i in range(1, 6)] == [0, 0, 1, 0, 0]
    assert vectors[3][names.index("identity_U")] == 1
    assert vectors[3][names.index("cmc")] == pytest.approx(3.25)
    assert vectors[3][names.index("edhrec_rank")] == 0
    assert [vectors[i][names.index("power")] for i in range(1, 6)] == [1, 6, 3, 3, 4]
    assert [vectors[i][names.index("toughness")] for i in range(1, 6)] == [1, 6, 1, 2, 2]
    assert sum(vectors[2][names.index(f"rarity_{r}")] for r in ("common", "mythic", "rare", "uncommon")) == 1


def test_minimum_count_keeps_exactly_the_frequent_words(train):
    model = CatalogFeatures(keywordMinCount=2, typeTokenMinCount=2).fit(with_price(train))
    assert model.getOrDefault(model.keywords) == ["Flying", "Trample"]
    assert model.getOrDefault(model.typeTokens) == ["Creature", "Bird"]
    none = CatalogFeatures(keywordMinCount=9, typeTokenMinCount=9).fit(with_price(train))
    assert none.getOrDefault(none.keywords) == [] and none.transform(with_price(train)).count() == 5
    assert len(none.transform(with_price(train)).first()["features"]) == none.width()


def test_price_history(spark, tmp_path):
    times = {1: "2026-01-01", 2: "2026-01-02", 3: "2026-01-03", 4: "2026-01-04"}
    lines = [(1, 0, "1.5"), (2, 0, "1.50"), (4, 0, "2"), (3, 0, "9"), (3, 1, "N/A"), (3, 1, "N/A")]
    rows = [(d, n, times[d], json.dumps({"id": "a", "prices": {"eur": eur}})) for d, n, eur in lines]
    drops = spark.createDataFrame(rows, "drop_id long, line_no long, fetched_at string, line string")
    drops.withColumn("fetched_at", F.to_timestamp("fetched_at")).write.parquet(str(tmp_path / "card_drops.parquet"))
    got = [(r.valid_from.day, r.valid_to and r.valid_to.day, r.eur, r.observations)
           for r in price_history(spark, str(tmp_path)).orderBy("valid_from").collect()]
    assert got == [(1, 3, 1.5, 2), (3, 4, None, 1), (4, None, 2.0, 1)]
