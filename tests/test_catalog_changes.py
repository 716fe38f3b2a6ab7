"""What merging downloads changes in the catalog.  The small rows are made up for the test."""

from __future__ import annotations

import json

import pytest

from cardlens.operators.catalog_diff import changed_fields
from cardlens.plans import drops
from cardlens.sources.schema import CARD_COLUMNS, CARD_SCHEMA
from tests.conftest import tables


def cards(spark, *rows):
    return spark.createDataFrame([tuple(row.get(c) for c in CARD_COLUMNS) for row in rows], CARD_SCHEMA)


def changes(spark, old: dict, new: dict) -> dict:
    found = changed_fields(cards(spark, {"id": "a"} | old), cards(spark, {"id": "a"} | new)).collect()
    assert all(r.id == "a" and r.change == "changed" for r in found)
    return {r.field: (r.old, r.new) for r in found}


def test_values_compare_exactly(spark):
    old = {"name": "Elf", "cmc": 1.0, "colors": ["W", "U"], "digital": False, "edhrec_rank": 3, "keywords": [],
           "prices": {"eur": "1.5", "usd": "2"}, "artist": "x", "games": ["a", None]}
    new = {"name": "elf", "cmc": 2.5, "colors": ["U", "W"], "digital": True, "edhrec_rank": None, "keywords": None,
           "prices": {"eur": "1.50", "usd": "2"}, "artist": None, "games": ["a", None]}
    found = changes(spark, old, new)
    assert {k: found.pop(k) for k in ("name", "prices.eur", "artist")} == {
        "name": ("Elf", "elf"), "prices.eur": ("1.5", "1.50"), "artist": ("x", None)}
    assert {k: tuple(v and json.loads(v) for v in pair) for k, pair in found.items()} == {
        "cmc": (1, 2.5), "colors": (["W", "U"], ["U", "W"]), "digital": (False, True), "edhrec_rank": (3, None),
        "keywords": ([], None)}


def test_what_counts_as_equal(spark):
    nobody = dict.fromkeys(("name", "mana_cost", "type_line", "oracle_text", "power", "toughness"))
    assert changes(spark, {"prices": None, "cmc": float("nan"), "card_faces": [None]},
                   {"prices": {"eur": None}, "cmc": None, "card_faces": [nobody]}) == {}
    assert set(changes(spark, {"card_faces": [nobody]}, {"card_faces": [nobody | {"name": "Back"}]})) == {"card_faces"}


def test_added_and_untouched_rows(spark):
    before = cards(spark, {"id": "a", "name": "x"}, {"id": "b"})
    got = changed_fields(before, cards(spark, {"id": "a", "name": "x"}, {"id": "c", "name": "y"})).collect()
    assert [tuple(r) for r in got] == [("c", "added", None, None, None)]
    assert changed_fields(before, before.where("false")).count() == 0


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_changes_lead_from_the_catalog_to_the_merged_one(spark, which):
    folder = tables(which)

    def flat(df) -> dict:
        found = {}
        for row in df.collect():
            own = row.asDict(recursive=True)
            parts = {f"{name}.{k}": v for name in ("legalities", "prices", "image_uris") for k, v in (own.pop(name) or {}).items()}
            found[own.pop("id")] = {k: v for k, v in (own | parts).items() if v is not None and v == v}
        return found

    old = flat(spark.read.parquet(f"{folder}/cards.parquet").select(*CARD_COLUMNS))
    new = flat(drops.drop_merge(spark, folder).select(*CARD_COLUMNS))
    want = {(i, None) for i in new.keys() - old.keys()}
    want |= {(i, k) for i in old for k in old[i].keys() | new[i].keys() if old[i].get(k) != new[i].get(k)}
    got = drops.catalog_changes(spark, folder).collect()
    assert want and len(got) == len(want) and {(r.id, r.field) for r in got} == want
    for r in got:
        if r.field and isinstance(old[r.id].get(r.field), str):
            assert (r.old, r.new) == (old[r.id][r.field], new[r.id].get(r.field))
