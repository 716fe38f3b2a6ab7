"""Downloads whose fields are not all known.  All lines here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import functions as F

from cardlens.operators.catalog_merge import keep_newest, records_as_versions
from cardlens.operators.features import CatalogFeatures
from cardlens.operators.selection import eligible, with_price
from cardlens.plans import open_fields
from cardlens.plans.drops import load_drops
from cardlens.plans.features import named_features
from cardlens.sources.schema import DROP_LINE_SCHEMA

NOON = dt.datetime(2024, 5, 1, 12)


def folder_of(spark, tmp_path, lines):
    rows = [(1, k, NOON, line) for k, line in enumerate(lines)]
    spark.createDataFrame(rows + rows[:2], DROP_LINE_SCHEMA).write.parquet(f"{tmp_path}/card_drops.parquet")
    return str(tmp_path)


def test_fields_types_and_documents(spark, tmp_path, caplog):
    documents = [
        '{"a":1,"b":{"x":null,"y":[]},"c":[{"n":1},{"n":2.5},null],"d":"2024-01-01","A":true},',
        '{"a":2.0,"b":{"y":[]},"c":[],"d":null,"e":5,"f":[[1]],"g":{}}',
        '{"a":9223372036854775808,"e":{"deep":{"er":1}},"h":9223372036854775807,"i":1e3,"h2":[1,"x"]}',
        '{"e":{"deep":1},"h2":[{"z":1}],"\\ud800":1}',
    ]
    folder = folder_of(spark, tmp_path, ["[", *documents, "null", "[1]", '{"a":', '{"a":NaN}', "", "]"])
    with caplog.at_level(logging.WARNING):
        found = {r.path: (r.type, r.documents) for r in open_fields.inferred_schema(spark, folder).collect()}
    assert found == {
        "a": ("double", 3), "b": ("struct", 2), "b.x": ("string", 0), "b.y": ("array", 2), "b.y[]": ("string", 0),
        "c": ("array", 2), "c[]": ("struct", 1), "c[].n": ("double", 1), "d": ("string", 1), "A": ("boolean", 1),
        "e": ("string", 3), "f": ("array", 1), "f[]": ("array", 1), "f[][]": ("bigint", 1), "g": ("struct", 1),
        "h": ("bigint", 1), "i": ("double", 1), "h2": ("array", 2), "h2[]": ("string", 2), "?": ("bigint", 1),
    }
    assert [r.getMessage() for r in caplog.records if r.name.endswith("open_fields")] == [
        "2 lines hold no JSON object (not_json)", "2 lines hold no JSON object (not_object)"]


def test_no_lines_have_no_fields(spark, tmp_path):
    folder = folder_of(spark, tmp_path, [])
    assert open_fields.inferred_schema(spark, folder).count() == 0
    assert open_fields.custom_schema_load(spark, folder).count() == 0


def test_open_maps_keep_every_name(spark, tmp_path):
    folder = folder_of(spark, tmp_path, [
        '{"id":"a","prices":{"eur":" 1,5","gold":null},"legalities":{"New.Format":"legal"},"name":{"odd":1}}',
        '{"id":"b","prices":null}', '{"id":"c","prices":{"eur":1}}', '{"id":"d","legalities":{"x":["y"]}}',
        '{"id":"e","prices":"1"}', '{"id":5}', '{"id":"f","legalities":{}}', '{"id":"g","prices":{"eur":true}}',
    ])
    found = {tuple(r)[1:] for r in open_fields.custom_schema_load(spark, folder).collect()}
    assert found == {(0, "a", "prices", "eur", " 1,5"), (0, "a", "prices", "gold", None),
                     (0, "a", "legalities", "New.Format", "legal")}
    bad = load_drops(spark, folder, open_fields.OPEN_SCHEMA).quarantine(spark)
    assert {(r.line_no, r.reason) for r in bad.collect()} == {
        (2, "bad_field"), (3, "bad_field"), (4, "bad_field"), (5, "no_id"), (7, "bad_field")}


def test_maps_and_records_give_equal_features(spark, sf001):
    versions = keep_newest(records_as_versions(load_drops(spark, sf001).records(spark)))
    cards = with_price(eligible(versions)).persist()
    expected = named_features(cards, CatalogFeatures().fit(cards))
    found = open_fields.open_feature_table(spark, sf001).persist()
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).count() == 0


def test_a_new_format_becomes_a_feature(spark, tmp_path):
    card = {"digital": False, "type_line": "Creature", "prices": {"eur": "2"}, "cmc": 1, "power": "1", "toughness": "1"}
    lines = [json.dumps(card | {"id": "a", "legalities": {"core": "legal", "moon.walk": "Legal"}}),
             json.dumps(card | {"id": "b", "legalities": {"moon.walk": "legal", "never": None}}),
             json.dumps(card | {"id": "c", "digital": True, "legalities": {"online": "legal"}})]
    table = open_fields.open_feature_table(spark, folder_of(spark, tmp_path, lines))
    flags = table.where(F.col("feature").startswith("legality_")).collect()
    assert {(r.id, r.feature[9:], r.value) for r in flags} == {
        ("a", "core", 1.0), ("a", "moon.walk", 0.0), ("a", "never", 0.0),
        ("b", "core", 0.0), ("b", "moon.walk", 1.0), ("b", "never", 0.0)}
