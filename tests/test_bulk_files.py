"""Bulk JSON files in both layouts; all files are made up for the test."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import types as T

from cardlens.sources.bulk_files import read_bulk_files

RECORDS = [{"id": "a", "name": 'Ash, "the" Scout,', "cmc": 1.5}, {"id": "b", "prices": {"eur": "0.10"}}, {"id": "c", "name": "Cog"}]
BAD = [None, {"name": "no id"}, {"id": 7}, '{"id":"quoted"}', {"id": "d", "cmc": "two"}]


@pytest.fixture()
def folder(tmp_path):
    (tmp_path / "whole.json").write_text("﻿" + json.dumps(RECORDS + BAD, indent=2) + "\n")
    (tmp_path / "cut.json").write_text(json.dumps(RECORDS, indent=2)[:-20])
    (tmp_path / "followed.json").write_text(json.dumps(RECORDS, indent=2) + " x")
    return str(tmp_path)


def test_array_gives_records_and_names_the_bad(spark, folder):
    rows = read_bulk_files(spark, folder, "array").select("id", "name", "cmc", "prices.eur").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("a", 'Ash, "the" Scout,', 1.5, None), ("b", None, None, "0.10"), ("c", "Cog", None, None)]
    bad = read_bulk_files(spark, folder, "array", with_bad_lines=True).where("outcome = 'bad'").collect()
    assert sorted(r.reason for r in bad if r.source_file.endswith("whole.json")) == [
        "bad_field", "no_id", "no_id", "not_object", "not_object"]
    assert [r.reason for r in bad if not r.source_file.endswith("whole.json")] == ["not_json", "not_json"]


def test_lines_are_judged_alike(spark, tmp_path):
    (tmp_path / "lines.json").write_text("[\n" + ",\n".join(map(json.dumps, RECORDS + BAD)) + "\n]\n")
    rows = read_bulk_files(spark, str(tmp_path), with_bad_lines=True).collect()
    assert sorted(r.reason for r in rows if r.reason) == ["bad_field", "no_id", "no_id", "not_object", "not_object"]
    assert sorted(r.id for r in rows if r.id) == ["a", "b", "c"]


@pytest.mark.parametrize("layout, text", [("lines", "%s"), ("array", "[\n  %s\n]")])
def test_own_schema(spark, tmp_path, layout, text):
    (tmp_path / "one.json").write_text(text % '{"id":"a","prices":{"new":"1"},"cmc":"any"}')
    own = T.StructType().add("id", "string").add("prices", T.MapType(T.StringType(), T.StringType()))
    rows = read_bulk_files(spark, str(tmp_path), layout, schema=own).collect()
    assert [(r.id, r.prices) for r in rows] == [("a", {"new": "1"})]
