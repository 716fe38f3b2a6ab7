"""Lines that are almost records, and stream input in each form a table can have.

All lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cardlens.plans import drops
from cardlens.sources.bulk_lines import classify_lines
from cardlens.sources.schema import DROP_LINE_SCHEMA
from cardlens.streaming import jobs

NOON = dt.datetime(2024, 5, 1, 12)
LINES = {
    '{"id":"a"}': None,
    '{"id":"a","name":"{x}","mana_cost":"{2}{G}"},': None,
    '{"id":"a"} junk': "not_json",
    '{"id":"a"},{"id":"b"}': "not_json",
    '{"id":"a"},,': "not_json",
    "{'id':'a'}": "not_json",
    '{"id":"a","cmc":NaN}': "not_json",
    '{"id":"a"}}': "not_json",
    '{"id":"a"}] x': "not_json",
    "null junk": "not_json",
    "null": "not_object",
    '{"name":"a"}': "no_id",
    '{"id":"a","cmc":"NaN"}': "bad_field",
    '{"id":"a","name":{"x":1}}': "bad_field",
    '{"id":"a","name":["x"]}': "bad_field",
    '{"id":"a","related":{"artist":["x","y"]}}': None,
    '{"id":"a","related":{"name":{"x":1}},"prices":{"eur":"1","other":["x"]}}': None,
    '{"id":"a","name":"\\"artist\\": [x]","flavor_text":"[1]"}': None,
    '{"id":"a","keywords":[null,"x"],"prices":{"eur":null},"card_faces":[null,{"name":"x"}]}': None,
    '{"id":"a","prices":{"eur":["1"]}}': "bad_field",
    '{"id":"a","prices":{"eur":{"x":1}}}': "bad_field",
    '{"id":"a","keywords":[{"x":1}]}': "bad_field",
    '{"id":"a","colors":[["W"]]}': "bad_field",
    '{"id":"a","card_faces":[{"name":"x"},{"name":["y"]}]}': "bad_field",
    '{"id":"a","card_faces":["x"]}': "bad_field",
    '{"id":"a","legalities":"legal"}': "bad_field",
    '{"id":"a","digital":"true"}': "bad_field",
    '{"id":["a"]}': "no_id",
}


def rows(spark, lines):
    return spark.createDataFrame([(1, k, NOON, line) for k, line in enumerate(lines)], DROP_LINE_SCHEMA)


def test_only_whole_objects_are_records(spark):
    found = {r["line"]: r["reason"] for r in classify_lines(rows(spark, LINES)).collect()}
    assert found == LINES


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_part_files(spark, tmp_path, files):
    rows(spark, LINES).repartition(files).write.parquet(f"{tmp_path}/card_drops.parquet")
    counts = jobs.stream_drop_counts(spark, str(tmp_path)).first()
    assert (counts["lines"], counts["records"], counts["distinct_ids"]) == (len(LINES), list(LINES.values()).count(None), 1)


def test_a_missing_stream_table_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.stream_drop_counts(spark, str(tmp_path))


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    rows(spark, []).write.parquet(f"{tmp_path}/card_drops.parquet")
    for job in (drops.catalog_load, drops.drop_quarantine, jobs.stream_catalog_load, jobs.stream_drop_counts):
        assert job(spark, str(tmp_path)).count() == 0


def test_brackets_alone_count_as_lines(spark, tmp_path):
    rows(spark, ["[", "]"]).write.parquet(f"{tmp_path}/card_drops.parquet")
    assert jobs.stream_drop_counts(spark, str(tmp_path)).first()["distinct_ids"] == 0
