"""Column functions and small operators on hand-written single values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardlens.functions.flags import has_none_of, has_tag, is_exactly
from cardlens.functions.hashing import hash_fraction
from cardlens.functions.text import letter_tokens, parse_digits, parse_number
from cardlens.operators.regression import regression_metrics, residuals
from cardlens.operators.vocabulary import collect_top_values, element_counts, top_values, with_global_rank


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("text,expected", [
    ("007", 7), ("0", 0), ("2147483647", 2147483647), ("-1", None), ("+1", None), (" 2", None),
    ("1.5", None), ("*", None), ("1+*", None), ("", None), ("3\n", None), ("٣", None),
    ("99999999999", None), ("2147483648", None), (None, None),
])
def test_parse_digits(spark, text, expected):
    assert _one(spark, parse_digits, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("0.10", 0.1), (" 2.5", 2.5), ("2.5 ", 2.5), ("\t3\n", 3.0), ("1e2", 100.0), ("+1", 1.0),
    ("", None), ("N/A", None), ("1,25", None), ("NaN", None), ("Infinity", None), ("1d", None), (None, None),
])
def test_parse_number(spark, text, expected):
    assert _one(spark, parse_number, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("A — B", ["A", "B"]), ("Urza's", ["Urza", "s"]), ("A // A", ["A", "A"]),
    ("— A", ["A"]), ("A — ", ["A"]), ("", []), ("123", []), (None, []),
    ("Artifact Creature — Assembly-Worker", ["Artifact", "Creature", "Assembly", "Worker"]),
    ("Élan Café", ["lan", "Caf"]),
])
def test_letter_tokens(spark, text, expected):
    assert _one(spark, letter_tokens, text) == expected


@pytest.mark.parametrize("arr,expected", [(None, False), ([], False), (["B", None], False), (["W"], True)])
def test_has_tag_is_null_safe(spark, arr, expected):
    assert _one(spark, lambda c: has_tag(c, "W"), arr, "array<string>") is expected


@pytest.mark.parametrize("arr,expected", [(None, True), ([], True), (["C"], True), (["C", "G"], False)])
def test_has_none_of(spark, arr, expected):
    assert _one(spark, lambda c: has_none_of(c, "WUBRG"), arr, "array<string>") is expected


@pytest.mark.parametrize("status,expected", [("legal", True), ("Legal", False), ("banned", False), (None, False)])
def test_is_exactly(spark, status, expected):
    assert _one(spark, lambda c: is_exactly(c, "legal"), status) is expected


def test_hash_fraction_matches_md5_prefix(spark):
    import hashlib

    value = _one(spark, lambda c: hash_fraction(84, c), "abc")
    assert value == int(hashlib.md5(b"84:abc").hexdigest()[:8], 16) / 2**32


def test_metrics_formulas(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "price double, prediction double")
    row = regression_metrics(df).first()
    assert row["n"] == 3
    assert row["rmse"] == pytest.approx(1.154701, abs=1e-6)
    assert row["r2"] == pytest.approx(-1.0)


def test_metrics_undefined_cases(spark):
    constant = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "price double, prediction double")
    assert regression_metrics(constant).first()["r2"] is None
    empty = spark.createDataFrame([], "price double, prediction double")
    row = regression_metrics(empty).first()
    assert row["n"] == 0 and row["rmse"] is None and row["r2"] is None


def test_residual_rounding(spark):
    df = spark.createDataFrame([("a", "x", 1.00, 0.125), ("b", "y", 1.005, 0.0)],
                               "id string, name string, price double, prediction double")
    rows = {r["id"]: r for r in residuals(df).collect()}
    assert (rows["a"]["prediction"], rows["a"]["difference"]) == (0.13, 0.87)
    assert rows["b"]["difference"] == 1.01


def test_top_values_limits(spark):
    df = spark.createDataFrame([(["a", "b", "a", None],), (["c", "b"],), (None,), (["a"],)], "t array<string>")
    counts = element_counts(df, "t")
    assert collect_top_values(counts, -1) == [("a", 3), ("b", 2), ("c", 1)]
    assert collect_top_values(counts, 2) == [("a", 3), ("b", 2)]
    assert collect_top_values(counts, 0) == []
    assert collect_top_values(counts, 10) == [("a", 3), ("b", 2), ("c", 1)]
    assert [tuple(r) for r in top_values(counts, 2).orderBy("rank").collect()] == [("a", 3, 0), ("b", 2, 1)]
    with pytest.raises(ValueError):
        collect_top_values(counts, -2)


def test_global_rank_over_many_partitions(spark):
    rows = [(f"v{i:04d}", (i * 7919) % 13) for i in range(500)]
    df = spark.createDataFrame(rows, "value string, count long").repartition(7)
    ranked = with_global_rank(df, [F.col("count").desc(), F.col("value").asc()])
    got = sorted((r["rank"], r["value"]) for r in ranked.collect())
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [v for _, v in got] == [v for v, _ in expected]
    assert [r for r, _ in got] == list(range(500))


@pytest.mark.parametrize("limit", [10, 1])
def test_lookup_join_broadcast_and_salted_paths_agree(spark, limit):
    from cardlens.operators.joins import lookup_join

    # One key holds most rows of the large side.
    large = spark.createDataFrame([("hot" if i % 10 else f"k{i % 7}", i) for i in range(300)], "k string, v long")
    small = spark.createDataFrame([("hot", 1.5), ("k0", 2.5), ("k3", 3.5)], "k string, w double")
    for how in ("inner", "left"):
        got = sorted(tuple(r) for r in lookup_join(large, small, ["k"], how, max_broadcast_rows=limit)
                     .select("k", "v", "w").collect())
        want = sorted(tuple(r) for r in large.join(small, "k", how).select("k", "v", "w").collect())
        assert got == want


@pytest.mark.parametrize("how,include", [("sum", True), ("sum", False), ("max", True), ("max", False)])
def test_running_aggregate_over_many_partitions(spark, how, include):
    from cardlens.operators.running import with_running

    rows = [(i, (i * 7919) % 101 if i % 9 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(6)
    got = {r["k"]: r["out"] for r in with_running(df, [F.col("k")], "v", "out", how, include).collect()}
    acc = None
    for k, v in rows:
        before = acc
        if v is not None:
            acc = v if acc is None else (acc + v if how == "sum" else max(acc, v))
        assert got[k] == (acc if include else before), k
