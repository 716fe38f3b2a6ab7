"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from cardlens.plans import vocabulary as jobs
from tests.conftest import tables

import re

_TOKEN = re.compile(r"[A-Za-z]+")


def _cards(which):
    return pq.read_table(f"{tables(which)}/cards.parquet",
                         columns=["type_line", "keywords", "prices", "digital", "card_faces"]).to_pylist()


def _eligible(c):
    return ((c["prices"] or {}).get("eur") is not None and c["digital"] is False
            and c["type_line"] is not None and "Creature" in c["type_line"] and c["card_faces"] is None)


def _creature(c):
    return c["type_line"] is not None and "creature" in c["type_line"].lower()


def _support(counts, t):
    return sum(1 for v in counts.values() if v >= t)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_jobs_within_bounds(spark, which):
    cards = _cards(which)
    folder = tables(which)
    kw_elig = {k for c in cards if _eligible(c) for k in (c["keywords"] or []) if k is not None}
    est = jobs.approx_distinct_keywords(spark, folder).first()["estimate"]
    assert abs(est - len(kw_elig)) <= 0.02 * len(kw_elig)

    words = Counter(w for c in cards if _creature(c) for w in _TOKEN.findall(c["type_line"]))
    est = jobs.approx_distinct_type_words(spark, folder).first()["estimate"]
    assert abs(est - len(words)) <= 0.02 * len(words)
    got = jobs.approx_type_word_support(spark, folder).first()["supported"]
    assert _support(words, 51) <= got <= _support(words, 49)

    kws = Counter(k for c in cards if _creature(c) for k in (c["keywords"] or []) if k is not None)
    got = jobs.approx_keyword_support(spark, folder).first()["supported"]
    assert _support(kws, 51) <= got <= _support(kws, 49)

    tokens = Counter(w for c in cards if _eligible(c) for w in _TOKEN.findall(c["type_line"]))
    total = sum(tokens.values())
    top = jobs.approx_top_type_words(spark, folder).collect()
    assert len(top) == min(120, len(tokens))
    cut = sorted(tokens.values(), reverse=True)[min(120, len(tokens)) - 1]
    for r in top:
        assert abs(r["estimate"] - tokens[r["word"]]) <= 0.001 * total
    returned = {r["word"] for r in top}
    assert all(w in returned for w, n in tokens.items() if n > cut + 0.002 * total)
    assert sorted(r["rank"] for r in top) == list(range(len(top)))


def test_approx_quantiles_within_rank_error(spark):
    folder = tables("sf0.01")
    prices = sorted(r["price"] for r in jobs.eligible_priced(spark, folder).where("price is not null").collect())
    n = len(prices)
    rows = jobs.approx_price_quantiles(spark, folder).collect()
    assert len(rows) == 9
    for r in rows:
        assert r["n"] == n
        ranks = [i + 1 for i, v in enumerate(prices) if v == r["price"]]
        assert any(abs(k - r["p"] * n) <= 0.01 * n + 1 for k in ranks)


def test_oracle_price_spread_within_rank_error(spark):
    from collections import defaultdict

    from cardlens.functions.text import parse_number
    from cardlens.plans.pricing import oracle_price_spread

    folder = tables("odd")
    cards = spark.read.parquet(f"{folder}/cards.parquet")
    prices = defaultdict(list)
    for r in cards.select("oracle_id", parse_number("prices.eur").alias("p")).where("p is not null").collect():
        prices[r["oracle_id"]].append(r["p"])
    rows = oracle_price_spread(spark, folder).collect()
    assert {r["oracle_id"] for r in rows} == set(prices)
    for r in rows:
        values = sorted(prices[r["oracle_id"]])
        n = len(values)
        assert r["priced_printings"] == n
        for p, got in ((0.25, r["q1_eur"]), (0.5, r["median_eur"]), (0.75, r["q3_eur"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - p * n) <= 0.01 * n + 1 for k in ranks)
        assert r["iqr_eur"] == pytest.approx(r["q3_eur"] - r["q1_eur"])
