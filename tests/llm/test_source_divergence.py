"""Source divergence against plain sums over all terms.  The texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cardlens.llm.source_divergence import source_divergence


def plain_sums(rows, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {s: own for (name, s), own in counts.items() if name == lang}

        def shares(own):
            n = sum(own[t] for t in kept)
            return {t: 1 + 10**9 * (own[t] + 1) // (n + len(kept)) for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        p = {s: shares(own) for s, own in groups.items()}
        f = lambda a, b: (a - b) * (a - b) // b
        for s in groups:
            parts = {"pair": [(sum(f(p[s][t], p[o][t]) for t in kept), o) for o in groups if o != s],
                     "term": [(f(p[s][t], whole[t]), t) for t in kept if groups[s][t] and p[s][t] > whole[t]]}
            for part, found in parts.items():
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found)
                        if part == "pair" or i < top]
    return sorted(out)


@pytest.mark.parametrize("least, top", [(3, 200), (1, 7)])
def test_equals_plain_sums(spark, least, top):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcXYéß漢", k=draw.randint(1, 4))) for _ in range(900)]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(draw.choice([" ", "-", "\x00 "]).join(draw.choices(words, weights, k=draw.choice([0, 5, 80, 400]))),
             draw.choice(["en", "en", "de", None]), draw.choice(["web", "web", "books", "", None, "Ä"])) for _ in range(150)]
    rows += [(None, "en", "none"), ("1 2 3", "xx", "a"), (None, "xx", "b"), (None, "yy", "alone"), ("word " * 50_000, "de", "long")]
    rows += rows[:5]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, count int, term string")
    found = [tuple(r) for r in source_divergence(docs.repartition(3), least=least, top=top).collect()]
    assert sorted(found) == plain_sums(rows, least, top)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
