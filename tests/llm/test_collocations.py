"""Phrase collocations against plain counts.  The texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cardlens.llm.collocations import collocations


def brute_force(rows, least, top):
    texts = {}
    for text, lang in rows:
        texts.setdefault("und" if lang is None else lang, []).append(text or "")
    out = []
    for lang, parts in texts.items():
        counts = Counter()
        for text in parts:
            lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
                words = re.findall(r"[^\x20\x09]+", piece)
                counts.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
        n = sum(c for p, c in counts.items() if len(p) == 1)
        frequent = {p: c for p, c in counts.items() if len(p) > 1 and c >= least}
        rows = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in frequent.items()):
                continue
            cuts = [(2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("least, top", [(3, 2000), (5, 7)])
def test_equals_plain_counts(spark, least, top):
    draw = random.Random(5)
    words = ["the", "of", "The", "new", "york", "city", "é", "É", "ß", "\x00", "a"]
    rows = []
    for i in range(120):
        text = "".join(draw.choice(words[:draw.choice([3, 11])]) + draw.choice("     \t\t.,;\n\x0b!") for _ in range(draw.choice([0, 1, 9, 60])))
        rows.append((text + " new york city hall" * draw.choice([0, 0, 2]), draw.choice(["en", "de", None, "und", ""])))
    rows += [(None, "en"), (None, None), ("...", "xx"), ("one two three " * 4000, "long")] + rows[:9]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "text string, lang string, count int").repartition(3)
    found = sorted(tuple(r) for r in collocations(docs, least=least, top=top).collect())
    assert found == brute_force(rows, least, top)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
