"""Near copies against a comparison of all pairs.  The texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from cardlens.llm import near_copies
from cardlens.llm.near_copies import peaks_above, registers, with_near_copies


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(words, words[1:])) if len(words) > 1 else set(words)


def components(texts):
    sets = [plain_set(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root, [len(s) for s in sets]


def invented():
    """Copies with more and more changes, a large group of near copies, chains, tiny texts and odd ones."""
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefgÉ", k=4)) for _ in range(3000)]

    def changed(text, n):
        own = text.split(" ")
        for k in draw.sample(range(len(own)), n):
            own[k] = draw.choice(words)
        return " ".join(own)

    texts = []
    for size in (6, 11, 40, 200, 3000):
        first = " ".join(draw.choices(words, k=size))
        texts += [first, first.upper(), *(changed(first, size * k // 100) for k in range(1, 16))]
    common = " ".join(draw.choices(words, k=60))
    texts += [changed(common, draw.choice([1, 2, 3, 4])) for _ in range(150)]
    chain = common[::-1]
    for _ in range(20):
        texts.append(chain := changed(chain, 2))
    return texts + [None, "", " \n", "one", "One", "one two", "two one", "one two one two"] + texts[:3]


@pytest.mark.parametrize("tile", [near_copies.TILE, 3000])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(near_copies, "TILE", tile)
    texts = invented()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, copies string, key int")
    rows = with_near_copies(docs.repartition(3)).collect()
    root, sizes = components(texts)
    least = {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        least.setdefault(r.copies.group, r.doc_id)
    assert {r.doc_id: r.copies.n_shingles for r in rows} == dict(enumerate(sizes))
    assert [r.copies.group is None for r in sorted(rows, key=lambda r: r.doc_id)] == [n == 0 for n in sizes]
    assert {r.doc_id: least[r.copies.group] for r in rows if r.copies.n_shingles} == {i: r for i, r in enumerate(root) if sizes[i]}


def test_likelihood_peaks_near_the_true_overlap():
    draw = np.random.default_rng(4)
    for size, other, common in ((400, 400, 300), (1000, 700, 600), (90, 100, 20)):
        true = common / (size + other - common)
        peaks = []
        for _ in range(40):
            own = draw.integers(0, 1 << 64, size + other - common, np.uint64)
            a, b = registers(own[:size])[None], registers(own[size - common:])[None]
            rises = [x for x in np.arange(0.01, min(size, other) / max(size, other), 0.01)
                     if peaks_above(x, a, b, np.array([size]), np.array([other]))[0]]
            peaks.append(max(rises, default=0))
        assert abs(np.mean(peaks) - true) < 0.03


def test_registers_of_a_union_are_the_larger_ones():
    own = np.random.default_rng(5).integers(0, 1 << 64, 5000, np.uint64)
    assert (registers(own) == np.maximum(registers(own[:3000]), registers(own[2000:]))).all()


def test_empty_table(spark):
    assert with_near_copies(spark.createDataFrame([], "doc_id int, text string")).count() == 0
