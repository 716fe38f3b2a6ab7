"""Corpus operators against brute force, on small invented documents with odd rows among them."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
import zstandard
from pyspark.sql import functions as F

from cardlens.llm import (
    byte_bpe, license_scan, passage_dedup, quality, segments, sharding, simhash_dedup, source_mix, suffix_dedup, toxicity,
)
from cardlens.llm.lexicon_fingerprints import fingerprints, learn_lexicon, likeness, slot_counts

SCHEMA = "doc_id long, text string, source string, lang string, slot int"


def invented() -> list[tuple]:
    """Texts of random words with shared passages, copies, repeated rows, nulls, and runs without spaces."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    shared = text(80)
    texts = [text(draw.randint(1, 300)) for _ in range(30)]
    texts += [f"{text(40)} {shared} {text(k)}" for k in range(6)] + [texts[3]] * 3
    texts += [None, "", " \n\t ", "a" * 3000, f"Two  spaces and　wide ones {shared}", "Ünïcode 漢字 it's 123"]
    rows = [(k, t, None if k % 7 == 0 else f"s{k % 3}", "en", 5) for k, t in enumerate(texts)]
    return [*rows, rows[4], rows[4], (None, texts[5], "s1", None, 5)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented(), SCHEMA).repartition(3).cache()


def test_tokens_are_those_of_tiktoken_and_decode_to_the_text(docs):
    path = byte_bpe.default_ranks()
    with open(path, "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    known = tiktoken.Encoding("known", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    assert len(rows) == len(invented())
    for r in rows:
        assert r.token_ids == known.encode_ordinary(r.text or "")
        assert r.decoded == (r.text or "").encode()


def test_repeated_strings_go(docs):
    seen = Counter(t[i:i + 200] for _, t, *_ in ((0, (r[1] or "").encode()) for r in invented()) for i in range(len(t) - 199))
    for r in suffix_dedup.with_repeats(docs).collect():
        data = (r.text or "").encode()
        gone = {j for i in range(len(data) - 199) if seen[data[i:i + 200]] > 1 for j in range(i, i + 200)}
        spans = suffix_dedup.covered(r.runs, 200)
        assert {j for a, b in spans for j in range(a, b)} == gone
    assert suffix_dedup.remove_repeats(docs).schema == docs.schema


def test_large_buckets_are_compared_in_parts(docs, monkeypatch):
    found = [sorted(map(repr, suffix_dedup.with_repeats(docs).select("doc_id", "text", F.sort_array("runs")).collect()))]
    monkeypatch.setattr(segments, "PART_BYTES", 500)
    found.append(sorted(map(repr, suffix_dedup.with_repeats(docs).select("doc_id", "text", F.sort_array("runs")).collect())))
    assert found[0] == found[1]


def test_repeated_windows_take_little_memory():
    n, width = 60_000, suffix_dedup.LENGTH - suffix_dedup.GRAM + 1
    texts = [b"%0200d" % k for k in range(n // 2)] * 2
    ones = np.ones(n, np.int64)
    rows = segments.Segments(ones, texts, 0 * ones, 0 * ones, ones, 0 * ones, ones, texts)
    tracemalloc.start()
    marks = suffix_dedup.repeated_windows(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert marks.sum() == n and marks[:, 0].all()
    assert peak < 4 * n * width


def test_later_passages_go(docs):
    last = passage_dedup.LAST
    first: dict = {}
    for key, text, *_ in sorted(invented(), key=lambda r: last if r[0] is None else r[0]):
        words = (text or "").encode().split()
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i:i + 50]), last if key is None else key)
    for r in passage_dedup.with_later_passages(docs).collect():
        words, own = (r.text or "").encode().split(), last if r.doc_id is None else r.doc_id
        gone = {j for i in range(len(words) - 49) if first[tuple(words[i:i + 50])] < own for j in range(i, i + 50)}
        assert {j for a, b in passage_dedup.covered(r.runs, 50) for j in range(a, b)} == gone


def test_simhash_groups_are_the_components_of_near_fingerprints(docs):
    rows = simhash_dedup.near_duplicate_groups(docs).collect()
    prints = sorted({r.fingerprint for r in rows})
    root = {p: p for p in prints}
    for _ in prints:
        for p in prints:
            for q in prints:
                if ((p ^ q) & (1 << 64) - 1).bit_count() <= 4:
                    root[p] = root[q] = min(root[p], root[q])
    assert all(r.group == root[r.fingerprint] for r in rows)
    assert simhash_dedup.drop_near_duplicates(docs).count() == len(set(root.values()))
    assert simhash_dedup.simhash("A b") & (1 << 64) - 1 == xxhash.xxh64_intdigest(b"a b", 42)


def test_mix_keeps_to_targets(docs):
    rows = source_mix.with_positions(docs).collect()
    assert len(rows) == len(invented())
    by: dict = {}
    for r in rows:
        assert r.taken <= 2 * r.size and all(0 <= p <= 1 for p in r.positions)
        by.setdefault(r.source, []).append(r)
    assert sum(own[0].target for own in by.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    for own in by.values():
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
    assert source_mix.mixed(docs).schema == docs.schema


def test_documents_know_their_places_in_the_mix(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = source_mix.mixed_documents(spark, str(tmp_path)).collect()
    assert len(rows) == len(invented())
    assert all(r.taken == r.size * len(r.places) and len(r.positions) == len(r.places) for r in rows)
    copies = sorted((place, position, r.doc_id) for r in rows for place, position in zip(r.places, r.positions))
    assert [place for place, _, _ in copies] == [*range(len(copies))]
    assert [position for _, position, _ in copies] == sorted(position for _, position, _ in copies)
    assert Counter(key for _, _, key in copies) == Counter(r.doc_id for r in source_mix.mixed(docs.select("doc_id", "source", "text")).collect())


def test_shards_are_even_and_repeatable(docs):
    rows = sharding.shuffled(docs).collect()
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and sum(sizes.values()) == len(invented())
    assert {(r.shard, r.slot) for r in rows} == {(s, k) for s, n in sizes.items() for k in range(n)}
    key = lambda rs: sorted((r.shard, r.slot, hashlib.md5(repr((r.doc_id, r.text)).encode()).hexdigest()) for r in rs)
    assert key(rows) == key(sharding.shuffled(docs.repartition(5)).collect())


def test_mix_and_shards_do_not_follow_the_partition_setting(spark, docs):
    setting, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    for partitions in ("8", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found.append([Counter(map(repr, out.collect())) for out in (source_mix.with_positions(docs), sharding.shuffled(docs))])
    spark.conf.set("spark.sql.shuffle.partitions", setting)
    assert found[0] == found[1]


def test_communication_matrix_has_its_margins():
    matrix = sharding.communication_matrix([10, 0, 7, 3], [7, 7, 6], 1)
    assert matrix.sum(axis=1).tolist() == [10, 0, 7, 3] and matrix.sum(axis=0).tolist() == [7, 7, 6]


def test_fingerprints_tell_copies_from_other_texts(docs):
    lexicon = learn_lexicon(docs)
    rows = docs.select("text", fingerprints(lexicon, "text").alias("f")).select("text", "f", likeness("f", "f").alias("same")).collect()
    assert all(r.same == 1 for r in rows)
    assert len({(r.text, r.f) for r in rows}) == len({r.text for r in rows})


def test_term_counts_leave_a_task_in_few_bytes():
    texts = [" ".join(f"w{k}" for k in range(start, start + 100)) for start in range(0, 200_000, 100)]
    blocks = [*slot_counts([texts, [None]])]
    assert sum(len(counts) for _, counts in blocks) < 4 * 200_000
    counts = np.concatenate([np.frombuffer(zstandard.decompress(own), np.int32) for _, own in blocks])
    assert 199_000 * 0.99 < counts.sum() <= 200_000


def test_notices_are_found_anywhere(spark):
    text = " ".join(f"w{k}" for k in range(200))
    rows = [(k, f"{' '.join(text.split()[:k])} {notice} {text}") for k, notice in enumerate(license_scan.TEMPLATES.values())]
    found = license_scan.find_notices(spark.createDataFrame([*rows, (90, text), (91, None), (92, "")], "doc_id long, text string"))
    best = {r.doc_id: r.license for r in found.where("contained = 1").collect()}
    assert best == dict(enumerate(license_scan.TEMPLATES))


def licenses_in(*texts: str) -> list[list[str]]:
    scanner = license_scan.Scanner(license_scan.license_templates())
    found = [*scanner.scan([f"one two {t} three four" for t in texts])]
    return [[license for row, license, *_ in found if row == k] for k in range(len(texts))]


def test_full_texts_headers_and_wordings_name_their_license():
    texts = dict(t for t in license_scan.license_templates() if len(t[1]) > 600)
    assert len(texts) > 20 and licenses_in(*texts.values()) == [[name] for name in texts]
    header = ("{} is free software; you can redistribute it and/or modify it under the terms of the {} as published by the "
              "Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    assert licenses_in(
        "Licensed under the MIT License", "This work is licensed under the GNU General Public License, version 2.",
        header.format("This program", "GNU General Public License", 3), header.format("Cardlens", "GNU General Public License", 2),
        header.format("This library", "GNU Lesser General Public License", 2.1), "It runs under the MIT programme.",
    ) == [["MIT"], ["GPL-2.0"], ["GPL-3.0"], ["GPL-2.0"], ["LGPL-2.1"], []]


def test_notices_shorter_than_a_shingle_are_found():
    assert licenses_in("All rights reserved.", "MIT licensed", "SPDX-License-Identifier: MIT", "Available under the GPLv3.", "all rights") == [
        ["LicenseRef-All-Rights-Reserved"], ["MIT"], ["MIT"], ["GPL-3.0"], []]
    assert [*license_scan.Scanner([("x", "all mine")]).scan(["all", "mine all", "all mine"])] == [(2, "x", 1.0, 0)]


def test_bands_retrieve_damaged_notices():
    """Every template with a fifth of its shingles gone, between other words; brute force counts the shared shingles."""
    draw, known = random.Random(4), license_scan.license_templates()
    scanner = license_scan.Scanner(known)
    wanted = found = 0
    for name, text in draw.sample(list(known), 300):
        words = license_scan.split(text)
        for at in range(12, len(words), 30):
            words[at] = b"other"
        own = {*zip(*(words[k:] for k in range(5)))}
        whole = license_scan.split(text)
        whole = {*zip(*(whole[k:] for k in range(5)))}
        if len(own & whole) < 0.8 * len(whole):
            continue
        noise = [" ".join(f"w{draw.randrange(999)}" for _ in range(draw.randrange(90))) for _ in range(2)]
        wanted += 1
        found += any(True for _ in scanner.scan([f"{noise[0]} {b' '.join(words).decode()} {noise[1]}"]))
    assert wanted > 200 and found >= 0.99 * wanted


def test_each_notice_counts_once(spark):
    """Close together, far apart, and with words put into a license text."""
    notice, far = "Released under the MIT License.", " ".join(f"w{k}" for k in range(100))
    text = dict(license_scan.license_templates())["GPL-2.0"].split()
    longer = " ".join([*text[:900], *"which is under the terms of the GNU General Public License version 2 as you know".split(), *text[900:]])
    rows = [(1, f"{notice} {notice} and {notice}"), (2, f"{notice} {far} {notice}"), (3, longer), (4, f"{longer} {longer}")]
    rows += [(10 + k, f"{' '.join(far.split()[:k])} {license_scan.TEMPLATES['MPL-2.0']}") for k in range(60)]
    found = license_scan.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    places = {r.doc_id: (r.license, r.places) for r in found}
    assert len(found) == len(rows) and {places.pop(k) for k in range(10, 70)} == {("MPL-2.0", 1)}
    assert places == {1: ("MIT", 3), 2: ("MIT", 2), 3: ("GPL-2.0", 1), 4: ("GPL-2.0", 2)}


def test_quality_counts_and_verdict(spark):
    draw = random.Random(2)
    common = "the of and to in is it that for on".split()
    lines = " ".join(draw.choice([*common, "".join(draw.choices("abcdefgh", k=6))]) for _ in range(300)) + "."
    junk = " ".join(f"x{k}$$$" for k in range(200))
    rows = [(1, lines), (2, junk), (3, "word " * 80), (4, None), (5, "a\na\n\n\nb c#")]
    mixed = quality.with_quality(spark.createDataFrame([(k, t, "en") for k, t in [*rows, *[(9, lines)] * 30]], "doc_id long, text string, lang string"))
    found = {r.doc_id: r.quality for r in mixed.collect()}
    assert found[9].kept and not found[2].kept and found[2].n_symbols == 600
    assert found[3].base_failed and found[3].n_repeat_words == 80
    assert found[4].n_words == 0 and not found[4].kept
    assert (found[5].n_dup_lines, found[5].word_chars, found[5].n_symbols) == (1, 5, 1)


def test_labels_full_of_junk_approve_none(spark):
    """The junk is made up: words of symbols and digits under a null, a rare and a large label."""
    draw = random.Random(4)
    common = "the of and to in is it that for on".split()
    prose = lambda: " ".join(draw.choice([*common, "".join(draw.choices("abcdefgh", k=6))]) for _ in range(300))
    junk = lambda: " ".join(f"x{draw.randrange(10 ** 6)}$$$" for _ in range(200))
    rows = [(1, prose(), "en") for _ in range(60)] + [(2, prose(), lang) for lang in (None, "rare")]
    rows += [(3, junk(), lang) for lang in ("en", "rare", *[None] * 40, *["large"] * 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert all(r.quality.kept == (r.doc_id < 3) for r in quality.with_quality(table).collect())


def test_languages_with_few_texts_are_not_judged_by_others(spark):
    """Made-up texts: prose with English and with other common words, the latter as few and as many."""
    draw = random.Random(9)
    prose = lambda common: " ".join(draw.choice([*common.split(), "".join(draw.choices("abcdefgh", k=6))]) for _ in range(300))
    english, other = "the of and to in is it that for on", "il di che e la per un sono mi ma"
    for copies in (5, 60):
        rows = [(prose(english), "en") for _ in range(60)] + [(prose(other), "it") for _ in range(copies)]
        found = quality.with_quality(spark.createDataFrame(rows, "text string, lang string")).collect()
        assert all(r.quality.kept != r.quality.base_failed for r in found)


def test_toxicity_on_held_out_documents(spark):
    """The insults are made-up words."""
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(400)]
    rows = [(k, " ".join(draw.choices(words, k=60) + ["zorkwit", "quimblot"] * (k % 4 == 0)), int(k % 4 == 0)) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_on_labels(table.drop("toxic"), table.drop("text"))
    found = table.where(toxicity.held_out()).select("toxic", toxicity.score(model).alias("p")).collect()
    assert sum((r.p >= toxicity.THRESHOLD) == r.toxic for r in found) > 0.9 * len(found)
    assert toxicity.fit(table.where("toxic = 0")) is None


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    path = byte_bpe.default_ranks()
    for out in (byte_bpe.encode(none, path), suffix_dedup.remove_repeats(none), passage_dedup.remove_later_passages(none),
                simhash_dedup.drop_near_duplicates(none), source_mix.mixed(none), sharding.shuffled(none),
                quality.with_quality(none), license_scan.find_notices(none)):
        assert out.count() == 0
