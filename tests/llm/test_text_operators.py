"""Operators on texts against brute force, on small made-up rows with odd ones among them."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest

from ledgerlake.llm import bpe, decontamination, licenses, near_duplicates, repeated_passages

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, row string, n_bytes int"  # the last two clash with names the operators use


def _texts() -> list[tuple]:
    """Made-up texts: near copies, shared passages, ties, repeated rows, nulls and a long one."""
    rnd = random.Random(3)
    word = lambda: rnd.choice("ab é the of Zug ñu x9 über".split()) + rnd.choice("abcdefgh") * rnd.randint(0, 2)
    base = [[word() for _ in range(rnd.randint(60, 160))] for _ in range(12)]
    rows = [" ".join(w) for w in base]
    for w in base[:8]:
        for edits in (1, 3, 9):
            near = list(w)
            for _ in range(edits):
                near[rnd.randrange(len(near))] = word()
            rows.append(" ".join(near))
    passage = " ".join(word() for _ in range(70))
    rows += [f"{word()} {passage} {word()} {' '.join(word() for _ in range(30))}" for _ in range(12)]
    rows += ["", None, " \n", "one two", "ONE two", "x" * 500, "ab " * 3000, "a b c d e f g h i j k l"]
    found = [(i, t, "r", 1) for i, t in enumerate(rows)]
    return found + [found[0], (5, "another text under a used id", "r", 1), (None, rows[1], None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_texts(), SCHEMA).repartition(3)


def _key(row) -> str:
    return str(tuple(row))


def test_near_duplicate_groups_equal_all_pairs(spark, docs):
    rows, sets = _texts(), []
    for _, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted(_key((r[0], len(s), least[g])) for r, s, g in zip(rows, sets, group))
    got = near_duplicates.near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(_key, got)) == want
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    group_of = {r[:2]: g for r, g in zip(rows, group)}
    stayed = [(group_of[r.doc_id, r.text], r.doc_id) for r in kept.collect()]
    assert sorted(map(_key, stayed)) == sorted(map(_key, least.items()))


def test_unrelated_texts_stay_whatever_their_ids(spark):
    rows = [(None, "one text of a few words"), (None, "another that shares none with it"), (None, "ONE text of a few words"),
            (7, "a third text under some id"), (7, "and a fourth under the same"), (None, None), (None, " "), (7, ""), (7, None)]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    once = [r for r in kept if (r.text or "").lower() == rows[0][1]]
    assert len(once) == 1
    assert sorted(map(_key, [r for r in kept if r not in once])) == sorted(map(_key, [rows[1], *rows[3:]]))


@pytest.mark.parametrize("common", [2000, 1])
def test_repeated_passages_equal_every_window(docs, common):
    rows, length, seen = _texts(), 200, {}
    data = [(t or "").encode() for _, t, *_ in rows]
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    want = []
    for (doc_id, *_), d in zip(rows, data):
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want.append(_key((doc_id, len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g))))
    got = repeated_passages.remove_repeated_passages(docs, length, common).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept")
    assert sorted(_key((*r[:4], bytes(r[4]))) for r in got.collect()) == sorted(want)


def test_match_lengths_equal_direct_comparison():
    data = np.random.default_rng(1).integers(97, 99, 300, dtype=np.uint8)
    text = data.tobytes()
    for i, got in enumerate(repeated_passages.match_lengths(data, 64)):
        assert got == max(len(os.path.commonprefix([text[i:], text[j:]])) for j in range(len(text)) if j != i)


def test_only_texts_with_hits_meet_their_hits(spark):
    texts = spark.range(1000).selectExpr("id - 500 as row", "'made up for the test' as text")
    hits = spark.createDataFrame([(-3,), (-3,), (4,), (9999,)], "row long")
    assert sorted(r.row for r in decontamination._marked(texts, hits).collect()) == [-3, 4]


def test_contamination_equals_every_window(spark, docs):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    rows = _texts()
    items = [(1, " ".join(words(rows[3][1])[5:30])), (2, "One, TWO"), (3, "the"), (4, ""), (5, None),
             (1, " ".join(words(rows[40][1])[8:18])), (None, "k l"), (6, "ab " * 12)]
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(0, len(w) - 10) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    want = []
    for doc_id, text, *_ in rows:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        want.append(_key((doc_id, len(w), len(hit), sorted(found - {None}), bool(hit))))
    got = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(_key, got.drop("row").collect())) == sorted(want)


def test_encoding_equals_the_tokenizers_library_and_decodes_back(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    more = spark.createDataFrame([(100, "a<|endoftext|> b  \n\n c’s 12　x 😀" + "ab" * 5000, "", 0)], SCHEMA)
    encoded = bpe.encode(docs.union(more), path).select("text", "tokens.*")
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for r in bpe.decode(encoded, path).collect():
        assert r.ids == known.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")
        assert (r.ids_sha256, r.decoded_sha256) == (digest(np.array(r.ids, "<u4").tobytes()), digest(r.decoded.encode()))


def test_a_small_memory_of_pieces_changes_no_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    text = "the quick brown fox jumps over the lazy dog and the quick cat " * 3
    small = bpe.Codec(definition, remembered=4)
    assert small.encode(text) == bpe.Codec(definition).encode(text)
    assert len(small.known) <= 4 and len(small.known.older) <= 4


def test_license_notices_are_found_in_any_place(spark):
    rows = [(1, "x y Released under the MIT License. z"), (2, "a " * 7 + "licensed under cc by-nc 4.0"), (3, "MIT"), (4, None),
            (5, "This work is licensed under the GNU General Public License, version 3.")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.first_word) for r in got) == [(1, "MIT", 2), (2, "CC-BY-NC-4.0", 7), (5, "GPL-3.0-only", 0)]


def test_similar_license_notices_side_by_side_are_all_found(spark):
    two, three = (f"This work is licensed under the GNU General Public License, version {n}. " for n in (2, 3))
    rows = [(1, two + three), (2, "a " * 50 + three + two), (3, two), (4, two + "b " * 50 + three)]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license, r.first_word) for r in got) == [
        (1, "GPL-2.0-only", 0), (1, "GPL-3.0-only", 12), (2, "GPL-2.0-only", 62), (2, "GPL-3.0-only", 50),
        (3, "GPL-2.0-only", 0), (4, "GPL-2.0-only", 0), (4, "GPL-3.0-only", 62)]


def test_file_headers_and_openings_name_their_license_alone(spark):
    header = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    rows = [("GPL-3.0-or-later", header), ("Unlicense", "This is free and unencumbered software released into the public domain.")]
    rows += [(name, f"a b c {text} d e f") for name, texts in licenses.NOTICES.items() for text in texts]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = licenses.find_licenses(docs).select("doc_id", "license").collect()
    assert sorted(map(tuple, got)) == [(i, name) for i, (name, _) in enumerate(rows)]


def _shingle_set(text):
    found = [w for w in re.split("[^0-9a-z\\x80-\U0010ffff]+", text.lower()) if w]
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)}


def test_damaged_license_notices_agree_with_a_comparison_of_all_shingles(spark):
    """Notices with words lost, added or changed anywhere, in made-up surroundings."""
    rng, docs, expected = random.Random(4), [], {}
    filler = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    for name, texts in licenses.NOTICES.items():
        for text in texts:
            for damage in range(6):
                parts = text.split()
                at = rng.choice([0, len(parts) - 1, rng.randrange(len(parts))])
                parts[at : at + (damage % 3 > 0)] = [filler(1)] if damage % 3 < 2 else []
                docs.append((len(docs), f"{filler(damage * 7)} {' '.join(parts)} {filler(20)}"))
    known = [(name, _shingle_set(text)) for name, texts in licenses.NOTICES.items() for text in texts]
    for i, text in docs:
        shares = [(len(wanted & _shingle_set(text)) / len(wanted), name) for name, wanted in known]
        top = max(shares)[0]
        if top >= 0.8:
            expected[i] = (round(top, 9), {name for share, name in shares if share == top})
    got = {}
    for r in licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect():
        got.setdefault(r.doc_id, []).append((round(r.containment, 9), r.license))
    assert len(expected) > 60
    assert {i: (max(found)[0], {name for share, name in found if share == max(found)[0]}) for i, found in got.items()} == expected


def test_long_texts_and_repeated_rows_give_their_notices_once(spark):
    text = "a b c " * 50_000 + "Released under the MIT License. " + "d e f " * 50_000 + "Licensed under the Apache License, Version 2.0."
    docs = spark.createDataFrame([(1, text, "x")] * 2, "doc_id long, text string, license string")
    got = licenses.find_licenses(docs).collect()
    assert sorted((r.license, r.first_word) for r in got) == [("Apache-2.0", 300_005), ("MIT", 150_000)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (near_duplicates.near_duplicate_groups(none), repeated_passages.remove_repeated_passages(none),
                  decontamination.contamination(none, items), licenses.find_licenses(none), bpe.encode(none, path)):
        assert found.count() == 0
