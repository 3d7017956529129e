"""The similarity join against all pairs, on made-up texts."""

import itertools
import random
import re

import numpy as np
import pytest

from ledgerlake.llm import similarity_join

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts() -> list[tuple]:
    """Near copies at all distances around the threshold, short texts, a common passage, copies and odd rows."""
    rnd = random.Random(11)
    word = lambda: rnd.choice("abcdefgh") + str(rnd.randrange(300))
    rows = [None, "", " \n", "one", "One", "one two", "é é é é", "É é é é", "a b c d e", "a b c d e f g h i", "a b c d e f g h i j"]
    passage = [word() for _ in range(60)]
    for n in (4, 7, 9, 10, 12, 16, 25, 40, 80, 160, 400):
        for _ in range(4):
            base = [word() for _ in range(n)]
            rows.append(" ".join(base))
            for _ in range(5):
                near = list(base)
                for _ in range(rnd.randint(0, 2 + n // 25)):
                    k = rnd.randrange(len(near) + 1)
                    near[k : k + rnd.randint(0, 1)] = [word()] * rnd.randint(0, 1)
                rows.append(" ".join(near))
    rows += [" ".join([*passage, *(word() for _ in range(rnd.randint(0, 30)))]) for _ in range(40)]
    found = list(enumerate(rows))
    return found + [found[-1], (3, "another text under a used id of some words"), (None, rows[20]), (None, "alone without any id at all")]


@pytest.mark.parametrize("percent, words", [(85, 4), (60, 2), (100, 4)])
def test_groups_equal_all_pairs(spark, percent, words):
    rows, sets = _texts(), []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted(str((r[0], len(s), least[g])) for r, s, g in zip(rows, sets, group))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int").repartition(3)
    assert sorted(str(tuple(r)) for r in similarity_join.similar_text_groups(docs, percent, words).collect()) == want


def test_similar_sets_share_a_subset_that_neither_leaves_out():
    rnd = np.random.default_rng(3)
    for _ in range(400):
        size = int(rnd.integers(6, 400))
        most = size * 15 // 100
        gone, more = (lambda d: (d, most - d))(int(rnd.integers(0, most + 1)))
        one = np.unique(rnd.integers(1, 1 << 62, size, dtype=np.uint64))
        two = np.unique(np.concatenate((one[gone:], rnd.integers(1, 1 << 62, more, dtype=np.uint64))))
        if 100 * (len(one) - gone) < 85 * (len(one) + more):
            continue
        keys = similarity_join.subset_keys([one, two], 85)
        held = [{} for _ in range(2)]
        for key, owner, band, spare in zip(*(keys[c].tolist() for c in ("key", "owner", "band", "spare"))):
            held[owner][key] = band, spare
        both = [held[0][k] for k in held[0].keys() & held[1].keys()]
        met = not gone and not more or any(not spare for _, spare in both) or any(both.count(x) > x[1] for x in both)
        assert met


def test_empty_table(spark):
    assert similarity_join.similar_text_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
