"""Periodic runs against a search over all periods, on made-up texts."""

import hashlib
import random
import re

from ledgerlake.llm import periodic_runs, queries


def _texts() -> list:
    rnd = random.Random(6)
    rows = [None, "", " \n", "one", "a " * 11, "a " * 12, "b\ta\n" * 9, "é ü " * 3000, " x y z" * 5 + " end"]
    for _ in range(150):
        words = [rnd.choice("a b c é".split()) for _ in range(rnd.randint(10, 80))]
        start, period = rnd.randrange(len(words)), rnd.randint(1, 20)
        for i in range(start, rnd.randint(start, len(words))):
            words[i] = words[start + (i - start) % period]
        rows.append(rnd.choice(["", " "]) + rnd.choice([" ", "\n", " \t "]).join(words))
    return rows + [rows[20], rows[20]]


def _runs(words: list[str]) -> list[tuple]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(12, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_over_all_periods(spark):
    rows, want, digest = _texts(), [], lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words) if len(words) < 1000 else [(0, len(words), 2)]
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        want.append((i, len(runs), *top, 1000 * top[1] // top[2] if runs else None, digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)),
                     digest(" ".join(w for k, w in enumerate(words) if k not in gone))))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, runs string").repartition(3)
    assert sorted(map(tuple, queries.periodic_run_report(docs).collect())) == want
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
