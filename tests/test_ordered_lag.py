"""The bucketed lag against brute force, on made-up rows where one key holds most
rows (so it spans many buckets) and values may be null."""

import random

from ledgerlake.operators.sequences import ordered_lag

SCHEMA = "k long, d int, o long, v long"


def test_ordered_lag_matches_brute_force_in_any_plan(spark):
    rnd = random.Random(7)
    big = 2**40
    rows = [(1, rnd.randint(0, 9), big + i, rnd.choice([None, i])) for i in range(3000)]  # hot key
    rows += [(k, i % 2, -i, rnd.randint(0, 9)) for k in range(2, 60) for i in range(rnd.randint(1, 5))]
    want, last = {}, {}
    for k, d, o, v in sorted(rows, key=lambda r: r[:3]):
        want[k, o] = last.get(k, (None, None))
        last[k] = o, v
    df = spark.createDataFrame(rows, SCHEMA)
    got = ordered_lag(df, "k", "d", "o", ["o", "v"], width=7)
    empty = ordered_lag(spark.createDataFrame([], SCHEMA), "k", "d", "o", ["o", "v"])
    for plan in (got, got.coalesce(1), empty.union(got)):
        found = plan.collect()
        assert len(found) == len(rows)
        assert {(r.k, r.o): (r.prev_o, r.prev_v) for r in found} == want
