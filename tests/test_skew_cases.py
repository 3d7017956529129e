"""Made-up deal rows with a hot property: many deals on one day, re-sent
versions and missing dates, checked against brute force."""

import datetime as dt
from decimal import Decimal

from ledgerlake import schemas
from ledgerlake.plans import reports


def _deals():
    rows = []
    t0 = dt.datetime(2024, 3, 1, 12, 0)
    tid = 1
    for day in range(5):
        for k in range(40 if day == 2 else 3):  # property 1 is hot on day 2
            d = dt.date(2024, 3, 1) + dt.timedelta(days=day * 3)
            rows.append((tid, 1, 7, d, Decimal(f"{1000 + tid}.50"), t0 + dt.timedelta(hours=tid)))
            tid += 1
    rows.append((tid, 2, 8, dt.date(2024, 3, 5), Decimal("10.00"), t0))
    rows.append((tid + 1, 2, 8, None, Decimal("11.00"), t0))
    rows.append((tid + 2, 2, 8, dt.date(2024, 3, 9), None, t0))
    # A re-sent version of deal 5 with a later landing and a corrected amount.
    rows.append((5, 1, 7, dt.date(2024, 3, 1), Decimal("1.00"), t0 + dt.timedelta(days=30)))
    return rows


def _brute(rows):
    latest = {}
    for r in rows:
        if r[0] not in latest or r[5] > latest[r[0]][5]:
            latest[r[0]] = r
    by_prop = {}
    for r in latest.values():
        if r[1] is not None and r[3] is not None:
            by_prop.setdefault(r[1], []).append(r)
    out = set()
    for deals in by_prop.values():
        deals.sort(key=lambda r: (r[3], r[0]))
        for prev, cur in zip(deals, deals[1:]):
            change = None if cur[4] is None or prev[4] is None else cur[4] - prev[4]
            out.add((cur[1], cur[0], prev[0], (cur[3] - prev[3]).days, change))
    return out


def test_resale_gaps_with_a_hot_property(spark, tmp_path):
    rows = _deals()
    lake = str(tmp_path)
    spark.createDataFrame(rows, schemas.TRANSACTIONS).write.parquet(f"{lake}/property_transactions.parquet")
    got = {tuple(r) for r in reports.property_resale_gaps(spark, lake).collect()}
    assert got == _brute(rows)
