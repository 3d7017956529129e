import math
from collections import Counter

from ledgerlake import schemas
from ledgerlake.plans import approx
from ledgerlake.operators.sketches import misra_gries
from tests.oracle import duck


def test_approx_distinct_within_bounds(spark, sf001):
    got = {(r.condominium_id, r.month): (r.exact_rows, r.distinct_residents)
           for r in approx.approx_distinct_residents_by_condominium(spark, sf001).collect()}
    want = duck(sf001).execute("""
        WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY extracted_at DESC) rn
                     FROM dwellings WHERE property_id IS NOT NULL) WHERE rn = 1)
        SELECT c.condominium_id, CAST(date_trunc('month', t.transaction_date) AS DATE), count(*), count(DISTINCT t.resident_id)
        FROM property_transactions t JOIN cur c ON t.property_id = c.property_id
        WHERE t.transaction_date IS NOT NULL AND t.resident_id IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(got) == len(want)
    for condo, month, rows, distinct in want:
        g_rows, g_distinct = got[(condo, month)]
        assert g_rows == rows
        assert abs(g_distinct - distinct) <= max(0.1 * distinct, 3)


def test_quantile_ranks_within_one_percent(spark, odd):
    got = {r.type_norm: r for r in approx.amount_quantiles_by_property_type(spark, odd).collect()}
    con = duck(odd)
    amounts = con.execute("""
        WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC,
                   amount DESC NULLS LAST, property_id NULLS LAST, resident_id NULLS LAST, transaction_date NULLS LAST) rn
                   FROM property_transactions) WHERE rn = 1),
             cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY extracted_at DESC) rn
                     FROM dwellings WHERE property_id IS NOT NULL) WHERE rn = 1)
        SELECT lower(trim(c.property_type)), d.amount FROM d JOIN cur c ON d.property_id = c.property_id
        WHERE d.amount IS NOT NULL""").fetchall()
    groups = {}
    for t, a in amounts:
        groups.setdefault(t, []).append(a)
    assert set(groups) == set(got)
    for t, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[t].n == n
        for pct, name in [(25, "p25"), (50, "p50"), (75, "p75"), (99, "p99")]:
            exact_rank = math.ceil(pct / 100 * n)
            value = getattr(got[t], name)
            lo = vals.index(value) + 1
            hi = n - vals[::-1].index(value)
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_heavy_hitters_meet_their_guarantees(spark, sf001):
    rows = duck(sf001).execute("SELECT resident_id FROM property_transactions WHERE resident_id IS NOT NULL").fetchall()
    true = Counter(r[0] for r in rows)
    n = len(rows)
    got = {r.resident_id: r.estimated_count for r in approx.heavy_hitter_residents(spark, sf001).collect()}
    assert all(rid in got for rid, c in true.items() if c >= 0.01 * n)
    assert all(true[rid] >= 0.005 * n for rid in got)
    assert all(abs(got[rid] - true[rid]) <= 0.001 * n for rid in got)
    assert 7 in got


def test_misra_gries_is_exact_with_enough_counters(spark):
    # Made-up ids: one hot key among many cold ones, spread over 4 partitions.
    data = [(7,)] * 300 + [(i,) for i in range(1000)] + [(None,)] * 5
    df = spark.createDataFrame(data, "resident_id long").repartition(4)
    out = {r.item: r["count"] for r in misra_gries(df, "resident_id", 2000).collect()}
    assert out[7] == 301 and len(out) == 1000
    small = {r.item: r["count"] for r in misra_gries(df, "resident_id", 10).collect()}
    assert 7 in small and 301 - 1300 / 11 <= small[7] <= 301


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = spark.createDataFrame(approx.transaction_sample(spark, sf001).collect(), schemas.TRANSACTIONS)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")  # other splits, same sample
    b = spark.createDataFrame(approx.transaction_sample(spark, sf001).collect(), schemas.TRANSACTIONS)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    ra, rb = Counter(map(tuple, a.collect())), Counter(map(tuple, b.collect()))
    assert ra == rb
    n = spark.read.parquet(f"{sf001}/property_transactions.parquet").count()
    assert abs(sum(ra.values()) - 0.01 * n) <= 4 * math.sqrt(0.01 * n)
