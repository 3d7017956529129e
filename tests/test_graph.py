from collections import defaultdict

from ledgerlake.operators import components
from ledgerlake.plans import graph
from tests.oracle import duck


def _brute_force(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r, p in edges:
        parent[find(("r", r))] = find(("p", p))
    comp = defaultdict(lambda: {"r": set(), "p": set()})
    for r, p in edges:
        comp[find(("r", r))]["r"].add(r)
        comp[find(("r", r))]["p"].add(p)
    out = {}
    for c in comp.values():
        for r in c["r"]:
            out[r] = (min(c["r"]), len(c["r"]), len(c["p"]))
    return out


def test_components_match_union_find(spark, odd):
    edges = duck(odd).execute(
        "SELECT resident_id, property_id FROM property_transactions WHERE resident_id IS NOT NULL AND property_id IS NOT NULL"
    ).fetchall()
    want = _brute_force(edges)
    got = {r.resident_id: (r.component_id, r.component_residents, r.component_properties)
           for r in graph.resident_property_components(spark, odd).collect()}
    assert got == want


def test_long_path_converges(spark, monkeypatch):
    # Made-up chain r1-p1-r2-p2-...: the worst case for passing labels from hop to hop.
    edges = [(i, i) for i in range(1, 65)] + [(i + 1, i) for i in range(1, 64)] + [(100, 500), (101, 500), (None, 1), (1, None)]
    df = spark.createDataFrame(edges, "resident_id long, property_id long")
    rounds, hang = [], components._hang
    monkeypatch.setattr(components, "_hang", lambda stars: rounds.append(1) or hang(stars))
    found = {r.resident_id: tuple(r)[1:] for r in graph.linked_residents(df).collect()}
    assert len(rounds) <= 12  # far fewer rounds than the chain length
    assert found == {i: (1, 64, 64) for i in range(1, 65)} | {100: (100, 2, 1), 101: (100, 2, 1)}
