"""Cut vertices against a brute-force count of components with each vertex removed."""

import random

import pytest

from opsledger.operators.graph import articulation_points
from opsledger.plans.graph import treatment_cut_vertices
from opsledger.sources.tables import read_table
from tests.conftest import sf_dir


def _components(adj, removed=None):
    seen, count = set(), 0
    for s in adj:
        if s == removed or s in seen:
            continue
        count += 1
        stack = [s]
        seen.add(s)
        while stack:
            u = stack.pop()
            for w in adj[u]:
                if w != removed and w not in seen:
                    seen.add(w)
                    stack.append(w)
    return count


def brute_force(edges):
    adj = {}
    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    base = _components(adj)
    return {v for v in adj if _components(adj, v) > base}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs(spark, seed):
    rng = random.Random(seed)
    edges = []
    for comp in range(4):
        n = rng.randint(2, 12)
        base = comp * 100
        for i in range(1, n):
            edges.append((base + i, base + rng.randrange(0, i)))
        for _ in range(rng.randint(0, n)):
            edges.append((base + rng.randrange(n), base + rng.randrange(n)))
    edges += [(7, 7), (5, 1), (1, 5)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.v for r in articulation_points(df).collect()}
    assert got == brute_force(edges)


def test_path_cycle_and_star(spark):
    edges = [(1, 2), (2, 3), (3, 4), (4, 2), (4, 5), (10, 11), (10, 12), (10, 13), (20, 21)]
    got = {r.v for r in articulation_points(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {2, 4, 10}


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_treatment_network(spark, root):
    t = read_table(spark, sf_dir(root), "treatments")
    rows = t.select("doctor_id", "patient_id").collect()
    edges = [(("doctor", r.doctor_id), ("patient", r.patient_id)) for r in rows
             if r.doctor_id is not None and r.patient_id is not None]
    want = brute_force(edges)
    got = {(r.kind, r.vertex_id) for r in treatment_cut_vertices(t).collect()}
    assert got == want


def test_components_of_long_chains(spark):
    from opsledger.operators.graph import connected_components
    edges = [(i, i + 1) for i in range(1, 60)] + [(100 + i, 101 + i) for i in range(30)]
    arcs = spark.createDataFrame(edges + [(b, a) for a, b in edges], "src long, dst long")
    vertices = arcs.select(arcs.src.alias("v")).distinct()
    got = {r.v: r.label for r in connected_components(vertices, arcs).collect()}
    assert all(got[v] == 1 for v in range(1, 61)) and all(got[v] == 100 for v in range(100, 131))
