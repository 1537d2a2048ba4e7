"""Vector links and components against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from linejoin.llm.similar_vectors import Index, fit_index, nearest, plan_parts, similar_vectors
from tests.llm.brute_force import vector_components


def test_links_and_components_match_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + random.normal(0, 0.12, 16)).tolist(), "x") for i in range(1600)]
    rows += [(2000 + i, rows[0][1], None) for i in range(30)]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, []]
    rows += [(3000 + i, v, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links string")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(table).collect()}
    right = vector_components({k: v for k, v, _ in rows})
    assert found.keys() == right.keys()
    links, expected = (sum(n for n, _ in x.values()) for x in (found, right))
    assert 0.99 * expected <= links <= expected
    assert sum(found[k][1] == right[k][1] for k in right) >= 0.99 * len(right)
    assert all(found[3000 + i] == (0, 3000 + i) for i in range(len(odd)))


def test_no_link_is_lost_in_a_dense_group_over_many_lists(spark):
    random = np.random.default_rng(5)
    x = 1 + random.normal(0, 0.32, (12_000, 32))
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in similar_vectors(table).collect()}
    unit = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
    right = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert right.sum() > 10_000
    assert [found[i] for i in range(len(x))] == right.tolist()


def test_large_lists_spread_over_parts():
    centroids = np.eye(4)
    parts = plan_parts(Index(centroids, np.zeros((0, 0, 0))), np.array([10, 250, 30, 40]), 100)
    assert parts.spread.tolist() == [1, 3, 1, 1]
    held = [set(range(f, f + n)) for f, n in zip(parts.first, parts.spread, strict=True)]
    row, part = parts.reached(np.array([[True, False, True, True], [False, True, False, False]]))
    assert set(part[row == 0]) == held[0] | held[2] | held[3] and set(part[row == 1]) == held[1]


def test_no_usable_vector(spark):
    table = spark.createDataFrame([(1, None), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    assert sorted(tuple(r) for r in similar_vectors(table).collect()) == [(1, 0, 1, True), (2, 0, 2, True)]


def test_partners_probe_each_other():
    random = np.random.default_rng(7)
    x = 1 + random.normal(0, 0.3, (3000, 32))
    unit = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
    index = fit_index(unit, 40)
    at = nearest(unit, index.centroids)
    probes = index.probes(unit, at, np.sqrt(0.1))
    u, v = np.nonzero(unit @ unit.T >= 0.95)
    assert (at[u] != at[v]).any()
    assert probes[u, at[v]].all() and probes[v, at[u]].all()
