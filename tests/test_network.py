"""Route-network iterations against plain-Python graph algorithms on the same edges."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from contrail.operators import network
from contrail.plans import jobs


@pytest.fixture(scope="module")
def graphs(spark, small_dir):
    edges = network.yearly_edges(jobs.typed_flights(spark, small_dir)).collect()
    by_year = defaultdict(lambda: defaultdict(dict))
    for e in edges:
        g = by_year[e.year]
        g[e.airport_a][e.airport_b] = e.w
        g[e.airport_b][e.airport_a] = e.w
    return by_year


def test_components(spark, small_dir, graphs):
    got = {(r.year, r.iata): r.component
           for r in jobs.route_network_components(spark, small_dir).collect()}
    want = {}
    for year, g in graphs.items():
        seen = set()
        for start in sorted(g):
            if start in seen:
                continue
            group, todo = {start}, [start]
            while todo:
                for nxt in g[todo.pop()]:
                    if nxt not in group:
                        group.add(nxt)
                        todo.append(nxt)
            seen |= group
            for node in group:
                want[(year, node)] = min(group)
    assert got == want


def test_hops(spark, small_dir, graphs):
    got = {(r.year, r.iata): (r.source, r.hops)
           for r in jobs.route_hops_from_busiest(spark, small_dir).collect()}
    want = {}
    for year, g in graphs.items():
        weight = {n: sum(g[n].values()) for n in g}
        source = min(g, key=lambda n: (-weight[n], n))
        hops = {source: 0}
        todo = deque([source])
        while todo:
            n = todo.popleft()
            for m in g[n]:
                if m not in hops:
                    hops[m] = hops[n] + 1
                    todo.append(m)
        want.update({(year, n): (source, h) for n, h in hops.items()})
    assert got == want


def test_rank(spark, small_dir, graphs):
    got = {(r.year, r.iata): r.rank_score
           for r in jobs.airport_rank_yearly(spark, small_dir).collect()}
    for year, g in graphs.items():
        nodes = sorted(g)
        index = {n: i for i, n in enumerate(nodes)}
        m = np.zeros((len(nodes), len(nodes)))
        for j in nodes:
            total = sum(g[j].values())
            for i, w in g[j].items():
                m[index[i], index[j]] += w / total
        r = np.full(len(nodes), 1.0 / len(nodes))
        for _ in range(2000):
            r = 0.15 / len(nodes) + 0.85 * m @ r
        assert abs(sum(got[(year, n)] for n in nodes) - 1.0) < 1e-6
        for n in nodes:
            assert abs(got[(year, n)] - r[index[n]]) <= 1e-6 * r[index[n]]


def _line_of_airports(spark, n):
    """Made-up flights between neighbours on one long line."""
    return spark.createDataFrame([(f"A{k:03d}", f"A{k + 1:03d}", 2001, 1) for k in range(n - 1)],
                                 "origin string, dest string, year int, month int")


def test_a_long_chain_is_followed_to_its_end(spark):
    chain = _line_of_airports(spark, 24)
    assert {r.component for r in network.route_network_components(chain).collect()} == {"A000"}
    hops = {r.iata: r.hops for r in network.route_hops_from_busiest(chain).collect()}
    assert hops == {f"A{k:03d}": abs(k - 1) for k in range(24)}


def test_an_unfinished_rank_is_an_error(spark):
    with pytest.raises(RuntimeError, match="did not settle"):
        network.airport_rank_yearly(_line_of_airports(spark, 24), max_rounds=2)
