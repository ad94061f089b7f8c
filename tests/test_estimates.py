"""Estimates against exact answers computed from the same flights."""

from __future__ import annotations

from collections import Counter, defaultdict

from contrail.operators import estimates, routes
from contrail.plans import jobs


def test_distinct_routes_within_five_percent(spark, odd_dir):
    typed = jobs.typed_flights(spark, odd_dir)
    exact = {(r.year, r.month): r.n for r in routes.route_flights_monthly(typed)
             .groupBy("year", "month").count().withColumnRenamed("count", "n").collect()}
    est = {(r.year, r.month): r.n_routes_est
           for r in estimates.approx_distinct_routes_monthly(typed).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_delay_quantiles_within_rank_error(spark, odd_dir):
    typed = jobs.typed_flights(spark, odd_dir)
    groups = defaultdict(list)
    for r in typed.select("year", "origin", "dep_delay").collect():
        if r.year is not None and r.origin and r.dep_delay is not None:
            groups[(r.year, r.origin)].append(r.dep_delay)
    got = {(r.year, r.iata): r for r in estimates.approx_dep_delay_quantiles(typed).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        assert got[k].n_delays == n
        for name, q in estimates.DELAY_QUANTILES.items():
            v = getattr(got[k], name)
            positions = [i for i, x in enumerate(values) if x == v]
            # Within the allowed rank error, or the nearest position when no
            # position can be that close.
            best = min(abs(i - q * n) for i in range(n))
            assert min(abs(i - q * n) for i in positions) <= max(0.01 * n, best)


def test_top_routes_are_the_busiest(spark, odd_dir):
    typed = jobs.typed_flights(spark, odd_dir)
    exact = defaultdict(Counter)
    for r in routes.route_flights_monthly(typed).collect():
        exact[r.year][(r.airport_a, r.airport_b)] += r.n_flights
    got = defaultdict(dict)
    for r in estimates.approx_top_routes_yearly(typed).collect():
        got[r.year][(r.airport_a, r.airport_b)] = r.n_flights_est
    for year, counts in exact.items():
        total = sum(counts.values())
        tenth = sorted(counts.values(), reverse=True)[9]
        assert len(got[year]) == 10
        for route, n in got[year].items():
            assert abs(n - counts[route]) <= 0.001 * total
            assert counts[route] >= tenth - 0.002 * total
        for route, n in counts.items():
            if n > tenth + 0.002 * total:
                assert route in got[year]
