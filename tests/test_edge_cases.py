"""Twelve hand-made flights that separate the reports' rules, with values worked out by hand.

The rows are made up for the test: a week crossing New Year, both directions of
a route, delays of 14 and 15, exact halving, distances on group boundaries, a
repairable and a conflicting route, a lower-case code and a padded airport.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.operators import audits, cancellations, comparison, distances, penalty, routes
from contrail.sources.flights import RAW_COLUMNS, type_flights

HEADER = ["year", "month", "day_of_month", "day_of_week", "arr_delay", "dep_delay", "origin",
          "dest", "distance", "cancelled", "cancellation_code"]
ROWS = """1994,1,1,6,15,30,AAA,BBB,199,0,NA
1994,1,1,6,14,15,BBB,AAA,NA,0,NA
1994,1,2,7,NA,NA,AAA,CCC,200,1,NA
2003,6,2,1,NA,NA,AAA,CCC,200,1,B
2003,6,2,1,0,0,CCC,AAA,200,0,B
2003,6,3,2,NA,NA,AAA,BBB,NA,1,b
2003,6,3,2,NA,NA,CCC,AAA,200,1,b
2003,6,3,2,-5,-10,BBB,CCC,399,0,
2003,6,4,3,8,15,CCC,BBB,400,0,
2003,6,8,7,20,60,BBB,CCC,NA,0,
2003,6,9,1,40,14,AAA,DDD,NA,0,
2003,6,9,1,NA,20, AAA ,BBB,199,0,"""


@pytest.fixture(scope="module")
def raw(spark):
    records = []
    for line in ROWS.splitlines():
        values = dict(zip(HEADER, line.split(",")))
        values["cancellation_code"] = values["cancellation_code"] or None
        values["source_file"] = f"{values['year']}.csv.bz2"
        records.append(tuple(values.get(c) for c in RAW_COLUMNS))
    return spark.createDataFrame(records, ", ".join(f"{c} string" for c in RAW_COLUMNS))


@pytest.fixture(scope="module")
def typed(raw):
    return type_flights(raw)


def pct(n, d):
    return n / d * 100.0


def as_dict(df, *key):
    out = {}
    for r in df.collect():
        d = r.asDict()
        k = tuple(d.pop(c) for c in key)
        out[k[0] if len(k) == 1 else k] = next(iter(d.values())) if len(d) == 1 else d
    return out


def test_daily(typed):
    got = as_dict(cancellations.cancelled_pct_daily(typed), "flight_date")
    day = dt.date
    assert got == {
        day(1994, 1, 1): pct(0, 2), day(1994, 1, 2): pct(1, 1), day(2003, 6, 2): pct(1, 2),
        day(2003, 6, 3): pct(2, 3), day(2003, 6, 4): pct(0, 1), day(2003, 6, 8): pct(0, 1),
        day(2003, 6, 9): pct(0, 2),
    }


def test_weekly_weather_both_rules(typed):
    day = dt.date
    code = as_dict(cancellations.weather_cancelled_pct_weekly(typed), "week_start")
    assert code == {day(1993, 12, 27): pct(0, 3), day(2003, 6, 2): pct(2, 7),
                    day(2003, 6, 9): pct(0, 2)}
    strict = as_dict(cancellations.weather_cancelled_pct_weekly(typed, "cancelled_and_code"),
                     "week_start")
    assert strict[day(2003, 6, 2)] == pct(3, 7)


def test_route_distances(typed):
    agreed = as_dict(distances.route_consensus_distance(typed), "airport_a", "airport_b")
    assert agreed == {("AAA", "BBB"): 199, ("AAA", "CCC"): 200}
    by_flight = as_dict(distances.delay_halved_pct_by_distance(typed), "distance_group")
    assert by_flight == {1: pct(1, 2), 2: pct(2, 2), 3: pct(0, 1)}
    by_route = as_dict(distances.delay_halved_pct_by_route_group(typed), "distance_group")
    assert by_route == {1: pct(1, 2), 2: pct(3, 4), None: pct(0, 1)}


def test_penalty(typed):
    day = dt.date
    got = as_dict(penalty.airport_penalty_weekly(typed), "week_start", "iata")
    assert got == {
        (day(1993, 12, 27), "AAA"): 1.0, (day(1993, 12, 27), "BBB"): 1.5,
        (day(2003, 6, 2), "AAA"): 0.0, (day(2003, 6, 2), "BBB"): 1.0,
        (day(2003, 6, 2), "CCC"): 1.5, (day(2003, 6, 9), "AAA"): 1.0,
        (day(2003, 6, 9), "DDD"): 0.5,
    }
    wider = as_dict(penalty.airport_penalty_weekly(typed, include_unobserved=True),
                    "week_start", "iata")
    assert set(wider) - set(got) == {(day(1993, 12, 27), "CCC"), (day(2003, 6, 9), "BBB")}
    yearly = as_dict(penalty.airport_penalty_yearly_mean(penalty.airport_penalty_weekly(typed)),
                     "year", "iata")
    assert yearly == {(1993, "AAA"): 1.0, (1993, "BBB"): 1.5, (2003, "AAA"): 0.5,
                      (2003, "BBB"): 1.0, (2003, "CCC"): 1.5, (2003, "DDD"): 0.5}


def test_monthly_routes_and_busiest(typed):
    monthly = routes.route_flights_monthly(typed)
    got = as_dict(monthly, "airport_a", "airport_b", "year", "month")
    assert got == {("AAA", "BBB", 1994, 1): 2, ("AAA", "CCC", 1994, 1): 1,
                   ("AAA", "BBB", 2003, 6): 2, ("AAA", "CCC", 2003, 6): 3,
                   ("AAA", "DDD", 2003, 6): 1, ("BBB", "CCC", 2003, 6): 3}
    top = routes.busiest_airports(monthly, 2003, 6, 2).collect()
    assert [(r.iata, r.n_routes) for r in top] == [("AAA", 3), ("BBB", 1)]
    sub = routes.busiest_subnetwork(monthly, 2003, 6, 2).collect()
    assert [tuple(r) for r in sub] == [("AAA", "BBB", 2003, 6, 2)]
    nodes = {r.iata for r in routes.route_nodes(monthly).collect()}
    assert nodes == {"BBB", "CCC", "DDD"}


def test_audits(raw):
    assert audits.missing_distance_count(raw).first().n_missing == 4
    assert audits.flown_without_distance(raw).count() == 3
    assert tuple(audits.distance_audit(raw).first()) == (400, 199, 4, 3, 2, 3)
    sets = as_dict(audits.route_distance_sets(raw).select("airport_a", "airport_b", "n_values"),
                   "airport_a", "airport_b")
    assert sets == {("AAA", "BBB"): 2, ("AAA", "CCC"): 1, ("AAA", "DDD"): 1, ("BBB", "CCC"): 3}
    multi = {(r.airport_a, r.airport_b) for r in audits.routes_multiple_distances(raw).collect()}
    assert multi == {("AAA", "BBB"), ("BBB", "CCC")}
    missing = {(r.airport_a, r.airport_b) for r in audits.routes_missing_distance(raw).collect()}
    assert missing == {("AAA", "BBB"), ("AAA", "DDD"), ("BBB", "CCC")}
    ext = {r.extreme: r for r in audits.distance_extremes(raw).collect()}
    assert ext["max"].distance_value == 400
    assert (ext["min"].distance_value, ext["min"].day_of_month) == (199, "1")


def test_empty_input(spark, raw):
    empty = raw.limit(0)
    assert audits.missing_distance_count(empty).first().n_missing == 0
    assert audits.distance_extremes(empty).count() == 0
    assert cancellations.cancelled_pct_daily(type_flights(empty)).count() == 0


def test_extremes_are_found_however_their_distance_is_written(raw):
    """Rows made up for the test: the largest distance with a leading zero, a blank and as it is; none at all."""
    longest = raw.where("distance = '400'")
    written = [longest.withColumn("distance", F.lit(text)).withColumn("dep_time", F.lit(time))
               for text, time in (("0400", "900"), (" 400", "901"), ("400 ", "830"))]
    rows = raw.where("distance <> '400'").unionAll(written[0]).unionAll(written[1]).unionAll(written[2])
    found = {r.extreme: r for r in audits.distance_extremes(rows).collect()}
    assert (found["max"].distance_value, found["max"].distance, found["max"].dep_time) == (400, "400 ", "830")
    assert found["min"].distance_value == 199
    assert audits.distance_extremes(raw.where("distance = 'NA'")).count() == 0


def test_values_on_which_the_two_sets_of_rules_disagree(typed):
    found = comparison.report_rules_comparison(typed).collect()
    rounded = {tuple(None if v is None else round(v, 2) if isinstance(v, float) else v for v in row) for row in found}
    assert rounded == {
        ("pwcpw", "2003-06-02", "value", 28.57, 42.86),
        ("pddhpg", "", "alternate_only", None, 0.0),
        ("pddhpg", "2", "value", 100.0, 75.0),
        ("pddhpg", "3", "default_only", 0.0, None),
        ("ppa", "1993-12-27,CCC", "alternate_only", None, 0.0),
        ("ppa", "2003-06-09,BBB", "alternate_only", None, 0.0),
    }
