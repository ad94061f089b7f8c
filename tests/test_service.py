"""Service reports over a few made-up flights, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from contrail.operators import routes, service
from contrail.sources.flights import RAW_COLUMNS, type_flights

HEADER = ["year", "month", "day_of_month", "carrier", "sched_dep_time", "sched_arr_time", "arr_delay", "dep_delay", "origin", "dest",
          "cancelled", "cancellation_code"]
# AAA to BBB arrives at 23:50 or after midnight; BBB to CCC leaves next morning; a flight back doesn't connect.
ROWS = """2001,12,31,X,2200,2350,40,0,AAA,BBB,0,
2001,12,31,X,2300,20,0,0,AAA,BBB,0,
2002,1,1,X,100,300,0,5,BBB,CCC,0,
2002,1,1,X,100,300,0,5,BBB,CCC,0,
2002,1,1,Y,110,310,NA,NA,BBB,DDD,1,B
2002,1,1,Y,115,315,0,0,BBB,AAA,0,
2002,1,1,Y,500,600,NA,NA,BBB,CCC,1,A
2002,1,2,Y,500,600,NA,NA,BBB,CCC,1,B
2002,1,2,Y,700,600,NA,NA,CCC,BBB,1,b
2002,4,2,Y,2400,600,0,0,CCC,BBB,0,"""


@pytest.fixture(scope="module")
def raw(spark):
    records = []
    for line in ROWS.splitlines():
        values = {name: value or None for name, value in zip(HEADER, line.split(","))}
        records.append(tuple(values.get(c) for c in RAW_COLUMNS[:-1]) + (f"{values['year']}.csv.bz2",))
    return spark.createDataFrame(records, ", ".join(f"{c} string" for c in RAW_COLUMNS))


def test_missed_connections(raw):
    """23:50 to 1:00 leaves 35 minutes, 0:20 to 1:00 leaves 45; the other leg from there is cancelled."""
    found = service.missed_connections(raw).collect()
    assert [tuple(r)[:4] for r in found] == [(2002, "BBB", 4, 2)]


def test_disruptions(raw):
    found = sorted(tuple(r) for r in service.airport_disruptions(raw).collect())
    first, second = dt.date(2002, 1, 1), dt.date(2002, 1, 2)
    assert found == [("BBB", first, second, 2, 6, 4, 2, 4 / 6 * 100.0), ("CCC", second, second, 1, 2, 2, 1, 100.0)]


def test_route_spans(raw):
    spans = service.route_service_spans(routes.route_flights_monthly(type_flights(raw))).where("airport_a <> 'BBB' OR airport_b <> 'DDD'")
    assert sorted(tuple(r) for r in spans.collect()) == [
        ("AAA", "BBB", 2001, 12, 2002, 1, 2, 3, None, False),
        ("BBB", "CCC", 2002, 1, 2002, 1, 1, 5, None, False),
        ("BBB", "CCC", 2002, 4, 2002, 4, 1, 1, 2, True),
    ]


def test_summary_levels(raw):
    levels = {tuple(r)[:4]: tuple(r)[4:] for r in service.flight_summary_levels(type_flights(raw)).collect()}
    assert levels[None, None, None, None] == (10, 4, 1, 0.0, 3)
    assert levels[2001, None, "X", None] == (2, 0, 1, 20.0, 1)
    assert levels[2002, 1, None, "CCC"] == (1, 1, 0, None, 1)
    assert (None, 1, None, None) not in levels


def test_summary_levels_sum_counts_not_flights(raw):
    """Only flights counted by delay, and routes listed once, are repeated for every level."""
    flights = type_flights(raw)
    summary = service.flight_summary_levels(flights.unionAll(flights))
    plan = summary._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate") > plan.rindex("Expand")
    total = summary.where("coalesce(year, month) IS NULL AND carrier IS NULL AND iata IS NULL").first()
    assert tuple(total)[4:] == (20, 8, 2, 0.0, 3)


def test_repeated_rows_meet_before_fields_are_parsed(raw, monkeypatch):
    """Reading, parsing and comparing rows in one step is too long for Java to compile."""
    written, write = [], service.materialize
    monkeypatch.setattr(service, "materialize", lambda rows, name: written.append(rows) or write(rows, name))
    assert service.missed_connections(raw.unionAll(raw)).first()["n_connections"] == 4
    plan = written[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan
    assert "RLIKE" not in plan.split("\n+- ", 1)[1]


def test_rows_differ_by_the_place_of_a_missing_value(raw):
    """A value moved from one field to the next makes another record; one delivered twice does not."""
    moved = raw.where("dest = 'DDD'").selectExpr(*[{"taxi_in": "'7' AS taxi_in"}.get(c, c) for c in RAW_COLUMNS])
    again = moved.selectExpr(*[{"taxi_in": "taxi_out AS taxi_in", "taxi_out": "taxi_in AS taxi_out"}.get(c, c) for c in RAW_COLUMNS])
    found = service.missed_connections(raw.unionAll(moved).unionAll(again).unionAll(again)).first()
    assert tuple(found)[2:4] == (8, 6)


def test_repeated_rows_travel_with_a_short_checksum(raw, monkeypatch):
    written, write = [], service.materialize
    monkeypatch.setattr(service, "materialize", lambda rows, name: written.append(rows) or write(rows, name))
    service.missed_connections(raw)
    plan = written[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64" in plan and "md5" not in plan
