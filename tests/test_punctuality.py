"""Punctuality reports over a few flights made up for the test, with values worked out by hand."""

from __future__ import annotations

import pytest

from contrail.operators import punctuality, routes
from contrail.plans import jobs
from contrail.sources.flights import RAW_COLUMNS, type_flights

HEADER = ["tail_number", "carrier", "sched_dep_time", "origin", "dest", "dep_delay", "arr_delay", "weather_delay", "nas_delay"]
ROWS = """N1,XX,800,AAA,BBB,0,20,15,5
N1,XX,800,AAA,BBB,0,20,15,5
N1,XX,1000,BBB,CCC,16,0,NA,-3
N1,YY,2400,CCC,AAA,30,14,0,20
UNKNOW,YY,1261,BBB,AAA,0,-4,NA,NA
N2,YY,700,AAA,BBB,0,12.5,NA,NA"""


@pytest.fixture(scope="module")
def raw(spark):
    date = {"year": "2004", "month": "3", "day_of_month": "2", "day_of_week": "2", "source_file": "2004.csv.bz2"}
    records = [date | dict(zip(HEADER, line.split(","), strict=True)) for line in ROWS.splitlines()]
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in records],
                                 ", ".join(f"{c} string" for c in RAW_COLUMNS))


def test_knock_on_delays_count_a_repeated_row_once(raw):
    found = {tuple(row) for row in punctuality.aircraft_knock_on_delays(raw).collect()}
    assert found == {(2004, "BBB", 1, 1, 1, 100.0), (2004, "CCC", 1, 0, 0, None)}


def test_knock_on_delays_parse_fields_once(raw):
    """A filter on parsed fields before the exchange would parse them all a second time."""
    plan = punctuality.aircraft_knock_on_delays(raw)._jdf.queryExecution().optimizedPlan().toString()
    before = plan[plan.index("RepartitionByExpression"):]
    assert "RLIKE" in before
    assert not any("RLIKE" in line for line in before.splitlines() if "Filter" in line)


def test_knock_on_delays_tell_rows_apart_by_the_place_of_a_missing_value(raw):
    out = raw.where("sched_dep_time = '1000'").selectExpr(*[{"taxi_in": "'7' AS taxi_in"}.get(c, c) for c in RAW_COLUMNS])
    moved = out.selectExpr(*[{"taxi_in": "taxi_out AS taxi_in", "taxi_out": "taxi_in AS taxi_out"}.get(c, c) for c in RAW_COLUMNS])
    found = {tuple(row)[:3] for row in punctuality.aircraft_knock_on_delays(raw.unionAll(out).unionAll(moved).unionAll(moved)).collect()}
    assert found == {(2004, "BBB", 3), (2004, "CCC", 1)}


def test_delay_causes(raw):
    (week,) = punctuality.delay_causes_weekly(type_flights(raw)).collect()
    assert (str(week.week_start), week.n_delayed, week.weather_mins, week.nas_mins) == ("2004-03-01", 3, 30, 30)
    assert week.weather_pct == 50.0


def test_periods(raw):
    found = {(row.period, row.period_value): tuple(row)[2:] for row in punctuality.punctuality_by_period(type_flights(raw)).collect()}
    assert found == {
        ("month", 3): (5, 40.0, 10.0), ("weekday", 2): (5, 40.0, 10.0),
        ("hour", 8): (2, 100.0, 20.0), ("hour", 10): (1, 0.0, 0.0), ("hour", 0): (1, 0.0, 14.0),
    }


def test_carriers_are_measured_against_their_routes(raw):
    found = {row.carrier: tuple(row)[2:] for row in punctuality.carrier_punctuality_adjusted(type_flights(raw)).collect()}
    # three flights between AAA and BBB, two of them late
    assert found["XX"] == (3, 2, pytest.approx(4 / 3), pytest.approx(1.5))
    assert found["YY"] == (2, 0, pytest.approx(2 / 3), 0.0)


def test_route_graph_reads_the_flights_once(spark, odd_dir):
    monthly = jobs.monthly_routes(spark, odd_dir)
    for built in (routes.busiest_subnetwork(monthly), routes.route_nodes(monthly)):
        assert not any("flights.parquet" in file for file in built.inputFiles())
