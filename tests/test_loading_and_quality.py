"""Loading, quality checks and combined reports over flights made up for the test, with values worked out by hand.

The rows hold an impossible date, a wrong weekday, padded and junk numbers, a
missing airport, a repeated row and a flight filed in the next year's file.
"""

from __future__ import annotations

import datetime as dt

import pytest

from contrail.operators import cancellations, distances, penalty
from contrail.sources import flights, lines

HEADER = ["year", "month", "day_of_month", "day_of_week", "arr_delay", "dep_delay", "origin", "dest",
          "distance", "cancelled", "cancellation_code", "source_file"]
#: 2004-03-01 was a Monday.
ROWS = """2004,3,1,1,20,40,AAA,BBB,300,0,,2004
2004,3,1,1,20,40,AAA,BBB,300,0,,2004
2004,3,2,2, 14 ,15, BBB,AAA,300,0,b,2004
2004,3,3,5,NA,NA,BBB,AAA,NA,1,B,2004
2004,2,31,2,5,5,AAA,BBB,300,0,,2004
2004,12,31,5,12.5,0,AAA,CCC,-7,0,,2005
2004,12,31,5,-3,NA,,CCC,90,NA,,2004"""


@pytest.fixture(scope="module")
def raw(spark):
    records = []
    for line in ROWS.splitlines():
        values = {name: value or None for name, value in zip(HEADER, line.split(","), strict=True)}
        values["source_file"] += ".csv.bz2"
        records.append(tuple(values.get(c) for c in flights.RAW_COLUMNS))
    return spark.createDataFrame(records, ", ".join(f"{c} string" for c in flights.RAW_COLUMNS))


def test_load_keeps_rows_with_a_real_date(raw):
    found = flights.load_flights(raw).select("flight_date", "arr_delay", "dep_delay", "origin", "distance", "cancelled").collect()
    first, last = dt.date(2004, 3, 1), dt.date(2004, 12, 31)
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (first, 20, 40, "AAA", 300, 0),
        (first, 20, 40, "AAA", 300, 0),
        (dt.date(2004, 3, 2), 14, 15, "BBB", 300, 0),
        (dt.date(2004, 3, 3), None, None, "BBB", None, 1),
        (last, None, 0, "AAA", -7, 0),
        (last, -3, None, None, 90, None),
    ]))


def test_year_overview(raw):
    (year,) = cancellations.year_overview(flights.type_flights(raw)).collect()
    assert year.asDict() == {
        "year": 2004, "n_flights": 6, "n_cancelled": 1, "cancelled_pct": 20.0, "n_weather": 1, "n_routes": 2,
    }


def test_airport_week_scorecard(raw):
    found = {tuple(row)[:2]: tuple(row)[2:] for row in penalty.airport_week_scorecard(flights.type_flights(raw)).collect()}
    # the cancelled flight of 3 March claims to be a Friday, so its week starts on 28 February
    march, claimed, december = dt.date(2004, 3, 1), dt.date(2004, 2, 28), dt.date(2004, 12, 27)
    assert found == {
        (march, "AAA"): (2, 0, 2.0, 1.0),
        (march, "BBB"): (1, 0, 2.0, 2.0),
        (claimed, "BBB"): (1, 1, None, None),
        (december, "AAA"): (1, 0, 0.0, 0.0),
        (december, "CCC"): (0, 0, 0.0, None),
    }


def test_route_month_profile(raw):
    found = {tuple(row)[:4]: tuple(row)[4:] for row in distances.route_month_profile(flights.type_flights(raw)).collect()}
    assert found == {
        ("AAA", "BBB", 2004, 3): (4, 1, 300, pytest.approx(200 / 3)),
        ("AAA", "BBB", 2004, 2): (1, 0, 300, 0.0),
        ("AAA", "CCC", 2004, 12): (1, 0, None, None),
    }


def test_lines_are_parsed_by_position(spark):
    fields = ["2004", "3", "1", "1", "905", "900", "NA", "1000", "XX", "17", "N1", "NA", "60", "NA", "\t15", "1e2", "AAA ", "BBB"]
    texts = ["Year,Month,DayofMonth", ",".join(fields) + "\r", " \t\r", ",".join([*fields, *["7"] * 20]), "2004,2,31", "Year,Month"]
    table = spark.createDataFrame([(k, "2004_1.csv", k + 1, text) for k, text in enumerate(texts)],
                                  "line_id long, file_name string, line_no long, line string")
    found = lines.parse_flight_lines(table).orderBy("line_no").collect()
    assert [row.line_no for row in found] == [2, 4, 5]
    short, long, bare = found
    assert (short.dep_time, short.arr_time, short.arr_delay, short.dep_delay) == ("905", None, 15, None)
    assert (short.origin, short.dest, short.distance) == ("AAA", "BBB", None)
    assert (long.distance, long.cancellation_code, long.late_aircraft_delay) == (7, "7", 7)
    assert (bare.day_of_month, bare.day_of_week, bare.origin) == (31, None, None)


def test_whole_rows_are_parsed_by_compiled_code(spark, tmp_path, capsys):
    """Java leaves methods of more than 8000 bytes uncompiled."""
    spark.createDataFrame([("1",) * 30], ", ".join(f"{name} string" for name in flights.RAW_COLUMNS)).write.parquet(f"{tmp_path}/raw")
    flights.load_flights(flights.read_flight_table(spark, f"{tmp_path}/raw")).explain("codegen")
    sizes = [int(part.split(";")[0]) for part in capsys.readouterr().out.split("maxMethodCodeSize:")[1:]]
    assert sizes and max(sizes) < 8000
