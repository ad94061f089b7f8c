"""Airport lateness penalty: per-flight terms, weekly scores and their summaries.

Each flight fans out into at most two terms (its destination on arrival, its
origin on departure) with ``inline`` over a two-element array, so one scan
feeds one exchange; there is no self-union and no second scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import civil_date, parse_int, week_start
from contrail.sources.flights import SQL_DATE, SQL_INT, SQL_TEXT, SQL_TRIM_CHARS, TYPED_FLIGHTS_CTE, parse_field

# A delay of at least this many minutes is late.
LATE_MINUTES = 15
# Points per late arrival (charged to the destination) and per late departure
# (charged to the origin).
ARRIVAL_WEIGHT = 0.5
DEPARTURE_WEIGHT = 1.0


def _term(delay: Column, weight: float, threshold: int, include_unobserved: bool) -> Column:
    scored = F.when(delay >= threshold, F.lit(weight)).otherwise(F.lit(0.0))
    if include_unobserved:
        return F.when(delay.isNull(), F.lit(0.0)).otherwise(scored)
    return F.when(delay.isNotNull(), scored)


def _terms(flights: DataFrame, threshold: int, arrival_weight: float,
           departure_weight: float, include_unobserved: bool,
           extra: dict[str, tuple[Column, Column]] | None = None) -> DataFrame:
    """One row per (flight, side) with ``week_start, iata, side, term`` plus extras."""
    extra = extra or {}
    arr = [F.col("dest").alias("iata"), F.lit("arr").alias("side"),
           _term(F.col("arr_delay"), arrival_weight, threshold, include_unobserved).alias("term")]
    dep = [F.col("origin").alias("iata"), F.lit("dep").alias("side"),
           _term(F.col("dep_delay"), departure_weight, threshold, include_unobserved).alias("term")]
    for name, (on_arr, on_dep) in extra.items():
        arr.append(on_arr.alias(name))
        dep.append(on_dep.alias(name))
    fanned = flights.select(
        week_start("flight_date", "day_of_week").alias("week_start"),
        F.inline(F.array(F.struct(*arr), F.struct(*dep))),
    )
    return fanned.where(F.col("week_start").isNotNull() & F.col("iata").isNotNull())


def airport_penalty_terms(flights: DataFrame, threshold: int = LATE_MINUTES,
                          arrival_weight: float = ARRIVAL_WEIGHT,
                          departure_weight: float = DEPARTURE_WEIGHT,
                          include_unobserved: bool = False) -> DataFrame:
    """Each flight's penalty terms: ``week_start, iata, side, term``.

    A missing delay gives no term unless ``include_unobserved`` is set, in
    which case it gives a 0.0 term.  Terms without an airport are dropped.
    """
    terms = _terms(flights, threshold, arrival_weight, departure_weight, include_unobserved)
    return terms.where(F.col("term").isNotNull()).select("week_start", "iata", "side", "term")


def airport_penalty_weekly(flights: DataFrame, threshold: int = LATE_MINUTES,
                           arrival_weight: float = ARRIVAL_WEIGHT,
                           departure_weight: float = DEPARTURE_WEIGHT,
                           include_unobserved: bool = False) -> DataFrame:
    """Weekly penalty score per airport: the sum of its terms, unscaled by traffic."""
    terms = airport_penalty_terms(flights, threshold, arrival_weight, departure_weight,
                                  include_unobserved)
    return terms.groupBy("week_start", "iata").agg(F.sum("term").alias("score"))


def airport_penalty_observed(flights: DataFrame) -> DataFrame:
    """Weekly penalty score of every airport with flights; null if none of its delays is known."""
    terms = _terms(flights, LATE_MINUTES, ARRIVAL_WEIGHT, DEPARTURE_WEIGHT, include_unobserved=False)
    return terms.groupBy("week_start", "iata").agg(F.sum("term").alias("score"))


def airport_penalty_yearly_mean(weekly: DataFrame) -> DataFrame:
    """Mean weekly score per airport and calendar year of the week's Monday.

    Weeks without a row for the airport are not counted as zero.
    """
    return weekly.groupBy(F.year("week_start").alias("year"), "iata").agg(
        F.avg("score").alias("mean_score")
    )


def airport_penalty_geo(yearly: DataFrame, airports: DataFrame) -> DataFrame:
    """Yearly mean penalty with the airport's name, place and coordinates.

    ``airports`` is the loaded dimension (trimmed codes).  It is small and
    fixed in size, so Spark broadcasts it; a code listed twice gives two rows
    and an unknown code keeps its row with null attributes.
    """
    dim = airports.select("iata", "name", "city", "country", "latitude", "longitude")
    return yearly.join(dim, "iata", "left").select(
        "year", "iata", "mean_score", "name", "city", "country", "latitude", "longitude"
    )


def airport_week_scorecard(flights: DataFrame, threshold: int = LATE_MINUTES,
                           arrival_weight: float = ARRIVAL_WEIGHT,
                           departure_weight: float = DEPARTURE_WEIGHT) -> DataFrame:
    """Per airport and week: score, departures, cancelled departures, score per departure.

    Departures ride along the departure term of the same fan-out, so the score
    and the traffic come out of one aggregate with no join.  ``score`` is null
    when the airport had no term that week.
    """
    extra = {
        "is_dep": (F.lit(0), F.lit(1)),
        "is_cancelled_dep": (F.lit(0), F.when(F.col("cancelled") == 1, 1).otherwise(0)),
    }
    rows = _terms(flights, threshold, arrival_weight, departure_weight, False, extra)
    # An arrival without a term contributes nothing, so it must not create a row.
    rows = rows.where(F.col("term").isNotNull() | (F.col("is_dep") == 1))
    card = rows.groupBy("week_start", "iata").agg(
        F.sum("is_dep").cast("long").alias("n_departures"),
        F.sum("is_cancelled_dep").cast("long").alias("n_cancelled_departures"),
        F.sum("term").alias("score"),
    )
    return card.withColumn(
        "score_per_departure", F.try_divide(F.col("score"), F.col("n_departures"))
    )


def airport_penalty_weekly_strict_rows(raw: DataFrame, threshold: int = LATE_MINUTES) -> DataFrame:
    """Both penalty terms of every raw flight, or the first reason why one is missing.

    The reasons are ``bad_week``, ``missing_delay`` (also for junk text) and
    ``missing_airport``.  There are two rows for every flight, so the terms of the
    penalty report can be traced back to the records they come from.
    """
    date = civil_date(parse_int("year"), parse_int("month"), parse_int("day_of_month"))
    sides = [("arr", "dest", "arr_delay", ARRIVAL_WEIGHT), ("dep", "origin", "dep_delay", DEPARTURE_WEIGHT)]
    rows = raw.select(
        "source_file", date.alias("flight_date"), parse_field("carrier").alias("carrier"),
        parse_field("flight_number").alias("flight_number"), parse_int("day_of_week").alias("day_of_week"),
        F.inline(F.array(*[
            F.struct(F.lit(side).alias("side"), parse_field(airport).alias("iata"),
                     F.col(delay).alias("delay_text"), F.lit(weight).alias("weight"))
            for side, airport, delay, weight in sides
        ])),
    ).withColumn("week_start", week_start("flight_date", "day_of_week"))
    delay = parse_int("delay_text")
    reason = (
        F.when(F.col("week_start").isNull(), "bad_week")
        .when(delay.isNull(), "missing_delay")
        .when(F.col("iata").isNull(), "missing_airport")
    )
    term = F.when(reason.isNull(), F.when(delay >= threshold, F.col("weight")).otherwise(0.0))
    return rows.select("source_file", "flight_date", "carrier", "flight_number", "side", "week_start",
                       "iata", "delay_text", term.alias("term"), reason.alias("reason"))


# ---------------------------------------------------------------------------
# Reference statements in DuckDB SQL over ``flights`` and ``airports`` views of
# the raw tables, used by the tests to check the jobs above.

_TERMS_SQL = (
    "SELECT week_start, dest AS iata, 'arr' AS side, "
    "CASE WHEN arr_delay IS NULL THEN {miss} WHEN arr_delay >= 15 THEN 0.5 ELSE 0.0 END AS term "
    "FROM tw WHERE week_start IS NOT NULL AND dest IS NOT NULL {arr_cond} "
    "UNION ALL SELECT week_start, origin AS iata, 'dep' AS side, "
    "CASE WHEN dep_delay IS NULL THEN {miss} WHEN dep_delay >= 15 THEN 1.0 ELSE 0.0 END AS term "
    "FROM tw WHERE week_start IS NOT NULL AND origin IS NOT NULL {dep_cond}"
)

AIRPORT_PENALTY_TERMS_SQL = f"WITH {TYPED_FLIGHTS_CTE} " + _TERMS_SQL.format(
    miss="NULL", arr_cond="AND arr_delay IS NOT NULL", dep_cond="AND dep_delay IS NOT NULL"
)

AIRPORT_PENALTY_WEEKLY_SQL = (
    f"SELECT week_start, iata, CAST(sum(term) AS DOUBLE) AS score FROM ({AIRPORT_PENALTY_TERMS_SQL}) "
    "GROUP BY week_start, iata"
)

AIRPORT_PENALTY_WEEKLY_WITH_UNOBSERVED_SQL = (
    f"WITH {TYPED_FLIGHTS_CTE} SELECT week_start, iata, CAST(sum(term) AS DOUBLE) AS score FROM ("
    + _TERMS_SQL.format(miss="0.0", arr_cond="", dep_cond="")
    + ") GROUP BY week_start, iata"
)

AIRPORT_PENALTY_YEARLY_MEAN_SQL = (
    "SELECT CAST(year(week_start) AS INTEGER) AS year, iata, avg(score) AS mean_score "
    f"FROM ({AIRPORT_PENALTY_WEEKLY_SQL}) GROUP BY 1, 2"
)

_AIRPORTS_SQL = (
    f"SELECT trim(iata, {SQL_TRIM_CHARS}) AS iata, name, city, country, "
    "CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude FROM airports"
)

AIRPORT_PENALTY_GEO_SQL = (
    "SELECT y.year, y.iata, y.mean_score, a.name, a.city, a.country, a.latitude, a.longitude "
    f"FROM ({AIRPORT_PENALTY_YEARLY_MEAN_SQL}) y LEFT JOIN ({_AIRPORTS_SQL}) a ON y.iata = a.iata"
)

AIRPORT_WEEK_SCORECARD_SQL = (
    f"WITH {TYPED_FLIGHTS_CTE}, "
    f"s AS ({AIRPORT_PENALTY_WEEKLY_SQL}), "
    "d AS (SELECT week_start, origin AS iata, count(*) AS n_departures, "
    "count(*) FILTER (WHERE cancelled = 1) AS n_cancelled_departures FROM tw "
    "WHERE week_start IS NOT NULL AND origin IS NOT NULL GROUP BY 1, 2) "
    "SELECT coalesce(d.week_start, s.week_start) AS week_start, coalesce(d.iata, s.iata) AS iata, "
    "coalesce(d.n_departures, 0) AS n_departures, "
    "coalesce(d.n_cancelled_departures, 0) AS n_cancelled_departures, s.score, "
    "CASE WHEN d.n_departures > 0 THEN s.score / d.n_departures END AS score_per_departure "
    "FROM d FULL OUTER JOIN s ON d.week_start = s.week_start AND d.iata = s.iata"
)

_SIDE_SQL = (
    f"SELECT source_file, {SQL_DATE.format(y=SQL_INT('year'), m=SQL_INT('month'), d=SQL_INT('day_of_month'))} AS flight_date, "
    f"{SQL_TEXT('carrier')} AS carrier, {SQL_TEXT('flight_number')} AS flight_number, {SQL_INT('day_of_week')} AS dow, "
)

AIRPORT_PENALTY_WEEKLY_STRICT_ROWS_SQL = (
    f"WITH s AS ({_SIDE_SQL} 'arr' AS side, {SQL_TEXT('dest')} AS iata, arr_delay AS delay_text, "
    f"{SQL_INT('arr_delay')} AS delay, 0.5 AS weight FROM flights UNION ALL {_SIDE_SQL} 'dep', {SQL_TEXT('origin')}, "
    f"dep_delay, {SQL_INT('dep_delay')}, 1.0 FROM flights), "
    "w AS (SELECT *, CASE WHEN dow BETWEEN 1 AND 7 THEN flight_date - (dow - 1) END AS week_start FROM s), "
    "r AS (SELECT *, CASE WHEN week_start IS NULL THEN 'bad_week' WHEN delay IS NULL THEN 'missing_delay' "
    "WHEN iata IS NULL THEN 'missing_airport' END AS reason FROM w) "
    "SELECT source_file, flight_date, carrier, flight_number, side, week_start, iata, delay_text, "
    "CAST(CASE WHEN reason IS NULL THEN CASE WHEN delay >= 15 THEN weight ELSE 0 END END AS DOUBLE) AS term, reason FROM r"
)
