"""Cancellation reports: daily share cancelled, weekly weather share, and their views.

Each report is one grouped aggregate over typed flights.  Spark computes a
partial aggregate in every scan task and shuffles only one small row per key
and task, so a hub airport or a busy day cannot overload one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import percent, route_ends, week_start
from contrail.operators.keys import WEATHER_CODE
from contrail.sources.flights import TYPED_FLIGHTS_CTE


def cancelled_counts_daily(flights: DataFrame) -> DataFrame:
    """Each day's cancelled flights (``n_cancelled``) and flights (``n_flights``).

    Counts rows with a real date and a cancelled flag of 0 or 1; repeated rows
    count every time.
    """
    counted = flights.where(F.col("flight_date").isNotNull() & F.col("cancelled").isin(0, 1))
    return counted.groupBy("flight_date").agg(F.sum("cancelled").alias("n_cancelled"), F.count(F.lit(1)).alias("n_flights"))


def cancelled_pct_daily(flights: DataFrame) -> DataFrame:
    """Percentage of flights cancelled on each day, from :func:`cancelled_counts_daily`."""
    return cancelled_counts_daily(flights).select("flight_date", percent("n_cancelled", "n_flights").alias("cancelled_pct"))


def _is_weather(rule: str) -> Column:
    code = F.col("cancellation_code")
    if rule == "code":
        weather = code == F.lit(WEATHER_CODE)
    elif rule == "cancelled_and_code":
        weather = (F.upper(code) == F.lit(WEATHER_CODE)) & (F.col("cancelled") == 1)
    else:
        raise ValueError(f"unknown weather rule {rule!r}")
    return F.coalesce(weather, F.lit(False))


def weather_cancelled_counts_by_rule(flights: DataFrame, **rules: str) -> DataFrame:
    """Flights of each week (``n_flights``) and, per named rule, its weather cancellations under that name.

    The rule ``"code"`` counts rows whose code is exactly upper-case ``B``, whatever
    the cancelled flag says.  ``"cancelled_and_code"`` counts a ``B`` or
    ``b`` code only on a flight marked cancelled.  The denominator is every
    row of the week.
    """
    weeks = flights.select(
        week_start("flight_date", "day_of_week").alias("week_start"),
        *(_is_weather(rule).alias(name) for name, rule in rules.items()),
    ).where(F.col("week_start").isNotNull())
    return weeks.groupBy("week_start").agg(*(F.count_if(name).alias(name) for name in rules), F.count(F.lit(1)).alias("n_flights"))


def weather_cancelled_counts_weekly(flights: DataFrame, rule: str = "code") -> DataFrame:
    """Weekly weather cancellations (``n_weather``) by one rule, and flights (``n_flights``)."""
    return weather_cancelled_counts_by_rule(flights, n_weather=rule)


def weather_cancelled_pct_weekly(flights: DataFrame, rule: str = "code") -> DataFrame:
    """Weekly weather cancellations as a percentage of all flights of the week.

    The rules are those of ``weather_cancelled_counts_by_rule``.
    """
    return weather_cancelled_counts_weekly(flights, rule).select(
        "week_start", percent("n_weather", "n_flights").alias("weather_cancelled_pct")
    )


def weather_cancelled_pct_weekly_since(flights: DataFrame, first_year: int = 2003,
                                       rule: str = "code") -> DataFrame:
    """Weekly weather percentages from ``first_year`` on, filtered after aggregating."""
    weekly = weather_cancelled_pct_weekly(flights, rule)
    return weekly.where(F.col("week_start") >= F.make_date(F.lit(first_year), F.lit(1), F.lit(1)))


def cancelled_pct_daily_preview(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest days of the daily report, in date order (a distributed top-n)."""
    return daily.orderBy("flight_date").limit(n)


def distinct_flight_years(daily: DataFrame) -> DataFrame:
    """The calendar years present in the daily report."""
    return daily.select(F.year("flight_date").alias("year")).distinct()


def cancelled_pct_monthly_distribution(daily: DataFrame) -> DataFrame:
    """Box-plot statistics of the daily cancellation percentage within each month.

    Quartiles interpolate linearly between order statistics.  A month holds at
    most 31 daily values, so the exact ``percentile`` aggregate stays small.
    Fences lie 1.5 inter-quartile ranges beyond the quartiles.
    """
    quartiles = F.percentile("cancelled_pct", [0.25, 0.5, 0.75])
    stats = (
        daily.groupBy(
            F.year("flight_date").alias("year"), F.month("flight_date").alias("month")
        )
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.min("cancelled_pct").alias("min_pct"),
            quartiles.alias("q"),
            F.max("cancelled_pct").alias("max_pct"),
        )
    )
    q1, med, q3 = F.col("q")[0], F.col("q")[1], F.col("q")[2]
    return stats.select(
        "year", "month", "n_days", "min_pct",
        q1.alias("q1"), med.alias("median"), q3.alias("q3"), "max_pct",
        (q1 - F.lit(1.5) * (q3 - q1)).alias("lower_fence"),
        (q3 + F.lit(1.5) * (q3 - q1)).alias("upper_fence"),
    )


def year_overview(flights: DataFrame) -> DataFrame:
    """One line per year: flights, cancellations, weather cancellations, routes.

    A route is the unordered pair of trimmed codes.  ``n_routes`` is an exact
    distinct count, which Spark plans as a two-level aggregate.
    """
    dated = flights.where(F.col("flight_date").isNotNull())
    a, b = route_ends("origin", "dest")
    return dated.groupBy(F.year("flight_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
        percent(
            F.count_if(F.col("cancelled") == 1), F.count_if(F.col("cancelled").isin(0, 1))
        ).alias("cancelled_pct"),
        F.count_if(F.col("cancellation_code") == F.lit(WEATHER_CODE)).alias("n_weather"),
        F.count_distinct(a, b).alias("n_routes"),
    )


# ---------------------------------------------------------------------------
# Reference statements in DuckDB SQL over a ``flights`` view of raw records,
# used by the tests to check the jobs above.

_PCT = "CAST({n} AS DOUBLE) / {d} * CAST(100.0 AS DOUBLE)"

CANCELLED_PCT_DAILY_SQL = (
    f"WITH {TYPED_FLIGHTS_CTE} SELECT flight_date, "
    + _PCT.format(n="sum(cancelled)", d="count(*)")
    + " AS cancelled_pct FROM tf WHERE flight_date IS NOT NULL AND cancelled IN (0, 1) "
    "GROUP BY flight_date"
)

WEATHER_CANCELLED_PCT_WEEKLY_SQL = (
    f"WITH {TYPED_FLIGHTS_CTE} SELECT week_start, "
    + _PCT.format(n="count(*) FILTER (WHERE cancellation_code = 'B')", d="count(*)")
    + " AS weather_cancelled_pct FROM tw WHERE week_start IS NOT NULL GROUP BY week_start"
)

WEATHER_CANCELLED_PCT_WEEKLY_STRICT_SQL = (
    f"WITH {TYPED_FLIGHTS_CTE} SELECT week_start, "
    + _PCT.format(
        n="count(*) FILTER (WHERE upper(cancellation_code) = 'B' AND cancelled = 1)", d="count(*)"
    )
    + " AS weather_cancelled_pct FROM tw WHERE week_start IS NOT NULL GROUP BY week_start"
)

WEATHER_CANCELLED_PCT_WEEKLY_SINCE_SQL = (
    f"SELECT * FROM ({WEATHER_CANCELLED_PCT_WEEKLY_SQL}) WHERE week_start >= DATE '2003-01-01'"
)

CANCELLED_PCT_DAILY_PREVIEW_SQL = (
    f"SELECT * FROM ({CANCELLED_PCT_DAILY_SQL}) ORDER BY flight_date LIMIT 10"
)

DISTINCT_FLIGHT_YEARS_SQL = (
    f"SELECT DISTINCT CAST(year(flight_date) AS INTEGER) AS year FROM ({CANCELLED_PCT_DAILY_SQL})"
)

CANCELLED_PCT_MONTHLY_DISTRIBUTION_SQL = (
    "SELECT year, month, n_days, min_pct, q1, median, q3, max_pct, "
    "q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM ("
    "SELECT CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month, "
    "count(*) AS n_days, min(cancelled_pct) AS min_pct, "
    "quantile_cont(cancelled_pct, 0.25) AS q1, quantile_cont(cancelled_pct, 0.5) AS median, "
    "quantile_cont(cancelled_pct, 0.75) AS q3, max(cancelled_pct) AS max_pct "
    f"FROM ({CANCELLED_PCT_DAILY_SQL}) GROUP BY 1, 2)"
)

YEAR_OVERVIEW_SQL = (
    f"WITH {TYPED_FLIGHTS_CTE} SELECT CAST(year(flight_date) AS INTEGER) AS year, "
    "count(*) AS n_flights, count(*) FILTER (WHERE cancelled = 1) AS n_cancelled, "
    "CASE WHEN count(*) FILTER (WHERE cancelled IN (0, 1)) > 0 THEN "
    + _PCT.format(n="count(*) FILTER (WHERE cancelled = 1)",
                  d="count(*) FILTER (WHERE cancelled IN (0, 1))")
    + " END AS cancelled_pct, "
    "count(*) FILTER (WHERE cancellation_code = 'B') AS n_weather, "
    "count(DISTINCT (airport_a, airport_b)) FILTER (WHERE airport_a IS NOT NULL) AS n_routes "
    "FROM tf WHERE flight_date IS NOT NULL GROUP BY 1"
)
