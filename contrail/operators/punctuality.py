"""Who and what runs late: causes, carriers, the time of travel and aircraft turnarounds.

Flights are counted into small tables first; shares and comparisons are worked
out on those, so no report shuffles single flights but the turnarounds, which
need an aircraft's legs of a day side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import civil_date, parse_int, percent, route_ends, week_start
from contrail.operators.penalty import LATE_MINUTES
from contrail.sources.flights import SQL_INT, TYPED_FLIGHTS_CTE, row_checksum, typed_columns

# Causes of delay; ``<cause>_delay`` holds the minutes.
CAUSES = ["carrier", "weather", "nas", "security", "late_aircraft"]

# The tail number of an aircraft nobody identified.
UNKNOWN_AIRCRAFT = "UNKNOW"


def delay_causes_weekly(flights: DataFrame) -> DataFrame:
    """Minutes of delay per cause and week, and the percentage that is due to weather.

    Only minutes above zero count, and only weeks with any have a row.
    """
    minutes = {c: F.greatest(F.coalesce(f"{c}_delay", F.lit(0)), F.lit(0)).cast("long") for c in CAUSES}
    delayed = flights.select(
        week_start("flight_date", "day_of_week").alias("week_start"),
        *[m.alias(f"{c}_mins") for c, m in minutes.items()],
    )
    total = sum((F.col(f"{c}_mins") for c in CAUSES), F.lit(0))
    weekly = delayed.where(F.col("week_start").isNotNull() & (total > 0)).groupBy("week_start").agg(
        F.count(F.lit(1)).alias("n_delayed"), *[F.sum(f"{c}_mins").alias(f"{c}_mins") for c in CAUSES]
    )
    return weekly.withColumn("weather_pct", percent("weather_mins", total))


def carrier_punctuality_adjusted(flights: DataFrame, threshold: int = LATE_MINUTES) -> DataFrame:
    """Late arrivals per carrier and year beside those to expect on the routes it flies.

    The expectation is the share of late flights of all carriers on the same
    route and year; a ratio above 1 is later than usual.
    """
    a, b = route_ends("origin", "dest")
    counted = (
        flights.select("year", "carrier", a.alias("airport_a"), b.alias("airport_b"), "arr_delay")
        .where("year is not null and carrier is not null and airport_a is not null and arr_delay is not null")
        .groupBy("year", "airport_a", "airport_b", "carrier")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("arr_delay") >= threshold).alias("late"))
    )
    route = Window.partitionBy("year", "airport_a", "airport_b")
    usual = F.sum("late").over(route) / F.sum("n").over(route)
    carriers = counted.withColumn("expected", F.col("n") * usual).groupBy("year", "carrier").agg(
        F.sum("n").alias("n_flights"), F.sum("late").alias("n_late"), F.sum("expected").alias("expected_late")
    )
    return carriers.withColumn("late_ratio", F.try_divide("n_late", "expected_late"))


def punctuality_by_period(flights: DataFrame, threshold: int = LATE_MINUTES) -> DataFrame:
    """Share of late arrivals and mean arrival delay by month, weekday and scheduled hour.

    Flights are counted once by all three together, and that small table is then
    summed up three ways.
    """
    clock = parse_int("sched_dep_time")
    periods = {
        "month": F.when(F.col("month").between(1, 12), F.col("month")),
        "weekday": F.when(F.col("day_of_week").between(1, 7), F.col("day_of_week")),
        "hour": F.when(clock.between(0, 2400) & (clock % 100 < 60), F.floor(clock / 100) % 24).cast("int"),
    }
    counted = (
        flights.where(F.col("arr_delay").isNotNull())
        .groupBy(*[value.alias(name) for name, value in periods.items()])
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("arr_delay") >= threshold).alias("late"),
            F.sum("arr_delay").alias("minutes"),
        )
    )
    each = F.inline(F.array(*[F.struct(F.lit(p).alias("period"), F.col(p).alias("period_value")) for p in periods]))
    summed = counted.select(each, "n", "late", "minutes").where(F.col("period_value").isNotNull()).groupBy(
        "period", "period_value"
    ).agg(F.sum("n").alias("n_flights"), F.sum("late").alias("late"), F.sum("minutes").alias("minutes"))
    return summed.select(
        "period", "period_value", "n_flights", percent("late", "n_flights").alias("late_pct"),
        (F.col("minutes") / F.col("n_flights")).alias("mean_arr_delay"),
    )


def aircraft_knock_on_delays(raw: DataFrame, threshold: int = LATE_MINUTES) -> DataFrame:
    """Per airport and year, how often an aircraft that came in late also left late.

    An aircraft's inbound flight is its last one scheduled before on the same day;
    it counts where it ends at the airport the next one leaves from.  Rows that
    were delivered twice count once: they meet in the partition of their aircraft
    and day, where a checksum of the whole raw row tells them apart.  Rows that lack
    a value are dropped there too: a filter before it would parse every field again,
    in a step too long for Java to compile.
    """
    legs = raw.select(*typed_columns(), row_checksum().alias("row")).select(
        "tail_number", civil_date("year", "month", "day_of_month").alias("flight_date"), "year", "origin", "dest",
        "arr_delay", "dep_delay", parse_int("sched_dep_time").alias("scheduled"), "row",
    ).where(F.col("tail_number") != UNKNOWN_AIRCRAFT)
    legs = legs.repartition("tail_number", "flight_date").dropDuplicates(["tail_number", "flight_date", "row"]).dropna()
    earlier = Window.partitionBy("tail_number", "flight_date").orderBy("scheduled").rangeBetween(
        Window.unboundedPreceding, -1
    )
    latest_first = F.struct(
        (-F.col("scheduled").cast("long")).alias("scheduled"), (-F.col("arr_delay").cast("long")).alias("early"), "dest"
    )
    turned = legs.withColumn("inbound", F.min(latest_first).over(earlier)).where("inbound.dest = origin")
    late_in = F.col("inbound.early") <= -threshold
    counted = turned.groupBy("year", F.col("origin").alias("iata")).agg(
        F.count(F.lit(1)).alias("n_turnarounds"),
        F.count_if(late_in).alias("n_late_in"),
        F.count_if(late_in & (F.col("dep_delay") >= threshold)).alias("n_knock_on"),
    )
    return counted.withColumn("knock_on_pct", percent("n_knock_on", "n_late_in"))


# ---------------------------------------------------------------------------
# Reference statements in DuckDB SQL over a ``flights`` view of the raw table,
# used by the tests to check the jobs above.

_MINUTES = {c: f"coalesce(sum({c}_delay) FILTER (WHERE {c}_delay > 0), 0)" for c in CAUSES}

DELAY_CAUSES_WEEKLY_SQL = (
    f"WITH {TYPED_FLIGHTS_CTE} SELECT week_start, count(*) AS n_delayed, "
    + ", ".join(f"CAST({m} AS BIGINT) AS {c}_mins" for c, m in _MINUTES.items())
    + f", {_MINUTES['weather']} / ({' + '.join(_MINUTES.values())}) * 100.0 AS weather_pct FROM tw "
    + f"WHERE week_start IS NOT NULL AND ({' OR '.join(f'{c}_delay > 0' for c in CAUSES)}) GROUP BY 1"
)

CARRIER_PUNCTUALITY_ADJUSTED_SQL = (
    f"WITH {TYPED_FLIGHTS_CTE}, c AS (SELECT year, carrier, airport_a, airport_b, "
    "CAST(arr_delay >= 15 AS INTEGER) AS late FROM tf WHERE year IS NOT NULL AND carrier IS NOT NULL "
    "AND airport_a IS NOT NULL AND arr_delay IS NOT NULL), "
    "u AS (SELECT year, airport_a, airport_b, avg(late) AS usual FROM c GROUP BY ALL) "
    "SELECT year, carrier, count(*) AS n_flights, CAST(sum(late) AS BIGINT) AS n_late, sum(usual) AS expected_late, "
    "CASE WHEN sum(usual) > 0 THEN sum(late) / sum(usual) END AS late_ratio "
    "FROM c JOIN u USING (year, airport_a, airport_b) GROUP BY 1, 2"
)

PUNCTUALITY_BY_PERIOD_SQL = (
    f"WITH {TYPED_FLIGHTS_CTE}, c AS (SELECT *, {SQL_INT('sched_dep_time')} AS clock FROM tf WHERE arr_delay IS NOT NULL), "
    "p AS (SELECT 'month' AS period, month AS period_value, arr_delay FROM c WHERE month BETWEEN 1 AND 12 "
    "UNION ALL SELECT 'weekday', day_of_week, arr_delay FROM c WHERE day_of_week BETWEEN 1 AND 7 "
    "UNION ALL SELECT 'hour', CASE clock WHEN 2400 THEN 0 ELSE clock // 100 END, arr_delay FROM c "
    "WHERE clock BETWEEN 0 AND 2400 AND clock % 100 < 60) "
    "SELECT period, period_value, count(*) AS n_flights, "
    "count(*) FILTER (WHERE arr_delay >= 15) / count(*) * 100.0 AS late_pct, avg(arr_delay) AS mean_arr_delay "
    "FROM p GROUP BY 1, 2"
)

AIRCRAFT_KNOCK_ON_DELAYS_SQL = (
    f"WITH {TYPED_FLIGHTS_CTE.replace('FROM flights)', 'FROM (SELECT DISTINCT * FROM flights))')}, "
    f"legs AS (SELECT *, {SQL_INT('sched_dep_time')} AS clock, row_number() OVER () AS leg FROM tf "
    "WHERE flight_date IS NOT NULL AND arr_delay IS NOT NULL AND dep_delay IS NOT NULL AND origin IS NOT NULL "
    "AND dest IS NOT NULL AND tail_number <> 'UNKNOW'), "
    "pairs AS (SELECT o.year, o.origin AS iata, o.dep_delay, i.dest, i.arr_delay FROM legs o JOIN legs i "
    "ON o.tail_number = i.tail_number AND o.flight_date = i.flight_date AND i.clock < o.clock "
    "QUALIFY row_number() OVER (PARTITION BY o.leg ORDER BY i.clock DESC, i.arr_delay DESC, i.dest) = 1) "
    "SELECT year, iata, count(*) AS n_turnarounds, count(*) FILTER (WHERE arr_delay >= 15) AS n_late_in, "
    "count(*) FILTER (WHERE arr_delay >= 15 AND dep_delay >= 15) AS n_knock_on, "
    "CASE WHEN n_late_in > 0 THEN n_knock_on / n_late_in * 100.0 END AS knock_on_pct "
    "FROM pairs WHERE dest = iata GROUP BY 1, 2"
)
