"""How well the network served its passengers: disrupted days, missed connections, route spans, summary levels."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import civil_date, clean_text, parse_int, percent, route_ends
from contrail.operators.keys import WEATHER_CODE
from contrail.operators.penalty import LATE_MINUTES
from contrail.operators.routes import ROUTE_FLIGHTS_MONTHLY_SQL
from contrail.session import materialize
from contrail.sources.flights import SQL_INT, TYPED_FLIGHTS_CTE, row_checksum

# An airport's day is disrupted from so many cancelled flights and such a percentage on.
DISRUPTED_FLIGHTS, DISRUPTED_PCT = 2, 20
# Minutes between two flights that are sold as a connection, and the least needed to change.
CONNECTION_MINUTES, CHANGE_MINUTES = (30, 180), 30
DAY_MINUTES = 1440


def _delivered_once(raw: DataFrame, texts: list[str], numbers: list[str]) -> DataFrame:
    """The given fields of flights with a real ``flight_date``, each raw row counting once.

    Repeated rows meet by a checksum of the whole row, so only the fields a report
    needs are shuffled.  They are parsed after that and written, as one step that did
    it all would be too long for Java to compile.
    """
    once = raw.select("year", "month", "day_of_month", *texts, *numbers, row_checksum().alias("row")).distinct()
    date = civil_date(parse_int("year"), parse_int("month"), parse_int("day_of_month")).alias("flight_date")
    fields = [*[clean_text(name).alias(name) for name in texts], *[parse_int(name).alias(name) for name in numbers]]
    return materialize(once.select(date, *fields), "delivered-once").where("flight_date IS NOT NULL")


def airport_disruptions(raw: DataFrame) -> DataFrame:
    """Runs of consecutive days on which an airport had many cancellations.

    A flight counts at both its airports.  Flights are first counted per airport
    and day, so the runs are found in a table that grows with the calendar only.
    """
    flights = _delivered_once(raw, ["origin", "dest", "cancellation_code"], ["cancelled"]).where(F.col("cancelled").isin(0, 1))
    cancelled = F.col("cancelled") == 1
    weather = cancelled & F.coalesce(F.col("cancellation_code") == WEATHER_CODE, F.lit(False))
    ends = F.explode(F.array_distinct(F.array_compact(F.array("origin", "dest"))))
    daily = flights.select(ends.alias("iata"), "flight_date", cancelled.alias("cancelled"), weather.alias("weather"))
    daily = daily.groupBy("iata", "flight_date").agg(
        F.count("*").alias("n"), F.count_if("cancelled").alias("cancelled"), F.count_if("weather").alias("weather"))
    disrupted = daily.where((F.col("cancelled") >= DISRUPTED_FLIGHTS) & (F.col("cancelled") * 100 >= F.col("n") * DISRUPTED_PCT))
    place = F.row_number().over(Window.partitionBy("iata").orderBy("flight_date"))
    runs = disrupted.withColumn("run", F.date_sub("flight_date", place)).groupBy("iata", "run").agg(
        F.min("flight_date").alias("first_date"), F.max("flight_date").alias("last_date"),
        F.count("*").cast("int").alias("n_days"), F.sum("n").alias("n_flights"),
        F.sum("cancelled").alias("n_cancelled"), F.sum("weather").alias("n_weather"),
    )
    return runs.drop("run").withColumn("cancelled_pct", percent("n_cancelled", "n_flights"))


def _minute_of_day(clock: str) -> Column:
    """Minutes after midnight of an integer time ``hmm`` or ``hhmm``; 2400 ends the day."""
    time = F.col(clock)
    return F.when(time.between(0, 2400) & (time % 100 < 60), F.floor(time / 100) * 60 + time % 100)


def missed_connections(raw: DataFrame) -> DataFrame:
    """Per airport and year, the planned connections and those that fail.

    Flights in and out of an airport meet by spans of time as long as the longest
    wait differs from the shortest: each arrival looks into the two spans its
    connections can leave in.  A busy airport is thereby dealt out over all its days.
    """
    shortest, longest = CONNECTION_MINUTES
    span = longest - shortest
    leaves, arrives = _minute_of_day("sched_dep_time"), _minute_of_day("sched_arr_time")
    overnight = F.when(F.col("sched_arr_time") < F.col("sched_dep_time"), DAY_MINUTES).otherwise(0)
    gone = F.coalesce(F.col("cancelled") == 1, F.lit(False))
    numbers = ["arr_delay", "dep_delay", "cancelled", "sched_dep_time", "sched_arr_time"]
    legs = _delivered_once(raw, ["origin", "dest"], numbers).select(
        "flight_date", "origin", "dest", "arr_delay", "dep_delay", gone.alias("gone"), leaves.alias("leaves"), (arrives + overnight).alias("arrives"),
    ).where("origin IS NOT NULL AND dest IS NOT NULL AND leaves IS NOT NULL AND arrives IS NOT NULL")
    legs = legs.where("gone OR (arr_delay IS NOT NULL AND dep_delay IS NOT NULL)")
    midnight = F.unix_date("flight_date").cast("long") * DAY_MINUTES
    inbound = legs.select(
        F.col("dest").alias("iata"), F.col("origin").alias("came_from"), (midnight + F.col("arrives")).alias("arrival"),
        F.col("arr_delay").alias("late_in"), F.col("gone").alias("in_gone"),
    )
    first = F.floor((F.col("arrival") + shortest) / span)
    inbound = inbound.withColumn("span", F.explode(F.array(first, first + 1)))
    outbound = legs.select(
        F.col("origin").alias("iata"), F.col("dest").alias("goes_to"), (midnight + F.col("leaves")).alias("departure"),
        F.col("dep_delay").alias("late_out"), F.col("gone").alias("out_gone"), F.year("flight_date").alias("year"),
    ).withColumn("span", F.floor(F.col("departure") / span))
    wait = F.col("departure") - F.col("arrival")
    pairs = inbound.join(outbound, ["iata", "span"]).where(wait.between(shortest, longest) & (F.col("goes_to") != F.col("came_from")))
    missed = F.col("in_gone") | F.col("out_gone") | (wait + F.col("late_out") - F.col("late_in") < CHANGE_MINUTES)
    return pairs.groupBy("year", "iata").agg(F.count("*").alias("n_connections"), F.count_if(missed).alias("n_missed")).withColumn(
        "missed_pct", percent("n_missed", "n_connections"))


def route_service_spans(monthly: DataFrame) -> DataFrame:
    """Each route's unbroken spans of months with flights, from the monthly route counts."""
    month = F.col("year") * 12 + F.col("month") - 1
    months = materialize(monthly.where(F.col("month").between(1, 12)).withColumn("at", month), "route-months")
    latest = months.agg(F.max("at")).first()[0]
    route = Window.partitionBy("airport_a", "airport_b")
    spans = (
        months.withColumn("span", F.col("at") - F.row_number().over(route.orderBy("at")))
        .groupBy("airport_a", "airport_b", "span")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.sum("n_flights").alias("n_flights"))
    )
    spans = spans.withColumn("months_paused", F.col("first") - F.lag("last").over(route.orderBy("first")) - 1)
    parts = [part.cast("int").alias(f"{end}_{name}") for end in ("first", "last")
             for name, part in (("year", F.floor(F.col(end) / 12)), ("month", F.col(end) % 12 + 1))]
    return spans.select(
        "airport_a", "airport_b", *parts, (F.col("last") - F.col("first") + 1).alias("n_months"), "n_flights",
        "months_paused", (F.col("last") == F.lit(latest)).alias("is_open"),
    )


def flight_summary_levels(flights: DataFrame, threshold: int = LATE_MINUTES) -> DataFrame:
    """Traffic, cancellations and delays by period, carrier and departure airport, with totals at every level.

    A null in year, month, carrier or iata means a total over it; flights without a
    value are left out of the levels that use it.  Flights are first counted by delay
    and routes listed once, so that only these counts are summed at every level.
    """
    a, b = route_ends("origin", "dest")
    keys, counts = ["year", "month", "carrier", "iata"], ["n_flights", "n_cancelled"]
    rows = flights.select("year", "month", "carrier", F.col("origin").alias("iata"), "cancelled", "arr_delay", a.alias("a"), b.alias("b"))
    delays = rows.groupBy(*keys, "arr_delay").agg(
        F.count("*").alias("n_flights"), F.count_if(F.col("cancelled") == 1).alias("n_cancelled"))
    routes = rows.where("a IS NOT NULL").select(*keys, "a", "b").distinct()
    values = delays.withColumns({"a": F.lit(None).cast("string"), "b": F.lit(None).cast("string")}).unionByName(
        routes.withColumns({"arr_delay": F.lit(None).cast("int"), **{name: F.lit(0).cast("long") for name in counts}}))
    levels = [[*period, *carrier, *airport, "arr_delay", "a", "b"] for period, carrier, airport in
              product(([], ["year"], ["year", "month"]), ([], ["carrier"]), ([], ["iata"]))]
    level = [*keys, *[f"all_{name}" for name in keys]]
    values = values.groupingSets([[F.col(name) for name in names] for names in levels], *keys, "arr_delay", "a", "b").agg(
        *[F.sum(name).alias(name) for name in counts], *[F.grouping(name).alias(f"all_{name}") for name in keys])
    for name in keys:
        values = values.where((F.col(f"all_{name}") == 1) | F.col(name).isNotNull())
    return values.repartition(*level).groupBy(*level).agg(
        *[F.sum(name).alias(name) for name in counts],
        F.coalesce(F.sum(F.when(F.col("arr_delay") >= threshold, F.col("n_flights"))), F.lit(0)).alias("n_late"),
        F.percentile("arr_delay", 0.5, F.col("n_flights")).alias("median_arr_delay"),
        F.count("a").alias("n_routes"),
    ).drop(*level[len(keys):])


# ---------------------------------------------------------------------------
# Reference statements in DuckDB SQL over a ``flights`` view of the raw table.

_ONCE = TYPED_FLIGHTS_CTE.replace("FROM flights)", "FROM (SELECT DISTINCT * FROM flights))")

AIRPORT_DISRUPTIONS_SQL = (
    f"WITH {_ONCE}, c AS (SELECT *, row_number() OVER () AS id FROM tf WHERE flight_date IS NOT NULL AND cancelled IN (0, 1)), "
    "e AS (SELECT id, origin AS iata FROM c UNION SELECT id, dest FROM c), "
    "d AS (SELECT iata, flight_date, count(*) AS n, sum(cancelled) AS x, "
    "count(*) FILTER (WHERE cancelled = 1 AND cancellation_code = 'B') AS w FROM e JOIN c USING (id) WHERE iata IS NOT NULL GROUP BY 1, 2), "
    "r AS (SELECT *, flight_date - CAST(row_number() OVER (PARTITION BY iata ORDER BY flight_date) AS INTEGER) AS run "
    "FROM d WHERE x >= 2 AND x >= 0.2 * n) "
    "SELECT iata, min(flight_date) AS first_date, max(flight_date) AS last_date, CAST(count(*) AS INTEGER) AS n_days, "
    "CAST(sum(n) AS BIGINT) AS n_flights, CAST(sum(x) AS BIGINT) AS n_cancelled, CAST(sum(w) AS BIGINT) AS n_weather, "
    "sum(x) / sum(n) * 100.0 AS cancelled_pct FROM r GROUP BY iata, run"
)

_CLOCK = "CASE WHEN {0} BETWEEN 0 AND 2400 AND {0} % 100 < 60 THEN {0} // 100 * 60 + {0} % 100 END"

MISSED_CONNECTIONS_SQL = (
    f"WITH {_ONCE}, t AS (SELECT *, {SQL_INT('sched_dep_time')} AS d, {SQL_INT('sched_arr_time')} AS a FROM tf), "
    f"legs AS (SELECT *, coalesce(cancelled = 1, false) AS gone, (flight_date - DATE '1970-01-01') * 1440 + {_CLOCK.format('d')} AS leaves, "
    f"(flight_date - DATE '1970-01-01') * 1440 + {_CLOCK.format('a')} + CASE WHEN a < d THEN 1440 ELSE 0 END AS arrives FROM t "
    f"WHERE flight_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL AND ({_CLOCK.format('d')}) + ({_CLOCK.format('a')}) IS NOT NULL "
    "AND (cancelled = 1 OR (arr_delay IS NOT NULL AND dep_delay IS NOT NULL))) "
    "SELECT o.year, o.origin AS iata, count(*) AS n_connections, count(*) FILTER (WHERE i.gone OR o.gone "
    "OR o.leaves + o.dep_delay - i.arrives - i.arr_delay < 30) AS n_missed, n_missed / n_connections * 100.0 AS missed_pct "
    "FROM legs i JOIN legs o ON i.dest = o.origin AND o.dest <> i.origin AND o.leaves - i.arrives BETWEEN 30 AND 180 GROUP BY 1, 2"
)

ROUTE_SERVICE_SPANS_SQL = (
    f"WITH m AS (SELECT *, year * 12 + month - 1 AS k FROM ({ROUTE_FLIGHTS_MONTHLY_SQL}) WHERE month BETWEEN 1 AND 12), "
    "g AS (SELECT *, k - row_number() OVER (PARTITION BY airport_a, airport_b ORDER BY k) AS span FROM m), "
    "s AS (SELECT airport_a, airport_b, min(k) AS lo, max(k) AS hi, CAST(sum(n_flights) AS BIGINT) AS n FROM g GROUP BY 1, 2, span) "
    "SELECT airport_a, airport_b, lo // 12 AS first_year, lo % 12 + 1 AS first_month, hi // 12 AS last_year, hi % 12 + 1 AS last_month, "
    "hi - lo + 1 AS n_months, n AS n_flights, lo - lag(hi) OVER (PARTITION BY airport_a, airport_b ORDER BY lo) - 1 AS months_paused, "
    "hi = (SELECT max(k) FROM m) AS is_open FROM s"
)

_LEVELS = ", ".join(
    "(" + ", ".join(part for part in parts if part) + ")" for parts in product(("", "year", "year, month"), ("", "carrier"), ("", "iata"))
)

FLIGHT_SUMMARY_LEVELS_SQL = (
    f"WITH {TYPED_FLIGHTS_CTE}, f AS (SELECT *, origin AS iata FROM tf), "
    "s AS (SELECT year, month, carrier, iata, count(*) AS n_flights, count(*) FILTER (WHERE cancelled = 1) AS n_cancelled, "
    "count(*) FILTER (WHERE arr_delay >= 15) AS n_late, median(arr_delay) AS median_arr_delay, "
    "count(DISTINCT airport_a || '-' || airport_b) AS n_routes, grouping(year) AS y, grouping(month) AS m, grouping(carrier) AS c, "
    f"grouping(iata) AS i FROM f GROUP BY GROUPING SETS ({_LEVELS})) "
    "SELECT year, month, carrier, iata, n_flights, n_cancelled, n_late, median_arr_delay, n_routes FROM s "
    "WHERE (y = 1 OR year IS NOT NULL) AND (m = 1 OR month IS NOT NULL) AND (c = 1 OR carrier IS NOT NULL) AND (i = 1 OR iata IS NOT NULL)"
)
