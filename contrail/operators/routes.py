"""Monthly route traffic and the route-graph summaries drawn from it.

``route_flights_monthly`` is the edge list of the route graph: one row per
undirected route and month.  Its size follows the network (airport pairs
times months), not the number of flights, so every later step here works on
a table that stays small however many flights are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import route_ends
from contrail.session import materialize
from contrail.sources.flights import SQL_TRIM_CHARS, TYPED_FLIGHTS_CTE

ROUTE_MONTH_COLUMNS = ["airport_a", "airport_b", "year", "month", "n_flights"]


def route_flights_monthly(flights: DataFrame) -> DataFrame:
    """Flights per undirected route, year and month, cancelled and repeated rows included.

    Rows without both airport codes or without year and month are left out;
    the day need not form a real date.
    """
    a, b = route_ends("origin", "dest")
    keyed = flights.select(a.alias("airport_a"), b.alias("airport_b"), "year", "month")
    keyed = keyed.where(
        F.col("airport_a").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull()
    )
    return keyed.groupBy("airport_a", "airport_b", "year", "month").agg(
        F.count(F.lit(1)).alias("n_flights")
    )


def route_flights_monthly_text(monthly: DataFrame) -> DataFrame:
    """The monthly route counts as key-tab-value lines: ``A,B,year,month<TAB>n``."""
    key = F.concat_ws(",", "airport_a", "airport_b", F.col("year").cast("string"),
                      F.col("month").cast("string"))
    return monthly.select(
        F.concat_ws("\t", key, F.col("n_flights").cast("string")).alias("line")
    )


def distinct_endpoint_counts(monthly: DataFrame) -> DataFrame:
    """Number of distinct first and second endpoints of the monthly route table."""
    return monthly.agg(
        F.count_distinct("airport_a").alias("n_airport_a"),
        F.count_distinct("airport_b").alias("n_airport_b"),
    )


def airport_route_counts(monthly: DataFrame) -> DataFrame:
    """Per month, the number of routes on which each airport is the first endpoint."""
    return monthly.groupBy("year", "month", F.col("airport_a").alias("iata")).agg(
        F.count(F.lit(1)).alias("n_routes")
    )


def _month(df: DataFrame, year: int, month: int) -> DataFrame:
    return df.where((F.col("year") == year) & (F.col("month") == month))


def busiest_airports(monthly: DataFrame, year: int = 2003, month: int = 2, k: int = 10) -> DataFrame:
    """Top ``k`` airports of one month by route count as first endpoint (ties by code).

    The month filter is pushed below the aggregate; the top-k is a
    ``TakeOrderedAndProject`` that keeps only ``k`` rows per task.
    """
    counts = airport_route_counts(_month(monthly, year, month))
    return counts.orderBy(F.desc("n_routes"), F.asc("iata")).limit(k)


def busiest_airports_by_flights(monthly: DataFrame, year: int = 2003, month: int = 2,
                                k: int = 10) -> DataFrame:
    """Top ``k`` airports of one month by flights touching them at either end."""
    routes = _month(monthly, year, month)
    ends = routes.select(
        "year", "month",
        F.inline(F.array(
            F.struct(F.col("airport_a").alias("iata"), F.col("n_flights").alias("n")),
            # A route from an airport to itself is counted once.
            F.struct(F.when(F.col("airport_b") != F.col("airport_a"), F.col("airport_b")).alias("iata"),
                     F.col("n_flights").alias("n")),
        )),
    ).where(F.col("iata").isNotNull())
    totals = ends.groupBy("year", "month", "iata").agg(F.sum("n").alias("n_flights"))
    return totals.orderBy(F.desc("n_flights"), F.asc("iata")).limit(k)


def busiest_airports_all_months(monthly: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` airports by route count in every month at once, with their rank.

    A window per month with ``row_number``; Spark plans a ``WindowGroupLimit``
    that trims each month to ``k`` rows before the final sort.
    """
    counts = airport_route_counts(monthly)
    w = Window.partitionBy("year", "month").orderBy(F.desc("n_routes"), F.asc("iata"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "year", "month", "iata", "n_routes", F.col("rank").cast("int").alias("rank")
    )


def busiest_subnetwork(monthly: DataFrame, year: int = 2003, month: int = 2, k: int = 10) -> DataFrame:
    """One month's routes whose two endpoints are both among its ``k`` busiest airports.

    The month's routes are written once; the flights are not read again for the ranking.
    """
    routes = materialize(_month(monthly, year, month), "month-routes")
    top = busiest_airports(routes, year, month, k).select("iata")
    routes = routes.join(top.withColumnRenamed("iata", "airport_a"), "airport_a", "left_semi")
    routes = routes.join(top.withColumnRenamed("iata", "airport_b"), "airport_b", "left_semi")
    return routes.select(*ROUTE_MONTH_COLUMNS)


def _endpoints(monthly: DataFrame) -> DataFrame:
    """Distinct ``(side, iata)`` pairs of the route table, ``side`` being ``a`` or ``b``."""
    return monthly.select(
        F.inline(F.array(
            F.struct(F.lit("a").alias("side"), F.col("airport_a").alias("iata")),
            F.struct(F.lit("b").alias("side"), F.col("airport_b").alias("iata")),
        ))
    ).distinct()


def route_nodes(monthly: DataFrame) -> DataFrame:
    """Graph nodes from the side with more distinct airports (the second side on a tie).

    The choice is made by a one-row aggregate that is semi-joined back on the
    side, so no count comes back to the driver.  The endpoints are written once and
    read for both.
    """
    ends = materialize(_endpoints(monthly), "route-endpoints")
    counts = ends.groupBy("side").agg(F.count(F.lit(1)).alias("n"))
    n_a = F.coalesce(F.sum(F.when(F.col("side") == "a", F.col("n"))), F.lit(0))
    n_b = F.coalesce(F.sum(F.when(F.col("side") == "b", F.col("n"))), F.lit(0))
    chosen = counts.agg(F.when(n_a > n_b, F.lit("a")).otherwise(F.lit("b")).alias("side"))
    return ends.join(chosen, "side", "left_semi").select("iata")


def route_nodes_both_sides(monthly: DataFrame) -> DataFrame:
    """Every airport at either end of the route table."""
    return _endpoints(monthly).select("iata").distinct()


def label_route_nodes(nodes: DataFrame, airports: DataFrame) -> DataFrame:
    """Nodes with the city of each listing of their code (null when unlisted)."""
    return nodes.join(airports.select("iata", "city"), "iata", "left").select("iata", "city")


def busiest_subnetwork_labelled(monthly: DataFrame, airports: DataFrame, year: int = 2003,
                                month: int = 2, k: int = 10) -> DataFrame:
    """The chord view of one month: the busiest subnetwork with both endpoints' cities.

    A code listed more than once takes its smallest non-null city.
    """
    cities = airports.groupBy("iata").agg(F.min("city").alias("city"))
    sub = busiest_subnetwork(monthly, year, month, k)
    sub = sub.join(cities.withColumnRenamed("iata", "airport_a").withColumnRenamed("city", "city_a"),
                   "airport_a", "left")
    sub = sub.join(cities.withColumnRenamed("iata", "airport_b").withColumnRenamed("city", "city_b"),
                   "airport_b", "left")
    return sub.select(*ROUTE_MONTH_COLUMNS, "city_a", "city_b")


# ---------------------------------------------------------------------------
# Reference statements in DuckDB SQL over ``flights`` and ``airports`` views of
# the raw tables, used by the tests to check the jobs above.

ROUTE_FLIGHTS_MONTHLY_SQL = (
    f"WITH {TYPED_FLIGHTS_CTE} SELECT airport_a, airport_b, year, month, count(*) AS n_flights "
    "FROM tf WHERE airport_a IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL "
    "GROUP BY 1, 2, 3, 4"
)

ROUTE_FLIGHTS_MONTHLY_TEXT_SQL = (
    "SELECT airport_a || ',' || airport_b || ',' || CAST(year AS VARCHAR) || ',' || "
    "CAST(month AS VARCHAR) || chr(9) || CAST(n_flights AS VARCHAR) AS line "
    f"FROM ({ROUTE_FLIGHTS_MONTHLY_SQL})"
)

DISTINCT_ENDPOINT_COUNTS_SQL = (
    "SELECT count(DISTINCT airport_a) AS n_airport_a, count(DISTINCT airport_b) AS n_airport_b "
    f"FROM ({ROUTE_FLIGHTS_MONTHLY_SQL})"
)

AIRPORT_ROUTE_COUNTS_SQL = (
    f"SELECT year, month, airport_a AS iata, count(*) AS n_routes FROM ({ROUTE_FLIGHTS_MONTHLY_SQL}) "
    "GROUP BY 1, 2, 3"
)

BUSIEST_AIRPORTS_SQL = (
    f"SELECT * FROM ({AIRPORT_ROUTE_COUNTS_SQL}) WHERE year = 2003 AND month = 2 "
    "ORDER BY n_routes DESC, iata LIMIT 10"
)

BUSIEST_AIRPORTS_BY_FLIGHTS_SQL = (
    "SELECT year, month, iata, sum(n_flights) AS n_flights FROM ("
    f"SELECT year, month, airport_a AS iata, n_flights FROM ({ROUTE_FLIGHTS_MONTHLY_SQL}) "
    "WHERE year = 2003 AND month = 2 UNION ALL "
    f"SELECT year, month, airport_b AS iata, n_flights FROM ({ROUTE_FLIGHTS_MONTHLY_SQL}) "
    "WHERE year = 2003 AND month = 2 AND airport_b <> airport_a) "
    "GROUP BY 1, 2, 3 ORDER BY n_flights DESC, iata LIMIT 10"
)

BUSIEST_AIRPORTS_ALL_MONTHS_SQL = (
    "SELECT year, month, iata, n_routes, rank FROM (SELECT *, CAST(row_number() OVER "
    "(PARTITION BY year, month ORDER BY n_routes DESC, iata) AS INTEGER) AS rank "
    f"FROM ({AIRPORT_ROUTE_COUNTS_SQL})) WHERE rank <= 20"
)

BUSIEST_SUBNETWORK_SQL = (
    f"SELECT r.airport_a, r.airport_b, r.year, r.month, r.n_flights FROM ({ROUTE_FLIGHTS_MONTHLY_SQL}) r "
    "WHERE r.year = 2003 AND r.month = 2 "
    f"AND r.airport_a IN (SELECT iata FROM ({BUSIEST_AIRPORTS_SQL})) "
    f"AND r.airport_b IN (SELECT iata FROM ({BUSIEST_AIRPORTS_SQL}))"
)

_CITIES_SQL = (
    f"SELECT trim(iata, {SQL_TRIM_CHARS}) AS iata, min(city) AS city FROM airports GROUP BY 1"
)

BUSIEST_SUBNETWORK_LABELLED_SQL = (
    "SELECT s.*, ca.city AS city_a, cb.city AS city_b "
    f"FROM ({BUSIEST_SUBNETWORK_SQL}) s LEFT JOIN ({_CITIES_SQL}) ca ON s.airport_a = ca.iata "
    f"LEFT JOIN ({_CITIES_SQL}) cb ON s.airport_b = cb.iata"
)

ROUTE_NODES_SQL = (
    f"WITH m AS ({ROUTE_FLIGHTS_MONTHLY_SQL}) "
    "SELECT DISTINCT airport_a AS iata FROM m "
    "WHERE (SELECT count(DISTINCT airport_a) FROM m) > (SELECT count(DISTINCT airport_b) FROM m) "
    "UNION SELECT DISTINCT airport_b AS iata FROM m "
    "WHERE (SELECT count(DISTINCT airport_a) FROM m) <= (SELECT count(DISTINCT airport_b) FROM m)"
)

ROUTE_NODES_BOTH_SIDES_SQL = (
    f"WITH m AS ({ROUTE_FLIGHTS_MONTHLY_SQL}) "
    "SELECT airport_a AS iata FROM m UNION SELECT airport_b AS iata FROM m"
)

LABEL_ROUTE_NODES_SQL = (
    f"SELECT n.iata, a.city FROM ({ROUTE_NODES_SQL}) n LEFT JOIN "
    f"(SELECT trim(iata, {SQL_TRIM_CHARS}) AS iata, city FROM airports) a ON n.iata = a.iata"
)
