"""Route distances: agreement, repair, and the halved-delay reports built on them.

The halved-delay share per distance group depends on every flight of a route
(one conflicting distance changes the route's repair), so it cannot be
computed year by year.  Instead of joining every flight back to its route,
the reports aggregate flights to one row per (route, reported distance)
first; the route-level agreement is a window over that small table.  The
only exchange that sees every flight carries a partial aggregate, and the
flights are scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import distance_group, is_halved, percent, route_ends
from contrail.session import materialize
from contrail.sources.flights import TYPED_FLIGHTS_CTE

ROUTE = ["airport_a", "airport_b"]


def _routed(flights: DataFrame, *cols: str) -> DataFrame:
    a, b = route_ends("origin", "dest")
    keyed = flights.select(a.alias("airport_a"), b.alias("airport_b"), *cols)
    return keyed.where(F.col("airport_a").isNotNull())


def _consensus(distances: DataFrame) -> DataFrame:
    """Routes whose known distances all agree and are not negative."""
    agreed = distances.groupBy(*ROUTE).agg(
        F.min("distance").alias("lo"), F.max("distance").alias("hi")
    )
    return agreed.where((F.col("lo") == F.col("hi")) & (F.col("lo") >= 0)).select(
        *ROUTE, F.col("lo").alias("route_distance")
    )


def route_consensus_distance(flights: DataFrame) -> DataFrame:
    """Each route's distance when all its reported distances agree and are ``>= 0``.

    ``min == max`` tests agreement with one exchange; null distances neither
    conflict nor count.
    """
    return _consensus(_routed(flights, "distance"))


def impute_distance(flights: DataFrame, consensus: DataFrame | None = None) -> DataFrame:
    """Each routed flight with ``used_distance``: the route's agreed distance, else its own.

    Flights with neither are dropped.  The agreed-distance table has one row
    per route; Spark's adaptive planner broadcasts it when its measured size
    allows and falls back to a sort-merge join (with skew splitting) when not.
    """
    routed = _routed(flights, "distance", "arr_delay", "dep_delay")
    consensus = consensus if consensus is not None else route_consensus_distance(flights)
    consensus = materialize(consensus, "route-distances")
    joined = routed.join(consensus, ROUTE, "left")
    used = F.coalesce(F.col("route_distance"), F.col("distance"))
    return joined.select(*ROUTE, "distance", "arr_delay", "dep_delay",
                         used.alias("used_distance")).where(F.col("used_distance").isNotNull())


def route_distance_counts(flights: DataFrame, ratio: float = 0.5) -> DataFrame:
    """One row per (route, reported distance) with its eligible and halved counts.

    Every flight with a route counts here, whatever its delays, because its
    distance takes part in the route's agreement.
    """
    routed = _routed(flights, "distance", "arr_delay", "dep_delay")
    eligible = F.col("arr_delay").isNotNull() & F.col("dep_delay").isNotNull()
    return routed.groupBy(*ROUTE, "distance").agg(
        F.count_if(eligible).alias("n_eligible"),
        F.count_if(eligible & is_halved("arr_delay", "dep_delay", ratio)).alias("n_halved"),
    )


def _agreed_over_route(lo: str, hi: str) -> F.Column:
    """The route's agreed distance from per-row minimum and maximum columns.

    A window over the route spans the route's rows of a small pre-aggregated
    table (one per reported distance or per month), so the agreement needs no
    second scan of the flights and no join back.
    """
    route = Window.partitionBy(*ROUTE)
    low, high = F.min(lo).over(route), F.max(hi).over(route)
    return F.when((low == high) & (low >= 0), low)


def halved_counts_by_distance(counts: DataFrame) -> DataFrame:
    """Eligible and halved flights per distance group from per-(route, distance) counts.

    The route's agreed distance comes from the same small table, each count
    moves to the group of its repaired distance, and groups without an
    eligible flight are left out.
    """
    repaired = counts.select(
        F.coalesce(_agreed_over_route("distance", "distance"), F.col("distance")).alias(
            "used_distance"
        ),
        "n_eligible", "n_halved",
    )
    grouped = repaired.where(F.col("used_distance").isNotNull()).groupBy(
        distance_group("used_distance").alias("distance_group")
    ).agg(F.sum("n_halved").alias("n_halved"), F.sum("n_eligible").alias("n_eligible"))
    return grouped.where(F.col("n_eligible") > 0)


def halved_counts_by_smallest_distance(counts: DataFrame) -> DataFrame:
    """Eligible and halved flights per distance group from per-(route, distance) counts.

    Each route belongs wholly to the group of its smallest reported distance;
    routes without a distance form the null group.
    """
    routes = counts.groupBy(*ROUTE).agg(
        F.sum("n_halved").alias("n_halved"), F.sum("n_eligible").alias("n_eligible"), F.min("distance").alias("d")
    )
    return routes.groupBy(distance_group("d").alias("distance_group")).agg(
        F.sum("n_halved").alias("n_halved"), F.sum("n_eligible").alias("n_eligible")
    )


def halved_pct_from_route_distance_counts(counts: DataFrame) -> DataFrame:
    """Finish the halved-delay report from per-(route, distance) counts."""
    return halved_counts_by_distance(counts).select(
        "distance_group", percent("n_halved", "n_eligible").alias("halved_pct")
    )


def delay_halved_pct_by_distance(flights: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Per 200-mile group of the repaired distance, the share of halved delays.

    Eligible flights have both delays; a flight is halved when its arrival
    delay is at most ``ratio`` times its departure delay.  Groups without an
    eligible flight give no row.
    """
    return halved_pct_from_route_distance_counts(route_distance_counts(flights, ratio))


def route_distance_group(flights: DataFrame) -> DataFrame:
    """Each route's distance group, from the smallest distance it reports."""
    routed = _routed(flights, "distance").where(F.col("distance").isNotNull())
    smallest = routed.groupBy(*ROUTE).agg(F.min("distance").alias("d"))
    return smallest.select(*ROUTE, distance_group("d").alias("distance_group"))


def route_halved_counts(flights: DataFrame) -> DataFrame:
    """Per route: flights with both delays (``n_eligible``) and those that halved them."""
    routed = _routed(flights, "arr_delay", "dep_delay")
    eligible = F.col("arr_delay").isNotNull() & F.col("dep_delay").isNotNull()
    return routed.groupBy(*ROUTE).agg(
        F.count_if(eligible & is_halved("arr_delay", "dep_delay")).alias("n_halved"),
        F.count_if(eligible).alias("n_eligible"),
    )


def join_route_aggregates(flights: DataFrame) -> DataFrame:
    """Halved-delay counts per route with the route's distance group (null without one).

    Both per-route aggregates share one grouping, so they come out of a
    single aggregate rather than two aggregates and a join.
    """
    routed = _routed(flights, "distance", "arr_delay", "dep_delay")
    eligible = F.col("arr_delay").isNotNull() & F.col("dep_delay").isNotNull()
    per_route = routed.groupBy(*ROUTE).agg(
        F.count_if(eligible & is_halved("arr_delay", "dep_delay")).alias("n_halved"),
        F.count_if(eligible).alias("n_eligible"),
        F.min("distance").alias("d"),
    )
    return per_route.select(*ROUTE, "n_halved", "n_eligible",
                            distance_group("d").alias("distance_group"))


def halved_counts_by_route_group(flights: DataFrame) -> DataFrame:
    """Eligible and halved flights per route distance group, each route wholly in one group."""
    return join_route_aggregates(flights).groupBy("distance_group").agg(
        F.sum("n_halved").alias("n_halved"), F.sum("n_eligible").alias("n_eligible")
    )


def delay_halved_pct_by_route_group(flights: DataFrame) -> DataFrame:
    """Halved-delay share per route distance group, each route wholly in one group.

    Routes without a distance form the null group; a group with no eligible
    flight gets a null percentage.
    """
    return halved_counts_by_route_group(flights).select(
        "distance_group", percent("n_halved", "n_eligible").alias("halved_pct")
    )


def route_month_profile(flights: DataFrame) -> DataFrame:
    """Per route and month: flights, cancellations, agreed distance, halved share.

    One aggregate per (route, year, month) also carries each month's smallest
    and largest distance; the route's agreement is a window over the route's
    months (months with a null year or month included), so flights are
    scanned and shuffled once and nothing is joined.
    """
    routed = _routed(flights, "year", "month", "distance", "cancelled", "arr_delay", "dep_delay")
    eligible = F.col("arr_delay").isNotNull() & F.col("dep_delay").isNotNull()
    monthly = routed.groupBy(*ROUTE, "year", "month").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
        F.count_if(eligible & is_halved("arr_delay", "dep_delay")).alias("n_halved"),
        F.count_if(eligible).alias("n_eligible"),
        F.min("distance").alias("lo"),
        F.max("distance").alias("hi"),
    )
    profiled = monthly.withColumn("route_distance", _agreed_over_route("lo", "hi"))
    months = profiled.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    return months.select(
        *ROUTE, "year", "month", "n_flights", "n_cancelled", "route_distance",
        percent("n_halved", "n_eligible").alias("halved_pct"),
    )


# ---------------------------------------------------------------------------
# Reference statements in DuckDB SQL over a ``flights`` view of raw records,
# used by the tests to check the jobs above.  They state the per-flight rule
# directly (join every flight to its route), not the aggregated plan above.

_CONSENSUS_SQL = (
    "SELECT airport_a, airport_b, min(distance) AS route_distance FROM tf "
    "WHERE airport_a IS NOT NULL GROUP BY 1, 2 "
    "HAVING min(distance) = max(distance) AND min(distance) >= 0"
)

ROUTE_CONSENSUS_DISTANCE_SQL = f"WITH {TYPED_FLIGHTS_CTE} {_CONSENSUS_SQL}"

IMPUTE_DISTANCE_SQL = (
    f"WITH {TYPED_FLIGHTS_CTE}, c AS ({_CONSENSUS_SQL}) "
    "SELECT f.airport_a, f.airport_b, f.distance, f.arr_delay, f.dep_delay, "
    "coalesce(c.route_distance, f.distance) AS used_distance FROM tf f "
    "LEFT JOIN c ON f.airport_a = c.airport_a AND f.airport_b = c.airport_b "
    "WHERE f.airport_a IS NOT NULL AND coalesce(c.route_distance, f.distance) IS NOT NULL"
)

_PCT = "CAST({n} AS DOUBLE) / {d} * CAST(100.0 AS DOUBLE)"

DELAY_HALVED_PCT_BY_DISTANCE_SQL = (
    "SELECT CAST(floor(used_distance / 200) + 1 AS INTEGER) AS distance_group, "
    + _PCT.format(n="count(*) FILTER (WHERE arr_delay <= dep_delay * 0.5)", d="count(*)")
    + f" AS halved_pct FROM ({IMPUTE_DISTANCE_SQL}) "
    "WHERE arr_delay IS NOT NULL AND dep_delay IS NOT NULL GROUP BY 1"
)

ROUTE_DISTANCE_GROUP_SQL = (
    f"WITH {TYPED_FLIGHTS_CTE} SELECT airport_a, airport_b, "
    "CAST(floor(min(distance) / 200) + 1 AS INTEGER) AS distance_group FROM tf "
    "WHERE airport_a IS NOT NULL AND distance IS NOT NULL GROUP BY 1, 2"
)

ROUTE_HALVED_COUNTS_SQL = (
    f"WITH {TYPED_FLIGHTS_CTE} SELECT airport_a, airport_b, "
    "count(*) FILTER (WHERE arr_delay IS NOT NULL AND dep_delay IS NOT NULL "
    "AND arr_delay <= dep_delay * 0.5) AS n_halved, "
    "count(*) FILTER (WHERE arr_delay IS NOT NULL AND dep_delay IS NOT NULL) AS n_eligible "
    "FROM tf WHERE airport_a IS NOT NULL GROUP BY 1, 2"
)

JOIN_ROUTE_AGGREGATES_SQL = (
    f"SELECT h.airport_a, h.airport_b, h.n_halved, h.n_eligible, g.distance_group "
    f"FROM ({ROUTE_HALVED_COUNTS_SQL}) h LEFT JOIN ({ROUTE_DISTANCE_GROUP_SQL}) g "
    "ON h.airport_a = g.airport_a AND h.airport_b = g.airport_b"
)

DELAY_HALVED_PCT_BY_ROUTE_GROUP_SQL = (
    "SELECT distance_group, CASE WHEN sum(n_eligible) > 0 THEN "
    + _PCT.format(n="sum(n_halved)", d="sum(n_eligible)")
    + f" END AS halved_pct FROM ({JOIN_ROUTE_AGGREGATES_SQL}) GROUP BY 1"
)

ROUTE_MONTH_PROFILE_SQL = (
    f"WITH {TYPED_FLIGHTS_CTE}, c AS ({_CONSENSUS_SQL}), m AS ("
    "SELECT airport_a, airport_b, year, month, count(*) AS n_flights, "
    "count(*) FILTER (WHERE cancelled = 1) AS n_cancelled, "
    "count(*) FILTER (WHERE arr_delay IS NOT NULL AND dep_delay IS NOT NULL "
    "AND arr_delay <= dep_delay * 0.5) AS n_halved, "
    "count(*) FILTER (WHERE arr_delay IS NOT NULL AND dep_delay IS NOT NULL) AS n_eligible "
    "FROM tf WHERE airport_a IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL "
    "GROUP BY 1, 2, 3, 4) "
    "SELECT m.airport_a, m.airport_b, m.year, m.month, m.n_flights, m.n_cancelled, "
    "c.route_distance, CASE WHEN m.n_eligible > 0 THEN "
    + _PCT.format(n="m.n_halved", d="m.n_eligible")
    + " END AS halved_pct FROM m LEFT JOIN c "
    "ON m.airport_a = c.airport_a AND m.airport_b = c.airport_b"
)
