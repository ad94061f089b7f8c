"""Sketch-based and exact-by-histogram estimates over flights.

Each estimate runs as one grouped aggregate with a bounded state per group:
a HyperLogLog++ register array for distinct routes, a histogram of delay
values for the quantiles and one counter per route for the busiest routes.
None of them gathers a group's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import route_ends
from contrail.operators.routes import route_flights_monthly

# Relative standard deviation asked of the distinct-count sketch; five
# standard deviations stay inside a 5% error bound.
DISTINCT_RSD = 0.01

# Quantiles reported for departure delays.
DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_routes_monthly(flights: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct undirected routes flown in each month.

    One HyperLogLog++ aggregate per month straight from the flights, so the
    route table itself is never built.
    """
    a, b = route_ends("origin", "dest")
    keyed = flights.select("year", "month", a.alias("a"), b.alias("b")).where(
        F.col("a").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull()
    )
    return keyed.groupBy("year", "month").agg(
        F.approx_count_distinct(F.concat_ws("\u0000", "a", "b"), rsd).alias("n_routes_est")
    )


def approx_dep_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile departure delay per origin airport and year.

    Delays are whole minutes, so each (year, airport) group is first reduced
    to a histogram of distinct delay values with their counts (a partial
    aggregate that absorbs hub skew).  A running count over each group's
    histogram then finds, for every quantile q, the value at position
    ``round(q * n)`` (0-based, clipped to ``n - 1``) of the sorted group.  The
    window sorts one row per distinct delay, not one per flight.
    """
    rows = flights.select("year", F.col("origin").alias("iata"), "dep_delay").where(
        F.col("dep_delay").isNotNull() & F.col("iata").isNotNull() & F.col("year").isNotNull()
    )
    hist = rows.groupBy("year", "iata", "dep_delay").agg(F.count(F.lit(1)).alias("k"))
    group = Window.partitionBy("year", "iata")
    running = group.orderBy("dep_delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("upto", F.sum("k").over(running)).withColumn("n", F.sum("k").over(group))
    picks = []
    for name, q in DELAY_QUANTILES.items():
        pos = F.least(F.floor(F.lit(q) * F.col("n") + F.lit(0.5)), F.col("n") - 1)
        # The value whose run of positions [upto - k, upto) holds the target position.
        hit = (F.col("upto") - F.col("k") <= pos) & (pos < F.col("upto"))
        picks.append(F.max(F.when(hit, F.col("dep_delay"))).alias(name))
    return hist.groupBy("year", "iata").agg(F.max("n").alias("n_delays"), *picks)


def approx_top_routes_yearly(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest undirected routes of each year with their flight counts.

    Counts come from an exact per-(route, year) aggregate, whose size follows
    the route network rather than the flights; a per-year window with a group
    limit keeps ``k`` routes, ties broken by route code.
    """
    monthly = route_flights_monthly(flights)
    yearly = monthly.groupBy("airport_a", "airport_b", "year").agg(
        F.sum("n_flights").alias("n_flights_est")
    )
    w = Window.partitionBy("year").orderBy(F.desc("n_flights_est"), "airport_a", "airport_b")
    ranked = yearly.withColumn("r", F.row_number().over(w))
    return ranked.where(F.col("r") <= k).select("airport_a", "airport_b", "year", "n_flights_est")
