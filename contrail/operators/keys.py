"""Derived grouping keys and flags that the reports share.

All functions take typed flights (``contrail.sources.flights.type_flights``)
and add columns; none of them filters or shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import distance_group, is_halved, route_ends, week_start
from contrail.sources.flights import TYPED_FLIGHTS_CTE

# Cancellation code that marks a weather cancellation.
WEATHER_CODE = "B"


def flight_derived_keys(flights: DataFrame) -> DataFrame:
    """Every flight with the keys and flags the reports group by.

    One row per typed flight: date, week, undirected route, the distance group
    of the row's own distance, the weather flag (code exactly ``B``), the
    halved-delay flag (null when a delay is missing) and the cancelled flag.
    """
    a, b = route_ends("origin", "dest")
    return flights.select(
        "flight_date",
        week_start("flight_date", "day_of_week").alias("week_start"),
        a.alias("airport_a"),
        b.alias("airport_b"),
        distance_group("distance").alias("distance_group"),
        F.coalesce(F.col("cancellation_code") == F.lit(WEATHER_CODE), F.lit(False)).alias("is_weather"),
        is_halved("arr_delay", "dep_delay").alias("is_halved"),
        "cancelled",
    )


# Reference statement in DuckDB SQL over a ``flights`` view of raw records,
# used by the tests to check ``flight_derived_keys``.
FLIGHT_DERIVED_KEYS_SQL = (
    f"WITH {TYPED_FLIGHTS_CTE} SELECT flight_date, week_start, airport_a, airport_b, "
    "CAST(floor(distance / 200) + 1 AS INTEGER) AS distance_group, "
    "coalesce(cancellation_code = 'B', false) AS is_weather, "
    "arr_delay <= dep_delay * 0.5 AS is_halved, cancelled FROM tw"
)
