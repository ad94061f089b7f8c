"""Caller-defined keyed metrics over flights.

A caller names a key expression, a value expression and a reducer; rows with
a null key or value are dropped and the reducer runs as a grouped aggregate,
partial in every task and final after one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.sources.flights import TYPED_FLIGHTS_CTE

# Reducers by name; any ``Column -> Column`` aggregate may be passed instead.
REDUCERS: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "count": F.count,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
}


def custom_keyed_metric(flights: DataFrame, key: Column, value: Column,
                        reducer: str | Callable[[Column], Column] = "sum") -> DataFrame:
    """``key, value`` rows reduced per key; rows with a null key or value are dropped."""
    reduce = REDUCERS[reducer] if isinstance(reducer, str) else reducer
    pairs = flights.select(key.alias("key"), value.alias("value")).dropna(subset=["key", "value"])
    return pairs.groupBy("key").agg(reduce(F.col("value")).alias("value"))


def mean_arrival_delay_by_carrier(flights: DataFrame) -> DataFrame:
    """An example metric: mean arrival delay per carrier."""
    return custom_keyed_metric(flights, F.col("carrier"), F.col("arr_delay"), "avg")


# Reference statement in DuckDB SQL over a ``flights`` view of raw records,
# used by the tests to check ``mean_arrival_delay_by_carrier``.
MEAN_ARRIVAL_DELAY_BY_CARRIER_SQL = (
    f"WITH {TYPED_FLIGHTS_CTE} SELECT carrier AS key, avg(arr_delay) AS value FROM tf "
    "WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL GROUP BY 1"
)
