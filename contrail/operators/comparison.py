"""Where the default and the alternate rules of the reports lead to different values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions import percent
from contrail.operators import cancellations, distances, penalty


def _found(value: Column, top: str | Column, bottom: str | Column) -> Column:
    """A report's value, also as an exact fraction."""
    top, bottom = (F.col(part) if isinstance(part, str) else part for part in (top, bottom))
    return F.struct(value.cast("double").alias("value"), top.cast("decimal(19,0)").alias("top"), bottom.cast("decimal(19,0)").alias("bottom"))


def _weather(flights: DataFrame) -> DataFrame:
    weekly = cancellations.weather_cancelled_counts_by_rule(flights, default="code", alternate="cancelled_and_code")
    sides = (_found(percent(side, "n_flights"), side, "n_flights").alias(side) for side in ("default", "alternate"))
    return weekly.select(F.lit("pwcpw").alias("report"), F.col("week_start").cast("string").alias("report_key"), *sides)


def _halved(flights: DataFrame) -> DataFrame:
    counts = distances.route_distance_counts(flights)
    group = F.coalesce(F.col("distance_group").cast("string"), F.lit("")).alias("report_key")
    found = _found(percent("n_halved", "n_eligible"), "n_halved", "n_eligible")
    default = distances.halved_counts_by_distance(counts).select(group, found.alias("default"))
    alternate = distances.halved_counts_by_smallest_distance(counts).select(group, found.alias("alternate"))
    return default.join(alternate, "report_key", "full").select(F.lit("pddhpg").alias("report"), "report_key", "default", "alternate")


def _penalty(flights: DataFrame) -> DataFrame:
    score, known = F.col("score"), F.coalesce("score", F.lit(0.0))
    return penalty.airport_penalty_observed(flights).select(
        F.lit("ppa").alias("report"),
        F.concat_ws(",", F.col("week_start").cast("string"), "iata").alias("report_key"),
        F.when(score.isNotNull(), _found(score, score * 2, F.lit(2))).alias("default"),
        _found(known, known * 2, F.lit(2)).alias("alternate"),
    )


def report_rules_comparison(flights: DataFrame) -> DataFrame:
    """Every report value on which the two sets of rules disagree.

    Covers weekly weather cancellations, halved delays by distance group and the
    weekly airport penalty.  ``status`` says whether only one side has the key or
    the values differ.  One aggregate per report counts by both sets of rules;
    values are compared as fractions, so rounding can neither hide nor invent a
    difference.
    """
    both = reduce(DataFrame.unionAll, (report(flights) for report in (_weather, _halved, _penalty)))
    one, other = F.col("default.value"), F.col("alternate.value")
    differ = F.when(one.isNull() | other.isNull(), ~one.eqNullSafe(other)).otherwise(
        F.col("default.top") * F.col("alternate.bottom") != F.col("alternate.top") * F.col("default.bottom")
    )
    status = (
        F.when(F.col("alternate").isNull(), "default_only")
        .when(F.col("default").isNull(), "alternate_only")
        .when(differ, "value")
    )
    compared = both.select("report", "report_key", status.alias("status"), one.alias("default_value"),
                           other.alias("alternate_value"))
    return compared.where(F.col("status").isNotNull())


# Reference statement in DuckDB SQL over a ``flights`` view of raw records.
_COMPARED = [
    ("pwcpw", "CAST(week_start AS VARCHAR)", "weather_cancelled_pct",
     cancellations.WEATHER_CANCELLED_PCT_WEEKLY_SQL, cancellations.WEATHER_CANCELLED_PCT_WEEKLY_STRICT_SQL),
    ("pddhpg", "coalesce(CAST(distance_group AS VARCHAR), '')", "halved_pct",
     distances.DELAY_HALVED_PCT_BY_DISTANCE_SQL, distances.DELAY_HALVED_PCT_BY_ROUTE_GROUP_SQL),
    ("ppa", "CAST(week_start AS VARCHAR) || ',' || iata", "score",
     penalty.AIRPORT_PENALTY_WEEKLY_SQL, penalty.AIRPORT_PENALTY_WEEKLY_WITH_UNOBSERVED_SQL),
]

REPORT_RULES_COMPARISON_SQL = " UNION ALL ".join(
    f"SELECT '{report}' AS report, k AS report_key, CASE WHEN b.side IS NULL THEN 'default_only' "
    "WHEN a.side IS NULL THEN 'alternate_only' ELSE 'value' END AS status, a.v AS default_value, b.v AS alternate_value "
    f"FROM (SELECT 1 AS side, {key} AS k, {value} AS v FROM ({default})) a "
    f"FULL JOIN (SELECT 1 AS side, {key} AS k, {value} AS v FROM ({alternate})) b USING (k) "
    "WHERE a.side IS NULL OR b.side IS NULL OR a.v IS DISTINCT FROM b.v"
    for report, key, value, default, alternate in _COMPARED
)
