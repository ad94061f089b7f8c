"""Distance audits: extremes, missing distances and routes whose distances disagree.

These jobs read raw flight records (the 30 text columns) because several of
them return whole raw rows.  Distances are parsed exactly as at ingest.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import clean_text, parse_int, route_ends
from contrail.sources.flights import RAW_COLUMNS, SQL_INT, SQL_TEXT

ROUTE = ["airport_a", "airport_b"]


def _parsed_distance() -> F.Column:
    return parse_int("distance")


def missing_distance_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose distance does not parse (``NA``, null, empty or junk)."""
    return raw.where(_parsed_distance().isNull()).select(*RAW_COLUMNS)


def missing_distance_count(raw: DataFrame) -> DataFrame:
    """One row: the number of raw rows without a usable distance (0 when none)."""
    return raw.agg(F.count_if(_parsed_distance().isNull()).alias("n_missing"))


def flown_without_distance(raw: DataFrame) -> DataFrame:
    """Raw rows marked not cancelled (parsed 0) that have no usable distance."""
    keep = (parse_int("cancelled") == 0) & _parsed_distance().isNull()
    return raw.where(keep).select(*RAW_COLUMNS)


def distance_extremes(raw: DataFrame, distances: DataFrame | None = None) -> DataFrame:
    """The whole raw rows with the largest and the smallest parsed distance.

    A first pass, run at once, reads only ``distance`` and finds both values and
    the range of texts that stand for them.  The second reads whole rows, and skips
    the parts of the files whose texts lie outside these ranges.  ``distances`` may
    be any table with all texts of the column.  Ties go to the row that sorts first
    on the 30 raw columns (nulls last).
    """
    d = _parsed_distance().cast("long")
    texts = (raw if distances is None else distances).select("distance").where(d.isNotNull())
    ends = {"max": (F.max(F.struct(d, "distance")), F.min(F.struct(-d, "distance"))),
            "min": (F.min(F.struct(d, "distance")), F.max(F.struct(-d, "distance")))}
    found = texts.agg(*[end.alias(f"{name}{k}") for name, pair in ends.items() for k, end in enumerate(pair)]).first()
    whole = F.struct(*[part for i, c in enumerate(RAW_COLUMNS)
                       for part in (F.col(c).isNull().alias(f"null_{i}"), F.col(c).alias(c))])
    in_range, exact, best = F.lit(False), F.lit(False), []
    for name in ends:
        value, texts_of_value = None, [None, None]
        if found[f"{name}0"] is not None:
            value, texts_of_value = found[f"{name}0"][0], sorted(found[f"{name}{k}"]["distance"] for k in (0, 1))
        in_range |= F.col("distance").between(*texts_of_value)
        exact |= d == value
        best.append(F.struct(F.lit(name).alias("extreme"), F.lit(value).cast("int").alias("distance_value"),
                             F.min(F.when(d == value, whole)).alias("row")))
    both = raw.where(in_range & exact).agg(F.array(*best).alias("both")).select(F.inline("both"))
    return both.where(F.col("row").isNotNull()).select("extreme", "distance_value", *[f"row.{c}" for c in RAW_COLUMNS])


def _routed_distances(raw: DataFrame) -> DataFrame:
    a, b = route_ends(clean_text("origin"), clean_text("dest"))
    keyed = raw.select(a.alias("airport_a"), b.alias("airport_b"),
                       _parsed_distance().alias("distance"))
    return keyed.where(F.col("airport_a").isNotNull())


def route_distance_sets(raw: DataFrame) -> DataFrame:
    """Per route: the distinct reported distances, whether any is missing, and how many values.

    Distances are deduplicated per (route, distance) first, so a busy route
    contributes one row per distinct distance to the final per-route list.
    """
    return _sets(_routed_distances(raw).distinct())


def _sets(distances: DataFrame) -> DataFrame:
    per_route = distances.groupBy(*ROUTE).agg(
        F.array_sort(F.collect_set("distance")).alias("distances"),
        F.bool_or(F.col("distance").isNull()).alias("has_missing"),
    )
    return per_route.select(
        *ROUTE, "distances", "has_missing",
        (F.size("distances") + F.col("has_missing").cast("int")).cast("int").alias("n_values"),
    )


def routes_multiple_distances(raw: DataFrame) -> DataFrame:
    """Routes reporting more than one distance value, a missing one counting as a value."""
    return route_distance_sets(raw).where(F.col("n_values") > 1)


def routes_missing_distance(raw: DataFrame) -> DataFrame:
    """Routes where at least one flight lacks a distance."""
    return route_distance_sets(raw).where(F.col("has_missing"))


def route_distance_rows(raw: DataFrame) -> DataFrame:
    """All that the audit counts: per route and distance text, the rows and those of flights flown.

    Rows without a route form a group of their own, with null airports.
    """
    a, b = route_ends(clean_text("origin"), clean_text("dest"))
    flown = F.coalesce(parse_int("cancelled") == 0, F.lit(False))
    return raw.groupBy(a.alias("airport_a"), b.alias("airport_b"), "distance").agg(
        F.count("*").alias("n_rows"), F.count_if(flown).alias("n_flown"))


def distance_audit(raw: DataFrame) -> DataFrame:
    """The whole distance audit in one row: see :func:`summarise_distances`."""
    return summarise_distances(route_distance_rows(raw))


def summarise_distances(rows: DataFrame) -> DataFrame:
    """Extremes, missing distances and numbers of routes with several or missing ones, from :func:`route_distance_rows`.

    Whether a route has several values follows from its smallest and largest one
    and whether any is missing, so no distinct count is needed.
    """
    d = _parsed_distance()
    per_route = rows.groupBy(*ROUTE).agg(
        F.max(d).alias("hi"),
        F.min(d).alias("lo"),
        F.sum(F.when(d.isNull(), F.col("n_rows")).otherwise(0)).alias("n_missing"),
        F.sum(F.when(d.isNull(), F.col("n_flown")).otherwise(0)).alias("n_flown"),
    )
    routed = F.col("airport_a").isNotNull()
    several = (F.col("lo") < F.col("hi")) | (F.col("lo").isNotNull() & (F.col("n_missing") > 0))
    return per_route.agg(
        F.max("hi").alias("max_distance"),
        F.min("lo").alias("min_distance"),
        F.coalesce(F.sum("n_missing"), F.lit(0)).cast("long").alias("n_missing"),
        F.coalesce(F.sum("n_flown"), F.lit(0)).cast("long").alias("n_flown_without_distance"),
        F.count_if(routed & several).alias("n_routes_multiple"),
        F.count_if(routed & (F.col("n_missing") > 0)).alias("n_routes_missing"),
    )


def write_distance_audit(raw: DataFrame, out_dir: str, preview: int = 10) -> DataFrame:
    """Run the distance audit and write its side outputs beside the summary.

    One pass over the flights writes ``route_distances``; from this small table
    come ``summary`` (one row), the first ``preview`` routes by key of each problem
    list, and the values whose raw records are fetched for ``extremes``.  All are
    Parquet under ``out_dir``, which must not exist yet.  Returns the summary read back.
    """
    spark = raw.sparkSession
    route_distance_rows(raw).write.parquet(f"{out_dir}/route_distances")
    rows = spark.read.parquet(f"{out_dir}/route_distances")
    routed = rows.where(F.col("airport_a").isNotNull()).select(*ROUTE, _parsed_distance().alias("distance"))
    outputs = {"summary": summarise_distances(rows), "extremes": distance_extremes(raw, rows)}
    for name, problem in (("multiple", F.col("n_values") > 1), ("missing", F.col("has_missing"))):
        outputs[f"routes_{name}_preview"] = _sets(routed).where(problem).orderBy(*ROUTE).limit(preview)
    with ThreadPoolExecutor() as together:  # small jobs that don't depend on each other
        list(together.map(lambda name: outputs[name].write.parquet(f"{out_dir}/{name}"), outputs))
    return spark.read.parquet(f"{out_dir}/summary")


# ---------------------------------------------------------------------------
# Reference statements in DuckDB SQL over a ``flights`` view of raw records,
# used by the tests to check the jobs above.

_RAW_LIST = ", ".join(RAW_COLUMNS)
_D = SQL_INT("distance")
_ROUTED = (
    "SELECT CASE WHEN o IS NOT NULL AND d IS NOT NULL THEN least(o, d) END AS airport_a, "
    "CASE WHEN o IS NOT NULL AND d IS NOT NULL THEN greatest(o, d) END AS airport_b, dist AS distance "
    f"FROM (SELECT {SQL_TEXT('origin')} AS o, {SQL_TEXT('dest')} AS d, {_D} AS dist FROM flights)"
)

MISSING_DISTANCE_ROWS_SQL = f"SELECT {_RAW_LIST} FROM flights WHERE ({_D}) IS NULL"

MISSING_DISTANCE_COUNT_SQL = f"SELECT count(*) AS n_missing FROM flights WHERE ({_D}) IS NULL"

FLOWN_WITHOUT_DISTANCE_SQL = (
    f"SELECT {_RAW_LIST} FROM flights WHERE ({_D}) IS NULL AND ({SQL_INT('cancelled')}) = 0"
)

_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in RAW_COLUMNS)

DISTANCE_EXTREMES_SQL = (
    f"SELECT * FROM (SELECT 'max' AS extreme, {_D} AS distance_value, {_RAW_LIST} FROM flights "
    f"WHERE ({_D}) IS NOT NULL ORDER BY ({_D}) DESC, {_ORDER} LIMIT 1) UNION ALL "
    f"SELECT * FROM (SELECT 'min' AS extreme, {_D} AS distance_value, {_RAW_LIST} FROM flights "
    f"WHERE ({_D}) IS NOT NULL ORDER BY ({_D}) ASC, {_ORDER} LIMIT 1)"
)

ROUTE_DISTANCE_SETS_SQL = (
    "SELECT airport_a, airport_b, "
    "coalesce(list_sort(list(DISTINCT distance) FILTER (WHERE distance IS NOT NULL)), []) AS distances, "
    "bool_or(distance IS NULL) AS has_missing, "
    "CAST(count(DISTINCT distance) + CASE WHEN bool_or(distance IS NULL) THEN 1 ELSE 0 END "
    "AS INTEGER) AS n_values "
    f"FROM ({_ROUTED}) WHERE airport_a IS NOT NULL GROUP BY 1, 2"
)

ROUTES_MULTIPLE_DISTANCES_SQL = f"SELECT * FROM ({ROUTE_DISTANCE_SETS_SQL}) WHERE n_values > 1"

ROUTES_MISSING_DISTANCE_SQL = f"SELECT * FROM ({ROUTE_DISTANCE_SETS_SQL}) WHERE has_missing"

DISTANCE_AUDIT_SQL = (
    f"SELECT (SELECT max({_D}) FROM flights) AS max_distance, "
    f"(SELECT min({_D}) FROM flights) AS min_distance, "
    f"({MISSING_DISTANCE_COUNT_SQL}) AS n_missing, "
    f"(SELECT count(*) FROM ({FLOWN_WITHOUT_DISTANCE_SQL})) AS n_flown_without_distance, "
    f"(SELECT count(*) FROM ({ROUTES_MULTIPLE_DISTANCES_SQL})) AS n_routes_multiple, "
    f"(SELECT count(*) FROM ({ROUTES_MISSING_DISTANCE_SQL})) AS n_routes_missing"
)
