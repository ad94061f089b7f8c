"""Readers for raw flight records and the one place where they are typed.

Raw flight records hold 29 text fields per flight plus the name of the yearly
file they came from.  ``type_flights`` casts every field once; all reports
work from its output, so Catalyst prunes the scan to the columns each report
reads and the casts run inside generated code.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions import civil_date, clean_text, parse_int, trimmed
from contrail.session import materialize
from contrail.sources import csv_records

# The 29 flight fields in the column order of the yearly CSV files, with
# their types after parsing.
FLIGHT_FIELDS: list[tuple[str, str]] = [
    ("year", "int"),
    ("month", "int"),
    ("day_of_month", "int"),
    ("day_of_week", "int"),
    ("dep_time", "string"),
    ("sched_dep_time", "string"),
    ("arr_time", "string"),
    ("sched_arr_time", "string"),
    ("carrier", "string"),
    ("flight_number", "string"),
    ("tail_number", "string"),
    ("elapsed_mins", "int"),
    ("sched_elapsed_mins", "int"),
    ("air_mins", "int"),
    ("arr_delay", "int"),
    ("dep_delay", "int"),
    ("origin", "string"),
    ("dest", "string"),
    ("distance", "int"),
    ("taxi_in", "int"),
    ("taxi_out", "int"),
    ("cancelled", "int"),
    ("cancellation_code", "string"),
    ("diverted", "int"),
    ("carrier_delay", "int"),
    ("weather_delay", "int"),
    ("nas_delay", "int"),
    ("security_delay", "int"),
    ("late_aircraft_delay", "int"),
]

FIELD_NAMES: list[str] = [name for name, _ in FLIGHT_FIELDS]
FIELD_TYPES: dict[str, str] = dict(FLIGHT_FIELDS)
TYPED_SCHEMA = T.StructType(
    [T.StructField(n, T.IntegerType() if k == "int" else T.StringType(), True)
     for n, k in FLIGHT_FIELDS]
)

# Raw records: the 29 fields as text plus the yearly file they came from.
RAW_COLUMNS: list[str] = FIELD_NAMES + ["source_file"]
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Typed records: parsed fields, the file name and the flight's calendar date.
TYPED_COLUMNS: list[str] = RAW_COLUMNS + ["flight_date"]

# First and last year of the yearly files.
FIRST_YEAR = 1994
LAST_YEAR = 2008


def parse_field(name: str, raw: Column | None = None) -> Column:
    """Parse one raw field by its declared type (trim, ``NA``/empty to null, strict ints)."""
    c = F.col(name) if raw is None else raw
    return parse_int(c) if FIELD_TYPES[name] == "int" else clean_text(c)


def typed_columns(prefix: str = "") -> list[Column]:
    """Typed projections of the 29 fields, read from ``prefix + name`` raw columns."""
    return [parse_field(n, F.col(prefix + n)).alias(n) for n in FIELD_NAMES]


def row_checksum() -> Column:
    """A 64-bit checksum of the whole raw record, by which repeated rows are told from others.

    Nulls leave a checksum as it was, so a constant after each field marks the field's place.
    """
    return F.xxhash64(*[part for name in RAW_COLUMNS for part in (F.col(name), F.lit(0))])


def type_flights(raw: DataFrame) -> DataFrame:
    """Cast every raw field once and add ``flight_date`` (null when not a real day).

    One output row per input row; nothing is filtered here.  Unused columns
    disappear from the physical plan when a report does not read them.
    """
    typed = raw.select(*typed_columns(), F.col("source_file"))
    return typed.withColumn("flight_date", civil_date("year", "month", "day_of_month"))


def load_flights(raw: DataFrame) -> DataFrame:
    """Typed flights whose date is real; impossible dates are left for the quarantine.

    The same rows as :func:`type_flights` gives, for readers of whole rows: fields of a
    type are parsed as one array, as 29 separate expressions are too long for Java to compile.
    """
    date = civil_date(parse_int("year"), parse_int("month"), parse_int("day_of_month"))
    names = {kind: [name for name in FIELD_NAMES if FIELD_TYPES[name] == kind] for kind in ("int", "string")}
    parsed = raw.where(date.isNotNull()).select(
        F.transform(F.array(*names["int"]), parse_int).alias("int"),
        F.transform(F.array(*names["string"]), clean_text).alias("string"), "source_file")
    fields = [F.get(kind, F.lit(names[kind].index(name))).alias(name) for name, kind in FLIGHT_FIELDS]
    return parsed.select(*fields, "source_file").withColumn("flight_date", civil_date("year", "month", "day_of_month"))


def impossible_date_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose date parts do not form a real day, tagged ``bad_date``."""
    date = civil_date(parse_int("year"), parse_int("month"), parse_int("day_of_month"))
    return raw.where(date.isNull()).select(*RAW_COLUMNS, F.lit("bad_date").alias("reason"))


def read_flight_table(spark: SparkSession, path: str) -> DataFrame:
    """Read raw flight records stored as a Parquet table with the 30 text columns."""
    return spark.read.parquet(path).select(*RAW_COLUMNS)


def yearly_paths(root: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR,
                 extension: str = ".csv.bz2") -> list[str]:
    """Paths ``<root>/<year><extension>`` of the yearly files, both ends included."""
    return [f"{root.rstrip('/')}/{year}{extension}" for year in range(first_year, last_year + 1)]


def read_flight_csv(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Read yearly CSV files (plain or bzip2) into raw flight records, by position.

    The first line of each file is a header and is skipped; fields bind by
    position to the 29 flight columns, whatever the header calls them.  Every
    value stays text and ``source_file`` is the name of the file of the row.
    The reader is permissive: short rows leave fields null, extra fields are
    ignored and nothing is dropped, so which rows survive never depends on
    which columns a report reads.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in FIELD_NAMES])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )
    return df.select(*FIELD_NAMES, F.col("_metadata.file_name").alias("source_file"))


def read_flight_csv_by_header(spark: SparkSession, paths: str | Iterable[str],
                              names: list[str] = FIELD_NAMES) -> DataFrame:
    """Read flight CSV files whose columns come in any order, by each file's own header.

    ``names`` are the headers' names for the 29 fields, in the order of
    ``FIELD_NAMES``; letter case doesn't count.  Header lines are no records,
    wherever they stand.  Quoted values may hold commas, doubled quotes and line
    breaks.  ``source_file`` is the file's name, or the value in the path where
    the files lie in ``source_file=...`` folders.  Files without a header line
    give no rows.

    Large files are read in blocks, by several tasks.  A first pass looks for
    headers and counts each block's quotes, which tell whether the next block
    begins within a value; the second puts lines together to records.
    """
    lines = csv_records.read_blocks(spark, paths)
    source = "source_file" if "source_file" in lines.columns else "_metadata.file_name"
    lines = lines.withColumn("source", F.col(source))
    wanted = [name.lower() for name in names]
    fields = F.transform(F.split("value", ","), lambda field: trimmed(F.replace(F.lower(field), F.lit('"'), F.lit(""))))
    may_be = reduce(Column.__and__, [F.contains(F.lower("value"), F.lit(name)) for name in sorted(wanted, key=len)[-2:]])
    is_header = F.when(may_be, F.sort_array(fields) == F.array(*map(F.lit, sorted(wanted)))).otherwise(False)
    places = {f"place_{k}": F.when(is_header, F.array_position(fields, name) - 1) for k, name in enumerate(wanted)}
    blocks = materialize(
        lines.groupBy("file", "start", "source").agg(
            F.sum("quotes").alias("quotes"), *[F.max(place).cast("int").alias(name) for name, place in places.items()]),
        "csv-blocks",
    )
    headers = blocks.groupBy("file", "source").agg(*[F.max(name).alias(name) for name in places]).where("place_0 IS NOT NULL")
    records = csv_records.join_lines(lines.where(~is_header), blocks)
    columns = ", ".join(f"field_{k} string" for k in range(len(names)))
    values = F.from_csv("record", F.lit(columns), {"escape": '"'})
    values = materialize(records.select("file", values.alias("values")), "csv-values")
    values = values.select("file", F.array(*[f"values.field_{k}" for k in range(len(names))]).alias("fields"))
    return values.join(headers, "file").select(
        *[F.get("fields", place).alias(field) for field, place in zip(FIELD_NAMES, places, strict=True)],
        F.col("source").alias("source_file"),
    )


def select_file_years(raw: DataFrame, first_year: int = FIRST_YEAR,
                      last_year: int = LAST_YEAR) -> DataFrame:
    """Raw rows whose file (not flight) year lies in ``[first_year, last_year]``."""
    file_year = F.substring("source_file", 1, 4).try_cast("int")
    # the plain range on the name lets the Parquet scan skip data
    named = (F.col("source_file") >= str(first_year)) & (F.col("source_file") < str(last_year + 1))
    return raw.where(named & file_year.between(first_year, last_year))


# ---------------------------------------------------------------------------
# The same typing stated in DuckDB SQL over a ``flights`` view of raw records.
# Report modules build their reference SQL on ``TYPED_FLIGHTS_CTE``; the tests
# run those statements in DuckDB and compare them with the Spark jobs.

_SQL_TRIM = "' ' || chr(9) || chr(13) || chr(10)"


def _sql_int(c: str) -> str:
    t = f"trim({c}, {_SQL_TRIM})"
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


def _sql_text(c: str) -> str:
    t = f"trim({c}, {_SQL_TRIM})"
    return f"CASE WHEN {t} NOT IN ('', 'NA') THEN {t} END"


SQL_TRIM_CHARS = _SQL_TRIM
SQL_INT = _sql_int
SQL_TEXT = _sql_text
SQL_DATE = (
    "CASE WHEN {y} BETWEEN 1 AND 9999 THEN "
    "TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE) END"
)

TYPED_FLIGHTS_CTE = (
    "typed AS (SELECT "
    + ", ".join(
        f"{_sql_int(n) if k == 'int' else _sql_text(n)} AS {n}" for n, k in FLIGHT_FIELDS
    )
    + ", source_file FROM flights), "
    + "tf AS (SELECT *, "
    + SQL_DATE.format(y="year", m="month", d="day_of_month")
    + " AS flight_date, "
    + "CASE WHEN origin IS NOT NULL AND dest IS NOT NULL THEN least(origin, dest) END AS airport_a, "
    + "CASE WHEN origin IS NOT NULL AND dest IS NOT NULL THEN greatest(origin, dest) END AS airport_b "
    + "FROM typed), "
    + "tw AS (SELECT *, CASE WHEN day_of_week BETWEEN 1 AND 7 "
    + "THEN flight_date - (day_of_week - 1) END AS week_start FROM tf)"
)

LOAD_FLIGHTS_SQL = (
    f"WITH {TYPED_FLIGHTS_CTE} SELECT "
    + ", ".join(TYPED_COLUMNS)
    + " FROM tf WHERE flight_date IS NOT NULL"
)

LOAD_FLIGHTS_YEAR_RANGE_SQL = (
    LOAD_FLIGHTS_SQL + " AND TRY_CAST(substr(source_file, 1, 4) AS INTEGER) BETWEEN 1994 AND 2008"
)
