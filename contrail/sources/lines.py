"""Line-oriented reading of yearly CSV text: split lines and bind fields by position.

The input holds one row per text line with its file name and line number.
Parsing is a projection over that table: no Python, no per-file state, so
lines of one file may sit in any number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import trimmed
from contrail.sources.flights import FIELD_NAMES, parse_field

# Header lines start with this field name.
HEADER_FIRST_FIELD = "Year"


def _strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return, if it has one."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _fields(line: Column) -> Column:
    """Fields of the line split at every comma, trailing empty fields kept."""
    return F.split(_strip_one_cr(line), ",", -1)


def split_flight_lines(lines: DataFrame) -> DataFrame:
    """Every line as an array of untrimmed fields, header and blank lines included."""
    return lines.select(
        "file_name", "line_no",
        _fields(F.col("line")).alias("fields"),
    ).withColumn("n_fields", F.size("fields").cast("int"))


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Data lines bound by position to the 29 flight fields and parsed as at ingest.

    Blank lines and header lines (first field ``Year``) are skipped anywhere
    in a file.  Extra trailing fields are ignored and missing ones are null.
    """
    blank = trimmed("line") == F.lit("")
    data = lines.where(~blank).select("file_name", "line_no", _fields(F.col("line")).alias("f"))
    data = data.where(trimmed(F.get(F.col("f"), 0)) != F.lit(HEADER_FIRST_FIELD))
    return data.select(
        "file_name", "line_no",
        *[parse_field(name, F.get(F.col("f"), i)).alias(name) for i, name in enumerate(FIELD_NAMES)],
    )


def read_flight_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """Read stored raw lines (``line_id, file_name, line_no, line``) from Parquet."""
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Reference statements in DuckDB SQL over a ``flight_lines`` view, used by the
# tests to check the readers above.

_SQL_TRIM = "' ' || chr(9) || chr(13) || chr(10)"
_SQL_FIELDS = (
    "string_split(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, ',')"
)

SPLIT_FLIGHT_LINES_SQL = (
    f"SELECT file_name, line_no, {_SQL_FIELDS} AS fields, "
    f"CAST(len({_SQL_FIELDS}) AS INTEGER) AS n_fields FROM flight_lines"
)


def _sql_field(i: int, name: str) -> str:
    from contrail.sources.flights import FIELD_TYPES, SQL_INT, SQL_TEXT

    f = f"f[{i + 1}]"
    return f"{SQL_INT(f) if FIELD_TYPES[name] == 'int' else SQL_TEXT(f)} AS {name}"


PARSE_FLIGHT_LINES_SQL = (
    "SELECT file_name, line_no, "
    + ", ".join(_sql_field(i, n) for i, n in enumerate(FIELD_NAMES))
    + f" FROM (SELECT file_name, line_no, {_SQL_FIELDS} AS f FROM flight_lines "
    f"WHERE trim(line, {_SQL_TRIM}) <> '') WHERE trim(f[1], {_SQL_TRIM}) <> 'Year'"
)
