"""Report files: headerless CSV and key-tab-value text, written and read back.

Reports leave Spark as flat text that charting tools read by position.  The
writers use Spark's committed file output, so a finished folder holds a whole
report and never files of a failed attempt.  They refuse to write into an
existing folder rather than replace it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_FORMAT = "yyyy-MM-dd"


def _flat(c: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.date_format(F.col(c), DATE_FORMAT).alias(c)
    return F.col(c)


def write_report_csv(report: DataFrame, path: str, sort_by: Sequence[str] | None = None) -> None:
    """Write a report as headerless comma-separated text, dates as ``yyyy-MM-dd``.

    Doubles are written in full precision.  With ``sort_by`` the part files
    are range-partitioned and sorted on those columns, so reading the parts in
    name order gives the report in key order.
    """
    flat = report.select(*[_flat(f.name, f.dataType) for f in report.schema.fields])
    if sort_by:
        flat = flat.orderBy(*sort_by)
    flat.write.option("header", False).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a headerless report folder with the given names and types, parsing dates."""
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("dateFormat", DATE_FORMAT)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def key_value_lines(report: DataFrame, key_columns: Sequence[str], value_column: str) -> DataFrame:
    """Render a report as ``key<TAB>value`` lines; a composite key is comma-joined."""
    schema = {f.name: f.dataType for f in report.schema.fields}

    def text(c: str) -> Column:
        if isinstance(schema[c], T.DateType):
            return F.date_format(F.col(c), DATE_FORMAT)
        return F.col(c).cast("string")

    key = F.concat_ws(",", *[F.coalesce(text(c), F.lit("")) for c in key_columns])
    value = F.coalesce(text(value_column), F.lit(""))
    return report.select(F.concat_ws("\t", key, value).alias("line"))


def write_key_value_text(report: DataFrame, path: str, key_columns: Sequence[str],
                         value_column: str) -> None:
    """Write ``key<TAB>value`` lines as a text folder, sorted by key."""
    lines = key_value_lines(report.orderBy(*key_columns), key_columns, value_column)
    lines.write.text(path)


def report_csv_roundtrip(report: DataFrame, path: str, schema: T.StructType | str,
                         sort_by: Sequence[str] | None = None) -> DataFrame:
    """Write a report as headerless CSV to ``path`` and read it back by ``schema``."""
    write_report_csv(report, path, sort_by)
    return read_report_csv(report.sparkSession, path, schema)
