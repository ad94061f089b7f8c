"""Column expressions that turn raw flight text into typed values and keys.

Every raw flight field arrives as text.  These helpers are plain
``pyspark.sql.functions`` expressions, so they stay inside whole-stage
codegen and Catalyst can prune and push around them.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of every raw field: space, tab, CR, LF.
TRIM_CHARS = " \t\r\n"

# Text that marks a missing number in the yearly files.
MISSING_TEXT = "NA"

# An integer field holds a value only when its trimmed text is an optional
# minus sign followed by digits (and fits in 32 bits).
INT_PATTERN = r"^-?[0-9]+$"

# Distance groups are this many miles wide: 0-199 is group 1, 200-399 group 2.
DISTANCE_GROUP_MILES = 200


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text with spaces, tabs, CR and LF removed from both ends."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def clean_text(c: Column | str) -> Column:
    """Trimmed text; empty text and ``NA`` become null."""
    t = trimmed(c)
    return F.when((t != F.lit("")) & (t != F.lit(MISSING_TEXT)), t)


def is_int_text(c: Column | str) -> Column:
    """True when the trimmed text is an optional minus sign and digits."""
    return trimmed(c).rlike(INT_PATTERN)


def parse_int(c: Column | str) -> Column:
    """32-bit integer from raw text; anything else (``12.5``, ``1e2``, ``-``) is null."""
    t = trimmed(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def is_bad_number(c: Column | str) -> Column:
    """A present field whose trimmed text is neither ``NA`` nor an integer."""
    raw = _col(c)
    t = trimmed(raw)
    return raw.isNotNull() & (t != F.lit(MISSING_TEXT)) & ~t.rlike(INT_PATTERN)


def civil_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The date of three integer parts, or null when they name no real day.

    ``try_make_timestamp_ntz`` gives null instead of raising for February 31
    or month 13, and it reads each part once, so the expression stays small
    when Catalyst inlines it into pushed-down filters.
    """
    y, zero = _col(year), F.lit(0)
    stamp = F.try_make_timestamp_ntz(y, _col(month), _col(day), zero, zero, zero)
    return F.when(y.between(1, 9999), stamp.cast("date"))


def week_start(flight_date: Column | str, day_of_week: Column | str) -> Column:
    """The Monday of the flight's week, trusting the reported weekday (1 = Monday).

    May fall in the previous year; null when the weekday is outside 1-7.
    """
    fd, dow = _col(flight_date), _col(day_of_week)
    return F.when(dow.between(1, 7), F.date_sub(fd, dow - 1))


def iso_weekday(d: Column | str) -> Column:
    """Weekday of a date with Monday = 1 ... Sunday = 7."""
    return F.weekday(_col(d)) + 1


def route_ends(origin: Column | str, dest: Column | str) -> tuple[Column, Column]:
    """Undirected route: the two codes ordered by code point, null unless both exist.

    Spark compares strings by UTF-8 bytes, which is code-point order.
    """
    o, d = _col(origin), _col(dest)
    both = o.isNotNull() & d.isNotNull() & (o != F.lit("")) & (d != F.lit(""))
    return F.when(both, F.least(o, d)), F.when(both, F.greatest(o, d))


def distance_group(distance: Column | str, width: int = DISTANCE_GROUP_MILES) -> Column:
    """``floor(distance / width) + 1``; negative distances floor downwards."""
    return (F.floor(_col(distance) / F.lit(width)) + 1).cast("int")


def is_halved(arr_delay: Column | str, dep_delay: Column | str, ratio: float = 0.5) -> Column:
    """Arrival delay at most ``ratio`` times the departure delay; null if either is missing."""
    return _col(arr_delay) <= _col(dep_delay) * F.lit(ratio)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """``n / d * 100.0``; null when the denominator is zero."""
    return F.try_divide(_col(numerator), _col(denominator)) * F.lit(100.0)


def file_year(source_file: Column | str) -> Column:
    """The year a yearly file is named for: the integer of its first four characters."""
    return parse_int(F.substring(_col(source_file), 1, 4))
