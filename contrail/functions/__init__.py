"""Column expressions shared by every job: parsing, dates, routes, groups."""

from contrail.functions.parsing import (
    DISTANCE_GROUP_MILES,
    TRIM_CHARS,
    civil_date,
    clean_text,
    distance_group,
    file_year,
    is_bad_number,
    is_halved,
    is_int_text,
    iso_weekday,
    parse_int,
    percent,
    route_ends,
    trimmed,
    week_start,
)

__all__ = [
    "DISTANCE_GROUP_MILES",
    "TRIM_CHARS",
    "civil_date",
    "clean_text",
    "distance_group",
    "file_year",
    "is_bad_number",
    "is_halved",
    "is_int_text",
    "iso_weekday",
    "parse_int",
    "percent",
    "route_ends",
    "trimmed",
    "week_start",
]
