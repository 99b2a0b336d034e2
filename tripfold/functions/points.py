"""WKT point text to degree columns.

A point is accepted when the text between its first '(' and the next ')' is
exactly two finite decimal numbers separated by one space, and both lie in
range after the axis choice. Whatever precedes the bracket ('POINT', 'point',
with or without a space) is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)"
# Up to the first '(', then exactly "<number> <number>" closed by the next ')'.
POINT_PATTERN = rf"^[^(]*\(({DECIMAL} {DECIMAL})\)"
AXIS_ORDERS = ("lon_lat", "lat_lon")


def number_pair(text: Column) -> Column:
    """Both numbers of a well-formed point as one text, '' (or null) otherwise."""
    return F.regexp_extract(text, POINT_PATTERN, 1)


def point_numbers(pair: Column) -> tuple[Column, Column]:
    """The two numbers of a text from :func:`number_pair`, null where it is ''."""
    return F.substring_index(pair, " ", 1).try_cast("double"), F.substring_index(pair, " ", -1).try_cast("double")


def degrees(first: Column, second: Column, axis_order: str = "lon_lat") -> tuple[Column, Column]:
    """(lat, lon) doubles from the two numbers; null when absent or out of range.

    ``axis_order='lon_lat'`` reads the first number as longitude (the WKT
    convention); ``'lat_lon'`` reads it as latitude.
    """
    if axis_order not in AXIS_ORDERS:
        raise ValueError(f"axis_order must be one of {AXIS_ORDERS}")
    lon, lat = (first, second) if axis_order == "lon_lat" else (second, first)
    ok = (F.abs(lon) <= F.lit(180.0)) & (F.abs(lat) <= F.lit(90.0))
    return F.when(ok, lat), F.when(ok, lon)


def parse_point(text: Column, axis_order: str = "lon_lat") -> Column:
    """Struct<lat double, lon double> for a valid point, null otherwise.

    Convenient for one-off use; bulk jobs use :func:`number_pair` and then
    :func:`degrees` in separate projections so each step runs once per row.
    """
    first, second = point_numbers(number_pair(text))
    lat, lon = degrees(first, second, axis_order)
    return F.when(lat.isNotNull() & lon.isNotNull(), F.struct(lat.alias("lat"), lon.alias("lon")))
