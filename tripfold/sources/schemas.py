"""Explicit schemas of the feed and of every warehouse table."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


# The feed as delivered: a line id (arrival order), its file, five text fields.
TRIP_FEED = _schema(
    ("trip_line_id", LongType()),
    ("src_file", StringType()),
    ("region", StringType()),
    ("origin_coord", StringType()),
    ("destination_coord", StringType()),
    ("datetime", StringType()),
    ("datasource", StringType()),
)

# The five text fields of a CSV feed file, in file order.
TRIP_CSV = _schema(
    ("region", StringType()),
    ("origin_coord", StringType()),
    ("destination_coord", StringType()),
    ("datetime", StringType()),
    ("datasource", StringType()),
)

D_REGION = _schema(
    ("d_region_id", LongType()),
    ("region", StringType()),
    ("execution_datetime", TimestampNTZType()),
)
D_DATASOURCE = _schema(
    ("d_datasource_id", LongType()),
    ("datasource", StringType()),
    ("execution_datetime", TimestampNTZType()),
)
D_DATES = _schema(
    ("d_date_id", LongType()),
    ("datetime", TimestampNTZType()),
    ("execution_datetime", TimestampNTZType()),
)
D_COORD = _schema(
    ("d_coord_id", LongType()),
    ("d_region_id", LongType()),
    ("origin_coord_lat", DoubleType()),
    ("origin_coord_lon", DoubleType()),
    ("dst_coord_lat", DoubleType()),
    ("dst_coord_lon", DoubleType()),
    ("execution_datetime", TimestampNTZType()),
)
F_TRIPS = _schema(
    ("id", LongType()),
    ("d_coord_id", LongType()),
    ("d_datasource_id", LongType()),
    ("d_date_id", LongType()),
    ("count_grouped", LongType()),
    ("execution_datetime", TimestampNTZType()),
)
WEEK_AVERAGE_BY_REGION = _schema(
    ("index", LongType()),
    ("region", StringType()),
    ("datetime", TimestampNTZType()),
    ("weekly_avg", DoubleType()),
    ("execution_datetime", TimestampNTZType()),
)
HELD_FILES = _schema(
    ("src_file", StringType()),
    ("lines", LongType()),
    ("execution_datetime", TimestampNTZType()),
)
QUARANTINE = _schema(
    ("trip_line_id", LongType()),
    ("src_file", StringType()),
    ("reason", StringType()),
    ("value", StringType()),
    ("execution_datetime", TimestampNTZType()),
)
FEED_FILES = _schema(
    ("file_id", LongType()),
    ("src_file", StringType()),
    ("arrived_at", TimestampNTZType()),
    ("declared_lines", LongType()),
)
TYPED_TRIPS = _schema(
    ("trip_line_id", LongType()),
    ("src_file", StringType()),
    ("region", StringType()),
    ("datasource", StringType()),
    ("event_ts", TimestampNTZType()),
    ("origin_lat", DoubleType()),
    ("origin_lon", DoubleType()),
    ("dst_lat", DoubleType()),
    ("dst_lon", DoubleType()),
)

# Warehouse tables with their surrogate key column (None: no key).
TABLES: dict[str, tuple[StructType, str | None]] = {
    "d_region": (D_REGION, "d_region_id"),
    "d_datasource": (D_DATASOURCE, "d_datasource_id"),
    "d_dates": (D_DATES, "d_date_id"),
    "d_coord": (D_COORD, "d_coord_id"),
    "f_trips": (F_TRIPS, "id"),
    "week_average_by_region": (WEEK_AVERAGE_BY_REGION, None),
    "trip_quarantine": (QUARANTINE, None),
    "held_files": (HELD_FILES, None),
}

# The snowflake tables, dimensions first: the order runs are written in.
SNOWFLAKE = ("d_region", "d_datasource", "d_dates", "d_coord", "f_trips")
