"""Line validation: typed trips and the quarantine of lines that cannot load.

A line is valid when both points parse (see :mod:`tripfold.functions.points`)
and its time is either missing or a real calendar time. The first failing
field, in the order origin, destination, time, is the line's reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.functions.points import degrees, number_pair, point_numbers
from tripfold.functions.times import parse_trip_time

TYPED_COLUMNS = (
    "trip_line_id",
    "src_file",
    "region",
    "datasource",
    "event_ts",
    "origin_lat",
    "origin_lon",
    "dst_lat",
    "dst_lon",
)


def parse_fields(feed: DataFrame, axis_order: str = "lon_lat") -> DataFrame:
    """Feed columns plus ``event_ts`` and the four degree columns (null when invalid).

    Built as separate projections so every regex and cast runs once per row.
    """
    # One-element inline: later filters on parsed fields cannot be pushed
    # below it, so the regexes are not copied into the filter condition.
    texts = feed.select(
        F.inline(
            F.array(
                F.struct(
                    *[F.col(c) for c in feed.columns],
                    number_pair(F.col("origin_coord")).alias("_o"), number_pair(F.col("destination_coord")).alias("_d"),
                    parse_trip_time(F.col("datetime")).alias("event_ts"),
                )
            )
        )
    )
    o1, o2 = point_numbers(F.col("_o"))
    d1, d2 = point_numbers(F.col("_d"))
    numbers = texts.select(*feed.columns, "event_ts", o1.alias("_o1"), o2.alias("_o2"), d1.alias("_d1"), d2.alias("_d2"))
    olat, olon = degrees(F.col("_o1"), F.col("_o2"), axis_order)
    dlat, dlon = degrees(F.col("_d1"), F.col("_d2"), axis_order)
    return numbers.select(
        *feed.columns,
        "event_ts",
        olat.alias("origin_lat"), olon.alias("origin_lon"),
        dlat.alias("dst_lat"), dlon.alias("dst_lon"),
    )


def classify_lines(feed: DataFrame, axis_order: str = "lon_lat") -> DataFrame:
    """Every feed line with parsed fields, ``reason`` (null when valid) and ``value``."""
    parsed = parse_fields(feed, axis_order)
    o_bad = F.col("origin_lat").isNull() | F.col("origin_lon").isNull()
    d_bad = F.col("dst_lat").isNull() | F.col("dst_lon").isNull()
    t_bad = F.col("datetime").isNotNull() & F.col("event_ts").isNull()
    reason = (
        F.when(o_bad, F.lit("origin_coord"))
        .when(d_bad, F.lit("destination_coord"))
        .when(t_bad, F.lit("datetime"))
    )
    value = (
        F.when(o_bad, F.col("origin_coord"))
        .when(d_bad, F.col("destination_coord"))
        .when(t_bad, F.col("datetime"))
    )
    return parsed.select("*", reason.alias("reason"), value.alias("value"))


def valid_trips(feed: DataFrame, axis_order: str = "lon_lat") -> DataFrame:
    """Typed trips: one row per valid line, labels copied exactly."""
    return classify_lines(feed, axis_order).where(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def invalid_lines(feed: DataFrame, axis_order: str = "lon_lat") -> DataFrame:
    """One row per line that cannot load: its file, first failing field and raw value."""
    return (
        classify_lines(feed, axis_order)
        .where(F.col("reason").isNotNull())
        .select("trip_line_id", "src_file", "reason", "value")
    )


def lines_with_points(feed: DataFrame, axis_order: str = "lon_lat") -> DataFrame:
    """Lines whose two points parse, whatever their time."""
    return parse_fields(feed, axis_order).where(
        F.col("origin_lat").isNotNull() & F.col("origin_lon").isNotNull()
        & F.col("dst_lat").isNotNull() & F.col("dst_lon").isNotNull()
    ).select("trip_line_id", "region", "datasource", "origin_lat", "origin_lon", "dst_lat", "dst_lon")
