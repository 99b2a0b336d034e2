"""Jobs over the raw trip feed of a folder (``<folder>/trips.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.functions.times import round_to_day
from tripfold.operators import feed_stats as fs
from tripfold.operators.timeseries import day_bins, weekly_average
from tripfold.operators.validate import valid_trips
from tripfold.sources.tables import read_feed


def parse_trip_points(spark: SparkSession, folder: str, axis_order: str = "lon_lat") -> DataFrame:
    """Four degree columns for every line whose two WKT points parse."""
    return fs.trip_points(read_feed(spark, folder), axis_order)


def parse_trip_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every line's parsed time and whether it was missing, fine or bad."""
    return fs.trip_times(read_feed(spark, folder))


def round_trip_day(spark: SparkSession, folder: str) -> DataFrame:
    """Every parseable trip time with its day rounded to the nearest midnight."""
    return fs.trip_days(read_feed(spark, folder))


def trip_length_km(spark: SparkSession, folder: str) -> DataFrame:
    """WGS-84 ellipsoid distance origin to destination per line whose points parse."""
    return fs.trip_lengths(read_feed(spark, folder)).select("trip_line_id", "length_km")


def validate_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that cannot load, with its first failing field."""
    return fs.quarantined_lines(read_feed(spark, folder))


def typed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines as typed trips (no write)."""
    return valid_trips(read_feed(spark, folder))


def daily_trips_by_region_datasource(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips per region, datasource and rounded day, before merging."""
    return fs.daily_trips(read_feed(spark, folder))


def datasource_mix_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each datasource's share of its region's valid trips."""
    return fs.datasource_mix(read_feed(spark, folder))


def busiest_days_per_region(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k days with most valid trips in each region."""
    return fs.busiest_days(read_feed(spark, folder), k)


def hourly_trip_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips per region by hour of day of the trip start."""
    return fs.hourly_profile(read_feed(spark, folder))


def trip_length_stats_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Trip length count, min, mean, exact median and max per region."""
    return fs.length_stats(read_feed(spark, folder))


def duplicate_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines repeating an earlier line's content, linked to the first such line."""
    return fs.repeated_lines(read_feed(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per day of lag between trip date and file arrival date."""
    return fs.late_arrivals(read_feed(spark, folder))


def origin_cell_density(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips per region and 0.01-degree origin cell."""
    return fs.origin_cells(read_feed(spark, folder))


def trip_distance_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips per region and trip-length band, every band present."""
    return fs.distance_bands(read_feed(spark, folder))


def anomalous_region_days(spark: SparkSession, folder: str) -> DataFrame:
    """Region-days with a trip count far above the region's usual level."""
    return fs.anomalous_days(read_feed(spark, folder))


def distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct routes among valid lines with their first line and line count."""
    return fs.routes(read_feed(spark, folder))


def stratified_trip_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample with a fixed share of every region's valid trips."""
    return fs.stratified_sample(read_feed(spark, folder), fraction, seed)


def _region_days(spark: SparkSession, folder: str) -> DataFrame:
    trips = valid_trips(read_feed(spark, folder)).where(F.col("event_ts").isNotNull())
    return trips.select("region", round_to_day(F.col("event_ts")).alias("trip_day"))


def seven_day_counts(spark: SparkSession, folder: str, bin_days: int = 7) -> DataFrame:
    """Trips per region in 7-day bins from each region's first day, empty bins as 0."""
    return day_bins(_region_days(spark, folder), bin_days)


def weekly_avg_by_region(spark: SparkSession, folder: str, bin_days: int = 7) -> DataFrame:
    """Mean trips per day per region in 7-day bins from the region's first day."""
    return weekly_average(day_bins(_region_days(spark, folder), bin_days), bin_days)


# Reference SQL for some of the jobs above, over the feed registered as the
# view ``trips``. Used to test the DataFrame versions.

VALID_TRIPS_SQL = r"""
WITH parts AS (
    SELECT trip_line_id, src_file, region, datasource, datetime,
           regexp_extract(origin_coord, '^[^(]*\(([+-]?(?:\d+\.?\d*|\.\d+)) ([+-]?(?:\d+\.?\d*|\.\d+))\)', 1) AS o1,
           regexp_extract(origin_coord, '^[^(]*\(([+-]?(?:\d+\.?\d*|\.\d+)) ([+-]?(?:\d+\.?\d*|\.\d+))\)', 2) AS o2,
           regexp_extract(destination_coord, '^[^(]*\(([+-]?(?:\d+\.?\d*|\.\d+)) ([+-]?(?:\d+\.?\d*|\.\d+))\)', 1) AS d1,
           regexp_extract(destination_coord, '^[^(]*\(([+-]?(?:\d+\.?\d*|\.\d+)) ([+-]?(?:\d+\.?\d*|\.\d+))\)', 2) AS d2,
           CASE WHEN regexp_matches(datetime, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                THEN TRY_CAST(replace(datetime, 'T', ' ') AS TIMESTAMP) END AS event_ts
    FROM trips
), typed AS (
    SELECT *, TRY_CAST(o1 AS DOUBLE) AS origin_lon, TRY_CAST(o2 AS DOUBLE) AS origin_lat,
              TRY_CAST(d1 AS DOUBLE) AS dst_lon, TRY_CAST(d2 AS DOUBLE) AS dst_lat
    FROM parts
)
SELECT trip_line_id, src_file, region, datasource, datetime, event_ts,
       origin_lat, origin_lon, dst_lat, dst_lon,
       CAST(floor(epoch_us(event_ts) / 86400000000) AS BIGINT) AS base_day,
       epoch_us(event_ts) - CAST(floor(epoch_us(event_ts) / 86400000000) AS BIGINT) * 86400000000 AS rem_us
FROM typed
WHERE abs(origin_lon) <= 180 AND abs(origin_lat) <= 90
  AND abs(dst_lon) <= 180 AND abs(dst_lat) <= 90
  AND (datetime IS NULL OR event_ts IS NOT NULL)
"""

ROUNDED_DAY_SQL = """
    DATE '1970-01-01' + CAST(base_day + CASE
        WHEN rem_us > 43200000000 OR (rem_us = 43200000000 AND base_day % 2 <> 0) THEN 1 ELSE 0 END AS INTEGER)
"""

DAILY_TRIPS_BY_REGION_DATASOURCE_SQL = f"""
SELECT region, datasource, {ROUNDED_DAY_SQL} AS trip_day, COUNT(*) AS trips
FROM ({VALID_TRIPS_SQL}) WHERE event_ts IS NOT NULL
GROUP BY ALL
"""

SEVEN_DAY_COUNTS_SQL = f"""
WITH days AS (
    SELECT region, {ROUNDED_DAY_SQL} AS trip_day
    FROM ({VALID_TRIPS_SQL}) WHERE event_ts IS NOT NULL AND region IS NOT NULL
), span AS (
    SELECT region, MIN(trip_day) AS first_day, MAX(trip_day) AS last_day FROM days GROUP BY region
), bins AS (
    SELECT s.region, CAST(s.first_day + CAST(7 * g.k AS INTEGER) AS DATE) AS bin_start
    FROM span s, LATERAL (SELECT unnest(range(0, (s.last_day - s.first_day) // 7 + 1)) AS k) g
), counted AS (
    SELECT d.region, CAST(s.first_day + CAST(7 * ((d.trip_day - s.first_day) // 7) AS INTEGER) AS DATE) AS bin_start,
           COUNT(*) AS trips
    FROM days d JOIN span s USING (region) GROUP BY ALL
)
SELECT b.region, b.bin_start, COALESCE(c.trips, 0) AS trips
FROM bins b LEFT JOIN counted c USING (region, bin_start)
"""

DUPLICATE_TRIP_LINES_SQL = """
WITH keyed AS (
    SELECT trip_line_id,
           MIN(trip_line_id) OVER w AS first_line_id,
           COUNT(*) OVER w AS copies
    FROM trips
    WINDOW w AS (PARTITION BY region, origin_coord, destination_coord, datetime, datasource)
)
SELECT trip_line_id, first_line_id, copies FROM keyed WHERE trip_line_id <> first_line_id
"""

LATE_ARRIVAL_PROFILE_SQL = r"""
WITH times AS (
    SELECT src_file,
           CASE WHEN regexp_matches(datetime, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                THEN TRY_CAST(replace(datetime, 'T', ' ') AS TIMESTAMP) END AS event_ts
    FROM trips
), lags AS (
    SELECT CAST(TRY_CAST(regexp_extract(src_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE)
                - CAST(event_ts AS DATE) AS INTEGER) AS lag_days
    FROM times WHERE event_ts IS NOT NULL
)
SELECT lag_days, COUNT(*) AS lines, COUNT(*) / SUM(COUNT(*)) OVER () AS late_share
FROM lags WHERE lag_days IS NOT NULL GROUP BY lag_days
"""

REFERENCE_SQL = {
    "daily_trips_by_region_datasource": DAILY_TRIPS_BY_REGION_DATASOURCE_SQL,
    "seven_day_counts": SEVEN_DAY_COUNTS_SQL,
    "duplicate_trip_lines": DUPLICATE_TRIP_LINES_SQL,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
}
