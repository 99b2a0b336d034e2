"""Demand planning over the feed: pick-up hotspots and next week's trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.functions.times import round_to_day
from tripfold.operators.forecast import weekday_forecast
from tripfold.operators.hotspots import hotspot_drift, origin_hotspots
from tripfold.operators.validate import classify_lines, valid_trips
from tripfold.plans.feed import ROUNDED_DAY_SQL, VALID_TRIPS_SQL
from tripfold.session import materialize
from tripfold.sources.tables import read_feed


def origin_hotspot_clusters(spark: SparkSession, folder: str, cell_deg: float = 0.01, density: float = 3.0) -> DataFrame:
    """Dense pick-up areas per region from the origins of all valid trips."""
    return origin_hotspots(valid_trips(read_feed(spark, folder)), cell_deg, density)


def hotspot_drift_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Pick-up hotspots per region and 7-day bin, with the distance to the nearest one a bin earlier."""
    return hotspot_drift(valid_trips(read_feed(spark, folder)))


def region_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips per region label and rounded day, and the latest trip time among them.

    Lines without a region or time are left out, and so are trips dated after the
    day on which their file arrived: a trip can't be reported before it starts.
    """
    lines = classify_lines(read_feed(spark, folder)).where(
        F.col("reason").isNull() & F.col("region").isNotNull() & F.col("event_ts").isNotNull()
    )
    arrived = F.regexp_extract("src_file", r"dt=(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    possible = arrived.isNull() | (F.to_date("event_ts") <= arrived)
    return lines.where(possible).groupBy("region", round_to_day(F.col("event_ts")).alias("trip_day")).agg(
        F.count(F.lit(1)).alias("trips"), F.max("event_ts").alias("latest")
    )


def trip_demand_forecast(spark: SparkSession, folder: str, weeks: int = 4) -> DataFrame:
    """Trips per region for each of the 7 days after the feed's last complete day.

    A rounded day ends at noon, so the last one that is complete is the date half
    a day before the latest trip.
    """
    daily = materialize(region_daily_counts(spark, folder), "daily")
    end_day = daily.agg(F.to_date(F.max("latest") - F.expr("INTERVAL 12 HOURS"))).first()[0]
    return weekday_forecast(daily, end_day or dt.date(1970, 1, 1), weeks)


def trip_flow_matrix(spark: SparkSession, folder: str, cells_per_degree: int = 20) -> DataFrame:
    """Valid trips from each grid cell to each other, those the other way, and the share of the origin's trips."""
    def cell(side: str) -> list[Column]:
        lat, lon = F.col(f"{side}_lat"), F.col(f"{side}_lon")
        lon = F.when(lon == 180, -180.0).otherwise(lon)
        return [F.floor(lat * cells_per_degree).alias(f"{side}_cell_lat"), F.floor(lon * cells_per_degree).alias(f"{side}_cell_lon")]

    start, end = ["origin_cell_lat", "origin_cell_lon"], ["dst_cell_lat", "dst_cell_lon"]
    trips = valid_trips(read_feed(spark, folder)).select(*cell("origin"), *cell("dst"))
    flows = materialize(trips.groupBy(*start, *end).agg(F.count("*").alias("trips")), "flows")
    back = flows.select(*[F.col(c).alias(o) for c, o in zip(end + start, start + end)], F.lit(0).cast("long").alias("trips"), F.col("trips").alias("return_trips"))
    both = flows.withColumn("return_trips", F.lit(0).cast("long")).union(back).groupBy(*start, *end).agg(
        F.sum("trips").alias("trips"), F.sum("return_trips").alias("return_trips")
    )
    starting = flows.groupBy(*start).agg(F.sum("trips").alias("starting"))
    return both.where("trips > 0").join(starting, start).select(
        *start, *end, "trips", "return_trips", (F.col("trips") / F.col("starting")).alias("origin_share")
    )


def forecast_backtest(spark: SparkSession, folder: str, most_weeks: int = 8) -> DataFrame:
    """Per region and weeks of history: the error of the weekday mean on the last week, and which number of weeks does best.

    Ties go to fewer weeks. Days without trips count as zero, so only the days with
    trips are needed: each belongs to a weekday and lies a number of weeks back.
    """
    daily = materialize(region_daily_counts(spark, folder), "daily")
    end_day = daily.agg(F.to_date(F.max("latest"))).first()[0] or dt.date(1970, 1, 1)
    back = F.datediff(F.lit(end_day), "trip_day")
    weeks = range(1, most_weeks + 1)
    weekdays = daily.groupBy("region", F.pmod(back, F.lit(7)).alias("weekday")).agg(
        *[F.sum(F.when(F.floor(back / 7) == k, F.col("trips")).otherwise(0)).alias(f"back{k}") for k in range(most_weeks + 1)]
    )
    mean = {w: sum((F.col(f"back{k}") for k in range(2, w + 1)), F.col("back1")) / w for w in weeks}
    regions = weekdays.groupBy("region").agg(
        F.sum("back0").alias("actual_trips"),
        *[F.sum(mean[w]).alias(f"forecast{w}") for w in weeks],
        *[(F.sum(F.abs(F.col("back0") - mean[w])) / 7).alias(f"mae{w}") for w in weeks],
    )
    least = F.array_min(F.array(*[F.col(f"mae{w}") for w in weeks]))
    best = F.coalesce(*[F.when(F.col(f"mae{w}") <= least + 1e-9, w) for w in weeks])
    rows = F.array(*[
        F.struct(F.lit(w).alias("history_weeks"), F.col("actual_trips"), F.col(f"forecast{w}").alias("forecast_trips"), F.col(f"mae{w}").alias("mae"), (best == w).alias("best"))
        for w in weeks
    ])
    return regions.select("region", F.inline(rows))


# Reference SQL for the jobs above, over the feed registered as the view ``trips``.

TRIP_FLOW_MATRIX_SQL = f"""
WITH cells AS (
    SELECT floor(origin_lat * 20) AS a, floor(CASE origin_lon WHEN 180 THEN -180 ELSE origin_lon END * 20) AS b,
           floor(dst_lat * 20) AS c, floor(CASE dst_lon WHEN 180 THEN -180 ELSE dst_lon END * 20) AS d
    FROM ({VALID_TRIPS_SQL})
), flows AS (SELECT a, b, c, d, COUNT(*) AS n FROM cells GROUP BY ALL)
SELECT f.a::BIGINT, f.b::BIGINT, f.c::BIGINT, f.d::BIGINT, f.n, COALESCE(r.n, 0), f.n / SUM(f.n) OVER (PARTITION BY f.a, f.b)
FROM flows f LEFT JOIN flows r ON (r.a, r.b, r.c, r.d) = (f.c, f.d, f.a, f.b)
"""

FORECAST_BACKTEST_SQL = rf"""
WITH lines AS (
    SELECT region, event_ts, {ROUNDED_DAY_SQL} AS trip_day FROM ({VALID_TRIPS_SQL})
    WHERE region IS NOT NULL AND event_ts IS NOT NULL
      AND CAST(event_ts AS DATE) <= CAST(regexp_extract(src_file, 'dt=(\d{{4}}-\d{{2}}-\d{{2}})', 1) AS DATE)
), counts AS (SELECT region, trip_day, COUNT(*) AS n FROM lines GROUP BY ALL),
held AS (
    SELECT region, w, CAST(e - CAST(i AS INTEGER) AS DATE) AS held_day
    FROM (SELECT DISTINCT region FROM lines), (SELECT MAX(CAST(event_ts AS DATE)) AS e FROM lines), range(0, 7) a(i), range(1, 9) b(w)
), days AS (
    SELECT h.region, w, held_day, COALESCE(MAX(n) FILTER (trip_day = held_day), 0) AS actual,
           COALESCE(SUM(n) FILTER (trip_day < held_day), 0) / w AS forecast
    FROM held h LEFT JOIN counts c ON c.region = h.region AND (held_day - trip_day) % 7 = 0 AND held_day - trip_day BETWEEN 0 AND 7 * w
    GROUP BY h.region, w, held_day
), errors AS (
    SELECT region, w, SUM(actual) AS actual, SUM(forecast) AS forecast, AVG(abs(actual - forecast)) AS mae FROM days GROUP BY ALL
), close AS (SELECT *, mae <= MIN(mae) OVER (PARTITION BY region) + 1e-9 AS near FROM errors)
SELECT region, w, actual, forecast, mae, near AND w = MIN(CASE WHEN near THEN w END) OVER (PARTITION BY region) FROM close
"""

REFERENCE_SQL = {"trip_flow_matrix": TRIP_FLOW_MATRIX_SQL, "forecast_backtest": FORECAST_BACKTEST_SQL}
