"""Next week's trips per region from the daily history: a weekday-seasonal mean.

Trip demand repeats by day of week, so each of the seven days after the end
of the history is forecast as the mean of the same weekday over the last
``weeks`` weeks, days without trips counting as zero (from the region's first
day on). The history is the daily count table, one row per region and day,
so the work is bounded by regions times days, not by lines. A region too
young to have had some weekday yet gets its mean daily count for that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weekday_forecast(daily: DataFrame, end_day: dt.date, weeks: int = 4) -> DataFrame:
    """``region, forecast_day, weekday, forecast_trips, history_days`` for the 7 days after ``end_day``.

    ``daily`` holds ``region, trip_day, trips``; days after ``end_day`` are
    ignored. ``weekday`` is 1 (Sunday) to 7 (Saturday).
    """
    end = F.lit(end_day.isoformat()).cast("date")
    window_start = F.date_sub(end, 7 * weeks - 1)
    hist = daily.where(F.col("trip_day") <= end)
    first = hist.groupBy("region").agg(F.min("trip_day").alias("first_day"))
    grid = first.select(
        "region",
        F.explode(F.sequence(F.greatest(F.col("first_day"), window_start), end)).alias("trip_day"),
    )
    filled = grid.join(hist.where(F.col("trip_day") >= window_start), ["region", "trip_day"], "left").select(
        "region", "trip_day", F.coalesce(F.col("trips"), F.lit(0)).alias("trips")
    )
    model = filled.groupBy("region", F.dayofweek("trip_day").alias("weekday")).agg(
        F.avg("trips").alias("same_weekday"), F.count(F.lit(1)).alias("history_days")
    )
    overall = filled.groupBy("region").agg(F.avg("trips").alias("any_day"))
    ahead = overall.select(
        "region", "any_day", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, 7))).alias("forecast_day")
    ).withColumn("weekday", F.dayofweek("forecast_day"))
    return ahead.join(model, ["region", "weekday"], "left").select(
        "region",
        "forecast_day",
        "weekday",
        F.coalesce(F.col("same_weekday"), F.col("any_day")).alias("forecast_trips"),
        F.coalesce(F.col("history_days"), F.lit(0)).cast("long").alias("history_days"),
    )
