"""Reports over the raw trip feed, before any merging.

Every function takes the feed as delivered (``trip_line_id``, ``src_file`` and
the five text fields) and returns a small aggregate. Labels are kept as exact
text; a null label is its own group. Aggregations are partial (map-side
combine) before their shuffle, so hot regions or days cost no more than cold
ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfold.functions.geodesic import geodesic_km
from tripfold.functions.times import parse_trip_time, round_to_day, time_status
from tripfold.operators.common import join_nullsafe
from tripfold.operators.ranks import kth_smallest
from tripfold.operators.validate import classify_lines, lines_with_points, parse_fields, valid_trips

FEED_FIELDS = ("region", "origin_coord", "destination_coord", "datetime", "datasource")


def _dated(feed: DataFrame) -> DataFrame:
    """Valid lines with a time, plus ``trip_day`` (nearest midnight)."""
    return (
        valid_trips(feed)
        .where(F.col("event_ts").isNotNull())
        .withColumn("trip_day", round_to_day(F.col("event_ts")))
    )


def _share(count: Column, keys: list[str]) -> Column:
    return count / F.sum(count).over(Window.partitionBy(*keys))


# --- parsing outputs -------------------------------------------------------

def trip_points(feed: DataFrame, axis_order: str = "lon_lat") -> DataFrame:
    """Four degree columns for every line whose two points parse."""
    return lines_with_points(feed, axis_order).select(
        "trip_line_id", "origin_lat", "origin_lon", "dst_lat", "dst_lon"
    )


def trip_times(feed: DataFrame) -> DataFrame:
    """Every line: ``status`` ('ok', 'null' or 'bad') and the parsed time."""
    return feed.select(
        "trip_line_id",
        time_status(F.col("datetime")).alias("status"),
        parse_trip_time(F.col("datetime")).alias("event_ts"),
    )


def trip_days(feed: DataFrame) -> DataFrame:
    """Every line with a parseable time and its day, rounded to the nearest midnight."""
    ts = feed.select("trip_line_id", parse_trip_time(F.col("datetime")).alias("event_ts"))
    return ts.where(F.col("event_ts").isNotNull()).select(
        "trip_line_id", "event_ts", round_to_day(F.col("event_ts")).alias("trip_day")
    )


def trip_lengths(feed: DataFrame) -> DataFrame:
    """Ellipsoidal length (km) origin to destination for lines whose points parse."""
    pts = lines_with_points(feed)
    return pts.select(
        "trip_line_id",
        "region",
        geodesic_km(F.col("origin_lat"), F.col("origin_lon"), F.col("dst_lat"), F.col("dst_lon")).alias(
            "length_km"
        ),
    )


def quarantined_lines(feed: DataFrame) -> DataFrame:
    """Every line that cannot load, with the first failing field and its raw text."""
    return (
        classify_lines(feed)
        .where(F.col("reason").isNotNull())
        .select("trip_line_id", "src_file", "reason", "value")
    )


# --- counts ----------------------------------------------------------------

def daily_trips(feed: DataFrame) -> DataFrame:
    """Valid trips per region, datasource and rounded day."""
    return (
        _dated(feed)
        .groupBy("region", "datasource", "trip_day")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def datasource_mix(feed: DataFrame) -> DataFrame:
    """Each datasource's share of its region's valid lines (time may be missing)."""
    counts = valid_trips(feed).groupBy("region", "datasource").agg(F.count(F.lit(1)).alias("trips"))
    return counts.withColumn("share", _share(F.col("trips"), ["region"]))


def busiest_days(feed: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` days with most valid trips per region (ties: earlier day first)."""
    counts = (
        _dated(feed)
        .where(F.col("region").isNotNull())
        .groupBy("region", "trip_day")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy("region").orderBy(F.desc("trips"), "trip_day")
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("region", F.col("rank").cast("int").alias("rank"), "trip_day", "trips")
    )


def hourly_profile(feed: DataFrame) -> DataFrame:
    """Valid trips per region by hour of the (unrounded) start time."""
    counts = (
        valid_trips(feed)
        .where(F.col("event_ts").isNotNull())
        .groupBy("region", F.hour("event_ts").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return counts.withColumn("share", _share(F.col("trips"), ["region"]))


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Lines per whole-day lag between trip date and the arrival date of their file.

    Lines of files whose name has no valid date are left out.
    """
    arrival = F.regexp_extract(F.col("src_file"), r"dt=(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    ts = feed.select(
        arrival.alias("arrival"), parse_trip_time(F.col("datetime")).alias("event_ts")
    ).where(F.col("event_ts").isNotNull() & F.col("arrival").isNotNull())
    counts = ts.groupBy(
        F.datediff("arrival", F.to_date("event_ts")).cast("int").alias("lag_days")
    ).agg(F.count(F.lit(1)).alias("lines"))
    return counts.withColumn("late_share", F.col("lines") / F.sum("lines").over(Window.partitionBy()))


def origin_cells(feed: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Valid trips per region and origin cell of a ``cell_deg`` grid, with shares."""
    scale = 1.0 / cell_deg
    counts = (
        valid_trips(feed)
        .groupBy(
            "region",
            F.floor(F.col("origin_lat") * F.lit(scale)).cast("long").alias("cell_lat"),
            F.floor(F.col("origin_lon") * F.lit(scale)).cast("long").alias("cell_lon"),
        )
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return counts.withColumn("share", _share(F.col("trips"), ["region"]))


# Distance bands (km), left-closed: label, lower bound, upper bound.
DISTANCE_BANDS = [("0-1", 0.0, 1.0), ("1-2", 1.0, 2.0), ("2-5", 2.0, 5.0), ("5-10", 5.0, 10.0), ("10+", 10.0, None)]


def distance_bands(feed: DataFrame) -> DataFrame:
    """Valid trips per region in fixed length bands, every band present."""
    trips = valid_trips(feed)
    length = geodesic_km(F.col("origin_lat"), F.col("origin_lon"), F.col("dst_lat"), F.col("dst_lon"))
    band = None
    for label, _lo, hi in DISTANCE_BANDS:
        cond = F.lit(True) if hi is None else (F.col("length_km") < F.lit(hi))
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    counts = (
        trips.select("region", length.alias("length_km"))
        .groupBy("region", band.alias("band"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    labels = F.array(*[F.lit(b[0]) for b in DISTANCE_BANDS])
    grid = counts.select("region").distinct().select("region", F.explode(labels).alias("band"))
    full = join_nullsafe(grid, counts, ["region", "band"], "left").select(
        "region", "band", F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips")
    )
    return full.withColumn("share", _share(F.col("trips"), ["region"]))


def length_stats(feed: DataFrame) -> DataFrame:
    """Per region: trips, min, mean, exact lower median and max of trip length (km)."""
    lengths = trip_lengths(feed)
    basic = lengths.groupBy("region").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("length_km").alias("min_km"),
        F.avg("length_km").alias("mean_km"),
        F.max("length_km").alias("max_km"),
    )
    median = kth_smallest(lengths, ["region"], "length_km", 0.5).select(
        "region", F.col("kth_value").alias("median_km")
    )
    return join_nullsafe(basic, median, ["region"]).select(
        "region", "trips", "min_km", "mean_km", "median_km", "max_km"
    )


def anomalous_days(feed: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Region-days whose trip count exceeds the region's mean + ``sigmas`` std devs."""
    daily = (
        _dated(feed)
        .where(F.col("region").isNotNull())
        .groupBy("region", "trip_day")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    stats = daily.groupBy("region").agg(
        F.avg("trips").alias("mean_trips"), F.stddev_pop("trips").alias("sd")
    )
    return (
        daily.join(stats, "region")
        .where((F.col("sd") > 0) & (F.col("trips") > F.col("mean_trips") + F.lit(sigmas) * F.col("sd")))
        .select(
            "region", "trip_day", "trips", "mean_trips",
            ((F.col("trips") - F.col("mean_trips")) / F.col("sd")).alias("z"),
        )
    )


def repeated_lines(feed: DataFrame) -> DataFrame:
    """Lines whose five feed fields repeat an earlier line, linked to the first one."""
    keys = list(FEED_FIELDS)
    firsts = feed.groupBy(*keys).agg(
        F.min("trip_line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") > 1)
    return (
        join_nullsafe(feed.select("trip_line_id", *keys), firsts, keys)
        .where(F.col("trip_line_id") > F.col("first_line_id"))
        .select("trip_line_id", "first_line_id", "copies")
    )


def routes(feed: DataFrame) -> DataFrame:
    """Distinct routes (region and exact parsed ends) with first line id and line count."""
    return (
        valid_trips(feed)
        .groupBy("region", "origin_lat", "origin_lon", "dst_lat", "dst_lon")
        .agg(F.min("trip_line_id").alias("first_line_id"), F.count(F.lit(1)).alias("lines"))
    )


def stratified_sample(feed: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` valid lines from each region, reproducibly.

    Each line gets a seeded hash; a region keeps its lines with the smallest
    ``(hash, trip_line_id)``. The cut per region is found with the exact rank
    search, so no region is ever sorted in one task.
    """
    trips = valid_trips(feed).withColumn("_h", F.xxhash64(F.lit(seed), F.col("trip_line_id")))
    cut = kth_smallest(
        trips, ["region"], "_h", fraction, tiebreak="trip_line_id"
    ).select("region", F.col("kth_value").alias("_cut_h"), F.col("kth_tiebreak").alias("_cut_id"))
    keep = (F.col("_h") < F.col("_cut_h")) | (
        (F.col("_h") == F.col("_cut_h")) & (F.col("trip_line_id") <= F.col("_cut_id"))
    )
    return join_nullsafe(trips, cut, ["region"]).where(keep).select(
        "trip_line_id", "region", "datasource", "event_ts",
        "origin_lat", "origin_lon", "dst_lat", "dst_lon",
    )


def parsed_feed(feed: DataFrame) -> DataFrame:
    """The feed with typed columns next to the raw text (for ad hoc use)."""
    return parse_fields(feed)
