"""Fill a warehouse from a whole feed, as the weekly runs that would have loaded it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.operators import similarity as sim
from tripfold.operators.load import RUN, build_runs, group_rows
from tripfold.operators.restatement import first_run_after, run_start
from tripfold.operators.validate import classify_lines
from tripfold.session import materialize
from tripfold.sources.schemas import SNOWFLAKE
from tripfold.sources.tables import read_feed, read_feed_files, read_tables
from tripfold.sources.warehouse import create_warehouse, publish_runs

#: More than the number of days in the years 1 to 9999, so that each run's days have numbers of their own.
DAYS = 1 << 23


def replay_weekly_runs(
    spark: SparkSession, feed: DataFrame, files: DataFrame, root: str, radius_km: float = sim.DEFAULT_RADIUS_KM
) -> DataFrame:
    """Load every line of ``feed`` with the first weekly run after its file's earliest arrival in ``files``.

    Trips are merged within their run only. All runs are grouped and written
    together, so their number adds no jobs. Each run gets its own rows in the five
    snowflake tables and the quarantine, with keys above those of all other runs.
    Repeating it gives the same rows and keys. Lines of files that the log lacks are
    held back: ``held_files`` counts them by file, under the last run. Without any
    logged file there is no run, and nothing is written. Returns the merged groups:
    execution_datetime, leader_line_id, region, datasource, trip_day, count_grouped.
    """
    create_warehouse(spark, root)
    logged = files.groupBy("src_file").agg(first_run_after(F.min("arrived_at")).alias("run")).where("run IS NOT NULL")
    logged = materialize(logged.select("src_file", "run", run_start().alias(RUN)), "logged-files")
    lines = materialize(classify_lines(feed).join(logged, "src_file", "left"), "classified")
    stamps = [row[0] for row in lines.where("run IS NOT NULL").select(RUN).distinct().orderBy(RUN).collect()]

    typed = lines.where("reason IS NULL AND run IS NOT NULL")
    geo = sim.with_geometry(typed, radius_km).withColumn("day", F.col("run").cast("long") * DAYS + F.col("day"))
    assignment = sim.assign_leaders(materialize(geo.select("trip_line_id", "day", *sim.ECEF, *sim.CELLS), "geometry"), radius_km)
    leaders = materialize(group_rows(typed, assignment, RUN), "leaders")
    if stamps:
        rows = build_runs(leaders, dict(zip(SNOWFLAKE, read_tables(spark, root, *SNOWFLAKE))), stamps)
        quarantine = lines.where("reason IS NOT NULL AND run IS NOT NULL")
        publish_runs(root, stamps, rows | {"trip_quarantine": quarantine})
        held = lines.where("run IS NULL").groupBy("src_file").agg(F.count("*").alias("lines"))
        publish_runs(root, stamps[-1:], {"held_files": held.withColumn(RUN, F.lit(stamps[-1]).cast("timestamp_ntz"))})
    return leaders.select(RUN, "leader_line_id", "region", "datasource", "trip_day", "count_grouped")


def replay_feed_as_weekly_runs(spark: SparkSession, feed_folder: str, root: str) -> DataFrame:
    """Replay the feed and its file log in ``feed_folder`` into the warehouse at ``root``."""
    return replay_weekly_runs(spark, read_feed(spark, feed_folder), read_feed_files(spark, feed_folder), root)
