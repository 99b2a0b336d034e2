"""Jobs that judge and mend what arrives: feed files, providers' lines and region labels."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripfold.functions.times import parse_trip_time
from tripfold.operators.restatement import weekly_corrections
from tripfold.operators.validate import classify_lines, valid_trips
from tripfold.plans.feed import VALID_TRIPS_SQL
from tripfold.session import materialize
from tripfold.sources.tables import read_feed, read_feed_files

CONTENT = ("region", "origin_coord", "destination_coord", "datetime", "datasource")


def reconcile_feed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed file: how often it was logged, its first log entry, and whether all declared lines arrived."""
    logged = read_feed_files(spark, folder).groupBy("src_file").agg(
        F.count("*").alias("deliveries"),
        F.min(F.struct("arrived_at", "file_id", "declared_lines")).alias("entry"),
        F.lit(0).cast("long").alias("received_lines"),
    )
    received = read_feed(spark, folder).groupBy("src_file").agg(F.count("*").alias("received_lines"))
    files = logged.unionByName(received, allowMissingColumns=True).groupBy("src_file").agg(
        F.coalesce(F.sum("deliveries"), F.lit(0)).alias("deliveries"),
        F.max("entry").alias("entry"),
        F.sum("received_lines").alias("received_lines"),
    )
    got, declared = F.col("received_lines"), F.col("entry.declared_lines")
    status = (
        F.when(F.col("deliveries") == 0, "unlogged")
        .when(got == declared, "complete")
        .when(got == 0, "lost")
        .when(declared.isNull(), "unchecked")
        .when(got < declared, "short")
        .otherwise("excess")
    )
    return files.select(
        "src_file", "deliveries", F.col("entry.arrived_at").alias("arrived_at"),
        declared.alias("declared_lines"), "received_lines", status.alias("status"),
    )


def restate_weekly_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Every correction that the weekly loads make to the stored averages when late lines arrive.

    :func:`tripfold.operators.restatement.averages_after` turns them into the table itself.
    """
    return weekly_corrections(valid_trips(read_feed(spark, folder)), read_feed_files(spark, folder))


def datasource_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider: its lines, those with each of four faults, and the share without any.

    Faults: the line can't load, repeats an earlier line's content, arrived more than
    a day after the trip, or has no region. Lines of equal content are counted
    together first, so a line that is sent thousands of times costs one row.
    Line ids are unique.
    """
    arrived = F.regexp_extract("src_file", r"dt=(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    late = F.coalesce(F.datediff(arrived, F.to_date(parse_trip_time(F.col("datetime")))) > 1, F.lit(False))
    contents = read_feed(spark, folder).select(*CONTENT, "trip_line_id", late.alias("late")).groupBy(*CONTENT).agg(
        F.count("*").alias("lines"), F.count_if("late").alias("late_lines"), F.min_by("late", "trip_line_id").alias("first_late")
    )
    lines, invalid, unlabelled = F.col("lines"), F.col("reason").isNotNull(), F.col("region").isNull()
    clean = F.count_if(~invalid & ~unlabelled & ~F.col("first_late"))
    return classify_lines(contents).groupBy("datasource").agg(
        F.sum(lines).alias("lines"),
        F.sum(F.when(invalid, lines).otherwise(0)).alias("invalid_lines"),
        F.sum(lines - 1).alias("repeated_lines"),
        F.sum("late_lines").alias("late_lines"),
        F.sum(F.when(unlabelled, lines).otherwise(0)).alias("unlabelled_lines"),
        (clean / F.sum(lines)).alias("clean_share"),
    )


@F.pandas_udf(StringType())
def tidy_label(labels: pd.Series) -> pd.Series:
    """Labels in composed Unicode form without outer white space."""
    return labels.map({raw: unicodedata.normalize("NFC", raw).strip() for raw in labels.dropna().unique()})


@F.pandas_udf(StringType())
def label_name(tidy: pd.Series) -> pd.Series:
    """What spellings of one label share: lower case; null where a label says nothing."""
    return tidy.map({t: t.lower() if t.lower() not in ("", "na") else None for t in tidy.dropna().unique()})


def repair_region_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid trip with one spelling per region; missing regions come from trips that start in the same 0.1-degree cell."""
    trips = valid_trips(read_feed(spark, folder)).select(
        "trip_line_id", F.col("region").alias("region_raw"),
        F.floor(F.col("origin_lat") * 10).alias("cell_lat"), F.floor(F.col("origin_lon") * 10).alias("cell_lon"),
        tidy_label("region").alias("tidy"),
    )
    trips = materialize(trips.withColumn("name", label_name("tidy")), "named-trips")
    counts = trips.where("name IS NOT NULL").groupBy("cell_lat", "cell_lon", "name", "tidy").agg(F.count("*").alias("n"))
    most = lambda what: F.min(F.struct(-F.col("n"), what))[what]
    spellings = counts.groupBy("name", "tidy").agg(F.sum("n").alias("n")).groupBy("name").agg(most("tidy").alias("spelling"))
    cells = counts.groupBy("cell_lat", "cell_lon", "name").agg(F.sum("n").alias("n")).groupBy("cell_lat", "cell_lon").agg(most("name").alias("name"))
    nearby = cells.join(spellings, "name").select("cell_lat", "cell_lon", F.col("spelling").alias("nearby"))
    named = trips.where("name IS NOT NULL").join(spellings, "name").select("trip_line_id", "region_raw", F.col("spelling").alias("region"))
    unnamed = trips.where("name IS NULL").join(nearby, ["cell_lat", "cell_lon"], "left").select("trip_line_id", "region_raw", F.col("nearby").alias("region"))
    status = F.when(F.col("region") == F.col("region_raw"), "kept")
    return named.withColumn("status", F.coalesce(status, F.lit("respelled"))).union(
        unnamed.withColumn("status", F.coalesce(status, F.when(F.col("region").isNotNull(), "filled"), F.lit("unknown")))
    )


# Reference SQL for the jobs above, over the tables registered as views by name.

RECONCILE_FEED_DELIVERIES_SQL = """
WITH entries AS (
    SELECT *, COUNT(*) OVER (PARTITION BY src_file) AS deliveries,
           row_number() OVER (PARTITION BY src_file ORDER BY arrived_at, file_id) AS rn
    FROM feed_files
), received AS (SELECT src_file, COUNT(*) AS n FROM trips GROUP BY src_file)
SELECT COALESCE(e.src_file, r.src_file) AS src_file, COALESCE(deliveries, 0) AS deliveries, arrived_at, declared_lines,
       COALESCE(n, 0) AS received_lines,
       CASE WHEN deliveries IS NULL THEN 'unlogged' WHEN COALESCE(n, 0) = declared_lines THEN 'complete'
            WHEN n IS NULL THEN 'lost' WHEN declared_lines IS NULL THEN 'unchecked'
            WHEN n < declared_lines THEN 'short' ELSE 'excess' END AS status
FROM (SELECT * FROM entries WHERE rn = 1) e FULL JOIN received r ON e.src_file = r.src_file
"""

DATASOURCE_QUALITY_SCORECARD_SQL = rf"""
WITH flags AS (
    SELECT t.datasource, v.trip_line_id IS NULL AS invalid, t.region IS NULL AS unlabelled,
           t.trip_line_id > MIN(t.trip_line_id) OVER (
               PARTITION BY t.region, t.origin_coord, t.destination_coord, t.datetime, t.datasource) AS repeated,
           COALESCE(TRY_CAST(regexp_extract(t.src_file, 'dt=(\d{{4}}-\d{{2}}-\d{{2}})', 1) AS DATE) - CAST(
               CASE WHEN regexp_matches(t.datetime, '^\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?$')
                    THEN TRY_CAST(replace(t.datetime, 'T', ' ') AS TIMESTAMP) END AS DATE) > 1, false) AS late
    FROM trips t LEFT JOIN (SELECT DISTINCT trip_line_id FROM ({VALID_TRIPS_SQL})) v USING (trip_line_id)
)
SELECT datasource, COUNT(*), COUNT(*) FILTER (invalid), COUNT(*) FILTER (repeated), COUNT(*) FILTER (late),
       COUNT(*) FILTER (unlabelled), COUNT(*) FILTER (NOT (invalid OR repeated OR late OR unlabelled)) / COUNT(*)
FROM flags GROUP BY datasource
"""

REPAIR_REGION_LABELS_SQL = f"""
WITH tidied AS (
    SELECT trip_line_id, region, floor(origin_lat * 10) AS a, floor(origin_lon * 10) AS b,
           regexp_replace(nfc_normalize(region), '^\\s+|\\s+$', '', 'g') AS tidy
    FROM ({VALID_TRIPS_SQL})
), named AS (SELECT *, CASE WHEN lower(tidy) NOT IN ('', 'na') THEN lower(tidy) END AS name FROM tidied),
spellings AS (
    SELECT name, tidy AS spelling FROM named WHERE name IS NOT NULL GROUP BY name, tidy
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY COUNT(*) DESC, tidy) = 1
), cells AS (
    SELECT a, b, name FROM named WHERE name IS NOT NULL GROUP BY a, b, name
    QUALIFY row_number() OVER (PARTITION BY a, b ORDER BY COUNT(*) DESC, name) = 1
), mended AS (
    SELECT n.trip_line_id, n.region AS region_raw, n.name, s.spelling AS mended
    FROM named n LEFT JOIN cells c USING (a, b) LEFT JOIN spellings s ON s.name = COALESCE(n.name, c.name)
)
SELECT trip_line_id, region_raw, mended, CASE WHEN mended = region_raw THEN 'kept' WHEN name IS NOT NULL THEN 'respelled'
       WHEN mended IS NOT NULL THEN 'filled' ELSE 'unknown' END
FROM mended
"""

REFERENCE_SQL = {
    "reconcile_feed_deliveries": RECONCILE_FEED_DELIVERIES_SQL,
    "datasource_quality_scorecard": DATASOURCE_QUALITY_SCORECARD_SQL,
    "repair_region_labels": REPAIR_REGION_LABELS_SQL,
}
