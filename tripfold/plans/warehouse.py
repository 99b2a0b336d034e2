"""Jobs over the snowflake warehouse tables of a folder (all runs unless stated)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.operators import warehouse_queries as wq
from tripfold.operators.common import join_nullsafe
from tripfold.session import materialize, scratch_path
from tripfold.sources.schemas import SNOWFLAKE
from tripfold.sources.tables import read_table, read_tables
from tripfold.sources.warehouse import read_run, stamp_literal, write_run


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return read_tables(spark, folder, *names)


def warehouse_trip_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact with its region, datasource, day and route."""
    return wq.trip_view(*_t(spark, folder, "f_trips", "d_coord", "d_region", "d_dates", "d_datasource"))


def conform_warehouse_dimensions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One row per dimension value instead of one per run, with all facts pointing at it.

    Rows of equal value merge into the one with the smallest key; null equals null.
    Keys without a row in their dimension stay. The merged tables are written to
    ``target`` (a scratch folder by default); returned are the facts with their
    merged keys and their route's region key.
    """
    target = target or scratch_path(spark, "conformed")
    region, datasource, dates, coord, facts = _t(spark, folder, *SNOWFLAKE)

    def merged(dim: DataFrame, name: str, key: str, values: list[str]) -> DataFrame:
        """``key`` and the key that it merges into; writes the rows that stay."""
        kept = join_nullsafe(dim, dim.groupBy(*values).agg(F.min(key).alias("kept")), values)
        kept = materialize(kept, name)
        write_run(kept.where(F.col(key) == F.col("kept")), target, name)
        return kept

    def follow(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
        joined = rows.join(keys.select(key, "kept"), key, "left")
        return joined.withColumn(key, F.coalesce("kept", key)).drop("kept")

    regions = merged(region, "d_region", "d_region_id", ["region"])
    datasources = merged(datasource, "d_datasource", "d_datasource_id", ["datasource"])
    days = merged(dates, "d_dates", "d_date_id", ["datetime"])
    ends = [c for c in coord.columns if c.endswith(("_lat", "_lon"))]
    routes = merged(follow(coord, regions, "d_region_id"), "d_coord", "d_coord_id", ["d_region_id", *ends])

    facts = follow(follow(facts, datasources, "d_datasource_id"), days, "d_date_id")
    facts = facts.join(routes.select("d_coord_id", "kept", "d_region_id"), "d_coord_id", "left")
    facts = materialize(facts.withColumn("d_coord_id", F.coalesce("kept", "d_coord_id")), "facts")
    write_run(facts, target, "f_trips")
    return facts.select("id", "d_coord_id", "d_region_id", "d_datasource_id", "d_date_id", "count_grouped", "execution_datetime")


def region_trip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Trips (weighted by group size) and groups per region label."""
    return wq.trip_totals(*_t(spark, folder, "f_trips", "d_coord", "d_region"))


def top_regions(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """The k region labels with most trips."""
    return wq.top_region_labels(*_t(spark, folder, "f_trips", "d_coord", "d_region"), k=k)


def facts_in_top_regions(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Facts whose region label is among the k busiest."""
    return wq.facts_in_top(*_t(spark, folder, "f_trips", "d_coord", "d_region"), k=k)


def latest_datasource_in_top_regions(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """The datasource of the latest trip group across the k busiest regions."""
    return wq.latest_datasource_in_top(
        *_t(spark, folder, "f_trips", "d_coord", "d_region", "d_dates", "d_datasource"), k=k
    )


def regions_for_datasource(spark: SparkSession, folder: str, datasource: str = "ride_swift") -> DataFrame:
    """Distinct region labels in which a datasource has a trip group."""
    return wq.regions_of_datasource(
        *_t(spark, folder, "f_trips", "d_coord", "d_region", "d_datasource"), datasource=datasource
    )


def datasource_region_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per datasource: distinct regions with trip groups and total trips."""
    return wq.datasource_coverage(*_t(spark, folder, "f_trips", "d_coord", "d_region", "d_datasource"))


def latest_datasource_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: its latest day and that day's datasource."""
    return wq.latest_datasource_by_region(
        *_t(spark, folder, "f_trips", "d_coord", "d_region", "d_dates", "d_datasource")
    )


def latest_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The single trip group with the latest day, with its labels."""
    return wq.latest_fact(*_t(spark, folder, "f_trips", "d_coord", "d_region", "d_dates", "d_datasource"))


def top_routes_per_region(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k largest trip groups of each region with their routes."""
    return wq.top_routes(*_t(spark, folder, "f_trips", "d_coord", "d_region"), k=k)


def warehouse_daily_datasource_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and groups per run, datasource and trip day."""
    return wq.daily_datasource_trips(*_t(spark, folder, "f_trips", "d_datasource", "d_dates"))


def latest_run_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per region and day from the latest run that loaded each day."""
    return wq.latest_run_by_day(*_t(spark, folder, "f_trips", "d_coord", "d_region", "d_dates"))


def region_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Region labels grouped when they differ only in case or outer white space."""
    return wq.label_variants(read_table(spark, folder, "d_region"))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the declared key, not-null and foreign-key rules, one row per rule."""
    return wq.constraint_violations(dict(zip(SNOWFLAKE, _t(spark, folder, *SNOWFLAKE))))


def _latest_stamp(spark: SparkSession, folder: str):
    return read_table(spark, folder, "f_trips").agg(F.max("execution_datetime").alias("m")).first()["m"]


def current_run_facts(spark: SparkSession, folder: str, run: dt.datetime | None = None) -> DataFrame:
    """The facts of one run (default: the latest run in ``f_trips``), with labels."""
    stamp = run or _latest_stamp(spark, folder)
    labels = _t(spark, folder, "d_coord", "d_region", "d_dates", "d_datasource")
    return wq.run_facts(read_run(spark, folder, "f_trips", stamp), *labels, run=stamp_literal(stamp))


def run_comparison(
    spark: SparkSession, folder: str, run_a: dt.datetime | None = None, run_b: dt.datetime | None = None
) -> DataFrame:
    """Trips and groups per region in two runs, and the difference.

    Without stamps, compares the two runs of the one day that was loaded twice
    (earlier run as ``a``); runs are found from ``f_trips``.
    """
    if run_a is None or run_b is None:
        run_a, run_b = _rerun_day_pair(spark, folder)
    return wq.compare_runs(
        *_t(spark, folder, "f_trips", "d_coord", "d_region"), run_a=stamp_literal(run_a), run_b=stamp_literal(run_b)
    )


def _rerun_day_pair(spark: SparkSession, folder: str) -> tuple[dt.datetime, dt.datetime]:
    runs = (
        read_table(spark, folder, "f_trips")
        .select("execution_datetime")
        .distinct()
        .groupBy(F.to_date("execution_datetime").alias("d"))
        .agg(F.min("execution_datetime").alias("a"), F.max("execution_datetime").alias("b"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .orderBy("d")
        .first()
    )
    if runs is None:
        raise ValueError("no day with two runs; pass run_a and run_b")
    return runs["a"], runs["b"]


# Reference SQL for the questions above, over the warehouse tables registered
# as views under their own names. Used to test the DataFrame versions.

FACT_REGION_SQL = """
    f_trips f
    JOIN d_coord c ON f.d_coord_id = c.d_coord_id
    JOIN d_region r ON c.d_region_id = r.d_region_id
"""

WAREHOUSE_TRIP_VIEW_SQL = f"""
SELECT f.id, r.region, s.datasource, d.datetime AS day,
       c.origin_coord_lat, c.origin_coord_lon, c.dst_coord_lat, c.dst_coord_lon,
       f.count_grouped, f.execution_datetime
FROM {FACT_REGION_SQL}
    JOIN d_dates d ON f.d_date_id = d.d_date_id
    JOIN d_datasource s ON f.d_datasource_id = s.d_datasource_id
"""

REGION_TRIP_TOTALS_SQL = f"""
SELECT r.region, CAST(SUM(f.count_grouped) AS BIGINT) AS trips, COUNT(*) AS groups
FROM {FACT_REGION_SQL}
GROUP BY r.region
"""

TOP_REGIONS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY trips DESC, region) AS INTEGER) AS rank, region, trips
FROM (SELECT r.region, CAST(SUM(f.count_grouped) AS BIGINT) AS trips
      FROM {FACT_REGION_SQL}
      WHERE r.region IS NOT NULL GROUP BY r.region)
ORDER BY trips DESC, region LIMIT 2
"""

FACTS_IN_TOP_REGIONS_SQL = f"""
SELECT f.id, r.region, f.count_grouped, f.execution_datetime
FROM {FACT_REGION_SQL}
WHERE r.region IN (SELECT region FROM ({TOP_REGIONS_SQL}))
"""

LATEST_DATASOURCE_IN_TOP_REGIONS_SQL = f"""
SELECT datasource FROM ({WAREHOUSE_TRIP_VIEW_SQL})
WHERE region IN (SELECT region FROM ({TOP_REGIONS_SQL}))
ORDER BY day DESC NULLS LAST, datasource ASC NULLS LAST
LIMIT 1
"""

REGIONS_FOR_DATASOURCE_SQL = f"""
SELECT DISTINCT r.region
FROM {FACT_REGION_SQL}
    JOIN d_datasource s ON f.d_datasource_id = s.d_datasource_id
WHERE s.datasource = 'ride_swift'
"""

DATASOURCE_REGION_COVERAGE_SQL = f"""
SELECT s.datasource, COUNT(DISTINCT r.region) AS regions, CAST(SUM(f.count_grouped) AS BIGINT) AS trips
FROM {FACT_REGION_SQL}
    JOIN d_datasource s ON f.d_datasource_id = s.d_datasource_id
GROUP BY s.datasource
"""

LATEST_DATASOURCE_PER_REGION_SQL = f"""
WITH v AS (SELECT * FROM ({WAREHOUSE_TRIP_VIEW_SQL}) WHERE region IS NOT NULL),
     latest AS (SELECT region, MAX(day) AS latest_day FROM v GROUP BY region)
SELECT l.region, l.latest_day, MIN(v.datasource) AS datasource
FROM latest l LEFT JOIN v ON v.region = l.region AND v.day IS NOT DISTINCT FROM l.latest_day
GROUP BY l.region, l.latest_day
"""

LATEST_TRIP_SQL = f"""
SELECT id, day, datasource, region FROM ({WAREHOUSE_TRIP_VIEW_SQL})
ORDER BY day DESC NULLS LAST, datasource ASC NULLS LAST, id
LIMIT 1
"""

WAREHOUSE_DAILY_DATASOURCE_TRIPS_SQL = """
SELECT f.execution_datetime, s.datasource, CAST(d.datetime AS DATE) AS trip_day,
       CAST(SUM(f.count_grouped) AS BIGINT) AS trips, COUNT(*) AS groups
FROM f_trips f
    JOIN d_datasource s ON f.d_datasource_id = s.d_datasource_id
    JOIN d_dates d ON f.d_date_id = d.d_date_id
GROUP BY f.execution_datetime, s.datasource, CAST(d.datetime AS DATE)
"""

CONFORM_WAREHOUSE_DIMENSIONS_SQL = """
WITH r AS (SELECT d_region_id, MIN(d_region_id) OVER (PARTITION BY region) AS k FROM d_region),
s AS (SELECT d_datasource_id, MIN(d_datasource_id) OVER (PARTITION BY datasource) AS k FROM d_datasource),
d AS (SELECT d_date_id, MIN(d_date_id) OVER (PARTITION BY datetime) AS k FROM d_dates),
routes AS (SELECT c.* REPLACE (COALESCE(r.k, c.d_region_id) AS d_region_id) FROM d_coord c LEFT JOIN r USING (d_region_id)),
c AS (
    SELECT d_coord_id, d_region_id, MIN(d_coord_id) OVER (
        PARTITION BY d_region_id, origin_coord_lat, origin_coord_lon, dst_coord_lat, dst_coord_lon) AS k
    FROM routes
)
SELECT id, COALESCE(c.k, f.d_coord_id), c.d_region_id, COALESCE(s.k, f.d_datasource_id), COALESCE(d.k, f.d_date_id),
       count_grouped, execution_datetime
FROM f_trips f LEFT JOIN c ON f.d_coord_id = c.d_coord_id LEFT JOIN s ON f.d_datasource_id = s.d_datasource_id
LEFT JOIN d ON f.d_date_id = d.d_date_id
"""

REFERENCE_SQL = {
    "conform_warehouse_dimensions": CONFORM_WAREHOUSE_DIMENSIONS_SQL,
    "warehouse_trip_view": WAREHOUSE_TRIP_VIEW_SQL,
    "region_trip_totals": REGION_TRIP_TOTALS_SQL,
    "top_regions": TOP_REGIONS_SQL,
    "facts_in_top_regions": FACTS_IN_TOP_REGIONS_SQL,
    "latest_datasource_in_top_regions": LATEST_DATASOURCE_IN_TOP_REGIONS_SQL,
    "regions_for_datasource": REGIONS_FOR_DATASOURCE_SQL,
    "datasource_region_coverage": DATASOURCE_REGION_COVERAGE_SQL,
    "latest_datasource_per_region": LATEST_DATASOURCE_PER_REGION_SQL,
    "latest_trip": LATEST_TRIP_SQL,
    "warehouse_daily_datasource_trips": WAREHOUSE_DAILY_DATASOURCE_TRIPS_SQL,
}
