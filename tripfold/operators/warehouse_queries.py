"""Questions over the run-stamped snowflake warehouse.

Facts reach their region only through the route dimension:
``f_trips -> d_coord -> d_region``, and their day and provider through
``d_dates`` and ``d_datasource``. All lookups are inner joins on surrogate
keys, so a fact pointing at a missing row drops out. Every run keeps its own
copy of each dimension, so labels are compared as text, never by key, when
runs are combined.

``d_region``, ``d_datasource`` and ``d_dates`` grow only with the number of
runs; ``d_coord`` and ``f_trips`` grow with the data, so their join is left
to a shuffle (adaptive execution may still broadcast a small side at run
time). Top-k per group uses a two-step salted window so a hot region is never
sorted in one task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripfold.operators.common import join_nullsafe


def facts_with_region(f_trips: DataFrame, d_coord: DataFrame, d_region: DataFrame) -> DataFrame:
    """Facts with their route columns and region label (inner joins)."""
    coords = d_coord.select(
        "d_coord_id", "d_region_id", "origin_coord_lat", "origin_coord_lon", "dst_coord_lat", "dst_coord_lon"
    )
    regions = d_region.select("d_region_id", "region")
    return f_trips.join(coords, "d_coord_id").join(regions, "d_region_id")


def trip_view(
    f_trips: DataFrame, d_coord: DataFrame, d_region: DataFrame, d_dates: DataFrame, d_datasource: DataFrame
) -> DataFrame:
    """Every fact with its region, datasource, day and route."""
    dates = d_dates.select("d_date_id", F.col("datetime").alias("day"))
    sources = d_datasource.select("d_datasource_id", "datasource")
    return (
        facts_with_region(f_trips, d_coord, d_region)
        .join(dates, "d_date_id")
        .join(sources, "d_datasource_id")
        .select(
            "id", "region", "datasource", "day",
            "origin_coord_lat", "origin_coord_lon", "dst_coord_lat", "dst_coord_lon",
            "count_grouped", "execution_datetime",
        )
    )


def trip_totals(f_trips: DataFrame, d_coord: DataFrame, d_region: DataFrame) -> DataFrame:
    """Trips (sum of group sizes) and groups per region label; null is one label."""
    return facts_with_region(f_trips, d_coord, d_region).groupBy("region").agg(
        F.sum("count_grouped").cast("long").alias("trips"), F.count(F.lit(1)).alias("groups")
    )


def top_region_labels(f_trips: DataFrame, d_coord: DataFrame, d_region: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` non-null labels with most trips; ties go to the label sorting first."""
    totals = trip_totals(f_trips, d_coord, d_region).where(F.col("region").isNotNull())
    w = Window.orderBy(F.desc("trips"), F.asc("region"))
    return (
        totals.orderBy(F.desc("trips"), F.asc("region"))
        .limit(k)
        .select(F.row_number().over(w).cast("int").alias("rank"), "region", "trips")
    )


def facts_in_top(f_trips: DataFrame, d_coord: DataFrame, d_region: DataFrame, k: int = 2) -> DataFrame:
    """Facts whose region label is among the top ``k`` by trips."""
    top = top_region_labels(f_trips, d_coord, d_region, k).select("region")
    facts = facts_with_region(f_trips, d_coord, d_region)
    # ``top`` has at most k rows, so broadcasting it is bounded by construction.
    return facts.join(F.broadcast(top), "region", "left_semi").select(
        "id", "region", "count_grouped", "execution_datetime"
    )


def latest_datasource_in_top(
    f_trips: DataFrame, d_coord: DataFrame, d_region: DataFrame, d_dates: DataFrame, d_datasource: DataFrame, k: int = 2
) -> DataFrame:
    """One row: the datasource of the latest fact across the top ``k`` regions."""
    top = top_region_labels(f_trips, d_coord, d_region, k).select("region")
    view = trip_view(f_trips, d_coord, d_region, d_dates, d_datasource)
    return (
        view.join(F.broadcast(top), "region", "left_semi")
        .orderBy(F.desc_nulls_last("day"), F.asc_nulls_last("datasource"))
        .limit(1)
        .select("datasource")
    )


def regions_of_datasource(
    f_trips: DataFrame, d_coord: DataFrame, d_region: DataFrame, d_datasource: DataFrame, datasource: str
) -> DataFrame:
    """Distinct region labels where ``datasource`` (exact, case-sensitive) has a fact."""
    sources = d_datasource.where(F.col("datasource") == F.lit(datasource)).select("d_datasource_id")
    return (
        facts_with_region(f_trips, d_coord, d_region)
        .join(sources, "d_datasource_id", "left_semi")
        .select("region")
        .distinct()
    )


def datasource_coverage(
    f_trips: DataFrame, d_coord: DataFrame, d_region: DataFrame, d_datasource: DataFrame
) -> DataFrame:
    """Per datasource label: distinct non-null regions and total trips."""
    sources = d_datasource.select("d_datasource_id", "datasource")
    facts = facts_with_region(f_trips, d_coord, d_region).join(sources, "d_datasource_id")
    # Distinct (datasource, region) first: a partial aggregate, then a count.
    pairs = facts.groupBy("datasource", "region").agg(F.sum("count_grouped").alias("t"))
    return pairs.groupBy("datasource").agg(
        F.count("region").alias("regions"), F.sum("t").cast("long").alias("trips")
    )


def latest_datasource_by_region(
    f_trips: DataFrame, d_coord: DataFrame, d_region: DataFrame, d_dates: DataFrame, d_datasource: DataFrame
) -> DataFrame:
    """Per non-null region: its latest day and the first datasource (nulls last) on it."""
    view = trip_view(f_trips, d_coord, d_region, d_dates, d_datasource).where(F.col("region").isNotNull())
    latest = view.groupBy("region").agg(F.max("day").alias("latest_day"))
    on_day = join_nullsafe(view, latest, ["region"]).where(F.col("day").eqNullSafe(F.col("latest_day")))
    return on_day.groupBy("region", "latest_day").agg(F.min("datasource").alias("datasource"))


def latest_fact(
    f_trips: DataFrame, d_coord: DataFrame, d_region: DataFrame, d_dates: DataFrame, d_datasource: DataFrame
) -> DataFrame:
    """The one fact with the latest day (ties: datasource, nulls last, then id)."""
    return (
        trip_view(f_trips, d_coord, d_region, d_dates, d_datasource)
        .orderBy(F.desc_nulls_last("day"), F.asc_nulls_last("datasource"), F.asc("id"))
        .limit(1)
        .select("id", "day", "datasource", "region")
    )


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int, salt_buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k per group by ``order``, with ``rank``.

    First each group is split into ``salt_buckets`` slices by a hash of the
    whole row and the top k of every slice is kept; then the survivors (at
    most ``k * salt_buckets`` per group) are ranked once more. The result is
    exact and no task sorts a whole group.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*keys, "_salt").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return local.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= k)


def top_routes(f_trips: DataFrame, d_coord: DataFrame, d_region: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest facts of every region label (ties by id), with their routes."""
    facts = facts_with_region(f_trips, d_coord, d_region).select(
        "region", "id", "count_grouped",
        "origin_coord_lat", "origin_coord_lon", "dst_coord_lat", "dst_coord_lon", "execution_datetime",
    )
    ranked = top_k_per_group(facts, ["region"], [F.desc("count_grouped"), F.asc("id")], k)
    return ranked.select(
        "region", "rank", "id", "count_grouped",
        "origin_coord_lat", "origin_coord_lon", "dst_coord_lat", "dst_coord_lon", "execution_datetime",
    )


def daily_datasource_trips(f_trips: DataFrame, d_datasource: DataFrame, d_dates: DataFrame) -> DataFrame:
    """Trips and groups per run, datasource label and trip day."""
    sources = d_datasource.select("d_datasource_id", "datasource")
    dates = d_dates.select("d_date_id", F.to_date("datetime").alias("trip_day"))
    return (
        f_trips.join(sources, "d_datasource_id")
        .join(dates, "d_date_id")
        .groupBy("execution_datetime", "datasource", "trip_day")
        .agg(F.sum("count_grouped").cast("long").alias("trips"), F.count(F.lit(1)).alias("groups"))
    )


def latest_run_by_day(f_trips: DataFrame, d_coord: DataFrame, d_region: DataFrame, d_dates: DataFrame) -> DataFrame:
    """Trips per region and day, counting only the latest run that loaded each day."""
    dates = d_dates.select("d_date_id", F.col("datetime").alias("day"))
    facts = facts_with_region(f_trips, d_coord, d_region).join(dates, "d_date_id")
    latest = facts.groupBy("day").agg(F.max("execution_datetime").alias("run"))
    kept = join_nullsafe(facts, latest, ["day"]).where(F.col("execution_datetime") == F.col("run"))
    return kept.groupBy("region", "day", "run").agg(F.sum("count_grouped").cast("long").alias("trips")).select(
        "region", "day", "trips", "run"
    )


def compare_runs(f_trips: DataFrame, d_coord: DataFrame, d_region: DataFrame, run_a: Column, run_b: Column) -> DataFrame:
    """Per region label in either run: trips and groups of each, and the trip difference."""
    facts = facts_with_region(f_trips, d_coord, d_region).where(
        (F.col("execution_datetime") == run_a) | (F.col("execution_datetime") == run_b)
    )
    in_a = (F.col("execution_datetime") == run_a)
    in_b = (F.col("execution_datetime") == run_b)
    out = facts.groupBy("region").agg(
        F.sum(F.when(in_a, F.col("count_grouped")).otherwise(0)).cast("long").alias("trips_a"),
        F.sum(F.when(in_b, F.col("count_grouped")).otherwise(0)).cast("long").alias("trips_b"),
        F.count(F.when(in_a, F.lit(1))).alias("groups_a"),
        F.count(F.when(in_b, F.lit(1))).alias("groups_b"),
    )
    return out.withColumn("trips_diff", F.col("trips_b") - F.col("trips_a"))


def run_facts(
    f_trips: DataFrame, d_coord: DataFrame, d_region: DataFrame, d_dates: DataFrame, d_datasource: DataFrame, run: Column
) -> DataFrame:
    """The facts of one run stamp, with labels and day."""
    facts = f_trips.where(F.col("execution_datetime") == run)
    return trip_view(facts, d_coord, d_region, d_dates, d_datasource).select(
        "id", "region", "datasource", "day", "count_grouped"
    )


@F.pandas_udf(StringType())
def normalize_label(labels: pd.Series) -> pd.Series:
    """Unicode NFC, outer white space removed, then Unicode lower case."""
    return labels.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def label_variants(d_region: DataFrame) -> DataFrame:
    """Region labels grouped by normalized text, with variant, row and run counts."""
    return (
        d_region.withColumn("region_norm", normalize_label(F.col("region")))
        .groupBy("region_norm")
        .agg(
            F.count_distinct("region").alias("variants"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("execution_datetime").alias("runs"),
        )
    )


# Declared rules of the warehouse: (rule, table, column, parent table, parent key).
CONSTRAINTS = [
    ("pk_null", "d_region", "d_region_id", None, None),
    ("pk_duplicate", "d_region", "d_region_id", None, None),
    ("pk_null", "d_datasource", "d_datasource_id", None, None),
    ("pk_duplicate", "d_datasource", "d_datasource_id", None, None),
    ("pk_null", "d_dates", "d_date_id", None, None),
    ("pk_duplicate", "d_dates", "d_date_id", None, None),
    ("pk_null", "d_coord", "d_coord_id", None, None),
    ("pk_duplicate", "d_coord", "d_coord_id", None, None),
    ("pk_null", "f_trips", "id", None, None),
    ("pk_duplicate", "f_trips", "id", None, None),
    ("not_null", "f_trips", "d_coord_id", None, None),
    ("not_null", "f_trips", "d_datasource_id", None, None),
    ("not_null", "f_trips", "d_date_id", None, None),
    ("foreign_key", "f_trips", "d_coord_id", "d_coord", "d_coord_id"),
    ("foreign_key", "f_trips", "d_datasource_id", "d_datasource", "d_datasource_id"),
    ("foreign_key", "f_trips", "d_date_id", "d_dates", "d_date_id"),
    ("foreign_key", "d_coord", "d_region_id", "d_region", "d_region_id"),
]


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared rule with its number of violating rows (zeros included).

    Each table is read once. Keys and the references to them meet in one
    aggregate by value, which counts how often each column holds the value; all
    rules follow from these counts. Frequent references are counted before the
    shuffle, so none makes a task large.
    """
    names = {(table, column): f"{table}.{column}" for _, table, column, _, _ in CONSTRAINTS}
    referred = {(table, column): names[parent, key] for _, table, column, parent, key in CONSTRAINTS if parent}
    held = None
    for table in dict.fromkeys(table for table, _ in names):
        values = [
            F.struct(F.lit(referred.get(at, name)).alias("key"), F.lit(name).alias("held_by"), F.col(at[1]).cast("long").alias("value"))
            for at, name in names.items() if at[0] == table
        ]
        rows = tables[table].select(F.inline(F.array(*values)))
        held = rows if held is None else held.unionByName(rows)
    counts = held.groupBy("key", "value").agg(*[F.count_if(F.col("held_by") == name).alias(name) for name in names.values()])

    def violations(rule: str, at: tuple[str, str]) -> Column:
        own, missing = F.col(f"`{names[at]}`"), F.col("value").isNull()
        if rule == "pk_duplicate":
            return F.when(~missing & (own > 0), own - 1)
        if rule == "foreign_key":
            return F.when(~missing & (F.col(f"`{referred[at]}`") == 0), own)
        return F.when(missing, own)

    totals = counts.agg(*[
        F.coalesce(F.sum(violations(rule, (table, column))), F.lit(0)).cast("long").alias(f"rule_{i}")
        for i, (rule, table, column, _, _) in enumerate(CONSTRAINTS)
    ])
    return totals.select(F.inline(F.array(*[
        F.struct(
            F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"), F.col(f"rule_{i}").alias("violations"),
        )
        for i, (rule, table, column, _, _) in enumerate(CONSTRAINTS)
    ])))
