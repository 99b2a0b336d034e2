"""Folding lines that arrive after a run into that run's groups.

Under the first-come rule a line's group depends only on the leaders before
it. Lines arriving after a run come after every line of the run, so the
run's own groups never change; a late line joins the earliest of the run's
leaders that is similar to it, or else the earliest similar leader among the
late lines before it, or leads a new group. The run's leaders are read back
from its facts (route, day, provider), ordered by fact id, which follows
leader order. Regrouping the run's leaders together with the late lines with
the ordinary grouping operator therefore gives the exact groups of loading
everything again, while only leaders and late lines are touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.functions.times import round_to_day
from tripfold.operators import similarity as sim
from tripfold.operators.validate import valid_trips
from tripfold.session import materialize

CHANGE_COLUMNS = (
    "fact_id", "leader_line_id", "region", "datasource", "trip_day",
    "origin_lat", "origin_lon", "dst_lat", "dst_lon",
    "count_before", "added", "count_after",
)


def fold_late_lines(run_facts: DataFrame, late_feed: DataFrame, radius_km: float = sim.DEFAULT_RADIUS_KM) -> DataFrame:
    """Group changes caused by ``late_feed``: grown facts of the run and new groups.

    ``run_facts`` is one run's facts with labels and routes (``id``,
    ``region``, ``datasource``, ``day``, the four route columns and
    ``count_grouped``). Rows: a grown fact has ``fact_id`` and no
    ``leader_line_id``; a new group has ``leader_line_id`` (its first late
    line) and no ``fact_id``.
    """
    typed = valid_trips(late_feed)
    hi = run_facts.agg(F.max("id")).first()[0]
    lo = typed.agg(F.min("trip_line_id")).first()[0]
    if hi is None or lo is None:
        shift = 0
    else:
        # Old leaders get ids below every late line id, keeping their order.
        shift = int(hi) + 1 - min(0, int(lo))
    old = run_facts.select(
        (F.col("id") - F.lit(shift)).alias("trip_line_id"),
        F.col("day").alias("event_ts"),
        F.col("origin_coord_lat").alias("origin_lat"),
        F.col("origin_coord_lon").alias("origin_lon"),
        F.col("dst_coord_lat").alias("dst_lat"),
        F.col("dst_coord_lon").alias("dst_lon"),
    )
    late = typed.select("trip_line_id", "event_ts", "origin_lat", "origin_lon", "dst_lat", "dst_lon")
    geo = materialize(sim.with_geometry(old.unionByName(late), radius_km), "late-geometry")
    assignment = sim.assign_leaders(geo, radius_km).join(late.select("trip_line_id"), "trip_line_id", "left_semi")
    sizes = assignment.groupBy("leader_line_id").agg(F.count(F.lit(1)).alias("added"))

    grown = sizes.where(F.col("leader_line_id") < 0).select(
        (F.col("leader_line_id") + F.lit(shift)).alias("id"), "added"
    ).join(run_facts, "id").select(
        F.col("id").alias("fact_id"),
        F.lit(None).cast("long").alias("leader_line_id"),
        "region", "datasource",
        F.col("day").cast("date").alias("trip_day"),
        F.col("origin_coord_lat").alias("origin_lat"),
        F.col("origin_coord_lon").alias("origin_lon"),
        F.col("dst_coord_lat").alias("dst_lat"),
        F.col("dst_coord_lon").alias("dst_lon"),
        F.col("count_grouped").alias("count_before"),
        "added",
        (F.col("count_grouped") + F.col("added")).alias("count_after"),
    )
    new = sizes.where(F.col("leader_line_id") >= 0).join(
        typed, F.col("leader_line_id") == F.col("trip_line_id")
    ).select(
        F.lit(None).cast("long").alias("fact_id"),
        "leader_line_id", "region", "datasource",
        round_to_day(F.col("event_ts")).alias("trip_day"),
        "origin_lat", "origin_lon", "dst_lat", "dst_lon",
        F.lit(0).cast("long").alias("count_before"),
        "added",
        F.col("added").alias("count_after"),
    )
    return grown.unionByName(new).select(*CHANGE_COLUMNS)
