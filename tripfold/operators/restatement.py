"""Weekly averages that stay right when lines arrive late, as a list of corrections.

Lines are first counted by region, day and the weekly run that first sees them. All
later steps work on these counts, whose number depends on regions and weeks, not on
trips. For every run that brings a region new lines, its bins are built from all that
has arrived by then, and compared with those of the run before. A late line may lie
before a region's first day; that moves all its bins, so old ones are withdrawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfold.functions.times import epoch_day_nearest
from tripfold.session import materialize

#: Runs start on Mondays at this hour; they are numbered from the first Monday of 1970.
RUN_HOUR = 3
FIRST_MONDAY = "1970-01-05"


def first_run_after(time: Column) -> Column:
    """Number of the first weekly run at or after a zone-less time."""
    day = F.to_date(time)
    late = time > day.cast("timestamp_ntz") + F.expr(f"INTERVAL {RUN_HOUR} HOUR")
    return F.ceil((F.datediff(day, F.lit(FIRST_MONDAY).cast("date")) + late.cast("int")) / 7).cast("int")


def run_start() -> Column:
    """When the weekly run numbered ``run`` starts."""
    return F.expr(f"timestamp_ntz'{FIRST_MONDAY} 00:00:00' + make_dt_interval(run * 7, {RUN_HOUR})")


def weekly_corrections(typed: DataFrame, files: DataFrame, bin_days: int = 7) -> DataFrame:
    """One row per run and bin that the run added, changed or removed.

    ``typed`` has region, event_ts and src_file; ``files`` src_file and arrived_at.
    A line counts from the first run after its file's earliest arrival; lines of
    files without one, without region or without time never do. ``old_avg`` is null
    for added bins, ``new_avg`` for removed ones.
    """
    dated = typed.where("region IS NOT NULL AND event_ts IS NOT NULL")
    lines = dated.groupBy("region", "src_file", epoch_day_nearest(F.col("event_ts")).alias("day")).agg(F.count("*").alias("n"))
    logged = files.groupBy("src_file").agg(first_run_after(F.min("arrived_at")).alias("run")).where("run IS NOT NULL")
    arrived = materialize(lines.join(logged, "src_file").groupBy("region", "run", "day").agg(F.sum("n").alias("n")), "arrived-lines")

    so_far = Window.partitionBy("region").orderBy("run")
    runs = arrived.groupBy("region", "run").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    runs = runs.select("region", "run", F.min("first").over(so_far).alias("first"), F.max("last").over(so_far).alias("last"), F.lead("run").over(so_far).alias("next_run"))
    runs = materialize(runs, "region-runs")

    seen = arrived.select("region", F.col("run").alias("since"), "day", "n").join(runs, "region").where("since <= run")
    place = lambda day: F.floor((F.col(day) - F.col("first")) / bin_days).cast("int")
    counts = seen.groupBy("region", "run", place("day").alias("bin")).agg(F.sum("n").alias("n"))
    bins = runs.withColumn("bin", F.explode(F.sequence(F.lit(0), place("last")))).join(counts, ["region", "run", "bin"], "left")
    average = F.coalesce("n", F.lit(0)) / F.lit(float(bin_days))
    bins = materialize(bins.select("region", "run", "next_run", (F.col("first") + F.col("bin") * bin_days).alias("day"), average.alias("avg")), "weekly-bins")

    new = bins.select("region", "run", "day", F.col("avg").alias("new_avg"))
    old = bins.where("next_run IS NOT NULL").select("region", F.col("next_run").alias("run"), "day", F.col("avg").alias("old_avg"))
    changed = new.join(old, ["region", "run", "day"], "full").where(~F.col("old_avg").eqNullSafe(F.col("new_avg")))
    return changed.select(
        run_start().alias("run_start"),
        "region", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("bin_start"), "old_avg", "new_avg",
    )


def averages_after(corrections: DataFrame) -> DataFrame:
    """The weekly table that ``corrections``, up to any run, lead to: region, bin_start and weekly_avg."""
    last = corrections.groupBy("region", "bin_start").agg(F.max_by("new_avg", "run_start").alias("weekly_avg"))
    return last.where("weekly_avg IS NOT NULL")
