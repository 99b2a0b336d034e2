"""Corrections of the weekly averages against a rebuild of the whole table after every run."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from tripfold.operators.restatement import averages_after, weekly_corrections

MONDAY = dt.datetime(2026, 3, 2, 3)
WEEK = dt.timedelta(days=7)


def rebuilt(lines, arrivals, run):
    """{(region, bin start): average} from all lines that have arrived by ``run``."""
    seen = [(region, at.date()) for region, at, file in lines if region and at and arrivals.get(file, dt.datetime.max) <= run]
    table = {}
    for region in {r for r, _ in seen}:
        days = [d for r, d in seen if r == region]
        counts = Counter((d - min(days)).days // 7 for d in days)
        for i in range((max(days) - min(days)).days // 7 + 1):
            table[region, min(days) + i * WEEK] = counts[i] / 7
    return table


def test_corrections_lead_to_the_rebuilt_table_after_every_run(spark):
    rng = random.Random(2)
    # Files arrive over six weeks, one exactly when a run starts; "f0" is sent twice and "lost" is never logged.
    arrivals = {f"f{i}": MONDAY + dt.timedelta(hours=rng.randrange(-100, 900)) for i in range(1, 12)} | {"f0": MONDAY + WEEK}
    log = [*arrivals.items(), ("f0", MONDAY + 3 * WEEK), ("empty", MONDAY)]
    lines = []
    for _ in range(150):
        file = rng.choice([*arrivals, "lost"])
        at = arrivals.get(file, MONDAY) - dt.timedelta(days=rng.choice([1, 2, 3, 20, 40]))
        lines.append((rng.choice(["Keld", "Moor", "keld ", None]), rng.choice([at.replace(hour=8), at.replace(hour=9), None]), file))
    lines.append(("Rare", arrivals["f3"].replace(hour=1), "f3"))

    typed = spark.createDataFrame(lines, "region string, event_ts timestamp_ntz, src_file string")
    files = spark.createDataFrame(log, "src_file string, arrived_at timestamp_ntz")
    found = weekly_corrections(typed, files).cache()
    changes = {(r.run_start, r.region, r.bin_start): (r.old_avg, r.new_avg) for r in found.collect()}

    expected, before = {}, {}
    for run in (MONDAY + i * WEEK for i in range(-2, 9)):
        table = rebuilt(lines, arrivals, run)
        expected |= {(run, *at): (before.get(at), table.get(at)) for at in before | table if before.get(at) != table.get(at)}
        upto = averages_after(found.where(F.col("run_start") <= F.lit(run).cast("timestamp_ntz")))
        if run in (MONDAY + WEEK, MONDAY + 8 * WEEK):
            assert {(r.region, r.bin_start): r.weekly_avg for r in upto.collect()} == table
        before = table
    assert changes == expected and len({run for run, *_ in changes}) > 3
    assert any(new is None for _, new in changes.values())
    assert weekly_corrections(typed.limit(0), files).count() == 0
