"""Hotspot areas against a brute-force flood fill; the forecast on held-out weeks."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripfold.functions.geodesic import vincenty_km_np
from tripfold.operators.forecast import weekday_forecast
from tripfold.operators.hotspots import hotspot_drift, origin_hotspots
from tripfold.plans.demand import region_daily_counts, trip_demand_forecast
from tripfold.sources.schemas import TYPED_TRIPS


def _trip(i, region, lat, lon):
    return (i, "f", region, "src", dt.datetime(2024, 1, 1, 8), lat, lon, 0.0, 0.0)


def _brute_force(rows, cell_deg, density):
    counts = defaultdict(int)
    for r in rows:
        counts[(r[2], int((r[5] / cell_deg) // 1), int((r[6] / cell_deg) // 1))] += 1
    by_region = defaultdict(list)
    for (region, _, _), n in counts.items():
        by_region[region].append(n)
    dense = {k for k, n in counts.items() if n * len(by_region[k[0]]) >= density * sum(by_region[k[0]])}
    seen, areas = set(), []
    for start in sorted(dense, key=repr):
        if start in seen:
            continue
        stack, area = [start], []
        seen.add(start)
        while stack:
            reg, a, b = stack.pop()
            area.append((reg, a, b))
            for da in (-1, 0, 1):
                for db in (-1, 0, 1):
                    n = (reg, a + da, (b + db + 18000) % 36000 - 18000)
                    if n in dense and n not in seen:
                        seen.add(n)
                        stack.append(n)
        areas.append((start[0], len(area), sum(counts[c] for c in area)))
    return sorted(areas, key=repr)


def test_hotspots_match_flood_fill(spark):
    # Made-up origins: a diagonal chain, a lone dense cell, sparse cells, a
    # null region and a second region on the same cells (kept apart).
    rows, i = [], 0
    spots = [("A", 40.005, -3.705, 6), ("A", 40.015, -3.695, 5), ("A", 40.025, -3.685, 7),
             ("A", 40.505, -3.505, 9), ("A", 41.005, -3.005, 2), (None, 40.005, -3.705, 5),
             (None, 40.015, -3.705, 5), ("B", 40.005, -3.705, 8), ("B", -0.005, -0.005, 5),
             ("B", 0.005, 0.005, 5)]
    # A chain of touching cells running across several map tiles, with a bend.
    spots += [("C", 40.005 + 0.01 * k, -3.705, 5) for k in range(70)]
    spots += [("C", 40.695, -3.705 + 0.01 * k, 6) for k in range(1, 40)]
    # Cells on both sides of longitude 180 are one area.
    spots += [("D", -16.505, 179.995, 9), ("D", -16.505, -179.995, 9), ("D", -16.505, 178.005, 1)]
    for region, lat, lon, n in spots:
        for _ in range(n):
            i += 1
            rows.append(_trip(i, region, lat, lon))
    typed = spark.createDataFrame(rows, TYPED_TRIPS)
    got = origin_hotspots(typed, 0.01, 0.8).collect()
    assert sorted(((r["region"], r["cells"], r["trips"]) for r in got), key=repr) == _brute_force(rows, 0.01, 0.8)
    across = next(r for r in got if r["region"] == "D")
    assert abs(abs(across["center_lon"]) - 180) < 1e-9
    assert (round(across["west"], 6), round(across["east"], 6)) == (179.99, -179.99)
    by_region = defaultdict(list)
    for r in got:
        by_region[r["region"]].append((r["hotspot_rank"], r["trips"]))
    for ranks in by_region.values():
        ranks.sort()
        assert [k for k, _ in ranks] == list(range(1, len(ranks) + 1))
        assert [t for _, t in ranks] == sorted((t for _, t in ranks), reverse=True)


def test_forecast_recovers_a_weekly_pattern(spark):
    # Made-up history: a strict weekly pattern for six weeks; the last week is held out.
    pattern = [5, 9, 9, 10, 12, 20, 3]
    start = dt.date(2024, 3, 4)
    days = [start + dt.timedelta(days=k) for k in range(42)]
    rows = [("R", d, pattern[k % 7]) for k, d in enumerate(days)]
    rows += [("S", d, 4) for d in days[::2]]  # every other day, gaps are zero
    daily = spark.createDataFrame(rows, "region string, trip_day date, trips long")
    cut = days[34]
    got = weekday_forecast(daily, cut, weeks=4).collect()
    held_out = {(r[0], r[1]): r[2] for r in rows if r[1] > cut}
    r_rows = [g for g in got if g["region"] == "R"]
    assert len(r_rows) == 7
    for g in r_rows:
        assert g["forecast_trips"] == held_out[("R", g["forecast_day"])]
    s_total = sum(g["forecast_trips"] for g in got if g["region"] == "S")
    assert abs(s_total - 7 * 2.0) < 1e-9
    # A region seen on two days only still gets all seven days ahead.
    young = spark.createDataFrame(
        [("Y", days[33], 6), ("Y", days[34], 2)], "region string, trip_day date, trips long"
    )
    y_rows = weekday_forecast(young, cut, weeks=4).collect()
    assert sorted(r["forecast_day"] for r in y_rows) == [cut + dt.timedelta(days=k) for k in range(1, 8)]
    assert sorted(r["forecast_trips"] for r in y_rows) == [2.0] + [4.0] * 5 + [6.0]


def test_forecast_matches_pandas_rule(spark, tiny_dir):
    daily = region_daily_counts(spark, tiny_dir)
    pdf = daily.toPandas()
    end = pdf["trip_day"].max()
    got = weekday_forecast(daily, end, weeks=4).toPandas()
    expect = []
    for region, g in pdf.groupby("region"):
        first = max(g["trip_day"].min(), end - dt.timedelta(days=27))
        span = pd.date_range(first, end).date
        counts = dict(zip(g["trip_day"], g["trips"]))
        for k in range(1, 8):
            day = end + dt.timedelta(days=k)
            same = [counts.get(d, 0) for d in span if (day - d).days % 7 == 0]
            if not same:
                same = [counts.get(d, 0) for d in span]
            expect.append((region, day, sum(same) / len(same)))
    got_rows = sorted((r.region, r.forecast_day, round(r.forecast_trips, 9)) for r in got.itertuples())
    assert got_rows == sorted((a, b, round(c, 9)) for a, b, c in expect)


def test_forecast_follows_the_last_complete_day_whatever_wrong_dates_say(spark, tiny_dir, scratch):
    """The second feed has a line made up for the test: a trip dated long after its file arrived."""
    feed = spark.read.parquet(f"{tiny_dir}/trips.parquet")
    wrong = feed.where("region IS NOT NULL AND origin_coord LIKE 'POINT (%' AND datetime LIKE '2026-05-1%'").limit(1)
    wrong = wrong.selectExpr(*[f"'2062-04-11 08:00:00' AS {c}" if c == "datetime" else c for c in feed.columns])
    feed.unionByName(wrong).write.parquet(f"{scratch}/trips.parquet")
    forecast = sorted(map(tuple, trip_demand_forecast(spark, tiny_dir).collect()))
    assert sorted({r[1] for r in forecast}) == [dt.date(2026, 6, k) for k in range(1, 8)]
    assert sum(r[3] > 0 for r in forecast) > len(forecast) / 2
    assert sorted(map(tuple, trip_demand_forecast(spark, scratch).collect())) == forecast


def test_hotspots_are_followed_from_bin_to_bin(spark):
    # Made-up origins: an area that moves east across longitude 180, one that appears in the second bin, and an empty third bin.
    spots = [(0, 10.005, 179.985, 9), (7, 10.005, -179.975, 8), (13, 10.005, -179.965, 7), (7, 12.005, 170.005, 9), (21, 10.005, 180.0, 9)]
    spots += [(day, 20.005 + k / 10, 170.005, 1) for day in (0, 7, 21) for k in range(20)]
    rows = []
    for day, lat, lon, n in spots:
        for _ in range(n):
            rows.append((len(rows), "f", "A", "s", dt.datetime(2024, 1, 1, 8) + dt.timedelta(days=day), lat, lon, 0.0, 0.0))
    rows += [(9000, "f", None, "s", rows[0][4], 1.0, 1.0, 0.0, 0.0), (9001, "f", "A", "s", None, 1.0, 1.0, 0.0, 0.0)]
    got = {((r.bin_start - dt.date(2024, 1, 1)).days, r.cell_lat, r.cell_lon): r for r in hotspot_drift(spark.createDataFrame(rows, TYPED_TRIPS)).collect()}
    assert {k: (r.cells, r.trips) for k, r in got.items()} == {(0, 1000, 17998): (1, 9), (7, 1000, -17998): (2, 15), (7, 1200, 17000): (1, 9), (21, 1000, -18000): (1, 9)}
    assert got[0, 1000, 17998].moved_km is None and got[21, 1000, -18000].moved_km is None
    assert got[21, 1000, -18000].centre_lon == -180
    centre = -(179.975 * 8 + 179.965 * 7) / 15
    expected = vincenty_km_np([10.005, 12.005], [centre, 170.005], [10.005] * 2, [179.985] * 2)
    assert [got[7, 1000, -17998].moved_km, got[7, 1200, 17000].moved_km] == pytest.approx(list(expected), abs=1e-6)
