"""Column functions against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from tripfold.functions.geodesic import (
    arc_from_chord_km,
    chord_limit_sq,
    chord_sq,
    ecef_km,
    ecef_km_py,
    vincenty_km_np,
)
from tripfold.functions.points import parse_point
from tripfold.functions.times import parse_trip_time, round_to_day


def test_round_to_day_nearest_midnight_and_noon_to_even(spark):
    rows = [
        ("2026-03-01 11:59:59",),  # before noon: same day
        ("2026-03-01 12:00:01",),  # after noon: next day
        ("2026-03-01 12:00:00",),  # noon, epoch day 20513 is odd: next day
        ("2026-03-02 12:00:00",),  # noon, epoch day 20514 is even: same day
        ("2026-03-31 23:59:59.999999",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "t string")
    got = [r.d for r in df.select(round_to_day(F.col("t").cast("timestamp_ntz")).alias("d")).collect()]

    def brute(text):
        if text is None:
            return None
        ts = dt.datetime.fromisoformat(text)
        base = dt.datetime(ts.year, ts.month, ts.day)
        rem = ts - base
        half = dt.timedelta(hours=12)
        epoch_day = (base - dt.datetime(1970, 1, 1)).days
        up = rem > half or (rem == half and epoch_day % 2 == 1)
        return (base + dt.timedelta(days=1 if up else 0)).date()

    assert got == [brute(r[0]) for r in rows]


def test_parse_trip_time_accepts_only_real_times(spark):
    cases = {
        "2026-03-01 08:15:00": dt.datetime(2026, 3, 1, 8, 15),
        "2026-03-01T08:15:00": dt.datetime(2026, 3, 1, 8, 15),
        "2026-03-01 08:15:00.25": dt.datetime(2026, 3, 1, 8, 15, 0, 250000),
        "2026-02-30 08:15:00": None,
        "2026-03-01 25:00:00": None,
        "01/03/2026 08:15": None,
        "NA": None,
        "": None,
        "2026-03-01 08:15:00 ": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_trip_time(F.col("t")).alias("ts")).collect()}
    assert got == cases


def test_parse_point_variants(spark):
    cases = {
        "POINT (14.5 50.1)": (50.1, 14.5),
        "POINT(14.5 50.1)": (50.1, 14.5),
        "point (-179.99 -33.5)": (-33.5, -179.99),
        "POINT EMPTY": None,
        "POINT (nan nan)": None,
        "POINT (1)": None,
        "14.5 50.1": None,
        "POINT (abc 50.1)": None,
        "POINT (14.5  50.1)": None,
        "POINT (14.5 95.0)": None,
        "POINT (190.0 10.0)": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r.p: (None if r.pt is None else (r.pt.lat, r.pt.lon))
           for r in df.select("p", parse_point(F.col("p")).alias("pt")).collect()}
    assert got == cases


def test_ecef_column_matches_python_twin(spark):
    rnd = random.Random(3)
    pts = [(rnd.uniform(-89.9, 89.9), rnd.uniform(-180, 180)) for _ in range(50)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    x, y, z = ecef_km(F.col("lat"), F.col("lon"))
    for (lat, lon), r in zip(pts, df.select(x.alias("x"), y.alias("y"), z.alias("z")).collect()):
        px, py, pz = ecef_km_py(lat, lon)
        assert math.isclose(r.x, px, abs_tol=1e-9)
        assert math.isclose(r.y, py, abs_tol=1e-9)
        assert math.isclose(r.z, pz, abs_tol=1e-9)


def test_vincenty_known_distances():
    # Published test line on WGS-84 (Flinders Peak to Buninyong): 54972.271 m.
    d = vincenty_km_np([-37.95103342], [144.42486789], [-37.65282114], [143.92649554])[0]
    assert abs(d - 54.972271) < 1e-5
    # A quarter meridian of WGS-84 is 10001.965729 km.
    q = vincenty_km_np([0.0], [0.0], [90.0], [0.0])[0]
    assert abs(q - 10001.965729) < 1e-5
    assert vincenty_km_np([10.0], [20.0], [10.0], [20.0])[0] == 0.0


def test_chord_threshold_agrees_with_ellipsoid_distance(spark):
    """The chord test decides 'under 10 km' like the ellipsoid distance does,
    away from a thin band around the threshold."""
    rnd = random.Random(11)
    rows = []
    for _ in range(400):
        lat = rnd.uniform(-85, 85)
        lon = rnd.uniform(-180, 180)
        dlat = rnd.uniform(-0.15, 0.15)
        dlon = rnd.uniform(-0.15, 0.15) / max(0.05, math.cos(math.radians(lat)))
        lon2 = ((lon + dlon + 180) % 360) - 180
        rows.append((lat, lon, max(-89.9, min(89.9, lat + dlat)), lon2))
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    p = ecef_km(F.col("a"), F.col("b"))
    q = ecef_km(F.col("c"), F.col("d"))
    c2 = chord_sq(*p, *q)
    got = df.select(
        (c2 < F.lit(chord_limit_sq(10.0))).alias("near"), arc_from_chord_km(c2).alias("km")
    ).collect()
    arr = np.array(rows)
    true_km = vincenty_km_np(arr[:, 0], arr[:, 1], arr[:, 2], arr[:, 3])
    checked = 0
    for r, km in zip(got, true_km):
        if abs(km - 10.0) > 0.05:
            checked += 1
            assert r.near == (km < 10.0)
        if km < 20:
            assert abs(r.km - km) < 0.05
    assert checked > 300


def test_lag_of_files_without_a_valid_date_is_left_out(spark):
    from tripfold.operators.feed_stats import late_arrivals
    from tripfold.sources.schemas import TRIP_FEED

    names = ["dt=2026-03-03/a.csv", "dt=2026-03-01/b.csv", "a.csv", "dt=2026-02-31/a.csv", ""]
    lines = [{"trip_line_id": i, "src_file": name, "datetime": "2026-03-01 23:00:00"} for i, name in enumerate(names)]
    found = late_arrivals(spark.createDataFrame(lines, TRIP_FEED)).collect()
    assert sorted((r.lag_days, r.lines, r.late_share) for r in found) == [(0, 1, 0.5), (2, 1, 0.5)]
