"""Loading runs into the warehouse, with expected rows written by hand, and the warehouse's declared rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripfold.functions.geodesic import vincenty_km_np
from tripfold.operators.warehouse_queries import constraint_violations, trip_view
from tripfold.sources import schemas
from tripfold.sources.tables import read_table

FEED = "trip_line_id long, src_file string, region string, origin_coord string, destination_coord string, datetime string, datasource string"
FIRST, SECOND = dt.datetime(2026, 3, 9, 3), dt.datetime(2026, 3, 16, 3, 0, 0, 5)
KEYS = {"d_region": "d_region_id", "d_datasource": "d_datasource_id", "d_dates": "d_date_id", "d_coord": "d_coord_id", "f_trips": "id"}


@pytest.fixture(scope="module")
def feed(spark):
    # Made-up lines: 2 joins 1, 3 has the route of 1 under another region, 4 has no labels but a provider, 5 is broken.
    start, end = "POINT (14 50)", "POINT (14.5 50.5)"
    lines = [
        (1, "a", "Keld", start, end, "2026-03-01 08:00:00", "swift"),
        (2, "a", "Keld", "POINT (14 50.01)", end, "2026-03-01 09:00:00", "slow"),
        (3, "a", "Moor", start, end, "2026-03-02 08:00:00", None),
        (4, "b", None, "POINT (10 10)", "POINT (11 11)", None, "slow"),
        (5, "b", "Keld", "POINT EMPTY", end, "2026-03-01 09:00:00", "swift"),
    ]
    return spark.createDataFrame(lines, FEED)


EXPECTED = {
    ("Keld", "swift", dt.datetime(2026, 3, 1), 2),
    ("Moor", None, dt.datetime(2026, 3, 2), 1),
    (None, "slow", None, 1),
}


def loaded(spark, root, stamp):
    view = trip_view(*[read_table(spark, root, n) for n in ("f_trips", "d_coord", "d_region", "d_dates", "d_datasource")])
    rows = view.where(F.col("execution_datetime") == F.lit(stamp).cast("timestamp_ntz")).collect()
    return sorted(((r.region, r.datasource, r.day, r.count_grouped) for r in rows), key=str)


def test_every_planted_violation_is_counted(spark):
    # Made-up keys with a null, repeats and references to rows that don't exist.
    planted = {
        "d_region": [(1,), (1,), (1,), (None,)],
        "d_datasource": [(1,), (2,)],
        "d_dates": [(None,), (None,)],
        "d_coord": [(1, 1), (2, 9), (2, None)],
        "f_trips": [(1, 1, 1, 1), (1, 7, 7, None), (2, 7, 2, 5), (None, None, 1, 5)],
    }
    columns = {"d_coord": ["d_coord_id", "d_region_id"], "f_trips": ["id", "d_coord_id", "d_datasource_id", "d_date_id"]}
    tables = {n: spark.createDataFrame(rows, ", ".join(f"{c} long" for c in columns.get(n, [KEYS[n]]))) for n, rows in planted.items()}
    found = {(r.rule, r.table_name, r.column_name): r.violations for r in constraint_violations(tables).collect()}
    assert len(found) == 17
    assert {rule: n for rule, n in found.items() if n} == {
        ("pk_null", "d_region", "d_region_id"): 1, ("pk_duplicate", "d_region", "d_region_id"): 2,
        ("pk_null", "d_dates", "d_date_id"): 2, ("pk_duplicate", "d_coord", "d_coord_id"): 1,
        ("pk_null", "f_trips", "id"): 1, ("pk_duplicate", "f_trips", "id"): 1,
        ("not_null", "f_trips", "d_coord_id"): 1, ("not_null", "f_trips", "d_date_id"): 1,
        ("foreign_key", "f_trips", "d_coord_id"): 2, ("foreign_key", "f_trips", "d_datasource_id"): 1,
        ("foreign_key", "f_trips", "d_date_id"): 3, ("foreign_key", "d_coord", "d_region_id"): 1,
    }
    empty = constraint_violations({n: spark.createDataFrame([], schemas.TABLES[n][0]) for n in KEYS}).collect()
    assert len(empty) == 17 and not any(r.violations for r in empty)


def test_paths_between_nearly_antipodal_points():
    ends = [(0, 0, 0.5, 179.5), (0.5, 179.7, 0, 0), (0, 0, 0, 180), (-30, 10, 30, -170), (50, 14, 50, 14)]
    km = vincenty_km_np(*zip(*ends))
    # Through a pole, a path between opposite points is half a meridian ellipse.
    assert km == pytest.approx([19936.288579, 19944.127421, 20003.931459, 20003.931459, 0], abs=1e-5)
