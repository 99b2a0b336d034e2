"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from tripfold.plans import demand, feed, quality, warehouse

TABLES = ("trips", "feed_files", "d_region", "d_datasource", "d_dates", "d_coord", "f_trips")

CASES = [(module, name) for module in (feed, quality, demand, warehouse) for name in module.REFERENCE_SQL]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("module,name", CASES, ids=[n for _m, n in CASES])
def test_job_matches_reference_sql(spark, folder, duck, module, name):
    df = getattr(module, name)(spark, folder)
    expect = duck.execute(module.REFERENCE_SQL[name]).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expect)
    assert _rows(got) == _rows(expect)
