"""Streaming jobs over a few files: their tables, and how often they read what arrived."""

from __future__ import annotations

import datetime as dt

import pytest

from tripfold.sources import schemas
from tripfold.streaming import jobs

HERE, THERE = "POINT (14.42 50.08)", "POINT (14.52 50.03)"


def _line(line, region, time, origin=HERE, source="app"):
    row = {
        "trip_line_id": line, "src_file": "f", "region": region, "origin_coord": origin,
        "destination_coord": THERE, "datetime": time, "datasource": source,
    }
    return tuple(row[name] for name in schemas.TRIP_FEED.fieldNames())


def _arrive(spark, folder, name, lines):
    spark.createDataFrame(lines, schemas.TRIP_FEED).coalesce(1).write.parquet(f"{folder}/{name}")


@pytest.fixture()
def rows_read(monkeypatch):
    """Rows that the streams took from their files, for each batch; a file read twice counts twice."""
    read = []

    def run(stream, handle, checkpoint):
        writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        assert query.exception() is None
        read.extend(p["numInputRows"] for p in query.recentProgress if p["numInputRows"])

    monkeypatch.setattr(jobs, "run_available", run)
    return read


def test_daily_counts_read_each_file_once(spark, scratch, rows_read):
    # Made-up trips.
    _arrive(spark, f"{scratch}/in", "a", [
        _line(1, "Prague", "2018-05-10 08:00:00"),
        _line(2, "Prague", "2018-05-20 08:00:00"),
        _line(3, "Prague", "2018-05-13 08:00:00"),  # just in time
        _line(4, "Prague", "2018-05-13 07:59:59"),  # too late
        _line(5, None, "2018-05-21 08:00:00"),  # not counted, but the newest so far
        _line(6, "Turin", None),
        _line(7, "Turin", "2018-05-30 08:00:00", origin="POINT (1)"),
    ])
    jobs.daily_counts_with_lateness(spark, f"{scratch}/in/*", f"{scratch}/out")
    _arrive(spark, f"{scratch}/in", "b", [
        _line(8, "Prague", "2018-05-13 09:00:00"),  # too late after line 5
        _line(9, "Prague", "2018-05-20 09:00:00"),
        _line(9, "Prague", "2018-05-20 09:00:00"),
        _line(10, "Turin", "2018-05-14 12:00:00"),  # noon goes to the even day number
    ])
    days = jobs.daily_counts_with_lateness(spark, f"{scratch}/in/*", f"{scratch}/out")
    assert sorted(map(tuple, days.collect())) == [
        ("Prague", dt.date(2018, 5, 10), 1),
        ("Prague", dt.date(2018, 5, 13), 1),
        ("Prague", dt.date(2018, 5, 20), 3),
        ("Turin", dt.date(2018, 5, 15), 1),
    ]
    assert rows_read == [7, 4]


def test_merge_reads_only_the_newest_groups_of_a_day(spark, scratch):
    # Made-up trips.
    far = "POINT (9.19 45.46)"
    arrivals = [
        [
            _line(11, "Prague", "2018-05-10 08:00:00"),
            _line(12, None, "2018-05-10 09:00:00", origin=far, source=None),
            _line(13, "Prague", "2018-05-12 08:00:00"),
            _line(14, "Prague", None),
        ],
        [_line(21, "Turin", "2018-05-10 10:00:00"), _line(22, "Turin", "2018-05-10 10:00:00", origin="POINT (1)")],
        [_line(5, "Turin", "2018-05-10 07:00:00"), _line(31, "Turin", None)],  # older than the day's other lines
    ]
    for i, lines in enumerate(arrivals):
        _arrive(spark, f"{scratch}/in", f"arrival-{i}", lines)
        groups = jobs.similar_trip_merge(spark, f"{scratch}/in/*", f"{scratch}/out")
    assert sorted(map(tuple, groups.collect())) == [
        (5, "Turin", "app", dt.date(2018, 5, 10), 3),
        (12, None, None, dt.date(2018, 5, 10), 1),
        (13, "Prague", "app", dt.date(2018, 5, 12), 1),
        (14, "Prague", "app", None, 1),
        (31, "Turin", "app", None, 1),
    ]
    folders = {file.split("/out/groups/")[1].rpartition("/")[0] for file in groups.inputFiles() if "/out/groups/" in file}
    assert folders == {"trip_day=2018-05-10/batch=2", "trip_day=2018-05-12/batch=0"}
