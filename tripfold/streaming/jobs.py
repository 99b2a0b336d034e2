"""Streaming jobs over a folder receiving feed files.

Each job takes the feed folder and an output folder. The output folder holds
the job's checkpoint and its tables; calling the job again with the same
output folder continues with the files that arrived since (a restart), and
files already processed are neither lost nor counted twice. Each job returns
its table as it stands once every file present has been processed.

Per-batch work is plain DataFrame code, the same operators the batch jobs
use. Tables whose size grows with the number of lines are written per batch
(append-only, replay-safe); small keyed tables (per file, per region, per
region and day) are merged copy-on-write into a new version per batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType, TimestampNTZType
from pyspark.storagelevel import StorageLevel

from tripfold.functions.times import epoch_micros, round_to_day
from tripfold.operators import similarity as sim
from tripfold.operators.load import merged_groups
from tripfold.operators.prefix import max_before
from tripfold.operators.timeseries import bins_from_daily
from tripfold.operators.validate import TYPED_COLUMNS, classify_lines
from tripfold.session import broadcast_if_small, materialize
from tripfold.sources import schemas
from tripfold.streaming import store
from tripfold.streaming.source import read_feed_stream, run_available

CONTENT = ["region", "origin_coord", "destination_coord", "datetime", "datasource"]

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _schema(*cols: tuple[str, object]) -> StructType:
    from pyspark.sql.types import StructField

    return StructType([StructField(n, t, True) for n, t in cols])


QUARANTINE = _schema(
    ("trip_line_id", LongType()), ("src_file", StringType()), ("reason", StringType()), ("value", StringType())
)
FILE_AUDIT = _schema(
    ("src_file", StringType()), ("lines", LongType()), ("valid_lines", LongType()), ("invalid_lines", LongType())
)
DAILY = _schema(("region", StringType()), ("trip_day", DateType()), ("trips", LongType()))
DAILY_TOTALS = _schema(
    ("region", StringType()), ("trip_day", DateType()), ("trips", LongType()), ("last_line_id", LongType())
)
WEEKLY = _schema(("region", StringType()), ("bin_start", DateType()), ("weekly_avg", DoubleType()))
LATEST = _schema(
    ("region", StringType()), ("latest_ts", TimestampNTZType()), ("datasource", StringType()), ("line_id", LongType())
)
FIRST_LINES = _schema(("trip_line_id", LongType()), *[(c, StringType()) for c in CONTENT])
MARK = _schema(("max_ts", TimestampNTZType()),)
GROUPS = _schema(
    ("leader_line_id", LongType()), ("region", StringType()), ("datasource", StringType()),
    ("trip_day", DateType()), ("count_grouped", LongType()),
)
# Line ids of a day that one task writes.
LINES_TOGETHER = 1 << 20
ROUTE_COLUMNS = ["origin_lat", "origin_lon", "dst_lat", "dst_lon"]
STORED_GROUPS = StructType([*GROUPS.fields, *_schema(*[(c, DoubleType()) for c in ROUTE_COLUMNS]).fields])
STORED_GROUPS_BY_BATCH = StructType([*STORED_GROUPS.fields, *_schema(("batch", LongType())).fields])
DAY_MARKS = _schema(("trip_day", DateType()), ("max_line_id", LongType()))
DATED_LINES = StructType([*schemas.TRIP_FEED.fields, *_schema(("trip_day", DateType())).fields])


def _ts_literal(value: dt.datetime | None):
    """A zone-less timestamp literal, exact to the microsecond (null for None)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _valid(batch: DataFrame) -> DataFrame:
    return classify_lines(batch).where(F.col("reason").isNull())


def _dated(batch: DataFrame) -> DataFrame:
    """Valid lines with a region and a time, with their rounded day."""
    return (
        _valid(batch)
        .where(F.col("region").isNotNull() & F.col("event_ts").isNotNull())
        .withColumn("trip_day", round_to_day(F.col("event_ts")))
    )


# --- ingest and audit ------------------------------------------------------

def ingest_trip_files(spark: SparkSession, feed_folder: str, out_root: str, files_per_trigger: int = 1) -> DataFrame:
    """Typed trips appended per batch; invalid lines to a quarantine with their reason."""
    typed_root, bad_root = _path(out_root, "typed_trips"), _path(out_root, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        store.write_batch(classified.where(F.col("reason").isNull()).select(*TYPED_COLUMNS), typed_root, batch_id)
        store.write_batch(
            classified.where(F.col("reason").isNotNull()).select(*QUARANTINE.fieldNames()), bad_root, batch_id
        )
        classified.unpersist()

    run_available(read_feed_stream(spark, feed_folder, files_per_trigger), handle, _path(out_root, "_checkpoint"))
    return store.read_batches(spark, typed_root, schemas.TYPED_TRIPS)


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    return store.read_batches(spark, _path(out_root, "quarantine"), QUARANTINE)


def file_audit(spark: SparkSession, feed_folder: str, out_root: str, files_per_trigger: int = 1) -> DataFrame:
    """Lines, valid lines and invalid lines per feed file, merged after each batch."""
    table = _path(out_root, "file_audit")

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = F.col("reason").isNull()
        counts = classify_lines(batch).groupBy("src_file").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(ok, 1)).alias("valid_lines"),
            F.count(F.when(~ok, 1)).alias("invalid_lines"),
        )
        old = store.read_version(spark, table, FILE_AUDIT, below=batch_id)
        merged = old.unionByName(counts).groupBy("src_file").agg(
            *[F.sum(c).cast("long").alias(c) for c in ("lines", "valid_lines", "invalid_lines")]
        )
        store.write_version(merged, table, batch_id)

    run_available(read_feed_stream(spark, feed_folder, files_per_trigger), handle, _path(out_root, "_checkpoint"))
    return store.read_version(spark, table, FILE_AUDIT)


# --- keyed totals merged per batch ------------------------------------------

def upsert_daily_region_totals(
    spark: SparkSession, feed_folder: str, out_root: str, files_per_trigger: int = 1
) -> DataFrame:
    """Trips and last contributing line per region and day, merged by key after each batch.

    A key seen before is updated (trips added, last line id raised); a new key
    is inserted. The merge reads the previous version, never the current one,
    so replaying a batch writes the same version again.
    """
    table = _path(out_root, "daily_region_totals")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _dated(batch).groupBy("region", "trip_day").agg(
            F.count(F.lit(1)).alias("trips"), F.max("trip_line_id").alias("last_line_id")
        )
        old = store.read_version(spark, table, DAILY_TOTALS, below=batch_id)
        merged = old.unionByName(new).groupBy("region", "trip_day").agg(
            F.sum("trips").cast("long").alias("trips"), F.max("last_line_id").alias("last_line_id")
        )
        store.write_version(merged, table, batch_id)

    run_available(read_feed_stream(spark, feed_folder, files_per_trigger), handle, _path(out_root, "_checkpoint"))
    return store.read_version(spark, table, DAILY_TOTALS)


def _latest_order():
    """Smallest struct = latest time, then datasource ascending (nulls last), then smallest line."""
    return F.struct(
        (-epoch_micros(F.col("latest_ts"))).alias("k_ts"),
        F.col("datasource").isNull().alias("k_null"),
        F.col("datasource").alias("k_ds"),
        F.col("line_id").alias("k_id"),
        F.col("latest_ts"),
    )


def _best_per_region(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("region").agg(F.min(_latest_order()).alias("b"))
    return best.select(
        "region",
        F.col("b.latest_ts").alias("latest_ts"),
        F.col("b.k_ds").alias("datasource"),
        F.col("b.k_id").alias("line_id"),
    )


def latest_datasource_per_region(
    spark: SparkSession, feed_folder: str, out_root: str, files_per_trigger: int = 1
) -> DataFrame:
    """Per region, the datasource of its most recent trip, kept current per batch."""
    table = _path(out_root, "latest_datasource")

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = _dated(batch).select(
            "region", F.col("event_ts").alias("latest_ts"), "datasource", F.col("trip_line_id").alias("line_id")
        )
        old = store.read_version(spark, table, LATEST, below=batch_id)
        store.write_version(_best_per_region(old.unionByName(lines)), table, batch_id)

    run_available(read_feed_stream(spark, feed_folder, files_per_trigger), handle, _path(out_root, "_checkpoint"))
    return store.read_version(spark, table, LATEST)


def weekly_avg_by_region(spark: SparkSession, feed_folder: str, out_root: str, files_per_trigger: int = 1) -> DataFrame:
    """Per-region 7-day averages kept current; late lines re-bin only their regions.

    Daily counts per region are merged per batch. A late line may move its
    region's first day and so every bin of that region, so the bins of each
    region touched by the batch are rebuilt from its daily counts; other
    regions keep their rows.
    """
    daily_root, weekly_root = _path(out_root, "daily"), _path(out_root, "weekly")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _dated(batch).groupBy("region", "trip_day").agg(F.count(F.lit(1)).alias("trips"))
        old = store.read_version(spark, daily_root, DAILY, below=batch_id)
        daily = old.unionByName(new).groupBy("region", "trip_day").agg(F.sum("trips").cast("long").alias("trips"))
        store.write_version(daily, daily_root, batch_id)
        daily = store.read_version(spark, daily_root, DAILY, below=batch_id + 1)
        touched = new.select("region").distinct()
        rebuilt = bins_from_daily(daily.join(touched, "region", "left_semi")).select(
            "region", "bin_start", (F.col("trips") / F.lit(7.0)).alias("weekly_avg")
        )
        kept = store.read_version(spark, weekly_root, WEEKLY, below=batch_id).join(touched, "region", "left_anti")
        store.write_version(kept.unionByName(rebuilt), weekly_root, batch_id)

    run_available(read_feed_stream(spark, feed_folder, files_per_trigger), handle, _path(out_root, "_checkpoint"))
    return store.read_version(spark, weekly_root, WEEKLY)


# --- order-dependent jobs ----------------------------------------------------

def daily_counts_with_lateness(
    spark: SparkSession,
    feed_folder: str,
    out_root: str,
    lateness: dt.timedelta = dt.timedelta(days=7),
    files_per_trigger: int = 1,
) -> DataFrame:
    """Trips per region and day, refusing lines too far behind the newest trip seen.

    A line counts when its time is no earlier than the latest time among
    valid lines before it (by line id) minus ``lateness``. The newest time is
    carried between batches as a one-row table; inside a batch it is a running
    maximum in line order. Days that no later line can reach any more are
    released from the open table into a final, append-only one, so the open
    state stays as small as the lateness window.
    """
    mark_root, open_root, closed_root = (_path(out_root, n) for n in ("mark", "open_days", "closed_days"))
    delta = F.make_dt_interval(F.lit(lateness.days), F.lit(0), F.lit(0), F.lit(lateness.seconds))

    def handle(batch: DataFrame, batch_id: int) -> None:
        carried = store.read_version(spark, mark_root, MARK, below=batch_id).first()
        carried_ts = carried["max_ts"] if carried else None
        # Read three times below. On disk, as a batch may be larger than the memory.
        timed = _valid(batch).where(F.col("event_ts").isNotNull()).select(
            "trip_line_id", "region", "event_ts"
        ).persist(StorageLevel.DISK_ONLY)
        scanned = max_before(timed, "trip_line_id", "event_ts", "prior_ts")
        newest = F.greatest(F.col("prior_ts"), _ts_literal(carried_ts))
        counted = scanned.where(
            newest.isNull() | (F.col("event_ts") >= newest - delta)
        ).where(F.col("region").isNotNull())
        new = counted.groupBy("region", round_to_day(F.col("event_ts")).alias("trip_day")).agg(
            F.count(F.lit(1)).alias("trips")
        )
        batch_max = timed.agg(F.max("event_ts")).first()[0]
        mark = max([t for t in (carried_ts, batch_max) if t is not None], default=None)
        opened = store.read_version(spark, open_root, DAILY, below=batch_id).unionByName(new)
        opened = opened.groupBy("region", "trip_day").agg(F.sum("trips").cast("long").alias("trips")).persist()
        days = opened
        if mark is not None:
            # No later line can land on a day before the rounded day of (newest - lateness).
            first_open = round_to_day(_ts_literal(mark) - delta)
            store.write_batch(opened.where(F.col("trip_day") < first_open), closed_root, batch_id)
            days = opened.where(F.col("trip_day") >= first_open)
        store.write_version(days, open_root, batch_id)
        store.write_version(spark.createDataFrame([(mark,)], MARK), mark_root, batch_id)
        opened.unpersist()
        timed.unpersist()

    run_available(read_feed_stream(spark, feed_folder, files_per_trigger), handle, _path(out_root, "_checkpoint"))
    return store.read_batches(spark, closed_root, DAILY).unionByName(store.read_version(spark, open_root, DAILY))


def dedupe_trip_lines(spark: SparkSession, feed_folder: str, out_root: str, files_per_trigger: int = 1) -> DataFrame:
    """The first line (smallest line id) of every distinct content, however far back.

    The content of each line is a grouping key of a streaming aggregation
    (minimum line id), so the state store holds one entry per distinct content
    and nulls compare equal. Aggregation is partial before its shuffle: a
    content resent millions of times costs one row per task. Each batch
    writes the contents it changed; the table keeps the smallest id per
    content over those writes.
    """
    log_root = _path(out_root, "first_lines")
    # One state entry per distinct content, kept for ever: keep it on disk
    # (RocksDB) rather than in executor memory, unless the session chose.
    if not spark.conf.get(STATE_PROVIDER_KEY, None):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    stream = read_feed_stream(spark, feed_folder, files_per_trigger)
    firsts = stream.groupBy(*CONTENT).agg(F.min("trip_line_id").alias("trip_line_id"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch.select(*FIRST_LINES.fieldNames()), log_root, batch_id)

    writer = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", _path(out_root, "_checkpoint"))
        .trigger(availableNow=True)
    )
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream stopped with an error: {query.exception()}")
    log = store.read_batches(spark, log_root, FIRST_LINES)
    return log.groupBy(*CONTENT).agg(F.min("trip_line_id").alias("trip_line_id")).select(*FIRST_LINES.fieldNames())


def _fold_into_leaders(old: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Groups after appending ``new_lines`` (ids above every stored line of their days).

    Under the first-come rule the stored groups stay, and a new line only
    looks at leaders, so comparing it with the stored leaders first is exact:
    the stored lines behind the leaders are not needed, and only lines that no
    stored leader takes are grouped.
    """
    leaders = old.select(
        F.col("leader_line_id").alias("trip_line_id"),
        F.col("trip_day").cast("timestamp_ntz").alias("event_ts"),
        *ROUTE_COLUMNS,
    )
    known = materialize(sim.with_geometry(leaders), "fold-leaders")
    geo = materialize(sim.with_geometry(new_lines.select("trip_line_id", "event_ts", *ROUTE_COLUMNS)), "fold-geometry")
    added = sim.assign_leaders(geo, known=known).groupBy("leader_line_id").agg(F.count(F.lit(1)).alias("added"))
    added = broadcast_if_small(materialize(added, "fold-sizes"), 64)
    grown = old.join(added, "leader_line_id", "left").select(
        *[c for c in STORED_GROUPS.fieldNames() if c != "count_grouped"],
        (F.col("count_grouped") + F.coalesce(F.col("added"), F.lit(0))).cast("long").alias("count_grouped"),
    )
    started = new_lines.join(added, F.col("trip_line_id") == F.col("leader_line_id")).select(
        "leader_line_id", "region", "datasource", "trip_day", *ROUTE_COLUMNS,
        F.col("added").cast("long").alias("count_grouped"),
    )
    return grown.unionByName(started)


def similar_trip_merge(spark: SparkSession, feed_folder: str, out_root: str, files_per_trigger: int = 1) -> DataFrame:
    """First-come trip groups kept equal to the batch grouping as lines stream in.

    Groups never span days, so a batch only changes the days it touches. For
    a day whose new lines all come after its stored lines (the usual case)
    the stored leaders and the new lines are grouped together; a day that
    receives lines older than some stored line is regrouped from all its
    stored lines (stored partitioned by day, so the read prunes to it).
    Group rows are written per day and batch; a day's groups are those of
    the newest batch that touched it, so a replayed batch rewrites its own
    rows and reads only older ones. A line without a time leads its own group.
    """
    lines_root, alone_root, groups_root, marks_root = (
        _path(out_root, n) for n in ("lines", "alone", "groups", "day_marks")
    )
    feed_cols = schemas.TRIP_FEED.fieldNames()

    def groups_before(days: list, batch_id: int) -> DataFrame:
        rows = store.read_newest_batches(spark, groups_root, STORED_GROUPS_BY_BATCH, "trip_day", days, below=batch_id)
        return rows.select(*STORED_GROUPS.fieldNames())

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = _valid(batch).withColumn("trip_day", round_to_day(F.col("event_ts"))).persist()
        dated = valid.where(F.col("trip_day").isNotNull())
        # Few tasks read a batch that came as few files; a file for each day is quicker written by many.
        part = F.floor(F.col("trip_line_id") / LINES_TOGETHER)
        by_day = dated.select(*feed_cols, "trip_day").repartition(spark.sparkContext.defaultParallelism, "trip_day", part)
        store.write_batch(by_day, lines_root, batch_id, partition_by=["trip_day"])
        store.write_batch(
            valid.where(F.col("trip_day").isNull()).select(
                F.col("trip_line_id").alias("leader_line_id"), "region", "datasource", "trip_day",
                F.lit(1).cast("long").alias("count_grouped"),
            ),
            alone_root,
            batch_id,
        )
        # Per day of this batch: its smallest and largest line id. One row per
        # calendar day, so these small tables are read on the driver.
        span = dated.groupBy("trip_day").agg(F.min("trip_line_id").alias("lo"), F.max("trip_line_id").alias("hi"))
        span_rows = span.collect()
        marks = store.read_version(spark, marks_root, DAY_MARKS, below=batch_id)
        seen = {r["trip_day"]: r["max_line_id"] for r in marks.collect()}
        if not span_rows:
            store.write_version(marks, marks_root, batch_id)
            valid.unpersist()
            return
        append_days = [r["trip_day"] for r in span_rows if r["trip_day"] not in seen or r["lo"] > seen[r["trip_day"]]]
        regroup_days = [r["trip_day"] for r in span_rows if r["trip_day"] not in append_days]
        parts = []
        if append_days:
            new_lines = dated.where(F.col("trip_day").isin(append_days)).select(*TYPED_COLUMNS, "trip_day")
            parts.append(_fold_into_leaders(groups_before(append_days, batch_id), new_lines))
        if regroup_days:
            lines = store.read_batches(spark, lines_root, DATED_LINES).where(F.col("trip_day").isin(regroup_days))
            leaders, _typed, _bad = merged_groups(lines.select(*feed_cols))
            parts.append(leaders.select(*STORED_GROUPS.fieldNames()))
        out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        (
            out.withColumn("batch", F.lit(batch_id).cast("long"))
            .repartition(spark.sparkContext.defaultParallelism, "trip_day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("trip_day", "batch")
            .parquet(groups_root)
        )
        updated = marks.unionByName(span.select("trip_day", F.col("hi").alias("max_line_id")))
        store.write_version(
            updated.groupBy("trip_day").agg(F.max("max_line_id").alias("max_line_id")), marks_root, batch_id
        )
        valid.unpersist()

    run_available(read_feed_stream(spark, feed_folder, files_per_trigger), handle, _path(out_root, "_checkpoint"))
    groups = store.read_newest_batches(spark, groups_root, STORED_GROUPS_BY_BATCH, "trip_day").select(*GROUPS.fieldNames())
    return groups.unionByName(store.read_batches(spark, alone_root, GROUPS))
