"""Similar trips: same rounded day, both ends under a radius apart.

Geometry. Each end is turned into Earth-centred (ECEF) coordinates in km.
Two trips are similar when they share a non-null day and both squared chords
are below the squared chord of the radius. A chord is never longer than the
surface path, so a similar partner of a point lies within ``radius`` of it on
every axis. With cubes of side ``4 * radius`` that partner falls in one of the
cubes that ``[v - radius, v + radius]`` touches: one or two per axis, about
eleven in six dimensions on average. One
side of a join keeps its own cube in six dimensions (origin and destination);
the other side is exploded to its neighbour cubes. The join is a plain
equi-join on ``(day, cube)``, with the exact test as a filter. Poles and the
±180 meridian need no special case.

Pairs and chains. Where all similar lines matter, not only leaders, lines are dealt to
wider cubes and compared there in blocks (:mod:`near_lines`). About two copies of a
line are shuffled, however many lines are similar to it.

First-come grouping. In ``trip_line_id`` order a trip joins the earliest
leader similar to it, or else becomes a leader; absorbed trips absorb nothing.
The leader set is determined round by round. At first the earliest trips of each day
are grouped, one day in one task, and all trips that their leaders absorb are settled:
where trips repeat the same places, that leaves few. As soon as such a round settles less
than half of the trips, the others follow by place:

1. Unsettled trips are dealt to blocks of space: a whole day if it has few of
   them, else large blocks, and small ones where these are still crowded. Of a
   small block that is crowded too, only the earliest trips take part.
2. Each block is one task (:mod:`first_come`). A trip next to its block's border
   may have earlier neighbours beyond it, so it stays open unless a leader
   inside takes it. Borders lie elsewhere in every round.
3. Every trip that is similar to an earlier new leader is settled, with one
   anti-join against the leaders' neighbour cubes. What is left goes to step 1.

No task holds more than a bounded number of trips, however crowded a day or a
place is. Leaders keep their distance from each other, so a cube holds few of
them and the earliest trips of a crowded place settle nearly all others there.
The result does not depend on blocks or partitioning. A final join gives every
trip its earliest similar leader.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfold.functions.geodesic import arc_from_chord_km, chord_limit_sq, chord_sq, ecef_km
from tripfold.functions.times import epoch_day_nearest, round_to_day
from tripfold.operators.components import connected_components
from tripfold.operators.first_come import LEADER, settle
from tripfold.operators.near_lines import compared, components
from tripfold.session import broadcast_if_small, materialize

DEFAULT_RADIUS_KM = 10.0
# Cube side as a multiple of the radius.
CELL_FACTOR = 4.0
# Trips that one task compares with each other in a round of grouping.
DEFAULT_CHUNK_LINES = 20_000
# A day with more trips than that starts with this share of the number.
FIRST_SHARE = 1 / 4
# Side of a small block in radii, and how many small blocks a large one has along an axis.
BLOCK_RADII, NESTED = 8, 8
# Side of the cubes in which pairs are looked for, in radii and at least in km.
WIDE_RADII, LEAST_SIDE_KM = 16, 100.0
# No point of the surface is farther from the Earth's centre along an axis.
EARTH_KM = 6400.0
# Lines of a wide cube that form one part when pairs are looked for.
CUBE_LINES = 20_000
# Largest exploded leader table sent to every executor; larger ones shuffle.
BROADCAST_LEADER_ROWS = 4_000_000
# Shares of a crowded block's trips that can take part in a round.
CUT_FRACTIONS = [2.0 ** -k for k in range(0, 40)]

ECEF = ("ox", "oy", "oz", "dx", "dy", "dz")
CELLS = ("cox", "coy", "coz", "cdx", "cdy", "cdz")


def with_geometry(trips: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Adds ``day`` (epoch day, nearest midnight), ECEF ends and own cube ids.

    Expects ``trip_line_id``, ``event_ts`` and the four degree columns.
    """
    side = CELL_FACTOR * radius_km
    ox, oy, oz = ecef_km(F.col("origin_lat"), F.col("origin_lon"))
    dx, dy, dz = ecef_km(F.col("dst_lat"), F.col("dst_lon"))
    out = trips.select(
        "*",
        epoch_day_nearest(F.col("event_ts")).alias("day"),
        ox.alias("ox"), oy.alias("oy"), oz.alias("oz"),
        dx.alias("dx"), dy.alias("dy"), dz.alias("dz"),
    )
    return out.select(
        "*", *[F.floor(F.col(e) / F.lit(side)).alias(c) for e, c in zip(ECEF, CELLS)]
    )


def neighbour_cells(df: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """One row per cube (six dimensions) within ``radius_km`` of each row's ends."""
    side = CELL_FACTOR * radius_km
    out = df.drop(*CELLS)
    for e, c in zip(ECEF, CELLS):
        lo = F.floor((F.col(e) - F.lit(radius_km)) / F.lit(side))
        hi = F.floor((F.col(e) + F.lit(radius_km)) / F.lit(side))
        out = out.withColumn(c, F.explode(F.sequence(lo, hi)))
    return out


def similar(left: str, right: str, radius_km: float) -> Column:
    """Exact similarity test between two aliased geometry rows."""
    lim = F.lit(chord_limit_sq(radius_km))
    lo = chord_sq(*[F.col(f"{left}.{e}") for e in ECEF[:3]], *[F.col(f"{right}.{e}") for e in ECEF[:3]])
    ld = chord_sq(*[F.col(f"{left}.{e}") for e in ECEF[3:]], *[F.col(f"{right}.{e}") for e in ECEF[3:]])
    return (lo < lim) & (ld < lim)


def _cell_join(left: str, right: str) -> Column:
    cond = F.col(f"{left}.day") == F.col(f"{right}.day")
    for c in CELLS:
        cond = cond & (F.col(f"{left}.{c}") == F.col(f"{right}.{c}"))
    return cond


def _cube_key(cells: list[Column], side: float) -> Column:
    """One number for each cube of six coordinates; no two cubes share it."""
    most = int(EARTH_KM / side) + 2
    key = F.lit(0).cast("long")
    for cell in cells:
        key = key * (2 * most + 1) + cell + most
    return key


def _met_lines(geo: DataFrame, radius_km: float) -> DataFrame:
    """Lines dealt to groups ``(day, cube, one, other)`` in which every two similar lines meet.

    A line is ``home`` in its own cube and a guest in those that it is near to. Cubes
    are wide, so few lines are guests. A crowded cube's lines are dealt to parts, and
    every two parts form a group.
    """
    side = max(WIDE_RADII * radius_km, LEAST_SIDE_KM)
    own = _cube_key([F.floor(F.col(e) / F.lit(side)) for e in ECEF], side)
    lines = geo.where(F.col("day").isNotNull()).select("trip_line_id", "day", *ECEF, own.alias("own"))
    crowded = lines.groupBy("day", F.col("own").alias("cube")).agg(F.ceil(F.count(F.lit(1)) / CUBE_LINES).cast("int").alias("parts")).where("parts > 1")
    crowded = broadcast_if_small(materialize(crowded, "crowded-cubes"), 64)
    for e, c in zip(ECEF, CELLS):
        low, high = (F.floor((F.col(e) + F.lit(d)) / F.lit(side)) for d in (-radius_km, radius_km))
        lines = lines.withColumn(c, F.explode(F.sequence(low, high)))
    met = lines.withColumn("cube", _cube_key([F.col(c) for c in CELLS], side)).drop(*CELLS).join(crowded, ["day", "cube"], "left")
    parts = F.coalesce("parts", F.lit(1))
    met = met.withColumn("part", F.pmod(F.xxhash64("trip_line_id"), parts).cast("int")).withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
    return met.select(
        "trip_line_id", "day", *ECEF, "cube", "part", (F.col("own") == F.col("cube")).alias("home"),
        F.least("part", "with").alias("one"), F.greatest("part", "with").alias("other"),
    )


def _group_arrays(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """A group's rows in order of arrival, their ids, their ends in km and the same around the group's middle."""
    table = pa.Table.from_batches(batches).sort_by("trip_line_id")
    ends = np.column_stack([table[e].to_numpy() for e in ECEF])
    return table, table["trip_line_id"].to_numpy(), ends, ends - ends.mean(axis=0)


def _compared(table: pa.Table, ids: np.ndarray, points: np.ndarray, radius_km: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of a group's lines in which each pair that belongs to the group is marked once."""
    part, home = table["part"].to_numpy(), table["home"].to_numpy()
    one, other = table["one"][0].as_py(), table["other"][0].as_py()
    for first, second in {(one, other), (other, one)}:
        for a, b, similar_ones in compared(points, np.flatnonzero(home & (part == first)), np.flatnonzero(part == second), radius_km):
            yield a, b, similar_ones & (ids[a][:, None] < ids[b])


def similar_pairs(geo: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Every similar pair ``first_line_id < second_line_id`` with both end distances.

    ``geo`` comes from :func:`with_geometry`. Rows with a null day never pair.
    The output is as large as the number of similar pairs, by definition; pairs are
    passed on in blocks, so no task holds or writes more than its lines.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, ids, ends, points = _group_arrays(batches)
        day = table["day"][0].as_py()
        for a, b, similar_ones in _compared(table, ids, points, radius_km):
            rows, columns = np.nonzero(similar_ones)
            if len(rows):
                a, b = a[rows], b[columns]
                apart = (ends[a] - ends[b]) ** 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[a]), pa.array(ids[b]), pa.array(np.full(len(a), day, np.int64)), pa.array(apart[:, 0] + apart[:, 1] + apart[:, 2]), pa.array(apart[:, 3] + apart[:, 4] + apart[:, 5])],
                    ["first_line_id", "second_line_id", "day", "origin", "dst"],
                )

    pairs = _met_lines(geo, radius_km).groupBy("day", "cube", "one", "other").applyInArrow(run, "first_line_id long, second_line_id long, day long, origin double, dst double")
    return pairs.select("first_line_id", "second_line_id", "day", arc_from_chord_km(F.col("origin")).alias("origin_km"), arc_from_chord_km(F.col("dst")).alias("dst_km"))


def count_similar_pairs(geo: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """``(day, pairs)``: the exact number of similar pairs of each day that has lines.

    Pairs are counted where their lines meet; none is written or sent on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, ids, _ends, points = _group_arrays(batches)
        pairs = sum(int(np.count_nonzero(found)) for _, _, found in _compared(table, ids, points, radius_km))
        yield pa.RecordBatch.from_pydict({"day": pa.array([table["day"][0].as_py()], pa.int64()), "pairs": pa.array([pairs], pa.int64())})

    counted = _met_lines(geo, radius_km).groupBy("day", "cube", "one", "other").applyInArrow(run, "day long, pairs long")
    return counted.groupBy("day").agg(F.sum("pairs").alias("pairs"))


def similar_components(geo: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """``(trip_line_id, component_id)``: the smallest line that a chain of similar lines leads to.

    Chains are followed first among the lines that meet in one group. Lines that are
    in several groups then join these pieces, so pairs are never listed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _table, ids, _ends, points = _group_arrays(batches)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[components(points, radius_km)])], ["trip_line_id", "piece"])

    pieces = _met_lines(geo, radius_km).groupBy("day", "cube", "one", "other").applyInArrow(run, "trip_line_id long, piece long")
    pieces = pieces.groupBy("trip_line_id").agg(F.min("piece").alias("piece"), F.collect_set("piece").alias("pieces"))
    pieces = materialize(pieces, "pieces")
    links = pieces.where(F.size("pieces") > 1).select(F.col("piece").alias("src"), F.explode("pieces").alias("dst")).where("src <> dst").distinct()
    whole = connected_components(pieces.select(F.explode("pieces").alias("node")).distinct(), links)
    dated = pieces.join(whole, F.col("piece") == F.col("node")).select("trip_line_id", F.col("component").alias("component_id"))
    return dated.unionByName(geo.where(F.col("day").isNull()).select("trip_line_id", F.col("trip_line_id").alias("component_id")))


def _block_leaders(radius_km: float):
    """The leaders that one block's lines determine among themselves."""

    def run(lines: pd.DataFrame) -> pd.DataFrame:
        lines = lines.sort_values("trip_line_id")
        states = settle(lines[list(ECEF)].to_numpy(), lines["inner"].to_numpy(), radius_km)
        return lines.loc[states == LEADER, ["trip_line_id", "day", *ECEF]]

    return run


def _in_blocks(lines: DataFrame, radius_km: float, most: int, turn: int) -> DataFrame:
    """Adds to unsettled lines: ``block``, ``inner``, ``whole_day`` and ``taken``.

    ``inner`` lines have all lines within the radius in their own block. Lines that
    aren't ``taken`` wait, as ``most`` earlier ones of their block come first.
    """
    places = random.Random(turn)
    side = BLOCK_RADII * radius_km
    at = {c: (F.col(e) + F.lit(places.uniform(0, side * NESTED))) / F.lit(side) for e, c in zip(ECEF, CELLS)}
    lines = lines.withColumn("small", F.struct("day", *[F.floor(v).alias(c) for c, v in at.items()]))

    large = F.xxhash64(*[F.floor(F.col(f"small.{c}") / NESTED) for c in CELLS]).alias("large")
    sizes = materialize(lines.groupBy("small").agg(F.count(F.lit(1)).alias("n")).select("small", "small.day", large, "n"), "blocks")
    of_large = sizes.groupBy("day", "large").agg(F.sum("n").alias("of_large"))
    of_day = sizes.groupBy("day").agg(F.sum("n").alias("of_day"))
    level = F.when(F.col("of_day") <= most, 0).when(F.col("of_large") <= most, 1).otherwise(2)
    blocks = sizes.join(of_large, ["day", "large"]).join(of_day, "day").select("small", "large", "n", level.alias("level"))

    crowded = blocks.where((F.col("level") == 2) & (F.col("n") > most)).select("small", "n")
    crowded = broadcast_if_small(materialize(crowded, "crowded-blocks"), 128)
    # The largest share 2^-k of the lines that is at most ``most`` of them.
    k = F.least(F.lit(len(CUT_FRACTIONS) - 1), F.ceil(F.log2(F.col("n") / F.lit(float(most)))).cast("int"))
    cuts = lines.join(crowded, "small").groupBy("small", "n").agg(F.percentile_approx("trip_line_id", CUT_FRACTIONS, 20_000).alias("ids"))
    blocks = materialize(blocks.join(cuts.select("small", F.element_at("ids", k + 1).alias("last")), "small", "left").drop("n"), "blocks")

    def inside(width: int) -> Column:
        edge = 1 / BLOCK_RADII + 1e-6
        found = F.lit(True)
        for v in at.values():
            found &= (v - F.floor(v / width) * width).between(edge, width - edge)
        return found

    placed = lines.join(broadcast_if_small(blocks, 128), "small")
    return placed.select(
        *[c for c in lines.columns if c != "small"],
        F.when(F.col("level") == 0, F.lit(0)).when(F.col("level") == 1, F.col("large")).otherwise(F.xxhash64("small")).alias("block"),
        F.when(F.col("level") == 0, F.lit(True)).when(F.col("level") == 1, inside(NESTED)).otherwise(inside(1)).alias("inner"),
        (F.col("level") == 0).alias("whole_day"),
        F.coalesce(F.col("trip_line_id") <= F.col("last"), F.lit(True)).alias("taken"),
    )


def _materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a table written to the shared checkpoint folder."""
    return materialize(df, "leaders")


def _start_of_days(lines: DataFrame, most: int) -> DataFrame:
    """``(day, last)``: the last line id of those that start each day; all of a day that has at most ``most`` lines."""
    few = max(most * FIRST_SHARE, 1.0)
    days = lines.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), F.max("trip_line_id").alias("end"), F.percentile_approx("trip_line_id", CUT_FRACTIONS, 20_000).alias("ids")
    )
    k = F.least(F.lit(len(CUT_FRACTIONS) - 1), F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / F.lit(few))).cast("int")))
    return days.select("day", F.when(F.col("n") <= most, F.col("end")).otherwise(F.element_at("ids", k + 1)).alias("last"))


def _not_absorbed(lines: DataFrame, leaders: DataFrame, radius_km: float) -> DataFrame:
    """Lines that aren't similar to an earlier one of ``leaders``, a written table."""
    near = _maybe_broadcast(neighbour_cells(leaders, radius_km), leaders.count())
    return lines.alias("r").join(
        near.alias("l"),
        _cell_join("r", "l")
        & (F.col("l.trip_line_id") <= F.col("r.trip_line_id"))
        & similar("r", "l", radius_km),
        "left_anti",
    )


def leader_set(
    geo: DataFrame,
    radius_km: float = DEFAULT_RADIUS_KM,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    known: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Leaders among rows with a non-null day, and the number of rounds used.

    Returns ``(trip_line_id, day, ox..dz)`` for every leader. ``chunk_lines`` bounds
    the lines that one task compares. ``known``: a written table of leaders that come
    before all rows of their days; they are returned as well.
    """
    cols, own = ["trip_line_id", "day", *ECEF, *CELLS], ["trip_line_id", "day", *ECEF]
    remaining = geo.where(F.col("day").isNotNull()).select(*cols)
    leaders, turns = remaining.where(F.lit(False)).select(*own), 0
    if known is not None:
        leaders = known.where(F.col("day").isNotNull()).select(*own)
        remaining = _materialize(_not_absorbed(remaining, leaders, radius_km))
    left, by_day = remaining.count(), True
    while left:
        if by_day:
            days = broadcast_if_small(_materialize(_start_of_days(remaining, chunk_lines)), 16)
            placed = remaining.join(days, "day")
            taken = placed.where("trip_line_id <= last").select(*own, F.lit(True).alias("inner")).groupBy("day")
            rest = placed.where("trip_line_id > last")
        else:
            placed = _materialize(_in_blocks(remaining, radius_km, chunk_lines, turns))
            taken = placed.where("taken").select(*own, "block", "inner").groupBy("day", "block")
            rest = placed.where("NOT whole_day")
        turns += 1
        new = _materialize(taken.applyInPandas(_block_leaders(radius_km), leaders.schema))
        leaders = leaders.unionByName(new)
        remaining, before = _materialize(_not_absorbed(rest.select(*cols), new, radius_km)), left
        left = remaining.count()
        by_day = by_day and 2 * left <= before
    return leaders, turns


def _maybe_broadcast(exploded: DataFrame, leader_rows: int) -> DataFrame:
    """Broadcast the exploded leader table only when its counted size allows."""
    if leader_rows * 64 <= BROADCAST_LEADER_ROWS:
        return F.broadcast(exploded)
    return exploded


def assign_leaders(
    geo: DataFrame,
    radius_km: float = DEFAULT_RADIUS_KM,
    chunk_lines: int = DEFAULT_CHUNK_LINES,
    known: DataFrame | None = None,
) -> DataFrame:
    """``(trip_line_id, leader_line_id)`` for every row of ``geo``.

    Rows with a null day lead themselves. Every other row gets the earliest
    leader (by line id, itself included) similar to it. ``known``: leaders of
    earlier rows, see :func:`leader_set`.
    """
    leaders, _ = leader_set(geo, radius_km, chunk_lines, known)
    leaders = _materialize(leaders)
    near = _maybe_broadcast(neighbour_cells(leaders, radius_km), leaders.count())
    cols = ["trip_line_id", "day", *ECEF, *CELLS]
    dated = geo.where(F.col("day").isNotNull()).select(*cols)
    matched = (
        dated.alias("t")
        .join(
            near.alias("l"),
            _cell_join("t", "l")
            & (F.col("l.trip_line_id") <= F.col("t.trip_line_id"))
            & similar("t", "l", radius_km),
        )
        .groupBy(F.col("t.trip_line_id").alias("trip_line_id"))
        .agg(F.min(F.col("l.trip_line_id")).alias("leader_line_id"))
    )
    undated = geo.where(F.col("day").isNull()).select(
        "trip_line_id", F.col("trip_line_id").alias("leader_line_id")
    )
    return matched.unionByName(undated)


def collapse_groups(trips: DataFrame, assignment: DataFrame) -> DataFrame:
    """One row per leader: the leader's own fields plus ``count_grouped``.

    ``trips`` holds the typed fields keyed by ``trip_line_id``; the group size
    is a plain count per leader (partial aggregation before the shuffle), and
    the leader's labels come from its own row, not from members.
    """
    sizes = assignment.groupBy("leader_line_id").agg(F.count(F.lit(1)).alias("count_grouped"))
    return (
        trips.join(sizes, trips["trip_line_id"] == sizes["leader_line_id"])
        .drop("trip_line_id")
        .withColumn("trip_day", round_to_day(F.col("event_ts")))
    )
