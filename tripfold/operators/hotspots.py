"""Pick-up hotspots: dense origin cells joined into areas.

Origins are counted per region on a ``cell_deg`` grid (partial aggregation,
so a crowded cell costs one row per task). Cells with ``density`` times the
mean origins of the region's occupied cells are dense, whatever the volume; dense cells of one region that touch, sides or corners,
form one hotspot: the connected components of the touching graph. They are
found inside fixed-size map tiles first (a small union-find per tile, whose
size is bounded by the tile's cell count, not by the data), then tile pieces
touching across tile borders are joined with the distributed component
operator. Every other step is an equi-join or an aggregate on cell keys; no
pairwise comparison of trips is made. Cells on either side of longitude 180
touch as well; the bounds of such a hotspot have a west above their east.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripfold.functions.geodesic import chord_sq, ecef_km, geodesic_km
from tripfold.functions.times import round_to_day
from tripfold.operators.common import join_nullsafe
from tripfold.operators.components import connected_components
from tripfold.session import materialize

# Offsets to the four neighbours "after" a cell; with the edge in either
# direction this covers all eight neighbours.
FORWARD = [(0, 1), (1, -1), (1, 0), (1, 1)]

# Side of a map tile in cells. Components are first found inside each tile
# (at most TILE * TILE cells, whatever the data volume), so the distributed
# component search only joins tile pieces across tile borders.
TILE = 32

LOCAL_SCHEMA = StructType([StructField("node", LongType()), StructField("piece", LongType())])


def _local_pieces(pdf: pd.DataFrame) -> pd.DataFrame:
    """Components of touching cells inside one tile; a piece is named by its smallest node."""
    cells = {(a, b): n for a, b, n in zip(pdf["cell_lat"], pdf["cell_lon"], pdf["node"])}
    parent = {n: n for n in cells.values()}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for (a, b), n in cells.items():
        for da, db in FORWARD:
            m = cells.get((a + da, b + db))
            if m is not None:
                ra, rb = find(n), find(m)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    nodes = list(cells.values())
    return pd.DataFrame({"node": nodes, "piece": [find(n) for n in nodes]}, dtype="int64")


def _tiled_components(dense: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` of the touching graph, tile pieces first."""
    tiled = dense.select(
        "region", "cell_lat", "cell_lon", "node",
        F.floor(F.col("cell_lat") / F.lit(TILE)).alias("tile_lat"),
        F.floor(F.col("cell_lon") / F.lit(TILE)).alias("tile_lon"),
    )
    pieces = materialize(
        tiled.groupBy("region", "tile_lat", "tile_lon").applyInPandas(_local_pieces, LOCAL_SCHEMA), "tile-pieces"
    )
    src = pieces.select(F.col("node").alias("src"), F.col("piece").alias("p_src"))
    dst = pieces.select(F.col("node").alias("dst"), F.col("piece").alias("p_dst"))
    crossing = (
        edges.join(src, "src").join(dst, "dst")
        .where(F.col("p_src") != F.col("p_dst"))
        .select(F.col("p_src").alias("src"), F.col("p_dst").alias("dst"))
        .distinct()
    )
    joined = connected_components(pieces.select(F.col("piece").alias("node")).distinct(), crossing)
    return pieces.join(joined.withColumnRenamed("node", "piece"), "piece").select("node", "component")


def hotspot_areas(typed: DataFrame, cell_deg: float = 0.01, density: float = 3.0) -> DataFrame:
    """One row per hotspot: region, size, centre, bounds, its first cell and its ``top`` cell, with most trips.

    ``region`` may be of any type; hotspots never span different values of it.
    """
    scale = 1.0 / cell_deg
    around = round(360 * scale)
    typed = typed.withColumn("origin_lon", F.when(F.col("origin_lon") == 180, -180.0).otherwise(F.col("origin_lon")))
    cells = typed.groupBy(
        "region",
        F.floor(F.col("origin_lat") * F.lit(scale)).cast("long").alias("cell_lat"),
        F.floor(F.col("origin_lon") * F.lit(scale)).cast("long").alias("cell_lon"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("origin_lat").alias("sum_lat"),
        F.sum("origin_lon").alias("sum_lon"),
    )
    cells = materialize(cells, "origin-cells")
    usual = cells.groupBy("region").agg(F.count(F.lit(1)).alias("occupied"), F.sum("trips").alias("all_trips"))
    dense = materialize(
        join_nullsafe(cells, usual, ["region"]).where(F.col("trips") * F.col("occupied") >= density * F.col("all_trips")).drop("occupied", "all_trips").withColumn("node", F.monotonically_increasing_id()),
        "dense-cells",
    )
    offsets = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in FORWARD]))
    probes = dense.select("region", "cell_lat", "cell_lon", F.col("node").alias("src"), offsets.alias("o")).select(
        "region",
        (F.col("cell_lat") + F.col("o.a")).alias("n_lat"),
        (F.pmod(F.col("cell_lon") + F.col("o.b") + around // 2, F.lit(around)) - around // 2).alias("n_lon"),
        "src",
    )
    targets = dense.select(
        F.col("region").alias("t_region"), F.col("cell_lat").alias("t_lat"), F.col("cell_lon").alias("t_lon"),
        F.col("node").alias("dst"),
    )
    edges = probes.join(
        targets,
        F.col("region").eqNullSafe(F.col("t_region"))
        & (F.col("n_lat") == F.col("t_lat"))
        & (F.col("n_lon") == F.col("t_lon")),
    ).select("src", "dst")
    comps = _tiled_components(dense, edges)
    # A hotspot that spans over half the globe lies across longitude 180: its western longitudes count from 180 on.
    west, shifted = F.col("cell_lon") < 0, F.col("cell_lon") + F.when(F.col("cell_lon") < 0, around).otherwise(0)
    crosses = F.max("cell_lon") - F.min("cell_lon") > around // 2
    turn = lambda lon: F.when(lon >= 180, lon - 360).otherwise(lon)
    return dense.join(comps, "node").groupBy("region", "component").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("trips").cast("long").alias("trips"),
        (F.sum("sum_lat") / F.sum("trips")).alias("center_lat"),
        turn((F.sum("sum_lon") + F.when(crosses, 360 * F.sum(F.when(west, F.col("trips")).otherwise(0))).otherwise(0)) / F.sum("trips")).alias("center_lon"),
        (F.min("cell_lat") * F.lit(cell_deg)).alias("south"),
        ((F.max("cell_lat") + 1) * F.lit(cell_deg)).alias("north"),
        (F.when(crosses, F.min(shifted)).otherwise(F.min("cell_lon")) * F.lit(cell_deg)).alias("west"),
        ((F.when(crosses, F.max(shifted) - around).otherwise(F.max("cell_lon")) + 1) * F.lit(cell_deg)).alias("east"),
        F.min(F.struct("cell_lat", "cell_lon")).alias("first_cell"),
        F.min(F.struct((-F.col("trips")).alias("fewer"), "cell_lat", "cell_lon")).alias("top"),
    )


def origin_hotspots(typed: DataFrame, cell_deg: float = 0.01, density: float = 3.0) -> DataFrame:
    """One row per hotspot: region, rank in the region by trips, size, centre and bounds."""
    areas = hotspot_areas(typed, cell_deg, density)
    rank = Window.partitionBy("region").orderBy(F.col("trips").desc(), F.col("first_cell"))
    return areas.select(
        "region",
        F.row_number().over(rank).cast("long").alias("hotspot_rank"),
        "cells", "trips", "center_lat", "center_lon", "south", "west", "north", "east",
    )


def hotspot_drift(typed: DataFrame, bin_days: int = 7, cell_deg: float = 0.01, density: float = 3.0) -> DataFrame:
    """Hotspots of every region and bin, and how far each is from the nearest one a bin earlier.

    Bins start on the region's first rounded day. ``moved_km`` is null where the bin
    before has no hotspot. Straight distances in space choose the few earlier hotspots
    that can be nearest; only for these the path on the ellipsoid is worked out.
    """
    dated = typed.where("region IS NOT NULL AND event_ts IS NOT NULL")
    dated = materialize(dated.select("region", round_to_day(F.col("event_ts")).alias("day"), "origin_lat", "origin_lon"), "dated-origins")
    placed = dated.join(dated.groupBy("region").agg(F.min("day").alias("first")), "region")
    start = F.date_add("first", (F.floor(F.datediff("day", "first") / bin_days) * bin_days).cast("int"))
    found = hotspot_areas(placed.select(F.struct("region", start.alias("bin_start")).alias("region"), "origin_lat", "origin_lon"), cell_deg, density)
    x, y, z = ecef_km(F.col("center_lat"), F.col("center_lon"))
    found = materialize(found.select(
        "region.*", "top.cell_lat", "top.cell_lon", "cells", "trips", F.col("center_lat").alias("centre_lat"), F.col("center_lon").alias("centre_lon"),
        x.alias("x"), y.alias("y"), z.alias("z"),
    ), "binned-hotspots")

    key = ["region", "bin_start", "cell_lat", "cell_lon"]
    before = found.select(
        "region", F.date_add("bin_start", bin_days).alias("bin_start"),
        *[F.col(c).alias(f"old_{c}") for c in ("centre_lat", "centre_lon", "x", "y", "z")],
    )
    pairs = found.join(before, ["region", "bin_start"]).withColumn("apart", F.sqrt(chord_sq(*map(F.col, ("x", "y", "z", "old_x", "old_y", "old_z")))))
    # Paths of the same straight distance differ by less than 1% on the ellipsoid.
    pairs = pairs.withColumn("least", F.min("apart").over(Window.partitionBy(*key))).where(F.col("apart") <= 1.01 * F.col("least"))
    path = geodesic_km(*map(F.col, ("centre_lat", "centre_lon", "old_centre_lat", "old_centre_lon")))
    moved = pairs.select(*key, path.alias("km")).groupBy(*key).agg(F.min("km").alias("moved_km"))
    return found.drop("x", "y", "z").join(moved, key, "left").select(*key, "cells", "trips", "centre_lat", "centre_lon", "moved_km")
