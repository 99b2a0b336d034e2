"""Connected components of an edge list, by min-label propagation with pointer jumping.

Every node starts with the smallest id among itself and its neighbours. Each
round, a node takes the smallest label among its neighbours' labels, then
jumps to its label's label. Both steps are joins and aggregates over the
edge table; the loop ends when no label changes. Pointer jumping makes long
chains converge in about log(length) rounds instead of length rounds. Each
round's labels are written out, so a lost executor never replays old rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.session import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` where component is the smallest node id in the component.

    ``nodes`` has a ``node`` column (every node, isolated ones included);
    ``edges`` has ``src`` and ``dst`` (either direction is enough).
    """
    sym = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    sym = materialize(sym.where(F.col("src") != F.col("dst")).distinct(), "cc-edges")
    start = sym.groupBy("src").agg(F.min("dst").alias("m"))
    labels = nodes.select("node").join(start.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.least(F.col("node"), F.coalesce(F.col("m"), F.col("node"))).alias("label")
    )
    labels = materialize(labels, "cc-labels")
    while True:
        spread = (
            sym.join(labels.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("nl"))
        )
        step = labels.join(spread, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label")
        )
        jump = step.alias("a").join(
            step.select(F.col("node").alias("lnode"), F.col("label").alias("ll")).alias("b"),
            F.col("a.label") == F.col("b.lnode"),
            "left",
        ).select("node", F.least(F.col("label"), F.coalesce(F.col("ll"), F.col("label"))).alias("label"))
        new = materialize(jump, "cc-labels")
        changed = (
            new.alias("n").join(labels.alias("o"), "node").where(F.col("n.label") != F.col("o.label")).limit(1).count()
        )
        labels = new
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))
