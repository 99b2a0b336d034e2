"""Running maxima in line order without sending the table through one task.

``max(value) OVER (ORDER BY id ROWS UNBOUNDED PRECEDING)`` has no partition
key, so Spark runs it in a single task. Instead rows are grouped into buckets
of the id range: each bucket's maximum (a table with one row per bucket) is
carried forward with a small running max, and rows are scanned inside their
own bucket only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripfold.operators.keys import BUCKET_WIDTH


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Adds ``out_col``: the greatest ``value_col`` among rows with a smaller ``order_col``.

    Null when no earlier row has a value. ``order_col`` is a unique, non-null
    long whose values are dense (line ids).
    """
    bucket = F.floor(F.col(order_col) / F.lit(BUCKET_WIDTH)).cast("long")
    with_bucket = df.withColumn("_bucket", bucket)
    per_bucket = with_bucket.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("_bucket", F.max("_bmax").over(earlier).alias("_carried"))
    inside = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_bucket.join(carried, "_bucket")
        .withColumn(out_col, F.greatest(F.col("_carried"), F.max(value_col).over(inside)))
        .drop("_bucket", "_carried")
    )
