"""Where a job may write scratch data: the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# A table up to this many bytes may be sent whole to every executor.
BROADCAST_BYTES = 64 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for scratch tables: ``spark.checkpoint.dir``, on shared storage.

    Without that setting, a folder beside the warehouse's tables, which all
    executors share as well. Jobs keep no machine-local scratch files.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", None) or f"{warehouse}/_scratch")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder name under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    This cuts the lineage (a lost executor does not force recomputing earlier
    stages) and is cheaper than an RDD checkpoint: columnar, written once.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    scratch = df.sparkSession.read.schema(df.schema).parquet(path)
    scratch._scratch_path = path
    return scratch


def discard(df: DataFrame) -> None:
    """Remove the files of a table from ``materialize`` that no later step reads."""
    path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(df._scratch_path)
    path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """While it lasts, tables are read and written with at most ``rows`` rows at once in a task.

    Spark's usual numbers are made for short rows. With whole texts or long lists they
    take much memory, in the Python worker and in the executor.
    """
    names = ("spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize")
    before = {name: spark.conf.get(name, None) for name in names}
    for name, usual in before.items():
        spark.conf.set(name, str(min(rows, int(usual or rows))))
    try:
        yield
    finally:
        for name, usual in before.items():
            spark.conf.unset(name) if usual is None else spark.conf.set(name, usual)


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Marks a written table for broadcast if its counted rows fit; else Spark shuffles it."""
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df
