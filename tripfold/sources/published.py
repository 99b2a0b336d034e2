"""Which version of a run readers see.

Every load writes its rows to new partitions, named after the run and the attempt.
They stay invisible until one empty file is made in the warehouse's ``_published``
folder, whose name lists the run, the attempt and the tables that it wrote. Making a
file is atomic, so readers see all tables of a run before that moment or after it,
never a mix, and a load that stops half-way changes nothing. Earlier attempts stay on
disk, so queries that have begun on them go on.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: ``{table: {run: partition}}``
Published = dict[str, dict[str, str]]


def _folder(spark: SparkSession, root: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_published")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _entries(spark: SparkSession, root: str) -> list[str]:
    files, path = _folder(spark, root)
    return sorted(entry.getPath().getName() for entry in files.listStatus(path)) if files.exists(path) else []


def published(spark: SparkSession, root: str) -> Published:
    """The partition that holds each run of each table, by the latest entry."""
    found: Published = {}
    for entry in _entries(spark, root):
        _, run, attempt, tables = entry.split("~")
        for table in tables.split("+"):
            found.setdefault(table, {})[run] = f"{run}-{attempt}"
    return found


def publish(spark: SparkSession, root: str, run: str, attempt: str, tables: list[str]) -> None:
    """Shows ``attempt`` to readers as the content of ``run`` in ``tables``."""
    files, path = _folder(spark, root)
    number = max((int(entry.split("~")[0]) for entry in _entries(spark, root)), default=0) + 1
    name = f"{number:012d}~{run}~{attempt}~{'+'.join(tables)}"
    files.create(spark._jvm.org.apache.hadoop.fs.Path(path, name), False).close()


def visible(runs: dict[str, str]) -> Column:
    """Whether readers see a partition: it is published, or was written directly and not replaced since."""
    run = F.col("run")
    return run.isin(list(runs.values())) | ~(run.contains("-") | run.isin(list(runs)))
