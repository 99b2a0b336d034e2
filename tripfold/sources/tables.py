"""Reading tables from a folder of Parquet tables.

A folder holds one ``<name>.parquet`` entry per table: a single file, or a
directory of files partitioned by run. Both the delivered snapshots and the
warehouses written by :mod:`tripfold.sources.warehouse` use this layout, so the
same reader serves both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripfold.sources import schemas
from tripfold.sources.published import published, visible


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Tables with their declared schemas, all as they were at one moment, whatever loads are under way."""
    runs = published(spark, folder)
    found = []
    for name in names:
        schema, _key = schemas.TABLES[name]
        df = spark.read.schema(schema).parquet(table_path(folder, name))
        if "run" in df.columns:
            df = df.where(visible(runs.get(name, {})))
        found.append(df.select(*schema.fieldNames()))
    return found


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table with its declared schema (no inference); run partitions are hidden."""
    return read_tables(spark, folder, name)[0]


def read_feed(spark: SparkSession, folder: str, name: str = "trips") -> DataFrame:
    """The raw trip feed table, all text, with its line ids.

    Row order never matters: ``trip_line_id`` carries it.
    """
    df = spark.read.schema(schemas.TRIP_FEED).parquet(table_path(folder, name))
    return df.select(*schemas.TRIP_FEED.fieldNames())


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The log of delivered feed files, one row per delivery."""
    return spark.read.schema(schemas.FEED_FILES).parquet(table_path(folder, "feed_files"))


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed, comma-separated feed files with an explicit schema.

    Lines get ``trip_line_id`` in file order: files in path order, then lines
    within each file. The header must match the schema (``enforceSchema=False``)
    and a malformed line stops the read. Spark splits large files; the line id
    comes from the position of each split and the row within it, numbered with
    running sums per split rather than one global sort. Labels keep their
    surrounding white space.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    raw = (
        spark.read.schema(schemas.TRIP_CSV)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
        .select(
            "*",
            F.col("_metadata.file_path").alias("src_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    # Rows of one split share the upper bits of the generated id; number the
    # splits in (file, offset) order and offset each by the rows before it.
    split_id = F.shiftright(F.col("_mono"), 33)
    splits = raw.groupBy("src_file", "_block", split_id.alias("_split")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    order = Window.orderBy("src_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(order), F.lit(0)))
    numbered = raw.join(
        splits.select("src_file", "_block", "_first", "_before"),
        ["src_file", "_block"],
    )
    line_id = F.col("_before") + (F.col("_mono") - F.col("_first")) + F.lit(1)
    return numbered.select(
        line_id.cast("long").alias("trip_line_id"),
        "src_file",
        *schemas.TRIP_CSV.fieldNames(),
    )
