"""Stored row order of a Parquet table, as a 0-based position column.

Files are taken in path order and rows in file order. Each row's position is
its index in its file plus the row count of all earlier files; the per-file
counts form a table with one row per file, which Spark broadcasts while it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.sources.tables import SCHEMAS, table_path


def read_with_position(spark: SparkSession, base_dir: str, name: str, position: str = "position") -> DataFrame:
    """Read table ``name`` with ``position``: its 0-based index in stored order."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    located = df.select(
        "*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row")
    )
    per_file = located.groupBy("__file").agg(F.count(F.lit(1)).alias("__n"))
    # One row per file: an ordered pass over it is cheap.
    earlier = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_file.select("__file", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start"))
    return (
        located.join(starts, "__file")
        .withColumn(position, (F.col("__start") + F.col("__row")).cast("long"))
        .drop("__file", "__row", "__start")
    )
