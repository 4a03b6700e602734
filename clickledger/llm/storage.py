"""Intermediate tables that are read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clickledger.session import new_workspace


def written(table: DataFrame, name: str) -> DataFrame:
    """Write a table as Parquet below the session's checkpoint folder and read it from there.

    Like `checkpoint()` this cuts the lineage and outlives lost executors, but the files are
    compressed and later reads take only the columns they need.
    """
    path = f"{new_workspace(table.sparkSession, name)}/table.parquet"
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)
