"""Shared joins and orderings of the session tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.ordering import asc_key
from clickledger.sources.tables import read_table


def tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def sessions(usc: DataFrame, st: DataFrame, how: str = "inner") -> DataFrame:
    """``user_session_channel`` joined to ``session_timestamp`` on ``sessionid``.

    Every matching pair is a row; with ``how='left'`` a session without a
    timestamp keeps one row with ``ts`` NULL.
    """
    return usc.join(st, "sessionid", how).select("userid", "sessionid", "channel", "ts")


def touch_order() -> list[Column]:
    """Order of a user's sessions: ts (NULL last), sessionid, channel (NULL last).

    Encoded as struct fields so ``min``/``max`` pick the first and last row.
    """
    return asc_key(F.col("ts"), "ts") + asc_key(F.col("sessionid"), "sid")


def touch_sort() -> list[Column]:
    """The same order as sort expressions."""
    return [
        F.col("ts").asc_nulls_last(),
        F.col("sessionid").asc_nulls_last(),
        F.col("channel").asc_nulls_last(),
    ]


def day_range(column: str, day: str) -> Column:
    """``column`` falls on calendar ``day``, written as a range so it reaches the scan."""
    start = F.lit(day).cast("date").cast("timestamp_ntz")
    return (F.col(column) >= start) & (F.col(column) < F.timestamp_add("DAY", F.lit(1), start))


def as_timestamp(column: str) -> Column:
    """Zone-free wall-clock time as a TIMESTAMP column (session zone UTC)."""
    return F.col(column).cast("timestamp").alias(column)
