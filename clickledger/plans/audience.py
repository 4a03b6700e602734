"""Distinct users of any period, answered from stored daily summaries.

A theta sketch holds a bounded sample of hashed user ids. Sketches merge and intersect, so one
small summary per day and channel answers how many users any period had, on any channel or on
two of them, without reading sessions again. Merging a summary twice changes nothing: a day
can be added again when late sessions have arrived, and an interrupted load can be repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.plans.common import sessions, tables
from clickledger.sinks import Warehouse

#: Binary logarithm of a sketch's entries: estimates are off by about 0.6% (one standard error),
#: and exact up to 32768 users.
SKETCH_SIZE = 15

SUMMARY_DDL = "day DATE, channel STRING, users BINARY"

PERIODS = (
    ("2022-01-01", "2024-12-31"), ("2023-02-10", "2023-11-05"), ("2024-11-20", "2024-12-05"), ("2024-06-15", "2024-06-15"),
)


def add_daily_users(rows: DataFrame, wh: Warehouse, table: str = "daily_users") -> None:
    """Summarise ``rows`` (userid, channel, ts) by day and channel, and add the summaries to ``table``."""
    known = rows.where("userid IS NOT NULL AND ts IS NOT NULL")
    summary = known.groupBy(F.to_date("ts").alias("day"), "channel").agg(
        F.theta_sketch_agg("userid", SKETCH_SIZE).alias("users")
    )
    if not wh.exists(table):
        wh.create_table(table, SUMMARY_DDL)
    wh.insert(summary, table)


def users_of_periods(summaries: DataFrame, periods: Sequence[tuple[str, str]]) -> DataFrame:
    """Estimated users per period and pair of channels, from stored summaries alone.

    A pair has a row if both channels had users in the period; a channel paired with itself
    gives its own users. Channels are taken as stored, and NULL is one that sorts last.
    """
    spans = F.array(*[
        F.struct(F.lit(dt.date.fromisoformat(a)).alias("first_day"), F.lit(dt.date.fromisoformat(b)).alias("last_day"))
        for a, b in periods
    ])
    inside = F.filter(spans, lambda p: F.col("day").between(p["first_day"], p["last_day"]))
    order = F.struct(F.col("channel").isNull().alias("open"), "channel")
    merged = summaries.select(F.explode(inside).alias("period"), order.alias("at"), "users").groupBy("period", "at").agg(
        F.theta_union_agg("users", SKETCH_SIZE).alias("users")
    )
    # One row per period and channel on both sides.
    pairs = merged.alias("a").join(merged.alias("b"), "period").where("a.at <= b.at")
    return pairs.select(
        "period.first_day", "period.last_day",
        F.col("a.at.channel").alias("channel_a"), F.col("b.at.channel").alias("channel_b"),
        F.theta_sketch_estimate(F.theta_union("a.users", "b.users", SKETCH_SIZE)).alias("users_either"),
        F.theta_sketch_estimate(F.theta_intersection("a.users", "b.users")).alias("users_both"),
    )


def users_by_period(
    spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None, periods: Sequence[tuple[str, str]] = PERIODS
) -> DataFrame:
    """Users per period on either and on both of two channels, from summaries that are stored first."""
    wh = warehouse or Warehouse.fresh(spark, "audience")
    add_daily_users(sessions(*tables(spark, base_dir, "user_session_channel", "session_timestamp")), wh)
    return users_of_periods(wh.read("daily_users"), periods)
