"""One trusted row per session, and a quarantine of sessions that contradict themselves.

Repeated rows, capitals and outer spaces of channels make no difference. A session that is
given two users, two channels or two start times can't be trusted, so it is set aside with the
values that clash. Whether values clash shows in their minimum and maximum, which every task
reduces before the shuffle; no session's rows are ever gathered, however many it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.plans.common import as_timestamp, tables
from clickledger.sinks import Warehouse

#: What a session may have only one value of.
TRAITS = ["userid", "channel", "ts"]


def tidy_channel(channel: Column) -> Column:
    """Lower-cased and without outer spaces; an empty channel is NULL."""
    return F.nullif(F.lower(F.trim(channel)), F.lit(""))


def _ends(*traits: str) -> list[Column]:
    return [end(trait).alias(f"{trait}_{name}") for trait in traits for name, end in (("low", F.min), ("high", F.max))]


def judged_sessions(usc: DataFrame, st: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every session with its purchases, the lowest and highest value of each trait, and `clashing` trait names."""
    users = usc.withColumn("channel", tidy_channel(F.col("channel"))).groupBy("sessionid").agg(*_ends("userid", "channel"))
    starts = st.groupBy("sessionid").agg(*_ends("ts"))
    kept = F.when(~F.col("refunded"), F.col("amount"))
    purchases = transactions.select("sessionid", "refunded", "amount").distinct().groupBy("sessionid").agg(
        F.count("*").alias("transactions"), F.sum("amount").alias("gross_revenue"), F.sum(kept).alias("net_revenue")
    )
    names = [F.when(F.col(f"{t}_low") != F.col(f"{t}_high"), t) for t in TRAITS]
    return (
        users.join(starts, "sessionid", "left")
        .join(purchases, "sessionid", "left")
        .withColumn("transactions", F.coalesce("transactions", F.lit(0)))
        .withColumn("clashing", F.array_compact(F.array(*names)))
    )


def publish_clean_sessions(
    judged: DataFrame, wh: Warehouse, table: str = "clean_sessions", quarantine: str = "contradictory_sessions"
) -> DataFrame:
    """Publish trusted sessions as ``table`` and the others as ``quarantine``; return the trusted ones.

    The quarantine lists the clashing traits and the lowest and highest value of each trait. Sessions are judged once, into a
    staging table that both are read from.
    """
    staging = wh.stage(judged, table)
    try:
        found = wh.read(staging)
        clash = F.size("clashing") > 0
        ends = [f"{trait}_{end}" for trait in TRAITS for end in ("low", "high")]
        wh.publish(found.where(clash).select("sessionid", "clashing", *ends), quarantine, allow_empty=True)
        values = [F.col(f"{trait}_low").alias(trait) for trait in TRAITS]
        trusted = found.where(~clash).select("sessionid", *values, "transactions", "gross_revenue", "net_revenue")
        return wh.publish(trusted, table, allow_empty=True)
    finally:
        wh.drop(staging)


def clean_sessions(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One row per trusted session: user, tidied channel, start and purchases, each counted once."""
    judged = judged_sessions(*tables(spark, base_dir, "user_session_channel", "session_timestamp", "session_transaction"))
    clean = publish_clean_sessions(judged, warehouse or Warehouse.fresh(spark, "clean"))
    return clean.withColumn("ts", as_timestamp("ts"))


CLEAN_SESSIONS_SQL = """
WITH u AS (
  SELECT sessionid, min(userid) AS userid, count(DISTINCT userid) AS users,
         min(channel) AS channel, count(DISTINCT channel) AS channels
  FROM (SELECT sessionid, userid, nullif(lower(trim(channel, ' ')), '') AS channel FROM user_session_channel)
  GROUP BY 1),
s AS (SELECT sessionid, min(ts) AS ts, count(DISTINCT ts) AS starts FROM session_timestamp GROUP BY 1),
t AS (SELECT sessionid, count(*) AS transactions, CAST(sum(amount) AS BIGINT) AS gross_revenue,
             CAST(sum(amount) FILTER (WHERE refunded = false) AS BIGINT) AS net_revenue
      FROM (SELECT DISTINCT * FROM session_transaction) GROUP BY 1)
SELECT u.sessionid, userid, channel, ts, coalesce(transactions, 0) AS transactions, gross_revenue, net_revenue
FROM u LEFT JOIN s ON u.sessionid = s.sessionid LEFT JOIN t ON u.sessionid = t.sessionid
WHERE users < 2 AND channels < 2 AND coalesce(starts, 0) < 2
"""
