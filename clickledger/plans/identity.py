"""People behind user ids: ids that share sessions belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators import connected_components
from clickledger.plans.common import tables


def identity_groups(sessions: DataFrame) -> DataFrame:
    """``userid``, the smallest userid of its group as ``person_id``, and the group's size.

    ``sessions`` holds ``userid`` and ``sessionid``. Every user of a session is linked to the
    session's smallest userid only, so a session of any size adds no more links than it has users.
    """
    known = sessions.where("userid IS NOT NULL").select("userid", "sessionid")
    shared = known.groupBy("sessionid").agg(F.min("userid").alias("least"), F.max("userid").alias("most"))
    shared = shared.where("least < most").select("sessionid", "least")
    links = known.join(shared, "sessionid").where("userid > least").select("userid", "least")
    groups = connected_components(links).select(F.col("node").alias("userid"), F.col("component").alias("person_id"))
    sizes = groups.groupBy("person_id").agg(F.count(F.lit(1)).alias("group_users"))
    return known.select("userid").distinct().join(groups.join(sizes, "person_id"), "userid", "left").select(
        "userid",
        F.coalesce("person_id", "userid").alias("person_id"),
        F.coalesce("group_users", F.lit(1)).cast("long").alias("group_users"),
    )


def user_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """User ids grouped into people, through chains of shared sessions of any length."""
    return identity_groups(*tables(spark, base_dir, "user_session_channel"))


USER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE u AS (SELECT DISTINCT userid, sessionid FROM user_session_channel WHERE userid IS NOT NULL),
links AS (SELECT DISTINCT a.userid AS a, b.userid AS b FROM u a JOIN u b USING (sessionid)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS userid, min(b) AS person_id, count(DISTINCT b) AS group_users FROM reached GROUP BY 1
"""
