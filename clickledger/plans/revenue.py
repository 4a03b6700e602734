"""Revenue, refund and conversion analytics over sessions and purchases.

Purchases join sessions on ``sessionid`` with every matching pair kept, so
repeated rows on either side multiply, as a plain SQL join would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions import hour_of, month_text
from clickledger.plans.common import as_timestamp, sessions, tables
from clickledger.plans.sessions import first_last_touch_of


def top_revenue_users_of(usc: DataFrame, stx: DataFrame, k: int = 10) -> DataFrame:
    revenue = usc.join(stx, "sessionid").groupBy("userid").agg(F.sum("amount").alias("revenue"))
    return revenue.orderBy(F.col("revenue").desc_nulls_first(), F.col("userid").asc_nulls_last()).limit(k)


def top_revenue_users(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the highest gross revenue, refunds included."""
    usc, stx = tables(spark, base_dir, "user_session_channel", "session_transaction")
    return top_revenue_users_of(usc, stx, k)


TOP_REVENUE_USERS_SQL = """
SELECT a.userid, CAST(sum(c.amount) AS BIGINT) AS revenue
FROM user_session_channel a JOIN session_transaction c ON a.sessionid = c.sessionid
GROUP BY 1 ORDER BY revenue DESC NULLS FIRST, userid ASC NULLS LAST LIMIT 10
"""


def hourly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and gross revenue by hour of the session start."""
    st, stx = tables(spark, base_dir, "session_timestamp", "session_transaction")
    return st.join(stx, "sessionid").groupBy(hour_of("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("gross_revenue")
    )


HOURLY_REVENUE_SQL = """
SELECT CAST(hour(b.ts) AS INTEGER) AS hour, count(*) AS transactions, CAST(sum(c.amount) AS BIGINT) AS gross_revenue
FROM session_timestamp b JOIN session_transaction c ON b.sessionid = c.sessionid GROUP BY 1
"""


def refund_rate_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of purchases refunded per channel, among those with a known status."""
    usc, stx = tables(spark, base_dir, "user_session_channel", "session_transaction")
    agg = usc.join(stx, "sessionid").groupBy("channel").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count("refunded").alias("known"),
        F.count(F.when(F.col("refunded"), F.lit(1))).alias("refunded_rows"),
    )
    rate = F.when(F.col("known") > 0, F.col("refunded_rows").cast("double") / F.col("known"))
    return agg.withColumn("refund_rate", rate)


REFUND_RATE_BY_CHANNEL_SQL = """
SELECT a.channel, count(*) AS transactions, count(c.refunded) AS known,
       count(CASE WHEN c.refunded THEN 1 END) AS refunded_rows,
       CAST(count(CASE WHEN c.refunded THEN 1 END) AS DOUBLE) / NULLIF(count(c.refunded), 0) AS refund_rate
FROM user_session_channel a JOIN session_transaction c ON a.sessionid = c.sessionid GROUP BY 1
"""


def session_facts_of(usc: DataFrame, st: DataFrame, stx: DataFrame) -> DataFrame:
    return sessions(usc, st).join(stx, "sessionid", "left")


def session_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions with user, channel, start time and purchases in one wide table."""
    usc, st, stx = tables(spark, base_dir, "user_session_channel", "session_timestamp", "session_transaction")
    return session_facts_of(usc, st, stx).select(
        "userid", "sessionid", "channel", as_timestamp("ts"), "refunded", "amount"
    )


SESSION_FACTS_SQL = """
SELECT a.userid, a.sessionid, a.channel, b.ts, c.refunded, c.amount
FROM user_session_channel a JOIN session_timestamp b ON a.sessionid = b.sessionid
LEFT JOIN session_transaction c ON a.sessionid = c.sessionid
"""


def channel_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and channel: users, paying users, conversion %, gross and net revenue.

    A refunded payer still counts as paying; a NULL refund status counts toward
    gross but not net revenue; a group with no purchase has NULL revenue.
    """
    usc, st, stx = tables(spark, base_dir, "user_session_channel", "session_timestamp", "session_transaction")
    rows = session_facts_of(usc, st, stx)
    # One row per (month, channel, user) first: the distinct counts become plain
    # counts, with no per-distinct row expansion, and a hot user collapses map-side.
    per_user = rows.groupBy(month_text("ts").alias("year-month"), "channel", "userid").agg(
        F.max((F.col("amount") > 0).cast("int")).alias("paid"),
        F.sum("amount").alias("gross"),
        F.sum(F.when(F.col("refunded").eqNullSafe(False), F.col("amount"))).alias("net"),
    )
    agg = per_user.groupBy("year-month", "channel").agg(
        F.count("userid").alias("uniqueUsers"),
        F.count(F.when(F.col("paid") == 1, F.col("userid"))).alias("paidUsers"),
        F.sum("gross").alias("grossRevenue"),
        F.sum("net").alias("netRevenue"),
    )
    rate = F.round(
        F.col("paidUsers").cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)")
        / F.when(F.col("uniqueUsers") != 0, F.col("uniqueUsers")).cast("decimal(20,0)"),
        2,
    ).cast("double")
    return agg.select(
        "year-month", "channel", "uniqueUsers", "paidUsers", rate.alias("conversionRate"),
        "grossRevenue", "netRevenue",
    )


CHANNEL_MONTHLY_REVENUE_SQL = """
SELECT strftime(b.ts, '%Y-%m') AS "year-month", a.channel,
       count(DISTINCT a.userid) AS uniqueUsers,
       count(DISTINCT CASE WHEN c.amount > 0 THEN a.userid END) AS paidUsers,
       CAST(round(CAST(count(DISTINCT CASE WHEN c.amount > 0 THEN a.userid END) AS DECIMAL(20,0)) * 100
             / NULLIF(count(DISTINCT a.userid), 0), 2) AS DOUBLE) AS conversionRate,
       CAST(sum(c.amount) AS BIGINT) AS grossRevenue,
       CAST(sum(CASE WHEN c.refunded IS FALSE THEN c.amount END) AS BIGINT) AS netRevenue
FROM user_session_channel a JOIN session_timestamp b ON a.sessionid = b.sessionid
LEFT JOIN session_transaction c ON a.sessionid = c.sessionid
GROUP BY 1, 2
"""


def _user_revenue(usc: DataFrame, stx: DataFrame) -> DataFrame:
    return usc.join(stx, "sessionid").groupBy("userid").agg(F.sum("amount").alias("revenue"))


def touch_revenue_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users, paying users and gross revenue credited to channels by first and last touch.

    Both inputs of the final join hold one row per user, so no user's rows
    gather in one task however active the user is.
    """
    usc, st, stx = tables(spark, base_dir, "user_session_channel", "session_timestamp", "session_transaction")
    known = usc.where(F.col("userid").isNotNull())
    touches = first_last_touch_of(sessions(known, st))
    users = touches.join(_user_revenue(known, stx), "userid", "left")
    stacked = users.select(
        "revenue",
        F.explode(
            F.array(
                F.struct(F.lit("first").alias("touch"), F.col("first_channel").alias("channel")),
                F.struct(F.lit("last").alias("touch"), F.col("last_channel").alias("channel")),
            )
        ).alias("t"),
    )
    return stacked.groupBy(F.col("t.touch").alias("touch"), F.col("t.channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("revenue") > 0, F.lit(1))).alias("paying_users"),
        F.sum("revenue").alias("revenue"),
    )


TOUCH_REVENUE_ATTRIBUTION_SQL = """
WITH t AS (
  SELECT a.userid,
         arg_min_null(a.channel, (b.ts IS NULL, b.ts, a.sessionid, a.channel IS NULL, a.channel)) AS f,
         arg_max_null(a.channel, (b.ts IS NULL, b.ts, a.sessionid, a.channel IS NULL, a.channel)) AS l
  FROM user_session_channel a JOIN session_timestamp b ON a.sessionid = b.sessionid
  WHERE a.userid IS NOT NULL GROUP BY 1),
r AS (SELECT a.userid, sum(c.amount) AS revenue
      FROM user_session_channel a JOIN session_transaction c ON a.sessionid = c.sessionid
      WHERE a.userid IS NOT NULL GROUP BY 1),
u AS (SELECT t.*, r.revenue FROM t LEFT JOIN r USING (userid)),
s AS (SELECT 'first' AS touch, f AS channel, revenue FROM u UNION ALL SELECT 'last', l, revenue FROM u)
SELECT touch, channel, count(*) AS users, count(CASE WHEN revenue > 0 THEN 1 END) AS paying_users,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM s GROUP BY 1, 2
"""


def user_lifetime_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: sessions, first and last seen, purchases, gross and net revenue."""
    usc, st, stx = tables(spark, base_dir, "user_session_channel", "session_timestamp", "session_transaction")
    known = usc.where(F.col("userid").isNotNull())
    base = known.groupBy("userid").agg(F.count_distinct("sessionid").alias("sessions"))
    seen = known.select("userid", "sessionid").join(st, "sessionid").groupBy("userid").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )
    spend = known.join(stx, "sessionid").groupBy("userid").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("gross_revenue"),
        F.sum(F.when(F.col("refunded").eqNullSafe(False), F.col("amount"))).alias("net_revenue"),
    )
    out = base.join(seen, "userid", "left").join(spend, "userid", "left")
    return out.select(
        "userid",
        "sessions",
        as_timestamp("first_seen"),
        as_timestamp("last_seen"),
        F.coalesce(F.col("transactions"), F.lit(0)).alias("transactions"),
        "gross_revenue",
        "net_revenue",
    )


USER_LIFETIME_SUMMARY_SQL = """
WITH base AS (SELECT userid, count(DISTINCT sessionid) AS sessions FROM user_session_channel
              WHERE userid IS NOT NULL GROUP BY 1),
seen AS (SELECT a.userid, min(b.ts) AS first_seen, max(b.ts) AS last_seen
         FROM user_session_channel a JOIN session_timestamp b ON a.sessionid = b.sessionid
         WHERE a.userid IS NOT NULL GROUP BY 1),
spend AS (SELECT a.userid, count(*) AS transactions, sum(c.amount) AS gross_revenue,
                 sum(CASE WHEN c.refunded IS FALSE THEN c.amount END) AS net_revenue
          FROM user_session_channel a JOIN session_transaction c ON a.sessionid = c.sessionid
          WHERE a.userid IS NOT NULL GROUP BY 1)
SELECT base.userid, base.sessions, seen.first_seen, seen.last_seen,
       CAST(coalesce(spend.transactions, 0) AS BIGINT) AS transactions,
       CAST(spend.gross_revenue AS BIGINT) AS gross_revenue, CAST(spend.net_revenue AS BIGINT) AS net_revenue
FROM base LEFT JOIN seen USING (userid) LEFT JOIN spend USING (userid)
"""


def approx_amount_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median, p90 and p99 of purchase amount per channel.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so
    the rank error is at most ``1/accuracy`` of the group size with no sort.
    """
    usc, stx = tables(spark, base_dir, "user_session_channel", "session_transaction")
    rows = usc.join(stx.where(F.col("amount").isNotNull()), "sessionid")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("channel").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "channel", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )
