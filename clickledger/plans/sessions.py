"""Session, channel and active-user analytics.

"Sessions" are ``user_session_channel`` joined to ``session_timestamp`` on
``sessionid``. Channels are kept exactly as stored (case and spaces matter)
and NULL keys form their own group, so dirty data stays visible.

Per-user first/last picks use aggregates over ordered structs rather than
windows, so one very active account never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.functions import hour_of, month_prefix, month_text, weekday_sunday0
from clickledger.operators import first_last_by, number_rows
from clickledger.plans.common import as_timestamp, sessions, tables, touch_order, touch_sort
from clickledger.sinks import Warehouse


# -- traffic shape ----------------------------------------------------------

def monthly_volume_band_of(st: DataFrame, low: int = 10_000, high: int = 15_000) -> DataFrame:
    """Label each month by its number of session-timestamp rows."""
    counts = st.groupBy(month_prefix("ts").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    band = (
        F.when(F.col("n") >= high, F.lit(f">= {high:,}"))
        .when(F.col("n") < low, F.lit(f"< {low:,}"))
        .otherwise(F.lit(f"{low} and {high}"))
    )
    return counts.select("month", band.alias("band"))


def monthly_volume_band(spark: SparkSession, base_dir: str, low: int = 10_000, high: int = 15_000) -> DataFrame:
    """Month (``yyyy-MM``, NULL for rows without a time) and its volume band."""
    (st,) = tables(spark, base_dir, "session_timestamp")
    return monthly_volume_band_of(st, low, high)


MONTHLY_VOLUME_BAND_SQL = """
SELECT left(CAST(ts AS VARCHAR), 7) AS month,
       CASE WHEN count(*) >= 15000 THEN '>= 15,000'
            WHEN count(*) < 10000 THEN '< 10,000'
            ELSE '10000 and 15000' END AS band
FROM session_timestamp GROUP BY 1
"""


def peak_hour_of(st: DataFrame) -> DataFrame:
    counts = st.groupBy(hour_of("ts").alias("hour")).agg(F.count(F.lit(1)).alias("session_count"))
    return counts.orderBy(F.col("session_count").desc(), F.col("hour").asc_nulls_last()).limit(1)


def peak_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hour of day (0-23) with the most session-timestamp rows."""
    (st,) = tables(spark, base_dir, "session_timestamp")
    return peak_hour_of(st)


PEAK_HOUR_SQL = """
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS session_count
FROM session_timestamp GROUP BY 1
ORDER BY session_count DESC, hour ASC NULLS LAST LIMIT 1
"""


def _weekday_hour_counts(st: DataFrame, name: str) -> DataFrame:
    return st.groupBy(weekday_sunday0("ts").alias("dow"), hour_of("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias(name)
    )


def peak_weekday_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekday (Sunday = 0) and hour with the most session-timestamp rows."""
    (st,) = tables(spark, base_dir, "session_timestamp")
    return (
        _weekday_hour_counts(st, "session_count")
        .orderBy(F.col("session_count").desc(), F.col("dow").asc_nulls_last(), F.col("hour").asc_nulls_last())
        .limit(1)
    )


PEAK_WEEKDAY_HOUR_SQL = """
SELECT CAST(dayofweek(ts) AS INTEGER) AS dow, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS session_count
FROM session_timestamp GROUP BY 1, 2
ORDER BY session_count DESC, dow ASC NULLS LAST, hour ASC NULLS LAST LIMIT 1
"""


def weekday_hour_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session-timestamp rows per weekday and hour cell."""
    (st,) = tables(spark, base_dir, "session_timestamp")
    return _weekday_hour_counts(st.where(F.col("ts").isNotNull()), "sessions")


WEEKDAY_HOUR_HEATMAP_SQL = """
SELECT CAST(dayofweek(ts) AS INTEGER) AS dow, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS sessions
FROM session_timestamp WHERE ts IS NOT NULL GROUP BY 1, 2
"""


# -- active users -----------------------------------------------------------

def monthly_active_users_of(usc: DataFrame, st: DataFrame) -> DataFrame:
    """Distinct non-NULL users per ``yyyy-MM`` month; NULL times form one group."""
    return sessions(usc, st).groupBy(month_text("ts").alias("month")).agg(
        F.count_distinct("userid").alias("active_users")
    )


def monthly_active_user_summary(
    spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None,
    table: str = "monthly_active_user_summary",
) -> DataFrame:
    """Materialise distinct active users per month as a summary table (replaced)."""
    usc, st = tables(spark, base_dir, "user_session_channel", "session_timestamp")
    wh = warehouse or Warehouse.fresh(spark, "summary")
    return wh.publish(monthly_active_users_of(usc, st), table, allow_empty=True)


MONTHLY_ACTIVE_USER_SUMMARY_SQL = """
SELECT strftime(b.ts, '%Y-%m') AS month, count(DISTINCT a.userid) AS active_users
FROM user_session_channel a JOIN session_timestamp b ON a.sessionid = b.sessionid
GROUP BY 1
"""


def approx_monthly_active_users(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per month (HyperLogLog++, relative std. error ``rsd``)."""
    usc, st = tables(spark, base_dir, "user_session_channel", "session_timestamp")
    rows = sessions(usc, st).where(F.col("ts").isNotNull())
    return rows.groupBy(month_text("ts").alias("month")).agg(
        F.approx_count_distinct("userid", rsd).alias("active_users")
    )


def approx_channel_users(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and estimated distinct users per stored channel."""
    (usc,) = tables(spark, base_dir, "user_session_channel")
    return usc.groupBy("channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("userid", rsd).alias("users"),
    )


def approx_heavy_users(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all rows with a userid.

    Counting is an aggregate combined on the map side, so even an account with
    a third of all rows costs one partial count per input partition; the total
    is a scalar subquery, not a join.
    """
    (usc,) = tables(spark, base_dir, "user_session_channel")
    known = usc.where(F.col("userid").isNotNull())
    total = known.select(F.count(F.lit(1))).scalar()
    counts = known.groupBy("userid").agg(F.count(F.lit(1)).alias("sessions"))
    return counts.where(F.col("sessions") >= total * F.lit(share))


def rolling_weekly_active_users(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Distinct users active in the ``days`` days ending on each day.

    One row per calendar day from the first to the last day with a timed
    session. Each (user, day) pair is deduplicated first and then counted in
    the ``days`` windows it belongs to, so the fan-out is over distinct pairs,
    never over raw session rows.
    """
    usc, st = tables(spark, base_dir, "user_session_channel", "session_timestamp")
    rows = sessions(usc, st).where(F.col("ts").isNotNull())
    pairs = rows.where(F.col("userid").isNotNull()).select("userid", F.to_date("ts").alias("d")).distinct()
    last_day = rows.select(F.max(F.to_date("ts"))).scalar()
    spread = pairs.select(
        "userid", F.explode(F.sequence(F.col("d"), F.date_add(F.col("d"), days - 1))).alias("day")
    ).where(F.col("day") <= last_day)
    counted = spread.groupBy("day").agg(F.count_distinct("userid").alias("active_users"))
    # Days without any user in their window still get a row (0), from the calendar.
    calendar = rows.select(F.min(F.to_date("ts")).alias("a"), F.max(F.to_date("ts")).alias("b")).select(
        F.explode(F.sequence("a", "b")).alias("day")
    )
    return calendar.join(counted, "day", "left").select(
        "day", F.coalesce(F.col("active_users"), F.lit(0)).cast("long").alias("active_users")
    )


ROLLING_WEEKLY_ACTIVE_USERS_SQL = """
WITH r AS (SELECT a.userid, CAST(b.ts AS DATE) AS d
           FROM user_session_channel a JOIN session_timestamp b ON a.sessionid = b.sessionid
           WHERE b.ts IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM r)
SELECT cal.day, count(DISTINCT r.userid) AS active_users
FROM cal LEFT JOIN r ON r.d BETWEEN cal.day - INTERVAL 6 DAY AND cal.day
GROUP BY 1
"""


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users and sessions per calendar day of the session start."""
    usc, st = tables(spark, base_dir, "user_session_channel", "session_timestamp")
    rows = sessions(usc, st).where(F.col("ts").isNotNull())
    return rows.groupBy(F.to_date("ts").alias("day")).agg(
        F.count_distinct("userid").alias("active_users"),
        F.count_distinct("sessionid").alias("sessions"),
    )


DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(b.ts AS DATE) AS day, count(DISTINCT a.userid) AS active_users,
       count(DISTINCT a.sessionid) AS sessions
FROM user_session_channel a JOIN session_timestamp b ON a.sessionid = b.sessionid
WHERE b.ts IS NOT NULL GROUP BY 1
"""


def channel_daily_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct sessions and users per day and stored channel."""
    usc, st = tables(spark, base_dir, "user_session_channel", "session_timestamp")
    rows = sessions(usc, st).where(F.col("ts").isNotNull())
    return rows.groupBy(F.to_date("ts").alias("day"), "channel").agg(
        F.count_distinct("sessionid").alias("sessions"),
        F.count_distinct("userid").alias("users"),
    )


CHANNEL_DAILY_SESSIONS_SQL = """
SELECT CAST(b.ts AS DATE) AS day, a.channel, count(DISTINCT a.sessionid) AS sessions,
       count(DISTINCT a.userid) AS users
FROM user_session_channel a JOIN session_timestamp b ON a.sessionid = b.sessionid
WHERE b.ts IS NOT NULL GROUP BY 1, 2
"""


def _first_seen(usc: DataFrame, st: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = sessions(usc, st).where(F.col("userid").isNotNull() & F.col("ts").isNotNull())
    first = rows.groupBy("userid").agg(month_text(F.min("ts")).alias("cohort_month"))
    return rows, first


def monthly_new_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users whose first session falls in each month."""
    usc, st = tables(spark, base_dir, "user_session_channel", "session_timestamp")
    _, first = _first_seen(usc, st)
    return first.groupBy(F.col("cohort_month").alias("month")).agg(F.count(F.lit(1)).alias("new_users"))


MONTHLY_NEW_USERS_SQL = """
SELECT month, count(*) AS new_users FROM (
  SELECT a.userid, strftime(min(b.ts), '%Y-%m') AS month
  FROM user_session_channel a JOIN session_timestamp b ON a.sessionid = b.sessionid
  WHERE a.userid IS NOT NULL AND b.ts IS NOT NULL GROUP BY 1) GROUP BY 1
"""


def monthly_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active users per first-seen month cohort and later activity month."""
    usc, st = tables(spark, base_dir, "user_session_channel", "session_timestamp")
    rows, first = _first_seen(usc, st)
    active = rows.select("userid", month_text("ts").alias("activity_month")).distinct()
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (
        active.join(first, "userid")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )

    def month_index(c: str):
        return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")

    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "activity_month",
        (month_index("activity_month") - month_index("cohort_month")).cast("int").alias("months_since"),
        "active_users",
        "cohort_size",
    )


MONTHLY_COHORT_RETENTION_SQL = """
WITH rows AS (
  SELECT a.userid, b.ts FROM user_session_channel a JOIN session_timestamp b ON a.sessionid = b.sessionid
  WHERE a.userid IS NOT NULL AND b.ts IS NOT NULL),
first AS (SELECT userid, min(ts) AS f FROM rows GROUP BY 1),
act AS (SELECT DISTINCT userid, strftime(ts, '%Y-%m') AS activity_month FROM rows),
sizes AS (SELECT strftime(f, '%Y-%m') AS cohort_month, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT strftime(first.f, '%Y-%m') AS cohort_month, act.activity_month,
       CAST((CAST(left(act.activity_month, 4) AS INTEGER) * 12 + CAST(right(act.activity_month, 2) AS INTEGER))
          - (year(first.f) * 12 + month(first.f)) AS INTEGER) AS months_since,
       count(*) AS active_users, any_value(sizes.cohort_size) AS cohort_size
FROM act JOIN first USING (userid) JOIN sizes ON sizes.cohort_month = strftime(first.f, '%Y-%m')
GROUP BY 1, 2, 3
"""


def top_channels_per_month(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` channels with the most distinct sessions in each month."""
    usc, st = tables(spark, base_dir, "user_session_channel", "session_timestamp")
    rows = sessions(usc, st).where(F.col("ts").isNotNull())
    counts = rows.groupBy(month_text("ts").alias("month"), "channel").agg(
        F.count_distinct("sessionid").alias("sessions")
    )
    # One row per (month, channel): each month's partition is tiny.
    w = Window.partitionBy("month").orderBy(F.col("sessions").desc(), F.col("channel").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("month", "rank", "channel", "sessions")


TOP_CHANNELS_PER_MONTH_SQL = """
SELECT month, CAST(rank AS INTEGER) AS rank, channel, sessions FROM (
  SELECT month, channel, sessions,
         row_number() OVER (PARTITION BY month ORDER BY sessions DESC, channel ASC NULLS LAST) AS rank
  FROM (SELECT strftime(b.ts, '%Y-%m') AS month, a.channel, count(DISTINCT a.sessionid) AS sessions
        FROM user_session_channel a JOIN session_timestamp b ON a.sessionid = b.sessionid
        WHERE b.ts IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""


# -- first and last touch ---------------------------------------------------

def first_last_touch_of(rows: DataFrame, first_name: str = "first_channel", last_name: str = "last_channel") -> DataFrame:
    """Channel of each user's first and last session (ts NULL last, then sessionid, channel)."""
    return first_last_by(rows, ["userid"], touch_order(), "channel", first_name, last_name)


def first_last_touch(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last channel per user over timestamp-joined sessions (NULL user is a group)."""
    usc, st = tables(spark, base_dir, "user_session_channel", "session_timestamp")
    return first_last_touch_of(sessions(usc, st))


FIRST_LAST_TOUCH_SQL = """
SELECT a.userid,
       arg_min_null(a.channel, (b.ts IS NULL, b.ts, a.sessionid, a.channel IS NULL, a.channel)) AS first_channel,
       arg_max_null(a.channel, (b.ts IS NULL, b.ts, a.sessionid, a.channel IS NULL, a.channel)) AS last_channel
FROM user_session_channel a JOIN session_timestamp b ON a.sessionid = b.sessionid
GROUP BY 1
"""


def first_last_touch_identified(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last touch per non-NULL user."""
    usc, st = tables(spark, base_dir, "user_session_channel", "session_timestamp")
    rows = sessions(usc.where(F.col("userid").isNotNull()), st)
    return first_last_touch_of(rows, "first_touch", "last_touch")


FIRST_LAST_TOUCH_IDENTIFIED_SQL = """
SELECT a.userid,
       arg_min_null(a.channel, (b.ts IS NULL, b.ts, a.sessionid, a.channel IS NULL, a.channel)) AS first_touch,
       arg_max_null(a.channel, (b.ts IS NULL, b.ts, a.sessionid, a.channel IS NULL, a.channel)) AS last_touch
FROM user_session_channel a JOIN session_timestamp b ON a.sessionid = b.sessionid
WHERE a.userid IS NOT NULL GROUP BY 1
"""


def channel_summary_of(usc: DataFrame, st: DataFrame) -> DataFrame:
    """First and last channel per user over all sessions, untimed ones last."""
    return first_last_touch_of(sessions(usc, st, "left"))


def channel_summary_publish(
    spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None, table: str = "channel_summary"
) -> DataFrame:
    """Build the channel summary and publish it through a staging table.

    An empty result raises :class:`clickledger.sinks.EmptyResultError` and
    leaves the previous table in place.
    """
    usc, st = tables(spark, base_dir, "user_session_channel", "session_timestamp")
    wh = warehouse or Warehouse.fresh(spark, "summary")
    return wh.publish(channel_summary_of(usc, st), table)


CHANNEL_SUMMARY_PUBLISH_SQL = """
SELECT a.userid,
       arg_min_null(a.channel, (b.ts IS NULL, b.ts, a.sessionid, a.channel IS NULL, a.channel)) AS first_channel,
       arg_max_null(a.channel, (b.ts IS NULL, b.ts, a.sessionid, a.channel IS NULL, a.channel)) AS last_channel
FROM user_session_channel a LEFT JOIN session_timestamp b ON a.sessionid = b.sessionid
GROUP BY 1
"""


# -- per-user sequences -----------------------------------------------------

def _chosen(usc: DataFrame, st: DataFrame, userids: Sequence[int]) -> DataFrame:
    return sessions(usc.where(F.col("userid").isin(list(userids))), st)


def user_session_sequence(spark: SparkSession, base_dir: str, userids: Sequence[int] = (1000,)) -> DataFrame:
    """Number the chosen users' sessions in time order (ts NULL last, sessionid, channel)."""
    usc, st = tables(spark, base_dir, "user_session_channel", "session_timestamp")
    numbered = number_rows(_chosen(usc, st, userids), ["userid"], touch_sort(), "seq")
    return numbered.select("userid", as_timestamp("ts"), "channel", "seq")


USER_SESSION_SEQUENCE_SQL = """
SELECT a.userid, b.ts, a.channel,
       CAST(row_number() OVER (PARTITION BY a.userid ORDER BY b.ts ASC NULLS LAST, a.sessionid ASC,
                               a.channel ASC NULLS LAST) AS INTEGER) AS seq
FROM user_session_channel a JOIN session_timestamp b ON a.sessionid = b.sessionid
WHERE a.userid IN (1000)
"""


def session_sequence_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number every user's sessions in time order, hot users included."""
    usc, st = tables(spark, base_dir, "user_session_channel", "session_timestamp")
    numbered = number_rows(sessions(usc, st), ["userid"], touch_sort(), "seq")
    return numbered.select("userid", "sessionid", as_timestamp("ts"), "channel", "seq")


SESSION_SEQUENCE_ALL_SQL = """
SELECT a.userid, a.sessionid, b.ts, a.channel,
       CAST(row_number() OVER (PARTITION BY a.userid ORDER BY b.ts ASC NULLS LAST, a.sessionid ASC,
                               a.channel ASC NULLS LAST) AS INTEGER) AS seq
FROM user_session_channel a JOIN session_timestamp b ON a.sessionid = b.sessionid
"""


def user_session_endpoints(spark: SparkSession, base_dir: str, userids: Sequence[int] = (1000,)) -> DataFrame:
    """Each chosen user's sessions with that user's first and last channel attached.

    The per-user endpoints hold one row per chosen userid, a size bounded by
    the ``userids`` argument, so they are broadcast to the session rows and a
    hot user's rows never gather in one join task.
    """
    usc, st = tables(spark, base_dir, "user_session_channel", "session_timestamp")
    rows = _chosen(usc, st, userids)
    ends = first_last_touch_of(rows).withColumnRenamed("userid", "__uid")
    return rows.join(F.broadcast(ends), F.col("userid") == F.col("__uid")).select(
        "userid", as_timestamp("ts"), "channel", "first_channel", "last_channel"
    )


USER_SESSION_ENDPOINTS_SQL = """
SELECT a.userid, b.ts, a.channel,
       first_value(a.channel) OVER w AS first_channel,
       last_value(a.channel) OVER w AS last_channel
FROM user_session_channel a JOIN session_timestamp b ON a.sessionid = b.sessionid
WHERE a.userid IN (1000)
WINDOW w AS (PARTITION BY a.userid ORDER BY b.ts ASC NULLS LAST, a.sessionid ASC, a.channel ASC NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""
