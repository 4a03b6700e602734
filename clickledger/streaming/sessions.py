"""Streaming session analytics: hourly counts, first sighting, active users, touch, revenue.

Session timestamps and purchases arrive as file streams; the user-channel
table is static and joined to each micro-batch. Aggregates whose state is
bounded by time or by the channel list (hours, channels) keep it in Spark's
state store; per-user and per-key state is kept in the RocksDB state store.
No watermark drops late rows: every row counts, however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions import month_text
from clickledger.plans.common import as_timestamp
from clickledger.session import new_workspace
from clickledger.sinks import Warehouse
from clickledger.sinks.warehouse import replace_partitions_of
from clickledger.sources.tables import SCHEMAS, read_table, stream_table
from clickledger.streaming.runner import run_available


def _workspace(spark: SparkSession, warehouse: Warehouse | None, label: str) -> tuple[Warehouse, str]:
    wh = warehouse or Warehouse.fresh(spark, label)
    root = wh.location or new_workspace(spark, label)
    return wh, root.rstrip("/")


def _replace_with(wh: Warehouse, table: str):
    """``foreachBatch`` sink for complete-mode results: the batch is the whole answer."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        wh.publish(batch, table, allow_empty=True)

    return write


def stream_hourly_sessions(
    spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None,
    max_files_per_trigger: int | None = None, table: str = "hourly_sessions",
) -> DataFrame:
    """Session starts per one-hour tumbling window, late rows included.

    State holds one count per hour window, so it grows with the time span,
    not with the data; the checkpoint makes a restart resume without
    counting a row twice.
    """
    wh, root = _workspace(spark, warehouse, "hourly")
    st = stream_table(spark, base_dir, "session_timestamp", max_files_per_trigger)
    counts = st.where(F.col("ts").isNotNull()).groupBy(F.window("ts", "1 hour")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    out = counts.select(F.col("window.start").alias("window_start"), "sessions")
    writer = out.writeStream.outputMode("complete").foreachBatch(_replace_with(wh, table))
    run_available(writer, f"{root}/_checkpoints/{table}")
    if not wh.exists(table):
        return spark.createDataFrame([], "window_start timestamp, sessions bigint")
    return wh.read(table).select(as_timestamp("window_start"), "sessions")


HOURLY_SESSIONS_SQL = """
SELECT date_trunc('hour', ts) AS window_start, count(*) AS sessions
FROM session_timestamp WHERE ts IS NOT NULL GROUP BY 1
"""


def stream_session_dedup(
    spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each session's start, emitted the first time its sessionid is seen.

    The seen ids live in the checkpointed state store, so a restart emits no
    repeats; the file sink's log makes each emitted row land exactly once.
    """
    _, root = _workspace(spark, warehouse, "dedup")
    st = stream_table(spark, base_dir, "session_timestamp", max_files_per_trigger)
    sink = f"{root}/session_starts"
    writer = st.dropDuplicates(["sessionid"]).writeStream.format("parquet").option("path", sink).outputMode("append")
    run_available(writer, f"{root}/_checkpoints/session_starts")
    return spark.read.schema(SCHEMAS["session_timestamp"]).parquet(sink).select("sessionid", as_timestamp("ts"))


def stream_purchase_times(
    spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Purchases with the start time of their session, both read as streams.

    Rows of both sides stay in the checkpointed join state, so a pair is found however far
    apart its rows arrive, and the file sink's log keeps a restart from repeating it. There
    is no watermark: state grows with both tables, spread over the shuffle partitions.
    """
    _, root = _workspace(spark, warehouse, "purchase_times")
    starts = stream_table(spark, base_dir, "session_timestamp", max_files_per_trigger)
    purchases = stream_table(spark, base_dir, "session_transaction", max_files_per_trigger)
    pairs = purchases.join(starts, "sessionid").select("sessionid", "ts", "refunded", "amount")
    sink = f"{root}/purchase_times"
    writer = pairs.writeStream.format("parquet").option("path", sink).outputMode("append")
    run_available(writer, f"{root}/_checkpoints/purchase_times")
    found = spark.read.schema(pairs.schema).parquet(sink)
    return found.select("sessionid", as_timestamp("ts"), "refunded", "amount")


STREAM_PURCHASE_TIMES_SQL = """
SELECT sessionid, ts, refunded, amount FROM session_transaction JOIN session_timestamp USING (sessionid)
"""


def stream_monthly_active_users(
    spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct active users per month from the timestamp stream joined to users.

    The stream keeps each (month, userid) pair the first time it appears
    (deduplication state) and appends it to a pair table; the answer is a
    count over that table. Late rows count.
    """
    _, root = _workspace(spark, warehouse, "mau")
    st = stream_table(spark, base_dir, "session_timestamp", max_files_per_trigger)
    usc = read_table(spark, base_dir, "user_session_channel").select("sessionid", "userid")
    pairs = (
        st.where(F.col("ts").isNotNull()).join(usc, "sessionid")
        .select(month_text("ts").alias("month"), "userid")
        .dropDuplicates(["month", "userid"])
    )
    sink = f"{root}/month_users"
    writer = pairs.writeStream.format("parquet").option("path", sink).outputMode("append")
    run_available(writer, f"{root}/_checkpoints/month_users")
    seen = spark.read.schema("month string, userid bigint").parquet(sink)
    return seen.groupBy("month").agg(F.count("userid").alias("active_users"))


STREAM_MONTHLY_ACTIVE_USERS_SQL = """
SELECT strftime(b.ts, '%Y-%m') AS month, count(DISTINCT a.userid) AS active_users
FROM session_timestamp b JOIN user_session_channel a ON a.sessionid = b.sessionid
WHERE b.ts IS NOT NULL GROUP BY 1
"""


def stream_channel_revenue(
    spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None,
    max_files_per_trigger: int | None = None, table: str = "channel_revenue",
) -> DataFrame:
    """Running purchases and gross revenue per channel as purchases stream in."""
    wh, root = _workspace(spark, warehouse, "revenue")
    stx = stream_table(spark, base_dir, "session_transaction", max_files_per_trigger)
    usc = read_table(spark, base_dir, "user_session_channel").select("sessionid", "channel")
    totals = stx.join(usc, "sessionid").groupBy("channel").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("gross_revenue")
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(_replace_with(wh, table))
    run_available(writer, f"{root}/_checkpoints/{table}")
    if not wh.exists(table):
        return spark.createDataFrame([], "channel string, transactions bigint, gross_revenue bigint")
    return wh.read(table)


STREAM_CHANNEL_REVENUE_SQL = """
SELECT a.channel, count(*) AS transactions, CAST(sum(c.amount) AS BIGINT) AS gross_revenue
FROM session_transaction c JOIN user_session_channel a ON a.sessionid = c.sessionid GROUP BY 1
"""


def stream_first_last_touch(
    spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None,
    max_files_per_trigger: int | None = None, table: str = "first_last_touch", buckets: int = 16,
) -> DataFrame:
    """Each user's first and last channel, kept current as session starts arrive.

    Per-user state is the smallest and greatest ``(ts, sessionid, channel)``
    seen so far, held in the checkpointed state store. The target table is
    partitioned into ``buckets`` hash buckets of userid, and each micro-batch
    rewrites only the buckets holding the users it changed. Size ``buckets``
    so one bucket holds about a gigabyte.
    """
    wh, root = _workspace(spark, warehouse, "touch")
    st = stream_table(spark, base_dir, "session_timestamp", max_files_per_trigger)
    usc = read_table(spark, base_dir, "user_session_channel").where(F.col("userid").isNotNull())
    rows = st.where(F.col("ts").isNotNull()).join(usc, "sessionid")
    key = F.struct(
        F.col("ts").alias("ts"), F.col("sessionid").alias("sid"),
        F.col("channel").isNull().alias("ch_null"), F.col("channel").alias("ch"),
    )
    picks = rows.groupBy("userid").agg(
        F.min(key)["ch"].alias("first_channel"), F.max(key)["ch"].alias("last_channel")
    )
    if not wh.exists(table):
        wh.spark.sql(
            f"CREATE TABLE {wh.qualified(table)} (userid BIGINT, first_channel STRING, last_channel STRING, "
            "bucket INT) USING parquet PARTITIONED BY (bucket)"
        )
    columns = ["userid", "first_channel", "last_channel", "bucket"]

    def merge(batch: DataFrame, _batch_id: int) -> None:
        changed = batch.withColumn("bucket", F.pmod(F.xxhash64("userid"), F.lit(buckets)).cast("int"))
        touched = changed.select("bucket").distinct()
        kept = (
            wh.current(table).join(touched, "bucket", "left_semi")
            .join(changed.select("userid"), "userid", "left_anti")
        )
        replace_partitions_of(wh, kept.select(*columns).unionByName(changed.select(*columns)), table)

    writer = picks.writeStream.outputMode("update").foreachBatch(merge)
    run_available(writer, f"{root}/_checkpoints/{table}")
    return wh.read(table).select("userid", "first_channel", "last_channel")


STREAM_FIRST_LAST_TOUCH_SQL = """
SELECT a.userid,
       arg_min_null(a.channel, (b.ts, a.sessionid, a.channel IS NULL, a.channel)) AS first_channel,
       arg_max_null(a.channel, (b.ts, a.sessionid, a.channel IS NULL, a.channel)) AS last_channel
FROM session_timestamp b JOIN user_session_channel a ON a.sessionid = b.sessionid
WHERE b.ts IS NOT NULL AND a.userid IS NOT NULL GROUP BY 1
"""
