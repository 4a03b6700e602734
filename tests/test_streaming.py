"""Streaming jobs: final results equal the batch answers, over one or many batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickledger.plans import nps as n
from clickledger.sinks import Warehouse
from clickledger.sources.tables import read_table
from clickledger.streaming import loads as sl
from clickledger.streaming import sessions as ss
from clickledger.streaming import silence
from tests.conftest import assert_same_rows, duck_for

CASES = [
    (ss.stream_hourly_sessions, ss.HOURLY_SESSIONS_SQL),
    (ss.stream_monthly_active_users, ss.STREAM_MONTHLY_ACTIVE_USERS_SQL),
    (ss.stream_channel_revenue, ss.STREAM_CHANNEL_REVENUE_SQL),
    (ss.stream_first_last_touch, ss.STREAM_FIRST_LAST_TOUCH_SQL),
    (ss.stream_purchase_times, ss.STREAM_PURCHASE_TIMES_SQL),
    (sl.stream_daily_nps, n.DAILY_NPS_SQL),
    (silence.silent_channel_alarm, silence.SILENT_CHANNEL_ALARM_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_single_file_stream_matches_batch(spark, sf_dir, duck, query, sql):
    assert_same_rows(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_stream_matches_batch(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), duck_for(odd_dir), sql)


@pytest.fixture(scope="module")
def split_dir(spark, sf_dir):
    """The session and survey tables re-laid as several part files each, in stored order."""
    out = tempfile.mkdtemp(prefix="split-")
    for name in ("session_timestamp", "session_transaction", "nps"):
        df = read_table(spark, sf_dir, name)
        df.coalesce(1).write.option("maxRecordsPerFile", max(1, df.count() // 5)).parquet(
            os.path.join(out, f"{name}.parquet")
        )
    # Static side of the joins, as it is.
    read_table(spark, sf_dir, "user_session_channel").write.parquet(os.path.join(out, "user_session_channel.parquet"))
    return out


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_many_batches_match_batch(spark, split_dir, query, sql):
    con = duck_for(split_dir)
    for name in ("session_timestamp", "session_transaction", "nps", "user_session_channel"):
        con.execute(
            f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{split_dir}/{name}.parquet/*.parquet')"
        )
    assert_same_rows(query(spark, split_dir, max_files_per_trigger=1), con, sql)


def test_session_dedup_emits_each_session_once(spark, sf_dir):
    out = ss.stream_session_dedup(spark, sf_dir)
    st = read_table(spark, sf_dir, "session_timestamp")
    assert out.count() == st.select("sessionid").distinct().count()
    assert out.select("sessionid").distinct().count() == out.count()
    # Each emitted time is one of that session's own times.
    joined = out.join(
        st.select("sessionid", F.col("ts").cast("timestamp").alias("t")), "sessionid"
    ).where(F.col("ts").eqNullSafe(F.col("t")))
    assert joined.select("sessionid").distinct().count() == out.count()


def test_restart_resumes_without_double_counting(spark, sf_dir):
    """Half the files, then the rest with the same checkpoint: counts equal one batch count."""
    from clickledger.sinks import Warehouse

    st = read_table(spark, sf_dir, "session_timestamp")
    base = tempfile.mkdtemp(prefix="restart-")
    folder = os.path.join(base, "session_timestamp.parquet")
    first, second = st.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(folder)
    wh = Warehouse.fresh(spark, "restart")
    ss.stream_hourly_sessions(spark, base, warehouse=wh)
    second.write.mode("append").parquet(folder)
    got = ss.stream_hourly_sessions(spark, base, warehouse=wh)
    want = (
        st.where(F.col("ts").isNotNull())
        .groupBy(F.date_trunc("hour", "ts").cast("timestamp").alias("window_start"))
        .count()
    )
    assert sorted(got.collect()) == sorted(tuple(r) for r in want.collect())


def test_session_dedup_emits_no_repeats_across_a_restart(spark, sf_dir):
    from clickledger.sinks import Warehouse

    st = read_table(spark, sf_dir, "session_timestamp")
    base = tempfile.mkdtemp(prefix="dedup-restart-")
    folder = os.path.join(base, "session_timestamp.parquet")
    first, second = st.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(folder)
    wh = Warehouse.fresh(spark, "dedup")
    ss.stream_session_dedup(spark, base, warehouse=wh)
    # The second wave repeats sessions already emitted before the restart.
    second.unionByName(first.limit(200)).write.mode("append").parquet(folder)
    out = ss.stream_session_dedup(spark, base, warehouse=wh)
    assert out.count() == st.select("sessionid").distinct().count()
    assert out.select("sessionid").distinct().count() == out.count()


@pytest.mark.parametrize(
    "query,table,sql",
    [
        (ss.stream_channel_revenue, "session_transaction", ss.STREAM_CHANNEL_REVENUE_SQL),
        (ss.stream_purchase_times, "session_transaction", ss.STREAM_PURCHASE_TIMES_SQL),
        (ss.stream_monthly_active_users, "session_timestamp", ss.STREAM_MONTHLY_ACTIVE_USERS_SQL),
    ],
    ids=["channel_revenue", "purchase_times", "monthly_active_users"],
)
def test_restart_with_new_files_matches_batch(spark, sf_dir, query, table, sql):
    from clickledger.sinks import Warehouse

    base = tempfile.mkdtemp(prefix="restart2-")
    read_table(spark, sf_dir, "user_session_channel").write.parquet(os.path.join(base, "user_session_channel.parquet"))
    if query is ss.stream_purchase_times:
        starts = os.path.join(base, "session_timestamp.parquet")
        read_table(spark, sf_dir, "session_timestamp").write.parquet(starts)
    src = read_table(spark, sf_dir, table)
    first, second = src.randomSplit([0.5, 0.5], seed=5)
    folder = os.path.join(base, f"{table}.parquet")
    first.write.parquet(folder)
    wh = Warehouse.fresh(spark, "restart2")
    query(spark, base, warehouse=wh)
    second.write.mode("append").parquet(folder)
    got = query(spark, base, warehouse=wh)
    con = duck_for(base)
    for name in filter(lambda x: os.path.exists(f"{base}/{x}.parquet"), (table, "user_session_channel", "session_timestamp")):
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet/*.parquet')")
    assert_same_rows(got, con, sql)


def test_a_lasting_silence_is_reported_and_later_corrected(spark, tmp_path):
    base, at = str(tmp_path), lambda day, hour=0: dt.datetime(2024, 1, day, hour)
    channels = [("s1", "a"), ("s2", "b"), ("s3", "a"), ("s4", None)]
    spark.createDataFrame(channels, "sessionid string, channel string").withColumn("userid", F.lit(1).cast("long")).write.parquet(
        f"{base}/user_session_channel.parquet")
    wh = Warehouse.fresh(spark, "silence")

    def arrive(*rows):
        spark.createDataFrame(list(rows), "sessionid string, ts timestamp_ntz").coalesce(1).write.mode("append").parquet(
            f"{base}/session_timestamp.parquet")
        return {tuple(r) for r in silence.silent_channel_alarm(spark, base, wh).collect()}

    assert arrive(("s1", at(1)), ("s2", at(3)), ("s4", at(2))) == {("a", at(1), None)}
    # A gap of exactly the threshold is none; a late start splits a reported one.
    assert arrive(("s3", at(5)), ("s1", at(2)), ("s1", at(1)), ("s2", None)) == {("a", at(2), at(5)), ("b", at(3), None), (None, at(2), None)}
    assert arrive(("s3", at(3)), ("s3", at(4)), ("s4", at(4, 12)), ("s2", at(4))) == {(None, at(2), at(4, 12))}
