"""Edge cases of the analytics and loads on small rows built by the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickledger.functions import epoch_local_date, weekday_sunday0
from clickledger.plans import forecast, nps, revenue, sessions
from clickledger.sinks import EmptyResultError, Warehouse
from clickledger.sources.tables import SCHEMAS


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


@pytest.fixture()
def session_tables(spark):
    usc = spark.createDataFrame(
        [(1, "s1", "search"), (1, "s2", "email"), (1, "s3", "social"), (2, "s4", "search"),
         (3, "s5", "search"), (4, "s6", "email")],
        SCHEMAS["user_session_channel"],
    )
    st = spark.createDataFrame(
        [("s1", ts("2019-05-01 10:00:00")), ("s2", ts("2019-05-02 10:00:00")), ("s4", ts("2019-05-05 11:00:00")),
         ("s5", ts("2019-05-06 10:00:00")), ("s6", ts("2019-06-01 09:00:00"))],
        SCHEMAS["session_timestamp"],
    )
    stx = spark.createDataFrame(
        [("s1", False, 100), ("s2", None, 30), ("s4", True, 50), ("s5", None, 0)],
        SCHEMAS["session_transaction"],
    )
    return usc, st, stx


def test_first_and_last_touch(session_tables):
    usc, st, _ = session_tables
    inner = {r.userid: (r.first_channel, r.last_channel) for r in sessions.first_last_touch_of(sessions.sessions(usc, st)).collect()}
    left = {r.userid: (r.first_channel, r.last_channel) for r in sessions.channel_summary_of(usc, st).collect()}
    assert inner[1] == ("search", "email")
    assert left[1] == ("search", "social")  # the untimed session is last


def test_window_formulation_agrees_with_aggregate(spark, session_tables):
    """The row-number/pivot formulation gives the same first and last touch."""
    usc, st, _ = session_tables
    sessions.sessions(usc, st).createOrReplaceTempView("joined_sessions")
    pivot = spark.sql("""
        SELECT userid, max(CASE WHEN a = 1 THEN channel END) AS first_channel,
               max(CASE WHEN d = 1 THEN channel END) AS last_channel
        FROM (SELECT userid, channel,
                     row_number() OVER (PARTITION BY userid ORDER BY ts ASC NULLS LAST, sessionid) AS a,
                     row_number() OVER (PARTITION BY userid ORDER BY ts DESC NULLS FIRST, sessionid DESC) AS d
              FROM joined_sessions) GROUP BY userid""")
    agg = sessions.first_last_touch_of(sessions.sessions(usc, st))
    assert sorted(pivot.collect()) == sorted(agg.collect())


def test_revenue_rules(session_tables):
    usc, st, stx = session_tables
    top = [tuple(r) for r in revenue.top_revenue_users_of(usc, stx).collect()]
    assert top == [(1, 130), (2, 50), (3, 0)]
    wd = usc.join(st, "sessionid").where(F.col("sessionid") == "s4").select(weekday_sunday0("ts")).first()[0]
    assert wd == 0  # 2019-05-05 is a Sunday


def test_channel_monthly_revenue_rules(spark, session_tables, tmp_path):
    usc, st, stx = session_tables
    for name, df in {"user_session_channel": usc, "session_timestamp": st, "session_transaction": stx}.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in revenue.channel_monthly_revenue(spark, str(tmp_path)).collect()}
    assert got[("2019-05", "email")] == (1, 1, 100.0, 30, None)
    assert got[("2019-05", "search")] == (3, 2, 66.67, 150, 100)
    assert got[("2019-06", "email")] == (1, 0, 0.0, None, None)


def test_epoch_day_in_zone(spark):
    df = spark.createDataFrame([(1704121200, "UTC"), (1704121200, "Asia/Seoul")], "dt long, tz string")
    got = [r[0] for r in df.select(epoch_local_date(F.col("dt"), F.col("tz"))).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]


def _lines(spark, files: dict[str, list[str]]):
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMAS["name_gender_lines"])


def test_empty_summary_is_refused(spark):
    wh = Warehouse.fresh(spark, "edge")
    wh.publish(spark.createDataFrame([(1,)], "x int"), "summary")
    with pytest.raises(EmptyResultError):
        wh.publish(spark.createDataFrame([], "x int"), "summary")
    assert [r.x for r in wh.read("summary").collect()] == [1]
    assert not [t for t in wh.tables() if "__stage_" in t or "__backup_" in t]


def test_swap_restores_backup_left_by_a_crash(spark):
    wh = Warehouse.fresh(spark, "edge")
    wh.publish(spark.createDataFrame([(1,)], "x int"), "t")
    wh.rename("t", "t__backup_crashed")  # a swap that stopped between its renames
    wh.recover("t")
    assert [r.x for r in wh.read("t").collect()] == [1]


def test_forecast_lists_of_eight_one_and_none(spark):
    day = {"dt": 1704196800, "temp": {"day": 1.0, "min": 0.0, "max": 2.0}}
    rows = [
        (1, 1, "c", "UTC", ts("2024-01-01 02:00:00"), [dict(day, dt=day["dt"] + 86400 * i) for i in range(8)]),
        (2, 2, "c", "UTC", ts("2024-01-01 02:00:00"), [day]),
        (3, 3, "c", "UTC", ts("2024-01-01 02:00:00"), []),
        (4, 4, "c", "UTC", ts("2024-01-01 02:00:00"), None),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["forecast_payloads"])
    counts = {r.payload_id: r["count"] for r in forecast.flatten_days(df).groupBy("payload_id").count().collect()}
    assert counts == {1: 7}


def test_forecast_merge_keeps_latest_and_reruns_cleanly(spark):
    wh = Warehouse.fresh(spark, "edge")
    wh.create_table("weather_forecast", forecast.FORECAST_DDL)
    def load(days, stamp):
        return spark.createDataFrame(
            [(1, dt.date(2024, 1, d), float(d), 0.0, 1.0, stamp) for d in days],
            "city_id long, date date, temp double, min_temp double, max_temp double, created_date timestamp_ntz",
        )
    forecast.merge_forecasts(load(range(2, 9), ts("2024-01-01 00:00:00")), wh)
    later = load(range(3, 10), ts("2024-01-02 00:00:00"))
    forecast.merge_forecasts(later, wh)
    out = forecast.merge_forecasts(later, wh).collect()
    assert len(out) == 8
    assert [r.date.day for r in out if r.created_date == ts("2024-01-01 00:00:00")] == [2]


def test_day_by_day_history_resumes(spark, sf_dir):
    (df,) = [spark.read.parquet(os.path.join(sf_dir, "nps.parquet"))]
    wh = Warehouse.fresh(spark, "edge")
    nps.nps_summary_history_of(df, wh, "2024-01-01", "2024-03-31", chunk_days=10, stop_after=3)
    resumed = nps.nps_summary_history_of(df, wh, "2024-01-01", "2024-03-31", chunk_days=10)
    rerun = nps.nps_summary_history_of(df, wh, "2024-01-01", "2024-03-31", chunk_days=7)
    want = nps.daily_nps_of(df).where(F.col("ymd").between("2024-01-01", "2024-03-31"))
    assert sorted(resumed.collect()) == sorted(want.collect())
    assert sorted(rerun.collect()) == sorted(want.collect())


def test_partitioned_publish_reads_back_every_row(spark):
    wh = Warehouse.fresh(spark, "edge")
    rows = spark.range(200).select(F.col("id"), (F.col("id") % 7).cast("int").alias("part"))
    wh.publish(rows, "p", partition_by=["part"])
    assert wh.read("p").count() == 200
    wh.publish(rows.where(F.col("id") < 50), "p", partition_by=["part"])
    assert wh.read("p").count() == 50


def test_peak_hour_and_monthly_active_users_on_fixture(session_tables):
    usc, st, _ = session_tables
    assert [tuple(r) for r in sessions.peak_hour_of(st).collect()] == [(10, 3)]
    got = sorted(tuple(r) for r in sessions.monthly_active_users_of(usc, st).collect())
    assert got == [("2019-05", 3), ("2019-06", 1)]


def test_failed_second_rename_restores_the_target(spark, monkeypatch):
    wh = Warehouse.fresh(spark, "edge")
    wh.publish(spark.createDataFrame([(1,)], "x int"), "t")
    real_rename = Warehouse.rename

    def flaky(self, source, target):
        if "__stage_" in source:
            raise RuntimeError("made-up failure of the second rename")
        return real_rename(self, source, target)

    monkeypatch.setattr(Warehouse, "rename", flaky)
    with pytest.raises(RuntimeError):
        wh.publish(spark.createDataFrame([(2,)], "x int"), "t")
    monkeypatch.setattr(Warehouse, "rename", real_rename)
    assert [r.x for r in wh.read("t").collect()] == [1]
    assert not [n for n in wh.tables() if "__stage_" in n]
