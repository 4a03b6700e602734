"""Date and NPS helpers on built values, including NULLs and a daylight-saving zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickledger.functions import epoch_local_date, hour_of, month_prefix, month_text, weekday_sunday0


def test_weekday_runs_sunday_zero_to_saturday_six(spark):
    days = [dt.datetime(2024, 1, 7) + dt.timedelta(days=i, hours=i) for i in range(7)]  # 2024-01-07 is a Sunday
    df = spark.createDataFrame([(d,) for d in days] + [(None,)], "ts timestamp_ntz")
    got = [tuple(r) for r in df.select(weekday_sunday0("ts"), hour_of("ts")).collect()]
    assert got == [(i, i) for i in range(7)] + [(None, None)]


def test_month_forms(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 9, 23, 59, 59),), (None,)], "ts timestamp_ntz")
    assert [tuple(r) for r in df.select(month_text("ts"), month_prefix("ts")).collect()] == [
        ("2024-03", "2024-03"), (None, None)
    ]


def test_epoch_day_follows_daylight_saving(spark):
    # 2024-07-01 03:30 UTC is still June 30 in New York (UTC-4 in summer), July 1 in Tokyo.
    epoch = int(dt.datetime(2024, 7, 1, 3, 30, tzinfo=dt.timezone.utc).timestamp())
    df = spark.createDataFrame(
        [(epoch, "America/New_York"), (epoch, "Asia/Tokyo"), (None, "UTC")], "dt long, tz string"
    )
    got = [r[0] for r in df.select(epoch_local_date(F.col("dt"), F.col("tz"))).collect()]
    assert got == [dt.date(2024, 6, 30), dt.date(2024, 7, 1), None]
