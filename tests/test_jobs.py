"""End-to-end jobs from landed files and a database, compared with batch answers."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickledger import jobs
from clickledger.plans.forecast import FORECAST_DDL, incoming_forecasts, latest_forecasts, newest_payloads
from clickledger.sinks import EmptyResultError, Warehouse
from clickledger.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def landed(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="landed-")
    lines = read_table(spark, sf_dir, "name_gender_lines")
    (
        lines.repartition("source_file").sortWithinPartitions("source_file", "line_no")
        .select(F.col("source_file").alias("file"), "line").write.partitionBy("file").text(os.path.join(root, "csv"))
    )
    read_table(spark, sf_dir, "forecast_payloads").write.option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(os.path.join(root, "json"))
    return root


def test_forecast_jobs_from_json(spark, sf_dir, landed):
    payloads = read_table(spark, sf_dir, "forecast_payloads")
    wh = Warehouse.fresh(spark, "jobs")
    refreshed = jobs.forecast_refresh_from_json(spark, os.path.join(landed, "json"), wh)
    assert _rows(refreshed) == _rows(incoming_forecasts(newest_payloads(payloads)))
    wh2 = Warehouse.fresh(spark, "jobs")
    wh2.create_table("weather_forecast", FORECAST_DDL)
    wh2.insert(read_table(spark, sf_dir, "weather_forecast"), "weather_forecast")
    merged = jobs.forecast_incremental_from_json(spark, os.path.join(landed, "json"), wh2)
    want = latest_forecasts(read_table(spark, sf_dir, "weather_forecast"), incoming_forecasts(payloads))
    assert _rows(merged) == _rows(want)


def test_build_summary_kinds(spark, sf_dir):
    wh = Warehouse.fresh(spark, "jobs")
    assert jobs.build_summary(spark, sf_dir, wh, "nps", "2024-01-15").count() == 1
    assert jobs.build_summary(spark, sf_dir, wh, "channel").count() > 0
    with pytest.raises(EmptyResultError):
        jobs.build_summary(spark, sf_dir, wh, "nps", "1999-01-01")
    assert wh.read("nps_summary").count() == 1
