"""Physical plans: filters reach the scan, no Python rows, no single-task windows."""

from __future__ import annotations

import pytest

from clickledger.plans import nps, quality, revenue, sessions
from clickledger.plans.common import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ANALYTICS = [
    sessions.monthly_volume_band, sessions.peak_hour, sessions.weekday_hour_heatmap,
    sessions.daily_active_users, sessions.channel_daily_sessions, sessions.monthly_new_users,
    sessions.monthly_cohort_retention, sessions.top_channels_per_month, sessions.first_last_touch,
    sessions.first_last_touch_identified, sessions.approx_monthly_active_users, sessions.approx_heavy_users,
    revenue.top_revenue_users, revenue.hourly_revenue, revenue.refund_rate_by_channel, revenue.session_facts,
    revenue.channel_monthly_revenue, revenue.touch_revenue_attribution, revenue.user_lifetime_summary,
    revenue.approx_amount_quantiles, nps.daily_nps, nps.nps_monthly, nps.dedup_latest, nps.nps_validation,
    quality.dq_duplicate_rows, quality.dq_key_uniqueness, quality.dq_freshness, quality.table_profile,
    quality.session_orphans,
]


@pytest.mark.parametrize("query", ANALYTICS, ids=[q.__name__ for q in ANALYTICS])
def test_no_python_and_no_single_partition_exchange(spark, sf_dir, query):
    plan = plan_of(query(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only partial results of a global aggregate (one row per task) may meet in one task.
            below = lines[i + 1]
            assert "keys=[], functions=[partial_" in below or "key=[], functions=[partial_" in below, below


def test_per_user_picks_use_aggregates_not_windows(spark, sf_dir):
    for query in (sessions.first_last_touch, nps.dedup_latest):
        plan = plan_of(query(spark, sf_dir))
        assert "Window" not in plan
        assert "partial_m" in plan  # combined on the map side before the shuffle


def test_day_filter_reaches_the_scan(spark, sf_dir):
    (source,) = tables(spark, sf_dir, "nps")
    plan = plan_of(nps.nps_summary_of(source, "2024-01-15"))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at,2024-01-15T00:00)" in plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = plan_of(sessions.peak_hour(spark, sf_dir))
    assert "ReadSchema: struct<ts:timestamp_ntz>" in plan


def test_bucketed_session_tables_join_without_exchange(spark, sf_dir):
    from clickledger.plans.common import sessions as joined
    from clickledger.plans.layout import bucket_session_tables
    from clickledger.sinks import Warehouse

    t = bucket_session_tables(spark, sf_dir, Warehouse.fresh(spark, "layout"), buckets=8)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = joined(t["user_session_channel"], t["session_timestamp"])
        plan = plan_of(rows)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        direct = joined(*tables(spark, sf_dir, "user_session_channel", "session_timestamp"))
        assert rows.count() == direct.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
