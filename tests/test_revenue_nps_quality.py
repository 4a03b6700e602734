"""Revenue, NPS and data-quality queries compared with their DuckDB SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from clickledger.plans import forecast as f
from clickledger.plans import identity as i
from clickledger.plans import nps as n
from clickledger.plans import quality as q
from clickledger.plans import revenue as r
from clickledger.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows, duck_for

CASES = [
    (r.top_revenue_users, r.TOP_REVENUE_USERS_SQL),
    (r.hourly_revenue, r.HOURLY_REVENUE_SQL),
    (r.refund_rate_by_channel, r.REFUND_RATE_BY_CHANNEL_SQL),
    (r.session_facts, r.SESSION_FACTS_SQL),
    (r.channel_monthly_revenue, r.CHANNEL_MONTHLY_REVENUE_SQL),
    (r.touch_revenue_attribution, r.TOUCH_REVENUE_ATTRIBUTION_SQL),
    (r.user_lifetime_summary, r.USER_LIFETIME_SUMMARY_SQL),
    (n.daily_nps, n.DAILY_NPS_SQL),
    (n.nps_monthly, n.NPS_MONTHLY_SQL),
    (n.nps_summary_publish, n.NPS_SUMMARY_PUBLISH_SQL),
    (n.dedup_latest, n.DEDUP_LATEST_SQL),
    (n.nps_validation, n.NPS_VALIDATION_SQL),
    (q.dq_duplicate_rows, q.DQ_DUPLICATE_ROWS_SQL),
    (q.dq_key_uniqueness, q.DQ_KEY_UNIQUENESS_SQL),
    (q.dq_freshness, q.DQ_FRESHNESS_SQL),
    (q.session_orphans, q.SESSION_ORPHANS_SQL),
    (q.late_session_rows, q.LATE_SESSION_ROWS_SQL),
    (q.table_profile, q.TABLE_PROFILE_SQL),
    (n.nps_copy_audit, n.NPS_COPY_AUDIT_SQL),
    (n.nps_version_history, n.NPS_VERSION_HISTORY_SQL),
    (f.forecast_accuracy, f.FORECAST_ACCURACY_SQL),
    (i.user_identity_groups, i.USER_IDENTITY_GROUPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, sf_dir, duck, query, sql):
    assert_same_rows(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), duck_for(odd_dir), sql)


def test_people_are_found_through_chains_of_sessions(spark):
    rows = [(u, f"s{u}") for u in range(1, 9)] + [(u + 1, f"s{u}") for u in range(1, 6)] + [(None, "s8"), (7, "S8")]
    found = {r.userid: (r.person_id, r.group_users) for r in i.identity_groups(
        spark.createDataFrame(rows, "userid long, sessionid string")).collect()}
    assert found == {**{u: (1, 6) for u in range(1, 7)}, 7: (7, 1), 8: (8, 1)}


def test_a_copy_of_the_current_versions_has_no_differences(spark, sf_dir):
    nps = spark.read.parquet(f"{sf_dir}/nps.parquet")
    assert n.copy_differences(nps, n.dedup_latest_of(nps)).count() == 0


def test_link_checks_read_each_table_once(spark, sf_dir):
    plan = q.session_orphans(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 3 and plan.count("hashpartitioning") == 1


def test_keys_of_all_tables_are_counted_in_one_shuffle(spark, tmp_path):
    day = dt.date(2024, 7, 1)
    rows = {
        "user_session_channel": [(1, "b", None), (1, "b", None), (2, "a", None), (3, "a", None), (4, None, None), (5, None, None)],
        "session_timestamp": [(None, None), (None, None), ("a", None)],
        "nps": [(10, None, 1), (9, None, 1)],
        "nps_loaded": [],
        "forecast_payloads": [(7, None, None, None, None, None)] * 3,
        "weather_forecast": [(None, day, None, None, None, None)] * 2 + [(None, None, None, None, None, None)],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = q.dq_key_uniqueness(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [
        ("forecast_payloads", "payload_id", "7", 3, True),
        ("nps", "id", "10", 1, False),
        ("session_timestamp", "sessionid", None, 2, True),
        ("user_session_channel", "sessionid", "a", 2, True),
        ("weather_forecast", "city_id,date", "NULL|2024-07-01", 2, True),
    ]
    plan = q.dq_key_uniqueness(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 6 and plan.count("hashpartitioning") == 1
