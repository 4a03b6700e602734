"""Session analytics compared with their DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from clickledger.plans import sessions as s
from tests.conftest import assert_same_rows

CASES = [
    (s.monthly_volume_band, s.MONTHLY_VOLUME_BAND_SQL),
    (s.peak_hour, s.PEAK_HOUR_SQL),
    (s.peak_weekday_hour, s.PEAK_WEEKDAY_HOUR_SQL),
    (s.weekday_hour_heatmap, s.WEEKDAY_HOUR_HEATMAP_SQL),
    (s.monthly_active_user_summary, s.MONTHLY_ACTIVE_USER_SUMMARY_SQL),
    (s.daily_active_users, s.DAILY_ACTIVE_USERS_SQL),
    (s.rolling_weekly_active_users, s.ROLLING_WEEKLY_ACTIVE_USERS_SQL),
    (s.channel_daily_sessions, s.CHANNEL_DAILY_SESSIONS_SQL),
    (s.monthly_new_users, s.MONTHLY_NEW_USERS_SQL),
    (s.monthly_cohort_retention, s.MONTHLY_COHORT_RETENTION_SQL),
    (s.top_channels_per_month, s.TOP_CHANNELS_PER_MONTH_SQL),
    (s.first_last_touch, s.FIRST_LAST_TOUCH_SQL),
    (s.first_last_touch_identified, s.FIRST_LAST_TOUCH_IDENTIFIED_SQL),
    (s.channel_summary_publish, s.CHANNEL_SUMMARY_PUBLISH_SQL),
    (s.user_session_sequence, s.USER_SESSION_SEQUENCE_SQL),
    (s.session_sequence_all, s.SESSION_SEQUENCE_ALL_SQL),
    (s.user_session_endpoints, s.USER_SESSION_ENDPOINTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_sql(spark, sf_dir, duck, query, sql):
    assert_same_rows(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, odd_dir, query, sql):
    from tests.conftest import duck_for

    con = duck_for(odd_dir)
    assert_same_rows(query(spark, odd_dir), con, sql)
