"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from clickledger.plans import revenue, sessions
from clickledger.plans.common import sessions as joined
from clickledger.plans.common import tables
from clickledger.functions import month_text
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_active_users_within_five_percent(spark, folder):
    base = os.path.join(data_root(), folder)
    usc, st = tables(spark, base, "user_session_channel", "session_timestamp")
    exact = {
        r.month: r.n
        for r in joined(usc, st).where(F.col("ts").isNotNull())
        .groupBy(month_text("ts").alias("month")).agg(F.count_distinct("userid").alias("n")).collect()
    }
    got = {r.month: r.active_users for r in sessions.approx_monthly_active_users(spark, base).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_channel_users_within_five_percent(spark, folder):
    base = os.path.join(data_root(), folder)
    (usc,) = tables(spark, base, "user_session_channel")
    exact = {r.channel: (r.s, r.u) for r in usc.groupBy("channel").agg(
        F.count(F.lit(1)).alias("s"), F.count_distinct("userid").alias("u")).collect()}
    got = {r.channel: (r.sessions, r.users) for r in sessions.approx_channel_users(spark, base).collect()}
    assert set(got) == set(exact)
    for channel, (s, u) in exact.items():
        assert got[channel][0] == s
        assert abs(got[channel][1] - u) <= 0.05 * u


@pytest.mark.parametrize("folder", FOLDERS)
def test_amount_quantiles_within_rank_error(spark, folder):
    base = os.path.join(data_root(), folder)
    usc, stx = tables(spark, base, "user_session_channel", "session_transaction")
    amounts: dict = {}
    for r in usc.join(stx.where(F.col("amount").isNotNull()), "sessionid").select("channel", "amount").collect():
        amounts.setdefault(r.channel, []).append(r.amount)
    for r in revenue.approx_amount_quantiles(spark, base).collect():
        values = sorted(amounts[r.channel])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_users_bounds(spark, folder):
    base = os.path.join(data_root(), folder)
    (usc,) = tables(spark, base, "user_session_channel")
    known = usc.where(F.col("userid").isNotNull())
    total = known.count()
    exact = {r.userid: r["count"] for r in known.groupBy("userid").count().collect()}
    got = {r.userid: r.sessions for r in sessions.approx_heavy_users(spark, base).collect()}
    for user, n in exact.items():
        if n >= 0.01 * total:
            assert user in got
        if n < 0.005 * total:
            assert user not in got
    for user, n in got.items():
        assert abs(n - exact[user]) <= 0.001 * total
