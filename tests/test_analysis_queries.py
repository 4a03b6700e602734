"""Periods from sketches, removal credit, as-of weather and candidate keys against exact or hand-made answers."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from clickledger.operators import as_of_join
from clickledger.plans import attribution, audience, forecast, keys
from clickledger.sinks import Warehouse
from clickledger.sources.tables import DOMAIN_TABLES
from tests.conftest import assert_same_rows, data_root, duck_for

FOLDERS = ["sf0.01", "odd"]

USERS_SQL = """
WITH r AS (SELECT DISTINCT p.first_day, p.last_day, a.userid, a.channel
           FROM user_session_channel a JOIN session_timestamp b ON a.sessionid = b.sessionid
           JOIN (VALUES {periods}) p(first_day, last_day) ON CAST(b.ts AS DATE) BETWEEN p.first_day AND p.last_day
           WHERE a.userid IS NOT NULL),
c AS (SELECT DISTINCT first_day, last_day, channel FROM r)
SELECT x.first_day, x.last_day, x.channel, y.channel,
       (SELECT count(DISTINCT userid) FROM r WHERE r.first_day = x.first_day AND r.last_day = x.last_day
          AND (r.channel IS NOT DISTINCT FROM x.channel OR r.channel IS NOT DISTINCT FROM y.channel)),
       (SELECT count(*) FROM (
          SELECT userid FROM r WHERE r.first_day = x.first_day AND r.last_day = x.last_day AND r.channel IS NOT DISTINCT FROM x.channel
          INTERSECT
          SELECT userid FROM r WHERE r.first_day = x.first_day AND r.last_day = x.last_day AND r.channel IS NOT DISTINCT FROM y.channel))
FROM c x JOIN c y ON x.first_day = y.first_day AND x.last_day = y.last_day
  AND (y.channel IS NULL OR x.channel <= y.channel)
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_users_of_periods_are_close_to_the_exact_counts(spark, folder):
    base = os.path.join(data_root(), folder)
    periods = ", ".join(f"(DATE '{a}', DATE '{b}')" for a, b in audience.PERIODS)
    want = {r[:4]: r[4:] for r in duck_for(base).execute(USERS_SQL.format(periods=periods)).fetchall()}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in audience.users_by_period(spark, base).collect()}
    assert set(got) == set(want)
    assert all(abs(g - w) <= 0.05 * want[k][0] for k in want for g, w in zip(got[k], want[k]))


def test_adding_a_day_again_or_later_days_keeps_stored_summaries(spark):
    wh = Warehouse.fresh(spark, "audience")
    day = lambda d, users: spark.createDataFrame([(u, "a", dt.datetime(2024, 1, d)) for u in users], "userid long, channel string, ts timestamp_ntz")
    for rows in (day(1, range(10)), day(2, range(5, 20)), day(1, range(10))):
        audience.add_daily_users(rows, wh)
    found = audience.users_of_periods(wh.read("daily_users"), [("2024-01-01", "2024-01-02"), ("2024-01-02", "2024-01-02")])
    assert sorted(r.users_either for r in found.collect()) == [15, 20]


def test_removal_credit_of_a_chain_solved_by_hand(spark):
    # Made-up paths: a, b and a purchase; a alone; b and a purchase, after which c no longer counts.
    at = lambda d: dt.datetime(2024, 1, d)
    rows = [(1, "s1", "a", at(1)), (1, "s2", "b", at(2)), (2, "s3", "a", at(1)), (3, "s4", "b", at(1)), (3, "s5", "c", at(2)), (1, "s1", "a", at(1))]
    touches = spark.createDataFrame(rows, "userid long, sessionid string, channel string, ts timestamp_ntz")
    bought = spark.createDataFrame([("s2",), ("s4",), ("s4",)], "sessionid string")
    found = attribution.removal_credit([(tuple(r.source), tuple(r.target), r.moves) for r in attribution.path_moves(touches, bought).collect()])
    assert [r[:2] for r in found] == [("a", 2), ("b", 2)]
    assert [x for r in found for x in r[2:]] == pytest.approx([1 / 2, 2 / 3, 1, 4 / 3])
    lost = attribution.path_moves(touches, bought.where("false")).collect()
    assert {r[2:] for r in attribution.removal_credit([(tuple(r.source), tuple(r.target), r.moves) for r in lost])} == {(0.0, 0.0)}
    assert attribution.removal_credit([]) == []


@pytest.mark.parametrize("folder", FOLDERS)
def test_credit_adds_up_to_all_conversions(spark, folder):
    base = os.path.join(data_root(), folder)
    (converted,) = duck_for(base).execute("""
        SELECT count(DISTINCT a.userid) FROM user_session_channel a JOIN session_timestamp b ON a.sessionid = b.sessionid
        JOIN session_transaction c ON a.sessionid = c.sessionid WHERE b.ts IS NOT NULL AND c.amount > 0""").fetchone()
    assert sum(r.credit for r in attribution.channel_removal_credit(spark, base).collect()) == pytest.approx(converted)


@pytest.mark.parametrize("folder", FOLDERS)
def test_session_weather_matches_duckdb_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(forecast.session_weather(spark, base), duck_for(base), forecast.SESSION_WEATHER_SQL)


def test_as_of_join_spreads_a_hot_key_and_matches_brute_force(spark):
    rng = random.Random(2)
    pick = lambda: (rng.choice(["hot"] * 8 + ["a", None]), rng.choice([None, *range(400)]))
    left = [(*pick(), k) for k in range(1500)]
    right = [(*pick(), rng.randrange(3), k if k % 3 else None) for k in range(300)]
    asks = spark.createDataFrame(left, "city string, t int, n int")
    values = spark.createDataFrame(right, "city string, t int, tie int, v int").dropDuplicates(["city", "t", "tie"])
    joined = as_of_join(asks, values, ["city"], "t", ["tie"], num_partitions=7)
    best, known = {}, values.collect()
    for city, t, n in left:
        found = [(r.t, r.tie, r.v) for r in known if r.city == city and None not in (t, r.t) and r.t <= t] if n < 60 else None
        best[n] = found if found is None else max(found, key=lambda x: x[:2], default=None)
    got = {r.n: r.known and (r.known.t, r.known.tie, r.known.v) for r in joined.collect()}
    assert len(got) == 1500 and all(got[n] == want for n, want in best.items() if n < 60)
    assert joined.where("city = 'hot'").select(F.spark_partition_id()).distinct().count() > 2


@pytest.mark.parametrize("folder", FOLDERS)
def test_candidate_keys_match_brute_force(spark, folder):
    base = os.path.join(data_root(), folder)
    con, want = duck_for(base), set()
    for table in DOMAIN_TABLES:
        columns = [r[0] for r in con.execute(f"DESCRIBE {table}").fetchall() if r[0] != "daily"]
        count = lambda names: con.execute(f"SELECT count(*) FROM (SELECT DISTINCT {', '.join(names)} FROM {table})").fetchone()[0]
        found = []
        for names in (s for size in range(1, len(columns) + 1) for s in combinations(columns, size)):
            if not any(set(k) <= set(names) for k in found) and count(names) == count(columns):
                found.append(names)
        want |= {(table, ",".join(names)) for names in found}
    assert {tuple(r) for r in keys.candidate_keys(spark, base).collect()} == want
