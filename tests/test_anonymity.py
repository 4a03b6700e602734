"""k-anonymous groups keep their promises, whether Spark or one task cuts the cells."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from clickledger.plans import anonymity
from tests.conftest import data_root, duck_for

USERS_SQL = """
SELECT s.*, r.gross_revenue FROM (
  SELECT a.userid, count(DISTINCT a.sessionid) AS n, CAST(min(b.ts) AS DATE) AS f, CAST(max(b.ts) AS DATE) AS l
  FROM user_session_channel a JOIN session_timestamp b ON a.sessionid = b.sessionid
  WHERE a.userid IS NOT NULL AND b.ts IS NOT NULL GROUP BY 1) s
LEFT JOIN (SELECT a.userid, CAST(sum(c.amount) AS BIGINT) AS gross_revenue FROM user_session_channel a
           JOIN session_transaction c ON a.sessionid = c.sessionid GROUP BY 1) r ON r.userid = s.userid
"""


def check_groups(people: list[tuple], published: list[tuple], k: int) -> None:
    """People are (traits, revenue), published rows (ranges, revenue) with a range as (from, to)."""
    boxes = defaultdict(list)
    for box, revenue in published:
        boxes[box].append(revenue)
    inside = {box: [p for p in people if all(a <= x <= b for x, (a, b) in zip(p[0], box))] for box in boxes}
    assert sum(map(len, inside.values())) == len(people) == len(published)
    for box, members in inside.items():
        assert len(members) >= k and sorted(map(str, boxes[box])) == sorted(str(r) for _, r in members)
        for trait, (a, b) in enumerate(box):
            values = sorted(traits[trait] for traits, _ in members)
            assert (values[0], values[-1]) == (a, b)
            assert not any(values[i - 1] < values[i] for i in range(k, len(values) - k + 1))


@pytest.mark.parametrize("folder,size", [("sf0.01", 1 << 16), ("sf0.01", 200), ("odd", 1 << 16)])
def test_published_users_keep_the_promises(spark, monkeypatch, folder, size):
    monkeypatch.setattr(anonymity, "CELL_ROWS", size)
    base = os.path.join(data_root(), folder)
    people = [((n, f, l), revenue) for _, n, f, l, revenue in duck_for(base).execute(USERS_SQL).fetchall()]
    rows = anonymity.anonymous_user_publish(spark, base).collect()
    check_groups(people, [(((r[0], r[1]), (r[2], r[3]), (r[4], r[5])), r.gross_revenue) for r in rows], 10)


def test_equal_people_stay_together_and_few_are_not_published(spark):
    # Made-up people: many who are alike, and two who stand out.
    day = dt.date(2024, 1, 1)
    rows = [(1, day, k) for k in range(50)] + [(2, day, 0), (9, day, 0)]
    people = spark.createDataFrame(rows, "visits long, day date, spent int")
    got = anonymity.k_anonymous(people, ["visits", "day"], 3).collect()
    assert {(r.visits_from, r.visits_to, r.day_from, r.day_to) for r in got} == {(1, 9, day, day)} and len(got) == 52
    assert anonymity.k_anonymous(people, ["visits", "day"], 53).isEmpty()
