"""Trusted sessions, erased users and the daily run, on made-up rows and against DuckDB SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from clickledger.plans import cleaning, erasure
from clickledger.plans.forecast import FORECAST_DDL
from clickledger.sinks import Warehouse
from clickledger.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows, duck_for, rows_of_spark

USC, ST, TX = "user_session_channel", "session_timestamp", "session_transaction"
NOON = dt.datetime(2024, 7, 1, 12)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_clean_sessions_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(cleaning.clean_sessions(spark, base), duck_for(base), cleaning.CLEAN_SESSIONS_SQL)


def test_contradictory_sessions_are_set_aside_with_their_values(spark):
    usc = frame(spark, USC, [(1, "a", "Email "), (1, "a", "email"), (None, "a", " "), (1, "b", "x"), (2, "b", "y"), (3, "c", None)])
    st = frame(spark, ST, [("a", NOON), ("a", NOON), ("c", NOON), ("c", NOON + dt.timedelta(hours=1)), ("d", NOON)])
    tx = frame(spark, TX, [("a", False, 5), ("a", False, 5), ("a", None, 2), ("a", True, None), ("e", False, 9)])
    wh = Warehouse.fresh(spark, "clean")
    clean = cleaning.publish_clean_sessions(cleaning.judged_sessions(usc, st, tx), wh)
    assert [tuple(r) for r in clean.collect()] == [("a", 1, "email", NOON, 3, 7, 5)]
    aside = wh.read("contradictory_sessions").select("sessionid", "clashing", "userid_low", "userid_high")
    assert rows_of_spark(aside) == [("b", ("userid", "channel"), 1, 2), ("c", ("ts",), 3, 3)]
    assert sorted(wh.tables()) == ["clean_sessions", "contradictory_sessions"]


def sessions_warehouse(spark):
    wh = Warehouse.fresh(spark, "erase")
    wh.write(frame(spark, USC, [(1, "own", "x"), (1, "own", "x"), (1, "shared", "x"), (2, "shared", "x"),
                                (1, "unknown", "x"), (None, "unknown", "x"), (3, "other", "x")]), USC)
    sessions = ["own", "own", "shared", "unknown", "other", "stray"]
    wh.write(frame(spark, ST, [(s, NOON) for s in sessions]), ST)
    wh.write(frame(spark, TX, [(s, None, 1) for s in sessions[1:]]), TX)
    return wh


def users(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "userid bigint")


def test_erasing_takes_only_sessions_that_nobody_else_had(spark):
    wh = sessions_warehouse(spark)
    removed = rows_of_spark(erasure.erase_users(wh, users(spark, 1, 1, None, 99)))
    assert removed == [(ST, 2, 4), (TX, 1, 4), (USC, 4, 3)]
    assert {r.sessionid for r in wh.read(ST).collect()} == {"shared", "unknown", "other", "stray"}
    assert rows_of_spark(erasure.erase_users(wh, users(spark, 1))) == [(ST, 0, 4), (TX, 0, 4), (USC, 0, 3)]
    assert sorted(wh.tables()) == sorted([USC, ST, TX])


def test_a_failed_switch_restores_all_tables(spark, monkeypatch):
    wh = sessions_warehouse(spark)
    before = {t: rows_of_spark(wh.read(t)) for t in (USC, ST, TX)}
    rename = wh.rename

    def failing(source, target):
        if target == USC and "__stage_" in source:
            raise OSError("no connection to the catalog")
        rename(source, target)

    monkeypatch.setattr(wh, "rename", failing)
    with pytest.raises(OSError):
        erasure.erase_users(wh, users(spark, 1))
    assert {t: rows_of_spark(wh.read(t)) for t in wh.tables()} == before
    monkeypatch.undo()
    assert rows_of_spark(erasure.erase_users(wh, users(spark, 1)))[0] == (ST, 2, 4)


def day_sources(spark):
    """A day with one response, one session and one accepted name, but no forecasts."""
    return {
        "nps": frame(spark, "nps", [(1, NOON, 9)]),
        "forecast_payloads": frame(spark, "forecast_payloads", []),
        "name_gender_lines": frame(spark, "name_gender_lines", [("f", 1, "Ann,F")]),
        USC: frame(spark, USC, [(1, "a", "x")]),
        ST: frame(spark, ST, [("a", NOON)]),
    }
