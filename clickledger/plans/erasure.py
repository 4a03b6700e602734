"""Erase users from the session tables of a warehouse.

A user's rows go, and so do the start times and purchases of sessions that nobody else had.
All three tables are rewritten beside the old ones and checked first, and only then switched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.sinks import Warehouse

USERS = "user_session_channel"
#: Tables whose rows belong to a session, not to a user.
DETAILS = ["session_timestamp", "session_transaction"]


def erase_users(wh: Warehouse, userids: DataFrame) -> DataFrame:
    """Erase every user of ``userids`` (column `userid`, any length, repeats and NULL ignored).

    Returns a row per table: table_name, the rows `removed` and those `kept`. If a part fails,
    all tables stay as they were. The users' own table is switched last, because it tells which
    sessions to erase: a run that is killed between two switches is completed by the next one.
    """
    listed = userids.select("userid").where("userid IS NOT NULL").distinct()
    marked = wh.current(USERS).join(listed.withColumn("listed", F.lit(True)), "userid", "left")
    only_theirs = F.bool_and(F.coalesce("listed", F.lit(False)))
    emptied = marked.groupBy("sessionid").agg(only_theirs.alias("erased")).where("erased").select("sessionid")
    sessions = wh.stage(emptied, "erased_sessions")
    staged: dict[str, str] = {}
    try:
        for table in DETAILS:
            staged[table] = wh.stage(wh.current(table).join(wh.read(sessions), "sessionid", "left_anti").select(wh.read(table).columns), table)
        users = wh.read(USERS)
        staged[USERS] = wh.stage(users.join(listed, "userid", "left_anti").select(users.columns), USERS)
        if not wh.read(staged[USERS]).join(listed, "userid", "left_semi").isEmpty():
            raise ValueError("rows of erased users are left")
        # Three rows, one per table.
        before = {table: wh.read(table).count() for table in staged}
        kept = {table: wh.read(name).count() for table, name in staged.items()}
        wh.swap_all(staged)
    finally:
        for name in (sessions, *staged.values()):
            wh.drop(name)
    report = [(table, before[table] - kept[table], kept[table]) for table in staged]
    return wh.spark.createDataFrame(report, "table_name string, removed bigint, kept bigint")
