"""Loads for any table: staged folders, keyed replication and published queries.

The caller names the table, its key columns and the column that orders versions. Results go
through a staging table and a swap, so a failed load leaves the target as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators import keep_latest
from clickledger.plans.common import tables
from clickledger.sinks import Warehouse
from clickledger.sinks.staged import export_csv
from clickledger.sinks.warehouse import ddl_of
from clickledger.sources.staged import read_staged_csv


def latest_rows(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Per key the row with the greatest ``order``, where NULL counts as greater than any value.

    Ties go to the greater values of the other columns, NULL lowest. NULL keys are equal.
    """
    ranks = [F.col(order).isNull().alias("open"), F.col(order).alias("newest")]
    for n, name in enumerate(c for c in rows.columns if c != order and c not in keys):
        ranks += [F.col(name).isNotNull().alias(f"known_{n}"), F.col(name).alias(f"value_{n}")]
    return keep_latest(rows, keys, ranks)


def load_staged_folder(
    spark: SparkSession,
    wh: Warehouse,
    table: str,
    folder: str,
    mode: str,
    keys: Sequence[str] = (),
    order: str | None = None,
    escaped: bool = False,
    csv_options: dict[str, str] | None = None,
) -> DataFrame:
    """Load staged headerless CSV files into an existing table and return the table.

    ``mode`` is ``append`` (repeats stay), ``replace``, or ``upsert``, which keeps the latest
    row per key over stored and staged rows. Files are read with the table's own schema, in the
    plain layout unless ``escaped``, and with ``csv_options`` (say, ``multiLine`` for quoted line breaks).
    """
    current = wh.current(table)
    if mode == "upsert" and (not keys or order is None or not {*keys, order} <= set(current.columns)):
        raise ValueError("an upsert needs key columns and an order column that the table has")
    staged = read_staged_csv(spark, folder, current.schema, escaped, **(csv_options or {}))
    if mode == "append":
        wh.insert(staged, table)
        return wh.read(table)
    if mode == "upsert":
        staged = latest_rows(current.unionByName(staged), keys, order)
    elif mode != "replace":
        raise ValueError(f"unknown load mode {mode!r}")
    return wh.publish(staged, table, allow_empty=True, ddl_columns=ddl_of(current.schema))


def replicate_table(
    source: DataFrame, wh: Warehouse, table: str, columns: Sequence[str], keys: Sequence[str], order: str, folder: str
) -> DataFrame:
    """Bring the source's rows into its warehouse copy: export to ``folder``, then upsert from there."""
    missing = {*columns, *keys, order} - set(source.columns)
    if missing:
        raise ValueError(f"the source has no columns {sorted(missing)}")
    export_csv(source.select(*columns), folder, replace=True)
    return load_staged_folder(source.sparkSession, wh, table, folder, "upsert", keys, order, escaped=True)


def publish_query(wh: Warehouse, query: DataFrame | str, table: str) -> DataFrame:
    """Replace the summary ``table`` by a query's result; an empty result raises and changes nothing."""
    return wh.publish(wh.spark.sql(query) if isinstance(query, str) else query, table)


def summary_from_query(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish how many users have used how many channels."""
    (usc,) = tables(spark, base_dir, "user_session_channel")
    used = usc.where("userid IS NOT NULL").groupBy("userid").agg(F.countDistinct("channel").alias("channels"))
    summary = used.groupBy("channels").agg(F.count("*").alias("users"))
    return publish_query(warehouse or Warehouse.fresh(spark, "summary"), summary, "channels_per_user")


SUMMARY_FROM_QUERY_SQL = """
SELECT channels, count(*) AS users FROM (
  SELECT userid, count(DISTINCT channel) AS channels FROM user_session_channel WHERE userid IS NOT NULL GROUP BY 1)
GROUP BY 1
"""

REPLICATE_TABLE_SQL = """
SELECT userid, sessionid, channel, ts FROM (
  SELECT a.userid, a.sessionid, a.channel, b.ts, row_number() OVER (
    PARTITION BY a.userid, a.sessionid ORDER BY b.ts DESC NULLS FIRST, a.channel DESC NULLS LAST) AS n
  FROM user_session_channel a JOIN session_timestamp b ON a.sessionid = b.sessionid)
WHERE n = 1
"""

STAGED_FOLDER_LOAD_SQL = """
SELECT 'append' AS mode, sessionid, ts FROM session_timestamp
UNION ALL SELECT 'replace', sessionid, ts FROM session_timestamp WHERE NOT coalesce(ts < TIMESTAMP '2024-07-01', false)
UNION ALL SELECT 'upsert', sessionid, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY sessionid ORDER BY ts DESC NULLS FIRST) AS n FROM session_timestamp)
WHERE n = 1
"""
