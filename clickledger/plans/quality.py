"""Data-quality checks: duplicates, key uniqueness, freshness, profiles, broken links.

Each check is one aggregate per table, combined with ``unionByName`` so all
tables are scanned in one Spark job and only tiny results reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickledger.operators import running_max_before
from clickledger.plans.common import as_timestamp, tables
from clickledger.sources.order import read_with_position
from clickledger.sources.tables import DOMAIN_TABLES, SCHEMAS


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_rows_of(df: DataFrame, name: str) -> DataFrame:
    """All rows and distinct whole rows (NULL equal to NULL, nested values whole)."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return copies.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(F.lit(name).alias("table_name"), "row_count", "distinct_rows")


def dq_duplicate_rows(spark: SparkSession, base_dir: str, names: Sequence[str] = tuple(DOMAIN_TABLES)) -> DataFrame:
    """Row count and distinct-row count of every table."""
    return _union([duplicate_rows_of(df, n) for n, df in zip(names, tables(spark, base_dir, *names))])


DQ_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows"
    for t in DOMAIN_TABLES
)

# Expected keys of the tables: (table, key columns).
EXPECTED_KEYS = [
    ("user_session_channel", ["sessionid"]),
    ("session_timestamp", ["sessionid"]),
    ("nps", ["id"]),
    ("nps_loaded", ["id"]),
    ("forecast_payloads", ["payload_id"]),
    ("weather_forecast", ["city_id", "date"]),
]


def _key_text(df: DataFrame, cols: Sequence[str]):
    def text(c: str):
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.DateType):
            return F.date_format(F.col(c), "yyyy-MM-dd")
        return F.col(c).cast("string")

    if len(cols) == 1:
        return text(cols[0])
    all_null = F.lit(True)
    for c in cols:
        all_null = all_null & F.col(c).isNull()
    joined = F.concat_ws("|", *[F.coalesce(text(c), F.lit("NULL")) for c in cols])
    return F.when(~all_null, joined)


def top_keys(checks: Sequence[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """The most repeated key value of every (table, its name, key columns); ties to the smallest text, NULL last.

    The keys of all tables are counted in one shuffle, whose partitions they share. With a shuffle per table,
    short keys that compress well would end up in few partitions, and one task would count several tables.
    The best key is a minimum, so each task passes on one row.
    """
    keys = _union([
        df.select(F.lit(i).alias("check"), _key_text(df, cols).alias("top_key")) for i, (df, _, cols) in enumerate(checks)
    ])
    counts = keys.groupBy("check", "top_key").agg(F.count(F.lit(1)).alias("occurrences"))
    rank = F.struct((-F.col("occurrences")).alias("fewer"), F.col("top_key").isNull().alias("missing"), "top_key")
    best = counts.agg(*[F.min(F.when(F.col("check") == i, rank)).alias(f"best_{i}") for i in range(len(checks))])
    found = [
        F.struct(F.lit(name).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"), F.col(f"best_{i}").alias("best"))
        for i, (_, name, cols) in enumerate(checks)
    ]
    # A table without rows has no key.
    return best.select(F.inline(F.array(*found))).where(F.col("best").isNotNull()).select(
        "table_name",
        "key_columns",
        F.col("best.top_key").alias("top_key"),
        (-F.col("best.fewer")).alias("occurrences"),
        (F.col("best.fewer") < -1).alias("violated"),
    )


def key_uniqueness_of(df: DataFrame, name: str, cols: Sequence[str]) -> DataFrame:
    """The most repeated key value of one table; ties to the smallest text, NULL last."""
    return top_keys([(df, name, cols)])


def dq_key_uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most repeated value of each expected key; above one occurrence is a violation."""
    return top_keys([(tables(spark, base_dir, t)[0], t, cols) for t, cols in EXPECTED_KEYS])


def _key_sql(t: str, cols: list[str]) -> str:
    if len(cols) == 1:
        expr = f"CAST({cols[0]} AS VARCHAR)"
    else:
        expr = " || '|' || ".join(
            f"coalesce(strftime({c}, '%Y-%m-%d'), 'NULL')" if c == "date" else f"coalesce(CAST({c} AS VARCHAR), 'NULL')"
            for c in cols
        )
    return (
        f"(SELECT '{t}' AS table_name, '{','.join(cols)}' AS key_columns, k AS top_key, n AS occurrences, n > 1 AS violated "
        f"FROM (SELECT {expr} AS k, count(*) AS n FROM {t} GROUP BY 1) ORDER BY n DESC, k ASC NULLS LAST LIMIT 1)"
    )


DQ_KEY_UNIQUENESS_SQL = " UNION ALL ".join(_key_sql(t, c) for t, c in EXPECTED_KEYS)

# Time column of each table, checked for staleness.
TIME_COLUMNS = [
    ("session_timestamp", "ts"),
    ("nps", "created_at"),
    ("nps_loaded", "created_at"),
    ("forecast_payloads", "fetched_at"),
    ("weather_forecast", "created_date"),
]


def dq_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest and oldest value of each table's time column (NULLs ignored)."""
    frames = []
    for t, c in TIME_COLUMNS:
        (df,) = tables(spark, base_dir, t)
        frames.append(
            df.agg(F.max(c).alias("newest"), F.min(c).alias("oldest")).select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                as_timestamp("newest"), as_timestamp("oldest"),
            )
        )
    return _union(frames)


DQ_FRESHNESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, max({c}) AS newest, min({c}) AS oldest FROM {t}"
    for t, c in TIME_COLUMNS
)


def profile_of(df: DataFrame, name: str) -> DataFrame:
    """Row, non-NULL and distinct counts of every non-nested top-level column.

    Each column is counted by value on its own, so its scan reads nothing else and
    no row is repeated per column.
    """

    def profile(column: str) -> DataFrame:
        values = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        counts = values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("non_null"),
            F.count("value").alias("distinct_values"),
        )
        return counts.select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "*",
            (F.col("row_count") == 0).alias("empty"),
        )

    nested = (T.ArrayType, T.MapType, T.StructType)
    return _union([profile(f.name) for f in df.schema.fields if not isinstance(f.dataType, nested)])


def table_profile(spark: SparkSession, base_dir: str, names: Sequence[str] = tuple(DOMAIN_TABLES)) -> DataFrame:
    """Column profile of every table, including the non-empty check."""
    return _union([profile_of(df, n) for n, df in zip(names, tables(spark, base_dir, *names))])


def _profile_sql(t: str) -> str:
    parts = []
    for f in SCHEMAS[t].fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            continue
        parts.append(
            f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
            f"count({f.name}) AS non_null, count(DISTINCT {f.name}) AS distinct_values, count(*) = 0 AS empty FROM {t}"
        )
    return " UNION ALL ".join(parts)


TABLE_PROFILE_SQL = " UNION ALL ".join(_profile_sql(t) for t in DOMAIN_TABLES)


def session_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broken links between the three session tables, one count per check.

    The tables are stacked and reduced to one row per ``sessionid``, which answers
    all checks: each table is read once and only partial aggregates are shuffled.
    """
    usc, st, stx = tables(spark, base_dir, "user_session_channel", "session_timestamp", "session_transaction")
    stacked = usc.select("sessionid", "userid", F.lit("session").alias("kind")).unionByName(
        st.select("sessionid", "ts", F.lit("timestamp").alias("kind")), allowMissingColumns=True
    ).unionByName(stx.select("sessionid", F.lit("transaction").alias("kind")), allowMissingColumns=True)
    per_id = stacked.groupBy("sessionid").agg(
        F.max(F.col("kind") == "session").alias("session"),
        F.max(F.col("kind") == "timestamp").alias("timed"),
        F.count(F.when(F.col("kind") == "transaction", 1)).alias("transactions"),
        (F.min("userid") < F.max("userid")).alias("many_users"),
        (F.min("ts") < F.max("ts")).alias("many_times"),
    )
    found = {
        "session_without_timestamp": F.count_if(F.col("session") & ~F.col("timed")),
        "timestamp_without_session": F.count_if(F.col("timed") & ~F.col("session")),
        "transaction_without_session": F.coalesce(F.sum(F.when(~F.col("session"), F.col("transactions"))), F.lit(0)),
        "session_many_users": F.count_if("many_users"),
        "session_many_times": F.count_if("many_times"),
    }
    return per_id.agg(*[count.alias(name) for name, count in found.items()]).unpivot(
        [], list(found), "check_name", "found"
    )


SESSION_ORPHANS_SQL = """
SELECT 'session_without_timestamp' AS check_name, count(*) AS found FROM (
  SELECT DISTINCT sessionid FROM user_session_channel EXCEPT SELECT DISTINCT sessionid FROM session_timestamp)
UNION ALL SELECT 'timestamp_without_session', count(*) FROM (
  SELECT DISTINCT sessionid FROM session_timestamp EXCEPT SELECT DISTINCT sessionid FROM user_session_channel)
UNION ALL SELECT 'transaction_without_session', count(*) FROM session_transaction
  WHERE sessionid NOT IN (SELECT sessionid FROM user_session_channel)
UNION ALL SELECT 'session_many_users', count(*) FROM (
  SELECT sessionid FROM user_session_channel GROUP BY 1 HAVING count(DISTINCT userid) > 1)
UNION ALL SELECT 'session_many_times', count(*) FROM (
  SELECT sessionid FROM session_timestamp GROUP BY 1 HAVING count(DISTINCT ts) > 1)
"""


def late_rows_of(rows: DataFrame, threshold_seconds: int = 3600, block_rows: int = 1 << 22) -> DataFrame:
    """Rows more than ``threshold_seconds`` behind the newest earlier ``ts``.

    ``rows`` needs ``position`` (stored order), ``sessionid`` and ``ts``.
    """
    marked = running_max_before(rows, "position", "ts", "high_water", block_rows)
    lag_us = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("high_water"))
    late = marked.where(F.col("ts").isNotNull() & (lag_us > F.lit(threshold_seconds * 1_000_000).cast("long")))
    return late.select(
        "position", "sessionid", as_timestamp("ts"), (lag_us / F.lit(1e6)).cast("double").alias("lateness_seconds")
    )


def late_session_rows(spark: SparkSession, base_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Session-timestamp rows arriving more than an hour behind the high-water time."""
    return late_rows_of(read_with_position(spark, base_dir, "session_timestamp"), threshold_seconds)


LATE_SESSION_ROWS_SQL = """
WITH p AS (SELECT row_number() OVER () - 1 AS position, sessionid, ts FROM session_timestamp),
h AS (SELECT *, max(ts) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw FROM p)
SELECT position, sessionid, ts, CAST(epoch_us(hw) - epoch_us(ts) AS DOUBLE) / 1e6 AS lateness_seconds
FROM h WHERE ts IS NOT NULL AND epoch_us(hw) - epoch_us(ts) > 3600000000
"""
