"""Co-partitioned layout of the session tables for repeated joins.

Most session analytics join ``user_session_channel``, ``session_timestamp``
and ``session_transaction`` on ``sessionid``. When many queries run over the
same large tables, writing them once bucketed (and sorted) by ``sessionid``
with the same bucket count lets every later join read matching buckets side
by side: Spark plans a sort-merge join with no exchange on either side.
The ``*_of`` functions of the plan modules take these tables directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.sinks import Warehouse
from clickledger.sources.tables import read_table

SESSION_TABLES = ("user_session_channel", "session_timestamp", "session_transaction")


def bucket_session_tables(
    spark: SparkSession, base_dir: str, wh: Warehouse, buckets: int = 64
) -> dict[str, DataFrame]:
    """Write the session tables bucketed by ``sessionid``; return them as catalog tables.

    Size ``buckets`` so a bucket of the largest table is a few hundred MB. The
    tables must not exist yet in ``wh``.
    """
    out = {}
    for name in SESSION_TABLES:
        target = f"{name}_by_session"
        (
            read_table(spark, base_dir, name).write.format("parquet").mode("errorifexists")
            .bucketBy(buckets, "sessionid").sortBy("sessionid")
            .saveAsTable(wh.qualified(target))
        )
        out[name] = wh.read(target)
    return out
