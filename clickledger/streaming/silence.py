"""Alarm for channels that bring no session for longer than a threshold.

Time is cut into slots as long as the threshold. Two starts in one slot are never too far apart,
so the first and last start of each channel and slot are all that has to be kept. Micro-batches
merge them into a table by minimum and maximum: late, repeated and replayed rows need no care,
and a late start shortens, splits or removes a gap that was reported before. After every
micro-batch the alarms are worked out from this small table and published, silences that still
last among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.plans.common import as_timestamp
from clickledger.sinks import Warehouse
from clickledger.sinks.warehouse import replace_partitions_of
from clickledger.sources.tables import read_table, stream_table
from clickledger.streaming.runner import persisted, run_available
from clickledger.streaming.sessions import _workspace


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def silences(slots: DataFrame, threshold_hours: int) -> DataFrame:
    """``channel``, ``silent_from`` and ``silent_to`` of every gap over the threshold; NULL where it still lasts.

    ``slots`` holds channel, slot and the first and last start in it. A channel still is silent if
    another one has had a start more than the threshold after its last.
    """
    # As many rows per channel as slots since its first start.
    after = Window.partitionBy("channel").orderBy("slot")
    gaps = slots.withColumn("silent_to", F.lead("first").over(after))
    newest = slots.agg(F.max(_micros(F.col("last")))).first()[0]
    until = F.coalesce(_micros(F.col("silent_to")), F.lit(newest))
    long = until - _micros(F.col("last")) > threshold_hours * 3_600_000_000
    return gaps.where(long).select("channel", F.col("last").alias("silent_from"), "silent_to")


def silent_channel_alarm(
    spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None, threshold_hours: int = 24,
    max_files_per_trigger: int | None = None, table: str = "silent_channels",
) -> DataFrame:
    """Gaps of more than ``threshold_hours`` between a channel's session starts, kept current as starts arrive.

    The stored slots belong to one threshold: another one needs another ``table``.
    """
    wh, root = _workspace(spark, warehouse, "silence")
    slots = f"{table}_slots"
    if not wh.exists(slots):
        wh.spark.sql(
            f"CREATE TABLE {wh.qualified(slots)} (channel STRING, slot BIGINT, first TIMESTAMP_NTZ, last TIMESTAMP_NTZ, "
            "month STRING) USING parquet PARTITIONED BY (month)"
        )
    starts = stream_table(spark, base_dir, "session_timestamp", max_files_per_trigger).where("ts IS NOT NULL")
    rows = starts.join(read_table(spark, base_dir, "user_session_channel").select("sessionid", "channel"), "sessionid")
    length = threshold_hours * 3_600_000_000

    def merge(batch: DataFrame, _batch_id: int) -> None:
        slot = F.floor(_micros(F.col("ts")) / length)
        # A slot belongs to the month it begins in, whichever rows it holds.
        month = F.date_format(F.timestamp_micros(slot * length), "yyyy-MM")
        seen = batch.select("channel", slot.alias("slot"), F.col("ts").alias("first"), F.col("ts").alias("last"), month.alias("month"))
        stored = wh.current(slots).join(seen.select("month").distinct(), "month", "left_semi")
        merged = stored.unionByName(seen).groupBy("channel", "slot", "month").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        replace_partitions_of(wh, merged.select("channel", "slot", "first", "last", "month"), slots)
        wh.publish(silences(wh.read(slots), threshold_hours), table, allow_empty=True)

    run_available(rows.writeStream.foreachBatch(persisted(merge)), f"{root}/_checkpoints/{table}")
    found = wh.read(table) if wh.exists(table) else silences(wh.read(slots), threshold_hours)
    return found.select("channel", as_timestamp("silent_from"), as_timestamp("silent_to"))


SILENT_CHANNEL_ALARM_SQL = """
WITH r AS (SELECT DISTINCT a.channel, b.ts FROM session_timestamp b JOIN user_session_channel a ON a.sessionid = b.sessionid
           WHERE b.ts IS NOT NULL),
g AS (SELECT channel, ts AS silent_from, lead(ts) OVER (PARTITION BY channel ORDER BY ts) AS silent_to FROM r)
SELECT channel, silent_from, silent_to FROM g
WHERE coalesce(silent_to, (SELECT max(ts) FROM r)) - silent_from > INTERVAL 24 HOUR
"""
