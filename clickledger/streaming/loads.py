"""Streaming loads: keep-latest upserts, daily NPS, forecast merges, landed CSV files.

Each micro-batch is merged into a warehouse table through a staged swap.
Keep-latest merges are idempotent (replaying a batch picks the same rows), so
a restart after a crash converges to the same table; appends are made
idempotent by keying them on the landed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions import nps_score
from clickledger.functions.nps import DETRACTOR_MAX_SCORE, PROMOTER_MIN_SCORE
from clickledger.operators import keep_latest
from clickledger.plans.forecast import FORECAST_COLUMNS, forecast_order, incoming_forecasts
from clickledger.plans.replication import STREAMED, latest_streamed
from clickledger.sinks import Warehouse
from clickledger.sinks.warehouse import BUCKET, merge_touched_buckets, replace_partitions_of
from clickledger.sources.lines import bad_lines, parse_lines, read_landed_files
from clickledger.sources.tables import stream_table
from clickledger.streaming.runner import persisted, run_available
from clickledger.streaming.sessions import _workspace


#: Columns of Spark's source for binary files.
BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


def _mark_stored_rows(wh: Warehouse, table: str) -> None:
    """Give a target that no stream has written to yet the column that tells streamed rows apart."""
    current = wh.current(table)
    if STREAMED not in current.columns:
        layout = [BUCKET] if BUCKET in current.columns else None
        columns = [c for c in current.columns if c != BUCKET]
        marked = current.select(*columns, F.lit(0).alias(STREAMED), *(layout or []))
        wh.publish(marked, table, allow_empty=True, partition_by=layout)


def stream_nps_upsert_into(
    spark: SparkSession, base_dir: str, wh: Warehouse, table: str, checkpoint: str,
    max_files_per_trigger: int | None = None, buckets: int = 16,
) -> DataFrame:
    """Upsert streamed survey responses into ``table`` batch by batch.

    Every batch keeps the newest version per id over the stored and arriving
    rows (ties to a streamed row, then the greater score, NULL first). The target
    remembers which rows were streamed, so the final table does not depend on
    batch boundaries, and a replayed batch or a new checkpoint changes nothing. The table is kept in
    ``buckets`` hash buckets of id and a batch rewrites only the buckets its
    ids fall in; size ``buckets`` so one bucket holds about a gigabyte.
    """
    source = stream_table(spark, base_dir, "nps", max_files_per_trigger)
    _mark_stored_rows(wh, table)

    def apply(batch: DataFrame, _batch_id: int) -> None:
        merge_touched_buckets(wh, table, batch.withColumn(STREAMED, F.lit(1)), "id", buckets, latest_streamed)

    run_available(source.writeStream.foreachBatch(persisted(apply)), checkpoint)
    return wh.read(table).drop(BUCKET, STREAMED)


def stream_daily_nps(
    spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None,
    max_files_per_trigger: int | None = None, table: str = "nps_daily_responses",
) -> DataFrame:
    """Daily NPS maintained as responses stream in, late responses included.

    The target table holds one row per (day, id): whether the response ever scored
    as a promoter or a detractor that day. It is partitioned by month. Each batch
    is reduced to such rows and merged by maximum into the months it touches, so
    the stream keeps no state and a replayed batch changes nothing.
    """
    wh, root = _workspace(spark, warehouse, "npsdaily")
    source = stream_table(spark, base_dir, "nps", max_files_per_trigger)
    if not wh.exists(table):
        wh.spark.sql(
            f"CREATE TABLE {wh.qualified(table)} (ymd DATE, id BIGINT, promo INT, detr INT, month STRING) "
            "USING parquet PARTITIONED BY (month)"
        )

    def merge(batch: DataFrame, _batch_id: int) -> None:
        updates = batch.select(
            F.to_date("created_at").alias("ymd"), "id",
            (F.col("score") >= PROMOTER_MIN_SCORE).cast("int").alias("promo"),
            (F.col("score") <= DETRACTOR_MAX_SCORE).cast("int").alias("detr"),
            F.date_format("created_at", "yyyy-MM").alias("month"),
        )
        stored = wh.current(table).join(updates.select("month").distinct(), "month", "left_semi")
        merged = stored.unionByName(updates).groupBy("ymd", "id", "month").agg(
            F.max("promo").alias("promo"), F.max("detr").alias("detr")
        )
        replace_partitions_of(wh, merged.select("ymd", "id", "promo", "detr", "month"), table)

    run_available(source.writeStream.foreachBatch(persisted(merge)), f"{root}/_checkpoints/{table}")
    per_id = wh.read(table)
    counts = per_id.groupBy("ymd").agg(
        F.count("id").alias("total"),
        F.count(F.when(F.col("promo") == 1, F.col("id"))).alias("promoter"),
        F.count(F.when(F.col("detr") == 1, F.col("id"))).alias("detractor"),
    )
    return counts.withColumn("nps", nps_score(F.col("promoter"), F.col("detractor"), F.col("total")))


def stream_forecast_merge_into(
    spark: SparkSession, base_dir: str, wh: Warehouse, table: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge forecast payloads into ``table`` as they arrive (latest per city and date).

    The target remembers which rows were streamed, so batches can come in any
    order and more than once.
    """
    source = stream_table(spark, base_dir, "forecast_payloads", max_files_per_trigger)
    _mark_stored_rows(wh, table)

    def apply(batch: DataFrame, _batch_id: int) -> None:
        incoming = incoming_forecasts(batch).select(*FORECAST_COLUMNS, F.lit(1).alias(STREAMED))
        rows = wh.current(table).unionByName(incoming)
        latest = keep_latest(rows, ["city_id", "date"], forecast_order(F.col(STREAMED)))
        wh.publish(latest, table, allow_empty=True)

    run_available(source.writeStream.foreachBatch(persisted(apply)), checkpoint)
    return wh.read(table).drop(STREAMED)


def stream_name_gender_files(
    spark: SparkSession, landing: str, wh: Warehouse, table: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load name/gender CSV files as they land in ``landing``, appending accepted files.

    The stream only finds new files; a micro-batch then reads them as the full refresh does,
    large ones in parts, and accepts or rejects each file whole.
    Rejected files are listed with line number and reason in
    ``<table>_rejected_lines``. The target keeps the landed file name of every
    row, so a replayed batch never appends a file twice; the file stream's
    checkpoint remembers which files were processed.
    """
    # Of binary files only the paths are read here, not the content.
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(landing).select("path")
    rejects = f"{table}_rejected_lines"
    if not wh.exists(table):
        wh.create_table(table, "source_file STRING, line_no BIGINT, name VARCHAR(32), gender VARCHAR(8)")
    if not wh.exists(rejects):
        wh.create_table(rejects, "source_file STRING, line_no BIGINT, reason STRING")

    def apply(batch: DataFrame, _batch_id: int) -> None:
        # As many paths as files landed since the last batch.
        paths = [row.path for row in batch.collect()]
        if not paths:
            return
        parsed = parse_lines(read_landed_files(batch.sparkSession, paths), "detect").persist()
        bad = bad_lines(parsed)
        loaded = wh.read(table).select("source_file").distinct()
        fresh = (
            parsed.join(bad.select("source_file").distinct(), "source_file", "left_anti")
            .join(loaded, "source_file", "left_anti")
            .select("source_file", "line_no", "name", "gender")
        )
        wh.insert(bad.join(wh.read(rejects).select("source_file").distinct(), "source_file", "left_anti"), rejects)
        wh.insert(fresh, table)
        parsed.unpersist()

    run_available(files.writeStream.foreachBatch(apply), checkpoint)
    return wh.read(table)
