"""End-to-end jobs: one function per scheduled load, for one input and run date.

An orchestrator calls these with paths, URLs and dates; each runs as Spark
jobs and leaves its target either fully replaced or untouched.

* :func:`csv_refresh` - landed name/gender CSV files to a full refresh.
* :func:`forecast_refresh_from_json` - newest landed payload per city replaces the table.
* :func:`forecast_incremental_from_json` - landed payloads merged, latest per city and date.
* :func:`replicate_full` - a database table copied through staged CSV.
* :func:`replicate_daily` - one day copied and upserted, newest version per id.
* :func:`build_summary` - the channel summary or one day's NPS, published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.plans.forecast import incoming_forecasts, merge_forecasts, refresh_forecasts
from clickledger.plans.name_gender import load_name_gender
from clickledger.plans.nps import nps_summary_of
from clickledger.plans.replication import NPS_COLUMNS, replicate_day, replicate_full_jdbc
from clickledger.plans.sessions import channel_summary_of
from clickledger.sinks import Warehouse
from clickledger.sources.jdbc import read_jdbc_table
from clickledger.sources.lines import read_landed_files
from clickledger.sources.payloads import read_payload_json
from clickledger.sources.tables import read_table


def csv_refresh(spark: SparkSession, landing: str, wh: Warehouse, table: str = "name_gender",
                header: str = "detect") -> DataFrame:
    """Load every CSV file under ``landing`` as a full refresh of ``table``; large files are read in parts."""
    return load_name_gender(read_landed_files(spark, landing), wh, table, header)


def forecast_refresh_from_json(spark: SparkSession, landing: str, wh: Warehouse,
                               table: str = "weather_forecast", allow_empty: bool = False) -> DataFrame:
    """Replace ``table`` with each city's newest landed payload, flattened."""
    return refresh_forecasts(read_payload_json(spark, landing), wh, table, allow_empty)


def forecast_incremental_from_json(spark: SparkSession, landing: str, wh: Warehouse,
                                   table: str = "weather_forecast") -> DataFrame:
    """Merge landed payloads into ``table``, keeping the latest forecast per city and date."""
    return merge_forecasts(incoming_forecasts(read_payload_json(spark, landing)), wh, table)


def replicate_full(spark: SparkSession, url: str, source_table: str, wh: Warehouse, table: str,
                   staging_path: str, key: str = "ID", num_partitions: int = 8,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Copy a whole database table into ``table`` through a replaced staging folder."""
    return replicate_full_jdbc(spark, url, source_table, wh, table, staging_path, key, num_partitions, properties)


def replicate_daily(spark: SparkSession, url: str, source_table: str, wh: Warehouse, table: str,
                    run_date: str, staging_path: str, key: str = "ID", num_partitions: int = 8,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Copy ``run_date``'s rows of a database table and upsert them on id.

    The date range is evaluated by the database; only that day's rows travel.
    """
    src = read_jdbc_table(spark, url, source_table, key=key, num_partitions=num_partitions, properties=properties)
    renamed = src.select(*[F.col(c).alias(c.lower()) for c in src.columns]).select(*NPS_COLUMNS)
    return replicate_day(renamed, wh, table, run_date, staging_path)


def build_summary(spark: SparkSession, base_dir: str, wh: Warehouse, kind: str,
                  run_date: str | None = None, table: str | None = None) -> DataFrame:
    """Publish the ``channel`` summary or the ``nps`` summary of ``run_date``.

    The result is staged, refused if empty, and swapped in.
    """
    if kind == "channel":
        usc = read_table(spark, base_dir, "user_session_channel")
        st = read_table(spark, base_dir, "session_timestamp")
        return wh.publish(channel_summary_of(usc, st), table or "channel_summary")
    if kind == "nps":
        if not run_date:
            raise ValueError("the NPS summary needs a run_date")
        return wh.publish(nps_summary_of(read_table(spark, base_dir, "nps"), run_date), table or "nps_summary")
    raise ValueError(f"unknown summary kind: {kind}")
