"""Nested daily-forecast payloads: one row per forecast day.

A payload holds ``daily``: an array of ``{dt, temp: {day, min, max}}`` with
the fetch day first. ``dt`` is epoch seconds; its calendar day is taken in
the payload's own time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickledger.functions import epoch_local_date
from clickledger.sources.tables import SCHEMAS

PAYLOAD_SCHEMA: T.StructType = SCHEMAS["forecast_payloads"]


# Text form of fetch times in landed payloads, with optional fraction of a second.
PAYLOAD_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def read_payload_json(
    spark: SparkSession, path: str, multi_line: bool = False, time_format: str = PAYLOAD_TIME_FORMAT
) -> DataFrame:
    """Read landed JSON payloads with the explicit nested schema (no inference).

    Malformed documents fail the read rather than turning into NULL rows.
    """
    return (
        spark.read.schema(PAYLOAD_SCHEMA)
        .option("multiLine", str(multi_line).lower())
        .option("timestampNTZFormat", time_format)
        .option("mode", "FAILFAST")
        .json(path)
    )


def flatten_days(payloads: DataFrame, skip_first: bool = True) -> DataFrame:
    """One row per daily element; the first (the fetch day) is left out by default.

    Output: ``payload_id, city_id, fetched_at, pos, date, temp, min_temp,
    max_temp``. A NULL or empty list yields no rows; values are copied as
    they are (NULL where the element, ``temp`` or the field is NULL).
    """
    exploded = payloads.select(
        "payload_id", "city_id", "timezone", "fetched_at",
        F.posexplode("daily").alias("pos", "d"),
    )
    if skip_first:
        exploded = exploded.where(F.col("pos") > 0)
    return exploded.select(
        "payload_id",
        "city_id",
        "fetched_at",
        "pos",
        epoch_local_date(F.col("d.dt"), F.col("timezone")).alias("date"),
        F.col("d.temp.day").alias("temp"),
        F.col("d.temp.min").alias("min_temp"),
        F.col("d.temp.max").alias("max_temp"),
    )
