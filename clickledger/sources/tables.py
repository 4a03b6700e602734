"""Schemas and readers for the analytics and loading tables.

Every reader applies an explicit schema, so a drifting file fails loudly
instead of silently changing types, and Spark can prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()

FORECAST_DAY = T.StructType(
    [
        T.StructField("dt", T.LongType()),
        T.StructField(
            "temp",
            T.StructType(
                [
                    T.StructField("day", T.DoubleType()),
                    T.StructField("min", T.DoubleType()),
                    T.StructField("max", T.DoubleType()),
                ]
            ),
        ),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "user_session_channel": T.StructType(
        [
            T.StructField("userid", T.LongType()),
            T.StructField("sessionid", T.StringType()),
            T.StructField("channel", T.StringType()),
        ]
    ),
    "session_timestamp": T.StructType(
        [T.StructField("sessionid", T.StringType()), T.StructField("ts", TS)]
    ),
    "session_transaction": T.StructType(
        [
            T.StructField("sessionid", T.StringType()),
            T.StructField("refunded", T.BooleanType()),
            T.StructField("amount", T.LongType()),
        ]
    ),
    "nps": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("created_at", TS),
            T.StructField("score", T.IntegerType()),
        ]
    ),
    "name_gender_lines": T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "forecast_payloads": T.StructType(
        [
            T.StructField("payload_id", T.LongType()),
            T.StructField("city_id", T.LongType()),
            T.StructField("city", T.StringType()),
            T.StructField("timezone", T.StringType()),
            T.StructField("fetched_at", TS),
            T.StructField("daily", T.ArrayType(FORECAST_DAY)),
        ]
    ),
    "weather_forecast": T.StructType(
        [
            T.StructField("city_id", T.LongType()),
            T.StructField("date", T.DateType()),
            T.StructField("temp", T.DoubleType()),
            T.StructField("min_temp", T.DoubleType()),
            T.StructField("max_temp", T.DoubleType()),
            T.StructField("created_date", TS),
        ]
    ),
}
SCHEMAS["nps_loaded"] = SCHEMAS["nps"]

# Tables of the session, survey, name/gender and forecast domain.
DOMAIN_TABLES = [
    "user_session_channel",
    "session_timestamp",
    "session_transaction",
    "nps",
    "nps_loaded",
    "name_gender_lines",
    "forecast_payloads",
    "weather_forecast",
]


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def stream_table(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` as a file stream.

    A table stored as a folder of part files is watched as that folder, so new
    part files arrive as new micro-batches. A table stored as one file is read
    from its parent folder, filtered to that file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" in path or os.path.isdir(local):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
