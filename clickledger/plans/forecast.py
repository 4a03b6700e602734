"""Weather-forecast loads: flatten, refresh from the newest payload, keep-latest merge.

Forecast rows are keyed by ``(city_id, date)``. The merge keeps, per key, the
row with the greatest ``created_date`` (ties: an incoming row, then the
greatest temp, min_temp, max_temp with NULL first). It is an associative
pick, computed with a map-side-combined aggregate, so a rerun with the same
payloads changes nothing and batch boundaries do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions import epoch_local_date
from clickledger.functions.ordering import desc_key
from clickledger.operators import as_of_join, keep_latest
from clickledger.plans.common import as_timestamp, tables
from clickledger.sinks import Warehouse
from clickledger.sources.payloads import flatten_days

FORECAST_COLUMNS = ["city_id", "date", "temp", "min_temp", "max_temp", "created_date"]
FORECAST_DDL = (
    "city_id BIGINT, date DATE, temp DOUBLE, min_temp DOUBLE, max_temp DOUBLE, created_date TIMESTAMP_NTZ"
)


def forecast_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payload flattened to one row per forecast day after the fetch day."""
    (payloads,) = tables(spark, base_dir, "forecast_payloads")
    return flatten_days(payloads).select("payload_id", "city_id", "date", "temp", "min_temp", "max_temp")


FLATTEN_SQL = """
WITH e AS (
  SELECT payload_id, city_id, timezone, fetched_at, unnest(daily) AS d, generate_subscripts(daily, 1) AS pos
  FROM forecast_payloads)
SELECT payload_id, city_id,
       CAST(timezone(timezone, to_timestamp(d.dt)) AS DATE) AS date,
       d.temp.day AS temp, d.temp.min AS min_temp, d.temp.max AS max_temp
FROM e WHERE pos > 1
"""


def incoming_forecasts(payloads: DataFrame) -> DataFrame:
    """Payload days after the fetch day, stamped with the fetch time."""
    return flatten_days(payloads).select(
        "city_id", "date", "temp", "min_temp", "max_temp", F.col("fetched_at").alias("created_date")
    )


def newest_payloads(payloads: DataFrame) -> DataFrame:
    """Per city, the payload with the greatest fetched_at (ties: greatest payload_id)."""
    order = [F.col("fetched_at").alias("f"), F.col("payload_id").alias("p")]
    return keep_latest(payloads, ["city_id"], order)


def refresh_forecasts(payloads: DataFrame, wh: Warehouse, table: str = "weather_forecast",
                      allow_empty: bool = False) -> DataFrame:
    """Replace ``table`` with each city's newest payload, flattened.

    An empty result fails (:class:`clickledger.sinks.EmptyResultError`) and
    keeps the old table unless ``allow_empty``.
    """
    rows = incoming_forecasts(newest_payloads(payloads))
    return wh.publish(rows, table, allow_empty=allow_empty, ddl_columns=FORECAST_DDL)


def forecast_refresh(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None,
                     allow_empty: bool = False) -> DataFrame:
    """Forecast table rebuilt from each city's newest payload."""
    (payloads,) = tables(spark, base_dir, "forecast_payloads")
    wh = warehouse or Warehouse.fresh(spark, "forecast")
    out = refresh_forecasts(payloads, wh, allow_empty=allow_empty)
    return out.select(*FORECAST_COLUMNS[:-1], as_timestamp("created_date"))


FORECAST_REFRESH_SQL = """
WITH n AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY fetched_at DESC, payload_id DESC) AS r
  FROM forecast_payloads) WHERE r = 1),
e AS (SELECT city_id, timezone, fetched_at, unnest(daily) AS d, generate_subscripts(daily, 1) AS pos FROM n)
SELECT city_id, CAST(timezone(timezone, to_timestamp(d.dt)) AS DATE) AS date,
       d.temp.day AS temp, d.temp.min AS min_temp, d.temp.max AS max_temp, fetched_at AS created_date
FROM e WHERE pos > 1
"""


def forecast_order(source_rank: Column) -> list[Column]:
    """Greatest created_date, then the source rank, then temps with NULL first."""
    order = desc_key(F.col("created_date"), "c", nulls_first=False) + [source_rank.alias("src")]
    for c in ("temp", "min_temp", "max_temp"):
        order += desc_key(F.col(c), c, nulls_first=True)
    return order


def latest_forecasts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep the latest forecast per (city_id, date) over stored and incoming rows."""
    candidates = stored.select(*FORECAST_COLUMNS, F.lit(0).alias("__src")).unionByName(
        incoming.select(*FORECAST_COLUMNS, F.lit(1).alias("__src"))
    )
    return keep_latest(candidates, ["city_id", "date"], forecast_order(F.col("__src"))).drop("__src")


def merge_forecasts(incoming: DataFrame, wh: Warehouse, table: str = "weather_forecast",
                    allow_empty: bool = True) -> DataFrame:
    """Merge stamped forecast rows into ``table``, keeping the latest per key.

    1. copy the current target into a uniquely named staging table,
    2. append the incoming rows, stamped as incoming, to that copy,
    3. reduce the copy to the latest row per (city_id, date),
    4. publish the result through a second staging table and swap it in.

    Repeated stored rows collapse to one; dates no payload covers keep their
    stored row; rerunning with the same rows changes nothing. The forecast
    table holds one row per city and date, so the extra copy is small.
    """
    copy = wh.stage(wh.current(table).select(*FORECAST_COLUMNS, F.lit(0).alias("__src")), table)
    try:
        wh.insert(incoming.select(*FORECAST_COLUMNS, F.lit(1).alias("__src")), copy)
        merged = keep_latest(wh.read(copy), ["city_id", "date"], forecast_order(F.col("__src"))).drop("__src")
        return wh.publish(merged, table, allow_empty=allow_empty, ddl_columns=FORECAST_DDL)
    finally:
        wh.drop(copy)


FORECAST_INCREMENTAL_SQL = """
WITH e AS (
  SELECT city_id, timezone, fetched_at, unnest(daily) AS d, generate_subscripts(daily, 1) AS pos
  FROM forecast_payloads),
inc AS (
  SELECT city_id,
         CAST(timezone(timezone, to_timestamp(d.dt)) AS DATE) AS date,
         d.temp.day AS temp, d.temp.min AS min_temp, d.temp.max AS max_temp, fetched_at AS created_date, 1 AS src
  FROM e WHERE pos > 1),
c AS (SELECT city_id, date, temp, min_temp, max_temp, created_date, 0 AS src FROM weather_forecast
      UNION ALL SELECT * FROM inc)
SELECT city_id, date, temp, min_temp, max_temp, created_date FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id, date ORDER BY created_date DESC, src DESC,
         temp DESC NULLS FIRST, min_temp DESC NULLS FIRST, max_temp DESC NULLS FIRST) AS n FROM c)
WHERE n = 1
"""


def forecast_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each city's forecast for a date changed across fetches.

    Repeated payload rows count once; when one payload gives a date twice its
    later element is used.
    """
    (payloads,) = tables(spark, base_dir, "forecast_payloads")
    # Rows equal in payload_id are copies, so one row per payload_id suffices.
    unique = keep_latest(payloads, ["payload_id"], [F.col("fetched_at").alias("f")])
    days = flatten_days(unique)
    per_payload = keep_latest(days, ["payload_id", "city_id", "date"], [F.col("pos").alias("p")])
    key = [F.col("fetched_at").alias("f"), F.col("payload_id").alias("p")]
    return per_payload.groupBy("city_id", "date").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.min(F.struct(*key, F.col("temp").alias("t")))["t"].alias("first_temp"),
        F.max(F.struct(*key, F.col("temp").alias("t")))["t"].alias("last_temp"),
        (F.max("temp") - F.min("temp")).alias("temp_spread"),
    )


FORECAST_REVISIONS_SQL = """
WITH u AS (SELECT DISTINCT ON (payload_id) * FROM forecast_payloads),
e AS (SELECT payload_id, city_id, timezone, fetched_at, unnest(daily) AS d, generate_subscripts(daily, 1) AS pos FROM u),
f AS (SELECT payload_id, city_id, fetched_at, pos,
             CAST(timezone(timezone, to_timestamp(d.dt)) AS DATE) AS date,
             d.temp.day AS temp FROM e WHERE pos > 1),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payload_id, city_id, date ORDER BY pos DESC) AS n FROM f)
      WHERE n = 1)
SELECT city_id, date, count(*) AS forecasts,
       arg_min_null(temp, (fetched_at, payload_id)) AS first_temp,
       arg_max_null(temp, (fetched_at, payload_id)) AS last_temp,
       max(temp) - min(temp) AS temp_spread
FROM p GROUP BY 1, 2
"""


def forecast_payload_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of missing or short day lists and of bad elements, per check."""
    (payloads,) = tables(spark, base_dir, "forecast_payloads")
    unique = keep_latest(payloads.select("payload_id", "daily"), ["payload_id"], [F.lit(0).alias("z")])
    lists = unique.agg(
        F.count(F.when(F.col("daily").isNull(), 1)).alias("daily_null"),
        F.count(F.when(F.size("daily") == 0, 1)).alias("daily_empty"),
        F.count(F.when(F.size("daily") == 1, 1)).alias("daily_single"),
    )
    e = unique.select(F.explode("daily").alias("d"))
    temp = F.col("d.temp")
    elements = e.agg(
        F.count(F.when(F.col("d").isNotNull() & temp.isNull(), 1)).alias("element_temp_null"),
        F.count(
            F.when(temp.isNotNull() & (temp["day"].isNull() | temp["min"].isNull() | temp["max"].isNull()), 1)
        ).alias("element_field_null"),
        F.count(F.when(temp["min"] > temp["max"], 1)).alias("element_min_above_max"),
    )

    def stack(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(
            F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("found"))
                                for n in names])).alias("c")
        ).select("c.check_name", "c.found")

    return stack(lists, ["daily_null", "daily_empty", "daily_single"]).unionByName(
        stack(elements, ["element_temp_null", "element_field_null", "element_min_above_max"])
    )


FORECAST_PAYLOAD_VALIDATION_SQL = """
WITH u AS (SELECT DISTINCT ON (payload_id) payload_id, daily FROM forecast_payloads),
e AS (SELECT unnest(daily) AS d FROM u WHERE daily IS NOT NULL)
SELECT 'daily_null' AS check_name, count(*) FILTER (WHERE daily IS NULL) AS found FROM u
UNION ALL SELECT 'daily_empty', count(*) FILTER (WHERE len(daily) = 0) FROM u
UNION ALL SELECT 'daily_single', count(*) FILTER (WHERE len(daily) = 1) FROM u
UNION ALL SELECT 'element_temp_null', count(*) FILTER (WHERE d IS NOT NULL AND d.temp IS NULL) FROM e
UNION ALL SELECT 'element_field_null', count(*) FILTER (WHERE d.temp IS NOT NULL
    AND (d.temp.day IS NULL OR d.temp.min IS NULL OR d.temp.max IS NULL)) FROM e
UNION ALL SELECT 'element_min_above_max', count(*) FILTER (WHERE d.temp.min > d.temp.max) FROM e
"""


def forecast_errors(payloads: DataFrame) -> DataFrame:
    """How far temperature forecasts lay from the reading of their day, per city and days ahead.

    A payload's first element is the reading of its day, all later ones are forecasts. A day
    read more than once takes the newest reading.
    """
    days = flatten_days(payloads.dropDuplicates(["payload_id"]), skip_first=False)
    starts = payloads.select("payload_id", epoch_local_date(F.get("daily", F.lit(0))["dt"], "timezone").alias("fetch_date")).distinct()
    days = days.where("date IS NOT NULL AND temp IS NOT NULL")
    readings = keep_latest(
        days.where("pos = 0").select("city_id", "date", "fetched_at", "payload_id", F.col("temp").alias("reading")),
        ["city_id", "date"], [F.col("fetched_at").alias("f"), F.col("payload_id").alias("p")],
    ).select("city_id", "date", "reading")
    compared = days.where("pos > 0").join(starts, "payload_id").join(readings, ["city_id", "date"])
    ahead = F.date_diff("date", "fetch_date").alias("days_ahead")
    return compared.where("fetch_date IS NOT NULL").groupBy("city_id", ahead).agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.count_if(F.col("temp") > F.col("reading")).alias("too_warm"),
        F.avg(F.abs(F.col("temp") - F.col("reading"))).alias("mean_abs_error"),
    )


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of every city's temperature forecasts by number of days ahead."""
    return forecast_errors(*tables(spark, base_dir, "forecast_payloads"))


FORECAST_ACCURACY_SQL = """
WITH p AS (SELECT * FROM forecast_payloads QUALIFY row_number() OVER (PARTITION BY payload_id) = 1),
e AS (SELECT *, unnest(daily) AS d, generate_subscripts(daily, 1) AS pos FROM p),
t AS (SELECT city_id, payload_id, fetched_at, pos, d.temp.day AS temp,
             CAST(timezone(timezone, to_timestamp(d.dt)) AS DATE) AS date,
             CAST(timezone(timezone, to_timestamp(daily[1].dt)) AS DATE) AS start FROM e),
r AS (SELECT * FROM t WHERE pos = 1 AND date IS NOT NULL AND temp IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY city_id, date ORDER BY fetched_at DESC, payload_id DESC) = 1)
SELECT t.city_id, CAST(t.date - t.start AS INTEGER) AS days_ahead, count(*) AS forecasts,
       count(*) FILTER (WHERE t.temp > r.temp) AS too_warm, avg(abs(t.temp - r.temp)) AS mean_abs_error
FROM t JOIN r ON t.city_id = r.city_id AND t.date = r.date
WHERE t.pos > 1 AND t.temp IS NOT NULL AND t.start IS NOT NULL GROUP BY 1, 2
"""


def session_weather_of(starts: DataFrame, payloads: DataFrame) -> DataFrame:
    """The forecast for each session's day that was known when the session started.

    ``starts`` holds sessionid and ts. Of the payloads fetched by then, the last one that covers
    the day counts, ties to the greater payload_id; its missing temperatures stay NULL.
    """
    known = flatten_days(payloads).select(
        F.col("date").alias("day"), F.col("fetched_at").alias("ts"), "payload_id", "pos", "temp", "min_temp", "max_temp"
    )
    asked = starts.withColumn("day", F.to_date("ts"))
    joined = as_of_join(asked, known, ["day"], "ts", ["payload_id", "pos"])
    return joined.select(
        "sessionid", "ts", F.col("known.ts").alias("known_at"), "known.temp", "known.min_temp", "known.max_temp"
    )


def session_weather(spark: SparkSession, base_dir: str, city_id: int = 1) -> DataFrame:
    """Every session start with the city's forecast for its day, as known at that time."""
    starts, payloads = tables(spark, base_dir, "session_timestamp", "forecast_payloads")
    rows = session_weather_of(starts, payloads.where(F.col("city_id") == city_id))
    return rows.withColumns({"ts": F.col("ts").cast("timestamp"), "known_at": F.col("known_at").cast("timestamp")})


SESSION_WEATHER_SQL = """
WITH e AS (
  SELECT payload_id, timezone, fetched_at, unnest(daily) AS d, generate_subscripts(daily, 1) AS pos
  FROM forecast_payloads WHERE city_id = 1),
f AS (
  SELECT fetched_at AS known_at, CAST(timezone(timezone, to_timestamp(d.dt)) AS DATE) AS date, payload_id, pos, d.temp AS t
  FROM e WHERE pos > 1),
s AS (SELECT row_number() OVER () AS n, sessionid, ts FROM session_timestamp)
SELECT sessionid, ts, known_at, t.day AS temp, t.min AS min_temp, t.max AS max_temp FROM (
  SELECT s.*, f.*, row_number() OVER (PARTITION BY n ORDER BY known_at DESC NULLS LAST, payload_id DESC, pos DESC) AS best
  FROM s LEFT JOIN f ON f.date = CAST(s.ts AS DATE) AND f.known_at <= s.ts)
WHERE best = 1
"""
