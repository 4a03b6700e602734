"""Net Promoter Score summaries and survey-response maintenance.

A response counts once per period however often it was exported or edited:
the period's responses are first reduced to one row per id (did it ever score
as a promoter, as a detractor), then counted. That avoids the row expansion of
several ``COUNT(DISTINCT ..)`` in one aggregate and stays a map-side combine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions import month_text, nps_score
from clickledger.functions.nps import DETRACTOR_MAX_SCORE, PROMOTER_MIN_SCORE
from clickledger.functions.ordering import desc_key
from clickledger.operators import keep_latest, number_rows
from clickledger.plans.common import as_timestamp, day_range, tables
from clickledger.sinks import Warehouse


def nps_by_of(nps: DataFrame, period: Column, name: str) -> DataFrame:
    """total, promoter, detractor and nps per ``period`` (distinct ids)."""
    per_id = nps.groupBy(period.alias(name), "id").agg(
        F.max((F.col("score") >= PROMOTER_MIN_SCORE).cast("int")).alias("promo"),
        F.max((F.col("score") <= DETRACTOR_MAX_SCORE).cast("int")).alias("detr"),
    )
    counts = per_id.groupBy(name).agg(
        F.count("id").alias("total"),
        F.count(F.when(F.col("promo") == 1, F.col("id"))).alias("promoter"),
        F.count(F.when(F.col("detr") == 1, F.col("id"))).alias("detractor"),
    )
    return counts.withColumn("nps", nps_score(F.col("promoter"), F.col("detractor"), F.col("total")))


def daily_nps_of(nps: DataFrame) -> DataFrame:
    return nps_by_of(nps, F.to_date("created_at"), "ymd")


def daily_nps(spark: SparkSession, base_dir: str) -> DataFrame:
    """NPS for every calendar day that has responses."""
    (nps,) = tables(spark, base_dir, "nps")
    return daily_nps_of(nps)


DAILY_NPS_SQL = """
WITH d AS (
  SELECT CAST(created_at AS DATE) AS ymd, count(DISTINCT id) AS total,
         count(DISTINCT CASE WHEN score >= 9 THEN id END) AS promoter,
         count(DISTINCT CASE WHEN score <= 6 THEN id END) AS detractor
  FROM nps GROUP BY 1)
SELECT ymd, total, promoter, detractor,
       CAST(CASE WHEN promoter >= detractor
                 THEN floor(((promoter - detractor) * 200 + total) / (2 * total))
                 ELSE -floor(((detractor - promoter) * 200 + total) / (2 * total)) END AS BIGINT) AS nps
FROM d
"""


def nps_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """NPS for every ``yyyy-MM`` month that has responses."""
    (nps,) = tables(spark, base_dir, "nps")
    return nps_by_of(nps, month_text("created_at"), "month")


NPS_MONTHLY_SQL = """
WITH d AS (
  SELECT strftime(created_at, '%Y-%m') AS month, count(DISTINCT id) AS total,
         count(DISTINCT CASE WHEN score >= 9 THEN id END) AS promoter,
         count(DISTINCT CASE WHEN score <= 6 THEN id END) AS detractor
  FROM nps GROUP BY 1)
SELECT month, total, promoter, detractor,
       CAST(CASE WHEN promoter >= detractor
                 THEN floor(((promoter - detractor) * 200 + total) / (2 * total))
                 ELSE -floor(((detractor - promoter) * 200 + total) / (2 * total)) END AS BIGINT) AS nps
FROM d
"""


def nps_summary_of(nps: DataFrame, run_date: str) -> DataFrame:
    """One day's summary; the date test is a range so it reaches the scan."""
    return daily_nps_of(nps.where(day_range("created_at", run_date)))


def nps_summary_publish(
    spark: SparkSession,
    base_dir: str,
    run_date: str = "2024-01-15",
    warehouse: Warehouse | None = None,
    table: str = "nps_summary",
) -> DataFrame:
    """Publish one day's NPS as the summary table; a day with no responses fails.

    The summary is written to a staging table, refused if empty
    (:class:`clickledger.sinks.EmptyResultError`), then swapped in.
    """
    (nps,) = tables(spark, base_dir, "nps")
    wh = warehouse or Warehouse.fresh(spark, "summary")
    return wh.publish(nps_summary_of(nps, run_date), table)


NPS_SUMMARY_PUBLISH_SQL = DAILY_NPS_SQL.replace(
    "FROM nps GROUP BY 1", "FROM nps WHERE CAST(created_at AS DATE) = DATE '2024-01-15' GROUP BY 1"
)


def _days(first_day: str, last_day: str) -> list[dt.date]:
    start, end = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


class DayLog:
    """A warehouse table recording which days of a day-by-day job are finished."""

    def __init__(self, wh: Warehouse, table: str):
        self.wh, self.table = wh, table
        if not wh.exists(table):
            wh.create_table(table, "day DATE")

    def record(self, days: list[dt.date]) -> None:
        self.wh.insert(self.wh.spark.createDataFrame([(day,) for day in days], "day date"), self.table)

    def pending(self, first_day: str, last_day: str, again: bool = False) -> list[dt.date]:
        """Days of the range that are not recorded as finished; all of them with ``again``.

        The recorded days that reach the driver are bounded by the range.
        """
        days = _days(first_day, last_day)
        if again:
            return days
        in_range = F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
        finished = {r.day for r in self.wh.read(self.table).where(in_range).distinct().collect()}
        return [d for d in days if d not in finished]


def run_by_days(days: list[dt.date], chunk_days: int, apply, log: DayLog, stop_after: int | None = None) -> None:
    """Apply ``apply(first, last)`` to consecutive chunks of ``days`` and log each.

    Days are independent or applied in order, so a chunk is equivalent to its
    days one by one; ``chunk_days`` trades job count against job size.
    ``stop_after`` ends early after that many chunks (to model a stopped run).
    """
    chunks: list[list[dt.date]] = []
    for day in days:
        # A chunk has no gaps, so that no day outside ``days`` is applied or logged.
        if chunks and len(chunks[-1]) < chunk_days and day - chunks[-1][-1] == dt.timedelta(days=1):
            chunks[-1].append(day)
        else:
            chunks.append([day])
    for chunk in chunks[:stop_after]:
        apply(chunk[0], chunk[-1])
        log.record(chunk)


def nps_summary_history_of(
    nps: DataFrame,
    wh: Warehouse,
    first_day: str,
    last_day: str,
    table: str = "nps_summary_history",
    chunk_days: int = 366,
    stop_after: int | None = None,
    again: bool = False,
) -> DataFrame:
    """Build the day-by-day NPS history for the days that are not finished yet.

    Each chunk's days replace any earlier rows for the same days; days without
    responses add nothing. With ``again`` finished days are computed anew, which
    brings in responses that arrived after their day was done.
    """
    log = DayLog(wh, f"{table}__days")
    if not wh.exists(table):
        wh.create_table(table, "ymd DATE, total BIGINT, promoter BIGINT, detractor BIGINT, nps BIGINT")

    def apply(first: dt.date, last: dt.date) -> None:
        lo = F.lit(first.isoformat()).cast("date")
        hi = F.lit(last.isoformat()).cast("date")
        start = lo.cast("timestamp_ntz")
        end = F.timestamp_add("DAY", F.lit(1), hi.cast("timestamp_ntz"))
        fresh = daily_nps_of(nps.where((F.col("created_at") >= start) & (F.col("created_at") < end)))
        kept = wh.current(table).where(~F.col("ymd").between(lo, hi))
        wh.publish(kept.unionByName(fresh), table, allow_empty=True)

    run_by_days(log.pending(first_day, last_day, again), chunk_days, apply, log, stop_after)
    return wh.read(table)


def nps_summary_history(
    spark: SparkSession,
    base_dir: str,
    first_day: str = "2022-01-01",
    last_day: str = "2024-12-31",
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Daily NPS history for every day of the range, built day by day, restartable."""
    (nps,) = tables(spark, base_dir, "nps")
    wh = warehouse or Warehouse.fresh(spark, "history")
    return nps_summary_history_of(nps, wh, first_day, last_day)


NPS_SUMMARY_HISTORY_SQL = DAILY_NPS_SQL.replace(
    "FROM nps GROUP BY 1",
    "FROM nps WHERE CAST(created_at AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2024-12-31' GROUP BY 1",
)


def latest_response_order(source_rank: Column | None = None) -> list[Column]:
    """Order of survey-response versions: newest created_at, then a source rank,
    then the greater score with NULL first."""
    order = desc_key(F.col("created_at"), "ca", nulls_first=False)
    if source_rank is not None:
        order.append(source_rank.alias("src"))
    return order + desc_key(F.col("score"), "sc", nulls_first=True)


def dedup_latest_of(nps: DataFrame) -> DataFrame:
    return keep_latest(nps, ["id"], latest_response_order())


def dedup_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version of every response: greatest created_at per id."""
    (nps,) = tables(spark, base_dir, "nps")
    return dedup_latest_of(nps).select("id", as_timestamp("created_at"), "score")


DEDUP_LATEST_SQL = """
SELECT id, created_at, score FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, score DESC NULLS FIRST) AS n
  FROM nps) WHERE n = 1
"""


def _validation_of(df: DataFrame, name: str) -> DataFrame:
    """All checks of one table from a single count of its distinct rows."""
    versions = df.groupBy("id", "created_at", "score").agg(F.count(F.lit(1)).alias("n"))
    score, copies = F.col("score"), F.col("n")
    per_id = versions.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum(copies - 1).alias("repeats"),
        F.sum(F.when(score.isNull(), copies).otherwise(0)).alias("missing"),
        F.sum(F.when((score < 0) | (score > 10), copies).otherwise(0)).alias("outside"),
    )
    found = {
        "score_null": F.sum("missing"),
        "score_out_of_range": F.sum("outside"),
        "repeated_rows": F.sum("repeats"),
        "ids_with_versions": F.count_if(F.col("versions") > 1),
    }
    checks = per_id.agg(*[F.coalesce(count, F.lit(0)).alias(check) for check, count in found.items()])
    return checks.unpivot([], list(found), "check_name", "found").select(
        F.lit(name).alias("table_name"), "check_name", "found"
    )


def nps_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and out-of-range scores, repeated rows and multi-version ids."""
    nps, loaded = tables(spark, base_dir, "nps", "nps_loaded")
    return _validation_of(nps, "nps").unionByName(_validation_of(loaded, "nps_loaded"))


NPS_VALIDATION_SQL = " UNION ALL ".join(
    f"""
SELECT '{t}' AS table_name, 'score_null' AS check_name, count(*) FILTER (WHERE score IS NULL) AS found FROM {t}
UNION ALL SELECT '{t}', 'score_out_of_range', count(*) FILTER (WHERE score < 0 OR score > 10) FROM {t}
UNION ALL SELECT '{t}', 'repeated_rows', (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))
UNION ALL SELECT '{t}', 'ids_with_versions', (SELECT count(*) FROM (
    SELECT id FROM (SELECT DISTINCT id, created_at, score FROM {t}) GROUP BY id HAVING count(*) > 1))
"""
    for t in ("nps", "nps_loaded")
)


def copy_differences(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Responses whose current version differs between a source and its copy.

    Both tables are reduced to their current version per id in one aggregate, so the
    comparison needs a single shuffle and no join.
    """
    version = F.struct("created_at", F.col("score").isNull().alias("unknown"), "score")
    rows = source.select("id", version.alias("source")).unionByName(
        copy.select("id", version.alias("copy")), allowMissingColumns=True
    )
    both = rows.groupBy("id").agg(F.max("source").alias("source"), F.max("copy").alias("copy"))
    status = (
        F.when(F.col("copy").isNull(), "missing")
        .when(F.col("source").isNull(), "extra")
        .when(F.col("source.created_at") > F.col("copy.created_at"), "outdated")
        .when(F.col("source.created_at") < F.col("copy.created_at"), "ahead")
        .when(~F.col("source.score").eqNullSafe(F.col("copy.score")), "score_differs")
    )
    return both.withColumn("status", status).where("status IS NOT NULL").select(
        "id", "status",
        F.col("source.created_at").alias("source_created_at"), F.col("source.score").alias("source_score"),
        F.col("copy.created_at").alias("copy_created_at"), F.col("copy.score").alias("copy_score"),
    )


def nps_copy_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey responses that are missing, outdated or unknown in the warehouse copy."""
    found = copy_differences(*tables(spark, base_dir, "nps", "nps_loaded"))
    times = {c: as_timestamp(c) for c in ("source_created_at", "copy_created_at")}
    return found.select(*[times.get(c, c) for c in found.columns])


NPS_COPY_AUDIT_SQL = """
WITH s AS (SELECT * FROM nps QUALIFY row_number() OVER (
  PARTITION BY id ORDER BY created_at DESC, score DESC NULLS FIRST) = 1),
c AS (SELECT * FROM nps_loaded QUALIFY row_number() OVER (
  PARTITION BY id ORDER BY created_at DESC, score DESC NULLS FIRST) = 1)
SELECT coalesce(s.id, c.id) AS id,
       CASE WHEN c.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra'
            WHEN s.created_at > c.created_at THEN 'outdated' WHEN s.created_at < c.created_at THEN 'ahead'
            ELSE 'score_differs' END AS status,
       s.created_at AS source_created_at, s.score AS source_score,
       c.created_at AS copy_created_at, c.score AS copy_score
FROM s FULL JOIN c ON s.id = c.id
WHERE s.id IS NULL OR c.id IS NULL OR s.created_at <> c.created_at OR s.score IS DISTINCT FROM c.score
"""


def version_history(nps: DataFrame) -> DataFrame:
    """Every version of each response with its period of validity.

    A version ends where the one numbered next begins. They are matched by id and number,
    so that a response with very many versions is spread over all tasks.
    """
    newest = F.max(F.struct(F.col("score").isNull().alias("unknown"), "score")).alias("at")
    versions = nps.groupBy("id", "created_at").agg(newest).select(
        "id", F.col("at.score").alias("score"), F.col("created_at").alias("valid_from")
    )
    numbered = number_rows(versions, ["id"], [F.col("valid_from").asc()], "version")
    following = numbered.select("id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return numbered.join(following, ["id", "version"], "left").select(
        "id", "version", "score", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def nps_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """All versions of all survey responses, to look up the score known at any past time."""
    history = version_history(*tables(spark, base_dir, "nps"))
    return history.select(
        "id", "version", "score", as_timestamp("valid_from"), as_timestamp("valid_to"), "is_current"
    )


NPS_VERSION_HISTORY_SQL = """
WITH v AS (SELECT * FROM nps QUALIFY row_number() OVER (
  PARTITION BY id, created_at ORDER BY score DESC NULLS FIRST) = 1)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, score, created_at AS valid_from,
       lead(created_at) OVER w AS valid_to, lead(created_at) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY id ORDER BY created_at)
"""
