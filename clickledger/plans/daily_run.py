"""One day's warehouse loads, and then the summaries that read what was loaded.

Every step replaces its table in one swap, so a step that is refused or fails leaves the old
table as it was. Finished steps are noted in the warehouse until the day is done: a run that
stopped goes on where it was, while a run for a day that is done does all of it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame

from clickledger.plans.common import day_range
from clickledger.plans.forecast import incoming_forecasts, merge_forecasts
from clickledger.plans.name_gender import load_name_gender
from clickledger.plans.nps import nps_summary_of
from clickledger.plans.replication import replicate_day
from clickledger.plans.sessions import channel_summary_of
from clickledger.session import new_workspace
from clickledger.sinks import EmptyResultError, Warehouse

#: The table that each summary reads; if its load fails, the summary is left out.
READS = {"nps_summary": "nps"}


class FailedStepsError(RuntimeError):
    """Raised after a run in which steps failed, once all others are done."""


def run_day(sources: dict[str, DataFrame], wh: Warehouse, run_date: str) -> DataFrame:
    """Load ``run_date`` from ``sources`` (by table name) and publish its summaries.

    Returns a row per table: table_name, status (`published`, or `refused` where the new content
    had no row), and row_count, the rows that the table holds now.
    """
    day = dt.date.fromisoformat(run_date)
    payloads = sources["forecast_payloads"].where(day_range("fetched_at", run_date))
    steps: dict[str, Callable[[], DataFrame]] = {
        "nps": lambda: replicate_day(
            sources["nps"], wh, "nps", run_date, f"{new_workspace(wh.spark, 'stage')}/nps/{run_date}", allow_empty=False
        ),
        "weather_forecast": lambda: merge_forecasts(incoming_forecasts(payloads), wh, allow_empty=False),
        "name_gender": lambda: load_name_gender(sources["name_gender_lines"], wh),
        "channel_summary": lambda: wh.publish(
            channel_summary_of(sources["user_session_channel"], sources["session_timestamp"]), "channel_summary"
        ),
        "nps_summary": lambda: wh.publish(nps_summary_of(wh.current("nps"), run_date), "nps_summary"),
    }
    notes = f"finished_steps_{day:%Y%m%d}"
    if not wh.exists(notes):
        wh.create_table(notes, "table_name STRING, status STRING")
    # At most one row per step.
    status = {row.table_name: row.status for row in wh.read(notes).collect()}
    failed: dict[str, Exception] = {}
    for table, load in steps.items():
        if table in status or READS.get(table) in failed:
            continue
        try:
            load()
            status[table] = "published"
        except EmptyResultError:
            status[table] = "refused"
        except Exception as error:
            failed[table] = error
            continue
        wh.insert(wh.spark.createDataFrame([(table, status[table])], "table_name string, status string"), notes)
    if failed:
        raise FailedStepsError(f"{run_date}: failed to load {', '.join(failed)}") from next(iter(failed.values()))
    report = [(table, status[table], wh.current(table).count() if wh.exists(table) else 0) for table in steps]
    wh.drop(notes)
    return wh.spark.createDataFrame(report, "table_name string, status string, row_count bigint")
