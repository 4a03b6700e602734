"""Day-by-day jobs, streamed merges, numbering and swaps when they are run again, late or out of order."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clickledger.functions.arith import int_div_or_null
from clickledger.operators import number_rows
from clickledger.plans import loads, nps
from clickledger.session import new_workspace
from clickledger.sinks import EmptyResultError, Warehouse
from clickledger.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows


def _responses(spark, *rows):
    return spark.createDataFrame([(i, dt.datetime.fromisoformat(t), s) for i, t, s in rows], SCHEMAS["nps"])


def test_history_takes_earlier_ranges_and_finished_days_again(spark):
    rows = _responses(spark, (1, "2024-06-02 10:00", 9), (2, "2024-07-02 10:00", 3))
    wh = Warehouse.fresh(spark, "reruns")
    nps.nps_summary_history_of(rows, wh, "2024-07-01", "2024-07-10")
    both = nps.nps_summary_history_of(rows, wh, "2024-06-01", "2024-07-10")
    assert both.count() == 2
    late = rows.union(_responses(spark, (3, "2024-07-02 11:00", 10)))
    again = nps.nps_summary_history_of(late, wh, "2024-07-02", "2024-07-02", again=True)
    assert {str(r.ymd): r.total for r in again.collect()} == {"2024-06-02": 1, "2024-07-02": 2}


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_numbering_holds_with_payload_large_ids_and_a_hot_group(spark, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse", "true")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        big = F.lit(2**60)
        group = F.when(F.col("id") % 3 == 0, big + 1).when(F.col("id") % 3 == 1, big + 2 + F.col("id") % 50)
        rows = spark.range(600_000).select(group.alias("g"), F.xxhash64("id").alias("t"), F.rand().alias("payload"))
        numbered = number_rows(rows, ["g"], [F.col("t").asc()], "seq", num_partitions=7)
        sums = numbered.groupBy("g").agg(
            F.count("*").alias("n"), F.countDistinct("seq").alias("d"), F.min("seq").alias("a"), F.max("seq").alias("z")
        ).collect()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
    assert len(sums) == 52 and {2**60 + 1, None} < {r.g for r in sums}
    assert all(r.n == r.d == r.z and r.a == 1 for r in sums)


def test_recovery_restores_the_newest_backup(spark):
    wh = Warehouse.fresh(spark, "reruns")
    for value in (1, 2):
        wh.publish(spark.createDataFrame([(value,)], "x int"), "t")
        # Leave the backup that a swap makes, as a crash would.
        wh.rename("t", f"t__backup_{value:020d}_{'ba'[value - 1]}")
    wh.recover("t")
    assert [r.x for r in wh.read("t").collect()] == [2]


def test_integer_division_is_exact_above_double_precision(spark):
    row = spark.range(1).select(int_div_or_null(F.lit(2**62 + 1), F.lit(1)), int_div_or_null(F.lit(-7), F.lit(2)),
                                int_div_or_null(F.lit(1), F.lit(0))).first()
    assert tuple(row) == (2**62 + 1, -3, None)


def test_any_table_is_replicated_by_a_composite_key(spark):
    schema = "a int, b string, v string, at int"
    wh = Warehouse.fresh(spark, "reruns")
    wh.write(spark.createDataFrame([(1, "x", "old", 1), (None, "x", "old", 1), (None, "x", "old", 1)], schema), "t")
    source = spark.createDataFrame([(1, "x", " new ", 2), (None, "x", "", None), (2, "y", None, 5)], schema)
    folder = f"{new_workspace(spark, 'stage')}/t"
    for _ in range(2):
        got = loads.replicate_table(source, wh, "t", source.columns, ["a", "b"], "at", folder)
        assert {tuple(r) for r in got.collect()} == {(1, "x", " new ", 2), (None, "x", "", None), (2, "y", None, 5)}
        assert got.count() == 3
    with pytest.raises(ValueError):
        loads.replicate_table(source, wh, "t", source.columns, ["nope"], "at", folder)


def test_published_query_refuses_an_empty_result(spark, sf_dir, duck):
    wh = Warehouse.fresh(spark, "reruns")
    assert_same_rows(loads.summary_from_query(spark, sf_dir, wh), duck, loads.SUMMARY_FROM_QUERY_SQL)
    with pytest.raises(EmptyResultError):
        loads.publish_query(wh, "SELECT 1 AS channels, 2 AS users WHERE false", "channels_per_user")
    assert wh.read("channels_per_user").count() > 0
