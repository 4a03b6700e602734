"""Partition-wise merges: no lost rows beside other streams, after a stop, or across a rename."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickledger.sinks import Warehouse
from clickledger.sinks.warehouse import merge_touched_buckets, replace_partitions_of


@pytest.fixture()
def target(spark):
    wh = Warehouse.fresh(spark, "parts")
    rows = spark.range(60).withColumn("part", F.when(F.col("id") % 5 > 0, (F.col("id") % 5).cast("string")))
    wh.write(rows, "t", partition_by=["part"])
    return wh


def ids(wh: Warehouse) -> list[tuple]:
    return sorted((r.id, r.part or "") for r in wh.read("t").collect())


def test_only_partitions_with_rows_are_replaced(spark, target):
    before = ids(target)
    changed = target.read("t").where("part = '1' OR part IS NULL").withColumn("id", F.col("id") + 1000)
    # Another stream of the session may leave the overwrite mode at any value.
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    for _ in range(3):
        replace_partitions_of(target, changed.where("id < 2000"), "t")
        changed = target.read("t").where("part = '1' OR part IS NULL")
    replace_partitions_of(target, spark.createDataFrame([(7000, "it's new")], "id long, part string"), "t")
    want = sorted([*((i + 1000, p) if p in ("1", "") else (i, p) for i, p in before), (7000, "it's new")])
    assert ids(target) == want
    target.rename("t", "t__backup_1")
    target.current("t")
    assert ids(target) == want


def test_a_merge_that_stopped_between_two_partitions_can_be_repeated(spark, monkeypatch):
    wh = Warehouse.fresh(spark, "parts")
    wh.write(spark.range(40).withColumn("n", F.lit(0)), "t")
    incoming = spark.range(20, 60).withColumn("n", F.lit(1))

    def resolve(current, new):
        return current.unionByName(new).groupBy("id").agg(F.max("n").alias("n"))

    switched = []

    def stop(table, spec, path):
        switched.append(spec)
        if len(switched) == 2:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(wh, "forget_version", stop)
        with pytest.raises(RuntimeError):
            merge_touched_buckets(wh, "t", incoming, "id", 6, resolve)
    assert set(range(40)) <= {r.id for r in wh.read("t").collect()}
    merge_touched_buckets(wh, "t", incoming, "id", 6, resolve)
    assert sorted((r.id, r.n) for r in wh.read("t").collect()) == [(i, int(i >= 20)) for i in range(60)]
