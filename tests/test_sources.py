"""Readers and table operations: landed files, JSON payloads, JDBC extracts, DDL."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from clickledger.sinks import Warehouse
from clickledger.sources.payloads import flatten_days, read_payload_json
from clickledger.sources.tables import read_table


def test_json_payloads_round_trip(spark, sf_dir):
    payloads = read_table(spark, sf_dir, "forecast_payloads")
    folder = os.path.join(tempfile.mkdtemp(prefix="json-"), "payloads")
    payloads.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(folder)
    back = read_payload_json(spark, folder)
    assert back.exceptAll(payloads).count() == 0 and payloads.exceptAll(back).count() == 0
    assert flatten_days(back).count() == flatten_days(payloads).count()


def test_clone_keeps_columns_and_defaults(spark):
    wh = Warehouse.fresh(spark, "ddl")
    wh.create_table("t", "id BIGINT, tag STRING DEFAULT 'staged', name VARCHAR(4)")
    wh.clone_empty("t", "t_copy")
    wh.insert(spark.createDataFrame([(1,)], "id long"), "t_copy", ["id"])
    assert [tuple(r) for r in wh.read("t_copy").collect()] == [(1, "staged", None)]
    wh.truncate("t_copy")
    assert wh.read("t_copy").count() == 0 and wh.read("t_copy").columns == ["id", "tag", "name"]
