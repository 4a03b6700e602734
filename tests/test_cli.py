"""The command-line runner resolves a query and writes its result."""

from __future__ import annotations

import os
import tempfile

import pytest

from clickledger.__main__ import resolve
from clickledger.plans import sessions


def test_resolve_names():
    assert resolve("sessions.peak_hour") is sessions.peak_hour
    with pytest.raises(SystemExit):
        resolve("sessions.no_such_query")


def test_runs_and_writes(spark, sf_dir):
    from clickledger.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "peak")
    main(["sessions.peak_hour", sf_dir, out])
    assert spark.read.parquet(out).count() == 1
