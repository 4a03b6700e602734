"""Reusable DataFrame operators built from Spark's own aggregates and joins."""

from clickledger.operators.asof import as_of_join
from clickledger.operators.components import connected_components
from clickledger.operators.latest import keep_latest
from clickledger.operators.touch import first_last_by
from clickledger.operators.sequence import number_rows
from clickledger.operators.prefix import running_max_before

__all__ = ["as_of_join", "connected_components", "first_last_by", "keep_latest", "number_rows", "running_max_before"]
