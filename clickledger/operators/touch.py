"""First and last value per group, by an explicit ordering.

Written as ``min``/``max`` over a struct instead of ``first_value``/``last_value``
windows: the aggregate is combined partially before the shuffle, so a group
with millions of rows (an automated account) costs one small struct per input
partition rather than one giant sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_last_by(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    value: str,
    first_name: str,
    last_name: str,
) -> DataFrame:
    """One row per ``group`` with ``value`` of its first and last row.

    ``order`` lists aliased key columns compared left to right; they must make
    the order total for the answer to be unique (ties are broken by ``value``
    itself, NULL last).
    """
    key = F.struct(*order, F.col(value).isNull().alias("__v_null"), F.col(value).alias("__v"))
    return df.groupBy(*group).agg(
        F.min(key)["__v"].alias(first_name),
        F.max(key)["__v"].alias(last_name),
    )
