"""Keep one row per key: the greatest by an ordering (keep-latest dedup).

A window ``row_number() ... = 1`` would sort every key's rows in one task, so a
key holding a large share of the table would stall a single executor. Picking
the greatest row is an associative ``max`` over a struct whose leading fields
are the ordering, so Spark aggregates partially on the map side: each key ships
at most one row per input partition, however hot it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PICK = "__pick"


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Per ``keys``, keep the row whose ``order`` struct is the greatest.

    ``order`` is a list of aliased columns compared left to right (use the
    helpers in :mod:`clickledger.functions.ordering` to place NULLs). The
    columns of ``df`` follow as a final tie-break, so the choice is
    deterministic even among rows tied on ``order``. NULL keys form one group.
    Output keeps ``df``'s columns and order.
    """
    if not keys:
        raise ValueError("keep_latest needs at least one key column")
    value_cols = [c for c in df.columns]
    payload = [
        F.col(c).isNull().alias(f"__tie_null_{i}") for i, c in enumerate(value_cols)
    ]
    payload += [F.col(c).alias(f"__tie_{i}") for i, c in enumerate(value_cols)]
    picked = df.groupBy(*[F.col(k) for k in keys]).agg(
        F.max(F.struct(*order, *payload)).alias(_PICK)
    )
    return picked.select(
        *[F.col(f"{_PICK}.__tie_{i}").alias(c) for i, c in enumerate(value_cols)]
    )
