"""Sort keys that spell out where NULL goes.

Spark sorts NULL first ascending; warehouse SQL usually puts it last. To pick a
first or last row with an aggregate (``min``/``max`` of a struct) rather than a
window, each key is encoded as ``(is_null flag, value)`` so the NULL position is
explicit and the comparison is a plain struct comparison.
"""

from __future__ import annotations

from pyspark.sql import Column


def asc_key(c: Column, name: str, nulls_last: bool = True) -> list[Column]:
    """Fields for an ascending key; NULL last by default."""
    flag = c.isNull() if nulls_last else c.isNotNull()
    return [flag.alias(f"{name}_nullrank"), c.alias(name)]


def desc_key(c: Column, name: str, nulls_first: bool = True) -> list[Column]:
    """Fields whose *maximum* is the first row of a descending order.

    Used with ``max(struct(..))``: NULL first in descending order means a NULL
    value must compare greater than every value.
    """
    flag = c.isNull() if nulls_first else c.isNotNull()
    return [flag.alias(f"{name}_nullrank"), c.alias(name)]
