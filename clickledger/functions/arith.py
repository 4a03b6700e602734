"""Integer arithmetic with warehouse semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div_or_null(numerator: Column, denominator: Column) -> Column:
    """Integer division truncating toward zero; NULL when the divisor is 0 or NULL.

    Spark's ``/`` returns a double and raises on a zero divisor under ANSI
    mode. Here the zero divisor becomes NULL first, and the division stays in
    integers, so results above 2^53 are exact.
    """
    d = F.nullif(denominator.cast("long"), F.lit(0).cast("long"))
    return F.call_function("div", numerator.cast("long"), d)
