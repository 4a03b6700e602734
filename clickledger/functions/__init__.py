"""Column-level helpers: dates, NPS arithmetic and NULL-aware ordering."""

from clickledger.functions.arith import int_div_or_null
from clickledger.functions.dates import (
    epoch_local_date,
    hour_of,
    month_prefix,
    month_text,
    weekday_sunday0,
)
from clickledger.functions.ordering import asc_key, desc_key

__all__ = [
    "asc_key",
    "desc_key",
    "epoch_local_date",
    "hour_of",
    "int_div_or_null",
    "month_prefix",
    "month_text",
    "weekday_sunday0",
]
