"""Running maximum over all earlier rows of an ordered table.

A window with no ``partitionBy`` funnels the whole table into one task. Here
the order is cut into fixed-size blocks of positions: each block computes its
own running maximum in parallel, a table with one row per block carries the
maximum of every earlier block, and a broadcast join (one row per block, a
size set by ``block_rows``) combines the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(
    df: DataFrame,
    position: str,
    value: str,
    out: str,
    block_rows: int = 1 << 22,
) -> DataFrame:
    """Add ``out``: max of ``value`` over rows with a smaller ``position``.

    NULL values are ignored; ``out`` is NULL when no earlier row has a value.
    ``position`` must be unique (for example a row's index in stored order).
    """
    blk = "__block"
    with_block = df.withColumn(blk, F.floor(F.col(position) / F.lit(block_rows)).cast("long"))
    in_block = Window.partitionBy(blk).orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    local = with_block.withColumn("__local_max", F.max(value).over(in_block))
    # Taken from the windowed rows so both uses share one exchange of the input.
    block_max = local.groupBy(blk).agg(F.max(value).alias("__block_max"))
    # One row per block: a single ordered pass over it is cheap.
    before = Window.orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select(blk, F.max("__block_max").over(before).alias("__prefix_max"))
    return (
        local.join(prefix, blk, "left")
        .withColumn(out, F.greatest(F.col("__local_max"), F.col("__prefix_max")))
        .drop(blk, "__local_max", "__prefix_max")
    )
