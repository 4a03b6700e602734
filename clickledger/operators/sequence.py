"""Number rows 1..n within groups, in a given order, without a hot-group task.

``row_number().over(Window.partitionBy(group).orderBy(..))`` sends every row
of a group to one task. When one group holds a third of a 100 TB table that
task never finishes. This operator spreads the work instead:

1. Range-partition the rows on ``(group, order)``, so a hot group is cut into
   contiguous slices, and write them down with their slice number. Range
   boundaries are sampled; reading them back keeps them the same for all steps.
2. Number the rows within each (slice, group).
3. Count the rows of each (slice, group). A running total over a group's slices
   gives the number of rows before each slice, which is added.

Everything runs on JVM expressions. Only the first group of a slice can have rows
in earlier slices, so the added offsets are at most one per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.session import checkpoint_root

_SLICE = "__slice"


def _null_safe_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond


def number_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    seq_col: str = "seq",
    num_partitions: int | None = None,
    kind: str = "int",
) -> DataFrame:
    """Add ``seq_col``: 1-based position of each row within its group.

    ``group`` columns are compared null-safely (NULL is one group). ``order``
    is a list of sort expressions (e.g. ``F.col('ts').asc_nulls_last()``) that
    decides the position; rows equal on every sort key are interchangeable.
    ``kind`` is the type of the number: ``long`` for groups of over two billion rows.
    """
    group = list(group)
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_exprs = [F.col(g).asc_nulls_last() for g in group] + list(order)

    checkpoint_root(spark)
    ranged = df.repartitionByRange(n, *sort_exprs).withColumn(_SLICE, F.spark_partition_id()).checkpoint()
    # A fixed count keeps adaptive execution from merging a hot group's slices into one task.
    dealt = ranged.repartition(n, _SLICE, *group)
    ranked = dealt.withColumn(seq_col, F.row_number().over(Window.partitionBy(_SLICE, *group).orderBy(*order)))

    counts = ranged.groupBy(_SLICE, *group).agg(F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy(*group).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.sum("__rows").over(earlier)).where("__offset IS NOT NULL").select(
        F.col(_SLICE).alias("__s"), *[F.col(g).alias(f"__g_{g}") for g in group], "__offset"
    )
    same_group = _null_safe_equal([F.col(g) for g in group], [F.col(f"__g_{g}") for g in group])
    # Only a slice's first group goes on from earlier slices, so there are at most n offsets.
    joined = ranked.join(F.broadcast(offsets), (F.col(_SLICE) == F.col("__s")) & same_group, "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col(seq_col) + F.coalesce(F.col("__offset"), F.lit(0))).cast(kind).alias(seq_col),
    )
