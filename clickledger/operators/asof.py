"""As-of join: attach to each row the latest earlier row of another table.

A window over both tables would sort all rows of a key in one task. Here both tables are laid
out in one order of key and time and cut into slices by range, so a hot key is spread over many
tasks. Within a slice the last value is carried forward by a window; the last value of each
slice is then carried on into the next ones, which takes one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.session import checkpoint_root


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, ties: Sequence[str] = (), value: str = "known",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add to ``left`` the struct ``value``: the latest row of ``right`` with equal ``keys`` and no later ``time``.

    Both tables have the key and time columns. Among rows of ``right`` with the same time the one
    with the greatest ``ties`` counts. NULL keys are equal. ``value`` is NULL where ``right`` has no
    such row or ``left``'s time is NULL; a row of ``right`` without a time is never taken. Every row of
    ``left`` stays, repeats included.
    """
    spark = left.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)]).alias("key")
    found = right.where(F.col(time).isNotNull())
    rank = F.struct(*[F.col(t).alias(f"t{i}") for i, t in enumerate(ties)], F.lit(0).alias("last"))
    values = found.select(key, F.col(time).alias("time"), rank.alias("rank"), F.struct("*").alias("value"))
    asks = left.select(key, F.col(time).alias("time"), F.struct("*").alias("row"))
    # At equal times a question comes after the values.
    both = values.withColumn("asks", F.lit(False)).unionByName(asks.withColumn("asks", F.lit(True)), allowMissingColumns=True)

    order = [F.col("time").asc_nulls_first(), F.col("asks"), F.col("rank")]
    sliced = both.repartitionByRange(n, F.col("key"), *order).withColumn("slice", F.spark_partition_id()).checkpoint()
    so_far = Window.partitionBy("slice", "key").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A fixed count keeps adaptive execution from merging a hot key's slices into one task.
    carried = sliced.repartition(n, "slice", "key").withColumn("here", F.last("value", ignorenulls=True).over(so_far)).where("asks")

    ends = sliced.groupBy("slice", "key").agg(F.max(F.when(~F.col("asks"), F.struct("time", "rank", "value"))).alias("end"))
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.withColumn("before", F.last("end", ignorenulls=True).over(earlier)["value"]).where("before IS NOT NULL")
    before = before.select(F.col("slice").alias("in_slice"), F.col("key").alias("of_key"), "before")
    # Only a slice's first key goes on from earlier slices, so there are at most n such rows.
    same = (F.col("slice") == F.col("in_slice")) & F.col("key").eqNullSafe(F.col("of_key"))
    joined = carried.join(F.broadcast(before), same, "left")
    latest = F.when(F.col("time").isNotNull(), F.coalesce("here", "before"))
    return joined.select("row.*", latest.alias(value))
