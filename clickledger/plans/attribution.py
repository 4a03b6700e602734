"""Channel credit by removal effect: what would be lost if a channel led nowhere.

Users' paths through channels form a Markov chain: from a start, from channel to channel, and
in the end to a purchase or to nothing. The chance of a purchase is solved once for the whole
chain and once with each channel closed. The drop, as a share of the whole, is the channel's
removal effect, and all conversions are dealt out in proportion to these effects.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.ordering import asc_key
from clickledger.operators import number_rows
from clickledger.plans.common import sessions, tables, touch_order, touch_sort

CREDIT_SCHEMA = "channel string, touches long, removal_effect double, credit double"


def path_moves(touches: DataFrame, purchases: DataFrame) -> DataFrame:
    """How often users' paths go from one place to the next: ``source``, ``target`` and ``moves``.

    ``touches`` holds userid, sessionid, channel and ts; ``purchases`` the sessionid of paid
    purchases. A place is a struct of ``kind`` (start, channel, converted or lost) and
    ``channel``. A path ends with its first session that has a purchase.

    Rows are numbered in slices and neighbours found by an equijoin on user and number, so one
    user's rows are never sorted in one task.
    """
    paid = purchases.select("sessionid").distinct().withColumn("paid", F.lit(True))
    rows = touches.where("userid IS NOT NULL AND ts IS NOT NULL").distinct().join(paid, "sessionid", "left")
    place = F.struct(*touch_order(), *asc_key(F.col("channel"), "channel"))
    ends = rows.where("paid").groupBy("userid").agg(F.min(place).alias("end"))
    rows = rows.join(ends, "userid", "left").where(F.col("end").isNull() | (place <= F.col("end")))
    path = number_rows(rows.select("userid", "sessionid", "channel", "ts", "paid"), ["userid"], touch_sort(), "step", kind="long")

    def at(kind: str, channel: str | None = None):
        name = F.col(channel) if channel else F.lit(None).cast("string")
        return F.struct(F.lit(kind).alias("kind"), name.alias("channel"))

    after = path.select("userid", (F.col("step") - 1).alias("step"), F.col("channel").alias("next"), F.lit(True).alias("goes_on"))
    target = F.when(F.col("goes_on"), at("channel", "next")).when(F.col("paid"), at("converted")).otherwise(at("lost"))
    onward = path.join(after, ["userid", "step"], "left").select(at("channel", "channel").alias("source"), target.alias("target"))
    begun = path.where("step = 1").select(at("start").alias("source"), at("channel", "channel").alias("target"))
    return onward.union(begun).groupBy("source", "target").agg(F.count("*").alias("moves"))


def removal_credit(moves: list[tuple[tuple, tuple, int]]) -> list[tuple[str | None, int, float, float]]:
    """Channel, touches, removal effect and credit, solved from the counts of all moves.

    A move's chance is its share of all moves that leave the same place. The chances of a
    conversion from each channel solve one linear system; without a channel, its row and
    column are left out.
    """
    channels = sorted({target[1] for _, target, _ in moves if target[0] == "channel"}, key=lambda c: (c is None, c or ""))
    if not channels:
        return []
    number = {("channel", c): k for k, c in enumerate(channels)} | {("start", None): len(channels)}
    ends = {("converted", None): len(number), ("lost", None): len(number) + 1}
    counts = np.zeros((len(number), len(number) + 2))
    for source, target, n in moves:
        counts[number[source], ends.get(target, number.get(target))] += n
    chances = counts / counts.sum(1, keepdims=True)
    between, won = chances[:, : len(number)], chances[:, len(number)]

    def conversion(closed: int | None = None) -> float:
        kept = [k for k in range(len(number)) if k != closed]
        return np.linalg.solve(np.eye(len(kept)) - between[np.ix_(kept, kept)], won[kept])[-1]

    whole = conversion()
    effects = [1 - conversion(k) / whole if whole > 0 else 0.0 for k in range(len(channels))]
    converted, total = counts[:, len(number)].sum(), sum(effects)
    touches = counts[:, : len(channels)].sum(0)
    return [
        (channel, int(n), float(effect), float(converted * effect / total) if total > 0 else 0.0)
        for channel, n, effect in zip(channels, touches, effects)
    ]


def channel_removal_credit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversions credited to each channel by removal effect, over users' whole paths."""
    usc, st, stx = tables(spark, base_dir, "user_session_channel", "session_timestamp", "session_transaction")
    moves = path_moves(sessions(usc, st), stx.where("amount > 0"))
    # At most one row for each two channels reaches the driver.
    found = [(tuple(r.source), tuple(r.target), r.moves) for r in moves.collect()]
    return spark.createDataFrame(removal_credit(found), CREDIT_SCHEMA)
