"""k-anonymous publishing: rows without ids, coarsened until at least k people look the same.

The space of the traits is halved again and again, always at the cut that divides the people of
a cell most evenly, while both halves keep at least k of them. People with equal traits stay
together and are counted first, so a cell holds one row per combination of traits. Large cells
are cut by Spark, all at once in each round; once a cell is small, one task cuts it to the end.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.plans.common import sessions, tables
from clickledger.session import checkpoint_root
from clickledger.sinks import Warehouse

#: Combinations of traits that one task cuts to the end.
CELL_ROWS = 1 << 16


def cut_cell(values: np.ndarray, people: np.ndarray, k: int) -> list[np.ndarray]:
    """Groups (as row numbers) of a cell that can't be cut further; `values` has a column per trait."""
    open_, groups = [np.arange(len(people))], []
    while open_:
        rows = open_.pop()
        best = None
        for trait in values[rows].T:
            points, at = np.unique(trait, return_inverse=True)
            below = np.cumsum(np.bincount(at, people[rows]))[:-1]
            rest = np.minimum(below, people[rows].sum() - below)
            if len(rest) and rest.max() >= k and (best is None or rest.max() > best[0]):
                best = rest.max(), trait <= points[rest.argmax()]
        if best is None:
            groups.append(rows)
        else:
            open_ += [rows[best[1]], rows[~best[1]]]
    return groups


def _cut_large_cells(combos: DataFrame, traits: Sequence[str], k: int) -> DataFrame:
    """Give every row a ``cell`` of at most CELL_ROWS rows, or one that can't be cut.

    Nothing below a trait's median has more people than all that lies below it, so a cell that
    can't be cut beside any of its medians can't be cut at all.
    """
    checkpoint_root(combos.sparkSession)
    cells = combos.withColumn("cell", F.lit("")).withColumn("done", F.lit(False)).checkpoint()
    while True:
        large = cells.where("NOT done").groupBy("cell").agg(
            F.count("*").alias("rows"), F.sum("people").alias("all"),
            *[F.percentile(t, F.lit(0.5), F.col("people")).alias(f"mid_{t}") for t in traits],
        ).where(F.col("rows") > CELL_ROWS)
        if large.isEmpty():
            return cells.drop("done")
        inside = cells.join(large, "cell")
        cuts = [(t, how) for t in traits for how in ("<", "<=")]
        below = [F.sum(F.when(F.expr(f"`{t}` {how} `mid_{t}`"), F.col("people")).otherwise(0)) for t, how in cuts]
        even = lambda n: F.least(n, F.first("all") - n)
        choice = F.array_max(F.array(*[F.struct(even(n).alias("even"), F.lit(i).alias("cut")) for i, n in enumerate(below)]))
        chosen = inside.groupBy("cell").agg(choice.alias("choice"), *[F.first(f"mid_{t}").alias(f"mid_{t}") for t in traits])
        side = F.lit("")
        for i, (t, how) in enumerate(cuts):
            side = F.when(F.col("choice.cut") == i, F.when(F.expr(f"`{t}` {how} `mid_{t}`"), "0").otherwise("1")).otherwise(side)
        possible = F.coalesce(F.col("choice.even") >= k, F.lit(False))
        cells = cells.join(chosen, "cell", "left").select(
            *combos.columns, F.when(possible, F.concat("cell", side)).otherwise(F.col("cell")).alias("cell"),
            (F.col("done") | ~possible & F.col("choice").isNotNull()).alias("done"),
        ).checkpoint()


def k_anonymous(people: DataFrame, traits: Sequence[str], k: int) -> DataFrame:
    """``people`` with each trait replaced by a range, ``<trait>_from`` and ``<trait>_to``.

    Traits are whole numbers or dates without NULL. Every combination of ranges is shared by at least ``k``
    rows, and no group could be cut at a value of one trait into two of that size. Fewer than ``k``
    rows give an empty result.
    """
    number = {t: F.datediff(t, F.lit("1970-01-01")) if people.schema[t].dataType.simpleString() == "date" else F.col(t) for t in traits}
    coded = people.withColumns({t: n.cast("long") for t, n in number.items()})
    combos = coded.groupBy(*traits).agg(F.count("*").alias("people"))
    ranges = [f"{t}_{end}" for t in traits for end in ("from", "to")]

    def grouped(cell: pd.DataFrame) -> pd.DataFrame:
        values, count = cell[list(traits)].to_numpy(), cell["people"].to_numpy()
        out = cell[list(traits)].copy()
        for rows in cut_cell(values, count, k):
            box = np.stack([values[rows].min(0), values[rows].max(0)], 1).ravel()
            out.loc[out.index[rows], [*ranges, "people"]] = [*box, count[rows].sum()]
        return out.astype("int64")

    columns = ", ".join(f"`{c}` long" for c in [*traits, *ranges, "people"])
    groups = _cut_large_cells(combos, traits, k).groupBy("cell").applyInPandas(grouped, columns).where(F.col("people") >= k)
    out = coded.join(groups.drop("people"), list(traits)).drop(*traits)
    dates = [r for t in traits for r in (f"{t}_from", f"{t}_to") if people.schema[t].dataType.simpleString() == "date"]
    return out.withColumns({r: F.date_from_unix_date(F.col(r).cast("int")) for r in dates}) if dates else out


def anonymous_user_publish(
    spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None, k: int = 10, table: str = "anonymous_users"
) -> DataFrame:
    """Publish users' revenue with ranges of their sessions, first and last day, but without ids.

    The staged groups are counted before they replace the published table; one of fewer than
    ``k`` users raises and changes nothing.
    """
    usc, st, stx = tables(spark, base_dir, "user_session_channel", "session_timestamp", "session_transaction")
    seen = sessions(usc, st).where("userid IS NOT NULL AND ts IS NOT NULL").groupBy("userid").agg(
        F.count_distinct("sessionid").alias("sessions"), F.to_date(F.min("ts")).alias("first_day"), F.to_date(F.max("ts")).alias("last_day")
    )
    spent = usc.where("userid IS NOT NULL").join(stx, "sessionid").groupBy("userid").agg(F.sum("amount").alias("gross_revenue"))
    people = seen.join(spent, "userid", "left").drop("userid")
    rows = k_anonymous(people, ["sessions", "first_day", "last_day"], k)
    ranges = [c for c in rows.columns if c != "gross_revenue"]
    wh = warehouse or Warehouse.fresh(spark, "anonymous")
    staged = wh.stage(rows.select(*ranges, "gross_revenue"), table)
    if not wh.read(staged).groupBy(*ranges).count().where(F.col("count") < k).isEmpty():
        wh.drop(staged)
        raise ValueError(f"a group of fewer than {k} users would be published")
    wh.swap(staged, table)
    return wh.read(table)
