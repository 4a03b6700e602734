"""Candidate keys: every smallest set of columns that tells a table's rows apart."""

from __future__ import annotations

from itertools import combinations
from math import prod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickledger.sources.tables import DOMAIN_TABLES, read_table

NESTED = (T.ArrayType, T.MapType, T.StructType, T.VariantType)


def minimal_keys(table: DataFrame) -> list[tuple[str, ...]]:
    """All minimal keys over the table's columns that aren't nested, each in column order.

    Whole rows that repeat count once, and NULL equals NULL. Sets are searched by size: one
    aggregate counts the distinct values of all sets of a size at once. Sets that contain a key
    are left out, and so are those that can't have enough values: no more than the product of
    the counts of any two parts. Only counts reach the driver. A table without rows has every single column as a key.
    """
    columns = [f.name for f in table.schema.fields if not isinstance(f.dataType, NESTED)]
    counts: dict[tuple[str, ...], int] = {(): 1}

    def count(sets: list[tuple[str, ...]]) -> None:
        distinct = [F.count_distinct(F.struct(*[F.col(f"`{c}`") for c in names])) for names in sets]
        counts.update(zip(sets, table.agg(*distinct).first() if sets else ()))

    singles = [(c,) for c in columns]
    count([*singles, tuple(columns)])
    rows = counts[tuple(columns)]
    keys = [s for s in singles if counts[s] == rows]
    for size in range(2, len(columns) + 1):
        open_ = [s for s in combinations(columns, size) if not any(set(k) <= set(s) for k in keys)]
        # A part that was never counted has too few values itself; its bound is that of its columns.
        bound = lambda s: counts.get(s, prod(counts[(c,)] for c in s))
        open_ = [s for s in open_ if all(bound(s[:k] + s[k + 1 :]) * counts[(s[k],)] >= rows for k in range(size))]
        count([s for s in open_ if s not in counts])
        keys += [s for s in open_ if counts[s] == rows]
    return keys


def candidate_keys(spark: SparkSession, base_dir: str, names: list[str] | None = None) -> DataFrame:
    """``table_name`` and ``key_columns`` (joined by commas) of every minimal key of the given tables."""
    found = [
        (name, ",".join(key)) for name in names or DOMAIN_TABLES for key in minimal_keys(read_table(spark, base_dir, name))
    ]
    return spark.createDataFrame(found, "table_name string, key_columns string")
