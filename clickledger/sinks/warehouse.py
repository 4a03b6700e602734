"""Warehouse tables replaced through a validated staging table.

Plain Parquet tables have no transactions, and overwriting a table or path
that the same query reads destroys it. Every replacing load therefore:

1. writes the new content into a uniquely named staging table,
2. validates it (for example: refuse an empty result),
3. renames the current target to a uniquely named backup,
4. renames staging to the target, restoring the backup if that fails,
5. drops the backup.

A backup left behind by a crashed run is restored by :meth:`Warehouse.recover`
before the next load. Only staging and backup tables made by the running job
are dropped. One writer per table is assumed. Readers can miss the
table for the instant between the two renames; they never see partial data.
"""

from __future__ import annotations

import time
import uuid
from urllib.parse import unquote
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickledger.session import new_workspace


class EmptyResultError(ValueError):
    """Raised when a load that must not be empty produced no rows."""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """A catalog database whose tables are written and swapped safely."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location
        self._versions: dict[tuple[str, str], str] = {}
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse database in its own folder of the checkpoint root."""
        location = new_workspace(spark, label)
        name = f"{label}_{uuid.uuid4().hex[:10]}"
        return cls(spark, name, location)

    # -- names -----------------------------------------------------------
    def qualified(self, table: str) -> str:
        return f"{_quote(self.database)}.{_quote(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        """The table as it is now; cached file listings are refreshed first,
        since micro-batches write through sessions of their own."""
        name = self.qualified(table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def current(self, table: str) -> DataFrame:
        """The target as a job should see it: a swap interrupted by a crash is
        rolled back (its backup restored) before the table is read."""
        self.recover(table)
        return self.read(table)

    def tables(self) -> list[str]:
        return [t.name for t in self.spark.catalog.listTables(self.database)]

    def folder_of(self, table: str) -> str:
        """Where the table's files lie."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}")
        return described.where("col_name = 'Location'").first()["data_type"].rstrip("/")

    def forget_version(self, table: str, spec: str, path: str) -> None:
        """Note that a partition now lies in ``path``, and remove the version that this object wrote before."""
        old = self._versions.get((table, spec))
        self._versions[table, spec] = path
        if old is not None:
            place = self.spark._jvm.org.apache.hadoop.fs.Path(old)
            place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)

    # -- writes ----------------------------------------------------------
    def create_table(self, table: str, ddl_columns: str) -> None:
        """``CREATE TABLE`` with typed columns (``VARCHAR(n)`` and ``DEFAULT`` allowed)."""
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({ddl_columns}) USING parquet"
        )

    def clone_empty(self, source: str, table: str) -> None:
        """Create ``table`` with the columns, types and defaults of ``source``."""
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} LIKE {self.qualified(source)} USING parquet"
        )

    def write(self, df: DataFrame, table: str, mode: str = "errorifexists",
              partition_by: list[str] | None = None) -> None:
        writer = df.write.format("parquet").mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(table))

    def insert(self, df: DataFrame, table: str, columns: Iterable[str] | None = None) -> None:
        """Append ``df`` by name; with ``columns``, the others take their default.

        The statement runs in ``df``'s own session (a micro-batch has its own),
        where its temporary view is visible.
        """
        session = df.sparkSession
        view = f"__insert_{uuid.uuid4().hex[:10]}"
        df.createOrReplaceTempView(view)
        try:
            names = list(columns) if columns is not None else self.read(table).columns
            cols = ", ".join(_quote(c) for c in names)
            target = f"{self.qualified(table)} ({cols})" if columns is not None else self.qualified(table)
            session.sql(f"INSERT INTO {target} SELECT {cols} FROM {_quote(view)}")
        finally:
            session.catalog.dropTempView(view)

    def truncate(self, table: str) -> None:
        """Remove every row and keep the table with its columns."""
        self.spark.sql(f"TRUNCATE TABLE {self.qualified(table)}")

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")

    def rename(self, source: str, target: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(source)} RENAME TO {self.qualified(target)}"
        )

    # -- staged replacement ----------------------------------------------
    def staging_name(self, table: str) -> str:
        return f"{table}__stage_{uuid.uuid4().hex[:12]}"

    def stage(self, df: DataFrame, table: str, ddl_columns: str | None = None,
              partition_by: list[str] | None = None) -> str:
        """Write ``df`` into a new uniquely named staging table and return its name.

        With ``ddl_columns`` the staging table is created from that DDL first,
        so declared limits such as ``VARCHAR(n)`` are enforced on the write.
        """
        staging = self.staging_name(table)
        if ddl_columns:
            self.create_table(staging, ddl_columns)
            self.insert(df, staging)
        else:
            self.write(df, staging, partition_by=partition_by)
        return staging

    def require_rows(self, staging: str) -> int:
        """Count the staged rows; raise :class:`EmptyResultError` on zero."""
        rows = self.read(staging).count()
        if rows == 0:
            self.drop(staging)
            raise EmptyResultError(f"staged result for {staging} is empty; target left unchanged")
        return rows

    def swap(self, staging: str, table: str) -> None:
        """Replace ``table`` with ``staging``; restore the old table on failure."""
        self.swap_all({table: staging})

    def swap_all(self, staged: dict[str, str]) -> None:
        """Replace each table with its staging table, in that order; if one fails, restore all old tables."""
        backups: dict[str, str | None] = {}
        try:
            for table, staging in staged.items():
                self.recover(table)
                backup = None
                if self.exists(table):
                    # The time leads, so that names sort by age.
                    backup = f"{table}__backup_{time.time_ns():020d}_{uuid.uuid4().hex[:6]}"
                    self.rename(table, backup)
                backups[table] = backup
                self.rename(staging, table)
                self._resync_partitions(table)
        except Exception:
            for table, backup in backups.items():
                if self.exists(table):
                    self.rename(table, staged[table])
                if backup is not None:
                    self.rename(backup, table)
                    self._resync_partitions(table)
            raise
        for backup in backups.values():
            if backup is not None:
                self.drop(backup)

    def _resync_partitions(self, table: str) -> None:
        """Point every partition of a renamed partitioned table at its new folder.

        Renaming keeps the old partition paths in the catalog. The partition
        count is set by the partitioning scheme (buckets, months), so this is a
        bounded number of metadata statements.
        """
        name = self.qualified(table)
        if not any(c.isPartition for c in self.spark.catalog.listColumns(name)):
            return
        location = self.folder_of(table)
        for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect():
            path = row[0]
            spec = ", ".join(
                f"{_quote(unquote(k))} = {_literal(None if v == NO_VALUE else unquote(v))}"
                for k, v in (part.split("=", 1) for part in path.split("/"))
            )
            described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name} PARTITION ({spec})")
            now = described.where("col_name = 'Location'").first()["data_type"]
            if VERSION in now:
                # Only the version is read from the old path: each renaming escapes the rest of it once more.
                path = VERSION + now.split(VERSION, 1)[1].split("/", 1)[0] + "/" + path
            self.spark.sql(f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION '{location}/{path}'")

    def recover(self, table: str) -> None:
        """Restore the newest backup a crashed swap left behind, if the target is
        missing. Other leftovers are kept for inspection, never deleted here."""
        prefix = f"{table}__backup_"
        backups = sorted(t for t in self.tables() if t.startswith(prefix))
        if backups and not self.exists(table):
            self.rename(backups[-1], table)
            self._resync_partitions(table)

    def publish(
        self,
        df: DataFrame,
        table: str,
        allow_empty: bool = False,
        ddl_columns: str | None = None,
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Stage ``df``, refuse an empty result unless allowed, swap it in.

        Returns the published table. If any step fails the previous table is
        left as it was.
        """
        staging = self.stage(df, table, ddl_columns, partition_by)
        try:
            if not allow_empty:
                self.require_rows(staging)
            self.swap(staging, table)
        except Exception:
            self.drop(staging)
            raise
        return self.read(table)


#: What the folder of a partition is named after when its value is NULL.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: Leads the names of folders, inside a table's own, that hold newer versions of some partitions.
VERSION = "_version-"


def replace_partitions_of(wh: "Warehouse", df: DataFrame, table: str) -> None:
    """Replace the partitions of ``table`` that ``df`` holds rows for, and no others.

    ``df`` may read ``table`` itself: the new partitions are written to a folder of their own,
    and then the catalog is pointed at them, one partition at a time. Each switch is whole, and
    a run that stops in between has lost no row, so a merge can simply be repeated. No session
    setting is involved that another stream could change. A version that this ``Warehouse`` object wrote
    itself is removed once a newer one has taken its place; older ones go with the table.
    """
    spark, name = df.sparkSession, wh.qualified(table)
    parts = [c.name for c in wh.spark.catalog.listColumns(name) if c.isPartition]
    folder = f"{wh.folder_of(table)}/{VERSION}{uuid.uuid4().hex[:12]}"
    # Gather each partition's rows in few files, and split a large partition over several tasks.
    df.hint("rebalance", *parts).write.partitionBy(*parts).parquet(folder)
    written = spark.read.schema(df.schema).parquet(folder)
    path = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "")
    # One row for each partition that changed.
    for row in written.select(*parts, path.alias("path")).distinct().collect():
        spec = ", ".join(f"{_quote(c)} = {_literal(row[c])}" for c in parts)
        place = unquote(row["path"]).replace("'", "\\'")
        wh.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{place}'")
        wh.spark.sql(f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION '{place}'")
        wh.forget_version(table, spec, unquote(row["path"]))
    wh.spark.catalog.refreshTable(name)


def _literal(value: object) -> str:
    return "NULL" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


BUCKET = "bucket"


def bucket_of(key: str, buckets: int):
    """Hash bucket of ``key`` in ``[0, buckets)``; NULL keys share one bucket."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def merge_touched_buckets(
    wh: "Warehouse", table: str, incoming: DataFrame, key: str, buckets: int, resolve
) -> None:
    """Merge ``incoming`` into ``table`` rewriting only the hash buckets it touches.

    ``table`` is partitioned by a bucket of ``key``; a table without that
    layout is rewritten into it once. ``resolve(current, incoming)`` returns the
    new rows of the touched buckets from their current rows and the incoming
    rows (both without the bucket column).
    """
    current = wh.current(table)
    if BUCKET not in current.columns:
        wh.publish(current.withColumn(BUCKET, bucket_of(key, buckets)), table,
                   allow_empty=True, partition_by=[BUCKET])
        current = wh.read(table)
    columns = [c for c in current.columns if c != BUCKET]
    tagged = incoming.select(*columns).withColumn(BUCKET, bucket_of(key, buckets))
    touched = tagged.select(BUCKET).distinct()
    in_touched = current.join(touched, BUCKET, "left_semi").select(*columns)
    merged = resolve(in_touched, tagged.select(*columns)).select(*columns)
    replace_partitions_of(wh, merged.withColumn(BUCKET, bucket_of(key, buckets)), table)


def ddl_of(schema: T.StructType) -> str:
    """Column DDL for a schema, for ``CREATE TABLE``."""
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
