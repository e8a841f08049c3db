"""Stored tables in a database of Spark's catalog.

Current tables are replaced as a whole: a run writes a new table and then lets a
view of the plain name show it, so readers see the old rows or the new ones.
Logs and tables partitioned by date are ordinary partitioned tables, of which
only the partitions that a run touches are written again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forgepulse.sources.store import path_exists, shared_dir


def same_keys(a: str, b: str, keys: Sequence[str]):
    """Whether the rows of the aliases ``a`` and ``b`` have the same ``keys``; nulls are equal."""
    return reduce(and_, [F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in keys])


def without_keys(rows: DataFrame, held: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``rows`` whose ``keys`` do not occur in ``held``."""
    return rows.alias("a").join(held.select(*keys).distinct().alias("b"), same_keys("a", "b", keys), "left_anti")


def with_keys(rows: DataFrame, held: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``rows`` whose ``keys`` occur in ``held``."""
    return rows.alias("a").join(held.select(*keys).distinct().alias("b"), same_keys("a", "b", keys), "left_semi")


class Warehouse:
    """The stored tables of one database."""

    def __init__(self, spark: SparkSession, database: str = "forgepulse", location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = (location or f"{shared_dir(spark)}/forgepulse/{database}").rstrip("/")
        # Without it, overwriting one partition would delete all others.
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.location}'")

    def _name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._name(table))

    def replace(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Write ``df`` as the new content of ``table``, then switch to it; return the number of rows."""
        version = f"{table}__{uuid.uuid4().hex}"
        if partition_by:
            # Rows of one folder meet in few tasks, and large folders are split, so files are neither tiny nor huge.
            df = df.hint("rebalance", *[F.col(c) for c in partition_by])
        seen = Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.partitionBy(*partition_by).saveAsTable(
            self._name(version))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._name(table)} AS SELECT * FROM {self._name(version)}")
        return int(seen.get["rows"])

    def upsert(self, table: str, df: DataFrame, keys: Sequence[str]) -> int:
        """Replace ``table`` by the rows of ``df`` and its own rows whose keys ``df`` does not have."""
        if self.exists(table):
            df = df.unionByName(without_keys(self.read(table), df, keys))
        return self.replace(table, df)

    def _partitioned(self, table: str, like: DataFrame, partition_by: Sequence[str]) -> None:
        """Create a partitioned table, or find the files of an earlier session whose catalog is gone."""
        if self.exists(table):
            return
        path = f"{self.location}/{table}"
        held = path_exists(self.spark, path)
        columns = ", ".join(f"`{name}` {kind}" for name, kind in like.dtypes)
        self.spark.sql(f"CREATE TABLE {self._name(table)} ({columns}) USING parquet "
                       f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{path}'")
        if held:
            self.spark.catalog.recoverPartitions(self._name(table))

    def write_partitions(self, table: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Write the partitions that ``df`` holds rows of; all others stay as they are."""
        df = df.select(*[c for c in df.columns if c not in partition_by], *partition_by)
        self._partitioned(table, df, partition_by)
        order = self.read(table).columns
        df.select(*order).hint("rebalance", *[F.col(c) for c in partition_by]).write.insertInto(
            self._name(table), overwrite=True)
        self.spark.catalog.refreshTable(self._name(table))

    def _on_days(self, table: str, days: DataFrame, day: str) -> DataFrame:
        """Rows of ``table`` on the ``days`` of a table with one row each; other partitions are not read."""
        listed = [row[0] for row in days.collect()]
        return self.read(table).filter(F.col(day).isin([d for d in listed if d is not None]) | F.col(day).isNull())

    def append(self, table: str, df: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
        """Add the rows of ``df`` whose ``keys`` the log does not hold on their ``day``; return the whole log."""
        df = df.select(*[c for c in df.columns if c != day], day)
        self._partitioned(table, df, [day])
        held = self._on_days(table, df.select(day).distinct(), day)
        new = without_keys(df.dropDuplicates([*keys, day]), held, [*keys, day])
        # Rows of one day meet in few tasks; otherwise every task would write a file for every day.
        new.select(*self.read(table).columns).hint("rebalance", F.col(day)).write.insertInto(self._name(table))
        return self.read(table)

    def show_newest(self, table: str, versions: str, keys: Sequence[str], step: str) -> None:
        """Let a view named ``table`` show the row of every key in its newest ``step`` of the table ``versions``."""
        columns = ", ".join(f"`{c}`" for c in self.read(versions).columns if c != step)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._name(table)} AS SELECT row.* FROM (SELECT max_by(struct({columns}), "
                       f"`{step}`) AS row FROM {self._name(versions)} GROUP BY {', '.join(f'`{k}`' for k in keys)})")

    def replace_rows(self, table: str, df: DataFrame, keys: Sequence[str], touched: DataFrame, day: str) -> None:
        """Let ``df`` take the place of all rows whose ``keys`` are in ``touched``, writing only days that change."""
        self._partitioned(table, df.select(*[c for c in df.columns if c != day], day), [day])
        stored = self.read(table)
        before = with_keys(stored.select(*keys, day), touched, keys)
        days = before.select(day).unionByName(df.select(day)).distinct()
        changed = {row[0] for row in days.collect()}
        kept = without_keys(self._on_days(table, days, day), touched, keys)
        left = {row[0] for row in kept.select(day).unionByName(df.select(day)).distinct().collect()}
        self.write_partitions(table, kept.unionByName(df), [day])
        for emptied in changed - left:
            self.spark.sql(f"ALTER TABLE {self._name(table)} DROP IF EXISTS PARTITION ({day} = DATE'{emptied}')")
