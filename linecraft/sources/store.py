"""Tables kept between runs, written so that a run costs what it adds and not what is stored.

Under the store's root::

    <table>/run=<run>/                     small keyed tables: one version per run
    <table>/fetch_date=<day>/run=<run>/    histories: the rows that each run added
    reports/<report>/run=<run>/            what a run could not use, for later reading

Every run has a name, and a retry uses the same one: it replaces what its first attempt wrote and nothing else. Tables that no
run has written yet are read from the base tables.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.session import stored_copy
from linecraft.sources.tables import Tables, has_partitions


def overwrite_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Replaces only the partitions that occur in ``rows``; no rows change nothing.

    Rows of a partition are brought together first, or else every task would write a file to every partition.
    """
    (rows.hint("rebalance", *map(F.col, columns)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path))


def rows_of_partitions(spark: SparkSession, path: str, columns: list[str], changed: DataFrame) -> DataFrame:
    """All rows of the partitions named in ``changed``, which has at most a few rows per partition; no others are read."""
    held = spark.read.parquet(path)
    return held.join(F.broadcast(changed.select(*columns).distinct()), columns, "left_semi").select(*held.columns)


def rewrite_partitions(spark: SparkSession, path: str, columns: list[str], changed: DataFrame,
                       update: Callable[[DataFrame], DataFrame]) -> None:
    """Applies ``update`` to the partitions named in ``changed`` and writes only those back.

    The new rows are complete in the scratch folder before the first old file goes.
    """
    overwrite_partitions(stored_copy(update(rows_of_partitions(spark, path, columns, changed)), "partitions"), path, *columns)


class Store:
    def __init__(self, spark: SparkSession, base: Tables, root: str):
        self.spark, self.base, self.root = spark, base, root

    def path(self, *names: str) -> str:
        return os.path.join(self.root, *names)

    def _read(self, *names: str) -> DataFrame | None:
        path = self.path(*names)
        return self.spark.read.parquet(path) if has_partitions(self.spark, path) else None

    def keyed(self, name: str, before: str | None = None) -> DataFrame | None:
        """The newest version of a keyed table, or the newest from before a run; None if there is none."""
        versions = self._read(name)
        if versions is not None and before is not None:
            versions = versions.where(F.col("run") < before)
        newest = None if versions is None else versions.agg(F.max("run")).first()[0]
        if newest is None:
            return getattr(self.base, name) if self.base.has(name) else None
        return versions.where(F.col("run") == newest).drop("run")

    def history(self, name: str, besides: str | None = None) -> DataFrame:
        """A history with everything that runs have added, or that all runs but one have."""
        stored, added = getattr(self.base, name), self._read(name)
        if added is None:
            return stored
        if besides is not None:
            added = added.where(F.col("run") != besides)
        return stored.unionByName(added.select(*stored.columns))

    def added(self, name: str, run: str) -> DataFrame | None:
        """The rows that one run has added to a history; None if no run has added any."""
        rows = self._read(name)
        return None if rows is None else rows.where(F.col("run") == run)

    def report(self, name: str) -> DataFrame | None:
        """Every run's rows of a report, with the run's name."""
        return self._read("reports", name)

    def tables(self, keyed: list[str], histories: list[str], run: str | None = None) -> Tables:
        """The stored tables, as they are now or as ``run`` must find them, also when it is tried again."""
        found = {name: self.keyed(name, run) for name in keyed} | {name: self.history(name, run) for name in histories}
        return self.base.replace(**{name: df for name, df in found.items() if df is not None})

    def save(self, run: str, keyed: dict[str, DataFrame], added: dict[str, DataFrame], reports: dict[str, DataFrame]) -> None:
        """Writes a run's keyed tables as a new version, its new history rows by day, and its reports."""
        named = lambda df: df.withColumn("run", F.lit(run))
        for name, df in added.items():
            overwrite_partitions(named(df).withColumn("fetch_date", F.to_date("fetched_at")), self.path(name), "fetch_date", "run")
        for name, df in keyed.items():
            overwrite_partitions(named(df), self.path(name), "run")
        for name, df in reports.items():
            overwrite_partitions(named(df), self.path("reports", name), "run")
