"""Reading the stored tables.

Each stored table is one Parquet dataset named ``<table>.parquet`` inside a
tables folder. Readers return lazy DataFrames, so filters and column
selections later in a plan reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "raw_api_responses", "games", "odds", "player_props", "players", "teams",
    "player_game_logs", "team_game_logs", "player_name_mappings", "recommendations",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily scan one stored table."""
    return spark.read.parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store its path names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def has_partitions(spark: SparkSession, path: str) -> bool:
    """Whether a partitioned table holds any rows; a run that had none to write leaves a folder without partitions."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and any("=" in f.getPath().getName() for f in fs.listStatus(p))


def within(stored: DataFrame, batch: DataFrame, time_col: str) -> DataFrame:
    """The stored rows from the time span of a batch; the scan skips files and row groups outside it."""
    first, last = batch.agg(F.min(time_col), F.max(time_col)).first()
    return stored.where(F.col(time_col).between(F.lit(first), F.lit(last)))


class Tables:
    """Attribute access to the stored tables of one folder: ``Tables(spark, d).games``.

    ``replace(games=df, ...)`` gives a view in which some tables are
    DataFrames (for example the output of an earlier job) and the rest are
    still read from the folder.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, overrides: dict | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._overrides = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in self._overrides:
            return self._overrides[name]
        return read_table(self.spark, self.tables_dir, name)

    def has(self, name: str) -> bool:
        return name in self._overrides or path_exists(self.spark, table_path(self.tables_dir, name))

    def stored_or(self, name: str, default: DataFrame) -> DataFrame:
        """The table if an earlier run has written it, else ``default``."""
        return getattr(self, name) if self.has(name) else default

    def replace(self, **tables: DataFrame) -> "Tables":
        return Tables(self.spark, self.tables_dir, {**self._overrides, **tables})
