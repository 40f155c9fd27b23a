"""The pick ledger: one row per published pick, partitioned by sport and date.

Scoring replaces one (sport, date) partition; settlement rewrites only the
partitions holding picks it changed. Older ledger rows predating the
settlement columns are brought to the current layout on read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("prop_type", T.StringType()),
    T.StructField("bookmaker", T.StringType()),
    T.StructField("line", T.DecimalType(10, 2)),
    T.StructField("outcome", T.StringType()),
    T.StructField("model_prob", T.DecimalType(6, 4)),
    T.StructField("implied_prob", T.DecimalType(6, 4)),
    T.StructField("edge", T.DecimalType(6, 4)),
    T.StructField("rank", T.IntegerType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("game_date", T.DateType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("actual_result", T.BooleanType()),
    T.StructField("actual_stat_value", T.DecimalType(10, 2)),
    T.StructField("settled_at", T.TimestampType()),
    T.StructField("sport", T.StringType()),
])

DEFAULT_SPORT = "NBA"


def upgrade_ledger(rows: DataFrame, schema: T.StructType = LEDGER_SCHEMA, default_sport: str = DEFAULT_SPORT) -> DataFrame:
    """Rows of any older layout in the current one.

    Absent columns are null, an absent or null sport is the default sport,
    times without a zone are read as UTC, present values are unchanged and no
    row is added or dropped.
    """
    cols = []
    present = {f.name: f.dataType for f in rows.schema.fields}
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            if isinstance(present[f.name], T.TimestampNTZType):
                c = F.to_utc_timestamp(c.cast("timestamp"), "UTC")
            c = c.cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        if f.name == "sport":
            c = F.coalesce(c, F.lit(default_sport))
        cols.append(c.alias(f.name))
    return rows.select(*cols)


def union_layouts(*frames: DataFrame) -> DataFrame:
    """Union ledger copies of different layouts, each brought to the current one."""
    out = None
    for f in frames:
        u = upgrade_ledger(f)
        out = u if out is None else out.unionByName(u)
    return out


def day_rows(new_picks: DataFrame, sport: str, game_date: dt.date) -> DataFrame:
    """New picks of one (sport, date) in the ledger layout: outcome ``Over``, unsettled."""
    return upgrade_ledger(new_picks.withColumn("sport", F.lit(sport))
                          .withColumn("game_date", F.lit(game_date).cast("date"))
                          .withColumn("outcome", F.lit("Over"))
                          .withColumn("actual_result", F.lit(None).cast("boolean"))
                          .withColumn("actual_stat_value", F.lit(None).cast("decimal(10,2)"))
                          .withColumn("settled_at", F.lit(None).cast("timestamp")))


def replace_day(ledger: DataFrame, new_picks: DataFrame, sport: str, game_date: dt.date) -> DataFrame:
    """The whole ledger with one (sport, date) replaced by new picks (ranked 1..n by the caller)."""
    day = (F.col("sport") == sport) & (F.col("game_date") == F.lit(game_date).cast("date"))
    keep = ledger.where(~day | F.col("sport").isNull() | F.col("game_date").isNull())
    return upgrade_ledger(keep).unionByName(day_rows(new_picks, sport, game_date))


def publish_day(new_picks: DataFrame, sport: str, game_date: dt.date, path: str) -> None:
    """Replaces only the (sport, date) partition of a stored ledger; rescoring clears its settlement."""
    write_partitions(day_rows(new_picks, sport, game_date), path)


def write_partitions(rows: DataFrame, path: str) -> None:
    """Overwrite only the (sport, game_date) partitions present in ``rows``."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("sport", "game_date").parquet(path))


def read_ledger(spark, path: str) -> DataFrame:
    return upgrade_ledger(spark.read.parquet(path))
