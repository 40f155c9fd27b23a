"""Running totals and gap-free numbering without one task per group.

A window over a whole group needs every row of the group in one task. For
groups that grow with the data (all scored props of a day, all games after a
date, all values of a column) rows are instead range-partitioned on
(group, order) and sorted; each partition accumulates locally, and a small
table of totals per (partition, group) supplies the offset contributed by
every earlier partition holding the same group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _scan(df: DataFrame, group: list[str], order: list[Column], value: Column, name: str, kind: str) -> DataFrame:
    keys = [F.col(g) for g in group] + list(order)
    parted = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    part_group = ["_part", *group]
    frame = Window.partitionBy(*part_group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fn = F.sum if kind == "sum" else F.max
    # both the totals and the final join must see the same partition ids: read one checkpointed copy
    local = (parted.withColumn("_part", F.spark_partition_id()).withColumn("_w", value)
             .withColumn("_local", fn("_w").over(frame))).checkpoint()
    totals = local.groupBy(*part_group).agg(fn("_w").alias("_n"))
    w = Window.partitionBy(*group).orderBy("_part") if group else Window.orderBy("_part")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part_group, fn("_n").over(earlier).alias("_offset"))
    # without groups the offsets table has one row per partition, a known bound;
    # with groups its size follows the number of groups, so the planner decides
    side = F.broadcast(offsets) if not group else offsets
    j = local.join(side, part_group)
    if kind == "sum":
        combined = F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")
    else:
        combined = F.greatest(F.col("_offset"), F.col("_local"))
    return j.withColumn(name, combined).drop("_part", "_local", "_offset", "_w")


def running_total(df: DataFrame, group: list[str], order: list[Column], weight: Column, name: str) -> DataFrame:
    """Adds ``name`` = sum of ``weight`` over rows up to and including this one, per group."""
    return _scan(df, group, order, weight, name, "sum")


def running_max(df: DataFrame, group: list[str], order: list[Column], value: Column, name: str) -> DataFrame:
    """Adds ``name`` = largest non-null ``value`` over rows up to and including this one, per group."""
    return _scan(df, group, order, value, name, "max")


def number_rows(df: DataFrame, group: list[str], order: list[Column], name: str = "seq") -> DataFrame:
    """Adds ``name`` = 1..n per group following ``order`` (which must be total)."""
    return running_total(df, group, order, F.lit(1), name).withColumn(name, F.col(name).cast("int"))
