"""Keyed writes: type-1 upserts, first-write-wins inserts and quote appends.

Parquet tables cannot be updated in place, so every merge returns the new
state of the table (or only the rows to add) and the caller writes it to a
new location. Applying a sequence of batches in ingest order is expressed
as one aggregate per key: a column that every batch overwrites takes the
value of the last applied row (``max_by`` on the ingest order), a column
that is kept takes the first (``min_by``). This is exact for any number of
batches, needs a single shuffle on the key and benefits from map-side
partial aggregation on hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_batches(batch: DataFrame, keys: list[str], order: Column, update_cols: list[str],
                 keep_cols: list[str] = ()) -> DataFrame:
    """Result of applying batch rows one by one in ``order`` to an empty table.

    ``update_cols`` come from the last row per key (an incoming null
    overwrites), ``keep_cols`` from the first.
    """
    aggs = []
    if update_cols:
        aggs.append(F.max_by(F.struct(*update_cols), order).alias("_u"))
    if keep_cols:
        aggs.append(F.min_by(F.struct(*keep_cols), order).alias("_k"))
    out = batch.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    if update_cols:
        cols += [F.col(f"_u.{c}").alias(c) for c in update_cols]
    if keep_cols:
        cols += [F.col(f"_k.{c}").alias(c) for c in keep_cols]
    return out.select(*cols)


def upsert(target: DataFrame, batch: DataFrame, keys: list[str], update_cols: list[str],
           order: Column | None = None) -> DataFrame:
    """Type-1 merge of a batch into a keyed table.

    The batch's last row per key (by ``order``; any row when keys are already
    unique) is full-outer-joined to the target. Matched keys take
    ``update_cols`` from the batch, nulls included; every other column keeps
    the stored value. New keys take all columns from the batch; keys absent
    from the batch are unchanged. Merging the same batch twice gives the same
    table.
    """
    cols = [c for c in target.columns]
    others = [c for c in cols if c not in keys]
    if order is not None:
        batch = fold_batches(batch, keys, order, [c for c in others if c in batch.columns])
    b = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in others if c in batch.columns],
                     F.lit(True).alias("_in_batch"))
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in others], F.lit(True).alias("_in_target"))
    j = t.join(b, keys, "full_outer")
    out = [F.col(k) for k in keys]
    for c in others:
        bc = f"_b_{c}"
        if bc not in b.columns:
            out.append(F.col(f"_t_{c}").alias(c))
        elif c in update_cols:
            out.append(F.when(F.col("_in_batch"), F.col(bc)).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            out.append(F.when(F.col("_in_target"), F.col(f"_t_{c}")).otherwise(F.col(bc)).alias(c))
    return j.select(*out)


def first_per_key(batch: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """The first row per key in ``order`` (all columns kept)."""
    rest = [c for c in batch.columns if c not in keys]
    return fold_batches(batch, keys, order, [], rest)


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """Rows to add: the first batch row of every key not yet stored (first write wins)."""
    first = first_per_key(batch, keys, order)
    return first.join(target.select(*keys), keys, "left_anti")


def append_quotes(stored: DataFrame, batch: DataFrame, keys: list[str], order: Column,
                  time_col: str = "last_update") -> DataFrame:
    """Quote rows to append to a history keyed on ``keys`` plus a non-null time.

    A row repeating a stored key, or an earlier batch row's key, with a
    non-null time is skipped. Rows without a time are always appended
    (replays the history cannot tell apart).
    """
    full = keys + [time_col]
    timed = batch.where(F.col(time_col).isNotNull())
    untimed = batch.where(F.col(time_col).isNull())
    stored_keys = stored.where(F.col(time_col).isNotNull()).select(*full)
    new_timed = first_per_key(timed, full, order).join(stored_keys, full, "left_anti")
    return new_timed.unionByName(untimed.select(*new_timed.columns))
