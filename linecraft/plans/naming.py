"""Player name resolution over a store of tables.

A run maps bookmaker spellings that have no player yet, keeps the mappings and the spellings that it could not map, and fills the
player ids of stored props. Props lie in partitions by fetch day and run; only those that hold a row to fill are written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators import names, payloads as pl
from linecraft.plans.entities import mlb_candidates
from linecraft.session import scratch_path, stored_copy
from linecraft.sources.store import Store, rewrite_partitions
from linecraft.sources.tables import Tables
from linecraft.sports import MLB, NBA, SportSpec

#: Where each sport keeps its mappings; reports of unmapped spellings have the same name.
MAPPINGS = {NBA.sport_key: "player_name_mappings", MLB.sport_key: "mlb_player_name_mappings"}
PARTITIONS = ["fetch_date", "run"]


def fill_stored_props(store: Store, games: DataFrame, mappings: DataFrame, spec: SportSpec) -> DataFrame:
    """Fills missing player ids in the stored props and returns the partitions (fetch_date, run) that were rewritten.

    Partitions without a row to fill are read on four columns only and keep their files.
    """
    path, id_col = store.path("player_props"), spec.player_id_col
    known = (mappings.where(F.col(id_col).isNotNull()).groupBy("odds_api_name").agg(F.min(id_col).alias(id_col)))
    unfilled = store.spark.read.parquet(path).where(F.col(id_col).isNull() & F.col("fetch_date").isNotNull())
    changed = (unfilled.select(*PARTITIONS, "game_id", "player_name").distinct()
               .join(known.select(F.col("odds_api_name").alias("player_name")), "player_name", "left_semi")
               .join(games.where(F.col("sport") == spec.sport_key).select("game_id"), "game_id", "left_semi")
               .select(*PARTITIONS).distinct().checkpoint())
    rewrite_partitions(store.spark, path, PARTITIONS, changed, lambda rows: names.fill_player_ids(rows, games, known, spec))
    return changed


def resolve_stored_names(store: Store, spec: SportSpec, run: str, roster: DataFrame,
                         created_at: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """The mappings that this run adds, and the partitions of props that it rewrites.

    Mappings are stored before ids are filled, and ids are filled from all of them: a run that stops in between is completed by
    its retry or by the next run. Existing mappings and ids never change.
    """
    table, games, props = MAPPINGS[spec.sport_key], store.keyed("games"), store.history("player_props")
    stored = store.keyed(table)
    if spec is NBA:
        candidates = names.unmapped_names(props, games, stored, NBA)
    else:
        candidates = mlb_candidates(props, games)
        if stored is not None:
            candidates = candidates.join(stored.select(F.col("odds_api_name").alias("player_name")), "player_name", "left_anti")
    candidates = candidates.checkpoint()  # distinct names: the props are not read again for the two searches
    new, unmatched = names.resolve(candidates, roster, spec.player_id_col, created_at)
    mappings = stored_copy(new if stored is None else stored.unionByName(new, allowMissingColumns=True), "mappings")
    store.save(run, {table: mappings}, {}, {table: unmatched})
    return new, fill_stored_props(store, games, mappings, spec)


def partitioned_store(spark: SparkSession, t: Tables) -> Store:
    """A new store whose props are a copy of the stored ones, by fetch day."""
    store = Store(spark, t.replace(player_props=t.player_props.limit(0)), scratch_path(spark, "names"))
    store.save("first", {}, {"player_props": t.player_props}, {})
    return store


def name_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolves basketball names over a partitioned copy of the props and returns the new mappings."""
    t = Tables(spark, tables_dir)
    return resolve_stored_names(partitioned_store(spark, t), NBA, "resolution", t.players)[0]


def mlb_name_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolves baseball names over a partitioned copy of the props and returns the new mappings."""
    t = Tables(spark, tables_dir)
    roster = pl.parse_mlb_players(t.raw_api_responses)
    return resolve_stored_names(partitioned_store(spark, t), MLB, "resolution", roster)[0]
