"""One basketball day from stored files: features, scores and picks in the morning, grades and recap on the next day."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators import features as feat
from linecraft.plans.ledger import settle_stored_ledger, stored_ledger
from linecraft.plans.modeling import NothingScored, pick_rows, production_run, ranked_picks, score_features
from linecraft.sources import feature_store, ledger as ledger_store
from linecraft.sources.registry import ModelRegistry
from linecraft.sources.tables import Tables
from linecraft.sports import NBA

PICKS_AT, GRADED_AT = dt.time(16, 0), dt.time(6, 0)


def latest_labelled_date(t: Tables) -> dt.date:
    """The newest date on which some prop has a result."""
    results = feat.label_props(feat.current_lines(t.player_props, t.games), t.player_game_logs)
    return results.where(F.col("actual_result").isNotNull()).agg(F.max("game_date")).first()[0]


def morning_run(spark: SparkSession, t: Tables, root: str, day: dt.date, registry: ModelRegistry) -> None:
    """Stores the day's features as known before its games, scores them from there, and replaces the day's picks."""
    earlier = t.player_game_logs.where(F.col("game_date") < F.lit(day))
    feature_store.write_features(feat.build_features(t.player_props, t.games, earlier, game_date=day), os.path.join(root, "features"))
    scored = score_features(spark, feature_store.read_day(spark, os.path.join(root, "features"), day), registry).checkpoint()
    if scored.isEmpty():
        raise NothingScored(f"no row of {day} belongs to a prop type with a production model")
    ranked = ranked_picks(scored.withColumn("id", F.monotonically_increasing_id()))
    # a pick's id follows all ids of other days, so that a second run of the day gives the same
    ledger = ledger_store.read_ledger(spark, os.path.join(root, "ledger"))
    others = ledger.where(~((F.col("sport") == NBA.label) & (F.col("game_date") == F.lit(day))))
    last = others.agg(F.max("id")).first()[0] or 0
    picks = pick_rows(ranked, dt.datetime.combine(day, PICKS_AT)).withColumn("id", F.col("rank") + F.lit(last))
    ledger_store.publish_day(picks, NBA.label, day, os.path.join(root, "ledger"))


def run_day(spark: SparkSession, t: Tables, root: str, day: dt.date, registry: ModelRegistry) -> DataFrame:
    """Both runs of a day on the files under ``root``; returns the day's picks afterwards. Running it again changes nothing."""
    morning_run(spark, t, root, day, registry)
    next_day = day + dt.timedelta(days=1)
    settle_stored_ledger(spark, t, root, next_day, dt.datetime.combine(next_day, GRADED_AT))
    ledger = ledger_store.read_ledger(spark, os.path.join(root, "ledger"))
    return ledger.where((F.col("sport") == NBA.label) & (F.col("game_date") == F.lit(day)))


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest day with results, on a copy of the ledger and with models that know only earlier dates."""
    t = Tables(spark, tables_dir)
    day = latest_labelled_date(t)
    picks = run_day(spark, t, stored_ledger(spark, t), day, production_run(spark, tables_dir, day).registry)
    return picks.select("game_date", "player_name", "prop_type", "bookmaker", "line", "implied_prob", "model_prob", "rank",
                        "actual_result", "actual_stat_value")
