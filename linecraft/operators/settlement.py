"""Settling picks against box scores, and the reports built on the pick ledger.

A pending pick (no result, not settled) dated before the run date is graded
with the player's stat from the box score of that date: a hit when the stat
is strictly above the line. Picks that still cannot be graded more than
seven days after their game are closed without a result. Reports summarise a
date's top ten and accuracy over all graded picks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linecraft.functions.columns import map_lookup, stat_for_prop
from linecraft.functions.sequence import number_rows
from linecraft.sports import NBA, NBA_PROP_LABELS, NBA_PROP_STATS, NBA_STATS, STALE_AFTER_DAYS, TOP_N


def _pending(ledger: DataFrame, sport_label: str) -> Column:
    return ((F.col("sport") == sport_label) & F.col("actual_result").isNull() & F.col("settled_at").isNull())


def settle_picks(ledger: DataFrame, mappings: DataFrame, logs: DataFrame, as_of: dt.date,
                 settled_time: dt.datetime, sport_label: str = NBA.label) -> DataFrame:
    """Grades of pending picks that get a stat: id, date, result, stat, settled time.

    With two logs on the pick's date, the lowest stats game id that has the
    stat wins. Unknown prop types, unmapped names, missing logs and null
    stats stay pending (no row).
    """
    pending = ledger.where(_pending(ledger, sport_label) & (F.col("game_date") < F.lit(as_of).cast("date"))
                           & F.col("prop_type").isin(*NBA_PROP_STATS))
    m = mappings.select(F.col("odds_api_name").alias("player_name"), F.col("nba_player_id").alias("player_id"))
    day_logs = logs.select("player_id", F.col("game_date"), "nba_game_id", *NBA_STATS)
    j = (pending.select("id", "player_name", "prop_type", "line", "game_date").join(m, "player_name")
         .join(day_logs, ["player_id", "game_date"]))
    with_stat = j.withColumn("_stat", stat_for_prop(F.col("prop_type"), NBA_PROP_STATS)).where(F.col("_stat").isNotNull())
    first = with_stat.groupBy("id", "game_date", "line").agg(F.min_by("_stat", "nba_game_id").alias("stat"))
    return first.select(
        "id", "game_date", (F.col("stat").cast("decimal(10,2)") > F.col("line")).alias("actual_result"),
        F.col("stat").cast("decimal(10,2)").alias("actual_stat_value"),
        F.lit(settled_time).cast("timestamp").alias("settled_at"))


def expire_picks(ledger: DataFrame, graded: DataFrame, as_of: dt.date, settled_time: dt.datetime,
                 sport_label: str = NBA.label, stale_after: int = STALE_AFTER_DAYS) -> DataFrame:
    """Picks still pending after grading and older than ``stale_after`` days: closed with no result."""
    cutoff = F.date_sub(F.lit(as_of).cast("date"), stale_after)
    still = ledger.where(_pending(ledger, sport_label) & (F.col("game_date") < cutoff)).join(
        graded.select("id"), "id", "left_anti")
    return still.select("id", "game_date", F.lit(settled_time).cast("timestamp").alias("settled_at"))


def apply_settlement(ledger: DataFrame, graded: DataFrame, expired: DataFrame) -> DataFrame:
    """The ledger after a run: graded and expired picks updated, everything else unchanged."""
    g = graded.select("id", F.col("actual_result").alias("_res"), F.col("actual_stat_value").alias("_stat"),
                      F.col("settled_at").alias("_g_at"))
    e = expired.select("id", F.col("settled_at").alias("_e_at"))
    j = ledger.join(g, "id", "left").join(e, "id", "left")
    graded_now = F.col("_g_at").isNotNull()
    return j.select(*[
        (F.when(graded_now, F.col("_res")).otherwise(F.col(c)).alias(c) if c == "actual_result" else
         F.when(graded_now, F.col("_stat")).otherwise(F.col(c)).alias(c) if c == "actual_stat_value" else
         F.coalesce(F.col("_g_at"), F.col("_e_at"), F.col(c)).alias(c) if c == "settled_at" else F.col(c))
        for c in ledger.columns])


def completed_dates(after: DataFrame, graded: DataFrame, expired: DataFrame | None = None,
                    sport_label: str = NBA.label, include_expired: bool = False, top_n: int = TOP_N) -> DataFrame:
    """Dates graded in this run whose top picks hold no pending pick any more."""
    dates = graded.select("game_date")
    if include_expired and expired is not None:
        dates = dates.unionByName(expired.select("game_date"))
    dates = dates.distinct()
    open_top = (after.where((F.col("sport") == sport_label) & (F.col("rank") <= top_n) & F.col("settled_at").isNull())
                .select("game_date").distinct())
    return dates.join(open_top, "game_date", "left_anti")


def top_picks(ledger: DataFrame, top_n: int = TOP_N) -> DataFrame:
    return ledger.where(F.col("rank") <= top_n)


def recap_columns() -> list[Column]:
    """A pick's columns as they read in a recap message."""
    label = F.coalesce(map_lookup(NBA_PROP_LABELS, F.col("prop_type")), F.col("prop_type"))
    status = (F.when(F.col("actual_result"), F.lit("hit")).when(~F.col("actual_result"), F.lit("miss"))
              .otherwise(F.lit("unknown")))
    stat = F.when(F.col("actual_result").isNotNull() & F.col("actual_stat_value").isNotNull(),
                  F.col("actual_stat_value").cast("bigint").cast("string")).otherwise(F.lit("—"))
    edge = F.when(F.col("edge").isNotNull(),
                  F.format_string("%+.3f", F.bround(F.col("edge"), 3).cast("double"))).otherwise(F.lit("n/a"))
    line = F.concat(F.lit("O "), F.col("line").cast("double").cast("string"))
    return [F.col("seq"), F.col("rank"), F.col("player_name"), label.alias("prop_label"), line.alias("line_text"),
            status.alias("status"), stat.alias("stat_text"), edge.alias("edge_text")]


def recap_rows(ledger: DataFrame, game_date: dt.date, sport_label: str = NBA.label, top_n: int = TOP_N) -> DataFrame:
    """A date's top picks in rank order, formatted for a recap message."""
    rows = top_picks(ledger, top_n).where((F.col("sport") == sport_label)
                                          & (F.col("game_date") == F.lit(game_date).cast("date")))
    return number_rows(rows, [], [F.col("rank"), F.col("id")], "seq").select(*recap_columns())


def recaps(ledger: DataFrame, dates: DataFrame, sport_label: str = NBA.label, top_n: int = TOP_N) -> DataFrame:
    """``recap_rows`` of every date in ``dates``, with the date."""
    rows = top_picks(ledger, top_n).where(F.col("sport") == sport_label).join(dates.select("game_date"), "game_date", "left_semi")
    return number_rows(rows, ["game_date"], [F.col("rank"), F.col("id")], "seq").select("game_date", *recap_columns())


def recap_summary(ledger: DataFrame, sport_label: str = NBA.label, top_n: int = TOP_N) -> DataFrame:
    """Per date: top picks, hits, graded, hit percentage (half to even) and average edge."""
    rows = top_picks(ledger, top_n).where(F.col("sport") == sport_label)
    agg = rows.groupBy("game_date").agg(
        F.count("*").alias("picks"), F.count_if(F.col("actual_result")).alias("hits"),
        F.count("actual_result").alias("graded"), F.sum(F.col("edge").cast("double")).alias("_edge_sum"))
    pct = F.when(F.col("graded") == 0, F.lit(0)).otherwise(
        F.bround(F.lit(100.0) * F.col("hits") / F.col("graded"), 0).cast("int"))
    return agg.select("game_date", "picks", "hits", "graded", pct.alias("hit_pct"),
                      (F.coalesce(F.col("_edge_sum"), F.lit(0.0)) / F.col("picks")).alias("avg_edge"))


def pick_mix(ledger: DataFrame, top_n: int = TOP_N) -> DataFrame:
    return top_picks(ledger, top_n).groupBy("sport", "game_date", "prop_type").agg(F.count("*").alias("n"))


def pick_accuracy_summary(ledger: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Hit rate and mean edge of hits and misses per sport and prop type, over graded picks."""
    graded = ledger.where(F.col("actual_result").isNotNull())
    edge = F.col("edge").cast("double")
    top = F.col("rank") <= top_n
    agg = graded.groupBy("sport", "prop_type").agg(
        F.count("*").alias("graded"), F.count_if(F.col("actual_result")).alias("hits"),
        F.avg(F.when(F.col("actual_result"), edge)).alias("avg_edge_hit"),
        F.avg(F.when(~F.col("actual_result"), edge)).alias("avg_edge_miss"),
        F.count_if(top).alias("_top_graded"), F.count_if(top & F.col("actual_result")).alias("_top_hits"))
    return agg.select(
        "sport", "prop_type", "graded", "hits", (F.col("hits") / F.col("graded")).alias("hit_rate"),
        "avg_edge_hit", "avg_edge_miss",
        F.when(F.col("_top_graded") > 0, F.col("_top_hits") / F.col("_top_graded")).alias("top10_hit_rate"))


def pick_returns(picks: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Profit per sport and day of staking one unit on every graded pick at the price behind its implied probability.

    ``drawdown`` is how far the running profit lies below its highest value so far, 0 included. The windows run over one
    row per sport and day.
    """
    graded = picks.where(F.col("actual_result").isNotNull() & (F.col("implied_prob") > 0))
    # 27 decimals in the quotient, so that rounding to 4 happens once
    won = F.round(F.lit(1).cast("decimal(21,20)") / F.col("implied_prob").cast("decimal(6,4)") - F.lit(1), 4)
    money = "decimal(18,4)"
    profit = F.when(F.col("actual_result"), won.cast(money)).otherwise(F.lit(-1).cast(money))
    days = graded.groupBy("sport", "game_date").agg(
        F.count("*").alias("bets"), F.sum(profit).cast(money).alias("profit"),
        F.coalesce(F.sum(F.when(F.col("rank") <= top_n, profit)), F.lit(0)).cast(money).alias("top10_profit"))
    so_far = Window.partitionBy("sport").orderBy("game_date")
    running = days.withColumn("running_profit", F.sum("profit").over(so_far).cast(money))
    peak = F.greatest(F.max("running_profit").over(so_far), F.lit(0).cast(money))
    return running.withColumn("drawdown", (peak - F.col("running_profit")).cast(money))
