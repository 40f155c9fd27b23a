"""Linking odds-feed games to stats-feed game ids.

Stats games come from team-log matchups (date, home and away
abbreviations). An odds game matches when its New York date is within one
day and its team names contain the abbreviations, ignoring case. Pairs are
accepted one to one in order of date distance, then odds game id, then
stats id.

Candidate pairs come from an equi-join: each odds game is expanded into its
three candidate dates and every substring of its home-team name with an
abbreviation's length, and joined on (date, home abbreviation); the away
abbreviation is a residual test. The one-to-one greedy choice is computed as
rounds of mutual best pairs: a pair that is the first remaining pair of both
its games is exactly the pair the ordered greedy scan accepts, so each
round accepts those, drops their other pairs and repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.functions.columns import matchup_home_away, new_york_date
from linecraft.sports import NBA

def game_keys(team_logs: DataFrame) -> DataFrame:
    """Distinct (stats id, date, home, away) parsed from team-log matchups."""
    home, away = matchup_home_away(F.col("matchup"))
    parsed = team_logs.select("nba_game_id", "game_date", home.alias("home_abbr"), away.alias("away_abbr"))
    return (parsed.where(F.col("home_abbr").isNotNull() & F.col("away_abbr").isNotNull()
                         & (F.col("home_abbr") != "") & (F.col("away_abbr") != ""))
            .distinct())


def candidate_pairs(games: DataFrame, keys: DataFrame, teams: DataFrame | None = None) -> DataFrame:
    """Odds game / stats game pairs within one day whose teams match, with their distance."""
    targets = games.where((F.col("sport") == NBA.sport_key) & F.col("nba_game_id").isNull()).select(
        "game_id", "home_team", "away_team", new_york_date(F.col("commence_time")).alias("odds_date"))
    taken = games.where(F.col("nba_game_id").isNotNull()).select("nba_game_id").distinct()
    stats = keys.join(taken, "nba_game_id", "left_anti")
    shifted = targets.select("*", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("shift")).withColumn(
        "game_date", F.date_add("odds_date", F.col("shift")))
    if teams is not None:
        names = teams.select(F.col("abbreviation"), F.col("full_name"))
        s = (stats.join(names.withColumnsRenamed({"abbreviation": "home_abbr", "full_name": "home_team"}), "home_abbr")
             .join(names.withColumnsRenamed({"abbreviation": "away_abbr", "full_name": "away_team"}), "away_abbr"))
        pairs = shifted.join(s, ["game_date", "home_team", "away_team"])
    else:
        # abbreviation lengths: a handful of distinct values
        lengths = sorted(r[0] for r in stats.select(F.length("home_abbr")).distinct().collect())
        if not lengths:
            return stats.select("nba_game_id", F.lit(None).cast("string").alias("game_id"),
                                F.lit(0).alias("dist")).limit(0).select("game_id", "nba_game_id", "dist")
        subs = (shifted.select("*", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("n"))
                .select("*", F.explode(F.expr(
                    "transform(sequence(1, greatest(length(home_team) - n + 1, 1)),"
                    " p -> lower(substring(home_team, p, n)))")).alias("home_sub"))
                .drop("n").distinct())
        s = stats.withColumn("home_sub", F.lower("home_abbr"))
        pairs = subs.join(s, ["game_date", "home_sub"]).where(
            F.lower("away_team").contains(F.lower(F.col("away_abbr"))))
    return pairs.select("game_id", "nba_game_id", F.abs("shift").alias("dist")).distinct()


def greedy_one_to_one(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """Accepted (game_id, nba_game_id) pairs of the ordered greedy matching.

    The globally first remaining pair is always a mutual best pair, so every
    round accepts at least one pair and the loop ends when no pair remains.
    Each round's state is checkpointed to cut the lineage.
    """
    order = [F.col("dist"), F.col("game_id"), F.col("nba_game_id")]
    remaining = pairs.checkpoint()
    accepted = pairs.select("game_id", "nba_game_id").limit(0)
    while remaining.limit(1).count() > 0:
        by_game = Window.partitionBy("game_id").orderBy(*order)
        by_stat = Window.partitionBy("nba_game_id").orderBy(*order)
        ranked = remaining.withColumn("_g", F.row_number().over(by_game)).withColumn(
            "_s", F.row_number().over(by_stat))
        mutual = ranked.where((F.col("_g") == 1) & (F.col("_s") == 1)).select("game_id", "nba_game_id").checkpoint()
        accepted = accepted.unionByName(mutual)
        remaining = (remaining.join(mutual.select("game_id"), "game_id", "left_anti")
                     .join(mutual.select("nba_game_id"), "nba_game_id", "left_anti").checkpoint())
    return accepted


def link_games(spark: SparkSession, games: DataFrame, team_logs: DataFrame,
               teams: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Games with newly linked stats ids, and the stats games left unlinked."""
    keys = game_keys(team_logs)
    links = greedy_one_to_one(spark, candidate_pairs(games, keys, teams))
    linked = (games.join(links.withColumnRenamed("nba_game_id", "_link"), "game_id", "left")
              .withColumn("nba_game_id", F.coalesce(F.col("nba_game_id"), F.col("_link"))).drop("_link")
              .select(*games.columns))
    unlinked = keys.join(linked.where(F.col("nba_game_id").isNotNull()).select("nba_game_id").distinct(),
                         "nba_game_id", "left_anti")
    return linked, unlinked
