"""How much each team allows its opponents, by the position of the players who scored against it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.functions.columns import matchup_home_away
from linecraft.operators.features import trailing_history

POSITION_GROUPS = ("G", "F", "C")
ALLOWED = ("pts", "reb", "ast")
GAMES = 10


def allowed_per_game(logs: DataFrame, players: DataFrame) -> DataFrame:
    """One row per team and game: each stat that guards, forwards and centres had against the team (0 if none)."""
    home, away = matchup_home_away(F.col("matchup"))
    opponent = F.when(F.col("matchup").contains(" vs. "), away).otherwise(home)
    against = logs.select("player_id", "nba_game_id", "game_date", opponent.alias("team_abbreviation"), *ALLOWED).where(
        F.col("team_abbreviation").isNotNull())
    groups = players.select("player_id", F.substring_index("position", "-", 1).alias("position_group"))
    sums = [F.coalesce(F.sum(F.when(F.col("position_group") == g, F.col(s))), F.lit(0)).alias(f"{g}_{s}")
            for g in POSITION_GROUPS for s in ALLOWED]
    return against.join(groups, "player_id", "left").groupBy("team_abbreviation", "game_date", "nba_game_id").agg(*sums)


def opponent_defense(logs: DataFrame, players: DataFrame) -> DataFrame:
    """Averages allowed over the last ten games strictly before each date on which a team plays, per position group."""
    games = allowed_per_game(logs, players).checkpoint()
    stats = tuple(f"{g}_{s}" for g in POSITION_GROUPS for s in ALLOWED)
    dates = games.select("team_abbreviation", "game_date").distinct()
    history = trailing_history(dates, games, key="team_abbreviation", stats=stats, windows=(GAMES,))
    rows = [F.struct(F.lit(g).alias("position_group"), F.least(F.coalesce("hist.games", F.lit(0)), F.lit(GAMES)).alias("games"),
                     *(F.col(f"hist.{g}_{s}_avg{GAMES}").alias(f"{s}_allowed_{GAMES}g") for s in ALLOWED))
            for g in POSITION_GROUPS]
    return history.select("team_abbreviation", "game_date", F.inline(F.array(*rows)))
