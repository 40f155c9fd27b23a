"""Sport settings shared by every job.

One frozen ``SportSpec`` per sport replaces per-sport copies of the same code:
it names the odds-feed sport key, the raw-log endpoint prefix, the player id
column on props, and the prop markets the jobs track.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Markets that describe a whole game; every other market key is a player prop.
GAME_MARKETS = ("h2h", "spreads", "totals")

# Bookmakers the feeds are configured to request.
BOOKMAKERS = ("draftkings", "fanduel", "betmgm")

# Basketball prop market -> box-score stat column graded against its line.
NBA_PROP_STATS = {
    "player_points": "pts",
    "player_rebounds": "reb",
    "player_assists": "ast",
    "player_threes": "fg3m",
    "player_threes_attempts": "fg3a",
}

# Baseball prop market -> batter-log column graded against its line.
MLB_PROP_STATS = {
    "batter_hits": "hits",
    "batter_total_bases": "total_bases",
    "batter_home_runs": "home_runs",
}

# The stat columns carried by rolling features, in a fixed order.
NBA_STATS = ("pts", "reb", "ast", "fg3m", "fg3a")

# Labels used in recaps for the basketball prop markets.
NBA_PROP_LABELS = {
    "player_points": "Points",
    "player_rebounds": "Rebounds",
    "player_assists": "Assists",
    "player_threes": "3-Pointers",
    "player_threes_attempts": "3PA",
}

# Prop-type vocabulary of the unified model, sorted; the code is the index.
PROP_TYPE_VOCABULARY = (
    "player_assists", "player_points", "player_rebounds", "player_threes",
    "player_threes_attempts",
)

# Fuzzy name score at or above which a bookmaker name is mapped (inclusive).
NAME_MATCH_THRESHOLD = 95.0

# Daily picks published, and the age in days after which a pending pick expires.
TOP_N = 10
STALE_AFTER_DAYS = 7

# Model settings.
MODEL_FEATURES = (
    "implied_prob_over", "line_movement", "rolling_avg_5g", "rolling_avg_10g",
    "rolling_avg_20g", "rolling_std_10g", "is_home", "rest_days",
)
IMPUTED_FEATURES = (
    "line_movement", "rolling_avg_5g", "rolling_avg_10g", "rolling_avg_20g",
    "rolling_std_10g", "rest_days",
)
VALIDATION_DAYS = 2
MIN_ROWS_PER_PROP = 50
MIN_ROWS_UNIFIED = 100
MODEL_NAME_PREFIX = "nba_prop_model_"


@dataclass(frozen=True)
class SportSpec:
    sport_key: str              # games.sport
    label: str                  # recommendations.sport
    endpoint_prefix: str        # raw-log endpoint prefix of the odds feed
    player_id_col: str          # id column on player_props
    markets: tuple = field(default_factory=tuple)

    def endpoint(self, name: str) -> str:
        return f"{self.endpoint_prefix}{name}"


NBA = SportSpec("basketball_nba", "NBA", "", "nba_player_id",
                ("player_points", "player_rebounds", "player_assists"))
MLB = SportSpec("baseball_mlb", "MLB", "mlb_", "mlb_player_id",
                ("batter_hits", "batter_total_bases", "batter_home_runs"))

SPORTS = {NBA.sport_key: NBA, MLB.sport_key: MLB}


def sport(key: str) -> SportSpec:
    try:
        return SPORTS[key]
    except KeyError:
        raise ValueError(f"unknown sport {key!r}") from None
