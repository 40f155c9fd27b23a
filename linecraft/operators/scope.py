"""Scoping filters: which games, quotes, seasons and players a job works on."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.functions.sequence import number_rows
from linecraft.sports import BOOKMAKERS, SportSpec


def upcoming_games(games: DataFrame, sport_key: str, as_of: dt.datetime) -> DataFrame:
    """One sport's games from midnight (UTC) of ``as_of`` onward, numbered in start order."""
    day_start = F.date_trunc("day", F.lit(as_of).cast("timestamp"))
    chosen = games.where((F.col("sport") == sport_key) & (F.col("commence_time") >= day_start))
    seq = number_rows(chosen, [], [F.col("commence_time"), F.col("game_id")])
    return seq.select("seq", "game_id", "commence_time", "home_team", "away_team")


def odds_scope(quotes: DataFrame, games: DataFrame, spec: SportSpec, markets=None, bookmakers=BOOKMAKERS,
               date_from=None, date_to=None, market_col: str = "prop_type") -> DataFrame:
    """Quotes of a sport's games in the configured markets and bookmakers.

    Dates, when given, bound the game's UTC start date inclusively.
    """
    markets = spec.markets if markets is None else markets
    g = games.where(F.col("sport") == spec.sport_key)
    day = F.to_date(F.col("commence_time"))
    if date_from is not None:
        g = g.where(day >= F.lit(date_from).cast("date"))
    if date_to is not None:
        g = g.where(day <= F.lit(date_to).cast("date"))
    scoped = quotes.where(F.col(market_col).isin(*markets) & F.col("bookmaker").isin(*bookmakers))
    return scoped.join(g.select("game_id"), "game_id", "left_semi")


_NBA_SEASON = re.compile(r"^(\d{4})-(\d{2})$")
_MLB_SEASON = re.compile(r"^(\d{4})$")


def nba_seasons(start: str, end: str) -> list[str]:
    """Every ``YYYY-YY`` season from start to end inclusive; bad input is an error."""
    years = []
    for s in (start, end):
        m = _NBA_SEASON.match(s or "")
        if not m or int(m.group(2)) != (int(m.group(1)) + 1) % 100:
            raise ValueError(f"bad season {s!r}: expected YYYY-YY with the next year")
        years.append(int(m.group(1)))
    if years[1] < years[0]:
        raise ValueError(f"season range reversed: {start} > {end}")
    return [f"{y}-{(y + 1) % 100:02d}" for y in range(years[0], years[1] + 1)]


def mlb_seasons(start: str, end: str) -> list[str]:
    years = []
    for s in (start, end):
        if not _MLB_SEASON.match(s or ""):
            raise ValueError(f"bad season {s!r}: expected YYYY")
        years.append(int(s))
    if years[1] < years[0]:
        raise ValueError(f"season range reversed: {start} > {end}")
    return [str(y) for y in range(years[0], years[1] + 1)]


def season_scope(logs: DataFrame, start: str, end: str, baseball: bool = False) -> DataFrame:
    """Logs of the seasons in a validated range.

    Baseball seasons are years, and game dates must fall between 15 March
    and 15 November of the season's year.
    """
    if not baseball:
        return logs.where(F.col("season").isin(*nba_seasons(start, end)))
    seasons = mlb_seasons(start, end)
    year = F.col("season").cast("int")
    lo = F.make_date(year, F.lit(3), F.lit(15))
    hi = F.make_date(year, F.lit(11), F.lit(15))
    return logs.where(F.col("season").isin(*seasons) & F.col("game_date").between(lo, hi))


def tracked_players(props: DataFrame, mappings: DataFrame, logs: DataFrame, season: str,
                    min_minutes: float = 20.0) -> DataFrame:
    """Players worth ingesting logs for: a mapped prop, or over 20 minutes a game this season.

    When neither set has anyone, a single null row means "no filter".
    """
    names = props.select(F.col("player_name").alias("odds_api_name")).distinct()
    mapped = (names.join(mappings.select("odds_api_name", "nba_player_id"), "odds_api_name")
              .select(F.col("nba_player_id").alias("player_id")))
    busy = (logs.where(F.col("season") == season).groupBy("player_id").agg(F.avg("min").alias("m"))
            .where(F.col("m") > min_minutes).select("player_id"))
    ids = mapped.unionByName(busy).where(F.col("player_id").isNotNull()).distinct()
    none = (ids.agg(F.count("*").alias("n")).where(F.col("n") == 0)
            .select(F.lit(None).cast("bigint").alias("player_id")))
    return ids.unionByName(none)
