"""Payloads to rows: flattening the landed feed responses.

Every payload is parsed with an explicit schema (never inferred). Numbers
and times are read as text and converted with ``try_cast``, so a malformed
value becomes null instead of failing the job or nulling the whole record.
``posexplode`` keeps each record's position in its payload, which is the
ingest order used to break ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.sources.raw import latest_per_endpoint, newest_per_key, successes
from linecraft.sports import GAME_MARKETS

S = T.StringType()


def _struct(*names, **typed) -> T.StructType:
    fields = [T.StructField(n, S) for n in names]
    fields += [T.StructField(n, t) for n, t in typed.items()]
    return T.StructType(fields)


EVENT = _struct("id", "sport_key", "commence_time", "home_team", "away_team")
OUTCOME = _struct("name", "description", "price", "point")
MARKET = _struct("key", "last_update", outcomes=T.ArrayType(OUTCOME))
BOOKMAKER = _struct("key", markets=T.ArrayType(MARKET))
ODDS_GAME = _struct("id", "sport_key", "home_team", "away_team", bookmakers=T.ArrayType(BOOKMAKER))
SCORE_GAME = _struct("id", "completed", "last_update", "home_team", "away_team",
                     scores=T.ArrayType(_struct("name", "score")))

NBA_TEAM = _struct("team_id", "full_name", "abbreviation", "city", "nickname")
NBA_PLAYER = _struct("player_id", "full_name", "position", "team_id", "team_abbreviation", "is_active")
NBA_PLAYER_LOG_FIELDS = (
    "player_id", "nba_game_id", "season", "game_date", "matchup", "team_id", "wl", "min", "fgm", "fga",
    "fg_pct", "fg3m", "fg3a", "fg3_pct", "ftm", "fta", "ft_pct", "usg_pct", "pts", "reb", "oreb", "dreb",
    "ast", "blk", "stl", "tov", "pf", "plus_minus")
NBA_PLAYER_LOG = _struct(*NBA_PLAYER_LOG_FIELDS)
NBA_TEAM_LOG = _struct("team_id", "team_abbreviation", "nba_game_id", "season", "game_date", "matchup",
                       "wl", "pts", "plus_minus")
NBA_TEAM_SEASON = _struct("team_id", "team_name", "season", "pace", "off_rating", "def_rating", "opp_pts_pg")

_NAME = _struct("name")
_CODE = _struct("code")
_ABBR = _struct("abbreviation")
MLB_TEAMS = T.StructType([T.StructField("teams", T.ArrayType(T.StructType([
    T.StructField("id", S), T.StructField("name", S), T.StructField("abbreviation", S),
    T.StructField("league", _NAME), T.StructField("division", _NAME)])))])
MLB_PEOPLE = T.StructType([T.StructField("people", T.ArrayType(T.StructType([
    T.StructField("id", S), T.StructField("fullName", S), T.StructField("primaryPosition", _ABBR),
    T.StructField("batSide", _CODE), T.StructField("pitchHand", _CODE),
    T.StructField("currentTeam", _struct("id")), T.StructField("active", S)])))])
_SIDE_TEAM = T.StructType([T.StructField("team", _struct("id", "abbreviation"))])
MLB_SCHEDULE = T.StructType([T.StructField("dates", T.ArrayType(T.StructType([
    T.StructField("date", S),
    T.StructField("games", T.ArrayType(T.StructType([
        T.StructField("gamePk", S),
        T.StructField("status", _struct("abstractGameState")),
        T.StructField("teams", T.StructType([T.StructField("home", _SIDE_TEAM),
                                             T.StructField("away", _SIDE_TEAM)]))])))])))])
BATTING_FIELDS = ("plateAppearances", "atBats", "hits", "doubles", "triples", "homeRuns", "rbi", "runs",
                  "baseOnBalls", "strikeOuts", "stolenBases", "totalBases")
_BOX_PLAYER = T.StructType([T.StructField("person", _struct("id")),
                            T.StructField("stats", T.StructType([T.StructField("batting", _struct(*BATTING_FIELDS))]))])
_BOX_SIDE = T.StructType([T.StructField("team", _struct("id")),
                          T.StructField("players", T.MapType(S, _BOX_PLAYER))])
MLB_BOXSCORE = T.StructType([T.StructField("teams", T.StructType([
    T.StructField("home", _BOX_SIDE), T.StructField("away", _BOX_SIDE)]))])


def ts(c: Column) -> Column:
    """An ISO-8601 UTC time string as a timestamp; null when it does not parse."""
    return c.try_cast("timestamp")


def money(c: Column) -> Column:
    return c.try_cast("decimal(10,2)")


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def _list(schema: T.DataType) -> Column:
    """The response as a list of records; null if it is anything else, such as an object with a quota message."""
    return F.when(F.col("response").rlike(r"^\s*\["), F.from_json("response", T.ArrayType(schema)))


def records(raw: DataFrame, schema: T.DataType, extra: tuple = ()) -> DataFrame:
    """One row per element of each payload's top-level list: raw id, position, record."""
    parsed = raw.select(F.col("id").alias("raw_id"), "fetched_at", *extra,
                        _list(schema).alias("_arr"))
    return parsed.select("raw_id", "fetched_at", *extra, F.posexplode("_arr").alias("pos", "r"))


def rejects(raw: DataFrame, schema: T.DataType) -> DataFrame:
    """Success rows whose response does not parse as the expected list."""
    return (raw.select("id", "endpoint", _list(schema).alias("_arr"))
            .where(F.col("_arr").isNull()).select("id", "endpoint"))


# --- odds feed ---------------------------------------------------------------

def flatten_events(raw: DataFrame, endpoints=("events", "mlb_events")) -> DataFrame:
    """Every successful events payload as game rows, repeats across payloads kept."""
    recs = records(successes(raw, endpoints), EVENT)
    return recs.select(
        "raw_id", "fetched_at", "pos", F.col("r.id").alias("game_id"), F.col("r.sport_key").alias("sport"),
        ts(F.col("r.commence_time")).alias("commence_time"), F.col("r.home_team").alias("home_team"),
        F.col("r.away_team").alias("away_team"))


def _outcomes(raw: DataFrame, endpoints) -> DataFrame:
    games = records(successes(raw, endpoints), ODDS_GAME)
    books = games.select("raw_id", "fetched_at", F.col("pos").alias("game_pos"), F.col("r.id").alias("game_id"),
                         F.posexplode("r.bookmakers").alias("book_pos", "b"))
    markets = books.select("raw_id", "fetched_at", "game_pos", "game_id", "book_pos",
                           F.col("b.key").alias("bookmaker"), F.posexplode("b.markets").alias("market_pos", "m"))
    outs = markets.select("raw_id", "fetched_at", "game_pos", "game_id", "book_pos", "bookmaker", "market_pos",
                          F.col("m.key").alias("market"), ts(F.col("m.last_update")).alias("last_update"),
                          F.posexplode("m.outcomes").alias("outcome_pos", "o"))
    return outs


def _ingest_order() -> Column:
    return F.struct("fetched_at", "raw_id", "game_pos", "book_pos", "market_pos", "outcome_pos")


def flatten_odds(raw: DataFrame, endpoints=("odds", "mlb_odds")) -> DataFrame:
    """One row per outcome of each game-level market (h2h, spreads, totals)."""
    outs = _outcomes(raw, endpoints).where(F.col("market").isin(*GAME_MARKETS))
    return outs.select(
        "raw_id", "fetched_at", _ingest_order().alias("ingest"), "game_id", "bookmaker",
        F.col("market").alias("market_type"), F.col("o.name").alias("outcome_name"),
        money(F.col("o.price")).alias("price"), money(F.col("o.point")).alias("point"), "last_update")


def flatten_props(raw: DataFrame, endpoints=("player_props", "mlb_player_props")) -> DataFrame:
    """One row per outcome of every player-prop market (any non game-level market)."""
    outs = _outcomes(raw, endpoints).where(~F.col("market").isin(*GAME_MARKETS))
    return outs.select(
        "raw_id", "fetched_at", _ingest_order().alias("ingest"), "game_id", "bookmaker",
        F.col("o.description").alias("player_name"), F.col("market").alias("prop_type"),
        F.col("o.name").alias("outcome"), money(F.col("o.price")).alias("price"),
        money(F.col("o.point")).alias("point"), "last_update")


def _side_score(team: Column) -> Column:
    matching = F.filter(F.col("r.scores"), lambda e: e["name"] == team)
    last = F.try_element_at(matching, F.lit(-1))
    return last["score"].try_cast("int")


def flatten_scores(raw: DataFrame, endpoints=("scores", "mlb_scores")) -> DataFrame:
    """One home/away score row per listed game of every successful scores payload.

    A side's score is the last entry whose name equals that side's team name
    exactly; null or empty gives null, ``'0'`` gives 0. ``completed`` is false
    when missing.
    """
    recs = records(successes(raw, endpoints), SCORE_GAME)
    return recs.select(
        "raw_id", "fetched_at", "pos", F.col("r.id").alias("game_id"),
        F.coalesce(F.col("r.completed").try_cast("boolean"), F.lit(False)).alias("completed"),
        ts(F.col("r.last_update")).alias("last_update"),
        _side_score(F.col("r.home_team")).alias("home_score"),
        _side_score(F.col("r.away_team")).alias("away_score"))


# --- basketball stats feed -----------------------------------------------------

def _last_per_key(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def newest(raw: DataFrame, endpoint: str) -> DataFrame:
    return latest_per_endpoint(raw, endpoint).select("id", "fetched_at", "response")


def parse_nba_teams(raw: DataFrame, endpoint: str = "nba_api/teams") -> DataFrame:
    recs = records(newest(raw, endpoint), NBA_TEAM)
    rows = recs.select("pos", "fetched_at", F.col("r.team_id").try_cast("bigint").alias("team_id"),
                       F.col("r.full_name").alias("full_name"), F.col("r.abbreviation").alias("abbreviation"),
                       F.col("r.city").alias("city"), F.col("r.nickname").alias("nickname"))
    return _last_per_key(rows, ["team_id"], [F.col("pos").desc()]).drop("pos")


def parse_nba_roster(raw: DataFrame, current_only: bool = False, endpoint: str = "nba_api/players") -> DataFrame:
    """Roster rows: empty strings and team id 0 become null; a missing active flag means active."""
    recs = records(newest(raw, endpoint), NBA_PLAYER)
    team = F.col("r.team_id").try_cast("bigint")
    active = F.coalesce(F.col("r.is_active").try_cast("boolean"), F.lit(True))
    rows = recs.select(
        "pos", "fetched_at", F.col("r.player_id").try_cast("bigint").alias("player_id"),
        blank_to_null(F.col("r.full_name")).alias("full_name"), blank_to_null(F.col("r.position")).alias("position"),
        F.when(team != 0, team).alias("team_id"),
        blank_to_null(F.col("r.team_abbreviation")).alias("team_abbreviation"), active.alias("is_active"))
    if current_only:
        rows = rows.where(F.col("is_active"))
    return _last_per_key(rows, ["player_id"], [F.col("pos").desc()]).drop("pos")


_INT_LOG = ("fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "pts", "reb", "oreb", "dreb", "ast", "blk", "stl", "tov",
            "pf", "plus_minus")
_DOUBLE_LOG = ("min", "fg_pct", "fg3_pct", "ft_pct", "usg_pct")


def typed_player_logs(recs: DataFrame) -> DataFrame:
    """Typed columns of player game-log records (``r`` struct of text fields)."""
    cols = []
    for f in NBA_PLAYER_LOG_FIELDS:
        c = F.col(f"r.{f}")
        if f in ("player_id", "team_id"):
            c = c.try_cast("bigint")
        elif f == "game_date":
            c = c.try_cast("date")
        elif f in _INT_LOG:
            c = c.try_cast("int")
        elif f in _DOUBLE_LOG:
            c = c.try_cast("double")
        cols.append(c.alias(f))
    return recs.select("raw_id", "fetched_at", F.col("pos").cast("int").alias("pos"), *cols)


def parse_nba_player_logs(raw: DataFrame, players: DataFrame,
                          endpoint: str = "nba_api/player_game_logs") -> DataFrame:
    """Typed player-log rows of every successful payload, with a reject reason.

    ``missing_field`` when a key field is null, ``unknown_player`` when the
    player is not on the roster, else null.
    """
    logs = typed_player_logs(records(successes(raw, endpoint), NBA_PLAYER_LOG))
    known = players.select(F.col("player_id").alias("_known")).distinct()
    joined = logs.join(known, logs.player_id == known._known, "left")
    missing = (F.col("player_id").isNull() | F.col("nba_game_id").isNull() | F.col("season").isNull()
               | F.col("game_date").isNull())
    reason = (F.when(missing, F.lit("missing_field"))
              .when(F.col("_known").isNull(), F.lit("unknown_player")))
    return joined.withColumn("reject_reason", reason).drop("_known")


def parse_nba_team_logs(raw: DataFrame, endpoint: str = "nba_api/team_game_logs") -> DataFrame:
    recs = records(successes(raw, endpoint), NBA_TEAM_LOG)
    out = recs.select(
        "raw_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
        F.col("r.team_id").try_cast("bigint").alias("team_id"), F.col("r.team_abbreviation").alias("team_abbreviation"),
        F.col("r.nba_game_id").alias("nba_game_id"), F.col("r.season").alias("season"),
        F.col("r.game_date").try_cast("date").alias("game_date"), F.col("r.matchup").alias("matchup"),
        F.col("r.wl").alias("wl"), F.col("r.pts").try_cast("int").alias("pts"),
        F.col("r.plus_minus").try_cast("int").alias("plus_minus"))
    bad = (F.col("team_id").isNull() | F.col("nba_game_id").isNull() | F.col("season").isNull()
           | F.col("game_date").isNull())
    return out.withColumn("is_bad", bad)


def team_season_records(raw: DataFrame, endpoint: str = "nba_api/team_season_stats") -> DataFrame:
    recs = records(successes(raw, endpoint), NBA_TEAM_SEASON)
    return recs.select(
        "raw_id", "fetched_at", "pos", F.col("r.team_id").try_cast("bigint").alias("team_id"),
        F.col("r.season").alias("season"), F.col("r.team_name").alias("team_name"),
        *[F.col(f"r.{c}").try_cast("double").alias(c) for c in ("pace", "off_rating", "def_rating", "opp_pts_pg")])


def parse_team_season_stats(raw: DataFrame) -> DataFrame:
    """Per (team, season) the record of the newest payload (then last position)."""
    recs = team_season_records(raw)
    newest_key = F.struct("fetched_at", "raw_id", "pos")
    agg = recs.groupBy("team_id", "season").agg(
        F.max_by(F.struct("team_name", "pace", "off_rating", "def_rating", "opp_pts_pg"), newest_key).alias("v"))
    return agg.select("team_id", "season", "v.*")


# --- baseball stats feed -------------------------------------------------------

def _object(raw: DataFrame, schema: T.StructType) -> DataFrame:
    return raw.select(F.col("id").alias("raw_id"), "fetched_at", F.from_json("response", schema).alias("o"))


def parse_mlb_teams(raw: DataFrame, endpoint: str = "mlb_api/teams") -> DataFrame:
    obj = _object(newest(raw, endpoint), MLB_TEAMS)
    teams = obj.select("fetched_at", F.posexplode("o.teams").alias("pos", "t"))
    rows = teams.select("pos", "fetched_at", F.col("t.id").try_cast("bigint").alias("team_id"),
                        F.col("t.name").alias("full_name"), F.col("t.abbreviation").alias("abbreviation"),
                        F.col("t.league.name").alias("league"), F.col("t.division.name").alias("division"))
    return _last_per_key(rows, ["team_id"], [F.col("pos").desc()]).drop("pos")


def parse_mlb_players(raw: DataFrame, active_only: bool = False, endpoint: str = "mlb_api/players") -> DataFrame:
    """Baseball people; a missing active flag is false."""
    obj = _object(newest(raw, endpoint), MLB_PEOPLE)
    people = obj.select("fetched_at", F.posexplode("o.people").alias("pos", "p"))
    rows = people.select(
        "pos", "fetched_at", F.col("p.id").try_cast("bigint").alias("player_id"), F.col("p.fullName").alias("full_name"),
        F.col("p.primaryPosition.abbreviation").alias("position"), F.col("p.batSide.code").alias("bats"),
        F.col("p.pitchHand.code").alias("throws"), F.col("p.currentTeam.id").try_cast("bigint").alias("team_id"),
        F.coalesce(F.col("p.active").try_cast("boolean"), F.lit(False)).alias("is_active"))
    if active_only:
        rows = rows.where(F.col("is_active"))
    return _last_per_key(rows, ["player_id"], [F.col("pos").desc()]).drop("pos")


def known_mlb_people(raw: DataFrame, endpoint: str = "mlb_api/players") -> DataFrame:
    """Distinct ``player_id`` of everyone in any successful people payload."""
    people = _object(successes(raw, endpoint), MLB_PEOPLE).select(F.explode("o.people.id").alias("id"))
    return people.select(F.col("id").try_cast("bigint").alias("player_id")).dropna().distinct()


def schedule_games(raw: DataFrame, endpoint: str = "mlb_api/schedule") -> DataFrame:
    """Every listed game of every successful schedule payload, with its state."""
    obj = _object(successes(raw, endpoint), MLB_SCHEDULE)
    dates = obj.select("raw_id", "fetched_at", F.posexplode("o.dates").alias("date_pos", "d"))
    games = dates.select("raw_id", "fetched_at", "date_pos", F.col("d.date").alias("date"),
                         F.posexplode("d.games").alias("game_pos", "g"))
    return games.select(
        "raw_id", "fetched_at", "date_pos", "game_pos",
        F.col("g.gamePk").try_cast("bigint").cast("string").alias("mlb_game_pk"),
        F.col("date").try_cast("date").alias("game_date"), F.col("g.status.abstractGameState").alias("state"),
        F.col("g.teams.home.team.id").try_cast("bigint").alias("home_team_id"),
        F.col("g.teams.home.team.abbreviation").alias("home_abbr"),
        F.col("g.teams.away.team.id").try_cast("bigint").alias("away_team_id"),
        F.col("g.teams.away.team.abbreviation").alias("away_abbr"))


def mlb_final_games(raw: DataFrame) -> DataFrame:
    """Finished games (state exactly ``Final``), one per game from the newest payload."""
    finals = schedule_games(raw).where(F.col("state") == "Final")
    newest_key = F.struct("fetched_at", "raw_id", "date_pos", "game_pos")
    agg = finals.groupBy("mlb_game_pk").agg(F.max_by(
        F.struct("game_date", "home_team_id", "home_abbr", "away_team_id", "away_abbr"), newest_key).alias("v"))
    return agg.select("mlb_game_pk", "v.*")


def boxscore_batters(raw: DataFrame, endpoint: str = "mlb_api/boxscore", newest_only: bool = True) -> DataFrame:
    """Batter lines of the newest successful box score per game key, or of every one.

    The box score does not carry its game key; it comes from the request
    parameters (``game_pk``).
    """
    scores = successes(raw, endpoint).select(
        "id", "fetched_at", "response",
        F.get_json_object("params", "$.game_pk").try_cast("bigint").cast("string").alias("mlb_game_pk"))
    if newest_only:
        scores = newest_per_key(scores, "mlb_game_pk")
    obj = scores.select(F.col("id").alias("raw_id"), "fetched_at", "mlb_game_pk", F.from_json("response", MLB_BOXSCORE).alias("o"))
    sides = obj.select("raw_id", "fetched_at", "mlb_game_pk", F.inline(F.array(
        F.struct(F.lit("home").alias("side"), F.lit(0).alias("side_pos"),
                 F.col("o.teams.home.team.id").try_cast("bigint").alias("team_id"),
                 F.col("o.teams.away.team.id").try_cast("bigint").alias("opponent_team_id"),
                 F.col("o.teams.home.players").alias("players")),
        F.struct(F.lit("away").alias("side"), F.lit(1).alias("side_pos"),
                 F.col("o.teams.away.team.id").try_cast("bigint").alias("team_id"),
                 F.col("o.teams.home.team.id").try_cast("bigint").alias("opponent_team_id"),
                 F.col("o.teams.away.players").alias("players")))))
    players = sides.select("raw_id", "fetched_at", "mlb_game_pk", "side", "side_pos", "team_id", "opponent_team_id",
                           F.posexplode("players").alias("player_pos", "player_key", "p"))
    b = "p.stats.batting"
    return players.select(
        "raw_id", "fetched_at", "mlb_game_pk", "side", "side_pos", "player_pos", "team_id", "opponent_team_id",
        F.col("p.person.id").try_cast("bigint").alias("player_id"),
        F.col(b).isNotNull().alias("has_batting"),
        *[F.col(f"{b}.{c}").try_cast("int").alias(c) for c in BATTING_FIELDS])
