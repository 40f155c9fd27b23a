"""Queries over the raw landing log: newest payloads, poll outcomes, flat rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators import payloads as pl
from linecraft.operators import rejects
from linecraft.session import scratch_path
from linecraft.sources import raw as rawlog
from linecraft.sources.store import Store
from linecraft.sources.tables import Tables


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).raw_api_responses


def raw_latest_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rawlog.latest_per_endpoint(_raw(spark, tables_dir))


RAW_LATEST_PAYLOAD_SQL = """
SELECT endpoint, id, params, response, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY fetched_at DESC, id DESC) AS rn
  FROM raw_api_responses WHERE status = 'success') WHERE rn = 1
"""


def raw_batch_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rawlog.batch_status(_raw(spark, tables_dir))


RAW_BATCH_STATUS_SQL = """
SELECT id, endpoint, fetched_at,
       CAST(CASE WHEN status = 'success' THEN coalesce(json_array_length(response), 0) ELSE 0 END AS INTEGER)
         AS games_returned,
       CASE WHEN status = 'error' THEN 'error'
            WHEN status = 'success' AND json_type(response) = 'ARRAY' AND json_array_length(response) = 0 THEN 'skipped'
            ELSE 'success' END AS batch_status
FROM raw_api_responses WHERE endpoint IN ('player_props', 'mlb_player_props')
"""


def flatten_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.flatten_events(_raw(spark, tables_dir)).drop("fetched_at", "pos")


FLATTEN_EVENTS_SQL = """
WITH e AS (
  SELECT id AS raw_id, unnest(from_json(response,
      '[{"id":"VARCHAR","sport_key":"VARCHAR","commence_time":"VARCHAR","home_team":"VARCHAR","away_team":"VARCHAR"}]')) AS r
  FROM raw_api_responses WHERE status = 'success' AND endpoint IN ('events', 'mlb_events'))
SELECT raw_id, r.id AS game_id, r.sport_key AS sport, TRY_CAST(r.commence_time AS TIMESTAMPTZ) AS commence_time,
       r.home_team AS home_team, r.away_team AS away_team
FROM e
"""

_OUTCOMES_SQL = """
WITH g AS (
  SELECT id AS raw_id, unnest(from_json(response, '[{"id":"VARCHAR","bookmakers":[{"key":"VARCHAR","markets":
      [{"key":"VARCHAR","last_update":"VARCHAR","outcomes":[{"name":"VARCHAR","description":"VARCHAR",
      "price":"VARCHAR","point":"VARCHAR"}]}]}]}]')) AS r
  FROM raw_api_responses WHERE status = 'success' AND endpoint IN ({endpoints})),
b AS (SELECT raw_id, r.id AS game_id, unnest(r.bookmakers) AS b FROM g),
m AS (SELECT raw_id, game_id, b.key AS bookmaker, unnest(b.markets) AS m FROM b),
o AS (SELECT raw_id, game_id, bookmaker, m.key AS market, TRY_CAST(m.last_update AS TIMESTAMPTZ) AS last_update,
             unnest(m.outcomes) AS o FROM m)
"""

FLATTEN_ODDS_SQL = _OUTCOMES_SQL.replace("{endpoints}", "'odds', 'mlb_odds'") + """
SELECT raw_id, game_id, bookmaker, market AS market_type, o.name AS outcome_name,
       TRY_CAST(o.price AS DECIMAL(10,2)) AS price, TRY_CAST(o.point AS DECIMAL(10,2)) AS point, last_update
FROM o WHERE market IN ('h2h', 'spreads', 'totals')
"""

FLATTEN_PROPS_SQL = _OUTCOMES_SQL.replace("{endpoints}", "'player_props', 'mlb_player_props'") + """
SELECT raw_id, game_id, bookmaker, o.description AS player_name, market AS prop_type, o.name AS outcome,
       TRY_CAST(o.price AS DECIMAL(10,2)) AS price, TRY_CAST(o.point AS DECIMAL(10,2)) AS point, last_update
FROM o WHERE market NOT IN ('h2h', 'spreads', 'totals')
"""


def flatten_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.flatten_odds(_raw(spark, tables_dir)).drop("fetched_at", "ingest")


def flatten_props(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.flatten_props(_raw(spark, tables_dir)).drop("fetched_at", "ingest")


def flatten_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.flatten_scores(_raw(spark, tables_dir)).drop("fetched_at", "pos")


FLATTEN_SCORES_SQL = """
WITH s AS (
  SELECT id AS raw_id, unnest(from_json(response, '[{"id":"VARCHAR","completed":"VARCHAR","last_update":"VARCHAR",
      "home_team":"VARCHAR","away_team":"VARCHAR","scores":[{"name":"VARCHAR","score":"VARCHAR"}]}]')) AS r
  FROM raw_api_responses WHERE status = 'success' AND endpoint IN ('scores', 'mlb_scores'))
SELECT raw_id, r.id AS game_id, coalesce(TRY_CAST(r.completed AS BOOLEAN), FALSE) AS completed,
       TRY_CAST(r.last_update AS TIMESTAMPTZ) AS last_update,
       TRY_CAST(list_filter(r.scores, lambda x: x.name = r.home_team)[-1].score AS INTEGER) AS home_score,
       TRY_CAST(list_filter(r.scores, lambda x: x.name = r.away_team)[-1].score AS INTEGER) AS away_score
FROM s
"""


def parse_nba_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.parse_nba_teams(_raw(spark, tables_dir)).drop("fetched_at")


_NEWEST_SQL = """
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY fetched_at DESC, id DESC) AS rn
                 FROM raw_api_responses WHERE status = 'success' AND endpoint = '{endpoint}') WHERE rn = 1)
"""

PARSE_NBA_TEAMS_SQL = "WITH " + _NEWEST_SQL.replace("{endpoint}", "nba_api/teams") + """,
r AS (SELECT unnest(arr) AS t, generate_subscripts(arr, 1) AS pos FROM (
  SELECT from_json(response, '[{"team_id":"VARCHAR","full_name":"VARCHAR","abbreviation":"VARCHAR",
      "city":"VARCHAR","nickname":"VARCHAR"}]') AS arr FROM newest)),
k AS (SELECT TRY_CAST(t.team_id AS BIGINT) AS team_id, t.full_name, t.abbreviation, t.city, t.nickname,
             row_number() OVER (PARTITION BY TRY_CAST(t.team_id AS BIGINT) ORDER BY pos DESC) AS rn FROM r)
SELECT team_id, full_name, abbreviation, city, nickname FROM k WHERE rn = 1
"""


def parse_nba_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.parse_nba_roster(_raw(spark, tables_dir)).drop("fetched_at")


PARSE_NBA_ROSTER_SQL = "WITH " + _NEWEST_SQL.replace("{endpoint}", "nba_api/players") + """,
r AS (SELECT unnest(arr) AS t, generate_subscripts(arr, 1) AS pos FROM (
  SELECT from_json(response, '[{"player_id":"VARCHAR","full_name":"VARCHAR","position":"VARCHAR",
      "team_id":"VARCHAR","team_abbreviation":"VARCHAR","is_active":"VARCHAR"}]') AS arr FROM newest)),
k AS (SELECT TRY_CAST(t.player_id AS BIGINT) AS player_id, nullif(t.full_name, '') AS full_name,
             nullif(t.position, '') AS position, nullif(TRY_CAST(t.team_id AS BIGINT), 0) AS team_id,
             nullif(t.team_abbreviation, '') AS team_abbreviation,
             coalesce(TRY_CAST(t.is_active AS BOOLEAN), TRUE) AS is_active,
             row_number() OVER (PARTITION BY TRY_CAST(t.player_id AS BIGINT) ORDER BY pos DESC) AS rn FROM r)
SELECT player_id, full_name, position, team_id, team_abbreviation, is_active FROM k WHERE rn = 1
"""

PLAYER_LOG_COLUMNS = ("raw_id", "pos", "player_id", "nba_game_id", "season", "game_date", "matchup", "team_id",
                      "min", "pts", "reb", "ast", "fg3m", "fg3a", "usg_pct", "reject_reason")


def parse_nba_player_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pl.parse_nba_player_logs(t.raw_api_responses, t.players).select(*PLAYER_LOG_COLUMNS)


PARSE_NBA_PLAYER_LOGS_SQL = """
WITH r AS (
  SELECT id AS raw_id, unnest(arr) AS t, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos FROM (
    SELECT id, from_json(response, '[{"player_id":"VARCHAR","nba_game_id":"VARCHAR","season":"VARCHAR",
        "game_date":"VARCHAR","matchup":"VARCHAR","team_id":"VARCHAR","min":"VARCHAR","pts":"VARCHAR",
        "reb":"VARCHAR","ast":"VARCHAR","fg3m":"VARCHAR","fg3a":"VARCHAR","usg_pct":"VARCHAR"}]') AS arr
    FROM raw_api_responses WHERE status = 'success' AND endpoint = 'nba_api/player_game_logs')),
typed AS (
  SELECT raw_id, pos, TRY_CAST(t.player_id AS BIGINT) AS player_id, t.nba_game_id, t.season,
         TRY_CAST(t.game_date AS DATE) AS game_date, t.matchup, TRY_CAST(t.team_id AS BIGINT) AS team_id,
         TRY_CAST(t.min AS DOUBLE) AS min, TRY_CAST(t.pts AS INTEGER) AS pts, TRY_CAST(t.reb AS INTEGER) AS reb,
         TRY_CAST(t.ast AS INTEGER) AS ast, TRY_CAST(t.fg3m AS INTEGER) AS fg3m,
         TRY_CAST(t.fg3a AS INTEGER) AS fg3a, TRY_CAST(t.usg_pct AS DOUBLE) AS usg_pct FROM r)
SELECT typed.*,
       CASE WHEN player_id IS NULL OR nba_game_id IS NULL OR season IS NULL OR game_date IS NULL
              THEN 'missing_field'
            WHEN player_id NOT IN (SELECT player_id FROM players WHERE player_id IS NOT NULL)
              THEN 'unknown_player' END AS reject_reason
FROM typed
"""

TEAM_LOG_COLUMNS = ("raw_id", "pos", "team_id", "team_abbreviation", "nba_game_id", "season", "game_date", "matchup",
                    "wl", "pts", "plus_minus", "is_bad")


def parse_nba_team_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.parse_nba_team_logs(_raw(spark, tables_dir)).select(*TEAM_LOG_COLUMNS)


PARSE_NBA_TEAM_LOGS_SQL = """
WITH r AS (
  SELECT id AS raw_id, unnest(arr) AS t, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos FROM (
    SELECT id, from_json(response, '[{"team_id":"VARCHAR","team_abbreviation":"VARCHAR","nba_game_id":"VARCHAR",
        "season":"VARCHAR","game_date":"VARCHAR","matchup":"VARCHAR","wl":"VARCHAR","pts":"VARCHAR",
        "plus_minus":"VARCHAR"}]') AS arr
    FROM raw_api_responses WHERE status = 'success' AND endpoint = 'nba_api/team_game_logs')),
typed AS (
  SELECT raw_id, pos, TRY_CAST(t.team_id AS BIGINT) AS team_id, t.team_abbreviation, t.nba_game_id, t.season,
         TRY_CAST(t.game_date AS DATE) AS game_date, t.matchup, t.wl, TRY_CAST(t.pts AS INTEGER) AS pts,
         TRY_CAST(t.plus_minus AS INTEGER) AS plus_minus FROM r)
SELECT *, (team_id IS NULL OR nba_game_id IS NULL OR season IS NULL OR game_date IS NULL) AS is_bad FROM typed
"""


def parse_team_season_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.parse_team_season_stats(_raw(spark, tables_dir))


PARSE_TEAM_SEASON_STATS_SQL = """
WITH r AS (
  SELECT id AS raw_id, fetched_at, unnest(arr) AS t, generate_subscripts(arr, 1) AS pos FROM (
    SELECT id, fetched_at, from_json(response, '[{"team_id":"VARCHAR","team_name":"VARCHAR","season":"VARCHAR",
        "pace":"VARCHAR","off_rating":"VARCHAR","def_rating":"VARCHAR","opp_pts_pg":"VARCHAR"}]') AS arr
    FROM raw_api_responses WHERE status = 'success' AND endpoint = 'nba_api/team_season_stats')),
k AS (SELECT TRY_CAST(t.team_id AS BIGINT) AS team_id, t.season, t.team_name,
             TRY_CAST(t.pace AS DOUBLE) AS pace, TRY_CAST(t.off_rating AS DOUBLE) AS off_rating,
             TRY_CAST(t.def_rating AS DOUBLE) AS def_rating, TRY_CAST(t.opp_pts_pg AS DOUBLE) AS opp_pts_pg,
             row_number() OVER (PARTITION BY TRY_CAST(t.team_id AS BIGINT), t.season
                                ORDER BY fetched_at DESC, raw_id DESC, pos DESC) AS rn FROM r)
SELECT team_id, season, team_name, pace, off_rating, def_rating, opp_pts_pg FROM k WHERE rn = 1
"""


def parse_mlb_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.parse_mlb_teams(_raw(spark, tables_dir)).drop("fetched_at")


PARSE_MLB_TEAMS_SQL = "WITH " + _NEWEST_SQL.replace("{endpoint}", "mlb_api/teams") + """,
r AS (SELECT unnest(arr) AS t, generate_subscripts(arr, 1) AS pos FROM (
  SELECT from_json(response, '{"teams":[{"id":"VARCHAR","name":"VARCHAR","abbreviation":"VARCHAR",
      "league":{"name":"VARCHAR"},"division":{"name":"VARCHAR"}}]}').teams AS arr FROM newest)),
k AS (SELECT TRY_CAST(t.id AS BIGINT) AS team_id, t.name AS full_name, t.abbreviation,
             t.league.name AS league, t.division.name AS division,
             row_number() OVER (PARTITION BY TRY_CAST(t.id AS BIGINT) ORDER BY pos DESC) AS rn FROM r)
SELECT team_id, full_name, abbreviation, league, division FROM k WHERE rn = 1
"""


def parse_mlb_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.parse_mlb_players(_raw(spark, tables_dir)).drop("fetched_at")


PARSE_MLB_PLAYERS_SQL = "WITH " + _NEWEST_SQL.replace("{endpoint}", "mlb_api/players") + """,
r AS (SELECT unnest(arr) AS t, generate_subscripts(arr, 1) AS pos FROM (
  SELECT from_json(response, '{"people":[{"id":"VARCHAR","fullName":"VARCHAR",
      "primaryPosition":{"abbreviation":"VARCHAR"},"batSide":{"code":"VARCHAR"},"pitchHand":{"code":"VARCHAR"},
      "currentTeam":{"id":"VARCHAR"},"active":"VARCHAR"}]}').people AS arr FROM newest)),
k AS (SELECT TRY_CAST(t.id AS BIGINT) AS player_id, t.fullName AS full_name,
             t.primaryPosition.abbreviation AS position, t.batSide.code AS bats, t.pitchHand.code AS throws,
             TRY_CAST(t.currentTeam.id AS BIGINT) AS team_id,
             coalesce(TRY_CAST(t.active AS BOOLEAN), FALSE) AS is_active,
             row_number() OVER (PARTITION BY TRY_CAST(t.id AS BIGINT) ORDER BY pos DESC) AS rn FROM r)
SELECT player_id, full_name, position, bats, throws, team_id, is_active FROM k WHERE rn = 1
"""


def mlb_final_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.mlb_final_games(_raw(spark, tables_dir))


MLB_FINAL_GAMES_SQL = """
WITH s AS (
  SELECT id AS raw_id, fetched_at, from_json(response, '{"dates":[{"date":"VARCHAR","games":[{"gamePk":"VARCHAR",
      "status":{"abstractGameState":"VARCHAR"},"teams":{"home":{"team":{"id":"VARCHAR","abbreviation":"VARCHAR"}},
      "away":{"team":{"id":"VARCHAR","abbreviation":"VARCHAR"}}}}]}]}').dates AS dates
  FROM raw_api_responses WHERE status = 'success' AND endpoint = 'mlb_api/schedule'),
d AS (SELECT raw_id, fetched_at, unnest(dates) AS d, generate_subscripts(dates, 1) AS dpos FROM s),
g AS (SELECT raw_id, fetched_at, dpos, d.date AS date, unnest(d.games) AS g, generate_subscripts(d.games, 1) AS gpos
      FROM d),
f AS (SELECT CAST(TRY_CAST(g.gamePk AS BIGINT) AS VARCHAR) AS mlb_game_pk, TRY_CAST(date AS DATE) AS game_date,
             TRY_CAST(g.teams.home.team.id AS BIGINT) AS home_team_id, g.teams.home.team.abbreviation AS home_abbr,
             TRY_CAST(g.teams.away.team.id AS BIGINT) AS away_team_id, g.teams.away.team.abbreviation AS away_abbr,
             row_number() OVER (PARTITION BY TRY_CAST(g.gamePk AS BIGINT)
                                ORDER BY fetched_at DESC, raw_id DESC, dpos DESC, gpos DESC) AS rn
      FROM g WHERE g.status.abstractGameState = 'Final')
SELECT mlb_game_pk, game_date, home_team_id, home_abbr, away_team_id, away_abbr FROM f WHERE rn = 1
"""


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the report of rejected records to a new store and returns it from there."""
    t = Tables(spark, tables_dir)
    store = Store(spark, t, scratch_path(spark, "rejects"))
    found = rejects.ingest_rejects(t.raw_api_responses, t.games, t.players)
    store.save("all", {}, {}, {"ingest_rejects": found})
    kept = store.report("ingest_rejects")
    return found if kept is None else kept.select(*found.columns)
