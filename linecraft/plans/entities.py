"""Scoping, keyed merges, name resolution and game linking over stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators import linking, merge, names, payloads as pl, scope
from linecraft.sources.tables import Tables
from linecraft.sports import MLB, NBA

# Parameters of the registered queries.
UPCOMING_AS_OF = dt.datetime(2025, 1, 1, 15, 0, 0)
SCOPE_DATES = (dt.date(2023, 1, 1), dt.date(2024, 12, 31))
SEASON_RANGE = ("2023-24", "2024-25")
TRACKED_SEASON = "2023-24"


def upcoming_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scope.upcoming_games(Tables(spark, tables_dir).games, NBA.sport_key, UPCOMING_AS_OF)


UPCOMING_GAMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY commence_time, game_id) AS INTEGER) AS seq, game_id, commence_time,
       home_team, away_team
FROM games
WHERE sport = 'basketball_nba' AND commence_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""


def odds_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    scoped = scope.odds_scope(t.player_props, t.games, NBA, date_from=SCOPE_DATES[0], date_to=SCOPE_DATES[1])
    return scoped.select("id", "game_id", "bookmaker", "player_name", "prop_type", "outcome", "price", "point",
                         "last_update", "fetched_at")


ODDS_SCOPE_SQL = """
SELECT p.id, p.game_id, p.bookmaker, p.player_name, p.prop_type, p.outcome, p.price, p.point, p.last_update,
       p.fetched_at
FROM player_props p
WHERE p.prop_type IN ('player_points', 'player_rebounds', 'player_assists')
  AND p.bookmaker IN ('draftkings', 'fanduel', 'betmgm')
  AND p.game_id IN (SELECT game_id FROM games WHERE sport = 'basketball_nba'
                      AND CAST(commence_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31')
"""


def season_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    logs = Tables(spark, tables_dir).player_game_logs
    return scope.season_scope(logs, *SEASON_RANGE).select("id", "player_id", "nba_game_id", "season", "game_date")


SEASON_SCOPE_SQL = """
SELECT id, player_id, nba_game_id, season, game_date FROM player_game_logs WHERE season IN ('2023-24', '2024-25')
"""


def tracked_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scope.tracked_players(t.player_props, t.player_name_mappings, t.player_game_logs, TRACKED_SEASON)


TRACKED_PLAYERS_SQL = """
WITH ids AS (
  SELECT m.nba_player_id AS player_id FROM player_name_mappings m
  WHERE m.odds_api_name IN (SELECT player_name FROM player_props)
  UNION
  SELECT player_id FROM player_game_logs WHERE season = '2023-24' GROUP BY player_id HAVING avg(min) > 20),
nn AS (SELECT DISTINCT player_id FROM ids WHERE player_id IS NOT NULL)
SELECT player_id FROM nn
UNION ALL SELECT CAST(NULL AS BIGINT) WHERE (SELECT count(*) FROM nn) = 0
"""


# --- keyed merges ----------------------------------------------------------------

def score_batch(raw: DataFrame) -> DataFrame:
    return pl.flatten_scores(raw)


def merge_scores(raw: DataFrame, games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scores of known games after applying every scores payload in fetch order, and unknown game ids."""
    batch = score_batch(raw)
    known_ids = games.select("game_id")
    known = batch.join(known_ids, "game_id", "left_semi")
    unknown = batch.join(known_ids, "game_id", "left_anti").select("game_id").distinct()
    order = F.struct("fetched_at", "raw_id", "pos")
    folded = merge.fold_batches(known, ["game_id"], order,
                                ["home_score", "away_score", "completed", "last_update"], ["fetched_at"])
    return folded, unknown


def upsert_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    scores, _unknown = merge_scores(t.raw_api_responses, t.games)
    return scores


_SCORES_CTE = """
s AS (
  SELECT id AS raw_id, fetched_at, unnest(arr) AS r, generate_subscripts(arr, 1) AS pos FROM (
    SELECT id, fetched_at, from_json(response, '[{"id":"VARCHAR","completed":"VARCHAR","last_update":"VARCHAR",
        "home_team":"VARCHAR","away_team":"VARCHAR","scores":[{"name":"VARCHAR","score":"VARCHAR"}]}]') AS arr
    FROM raw_api_responses WHERE status = 'success' AND endpoint IN ('scores', 'mlb_scores'))),
f AS (
  SELECT raw_id, fetched_at, pos, r.id AS game_id, coalesce(TRY_CAST(r.completed AS BOOLEAN), FALSE) AS completed,
         TRY_CAST(r.last_update AS TIMESTAMPTZ) AS last_update,
         TRY_CAST(list_filter(r.scores, lambda x: x.name = r.home_team)[-1].score AS INTEGER) AS home_score,
         TRY_CAST(list_filter(r.scores, lambda x: x.name = r.away_team)[-1].score AS INTEGER) AS away_score
  FROM s)
"""

UPSERT_SCORES_SQL = "WITH " + _SCORES_CTE + """,
k AS (SELECT * FROM f WHERE game_id IN (SELECT game_id FROM games)),
o AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, raw_id DESC, pos DESC) AS last_rn,
             row_number() OVER (PARTITION BY game_id ORDER BY fetched_at, raw_id, pos) AS first_rn FROM k)
SELECT l.game_id, l.home_score, l.away_score, l.completed, l.last_update, fi.fetched_at
FROM o l JOIN o fi ON fi.game_id = l.game_id AND fi.first_rn = 1
WHERE l.last_rn = 1
"""


def merge_nba_players(raw: DataFrame, players: DataFrame) -> DataFrame:
    roster = pl.parse_nba_roster(raw)
    cols = ["full_name", "position", "team_id", "team_abbreviation", "is_active", "fetched_at"]
    target = players.select("player_id", *cols)
    return merge.upsert(target, roster.select("player_id", *cols), ["player_id"], cols)


def upsert_nba_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return merge_nba_players(t.raw_api_responses, t.players)


UPSERT_NBA_PLAYERS_SQL = """
WITH newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY fetched_at DESC, id DESC) AS rn
                 FROM raw_api_responses WHERE status = 'success' AND endpoint = 'nba_api/players') WHERE rn = 1),
r AS (SELECT fetched_at, unnest(arr) AS t, generate_subscripts(arr, 1) AS pos FROM (
  SELECT fetched_at, from_json(response, '[{"player_id":"VARCHAR","full_name":"VARCHAR","position":"VARCHAR",
      "team_id":"VARCHAR","team_abbreviation":"VARCHAR","is_active":"VARCHAR"}]') AS arr FROM newest)),
k AS (SELECT TRY_CAST(t.player_id AS BIGINT) AS player_id, nullif(t.full_name, '') AS full_name,
             nullif(t.position, '') AS position, nullif(TRY_CAST(t.team_id AS BIGINT), 0) AS team_id,
             nullif(t.team_abbreviation, '') AS team_abbreviation,
             coalesce(TRY_CAST(t.is_active AS BOOLEAN), TRUE) AS is_active, fetched_at,
             row_number() OVER (PARTITION BY TRY_CAST(t.player_id AS BIGINT) ORDER BY pos DESC) AS rn FROM r),
b AS (SELECT player_id, full_name, position, team_id, team_abbreviation, is_active, fetched_at FROM k WHERE rn = 1)
SELECT * FROM b
UNION ALL
SELECT player_id, full_name, position, team_id, team_abbreviation, is_active, fetched_at FROM players
WHERE player_id NOT IN (SELECT player_id FROM b WHERE player_id IS NOT NULL)
"""


def merge_team_season(raw: DataFrame) -> DataFrame:
    """Applies every team-season payload in fetch order; the first team name is kept."""
    recs = pl.team_season_records(raw)
    in_payload = merge.fold_batches(
        recs, ["raw_id", "team_id", "season"], F.col("pos"),
        ["team_name", "pace", "off_rating", "def_rating", "opp_pts_pg", "fetched_at"])
    order = F.struct("fetched_at", "raw_id")
    return merge.fold_batches(in_payload, ["team_id", "season"], order,
                              ["pace", "off_rating", "def_rating", "opp_pts_pg", "fetched_at"], ["team_name"]
                              ).select("team_id", "season", "team_name", "pace", "off_rating", "def_rating",
                                       "opp_pts_pg", "fetched_at")


def upsert_team_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_team_season(Tables(spark, tables_dir).raw_api_responses)


UPSERT_TEAM_SEASON_SQL = """
WITH r AS (
  SELECT id AS raw_id, fetched_at, unnest(arr) AS t, generate_subscripts(arr, 1) AS pos FROM (
    SELECT id, fetched_at, from_json(response, '[{"team_id":"VARCHAR","team_name":"VARCHAR","season":"VARCHAR",
        "pace":"VARCHAR","off_rating":"VARCHAR","def_rating":"VARCHAR","opp_pts_pg":"VARCHAR"}]') AS arr
    FROM raw_api_responses WHERE status = 'success' AND endpoint = 'nba_api/team_season_stats')),
k AS (SELECT raw_id, fetched_at, pos, TRY_CAST(t.team_id AS BIGINT) AS team_id, t.season, t.team_name,
             TRY_CAST(t.pace AS DOUBLE) AS pace, TRY_CAST(t.off_rating AS DOUBLE) AS off_rating,
             TRY_CAST(t.def_rating AS DOUBLE) AS def_rating, TRY_CAST(t.opp_pts_pg AS DOUBLE) AS opp_pts_pg FROM r),
per_payload AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY raw_id, team_id, season ORDER BY pos DESC) AS rn FROM k)
  WHERE rn = 1),
o AS (SELECT *, row_number() OVER (PARTITION BY team_id, season ORDER BY fetched_at DESC, raw_id DESC) AS last_rn,
             row_number() OVER (PARTITION BY team_id, season ORDER BY fetched_at, raw_id) AS first_rn
      FROM per_payload)
SELECT l.team_id, l.season, fi.team_name, l.pace, l.off_rating, l.def_rating, l.opp_pts_pg, l.fetched_at
FROM o l JOIN o fi ON fi.team_id = l.team_id AND fi.season = l.season AND fi.first_rn = 1
WHERE l.last_rn = 1
"""


def mlb_players_with_teams(raw: DataFrame) -> DataFrame:
    people = pl.parse_mlb_players(raw)
    teams = pl.parse_mlb_teams(raw).select("team_id", F.col("abbreviation").alias("team_abbreviation"))
    return people.join(teams, "team_id", "left")


def upsert_mlb_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch = mlb_players_with_teams(Tables(spark, tables_dir).raw_api_responses)
    cols = ["full_name", "position", "bats", "throws", "team_id", "team_abbreviation", "is_active"]
    empty = batch.select("player_id", *cols).limit(0)
    return merge.upsert(empty, batch.select("player_id", *cols), ["player_id"], cols)


def _newest_sql(endpoint: str) -> str:
    return f"""
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY fetched_at DESC, id DESC) AS rn
                 FROM raw_api_responses WHERE status = 'success' AND endpoint = '{endpoint}') WHERE rn = 1"""


UPSERT_MLB_PLAYERS_SQL = f"""
WITH np AS ({_newest_sql('mlb_api/players')}),
nt AS ({_newest_sql('mlb_api/teams')}),
p AS (SELECT unnest(arr) AS t, generate_subscripts(arr, 1) AS pos FROM (
  SELECT from_json(response, '{{"people":[{{"id":"VARCHAR","fullName":"VARCHAR",
      "primaryPosition":{{"abbreviation":"VARCHAR"}},"batSide":{{"code":"VARCHAR"}},"pitchHand":{{"code":"VARCHAR"}},
      "currentTeam":{{"id":"VARCHAR"}},"active":"VARCHAR"}}]}}').people AS arr FROM np)),
pk AS (SELECT TRY_CAST(t.id AS BIGINT) AS player_id, t.fullName AS full_name,
              t.primaryPosition.abbreviation AS position, t.batSide.code AS bats, t.pitchHand.code AS throws,
              TRY_CAST(t.currentTeam.id AS BIGINT) AS team_id,
              coalesce(TRY_CAST(t.active AS BOOLEAN), FALSE) AS is_active,
              row_number() OVER (PARTITION BY TRY_CAST(t.id AS BIGINT) ORDER BY pos DESC) AS rn FROM p),
tm AS (SELECT unnest(arr) AS t, generate_subscripts(arr, 1) AS pos FROM (
  SELECT from_json(response, '{{"teams":[{{"id":"VARCHAR","abbreviation":"VARCHAR"}}]}}').teams AS arr FROM nt)),
tk AS (SELECT TRY_CAST(t.id AS BIGINT) AS team_id, t.abbreviation,
              row_number() OVER (PARTITION BY TRY_CAST(t.id AS BIGINT) ORDER BY pos DESC) AS rn FROM tm)
SELECT pk.player_id, pk.full_name, pk.position, pk.bats, pk.throws, pk.team_id, tk.abbreviation AS team_abbreviation,
       pk.is_active
FROM pk LEFT JOIN tk ON tk.team_id = pk.team_id AND tk.rn = 1
WHERE pk.rn = 1
"""

TEAM_LOG_COLUMNS = ["team_id", "nba_game_id", "team_abbreviation", "season", "game_date", "matchup", "wl", "pts",
                    "plus_minus"]


def new_team_logs(raw: DataFrame, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Team-log rows to append (first write wins) and payloads holding bad records."""
    parsed = pl.parse_nba_team_logs(raw)
    good = parsed.where(~F.col("is_bad"))
    order = F.struct("fetched_at", "raw_id", "pos")
    rows = merge.insert_if_absent(stored, good.select(*TEAM_LOG_COLUMNS, "fetched_at", "raw_id", "pos"),
                                  ["team_id", "nba_game_id"], order).select(*TEAM_LOG_COLUMNS)
    failed = parsed.where(F.col("is_bad")).groupBy("raw_id").agg(F.count("*").alias("bad_records"))
    return rows, failed


def insert_nba_team_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rows, _failed = new_team_logs(t.raw_api_responses, t.team_game_logs)
    return rows


INSERT_NBA_TEAM_LOGS_SQL = """
WITH r AS (
  SELECT id AS raw_id, fetched_at, unnest(arr) AS t, generate_subscripts(arr, 1) AS pos FROM (
    SELECT id, fetched_at, from_json(response, '[{"team_id":"VARCHAR","team_abbreviation":"VARCHAR",
        "nba_game_id":"VARCHAR","season":"VARCHAR","game_date":"VARCHAR","matchup":"VARCHAR","wl":"VARCHAR",
        "pts":"VARCHAR","plus_minus":"VARCHAR"}]') AS arr
    FROM raw_api_responses WHERE status = 'success' AND endpoint = 'nba_api/team_game_logs')),
typed AS (
  SELECT raw_id, fetched_at, pos, TRY_CAST(t.team_id AS BIGINT) AS team_id, t.nba_game_id,
         t.team_abbreviation, t.season, TRY_CAST(t.game_date AS DATE) AS game_date, t.matchup, t.wl,
         TRY_CAST(t.pts AS INTEGER) AS pts, TRY_CAST(t.plus_minus AS INTEGER) AS plus_minus FROM r),
good AS (SELECT * FROM typed
         WHERE team_id IS NOT NULL AND nba_game_id IS NOT NULL AND season IS NOT NULL AND game_date IS NOT NULL),
firsts AS (SELECT *, row_number() OVER (PARTITION BY team_id, nba_game_id ORDER BY fetched_at, raw_id, pos) AS rn
           FROM good)
SELECT f.team_id, f.nba_game_id, f.team_abbreviation, f.season, f.game_date, f.matchup, f.wl, f.pts, f.plus_minus
FROM firsts f
WHERE f.rn = 1 AND NOT EXISTS (SELECT 1 FROM team_game_logs s
                               WHERE s.team_id = f.team_id AND s.nba_game_id = f.nba_game_id)
"""


QUOTE_COLUMNS = ["game_id", "bookmaker", "market_type", "outcome_name", "price", "point", "last_update"]
QUOTE_KEY = ["game_id", "bookmaker", "market_type", "outcome_name"]


def new_odds_rows(raw: DataFrame, odds: DataFrame) -> DataFrame:
    batch = pl.flatten_odds(raw)
    return merge.append_quotes(odds, batch, QUOTE_KEY, F.col("ingest")).select(*QUOTE_COLUMNS)


def append_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return new_odds_rows(t.raw_api_responses, t.odds)


APPEND_QUOTES_SQL = """
WITH g AS (
  SELECT id AS raw_id, fetched_at, unnest(arr) AS r, generate_subscripts(arr, 1) AS gpos FROM (
    SELECT id, fetched_at, from_json(response, '[{"id":"VARCHAR","bookmakers":[{"key":"VARCHAR","markets":
      [{"key":"VARCHAR","last_update":"VARCHAR","outcomes":[{"name":"VARCHAR","price":"VARCHAR",
      "point":"VARCHAR"}]}]}]}]') AS arr
    FROM raw_api_responses WHERE status = 'success' AND endpoint IN ('odds', 'mlb_odds'))),
b AS (SELECT raw_id, fetched_at, gpos, r.id AS game_id, unnest(r.bookmakers) AS b,
             generate_subscripts(r.bookmakers, 1) AS bpos FROM g),
m AS (SELECT raw_id, fetched_at, gpos, game_id, bpos, b.key AS bookmaker, unnest(b.markets) AS m,
             generate_subscripts(b.markets, 1) AS mpos FROM b),
o AS (SELECT raw_id, fetched_at, gpos, game_id, bpos, bookmaker, mpos, m.key AS market_type,
             TRY_CAST(m.last_update AS TIMESTAMPTZ) AS last_update, unnest(m.outcomes) AS o,
             generate_subscripts(m.outcomes, 1) AS opos FROM m),
f AS (SELECT raw_id, fetched_at, gpos, bpos, mpos, opos, game_id, bookmaker, market_type, o.name AS outcome_name,
             TRY_CAST(o.price AS DECIMAL(10,2)) AS price, TRY_CAST(o.point AS DECIMAL(10,2)) AS point, last_update
      FROM o WHERE market_type IN ('h2h', 'spreads', 'totals')),
firsts AS (SELECT *, row_number() OVER (PARTITION BY game_id, bookmaker, market_type, outcome_name, last_update
                                        ORDER BY fetched_at, raw_id, gpos, bpos, mpos, opos) AS rn
           FROM f WHERE last_update IS NOT NULL)
SELECT game_id, bookmaker, market_type, outcome_name, price, point, last_update FROM firsts x
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM odds s WHERE s.last_update IS NOT NULL AND s.game_id = x.game_id AND s.bookmaker = x.bookmaker
    AND s.market_type = x.market_type AND s.outcome_name = x.outcome_name AND s.last_update = x.last_update)
UNION ALL
SELECT game_id, bookmaker, market_type, outcome_name, price, point, last_update FROM f WHERE last_update IS NULL
"""


# --- names -------------------------------------------------------------------------

def unmapped_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return names.unmapped_names(t.player_props, t.games, t.player_name_mappings, NBA)


UNMAPPED_NAMES_SQL = """
SELECT DISTINCT player_name FROM player_props
WHERE player_name IS NOT NULL AND game_id IN (SELECT game_id FROM games WHERE sport = 'basketball_nba')
  AND player_name NOT IN (SELECT odds_api_name FROM player_name_mappings WHERE odds_api_name IS NOT NULL)
"""


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.normalize_names(Tables(spark, tables_dir).players)


NORMALIZE_NAMES_SQL = """
WITH f AS (SELECT player_id, full_name,
                  trim(lower(regexp_replace(strip_accents(full_name), '[^\\x00-\\x7F]', '', 'g'))) AS k FROM players)
SELECT player_id, full_name,
       CASE WHEN k LIKE '% jr.' THEN trim(k[1:length(k) - 4])
            WHEN k LIKE '% jr' THEN trim(k[1:length(k) - 3])
            WHEN k LIKE '% sr.' THEN trim(k[1:length(k) - 4])
            WHEN k LIKE '% sr' THEN trim(k[1:length(k) - 3])
            WHEN k LIKE '% iii' THEN trim(k[1:length(k) - 4])
            WHEN k LIKE '% ii' THEN trim(k[1:length(k) - 3])
            WHEN k LIKE '% iv' THEN trim(k[1:length(k) - 3])
            ELSE k END AS name_key
FROM f
"""


def match_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return names.match_names(t.player_props, t.players)


def name_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    candidates = names.unmapped_names(t.player_props, t.games, t.player_name_mappings, NBA)
    _new, review = names.resolve(candidates, t.players, "nba_player_id")
    return review


def fill_player_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    filled = names.fill_player_ids(t.player_props, t.games, t.player_name_mappings, NBA)
    return filled.select("id", "player_name", "nba_player_id", "mlb_player_id")


FILL_PLAYER_IDS_SQL = """
SELECT p.id, p.player_name,
       CASE WHEN p.nba_player_id IS NULL AND g.sport = 'basketball_nba' THEN m.nba_player_id
            ELSE p.nba_player_id END AS nba_player_id,
       p.mlb_player_id
FROM player_props p
LEFT JOIN player_name_mappings m ON m.odds_api_name = p.player_name
LEFT JOIN games g ON g.game_id = p.game_id
"""


def resolve_nba_names(props: DataFrame, games: DataFrame, players: DataFrame, mappings: DataFrame,
                      created_at: dt.datetime | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New mappings, props with ids filled from old and new mappings, and the review queue."""
    candidates = names.unmapped_names(props, games, mappings, NBA)
    new, review = names.resolve(candidates, players, "nba_player_id", created_at)
    all_maps = mappings.select("odds_api_name", "nba_player_id").unionByName(new.select("odds_api_name",
                                                                                        "nba_player_id"))
    filled = names.fill_player_ids(props, games, all_maps, NBA)
    return new, filled, review


def mlb_candidates(props: DataFrame, games: DataFrame) -> DataFrame:
    """Baseball prop names whose player id is null on every row of the name."""
    # one row per game and name first: a game can have a large share of all props
    named = (props.where(F.col("player_name").isNotNull()).groupBy("game_id", "player_name")
             .agg(F.count_if(F.col("mlb_player_id").isNotNull()).alias("ided")))
    return (names.sport_props(named, games, MLB).groupBy("player_name").agg(F.sum("ided").alias("ided"))
            .where(F.col("ided") == 0).select("player_name"))


def resolve_mlb_names(props: DataFrame, games: DataFrame, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    roster = pl.parse_mlb_players(raw)
    new, _review = names.resolve(mlb_candidates(props, games), roster, "mlb_player_id")
    filled = names.fill_player_ids(props, games, new, MLB)
    return new, filled


# --- game linking ------------------------------------------------------------------

def game_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linking.game_keys(Tables(spark, tables_dir).team_game_logs)


GAME_KEYS_SQL = """
SELECT DISTINCT nba_game_id, game_date,
       CASE WHEN matchup LIKE '% vs. %' THEN trim(split_part(matchup, ' vs. ', 1)) ELSE trim(split_part(matchup, ' @ ', 2)) END
         AS home_abbr,
       CASE WHEN matchup LIKE '% vs. %' THEN trim(split_part(matchup, ' vs. ', 2)) ELSE trim(split_part(matchup, ' @ ', 1)) END
         AS away_abbr
FROM team_game_logs
WHERE (matchup LIKE '% vs. %' OR matchup LIKE '% @ %')
"""


def game_linking(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    linked, _unlinked = linking.link_games(spark, t.games, t.team_game_logs)
    return linked.select("game_id", "home_team", "away_team", "commence_time", "sport", "nba_game_id")


def unlinked_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    _linked, unlinked = linking.link_games(spark, t.games, t.team_game_logs)
    return unlinked
