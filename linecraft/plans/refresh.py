"""Daily runs and backfills of the odds and stats feeds.

Each job reads the raw log and the stored tables and computes the new state of
every table it maintains as DataFrames. The odds jobs save it in a ``Store``:
quote histories only grow by the run's new rows. The other jobs write their
tables to a new folder; stored inputs are never overwritten in place.
Replaying a job on the same raw log yields the same tables: keyed merges are
idempotent and prop appends are keyed on the raw row and position they came
from.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators import linking, merge, payloads as pl, scope, settlement
from linecraft.plans import entities
from linecraft.sources import raw as rawlog
from linecraft.session import scratch_path
from linecraft.sources.store import Store
from linecraft.sources.tables import Tables, within
from linecraft.sports import NBA, SportSpec

GAME_COLUMNS = ["game_id", "home_team", "away_team", "commence_time", "season", "sport", "nba_game_id"]
# Days a daily run re-reads to catch late log rows.
LOOKBACK_DAYS = 3
BACKFILL_SCORE_WINDOW_DAYS = 30


@dataclass
class RunResult:
    """Tables produced by a job, its reports, and the rows it adds to histories that it does not rewrite."""
    tables: dict = field(default_factory=dict)
    reports: dict = field(default_factory=dict)
    added: dict = field(default_factory=dict)

    def write(self, out_dir: str) -> None:
        """Writes every table as a new version under ``out_dir``; an existing table folder is an error."""
        for name, df in self.tables.items():
            df.write.mode("errorifexists").parquet(os.path.join(out_dir, f"{name}.parquet"))


def newest_rows(raw: DataFrame, endpoint: str) -> DataFrame:
    """The newest successful raw row of an endpoint, as raw-log rows; an error if there is none."""
    latest = rawlog.latest_payload(raw, endpoint)
    return raw.join(latest.select("id"), "id", "left_semi")


def merge_events(games: DataFrame, events: DataFrame) -> DataFrame:
    """Games after applying event rows in ingest order.

    Teams and start time come from the latest occurrence (an incoming null
    overwrites); a new game takes its sport from its first occurrence; stored
    sport, season and stats id are kept.
    """
    order = F.struct("fetched_at", "raw_id", "pos")
    folded = merge.fold_batches(events, ["game_id"], order, ["home_team", "away_team", "commence_time"], ["sport"])
    return merge.upsert(games.select(*GAME_COLUMNS), folded, ["game_id"], ["home_team", "away_team", "commence_time"])


def prop_rows(flat: DataFrame) -> DataFrame:
    """Flattened prop outcomes as prop-history rows, keyed by their raw origin (ids are stable on replay)."""
    i = F.col("ingest")
    pid = F.xxhash64(F.col("raw_id"), i["game_pos"], i["book_pos"], i["market_pos"], i["outcome_pos"])
    return flat.select(pid.alias("id"), "game_id", "bookmaker", "player_name", "prop_type", "outcome", "price",
                       "point", F.lit(None).cast("bigint").alias("nba_player_id"), "last_update", "fetched_at",
                       F.lit(None).cast("bigint").alias("mlb_player_id"))


def not_landed(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows whose payload and place in it are not among the stored rows (a replayed payload adds nothing)."""
    return rows.join(within(stored, rows, "fetched_at").select("id", "fetched_at"), ["id", "fetched_at"], "left_anti").select(*rows.columns)


def new_prop_rows(stored: DataFrame, flat: DataFrame) -> DataFrame:
    """Prop rows not yet landed."""
    return not_landed(prop_rows(flat), stored)


def odds_rows(stored: DataFrame, flat: DataFrame) -> DataFrame:
    """Game-level quotes to append to ``stored``: ids from their raw origin, each payload's own fetch time.

    A replayed payload adds nothing, its quotes without a time included.
    """
    i = F.col("ingest")
    rid = F.xxhash64(F.col("raw_id"), i["game_pos"], i["book_pos"], i["market_pos"], i["outcome_pos"])
    new = merge.append_quotes(within(stored, flat, "last_update"), flat, entities.QUOTE_KEY, F.col("ingest"))
    return not_landed(new.select(rid.alias("id"), *entities.QUOTE_COLUMNS, "fetched_at"), stored)


def written(spark: SparkSession, run: RunResult, label: str) -> Tables:
    """Writes a run's tables to a new folder and returns them as stored tables."""
    folder = scratch_path(spark, label)
    run.write(folder)
    return Tables(spark, folder)


def recent_scores(scores: DataFrame, days: int) -> DataFrame:
    """Scores that changed in the days before their payload was fetched, however long ago that was, or at no known time."""
    since = F.col("fetched_at") - F.make_dt_interval(F.lit(days))
    return scores.where((F.col("last_update") >= since) | F.col("last_update").isNull())


def merge_scores_into(games: DataFrame, flat_scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    known = flat_scores.join(games.select("game_id"), "game_id", "left_semi")
    unknown = flat_scores.join(games.select("game_id"), "game_id", "left_anti").select("game_id").distinct()
    order = F.struct("fetched_at", "raw_id", "pos")
    folded = merge.fold_batches(known, ["game_id"], order, ["home_score", "away_score", "completed", "last_update"],
                                ["fetched_at"])
    return folded, unknown


def odds_refresh(spark: SparkSession, t: Tables, spec: SportSpec) -> RunResult:
    """Daily odds-feed run: newest events, odds, scores and props payloads of one sport."""
    raw = t.raw_api_responses
    ev, od, sc, pp = (newest_rows(raw, spec.endpoint(e)) for e in ("events", "odds", "scores", "player_props"))
    games = merge_events(t.games, pl.flatten_events(ev, [spec.endpoint("events")]))
    odds_new = odds_rows(t.odds, pl.flatten_odds(od, [spec.endpoint("odds")]))
    props_new = new_prop_rows(t.player_props, pl.flatten_props(pp, [spec.endpoint("player_props")]))
    scores, unknown = merge_scores_into(games, recent_scores(pl.flatten_scores(sc, [spec.endpoint("scores")]), LOOKBACK_DAYS))
    status = rawlog.batch_status(pp, [spec.endpoint("player_props")])
    return RunResult(
        tables={"games": games, "odds": t.odds.unionByName(odds_new),
                "player_props": t.player_props.unionByName(props_new.select(*t.player_props.columns)), "scores": scores},
        reports={"new_odds": odds_new, "new_props": props_new, "unknown_score_games": unknown, "props_batch": status},
        added={"odds": odds_new, "player_props": props_new})


def save_odds_run(store: Store, run_name: str, job) -> Tables:
    """Runs an odds job on a store's tables, saves what it changed and added, and returns the tables as they are now.

    ``job`` takes the tables and gives a RunResult. Scores of earlier runs are kept unless this run knows newer ones.
    """
    keyed, histories = ["games", "scores"], ["odds", "player_props"]
    before = store.tables(keyed, histories, run_name)
    result = job(before)
    scores = result.tables["scores"]
    if before.has("scores"):
        scores = merge.upsert(before.scores, scores, ["game_id"], [c for c in scores.columns if c != "game_id"])
    unused = {name: df for name, df in result.reports.items() if name not in ("new_odds", "new_props")}
    store.save(run_name, {"games": result.tables["games"], "scores": scores}, result.added, unused)
    return store.tables(keyed, histories)


def newest_fetch(raw: DataFrame, spec: SportSpec) -> str:
    """A name for the run that handles the newest payloads of a sport; names sort by time."""
    ours = rawlog.successes(raw, [spec.endpoint(e) for e in ("events", "odds", "scores", "player_props")])
    return ours.agg(F.date_format(F.max("fetched_at"), "'at'-yyyyMMdd-HHmmss")).first()[0] + f"-{spec.sport_key}"


def odds_daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the daily odds job on a new store over the stored tables and returns the games from there."""
    t = Tables(spark, tables_dir)
    store = Store(spark, t, scratch_path(spark, "odds-refresh"))
    return save_odds_run(store, newest_fetch(t.raw_api_responses, NBA), lambda t: odds_refresh(spark, t, NBA)).games.select(*GAME_COLUMNS)


def odds_backfill_run(spark: SparkSession, t: Tables, spec: SportSpec, date_from, date_to) -> RunResult:
    """Replays every successful odds-feed payload of a sport in fetch order, limited to games in a UTC date range."""
    date_from = date_from if isinstance(date_from, dt.date) else dt.date.fromisoformat(date_from)
    date_to = date_to if isinstance(date_to, dt.date) else dt.date.fromisoformat(date_to)
    if date_from > date_to:
        raise ValueError(f"date range reversed: {date_from} > {date_to}")
    raw = t.raw_api_responses
    in_range = F.to_date("commence_time").between(F.lit(date_from), F.lit(date_to))
    events = pl.flatten_events(raw, [spec.endpoint("events")]).where(in_range)
    games = merge_events(t.games, events)
    range_games = games.where(in_range).select("game_id")
    odds_flat = pl.flatten_odds(raw, [spec.endpoint("odds")]).join(range_games, "game_id", "left_semi")
    odds_new = odds_rows(t.odds, odds_flat)
    props_new = new_prop_rows(t.player_props, pl.flatten_props(raw, [spec.endpoint("player_props")]))
    sc = recent_scores(pl.flatten_scores(raw, [spec.endpoint("scores")]), BACKFILL_SCORE_WINDOW_DAYS)
    scores, unknown = merge_scores_into(games, sc)
    return RunResult(
        tables={"games": games, "scores": scores, "odds": t.odds.unionByName(odds_new),
                "player_props": t.player_props.unionByName(props_new.select(*t.player_props.columns))},
        reports={"new_odds": odds_new, "new_props": props_new, "unknown_score_games": unknown},
        added={"odds": odds_new, "player_props": props_new})


BACKFILL_RANGE = (dt.date(2022, 10, 1), dt.date(2025, 6, 30))


def odds_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays three seasons of odds-feed payloads into a new store over the stored tables and returns the games from there."""
    t = Tables(spark, tables_dir)
    store = Store(spark, t, scratch_path(spark, "odds-backfill"))
    run_name = newest_fetch(t.raw_api_responses, NBA) + "-backfill"
    return save_odds_run(store, run_name, lambda t: odds_backfill_run(spark, t, NBA, *BACKFILL_RANGE)).games.select(*GAME_COLUMNS)


# --- basketball stats ----------------------------------------------------------------------

LOG_COLUMNS = ["player_id", "nba_game_id", "season", "game_date", "matchup", "team_id", "min", "pts", "reb", "ast",
               "fg3m", "fg3a", "usg_pct"]


def valid_player_logs(raw: DataFrame, players: DataFrame) -> DataFrame:
    return pl.parse_nba_player_logs(raw, players).where(F.col("reject_reason").isNull())


def new_player_logs(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """First valid record per (player, game) not yet stored: earliest payload, then raw id, then position."""
    order = F.struct("fetched_at", "raw_id", "pos")
    return merge.insert_if_absent(stored, candidates, ["player_id", "nba_game_id"], order)


def season_payloads(raw: DataFrame, seasons: list[str], endpoint: str) -> DataFrame:
    season = F.get_json_object("params", "$.season")
    return rawlog.successes(raw, endpoint).where(season.isin(*seasons))


def nba_stats_backfill_run(spark: SparkSession, t: Tables, start: str, end: str) -> RunResult:
    seasons = scope.nba_seasons(start, end)
    raw = t.raw_api_responses
    players = entities.merge_nba_players(raw, t.players)
    logs_raw = season_payloads(raw, seasons, "nba_api/player_game_logs")
    parsed = pl.parse_nba_player_logs(logs_raw, players)
    added = new_player_logs(parsed.where(F.col("reject_reason").isNull()), t.player_game_logs)
    stored = t.player_game_logs.select(*LOG_COLUMNS)
    logs = stored.unionByName(added.select(*LOG_COLUMNS))
    team_rows, failed = entities.new_team_logs(season_payloads(raw, seasons, "nba_api/team_game_logs"),
                                               t.team_game_logs)
    season_stats = entities.merge_team_season(season_payloads(raw, seasons, "nba_api/team_season_stats"))
    team_logs = t.team_game_logs.unionByName(
        team_rows.withColumn("id", F.xxhash64("team_id", "nba_game_id")), allowMissingColumns=True)
    return RunResult(tables={"players": players, "player_game_logs": logs, "team_game_logs": team_logs,
                             "team_season_stats": season_stats},
                     reports={"new_player_logs": added, "rejected_player_logs": parsed.where(
                         F.col("reject_reason").isNotNull()), "new_team_logs": team_rows,
                         "failed_team_log_payloads": failed})


SEASONS = ("2022-23", "2024-25")


def nba_stats_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfills three basketball seasons into a new folder of tables and returns the player logs from there."""
    run = nba_stats_backfill_run(spark, Tables(spark, tables_dir), *SEASONS)
    return written(spark, run, "nba-backfill").player_game_logs.select(*LOG_COLUMNS)


def late_rows(spark: SparkSession, t: Tables, as_of: dt.date, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Log rows from the last ``days`` days before ``as_of`` that are not stored yet (late arrivals)."""
    lo = F.date_sub(F.lit(as_of).cast("date"), days)
    hi = F.date_sub(F.lit(as_of).cast("date"), 1)
    valid = valid_player_logs(t.raw_api_responses, t.players).where(F.col("game_date").between(lo, hi))
    return new_player_logs(valid, t.player_game_logs)


def lookback_date(spark: SparkSession, tables_dir: str) -> dt.date:
    """Run date of the registered lookback query: the UTC day the newest player-log payload was fetched."""
    t = Tables(spark, tables_dir)
    ok = rawlog.successes(t.raw_api_responses, "nba_api/player_game_logs")
    return ok.agg(F.max(F.to_date("fetched_at"))).first()[0]


def append_late_rows(store: Store, as_of: dt.date) -> DataFrame:
    """Adds the late log rows of the days before ``as_of`` to the stored logs and returns those that this run has added.

    A retry of the same day adds the same rows; a run of another day finds them stored.
    """
    run = f"lookback-{as_of}"
    before = store.tables([], ["player_game_logs"], run)
    rows = late_rows(store.spark, before, as_of).withColumn("id", F.xxhash64("player_id", "nba_game_id"))
    rows = rows.select(*before.player_game_logs.columns)
    store.save(run, {}, {"player_game_logs": rows}, {})
    added = store.added("player_game_logs", run)
    return rows.limit(0) if added is None else added.select(*rows.columns)


def late_data_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends the late rows of the newest lookback to a new store over the stored tables and returns them from there."""
    store = Store(spark, Tables(spark, tables_dir), scratch_path(spark, "lookback"))
    rows = append_late_rows(store, lookback_date(spark, tables_dir))
    return rows.select("player_id", "nba_game_id", "season", "game_date", "matchup", "team_id", "pts", "reb", "ast",
                       "fg3m", "fg3a")


def nba_stats_daily_run(spark: SparkSession, t: Tables, as_of: dt.date, settled_time: dt.datetime,
                        season: str) -> RunResult:
    """Teams, roster, logs, season stats, name resolution, game linking and settlement from the newest payloads."""
    raw = t.raw_api_responses
    teams_batch = pl.parse_nba_teams(raw)
    cols = ["full_name", "abbreviation", "city", "nickname", "fetched_at"]
    teams = merge.upsert(t.teams.select("team_id", *cols, "conference", "division"),
                         teams_batch.select("team_id", *cols), ["team_id"], cols)
    players = entities.merge_nba_players(raw, t.players)
    tracked = scope.tracked_players(t.player_props, t.player_name_mappings, t.player_game_logs, season)
    newest_logs = newest_rows(raw, "nba_api/player_game_logs")
    candidates = valid_player_logs(newest_logs, players)
    tracked_ids = tracked.where(F.col("player_id").isNotNull())
    # the tracked set is a single null row when nobody qualifies: then every player is kept
    keep_all = tracked.where(F.col("player_id").isNull()).select(F.lit(True).alias("_k"))
    scoped = candidates.join(tracked_ids, "player_id", "left_semi").unionByName(
        candidates.withColumn("_k", F.lit(True)).join(F.broadcast(keep_all), "_k", "left_semi").drop("_k"))
    added_logs = new_player_logs(scoped, t.player_game_logs)
    logs = t.player_game_logs.unionByName(
        added_logs.withColumn("id", F.xxhash64("player_id", "nba_game_id")).select(*t.player_game_logs.columns))
    team_rows, failed = entities.new_team_logs(newest_rows(raw, "nba_api/team_game_logs"), t.team_game_logs)
    team_logs = t.team_game_logs.unionByName(
        team_rows.withColumn("id", F.xxhash64("team_id", "nba_game_id")), allowMissingColumns=True)
    season_stats = entities.merge_team_season(newest_rows(raw, "nba_api/team_season_stats"))
    new_maps, props, review = entities.resolve_nba_names(t.player_props, t.games, players, t.player_name_mappings,
                                                         created_at=settled_time)
    mappings = t.player_name_mappings.unionByName(new_maps)
    games, unlinked = linking.link_games(spark, t.games, team_logs)
    graded = settlement.settle_picks(t.recommendations, mappings, logs, as_of, settled_time)
    expired = settlement.expire_picks(t.recommendations, graded, as_of, settled_time)
    ledger = settlement.apply_settlement(t.recommendations, graded, expired)
    done = settlement.completed_dates(ledger, graded, expired)
    return RunResult(
        tables={"teams": teams, "players": players, "player_game_logs": logs, "team_game_logs": team_logs,
                "team_season_stats": season_stats, "player_name_mappings": mappings, "player_props": props,
                "games": games, "recommendations": ledger},
        reports={"new_player_logs": added_logs, "failed_team_log_payloads": failed, "name_review": review,
                 "unlinked_games": unlinked, "completed_dates": done})


def nba_stats_daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the daily stats job, writes its tables to a new folder and reports the size of every table and report."""
    from linecraft.plans.ledger import settlement_clock
    as_of, run_ts = settlement_clock(spark, tables_dir)
    run = nba_stats_daily_run(spark, Tables(spark, tables_dir), as_of, run_ts, "2024-25")
    stored = written(spark, run, "nba-stats")
    results = {**{name: getattr(stored, name) for name in run.tables}, **run.reports}
    sizes = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("output"), "rows") for name, df in results.items()]
    return reduce(DataFrame.unionByName, sizes)


# --- baseball stats --------------------------------------------------------------------------

BATTER_COLUMNS = ["player_id", "mlb_game_pk", "season", "game_date", "matchup", "team_id", "opponent_team_id",
                  "plate_appearances", "at_bats", "hits", "doubles", "triples", "home_runs", "rbi", "runs", "walks",
                  "strikeouts", "stolen_bases", "total_bases"]


def batter_rows(box: DataFrame, games: DataFrame) -> DataFrame:
    """Every batter with plate appearances in the given games, as log rows with their place in the raw log."""
    batted = box.where(F.col("has_batting") & (F.col("plateAppearances") > 0) & F.col("player_id").isNotNull())
    return batted.join(games, "mlb_game_pk").select(
        "player_id", "mlb_game_pk", F.date_format("game_date", "yyyy").alias("season"), "game_date",
        F.concat_ws(" @ ", "away_abbr", "home_abbr").alias("matchup"), "team_id", "opponent_team_id",
        F.col("plateAppearances").alias("plate_appearances"), F.col("atBats").alias("at_bats"), "hits", "doubles",
        "triples", F.col("homeRuns").alias("home_runs"), "rbi", "runs", F.col("baseOnBalls").alias("walks"),
        F.col("strikeOuts").alias("strikeouts"), F.col("stolenBases").alias("stolen_bases"),
        F.col("totalBases").alias("total_bases"), "fetched_at", "raw_id", "side_pos", "player_pos")


BATTER_KEY = ["player_id", "mlb_game_pk"]


def batter_lines(raw: DataFrame, start, end) -> DataFrame:
    """One row per batter with plate appearances in final games of a date window, from each game's newest box score."""
    games = pl.mlb_final_games(raw).where(F.col("game_date").between(F.lit(start).cast("date"),
                                                                     F.lit(end).cast("date")))
    return merge.first_per_key(batter_rows(pl.boxscore_batters(raw), games), BATTER_KEY, F.struct("side_pos", "player_pos"))


def with_new_lines(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """The stored batter logs and, for each player and game not among them, the first fetched line."""
    new = merge.insert_if_absent(stored, lines, BATTER_KEY, F.struct("fetched_at", "raw_id", "side_pos", "player_pos"))
    return stored.unionByName(new.withColumn("id", F.xxhash64(*BATTER_KEY)).select(*stored.columns))


def batter_rejects(raw: DataFrame) -> DataFrame:
    """Box-score batters that cannot be stored: no person id or no game key."""
    box = pl.boxscore_batters(raw).where(F.col("has_batting") & (F.col("plateAppearances") > 0))
    reason = (F.when(F.col("mlb_game_pk").isNull(), F.lit("missing_game_key"))
              .when(F.col("player_id").isNull(), F.lit("missing_player_id")))
    return box.select("mlb_game_pk", "side", "player_pos", reason.alias("reject_reason")).where(
        F.col("reject_reason").isNotNull())


def mlb_entities(t: Tables) -> dict:
    """Baseball teams, players and names after this run: the newest payloads merged into what is stored."""
    raw = t.raw_api_responses
    merged = {}
    for name, key, batch in (("mlb_teams", "team_id", pl.parse_mlb_teams(raw)),
                             ("mlb_players", "player_id", entities.mlb_players_with_teams(raw))):
        attributes = [c for c in batch.columns if c != key]
        merged[name] = merge.upsert(t.stored_or(name, batch.limit(0)), batch, [key], attributes)
    mappings, props = entities.resolve_mlb_names(t.player_props, t.games, raw)
    return {**merged, "mlb_player_name_mappings": mappings, "player_props": props}


def mlb_stats_run(spark: SparkSession, t: Tables, start, end) -> RunResult:
    """Daily baseball run: entities, and the batter lines of a date window that are not stored yet."""
    raw = t.raw_api_responses
    lines = batter_lines(raw, start, end)
    return RunResult(tables={**mlb_entities(t), "mlb_player_game_logs": with_new_lines(t.mlb_player_game_logs, lines)},
                     reports={"batter_lines": lines.select(*BATTER_COLUMNS), "rejected_batter_lines": batter_rejects(raw)})


MLB_WINDOW = (dt.date(2024, 3, 1), dt.date(2025, 11, 30))


def mlb_stats_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the baseball stats job, writes its tables to a new folder and returns the window's batter lines."""
    run = mlb_stats_run(spark, Tables(spark, tables_dir), *MLB_WINDOW)
    written(spark, run, "mlb-stats")
    return run.reports["batter_lines"]


def mlb_stats_backfill_run(spark: SparkSession, t: Tables, first: str, last: str) -> RunResult:
    """Loads the batter lines of a season range from every landed box score; the first fetched line of a key is kept.

    A game counts once any schedule lists it as final; its date and teams come from the first such listing. Lines of
    players that no people payload names are rejected.
    """
    raw = t.raw_api_responses
    finals = pl.schedule_games(raw).where(F.col("state") == "Final").withColumn("season", F.date_format("game_date", "yyyy"))
    listing = F.struct("fetched_at", "raw_id", "date_pos", "game_pos")
    games = merge.fold_batches(scope.season_scope(finals, first, last, baseball=True), ["mlb_game_pk"], listing, [],
                               ["game_date", "home_abbr", "away_abbr"])
    box = pl.boxscore_batters(raw, newest_only=False)
    rows = batter_rows(box, games)
    known = pl.known_mlb_people(raw)
    strangers = rows.join(known, "player_id", "left_anti").select("mlb_game_pk", "player_id", F.lit("unknown_player").alias("reject_reason"))
    lines = rows.join(known, "player_id", "left_semi")
    return RunResult(tables={**mlb_entities(t), "mlb_player_game_logs": with_new_lines(t.mlb_player_game_logs, lines)},
                     reports={"rejected_batter_lines": strangers})


MLB_SEASONS = ("2023", "2025")


def mlb_stats_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfills three baseball seasons into a new folder of tables and returns the batter logs from there."""
    run = mlb_stats_backfill_run(spark, Tables(spark, tables_dir), *MLB_SEASONS)
    return written(spark, run, "mlb-backfill").mlb_player_game_logs.select(*BATTER_COLUMNS)


LATE_DATA_LOOKBACK_SQL = """
WITH d AS (SELECT max(CAST(fetched_at AS DATE)) AS as_of FROM raw_api_responses
           WHERE status = 'success' AND endpoint = 'nba_api/player_game_logs'),
r AS (
  SELECT id AS raw_id, fetched_at, unnest(arr) AS t, generate_subscripts(arr, 1) AS pos FROM (
    SELECT id, fetched_at, from_json(response, '[{"player_id":"VARCHAR","nba_game_id":"VARCHAR","season":"VARCHAR",
        "game_date":"VARCHAR","matchup":"VARCHAR","team_id":"VARCHAR","pts":"VARCHAR","reb":"VARCHAR","ast":"VARCHAR",
        "fg3m":"VARCHAR","fg3a":"VARCHAR"}]') AS arr
    FROM raw_api_responses WHERE status = 'success' AND endpoint = 'nba_api/player_game_logs')),
typed AS (
  SELECT raw_id, fetched_at, pos, TRY_CAST(t.player_id AS BIGINT) AS player_id, t.nba_game_id, t.season,
         TRY_CAST(t.game_date AS DATE) AS game_date, t.matchup, TRY_CAST(t.team_id AS BIGINT) AS team_id,
         TRY_CAST(t.pts AS INTEGER) AS pts, TRY_CAST(t.reb AS INTEGER) AS reb, TRY_CAST(t.ast AS INTEGER) AS ast,
         TRY_CAST(t.fg3m AS INTEGER) AS fg3m, TRY_CAST(t.fg3a AS INTEGER) AS fg3a FROM r),
valid AS (
  SELECT typed.* FROM typed, d
  WHERE player_id IN (SELECT player_id FROM players) AND nba_game_id IS NOT NULL AND season IS NOT NULL
    AND game_date IS NOT NULL AND game_date BETWEEN d.as_of - INTERVAL 3 DAY AND d.as_of - INTERVAL 1 DAY),
firsts AS (SELECT *, row_number() OVER (PARTITION BY player_id, nba_game_id ORDER BY fetched_at, raw_id, pos) AS rn
           FROM valid)
SELECT player_id, nba_game_id, season, game_date, matchup, team_id, pts, reb, ast, fg3m, fg3a FROM firsts f
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM player_game_logs s
                             WHERE s.player_id = f.player_id AND s.nba_game_id = f.nba_game_id)
"""
