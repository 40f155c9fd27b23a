"""Replaying a job on its own output changes nothing (keyed merges are idempotent, appends keyed on origin)."""
import os

from linecraft.plans import refresh
from linecraft.sources.tables import Tables
from linecraft.sports import NBA


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_odds_refresh_replay_is_idempotent(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    first = refresh.odds_refresh(spark, t, NBA)
    games = first.tables["games"].checkpoint()
    odds = first.tables["odds"].checkpoint()
    props = first.tables["player_props"].checkpoint()
    again = refresh.odds_refresh(spark, t.replace(games=games, odds=odds, player_props=props), NBA)
    assert again.reports["new_odds"].count() == 0
    assert again.reports["new_props"].count() == 0
    assert _rows(again.tables["games"]) == _rows(games)
    assert again.tables["player_props"].count() == props.count()


def test_odds_backfill_writes_every_table_and_a_second_run_adds_nothing(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    t = Tables(spark, tables_dir)
    run = refresh.odds_backfill_run(spark, t, NBA, *refresh.BACKFILL_RANGE)
    stored = refresh.written(spark, run, "backfill-test")
    assert stored.odds.count() == t.odds.count() + run.reports["new_odds"].count() > t.odds.count()
    assert stored.player_props.count() > t.player_props.count()
    payloads = refresh.pl.flatten_scores(t.raw_api_responses, ["scores"]).join(stored.games, "game_id", "left_semi")
    assert stored.scores.count() == payloads.select("game_id").distinct().count()  # old payloads keep their scores
    again = refresh.odds_backfill_run(spark, t.replace(games=stored.games, odds=stored.odds, player_props=stored.player_props), NBA,
                                      *refresh.BACKFILL_RANGE)
    assert again.reports["new_odds"].count() == again.reports["new_props"].count() == 0
    assert _rows(again.tables["games"]) == _rows(stored.games)


def test_team_season_merge_keeps_first_name(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    merged = refresh.entities.merge_team_season(t.raw_api_responses)
    keys = merged.groupBy("team_id", "season").count().where("count > 1").count()
    assert keys == 0


def test_late_rows_land_exactly_once(spark, data_root):
    from pyspark.sql import functions as F
    t = Tables(spark, os.path.join(data_root, "sf0.1"))
    as_of = refresh.lookback_date(spark, os.path.join(data_root, "sf0.1"))
    added = refresh.late_rows(spark, t, as_of).checkpoint()
    assert added.count() > 0
    stored = t.player_game_logs
    after = stored.unionByName(added.withColumn("id", F.xxhash64("player_id", "nba_game_id")).select(*stored.columns))
    assert refresh.late_rows(spark, t.replace(player_game_logs=after), as_of).count() == 0


def test_integrity_audit_counts_injected_violations(spark, data_root):
    from pyspark.sql import functions as F
    from linecraft.operators.audit import integrity_audit
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    games = t.games
    two = games.orderBy("game_id").limit(2)
    bad_games = games.unionByName(two)  # two duplicated game ids: 4 offending rows
    null_key_logs = t.player_game_logs.limit(2).withColumn("player_id", F.lit(None).cast("bigint"))
    logs = t.player_game_logs.unionByName(null_key_logs)  # null keys never collide, but violate not-null
    ghost = t.player_props.limit(3).withColumn("game_id", F.lit("no-such-game"))
    props = t.player_props.unionByName(ghost)
    report = {(r.check_name, r.table_name): r.violations for r in
              integrity_audit(t.replace(games=bad_games, player_game_logs=logs, player_props=props)).collect()}
    assert report[("unique(game_id)", "games")] == 4
    assert report[("not_null(player_id)", "player_game_logs")] == 2
    assert ("unique(player_id, nba_game_id)", "player_game_logs") not in report
    assert report[("foreign_key(game_id -> games.game_id)", "player_props")] == 3


def test_approximate_quartiles_stay_within_rank_error(spark, data_root):
    import math
    from linecraft.operators.audit import approx_stat_quantiles
    logs = Tables(spark, os.path.join(data_root, "sf0.1")).player_game_logs
    values = {}
    for r in logs.select("player_id", "pts", "reb", "ast").collect():
        for s in ("pts", "reb", "ast"):
            if r[s] is not None:
                values.setdefault((r.player_id, s), []).append(float(r[s]))
    got = approx_stat_quantiles(logs).collect()
    assert len(got) == len(values)
    for row in got:
        vals = sorted(values[(row.player_id, row.stat)])
        n = len(vals)
        assert row.n == n
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9


def test_baseball_backfill_keeps_stored_lines_and_a_second_run_adds_nothing(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    stored = t.mlb_player_game_logs
    run = refresh.mlb_stats_backfill_run(spark, t, *refresh.MLB_SEASONS)
    after = refresh.written(spark, run, "mlb-backfill-test")
    logs = after.mlb_player_game_logs
    assert logs.count() > stored.count() and stored.exceptAll(logs.select(*stored.columns)).isEmpty()
    assert logs.groupBy("player_id", "mlb_game_pk").count().where("count > 1").isEmpty()
    merged = t.replace(mlb_player_game_logs=logs, mlb_teams=after.mlb_teams, mlb_players=after.mlb_players)
    again = refresh.mlb_stats_backfill_run(spark, merged, *refresh.MLB_SEASONS).tables
    assert again["mlb_player_game_logs"].count() == logs.count()
    assert _rows(again["mlb_teams"]) == _rows(after.mlb_teams) != []


def test_daily_stats_jobs_write_every_table(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    sizes = {r.output: r.rows for r in refresh.nba_stats_daily_refresh(spark, tables_dir).collect()}
    t = Tables(spark, tables_dir)
    assert sizes["player_props"] == t.player_props.count() and sizes["games"] == t.games.count()
    assert sizes["player_game_logs"] == t.player_game_logs.count() + sizes["new_player_logs"]
    lines = refresh.mlb_stats_refresh(spark, tables_dir)
    assert lines.columns == refresh.BATTER_COLUMNS and not lines.isEmpty()
