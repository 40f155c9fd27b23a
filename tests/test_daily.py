"""A day's picks from stored features to grades, and what a settlement writes."""
import datetime as dt
import os

from pyspark.sql import functions as F

from linecraft.operators import model as mdl
from linecraft.plans import daily, ledger, modeling
from linecraft.sources import ledger as ledger_store
from linecraft.sources.tables import Tables
from tests.test_store import files, rows

# made-up picks: names, lines and results are invented
PICKS = [  # id, player, prop, line, rank, date, sport, result, settled
    (1, "A One", "player_points", 10, 1, "2024-01-02", "NBA", None, None), (2, "B Two", "player_points", 30, 2, "2024-01-02", "NBA", None, None),
    (3, "A One", "player_assists", 4, 1, "2024-01-03", "NBA", None, None), (4, "No Log", "player_points", 4, 2, "2024-01-03", "NBA", None, None),
    (5, "No Log", "player_points", 4, 1, "2023-12-01", "NBA", None, None), (6, "A One", "player_points", 4, 1, "2024-01-02", "MLB", None, None),
    (7, "A One", "player_points", 4, 1, "2024-01-01", "NBA", True, "2024-01-02"), (8, "A One", "player_points", 4, 1, "2024-01-09", "NBA", None, None)]


def small_tables(spark):
    picks = spark.createDataFrame(PICKS, "id long, player_name string, prop_type string, line int, rank int, game_date string, sport string, "
                                  "actual_result boolean, settled_at string")
    names = spark.createDataFrame([("A One", 1), ("B Two", 2)], "odds_api_name string, nba_player_id long")
    logs = spark.createDataFrame([(1, "g1", "2024-01-02", 12, 0), (2, "g1", "2024-01-02", 30, 0), (1, "g2", "2024-01-03", 9, 7)],
                                 "player_id long, nba_game_id string, game_date string, pts int, ast int")
    logs = logs.withColumn("game_date", F.to_date("game_date")).selectExpr("*", "0 reb", "0 fg3m", "0 fg3a")
    return Tables(spark, "", dict(recommendations=picks, player_name_mappings=names, player_game_logs=logs))


def test_settlement_writes_changed_partitions_and_recaps_completed_dates(spark):
    t = small_tables(spark)
    root = ledger.stored_ledger(spark, t)
    before = files(root)
    run = lambda: ledger.settle_stored_ledger(spark, t, root, dt.date(2024, 1, 5), dt.datetime(2024, 1, 5, 6))
    run()
    after = files(root)
    kept = {os.path.relpath(p, root).rsplit("/", 1)[0] for p in before if after.get(p) == before[p]}
    assert kept == {"ledger/sport=MLB/game_date=2024-01-02", "ledger/sport=NBA/game_date=2024-01-01", "ledger/sport=NBA/game_date=2024-01-09"}
    results = {r.id: (r.actual_result, r.settled_at is not None) for r in ledger_store.read_ledger(spark, f"{root}/ledger").collect()}
    assert results == {1: (True, True), 2: (False, True), 3: (True, True), 4: (None, False), 5: (None, True), 6: (None, False),
                       7: (True, True), 8: (None, False)}
    recap = spark.read.parquet(f"{root}/recap_rows").orderBy("seq").collect()  # one top pick of the 3rd is still pending
    assert [(str(r.game_date), r.seq, r.player_name, r.status, r.stat_text) for r in recap] == [
        ("2024-01-02", 1, "A One", "hit", "12"), ("2024-01-02", 2, "B Two", "miss", "30")]
    assert [(r.picks, r.hits, r.hit_pct) for r in spark.read.parquet(f"{root}/recap_summary").collect()] == [(2, 1, 50)]
    run()
    assert files(root) == after  # nothing is pending any more that could be settled


def test_a_day_from_stored_features_to_grades(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    t = Tables(spark, tables_dir)
    day = daily.latest_labelled_date(t)
    registry = modeling.production_run(spark, tables_dir, day, dict(trees=10)).registry
    root = ledger.stored_ledger(spark, t)
    picks = daily.run_day(spark, t, root, day, registry)
    stored = spark.read.parquet(f"{root}/features")
    assert stored.where("actual_result is not null or is_home is not null").isEmpty()
    known = {mdl.model_name(r[0]) for r in stored.select("prop_type").distinct().collect()} & {r.model_name for r in registry.summary().collect()}
    n = stored.where(F.concat(F.lit("nba_prop_model_"), F.regexp_replace("prop_type", "^player_", "")).isin(*known)).count()
    assert n == picks.count() > 0
    assert sorted(r.rank for r in picks.collect()) == list(range(1, n + 1))
    assert not picks.where("actual_result is not null").isEmpty()
    first = rows(picks.drop("settled_at"))
    assert rows(daily.run_day(spark, t, root, day, registry).drop("settled_at")) == first
    others = lambda df: rows(ledger_store.upgrade_ledger(df).where((F.col("game_date") != F.lit(day)) & F.col("settled_at").isNotNull()).select("id", "rank"))
    assert set(others(t.recommendations)) <= set(others(ledger_store.read_ledger(spark, f"{root}/ledger")))
