"""Name resolution over stored props: which partitions it writes. All players and games are made up."""
import datetime as dt

import pytest

from linecraft.operators import names
from linecraft.plans import entities, naming
from linecraft.sources.tables import Tables
from linecraft.sports import MLB, NBA
from tests.test_store import files, rows


def test_only_days_with_newly_mapped_names_are_written(spark, small_tables):
    day = lambda d: dt.datetime(2025, 1, d, 12)
    props = spark.createDataFrame(
        [(1, "g1", "Orvin Tessel", None, day(1)), (2, "g1", "Mapped Before", 8, day(1)),
         (3, "g1", "Mapped Before", 8, day(2)), (4, "g2", "Orvin Tessel", None, day(3)),  # g2 is a baseball game
         (5, "g1", "Nobody Known Here", None, day(4)), (6, "g1", None, None, day(4)), (7, "g1", "Mapped Before", None, day(5))],
        "id long, game_id string, player_name string, nba_player_id long, fetched_at timestamp")
    base = Tables(spark, small_tables).replace(
        player_props=props,
        games=spark.createDataFrame([("g1", "basketball_nba"), ("g2", "baseball_mlb")], "game_id string, sport string"),
        player_name_mappings=spark.createDataFrame([("Mapped Before", 8, 100.0, True, day(1))], "odds_api_name string, "
                                                   "nba_player_id long, confidence double, verified boolean, created_at timestamp"))
    roster = spark.createDataFrame([(7, "Orvin Tessel Jr."), (8, "Other Person")], "player_id long, full_name string")
    store = naming.partitioned_store(spark, base)
    before = files(store.path("player_props"))
    new, changed = naming.resolve_stored_names(store, NBA, "a", roster, day(6))
    assert [(r.odds_api_name, r.nba_player_id, r.confidence) for r in new.collect()] == [("Orvin Tessel", 7, 100.0)]
    assert sorted(r.fetch_date.day for r in changed.collect()) == [1, 5]
    after = files(store.path("player_props"))
    assert {f for f in before if "-01-02" in f or "-01-03" in f or "-01-04" in f} == {f for f in after if after[f] == before.get(f)}
    ids = {r.id: r.nba_player_id for r in store.history("player_props").collect()}
    assert ids == {1: 7, 2: 8, 3: 8, 4: None, 5: None, 6: None, 7: 8}
    assert [r.player_name for r in store.report("player_name_mappings").collect()] == ["Nobody Known Here"]

    # the same run again changes no prop and no mapping
    mappings = rows(store.keyed("player_name_mappings"))
    again, changed = naming.resolve_stored_names(store, NBA, "a", roster, day(6))
    assert again.count() == changed.count() == 0
    assert rows(store.keyed("player_name_mappings")) == mappings and len(mappings) == 2
    assert files(store.path("player_props")) == after


def test_filling_ids_does_not_shuffle_the_props(spark, small_tables, capsys):
    t = Tables(spark, small_tables)
    _new, filled, _review = entities.resolve_nba_names(t.player_props, t.games, t.players, t.player_name_mappings)
    capsys.readouterr()
    filled.explain()
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning" not in plan and "BroadcastHashJoin" in plan


def test_a_day_is_written_to_few_files(spark, small_tables):
    props = spark.range(0, 4000, 1, 16).selectExpr("id", "timestamp'2025-01-01 12:00:00' + make_dt_interval(CAST(id % 5 AS INT)) AS fetched_at")
    store = naming.partitioned_store(spark, Tables(spark, small_tables).replace(player_props=props))
    written = [f for f in files(store.path("player_props")) if f.endswith(".parquet")]
    assert len(written) == 5 and store.history("player_props").count() == 4000


@pytest.mark.parametrize("most_sent,join", [(1, "ShuffledHashJoin"), (100, "BroadcastHashJoin")])
def test_filling_ids_never_sorts_a_game_with_most_props(spark, monkeypatch, capsys, most_sent, join):
    monkeypatch.setattr(names, "MOST_SENT", most_sent)
    games = spark.createDataFrame([("g1", "baseball_mlb"), ("g2", "baseball_mlb"), ("g3", "basketball_nba")], "game_id string, sport string")
    mappings = spark.createDataFrame([("Orvin Tessel", 7), ("Second Name", 8)], "odds_api_name string, mlb_player_id long")
    props = spark.createDataFrame([(i, "g1", "Orvin Tessel", None) for i in range(50)] + [
        (50, "g2", "Second Name", 5), (51, "g3", "Second Name", None), (52, "g2", None, None), (53, None, "Second Name", None)],
        "id long, game_id string, player_name string, mlb_player_id long")
    sent = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent
    try:
        filled = names.fill_player_ids(props, games, mappings, MLB)
        capsys.readouterr()
        filled.explain()
        plan = capsys.readouterr().out
        ids = {r.id: r.mlb_player_id for r in filled.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", sent)
    assert join in plan and "SortMergeJoin" not in plan
    assert ids == {**dict.fromkeys(range(50), 7), 50: 5, 51: None, 52: None, 53: None}


def test_a_baseball_name_with_an_id_in_any_game_is_no_candidate(spark):
    games = spark.createDataFrame([("g1", "baseball_mlb"), ("g2", "baseball_mlb"), ("g3", "basketball_nba")], "game_id string, sport string")
    props = spark.createDataFrame([("g1", "Has One", None), ("g2", "Has One", 5), ("g1", "Has None", None), ("g1", "Has None", None),
                                   ("g2", "Has None", None), ("g1", "Other Sport", None), ("g3", "Other Sport", 6), ("g3", "Basketball", None)],
                                  "game_id string, player_name string, mlb_player_id long")
    assert sorted(r.player_name for r in entities.mlb_candidates(props, games).collect()) == ["Has None", "Other Sport"]
