"""Flattening and parsing of feed payloads. All payload content here is made up for the tests."""
import datetime as dt

from linecraft.operators import payloads as pl
from linecraft.plans.refresh import batter_lines
from linecraft.plans import entities
from linecraft.sources.raw import raw_rows

T0 = dt.datetime(2024, 5, 1, 12)


def land(spark, endpoint, response, i=1, status="success", params=None, fetched_at=T0):
    return raw_rows(spark, [dict(id=i, endpoint=endpoint, params=params or {}, response=response,
                                 fetched_at=fetched_at, status=status)])


def test_odds_keep_only_game_markets(spark):
    game = {"id": "g1", "bookmakers": [{"key": "dk", "markets": [
        {"key": "h2h", "last_update": "2024-05-01T10:00:00Z",
         "outcomes": [{"name": "Home", "price": -150}, {"name": "Away", "price": 130}]},
        {"key": "batter_hits", "last_update": "2024-05-01T10:00:00Z",
         "outcomes": [{"name": "Over", "description": "A B", "price": -110, "point": 0.5}]}]}]}
    raw = land(spark, "odds", [game])
    rows = pl.flatten_odds(raw).collect()
    assert [(r.market_type, r.outcome_name, float(r.price), r.point) for r in rows] == \
        [("h2h", "Home", -150.0, None), ("h2h", "Away", 130.0, None)]
    raw_p = land(spark, "player_props", [game])
    props = pl.flatten_props(raw_p).collect()
    assert [(r.prop_type, r.player_name, r.outcome) for r in props] == [("batter_hits", "A B", "Over")]


def test_missing_arrays_and_failed_fetches_give_no_rows(spark):
    raw = raw_rows(spark, [
        dict(id=1, endpoint="odds", params={}, response=[{"id": "g1", "bookmakers": None}], fetched_at=T0),
        dict(id=2, endpoint="odds", params={}, response=None, fetched_at=T0, status="error"),
        dict(id=3, endpoint="odds", params={}, response=[{"id": "g2"}], fetched_at=T0)])
    assert pl.flatten_odds(raw).count() == 0


def test_scores_pivot(spark):
    games = [
        {"id": "g1", "completed": True, "home_team": "H", "away_team": "A",
         "scores": [{"name": "H", "score": "101"}, {"name": "A", "score": "0"}, {"name": "H", "score": "99"}]},
        {"id": "g2", "home_team": "H", "away_team": "A", "scores": None},
        {"id": "g3", "completed": None, "home_team": "H", "away_team": "A",
         "scores": [{"name": "H", "score": ""}, None, {"name": "A", "score": "x"}]}]
    rows = {r.game_id: (r.completed, r.home_score, r.away_score)
            for r in pl.flatten_scores(land(spark, "scores", games)).collect()}
    assert rows == {"g1": (True, 99, 0), "g2": (False, None, None), "g3": (False, None, None)}


def test_roster_nulls_and_current_only(spark):
    recs = [{"player_id": 1, "full_name": "A", "position": "", "team_id": 0, "team_abbreviation": "",
             "is_active": False},
            {"player_id": 2, "full_name": "B", "position": "G", "team_id": 7, "team_abbreviation": "BBB"}]
    raw = land(spark, "nba_api/players", recs)
    allp = {r.player_id: r for r in pl.parse_nba_roster(raw).collect()}
    assert allp[1].position is None and allp[1].team_id is None and allp[1].team_abbreviation is None
    assert allp[2].is_active is True
    assert [r.player_id for r in pl.parse_nba_roster(raw, current_only=True).collect()] == [2]


def test_baseball_people_take_their_team_from_the_teams_payload(spark):
    clubs = {"teams": [{"id": 7, "name": "Port Amber Herons", "abbreviation": "PAH", "league": {"name": "Coast"}, "division": {"name": "North"}},
                       {"id": 8, "name": "Vale Tinkers", "abbreviation": "VTI", "division": None}]}
    people = {"people": [{"id": 31, "fullName": "Odo Brill", "currentTeam": {"id": 8}, "active": False},
                         {"id": 32, "fullName": "Pim Sarkady", "currentTeam": {"id": 7}, "active": True},
                         {"id": 33, "fullName": "Una Welk", "currentTeam": {"id": 70}, "active": True}, {"id": 34, "fullName": "Ivo Tarn"}]}
    raw = land(spark, "mlb_api/teams", clubs).unionByName(land(spark, "mlb_api/players", people, i=2))
    assert {r.team_id: (r.league, r.division) for r in pl.parse_mlb_teams(raw).collect()} == {7: ("Coast", "North"), 8: (None, None)}
    found = {r.player_id: (r.team_abbreviation, r.is_active) for r in entities.mlb_players_with_teams(raw).collect()}
    assert found == {31: ("VTI", False), 32: ("PAH", True), 33: (None, True), 34: (None, False)}


def test_doubleheader_gives_batters_of_finished_games_only(spark):
    side = lambda i, abbr: {"team": {"id": i, "abbreviation": abbr}}
    game = lambda pk, state: {"gamePk": pk, "status": {"abstractGameState": state}, "teams": {"home": side(51, "QQA"), "away": side(62, "ZZB")}}
    days = {"dates": [{"date": "2025-07-04", "games": [game(9001, "Final"), game(9002, "Final"), game(9003, "Live")]}, {"date": "2025-07-05"}]}
    line = lambda i, **stats: (f"ID{i}", {"person": {"id": i}, "stats": {"batting": stats} if stats else {}})
    box = lambda n: {"teams": {"home": {"team": {"id": 51}, "players": dict([line(1, plateAppearances=n, hits=n - 1, totalBases=n), line(2)])},
                               "away": {"team": {"id": 62}, "players": dict([line(3, plateAppearances=0), line(4, plateAppearances=2)])}}}
    raw = raw_rows(spark, [dict(id=1, endpoint="mlb_api/schedule", params={}, response=days, fetched_at=T0)] + [
        dict(id=n, endpoint="mlb_api/boxscore", params={"game_pk": 8999 + n}, response=box(n), fetched_at=T0) for n in (2, 3)])
    assert sorted(r.mlb_game_pk for r in pl.mlb_final_games(raw).collect()) == ["9001", "9002"]
    got = sorted((r.mlb_game_pk, r.player_id, r.plate_appearances, r.team_id, r.opponent_team_id, r.matchup, r.season)
                 for r in batter_lines(raw, dt.date(2025, 7, 1), dt.date(2025, 7, 9)).collect())
    assert got == [(pk, i, n, *teams, "ZZB @ QQA", "2025") for pk, k in (("9001", 2), ("9002", 3))
                   for i, n, teams in ((1, k, (51, 62)), (4, 2, (62, 51)))]


def test_a_payload_that_is_no_list_is_one_reject(spark):
    raw = land(spark, "events", {"message": "quota used up"})
    assert pl.flatten_events(raw).count() == 0
    assert [r.endpoint for r in pl.rejects(raw, pl.EVENT).collect()] == ["events"]
    assert pl.rejects(land(spark, "events", []), pl.EVENT).count() == 0


def test_player_log_reject_reasons(spark):
    recs = [{"player_id": 1, "nba_game_id": "0022300000001", "season": "2023-24", "game_date": "2024-01-02",
             "pts": "12", "min": "bad"},
            {"player_id": 99, "nba_game_id": "0022300000001", "season": "2023-24", "game_date": "2024-01-02"},
            {"player_id": 1, "nba_game_id": None, "season": "2023-24", "game_date": "2024-01-02"},
            {"player_id": None, "nba_game_id": "0022300000002", "season": "2023-24", "game_date": "2024-01-03"}]
    raw = land(spark, "nba_api/player_game_logs", recs)
    players = spark.createDataFrame([(1,)], "player_id bigint")
    rows = {r.pos: (r.reject_reason, r.pts, r.min, r.nba_game_id)
            for r in pl.parse_nba_player_logs(raw, players).collect()}
    assert rows == {0: (None, 12, None, "0022300000001"), 1: ("unknown_player", None, None, "0022300000001"),
                    2: ("missing_field", None, None, None), 3: ("missing_field", None, None, "0022300000002")}


def test_season_ranges_are_validated():
    import pytest
    from linecraft.operators.scope import mlb_seasons, nba_seasons
    assert nba_seasons("2022-23", "2024-25") == ["2022-23", "2023-24", "2024-25"]
    assert nba_seasons("1999-00", "1999-00") == ["1999-00"]
    for bad in [("2022-24", "2023-24"), ("2022", "2023-24"), ("2024-25", "2022-23")]:
        with pytest.raises(ValueError):
            nba_seasons(*bad)
    assert mlb_seasons("2024", "2025") == ["2024", "2025"]
    with pytest.raises(ValueError):
        mlb_seasons("2025", "2024")
