"""Landing response files in the raw log, and the report of what could not be used. All responses are made up."""
import datetime as dt
import json
import os

from linecraft.operators.rejects import ingest_rejects
from linecraft.session import scratch_path
from linecraft.sources import raw
from tests.test_store import files

T0 = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)


def put(folder, name, *responses):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        for i, endpoint, response in responses:
            record = dict(id=i, endpoint=endpoint, params='{"a": "é"}', fetched_at=T0.isoformat() + "Z")
            f.write(json.dumps(record | ({} if response is None else {"response": response}), ensure_ascii=False) + "\n")


def test_each_response_lands_once_over_restarts(spark):
    folder, log, checkpoint = (scratch_path(spark, n) for n in ("landing", "log", "landing-checkpoint"))
    land = lambda: raw.land_responses(spark, folder, log, checkpoint, files_at_once=1)
    odd = 'line\nbreak "quoted"   Łódź {not json'
    put(folder, "a.json", (1, "events", "[]"), (2, "odds", None), (2, "odds", None))
    put(folder, "b.json", (3, "events", odd), (4, "odds", ""))
    land()
    before = files(log)
    put(folder, "c.json", (1, "events", "[]"), (5, "events", "[5]"), (4, "odds", ""))  # a retry delivers some again
    land()
    land()
    got = sorted(tuple(r) for r in raw.read_raw(spark, log).collect())
    row = lambda i, e, r: (i, e, '{"a": "é"}', r, T0, "error" if r is None else "success")
    assert got == [row(1, "events", "[]"), row(2, "odds", None), row(3, "events", odd), row(4, "odds", ""), row(5, "events", "[5]")]
    assert before.items() <= files(log).items()
    assert [r.id for r in raw.latest_per_endpoint(raw.read_raw(spark, log)).orderBy("id").collect()] == [4, 5]


def test_report_of_rejected_records(spark):
    batter = lambda i, n: {"person": {"id": i}, "stats": {"batting": {"plateAppearances": n}}}
    box = {"teams": {"home": {"team": {"id": 1}, "players": {"x": batter(7, 3), "y": batter(8, 2)}},
                     "away": {"team": {"id": 2}, "players": {"z": batter(9, 0)}}}}
    log = lambda **k: dict(player_id=1, nba_game_id="g", season="2023-24", game_date="2024-01-01") | k
    responses = [("events", None), ("events", "[1] more"), ("odds", '{"a":1,"a":2}'), ("odds", "[NaN]"), ("odds", "null"),
                 ("scores", json.dumps([{"id": "known"}, {"id": "new"}, {"id": None}, {"id": "new"}])), ("mlb_scores", json.dumps([{"id": "new"}])),
                 ("nba_api/player_game_logs", json.dumps([log(), log(player_id=5), log(season=None)])),
                 ("mlb_api/players", json.dumps({"people": [{"id": 7}]})), ("mlb_api/boxscore", json.dumps(box))]
    rows = [(i, e, '{"game_pk": 33}', r, T0 + dt.timedelta(days=i), "success") for i, (e, r) in enumerate(responses)]
    rows.append((99, "events", "{}", None, T0, "error"))  # a failed fetch is no reject
    found = ingest_rejects(spark.createDataFrame(rows, raw.RAW_SCHEMA), spark.createDataFrame([("known",)], "game_id string"),
                           spark.createDataFrame([(1,)], "player_id long"))
    day = lambda i: T0 + dt.timedelta(days=i)
    assert {tuple(r) for r in found.collect()} == {
        ("events", "unreadable", None, None, 2, day(0), day(1)), ("odds", "unreadable", None, None, 1, day(3), day(3)),
        ("scores", "unknown_game", "new", None, 2, day(5), day(5)), ("scores", "unknown_game", None, None, 1, day(5), day(5)),
        ("mlb_scores", "unknown_game", "new", None, 1, day(6), day(6)),
        ("nba_api/player_game_logs", "unknown_player", "g", 5, 1, day(7), day(7)),
        ("nba_api/player_game_logs", "missing_field", "g", 1, 1, day(7), day(7)),
        ("mlb_api/boxscore", "unknown_player", "33", 8, 1, day(9), day(9))}


def test_only_an_empty_list_is_skipped(spark):
    rows = [(i, "player_props", "{}", r, T0, "success") for i, r in enumerate(["[]", "[{}]", None, "{}"])]
    status = raw.batch_status(spark.createDataFrame(rows, raw.RAW_SCHEMA)).orderBy("id").collect()
    assert [(r.games_returned, r.batch_status) for r in status] == [(0, "skipped"), (1, "success"), (0, "success"), (0, "success")]
