import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from linecraft.operators import features as feat
from linecraft.operators import linking

GAMES = "game_id string, home_team string, away_team string, commence_time timestamp, sport string, nba_game_id string"
TEAM_LOGS = "nba_game_id string, game_date date, matchup string"


def brute_link(games, keys):
    """Ordered greedy one-to-one matching over every (game, stats game) pair."""
    taken = {g[5] for g in games if g[5]}
    pairs = []
    for g in games:
        if g[4] != "basketball_nba" or g[5] is not None:
            continue
        ny = (g[3] - dt.timedelta(hours=5)).date()  # winter dates: UTC-5
        for k in keys:
            if k[0] in taken:
                continue
            dist = abs((ny - k[1]).days)
            if dist <= 1 and k[2].lower() in g[1].lower() and k[3].lower() in g[2].lower():
                pairs.append((dist, g[0], k[0]))
    used_g, used_s, out = set(), set(), {}
    for dist, gid, sid in sorted(pairs):
        if gid not in used_g and sid not in used_s:
            used_g.add(gid)
            used_s.add(sid)
            out[gid] = sid
    return out


def test_linking_equals_greedy_brute_force(spark):
    t0 = dt.datetime(2024, 1, 10, 0, 30)  # 00:30 UTC belongs to the previous New York day
    games = [
        ("a", "Denver Nuggets", "Golden State Warriors", t0, "basketball_nba", None),
        ("b", "Denver Nuggets", "Golden State Warriors", t0 + dt.timedelta(days=1), "basketball_nba", None),
        ("c", "Los Angeles Lakers", "Boston Celtics", t0, "basketball_nba", None),
        ("d", "Miami Heat", "Boston Celtics", t0, "basketball_nba", "002"),
        ("e", "Denver Nuggets", "Golden State Warriors", t0, "baseball_mlb", None),
    ]
    logs = [("001", dt.date(2024, 1, 10), "DEN vs. GOL"), ("001", dt.date(2024, 1, 10), "GOL @ DEN"),
            ("003", dt.date(2024, 1, 9), "DEN vs. GOL"), ("004", dt.date(2024, 1, 9), "LAL vs. BOS"),
            ("002", dt.date(2024, 1, 9), "MIA vs. BOS"), ("005", dt.date(2024, 1, 20), None)]
    gdf = spark.createDataFrame(games, GAMES)
    ldf = spark.createDataFrame(logs, TEAM_LOGS)
    linked, unlinked = linking.link_games(spark, gdf, ldf)
    got = {r.game_id: r.nba_game_id for r in linked.collect() if r.nba_game_id and r.game_id != "d"}
    keys = [tuple(r) for r in linking.game_keys(ldf).collect()]
    assert got == brute_link(games, keys)
    assert got == {"a": "003", "b": "001"}  # LAL is not a substring of "Los Angeles Lakers"
    assert {r.nba_game_id for r in unlinked.collect()} == {"004"}


def test_linking_with_team_names(spark):
    t0 = dt.datetime(2024, 1, 10, 0, 30)
    games = [("c", "Los Angeles Lakers", "Boston Celtics", t0, "basketball_nba", None)]
    logs = [("004", dt.date(2024, 1, 9), "LAL vs. BOS")]
    teams = spark.createDataFrame([("LAL", "Los Angeles Lakers"), ("BOS", "Boston Celtics")],
                                  "abbreviation string, full_name string")
    gdf = spark.createDataFrame(games, GAMES)
    ldf = spark.createDataFrame(logs, TEAM_LOGS)
    plain, _ = linking.link_games(spark, gdf, ldf)
    assert plain.first().nba_game_id is None
    named, unlinked = linking.link_games(spark, gdf, ldf, teams=teams)
    assert named.first().nba_game_id == "004" and unlinked.count() == 0
