import datetime as dt
import statistics

import pytest

from linecraft.operators import features as feat

PROPS = ("id bigint, game_id string, bookmaker string, player_name string, prop_type string, outcome string, "
         "price decimal(10,2), point decimal(10,2), nba_player_id bigint, last_update timestamp, "
         "fetched_at timestamp, mlb_player_id bigint")
LOGS = "player_id bigint, nba_game_id string, game_date date, matchup string, pts int, reb int, ast int, fg3m int, fg3a int"


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def prop(i, point, last_update, price=-110, outcome="Over", pid=7, prop_type="player_points", game="g1"):
    from decimal import Decimal
    return (i, game, "draftkings", "A Player", prop_type, outcome, Decimal(price), Decimal(str(point)), pid,
            ts(last_update), ts("2024-01-10 12:00:00"), None)


def test_line_movement_null_time_counts_as_latest(spark):
    rows = [prop(1, 24.5, "2024-01-10 10:00:00"), prop(2, 26.5, "2024-01-10 11:00:00"),
            prop(3, 26.5, "2024-01-10 11:00:00")]  # a replay of row 2
    df = spark.createDataFrame(rows, PROPS)
    r = feat.line_movement(feat.over_quotes(df)).first()
    assert float(r.line) == 26.5 and float(r.line_movement) == 2.0
    df2 = spark.createDataFrame(rows + [prop(4, 22.5, None)], PROPS)
    r2 = feat.line_movement(feat.over_quotes(df2)).first()
    assert float(r2.line) == 22.5 and float(r2.line_movement) == -2.0


def test_line_movement_all_times_null_opens_at_lowest_id(spark):
    df = spark.createDataFrame([prop(5, 20.5, None), prop(3, 19.5, None)], PROPS)
    r = feat.line_movement(feat.over_quotes(df)).first()
    assert float(r.line) == 20.5 and float(r.line_movement) == 1.0


def _logs(spark, rows):
    return spark.createDataFrame(rows, LOGS)


def test_form_and_rest_use_only_earlier_games(spark):
    first = dt.date(2024, 11, 2)
    points = [11, None, 4, 17, 8, 8, 31]  # every third day; the fifth game falls on the requested day
    logs = _logs(spark, [(1, f"g{i}", first + dt.timedelta(days=3 * i), "AAA @ BBB", p, 2, 3, 0, 0) for i, p in enumerate(points)])
    req = spark.createDataFrame([(1, first + dt.timedelta(days=d)) for d in (0, 3, 13, 12)], "player_id bigint, game_date date")
    hist = feat.trailing_history(req, logs)
    form = {(r.game_date - first).days: r for r in feat.rolling_form(hist).collect() if r.stat == "pts"}
    for day, prior in ((0, []), (3, [11]), (12, [11, 4, 17]), (13, [11, 4, 17, 8])):
        assert form[day].rolling_avg_5g == (pytest.approx(statistics.mean(prior)) if prior else None)
        assert form[day].rolling_std_10g == (pytest.approx(statistics.stdev(prior)) if len(prior) > 1 else None)
    assert {(r.game_date - first).days: r.rest_days for r in feat.rest_days(hist).collect()} == {0: None, 3: 3, 12: 3, 13: 1}


def test_lines_are_the_same_whether_games_are_joined_before_or_after(spark):
    games = spark.createDataFrame([("g1", "basketball_nba", ts("2024-01-11 01:00:00")), ("g2", "basketball_nba", ts("2024-01-12 01:00:00")),
                                   ("g3", "baseball_mlb", ts("2024-01-11 01:00:00"))], "game_id string, sport string, commence_time timestamp")
    df = spark.createDataFrame([prop(i, 10.5 + i, f"2024-01-10 1{i % 9}:00:00", game=f"g{i % 4}") for i in range(24)], PROPS)
    one = feat.current_lines(df, games, game_date="2024-01-10")
    many = feat.current_lines(df, games, date_from="2024-01-10", date_to="2024-01-10").select(*one.columns)
    assert one.collect() == many.collect() and one.count() == 1


def test_label_is_strict(spark):
    lines = spark.createDataFrame([(7, "g", "dk", "player_points", "A", dt.date(2024, 3, 26), 20.0, -110.0, 0.0)],
                                  "player_id bigint, game_id string, bookmaker string, prop_type string, "
                                  "player_name string, game_date date, line double, price double, line_movement double")
    logs = _logs(spark, [(7, "g9", dt.date(2024, 3, 26), "AAA vs. BBB", 20, 1, 1, 1, 1)])
    r = feat.label_props(lines, logs).first()
    assert r.actual_stat_value == 20.0 and r.actual_result == 0


def test_history_is_the_same_for_any_chunk_size(spark):
    import random
    rng = random.Random(11)
    rows = []
    start = dt.date(2023, 1, 1)
    for player, n in ((1, 230), (2, 15), (3, 1)):  # player 1 holds most logs
        for i in range(n):
            day = start + dt.timedelta(days=i // 2 if player == 1 else i * 3)  # two games on some days
            stat = None if rng.random() < 0.1 else rng.randint(0, 40)
            rows.append((player, f"g{i:04d}", day, "AAA vs. BBB", stat, rng.randint(0, 15), rng.randint(0, 12), 1, 2))
    logs = _logs(spark, rows)
    reqs = spark.createDataFrame([(p, start + dt.timedelta(days=d)) for p in (1, 2, 3, 4) for d in (0, 5, 40, 90, 130)],
                                 "player_id bigint, game_date date")
    small = sorted(tuple(r) for r in feat.rolling_form(feat.trailing_history(reqs, logs, chunk=25)).collect())
    large = sorted(tuple(r) for r in feat.rolling_form(feat.trailing_history(reqs, logs)).collect())
    assert small == large
    rest_small = sorted(tuple(r) for r in feat.rest_days(feat.trailing_history(reqs, logs, chunk=25)).collect())
    rest_large = sorted(tuple(r) for r in feat.rest_days(feat.trailing_history(reqs, logs)).collect())
    assert rest_small == rest_large
    by_player = {}
    for r in rows:
        by_player.setdefault(r[0], []).append(r)
    for p, d in ((1, 40), (2, 40)):
        day = start + dt.timedelta(days=d)
        prior = sorted([r for r in by_player[p] if r[2] < day], key=lambda r: (r[2], r[1]))[-20:]
        vals = [r[4] for r in prior if r[4] is not None]
        want = sum(vals) / len(vals) if vals else None
        got = [x for x in large if x[0] == p and x[1] == day and x[2] == "pts"][0][5]
        assert (got is None and want is None) or abs(got - want) < 1e-9
