import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from linecraft.operators import merge


def test_upsert_overwrites_with_nulls_and_keeps_other_columns(spark):
    target = spark.createDataFrame([(1, "2022-23", "Old Name", 98.0), (2, "2022-23", "Other", 99.0)],
                                   "team_id int, season string, team_name string, pace double")
    batch = spark.createDataFrame([(1, "2022-23", "New Name", None), (3, "2022-23", "Third", 101.0)],
                                  "team_id int, season string, team_name string, pace double")
    out = merge.upsert(target, batch, ["team_id", "season"], ["pace"])
    rows = {r.team_id: (r.team_name, r.pace) for r in out.collect()}
    assert rows == {1: ("Old Name", None), 2: ("Other", 99.0), 3: ("Third", 101.0)}
    again = merge.upsert(out, batch, ["team_id", "season"], ["pace"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_fold_batches_last_and_first(spark):
    batch = spark.createDataFrame([(1, 98.0, "a", 1), (1, 102.0, "b", 2)], "k int, pace double, name string, o int")
    r = merge.fold_batches(batch, ["k"], F.col("o"), ["pace"], ["name"]).first()
    assert r.pace == 102.0 and r.name == "a"


def test_insert_if_absent_first_write_wins(spark):
    stored = spark.createDataFrame([(1, "g1", 10)], "player_id int, nba_game_id string, pts int")
    batch = spark.createDataFrame([(1, "g1", 99, 1), (2, "g1", 5, 2), (2, "g1", 6, 3)],
                                  "player_id int, nba_game_id string, pts int, o int")
    out = merge.insert_if_absent(stored, batch, ["player_id", "nba_game_id"], F.col("o")).collect()
    assert [(r.player_id, r.pts) for r in out] == [(2, 5)]


def test_append_quotes_skips_repeats_but_keeps_untimed(spark):
    t = dt.datetime(2024, 1, 1, 12)
    stored = spark.createDataFrame([("g", "dk", "h2h", "A", t)], "game_id string, bookmaker string, "
                                   "market_type string, outcome_name string, last_update timestamp")
    batch = spark.createDataFrame([("g", "dk", "h2h", "A", t, 1), ("g", "dk", "h2h", "B", t, 2),
                                   ("g", "dk", "h2h", "B", t, 3), ("g", "dk", "h2h", "A", None, 4),
                                   ("g", "dk", "h2h", "A", None, 5)],
                                  "game_id string, bookmaker string, market_type string, outcome_name string, "
                                  "last_update timestamp, o int")
    out = merge.append_quotes(stored, batch, ["game_id", "bookmaker", "market_type", "outcome_name"], F.col("o"))
    assert sorted(r.o for r in out.collect()) == [2, 4, 5]


SCORED = "id bigint, sport string, game_date date, prop_type string, edge double, player_name string, " \
         "bookmaker string, line double"


def _scored(spark, rows):
    return spark.createDataFrame(rows, SCORED)
