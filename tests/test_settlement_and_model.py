import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from linecraft.operators import model, settlement
from linecraft.sources.ledger import LEDGER_SCHEMA

AS_OF = dt.date(2024, 3, 20)
RUN = dt.datetime(2024, 3, 20, 6)


def ledger_row(i, name, prop, line, day, rank=1, edge="0.1000", result=None, settled=None, sport="NBA"):
    return (i, name, prop, "dk", Decimal(line), "Over", Decimal("0.6000"), Decimal("0.5000"),
            None if edge is None else Decimal(edge), rank, "m@v1", day, dt.datetime(2024, 3, 1), result, None,
            settled, sport)


def test_settle_and_expire(spark):
    d = dt.date(2024, 3, 15)
    ledger = spark.createDataFrame([
        ledger_row(1, "Hit Man", "player_points", "24.50", d),
        ledger_row(2, "Miss Man", "player_rebounds", "7.50", d),
        ledger_row(3, "Hit Man", "player_blocks", "1.50", d),
        ledger_row(4, "Nobody", "player_points", "10.50", AS_OF - dt.timedelta(days=7)),
        ledger_row(5, "Nobody", "player_points", "10.50", AS_OF - dt.timedelta(days=8)),
        ledger_row(6, "Hit Man", "player_points", "20.00", d, sport="MLB"),
    ], LEDGER_SCHEMA)
    maps = spark.createDataFrame([("Hit Man", 1), ("Miss Man", 2)], "odds_api_name string, nba_player_id bigint")
    logs = spark.createDataFrame([(1, "g2", d, 27, 1, 1, 1, 1), (1, "g1", d, None, 1, 1, 1, 1),
                                  (2, "g1", d, 10, 6, 1, 1, 1)],
                                 "player_id bigint, nba_game_id string, game_date date, pts int, reb int, ast int, "
                                 "fg3m int, fg3a int")
    graded = settlement.settle_picks(ledger, maps, logs, AS_OF, RUN)
    g = {r.id: (r.actual_result, float(r.actual_stat_value)) for r in graded.collect()}
    assert g == {1: (True, 27.0), 2: (False, 6.0)}
    expired = {r.id for r in settlement.expire_picks(ledger, graded, AS_OF, RUN).collect()}
    assert expired == {5}
    after = settlement.apply_settlement(ledger, graded, expired=settlement.expire_picks(ledger, graded, AS_OF, RUN))
    done = [r.game_date for r in settlement.completed_dates(after, graded).collect()]
    assert done == []  # pick 3 of that date is still pending


def test_recap_summary_rounding(spark):
    d = dt.date(2024, 3, 15)
    rows = [ledger_row(1, "a", "player_points", "1.50", d, result=True, edge="0.1000"),
            ledger_row(2, "b", "player_points", "1.50", d, result=True, edge=None),
            ledger_row(3, "c", "player_points", "1.50", d, result=False, edge="0.0500")]
    s = settlement.recap_summary(spark.createDataFrame(rows, LEDGER_SCHEMA)).first()
    assert (s.picks, s.hits, s.graded, s.hit_pct) == (3, 2, 3, 67)
    assert s.avg_edge == pytest.approx(0.05)
    rows8 = [ledger_row(i, "x", "player_points", "1.50", d, result=(i == 0)) for i in range(8)]
    assert settlement.recap_summary(spark.createDataFrame(rows8, LEDGER_SCHEMA)).first().hit_pct == 12


def test_recap_rows_text(spark):
    d = dt.date(2024, 3, 15)
    rows = [ledger_row(1, "a", "player_points", "24.50", d, rank=1, edge="0.0520", result=True),
            ledger_row(2, "b", "player_threes", "20.00", d, rank=2, edge=None)]
    out = settlement.recap_rows(spark.createDataFrame(rows, LEDGER_SCHEMA).withColumn(
        "actual_stat_value", F.lit(Decimal("27.00")).cast("decimal(10,2)")), d).orderBy("seq").collect()
    assert (out[0].line_text, out[0].status, out[0].stat_text, out[0].edge_text) == ("O 24.5", "hit", "27", "+0.052")
    assert (out[1].prop_label, out[1].line_text, out[1].status, out[1].stat_text, out[1].edge_text) == \
        ("3-Pointers", "O 20.0", "unknown", "—", "n/a")


def test_exact_auc_with_ties(spark):
    rows = [("p", 0.9, 1), ("p", 0.5, 1), ("p", 0.5, 0), ("p", 0.1, 0), ("q", 0.3, 1)]
    df = spark.createDataFrame(rows, "prop_type string, s double, actual_result int")
    m = {r.prop_type: r for r in model.evaluate(df, "s").collect()}
    # pairs (pos, neg): (0.9,0.5)=1 (0.9,0.1)=1 (0.5,0.5)=0.5 (0.5,0.1)=1 -> 3.5/4
    assert m["p"].auc == pytest.approx(0.875)
    assert m["q"].auc is None and m["q"].brier is None
    assert m["p"].precision == pytest.approx(2 / 3) and m["p"].recall == pytest.approx(1.0)


def test_encode_prop_type(spark):
    df = spark.createDataFrame([("player_assists",), ("player_threes_attempts",), ("player_blocks",), (None,)],
                               "p string")
    assert [r[0] for r in df.select(model.encode_prop_type(F.col("p"))).collect()] == [0, 4, 0, 0]
