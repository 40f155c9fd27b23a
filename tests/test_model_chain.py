"""Training, calibration, registry, scoring and ranking on small made-up features with a real signal."""
import datetime as dt
import random

import numpy as np
import pytest
from linecraft.operators import model as mdl
from linecraft.plans import modeling
from linecraft.sources.registry import promotion_candidates
from linecraft.sports import MODEL_FEATURES

FEW = dict(trees=25)
SCHEMA = ("player_id long, player_name string, game_date date, prop_type string, bookmaker string, line double, "
          "implied_prob_over double, line_movement double, rolling_avg_5g double, rolling_avg_10g double, rolling_avg_20g double, "
          "rolling_std_10g double, is_home boolean, rest_days int, actual_result int")


def features(spark, n=600, prop="player_points", seed=1):
    """The player beats the line more often the higher the ten-game average lies above it."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        line, form = 20.5, rng.uniform(10, 30)
        won = int(rng.random() < (0.9 if form > line else 0.1))
        rows.append((i, f"Player {i}", dt.date(2024, 1, 1) + dt.timedelta(days=i % 10), prop, "book", line, rng.uniform(0.4, 0.6),
                     rng.choice([None, 0.5]), form + rng.gauss(0, 2), form, form, 3.0, rng.choice([None, True, False]), 2, won))
    return spark.createDataFrame(rows, SCHEMA)


def test_fit_calibrates_and_explains(spark):
    m = mdl.fit_one(features(spark), "player_points", FEW)
    assert m.metrics["auc"] > 0.75 and (m.train_rows, m.val_rows) == (480, 120)
    rows = sorted((r.raw_prob, r.calibrated, r.actual_result) for r in m.validation.collect())
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(rows, rows[1:]))  # monotone
    assert sum(r[1] for r in rows) == pytest.approx(sum(r[2] for r in rows))
    named = {r.feature: r.importance for r in mdl.importance_rows(spark, [m]).collect()}
    assert sum(named.values()) == pytest.approx(1) and set(named) == set(MODEL_FEATURES)
    assert named["rolling_avg_10g"] + named["rolling_avg_20g"] + named["rolling_avg_5g"] > 0.6


def test_training_rows_are_read_from_files(spark, capsys):
    # tasks over a cached table return the counters of every step that made it, tens of kilobytes each
    train = mdl.prepare(features(spark), "player_points").side("train")
    capsys.readouterr()
    train.explain()
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan and not any(step in plan for step in ("InMemoryTableScan", "Join", "Exchange"))
    assert train.count() == 480


def test_unified_model_and_too_few_rows(spark):
    both = features(spark, 600).unionByName(features(spark, 600, "player_assists", 2))
    m = mdl.fit_one(both, mdl.UNIFIED, FEW)
    assert m.metrics["auc"] > 0.75 and len(m.importances) == len(MODEL_FEATURES) + 1
    models, skipped = mdl.fit_many(features(spark, 30), ["player_points"], FEW)
    assert models == [] and list(skipped) == ["player_points"]


@pytest.mark.parametrize("auc,production,expected", [(0.6, None, (True, "baseline")), (0.7, 0.6, (True, "improved")),
                                                     (0.6, 0.6, (False, "not improved")), (None, 0.6, (False, "not improved"))])
def test_promotion_compares_with_production(spark, auc, production, expected):
    new = spark.createDataFrame([("m", 2, auc)], "model_name string, version int, auc double")
    known = spark.createDataFrame([("m", 1, 1 if production else None, production)],
                                  "model_name string, latest_version int, production_version int, production_auc double")
    row = promotion_candidates(new, known).first()
    assert (row.is_candidate, row.note) == expected


def test_backtest_counts_every_scored_row(spark, data_root):
    tables = f"{data_root}/sf0.01"
    last = modeling.latest_scoring_date(spark, tables)
    days = {r.game_date: r for r in modeling.backtest(spark, tables, last, last, FEW).collect()}
    rows = modeling.feat.build_features(*(getattr(modeling.Tables(spark, tables), t) for t in ("player_props", "games", "player_game_logs")),
                                        game_date=last)
    assert list(days) == [mdl.as_date(last)]
    assert (days[last].scored, days[last].labelled) == (rows.count(), rows.where("actual_result is not null").count())
    assert days[last].top10_hits <= days[last].top10_graded <= 10
