"""Feature files, model training, scoring and backtests over stored tables.

Training is deterministic (fixed seed). A registry folder outlives a run: new
models are compared with the production models that it names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators import features as feat
from linecraft.operators import model as mdl
from linecraft.operators import picks
from linecraft.session import ensure_checkpoint_dir, scratch_path
from linecraft.sources import feature_store as store
from linecraft.sources import ledger as ledger_store
from linecraft.sources.registry import ModelRegistry, model_report as report_rows, promotion_candidates as tag_runs
from linecraft.sources.tables import Tables
from linecraft.sports import NBA, NBA_PROP_STATS, VALIDATION_DAYS

PROP_TYPES = sorted(NBA_PROP_STATS)
TRAINED_AT = dt.datetime(2025, 1, 1)


# --- feature files -------------------------------------------------------------------

def backfill_features(spark: SparkSession, t: Tables, path: str, date_from, date_to, overwrite: bool = False) -> list:
    """Writes one partition per date in the range that has eligible props.

    Dates already written are skipped unless ``overwrite``; returns the dates
    this run wrote.
    """
    date_from, date_to = mdl.as_date(date_from), mdl.as_date(date_to)
    if date_from > date_to:
        raise ValueError(f"date range reversed: {date_from} > {date_to}")
    rows = feat.build_features(t.player_props, t.games, t.player_game_logs, date_from=date_from, date_to=date_to)
    if not overwrite:
        existing = store.written_dates(spark, path)
        if existing:
            rows = rows.where(~F.col("game_date").isin(*[mdl.as_date(d) for d in existing]))
    rows = rows.persist()
    dates = [r[0] for r in rows.select("game_date").distinct().collect()]
    if dates:
        store.write_features(rows, path)
    rows.unpersist()
    return sorted(dates)


def feature_span(spark: SparkSession, tables_dir: str) -> tuple[dt.date, dt.date]:
    t = Tables(spark, tables_dir)
    r = feat.eligible_props(t.player_props, t.games).agg(F.min("game_date"), F.max("game_date")).first()
    return r[0], r[1]


def feature_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfills every date of the data's span into a fresh feature folder and reads it back."""
    t = Tables(spark, tables_dir)
    lo, hi = feature_span(spark, tables_dir)
    path = scratch_path(spark, "features")
    backfill_features(spark, t, path, lo, hi)
    return store.read_features(spark, path)


def daily_feature_write(spark: SparkSession, tables_dir: str, path: str, game_date) -> int:
    """Builds and writes one day's features (an empty result writes nothing); returns the row count."""
    t = Tables(spark, tables_dir)
    rows = feat.build_features(t.player_props, t.games, t.player_game_logs, game_date=game_date).persist()
    n = rows.count()
    if n:
        store.write_features(rows, path)
    rows.unpersist()
    return n


def features_read_labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = scratch_path(spark, "features")
    lo, hi = feature_span(spark, tables_dir)
    backfill_features(spark, Tables(spark, tables_dir), path, lo, hi)
    return store.read_labelled(spark, path).drop("player_name", "actual_stat_value")


def labelled_features(spark: SparkSession, tables_dir: str, before=None) -> DataFrame:
    """Labelled feature rows over the whole history (optionally only dates before ``before``)."""
    t = Tables(spark, tables_dir)
    rows = feat.build_features(t.player_props, t.games, t.player_game_logs,
                               date_to=None if before is None else mdl.as_date(before) - dt.timedelta(days=1))
    return rows.where(F.col("actual_result").isNotNull())


# --- preparation -----------------------------------------------------------------------

def encode_prop_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    props = Tables(spark, tables_dir).player_props.select("prop_type").distinct()
    return props.select("prop_type", mdl.encode_prop_type(F.col("prop_type")).alias("code"))


ENCODE_PROP_TYPE_SQL = """
SELECT DISTINCT prop_type,
       CASE prop_type WHEN 'player_assists' THEN 0 WHEN 'player_points' THEN 1 WHEN 'player_rebounds' THEN 2
            WHEN 'player_threes' THEN 3 WHEN 'player_threes_attempts' THEN 4 ELSE 0 END AS code
FROM player_props
"""

IMPUTE_COLUMNS = ("player_id", "game_date", "prop_type", "bookmaker", "implied_prob_over", "line_movement",
                  "rolling_avg_5g", "rolling_avg_10g", "rolling_avg_20g", "rolling_std_10g", "is_home", "rest_days",
                  "actual_result")


def impute_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = labelled_features(spark, tables_dir).select(*IMPUTE_COLUMNS)
    return mdl.impute(rows)


def time_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mdl.time_split(labelled_features(spark, tables_dir))


# --- training ------------------------------------------------------------------------------

class TrainingRun:
    """Models fitted on labelled features before a date (all history when None), saved in a registry.

    ``registry_path`` names a registry kept from earlier runs, whose production models the new ones must beat; without
    it the run starts a new one.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, before=None, prop_types=PROP_TYPES,
                 registry_path: str | None = None, params: dict | None = None, trained_at: dt.datetime = TRAINED_AT):
        self.trained_at = trained_at
        self.registry = ModelRegistry(spark, registry_path or scratch_path(spark, "models"))
        self.known = self.production()
        self.models, self.skipped = mdl.fit_many(labelled_features(spark, tables_dir, before), list(prop_types), params)
        self.runs = self.registry.record(self.models, {**mdl.TREE_PARAMS, **(params or {})}, logged_at=trained_at)
        self.candidates = tag_runs(self.runs, self.known)

    def production(self) -> DataFrame:
        """The registry's summary as it is now (one row for each model), whatever is logged later."""
        now = self.registry.summary()
        return now.sparkSession.createDataFrame(now.collect(), now.schema)

    def promote_candidates(self) -> None:
        """Points the production alias at every candidate of this run."""
        chosen = self.candidates.where(F.col("is_candidate")).select("model_name", "version")
        self.registry.set_alias(chosen, set_at=self.trained_at)


def _points_model(spark: SparkSession, tables_dir: str) -> mdl.TrainedModel:
    run = TrainingRun(spark, tables_dir, prop_types=["player_points"])
    if not run.models:
        raise mdl.InsufficientData(run.skipped["player_points"])
    return run.models[0]


def production_run(spark: SparkSession, tables_dir: str, before=None, params: dict | None = None) -> TrainingRun:
    """Trains all prop models and puts the candidates into production."""
    run = TrainingRun(spark, tables_dir, before, params=params)
    run.promote_candidates()
    return run


def train_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _points_model(spark, tables_dir)
    return m.validation.select("player_id", "game_date", "bookmaker", "actual_result", "raw_prob")


def calibrate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _points_model(spark, tables_dir)
    return m.validation.select("player_id", "game_date", "bookmaker", "raw_prob",
                               F.least(F.greatest(F.col("calibrated"), F.lit(0.0)), F.lit(1.0)).alias("calibrated"),
                               "actual_result")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mdl.importance_rows(spark, TrainingRun(spark, tables_dir).models)


def weekly_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = TrainingRun(spark, tables_dir)
    return run.runs.join(run.candidates.select("model_name", "version", "is_candidate"), ["model_name", "version"]).select(
        "model_name", "prop_type", "train_rows", "val_rows", "auc", "accuracy", "precision", "recall", "brier",
        "is_candidate")


def model_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production_run(spark, tables_dir).registry.summary()


def promotion_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TrainingRun(spark, tables_dir).candidates


def model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_rows(TrainingRun(spark, tables_dir).candidates)


def model_promotion_cycle(spark: SparkSession, tables_dir: str, params: dict | None = None) -> DataFrame:
    """Two weekly trainings on one registry, each followed by the promotion of the models that beat production.

    The first run knows only what was labelled a week before the newest label. One row per run and trained model.
    """
    last = labelled_features(spark, tables_dir).agg(F.max("game_date")).first()[0]
    path, out = scratch_path(spark, "models"), []
    for number, before, trained_at in ((1, last - dt.timedelta(days=6), TRAINED_AT), (2, None, TRAINED_AT + dt.timedelta(days=7))):
        run = TrainingRun(spark, tables_dir, before, registry_path=path, params=params, trained_at=trained_at)
        run.promote_candidates()
        out.append(run.runs.join(run.candidates.select("model_name", "version", "is_candidate"), ["model_name", "version"])
                   .join(run.known.select("model_name", "production_auc"), "model_name", "left")
                   .join(run.production().select("model_name", "production_version"), "model_name", "left")
                   .select("model_name", "version", F.lit(number).alias("run"), "train_rows", "val_rows", "auc", "production_auc",
                           "is_candidate", "production_version"))
    return mdl.union_all(out)


def compare_unified(labelled: DataFrame, registry: ModelRegistry, params: dict | None = None) -> DataFrame:
    """One model of all prop types against each type's own model, on the same validation dates.

    The unified model is saved in the registry. A type with too few rows for a model of its own has a null ``own_auc``.
    """
    labelled = labelled.checkpoint()
    last = labelled.agg(F.max("game_date")).first()[0]
    if last is None:
        raise mdl.InsufficientData("no labelled rows")
    cutoff = last - dt.timedelta(days=VALIDATION_DAYS)
    unified = mdl.fit_one(labelled, mdl.UNIFIED, params, cutoff)
    registry.record([unified], {**mdl.TREE_PARAMS, **(params or {})}, logged_at=TRAINED_AT)
    own, _ = mdl.fit_many(labelled, PROP_TYPES, params, cutoff=cutoff)
    own_auc = labelled.sparkSession.createDataFrame([(m.prop_type, m.metrics.get("auc")) for m in own], "prop_type string, own_auc double")
    train = F.col("game_date") <= F.lit(cutoff)
    counts = labelled.groupBy("prop_type").agg(F.count_if(train).alias("train_rows"), F.count_if(~train).alias("val_rows"))
    scores = mdl.evaluate(unified.validation, "calibrated").select("prop_type", F.col("auc").alias("unified_auc"))
    return counts.join(scores, "prop_type", "left").join(own_auc, "prop_type", "left")


def unified_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether one model for all prop types would do as well as a model for each."""
    ensure_checkpoint_dir(spark)
    registry = ModelRegistry(spark, scratch_path(spark, "models"))
    return compare_unified(labelled_features(spark, tables_dir), registry)


# --- scoring -------------------------------------------------------------------------------

class NothingScored(RuntimeError):
    """No row of the day belongs to a prop type with a production model."""


def score_features(spark: SparkSession, day_features: DataFrame, registry: ModelRegistry) -> DataFrame:
    """Scores a day's feature rows with each prop type's production model.

    Inputs are imputed with the medians of each day's rows per prop type. Prop types
    without a production model are skipped; none scored is an error.
    """
    prod = registry.summary().where(F.col("production_version").isNotNull()).collect()
    scored = []
    for r in prod:
        clf, cal = registry.load(r["model_name"], r["production_version"])
        suffix = r["model_name"].removeprefix("nba_prop_model_")
        prop = f"player_{suffix}"
        rows = day_features.where(F.col("prop_type") == prop)
        trained = mdl.TrainedModel(prop, r["model_name"], False, clf, cal, 0, 0, {}, rows)
        prepared = mdl.impute(rows, ["prop_type", "game_date"])
        out = mdl.score_with(trained, prepared).select(
            *day_features.columns, F.col("calibrated").alias("model_prob"),
            F.lit(f"{r['model_name']}@v{r['production_version']}").alias("model_version"))
        scored.append(out)
    if not scored:
        raise NothingScored("no production model for any prop type")
    allrows = mdl.union_all(scored)
    # the imputed columns replaced the originals; the market columns are untouched
    return allrows.select(
        "player_id", "player_name", "game_date", "prop_type", "bookmaker", "line", F.lit("Over").alias("outcome"),
        F.least(F.greatest(F.col("model_prob"), F.lit(0.0)), F.lit(1.0)).alias("model_prob"),
        F.col("implied_prob_over").alias("implied_prob"),
        (F.col("model_prob") - F.col("implied_prob_over")).alias("edge"), "model_version", "actual_result")


def latest_scoring_date(spark: SparkSession, tables_dir: str):
    from linecraft.plans.features import latest_feature_date
    return latest_feature_date(spark, tables_dir)


def scored_rows(spark: SparkSession, tables_dir: str, registry: ModelRegistry, date_from, date_to) -> DataFrame:
    """Scored feature rows of an inclusive date range, each with an ``id`` of its own."""
    t = Tables(spark, tables_dir)
    rows = feat.build_features(t.player_props, t.games, t.player_game_logs, date_from=date_from, date_to=date_to)
    # ranking reads its input more than once: score once. Equal rows are told apart by their place in the stored copy.
    ensure_checkpoint_dir(spark)
    return score_features(spark, rows, registry).checkpoint().withColumn("id", F.monotonically_increasing_id())


def _scored_day(spark: SparkSession, tables_dir: str, day) -> DataFrame:
    scored = scored_rows(spark, tables_dir, production_run(spark, tables_dir).registry, day, day)
    if scored.isEmpty():
        raise NothingScored(f"no row of {day} belongs to a prop type with a production model")
    return scored


def score_props(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored_day(spark, tables_dir, latest_scoring_date(spark, tables_dir)).select(
        "player_id", "player_name", "prop_type", "bookmaker", "line", "outcome", "model_prob", "implied_prob", "edge",
        "model_version")


def ranked_picks(scored: DataFrame, sport: str = NBA.label) -> DataFrame:
    """Ranks scored rows with the daily quotas, each day on its own."""
    return picks.rank_picks(scored.withColumn("sport", F.lit(sport)))


def pick_rows(ranked: DataFrame, scored_at: dt.datetime = TRAINED_AT) -> DataFrame:
    """Ranked rows in the types of the pick ledger."""
    return ranked.select(
        "id", "player_name", "prop_type", "bookmaker", F.col("line").cast("decimal(10,2)").alias("line"),
        *(F.col(c).cast("decimal(6,4)").alias(c) for c in ("model_prob", "implied_prob", "edge")),
        F.col("new_rank").alias("rank"), "model_version", F.lit(scored_at).cast("timestamp").alias("scored_at"))


def daily_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores the latest day, ranks it and replaces that day's partition of a ledger copy."""
    day = latest_scoring_date(spark, tables_dir)
    ranked = ranked_picks(_scored_day(spark, tables_dir, day))
    new = pick_rows(ranked)
    path = scratch_path(spark, "ledger")
    ledger_store.write_partitions(ledger_store.upgrade_ledger(Tables(spark, tables_dir).recommendations), path)
    ledger_store.publish_day(new, NBA.label, day, path)
    after = ledger_store.read_ledger(spark, path)
    return after.where((F.col("sport") == NBA.label) & (F.col("game_date") == F.lit(day).cast("date"))).select(
        "player_name", "prop_type", "bookmaker", "line", "outcome", "model_prob", "implied_prob", "edge", "rank",
        "model_version", "game_date", "sport")


def backtest(spark: SparkSession, tables_dir: str, date_from, date_to, params: dict | None = None) -> DataFrame:
    """One row per date of the range with eligible features: how the ranked top ten did against all scored props.

    Models are retrained for each week of the range, on dates before that week only.
    """
    week, last, out = mdl.as_date(date_from), mdl.as_date(date_to), []
    while week <= last:
        until = min(last, week + dt.timedelta(days=6))
        ranked = ranked_picks(scored_rows(spark, tables_dir, production_run(spark, tables_dir, week, params).registry, week, until))
        top, labelled, hit = F.col("new_rank") <= 10, F.col("actual_result").isNotNull(), F.col("actual_result") == 1
        out.append(ranked.groupBy("game_date").agg(
            F.count("*").alias("scored"), F.count_if(labelled).alias("labelled"), F.count_if(top & labelled).alias("top10_graded"),
            F.count_if(top & hit).alias("top10_hits"), F.count_if(hit).alias("all_hits")))
        week = until + dt.timedelta(days=1)
    return mdl.union_all(out)


def top10_hit_rate_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest of the two weeks up to the newest date with props."""
    last = mdl.as_date(latest_scoring_date(spark, tables_dir))
    return backtest(spark, tables_dir, last - dt.timedelta(days=13), last)


def _features_sql() -> str:
    from linecraft.plans.features import ALL_FEATURES_SQL
    return ALL_FEATURES_SQL


FEATURE_BACKFILL_SQL = _features_sql()

_LABELLED_SQL = f"(SELECT * FROM ({_features_sql()}) WHERE actual_result IS NOT NULL)"

FEATURES_READ_LABELED_SQL = f"""
SELECT player_id, game_date, prop_type, bookmaker, line, implied_prob_over, line_movement, rolling_avg_5g,
       rolling_avg_10g, rolling_avg_20g, rolling_std_10g, is_home, rest_days, actual_result
FROM {_LABELLED_SQL}
"""

IMPUTE_FEATURES_SQL = f"""
WITH l AS {_LABELLED_SQL},
m AS (SELECT median(line_movement) AS lm, median(rolling_avg_5g) AS a5, median(rolling_avg_10g) AS a10,
             median(rolling_avg_20g) AS a20, median(rolling_std_10g) AS s10,
             median(CAST(rest_days AS DOUBLE)) AS rd FROM l)
SELECT player_id, game_date, prop_type, bookmaker, implied_prob_over, coalesce(line_movement, m.lm) AS line_movement,
       coalesce(rolling_avg_5g, m.a5) AS rolling_avg_5g, coalesce(rolling_avg_10g, m.a10) AS rolling_avg_10g,
       coalesce(rolling_avg_20g, m.a20) AS rolling_avg_20g, coalesce(rolling_std_10g, m.s10) AS rolling_std_10g,
       CASE WHEN is_home IS NULL THEN 0.5 WHEN is_home THEN 1.0 ELSE 0.0 END AS is_home,
       coalesce(CAST(rest_days AS DOUBLE), m.rd) AS rest_days, actual_result
FROM l, m
"""

TIME_SPLIT_SQL = f"""
WITH l AS {_LABELLED_SQL},
c AS (SELECT prop_type, CAST(max(game_date) - INTERVAL 2 DAY AS DATE) AS cutoff FROM l GROUP BY prop_type),
s AS (SELECT c.prop_type, c.cutoff, count(*) FILTER (WHERE l.game_date <= c.cutoff) AS train_rows,
             count(*) FILTER (WHERE l.game_date > c.cutoff) AS val_rows
      FROM l JOIN c ON c.prop_type = l.prop_type GROUP BY c.prop_type, c.cutoff)
SELECT prop_type, cutoff, train_rows, val_rows,
       CASE WHEN train_rows + val_rows >= 50 AND train_rows > 0 AND val_rows > 0 THEN 'ok' ELSE 'insufficient' END
         AS status
FROM s
"""
