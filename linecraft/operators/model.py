"""Over/under classifiers: preparation, time split, boosted trees, calibration, metrics.

Preparation and metrics are DataFrame jobs: exact medians and the exact
ROC-AUC are computed from value counts with distributed running totals, so
no column or score list ever sits in one task. Boosted trees are grown on all
labelled rows from histograms summed over tasks; calibration is MLlib's
isotonic regression. Different prop types are fitted concurrently.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.functions import boosting
from linecraft.functions.boosting import BoostedTrees
from linecraft.functions.columns import map_lookup
from linecraft.functions.sequence import running_total
from linecraft.session import stored_copy
from linecraft.sports import (IMPUTED_FEATURES, MIN_ROWS_PER_PROP, MIN_ROWS_UNIFIED, MODEL_FEATURES,
                              MODEL_NAME_PREFIX, PROP_TYPE_VOCABULARY, VALIDATION_DAYS)

UNIFIED = "unified"

# Boosted-tree settings of the production models.
TREE_PARAMS = dict(trees=300, depth=5, rate=0.05, row_share=0.8, input_share=0.8, seed=42)
# Training rows handled by one task.
ROWS_PER_BLOCK = 200_000


def encode_prop_type(prop_type) -> "F.Column":
    """Index in the sorted prop vocabulary; unknown types are 0."""
    codes = {p: i for i, p in enumerate(PROP_TYPE_VOCABULARY)}
    return F.coalesce(map_lookup(codes, prop_type), F.lit(0)).cast("int")


def model_name(prop_type: str) -> str:
    return MODEL_NAME_PREFIX.rstrip("_") if prop_type == UNIFIED else MODEL_NAME_PREFIX + prop_type.removeprefix("player_")


def exact_medians(df: DataFrame, cols, group: list[str]) -> DataFrame:
    """Exact median per group of each column (mean of the two middle values for even counts).

    Values are counted per distinct value, running counts are taken with a
    range-partitioned running total, and the one or two middle positions are
    picked out. All-null columns give null. Returns one row per group with
    one column per input column.
    """
    long = df.select(*group, F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("v")) for c in cols])).alias("r")
    ).select(*group, "r.name", "r.v").where(F.col("r.v").isNotNull())
    counts = long.groupBy(*group, "name", "v").agg(F.count("*").alias("cnt"))
    keyed = group + ["name"]
    cum = running_total(counts, keyed, [F.col("v")], F.col("cnt"), "cum")
    n = counts.groupBy(*keyed).agg(F.sum("cnt").alias("n"))
    pos = cum.join(n, keyed)
    lo = (F.col("n") - 1).cast("long") / 2
    lo = F.floor(lo)
    hi = F.floor(F.col("n") / 2)
    start = F.col("cum") - F.col("cnt")
    hit_lo = (start <= lo) & (lo < F.col("cum"))
    hit_hi = (start <= hi) & (hi < F.col("cum"))
    picked = pos.where(hit_lo | hit_hi).groupBy(*keyed).agg(
        F.max(F.when(hit_lo, F.col("v"))).alias("lo_v"), F.max(F.when(hit_hi, F.col("v"))).alias("hi_v"))
    med = picked.select(*keyed, ((F.col("lo_v") + F.col("hi_v")) / 2).alias("median"))
    wide = med.groupBy(*group).pivot("name", list(cols)).agg(F.first("median"))
    return wide


def impute(df: DataFrame, group: list[str] | None = None, medians: DataFrame | None = None) -> DataFrame:
    """Fills numeric inputs with this batch's medians and a missing home flag with 0.5.

    ``implied_prob_over`` is not filled; ``is_home`` becomes 1.0 / 0.0 / 0.5.
    With ``group`` the medians are taken per group (for example per prop type).
    """
    group = list(group or [])
    key = group if group else ["_batch"]
    base = df if group else df.withColumn("_batch", F.lit(1))
    if medians is None:
        medians = exact_medians(base, IMPUTED_FEATURES, key)
    med = medians.select(*key, *[F.col(c).alias(f"_m_{c}") for c in IMPUTED_FEATURES])
    med = F.broadcast(med) if not group else med
    j = base.join(med, key, "left")
    out = []
    for c in df.columns:
        if c in IMPUTED_FEATURES:
            out.append(F.coalesce(F.col(c).cast("double"), F.col(f"_m_{c}")).alias(c))
        elif c == "is_home":
            out.append(F.when(F.col(c).isNull(), F.lit(0.5)).when(F.col(c).cast("boolean"), F.lit(1.0))
                       .otherwise(F.lit(0.0)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def split_sides(df: DataFrame, group_col: str = "prop_type", validation_days: int = VALIDATION_DAYS,
                cutoff: dt.date | None = None) -> DataFrame:
    """Adds ``cutoff``, the last training date (by default the group's latest date minus two days), and ``side``."""
    if cutoff is not None:
        side = F.when(F.col("game_date") <= F.lit(cutoff), F.lit("train")).otherwise(F.lit("validation"))
        return df.withColumn("cutoff", F.lit(cutoff)).withColumn("side", side)
    cut = df.groupBy(group_col).agg(F.date_sub(F.max("game_date"), validation_days).alias("cutoff"))
    j = df.join(F.broadcast(cut), group_col)  # one row per model
    return j.withColumn("side", F.when(F.col("game_date") <= F.col("cutoff"), F.lit("train"))
                        .otherwise(F.lit("validation")))


def time_split(df: DataFrame, unified: bool = False) -> DataFrame:
    """Per prop type (or one unified group): cutoff, side counts and ``ok``/``insufficient``."""
    if unified:
        df = df.withColumn("prop_type", F.lit(UNIFIED))
    minimum = MIN_ROWS_UNIFIED if unified else MIN_ROWS_PER_PROP
    sides = split_sides(df)
    agg = sides.groupBy("prop_type").agg(
        F.first("cutoff").alias("cutoff"), F.count_if(F.col("side") == "train").alias("train_rows"),
        F.count_if(F.col("side") == "validation").alias("val_rows"))
    ok = ((F.col("train_rows") + F.col("val_rows")) >= minimum) & (F.col("train_rows") > 0) & (F.col("val_rows") > 0)
    return agg.select("prop_type", "cutoff", "train_rows", "val_rows",
                      F.when(ok, F.lit("ok")).otherwise(F.lit("insufficient")).alias("status"))


def input_columns(unified: bool) -> list[str]:
    return list(MODEL_FEATURES) + (["prop_type_encoded"] if unified else [])


def assemble(df: DataFrame, unified: bool = False) -> DataFrame:
    """Array of model inputs (remaining nulls as 0) and a double label."""
    cols = input_columns(unified)
    if unified:
        df = df.withColumn("prop_type_encoded", encode_prop_type(F.col("prop_type")).cast("double"))
    inputs = F.array(*(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols))
    return df.withColumn("features", inputs).withColumn("label", F.col("actual_result").cast("double"))


def binned_rows(train: DataFrame, edges: list, number: int) -> DataFrame:
    """Model number, the bin of every input as bytes, and label."""

    def run(batches):
        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(edges))
            codes = pa.array([c.tobytes() for c in boosting.bins(values, edges)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([number] * len(codes), pa.int32()), codes, batch.column(1)], names=["model", "codes", "label"])

    return train.select("features", "label").mapInArrow(run, "model int, codes binary, label double")


def fit_trees(trains: list[DataFrame], params: dict) -> list[BoostedTrees]:
    """Grows one model for each table of assembled training rows, on all of its rows, spread over at least two tasks."""
    quantiles = [i / (boosting.BINS - 1) for i in range(1, boosting.BINS - 1)]

    def start(train):
        width = len(train.select("features").first()[0])
        rows, ones, *edges = train.agg(F.count("*"), F.sum("label"),
                                       *(F.percentile_approx(F.get("features", F.lit(i)), quantiles) for i in range(width))).first()
        return rows, [np.unique(e) for e in edges], boosting.first_score(ones, rows)

    sizes, edges, bases = zip(*in_parallel(start, trains))
    alike = union_all([binned_rows(t, e, i) for i, (t, e) in enumerate(zip(trains, edges))]).groupBy("model", "codes", "label").count()

    def blocks(rows):
        of_model = {}
        for r in rows:
            of_model.setdefault(r["model"], []).append(r)
        for model, mine in of_model.items():
            codes = np.frombuffer(b"".join(r["codes"] for r in mine), np.uint8).reshape(len(mine), -1)
            label, count = (np.array([r[c] for r in mine], float) for c in ("label", "count"))
            yield boosting.Block(model, codes, label, count, np.full(len(mine), bases[model]))

    spread = alike.repartition(max(2, -(-sum(sizes) // ROWS_PER_BLOCK))).rdd.mapPartitions(blocks)
    return boosting.grow_from(boosting.SpreadRows(spread), list(zip(edges, bases)), **params)


def raw_probability(model: BoostedTrees, assembled: DataFrame) -> DataFrame:
    """Adds ``raw_prob``, the trees' probability of label 1."""

    @F.pandas_udf(T.DoubleType())
    def probability(features: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.vstack(features.to_list())) if len(features) else [], dtype=float)

    return assembled.withColumn("raw_prob", probability("features"))


def fit_calibrator(scored: DataFrame) -> IsotonicRegressionModel | None:
    """Isotonic fit of labels on raw scores, when each class has at least two rows."""
    counts = scored.agg(F.count_if(F.col("label") == 1.0).alias("p"), F.count_if(F.col("label") == 0.0).alias("n")).first()
    if counts["p"] < 2 or counts["n"] < 2:
        return None
    return IsotonicRegression(featuresCol="raw_prob", labelCol="label", predictionCol="calibrated",
                              isotonic=True).fit(scored)


def calibrate(calibrator: IsotonicRegressionModel | None, scored: DataFrame) -> DataFrame:
    """Calibrated probability; the raw score when no calibrator could be fitted."""
    if calibrator is None:
        return scored.withColumn("calibrated", F.col("raw_prob"))
    return calibrator.transform(scored)


def evaluate(scored: DataFrame, score_col: str, label_col: str = "actual_result",
             group: list[str] = ("prop_type",)) -> DataFrame:
    """ROC-AUC (exact, ties count half), accuracy, precision, recall and Brier score per group.

    AUC and Brier are null when a group has one class only; precision and
    recall are 0 on a zero denominator.
    """
    group = list(group)
    p = F.col(score_col).cast("double")
    y = F.col(label_col).cast("int")
    base = scored.where(p.isNotNull() & y.isNotNull()).select(*group, p.alias("p"), y.alias("y"))
    pred = F.col("p") >= 0.5
    agg = base.groupBy(*group).agg(
        F.count("*").alias("rows"), F.count_if(pred == (F.col("y") == 1)).alias("correct"),
        F.count_if(pred & (F.col("y") == 1)).alias("tp"), F.count_if(pred & (F.col("y") == 0)).alias("fp"),
        F.count_if(~pred & (F.col("y") == 1)).alias("fn"), F.sum(F.pow(F.col("p") - F.col("y"), 2)).alias("sq"),
        F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg"))
    per_score = base.groupBy(*group, "p").agg(F.count_if(F.col("y") == 1).alias("pos_at"),
                                             F.count_if(F.col("y") == 0).alias("neg_at"))
    cum = running_total(per_score, group, [F.col("p")], F.col("neg_at"), "neg_upto")
    pairs = cum.groupBy(*group).agg(
        F.sum(F.col("pos_at") * (F.col("neg_upto") - F.col("neg_at")) + 0.5 * F.col("pos_at") * F.col("neg_at"))
        .alias("won"))
    two_class = (F.col("pos") > 0) & (F.col("neg") > 0)
    j = agg.join(pairs, group, "left")
    return j.select(
        *group, "rows",
        F.when(two_class, F.col("won") / (F.col("pos") * F.col("neg"))).alias("auc"),
        (F.col("correct") / F.col("rows")).alias("accuracy"),
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(F.lit(0.0))
        .alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).otherwise(F.lit(0.0))
        .alias("recall"),
        F.when(two_class, F.col("sq") / F.col("rows")).alias("brier"))


@dataclass
class TrainedModel:
    prop_type: str
    model_name: str
    unified: bool
    classifier: BoostedTrees
    calibrator: IsotonicRegressionModel | None
    train_rows: int
    val_rows: int
    metrics: dict
    validation: DataFrame
    importances: list = field(default_factory=list)


class InsufficientData(ValueError):
    """A prop type has too few labelled rows or an empty side of the time split."""


@dataclass
class Prepared:
    """Labelled rows of one model, imputed, split and assembled."""
    prop_type: str
    rows: DataFrame
    train_rows: int
    val_rows: int

    def side(self, name: str) -> DataFrame:
        return self.rows.where(F.col("side") == name)


def prepare(labelled: DataFrame, prop_type: str, cutoff: dt.date | None = None) -> Prepared:
    """Imputes and splits the rows of one prop type (or all: ``unified``); too few rows are an error.

    The result is read from files: tasks that read a cached table return the counters of every step that made it.
    """
    unified = prop_type == UNIFIED
    rows = labelled if unified else labelled.where(F.col("prop_type") == prop_type)
    prepared = impute(rows.withColumn("_g", F.lit(prop_type)))
    sides = stored_copy(assemble(split_sides(prepared, "_g", cutoff=cutoff), unified), "prepared")
    by_side = {r["side"]: r["count"] for r in sides.groupBy("side").count().collect()}
    train_n, val_n = by_side.get("train", 0), by_side.get("validation", 0)
    if train_n + val_n < (MIN_ROWS_UNIFIED if unified else MIN_ROWS_PER_PROP) or train_n == 0 or val_n == 0:
        raise InsufficientData(f"{prop_type}: {train_n} train and {val_n} validation rows")
    return Prepared(prop_type, sides, train_n, val_n)


def finish(prepared: Prepared, clf: BoostedTrees) -> TrainedModel:
    """Calibrates and evaluates grown trees on the validation side."""
    prop_type, unified = prepared.prop_type, prepared.prop_type == UNIFIED
    val = raw_probability(clf, prepared.side("validation")).checkpoint()
    cal = fit_calibrator(val)
    calibrated = calibrate(cal, val)
    metrics = evaluate(calibrated.withColumn("_g", F.lit(prop_type)), "calibrated", group=["_g"]).first().asDict()
    return TrainedModel(prop_type, model_name(prop_type), unified, clf, cal, prepared.train_rows, prepared.val_rows, metrics,
                        calibrated, list(zip(input_columns(unified), clf.importances())))


def fit_one(labelled: DataFrame, prop_type: str, params: dict | None = None, cutoff: dt.date | None = None) -> TrainedModel:
    """Trains and calibrates one classifier on labelled features of one prop type (or all: ``unified``).

    ``cutoff`` sets the last training date, for models that are compared on the same validation dates.
    """
    models, skipped = fit_many(labelled, [prop_type], params, cutoff=cutoff)
    if skipped:
        raise InsufficientData(skipped[prop_type])
    return models[0]


def in_parallel(job, items, most: int = 5) -> list:
    """Runs Spark jobs for several items at once and returns their results in order."""
    with ThreadPoolExecutor(max_workers=max(1, min(most, len(items)))) as pool:
        return list(pool.map(job, items))


def fit_many(labelled: DataFrame, prop_types: list[str], params: dict | None = None,
             max_parallel: int = 5, cutoff: dt.date | None = None) -> tuple[list[TrainedModel], dict]:
    """Fits several prop models together; returns the models and the skipped types with reasons."""
    labelled = stored_copy(labelled, "labelled")

    def ready(prop_type):
        try:
            return prepare(labelled, prop_type, cutoff)
        except InsufficientData as e:
            return str(e)

    found = in_parallel(ready, prop_types, max_parallel)
    skipped = {p: why for p, why in zip(prop_types, found) if isinstance(why, str)}
    prepared = [x for x in found if isinstance(x, Prepared)]
    grown = fit_trees([x.side("train") for x in prepared], {**TREE_PARAMS, **(params or {})}) if prepared else []
    models = in_parallel(lambda pair: finish(*pair), list(zip(prepared, grown)), max_parallel)
    return models, skipped


def score_with(model: TrainedModel, rows: DataFrame) -> DataFrame:
    """Calibrated probability of Over for feature rows (already imputed)."""
    assembled = assemble(rows, model.unified)
    scored = calibrate(model.calibrator, raw_probability(model.classifier, assembled))
    return scored.drop("features", "label")


def importance_rows(spark: SparkSession, models: list[TrainedModel]) -> DataFrame:
    rows = [(m.model_name, f, v) for m in models for f, v in m.importances]
    return spark.createDataFrame(rows, "model_name string, feature string, importance double")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))
