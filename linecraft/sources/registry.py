"""Model registry: saved models, an append-only run log and an alias log.

Layout under a root folder::

    <root>/models/<model_name>/v<version>/classifier   boosted trees (one row of JSON)
    <root>/models/<model_name>/v<version>/calibrator   MLlib isotonic model (when fitted)
    <root>/runs      Parquet: one row per training run
    <root>/aliases   Parquet: one row per alias assignment (e.g. production)

Both logs only grow. The production version of a model is the version of its
newest ``production`` alias row.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from linecraft.sources.tables import path_exists

RUN_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("version", T.IntegerType()),
    T.StructField("prop_type", T.StringType()), T.StructField("auc", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()), T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()), T.StructField("brier", T.DoubleType()),
    T.StructField("train_rows", T.LongType()), T.StructField("val_rows", T.LongType()),
    T.StructField("params", T.StringType()), T.StructField("calibrated", T.BooleanType()),
    T.StructField("logged_at", T.TimestampType()),
])
ALIAS_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("version", T.IntegerType()),
    T.StructField("alias", T.StringType()), T.StructField("set_at", T.TimestampType()),
])
PRODUCTION = "production"


def model_summary(runs: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per model: highest logged version, newest production alias and that run's AUC."""
    latest = runs.groupBy("model_name").agg(F.max("version").alias("latest_version"))
    w = Window.partitionBy("model_name").orderBy(F.col("set_at").desc(), F.col("version").desc())
    prod = (aliases.where(F.col("alias") == PRODUCTION).withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).select("model_name", F.col("version").alias("production_version")))
    aucs = runs.select("model_name", F.col("version").alias("production_version"), F.col("auc").alias("production_auc"))
    return (latest.join(prod, "model_name", "left").join(aucs, ["model_name", "production_version"], "left")
            .select("model_name", "latest_version", "production_version", "production_auc"))


def promotion_candidates(new_runs: DataFrame, summary: DataFrame) -> DataFrame:
    """Tags new runs: a candidate without a production model or with a strictly higher AUC."""
    j = new_runs.select("model_name", "version", "auc").join(
        summary.select("model_name", "production_version", "production_auc"), "model_name", "left")
    has_prod = F.col("production_version").isNotNull()
    both = F.col("auc").isNotNull() & F.col("production_auc").isNotNull()
    cand = F.when(F.col("auc").isNull(), F.lit(False)).when(~has_prod, F.lit(True)).when(
        both, F.col("auc") > F.col("production_auc")).otherwise(F.lit(False))
    return j.select(
        "model_name", F.col("version").cast("int").alias("version"), "auc",
        F.when(both & has_prod, F.col("auc") - F.col("production_auc")).alias("auc_delta"),
        cand.alias("is_candidate"),
        F.when(~has_prod, F.lit("baseline")).when(cand, F.lit("improved")).otherwise(F.lit("not improved"))
        .alias("note"))


def model_report(candidates: DataFrame) -> DataFrame:
    """Per model's latest run: rounded AUC, signed delta or 'baseline', candidate flag."""
    w = Window.partitionBy("model_name").orderBy(F.col("version").desc())
    latest = candidates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    delta = (F.when(F.col("note") == "baseline", F.lit("baseline"))
             .when(F.col("auc_delta").isNull(), F.lit("n/a"))
             .otherwise(F.format_string("%+.4f", F.bround(F.col("auc_delta"), 4))))
    return latest.select(F.regexp_replace("model_name", "^nba_prop_model_", "").alias("prop_type"),
                         F.bround("auc", 4).alias("auc"), delta.alias("delta_text"), "is_candidate")
