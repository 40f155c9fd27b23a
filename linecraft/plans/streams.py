"""Streaming queries over the stored tables, run to completion with an available-now trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linecraft.session import scratch_path
from linecraft.sources.raw import RAW_SCHEMA
from linecraft.sources.tables import Tables
from linecraft.streaming import streams


def current_lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    schema = Tables(spark, tables_dir).player_props.schema
    src = streams.stream_table(spark, tables_dir, "player_props.parquet", schema)
    out, ckpt = scratch_path(spark, "current-lines"), scratch_path(spark, "current-lines-ckpt")
    streams.run_current_lines(src, out, ckpt)
    return streams.read_current_lines(spark, out)


def raw_stream_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = streams.stream_table(spark, tables_dir, "raw_api_responses.parquet", RAW_SCHEMA)
    out, ckpt = scratch_path(spark, "raw-stream"), scratch_path(spark, "raw-stream-ckpt")
    streams.run_raw_props(src, out, ckpt)
    return streams.read_landed_props(spark, out)


def _current_lines_sql() -> str:
    from linecraft.plans.features import LINE_MOVEMENT_SQL
    body = LINE_MOVEMENT_SQL.replace("SELECT c.player_id, c.game_id, c.bookmaker, c.prop_type, c.player_name, c.point AS line",
                                     "SELECT c.player_id, c.game_id, c.bookmaker, c.prop_type, c.point AS line")
    return body


CURRENT_LINES_STREAM_SQL = _current_lines_sql()


def _raw_stream_sql() -> str:
    from linecraft.plans.ingest import FLATTEN_PROPS_SQL
    return FLATTEN_PROPS_SQL


RAW_STREAM_REFRESH_SQL = _raw_stream_sql()
