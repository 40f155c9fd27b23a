"""What the feeds delivered and no table could take, in one report."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.operators import payloads as pl
from linecraft.sources.raw import SUCCESS


def readable(response: Column) -> Column:
    """Whether a text is one whole JSON value. Spark's own parsers accept text after the value or refuse repeated keys."""

    def check(texts: pd.Series) -> pd.Series:
        def refuse(constant):
            raise ValueError(constant)

        def valid(text):
            try:
                json.loads(text, parse_constant=refuse)  # NaN and Infinity are no JSON
                return True
            except (TypeError, ValueError, RecursionError):
                return False

        return texts.map(valid).astype(bool)

    return F.pandas_udf(check, T.BooleanType())(response)


def ingest_rejects(raw: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Rejected records by endpoint, reason, game and player, with how often and when they were delivered.

    Responses that are null or no JSON are ``unreadable``; scores of games that are not stored ``unknown_game``; basketball
    logs carry their own reason; batters with plate appearances whom no people payload names are ``unknown_player``.
    """
    columns = ["endpoint", "reason", "game_id", "player_id", "fetched_at"]
    origin = raw.select(F.col("id").alias("raw_id"), "endpoint")
    no_game, no_player = F.lit(None).cast("string").alias("game_id"), F.lit(None).cast("long").alias("player_id")

    ok = raw.where(F.col("status") == SUCCESS)
    broken = ok.where(~readable("response")).select("endpoint", F.lit("unreadable").alias("reason"), no_game, no_player, "fetched_at")
    scores = (pl.flatten_scores(raw).join(games.select("game_id"), "game_id", "left_anti").join(origin, "raw_id")
              .select("endpoint", F.lit("unknown_game").alias("reason"), "game_id", no_player, "fetched_at"))
    logs = (pl.parse_nba_player_logs(raw, players).where(F.col("reject_reason").isNotNull())
            .select(F.lit("nba_api/player_game_logs").alias("endpoint"), F.col("reject_reason").alias("reason"),
                    F.col("nba_game_id").alias("game_id"), "player_id", "fetched_at"))
    batters = pl.boxscore_batters(raw, newest_only=False).where(F.col("plateAppearances") > 0)
    strangers = (batters.join(pl.known_mlb_people(raw), "player_id", "left_anti")
                 .select(F.lit("mlb_api/boxscore").alias("endpoint"), F.lit("unknown_player").alias("reason"),
                         F.col("mlb_game_pk").alias("game_id"), "player_id", "fetched_at"))
    rejected = broken.select(*columns).unionByName(scores).unionByName(logs).unionByName(strangers)
    return rejected.groupBy(*columns[:4]).agg(F.count("*").alias("records"), F.min("fetched_at").alias("first_seen"),
                                              F.max("fetched_at").alias("last_seen"))
