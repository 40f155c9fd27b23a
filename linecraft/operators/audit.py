"""Data-quality checks over the stored tables and quick distribution summaries.

The integrity audit reports key, uniqueness, not-null and foreign-key
violations, one row per failed check with the number of offending rows.
Nulls never collide in a key and never violate a foreign key. Every check is
a grouped count or an anti join, so all checks run as one union of small
aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.functions.columns import new_york_date
from linecraft.sources.tables import Tables
from linecraft.sports import NBA

# Table -> key columns that must be unique (rows with a null key part are skipped).
UNIQUE_KEYS = (
    ("games", ("game_id",)),
    ("games", ("nba_game_id",)),
    ("teams", ("team_id",)),
    ("teams", ("abbreviation",)),
    ("players", ("player_id",)),
    ("player_game_logs", ("player_id", "nba_game_id")),
    ("team_game_logs", ("team_id", "nba_game_id")),
    ("odds", ("game_id", "bookmaker", "market_type", "outcome_name", "last_update")),
)

# Table -> columns declared not null.
REQUIRED = (
    ("games", ("game_id",)),
    ("odds", ("fetched_at",)),
    ("player_props", ("fetched_at",)),
    ("players", ("player_id", "full_name", "fetched_at")),
    ("teams", ("team_id", "full_name", "abbreviation", "fetched_at")),
    ("player_game_logs", ("player_id", "nba_game_id", "season", "game_date", "fetched_at")),
    ("team_game_logs", ("team_id", "nba_game_id", "season", "game_date", "fetched_at")),
    ("player_name_mappings", ("odds_api_name", "verified", "created_at")),
)

# (child table, child column, parent table, parent column); player_game_logs.team_id is deliberately unchecked.
FOREIGN_KEYS = (
    ("odds", "game_id", "games", "game_id"),
    ("player_props", "game_id", "games", "game_id"),
    ("player_props", "nba_player_id", "players", "player_id"),
    ("player_name_mappings", "nba_player_id", "players", "player_id"),
    ("player_game_logs", "player_id", "players", "player_id"),
)


def _check(df: DataFrame, name: str, table: str) -> DataFrame:
    return df.agg(F.count("*").alias("violations")).select(
        F.lit(name).alias("check_name"), F.lit(table).alias("table_name"), "violations")


def integrity_audit(tables: Tables) -> DataFrame:
    checks = []
    for table, key in UNIQUE_KEYS:
        t = tables.__getattr__(table).select(*key).where(
            reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
        dup = t.groupBy(*key).agg(F.count("*").alias("n")).where(F.col("n") > 1).select("n")
        checks.append(dup.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(
            F.lit(f"unique({', '.join(key)})").alias("check_name"), F.lit(table).alias("table_name"),
            F.col("violations").cast("bigint").alias("violations")))
    for table, cols in REQUIRED:
        # one scan per table counts the nulls of every required column
        counts = tables.__getattr__(table).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(f"not_null({c})").alias("check_name"), F.col(c).alias("violations")) for c in cols]))
            .alias("r")).select("r.check_name", F.lit(table).alias("table_name"), F.col("r.violations").cast("bigint").alias("violations"))
        checks.append(stacked)
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        c = tables.__getattr__(child).select(F.col(ccol).alias("_k")).where(F.col("_k").isNotNull())
        p = tables.__getattr__(parent).select(F.col(pcol).alias("_k")).distinct()
        checks.append(_check(c.join(p, "_k", "left_anti"), f"foreign_key({ccol} -> {parent}.{pcol})", child))
    return reduce(DataFrame.unionByName, checks).where(F.col("violations") > 0)


def approx_stat_quantiles(logs: DataFrame, stats=("pts", "reb", "ast"), accuracy: int = 10000) -> DataFrame:
    """Exact counts and approximate quartiles per player and stat.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error ``1 / accuracy``), merged map-side, so a player with a huge history
    never needs his values in one place.
    """
    long = logs.select("player_id", F.explode(F.array(*[
        F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("v")) for s in stats])).alias("r")).select(
        "player_id", "r.stat", "r.v").where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
    return long.groupBy("player_id", "stat").agg(F.count("*").alias("n"), q.alias("q")).select(
        "player_id", "stat", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def integrity_audit_sql() -> str:
    """The same checks as ``integrity_audit`` written as one SQL statement over the stored tables."""
    parts = []
    for table, key in UNIQUE_KEYS:
        cols = ", ".join(key)
        nn = " AND ".join(f"{k} IS NOT NULL" for k in key)
        parts.append(f"SELECT 'unique({cols})' AS check_name, '{table}' AS table_name, "
                     f"CAST(coalesce(sum(n), 0) AS BIGINT) AS violations FROM "
                     f"(SELECT count(*) AS n FROM {table} WHERE {nn} GROUP BY {cols} HAVING count(*) > 1)")
    for table, cols in REQUIRED:
        for c in cols:
            parts.append(f"SELECT 'not_null({c})', '{table}', CAST(count(*) AS BIGINT) FROM {table} WHERE {c} IS NULL")
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        parts.append(f"SELECT 'foreign_key({ccol} -> {parent}.{pcol})', '{child}', CAST(count(*) AS BIGINT) "
                     f"FROM {child} c WHERE c.{ccol} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol})")
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE violations > 0"


def backfill_gaps(games: DataFrame, odds: DataFrame, props: DataFrame, logs: DataFrame) -> DataFrame:
    """Sport and date of games that lack odds, props, a stats-feed link or player logs, with the count of each gap.

    Links and logs exist for basketball only and are null for other sports. Histories shrink to distinct game ids first.
    """
    def present(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(name, F.lit(True))

    dated = (games.select("game_id", "sport", "nba_game_id", new_york_date(F.col("commence_time")).alias("game_date"))
             .join(present(odds, "game_id", "_odds"), "game_id", "left")
             .join(present(props, "game_id", "_props"), "game_id", "left")
             .join(present(logs, "nba_game_id", "_logs"), "nba_game_id", "left"))
    basketball, linked = F.col("sport") == NBA.sport_key, F.col("nba_game_id").isNotNull()
    counts = dated.groupBy("sport", "game_date").agg(
        F.count("*").alias("games"), F.count_if(F.col("_odds").isNull()).alias("no_odds"),
        F.count_if(F.col("_props").isNull()).alias("no_props"),
        F.when(basketball, F.count_if(~linked)).alias("unlinked"),
        F.when(basketball, F.count_if(linked & F.col("_logs").isNull())).alias("no_logs"))
    return counts.where(F.greatest("no_odds", "no_props", "unlinked", "no_logs") > 0)
