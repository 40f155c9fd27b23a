"""Entity resolution of bookmaker player names against a roster.

Bookmakers spell names their own way (accents added or dropped, suffixes,
dropped letters, case, spaces). A name is mapped to the roster player whose
normal form is most similar (``200 * LCS / (la + lb)``), when that score
reaches 95.

Most names equal a player's normal form and are found by an equi-join. The
best match of any other name can be any player, so those names are compared
with the whole roster, in blocks of bounded size: one task compares some
thousand names with some thousand players at once, and only each name's best
player of the block leaves it. Names of very different length lie in
different blocks, because a block costs as much as its longest name.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.functions.names import char_masks, most_similar, name_key, similarity
from linecraft.session import stored_copy
from linecraft.sports import NAME_MATCH_THRESHOLD, SportSpec

# Names and players that are compared at once.
NAMES_AT_ONCE, PLAYERS_AT_ONCE = 8192, 4096
# Rows of a lookup table that are sent to every task, some 10 MB.
MOST_SENT = 200_000


def normalize_names(roster: DataFrame, id_col: str = "player_id", name_col: str = "full_name") -> DataFrame:
    """Adds ``name_key`` to a roster; the fold runs once per distinct name."""
    names = roster.select(name_col).distinct().withColumn("name_key", name_key(F.col(name_col)))
    return roster.select(id_col, name_col).join(names, name_col, "left").select(id_col, name_col, "name_key")


def roster_keys(roster: DataFrame, id_col: str = "player_id", name_col: str = "full_name") -> DataFrame:
    """Distinct normal forms of a roster with the lowest player id holding each."""
    return (normalize_names(roster, id_col, name_col).where(F.col("name_key").isNotNull())
            .groupBy("name_key").agg(F.min(id_col).alias("player_id")))


def _best_in_blocks(keys: DataFrame, roster: DataFrame) -> DataFrame:
    """The best player of each block of the roster for every name key."""
    name_blocks, player_blocks = (max(1, -(-rows.count() // size)) for rows, size in ((keys, NAMES_AT_ONCE), (roster, PLAYERS_AT_ONCE)))
    part = lambda key, parts: F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    named = (keys.groupBy(F.ceil(F.length("a") / 64).alias("words"), part("a", name_blocks).alias("part"))
             .agg(F.collect_list("a").alias("names")).select("names", F.explode(F.sequence(F.lit(0), F.lit(player_blocks - 1))).alias("block")))
    ranked = F.struct(F.col("player_id").isNull(), "player_id", "name_key")  # of equals the lowest id wins, and any id before none
    players = roster.groupBy(part("name_key", player_blocks).alias("block")).agg(F.array_sort(F.collect_list(ranked)).alias("players"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                places, scores = most_similar(row["names"], [p["name_key"] for p in row["players"]])
                ids = pa.array([row["players"][i]["player_id"] for i in places], pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(row["names"]), ids, pa.array(scores)], names=["a", "player_id", "score"])

    pairs = named.join(players, "block").select("names", "players").repartition(name_blocks * player_blocks)
    return pairs.mapInArrow(run, "a string, player_id long, score double")


def best_matches(name_keys: DataFrame, roster: DataFrame, threshold: float = NAME_MATCH_THRESHOLD) -> DataFrame:
    """Exact best roster match of every distinct name key.

    ``name_keys`` has column ``a`` (a normal form); ``roster`` has
    ``name_key`` and ``player_id`` (distinct keys). Returns ``a``,
    ``best_player_id``, ``score`` and ``accepted``; without a roster the score is 0.
    """
    roster = roster.select("name_key", "player_id").checkpoint()
    keys = name_keys.select("a").where(F.col("a").isNotNull()).distinct()
    # an empty name scores 0 with everyone, an equal empty name included
    equal = roster.where(F.col("name_key") != "").select(F.col("name_key").alias("a"), "player_id", F.lit(100.0).alias("score"))
    keys = keys.join(equal, "a", "left").checkpoint()
    others = keys.where(F.col("score").isNull()).select("a")
    best = _best_in_blocks(others, roster).groupBy("a").agg(
        F.max_by(F.struct("player_id", "score"), F.struct("score", -F.col("player_id"))).alias("best"))
    found = others.join(best, "a", "left").select("a", "best.player_id", F.coalesce("best.score", F.lit(0.0)).alias("score"))
    return (keys.where(F.col("score").isNotNull()).unionByName(found)
            .select("a", F.col("player_id").alias("best_player_id"), "score", (F.col("score") >= F.lit(threshold)).alias("accepted")))


def match_names(names: DataFrame, roster: DataFrame, name_col: str = "player_name",
                threshold: float = NAME_MATCH_THRESHOLD, roster_id: str = "player_id",
                roster_name: str = "full_name") -> DataFrame:
    """Best roster match and score for every distinct non-null name in ``names``."""
    distinct = names.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    keyed = distinct.withColumn("a", name_key(F.col(name_col))).checkpoint()
    best = best_matches(keyed, roster_keys(roster, roster_id, roster_name), threshold)
    return keyed.join(best, "a", "left").select(
        F.col(name_col).alias("player_name"), "best_player_id", "score",
        F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"))


def sport_props(props: DataFrame, games: DataFrame, spec: SportSpec) -> DataFrame:
    return props.join(games.where(F.col("sport") == spec.sport_key).select("game_id"), "game_id", "left_semi")


def unmapped_names(props: DataFrame, games: DataFrame, mappings: DataFrame, spec: SportSpec) -> DataFrame:
    """Distinct non-null prop names of a sport with no mapping (exact text)."""
    # one row per game and name first: a game can have a large share of all props
    named = props.select("game_id", "player_name").where(F.col("player_name").isNotNull()).distinct()
    names = sport_props(named, games, spec).select("player_name").distinct()
    return names.join(mappings.select(F.col("odds_api_name").alias("player_name")), "player_name", "left_anti")


def resolve(candidates: DataFrame, roster: DataFrame, id_name: str, created_at: dt.datetime | None = None,
            threshold: float = NAME_MATCH_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """New mappings (score >= threshold) and the review queue (below) for candidate names."""
    best = stored_copy(match_names(candidates, roster, threshold=threshold), "name-matches")  # both results come from one search
    new = best.where("accepted").select(
        F.col("player_name").alias("odds_api_name"), F.col("best_player_id").alias(id_name),
        F.col("score").alias("confidence"), F.lit(False).alias("verified"))
    if created_at is not None:
        new = new.withColumn("created_at", F.lit(created_at).cast("timestamp"))
    review = best.where(~F.col("accepted")).select("player_name", F.col("score").alias("best_score"))
    return new, review


def looked_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join with a far smaller table that never sorts ``rows``, so a key with very many rows takes no more memory than others."""
    few = table.limit(MOST_SENT + 1).count() <= MOST_SENT
    return rows.join(F.broadcast(table) if few else table.hint("shuffle_hash"), key, "left")


def fill_player_ids(props: DataFrame, games: DataFrame, mappings: DataFrame, spec: SportSpec,
                    map_id: str | None = None) -> DataFrame:
    """Props with null player ids filled from mappings, only on the sport's games.

    Existing ids never change. The mapping and games sides are dimensions; a
    hot player name or game only lengthens the probe side, which adaptive skew
    handling splits.
    """
    id_col = spec.player_id_col
    map_id = map_id or id_col
    m = mappings.select(F.col("odds_api_name").alias("player_name"), F.col(map_id).alias("_mapped"))
    g = games.where(F.col("sport") == spec.sport_key).select("game_id", F.lit(True).alias("_sport_game"))
    j = looked_up(looked_up(props, m, "player_name"), g, "game_id")
    filled = F.when(F.col(id_col).isNull() & F.col("_sport_game"), F.col("_mapped")).otherwise(F.col(id_col))
    return j.withColumn(id_col, filled).drop("_mapped", "_sport_game").select(*props.columns)


def mapping_drift(mappings: DataFrame, roster: DataFrame, threshold: float = NAME_MATCH_THRESHOLD) -> DataFrame:
    """Uncertain mappings whose player is gone from the roster or is no longer the best match of the spelling.

    A mapped player who ties for the best has not changed. Mappings themselves stay as they are.
    """
    unsure = mappings.where(F.col("confidence") < 100)
    best = match_names(unsure, roster, name_col="odds_api_name", threshold=threshold)
    named = normalize_names(roster).select(F.col("player_id").alias("nba_player_id"), F.col("name_key").alias("b"))
    pairs = (unsure.withColumn("a", name_key(F.col("odds_api_name"))).join(named, "nba_player_id", "left")
             .withColumn("masks", char_masks("b")).withColumn("mapped_score", similarity("a", "b", "masks")))
    joined = pairs.join(best.withColumnRenamed("player_name", "odds_api_name"), "odds_api_name")
    return joined.where(F.col("mapped_score").isNull() | (F.col("mapped_score") < F.col("score"))).select(
        "odds_api_name", "nba_player_id", "confidence", "verified", "mapped_score", "best_player_id",
        F.col("score").alias("best_score"), "accepted")
