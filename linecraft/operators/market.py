"""What the quote history says about the market: consensus between bookmakers, and closing lines of picks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.functions.columns import implied_probability, new_york_date
from linecraft.operators.features import snapshot_order
from linecraft.sports import MLB, NBA

SPORT_LABELS = {NBA.sport_key: NBA.label, MLB.sport_key: MLB.label}


def _sport_player() -> Column:
    """The player id that belongs to the game's sport."""
    return (F.when(F.col("sport") == NBA.sport_key, F.col(NBA.player_id_col))
            .when(F.col("sport") == MLB.sport_key, F.col(MLB.player_id_col)))


def two_sided_quotes(props: DataFrame, games: DataFrame) -> DataFrame:
    """Current Over and Under of every player, game, bookmaker and prop type, as structs of point and price.

    Snapshots shrink to one row per key before they meet their game: a game with a large share of all quotes never
    reaches the join as such. The second aggregate joins spellings whose ids were filled at different times.
    """
    both = F.col("outcome").isin("Over", "Under")
    known = F.coalesce(NBA.player_id_col, MLB.player_id_col).isNotNull()
    latest = (props.where(both & known)
              .groupBy("game_id", NBA.player_id_col, MLB.player_id_col, "bookmaker", "prop_type", "outcome")
              .agg(F.max(F.struct(snapshot_order().alias("at"), "point", "price")).alias("quote")))
    placed = latest.join(games.select("game_id", "sport"), "game_id").withColumn("player_id", _sport_player())
    side = lambda name: F.max(F.when(F.col("outcome") == name, F.col("quote"))).alias(name.lower())
    return (placed.where(F.col("player_id").isNotNull())
            .groupBy("sport", "player_id", "game_id", "bookmaker", "prop_type").agg(side("Over"), side("Under")))


def market_consensus(props: DataFrame, games: DataFrame) -> DataFrame:
    """Margin-free probability of Over across bookmakers with the same line, and what the best price is worth.

    A bookmaker takes part if its current Over and Under have one line and a price each; lines that fewer than two
    bookmakers offer have no row. ``value_ratio`` above 1 marks a price that pays more than the consensus says it should.
    """
    over, under = implied_probability(F.col("over.price")), implied_probability(F.col("under.price"))
    fair = (two_sided_quotes(props, games).where(F.col("over.point") == F.col("under.point"))
            .where(F.col("over.price").isNotNull() & F.col("under.price").isNotNull())
            .select("sport", "player_id", "game_id", "prop_type", F.col("over.point").alias("line"), "bookmaker",
                    F.col("over.price").alias("price"), F.try_divide(over, over + under).alias("fair")))
    lines = fair.groupBy("sport", "player_id", "game_id", "prop_type", "line").agg(
        F.count("*").cast("int").alias("bookmakers"), F.avg("fair").alias("consensus"), F.max("price").alias("best_price"),
        F.min_by("bookmaker", F.struct(-F.col("price"), "bookmaker")).alias("best_bookmaker"))
    return lines.where(F.col("bookmakers") >= 2).withColumn(
        "value_ratio", F.try_divide(F.col("consensus"), implied_probability(F.col("best_price"))))


PICK_KEY = ["player_name", "prop_type", "bookmaker", "outcome"]


def closing_lines(picks: DataFrame, props: DataFrame, games: DataFrame) -> DataFrame:
    """The last line quoted before the game for each distinct pick key, sport and date.

    The first pass finds each key's games from one small row per key and game; the second reads the quotes of those
    games alone. Both work on keys that hold a player, so a game with very many quotes is spread over tasks.
    """
    quotes = props.where(F.col("point").isNotNull()).select(
        *PICK_KEY, "game_id", "id", "point", F.coalesce("last_update", "fetched_at").alias("quoted_at"))
    wanted = picks.select(*PICK_KEY, "sport", "game_date").distinct()
    starts = games.where(F.col("sport").isin(*SPORT_LABELS)).select(
        "game_id", "commence_time", new_york_date(F.col("commence_time")).alias("game_date"),
        F.when(F.col("sport") == NBA.sport_key, NBA.label).otherwise(MLB.label).alias("sport"))
    first = (quotes.join(wanted.select(*PICK_KEY).distinct(), PICK_KEY, "left_semi")
             .groupBy(*PICK_KEY, "game_id").agg(F.min("quoted_at").alias("first_quote"))
             .join(starts, "game_id").where(F.col("first_quote") < F.col("commence_time"))
             .join(wanted, [*PICK_KEY, "sport", "game_date"])
             .groupBy(*PICK_KEY, "sport", "game_date").agg(F.min(F.struct("commence_time", "game_id")).alias("game"))
             .select(*PICK_KEY, "sport", "game_date", "game.*"))
    return (quotes.join(first, [*PICK_KEY, "game_id"]).where(F.col("quoted_at") < F.col("commence_time"))
            .groupBy(*PICK_KEY, "sport", "game_date")
            .agg(F.max_by("point", F.struct("quoted_at", "id")).alias("closing_line")))


def closing_line_value(picks: DataFrame, props: DataFrame, games: DataFrame) -> DataFrame:
    """How far the line of each graded pick moved between scoring and the start of the game.

    A positive ``line_value`` means that the line rose after an Over was picked. Picks without a quote stay, with nulls.
    """
    graded = picks.where(F.col("actual_result").isNotNull())
    priced = graded.join(closing_lines(graded, props, games), [*PICK_KEY, "sport", "game_date"], "left")
    return priced.select("id", "sport", "game_date", "player_name", "prop_type", "bookmaker", "line", "closing_line",
                         (F.col("closing_line") - F.col("line")).alias("line_value"))
