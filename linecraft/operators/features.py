"""Point-in-time features of basketball Over props.

For every prop on a slate: the current line and price, how far the line moved
from the opening snapshot, the probability the price implies, the player's
trailing form and rest strictly before the game date, the home flag and the
label from the same-day box score.

Everything covers any number of dates at once, so one job serves a single
day or a whole backfill. Quote history is reduced with one grouped aggregate
(map-side partial aggregation collapses hot games before the shuffle); the
as-of lookups into the player's history are range-partitioned scans instead
of a join per date, and never put one player's whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linecraft.functions.columns import implied_probability, is_home, new_york_date, stat_for_prop
from linecraft.functions.sequence import number_rows, running_max
from linecraft.sports import NBA, NBA_PROP_STATS, NBA_STATS

WINDOWS = (5, 10, 20)
STD_WINDOW = 10


def snapshot_order() -> Column:
    """Ordering key of quote snapshots.

    ``max_by`` on it picks the current snapshot: rows without a time first
    (a replay without a time counts as latest), then the latest time, then
    the highest id. ``min_by`` picks the opening one: the earliest time, then
    the lowest id, or the lowest id when no row has a time.
    """
    return F.struct(F.col("last_update").isNull().alias("n"), F.col("last_update").alias("t"),
                    F.col("id").alias("i"))


def over_quotes(props: DataFrame) -> DataFrame:
    """Over snapshots of resolved basketball players."""
    return (props.where(F.col("nba_player_id").isNotNull() & (F.col("outcome") == "Over"))
            .withColumnRenamed("nba_player_id", "player_id"))


def line_movement(props: DataFrame, keys: tuple = ("player_id", "game_id", "bookmaker", "prop_type"),
                  extra_keys: tuple = ()) -> DataFrame:
    """Current line and price per player, game, bookmaker and prop, and its move.

    ``props`` must already hold ``player_id``. The current snapshot is the one
    with a null ``last_update`` if any (replays without a time count as
    latest), else the latest ``last_update``, then the highest id. The opening
    line is the earliest non-null ``last_update`` (then lowest id), or the
    lowest id when no snapshot has a time. Replayed snapshots carry the same
    content, so they never change the result.
    """
    grouped = props.groupBy(*keys, *extra_keys).agg(
        F.max_by(F.struct("point", "price", "player_name"), snapshot_order()).alias("cur"),
        F.min_by(F.col("point"), snapshot_order()).alias("opening_line"),
    )
    return grouped.select(
        *keys, *extra_keys,
        F.col("cur.player_name").alias("player_name"),
        F.col("cur.point").alias("line"),
        F.col("cur.price").alias("price"),
        (F.col("cur.point") - F.col("opening_line")).alias("line_movement"),
    )


def game_line_movement(odds: DataFrame) -> DataFrame:
    """Current and opening quote per game, bookmaker, market and outcome of the game-level history.

    Same snapshot rules as ``line_movement``; spreads and totals move by
    point, moneylines (no point) by price.
    """
    keys = ["game_id", "bookmaker", "market_type", "outcome_name"]
    agg = odds.groupBy(*keys).agg(
        F.max_by(F.struct("point", "price"), snapshot_order()).alias("cur"),
        F.min_by(F.struct("point", "price"), snapshot_order()).alias("open"),
        F.count("*").alias("snapshots"))
    return agg.select(
        *keys, F.col("cur.point").alias("point"), F.col("cur.price").alias("price"),
        (F.col("cur.point") - F.col("open.point")).alias("point_movement"),
        (F.col("cur.price") - F.col("open.price")).alias("price_movement"), "snapshots")


def game_dates(games: DataFrame, sport_key: str | None = NBA.sport_key) -> DataFrame:
    """``game_id`` and its New York ``game_date``, optionally for one sport."""
    g = games if sport_key is None else games.where(F.col("sport") == sport_key)
    return g.select("game_id", new_york_date(F.col("commence_time")).alias("game_date"))


def eligible_props(props: DataFrame, games: DataFrame, game_date=None,
                   date_from=None, date_to=None) -> DataFrame:
    """Prop snapshots that can become features.

    A resolved basketball player, outcome exactly ``Over``, a prop market with
    a graded stat and a basketball game on the New York date (a single
    ``game_date`` or an inclusive range; all dates when neither is given).
    The games side is a dimension far smaller than the quote history, so
    adaptive execution broadcasts it when its measured size allows.
    """
    dates = game_dates(games)
    if game_date is not None:
        dates = dates.where(F.col("game_date") == F.lit(game_date).cast("date"))
    if date_from is not None:
        dates = dates.where(F.col("game_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        dates = dates.where(F.col("game_date") <= F.lit(date_to).cast("date"))
    quotes = over_quotes(props).where(F.col("prop_type").isin(*NBA_PROP_STATS))
    return quotes.join(dates, "game_id", "inner")


def current_lines(props: DataFrame, games: DataFrame, game_date=None, date_from=None, date_to=None) -> DataFrame:
    """Line movement of eligible props with their game date.

    Over a range of dates the snapshots are reduced to one line per key first (a game's thousands of snapshots collapse
    before they move) and then joined to games. For a single day the few games of that day prune the snapshots first.
    """
    if game_date is not None:
        return line_movement(eligible_props(props, games, game_date), extra_keys=("game_date",))
    lines = line_movement(over_quotes(props).where(F.col("prop_type").isin(*NBA_PROP_STATS)))
    dates = game_dates(games)
    if date_from is not None:
        dates = dates.where(F.col("game_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        dates = dates.where(F.col("game_date") <= F.lit(date_to).cast("date"))
    return lines.join(dates, "game_id")


def logs_with_stats(logs: DataFrame) -> DataFrame:
    return logs.select("player_id", "nba_game_id", "game_date", "matchup", *NBA_STATS)


def label_props(lines: DataFrame, logs: DataFrame) -> DataFrame:
    """Left-joins each current line to the player's same-day logs and labels it.

    Two games on one day give two rows. ``actual_result`` is 1 when the stat
    is strictly above the line, 0 otherwise, null without stat or line.
    """
    day_logs = logs_with_stats(logs).withColumnRenamed("game_date", "log_date")
    joined = lines.join(day_logs, (lines.player_id == day_logs.player_id)
                        & (lines.game_date == day_logs.log_date), "left")
    stat = stat_for_prop(F.col("prop_type"), NBA_PROP_STATS).cast("double")
    line = F.col("line").cast("double")
    return joined.select(
        lines.player_id, "game_id", "bookmaker", "prop_type", "player_name", "game_date",
        "nba_game_id", "price", F.col("line_movement"), F.col("matchup"),
        line.alias("line"), stat.alias("actual_stat_value"),
        F.when(stat.isNull() | line.isNull(), F.lit(None).cast("int"))
         .when(stat > line, F.lit(1)).otherwise(F.lit(0)).alias("actual_result"),
    )


def home_flag(logs: DataFrame) -> DataFrame:
    return logs.select("id", is_home(F.col("matchup")).alias("is_home"))


def history_requests(eligible: DataFrame) -> DataFrame:
    """Distinct (player, date) pairs that need trailing history."""
    return eligible.select("player_id", "game_date").distinct()


# Rows per chunk of one player's history; a player's logs are split into chunks so no window task
# holds more than this many rows plus the halo, however many logs one player has.
HISTORY_CHUNK = 4096
HALO = max(WINDOWS) - 1


def trailing_history(requests: DataFrame, logs: DataFrame, chunk: int = HISTORY_CHUNK, key: str = "player_id",
                     game: str = "nba_game_id", stats: tuple = NBA_STATS, windows: tuple = WINDOWS) -> DataFrame:
    """Strict as-of lookup of each player's (or other ``key``'s) history before each requested date.

    Returns, per request, the trailing means over ``windows`` games and 10-game
    sample deviation of every stat (a null stat occupies a slot but is not
    averaged), the date of the last earlier game and the number of earlier
    games, all from logs strictly before the date.

    No step keys a task on the player alone, so one player with a large share
    of all logs is spread over many tasks:

    1. Logs are numbered per player in (date, game) order with a
       range-partitioned running count.
    2. Trailing statistics *including* each log are windows over fixed-size
       chunks of that numbering; each chunk also receives the last 19 logs of
       the chunk before it (a halo), so every 20-row frame is complete.
    3. Requests and logs are put in one order per player (requests before the
       logs of the same date) and a range-partitioned running maximum of the
       log number gives each request the number of its latest earlier log,
       whose statistics it takes (the whole struct, so a null statistic never
       picks up an older value).
    """
    if chunk <= HALO:
        raise ValueError(f"chunk must hold more than {HALO} rows")
    wanted = requests.select(key).distinct()
    base = logs.join(wanted, key, "left_semi").select(key, "game_date", game, *stats)
    numbered = number_rows(base, [key], [F.col("game_date"), F.col(game)], "k")
    idx = F.col("k") - 1
    home = numbered.withColumn("chunk", F.floor(idx / chunk)).withColumn("halo", F.lit(False))
    spill = (numbered.where(idx % chunk >= chunk - HALO)
             .withColumn("chunk", F.floor(idx / chunk) + 1).withColumn("halo", F.lit(True)))
    framed = home.unionByName(spill)
    order = Window.partitionBy(key, "chunk").orderBy("k")
    stat_cols = []
    for s in stats:
        v = F.col(s).cast("double")
        for n in windows:
            stat_cols.append(F.avg(v).over(order.rowsBetween(-(n - 1), 0)).alias(f"{s}_avg{n}"))
        stat_cols.append(F.stddev_samp(v).over(order.rowsBetween(-(STD_WINDOW - 1), 0))
                         .alias(f"{s}_std{STD_WINDOW}"))
    names = [f"{s}_avg{n}" for s in stats for n in windows] + [f"{s}_std{STD_WINDOW}" for s in stats]
    per_log = (framed.select(key, "k", "halo", "game_date", *stat_cols).where(~F.col("halo"))
               .select(key, "k", F.struct(F.col("game_date").alias("last_game_date"), F.col("k").alias("games"), *names).alias("hist")))
    events = numbered.select(key, "game_date", F.lit(1).alias("kind"), game, "k").unionByName(
        requests.select(key, "game_date", F.lit(0).alias("kind"), F.lit(None).cast(logs.schema[game].dataType).alias(game),
                        F.lit(None).cast("int").alias("k")))
    carried = running_max(events, [key], [F.col("game_date"), F.col("kind"), F.col(game)],
                          F.col("k"), "k_last")
    asked = carried.where(F.col("kind") == 0).select(key, "game_date", F.col("k_last").alias("k"))
    return asked.join(per_log, [key, "k"], "left").select(key, "game_date", "hist")


def rolling_form(history: DataFrame) -> DataFrame:
    """Long form of the trailing statistics: one row per player, date and stat."""
    stacks = [F.struct(F.lit(s).alias("stat"),
                       *[F.col(f"hist.{s}_avg{n}").alias(f"rolling_avg_{n}g") for n in WINDOWS],
                       F.col(f"hist.{s}_std{STD_WINDOW}").alias("rolling_std_10g"))
              for s in NBA_STATS]
    return (history.select("player_id", "game_date", F.explode(F.array(*stacks)).alias("r"))
            .select("player_id", "game_date", "r.*"))


def rest_days(history: DataFrame) -> DataFrame:
    """Days since the last earlier game; null when there is none."""
    return history.select("player_id", "game_date",
                          F.datediff("game_date", "hist.last_game_date").alias("rest_days"))


FEATURE_COLUMNS = (
    "player_id", "player_name", "game_date", "prop_type", "bookmaker", "line", "implied_prob_over",
    "line_movement", "rolling_avg_5g", "rolling_avg_10g", "rolling_avg_20g", "rolling_std_10g",
    "is_home", "rest_days", "actual_result", "actual_stat_value",
)


def build_features(props: DataFrame, games: DataFrame, logs: DataFrame, game_date=None,
                   date_from=None, date_to=None) -> DataFrame:
    """The feature row of every eligible prop on the requested dates.

    Logs strictly before each date feed rolling form and rest days; the
    same-day logs give the home flag and the label (two same-day games give
    two rows).
    """
    lines = current_lines(props, games, game_date, date_from, date_to)
    labelled = label_props(lines, logs)
    history = trailing_history(history_requests(lines), logs)
    feats = labelled.join(history, ["player_id", "game_date"], "left")

    def hist_stat(suffix: str) -> Column:
        expr = None
        for p, s in NBA_PROP_STATS.items():
            c = F.col(f"hist.{s}_{suffix}")
            expr = F.when(F.col("prop_type") == p, c) if expr is None else expr.when(F.col("prop_type") == p, c)
        return expr

    return feats.select(
        F.col("player_id"), F.col("player_name"), F.col("game_date"), F.col("prop_type"),
        F.col("bookmaker"), F.col("line"),
        implied_probability(F.col("price")).alias("implied_prob_over"),
        F.col("line_movement").cast("double").alias("line_movement"),
        hist_stat("avg5").alias("rolling_avg_5g"),
        hist_stat("avg10").alias("rolling_avg_10g"),
        hist_stat("avg20").alias("rolling_avg_20g"),
        hist_stat("std10").alias("rolling_std_10g"),
        is_home(F.col("matchup")).alias("is_home"),
        F.datediff("game_date", "hist.last_game_date").alias("rest_days"),
        F.col("actual_result"), F.col("actual_stat_value"),
    )
