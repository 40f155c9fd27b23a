"""Pick ranking, settlement and reporting queries over the stored ledger."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators import audit, picks, settlement
from linecraft.session import ensure_checkpoint_dir, scratch_path
from linecraft.sources import ledger as ledger_store
from linecraft.sources.store import overwrite_partitions, rows_of_partitions
from linecraft.sources.tables import Tables
from linecraft.sports import NBA

SETTLE_LAG_DAYS = 3


def settlement_clock(spark: SparkSession, tables_dir: str) -> tuple[dt.date, dt.datetime]:
    """The run date used by the registered settlement queries: three days after the newest pick."""
    last = Tables(spark, tables_dir).recommendations.agg(F.max("game_date")).first()[0]
    as_of = last + dt.timedelta(days=SETTLE_LAG_DAYS)
    return as_of, dt.datetime.combine(as_of, dt.time(6, 0))


_CLOCK_SQL = """
clock AS (SELECT max(game_date) + INTERVAL 3 DAY AS as_of_ts FROM recommendations),
c AS (SELECT CAST(as_of_ts AS DATE) AS as_of, CAST(as_of_ts AS DATE) + INTERVAL 6 HOUR AS run_ts FROM clock)
"""


def allocate_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return picks.allocate_slots(Tables(spark, tables_dir).recommendations)


_SLOTS_CTE = """
t AS (SELECT sport, game_date, prop_type, max(edge) AS top_edge FROM recommendations
      GROUP BY sport, game_date, prop_type),
r AS (SELECT *, count(*) OVER (PARTITION BY sport, game_date) AS n,
             row_number() OVER (PARTITION BY sport, game_date ORDER BY top_edge DESC NULLS LAST, prop_type) AS rn
      FROM t),
s AS (SELECT sport, game_date, prop_type, top_edge,
             CAST(10 // n + CASE WHEN rn <= 10 % n THEN 1 ELSE 0 END AS INTEGER) AS slots FROM r)
"""

ALLOCATE_SLOTS_SQL = "WITH " + _SLOTS_CTE + "SELECT sport, game_date, prop_type, top_edge, slots FROM s"


def rank_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = picks.rank_picks(Tables(spark, tables_dir).recommendations)
    return ranked.select("id", "sport", "game_date", "prop_type", "edge", "new_rank", "is_quota")


RANK_PICKS_SQL = "WITH " + _SLOTS_CTE + """,
w AS (SELECT x.*, row_number() OVER (PARTITION BY x.sport, x.game_date, x.prop_type
                                     ORDER BY x.edge DESC NULLS LAST, x.player_name, x.bookmaker, x.line, x.id) AS k,
             s.slots
      FROM recommendations x JOIN s ON s.sport = x.sport AND s.game_date = x.game_date AND s.prop_type = x.prop_type),
q AS (SELECT *, k <= slots AS is_quota FROM w)
SELECT id, sport, game_date, prop_type, edge,
       CAST(row_number() OVER (PARTITION BY sport, game_date ORDER BY
            CASE WHEN is_quota THEN 0 ELSE 1 END,
            CASE WHEN is_quota THEN prop_type END, CASE WHEN is_quota THEN k END,
            CASE WHEN NOT is_quota THEN edge END DESC NULLS LAST,
            prop_type, player_name, bookmaker, line, id) AS INTEGER) AS new_rank,
       is_quota
FROM q
"""


def pick_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlement.pick_mix(Tables(spark, tables_dir).recommendations)


PICK_MIX_SQL = """
SELECT sport, game_date, prop_type, count(*) AS n FROM recommendations WHERE rank <= 10
GROUP BY sport, game_date, prop_type
"""


def latest_recap_date(spark: SparkSession, tables_dir: str):
    rec = Tables(spark, tables_dir).recommendations
    return rec.where((F.col("sport") == "NBA") & (F.col("rank") <= 10)).agg(F.max("game_date")).first()[0]


def recap_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    day = latest_recap_date(spark, tables_dir)
    return settlement.recap_rows(Tables(spark, tables_dir).recommendations, day)


RECAP_ROWS_SQL = """
WITH d AS (SELECT max(game_date) AS day FROM recommendations WHERE sport = 'NBA' AND rank <= 10)
SELECT CAST(row_number() OVER (ORDER BY rank, id) AS INTEGER) AS seq, rank, player_name,
       CASE prop_type WHEN 'player_points' THEN 'Points' WHEN 'player_rebounds' THEN 'Rebounds'
            WHEN 'player_assists' THEN 'Assists' WHEN 'player_threes' THEN '3-Pointers'
            WHEN 'player_threes_attempts' THEN '3PA' ELSE prop_type END AS prop_label,
       'O ' || CAST(CAST(line AS DOUBLE) AS VARCHAR) AS line_text,
       CASE WHEN actual_result THEN 'hit' WHEN NOT actual_result THEN 'miss' ELSE 'unknown' END AS status,
       CASE WHEN actual_result IS NOT NULL AND actual_stat_value IS NOT NULL
            THEN CAST(CAST(trunc(actual_stat_value) AS BIGINT) AS VARCHAR) ELSE '—' END AS stat_text,
       CASE WHEN edge IS NULL THEN 'n/a' ELSE printf('%+.3f', round_even(edge, 3)) END AS edge_text
FROM recommendations WHERE sport = 'NBA' AND rank <= 10 AND game_date = (SELECT day FROM d)
"""


def recap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlement.recap_summary(Tables(spark, tables_dir).recommendations)


RECAP_SUMMARY_SQL = """
SELECT game_date, count(*) AS picks, count(*) FILTER (WHERE actual_result) AS hits,
       count(actual_result) AS graded,
       CAST(CASE WHEN count(actual_result) = 0 THEN 0
            ELSE round_even(100.0 * count(*) FILTER (WHERE actual_result) / count(actual_result), 0) END AS INTEGER)
         AS hit_pct,
       coalesce(sum(CAST(edge AS DOUBLE)), 0) / count(*) AS avg_edge
FROM recommendations WHERE sport = 'NBA' AND rank <= 10 GROUP BY game_date
"""


def pick_accuracy_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return settlement.pick_accuracy_summary(Tables(spark, tables_dir).recommendations)


PICK_ACCURACY_SUMMARY_SQL = """
SELECT sport, prop_type, count(*) AS graded, count(*) FILTER (WHERE actual_result) AS hits,
       count(*) FILTER (WHERE actual_result) / count(*) AS hit_rate,
       avg(CAST(edge AS DOUBLE)) FILTER (WHERE actual_result) AS avg_edge_hit,
       avg(CAST(edge AS DOUBLE)) FILTER (WHERE NOT actual_result) AS avg_edge_miss,
       CASE WHEN count(*) FILTER (WHERE rank <= 10) > 0
            THEN count(*) FILTER (WHERE rank <= 10 AND actual_result) / count(*) FILTER (WHERE rank <= 10) END
         AS top10_hit_rate
FROM recommendations WHERE actual_result IS NOT NULL GROUP BY sport, prop_type
"""


def _settle(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    as_of, run_ts = settlement_clock(spark, tables_dir)
    ledger = t.recommendations
    graded = settlement.settle_picks(ledger, t.player_name_mappings, t.player_game_logs, as_of, run_ts)
    expired = settlement.expire_picks(ledger, graded, as_of, run_ts)
    return ledger, graded, expired


def settle_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _settle(spark, tables_dir)[1]


_GRADED_SQL = "WITH " + _CLOCK_SQL + """,
pend AS (SELECT r.* FROM recommendations r, c
         WHERE r.sport = 'NBA' AND r.actual_result IS NULL AND r.settled_at IS NULL AND r.game_date < c.as_of),
j AS (SELECT p.id, p.game_date, p.line, l.nba_game_id,
             CASE p.prop_type WHEN 'player_points' THEN l.pts WHEN 'player_rebounds' THEN l.reb
                  WHEN 'player_assists' THEN l.ast WHEN 'player_threes' THEN l.fg3m
                  WHEN 'player_threes_attempts' THEN l.fg3a END AS stat
      FROM pend p JOIN player_name_mappings m ON m.odds_api_name = p.player_name
      JOIN player_game_logs l ON l.player_id = m.nba_player_id AND l.game_date = p.game_date),
f AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY nba_game_id) AS rn FROM j WHERE stat IS NOT NULL),
graded AS (SELECT f.id, f.game_date, CAST(f.stat AS DECIMAL(10,2)) > f.line AS actual_result,
                  CAST(f.stat AS DECIMAL(10,2)) AS actual_stat_value, c.run_ts AS settled_at
           FROM f, c WHERE rn = 1),
expired AS (SELECT p.id, p.game_date, c.run_ts AS settled_at FROM pend p, c
            WHERE p.game_date < c.as_of - INTERVAL 7 DAY AND p.id NOT IN (SELECT id FROM graded))
"""

SETTLE_PICKS_SQL = _GRADED_SQL + "SELECT id, game_date, actual_result, actual_stat_value, settled_at FROM graded"


def expire_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _settle(spark, tables_dir)[2]


EXPIRE_PICKS_SQL = _GRADED_SQL + "SELECT id, game_date, settled_at FROM expired"

_AFTER_SQL = """,
after AS (
  SELECT r.id, r.prop_type, r.game_date, r.rank,
         CASE WHEN g.id IS NOT NULL THEN g.actual_result ELSE r.actual_result END AS actual_result,
         CASE WHEN g.id IS NOT NULL THEN g.actual_stat_value ELSE r.actual_stat_value END AS actual_stat_value,
         coalesce(g.settled_at, e.settled_at, r.settled_at) AS settled_at, r.sport
  FROM recommendations r LEFT JOIN graded g ON g.id = r.id LEFT JOIN expired e ON e.id = r.id)
"""


def completed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, graded, expired = _settle(spark, tables_dir)
    after = settlement.apply_settlement(ledger, graded, expired)
    return settlement.completed_dates(after, graded, expired)


COMPLETED_DATES_SQL = _GRADED_SQL + _AFTER_SQL + """
SELECT DISTINCT game_date FROM graded
WHERE game_date NOT IN (SELECT game_date FROM after
                        WHERE sport = 'NBA' AND rank <= 10 AND settled_at IS NULL AND game_date IS NOT NULL)
"""


def settle_stored_ledger(spark: SparkSession, t: Tables, root: str, as_of: dt.date, settled_time: dt.datetime) -> None:
    """Grades and expires the pending basketball picks of a stored ledger and recaps the dates that this completes.

    Under ``root`` lie ``ledger``, partitioned by sport and date, and ``recap_rows`` and ``recap_summary``, partitioned by
    date. Only ledger partitions with changed picks are read whole and written. Recaps are written first: a run that stops
    in between finds the same picks pending when it is tried again, and writes both once more.
    """
    ensure_checkpoint_dir(spark)
    path = os.path.join(root, "ledger")
    ledger = ledger_store.read_ledger(spark, path)
    graded = settlement.settle_picks(ledger, t.player_name_mappings, t.player_game_logs, as_of, settled_time).checkpoint()
    expired = settlement.expire_picks(ledger, graded, as_of, settled_time).checkpoint()
    changed = graded.select("game_date").unionByName(expired.select("game_date")).distinct().withColumn("sport", F.lit(NBA.label))
    touched = ledger_store.upgrade_ledger(rows_of_partitions(spark, path, ["sport", "game_date"], changed))
    after = settlement.apply_settlement(touched, graded, expired).checkpoint()
    done = settlement.completed_dates(after, graded, expired)
    overwrite_partitions(settlement.recaps(after, done), os.path.join(root, "recap_rows"), "game_date")
    summary = settlement.recap_summary(after).join(done, "game_date", "left_semi")
    overwrite_partitions(summary, os.path.join(root, "recap_summary"), "game_date")
    overwrite_partitions(after, path, "sport", "game_date")


def stored_ledger(spark: SparkSession, t: Tables) -> str:
    """A new folder whose ``ledger`` holds the stored picks by sport and date."""
    root = scratch_path(spark, "settlement")
    ledger_store.write_partitions(ledger_store.upgrade_ledger(t.recommendations), os.path.join(root, "ledger"))
    return root


def daily_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settles a partitioned copy of the ledger and returns all of it afterwards."""
    t = Tables(spark, tables_dir)
    root = stored_ledger(spark, t)
    settle_stored_ledger(spark, t, root, *settlement_clock(spark, tables_dir))
    return ledger_store.read_ledger(spark, os.path.join(root, "ledger")).select(
        "id", "prop_type", "game_date", "rank", "actual_result", "actual_stat_value", "settled_at", "sport")


DAILY_SETTLEMENT_SQL = _GRADED_SQL + _AFTER_SQL + "SELECT * FROM after"


def integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.integrity_audit(Tables(spark, tables_dir))


INTEGRITY_AUDIT_SQL = audit.integrity_audit_sql()


def approx_stat_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.approx_stat_quantiles(Tables(spark, tables_dir).player_game_logs)
