"""Runs that add to stored histories instead of copying them."""
import datetime as dt
import os

from pyspark.sql import functions as F

from linecraft.plans import refresh
from linecraft.session import scratch_path
from linecraft.sources.store import Store, rewrite_partitions
from linecraft.sources.tables import Tables
from linecraft.sports import NBA


def files(folder):
    """Every data file under a folder with its time of writing."""
    return {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns
            for d, _, names in os.walk(folder) for n in names if n.endswith(".parquet")}


def rows(df):
    return sorted(map(str, df.collect()))


def test_daily_odds_runs_write_only_what_is_new(spark, small_tables):
    base = Tables(spark, small_tables)
    raw = base.raw_api_responses
    newest = raw.where("endpoint = 'events' and status = 'success'").agg(F.max("fetched_at")).first()[0]
    early = base.replace(raw_api_responses=raw.where(F.col("fetched_at") < F.lit(newest)))
    store = Store(spark, early, scratch_path(spark, "store-test"))
    job = lambda t: refresh.odds_refresh(spark, t, NBA)
    first = refresh.newest_fetch(early.raw_api_responses, NBA)
    after = refresh.save_odds_run(store, first, job)
    new = {name: df.count() for name, df in job(early).added.items()}
    assert new["odds"] > 0 and new["player_props"] > 0
    for name, n in new.items():
        assert spark.read.parquet(store.path(name)).count() == n  # not the stored history
        assert getattr(after, name).count() == getattr(base, name).count() + n
    assert {r.run for r in store.report("props_batch").select("run").collect()} == {first}

    # the next day's run leaves the files of the first alone
    store.base, kept = base, files(store.root)
    second = refresh.newest_fetch(base.raw_api_responses, NBA)
    assert second > first
    later = refresh.save_odds_run(store, second, job)
    assert kept.items() <= files(store.root).items()
    whole = {name: rows(getattr(later, name)) for name in ("games", "scores", "odds", "player_props")}

    # retries of either run change nothing
    refresh.save_odds_run(store, second, job)
    store.base = early
    refresh.save_odds_run(store, first, job)
    store.base = base
    again = store.tables(["games", "scores"], ["odds", "player_props"])
    assert {name: rows(getattr(again, name)) for name in whole} == whole


def test_only_named_partitions_are_rewritten(spark):
    path = scratch_path(spark, "partitions-test")
    spark.range(40).select("id", (F.col("id") % 4).cast("int").alias("day"), F.lit("x").alias("mark")).write.partitionBy("day").parquet(path)
    before = files(path)
    changed = spark.createDataFrame([(2,), (2,)], "day int")
    rewrite_partitions(spark, path, ["day"], changed, lambda df: df.withColumn("mark", F.lit("y")))
    after = files(path)
    assert {p for p in before if "day=2" not in p} == {p for p in after if before.get(p) == after[p]}
    assert {(r.day, r.mark) for r in spark.read.parquet(path).collect()} == {(0, "x"), (1, "x"), (2, "y"), (3, "x")}
    assert spark.read.parquet(path).count() == 40


def test_late_log_rows_are_appended_once(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    base = Tables(spark, tables_dir)
    store, day = Store(spark, base, scratch_path(spark, "late-test")), refresh.lookback_date(spark, tables_dir)
    added = rows(refresh.append_late_rows(store, day))
    assert added and store.history("player_game_logs").count() == base.player_game_logs.count() + len(added)
    assert rows(refresh.append_late_rows(store, day)) == added  # a retry
    assert rows(refresh.append_late_rows(store, day - dt.timedelta(days=1))) == []  # its window holds only stored rows now
    assert store.history("player_game_logs").count() == base.player_game_logs.count() + len(added)


def test_a_run_without_new_rows_can_be_read(spark):
    base = Tables(spark, "", dict(odds=spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "id long, fetched_at timestamp")))
    store = Store(spark, base, scratch_path(spark, "empty-test"))
    store.save("a", {}, {"odds": base.odds.limit(0)}, {"unknown": base.odds.limit(0)})
    assert store.history("odds", "a").count() == store.history("odds").count() == 1
    assert store.added("odds", "a") is None and store.report("unknown") is None
