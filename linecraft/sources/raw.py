"""The raw landing log of feed responses.

Every fetch lands one row: endpoint, request parameters, the JSON response as
text, the fetch time and a status. Failed fetches land with status ``error``
and a null response. Jobs read either the newest successful payload per
endpoint (daily runs) or every successful payload (backfills, streams).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecraft.sources.tables import has_partitions, within

RAW_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

SUCCESS = "success"
ERROR = "error"


def raw_rows(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Land responses as raw-log rows.

    Each record holds ``id``, ``endpoint``, ``params`` (a dict), ``response``
    (any JSON value, or None for a failed fetch), ``fetched_at`` and
    ``status``. A failed fetch is stored with a null response.
    """
    rows = []
    for r in records:
        status = r.get("status", SUCCESS)
        resp = r.get("response")
        rows.append((r["id"], r["endpoint"], json.dumps(r.get("params") or {}, separators=(",", ":")),
                     None if status == ERROR or resp is None else json.dumps(resp, separators=(",", ":")),
                     r["fetched_at"], status))
    return spark.createDataFrame(rows, RAW_SCHEMA)


#: One response file: a line of JSON. A failed fetch has no ``response``.
LANDED_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name != "status"])
FETCH_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def land_responses(spark: SparkSession, folder: str, log: str, checkpoint: str, files_at_once: int = 1000) -> None:
    """Appends every response file that has arrived in ``folder`` to the raw log, each response exactly once.

    Executors read the files. A response delivered again, in another file or beside itself, is known by its id and fetch time
    and skipped. Each batch of files writes partitions of its own, so one that stopped half way is written again as a whole and
    rows that have landed are never rewritten. A file that is no such JSON stops the run and is read again by the next.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        status = F.when(F.col("response").isNull(), F.lit(ERROR)).otherwise(F.lit(SUCCESS))
        new = batch.dropDuplicates(["id"]).withColumn("status", status).withColumn("batch", F.lit(batch_id))
        if has_partitions(spark, log):
            landed = within(spark.read.parquet(log).where(F.col("batch") != batch_id), batch, "fetched_at")
            new = new.join(landed.select("id", "fetched_at"), ["id", "fetched_at"], "left_anti")
        (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("endpoint", "batch").parquet(log))

    arrived = (spark.readStream.schema(LANDED_SCHEMA).option("mode", "FAILFAST").option("timestampFormat", FETCH_TIME)
               .option("maxFilesPerTrigger", files_at_once).json(folder))
    (arrived.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
     .awaitTermination())


def read_raw(spark: SparkSession, log: str) -> DataFrame:
    """The landed raw log; jobs that name endpoints read only their partitions."""
    return spark.read.schema(RAW_SCHEMA).parquet(log).select(*RAW_SCHEMA.names)


def successes(raw: DataFrame, endpoints) -> DataFrame:
    """Successful rows of the given endpoints (exact text)."""
    if isinstance(endpoints, str):
        endpoints = [endpoints]
    return raw.where((F.col("status") == SUCCESS) & F.col("endpoint").isin(*endpoints))


def newest_per_key(rows: DataFrame, key: str) -> DataFrame:
    """The row with the latest ``fetched_at``, then highest id, of every value of ``key``.

    The choice is made on ids and times alone, so that whole payloads are neither sorted nor shuffled for it.
    """
    newest = rows.groupBy(key).agg(F.max(F.struct("fetched_at", "id")).alias("newest")).select("newest.id")
    return rows.join(newest, "id", "left_semi")


def latest_per_endpoint(raw: DataFrame, endpoints=None) -> DataFrame:
    """Newest successful row per endpoint: latest ``fetched_at``, then highest id."""
    ok = raw.where(F.col("status") == SUCCESS)
    if endpoints is not None:
        ok = ok.where(F.col("endpoint").isin(*([endpoints] if isinstance(endpoints, str) else endpoints)))
    return newest_per_key(ok, "endpoint").select("endpoint", "id", "params", "response", "fetched_at")


class MissingPayload(LookupError):
    """No successful payload exists for an endpoint a job needs."""


def latest_payload(raw: DataFrame, endpoint: str, check: bool = True) -> DataFrame:
    """The newest successful row of one endpoint; an error if there is none."""
    latest = latest_per_endpoint(raw, endpoint)
    if check and latest.limit(1).count() == 0:
        raise MissingPayload(f"no successful payload for endpoint {endpoint!r}")
    return latest


def batch_status(raw: DataFrame, endpoints=("player_props", "mlb_player_props")) -> DataFrame:
    """One outcome per props poll row.

    ``games_returned`` is the length of a success row's response list (0 for
    failures). A success with an empty list is ``skipped``, a failure is
    ``error``, anything else ``success``, also a response that is no list.
    """
    rows = raw.where(F.col("endpoint").isin(*endpoints))
    n = F.json_array_length(F.col("response"))
    ok = F.col("status") == SUCCESS
    games = F.when(ok, F.coalesce(n, F.lit(0))).otherwise(F.lit(0)).cast("int")
    status = (F.when(F.col("status") == ERROR, F.lit("error"))
              .when(ok & (n == 0), F.lit("skipped"))
              .otherwise(F.lit("success")))
    return rows.select("id", "endpoint", "fetched_at", games.alias("games_returned"),
                       status.alias("batch_status"))


def poll_outcome(statuses: DataFrame) -> DataFrame:
    """Rolls per-game fetch outcomes of one poll into one: error only if all failed.

    ``statuses`` holds a ``batch`` key and per-fetch ``batch_status``. A batch
    whose fetches were all skipped is skipped.
    """
    agg = statuses.groupBy("batch").agg(
        F.count_if(F.col("batch_status") == "success").alias("ok"),
        F.count_if(F.col("batch_status") == "error").alias("failed"),
        F.count("*").alias("fetches"))
    return agg.select("batch", "ok", "failed", "fetches",
                      F.when(F.col("ok") > 0, F.lit("success"))
                       .when(F.col("failed") > 0, F.lit("error"))
                       .otherwise(F.lit("skipped")).alias("batch_status"))
