"""Streaming reports for alerts: failures per warehouse and hour, and queries that run too long.

Each micro-batch writes what it adds to a report into a part of its own, so a batch that is repeated after a
crash replaces its part and counts once.  Reading a report puts the parts together.  Their sums and minima are
the same in any order, so late files, the size of micro-batches and restarts don't change a result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from querylake.functions.sizing import broadcast_if_small
from querylake.functions.timefns import MS_PER_HOUR
from querylake.schema import IN_FLIGHT_STATUSES, LANDED_FEED_SCHEMA
from querylake.session import path_exists
from querylake.sources.landed import read_fetches

FINAL_STATUSES = ("FINISHED", "FAILED", "CANCELED")

FAILURE_PARTS = "warehouse_id string, hour timestamp, ended long, failed long"
RUNAWAY_PARTS = "query_id string, alert_ms long, user_id long, warehouse_id string, ended_ms long"


def read_landing(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed records as a stream."""
    reader = spark.readStream.schema(LANDED_FEED_SCHEMA)
    return (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).parquet(path)


def publish(stream: DataFrame, folder: str, changes: Callable[[DataFrame], DataFrame], seconds: int | None = None) -> StreamingQuery:
    """Write the ``changes`` of each micro-batch below ``folder``, which also keeps the stream's progress.

    A query started again with the same folder goes on where it stopped.  It runs every ``seconds``; without
    them it reads what has landed and ends.
    """

    def write(batch: DataFrame, number: int) -> None:
        changes(batch).write.mode("overwrite").parquet(f"{folder}/parts/batch={number}")

    trigger = {"processingTime": f"{seconds} seconds"} if seconds else {"availableNow": True}
    return stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/progress").trigger(**trigger).start()


def _parts(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    path = f"{folder}/parts"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def start_failure_counts(records: DataFrame, folder: str, seconds: int | None = None) -> StreamingQuery:
    """Count ended and failed queries of each warehouse and UTC hour.

    The stream's state holds every query once per warehouse and hour, and once more if it failed, since its records land
    again days later.  It grows with the number of queries: use the RocksDB state store.
    """
    end = F.col("query_end_time_ms")
    known = F.col("is_final") & F.col("query_id").isNotNull() & F.col("warehouse_id").isNotNull() & end.isNotNull()
    failed = F.upper(F.trim("status")) == "FAILED"
    counted = F.when(failed, F.array(F.lit("ended"), F.lit("failed"))).otherwise(F.array(F.lit("ended")))
    hour = F.timestamp_millis(end - F.pmod(end, F.lit(MS_PER_HOUR)))
    first = records.where(known).select("warehouse_id", hour.alias("hour"), "query_id", F.explode(counted).alias("counted")).dropDuplicates()

    def changes(batch: DataFrame) -> DataFrame:
        return batch.groupBy("warehouse_id", "hour").agg(
            F.count_if(F.col("counted") == "ended").alias("ended"), F.count_if(F.col("counted") == "failed").alias("failed"))

    return publish(first, folder, changes, seconds)


def failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts so far: ``warehouse_id``, ``hour``, ``ended`` and ``failed``."""
    return _parts(spark, folder, FAILURE_PARTS).groupBy("warehouse_id", "hour").agg(F.sum("ended").alias("ended"), F.sum("failed").alias("failed"))


def start_runaway_alerts(records: DataFrame, fetches_path: str, folder: str, after_ms: int = MS_PER_HOUR,
                         seconds: int | None = None) -> StreamingQuery:
    """Note when each query was first seen unfinished ``after_ms`` after its start, and when it was first seen ended.

    A record is seen at the end of its fetch's window.  The manifest is read anew for each micro-batch, so a
    fetch has to be listed there before its records land.
    """
    seen, status = F.col("window_end_ms"), F.col("status")
    is_late = status.isin(*IN_FLIGHT_STATUSES) & (seen - F.col("query_start_time_ms") >= after_ms)

    def changes(batch: DataFrame) -> DataFrame:
        manifest = read_fetches(batch.sparkSession, fetches_path).select("fetch_id", "window_end_ms")
        rows = batch.where(F.col("query_id").isNotNull()).join(broadcast_if_small(manifest), "fetch_id")
        return rows.groupBy("query_id").agg(
            F.min(F.when(is_late, seen)).alias("alert_ms"), F.min("user_id").alias("user_id"), F.min("warehouse_id").alias("warehouse_id"),
            F.min(F.when(status.isin(*FINAL_STATUSES), seen)).alias("ended_ms"))

    return publish(records, folder, changes, seconds)


def runaway_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Queries seen unfinished too long after their start, unless that was an old state reported after their end."""
    parts = _parts(spark, folder, RUNAWAY_PARTS)
    merged = parts.groupBy("query_id").agg(*[F.min(c).alias(c) for c in ("alert_ms", "user_id", "warehouse_id", "ended_ms")])
    return merged.where(F.col("alert_ms").isNotNull() & (F.col("ended_ms").isNull() | (F.col("alert_ms") < F.col("ended_ms"))))
