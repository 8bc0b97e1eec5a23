"""Continuous load: landed record files read as a stream, each micro-batch upserted.

The landing folder receives one or more files per fetch, in landing order; the file
source hands them out in that order (``maxFilesPerTrigger`` files per micro-batch) and
records its progress in a checkpoint, so a restarted query resumes where it stopped.  Each
micro-batch keeps every query's latest record within the batch (ordered by fetch window
end, fetch id, then finality) and applies it only when it is newer than the record the
table already holds, whose order key a companion table keeps.  So files arriving out of
order never roll a query back.  Stored rows match on query_id whatever their day: a scan of
the stored keys alone finds the earliest day that holds a key of the batch.

Before micro-batches 8, 16, 24, ... the table is compacted.  A micro-batch's merged days
are staged before they are published; a batch replayed after a crash first finishes that
publish.  Published batches are remembered by stream and number and never applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from querylake.functions.sizing import broadcast_if_small
from querylake.functions.timefns import utc_date_of_ms
from querylake.operators.filters import filter_time_range
from querylake.operators.latest import latest_by, record_order
from querylake.operators.shaping import add_columns, project_history
from querylake.plans.loader import apply_record_options
from querylake.plans.settings import LoaderSettings
from querylake.schema import LANDED_FEED_COLUMNS, LANDED_FEED_SCHEMA, PARTITION_COLUMN
from querylake.session import work_root
from querylake.sinks.history_table import HistoryTable, utc_day
from querylake.sinks.record_order import RecordOrderTable
from querylake.sources.landed import read_fetches

COMPACT_EVERY = 8


def stream_batch(records: DataFrame, fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of one micro-batch (those without a start dropped) as (latest record per
    query with its ``record_order``, every NULL-key record)."""
    manifest = fetches.select("fetch_id", "window_end_ms")
    rows = records.where(F.col("query_start_time_ms").isNotNull()).join(
        broadcast_if_small(manifest), "fetch_id", "left")
    latest = latest_by(rows, record_order(rows), [*LANDED_FEED_COLUMNS, "window_end_ms"])
    latest = latest.withColumn("record_order", record_order(latest)).drop("window_end_ms")
    nulls = rows.where(F.col("query_id").isNull()).select(*LANDED_FEED_COLUMNS)
    return latest, nulls


class MicroBatchUpsert:
    """foreachBatch handler: compact on schedule, then upsert the records of the batch that
    are newer than what the table holds."""

    def __init__(self, table: HistoryTable, settings: LoaderSettings, fetches_path: str,
                 extra_columns=None, compact_every: int = COMPACT_EVERY):
        self.table = table
        self.orders = RecordOrderTable(table)
        self.orders.create_if_absent()
        self.settings = settings
        self.fetches_path = fetches_path
        self.extra_columns = extra_columns or []
        self.compact_every = compact_every

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        # A batch replayed after a crash first finishes what the crashed attempt staged.
        self.table.finish_pending()
        self.orders.finish_pending()
        if (batch_id + 1) % self.compact_every == 0:
            self.table.compact()
        latest, nulls = stream_batch(records, read_fetches(spark, self.fetches_path))
        latest = apply_record_options(latest, self.settings).persist(StorageLevel.MEMORY_AND_DISK)
        nulls = apply_record_options(nulls, self.settings).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._apply(latest, nulls, batch_id)
        finally:
            nulls.unpersist()
            latest.unpersist()

    def _apply(self, latest: DataFrame, nulls: DataFrame, batch_id: int) -> None:
        starts = latest.select("query_start_time_ms").unionByName(
            nulls.select("query_start_time_ms"))
        first = starts.agg(F.min("query_start_time_ms")).collect()[0][0]
        if first is None:
            return
        if not self.settings.incremental_load:  # an explicit window also bounds what can match
            floor = utc_day(self.settings.start_time)
        else:
            floor = self._first_day(latest, first)
        stream = latest.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
        publish_id = f"stream-{stream}-{batch_id}"
        stored = self.orders.newest(floor)
        winners = (latest.join(stored, "query_id", "left")
                   .where(F.col("_stored_order").isNull()
                          | (F.col("record_order") > F.col("_stored_order")))
                   .drop("_stored_order")
                   .withColumn(PARTITION_COLUMN, utc_date_of_ms(F.col("query_start_time_ms"))))
        applied = winners.select(*LANDED_FEED_COLUMNS).unionByName(nulls)
        batch = add_columns(project_history(applied), self.extra_columns)
        self.table.upsert(batch, floor=floor, include_undated=self.settings.incremental_load,
                          publish_id=publish_id, count_table=False)
        newer = winners.select("query_id", "record_order", PARTITION_COLUMN).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.orders.replace(newer, floor, publish_id=publish_id)
        finally:
            newer.unpersist()

    def _first_day(self, latest: DataFrame, first_start: int):
        """The earliest day that the batch writes into or that holds one of its keys."""
        earliest = (self.table.read().select("query_id", PARTITION_COLUMN)
                    .join(broadcast_if_small(latest.select("query_id")), "query_id", "left_semi")
                    .agg(F.min(PARTITION_COLUMN)).collect()[0][0])
        return min(d for d in (utc_day_of_ms(first_start), earliest) if d is not None)


def continuous_ingest(spark: SparkSession, settings: LoaderSettings, landing_path: str,
                      fetches_path: str, checkpoint_location: str | None = None,
                      available_now: bool = False, max_files_per_trigger: int | None = None,
                      extra_columns=None, schema_location: str | None = None,
                      compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the streaming load; returns the running query.

    The trigger fires every ``settings.trigger_interval`` seconds (30 by default);
    ``available_now`` processes what has landed, in micro-batches, and stops.  A micro-batch
    takes all files that have landed unless ``max_files_per_trigger`` limits it.  With an
    explicit window in the settings only records that started in it are loaded."""
    settings = settings.validate()
    table = HistoryTable(spark, settings.catalog, settings.schema_name, settings.table_name,
                         schema_location)
    if settings.reset == "yes":
        table.reset()
    else:
        table.create_if_absent()
    table.finish_pending()
    if checkpoint_location is None:
        checkpoint_location = (f"{work_root(spark)}/streams/{table.catalog}.{table.schema}."
                               f"{table.table}/{table.incarnation()}")
    reader = spark.readStream.schema(LANDED_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_path)
    if not settings.incremental_load:
        stream = filter_time_range(stream, settings.start_time, settings.end_time)
    handler = MicroBatchUpsert(table, settings, fetches_path, extra_columns, compact_every)
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint_location)
              .queryName(f"querylake_{table.schema}_{table.table}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{int(settings.trigger_interval or 30)} seconds")
    return writer.start()


def utc_day_of_ms(ms: int):
    """UTC calendar date of an epoch-millisecond instant."""
    from datetime import date

    return date.fromordinal(date(1970, 1, 1).toordinal() + ms // 86_400_000)
