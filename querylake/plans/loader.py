"""The one-shot loader: cursor, batch of landed records, shaping, upsert, compaction.

One cycle:
1. validate the settings (before any read) and create or reset the table;
2. finish any publish an earlier run left half done;
3. compute the window: from the table's resume cursor up to the run clock, or the caller's
   explicit window;
4. build the batch: each query's latest record landed by the clock whose start lies in the
   window, plus every NULL-key record in the window; apply user, warehouse and metrics
   options; shape into table columns and add caller-defined columns;
5. upsert the batch into the day partitions it touches; compact after a triggered run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.storagelevel import StorageLevel

from querylake.functions.sizing import BROADCAST_MAX_BYTES
from querylake.functions.timefns import as_utc, utc_of_micros
from querylake.operators.filters import (
    drop_metrics, filter_current_user, filter_users, filter_warehouses, require_current_user,
    require_window,
)
from querylake.operators.latest import latest_records, record_order
from querylake.operators.shaping import add_columns, project_history
from querylake.plans.settings import LoaderSettings
from querylake.schema import LANDED_FEED_COLUMNS
from querylake.sinks.history_table import HistoryTable, MergeReport
from querylake.sinks.load_audit import LoadAudit
from querylake.sources.landed import with_fetch_info


@dataclass
class Landing:
    """Landed records (fixed feed schema plus fetch_id) and their fetch manifest.  Continuous
    runs stream new files from ``records_path``."""
    records: DataFrame
    fetches: DataFrame
    records_path: str | None = None
    fetches_path: str | None = None

    def landed(self, landed_by=None, ended_since=None) -> DataFrame:
        return with_fetch_info(self.records, self.fetches, landed_by, ended_since=ended_since)

    def batch(self, window_start, window_end, landed_by=None, settings=None) -> DataFrame:
        """Latest record per query landed by ``landed_by`` whose start lies in
        ``[window_start, window_end)``, plus every NULL-key record in the window
        (repeats included); 20 feed fields and fetch_id.

        Only records in the window can qualify, so they alone are read in full; of a query's other
        records only the greatest order is needed, to tell whether one of them is later.  A query's latest
        record is never in a fetch whose window ended before that of another of its records, so older
        fetches are not read again.

        ``settings`` plays no part: landed records are filtered once the latest are known."""
        lo, hi = require_window(window_start, window_end)
        landed = self.landed(landed_by)
        start = F.col("query_start_time_ms")
        in_window = (start >= F.lit(lo)) & (start < F.lit(hi))
        keyed = landed.where(in_window & F.col("query_id").isNotNull())
        since, size = keyed.agg(F.min("window_end_ms"),
                                F.sum(F.octet_length("query_id") + 16)).collect()[0]
        recent = self.landed(landed_by, since).where(F.col("query_id").isNotNull())
        latest = latest_records(recent.where(in_window), [*LANDED_FEED_COLUMNS, "window_end_ms"])
        others = recent.where(~F.coalesce(in_window, F.lit(False)))
        if (size or 0) <= BROADCAST_MAX_BYTES:
            others = others.join(F.broadcast(keyed.select("query_id").distinct()), "query_id", "left_semi")
        others = others.groupBy("query_id").agg(F.max(record_order(others)).alias("other_order"))
        latest = (latest.withColumn("own_order", record_order(latest)).join(others, "query_id", "left")
                  .where(F.col("other_order").isNull() | (F.col("own_order") > F.col("other_order")))
                  .select(*LANDED_FEED_COLUMNS))
        nulls = landed.where(F.col("query_id").isNull() & in_window).select(*LANDED_FEED_COLUMNS)
        return latest.unionByName(nulls)


def apply_record_options(records: DataFrame, settings: LoaderSettings) -> DataFrame:
    """User / warehouse / caller filters and the metrics toggle of a run setting."""
    if settings.current_user_id is not None:
        records = filter_current_user(records, settings.current_user_id)
    else:
        records = filter_users(records, settings.user_ids)
    records = filter_warehouses(records, settings.warehouse_ids)
    if not settings.include_metrics:
        records = drop_metrics(records)
    return records


class QueryHistoryLoader:
    """Loads landed history records into one history table under one run setting."""

    def __init__(self, spark: SparkSession, settings: LoaderSettings, landing: Landing,
                 extra_columns: list[tuple[str, str]] | None = None,
                 filter_current_user: bool | None = None, schema_location: str | None = None,
                 audited: bool = False):
        self.spark = spark
        self.settings = settings.validate()
        if filter_current_user:
            require_current_user(settings.current_user_id)
        self.landing = landing
        self.extra_columns = extra_columns or []
        self.table = HistoryTable(spark, settings.catalog, settings.schema_name,
                                  settings.table_name, schema_location)
        self.audit = LoadAudit(self.table) if audited else None
        self._reset_done = False

    @property
    def clock(self) -> datetime:
        return as_utc(self.settings.as_of) if self.settings.as_of else datetime.now(timezone.utc)

    def prepare(self) -> None:
        """Create the table if absent (reset it once per run when asked) and finish any
        publish left by an interrupted run."""
        if self.settings.reset == "yes" and not self._reset_done:
            self.table.reset()
            self._reset_done = True
        else:
            self.table.create_if_absent()
        self.table.finish_pending()

    def window(self) -> tuple[datetime, datetime]:
        s = self.settings
        if not s.incremental_load:
            return as_utc(s.start_time), as_utc(s.end_time)
        row = self.table.cursor(self.clock, s.backfill_period).select(
            F.unix_micros("window_start"), F.unix_micros("window_end")).collect()[0]
        return utc_of_micros(row[0]), utc_of_micros(row[1])

    def shaped_batch(self, window_start, window_end) -> DataFrame:
        records = self.landing.batch(window_start, window_end, self.clock, self.settings)
        records = apply_record_options(records, self.settings)
        return add_columns(project_history(records), self.extra_columns)

    def run_once(self) -> MergeReport:
        self.prepare()
        lo, hi = self.window()
        batch = self.shaped_batch(lo, hi).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return self.table.upsert(batch, lo)
        finally:
            batch.unpersist()

    def run(self, **stream_options) -> MergeReport | StreamingQuery:
        """A triggered run does one cycle, then compacts; an audited one records each day's rows and
        files before, between and after.  A continuous one starts the streaming load
        and returns its query, which runs until stopped; ``stream_options`` are those of
        :func:`querylake.streaming.continuous.continuous_ingest`."""
        if self.settings.pipeline_mode == "continuous":
            from querylake.streaming.continuous import continuous_ingest

            if not (self.landing.records_path and self.landing.fetches_path):
                raise ValueError("a continuous run needs the paths of the landed records and fetches")
            return continuous_ingest(self.spark, self.settings, self.landing.records_path,
                                     self.landing.fetches_path, extra_columns=self.extra_columns,
                                     schema_location=self.table.schema_location, **stream_options)
        if self.audit:
            self.prepare()
            self.audit.start_load()
            self.audit.record("before")
        report = self.run_once()
        if self.audit:
            self.audit.record("merged")
        self.table.compact()
        if self.audit:
            self.audit.record("compacted")
        return report

