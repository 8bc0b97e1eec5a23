"""Named jobs over a landing folder.

A landing folder holds ``history_feed.parquet`` (records landed as Parquet),
``history_json.parquet`` (JSON-line landings), ``fetches.parquet`` (the manifest),
``query_history.parquet`` (a history table as an earlier loader left it),
``run_configs.parquet`` and ``extra_columns.parquet`` (loader settings).  Each job takes
``(spark, landing_dir)`` and returns a DataFrame.  Jobs that write work on their own copy of
the stored table, in a schema of their own under the work folder, so runs never collide.

Keyword defaults reproduce the October 2026 scenario the landing describes: run clocks,
windows and setting ids are those of its settings table.
"""

from __future__ import annotations

import secrets
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from querylake.functions.timefns import (
    epoch_ms_to_timestamp, lookback_bound, timestamp_to_epoch_ms, ts_literal, utc_date_of_ms,
)
from querylake.operators import landing_checks as checks
from querylake.operators import merge as M
from querylake.operators import reports as R
from querylake.operators import statement_reports as S
from querylake.operators.cursor import latest_start as latest_start_of
from querylake.operators.cursor import oldest_in_flight as oldest_in_flight_of
from querylake.operators.cursor import resume_cursor as resume_cursor_of
from querylake.operators.filters import (
    drop_metrics, filter_current_user as keep_current_user, filter_in_flight as in_flight_rows,
    filter_time_range as keep_time_range, filter_users as keep_users,
    filter_warehouses as keep_warehouses, require_current_user, require_window,
)
from querylake.operators.latest import content_hash, current_state, latest_records
from querylake.operators.shaping import add_columns, project_history, read_column_expressions
from querylake.plans.loader import Landing, QueryHistoryLoader
from querylake.plans.settings import LoaderSettings, read_run_config, validate_run_configs
from querylake.plans.settings import fetch_requests as requests_of
from querylake.schema import LANDED_FEED_COLUMNS, PARTITION_COLUMN
from querylake.session import new_run_id, work_root
from querylake.sinks.daily_summary import DailySummary
from querylake.sinks.history_table import HistoryTable, utc_day
from querylake.sinks.state_history import StateHistory
from querylake.sources import json_records as J
from querylake.sources.landed import read_feed, read_fetches, with_fetch_info
from querylake.streaming import alerts

# Clock of the scenario's default run setting, and the last landing cut-off it reports on.
RUN_CLOCK = "2026-10-21 12:00:00"
ALL_LANDED = "2026-10-31 00:00:00"


# ---- inputs ------------------------------------------------------------------------------

def _p(landing_dir: str, name: str) -> str:
    return f"{landing_dir.rstrip('/')}/{name}.parquet"


def feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_feed(spark, _p(landing_dir, "history_feed"))


def fetches(spark: SparkSession, landing_dir: str) -> DataFrame:
    return read_fetches(spark, _p(landing_dir, "fetches"))


def landing(spark: SparkSession, landing_dir: str) -> Landing:
    return Landing(feed(spark, landing_dir), fetches(spark, landing_dir))


def stored_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows of the history table an earlier loader left."""
    return spark.read.parquet(_p(landing_dir, "query_history"))


def json_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.read.parquet(_p(landing_dir, "history_json"))


def setting(spark: SparkSession, landing_dir: str, config_id: int) -> LoaderSettings:
    return read_run_config(spark, _p(landing_dir, "run_configs"), config_id)


def column_expressions(spark: SparkSession, landing_dir: str, config_id: int):
    return read_column_expressions(spark.read.parquet(_p(landing_dir, "extra_columns")), config_id)


def isolated(spark: SparkSession, settings: LoaderSettings) -> tuple[LoaderSettings, str]:
    """The setting retargeted at a schema of this run's own in the session catalog, and that
    schema's location."""
    schema = f"{settings.schema_name}_{new_run_id()}"
    settings = replace(settings.with_schema(schema), catalog="spark_catalog")
    return settings, f"{work_root(spark)}/warehouse/{schema}.db"


def private_table(spark: SparkSession, settings: LoaderSettings, landing_dir: str | None,
                  adopt: bool = True) -> tuple[LoaderSettings, HistoryTable]:
    """A private copy of the stored table (or an empty table) for one run."""
    settings, location = isolated(spark, settings)
    table = HistoryTable(spark, settings.catalog, settings.schema_name, settings.table_name,
                         location)
    if adopt:
        table.adopt(stored_rows(spark, landing_dir))
    else:
        table.create_if_absent()
    return settings, table


def _loader(spark, landing_dir, settings, table, extra=None, audited=False) -> QueryHistoryLoader:
    return QueryHistoryLoader(spark, settings, landing(spark, landing_dir), extra,
                              schema_location=table.schema_location, audited=audited)


def _run(spark, landing_dir, config_id, adopt=True, extra_config=None, overrides=None):
    s = setting(spark, landing_dir, config_id)
    if overrides:
        s = replace(s, **overrides)
    s.validate()
    if s.current_user_id is not None:
        require_current_user(s.current_user_id)
    s, table = private_table(spark, s, landing_dir, adopt)
    extra = column_expressions(spark, landing_dir, extra_config) if extra_config else None
    loader = _loader(spark, landing_dir, s, table, extra)
    report = loader.run()
    return loader, report


# ---- loads -------------------------------------------------------------------------------

def triggered_ingest(spark: SparkSession, landing_dir: str, config_id: int = 1) -> DataFrame:
    """One incremental load of the stored table under a run setting; the table afterwards."""
    loader, _ = _run(spark, landing_dir, config_id)
    return loader.table.read()


def initial_backfill(spark: SparkSession, landing_dir: str, config_id: int = 1) -> DataFrame:
    """First load into an empty table: from midnight minus the backfill period to the clock."""
    loader, _ = _run(spark, landing_dir, config_id, adopt=False)
    return loader.table.read()


def explicit_window_reload(spark: SparkSession, landing_dir: str, config_id: int = 5) -> DataFrame:
    """Reload a caller-given window without the cursor, repairing stored rows."""
    s = setting(spark, landing_dir, config_id)
    require_window(s.start_time, s.end_time)
    loader, _ = _run(spark, landing_dir, config_id)
    return loader.table.read()


def reset_and_reload(spark: SparkSession, landing_dir: str, config_id: int = 4) -> DataFrame:
    """Replace the table with an empty one, then backfill it."""
    loader, _ = _run(spark, landing_dir, config_id)
    return loader.table.read()


def current_user_ingest(spark: SparkSession, landing_dir: str, config_id: int = 8) -> DataFrame:
    """Incremental load of the caller's own queries; the cursor still reads the whole table.  A
    setting without a caller is refused."""
    require_current_user(setting(spark, landing_dir, config_id).current_user_id)
    loader, _ = _run(spark, landing_dir, config_id)
    return loader.table.read()


def filtered_incremental_ingest(spark: SparkSession, landing_dir: str,
                                config_id: int = 7) -> DataFrame:
    """Incremental load of chosen warehouses without metrics."""
    loader, _ = _run(spark, landing_dir, config_id)
    return loader.table.read()


def merge_change_summary(spark: SparkSession, landing_dir: str, config_id: int = 1) -> DataFrame:
    """What one incremental load did: fetched, updated, inserted, unchanged, total."""
    _, r = _run(spark, landing_dir, config_id)
    return spark.createDataFrame(
        [(r.window_start, r.fetched, r.updated, r.inserted, r.unchanged, r.total)],
        "cursor timestamp, fetched bigint, updated bigint, inserted bigint, unchanged bigint, "
        "total bigint")


def touched_days(spark: SparkSession, landing_dir: str, config_id: int = 1) -> DataFrame:
    """Days one load rewrites that hold batch rows, with row counts before and after."""
    _, r = _run(spark, landing_dir, config_id)
    return spark.createDataFrame(r.day_counts or [],
                                 "query_start_date date, rows_before bigint, rows_after bigint")


def multi_poll_replay(spark: SparkSession, landing_dir: str,
                      clocks=("2026-10-15 12:00:00", "2026-10-17 12:00:00",
                              "2026-10-25 12:00:00"),
                      backfill_period: str = "7 days") -> DataFrame:
    """Successive incremental loads from an empty table; counts after each poll."""
    base = LoaderSettings("spark_catalog", "observe", "query_history",
                          backfill_period=backfill_period)
    s, table = private_table(spark, base, None, adopt=False)
    out = []
    for i, clock in enumerate(clocks, start=1):
        loader = _loader(spark, landing_dir, replace(s, as_of=clock), table)
        r = loader.run()
        status = {row["status"]: row["count"] for row in
                  table.read().groupBy("status").count().collect()}
        out.append((i, r.window_start, r.fetched, r.updated, r.inserted, r.total,
                    *[status.get(k, 0) for k in ("CANCELED", "FAILED", "FINISHED", "QUEUED",
                                                 "RUNNING")]))
    return spark.createDataFrame(
        out, "poll int, cursor timestamp, fetched bigint, updated bigint, inserted bigint, "
             "total bigint, canceled bigint, failed bigint, finished bigint, queued bigint, "
             "running bigint")


def command_line_run(spark: SparkSession, landing_dir: str, clock: str = RUN_CLOCK) -> DataFrame:
    """The command-line entry run as ``main observe query_history triggered '7 days' no``
    against a private copy of the stored table."""
    from querylake.plans.cli import main

    s, location = isolated(spark, LoaderSettings("main", "observe", "query_history"))
    table = HistoryTable(spark, s.catalog, s.schema_name, s.table_name, location)
    table.adopt(stored_rows(spark, landing_dir))
    main([s.catalog, s.schema_name, s.table_name, "triggered", "7 days", "no"],
         spark=spark, landing_dir=landing_dir, clock=clock, schema_location=location)
    return table.read()


# ---- upsert pieces ----------------------------------------------------------------------

# End of a window that has a start only.
NO_END = "9999-12-31 00:00:00"


def _upsert_batch(spark, landing_dir, window_start, landed_by, extra=None) -> DataFrame:
    recs = landing(spark, landing_dir).batch(window_start, NO_END, landed_by=landed_by)
    return add_columns(project_history(recs), extra or [])


def _classified(spark, landing_dir, window_start, landed_by) -> DataFrame:
    stored = stored_rows(spark, landing_dir)
    batch = _upsert_batch(spark, landing_dir, window_start, landed_by)
    scope = M.merge_scope(stored, utc_day(window_start))
    return M.classify(scope, batch, dict(stored.dtypes))


def batch_id(batch: DataFrame, window_start: str) -> str:
    """The same for every batch of the same window and rows, so that a replayed one is recognised."""
    rows, total = batch.agg(F.count(F.lit(1)), F.sum(content_hash(batch, batch.columns).cast("decimal(20, 0)"))).collect()[0]
    return f"upsert-{window_start}-{rows}-{total or 0}".replace(" ", "T").replace(":", "")


def _upsert_once(table: HistoryTable, batch: DataFrame, window_start: str) -> None:
    """Upsert a batch under its :func:`batch_id`; its latest records are found once for both."""
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        table.upsert(batch, window_start, publish_id=batch_id(batch, window_start))
    finally:
        batch.unpersist()


def upsert(spark: SparkSession, landing_dir: str, window_start: str = "2026-10-18 10:00:00",
           landed_by: str = RUN_CLOCK) -> DataFrame:
    """Upsert the latest records landed by ``landed_by`` that started at or after
    ``window_start`` into a copy of the stored table; the table afterwards."""
    s, table = private_table(spark, LoaderSettings("spark_catalog", "observe", "query_history"),
                             landing_dir)
    batch = _upsert_batch(spark, landing_dir, window_start, landed_by)
    _upsert_once(table, batch, window_start)
    return table.read()


def merge_scope(spark: SparkSession, landing_dir: str,
                window_start: str = "2026-10-18 10:00:00") -> DataFrame:
    """Stored rows a batch may match: those on or after the window start's UTC day."""
    return M.merge_scope(stored_rows(spark, landing_dir), utc_day(window_start))


def merge_keep_unmatched(spark: SparkSession, landing_dir: str,
                         window_start: str = "2026-10-18 10:00:00",
                         landed_by: str = RUN_CLOCK) -> DataFrame:
    """Stored rows the upsert leaves as they are (out-of-scope rows included)."""
    stored = stored_rows(spark, landing_dir)
    out_of_scope = stored.where(~F.coalesce(M.scope_condition(utc_day(window_start)), F.lit(False)))
    kept = M.kept_rows(_classified(spark, landing_dir, window_start, landed_by))
    return out_of_scope.unionByName(kept.select(*stored.columns))


def merge_update_matched(spark: SparkSession, landing_dir: str,
                         window_start: str = "2026-10-18 10:00:00",
                         landed_by: str = RUN_CLOCK) -> DataFrame:
    """Stored rows the upsert overwrites, in their new state."""
    return M.updated_rows(_classified(spark, landing_dir, window_start, landed_by))


def merge_insert_unmatched(spark: SparkSession, landing_dir: str,
                           window_start: str = "2026-10-18 10:00:00",
                           landed_by: str = RUN_CLOCK) -> DataFrame:
    """Batch rows with no stored match in scope, inserted as new rows."""
    return M.inserted_rows(_classified(spark, landing_dir, window_start, landed_by))


def schema_evolution(spark: SparkSession, landing_dir: str,
                     window_start: str = "2026-10-18 10:00:00", landed_by: str = RUN_CLOCK,
                     extra_config: int = 3) -> DataFrame:
    """Upsert a batch carrying caller-defined columns; the table adopts them."""
    s, table = private_table(spark, LoaderSettings("spark_catalog", "observe", "query_history"),
                             landing_dir)
    extra = column_expressions(spark, landing_dir, extra_config)
    batch = _upsert_batch(spark, landing_dir, window_start, landed_by, extra)
    _upsert_once(table, batch, window_start)
    return table.read()


# Struct column of a statement's input and output, and the same once it also has what was spilled.
READ_BYTES = "named_struct('read_bytes', try_cast(metrics['read_bytes'] AS BIGINT))"
READ_AND_SPILLED_BYTES = ("named_struct('read_bytes', try_cast(metrics['read_bytes'] AS BIGINT), "
                          "'spilled_bytes', try_cast(metrics['spill_to_disk_bytes'] AS BIGINT))")


def nested_schema_evolution(spark: SparkSession, landing_dir: str,
                            upserts=(("2026-10-14 00:00:00", RUN_CLOCK, READ_BYTES),
                                     ("2026-10-18 10:00:00", ALL_LANDED, READ_AND_SPILLED_BYTES))) -> DataFrame:
    """Upserts in turn whose struct column ``io`` gains a field; the table adopts it."""
    _, table = private_table(spark, LoaderSettings("spark_catalog", "observe", "query_history"), landing_dir)
    for window_start, landed_by, io in upserts:
        batch = _upsert_batch(spark, landing_dir, window_start, landed_by, [("io", io)])
        table.upsert(batch, window_start)
    return table.read()


def history_purge(spark: SparkSession, landing_dir: str, started_before: str = "2026-10-07 00:00:00",
                  config_id: int = 6) -> DataFrame:
    """Delete queries past the retention period, and all of the users that a run setting lists, from a
    copy of the stored table; the table afterwards."""
    _, table = private_table(spark, LoaderSettings("spark_catalog", "observe", "query_history"), landing_dir)
    table.purge(started_before, setting(spark, landing_dir, config_id).user_ids)
    return table.read()


def table_history_snapshot(spark: SparkSession, landing_dir: str, config_ids=(1, 2)) -> DataFrame:
    """Audited loads in turn; each day's rows, files and bytes before a load, after its upsert and after
    its compaction."""
    runs = [setting(spark, landing_dir, c) for c in config_ids]
    target, table = private_table(spark, runs[0], landing_dir)
    for run in runs:
        run = replace(run, catalog=target.catalog, schema_name=target.schema_name, table_name=target.table_name)
        loader = _loader(spark, landing_dir, run, table, audited=True)
        loader.run()
    return loader.audit.read()


def table_repair(spark: SparkSession, landing_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    """Repair a copy of the stored table: one row per query, and old unfinished ones get the final
    state landed by ``as_of``; the table afterwards."""
    _, table = private_table(spark, LoaderSettings("spark_catalog", "observe", "query_history"),
                             landing_dir)
    table.repair(project_history(batch_latest_state(spark, landing_dir, as_of)))
    return table.read()


def usage_rollup_refresh(spark: SparkSession, landing_dir: str, config_id: int = 1,
                         clocks=(RUN_CLOCK, "2026-10-27 12:00:00")) -> DataFrame:
    """Loads in turn that keep a daily summary of the table current and resume from it; the summary."""
    s, table = private_table(spark, setting(spark, landing_dir, config_id), landing_dir)
    summary = DailySummary(table)
    summary.create_if_absent()
    for clock in clocks:
        _loader(spark, landing_dir, replace(s, as_of=clock), table).run()
    return summary.read()


def query_state_history(spark: SparkSession, landing_dir: str, clock: str = RUN_CLOCK) -> DataFrame:
    """Every state that queries were seen in: the fetches landed by ``clock`` are stored first, then those that landed since."""
    _, table = private_table(spark, LoaderSettings("spark_catalog", "observe", "query_history"), landing_dir, adopt=False)
    states = StateHistory(table)
    states.create_if_absent()
    landed = F.col("landed_at") <= ts_literal(clock)
    for new in (landed, ~landed):
        states.add(feed(spark, landing_dir), fetches(spark, landing_dir).where(new))
    return states.read()


def masked_history_copy(spark: SparkSession, landing_dir: str, secret: bytes | None = None) -> DataFrame:
    """A table of its own with the history, but no user names or literal values.  Without a ``secret``, users have keys
    that no other copy shares."""
    target, table = private_table(spark, LoaderSettings("spark_catalog", "observe", "query_history"), landing_dir, adopt=False)
    name = f"{target.catalog}.{target.schema_name}.{target.table_name}_masked"
    S.masked_history(stored_rows(spark, landing_dir), secret or secrets.token_bytes(32)).write.mode("overwrite").saveAsTable(name)
    return spark.table(name)


def late_update_refresh(spark: SparkSession, landing_dir: str, config_id: int = 1) -> DataFrame:
    """Stored QUEUED/RUNNING rows and the status the load gives them (unchanged when no
    batch row replaces them)."""
    s = setting(spark, landing_dir, config_id)
    s, table = private_table(spark, s, landing_dir)
    loader = _loader(spark, landing_dir, s, table)
    loader.prepare()
    lo, hi = loader.window()
    batch = loader.shaped_batch(lo, hi).where(F.col("query_id").isNotNull()).select(
        "query_id", F.col("status").alias("_new_status"), F.lit(True).alias("_hit"))
    stored = table.read().where(F.col("status").isin("QUEUED", "RUNNING"))
    j = stored.join(batch, "query_id", "left")
    matched = F.col("_hit").isNotNull() & (F.col(PARTITION_COLUMN) >= F.lit(utc_day(lo)))
    return j.select("query_id", "query_start_time", F.col("status").alias("status_before"),
                    F.when(matched, F.col("_new_status")).otherwise(F.col("status"))
                    .alias("status_after"))


# ---- streaming alerts -------------------------------------------------------------------

def _streamed_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    # By a pattern, since Spark can't stream the plain path of a single file.
    return alerts.read_landing(spark, _p(landing_dir, "history_feed") + "*")


def streaming_failure_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the landed records; ended and failed queries of each warehouse and hour."""
    folder = f"{work_root(spark)}/alerts/failures-{new_run_id()}"
    records = _streamed_feed(spark, landing_dir)
    alerts.start_failure_counts(records, folder).awaitTermination()
    return alerts.failure_counts(spark, folder)


def streaming_runaway_queries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the landed records; queries still unfinished an hour after they started."""
    folder = f"{work_root(spark)}/alerts/runaways-{new_run_id()}"
    records = _streamed_feed(spark, landing_dir)
    alerts.start_runaway_alerts(records, _p(landing_dir, "fetches"), folder).awaitTermination()
    return alerts.runaway_alerts(spark, folder)


# ---- table operations -------------------------------------------------------------------

def table_create(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Create the history table if absent; an existing table keeps its data."""
    s, table = private_table(spark, LoaderSettings("spark_catalog", "observe", "query_history"),
                             landing_dir)
    table.create_if_absent()
    return table.read()


def table_reset(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Replace the history table with an empty one in the base schema."""
    s, table = private_table(spark, LoaderSettings("spark_catalog", "observe", "query_history"),
                             landing_dir)
    table.reset()
    return table.read()


def table_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The history table read by name, without its partition column."""
    s, table = private_table(spark, LoaderSettings("spark_catalog", "observe", "query_history"),
                             landing_dir)
    return table.scan()


def compact_cluster(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rewrite fragmented days into start-time-clustered files; the table afterwards."""
    s, table = private_table(spark, LoaderSettings("spark_catalog", "observe", "query_history"),
                             landing_dir)
    table.compact()
    return table.read()


# ---- reads, filters, shaping ------------------------------------------------------------

def history_scan(spark: SparkSession, landing_dir: str, lo: str = "2026-10-14 00:00:00",
                 hi: str = RUN_CLOCK) -> DataFrame:
    """Landed records that started in ``[lo, hi)``, with the fixed feed schema."""
    return keep_time_range(feed(spark, landing_dir), lo, hi)


def filter_time_range(spark: SparkSession, landing_dir: str, lo: str = "2026-10-10 00:00:00",
                      hi: str = "2026-10-12 00:00:00") -> DataFrame:
    require_window(lo, hi)
    return keep_time_range(feed(spark, landing_dir), lo, hi)


def filter_users(spark: SparkSession, landing_dir: str, config_id: int = 6) -> DataFrame:
    return keep_users(feed(spark, landing_dir), setting(spark, landing_dir, config_id).user_ids)


def filter_warehouses(spark: SparkSession, landing_dir: str, config_id: int = 7) -> DataFrame:
    return keep_warehouses(feed(spark, landing_dir),
                           setting(spark, landing_dir, config_id).warehouse_ids)


def filter_current_user(spark: SparkSession, landing_dir: str, config_id: int = 8) -> DataFrame:
    me = require_current_user(setting(spark, landing_dir, config_id).current_user_id)
    return keep_current_user(feed(spark, landing_dir), me)


def metrics_toggle(spark: SparkSession, landing_dir: str) -> DataFrame:
    return drop_metrics(feed(spark, landing_dir))


def project_history_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    return project_history(feed(spark, landing_dir))


def epoch_ms_to_timestamp_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    f = feed(spark, landing_dir)
    return f.select("query_id", "fetch_id",
                    epoch_ms_to_timestamp(F.col("query_start_time_ms")).alias("query_start_time"),
                    epoch_ms_to_timestamp(F.col("execution_end_time_ms")).alias("execution_end_time"),
                    epoch_ms_to_timestamp(F.col("query_end_time_ms")).alias("query_end_time"))


def additional_columns(spark: SparkSession, landing_dir: str, extra_config: int = 2) -> DataFrame:
    """Shaped records with the caller-defined columns of one setting applied in order."""
    return add_columns(project_history(feed(spark, landing_dir)),
                       column_expressions(spark, landing_dir, extra_config))


def batch_latest_state(spark: SparkSession, landing_dir: str,
                       landed_by: str = ALL_LANDED) -> DataFrame:
    """Each query's latest record landed by ``landed_by``."""
    landed = with_fetch_info(feed(spark, landing_dir), fetches(spark, landing_dir), landed_by)
    return latest_records(landed).select(*LANDED_FEED_COLUMNS)


def status_counts(spark: SparkSession, landing_dir: str, landed_by: str = ALL_LANDED) -> DataFrame:
    """How many queries end in each state once every landed record is loaded."""
    return (batch_latest_state(spark, landing_dir, landed_by)
            .groupBy("status").agg(F.count(F.lit(1)).alias("queries")))


# ---- JSON landings ----------------------------------------------------------------------

def typed_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    return J.typed_records(json_lines(spark, landing_dir))


def string_map_coercion(spark: SparkSession, landing_dir: str) -> DataFrame:
    return J.map_columns(json_lines(spark, landing_dir))


def unknown_field_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return J.unknown_field_counts(json_lines(spark, landing_dir))


def json_landing_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Parse JSON landings, quarantine bad lines, keep each query's latest record and upsert
    them into a copy of the stored table."""
    from querylake.operators.latest import latest_by, record_order

    s, table = private_table(spark, LoaderSettings("spark_catalog", "observe", "query_history"),
                             landing_dir)
    records, quarantine = J.split_landing(json_lines(spark, landing_dir))
    quarantine.write.mode("overwrite").saveAsTable(
        f"{table.catalog}.{table.schema}.{table.table}_quarantine")
    landed = with_fetch_info(records, fetches(spark, landing_dir), how="left")
    latest = latest_by(landed, record_order(landed, [F.col("line_no")]), LANDED_FEED_COLUMNS)
    nulls = landed.where(F.col("query_id").isNull()).select(*LANDED_FEED_COLUMNS)
    batch = project_history(latest.unionByName(nulls)).persist()
    try:
        table.upsert(batch)
    finally:
        batch.unpersist()
    return table.read()


def landed_feed_validation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed record and rule it fails; failures also go to a quarantine table.
    Records that fail no rule flow on unchanged (``landing_checks.passing_rows``) without
    being copied."""
    validated = checks.validate_landed(feed(spark, landing_dir), fetches(spark, landing_dir))
    name = f"landing_quarantine_{new_run_id()}"
    checks.failing_rows(validated).write.mode("overwrite").option(
        "path", f"{work_root(spark)}/quarantine/{name}").saveAsTable(name)
    return spark.table(name)


# ---- cursor pieces, conversions, settings -----------------------------------------------

def oldest_in_flight(spark: SparkSession, landing_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    return oldest_in_flight_of(stored_rows(spark, landing_dir), as_of)


def latest_start(spark: SparkSession, landing_dir: str) -> DataFrame:
    return latest_start_of(stored_rows(spark, landing_dir))


def resume_cursor(spark: SparkSession, landing_dir: str, as_of: str = RUN_CLOCK,
                  backfill_period: str = "7 days") -> DataFrame:
    return resume_cursor_of(stored_rows(spark, landing_dir), as_of, backfill_period)


def filter_in_flight(spark: SparkSession, landing_dir: str, as_of: str = RUN_CLOCK) -> DataFrame:
    return in_flight_rows(stored_rows(spark, landing_dir), as_of)


def lookback_bound_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    c = spark.read.parquet(_p(landing_dir, "run_configs"))
    return c.select("config_id",
                    lookback_bound(F.col("as_of"), F.col("backfill_period")).alias("backfill_start"))


def timestamp_to_epoch_ms_job(spark: SparkSession, landing_dir: str) -> DataFrame:
    c = spark.read.parquet(_p(landing_dir, "run_configs"))
    return c.select("config_id",
                    timestamp_to_epoch_ms(F.col("start_time")).alias("start_time_ms"),
                    timestamp_to_epoch_ms(F.col("end_time")).alias("end_time_ms"),
                    timestamp_to_epoch_ms(F.col("as_of")).alias("as_of_ms"))


def day_floor(spark: SparkSession, landing_dir: str) -> DataFrame:
    return fetches(spark, landing_dir).select(
        "fetch_id", utc_date_of_ms(F.col("window_start_ms")).alias("floor_date"))


def run_config_validation(spark: SparkSession, landing_dir: str) -> DataFrame:
    return validate_run_configs(spark.read.parquet(_p(landing_dir, "run_configs")))


def fetch_requests(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The request that each valid run setting sends to the list service."""
    return requests_of(spark.read.parquet(_p(landing_dir, "run_configs")), stored_rows(spark, landing_dir))


# ---- reports ------------------------------------------------------------------------------

def daily_warehouse_usage(spark, landing_dir):
    return R.daily_warehouse_usage(stored_rows(spark, landing_dir))


def user_activity_summary(spark, landing_dir):
    return R.user_activity_summary(stored_rows(spark, landing_dir))


def slowest_queries_top_k(spark, landing_dir, k: int = 10):
    return R.slowest_queries_top_k(stored_rows(spark, landing_dir), k)


def duration_percentiles(spark, landing_dir):
    return R.duration_percentiles(stored_rows(spark, landing_dir))


def daily_duration_percentiles(spark, landing_dir):
    return R.daily_duration_percentiles(stored_rows(spark, landing_dir))


def distinct_users_approx(spark, landing_dir):
    return R.distinct_users_approx(stored_rows(spark, landing_dir))


def error_message_groups(spark, landing_dir):
    return R.error_message_groups(stored_rows(spark, landing_dir))


def query_fingerprints(spark, landing_dir):
    return R.query_fingerprints(stored_rows(spark, landing_dir))


def warehouse_concurrency_peak(spark, landing_dir):
    return R.warehouse_concurrency_peak(stored_rows(spark, landing_dir))


def current_state_view(spark, landing_dir):
    return current_state(stored_rows(spark, landing_dir))


def warehouse_io_daily(spark, landing_dir):
    return R.warehouse_io_daily(stored_rows(spark, landing_dir))


def in_flight_age(spark, landing_dir, as_of: str = RUN_CLOCK):
    return R.in_flight_age(stored_rows(spark, landing_dir), as_of)


def executed_as_other_user(spark, landing_dir):
    return R.executed_as_other_user(stored_rows(spark, landing_dir))


def metrics_long_form(spark, landing_dir):
    return R.metrics_long_form(stored_rows(spark, landing_dir))


def channel_usage(spark, landing_dir):
    return R.channel_usage(stored_rows(spark, landing_dir))


def statement_type_mix(spark, landing_dir):
    return R.statement_type_mix(stored_rows(spark, landing_dir))


def duplicate_key_rows(spark, landing_dir):
    return R.duplicate_key_rows(stored_rows(spark, landing_dir))


def partition_row_counts(spark, landing_dir):
    return R.partition_row_counts(stored_rows(spark, landing_dir))


def stale_in_flight_rows(spark, landing_dir, as_of: str = RUN_CLOCK):
    latest = batch_latest_state(spark, landing_dir, as_of)
    return R.stale_in_flight_rows(stored_rows(spark, landing_dir), latest, as_of)


def load_reconciliation(spark: SparkSession, landing_dir: str, config_id: int = 1,
                        as_of: str = RUN_CLOCK) -> DataFrame:
    """After one incremental load: landed queries that the table lacks or holds in another
    state, such as those that became visible after the cursor had passed their start."""
    loader, _ = _run(spark, landing_dir, config_id)
    return R.load_reconciliation(loader.table.read(), batch_latest_state(spark, landing_dir, as_of))


def weekly_slowdowns(spark, landing_dir):
    return R.weekly_slowdowns(stored_rows(spark, landing_dir))


def warehouse_cost_shares(spark, landing_dir):
    return R.warehouse_cost_shares(stored_rows(spark, landing_dir))


def warehouse_autostop_savings(spark, landing_dir):
    return R.autostop_savings(stored_rows(spark, landing_dir))


def table_usage(spark, landing_dir):
    return S.table_usage(stored_rows(spark, landing_dir))


def table_lineage(spark, landing_dir):
    return S.table_lineage(stored_rows(spark, landing_dir))


def recurring_query_outages(spark, landing_dir):
    return S.recurring_query_outages(stored_rows(spark, landing_dir))


def fetch_gap_report(spark, landing_dir):
    return checks.fetch_gaps(fetches(spark, landing_dir))


def late_first_seen(spark, landing_dir):
    return checks.late_first_seen(feed(spark, landing_dir), fetches(spark, landing_dir))


def state_regressions(spark, landing_dir):
    return checks.state_regressions(feed(spark, landing_dir), fetches(spark, landing_dir))

