"""DuckDB SQL that states what some queries return, used to test the Spark jobs.

Each file in ``sql/`` is named for what it computes and runs over the landing tables
registered as DuckDB views under their own names.  Jobs map to the files below."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Job name -> SQL file (without .sql) computing the same result.
ORACLE_FILES = {
    "daily_warehouse_usage": "daily_warehouse_usage",
    "user_activity_summary": "user_activity_summary",
    "slowest_queries_top_k": "slowest_queries_top_k",
    "error_message_groups": "error_message_groups",
    "executed_as_other_user": "executed_as_other_user",
    "metrics_long_form": "metrics_long_form",
    "channel_usage": "channel_usage",
    "statement_type_mix": "statement_type_mix",
    "duplicate_key_rows": "duplicate_key_rows",
    "partition_row_counts": "partition_row_counts",
    "filter_in_flight": "filter_in_flight",
    "latest_start": "latest_start",
    "oldest_in_flight": "oldest_in_flight",
    "resume_cursor": "resume_cursor",
    "day_floor": "day_floor",
    "timestamp_to_epoch_ms": "timestamp_to_epoch_ms",
    "merge_scope": "merge_scope",
    "history_scan": "history_scan",
    "filter_time_range": "filter_time_range",
    "project_history": "project_history",
    "batch_latest_state": "latest_landed_record",
    "status_counts": "status_counts",
    "fetch_gap_report": "fetch_coverage_gaps",
    "in_flight_age": "in_flight_age",
    "run_config_validation": "run_config_validation",
    "fetch_requests": "fetch_requests",
    "landed_feed_validation": "landed_record_rule_failures",
    "late_first_seen": "late_visible_queries",
    "state_regressions": "final_state_regressions",
    "lookback_bound": "backfill_start",
    "stale_in_flight_rows": "stale_in_flight_rows",
    "filter_users": "listed_user_records",
    "filter_warehouses": "listed_warehouse_records",
    "filter_current_user": "caller_records",
    "metrics_toggle": "records_without_metrics",
    "epoch_ms_to_timestamp": "start_end_timestamps",
    "table_scan": "stored_rows_without_partition",
    "table_create": "stored_rows",
    "table_repair": "repaired_table",
    "history_purge": "purged_history",
    "streaming_failure_counts": "hourly_failures",
    "streaming_runaway_queries": "runaway_queries",
    "compact_cluster": "stored_rows",
    "warehouse_concurrency_peak": "warehouse_peak_concurrency",
    "warehouse_io_daily": "warehouse_io_daily",
    "warehouse_autostop_savings": "autostop_savings",
    "query_state_history": "query_state_spans",
    "triggered_ingest": "triggered_load_result",
    "command_line_run": "triggered_load_result",
    "continuous_ingest": "streaming_load_result",
    "continuous_ingest_restart": "streaming_load_result",
    "periodic_compaction": "streaming_load_result",
}

# Jobs whose result needs a landing layout built outside the library.
STREAMING_JOBS = ("continuous_ingest", "continuous_ingest_restart", "periodic_compaction")


def read_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _ts(text: str) -> str:
    return f"TIMESTAMPTZ '{text}+00'"


def _cursor(as_of: str, period: str) -> str:
    """The resume cursor over ``stored`` at ``as_of`` with a backfill period."""
    day = f"timezone('UTC', date_trunc('day', timezone('UTC', {_ts(as_of)})))"
    return (f"coalesce((SELECT min(query_start_time) FROM stored "
            f"WHERE status IN ('QUEUED', 'RUNNING') "
            f"AND query_start_time >= {day} - INTERVAL 3 DAY), "
            f"(SELECT max(query_start_time) FROM stored), {day} - INTERVAL '{period}')")


_EMPTY_STORED = "SELECT * FROM query_history WHERE false"
_ALL = "SELECT * FROM kept UNION ALL SELECT * FROM updated UNION ALL SELECT * FROM inserted"
_BATCH_ONLY = "SELECT * EXCLUDE (team) FROM inserted"


def load_result(as_of: str, window_start: str, window_end: str | None = None,
                stored: str = "SELECT * FROM query_history", batch_filter: str = "true",
                metrics: str = "metrics", output: str = _ALL) -> str:
    """Render the load statement for one run."""
    return read_sql("load_result").format(
        as_of=_ts(as_of), window_start=window_start, window_end=window_end or _ts(as_of),
        stored=stored, batch_filter=batch_filter, metrics=metrics, output=output)


def load_queries() -> dict[str, str]:
    """Statements of the loads and upsert parts, with the scenario's run settings."""
    upsert = dict(as_of="2026-10-21 12:00:00", window_start=_ts("2026-10-18 10:00:00"))
    return {
        "initial_backfill": load_result("2026-10-21 12:00:00",
                                        _cursor("2026-10-21 12:00:00", "7 days"),
                                        stored=_EMPTY_STORED, output=_BATCH_ONLY),
        "reset_and_reload": load_result("2026-10-26 00:00:00",
                                        _cursor("2026-10-26 00:00:00", "30 days"),
                                        stored=_EMPTY_STORED, output=_BATCH_ONLY),
        "explicit_window_reload": load_result("2026-10-27 09:00:00",
                                              _ts("2026-10-11 00:00:00"),
                                              _ts("2026-10-13 00:00:00")),
        "current_user_ingest": load_result("2026-10-24 18:00:00",
                                           _cursor("2026-10-24 18:00:00", "7 days"),
                                           batch_filter="user_id = 5999999999990001"),
        "filtered_incremental_ingest": load_result(
            "2026-10-22 06:00:00", _cursor("2026-10-22 06:00:00", "7 days"),
            batch_filter="warehouse_id IN ('f00dfeedc0ffee01', '3d1e35eda636541a')",
            metrics="CAST(NULL AS MAP(VARCHAR, VARCHAR))"),
        "upsert": load_result(**upsert),
        "merge_update_matched": load_result(**upsert, output="SELECT * FROM updated"),
        "merge_insert_unmatched": load_result(**upsert, output="SELECT * FROM inserted"),
        "merge_keep_unmatched": load_result(**upsert, output="SELECT * FROM kept"),
    }


_SUMMARY = """SELECT (SELECT c FROM cur) AS cursor, (SELECT count(*) FROM shaped) AS fetched,
       (SELECT count(*) FROM updated) AS updated, (SELECT count(*) FROM inserted) AS inserted,
       (SELECT count(*) FROM kept) AS unchanged,
       (SELECT count(*) FROM kept) + (SELECT count(*) FROM updated)
       + (SELECT count(*) FROM inserted) AS total"""

_TOUCHED = """, result AS (SELECT * FROM kept UNION ALL SELECT * FROM updated
                UNION ALL SELECT * FROM inserted),
days AS (SELECT DISTINCT query_start_date AS d FROM (
           SELECT query_start_date FROM updated UNION ALL SELECT query_start_date FROM inserted)
         WHERE query_start_date IS NOT NULL)
SELECT d AS query_start_date,
       (SELECT count(*) FROM stored WHERE query_start_date = d) AS rows_before,
       (SELECT count(*) FROM result WHERE query_start_date = d) AS rows_after
FROM days"""

_REFRESH = """SELECT s.query_id, s.query_start_time, s.status AS status_before,
       CASE WHEN b.query_id IS NOT NULL AND s.query_start_date >= win.floor_day
            THEN b.status ELSE s.status END AS status_after
FROM stored s CROSS JOIN win
LEFT JOIN (SELECT * FROM shaped WHERE query_id IS NOT NULL) b ON s.query_id = b.query_id
WHERE s.status IN ('QUEUED', 'RUNNING')"""


def _strip_output(sql: str, output: str) -> str:
    return sql[: sql.rindex(output)] if output else sql


def poll_replay(clocks=("2026-10-15 12:00:00", "2026-10-17 12:00:00", "2026-10-25 12:00:00"),
                period: str = "7 days") -> str:
    """Successive loads from an empty table: each poll's stored rows are the previous
    poll's result."""
    stored = _EMPTY_STORED
    parts = []
    for i, clock in enumerate(clocks, start=1):
        counts = (f"SELECT CAST({i} AS INTEGER) AS poll, (SELECT c FROM cur) AS cursor, "
                  "(SELECT count(*) FROM shaped) AS fetched, (SELECT count(*) FROM updated) AS updated, "
                  "(SELECT count(*) FROM inserted) AS inserted, "
                  "(SELECT count(*) FROM r) AS total, "
                  + ", ".join(f"(SELECT count(*) FROM r WHERE status = '{st}') AS {st.lower()}"
                              for st in ("CANCELED", "FAILED", "FINISHED", "QUEUED", "RUNNING")))
        with_result = (", r AS (SELECT * FROM kept UNION ALL SELECT * FROM updated "
                       "UNION ALL SELECT * FROM inserted)\n")
        parts.append(load_result(clock, _cursor(clock, period), stored=stored,
                                 output=with_result + counts))
        stored = load_result(clock, _cursor(clock, period), stored=stored)
    return "\nUNION ALL\n".join(f"SELECT * FROM ({p})" for p in parts)


def report_queries() -> dict[str, str]:
    """Statements of what the default triggered load did."""
    run = dict(as_of="2026-10-21 12:00:00",
               window_start=_cursor("2026-10-21 12:00:00", "7 days"))
    return {
        "merge_change_summary": load_result(**run, output=_SUMMARY),
        "touched_days": load_result(**run, output=_TOUCHED),
        "late_update_refresh": load_result(**run, output=_REFRESH),
        "multi_poll_replay": poll_replay(),
    }


def oracle_queries() -> dict[str, str]:
    out = {job: read_sql(f) for job, f in ORACLE_FILES.items()}
    out.update(load_queries())
    out.update(report_queries())
    return out
