"""Where an incremental load resumes.

The window starts at the oldest stored query still in flight that started within the
lookback (so its final state is fetched again), else at the latest stored start, else at
midnight minus the backfill period; it ends at the run's clock.  All three come from one
aggregate, so the table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylake.functions.timefns import MS_PER_DAY, lookback_bound, ts_literal, utc_midnight
from querylake.operators.filters import in_flight_horizon
from querylake.schema import IN_FLIGHT_STATUSES


def cursor_parts(table_rows: DataFrame, as_of, lookback_days: int = 3) -> DataFrame:
    """One row: oldest_in_flight and latest_start (NULL when absent)."""
    start = F.col("query_start_time")
    horizon = ts_literal(in_flight_horizon(as_of, lookback_days))
    in_flight = F.col("status").isin(*IN_FLIGHT_STATUSES) & (start >= horizon)
    return table_rows.agg(F.min(F.when(in_flight, start)).alias("oldest_in_flight"),
                          F.max(start).alias("latest_start"))


def resume_cursor(table_rows: DataFrame, as_of, backfill_period: str,
                  lookback_days: int = 3) -> DataFrame:
    """One row, even for an empty table: window_start and window_end."""
    return _window(cursor_parts(table_rows, as_of, lookback_days), as_of, backfill_period)


def resume_cursor_of_days(days: DataFrame, as_of, backfill_period: str,
                          lookback_days: int = 3) -> DataFrame:
    """The same from one row per day with its ``oldest_in_flight`` and ``latest_start``: a
    lookback begins at a midnight, so it takes whole days."""
    oldest, horizon = F.col("oldest_in_flight"), ts_literal(in_flight_horizon(as_of, lookback_days))
    parts = days.agg(F.min(F.when(oldest >= horizon, oldest)).alias("oldest_in_flight"),
                     F.max("latest_start").alias("latest_start"))
    return _window(parts, as_of, backfill_period)


def _window(parts: DataFrame, as_of, backfill_period: str) -> DataFrame:
    backfill = lookback_bound(ts_literal(as_of), F.lit(backfill_period))
    return parts.select(
        F.coalesce("oldest_in_flight", "latest_start", backfill).alias("window_start"),
        ts_literal(as_of).alias("window_end"))


def resume_cursors(table_rows: DataFrame, runs: DataFrame, lookback_days: int = 3) -> DataFrame:
    """``runs`` (with ``as_of``, ``backfill_period`` and ``reset``) with each one's ``window_start``.

    A reset run finds an empty table.  One scan serves all runs: every lookback begins at a
    midnight, so the oldest in-flight start of each day is all that they need."""
    start = F.col("query_start_time")
    in_flight = F.when(F.col("status").isin(*IN_FLIGHT_STATUSES), start)
    days = table_rows.groupBy(utc_midnight(start)).agg(F.min(in_flight).alias("oldest"),
                                                       F.max(start).alias("latest"))
    stored = days.agg(F.collect_list("oldest").alias("_oldest"), F.max("latest").alias("_latest"))
    horizon = F.timestamp_millis(F.unix_millis(utc_midnight(F.col("as_of")))
                                 - F.lit(lookback_days * MS_PER_DAY))
    recent = F.array_min(F.filter("_oldest", lambda s: s >= horizon))
    backfill = lookback_bound(F.col("as_of"), F.col("backfill_period"))
    resumed = F.when(F.col("reset") != "yes", F.coalesce(recent, F.col("_latest")))
    return (runs.crossJoin(F.broadcast(stored))  # a single row
            .withColumn("window_start", F.coalesce(resumed, backfill)).drop("_oldest", "_latest"))


def oldest_in_flight(table_rows: DataFrame, as_of, lookback_days: int = 3) -> DataFrame:
    return cursor_parts(table_rows, as_of, lookback_days).select("oldest_in_flight")


def latest_start(table_rows: DataFrame) -> DataFrame:
    return table_rows.agg(F.max("query_start_time").alias("latest_start"))
