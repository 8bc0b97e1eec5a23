"""Landed history records and the fetch manifest.

Landed records are always read with the fixed feed schema, never an inferred one, so that a
landing that lacks a field yields NULLs and an unknown field is ignored.  Filters on
``query_start_time_ms`` are plain column predicates and reach the Parquet scan as pushed
filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from querylake.functions.sizing import broadcast_if_small
from querylake.functions.timefns import ts_literal
from querylake.schema import FETCH_SCHEMA_DDL, LANDED_FEED_COLUMNS, LANDED_FEED_SCHEMA


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Landed records (20 feed fields and fetch_id) read with the fixed schema."""
    return spark.read.schema(LANDED_FEED_SCHEMA).parquet(path).select(*LANDED_FEED_COLUMNS)


def read_fetches(spark: SparkSession, path: str) -> DataFrame:
    """The landing manifest: one row per fetch with its window and landing time."""
    return spark.read.schema(FETCH_SCHEMA_DDL).parquet(path)


def unfiltered(fetches: DataFrame) -> Column:
    """True for fetches that asked for every user and warehouse (NULL or empty lists)."""
    return ((F.col("user_ids").isNull() | (F.size("user_ids") == 0))
            & (F.col("warehouse_ids").isNull() | (F.size("warehouse_ids") == 0)))


def with_fetch_info(records: DataFrame, fetches: DataFrame, landed_by=None,
                    how: str = "inner", ended_since=None) -> DataFrame:
    """Attach each record's fetch window and landing time; optionally keep only records
    whose fetch had landed by ``landed_by``.  With ``how="left"`` records of a fetch missing
    from the manifest are kept, with NULL window fields (they order before any fetch).

    With ``ended_since`` (epoch milliseconds) only fetches whose window ended then or later
    count, and the scan of the records is limited to their range of fetch ids.

    The manifest has one row per fetch, far fewer than records; it is broadcast only when it
    has few bytes, else the planner shuffles both sides.
    """
    manifest = fetches.select("fetch_id", "workspace_id", "window_start_ms", "window_end_ms",
                              "landed_at")
    if landed_by is not None:
        manifest = manifest.where(F.col("landed_at") <= ts_literal(landed_by))
    if ended_since is not None:
        manifest = manifest.where(F.col("window_end_ms") >= ended_since)
        first, last = manifest.agg(F.min("fetch_id"), F.max("fetch_id")).collect()[0]
        records = records.where(F.col("fetch_id").between(F.lit(first), F.lit(last)))
    return records.join(broadcast_if_small(manifest), "fetch_id", how)


def history_scan(feed: DataFrame, lo, hi) -> DataFrame:
    """Records whose query started in ``[lo, hi)`` in whole epoch milliseconds."""
    from querylake.operators.filters import filter_time_range

    return filter_time_range(feed, lo, hi)
