"""Each query's latest record, and one row per key of a table that holds repeats.

Selection is a ``max_by`` aggregate grouped on the key.  It runs as a partial aggregate on
the map side, so a key with very many records is reduced inside each task before the
shuffle instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querylake.schema import FEED_COLUMNS, LANDED_FEED_COLUMNS, PARTITION_COLUMN

KEY = "query_id"


def status_rank(status: Column) -> Column:
    """Within one fetch a RUNNING record outranks a QUEUED one."""
    return F.when(status == "RUNNING", 2).when(status == "QUEUED", 1).otherwise(0)


def content_hash(df: DataFrame, columns) -> Column:
    """Deterministic last tie-breaker over a row's values (maps hashed by their entries)."""
    types = dict(df.dtypes)
    parts = [F.map_entries(F.col(c)) if types[c].startswith("map") else F.col(c) for c in columns]
    return F.xxhash64(*parts)


def filled_fields(columns) -> Column:
    """How many of ``columns`` are not NULL: among otherwise tied copies of a record the
    more complete one wins."""
    return sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))


def record_order(df: DataFrame, extra: list[Column] | None = None) -> Column:
    """Ordering of a query's records: the fetch with the greatest window end, then the
    greatest fetch id; within a fetch a final record, then the later end time, then RUNNING
    over QUEUED; ``extra`` keys come next, then the more complete record, and a content
    hash settles full ties."""
    return F.struct(
        F.col("window_end_ms").alias("o1"),
        F.col("fetch_id").alias("o2"),
        F.coalesce(F.col("is_final"), F.lit(False)).cast("int").alias("o3"),
        F.col("query_end_time_ms").alias("o4"),
        status_rank(F.col("status")).alias("o5"),
        *[e.alias(f"x{i}") for i, e in enumerate(extra or [])],
        filled_fields([c for c in FEED_COLUMNS if c in df.columns]).alias("o8"),
        content_hash(df, [c for c in LANDED_FEED_COLUMNS if c in df.columns]).alias("o9"),
    )


def latest_by(df: DataFrame, order: Column, columns: list[str], key: str = KEY) -> DataFrame:
    """One row per non-NULL key: the row that is greatest under ``order``."""
    others = F.struct(*[F.col(c) for c in columns if c != key])  # the key is shuffled once
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(others, order).alias("_latest"))
    return picked.select(*[F.col(key) if c == key else F.col("_latest").getField(c).alias(c) for c in columns])


def latest_records(landed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each query's latest landed record.  ``landed`` must carry the fetch's
    ``window_end_ms`` (see ``sources.landed.with_fetch_info``)."""
    columns = columns or LANDED_FEED_COLUMNS
    return latest_by(landed, record_order(landed), columns)


def current_state(table_rows: DataFrame) -> DataFrame:
    """One row per non-NULL query_id of a history table that stores some keys twice:
    a final row first, then the later query end, then status exactly RUNNING, then the
    later start date, then the row with more fields filled."""
    order = F.struct(
        F.coalesce(F.col("is_final"), F.lit(False)).cast("int"),
        F.col("query_end_time"),
        F.coalesce(F.col("status") == "RUNNING", F.lit(False)).cast("int"),
        F.col(PARTITION_COLUMN),
        filled_fields(table_rows.columns),
        content_hash(table_rows, [c for c in table_rows.columns]),
    )
    return latest_by(table_rows, order, table_rows.columns)
