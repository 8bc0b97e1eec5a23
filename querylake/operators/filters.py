"""Record filters: start-time window, users, warehouses, the caller, metrics, in flight.

All are column predicates, so they combine with AND and push down to the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylake.functions.timefns import midnight_of, to_epoch_ms, ts_literal
from querylake.schema import IN_FLIGHT_STATUSES, STRING_MAP


class MissingWindowBound(ValueError):
    """A fetch window needs both a start and an end."""


class MissingCurrentUser(ValueError):
    """Own-queries runs need a real (non-zero) caller id."""


def require_window(lo, hi) -> tuple[int, int]:
    """Both bounds as epoch milliseconds; raise before any read when one is missing."""
    if lo is None or hi is None:
        raise MissingWindowBound("a start-time window needs both a start and an end")
    return to_epoch_ms(lo), to_epoch_ms(hi)


def filter_time_range(records: DataFrame, lo, hi, column: str = "query_start_time_ms") -> DataFrame:
    """Records whose start lies in the half-open window ``[lo, hi)``; NULL starts drop."""
    lo_ms, hi_ms = require_window(lo, hi)
    c = F.col(column)
    return records.where((c >= F.lit(lo_ms)) & (c < F.lit(hi_ms)))


def _listed(ids) -> bool:
    return ids is not None and len(ids) > 0


def filter_users(records: DataFrame, user_ids) -> DataFrame:
    """Records of the listed users; a NULL or empty list keeps every record."""
    if not _listed(user_ids):
        return records
    return records.where(F.col("user_id").isin([int(u) for u in user_ids]))


def filter_warehouses(records: DataFrame, warehouse_ids) -> DataFrame:
    """Records of the listed warehouses (exact match); a NULL or empty list keeps all."""
    if not _listed(warehouse_ids):
        return records
    return records.where(F.col("warehouse_id").isin([str(w) for w in warehouse_ids]))


def require_current_user(current_user_id) -> int:
    """The caller id, or raise when it is missing or zero."""
    if current_user_id is None or int(current_user_id) == 0:
        raise MissingCurrentUser("own-queries runs need the caller's user id")
    return int(current_user_id)


def filter_current_user(records: DataFrame, current_user_id) -> DataFrame:
    """Only the caller's records; the caller id replaces any user list."""
    return filter_users(records, [require_current_user(current_user_id)])


def drop_metrics(records: DataFrame) -> DataFrame:
    """Leave metrics out: the column stays, as a NULL string map."""
    return records.withColumn("metrics", F.lit(None).cast(STRING_MAP))


def in_flight_horizon(as_of: datetime | str, lookback_days: int = 3) -> datetime:
    """Midnight of ``as_of``'s date minus the in-flight lookback."""
    from datetime import timedelta

    return midnight_of(as_of) - timedelta(days=lookback_days)


def filter_in_flight(table_rows: DataFrame, as_of, lookback_days: int = 3) -> DataFrame:
    """Stored queries still QUEUED or RUNNING (exact case) that started at or after the
    in-flight horizon; these are the ones the next load fetches again."""
    horizon = in_flight_horizon(as_of, lookback_days)
    return table_rows.where(F.col("status").isin(*IN_FLIGHT_STATUSES)
                            & (F.col("query_start_time") >= ts_literal(horizon)))


__all__ = [
    "MissingCurrentUser", "MissingWindowBound", "drop_metrics",
    "filter_current_user", "filter_in_flight", "filter_time_range", "filter_users",
    "filter_warehouses", "in_flight_horizon", "require_current_user", "require_window",
]
