"""A table of one row per day that follows the history table.

Each publish recomputes the days that it changed, before it counts as done.  Dashboards and the next load's
cursor read these few rows instead of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylake.operators.cursor import resume_cursor_of_days
from querylake.schema import IN_FLIGHT_STATUSES, PARTITION_COLUMN
from querylake.sinks.history_table import SUMMARY_PROPERTY, HistoryTable, _sql_string, on_days, quote

COLUMNS = ("day", "queries", "failed", "users", "total_duration_ms", "latest_start", "oldest_in_flight")


def summarize_days(table_rows: DataFrame) -> DataFrame:
    """Queries, failures, users, total duration, latest start and oldest start in flight of each day."""
    start = F.col("query_start_time")
    return table_rows.groupBy(F.col(PARTITION_COLUMN).alias("day")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.count_if(F.upper(F.trim("status")) == "FAILED").alias("failed"),
        F.count_distinct("user_id").alias("users"),
        F.sum("duration").alias("total_duration_ms"),
        F.max(start).alias("latest_start"),
        F.min(F.when(F.col("status").isin(*IN_FLIGHT_STATUSES), start)).alias("oldest_in_flight"))


class DailySummary:
    """``<table>__daily``, kept current from its creation on by every write of the history table."""

    def __init__(self, history: HistoryTable):
        self.history = history
        self.spark = history.spark
        self.name = ".".join(quote(p) for p in (history.catalog, history.schema, f"{history.table}__daily"))

    def create_if_absent(self) -> None:
        """Create the summary of all days stored so far."""
        if self.history.keeps_summary():
            return
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (queries BIGINT, failed BIGINT, users BIGINT, "
            "total_duration_ms BIGINT, latest_start TIMESTAMP, oldest_in_flight TIMESTAMP, day DATE) "
            "USING parquet OPTIONS ('partitionOverwriteMode' = 'dynamic') PARTITIONED BY (day)")
        self.refresh(self.history.partitions())
        self.spark.sql(f"ALTER TABLE {self.history.name} SET TBLPROPERTIES ({_sql_string(SUMMARY_PROPERTY)} = 'yes')")

    def refresh(self, days: list) -> None:
        """Recompute ``days`` from the history table; days that it no longer has are dropped."""
        if not days:
            return
        rows = summarize_days(self.history.read().where(on_days(days)))
        rows.select(*COLUMNS[1:], "day").coalesce(1).write.insertInto(self.name, overwrite=True)
        for day in set(days) - set(self.history.partitions()):
            value = "NULL" if day is None else f"DATE'{day.isoformat()}'"
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION (day = {value})")

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*COLUMNS)

    def cursor(self, as_of, backfill_period: str, lookback_days: int = 3) -> DataFrame:
        """The history table's resume cursor."""
        return resume_cursor_of_days(self.read(), as_of, backfill_period, lookback_days)
