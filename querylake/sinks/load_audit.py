"""An append-only record of how many rows and files each day had before and after every load.

It shows that loads never lose rows and that compaction changes only their layout.  Rows and files
are counted from file metadata alone: no column of the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylake.schema import PARTITION_COLUMN
from querylake.sinks.history_table import HistoryTable, quote

COLUMNS = ("load", "stage", PARTITION_COLUMN, "row_count", "files", "bytes")


def day_layout(table: HistoryTable) -> DataFrame:
    """Rows, data files and their bytes of each stored day."""
    files = table.spark.table(table.name).select(
        PARTITION_COLUMN, F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    files = files.groupBy(PARTITION_COLUMN, "path", "size").count()
    return files.groupBy(PARTITION_COLUMN).agg(
        F.sum("count").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))


class LoadAudit:
    """``<table>__audit``; it outlives resets of the history table."""

    def __init__(self, history: HistoryTable):
        self.history = history
        self.spark = history.spark
        self.name = ".".join(quote(p) for p in (history.catalog, history.schema, f"{history.table}__audit"))
        self.load: int | None = None

    def start_load(self) -> None:
        """Number the next load, after those recorded so far."""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (load INT, stage STRING, {PARTITION_COLUMN} DATE, "
                       "row_count BIGINT, files BIGINT, bytes BIGINT) USING parquet")
        self.load = (self.read().agg(F.max("load")).collect()[0][0] or 0) + 1

    def record(self, stage: str) -> None:
        """Append the table's present layout as a stage of the current load."""
        rows = day_layout(self.history).withColumns({"load": F.lit(self.load), "stage": F.lit(stage)})
        rows.select(*COLUMNS).coalesce(1).write.insertInto(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*COLUMNS)
