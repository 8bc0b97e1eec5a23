"""Companion table holding the order key of the record each stored query came from.

The streaming load consults it so that a micro-batch only applies records newer than the
one already stored, whatever order landed files arrive in.  It is day-partitioned like the
history table, one row per query, and written with the same staged publish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from querylake.operators.merge import scope_condition
from querylake.schema import PARTITION_COLUMN
from querylake.session import new_run_id
from querylake.sinks.history_table import INCARNATION_PROPERTY, HistoryTable, _sql_string, quote

ORDER_TYPE = ("struct<o1:bigint,o2:bigint,o3:int,o4:bigint,o5:int,o8:int,o9:bigint>")


class RecordOrderTable(HistoryTable):
    """``<table>__record_order``: query_id, record_order, query_start_date."""

    CLUSTERED_BY = "query_id"

    def __init__(self, history: HistoryTable):
        super().__init__(history.spark, history.catalog, history.schema,
                         f"{history.table}__record_order", history.schema_location)

    def create_if_absent(self) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (query_id STRING, "
            f"record_order {ORDER_TYPE.upper()}, {quote(PARTITION_COLUMN)} DATE) USING parquet "
            f"OPTIONS ('partitionOverwriteMode' = 'dynamic') "
            f"PARTITIONED BY ({quote(PARTITION_COLUMN)}) "
            f"COMMENT {_sql_string('Order key of the record each stored query came from')} "
            f"TBLPROPERTIES ({_sql_string(INCARNATION_PROPERTY)} = {_sql_string(new_run_id())})")

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def newest(self, floor) -> DataFrame:
        """Stored order per query in scope: days from ``floor`` on and undated rows."""
        return (self.read().where(scope_condition(floor, include_undated=True))
                .groupBy("query_id").agg(F.max("record_order").alias("_stored_order")))

    def replace(self, winners: DataFrame, floor, publish_id: str) -> None:
        """Store the order keys of ``winners`` (query_id, record_order, query_start_date)."""
        scoped = self.read().where(scope_condition(floor, include_undated=True))
        new = winners.select("query_id", F.col("record_order").cast(ORDER_TYPE), PARTITION_COLUMN, F.lit(False).alias("gone"))
        newer = winners.select("query_id", F.lit(True).alias("newer"))
        held = (scoped.join(newer, "query_id", "left").withColumn("gone", F.coalesce("newer", F.lit(False))).drop("newer")
                .unionByName(new).persist(StorageLevel.MEMORY_AND_DISK))
        try:
            written = {r[0] for r in new.select(PARTITION_COLUMN).distinct().collect()}
            left = F.count_if(~F.col("gone"))
            days = held.groupBy(PARTITION_COLUMN).agg(left, F.count_if("gone")).collect()
            counts = {day: n for day, n, gone in days if gone or day in written}
            if not counts:
                return
            self.stage(held.where(~F.col("gone")), sorted(counts, key=lambda d: (d is not None, d)), publish_id, counts)
        finally:
            held.unpersist()
        self.publish_staged(publish_id)
