"""Small hand-built history rows for edge-case tests (values are made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from querylake.functions.timefns import utc_date
from querylake.schema import LANDED_FEED_SCHEMA, PARTITION_COLUMN, TABLE_COLUMNS, TABLE_SCHEMA
from querylake.session import new_run_id, work_root
from querylake.sinks.history_table import HistoryTable

STORED_SCHEMA = StructType(TABLE_SCHEMA.fields + [StructField(PARTITION_COLUMN, DateType())])


def ts(text: str | None):
    if text is None:
        return None
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def table_rows(spark, rows: list[dict]):
    """Table rows from dicts; missing columns are NULL, the date follows the start."""
    data = [tuple(r.get(c) for c in TABLE_COLUMNS) for r in rows]
    df = spark.createDataFrame(data, TABLE_SCHEMA)
    return df.withColumn(PARTITION_COLUMN, utc_date(F.col("query_start_time")))


def feed_rows(spark, rows: list[dict]):
    data = [tuple(r.get(f.name) for f in LANDED_FEED_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(data, LANDED_FEED_SCHEMA)


def new_table(spark, rows: list[dict] | None = None) -> HistoryTable:
    schema = f"edge_{new_run_id()}"
    table = HistoryTable(spark, "spark_catalog", schema, "h",
                         f"{work_root(spark)}/warehouse/{schema}.db")
    table.create_if_absent()
    if rows:
        table.adopt(table_rows(spark, rows))
    return table
