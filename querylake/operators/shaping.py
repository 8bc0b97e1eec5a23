"""Shaping landed records into history-table rows, and caller-defined columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylake.functions.timefns import epoch_ms_to_timestamp, utc_date
from querylake.schema import EPOCH_MS_TO_TIMESTAMP, FEED_COLUMNS, PARTITION_COLUMN


def project_history(records: DataFrame) -> DataFrame:
    """The 20 table columns in table order: the three ``*_ms`` fields become timestamps of
    the same millisecond, the other 17 pass through unchanged (fetch_id is dropped)."""
    cols = []
    for name in FEED_COLUMNS:
        if name in EPOCH_MS_TO_TIMESTAMP:
            cols.append(epoch_ms_to_timestamp(F.col(name)).alias(EPOCH_MS_TO_TIMESTAMP[name]))
        else:
            cols.append(F.col(name))
    return records.select(*cols)


def with_start_date(rows: DataFrame) -> DataFrame:
    """Add the partition column: the UTC date of query_start_time."""
    return rows.withColumn(PARTITION_COLUMN, utc_date(F.col("query_start_time")))


def add_columns(rows: DataFrame, expressions, lenient: bool = True) -> DataFrame:
    """Add or replace columns from SQL expressions, one after another, so each expression
    sees the results of the earlier ones.  ``expressions`` is an ordered list of
    ``(column_name, sql_expression)``.  A reference to a missing column fails at analysis
    time, before any row is produced.

    With ``lenient`` the expressions are built with ANSI mode off, so a value that does not
    convert (``cast('abc' AS BIGINT)``) gives NULL instead of failing the whole load; the
    session's own setting is restored afterwards."""
    if not expressions:
        return rows
    conf = rows.sparkSession.conf
    key = "spark.sql.ansi.enabled"
    previous = conf.get(key, None)
    if lenient:
        conf.set(key, "false")
    try:
        for name, sql in expressions:
            rows = rows.withColumn(name, F.expr(sql))
    finally:
        if lenient:
            if previous is None:
                conf.unset(key)
            else:
                conf.set(key, previous)
    return rows


def read_column_expressions(extra_columns: DataFrame, config_id: int) -> list[tuple[str, str]]:
    """The caller-defined columns of one run setting, in position order.

    The settings table is small configuration data, so it is collected to the driver."""
    rows = (extra_columns.where(F.col("config_id") == F.lit(config_id))
            .select("position", "column_name", "expression").distinct()
            .orderBy("position").collect())
    return [(r["column_name"], r["expression"]) for r in rows]
