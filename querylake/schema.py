"""Schemas of the landed history records and of the history table.

A landed record is the state of one query at the moment a fetch ran.  The history table
holds one row per query (its latest state), with the three epoch-millisecond fields turned
into timestamps and a ``query_start_date`` partition column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING_MAP = MapType(StringType(), StringType(), True)

# The 20 fields of a history record as the list service returns them, in service order.
FEED_FIELDS: list[tuple[str, DataType]] = [
    ("query_id", StringType()),
    ("status", StringType()),
    ("query_text", StringType()),
    ("query_start_time_ms", LongType()),
    ("execution_end_time_ms", LongType()),
    ("query_end_time_ms", LongType()),
    ("user_id", LongType()),
    ("user_name", StringType()),
    ("spark_ui_url", StringType()),
    ("warehouse_id", StringType()),
    ("error_message", StringType()),
    ("rows_produced", LongType()),
    ("metrics", STRING_MAP),
    ("is_final", BooleanType()),
    ("channel_used", STRING_MAP),
    ("duration", LongType()),
    ("executed_as_user_id", LongType()),
    ("executed_as_user_name", StringType()),
    ("plans_state", StringType()),
    ("statement_type", StringType()),
]
FEED_COLUMNS = [name for name, _ in FEED_FIELDS]
FEED_SCHEMA = StructType([StructField(n, t, True) for n, t in FEED_FIELDS])

# Landed records carry the id of the fetch that returned them.
LANDED_FEED_SCHEMA = StructType(FEED_SCHEMA.fields + [StructField("fetch_id", LongType(), True)])
LANDED_FEED_COLUMNS = FEED_COLUMNS + ["fetch_id"]

# Epoch-millisecond feed fields and the timestamp table columns they become.
EPOCH_MS_TO_TIMESTAMP = {
    "query_start_time_ms": "query_start_time",
    "execution_end_time_ms": "execution_end_time",
    "query_end_time_ms": "query_end_time",
}

TABLE_FIELDS: list[tuple[str, DataType]] = [
    (EPOCH_MS_TO_TIMESTAMP.get(n, n), TimestampType() if n in EPOCH_MS_TO_TIMESTAMP else t)
    for n, t in FEED_FIELDS
]
TABLE_COLUMNS = [name for name, _ in TABLE_FIELDS]
TABLE_SCHEMA = StructType([StructField(n, t, True) for n, t in TABLE_FIELDS])

PARTITION_COLUMN = "query_start_date"

# Query states the service reports; the first two mean more updates are expected.
STATUSES = ("QUEUED", "RUNNING", "CANCELED", "FAILED", "FINISHED")
IN_FLIGHT_STATUSES = ("QUEUED", "RUNNING")

# Documented values of plans_state and statement_type (not enforced).
PLANS_STATES = (
    "IGNORED_SMALL_DURATION", "IGNORED_LARGE_PLANS_SIZE", "EXISTS", "UNKNOWN", "EMPTY",
    "IGNORED_SPARK_PLAN_TYPE",
)
STATEMENT_TYPES = (
    "OTHER", "ALTER", "ANALYZE", "COPY", "CREATE", "DELETE", "DESCRIBE", "DROP", "EXPLAIN",
    "GRANT", "INSERT", "MERGE", "OPTIMIZE", "REFRESH", "REPLACE", "REVOKE", "SELECT", "SET",
    "SHOW", "TRUNCATE", "UPDATE", "USE",
)

# Column descriptions stored as catalog comments on the history table.
COLUMN_COMMENTS = {
    "query_id": "Identifier of the query; the upsert key.",
    "status": "State of the query: " + ", ".join(STATUSES) + ".",
    "query_text": "Statement text as submitted.",
    "query_start_time": "When the query started (UTC).",
    "execution_end_time": "When execution of the query ended (UTC).",
    "query_end_time": "When the query ended, results included (UTC).",
    "user_id": "Id of the user who issued the query.",
    "user_name": "E-mail address or user name of the user who issued the query.",
    "spark_ui_url": "Link to the query plan, for troubleshooting.",
    "warehouse_id": "Warehouse that ran the query.",
    "error_message": "Why the query did not complete, if it failed.",
    "rows_produced": "Number of rows the query returned.",
    "metrics": "Execution metrics as a string-to-string map.",
    "is_final": "True when the service expects no further updates of the query.",
    "channel_used": "Release channel of the warehouse when the query ran.",
    "duration": "Total time of the query as the client saw it, in milliseconds.",
    "executed_as_user_id": "Id of the user whose credentials ran the query.",
    "executed_as_user_name": "Name of the user whose credentials ran the query.",
    "plans_state": "Whether plans exist, or why not: " + ", ".join(PLANS_STATES) + ".",
    "statement_type": "Kind of statement: " + ", ".join(STATEMENT_TYPES) + ".",
    PARTITION_COLUMN: "UTC date of query_start_time; the partition column.",
}

FETCH_SCHEMA_DDL = (
    "fetch_id bigint, workspace_id bigint, window_start_ms bigint, window_end_ms bigint, "
    "landed_at timestamp, include_metrics boolean, user_ids array<bigint>, "
    "warehouse_ids array<string>, landing_format string"
)
