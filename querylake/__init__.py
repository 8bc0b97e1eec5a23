"""querylake: keep a queryable, date-partitioned table of a SQL warehouse's query history.

The library reads landed history records (Parquet or JSON lines), gives them one fixed
schema, resumes from the table's own contents, upserts each query's latest state into a
date-partitioned table, and compacts the table's files.  It runs as a one-shot Spark batch
job or as a Structured Streaming query.  Reports over the table live in
``querylake.operators.reports``.
"""

__all__ = ["schema"]
