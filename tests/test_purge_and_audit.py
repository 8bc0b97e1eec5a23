"""Deleting from the history table for good, and the audit of loads (rows are made up for the tests)."""

from querylake.plans import jobs
from querylake.sinks.history_table import SECOND

from .helpers import data_dir, spark_rows
from .rows import new_table, table_rows, ts

ROWS = [
    {"query_id": "old", "user_id": 1, "query_start_time": ts("2026-09-01 10:00:00")},
    {"query_id": "by", "user_id": 7, "query_start_time": ts("2026-10-20 10:00:00")},
    {"query_id": "as", "user_id": 1, "executed_as_user_id": 7, "query_start_time": ts("2026-10-20 11:00:00")},
    {"query_id": "kept", "user_id": 1, "query_start_time": ts("2026-10-20 12:00:00")},
    {"query_id": None, "user_id": None, "query_start_time": None},
]


def ids(rows):
    return sorted(str(r.query_id) for r in rows.select("query_id").collect())


def test_purged_rows_leave_no_file_and_do_not_return(spark):
    table = new_table(spark, ROWS)
    table.upsert(table_rows(spark, ROWS[:1] + ROWS[3:4]).drop("query_start_date"), "2026-08-01 00:00:00")  # fills the second folders
    assert len(table.purge("2026-10-01 00:00:00", [7])) == 2
    assert ids(table.read()) == ["None", "kept"]
    assert table.purge("2026-10-01 00:00:00", [7]) == []
    for folder in (table.location(), f"{table.location()}/{SECOND}"):
        assert set(ids(spark.read.option("recursiveFileLookup", True).schema("query_id string").parquet(folder))) <= {"None", "kept"}
    table.upsert(table_rows(spark, ROWS[1:4]).drop("query_start_date"), "2026-10-01 00:00:00")
    assert ids(table.read()) == ["None", "kept"]
    table.reset()
    table.upsert(table_rows(spark, ROWS[1:4]).drop("query_start_date"), "2026-10-01 00:00:00")
    assert ids(table.read()) == ["kept"]


def test_nobody_is_erased_without_a_list(spark):
    table = new_table(spark, ROWS)
    assert table.purge(None, None) == table.purge(None, []) == []
    assert len(ids(table.read())) == 5


def test_audit_shows_that_loads_keep_rows(spark):
    rows = spark_rows(jobs.table_history_snapshot(spark, data_dir("odd")))
    assert set(rows.values()) == {1}
    days = {}
    for load, stage, day, count, files, size in rows:
        assert files > 0 and size > 0
        days.setdefault((load, stage), {})[day] = count
    order = [(load, stage) for load in (1, 2) for stage in ("before", "merged", "compacted")]
    assert set(days) == set(order)
    assert days[1, "merged"] == days[1, "compacted"] == days[2, "before"] and days[2, "merged"] == days[2, "compacted"]
    totals = [sum(days[step].values()) for step in order]
    assert totals == sorted(totals) and totals[0] < totals[-1]
    stored = spark_rows(jobs.partition_row_counts(spark, data_dir("odd")))
    assert sum(days[1, "before"].values()) == jobs.stored_rows(spark, data_dir("odd")).count() and stored
