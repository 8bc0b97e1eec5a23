"""One-shot loads against DuckDB statements of their result, and load invariants."""

import pytest
from pyspark.sql import functions as F

from querylake.plans import jobs
from querylake.plans.settings import InvalidSettings, LoaderSettings
from querylake.operators.filters import MissingCurrentUser

from .helpers import  spark_rows


def test_command_line_needs_six_arguments():
    from querylake.plans.cli import main

    with pytest.raises(SystemExit) as e:
        main(["main", "observe", "query_history", "triggered", "7 days"])
    assert e.value.code == 1


def test_change_summary_adds_up(spark, sf001):
    r = jobs.merge_change_summary(spark, sf001).collect()[0]
    assert r["updated"] + r["inserted"] + r["unchanged"] == r["total"]
    assert r["total"] == jobs.triggered_ingest(spark, sf001).count()


def test_replaying_a_batch_changes_nothing(spark, sf001):
    from querylake.plans.loader import QueryHistoryLoader
    from querylake.sinks.history_table import HistoryTable

    s = LoaderSettings("spark_catalog", "observe", "query_history",
                       as_of="2026-10-21 12:00:00")
    s, table = jobs.private_table(spark, s, sf001)
    loader = QueryHistoryLoader(spark, s, jobs.landing(spark, sf001),
                                schema_location=table.schema_location)
    lo, hi = "2026-10-18 10:00:00", "2026-10-21 12:00:00"
    batch = loader.shaped_batch(lo, hi)
    table.upsert(batch, lo)
    once = spark_rows(table.read())
    report = table.upsert(batch, lo)
    assert spark_rows(table.read()) == once
    assert report.inserted == 0


def test_untouched_days_keep_their_files(spark, sf001):
    s, table = jobs.private_table(
        spark, LoaderSettings("spark_catalog", "observe", "query_history"), sf001)
    files_before = table.spark.table(table.name).where(
        F.col("query_start_date") < "2026-10-05").inputFiles()
    from querylake.plans.loader import QueryHistoryLoader

    loader = QueryHistoryLoader(spark, s, jobs.landing(spark, sf001),
                                schema_location=table.schema_location)
    table.upsert(loader.shaped_batch("2026-10-12 00:00:00", "2026-10-21 12:00:00"),
                 "2026-10-12 00:00:00")
    files_after = table.spark.table(table.name).where(
        F.col("query_start_date") < "2026-10-05").inputFiles()
    assert sorted(files_before) == sorted(files_after)


def test_compaction_keeps_rows(spark, sf001):
    stored = jobs.stored_rows(spark, sf001)
    assert spark_rows(jobs.compact_cluster(spark, sf001)) == spark_rows(stored)


def test_table_create_keeps_data_and_reset_empties(spark, sf001):
    stored = jobs.stored_rows(spark, sf001)
    assert spark_rows(jobs.table_create(spark, sf001)) == spark_rows(stored)
    reset = jobs.table_reset(spark, sf001)
    assert reset.count() == 0 and "team" not in reset.columns
    assert len(reset.columns) == 21


def test_current_user_zero_raises(spark, sf001):
    with pytest.raises((InvalidSettings, MissingCurrentUser)):
        jobs.current_user_ingest(spark, sf001, config_id=9)
    with pytest.raises((InvalidSettings, MissingCurrentUser)):
        jobs.filter_current_user(spark, sf001, config_id=9)


def test_additional_columns_order_and_missing_field(spark, sf001):
    from pyspark.errors import AnalysisException

    df = jobs.additional_columns(spark, sf001)
    assert df.columns[-1] == "y"
    bad = [r for r in df.select("duration", "y").collect()
           if r["duration"] is not None and r["y"] != r["duration"] + 1]
    assert not bad
    with pytest.raises(AnalysisException):
        jobs.additional_columns(spark, sf001, extra_config=4)


def test_schema_evolution_adds_columns_after_partition(spark, sf001):
    df = jobs.schema_evolution(spark, sf001)
    assert df.columns[-4:] == ["query_start_date", "warehouse_prefix", "is_service", "read_bytes"]
    assert dict(df.dtypes)["read_bytes"] == "bigint"


def test_multi_poll_replay_takes_three_cursor_branches(spark, sf001):
    rows = jobs.multi_poll_replay(spark, sf001).orderBy("poll").collect()
    assert [r["poll"] for r in rows] == [1, 2, 3]
    assert str(rows[0]["cursor"]).startswith("2026-10-08 00:00:00")
    assert rows[0]["updated"] == 0 and rows[0]["inserted"] == rows[0]["total"]
    for prev, cur in zip(rows, rows[1:]):
        assert cur["total"] == prev["total"] + cur["inserted"]
    for r in rows:
        assert r["total"] >= sum(r[k] for k in ("canceled", "failed", "finished", "queued",
                                                "running"))


def test_command_line_rejects_bad_settings_before_reading():
    from querylake.plans.cli import main

    with pytest.raises(SystemExit) as e:
        main(["main", "observe", "bad;name", "triggered", "7 days", "no"])
    assert e.value.code == 2
