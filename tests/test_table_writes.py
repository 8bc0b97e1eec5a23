"""Writes of the history table: day folders are swapped, replays and old stagings change nothing, repairs settle."""

import os

import pytest
from pyspark.sql import functions as F

from querylake.operators import merge
from querylake.plans import jobs
from querylake.schema import PARTITION_COLUMN
from querylake.sinks import history_table
from querylake.sinks.daily_summary import DailySummary, summarize_days

from .helpers import spark_rows
from .rows import new_table, table_rows, ts


def _row(key, day, status="FINISHED", **more):
    return {"query_id": key, "status": status, "is_final": status == "FINISHED", "query_start_time": ts(f"2026-10-{day:02} 10:00:00"), **more}


def test_an_unpublished_compaction_cannot_undo_an_upsert(spark):
    table = new_table(spark, [_row("a", 10), _row("b", 11)])
    table.stage(table.read(), table.partitions(), "compact-interrupted")
    table.upsert(table_rows(spark, [_row("c", 10)]), "2026-10-10 00:00:00")
    table.finish_pending()
    assert {r.query_id for r in table.read().collect()} == {"a", "b", "c"}


def test_a_replayed_batch_changes_nothing(spark):
    table = new_table(spark, [_row("a", 10, "RUNNING")])
    batch = table_rows(spark, [_row("a", 10), _row(None, 10), _row(None, 10), _row(None, 11)])
    other = table_rows(spark, [_row(None, 11), _row(None, 12)])
    start = "2026-10-10 00:00:00"
    for rows, size in ((batch, 4), (batch, 4), (other, 6), (batch, 6)):
        table.upsert(rows, start, publish_id=jobs.batch_id(rows, start))
        assert table.read().count() == size


def test_a_load_for_the_caller_needs_a_caller(spark, tmp_path):
    columns = "config_id long, catalog string, schema_name string, table_name string, pipeline_mode string, backfill_period string, reset string, include_metrics boolean, incremental_load boolean, start_time timestamp, end_time timestamp, user_ids array<long>, warehouse_ids array<string>, current_user_id long, trigger_interval int, as_of timestamp"
    setting = (1, "spark_catalog", "s", "t", "triggered", "7 days", "no", True, True, None, None, None, None, None, 30, None)
    spark.createDataFrame([setting], columns).write.parquet(f"{tmp_path}/run_configs.parquet")
    with pytest.raises(ValueError, match="(?i)user"):
        jobs.current_user_ingest(spark, str(tmp_path), 1)


def test_a_publish_lays_out_each_day_by_its_own_size(spark, monkeypatch):
    monkeypatch.setattr(history_table, "BYTES_PER_FILE", 60_000)
    rows = [_row(f"{day}-{n}", day, query_text=os.urandom(300).hex()) for day, size in ((10, 500), (11, 40), (12, 900)) for n in range(size)]
    table = new_table(spark, rows)
    table.compact()
    table.upsert(table_rows(spark, [_row(f"{day}-{n}", day, query_text=os.urandom(300).hex()) for day in (10, 11, 12) for n in range(60)]), "2026-10-10 00:00:00")
    layout = {day.day: n for day, n, _ in table.file_layout()}
    assert layout[11] == 1 < layout[10] < layout[12]
    assert table.compact() == []
    assert table.read().count() == 500 + 60 + 900


def test_a_day_is_read_as_it_was_until_it_is_published(spark):
    table = new_table(spark, [_row("a", 10), _row("x", 11)])
    for n in range(4):  # the day's two folders take turns
        new = table_rows(spark, [_row(f"{n}", 10)])
        table.stage(new, [r[0] for r in new.select(PARTITION_COLUMN).collect()], f"step-{n}")
        assert {r.query_id for r in table.read().collect()} == {"a" if n == 0 else f"{n - 1}", "x"}
        table.publish_staged(f"step-{n}")
        assert {r.query_id for r in table.read().collect()} == {f"{n}", "x"}


def test_repair_leaves_one_row_per_query_and_then_nothing_to_do(spark):
    stored = [_row("twice", 10, "RUNNING"), _row("twice", 12), _row("old", 9, "QUEUED"), _row("late", 9, "RUNNING"), _row("open", 12, "RUNNING"), _row("done", 12), _row(None, 9), _row(None, 9), _row("same", 9), _row("same", 9)]
    table = new_table(spark, stored)
    landed = [_row("old", 8, user_name="new"), _row("late", 9, "RUNNING"), _row("done", 12, user_name="not taken"), _row("unknown", 12), {"query_id": "open", "status": "FINISHED", "is_final": True}]
    latest = table_rows(spark, landed).drop(PARTITION_COLUMN)
    assert {d.day for d in table.repair(latest)} == {8, 9, 10, 12}
    found = sorted((r.query_id or "", r.status, r[PARTITION_COLUMN].day, r.user_name) for r in table.read().collect())
    assert found == [("", "FINISHED", 9, None)] * 2 + [("done", "FINISHED", 12, None), ("late", "RUNNING", 9, None), ("old", "FINISHED", 8, "new"), ("open", "RUNNING", 12, None), ("same", "FINISHED", 9, None), ("twice", "FINISHED", 12, None)]
    assert table.repair(latest) == []


def test_the_daily_summary_follows_every_write(spark):
    table = new_table(spark, [_row("a", 10, "RUNNING", user_id=1, duration=5), _row("b", 11, "failed ", user_id=1), {"query_id": "c"}])
    summary = DailySummary(table)
    summary.create_if_absent()
    as_of = "2026-10-12 12:00:00"

    def same():
        assert spark_rows(summary.read()) == spark_rows(summarize_days(table.read()))
        rows = table.read()
        assert spark_rows(table.cursor(as_of, "7 days")) == spark_rows(jobs.resume_cursor_of(rows, as_of, "7 days"))

    same()
    table.upsert(table_rows(spark, [_row("a", 10, user_id=2, duration=7), _row("d", 12, "QUEUED")]), "2026-10-10 00:00:00")
    same()
    table.upsert(table_rows(spark, [_row("d", 11)]), "2026-10-10 00:00:00")  # empties a day
    same()
    assert summary.read().where(F.col("day") == F.lit("2026-10-12")).count() == 0
    table.reset()
    assert not table.keeps_summary()


def test_all_days_are_laid_out_in_one_pass(spark):
    table = new_table(spark, [_row(f"{day}-{n}", day) for day in (10, 11, 12) for n in range(40)])
    files = {day: n for day, n in zip(table.partitions(), (2, 3, 1))}
    laid_out = table._laid_out(table.read(), files)
    assert laid_out._jdf.queryExecution().optimizedPlan().toString().count("Repartition") == 1
    places = laid_out.select(PARTITION_COLUMN, F.spark_partition_id().alias("file")).distinct().collect()
    assert sorted(r.file for r in places) == list(range(6))


def test_an_upsert_finds_its_batch_once(spark, sf0001, monkeypatch):
    held = []
    monkeypatch.setattr(history_table.HistoryTable, "upsert", lambda table, batch, *_, **__: held.append(batch.is_cached))
    jobs.upsert(spark, sf0001)
    jobs.schema_evolution(spark, sf0001)
    assert held == [True, True]


def test_only_records_in_the_window_are_read_in_full(spark, sf0001):
    batch = jobs.landing(spark, sf0001).batch("2026-10-18 10:00:00", "2026-10-21 12:00:00", "2026-10-21 12:00:00")
    plan = batch._jdf.queryExecution().optimizedPlan().toString()
    assert "other_order" in plan
    everything = jobs.latest_records(jobs.landing(spark, sf0001).landed("2026-10-21 12:00:00"))
    start = F.timestamp_millis("query_start_time_ms")
    expected = everything.where((start >= "2026-10-18 10:00:00") & (start < "2026-10-21 12:00:00"))
    assert spark_rows(batch.where("query_id is not null")) == spark_rows(expected)


def test_a_merge_reads_its_batch_in_full_once(spark, tmp_path):
    rows = table_rows(spark, [_row("a", 10), _row("b", 11), _row("b", 11)]).select("query_id", "query_start_time", "status", PARTITION_COLUMN)
    table_rows(spark, [_row("b", 12, "FAILED"), _row("c", 12)]).select("query_id", "query_start_time", "status").write.parquet(f"{tmp_path}/batch")
    merged = merge.classify(rows, spark.read.parquet(f"{tmp_path}/batch").where("query_id IS NOT NULL"), dict(rows.dtypes))
    plan = merged.where("query_id IS NOT NULL")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("query_start_time:timestamp,status:string") == 2  # keyed rows, and those without a key
    assert sorted((r.query_id, r.status, r[merge.ACTION]) for r in merged.collect()) == [
        ("a", "FINISHED", "keep"), ("b", "FAILED", "update"), ("b", "FAILED", "update"), ("c", "FINISHED", "insert")]


def test_held_rows_are_not_computed_again_for_the_second_folder(spark):
    table = new_table(spark, [_row("a", 10), _row("b", 11)])
    table.upsert(table_rows(spark, [_row("c", 10)]), "2026-10-10 00:00:00")  # now the days' next folders differ
    computed = spark.sparkContext.accumulator(0)
    status = F.udf(lambda value: computed.add(1) or value)
    rows = table.read().withColumn("status", status("status")).persist()
    assert rows.count() == 3
    table.stage(rows, table.partitions(), "held")
    table.publish_staged("held")
    assert computed.value == 3 == table.read().count()
    rows.unpersist()


def test_an_adopted_table_needs_no_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(history_table, "BYTES_PER_FILE", 200_000)
    table_rows(spark, [_row(str(n), 10) for n in range(2000)]).coalesce(1).write.parquet(f"{tmp_path}/rows")
    table = new_table(spark)
    table.adopt(spark.read.parquet(f"{tmp_path}/rows"))
    assert table.compact() == []
    assert table.read().count() == 2000


def test_a_task_can_hold_the_rows_of_the_largest_file():
    largest = 1.5 * history_table.BYTES_PER_FILE  # a day is cut into the nearest number of files
    assert 7 * largest < 2 * 1024**3


def test_updated_rows_keep_what_their_batch_lacks(spark):
    table = new_table(spark)
    stored = [_row("a", 10), _row("b", 10), _row("b", 10), _row("b", 11), _row("c", 11), _row(None, 10)]
    teams = F.concat(F.coalesce("query_id", F.lit("none")), F.dayofmonth("query_start_time"))
    table.adopt(table_rows(spark, stored).withColumn("team", teams))
    table.upsert(table_rows(spark, [_row("a", 10, "FAILED"), _row("b", 12, "FAILED"), _row("d", 10), _row(None, 10)]), "2026-10-10 00:00:00")
    assert sorted((r.query_id or "", r[PARTITION_COLUMN].day, r.status, r.team or "") for r in table.read().collect()) == [
        ("", 10, "FINISHED", ""), ("", 10, "FINISHED", "none10"), ("a", 10, "FAILED", "a10"), ("b", 12, "FAILED", "b10"),
        ("b", 12, "FAILED", "b10"), ("b", 12, "FAILED", "b11"), ("c", 11, "FINISHED", "c11"), ("d", 10, "FINISHED", "")]


def test_a_merge_joins_no_more_of_its_batch_than_keys_and_starts(spark, monkeypatch):
    joined = []
    classify = merge.classify
    monkeypatch.setattr(merge, "classify", lambda scope, batch, *more: joined.append(batch.columns) or classify(scope, batch, *more))
    table = new_table(spark, [_row("a", 10)])
    table.upsert(table_rows(spark, [_row("a", 10, "FAILED")]), "2026-10-10 00:00:00")
    assert joined == [["query_id", "query_start_time"]]
    assert [r.status for r in table.read().collect()] == ["FAILED"]
