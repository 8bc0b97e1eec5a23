"""Hand-built cursor, merge and ingest cases."""

from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from querylake.operators.cursor import resume_cursor
from querylake.operators.filters import (
    MissingCurrentUser, MissingWindowBound, filter_current_user, filter_time_range,
)
from querylake.operators.latest import latest_records
from querylake.operators.shaping import add_columns, project_history

from .rows import feed_rows, new_table, table_rows, ts

AS_OF = "2024-01-15 12:00:00"

CURSOR_CASES = [
    ("C1", [], "7 days", "2024-01-08 00:00:00"),
    ("C2", [], "24 hours", "2024-01-14 00:00:00"),
    ("C3", [("FINISHED", "2024-01-13 10:00:00"), ("FINISHED", "2024-01-15 09:00:00")],
     "7 days", "2024-01-15 09:00:00"),
    ("C4", [("RUNNING", "2024-01-13 10:00:00"), ("QUEUED", "2024-01-14 08:00:00"),
            ("FINISHED", "2024-01-15 09:00:00")], "7 days", "2024-01-13 10:00:00"),
    ("C5", [("RUNNING", "2024-01-12 00:00:00"), ("FINISHED", "2024-01-15 09:00:00")],
     "7 days", "2024-01-12 00:00:00"),
    ("C6", [("RUNNING", "2024-01-11 23:59:59.999000"), ("FINISHED", "2024-01-15 09:00:00")],
     "7 days", "2024-01-15 09:00:00"),
    ("C7", [("RUNNING", None)], "7 days", "2024-01-08 00:00:00"),
    ("C8", [("RUNNING", "2024-01-01 00:00:00")], "7 days", "2024-01-01 00:00:00"),
    ("C9", [("running", "2024-01-13 10:00:00"), ("FINISHED", "2024-01-15 09:00:00")],
     "7 days", "2024-01-15 09:00:00"),
]


def _cursor_rows(rows):
    return [{"query_id": f"q{i}", "status": s, "query_start_time": ts(t)}
            for i, (s, t) in enumerate(rows)]


@pytest.mark.parametrize("case,rows,period,want", CURSOR_CASES, ids=[c[0] for c in CURSOR_CASES])
def test_cursor_cases(spark, case, rows, period, want):
    got = resume_cursor(table_rows(spark, _cursor_rows(rows)), AS_OF, period).collect()[0]
    assert got["window_start"].replace(tzinfo=timezone.utc) == ts(want)
    assert got["window_end"].replace(tzinfo=timezone.utc) == ts(AS_OF)


@pytest.mark.parametrize("case,rows,period,want", CURSOR_CASES, ids=[c[0] for c in CURSOR_CASES])
def test_cursor_cases_on_partitioned_table(spark, case, rows, period, want):
    table = new_table(spark, _cursor_rows(rows))
    got = table.cursor(AS_OF, period).collect()[0]
    assert got["window_start"].replace(tzinfo=timezone.utc) == ts(want)


# ---- merge ----------------------------------------------------------------------------

WINDOW = "2024-01-14 10:00:00"
T11 = "2024-01-14 11:00:00"


def _row(key, status="FINISHED", start=T11, **kw):
    return {"query_id": key, "status": status, "query_start_time": ts(start), **kw}


def _batch(spark, rows, extra=None):
    df = table_rows(spark, rows).drop("query_start_date")
    for name, sql in (extra or []):
        df = df.withColumn(name, F.expr(sql))
    return df


def _state(table):
    return sorted((r["query_id"], r["status"], str(r["query_start_date"]))
                  for r in table.read().collect())


def test_m1_update(spark):
    t = new_table(spark, [_row("a", "RUNNING")])
    t.upsert(_batch(spark, [_row("a", "FINISHED")]), WINDOW)
    assert _state(t) == [("a", "FINISHED", "2024-01-14")]


def test_m2_m3_m4_insert_empty_replay(spark):
    t = new_table(spark, [_row("a")])
    batch = _batch(spark, [_row("b")])
    t.upsert(batch, WINDOW)
    assert _state(t) == [("a", "FINISHED", "2024-01-14"), ("b", "FINISHED", "2024-01-14")]
    before = _state(t)
    t.upsert(_batch(spark, [_row("x")]).where("false"), WINDOW)
    assert _state(t) == before
    r = t.upsert(batch, WINDOW)
    assert _state(t) == before and r.inserted == 0 and r.updated == 1


def test_m5_last_batch_wins_with_nulls(spark):
    t = new_table(spark, [_row("a", "FINISHED", metrics={"k": "1"})])
    t.upsert(_batch(spark, [_row("a", "RUNNING")]), WINDOW)
    rows = t.read().collect()
    assert len(rows) == 1 and rows[0]["status"] == "RUNNING" and rows[0]["metrics"] is None


def test_m6_key_before_floor_is_inserted_again(spark):
    t = new_table(spark, [_row("a", start="2024-01-13 23:00:00")])
    t.upsert(_batch(spark, [_row("a")]), WINDOW)
    assert [r[0] for r in _state(t)] == ["a", "a"]


def test_m7_null_keys_never_match(spark):
    t = new_table(spark, [_row(None)])
    t.upsert(_batch(spark, [_row(None)]), WINDOW)
    assert t.read().count() == 2


def test_m8_batch_keeps_latest_state_within_a_fetch(spark):
    landed = feed_rows(spark, [
        {"query_id": "a", "status": "RUNNING", "is_final": False, "fetch_id": 1,
         "query_start_time_ms": 1705230000000},
        {"query_id": "a", "status": "FINISHED", "is_final": True, "fetch_id": 1,
         "query_start_time_ms": 1705230000000, "query_end_time_ms": 1705230001000},
    ]).withColumn("window_end_ms", F.lit(1705300000000))
    got = latest_records(landed).collect()
    assert len(got) == 1 and got[0]["status"] == "FINISHED"


def test_m9_new_column_reads_null_on_old_rows(spark):
    t = new_table(spark, [_row("a"), _row("b")])
    t.upsert(_batch(spark, [_row("a")], [("x", "1")]), WINDOW)
    got = {r["query_id"]: r["x"] for r in t.read().collect()}
    assert got == {"a": 1, "b": None}


def test_m10_update_keeps_table_only_column(spark):
    t = new_table(spark, [_row("a")])
    t.upsert(_batch(spark, [_row("a")], [("x", "1")]), WINDOW)
    t.upsert(_batch(spark, [_row("a"), _row("b")]), WINDOW)
    got = {r["query_id"]: r["x"] for r in t.read().collect()}
    assert got == {"a": 1, "b": None}


def test_m11_writing_an_old_day_keeps_its_rows(spark):
    t = new_table(spark, [_row("a", start="2024-01-10 08:00:00")])
    t.upsert(_batch(spark, [_row("b", start="2024-01-10 09:00:00")]), WINDOW)
    assert sorted(r[0] for r in _state(t)) == ["a", "b"]


def test_m12_moved_key_leaves_no_stale_day(spark):
    t = new_table(spark, [_row("a")])
    t.upsert(_batch(spark, [_row("a", start="2024-01-15 01:00:00")]), WINDOW)
    assert _state(t) == [("a", "FINISHED", "2024-01-15")]
    assert all(str(d) != "2024-01-14" for d in t.partitions())


# ---- ingest ---------------------------------------------------------------------------

def _lines(spark, bodies):
    return spark.createDataFrame([(1, "f", i, b) for i, b in enumerate(bodies)],
                                 "fetch_id bigint, file_name string, line_no bigint, body string")


def test_i2_epoch_ms_kept_exactly(spark):
    df = project_history(feed_rows(spark, [{"query_id": "a", "query_start_time_ms": 1704067207179}]))
    got = df.collect()[0]["query_start_time"]
    assert got.replace(tzinfo=timezone.utc) == datetime(2024, 1, 1, 0, 0, 7, 179000, timezone.utc)


def test_i4_window_is_half_open(spark):
    lo, hi = 1705219200000, 1705305600000
    df = feed_rows(spark, [{"query_id": "lo", "query_start_time_ms": lo},
                           {"query_id": "hi", "query_start_time_ms": hi}])
    got = filter_time_range(df, "2024-01-14 08:00:00", "2024-01-15 08:00:00").collect()
    assert [r["query_id"] for r in got] == ["lo"]


def test_i5_expressions_apply_in_order(spark):
    df = project_history(feed_rows(spark, [{"query_id": "a", "duration": 10}, {"query_id": "b"}]))
    got = add_columns(df, [("duration", "duration * 2"), ("y", "duration + 1")]).collect()
    by = {r["query_id"]: (r["duration"], r["y"]) for r in got}
    assert by == {"a": (20, 21), "b": (None, None)}


def test_i5b_lenient_cast_gives_null(spark):
    df = project_history(feed_rows(spark, [{"query_id": "a", "metrics": {"read_bytes": "12"}},
                                           {"query_id": "b", "metrics": {"read_bytes": "x"}}]))
    got = add_columns(df, [("rb", "cast(metrics['read_bytes'] AS BIGINT)")]).collect()
    assert {r["query_id"]: r["rb"] for r in got} == {"a": 12, "b": None}


def test_i6_dropped_field_is_an_analysis_error(spark):
    df = project_history(feed_rows(spark, [{"query_id": "a"}]))
    with pytest.raises(AnalysisException):
        add_columns(df, [("x", "query_start_time_ms + 1")])


def test_i7_missing_bound_or_caller_raises_before_reading(spark):
    df = feed_rows(spark, [{"query_id": "a"}])
    with pytest.raises(MissingWindowBound):
        filter_time_range(df, None, "2024-01-15 00:00:00")
    with pytest.raises(MissingCurrentUser):
        filter_current_user(df, 0)
    with pytest.raises(MissingCurrentUser):
        filter_current_user(df, None)


def test_compaction_merges_fragmented_days_and_keeps_rows(spark):
    from .helpers import spark_rows

    t = new_table(spark, [_row("a"), _row("b", start="2024-01-13 09:00:00")])
    extra = table_rows(spark, [_row("c"), _row("d"), _row(None)])
    for i in range(3):
        extra.where(F.lit(i) >= 0).repartition(2).write.insertInto(t.name)
    before = spark_rows(t.read())
    layout = {d: n for d, n, _ in t.file_layout()}
    assert layout[datetime(2024, 1, 14).date()] > 1
    rewritten = t.compact()
    assert datetime(2024, 1, 14).date() in rewritten
    assert spark_rows(t.read()) == before
    layout = {d: n for d, n, _ in t.file_layout()}
    assert all(n == 1 for n in layout.values())
    ordered = [r["query_start_time"] for r in
               spark.read.parquet(t.spark.table(t.name).where(
                   "query_start_date = DATE'2024-01-14'").inputFiles()[0]).collect()]
    assert ordered == sorted(ordered)
