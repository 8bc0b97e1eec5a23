"""Reports that compare states, weeks and users, against hand-made rows and brute force."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest

from querylake.operators import reports as R
from querylake.sinks.history_table import HistoryTable

from .rows import feed_rows, new_table, table_rows, ts


def _finished(text, start, duration):
    return {"query_id": "q", "query_text": text, "status": " finished", "duration": duration, "query_start_time": ts(start)}


def test_weekly_slowdowns_compare_adjacent_weeks_only(spark):
    rows = [_finished("SELECT 1", "2026-10-05 00:00:00", d) for d in (10, 20, 30, 40)]
    rows += [_finished("select  22 -- again", "2026-10-18 23:59:59", 50)]
    rows += [_finished("SELECT 3", "2026-10-26 00:00:00", 5)]
    rows += [_finished("SELECT a", "2026-10-06 00:00:00", 0), _finished("SELECT a", "2026-10-12 00:00:00", 7)]
    rows += [dict(_finished("SELECT 1", "2026-10-13 00:00:00", 9000), status="FAILED")]
    found = {r.fingerprint: tuple(r)[1:] for r in R.weekly_slowdowns(table_rows(spark, rows)).collect()}
    assert found == {"select ?": (date(2026, 10, 12), 1, 50, 20, 2.5), "select a": (date(2026, 10, 12), 1, 7, 0, None)}


def test_cost_shares_match_brute_force(spark):
    rng = random.Random(3)
    midnight = datetime(2026, 10, 11, tzinfo=timezone.utc)
    rows, spans = [], []
    for n in range(60):
        begin, size = rng.randrange(-300, 300), rng.randrange(-5, 200)
        user, warehouse = rng.choice([1, 2, None]), rng.choice("ab")
        rows.append({"query_id": str(n), "user_id": user, "warehouse_id": warehouse, "query_start_time": midnight + timedelta(minutes=begin), "query_end_time": midnight + timedelta(minutes=begin + size)})
        spans.append((warehouse, user, begin, begin + size))
    want = defaultdict(float)
    for minute in range(-300, 500):
        for warehouse in "ab":
            users = [u for w, u, s, e in spans if w == warehouse and s <= minute < e]
            for user in users:
                want[date(2026, 10, 10 if minute < 0 else 11), warehouse, user] += 60_000 / len(users)
    found = R.warehouse_cost_shares(table_rows(spark, rows + rows[:7])).collect()
    assert {(r.day, r.warehouse_id, r.user_id): r.borne_ms for r in found} == pytest.approx(dict(want))
    shares = defaultdict(float)
    for r in found:
        shares[r.day, r.warehouse_id] += r.share
    assert all(total == pytest.approx(1) for total in shares.values())


def test_reconciliation_lists_missing_and_outdated_queries(spark):
    start = ts("2026-10-10 10:00:00")
    stored = [{"query_id": k, "status": s, "query_start_time": start} for k, s in
              [("same", "finished "), ("twice", "RUNNING"), ("twice", "FINISHED"), ("old", "RUNNING"), ("null", None), ("unlanded", "FAILED")]]
    landed = [{"query_id": k, "fetch_id": 1, "status": s, "query_start_time_ms": t} for k, s, t in
              [("same", "FINISHED", 1), ("twice", "FINISHED", 2), ("old", "FINISHED", 3), ("new", None, 4), ("null", None, 5), ("startless", "FAILED", None)]]
    found = R.load_reconciliation(table_rows(spark, stored), feed_rows(spark, landed))
    assert {tuple(r) for r in found.collect()} == {("old", "outdated", 3, "FINISHED"), ("new", "missing", 4, None)}


def test_upsert_reads_full_rows_of_changing_days_only(spark):
    table = new_table(spark, [{"query_id": str(d), "status": "RUNNING", "query_start_time": ts(f"2026-10-{d} 10:00:00")} for d in range(10, 20)])
    batch = table_rows(spark, [{"query_id": "12", "status": "FINISHED", "query_start_time": ts("2026-10-14 10:00:00")}]).drop("query_start_date")
    report = table.upsert(batch, ts("2026-10-11 00:00:00"))
    assert [d.day for d in report.touched_days] == [12, 14]
    assert (report.updated, report.inserted, report.unchanged, report.total) == (1, 0, 9, 10)
    assert {r.query_id for r in table.read().collect()} == {str(d) for d in range(10, 20)}


def test_unknown_catalog_is_refused(spark):
    with pytest.raises(ValueError, match="unknown catalog"):
        HistoryTable(spark, "mistyped", "observe", "query_history")
