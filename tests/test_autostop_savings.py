"""Running time of warehouses under several auto-stop settings (rows are made up for the tests)."""

from querylake.operators.reports import autostop_savings

from .rows import table_rows, ts


def span(start, end, warehouse="w"):
    return {"query_id": start, "warehouse_id": warehouse, "query_start_time": ts(f"2026-10-20 {start}"), "query_end_time": ts(f"2026-10-20 {end}")}


def test_pauses_within_and_between_hours(spark):
    rows = [span("08:00:00", "10:10:00"), span("08:30:00", "08:31:00"),  # within the longer one
            span("10:20:00", "10:30:00"),  # after a pause of exactly ten minutes
            span("12:00:00", "12:00:01"), span("12:00:00", "12:00:01"), span("13:00:00", "13:00:00")]
    got = {r.stop_after_min: (r.starts, r.running_ms / 60_000, r.busy_ms / 60_000) for r in autostop_savings(table_rows(spark, rows)).collect()}
    busy = 140 + 1 / 60
    assert {m: (starts, round(running - busy, 6), round(b - busy, 6)) for m, (starts, running, b) in got.items()} == {
        5: (3, 15, 0), 10: (3, 30, 0), 30: (2, 70, 0), 60: (2, 130, 0)}
    assert autostop_savings(table_rows(spark, rows[-1:])).count() == 0
