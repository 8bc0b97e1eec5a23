"""Reports on small hand-built rows, including odd ones (values are made up for the tests)."""

from datetime import date

from querylake.operators import reports as R

from .rows import table_rows, ts


def _rows(spark, rows):
    return table_rows(spark, rows)


def test_concurrency_peak_half_open_spans_and_midnight(spark):
    rows = [
        # Two spans that only touch at 10:00 never run at once.
        {"query_id": "a", "warehouse_id": "w", "query_start_time": ts("2024-01-01 09:00:00"),
         "query_end_time": ts("2024-01-01 10:00:00")},
        {"query_id": "b", "warehouse_id": "w", "query_start_time": ts("2024-01-01 10:00:00"),
         "query_end_time": ts("2024-01-01 11:00:00")},
        # A span across midnight counts on both days.
        {"query_id": "c", "warehouse_id": "w", "query_start_time": ts("2024-01-01 23:00:00"),
         "query_end_time": ts("2024-01-02 01:00:00")},
        {"query_id": "d", "warehouse_id": "w", "query_start_time": ts("2024-01-02 00:30:00"),
         "query_end_time": ts("2024-01-02 00:45:00")},
        # Empty and open spans occupy nothing.
        {"query_id": "e", "warehouse_id": "w", "query_start_time": ts("2024-01-03 05:00:00"),
         "query_end_time": ts("2024-01-03 05:00:00")},
        {"query_id": "f", "warehouse_id": "w", "query_start_time": ts("2024-01-03 05:00:00")},
        {"query_id": "g", "warehouse_id": None, "query_start_time": ts("2024-01-01 09:30:00"),
         "query_end_time": ts("2024-01-01 09:40:00")},
    ]
    got = {(r["warehouse_id"], r["day"]): r["peak"]
           for r in R.warehouse_concurrency_peak(_rows(spark, rows)).collect()}
    assert got == {("w", date(2024, 1, 1)): 1, ("w", date(2024, 1, 2)): 2}


def test_error_classes(spark):
    msgs = ["[DIVIDE_BY_ZERO] Division by zero.", "[UNRESOLVED_COLUMN.WITH_SUGGESTION] x",
            "[NO_CLOSE bracket", "plain failure", " [LEADING_SPACE] x", "[]"]
    rows = [{"query_id": str(i), "status": " failed ", "error_message": m, "user_id": i % 2,
             "query_start_time": ts("2024-01-01 00:00:00")} for i, m in enumerate(msgs)]
    rows.append({"query_id": "x", "status": "FAILED", "error_message": None})
    rows.append({"query_id": "y", "status": "FINISHED", "error_message": "[IGNORED] x"})
    got = {r["error_class"]: r["failures"]
           for r in R.error_message_groups(_rows(spark, rows)).collect()}
    assert got == {"DIVIDE_BY_ZERO": 1, "UNRESOLVED_COLUMN.WITH_SUGGESTION": 1, "OTHER": 3, "": 1}


def test_top_k_ranks_repeats_and_null_keys_last(spark):
    rows = [{"query_id": q, "warehouse_id": "w", "duration": d,
             "query_start_time": ts(f"2024-01-01 0{i}:00:00")}
            for i, (q, d) in enumerate([("b", 5), ("a", 5), (None, 5), ("a", 5), ("c", 1)])]
    got = [(r["rank"], r["query_id"]) for r in
           R.slowest_queries_top_k(_rows(spark, rows), k=4).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "a"), (3, "b"), (4, None)]


def test_statement_mix_null_group_and_share(spark):
    rows = [{"query_id": "1", "statement_type": "SELECT", "status": "failed"},
            {"query_id": "2", "statement_type": "SELECT", "status": "FINISHED"},
            {"query_id": "3", "statement_type": None, "status": " FAILED"}]
    got = {r["statement_type"]: (r["queries"], r["failed"], r["share"])
           for r in R.statement_type_mix(_rows(spark, rows)).collect()}
    assert got == {"SELECT": (2, 1, 2 / 3), None: (1, 0, 1 / 3)}


def test_duplicate_keys_and_partition_counts(spark):
    rows = [{"query_id": "a", "status": "RUNNING", "query_start_time": ts("2024-01-01 01:00:00")},
            {"query_id": "a", "status": "FINISHED", "query_start_time": ts("2024-01-01 01:00:00")},
            {"query_id": "a", "status": None, "query_start_time": ts("2024-01-01 01:00:00")},
            {"query_id": None, "status": "FINISHED"}, {"query_id": None, "status": "FINISHED"},
            {"query_id": "b", "status": "FINISHED", "query_start_time": ts("2024-01-02 01:00:00")}]
    df = _rows(spark, rows)
    assert [(r["query_id"], r["row_count"], r["status_count"])
            for r in R.duplicate_key_rows(df).collect()] == [("a", 3, 2)]
    assert {r["query_start_date"]: r["row_count"] for r in R.partition_row_counts(df).collect()} \
        == {date(2024, 1, 1): 3, None: 2, date(2024, 1, 2): 1}


def test_metrics_long_form_skips_null_and_empty_maps(spark):
    rows = [{"query_id": "a", "metrics": {"k": "1", "n": None}}, {"query_id": "b", "metrics": {}},
            {"query_id": "c"}]
    got = sorted((r["query_id"], r["metric"], r["value"])
                 for r in R.metrics_long_form(_rows(spark, rows)).collect())
    assert got == [("a", "k", "1"), ("a", "n", None)]


def test_in_flight_age_and_refreshable(spark):
    rows = [{"query_id": "a", "status": "RUNNING", "query_start_time": ts("2024-01-14 12:00:00")},
            {"query_id": "b", "status": "running", "query_start_time": ts("2024-01-14 12:00:00")},
            {"query_id": "c", "status": "QUEUED", "query_start_time": ts("2024-01-01 00:00:00")},
            {"query_id": "d", "status": "RUNNING"}]
    got = {r["query_id"]: (r["age_ms"], r["refreshable"])
           for r in R.in_flight_age(_rows(spark, rows), "2024-01-15 12:00:00").collect()}
    assert got == {"a": (86_400_000, True), "b": (86_400_000, False),
                   "c": (14 * 86_400_000 + 43_200_000, False)}
