"""States that queries were seen in (records are made up for the tests)."""

from querylake.schema import FETCH_SCHEMA_DDL
from querylake.sinks.state_history import StateHistory

from .rows import feed_rows, new_table

HOUR, MIDNIGHT = 3_600_000, 20_000 * 86_400_000


def manifest(spark, ends):
    return spark.createDataFrame([(n, 1, None, end) + (None,) * 5 for n, end in ends.items()], FETCH_SCHEMA_DDL)


def test_fetches_give_the_same_spans_in_any_order(spark):
    ends = {1: MIDNIGHT - 2 * HOUR, 2: MIDNIGHT - HOUR, 3: MIDNIGHT + HOUR, 4: MIDNIGHT + HOUR}
    states = {"a": ["QUEUED", "RUNNING", "RUNNING", "FINISHED"], "b": ["RUNNING", None, "RUNNING", "RUNNING"]}
    rows = [{"query_id": q, "fetch_id": n, "status": s} for q, of in states.items() for n, s in enumerate(of, 1)]
    rows += [rows[0], {"query_id": None, "fetch_id": 1, "status": "FAILED"}, {"query_id": "a", "fetch_id": 9, "status": "FAILED"},
             {"query_id": "c", "fetch_id": 1, "status": "X"}, {"query_id": "c", "fetch_id": 1, "status": "W"}]
    expected = {("a", "QUEUED", ends[1], ends[2]), ("a", "RUNNING", ends[2], ends[3]), ("a", "FINISHED", ends[3], None),
                ("b", "RUNNING", ends[1], ends[2]), ("b", None, ends[2], ends[3]), ("b", "RUNNING", ends[3], None), ("c", "W", ends[1], None)}
    records = feed_rows(spark, rows)
    for groups in ([[1, 2, 3, 4]], [[4], [2], [3], [1]], [[3], [1, 4], [3], [2]]):
        history = StateHistory(new_table(spark))
        history.create_if_absent()
        for group in groups:
            history.add(records, manifest(spark, {n: ends[n] for n in group}))
        got = [tuple(r) for r in history.read().collect()]
        assert set(got) == expected and len(got) == len(expected)
