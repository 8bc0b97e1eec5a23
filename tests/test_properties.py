"""Property tests on small generated record sets (values are made up for the tests)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from querylake.operators.latest import latest_records
from querylake.schema import FEED_COLUMNS

from .rows import feed_rows

STATUSES = ["QUEUED", "RUNNING", "FINISHED", "FAILED", "CANCELED", "running", None]

record = st.fixed_dictionaries({
    "query_id": st.sampled_from(["a", "b", "c", None]),
    "fetch_id": st.sampled_from([1, 2, 3]),
    "status": st.sampled_from(STATUSES),
    "is_final": st.sampled_from([True, False, None]),
    "query_end_time_ms": st.sampled_from([None, 10, 20]),
    "query_start_time_ms": st.sampled_from([None, 1, 2]),
    "user_name": st.sampled_from([None, "u@x", "v@x"]),
})
WINDOW_END = {1: 100, 2: 300, 3: 200}


def _rank(r):
    filled = sum(r.get(c) is not None for c in FEED_COLUMNS)
    status = 2 if r["status"] == "RUNNING" else 1 if r["status"] == "QUEUED" else 0
    end = r["query_end_time_ms"]
    return (WINDOW_END[r["fetch_id"]], r["fetch_id"], int(r["is_final"] is True),
            (end is not None, end or 0), status, filled)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=12))
def test_latest_record_has_the_best_rank(spark, records):
    df = feed_rows(spark, records)
    manifest = spark.createDataFrame(list(WINDOW_END.items()), "fetch_id bigint, window_end_ms bigint")
    got = {r["query_id"]: r.asDict() for r in
           latest_records(df.join(F.broadcast(manifest), "fetch_id")).collect()}
    want = {}
    for r in records:
        if r["query_id"] is None:
            continue
        if r["query_id"] not in want or _rank(r) > _rank(want[r["query_id"]]):
            want[r["query_id"]] = r
    assert set(got) == set(want)
    for k, r in want.items():
        full = {c: got[k].get(c) for c in FEED_COLUMNS}
        full["fetch_id"] = got[k]["fetch_id"]
        assert _rank(full) == _rank(r)


stored_row = st.tuples(st.sampled_from(["a", "b", "c", "d", None]),
                       st.sampled_from([12, 13, 14, 15]), st.sampled_from(["RUNNING", "FINISHED"]),
                       st.sampled_from([None, "t1"]))
batch_row = st.tuples(st.sampled_from([13, 14, 15, 16]), st.sampled_from(["FINISHED", "FAILED"]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(stored_row, max_size=6),
       st.dictionaries(st.sampled_from(["a", "b", "c", "e", None]), batch_row, max_size=4))
def test_upsert_follows_the_rule(spark, stored, batch):
    from .rows import new_table, table_rows, ts

    def row(key, day, status):
        return {"query_id": key, "status": status,
                "query_start_time": ts(f"2024-01-{day:02d} 11:00:00")}

    table = new_table(spark)
    table.add_columns([("team", "string")], track=False)
    if stored:
        table.adopt(_with_team(spark, [row(*s[:3]) for s in stored], [s[3] for s in stored]))
    batch_rows = [row(k, d, st_) for k, (d, st_) in batch.items()]
    if batch_rows:
        table.upsert(table_rows(spark, batch_rows).drop("query_start_date"), "2024-01-14 10:00:00")

    floor = 14
    out = []
    matched = set()
    for key, day, status, team in stored:
        if key is not None and key in batch and day >= floor:
            bday, bstatus = batch[key]
            out.append((key, bday, bstatus, team))
            matched.add(key)
        else:
            out.append((key, day, status, team))
    for key, (day, status) in batch.items():
        if key is None or key not in matched:
            out.append((key, day, status, None))
    got = sorted(((r["query_id"] or ""), r["query_start_date"].day, r["status"], r["team"] or "")
                 for r in table.read().collect())
    assert got == sorted(((k or ""), d, s, t or "") for k, d, s, t in out)


def _with_team(spark, rows, teams):
    from .rows import table_rows

    df = table_rows(spark, rows)
    data = [tuple(r) + (t,) for r, t in zip(df.collect(), teams)]
    return spark.createDataFrame(data, df.schema.add("team", "string")).select(
        *[c for c in df.columns if c != "query_start_date"], "team", "query_start_date")
