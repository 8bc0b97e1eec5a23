"""Reports and JSON typing checked against plain-Python brute force over the same rows."""

import json
import math
import re
from collections import Counter, defaultdict

import pytest

from querylake.plans import jobs
from querylake.schema import FEED_FIELDS

from .helpers import data_dir, norm

DATASETS = ["sf0.01", "odd"]


def _json_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return json.dumps(v)


def _typed(obj):
    out = []
    for name, t in FEED_FIELDS:
        v = obj.get(name)
        kind = t.simpleString()
        if v is None:
            out.append(None)
        elif kind == "string":
            out.append(v if isinstance(v, str) else None)
        elif kind == "bigint":
            ok = isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63
            out.append(v if ok else None)
        elif kind == "boolean":
            out.append(v if isinstance(v, bool) else None)
        else:
            out.append({k: _json_text(x) for k, x in v.items()} if isinstance(v, dict) else None)
    return out


def _objects(spark, folder):
    for r in jobs.json_lines(spark, folder).collect():
        try:
            obj = json.loads(r["body"].strip())
        except (ValueError, AttributeError):
            continue
        if isinstance(obj, dict):
            yield r, obj


@pytest.mark.parametrize("dataset", DATASETS)
def test_typed_ingest_matches_python_json(spark, dataset):
    folder = data_dir(dataset)
    want = Counter(tuple(norm(x) for x in _typed(o) + [r["fetch_id"], r["line_no"]])
                   for r, o in _objects(spark, folder))
    got = Counter(tuple(norm(x) for x in row) for row in jobs.typed_ingest(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_unknown_field_counts_match_python(spark, dataset):
    folder = data_dir(dataset)
    names = {n for n, _ in FEED_FIELDS}
    want = Counter(k for _, o in _objects(spark, folder) for k in set(o) if k not in names)
    got = {r["field"]: r["lines"] for r in jobs.unknown_field_counts(spark, folder).collect()}
    assert got == dict(want)


def _fingerprint(text):
    t = re.sub(r"--[^\r\n]*", "", text)
    t = re.sub(r"/\*.*?\*/", "", t, flags=re.S)
    t = re.sub(r"'[^']*'", "?", t)
    t = re.sub(r"(?<!\w)\d+(?:\.\d+)?", "?", t)
    return re.sub(r"\s+", " ", t.lower()).strip()


@pytest.mark.parametrize("dataset", DATASETS)
def test_query_fingerprints_match_python(spark, dataset):
    folder = data_dir(dataset)
    groups = defaultdict(lambda: [0, None, set()])
    for r in jobs.stored_rows(spark, folder).collect():
        if r["query_text"] is None:
            continue
        g = groups[_fingerprint(r["query_text"])]
        g[0] += 1
        if r["duration"] is not None:
            g[1] = (g[1] or 0) + r["duration"]
        if r["user_id"] is not None:
            g[2].add(r["user_id"])
    want = {k: (v[0], v[1], len(v[2])) for k, v in groups.items()}
    got = {r["fingerprint"]: (r["executions"], r["total_duration_ms"], r["users"])
           for r in jobs.query_fingerprints(spark, folder).collect()}
    assert got == want


def test_fingerprint_folds_case_space_and_literals(spark):
    from pyspark.sql import functions as F

    from querylake.functions.text import fingerprint

    texts = ["SELECT a FROM t WHERE x = 42 AND s = 'abc' -- note\n",
             "select  a\nfrom t /* c */ where x = 7 and s = 'zz'",
             "select a from t2 where x = 1"]
    df = spark.createDataFrame([(t,) for t in texts], "q string")
    got = [r[0] for r in df.select(fingerprint(F.col("q"))).collect()]
    assert got[0] == got[1] == "select a from t where x = ? and s = ?"
    assert got[2] == "select a from t2 where x = ?"


@pytest.mark.parametrize("dataset", DATASETS)
def test_duration_percentiles_within_one_percent(spark, dataset):
    folder = data_dir(dataset)
    values = defaultdict(list)
    for r in jobs.stored_rows(spark, folder).collect():
        if r["is_final"] is True and r["warehouse_id"] is not None and r["duration"] is not None:
            values[r["warehouse_id"]].append(r["duration"])
    got = {r["warehouse_id"]: r for r in jobs.duration_percentiles(spark, folder).collect()}
    assert set(got) == set(values)
    for w, vs in values.items():
        vs.sort()
        assert got[w]["n"] == len(vs)
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            exact = vs[max(1, math.ceil(q * len(vs))) - 1]
            assert abs(got[w][col] - exact) <= 0.01 * abs(exact)


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_users_within_five_percent(spark, dataset):
    from datetime import timezone

    folder = data_dir(dataset)
    users = defaultdict(set)
    days = set()
    for r in jobs.stored_rows(spark, folder).collect():
        if r["query_start_time"] is None:
            continue
        d = r["query_start_time"].replace(tzinfo=timezone.utc).date()
        days.add(d)
        if r["user_id"] is not None:
            users[d].add(r["user_id"])
    got = {r["day"]: r["users"] for r in jobs.distinct_users_approx(spark, folder).collect()}
    assert set(got) == days
    for d in days:
        exact = len(users[d])
        assert abs(got[d] - exact) <= 0.05 * exact


@pytest.mark.parametrize("dataset", DATASETS)
def test_current_state_view_one_row_per_key(spark, dataset):
    folder = data_dir(dataset)
    stored = jobs.stored_rows(spark, folder).collect()
    best = {}
    for r in stored:
        if r["query_id"] is None:
            continue
        key = (bool(r["is_final"]), r["query_end_time"] is not None,
               r["query_end_time"] or 0, r["status"] == "RUNNING",
               r["query_start_date"] is not None, r["query_start_date"] or 0)
        if r["query_id"] not in best or key > best[r["query_id"]][0]:
            best[r["query_id"]] = (key, r)
    got = {r["query_id"]: r for r in jobs.current_state_view(spark, folder).collect()}
    assert set(got) == set(best)
    for k, (key, r) in best.items():
        g = got[k]
        gkey = (bool(g["is_final"]), g["query_end_time"] is not None, g["query_end_time"] or 0,
                g["status"] == "RUNNING", g["query_start_date"] is not None,
                g["query_start_date"] or 0)
        assert gkey == key


@pytest.mark.parametrize("dataset", DATASETS)
def test_daily_duration_percentiles_within_one_percent(spark, dataset):
    from datetime import timezone

    folder = data_dir(dataset)
    values = defaultdict(list)
    for r in jobs.stored_rows(spark, folder).collect():
        if (r["is_final"] is True and r["warehouse_id"] is not None and r["duration"] is not None
                and r["query_start_time"] is not None):
            day = r["query_start_time"].replace(tzinfo=timezone.utc).date()
            values[(day, r["warehouse_id"])].append(r["duration"])
    got = {(r["day"], r["warehouse_id"]): r
           for r in jobs.daily_duration_percentiles(spark, folder).collect()}
    assert set(got) == set(values)
    for k, vs in values.items():
        vs.sort()
        assert got[k]["n"] == len(vs)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            exact = vs[max(1, math.ceil(q * len(vs))) - 1]
            assert abs(got[k][col] - exact) <= 0.01 * abs(exact)
