"""The JSON landing ingest against Python-typed records and a DuckDB statement."""

import pandas as pd
import pytest

from querylake.plans import jobs
from querylake.plans.oracle import read_sql
from querylake.schema import FEED_FIELDS

from .helpers import assert_same, data_dir, duck
from .test_brute_force import _objects, _typed


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_json_landing_ingest_matches_sql(spark, dataset):
    folder = data_dir(dataset)
    names = [n for n, _ in FEED_FIELDS]
    rows = []
    for r, obj in _objects(spark, folder):
        typed = dict(zip(names, _typed(obj)))
        if typed["query_start_time_ms"] is None:
            continue
        typed["fetch_id"], typed["line_no"] = r["fetch_id"], r["line_no"]
        rows.append(typed)
    con = duck(folder)
    records = pd.DataFrame(rows)
    for c in ("metrics", "channel_used"):
        records[c] = records[c].astype(object)
    con.register("json_records_raw", records)
    map_type = "MAP(VARCHAR, VARCHAR)"
    casts = ", ".join(
        f"CAST({n} AS {'BIGINT' if t.simpleString() == 'bigint' else 'BOOLEAN' if t.simpleString() == 'boolean' else map_type if t.simpleString().startswith('map') else 'VARCHAR'}) AS {n}"
        if not t.simpleString().startswith("map") else
        f"CASE WHEN {n} IS NULL THEN NULL ELSE map_from_entries(list_transform(json_keys(CAST(to_json({n}) AS JSON)), lambda k: struct_pack(key := k, value := json_extract_string(CAST(to_json({n}) AS JSON), '$.\"' || k || '\"')))) END AS {n}"
        for n, t in FEED_FIELDS)
    con.execute(f"CREATE VIEW json_records AS SELECT {casts}, CAST(fetch_id AS BIGINT) AS fetch_id, "
                f"CAST(line_no AS BIGINT) AS line_no FROM json_records_raw")
    assert_same(jobs.json_landing_ingest(spark, folder), con, read_sql("json_landing_result"))
