"""Loads under each run setting and the parts of the upsert, against rendered DuckDB SQL."""

import pytest

from querylake.plans import jobs
from querylake.plans.oracle import load_queries

from .helpers import assert_same, data_dir, duck

VARIANTS = ["initial_backfill", "reset_and_reload", "explicit_window_reload",
            "current_user_ingest", "filtered_incremental_ingest", "upsert",
            "merge_update_matched", "merge_insert_unmatched", "merge_keep_unmatched"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", VARIANTS)
def test_load_matches_sql(spark, job, dataset):
    folder = data_dir(dataset)
    assert_same(getattr(jobs, job)(spark, folder), duck(folder), load_queries()[job])


@pytest.mark.parametrize("job", ["upsert", "merge_update_matched", "merge_insert_unmatched"])
def test_upsert_parts_at_larger_scale(spark, job):
    import os

    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert_same(getattr(jobs, job)(spark, sf), duck(sf), load_queries()[job])


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", ["merge_change_summary", "touched_days", "late_update_refresh",
                                 "multi_poll_replay"])
def test_load_reports_match_sql(spark, job, dataset):
    from querylake.plans.oracle import report_queries

    folder = data_dir(dataset)
    assert_same(getattr(jobs, job)(spark, folder), duck(folder), report_queries()[job])
