"""Streaming alerts: the same result for any files, micro-batches and restarts."""

import pytest

from querylake.plans import jobs
from querylake.streaming import alerts

from .helpers import data_dir, spark_rows

FOLDER = "odd"


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """The landed records in files of mixed fetches, so that records arrive out of order."""
    path = str(tmp_path_factory.mktemp("landing")) + "/feed"
    jobs.feed(spark, data_dir(FOLDER)).repartition(5, "query_start_time_ms").write.parquet(path)
    return path


def start(spark, report, landing, folder, files):
    records = alerts.read_landing(spark, landing, files)
    if report == "failures":
        return alerts.start_failure_counts(records, folder)
    return alerts.start_runaway_alerts(records, data_dir(FOLDER) + "/fetches.parquet", folder)


@pytest.mark.parametrize("report, job, read", [
    ("failures", jobs.streaming_failure_counts, alerts.failure_counts),
    ("runaways", jobs.streaming_runaway_queries, alerts.runaway_alerts)])
def test_micro_batches_and_restarts_change_nothing(spark, landing, tmp_path, report, job, read):
    folder = str(tmp_path / "report")
    assert read(spark, folder).count() == 0
    start(spark, report, landing, folder, 2).awaitTermination()
    jobs.feed(spark, data_dir(FOLDER)).limit(500).coalesce(1).write.mode("append").parquet(landing)  # lands again
    start(spark, report, landing, folder, 1).awaitTermination()
    assert spark_rows(read(spark, folder)) == spark_rows(job(spark, data_dir(FOLDER)))
