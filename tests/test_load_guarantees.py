"""What loads guarantee: any driver time zone, each micro-batch once, clean resets, settled compaction."""

import json
import os
import subprocess
import sys

from pyspark.sql import functions as F

from querylake.plans.settings import LoaderSettings
from querylake.schema import PARTITION_COLUMN
from querylake.session import new_run_id, work_root
from querylake.streaming.continuous import MicroBatchUpsert

from .rows import feed_rows, new_table, ts

SETTINGS = LoaderSettings("spark_catalog", "observe", "h", pipeline_mode="continuous")

WINDOW = """
import sys
from pyspark.sql import SparkSession
from querylake.plans import jobs
from querylake.plans.loader import QueryHistoryLoader
from querylake.plans.settings import read_run_config
folder, work = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC").config("spark.sql.warehouse.dir", work + "/w")
         .config("spark.checkpoint.dir", work + "/c").getOrCreate())
s, table = jobs.private_table(spark, jobs.setting(spark, folder, 1), folder)
loader = QueryHistoryLoader(spark, s, jobs.landing(spark, folder), schema_location=table.schema_location)
print("WINDOW", *[t.isoformat() for t in loader.window()])
"""


def test_window_does_not_depend_on_the_process_time_zone(sf0001, tmp_path):
    windows = []
    for zone in ("UTC", "Asia/Tokyo"):
        work = tmp_path / zone.replace("/", "-")
        work.mkdir()
        run = subprocess.run([sys.executable, "-c", WINDOW, sf0001, str(work)], cwd=os.getcwd(), env=os.environ | {"TZ": zone}, capture_output=True, text=True, timeout=200)
        windows.append([line for line in run.stdout.splitlines() if line.startswith("WINDOW")])
    assert windows[0] and windows[0] == windows[1]


def test_cursor_sees_in_flight_rows_without_a_partition_date(spark):
    table = new_table(spark, [{"query_id": "a", "status": "FINISHED", "query_start_time": ts("2026-10-20 10:00:00")}])
    undated = table.read().withColumn("query_id", F.lit("b")).withColumn("status", F.lit("RUNNING"))
    undated = undated.withColumn("query_start_time", F.lit(ts("2026-10-20 08:00:00"))).withColumn(PARTITION_COLUMN, F.lit(None).cast("date"))
    undated.checkpoint().write.insertInto(table.name, overwrite=True)
    row = table.cursor("2026-10-21 12:00:00", "7 days").select(F.unix_millis("window_start")).first()
    assert row[0] == int(ts("2026-10-20 08:00:00").timestamp() * 1000)


def _manifest(spark, rows):
    path = f"{work_root(spark)}/fetches-{new_run_id()}"
    spark.createDataFrame(rows, "fetch_id long, window_end_ms long").withColumn("landed_at", F.current_timestamp()).write.parquet(path)
    return path


def _ms(text):
    return int(ts(text).timestamp() * 1000)


def test_replayed_micro_batch_adds_nothing(spark):
    table = new_table(spark)
    handler = MicroBatchUpsert(table, SETTINGS, _manifest(spark, [(1, _ms("2026-10-15 00:00:00"))]))
    batch = feed_rows(spark, [{"query_id": None, "fetch_id": 1, "query_start_time_ms": _ms("2026-10-14 09:00:00")},
                              {"query_id": "a", "fetch_id": 1, "query_start_time_ms": _ms("2026-10-14 10:00:00")}])
    handler(batch, 0)
    handler(batch, 0)
    assert table.read().count() == 2


def test_stream_replaces_a_row_stored_on_an_earlier_day(spark):
    table = new_table(spark, [{"query_id": "a", "status": "RUNNING", "query_start_time": ts("2026-10-10 10:00:00")}])
    handler = MicroBatchUpsert(table, SETTINGS, _manifest(spark, [(1, _ms("2026-10-15 00:00:00"))]))
    handler(feed_rows(spark, [{"query_id": "a", "fetch_id": 1, "status": "FINISHED", "query_start_time_ms": _ms("2026-10-14 10:00:00")}]), 0)
    assert [r.status for r in table.read().collect()] == ["FINISHED"]


def test_reset_leaves_nothing_of_a_pending_staging(spark):
    table = new_table(spark, [{"query_id": "old", "query_start_time": ts("2026-10-10 10:00:00")}])
    days = [r[0] for r in table.read().select(PARTITION_COLUMN).distinct().collect()]
    table.stage(table.read(), days, "interrupted")
    table.reset()
    assert table.finish_pending() == 0
    assert table.read().count() == 0


def test_compaction_settles(spark):
    rows = [{"query_id": str(n), "query_text": os.urandom(400).hex(), "query_start_time": ts(f"2026-10-10 10:{n % 60:02}:00")} for n in range(600)]
    table = new_table(spark, rows)
    table.read().select(*spark.table(table.name).columns).repartition(9).checkpoint().write.insertInto(table.name, overwrite=True)
    before = {r.query_id for r in table.read().collect()}
    assert table.file_layout()[0][1] == 9
    assert table.compact(bytes_per_file=100_000)
    assert 1 < table.file_layout()[0][1] < 9
    assert table.compact(bytes_per_file=100_000) == []
    assert {r.query_id for r in table.read().collect()} == before
