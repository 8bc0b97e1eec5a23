"""The streaming load never rolls a query back when files land out of order (made-up rows)."""

from pyspark.sql import functions as F

from querylake.plans.settings import LoaderSettings
from querylake.session import new_run_id, work_root
from querylake.streaming.continuous import continuous_ingest

from .rows import feed_rows, new_table


def _stamp(spark, folder, ms):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for f in fs.listStatus(path):
        fs.setTimes(f.getPath(), ms, ms)


def test_older_record_landing_later_does_not_win(spark):
    root = f"{work_root(spark)}/order_{new_run_id()}"
    start = 1705230000000
    newer = feed_rows(spark, [{"query_id": "a", "status": "FINISHED", "is_final": True,
                               "fetch_id": 1, "query_start_time_ms": start,
                               "query_end_time_ms": start + 5}])
    older = feed_rows(spark, [{"query_id": "a", "status": "RUNNING", "is_final": False,
                               "fetch_id": 2, "query_start_time_ms": start}])
    for df, fid, stamp in ((newer, 1, 1_000_000), (older, 2, 2_000_000)):
        folder = f"{root}/feed/fetch_id={fid}"
        df.drop("fetch_id").coalesce(1).write.parquet(folder)
        _stamp(spark, folder, stamp)
    spark.createDataFrame(
        [(1, 0, start - 10, start + 1000), (2, 0, start - 10, start + 500)],
        "fetch_id bigint, workspace_id bigint, window_start_ms bigint, window_end_ms bigint"
    ).withColumn("landed_at", F.current_timestamp()).withColumn(
        "include_metrics", F.lit(True)).withColumn("user_ids", F.lit(None).cast("array<bigint>")
    ).withColumn("warehouse_ids", F.lit(None).cast("array<string>")).withColumn(
        "landing_format", F.lit("parquet")).write.parquet(f"{root}/fetches.parquet")

    table = new_table(spark)
    settings = LoaderSettings("spark_catalog", table.schema, table.table,
                              pipeline_mode="continuous")
    q = continuous_ingest(spark, settings, f"{root}/feed", f"{root}/fetches.parquet",
                          available_now=True, max_files_per_trigger=1,
                          schema_location=table.schema_location)
    q.awaitTermination()
    assert q.lastProgress["batchId"] >= 1
    rows = table.read().collect()
    assert [(r["query_id"], r["status"]) for r in rows] == [("a", "FINISHED")]
