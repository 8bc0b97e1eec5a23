"""Interrupted publishes are finished by the next run; a reset discards stream progress."""

from pyspark.sql import functions as F

from querylake.operators import merge as M
from querylake.plans import jobs
from querylake.plans.loader import QueryHistoryLoader
from querylake.plans.settings import LoaderSettings
from querylake.schema import PARTITION_COLUMN
from querylake.sinks.history_table import utc_day

from .helpers import spark_rows


def test_staged_but_unpublished_merge_is_finished_before_the_next_cursor(spark, sf001):
    base = LoaderSettings("spark_catalog", "observe", "query_history",
                          as_of="2026-10-21 12:00:00")
    # Reference run: a plain load.
    s1, t1 = jobs.private_table(spark, base, sf001)
    QueryHistoryLoader(spark, s1, jobs.landing(spark, sf001),
                       schema_location=t1.schema_location).run_once()
    want = spark_rows(t1.read())

    # Interrupted run: the merged days are staged, then the process stops before publishing.
    s2, t2 = jobs.private_table(spark, base, sf001)
    loader = QueryHistoryLoader(spark, s2, jobs.landing(spark, sf001),
                                schema_location=t2.schema_location)
    lo, hi = loader.window()
    batch = loader.shaped_batch(lo, hi)
    stored = t2.read()
    classified = M.classify(M.merge_scope(stored, utc_day(lo)), batch, t2.types())
    days = [r[0] for r in classified.where(F.col(M.ACTION) != M.KEEP)
            .select(PARTITION_COLUMN).union(classified.where(F.col(M.ACTION) == M.UPDATE)
                                            .select(M.STORED_DATE)).distinct().collect()]
    t2.stage(classified.where(F.col(PARTITION_COLUMN).isin(days)).drop(M.ACTION, M.STORED_DATE),
             days, "interrupted")
    assert spark_rows(t2.read()) != want

    # The next run finishes the staged publish before computing its cursor.
    loader.prepare()
    assert spark_rows(t2.read()) == want
    assert not t2.has_staging("interrupted")


def test_incomplete_staging_is_discarded(spark, sf001):
    s, t = jobs.private_table(spark, LoaderSettings("spark_catalog", "observe", "query_history"),
                              sf001)
    before = spark_rows(t.read())
    folder = f"{t._staging_root()}/half-written"
    t.read().limit(5).write.mode("overwrite").parquet(folder + "/rows")
    assert t.finish_pending() == 0
    assert spark_rows(t.read()) == before


def test_reset_starts_a_new_incarnation(spark, sf001):
    s, t = jobs.private_table(spark, LoaderSettings("spark_catalog", "observe", "query_history"),
                              sf001)
    first = t.incarnation()
    t.reset()
    assert t.incarnation() != first
    assert t.read().count() == 0


def test_created_table_is_partitioned_and_commented(spark):
    from .rows import new_table

    t = new_table(spark)
    desc = spark.sql(f"DESCRIBE TABLE {t.name}").collect()
    cols = {r["col_name"]: r["comment"] for r in desc
            if r["col_name"] and not r["col_name"].startswith("#")}
    assert len(cols) == 21 and all(cols.values())
    info = spark.sql(f"DESCRIBE TABLE EXTENDED {t.name}").collect()
    part_rows = [r["col_name"] for r in info]
    assert "# Partition Information" in part_rows
    assert "query_start_date" in part_rows[part_rows.index("# Partition Information"):]
    t.create_if_absent()
    assert t.read().count() == 0
