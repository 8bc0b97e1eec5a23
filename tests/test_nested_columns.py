"""Struct columns that gain fields (rows are made up for the tests)."""

from pyspark.sql import functions as F

from querylake.plans import jobs

from .helpers import data_dir, spark_rows
from .rows import new_table, table_rows, ts

DAY = "2026-10-20 08:00:00"


def batch(spark, ids, io):
    rows = table_rows(spark, [{"query_id": i, "status": "FINISHED", "query_start_time": ts(DAY)} for i in ids])
    return rows.drop("query_start_date").withColumn("io", F.expr(io))


def test_structs_gain_fields_at_any_depth(spark):
    table = new_table(spark, [{"query_id": "old", "query_start_time": ts(DAY)}])
    table.upsert(batch(spark, ["a", "b"], "named_struct('read', 1L, 'steps', array(named_struct('n', 1)))"), DAY)
    table.upsert(batch(spark, ["b", "c"], "named_struct('steps', array(named_struct('ms', 5L, 'n', 2)), 'read', 2L, 'spilled', 3L)"), DAY)
    table.upsert(batch(spark, ["d"], "named_struct('READ', 4L)"), DAY)  # fewer fields than the table has
    table.upsert(batch(spark, ["e"], "CAST(NULL AS STRUCT<read: BIGINT, more: INT>)"), DAY)
    table.compact()
    got = {r.query_id: r.io and r.io.asDict(recursive=True) for r in table.read().collect()}
    assert got == {
        "old": None, "e": None,
        "a": {"read": 1, "steps": [{"n": 1, "ms": None}], "spilled": None, "more": None},
        "b": {"read": 2, "steps": [{"n": 2, "ms": 5}], "spilled": 3, "more": None},
        "c": {"read": 2, "steps": [{"n": 2, "ms": 5}], "spilled": 3, "more": None},
        "d": {"read": 4, "steps": None, "spilled": None, "more": None}}


def test_other_columns_are_as_without_the_struct(spark):
    folder = data_dir("odd")
    got = jobs.nested_schema_evolution(spark, folder)
    assert got.schema["io"].dataType.simpleString() == "struct<read_bytes:bigint,spilled_bytes:bigint>"
    steps = (("2026-10-14 00:00:00", jobs.RUN_CLOCK, "1"), ("2026-10-18 10:00:00", jobs.ALL_LANDED, "2"))
    plain = jobs.nested_schema_evolution(spark, folder, steps)
    assert spark_rows(got.drop("io")) == spark_rows(plain.drop("io"))
    second = plain.where("io = 2 AND try_cast(metrics['spill_to_disk_bytes'] AS BIGINT) IS NOT NULL").count()
    assert got.where("io.spilled_bytes IS NOT NULL").count() == second > 0
    assert got.where("io IS NULL").count() == plain.where("io IS NULL").count()
