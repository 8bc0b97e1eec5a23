"""Every state that queries were seen in, which the history table overwrites.

A row is a span: a query's successive sightings of one day in the same state.  It keeps the sightings, so a fetch
that lands late can split it.  Adding fetches rewrites only the days on which their windows ended, with the history
table's staged publish.  Reading joins the spans that go on from day to day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querylake.functions.sizing import broadcast_if_small
from querylake.functions.timefns import utc_date_of_ms
from querylake.operators.latest import filled_fields, status_rank
from querylake.schema import FEED_COLUMNS, PARTITION_COLUMN
from querylake.session import new_run_id
from querylake.sinks.history_table import INCARNATION_PROPERTY, HistoryTable, _sql_string, on_days, quote

# When a state was seen, and what ranks it among records seen at that time.
SIGHTING = ("seen_ms BIGINT", "fetch_id BIGINT", "is_final INT", "query_end_time_ms BIGINT", "status_rank INT", "filled INT")
SIGHTING_FIELDS = tuple(f.split()[0] for f in SIGHTING)


def sightings(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """One row per record of a known fetch, seen at the end of the fetch's window."""
    manifest = fetches.select("fetch_id", F.col("window_end_ms").alias("seen_ms"))
    seen = records.where(F.col("query_id").isNotNull()).join(broadcast_if_small(manifest), "fetch_id")
    return seen.select(
        "query_id", "status", "seen_ms", "fetch_id", F.coalesce("is_final", F.lit(False)).cast("int").alias("is_final"),
        "query_end_time_ms", status_rank(F.col("status")).alias("status_rank"), filled_fields(FEED_COLUMNS).alias("filled"))


def day_spans(seen: DataFrame) -> DataFrame:
    """Spans of each day from sightings.  Of records seen at one time the latest counts; if they tie, the status that
    sorts first, NULL last."""
    order = F.struct(*SIGHTING_FIELDS)
    tied = seen.repartition("query_id").groupBy("query_id", *SIGHTING_FIELDS).agg(F.min("status").alias("status"))
    states = tied.groupBy("query_id", "seen_ms").agg(F.max_by(F.struct("status", order.alias("sighting")), order).alias("state"))
    states = states.select("query_id", utc_date_of_ms(F.col("seen_ms")).alias(PARTITION_COLUMN), "state.*", "seen_ms")
    in_order = Window.partitionBy("query_id", PARTITION_COLUMN).orderBy("seen_ms")
    goes_on = F.lag(F.lit(True), 1, False).over(in_order) & F.lag("status").over(in_order).eqNullSafe(F.col("status"))
    return (states.withColumn("begins", (~goes_on).cast("int")).withColumn("span", F.sum("begins").over(in_order))
            .groupBy("query_id", PARTITION_COLUMN, "span")
            .agg(F.min("status").alias("status"), F.sort_array(F.collect_list("sighting")).alias("sightings")).drop("span"))


def joined_spans(spans: DataFrame) -> DataFrame:
    """``query_id``, ``status``, ``seen_from_ms`` and ``seen_to_ms`` (NULL for a query's last span) from the spans of days."""
    in_order = Window.partitionBy("query_id").orderBy("seen_from_ms")
    starts = spans.select("query_id", "status", F.col("sightings")[0]["seen_ms"].alias("seen_from_ms"))
    goes_on = F.lag(F.lit(True), 1, False).over(in_order) & F.lag("status").over(in_order).eqNullSafe(F.col("status"))
    return (starts.withColumn("goes_on", goes_on).where(~F.col("goes_on")).drop("goes_on")
            .withColumn("seen_to_ms", F.lead("seen_from_ms").over(in_order)))


class StateHistory(HistoryTable):
    """``<table>__states``; its partition column holds the day on which a state was seen."""

    CLUSTERED_BY = "query_id"

    def __init__(self, history: HistoryTable):
        super().__init__(history.spark, history.catalog, history.schema, f"{history.table}__states", history.schema_location)

    def create_if_absent(self) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (query_id STRING, status STRING, "
            f"sightings ARRAY<STRUCT<{', '.join(f.replace(' ', ': ') for f in SIGHTING)}>>, {quote(PARTITION_COLUMN)} DATE) "
            f"USING parquet PARTITIONED BY ({quote(PARTITION_COLUMN)}) "
            f"COMMENT {_sql_string('States that queries were seen in, by day')} "
            f"TBLPROPERTIES ({_sql_string(INCARNATION_PROPERTY)} = {_sql_string(new_run_id())})")

    def add(self, records: DataFrame, fetches: DataFrame) -> None:
        """Add landed fetches, in any order; one that was added before changes nothing."""
        self.finish_pending()
        days = [r[0] for r in fetches.select(utc_date_of_ms(F.col("window_end_ms"))).distinct().collect()]
        stored = self.spark.table(self.name).where(on_days(days)).select("query_id", "status", F.inline("sightings"))
        spans = day_spans(stored.unionByName(sightings(records, fetches)))
        publish_id = "states-" + new_run_id()
        counts = {r[0]: r["count"] for r in spans.groupBy(PARTITION_COLUMN).count().collect()}
        self.stage(spans, list(counts), publish_id, counts)
        self.publish_staged(publish_id)

    def read(self) -> DataFrame:
        """The spans of all queries, see :func:`joined_spans`."""
        return joined_spans(self.spark.table(self.name))
