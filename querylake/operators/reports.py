"""Reports over the history table.

Every report is a DataFrame expression over the table's rows.  Aggregates are built-in
(partial, map-side combined) so a hot warehouse or user is reduced before the shuffle;
top-k uses a row_number filter, which Spark turns into a per-task group limit ahead of the
exchange; peak concurrency is a sweep over time buckets so no (warehouse, day) lands whole
in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querylake.functions.text import error_class, fingerprint
from querylake.functions.timefns import MS_PER_DAY, MS_PER_HOUR, ts_literal, utc_date
from querylake.operators.filters import in_flight_horizon
from querylake.schema import IN_FLIGHT_STATUSES, PARTITION_COLUMN


def norm_status(c: str = "status") -> Column:
    """Status compared loosely: trimmed and upper-cased."""
    return F.upper(F.trim(F.col(c)))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def daily_warehouse_usage(rows: DataFrame) -> DataFrame:
    """Per UTC day and warehouse: queries by outcome, total and longest duration."""
    s = norm_status()
    return (rows.where(F.col("query_start_time").isNotNull())
            .groupBy(utc_date(F.col("query_start_time")).alias("day"), "warehouse_id")
            .agg(F.count(F.lit(1)).alias("queries"),
                 _count_if(s == "FINISHED").alias("finished"),
                 _count_if(s == "FAILED").alias("failed"),
                 _count_if(s == "CANCELED").alias("canceled"),
                 F.sum("duration").alias("total_duration_ms"),
                 F.max("duration").alias("max_duration_ms")))


def user_activity_summary(rows: DataFrame) -> DataFrame:
    """Per user: queries by outcome, rows produced, first and last start."""
    s = norm_status()
    return (rows.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("queries"),
                 _count_if(s == "FINISHED").alias("finished"),
                 _count_if(s == "FAILED").alias("failed"),
                 _count_if(s == "CANCELED").alias("canceled"),
                 F.sum("rows_produced").alias("rows_produced"),
                 F.min("query_start_time").alias("first_start"),
                 F.max("query_start_time").alias("last_start")))


def slowest_queries_top_k(rows: DataFrame, k: int = 10) -> DataFrame:
    """The k longest-running queries of each warehouse (exact repeats rank separately)."""
    w = Window.partitionBy("warehouse_id").orderBy(
        F.col("duration").desc(), F.col("query_id").asc_nulls_last(),
        F.col("query_start_time").asc())
    return (rows.where(F.col("warehouse_id").isNotNull() & F.col("duration").isNotNull())
            .select("warehouse_id", "query_id", "duration", "user_id", "query_start_time")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("warehouse_id", "rank", "query_id", "duration", "user_id"))


def duration_percentiles(rows: DataFrame, accuracy: int = 20_000) -> DataFrame:
    """Approximate median and 95th percentile of final queries' duration per warehouse,
    from a mergeable quantile sketch (no group is ever sorted whole)."""
    q = F.percentile_approx(F.col("duration"), [0.5, 0.95], accuracy)
    return (rows.where((F.col("is_final") == F.lit(True)) & F.col("warehouse_id").isNotNull()
                       & F.col("duration").isNotNull())
            .groupBy("warehouse_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("warehouse_id", "n", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p95")))


def daily_duration_percentiles(rows: DataFrame, accuracy: int = 20_000) -> DataFrame:
    """Per UTC day and warehouse: approximate p50, p95 and p99 of final queries' duration,
    to follow latency over time when sizing warehouses."""
    q = F.percentile_approx(F.col("duration"), [0.5, 0.95, 0.99], accuracy)
    return (rows.where((F.col("is_final") == F.lit(True)) & F.col("warehouse_id").isNotNull()
                       & F.col("duration").isNotNull() & F.col("query_start_time").isNotNull())
            .groupBy(utc_date(F.col("query_start_time")).alias("day"), "warehouse_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("day", "warehouse_id", "n", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p95"),
                    F.col("_q")[2].cast("double").alias("p99")))


def distinct_users_approx(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active users per UTC day (HyperLogLog++)."""
    return (rows.where(F.col("query_start_time").isNotNull())
            .groupBy(utc_date(F.col("query_start_time")).alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users")))


def error_message_groups(rows: DataFrame) -> DataFrame:
    """Failed queries grouped by the bracketed error class opening their message."""
    return (rows.where((norm_status() == "FAILED") & F.col("error_message").isNotNull())
            .groupBy(error_class(F.col("error_message")).alias("error_class"))
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.countDistinct("user_id").alias("users"),
                 F.max("query_start_time").alias("last_start")))


def query_fingerprints(rows: DataFrame) -> DataFrame:
    """Statements grouped by normalised text: executions, total duration, users."""
    return (rows.where(F.col("query_text").isNotNull())
            .groupBy(fingerprint(F.col("query_text")).alias("fingerprint"))
            .agg(F.count(F.lit(1)).alias("executions"),
                 F.sum("duration").alias("total_duration_ms"),
                 F.countDistinct("user_id").alias("users")))


def warehouse_concurrency_peak(rows: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Peak number of queries running at once per warehouse and UTC day.

    Each span [start, end) is cut at day boundaries into +1 / -1 events.  Events are summed
    per instant, running totals are taken within small time buckets, and the bucket
    totals carry into later buckets of the day, so the sweep never sorts a whole
    (warehouse, day) in one task.  At one instant, ends apply before starts (half-open).
    """
    s = F.unix_millis(F.col("query_start_time"))
    e = F.unix_millis(F.col("query_end_time"))
    spans = (rows.where(F.col("warehouse_id").isNotNull() & F.col("query_start_time").isNotNull()
                        & F.col("query_end_time").isNotNull())
             .select("warehouse_id", s.alias("s"), e.alias("e"))
             .where(F.col("s") < F.col("e")))
    day_lo = F.floor(F.col("s") / MS_PER_DAY)
    day_hi = F.floor((F.col("e") - 1) / MS_PER_DAY)
    per_day = spans.select("warehouse_id", "s", "e",
                           F.explode(F.sequence(day_lo, day_hi)).alias("d"))
    d0 = F.col("d") * MS_PER_DAY
    d1 = d0 + MS_PER_DAY
    cs = F.greatest(F.col("s"), d0)
    ce = F.least(F.col("e"), d1)
    events = per_day.select(
        "warehouse_id", "d",
        F.explode(F.array(
            F.struct(cs.alias("t"), F.lit(1).alias("delta")),
            F.struct(F.when(ce < d1, ce).alias("t"), F.lit(-1).alias("delta")))).alias("ev"))
    events = events.select("warehouse_id", "d", "ev.t", "ev.delta").where(F.col("t").isNotNull())
    net = events.groupBy("warehouse_id", "d", "t").agg(F.sum("delta").alias("net"))
    net = net.withColumn("b", F.floor((F.col("t") - F.col("d") * MS_PER_DAY) / bucket_ms))
    in_bucket = Window.partitionBy("warehouse_id", "d", "b").orderBy("t").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    buckets = (net.withColumn("run", F.sum("net").over(in_bucket))
               .groupBy("warehouse_id", "d", "b")
               .agg(F.max("run").alias("peak_in"), F.sum("net").alias("total")))
    before = Window.partitionBy("warehouse_id", "d").orderBy("b").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = buckets.withColumn("carry", F.coalesce(F.sum("total").over(before), F.lit(0)))
    return (carried.groupBy("warehouse_id", "d")
            .agg(F.max(F.col("carry") + F.col("peak_in")).cast("long").alias("peak"))
            .select("warehouse_id", F.date_from_unix_date(F.col("d").cast("int")).alias("day"),
                    "peak"))


def _metric(name: str) -> Column:
    """A metric of the string map as BIGINT; NULL when absent or not an integer."""
    return F.col("metrics").getItem(name).try_cast("bigint")


def warehouse_io_daily(rows: DataFrame) -> DataFrame:
    """Per UTC day and warehouse: I/O from the metrics maps, to see which warehouses read,
    spill and hit the result cache most."""
    return (rows.where(F.col("query_start_time").isNotNull() & F.col("warehouse_id").isNotNull())
            .groupBy(utc_date(F.col("query_start_time")).alias("day"), "warehouse_id")
            .agg(F.count(F.lit(1)).alias("queries"),
                 F.count("metrics").alias("with_metrics"),
                 F.sum(_metric("read_bytes")).alias("read_bytes"),
                 F.sum(_metric("rows_read_count")).alias("rows_read"),
                 F.sum(_metric("spill_to_disk_bytes")).alias("spilled_bytes"),
                 _count_if(F.col("metrics").getItem("result_from_cache") == "true")
                 .alias("cache_hits")))


def in_flight_age(rows: DataFrame, as_of, lookback_days: int = 3) -> DataFrame:
    """Stored queries still queued or running at the run clock: age and whether the
    cursor still refreshes them (exact status and start within the lookback)."""
    horizon = ts_literal(in_flight_horizon(as_of, lookback_days))
    now = ts_literal(as_of)
    refreshable = F.col("status").isin(*IN_FLIGHT_STATUSES) & (F.col("query_start_time") >= horizon)
    return (rows.where(norm_status().isin(*IN_FLIGHT_STATUSES)
                       & F.col("query_start_time").isNotNull())
            .select("query_id", "status",
                    (F.unix_millis(now) - F.unix_millis(F.col("query_start_time"))).alias("age_ms"),
                    F.coalesce(refreshable, F.lit(False)).alias("refreshable")))


def executed_as_other_user(rows: DataFrame) -> DataFrame:
    """Queries run under another identity's credentials than the issuing user's."""
    return (rows.where(F.col("user_id").isNotNull() & F.col("executed_as_user_id").isNotNull()
                       & (F.col("user_id") != F.col("executed_as_user_id")))
            .select("query_id", "user_id", "executed_as_user_id", "executed_as_user_name"))


def metrics_long_form(rows: DataFrame) -> DataFrame:
    """One row per query and metric of the stored metrics maps."""
    return (rows.select("query_id", "query_start_time",
                        F.explode("metrics").alias("metric", "value")))


def channel_usage(rows: DataFrame) -> DataFrame:
    """Daily query counts per warehouse release channel."""
    return (rows.where(F.col("query_start_time").isNotNull())
            .groupBy(utc_date(F.col("query_start_time")).alias("day"),
                     F.col("channel_used").getItem("name").alias("channel"))
            .agg(F.count(F.lit(1)).alias("queries")))


def statement_type_mix(rows: DataFrame) -> DataFrame:
    """Rows, failures and share of all rows per statement type."""
    counts = rows.groupBy("statement_type").agg(
        F.count(F.lit(1)).alias("queries"),
        _count_if(F.upper(F.col("status")) == "FAILED").alias("failed"))
    total = Window.partitionBy()
    return counts.select("statement_type", "queries", "failed",
                         (F.col("queries") / F.sum("queries").over(total)).alias("share"))


def duplicate_key_rows(rows: DataFrame) -> DataFrame:
    """Keys stored in two or more rows, with how many rows and distinct statuses."""
    return (rows.where(F.col("query_id").isNotNull())
            .groupBy("query_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct("status").alias("status_count"))
            .where(F.col("row_count") >= 2))


def partition_row_counts(rows: DataFrame) -> DataFrame:
    """Rows per day partition (NULL dates form their own row)."""
    return rows.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("row_count"))


def stale_in_flight_rows(rows: DataFrame, latest: DataFrame, as_of,
                         lookback_days: int = 3) -> DataFrame:
    """Stored rows still QUEUED or RUNNING, too old for the cursor to refresh, whose query's
    latest landed record is final.  ``latest`` is one row per query (query_id, status,
    is_final)."""
    horizon = ts_literal(in_flight_horizon(as_of, lookback_days))
    stale = rows.where(F.col("status").isin(*IN_FLIGHT_STATUSES)
                       & (F.col("query_start_time") < horizon))
    final = latest.where(F.col("is_final") == F.lit(True)).select(
        "query_id", F.col("status").alias("latest_status"))
    return (stale.join(final, "query_id", "inner")
            .select("query_id", "query_start_time", F.col("status").alias("stored_status"),
                    "latest_status"))


def load_reconciliation(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Landed queries with no stored row in their latest state: ``missing`` when the table has no
    row of the query, else ``outdated``.  ``latest`` is one landed record per query; those
    without a start are skipped.  States are compared loosely, and NULL equals NULL."""
    landed = latest.where(F.col("query_start_time_ms").isNotNull()).select(
        "query_id", F.col("query_start_time_ms").alias("start_ms"),
        F.col("status").alias("landed_status"), norm_status().alias("_landed"))
    stored = rows.where(F.col("query_id").isNotNull()).select(
        "query_id", norm_status().alias("_stored"), F.lit(True).alias("_known")).distinct()
    agrees = F.col("_known") & F.col("_stored").eqNullSafe(F.col("_landed"))
    return (landed.join(stored, "query_id", "left")
            .groupBy("query_id", "start_ms", "landed_status")
            .agg(F.max("_known").alias("_known"), F.max(agrees).alias("_agrees"))
            .where(~F.coalesce("_agrees", F.lit(False)))
            .select("query_id", F.when(F.col("_known"), "outdated").otherwise("missing").alias("issue"),
                    "start_ms", "landed_status"))


def weekly_slowdowns(rows: DataFrame) -> DataFrame:
    """Each statement shape's median duration per week (from Monday, UTC) beside that of the week
    before, for finished queries.  Medians are exact; they come from counts per duration that
    are combined before the shuffle."""
    day = utc_date(F.col("query_start_time"))
    weeks = (rows.where(F.col("query_text").isNotNull() & day.isNotNull()
                        & F.col("duration").isNotNull() & (norm_status() == "FINISHED"))
             .select(fingerprint(F.col("query_text")).alias("fingerprint"),
                     F.date_sub(day, F.weekday(day)).alias("week"), "duration")
             .groupBy("fingerprint", "week")
             .agg(F.count(F.lit(1)).alias("runs"),
                  F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration)").cast("long")
                  .alias("median_ms")))
    w = Window.partitionBy("fingerprint").orderBy("week")
    return (weeks.withColumn("previous_median_ms", F.lag("median_ms").over(w))
            .withColumn("_previous", F.lag("week").over(w))
            .where(F.col("_previous") == F.date_sub("week", 7))
            .select("fingerprint", "week", "runs", "median_ms", "previous_median_ms",
                    F.try_divide("median_ms", "previous_median_ms").alias("ratio")))


def warehouse_cost_shares(rows: DataFrame) -> DataFrame:
    """Each warehouse's busy time per UTC day, split among the users whose queries ran: while n
    queries run, each bears 1/n of the time.

    Spans are cut at full hours, so every (warehouse, hour) is worked out on its own.  There a
    clock runs that advances by 1/n; a query bears what the clock gains between its start
    and end, so a user bears the clock at their ends less the clock at their starts."""
    hour_us = 3_600_000_000
    spans = (rows.select("query_id", "user_id", "warehouse_id",
                         F.unix_micros("query_start_time").alias("s"),
                         F.unix_micros("query_end_time").alias("e"))
             .where(F.col("warehouse_id").isNotNull() & (F.col("s") < F.col("e"))).distinct())
    cut = spans.withColumn("h", F.explode(F.sequence(F.floor(F.col("s") / hour_us),
                                                     F.floor((F.col("e") - 1) / hour_us))))
    begin, end = F.greatest("s", F.col("h") * hour_us), F.least("e", (F.col("h") + 1) * hour_us)
    events = (cut.select("warehouse_id", "h", "user_id", F.explode(F.array(
                  F.struct(begin.alias("t"), F.lit(1).alias("delta")),
                  F.struct(end.alias("t"), F.lit(-1).alias("delta")))).alias("ev"))
              .groupBy("warehouse_id", "h", "user_id", F.col("ev.t").alias("t"))
              .agg(F.sum("ev.delta").alias("delta")))
    w = Window.partitionBy("warehouse_id", "h").orderBy("t")
    step = F.try_divide(F.lead("t").over(w) - F.col("t"), F.sum("delta").over(w))
    clock = (events.groupBy("warehouse_id", "h", "t").agg(F.sum("delta").alias("delta"))
             .withColumn("step", step)
             .select("warehouse_id", "h", "t", F.coalesce(
                 F.sum("step").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("clock")))
    borne = (events.join(clock, ["warehouse_id", "h", "t"])
             .groupBy(F.date_from_unix_date(F.floor(F.col("h") / 24).cast("int")).alias("day"),
                      "warehouse_id", "user_id")
             .agg((-F.sum(F.col("clock") * F.col("delta")) / 1000).alias("borne_ms")))
    total = F.sum("borne_ms").over(Window.partitionBy("day", "warehouse_id"))
    return borne.withColumn("share", F.col("borne_ms") / total)


def autostop_savings(rows: DataFrame, minutes=(5, 10, 30, 60)) -> DataFrame:
    """How long each warehouse would run, and how often start, if it stopped after so many idle minutes.

    A warehouse is busy while any query runs.  Each pause keeps it running for the pause or the setting, whichever is
    shorter; a pause as long as the setting ends in a start.  Pauses are found within hours, then between the
    hours of a warehouse, so no task sorts all queries of a busy one.
    """
    s, e = F.unix_millis("query_start_time"), F.unix_millis("query_end_time")
    spans = rows.where(F.col("warehouse_id").isNotNull()).select("warehouse_id", s.alias("s"), e.alias("e")).where("s < e")
    hour = F.explode(F.sequence(F.floor(F.col("s") / MS_PER_HOUR), F.floor((F.col("e") - 1) / MS_PER_HOUR)))
    cut = spans.withColumn("hour", hour).select(
        "warehouse_id", "hour", F.greatest("s", F.col("hour") * MS_PER_HOUR).alias("s"),
        F.least("e", (F.col("hour") + 1) * MS_PER_HOUR).alias("e")).groupBy("warehouse_id", "hour", "s").agg(F.max("e").alias("e"))

    def pauses() -> list[Column]:
        pause = F.greatest(F.col("s") - F.col("until"), F.lit(0))  # NULL before the first query
        return [c for m in minutes for c in (F.count_if(pause >= m * 60_000).alias(f"starts_{m}"),
                                             F.coalesce(F.sum(F.least(pause, F.lit(m * 60_000))), F.lit(0)).alias(f"idle_{m}"))]

    within = Window.partitionBy("warehouse_id", "hour").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    busy = F.greatest(F.col("e") - F.greatest("s", "until"), F.lit(0))
    hours = cut.withColumn("until", F.max("e").over(within)).groupBy("warehouse_id", "hour").agg(
        F.sum(busy).alias("busy_ms"), F.min("s").alias("s"), F.max("e").alias("e"), *pauses())
    between = hours.select("warehouse_id", "s", F.lag("e").over(Window.partitionBy("warehouse_id").orderBy("hour")).alias("until"))
    names = [f"{kind}_{m}" for m in minutes for kind in ("starts", "idle")]
    parts = hours.select("warehouse_id", "busy_ms", *names).unionByName(
        between.groupBy("warehouse_id").agg(F.lit(0).cast("long").alias("busy_ms"), *pauses()))
    total = parts.groupBy("warehouse_id").agg(*[F.sum(c).alias(c) for c in ("busy_ms", *names)])
    settings = F.inline(F.array(*[F.struct(
        F.lit(m).alias("stop_after_min"), (F.col(f"starts_{m}") + 1).alias("starts"),
        (F.col("busy_ms") + F.col(f"idle_{m}") + m * 60_000).alias("running_ms")) for m in minutes]))
    return total.select("warehouse_id", settings, "busy_ms")
