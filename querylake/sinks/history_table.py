"""The history table: a catalog Parquet table partitioned by ``query_start_date``.

Every day has two folders, and the catalog points to one of them.  A write puts the new content of the
days that it changes into their other folders, in its final layout, and so writes each row once.  A manifest
then lists the days, and publishing points the catalog to the new folders, one day at a time.  A
reader sees each day as it was or as it is now, never a part of it.  A publish that was cut short is
finished before the next write or cursor.  One writer at a time is assumed.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.storagelevel import StorageLevel

from querylake.functions.nested import conformed, has_struct, widened
from querylake.functions.sizing import broadcast_if_small
from querylake.functions.timefns import to_epoch_ms, ts_literal, utc_date
from querylake.operators import merge as M
from querylake.operators import repair as R
from querylake.operators.cursor import resume_cursor
from querylake.operators.filters import in_flight_horizon
from querylake.schema import COLUMN_COMMENTS, PARTITION_COLUMN, TABLE_FIELDS
from querylake.session import (
    file_sizes, list_dirs, modified_ms, new_run_id, path_exists, read_marker, remove_own_folder, work_root,
    write_marker,
)

# Size of a data file, for laying out days and for telling which are fragmented, and of a row where
# nothing is stored yet to measure it.  A task sorts the rows of a file, which take up about seven times
# as much in memory.  Most loads change a few days only, so larger files would leave most cores idle.
BYTES_PER_FILE = 16 * 1024 * 1024
BYTES_PER_ROW = 512
# Root of the second folder of each day, within the table's own; listings skip it.
SECOND = "_second"
EVOLVED_PROPERTY = "querylake.added_columns"
INCARNATION_PROPERTY = "querylake.incarnation"
SUMMARY_PROPERTY = "querylake.daily_summary"


def quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def resolve_catalog(spark: SparkSession, catalog: str | None) -> str:
    """The named catalog, which must be configured; without a name, the session catalog."""
    if not catalog or catalog == "spark_catalog":
        return "spark_catalog"
    if not spark.conf.get(f"spark.sql.catalog.{catalog}", None):
        raise ValueError(f"unknown catalog {catalog!r}: set spark.sql.catalog.{catalog}")
    return catalog


def on_days(days) -> Column:
    """Partition predicate for the given days; None stands for rows without a date."""
    dated = [d for d in days if d is not None]
    cond = F.col(PARTITION_COLUMN).isin(dated) if dated else F.lit(False)
    return cond | F.col(PARTITION_COLUMN).isNull() if None in days else cond


@dataclass
class MergeReport:
    """What one upsert did."""
    window_start: object
    floor: date
    fetched: int
    updated: int
    inserted: int
    unchanged: int
    total: int
    touched_days: list = field(default_factory=list)
    day_counts: list = field(default_factory=list)  # (day, rows_before, rows_after)


class HistoryTable:
    """Handle on one history table, addressed as catalog.schema.table."""

    #: Column that the rows of a day are sorted by.
    CLUSTERED_BY = "query_start_time"

    def __init__(self, spark: SparkSession, catalog: str | None, schema: str, table: str,
                 schema_location: str | None = None):
        self.spark = spark
        self.catalog = resolve_catalog(spark, catalog)
        self.schema = schema
        self.table = table
        self.schema_location = schema_location
        self.name = ".".join(quote(p) for p in (self.catalog, schema, table))

    # ---- catalog -----------------------------------------------------------------------

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(f"{self.catalog}.{self.schema}.{self.table}")

    def create_if_absent(self) -> None:
        """Create the schema and the empty, commented, date-partitioned table if absent;
        an existing table keeps its data."""
        loc = f" LOCATION {_sql_string(self.schema_location)}" if self.schema_location else ""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote(self.catalog)}.{quote(self.schema)}{loc}")
        cols = [f"{quote(n)} {t.simpleString().upper()} COMMENT {_sql_string(COLUMN_COMMENTS[n])}"
                for n, t in TABLE_FIELDS]
        cols.append(f"{quote(PARTITION_COLUMN)} DATE COMMENT "
                    f"{_sql_string(COLUMN_COMMENTS[PARTITION_COLUMN])}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(cols)}) USING parquet "
            f"OPTIONS ('partitionOverwriteMode' = 'dynamic') "
            f"PARTITIONED BY ({quote(PARTITION_COLUMN)}) "
            f"TBLPROPERTIES ({_sql_string(INCARNATION_PROPERTY)} = {_sql_string(new_run_id())})")

    def reset(self) -> None:
        """Drop the table and its data (and its companions: the streaming load's record order
        and the daily summary), and recreate it empty in the base schema."""
        for suffix in ("__record_order", "__daily"):
            companion = (self.catalog, self.schema, self.table + suffix)
            self.spark.sql(f"DROP TABLE IF EXISTS {'.'.join(map(quote, companion))}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.create_if_absent()

    def _properties(self) -> dict:
        return {r["key"]: r["value"] for r in
                self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}

    def incarnation(self) -> str:
        """Id given to the table when it was (re)created; a reset starts a new one, so
        stream progress saved for an older incarnation is never reused."""
        return self._properties().get(INCARNATION_PROPERTY, "initial")

    def keeps_summary(self) -> bool:
        """Whether a daily summary follows this table."""
        return SUMMARY_PROPERTY in self._properties()

    def _summary(self):
        from querylake.sinks.daily_summary import DailySummary

        return DailySummary(self)

    def _added_columns(self) -> list[str]:
        raw = self._properties().get(EVOLVED_PROPERTY, "")
        return [c for c in raw.split(",") if c]

    def read(self) -> DataFrame:
        """All rows; columns in table order with the partition column after the columns
        the table was created or adopted with, and later-added columns after it."""
        df = self.spark.table(self.name)
        added = self._added_columns()
        data = [c for c in df.columns if c != PARTITION_COLUMN and c not in added]
        return df.select(*data, PARTITION_COLUMN, *[c for c in added if c in df.columns])

    def scan(self) -> DataFrame:
        """The table as readers see it: every row, without the partition column."""
        return self.read().drop(PARTITION_COLUMN)

    def types(self) -> dict[str, str]:
        return dict(self.spark.table(self.name).dtypes)

    def add_columns(self, columns: list[tuple[str, str]], track: bool = True) -> None:
        """Add columns (name, Spark SQL type) before rows that carry them are written."""
        if not columns:
            return
        spec = ", ".join(f"{quote(n)} {t}" for n, t in columns)
        self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({spec})")
        if track:
            added = self._added_columns() + [n for n, _ in columns]
            self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES "
                           f"({_sql_string(EVOLVED_PROPERTY)} = {_sql_string(','.join(added))})")

    def widen_columns(self, batch: DataFrame) -> DataFrame:
        """Adopt the fields that a batch's structs have and the table's lack; older rows read NULL
        in them.  Returns the batch in the table's types."""
        stored = {f.name: f for f in self.spark.table(self.name).schema.fields}
        have = {f.name: f.dataType for f in batch.schema.fields
                if f.name in stored and has_struct(stored[f.name].dataType)}
        want = {c: widened(stored[c].dataType, t) for c, t in have.items()}
        wider = {c: t for c, t in want.items() if t.simpleString() != stored[c].dataType.simpleString()}
        if wider:
            fields = [StructField(n, wider.get(n, f.dataType), True, f.metadata)
                      for n, f in stored.items() if n != PARTITION_COLUMN]
            # No SQL statement adds a field to a column of a Parquet table; the catalog itself can.
            jvm = self.spark._jvm
            option = jvm.scala.Option
            table = jvm.org.apache.spark.sql.catalyst.TableIdentifier(
                self.table, option.apply(self.schema), option.apply(self.catalog))
            self.spark._jsparkSession.sessionState().catalog().alterTableDataSchema(
                table, jvm.org.apache.spark.sql.types.DataType.fromJson(StructType(fields).json()))
            self.spark.catalog.refreshTable(self.name)
        changed = {c: conformed(F.col(c), have[c], want[c]) for c in want
                   if have[c].simpleString() != want[c].simpleString()}
        return batch.withColumns(changed) if changed else batch

    def partitions(self) -> list[date | None]:
        """Day partitions present in the catalog (None is the partition of NULL dates)."""
        out = []
        for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect():
            value = r[0].split("=", 1)[1]
            out.append(None if value == "__HIVE_DEFAULT_PARTITION__" else date.fromisoformat(value))
        return out

    def adopt(self, rows: DataFrame) -> None:
        """Take over rows of a history table an earlier loader left (its partition column
        included); columns beyond the base schema are added to the table first."""
        self.create_if_absent()
        have = set(self.types())
        extra = [(c, t) for c, t in rows.dtypes if c not in have]
        self.add_columns(extra, track=False)
        publish_id = "adopt-" + new_run_id()
        counts = {r[0]: r["count"] for r in rows.groupBy(PARTITION_COLUMN).count().collect()}
        # Days get as many files as the rows take up where they are read from, so no compaction follows.
        each = sum(sum(file_sizes(self.spark, f)) for f in rows.inputFiles()) / max(1, sum(counts.values()))
        self.stage(rows, list(counts), publish_id, counts, sizes={d: n * each for d, n in counts.items()} if each else None)
        self.publish_staged(publish_id)

    # ---- cursor ------------------------------------------------------------------------

    def cursor(self, as_of, backfill_period: str, lookback_days: int = 3) -> DataFrame:
        """Resume cursor of the stored table, scanning only the days that can decide it:
        those from the earlier of the in-flight horizon and the latest stored day, and the
        partition of rows without a date.  A table with a daily summary isn't scanned at all."""
        if self.keeps_summary():
            return self._summary().cursor(as_of, backfill_period, lookback_days)
        days = [d for d in self.partitions() if d is not None]
        rows = self.read()
        undated = F.col(PARTITION_COLUMN).isNull()
        if days:
            horizon_day = in_flight_horizon(as_of, lookback_days).date()
            rows = rows.where(
                (F.col(PARTITION_COLUMN) >= F.lit(min(horizon_day, max(days)))) | undated)
        else:
            rows = rows.where(undated)
        return resume_cursor(rows, as_of, backfill_period, lookback_days)

    # ---- writes ------------------------------------------------------------------------

    def _staging_root(self) -> str:
        """Folder of this incarnation's stagings: what was staged before a reset is never
        published into the new table."""
        safe = f"{self.catalog}.{self.schema}.{self.table}".replace("/", "_")
        return f"{work_root(self.spark)}/staging/{safe}/{self.incarnation()}"

    def _applied_marker(self, publish_id: str) -> str:
        return f"{self._staging_root()}_applied/{publish_id}"

    def was_applied(self, publish_id: str) -> bool:
        """Whether an upsert with this caller-given id has been published."""
        return path_exists(self.spark, self._applied_marker(publish_id))

    def _folders(self) -> dict:
        """The folder that holds each day's files, from a file listing alone."""
        return {_day_of(f): f.rsplit("/", 1)[0] for f in self.spark.table(self.name).inputFiles()}

    def _cuts(self, rows: DataFrame, files: dict) -> dict:
        """The starts (in microseconds) at which the files of each day of several files end."""
        if dict(rows.dtypes)[self.CLUSTERED_BY] != "timestamp":
            return {}
        steps = 8 * max(files.values())
        start = F.unix_micros(self.CLUSTERED_BY)
        found = (rows.where(on_days(files)).groupBy(PARTITION_COLUMN)
                 .agg(F.percentile_approx(start, [i / steps for i in range(1, steps)], 20 * steps)).collect())
        return {day: [at[round(i * steps / files[day]) - 1] for i in range(1, files[day])]
                for day, at in found if at}

    def _laid_out(self, rows: DataFrame, files: dict, carried: list | None = None) -> DataFrame:
        """``rows`` in one partition per file, whatever the number of days, in one pass: each file of a day
        has a range of starts.  Rows of one start at which files meet are dealt out by key, as are those
        without a start, so many of them don't end up in one file."""
        rows = rows.where(on_days(files))
        large = {d: n for d, n in files.items() if n > 1}
        cuts = self._cuts(rows, large) if large else {}
        places, first = [], 0
        for day, n in files.items():
            places.append((day, first, n, cuts.get(day)))
            first += n
        places = self.spark.createDataFrame(places, "_day date, _first int, _files int, _cuts array<bigint>")
        dealt = F.xxhash64(M.KEY)
        if cuts:
            start = F.unix_micros(self.CLUSTERED_BY)
            before = F.size(F.filter("_cuts", lambda cut: cut < start))
            meeting = F.size(F.filter("_cuts", lambda cut: cut == start))
            place = F.when(F.col("_cuts").isNull() | start.isNull(), F.pmod(dealt, F.col("_files"))).otherwise(
                before + F.pmod(dealt, meeting + 1))
        else:
            place = F.pmod(dealt, F.col("_files"))
        placed = (rows.join(F.broadcast(places), F.col(PARTITION_COLUMN).eqNullSafe(F.col("_day")))
                  .withColumn("_file", (F.col("_first") + place).cast("int"))
                  .drop("_day", "_first", "_files", "_cuts").repartitionById(first, "_file"))
        if M.ORIGIN in rows.columns:
            placed = M.without_replaced(placed, "_file", PARTITION_COLUMN, self.CLUSTERED_BY, carried=carried or [])
        return placed.drop("_file").sortWithinPartitions(PARTITION_COLUMN, self.CLUSTERED_BY)

    def stage(self, rows: DataFrame, days: list, publish_id: str, counts: dict | None = None,
              once: bool = False, sizes: dict | None = None,
              bytes_per_file: int | None = None, carried: list | None = None) -> None:
        """Write the new content of ``days`` beside the present one, then a manifest of where
        each day's rows are.  Days without rows are dropped when published.

        ``rows`` may be those of :func:`querylake.operators.merge.with_replacements`, whose batch lacks
        the columns ``carried``.
        ``counts`` has the rows of each day, ``sizes`` their expected bytes where known.  With
        ``once`` the publish is remembered, see :meth:`was_applied`."""
        if counts is None:
            counts = {r[0]: r["count"] for r in rows.groupBy(PARTITION_COLUMN).count().collect()}
        target = bytes_per_file or BYTES_PER_FILE
        files = {d: max(1, round((sizes or {}).get(d, n * BYTES_PER_ROW) / target))
                 for d, n in counts.items() if n}
        root = self.location()
        present = self._folders()
        to_second = {d: f"/{SECOND}/" not in present[d] if d in present else False for d in files}
        rows = rows.select(*self.spark.table(self.name).columns, *[c for c in rows.columns if c == M.ORIGIN])
        # A write to the table's own folder drops cached rows that were read from it, so it comes last.
        for second in sorted(set(to_second.values()), reverse=True):
            chosen = {d: n for d, n in files.items() if to_second[d] == second}
            (self._laid_out(rows, chosen, carried).write.partitionBy(PARTITION_COLUMN)
             .option("partitionOverwriteMode", "dynamic").mode("overwrite")
             .parquet(f"{root}/{SECOND}" if second else root))
        write_marker(self.spark, f"{self._staging_root()}/{publish_id}/_MANIFEST", json.dumps(
            {"first": _iso(d for d in files if not to_second[d]),
             "second": _iso(d for d in files if to_second[d]),
             "dropped": _iso(d for d in days if d not in files), "once": once}))

    def publish_staged(self, publish_id: str) -> bool:
        """Publish a complete staging (idempotent); discard an incomplete one."""
        folder = f"{self._staging_root()}/{publish_id}"
        manifest = read_marker(self.spark, folder + "/_MANIFEST")
        if manifest is None:
            remove_own_folder(self.spark, folder)
            return False
        m = json.loads(manifest)
        root = self.location()
        present = set(self.partitions())
        for place, days in ((root, _days(m["first"])), (f"{root}/{SECOND}", _days(m["second"]))):
            for d in days:
                name = "__HIVE_DEFAULT_PARTITION__" if d is None else d.isoformat()
                location = _sql_string(f"{place}/{PARTITION_COLUMN}={name}")
                change = (f"{_partition(d)} SET LOCATION" if d in present
                          else f"ADD {_partition(d)} LOCATION")
                self.spark.sql(f"ALTER TABLE {self.name} {change} {location}")
        for d in _days(m["dropped"]):
            self._drop_day(d)
        self.spark.catalog.refreshTable(self.name)  # a folder may have held other files before
        if self.keeps_summary():
            self._summary().refresh(_days(m["first"] + m["second"] + m["dropped"]))
        if m.get("once"):
            write_marker(self.spark, self._applied_marker(publish_id), "")
        remove_own_folder(self.spark, folder)
        return True

    def _drop_day(self, day: date | None) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {_partition(day)}")

    def finish_pending(self) -> int:
        """Publish stagings left by an interrupted run, in the order they were staged;
        returns how many were finished."""
        done = 0
        root = self._staging_root()
        if path_exists(self.spark, root):
            pending = list_dirs(self.spark, root)
            staged_at = {p: modified_ms(self.spark, f"{root}/{p}/_MANIFEST") for p in pending}
            for pid in sorted(pending, key=lambda p: (staged_at[p] is not None, staged_at[p] or 0)):
                done += int(self.publish_staged(pid))
        return done

    def has_staging(self, publish_id: str) -> bool:
        return read_marker(self.spark,
                           f"{self._staging_root()}/{publish_id}/_MANIFEST") is not None

    def upsert(self, batch: DataFrame, window_start=None, include_undated: bool = False,
               floor: date | None = None, publish_id: str | None = None,
               count_table: bool = True) -> MergeReport:
        """Write ``batch`` (shaped rows, at most one per non-NULL query_id) so the table
        holds each query's latest state; never deletes rows.

        Only stored rows on or after the floor can match: the UTC date of ``window_start``,
        or of the batch's earliest start when neither is given.  With ``include_undated``
        stored rows without a start date can match too.  Only days that gain, lose or change
        rows are staged and rewritten.  ``count_table`` adds the table's row counts to the
        report.  With a ``publish_id`` the batch is applied once: repeating the call changes
        nothing, not even for rows without a query_id.
        """
        self.finish_pending()
        once = publish_id is not None
        if once and self.was_applied(publish_id):
            batch = batch.limit(0)
        publish_id = publish_id or new_run_id()
        types = self.types()
        self.add_columns([(c, t) for c, t in batch.dtypes
                          if c not in types and c != PARTITION_COLUMN])
        batch = self.widen_columns(self._without_erased(batch))
        types = self.types()
        held = None if batch.is_cached else batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return self._merge(batch, types, window_start, include_undated, floor, publish_id,
                               count_table, once)
        finally:
            if held is not None:
                held.unpersist()

    def _merge(self, batch: DataFrame, types: dict, window_start, include_undated: bool,
               floor: date | None, publish_id: str, count_table: bool, once: bool) -> MergeReport:
        # One pass over the batch: earliest day, keyed rows, and the days it writes into.
        day = utc_date(F.col("query_start_time"))
        profile = batch.agg(F.min(day).alias("first_day"),
                            F.count(F.lit(1)).alias("rows"),
                            F.collect_set(day).alias("days"),
                            F.max(day.isNull().cast("int")).alias("undated")).collect()[0]
        if floor is None and window_start is not None:
            floor = utc_day(window_start)
        if profile["rows"] == 0:
            total = self.spark.table(self.name).count() if count_table else None
            return MergeReport(window_start=window_start, floor=floor, fetched=0, updated=0,
                               inserted=0, unchanged=total, total=total)
        if floor is None:
            floor = profile["first_day"]
        # Days the batch writes into below the floor (or the NULL-date day when it is not
        # in scope) are rewritten too, so their stored rows must come along unchanged.
        low_days = [d for d in profile["days"] if d < floor]
        if profile["undated"] and not include_undated:
            low_days.append(None)

        stored = self.read()
        scope = M.merge_scope(stored, floor, include_undated)
        bystanders = stored.where(on_days(low_days)) if low_days else None
        # Full rows are read only of days that change: those the batch writes into and those
        # that hold one of its keys, which a scan of the keys alone finds.
        keys = batch.where(F.col(M.KEY).isNotNull()).select(M.KEY)
        matched = (scope.select(M.KEY, PARTITION_COLUMN)
                   .join(broadcast_if_small(keys), M.KEY, "left_semi")
                   .select(PARTITION_COLUMN).distinct().collect())
        changing = {r[0] for r in matched} | set(profile["days"])
        if profile["undated"]:
            changing.add(None)
        # Only what tells rows apart, and what the batch lacks of stored ones, takes part in the join.
        carried = [c for c in stored.columns if c != PARTITION_COLUMN and c not in batch.columns]
        narrow = [M.KEY, PARTITION_COLUMN, *carried, F.col("query_start_time").alias(M.STORED_START)]
        classified = M.classify(scope.where(on_days(changing)).select(*narrow), batch.select(M.KEY, "query_start_time"),
                                types | {M.STORED_START: "timestamp"},
                                bystanders.select(*narrow) if low_days else None).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stats = (classified.groupBy(M.ACTION, M.STORED_DATE, PARTITION_COLUMN)
                     .agg(F.count(F.lit(1)).alias("n")).collect())
            done = {M.UPDATE: 0, M.KEEP: 0, M.INSERT: 0}
            touched: set = set()
            before: dict = {}
            after: dict = {}
            for r in stats:
                act, old, new, n = r[M.ACTION], r[M.STORED_DATE], r[PARTITION_COLUMN], r["n"]
                done[act] += n
                if act != M.INSERT:
                    before[old] = before.get(old, 0) + n
                after[new] = after.get(new, 0) + n
                if act == M.UPDATE:
                    touched.update([old, new])
                elif act == M.INSERT:
                    touched.add(new)
            touched_days = sorted(touched, key=lambda d: (d is not None, d))
            if touched_days:
                counts = {d: after.get(d, 0) for d in touched_days}
                self.stage(M.with_replacements(stored, classified, batch), touched_days, publish_id, counts, once,
                           self._expected(counts, before), carried=carried)
        finally:
            classified.unpersist()
        if touched_days:
            self.publish_staged(publish_id)
        total_after = self.spark.table(self.name).count() if count_table else None
        batch_days = {r[PARTITION_COLUMN] for r in stats if r[M.ACTION] != M.KEEP}
        day_counts = sorted(((d, before.get(d, 0), after.get(d, 0)) for d in batch_days
                             if d is not None), key=lambda t: t[0])
        return MergeReport(
            window_start=window_start if window_start is not None else floor, floor=floor,
            fetched=profile["rows"],
            updated=done[M.UPDATE], inserted=done[M.INSERT],
            unchanged=(None if total_after is None
                       else total_after - done[M.INSERT] - done[M.UPDATE]),
            total=total_after,
            touched_days=touched_days, day_counts=day_counts)

    def repair(self, latest: DataFrame) -> list:
        """Leave one row of each query stored more than once, and give unfinished ones the final
        state that has landed, however old they are.  ``latest`` has each query's latest record in
        table columns.  Rows without a query_id stay.  Returns the days rewritten; a second run
        finds none."""
        self.finish_pending()
        stored = self.read()
        keys = R.keys_to_repair(stored, latest).persist(StorageLevel.MEMORY_AND_DISK)
        rows = R.repaired_rows(stored, keys, latest).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            day = F.col(PARTITION_COLUMN)
            moved = stored.join(broadcast_if_small(keys), M.KEY, "left_semi").select(day)
            days = [r[0] for r in moved.union(rows.select(day)).distinct().collect()]
            if not days:
                return []
            held = stored.where(on_days(days))
            others = held.where(F.col(M.KEY).isNotNull()).join(broadcast_if_small(keys), M.KEY, "left_anti")
            content = held.where(F.col(M.KEY).isNull()).unionByName(others).unionByName(rows)
            publish_id = "repair-" + new_run_id()
            self.stage(content, days, publish_id, sizes={d: size for d, _, size in self.file_layout()})
        finally:
            rows.unpersist()
            keys.unpersist()
        self.publish_staged(publish_id)
        return days

    # ---- purge -------------------------------------------------------------------------

    def _erased_name(self) -> str:
        return ".".join(quote(p) for p in (self.catalog, self.schema, f"{self.table}__erased"))

    def _without_erased(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those run by or as a user whom a purge has erased."""
        if not self.spark.catalog.tableExists(f"{self.catalog}.{self.schema}.{self.table}__erased"):
            return rows
        erased = broadcast_if_small(self.spark.table(self._erased_name()).distinct())
        for column in ("user_id", "executed_as_user_id"):
            rows = rows.join(erased, rows[column] == erased["erased_id"], "left_anti")
        return rows

    def purge(self, started_before=None, erased_users=None) -> list:
        """Delete queries that started before an instant, and all that were run by or as the erased users.
        Later writes leave those users' rows out, also after a reset.  Returns the days that lost
        rows; a second run finds none.

        Every such day is written to both of its folders, so that no file keeps what was deleted."""
        self.finish_pending()
        gone = F.lit(False)
        if started_before is not None:
            gone = F.coalesce(F.col("query_start_time") < ts_literal(started_before), F.lit(False))
        if erased_users:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self._erased_name()} (erased_id BIGINT) USING parquet")
            ids = self.spark.createDataFrame([(int(u),) for u in erased_users], "erased_id bigint")
            ids.join(self.spark.table(self._erased_name()), "erased_id", "left_anti").coalesce(1).write.insertInto(self._erased_name())
            for column in ("user_id", "executed_as_user_id"):
                gone = gone | F.coalesce(F.col(column).isin([int(u) for u in erased_users]), F.lit(False))
        days = [r[0] for r in self.read().where(gone).select(PARTITION_COLUMN).distinct().collect()]
        for _ in range(2 if days else 0):
            publish_id = "purge-" + new_run_id()
            self.stage(self.read().where(on_days(days) & ~gone), days, publish_id,
                       sizes={d: size for d, _, size in self.file_layout()})
            self.publish_staged(publish_id)
        root = self.location()
        for day in set(days) - set(self.partitions()):
            for place in (root, f"{root}/{SECOND}"):  # dropping a day deletes the folder that it points to
                name = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
                location = _sql_string(f"{place}/{PARTITION_COLUMN}={name}")
                self.spark.sql(f"ALTER TABLE {self.name} ADD {_partition(day)} LOCATION {location}")
                self._drop_day(day)
        return days

    def _expected(self, counts: dict, before: dict) -> dict:
        """The bytes that days of ``counts`` rows will have, judged by the ``before`` rows they hold now."""
        held = {d: size for d, _, size in self.file_layout() if before.get(d)}
        if not held:
            return {}
        each = sum(held.values()) / sum(before[d] for d in held)
        return {d: n * (held[d] / before[d] if d in held else each) for d, n in counts.items()}

    # ---- compaction --------------------------------------------------------------------

    def location(self) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return next(r["data_type"] for r in rows if r["col_name"] == "Location")

    def file_layout(self) -> list[tuple]:
        """Per day partition: (day, data files, bytes), from a file listing alone (no scan
        of the data)."""
        out = []
        for day, folder in self._folders().items():
            sizes = file_sizes(self.spark, folder)
            out.append((day, len(sizes), sum(sizes)))
        return out

    def compact(self, bytes_per_file: int | None = None) -> list:
        """Rewrite fragmented days into files clustered by start time; rows do not change.
        A day needs it when it holds more files than its size calls for."""
        self.finish_pending()
        target = bytes_per_file or BYTES_PER_FILE
        need = {d: size for d, files, size in self.file_layout() if files > math.ceil(size / target)}
        if not need:
            return []
        publish_id = "compact-" + new_run_id()
        rows = self.spark.table(self.name).where(on_days(need))
        self.stage(rows, list(need), publish_id, dict.fromkeys(need, 1), sizes=need,
                   bytes_per_file=target)
        self.publish_staged(publish_id)
        return list(need)


def _partition(day: date | None) -> str:
    value = "NULL" if day is None else f"DATE'{day.isoformat()}'"
    return f"PARTITION ({quote(PARTITION_COLUMN)} = {value})"


def _day_of(file: str) -> date | None:
    """The day that a data file belongs to, by its folder's name."""
    value = file.rsplit("/", 2)[1].partition("=")[2]
    return None if value == "__HIVE_DEFAULT_PARTITION__" else date.fromisoformat(value)


def _iso(days) -> list:
    return [None if d is None else d.isoformat() for d in days]


def _days(values) -> list:
    return [None if v is None else date.fromisoformat(v) for v in values]


def utc_day(instant) -> date:
    """UTC calendar date of an instant (the merge floor of a window start)."""
    return date.fromordinal(date(1970, 1, 1).toordinal() + to_epoch_ms(instant) // 86_400_000)
