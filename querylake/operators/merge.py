"""The upsert's join: which stored rows a batch replaces, keeps or adds to.

A stored row matches a batch row when their query_ids are equal (NULL never matches) and
the stored row lies in scope: its start date is on or after the floor, the UTC date of the
load window's start.  Matched stored rows take every batch column (NULLs included) and keep
columns the batch lacks; unmatched batch rows are inserted; everything else is kept.

The batch holds at most one row per non-NULL key.  Stored rows, and the keys that none of them
has, are left-joined to it (the batch is broadcast when small, so stored rows are not
shuffled).  NULL-key rows bypass the join: they would otherwise all hash to one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querylake.functions.sizing import broadcast_if_small
from querylake.functions.timefns import utc_date
from querylake.schema import PARTITION_COLUMN

KEY = "query_id"
ACTION = "_merge_action"
STORED_DATE = "_stored_date"
STORED_START = "_stored_start"
NEW = "_new"
UPDATE, KEEP, INSERT = "update", "keep", "insert"
# Where a row of a day that is written anew comes from.
ORIGIN = "_origin"
REPLACED, STORED, BATCH, CARRIED = 0, 1, 2, 3


def scope_condition(floor: date, include_undated: bool = False) -> Column:
    """Partition predicate for stored rows that may match: start date on/after the floor."""
    cond = F.col(PARTITION_COLUMN) >= F.lit(floor)
    if include_undated:
        cond = cond | F.col(PARTITION_COLUMN).isNull()
    return cond


def merge_scope(table_rows: DataFrame, floor: date, include_undated: bool = False) -> DataFrame:
    """Stored rows allowed to match a batch."""
    return table_rows.where(scope_condition(floor, include_undated))


def result_columns(table_columns: list[str], batch_columns: list[str]) -> list[str]:
    """Table columns, then batch columns the table does not have yet."""
    return table_columns + [c for c in batch_columns if c not in table_columns]


def classify(scope: DataFrame, batch: DataFrame, table_types: dict[str, str],
             bystanders: DataFrame | None = None) -> DataFrame:
    """Every in-scope stored row and every batch row in its post-upsert form, tagged with
    ``_merge_action`` (update, keep, insert) and the stored row's old start date.

    ``scope`` holds the table's columns (partition column included); ``batch`` holds table
    columns without the partition column and may add new ones.  Shared columns are cast to
    the table's types.  ``bystanders`` are stored rows outside the scope that share a day
    with batch rows: they cannot match but are kept, so rewriting their day keeps them.
    """
    table_cols = scope.columns
    batch_cols = [c for c in batch.columns if c != PARTITION_COLUMN]
    batch = batch.select(*[
        F.col(c).cast(table_types[c]).alias(c) if c in table_types else F.col(c)
        for c in batch_cols])
    out_cols = result_columns(table_cols, batch_cols)

    # Keys that no stored row has join the stored side, so that each batch row is shuffled in full only
    # once.  They are found from the keys alone; a key stored many times is one row before the shuffle.
    s = scope.where(F.col(KEY).isNotNull())
    b = batch.where(F.col(KEY).isNotNull())
    new_keys = b.select(KEY).join(s.select(KEY).distinct(), KEY, "left_anti").distinct()
    s = s.withColumn(NEW, F.lit(False)).unionByName(new_keys.withColumn(NEW, F.lit(True)), allowMissingColumns=True)
    # A left join streams the stored side (a skewed stored key can be split by adaptive execution)
    # and, when the batch has few bytes, broadcasts the batch so the stored rows are not shuffled at all.
    stored_side = s.alias("s").join(broadcast_if_small(b).alias("b"),
                                    F.col(f"s.{KEY}") == F.col(f"b.{KEY}"), "left")
    in_b = F.col(f"b.{KEY}").isNotNull()

    def pick(c: str) -> Column:
        if c == PARTITION_COLUMN:
            return F.when(in_b, utc_date(F.col("b.query_start_time"))).otherwise(
                F.col(f"s.{c}")).alias(c)
        if c in batch_cols and c in table_cols:
            return F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
        if c in batch_cols:
            return F.col(f"b.{c}").alias(c)
        return F.col(f"s.{c}").alias(c)

    action = F.when(F.col(f"s.{NEW}"), F.lit(INSERT)).when(in_b, F.lit(UPDATE)).otherwise(F.lit(KEEP))
    keyed = stored_side.select(*[pick(c) for c in out_cols], action.alias(ACTION),
                               F.col(f"s.{PARTITION_COLUMN}").alias(STORED_DATE))

    def padded(df: DataFrame, act: str, stored_date: Column) -> DataFrame:
        cols = []
        for c in out_cols:
            if c == PARTITION_COLUMN and act == INSERT:
                cols.append(utc_date(F.col("query_start_time")).alias(c))
            elif c in df.columns:
                cols.append(F.col(c))
            else:
                src_type = table_types.get(c) or dict(batch.dtypes).get(c)
                cols.append(F.lit(None).cast(src_type).alias(c))
        return df.select(*cols, F.lit(act).alias(ACTION), stored_date.alias(STORED_DATE))

    null_stored = padded(scope.where(F.col(KEY).isNull()), KEEP, F.col(PARTITION_COLUMN))
    null_batch = padded(batch.where(F.col(KEY).isNull()), INSERT, F.lit(None).cast("date"))
    out = keyed.unionByName(null_stored).unionByName(null_batch)
    if bystanders is not None:
        out = out.unionByName(padded(bystanders, KEEP, F.col(PARTITION_COLUMN)))
    return out


def with_replacements(stored: DataFrame, classified: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows, the batch's rows, and two marks for every stored row that one of them replaces.

    ``classified`` needs no more than key, start, the stored start (``_stored_start``) and the columns that
    the batch lacks.  Stored rows and the batch are shuffled in full only once, when they are laid out in
    files.  One mark goes to the file of the stored row; the other takes what the batch lacks to the file of
    the new one.  There :func:`without_replaced` puts them together."""
    types = dict(stored.dtypes)
    columns = [F.col(c).cast(types[c]).alias(c) for c in batch.columns if c != PARTITION_COLUMN]
    written = batch.select(*columns, utc_date(F.col("query_start_time")).alias(PARTITION_COLUMN))
    updates = classified.where(F.col(ACTION) == UPDATE)
    marks = updates.select(KEY, F.col(STORED_DATE).alias(PARTITION_COLUMN), F.col(STORED_START).alias("query_start_time"))
    out = stored.withColumn(ORIGIN, F.lit(STORED))
    for rows, origin in ((written, BATCH), (marks, REPLACED), (updates.drop(ACTION, STORED_DATE, STORED_START), CARRIED)):
        absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in stored.schema if f.name not in rows.columns]
        out = out.unionByName(rows.select("*", *absent, F.lit(origin).alias(ORIGIN)))
    return out


def without_replaced(rows: DataFrame, *place: str, carried: list[str]) -> DataFrame:
    """What :func:`with_replacements` gave, without marks and the stored rows that they stand for.  A row
    of the batch takes the ``carried`` columns of the stored row it replaces, and is there once for each.
    Rows that are equal in ``place`` must be in one partition."""
    same = Window.partitionBy(*place, KEY)
    own = F.struct(F.lit(0).alias("_"), *carried)
    rows = rows.withColumns({
        "_first_origin": F.min(ORIGIN).over(same),
        "_carried": F.collect_list(F.when(F.col(ORIGIN) == CARRIED, own)).over(same)})
    rows = rows.where((F.col(ORIGIN) == BATCH) | ((F.col(ORIGIN) == STORED) & (F.col("_first_origin") == STORED)))
    replaces = (F.col(ORIGIN) == BATCH) & (F.size("_carried") > 0)
    rows = rows.withColumn("_carried", F.explode(F.when(replaces, F.col("_carried")).otherwise(F.array(own))))
    return rows.withColumns({c: F.col("_carried")[c] for c in carried}).drop(ORIGIN, "_first_origin", "_carried")


def kept_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col(ACTION) == KEEP).drop(ACTION, STORED_DATE)


def updated_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col(ACTION) == UPDATE).drop(ACTION, STORED_DATE)


def inserted_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col(ACTION) == INSERT).drop(ACTION, STORED_DATE)
