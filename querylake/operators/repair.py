"""Stored queries that loads left twice or unfinished, and the one row that each should have.

Loads match stored rows from their window's first day on, so a query first stored before that can get a second
row, and one that stays queued or running for days is given up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylake.functions.sizing import broadcast_if_small
from querylake.functions.timefns import utc_date
from querylake.operators.latest import KEY, current_state
from querylake.schema import PARTITION_COLUMN


def keys_to_repair(table_rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Queries stored more than once, or not as final although a final record has landed.

    Only keys and flags are read of the table.  ``latest`` has each query's latest landed record."""
    final = F.coalesce(F.col("is_final"), F.lit(False))
    state = (table_rows.where(F.col(KEY).isNotNull()).groupBy(KEY)
             .agg(F.count(F.lit(1)).alias("_rows"), F.max(final).alias("_final"))
             .where((F.col("_rows") > 1) | ~F.col("_final")))
    landed = _landed_finals(latest).select(KEY, F.lit(True).alias("_landed"))
    return state.join(landed, KEY, "left").where((F.col("_rows") > 1) | F.col("_landed")).select(KEY)


def repaired_rows(table_rows: DataFrame, keys: DataFrame, latest: DataFrame) -> DataFrame:
    """The one row of each of ``keys``: its preferred stored row, with the fields of the final record that has
    landed if that row isn't final.  Columns which records lack are kept."""
    keys = broadcast_if_small(keys)
    preferred = current_state(table_rows.join(keys, KEY, "left_semi")).alias("s")
    finals = _landed_finals(latest).join(keys, KEY, "left_semi").alias("f")
    replaced = F.col(f"f.{KEY}").isNotNull() & ~F.coalesce(F.col("s.is_final"), F.lit(False))

    def column(name: str):
        if name == PARTITION_COLUMN:
            new = utc_date(F.col("f.query_start_time"))
        elif name in latest.columns:
            new = F.col(f"f.{name}")
        else:
            return F.col(f"s.{name}")
        return F.when(replaced, new).otherwise(F.col(f"s.{name}")).alias(name)

    joined = preferred.join(finals, F.col(f"s.{KEY}") == F.col(f"f.{KEY}"), "left")
    return joined.select(*[column(name) for name in table_rows.columns])


def _landed_finals(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("is_final") & F.col("query_start_time").isNotNull())
