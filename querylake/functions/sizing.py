"""Size checks that gate broadcast joins.

A side is broadcast only when its estimated bytes are few; otherwise the join is left to the
planner (sort-merge, or adaptive execution's runtime choice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimate, in bytes, of a side that is sent to every executor.
BROADCAST_MAX_BYTES = 32 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate, from the files' or cached rows' sizes; runs no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is small."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df
