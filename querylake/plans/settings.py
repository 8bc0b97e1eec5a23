"""Loader run settings and their validation.

Settings are checked before anything is read: names must be plain identifiers (they end up
in SQL), the mode and reset flag must be spelled exactly, the backfill period must parse,
an explicit window must be complete and ordered, and own-queries runs need a real caller.
The same rules exist as a Python check for one setting and as Spark columns for a table of
settings; tests keep the two in agreement.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from querylake.functions.timefns import (
    PERIOD_PATTERN, as_utc, parse_period, timestamp_to_epoch_ms, utc_of_micros,
)
from querylake.operators.cursor import resume_cursors

NAME_PATTERN = r"^[A-Za-z_][A-Za-z0-9_]*$"
MODES = ("triggered", "continuous")
RESET_FLAGS = ("yes", "no")

# Failure reasons, in the order they are checked.
REASONS = ("missing_name", "bad_name", "bad_mode", "bad_reset", "bad_period",
           "window_with_incremental", "missing_window", "bad_window", "no_current_user")


class InvalidSettings(ValueError):
    def __init__(self, reason: str):
        super().__init__(f"invalid loader settings: {reason}")
        self.reason = reason


@dataclass(frozen=True)
class LoaderSettings:
    catalog: str | None
    schema_name: str | None
    table_name: str | None
    pipeline_mode: str = "triggered"
    backfill_period: str = "7 days"
    reset: str = "no"
    include_metrics: bool = True
    incremental_load: bool = True
    start_time: datetime | None = None
    end_time: datetime | None = None
    user_ids: tuple | None = None
    warehouse_ids: tuple | None = None
    current_user_id: int | None = None
    trigger_interval: int = 30
    as_of: datetime | None = None
    config_id: int | None = None

    def reason(self) -> str | None:
        """The first rule this setting breaks, or None when it is valid."""
        names = (self.catalog, self.schema_name, self.table_name)
        if any(n is None or n.strip() == "" for n in names):
            return "missing_name"
        if any(not re.match(NAME_PATTERN, n) for n in names):
            return "bad_name"
        if self.pipeline_mode not in MODES:
            return "bad_mode"
        if self.reset not in RESET_FLAGS:
            return "bad_reset"
        if parse_period(self.backfill_period) is None:
            return "bad_period"
        has_bound = self.start_time is not None or self.end_time is not None
        if self.incremental_load and has_bound:
            return "window_with_incremental"
        if not self.incremental_load and (self.start_time is None or self.end_time is None):
            return "missing_window"
        if self.start_time is not None and self.end_time is not None \
                and as_utc(self.start_time) >= as_utc(self.end_time):
            return "bad_window"
        if self.current_user_id is not None and int(self.current_user_id) == 0:
            return "no_current_user"
        return None

    def validate(self) -> "LoaderSettings":
        r = self.reason()
        if r is not None:
            raise InvalidSettings(r)
        return self

    @property
    def requested_users(self) -> tuple | None:
        """The users whose queries are asked for: the caller alone, else the list; None for all."""
        if self.current_user_id is not None:
            return (self.current_user_id,)
        return self.user_ids or None

    def with_schema(self, schema_name: str) -> "LoaderSettings":
        return replace(self, schema_name=schema_name)

    @classmethod
    def from_row(cls, row) -> "LoaderSettings":
        d = row.asDict()
        return cls(
            catalog=d.get("catalog"), schema_name=d.get("schema_name"),
            table_name=d.get("table_name"), pipeline_mode=d.get("pipeline_mode"),
            backfill_period=d.get("backfill_period"), reset=d.get("reset"),
            include_metrics=bool(d.get("include_metrics")),
            incremental_load=bool(d.get("incremental_load")),
            start_time=d.get("start_time"), end_time=d.get("end_time"),
            user_ids=tuple(d["user_ids"]) if d.get("user_ids") is not None else None,
            warehouse_ids=tuple(d["warehouse_ids"]) if d.get("warehouse_ids") is not None else None,
            current_user_id=d.get("current_user_id"),
            trigger_interval=d.get("trigger_interval") or 30,
            as_of=d.get("as_of"), config_id=d.get("config_id"))


def read_run_config(spark: SparkSession, path: str, config_id: int) -> LoaderSettings:
    """One run setting from a table of settings (small configuration data)."""
    times = ("start_time", "end_time", "as_of")
    rows = (spark.read.parquet(path).where(F.col("config_id") == F.lit(config_id))
            .withColumns({c: F.unix_micros(c) for c in times}).collect())
    if not rows:
        raise KeyError(f"no run setting {config_id}")
    return replace(LoaderSettings.from_row(rows[0]),
                   **{c: utc_of_micros(rows[0][c]) for c in times})


def _blank(c: Column) -> Column:
    return c.isNull() | c.rlike(r"^\s*$")


def reason_column() -> Column:
    """The first failing rule of each row of a settings table, NULL when valid."""
    names = [F.col("catalog"), F.col("schema_name"), F.col("table_name")]
    missing = _blank(names[0]) | _blank(names[1]) | _blank(names[2])
    bad_name = ~(names[0].rlike(NAME_PATTERN) & names[1].rlike(NAME_PATTERN)
                 & names[2].rlike(NAME_PATTERN))
    st, et, inc = F.col("start_time"), F.col("end_time"), F.col("incremental_load")
    return (F.when(missing, "missing_name")
            .when(bad_name, "bad_name")
            .when(~F.coalesce(F.col("pipeline_mode").isin(*MODES), F.lit(False)), "bad_mode")
            .when(~F.coalesce(F.col("reset").isin(*RESET_FLAGS), F.lit(False)), "bad_reset")
            .when(~F.coalesce(F.col("backfill_period").rlike(PERIOD_PATTERN), F.lit(False)),
                  "bad_period")
            .when(inc & (st.isNotNull() | et.isNotNull()), "window_with_incremental")
            .when(~inc & (st.isNull() | et.isNull()), "missing_window")
            .when(st >= et, "bad_window")
            .when(F.col("current_user_id") == 0, "no_current_user"))


def validate_run_configs(configs: DataFrame) -> DataFrame:
    """config_id, valid, reason for every row of a settings table."""
    reason = reason_column()
    return configs.select("config_id", reason.isNull().alias("valid"), reason.alias("reason"))


def fetch_requests(configs: DataFrame, table_rows: DataFrame) -> DataFrame:
    """What each valid run setting asks the list service for: window, users, warehouses and
    metrics.  NULL users or warehouses mean all of them."""
    runs = resume_cursors(table_rows, configs.where(reason_column().isNull()))
    resumes = F.col("incremental_load")
    users = F.when(F.col("current_user_id").isNotNull(), F.array("current_user_id")).otherwise(F.col("user_ids"))
    return runs.select(
        "config_id",
        timestamp_to_epoch_ms(F.when(resumes, F.col("window_start")).otherwise(F.col("start_time"))).alias("start_time_ms"),
        timestamp_to_epoch_ms(F.when(resumes, F.col("as_of")).otherwise(F.col("end_time"))).alias("end_time_ms"),
        F.when(F.size(users) > 0, users).alias("user_ids"),
        F.when(F.size("warehouse_ids") > 0, F.col("warehouse_ids")).alias("warehouse_ids"),
        "include_metrics")
