"""Pull query history straight from the list service as a Spark data source.

The requested start-time window is cut into slices, one input partition each, so slices
are fetched in parallel on executors instead of page by page in one process.  Inside a
slice the reader follows the service's page tokens.  Filters on the start time, user and
warehouse are pushed into the requests, both from options and, when
``spark.sql.python.filterPushdown.enabled`` is on, from the query's own predicates.

The service is reached through a client factory named in the ``client`` option as
``module:function``.  The factory is called on the executor with the reader options and
returns an object with::

    list_page(start_ms, end_ms, user_ids, warehouse_ids, include_metrics, page_token)
        -> (records: list[dict], next_page_token or None)

Records are dicts of the 20 feed fields; missing fields read as NULL.
"""

from __future__ import annotations

import importlib
import io
import json
import os
import zipfile
from dataclasses import dataclass

from pyspark.sql.datasource import (
    DataSource, DataSourceReader, EqualTo, GreaterThan, GreaterThanOrEqual, In, InputPartition,
    LessThan, LessThanOrEqual,
)

from querylake.schema import FEED_COLUMNS, FEED_SCHEMA

SOURCE_NAME = "query_history_service"
DEFAULT_SLICE_MS = 3_600_000


@dataclass
class SlicePartition(InputPartition):
    start_ms: int
    end_ms: int


def _ids(text: str | None):
    if text in (None, "", "null"):
        return None
    values = json.loads(text)
    return values or None


def _load_client(path: str, options: dict):
    module, _, func = path.partition(":")
    return getattr(importlib.import_module(module), func)(options)


class ServiceReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.start_ms = int(options["start_ms"])
        self.end_ms = int(options["end_ms"])
        self.slice_ms = int(options.get("slice_ms", DEFAULT_SLICE_MS))
        self.user_ids = _ids(options.get("user_ids"))
        self.warehouse_ids = _ids(options.get("warehouse_ids"))
        self.include_metrics = str(options.get("include_metrics", "true")).lower() == "true"

    def partitions(self):
        if self.end_ms <= self.start_ms or self.user_ids == [] or self.warehouse_ids == []:
            return [SlicePartition(self.start_ms, self.start_ms)]
        out, lo = [], self.start_ms
        while lo < self.end_ms:
            hi = min(lo + self.slice_ms, self.end_ms)
            out.append(SlicePartition(lo, hi))
            lo = hi
        return out

    def read(self, partition: SlicePartition):
        if partition.end_ms <= partition.start_ms:
            return
        client = _load_client(self.options["client"], self.options)
        token = None
        while True:
            records, token = client.list_page(partition.start_ms, partition.end_ms,
                                              self.user_ids, self.warehouse_ids,
                                              self.include_metrics, token)
            for r in records:
                yield tuple(r.get(c) for c in FEED_COLUMNS)
            if not token:
                break


class PushdownServiceReader(ServiceReader):
    """Reader that also narrows requests by the query's own predicates; used when the
    session enables Python data source filter pushdown."""

    def pushFilters(self, filters):
        for f in filters:
            col = f.attribute[0] if len(f.attribute) == 1 else None
            if col == "query_start_time_ms" and isinstance(
                    f, (GreaterThanOrEqual, GreaterThan, LessThan, LessThanOrEqual, EqualTo)):
                v = int(f.value)
                if isinstance(f, (GreaterThanOrEqual, EqualTo)):
                    self.start_ms = max(self.start_ms, v)
                if isinstance(f, GreaterThan):
                    self.start_ms = max(self.start_ms, v + 1)
                if isinstance(f, LessThan):
                    self.end_ms = min(self.end_ms, v)
                if isinstance(f, (LessThanOrEqual, EqualTo)):
                    self.end_ms = min(self.end_ms, v + 1)
            elif col in ("user_id", "warehouse_id") and isinstance(f, (In, EqualTo)):
                values = list(f.value) if isinstance(f, In) else [f.value]
                current = self.user_ids if col == "user_id" else self.warehouse_ids
                narrowed = values if current is None else [v for v in current if v in values]
                if col == "user_id":
                    self.user_ids = narrowed
                else:
                    self.warehouse_ids = narrowed
            else:
                yield f


class QueryHistoryService(DataSource):
    """``spark.read.format("query_history_service")`` after :func:`register`."""

    @classmethod
    def name(cls):
        return SOURCE_NAME

    def schema(self):
        return FEED_SCHEMA

    def reader(self, schema):
        if str(self.options.get("pushdown", "false")).lower() == "true":
            return PushdownServiceReader(self.options)
        return ServiceReader(self.options)


_SHIPPED: set = set()


def ship_package(spark, module_name: str) -> None:
    """Make a locally imported package importable in Spark's Python workers by shipping it
    as a zip with ``addPyFile`` (once per session).  The zip lies under the work folder, on
    whichever file system that is."""
    from querylake.session import new_run_id, work_root, write_file

    top = module_name.split(".")[0]
    pkg = importlib.import_module(top)
    if not getattr(pkg, "__file__", None):
        return
    pkg_dir = os.path.dirname(os.path.abspath(pkg.__file__))
    key = (id(spark.sparkContext), pkg_dir)
    if key in _SHIPPED:
        return
    base = os.path.dirname(pkg_dir)
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, dirnames, filenames in os.walk(pkg_dir):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for name in filenames:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    z.write(full, os.path.relpath(full, base))
    path = f"{work_root(spark)}/pyfiles/{top}-{new_run_id()}.zip"
    write_file(spark, path, packed.getvalue())
    spark.sparkContext.addPyFile(path)
    _SHIPPED.add(key)


def register(spark, client: str | None = None) -> None:
    """Register the data source; ship this package and the client's to the workers."""
    ship_package(spark, "querylake")
    if client:
        ship_package(spark, client.partition(":")[0])
    spark.dataSource.register(QueryHistoryService)


def read_service(spark, client: str, start_ms: int, end_ms: int, user_ids=None,
                 warehouse_ids=None, include_metrics: bool = True,
                 slice_ms: int = DEFAULT_SLICE_MS, **client_options):
    """Records whose query started in ``[start_ms, end_ms)``, pulled in parallel slices."""
    register(spark, client)
    pushdown = spark.conf.get("spark.sql.python.filterPushdown.enabled", "false")
    reader = (spark.read.format(SOURCE_NAME).option("pushdown", pushdown)
              .option("client", client).option("start_ms", start_ms).option("end_ms", end_ms)
              .option("slice_ms", slice_ms).option("include_metrics", str(include_metrics))
              .option("user_ids", json.dumps(list(user_ids) if user_ids else None))
              .option("warehouse_ids", json.dumps(list(warehouse_ids) if warehouse_ids else None)))
    for k, v in client_options.items():
        reader = reader.option(k, v)
    return reader.load()


class ServiceLanding:
    """A landing that pulls from the service at run time: one pull is one fetch whose
    window ends at the pull's end, so the loader's latest-record rules apply unchanged."""

    def __init__(self, spark, client: str, slice_ms: int = DEFAULT_SLICE_MS, **client_options):
        self.spark = spark
        self.client = client
        self.slice_ms = slice_ms
        self.client_options = client_options

    def batch(self, window_start, window_end, landed_by=None, settings=None):
        """Latest record per query and every NULL-key record that the service returns.

        The users, warehouses and metrics choice of ``settings`` go into the requests.  The pull
        is written to the work folder first, so that no page is requested twice."""
        from pyspark.sql import functions as F

        from querylake.functions.timefns import to_epoch_ms
        from querylake.operators.latest import latest_records
        from querylake.schema import LANDED_FEED_COLUMNS
        from querylake.session import new_run_id, work_root

        lo, hi = to_epoch_ms(window_start), to_epoch_ms(window_end)
        asked = {} if settings is None else {
            "user_ids": settings.requested_users, "warehouse_ids": settings.warehouse_ids,
            "include_metrics": settings.include_metrics}
        pulled = read_service(self.spark, self.client, lo, hi, slice_ms=self.slice_ms, **asked,
                              **self.client_options)
        path = f"{work_root(self.spark)}/pulls/{new_run_id()}"
        pulled.write.parquet(path)
        landed = (self.spark.read.schema(FEED_SCHEMA).parquet(path)
                  .withColumn("fetch_id", F.lit(hi).cast("long"))
                  .withColumn("window_end_ms", F.lit(hi).cast("long")))
        latest = latest_records(landed)
        nulls = landed.where(F.col("query_id").isNull()).select(*LANDED_FEED_COLUMNS)
        return latest.unionByName(nulls)
