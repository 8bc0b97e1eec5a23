"""Reading the corpus tables and keeping intermediate tables in shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from querylake.session import new_run_id, work_root
from querylake.sources.service import ship_package


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder for one run's files below the shared work folder; nothing is created yet."""
    return f"{work_root(spark)}/llm/{name}-{new_run_id()}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back.

    This cuts the lineage, so later steps neither repeat costly work nor depend on the executors
    that did it.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, task: Callable, schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package made importable in the Python workers."""
    ship_package(df.sparkSession, "querylake")
    return df.mapInArrow(task, schema)


def where_text(docs: DataFrame, make_test: Callable[[], Callable[[str], bool]]) -> DataFrame:
    """The rows whose ``text`` passes a test, which each task makes once; a null text counts as empty.

    Every row is judged by its own text, whatever its id.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = make_test()
        for batch in batches:
            yield batch.filter(pa.array([bool(passes(text.as_py() or "")) for text in batch.column("text")], pa.bool_()))

    return map_batches(docs, task, docs.schema)
