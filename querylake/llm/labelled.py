"""Fitting text classifiers on a bounded sample of labelled documents and scoring whole corpora.

A classifier turns a text into an array of feature numbers.  Features of the sampled documents
are made in parallel; one task then fits the model, which is small and travels with the scoring tasks.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylake.llm.tables import map_batches, where_text

#: Labelled documents that a model is fitted on; of more, those with the smallest hash of their key.
MAX_TRAINING_ROWS = 20_000

Model = dict[str, np.ndarray]


def training_rows(docs: DataFrame, labels: DataFrame, label: str, usable: str, limit: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``order``, ``text`` and ``label`` (0 or 1) of at most ``limit`` labelled documents.

    ``usable`` is an SQL condition on ``doc_id`` that a row must meet to be learned from.  Rows with
    a null key or label are left out.
    """
    chosen = (
        labels.select("doc_id", F.col(f"`{label}`").cast("int").alias("label"))
        .where(f"label IS NOT NULL AND doc_id IS NOT NULL AND ({usable})")
        .withColumn("order", F.xxhash64("doc_id"))
        .orderBy("order", "label")
        .limit(limit)
    )
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("order", "text", "label")


def fit(rows: DataFrame, features: Callable[[str], np.ndarray], train: Callable[[list[np.ndarray], np.ndarray], Model]) -> Model:
    """Fit a model on the texts and labels of :func:`training_rows`.

    Without rows of both labels the model holds only ``share``, the share of label 1 (0 without rows).
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.asarray(features(text.as_py()), "<i8").tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), batch.column(2)], names=["order", "features", "label"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [(np.frombuffer(x.as_py(), "<i8"), y.as_py()) for batch in batches for x, y in zip(batch.column(1), batch.column(2))]
        target = np.array([y for _, y in table], float)
        model: Model = {"share": np.array(target.mean() if len(table) else 0.0)}
        if 0 < model["share"] < 1:
            model |= train([x for x, _ in table], target)
        out = io.BytesIO()
        np.savez(out, **model)
        yield pa.RecordBatch.from_pydict({"model": [out.getvalue()]})

    extracted = map_batches(rows, extract, "order long, features binary, label int")
    one = extracted.repartition(1).sortWithinPartitions("order", "features")
    found = map_batches(one, learn, "model binary").collect()
    return dict(np.load(io.BytesIO(found[0].model))) if found else {"share": np.array(0.0)}


def score(docs: DataFrame, model: Model, scorer: Callable[[Model], Callable[[str], float]]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a null text counts as empty.

    ``scorer`` makes the function that scores a text from the model.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate = _rater(model, scorer)
        for batch in batches:
            rated = pa.array([rate(text.as_py() or "") for text in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), rated], names=["doc_id", "score"])

    columns = docs.selectExpr("doc_id", "CAST(text AS STRING) AS text")
    return map_batches(columns, task, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, score double")


def reaching(docs: DataFrame, threshold: float, model: Model, scorer: Callable[[Model], Callable[[str], float]]) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more."""

    def test() -> Callable[[str], bool]:
        rate = _rater(model, scorer)
        return lambda text: rate(text) >= threshold

    return where_text(docs, test)


def _rater(model: Model, scorer: Callable[[Model], Callable[[str], float]]) -> Callable[[str], float]:
    return scorer(model) if len(model) > 1 else lambda _: float(model["share"])


def sigmoid(x: float) -> float:
    """The logistic function, safe for any size of ``x``."""
    return float(1 / (1 + np.exp(-np.clip(x, -500, 500))))


def as_slots(examples: list[np.ndarray], known: np.ndarray) -> list[np.ndarray]:
    """Replace feature numbers by their places in the sorted array ``known``; others are dropped."""
    return [find_slots(x, known) for x in examples]


def find_slots(x: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places in the sorted array ``known`` of the features that it holds."""
    at = np.searchsorted(known, x)
    at[at == len(known)] = 0
    return at[known[at] == x] if len(known) else at[:0]
