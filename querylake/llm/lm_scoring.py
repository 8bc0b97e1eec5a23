"""Choosing text like a target corpus by cross-entropy difference.

Two bigram models, one of the target documents and one of all documents, share a tokenizer's
vocabulary and are smoothed alike.  A document's score is the mean, over its tokens, of the loss
under the target model minus the loss under the background model: the lower, the more the
document reads like the target.

All documents are counted.  The table of token pairs grows with the corpus: while its measured size
allows, scoring tasks take it along, and beyond that documents and table are joined by pair.  Both ways
give the same scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylake.llm.tables import map_batches, stored
from querylake.llm.tokenizing import encoder

#: Counts that the smoothing adds to each context, spread over the words as they occur overall.
PRIOR = 50.0

#: Token pairs that scoring tasks may take along, at 12 bytes each.
MAX_SHIPPED_PAIRS = 8_000_000

#: Tokens that a task counts before it passes the counts on.
COUNTED_TOKENS = 2_000_000


def pairs_of(ids: np.ndarray) -> np.ndarray:
    """Each token with the one before it, as ``before << 32 | token``; the first follows number 2**31 - 1."""
    now = ids.astype(np.int64)
    return np.concatenate([[(1 << 31) - 1], now[:-1]]).astype(np.int64)[: len(now)] << 32 | now


def _encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Replace ``text`` by ``ids``, 32-bit integers."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = encoder(tokenizer)
        for batch in batches:
            ids = [text.tobytes() for text in made.encode_all(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ids, pa.binary())], names=["doc_id", "target", "ids"])

    return map_batches(docs, task, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, target boolean, ids binary")


def count_pairs(encoded: DataFrame, width: str) -> DataFrame:
    """``pair`` with its number of occurrences in target documents (``hits``) and in all (``total``)."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, bool]] = []
        size = 0
        for batch in batches:
            for target, ids in zip(batch.column(1), batch.column(2)):
                held.append((pairs_of(np.frombuffer(ids.as_py(), width)), target.as_py()))
                size += len(held[-1][0])
                if size >= COUNTED_TOKENS:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    def counted(held: list[tuple[np.ndarray, bool]]) -> pa.RecordBatch:
        pair, total = np.unique(np.concatenate([pairs for pairs, _ in held]), return_counts=True)
        hits = np.zeros(len(pair), np.int64)
        if chosen := [pairs for pairs, target in held if target]:
            found, count = np.unique(np.concatenate(chosen), return_counts=True)
            hits[np.searchsorted(pair, found)] = count
        return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(hits), pa.array(total.astype(np.int64))], names=["pair", "hits", "total"])

    counts = map_batches(encoded, task, "pair long, hits long, total long")
    return counts.groupBy("pair").agg(F.sum("hits").alias("hits"), F.sum("total").alias("total"))


def loss_differences(pairs: DataFrame, vocabulary: int) -> DataFrame:
    """``pair`` and ``difference``: the loss of its token under the target model minus that under the background model."""
    before, token = F.shiftright("pair", 32), F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    split = pairs.select("pair", "hits", "total", before.alias("before"), token.alias("token"))
    words = split.groupBy("token").agg(F.sum("hits").alias("word_hits"), F.sum("total").alias("word_total"))
    contexts = split.groupBy("before").agg(F.sum("hits").alias("context_hits"), F.sum("total").alias("context_total"))
    sums = split.agg(F.coalesce(F.sum("hits"), F.lit(0)).alias("hits"), F.coalesce(F.sum("total"), F.lit(0)).alias("total")).first()

    def loss(pair: str, word: str, context: str, size: int):
        share = (F.col(word) + 1) / F.lit(float(size + vocabulary))
        return -F.log((F.col(pair) + PRIOR * share) / (F.col(context) + PRIOR))

    joined = split.join(words, "token").join(contexts, "before")
    difference = loss("hits", "word_hits", "context_hits", sums.hits) - loss("total", "word_total", "context_total", sums.total)
    return joined.select("pair", difference.alias("difference"))


def _score_shipped(encoded: DataFrame, differences: DataFrame, width: str) -> DataFrame:
    table = differences.orderBy("pair").toArrow()
    spark = encoded.sparkSession
    model = spark.sparkContext.broadcast((table["pair"].to_numpy(), table["difference"].to_numpy().astype(np.float32)))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, difference = model.value
        for batch in batches:
            sizes, means = [], []
            for ids in batch.column(2):
                pairs = pairs_of(np.frombuffer(ids.as_py(), width))
                sizes.append(len(pairs))
                means.append(float(difference[np.searchsorted(known, pairs)].mean(dtype=float)) if len(pairs) else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(means, pa.float64())], names=["doc_id", "n_tokens", "loss_difference"])

    return map_batches(encoded, task, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, n_tokens long, loss_difference double")


def _score_joined(encoded: DataFrame, differences: DataFrame, width: str) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, ids in zip(batch.column(0), batch.column(1)):
                pair, count = np.unique(pairs_of(np.frombuffer(ids.as_py(), width)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pair), row.as_py())), pa.array(pair), pa.array(count.astype(np.int64))], names=["row", "pair", "n"])

    numbered = stored(encoded.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    found = map_batches(numbered.select("row", "ids"), task, "row long, pair long, n long").join(differences, "pair")
    sums = found.groupBy("row").agg(F.sum("n").alias("n_tokens"), F.sum(F.col("n") * F.col("difference").cast("float")).alias("sum"))
    mean = F.coalesce(F.col("sum") / F.col("n_tokens"), F.lit(0.0)).alias("loss_difference")
    return numbered.join(sums, "row", "left").select("doc_id", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"), mean)


def score(docs: DataFrame, target: DataFrame, tokenizer: str, shipped: int = MAX_SHIPPED_PAIRS) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``loss_difference`` of every document.

    ``target`` has the ``doc_id`` of the target documents.  ``tokenizer`` is the text of a tokenizer
    file.  A null or empty text has no tokens and a difference of 0.  Repeated rows are counted and
    scored like any others; a null key is in no target.  Without target documents all differences come
    from the background model alone.
    """
    chosen = target.select("doc_id").where("doc_id IS NOT NULL").distinct().withColumn("target", F.lit(True))
    # The target grows with the corpus, so its keys are never broadcast.
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen.hint("merge"), "doc_id", "left")
    encoded = stored(_encode(texts.select("doc_id", F.coalesce("target", F.lit(False)).alias("target"), "text"), tokenizer), "encoded-documents")
    made = encoder(tokenizer)
    width = "<u2" if made.dtype.itemsize == 2 else "<u4"
    pairs = stored(count_pairs(encoded, width), "token-pairs")
    differences = loss_differences(pairs, made.tokenizer.get_vocab_size())
    way = _score_shipped if pairs.count() <= shipped else _score_joined
    return way(encoded, differences, width)
