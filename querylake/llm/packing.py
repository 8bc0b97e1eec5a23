"""Packing tokenized documents into training sequences by best two fit.

A sequence is filled greedily, each time with the largest document that still fits.  If a gap is
left, its smallest document is taken out again when two unpacked documents fill the wider gap
more tightly.

Documents are first dealt out evenly to pools, whose number follows from the amount of text.  Every
pool so holds the whole table's mix of lengths, however the table is ordered or partitioned, and short
documents are at hand to fill gaps.  Memory stays bounded by the size of a pool.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylake.llm.tables import map_batches
from querylake.llm.tokenizing import encoder

#: Tokens that a task packs together.
POOL_TOKENS = 16_000_000

#: Bytes of text per token, to tell how many pools a table fills.  Where tokens are shorter, a task packs several pools.
TOKEN_BYTES = 4

PIECE_SCHEMA = "piece int, start long, length long, ids binary, sequence_id long, offset long"


def cut(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: whole capacities, after a shorter first piece if need be."""
    start = 0
    while start < length:
        size = (length - start) % capacity or capacity
        yield start, size
        start += size


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack documents of 1 to ``capacity`` tokens; returns the document numbers of each sequence."""
    waiting: dict[int, list[int]] = defaultdict(list)
    for number, length in enumerate(lengths.tolist()):
        waiting[length].append(number)
    count = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    present = sum(1 << length for length in waiting)  # a bit for each length that is waiting

    def largest(most: int) -> int:
        return max((present & ((2 << most) - 1)).bit_length() - 1, 0)

    def take(length: int) -> int:
        nonlocal present
        count[length] -= 1
        if not count[length]:
            present ^= 1 << length
        return waiting[length].pop()

    def best_pair(most: int) -> tuple[int, int]:
        """Two waiting lengths with the largest sum up to ``most``; zeros if there are none."""
        below = np.maximum.accumulate(np.where(count > 0, sizes, 0))
        first = np.flatnonzero(count[: most // 2 + 1])
        second = below[most - first]
        alone = (second == first) & (count[first] < 2)
        second = np.where(alone, below[first - 1], second)
        if not (second > 0).any():
            return 0, 0
        best = np.argmax(np.where(second > 0, first + second, 0))
        return int(first[best]), int(second[best])

    sequences = []
    while present:
        inside: list[tuple[int, int]] = []
        gap = capacity
        while size := largest(gap):
            inside.append((size, take(size)))
            gap -= size
        if gap and len(inside) > 1 and present:
            smallest = inside[-1][0]
            pair = best_pair(gap + smallest)
            if sum(pair) > smallest:
                size, number = inside.pop()
                inside += [(size, take(size)) for size in pair]
                waiting[size := smallest].append(number)
                count[size] += 1
                present |= 1 << size
        sequences.append([number for _, number in inside])
    return sequences


def _packed(keys: list, pieces: list[tuple], capacity: int, first_id: int, key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Batches with the place of each piece; ``pieces`` holds (key number, piece, start, ids)."""
    lengths = np.array([len(piece[3]) for piece in pieces], np.int64)
    rows, size = [], 0
    for sequence, members in enumerate(best_two_fit(lengths, capacity), first_id):
        offset = 0
        for number in members:
            key, piece, start, ids = pieces[number]
            rows.append((keys[key], piece, start, len(ids), ids.astype("<u4").tobytes(), sequence, offset))
            offset += len(ids)
        size += offset
        if size > 1_000_000:
            yield _batch(rows, key_type)
            rows, size = [], 0
    if rows:
        yield _batch(rows, key_type)


def _batch(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    kinds = [key_type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)


def _dealt(docs: DataFrame) -> DataFrame:
    """The documents in as many partitions as they fill pools, each with its share of every input partition.

    The order within a partition is by hash, so that it tells nothing of the length and a task that
    runs again packs alike.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + TOKEN_BYTES)).first()[0] or 0  # each document has an end token
    return docs.repartition(-(-size // (POOL_TOKENS * TOKEN_BYTES)) or 1).sortWithinPartitions(F.xxhash64("doc_id", "text"))


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize every document, append ``end_id``, and pack the pieces into sequences.

    ``tokenizer`` is the text of a tokenizer file.  Only documents longer than ``capacity`` are cut.
    Returns one row per piece: ``doc_id`` (the key), ``piece`` (from 0), ``start`` and ``length`` in
    the document's ids, ``ids`` as little-endian 32-bit integers, ``sequence_id``, and ``offset``
    within that sequence.  A null or empty text is a document of ``end_id`` alone.  Repeated rows
    and null keys are packed like any others.  An empty table gives no rows.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = encoder(tokenizer)
        next_id = TaskContext.get().partitionId() << 40
        keys: list = []
        pieces: list[tuple] = []
        tokens = 0
        key_type = None
        for batch in batches:
            key_type = batch.column(0).type
            for name, ids in zip(batch.column(0).to_pylist(), made.encode_all(batch.column(1))):
                ids = np.append(ids, end_id).astype("<u4" if end_id >> 16 else made.dtype)
                pieces += [(len(keys), n, start, ids[start : start + size]) for n, (start, size) in enumerate(cut(len(ids), capacity))]
                keys.append(name)
                tokens += len(ids)
                if tokens >= POOL_TOKENS:
                    yield from _packed(keys, pieces, capacity, next_id, key_type)
                    next_id, keys, pieces, tokens = next_id + len(pieces), [], [], 0
        if pieces:
            yield from _packed(keys, pieces, capacity, next_id, key_type)

    columns = docs.selectExpr(f"`{key}` AS doc_id", f"CAST(`{text}` AS STRING) AS text")
    return map_batches(_dealt(columns), task, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, {PIECE_SCHEMA}")
