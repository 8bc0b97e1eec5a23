"""Token ids in Simple-8b files.

A 64-bit word holds a 4-bit selector and as many ids as fit in 60 bits at one width.  An id of
60 bits or more is an escape: it is stored whole at the end of its block, and the word holds its
place there.  A file is a run of blocks, then the word offsets of the blocks and the documents'
keys and ends, so that any block decodes alone, with whole-array operations.

Layout (little-endian): blocks | block offsets | ids per block | words per block | document ends |
document keys | counts of blocks and documents | ``MAGIC``.  All fields are 64-bit.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylake.llm.shared_files import create, file_uri, open_file
from querylake.llm.tables import map_batches, new_folder, stored
from querylake.llm.tokenizing import encoder

MAGIC = int.from_bytes(b"IDS-S8B1", "little")

#: Ids per word and bits per id, by selector; selector 0 is an escape.
SELECTORS = [(1, 60), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]

#: Ids per block.
BLOCK_IDS = 1 << 18


def encode_block(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words and the escaped ids of a block of unsigned ids."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    selector = np.full(n, len(SELECTORS) - 1, np.uint8)
    for s in range(len(SELECTORS) - 2, 0, -1):  # narrower widths hold more ids and so win
        count, bits = SELECTORS[s]
        fits = np.flatnonzero(ids < np.uint64(1 << bits))
        if len(fits) >= count:
            whole = fits[count - 1 :] - fits[: len(fits) - count + 1] == count - 1
            selector[fits[: len(whole)][whole]] = s
    selector[ids >= np.uint64(1 << 60)] = 0
    steps = np.array([count for count, _ in SELECTORS])[selector].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    begin = np.array(starts, np.int64)
    chosen = selector[begin] if n else np.zeros(0, np.uint8)
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        count, bits = SELECTORS[s]
        if s == 0:
            words[rows] |= np.arange(len(rows), dtype=np.uint64)
            continue
        for k in range(count):
            words[rows] |= ids[begin[rows] + k] << np.uint64(k * bits)
    return words, ids[begin[chosen == 0]] if n else ids


def decode_block(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The ids of a block."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([count for count, _ in SELECTORS])[chosen]
    ends = np.cumsum(counts)
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.uint64)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        count, bits = SELECTORS[s]
        if s == 0:
            out[ends[rows] - 1] = escaped[words[rows].astype(np.int64)]
            continue
        for k in range(count):
            out[ends[rows] - count + k] = words[rows] >> np.uint64(k * bits) & np.uint64((1 << bits) - 1)
    return out


class Writer:
    """Writes documents' ids to one stream, a block at a time."""

    def __init__(self, stream):
        self.stream = stream
        self.pending: list[np.ndarray] = []
        self.waiting = self.total = self.written = 0
        self.blocks: list[tuple[int, int, int]] = []
        self.ends: list[int] = []
        self.keys: list[int] = []

    def add(self, key: int, ids: np.ndarray) -> None:
        self.pending.append(ids)
        self.waiting += len(ids)
        self.total += len(ids)
        self.keys.append(key)
        self.ends.append(self.total)
        if self.waiting >= BLOCK_IDS:
            self._flush(BLOCK_IDS)

    def _flush(self, least: int) -> None:
        ids = np.concatenate(self.pending)
        whole = len(ids) // least * least
        for at in range(0, whole, BLOCK_IDS):
            part = ids[at : min(at + BLOCK_IDS, whole)]
            words, escaped = encode_block(part)
            self.stream.write(words.astype("<u8").tobytes() + escaped.astype("<u8").tobytes())
            self.blocks.append((self.written, len(part), len(words)))
            self.written += len(words) + len(escaped)
        self.pending, self.waiting = [ids[whole:]], len(ids) - whole

    def close(self) -> None:
        if self.waiting:
            self._flush(1)
        table = np.array(self.blocks, "<i8").reshape(-1, 3).T
        tail = [table.tobytes(), np.array(self.ends, "<i8").tobytes(), np.array(self.keys, "<i8").tobytes()]
        self.stream.write(b"".join(tail) + np.array([len(self.blocks), len(self.ends), MAGIC], "<i8").tobytes())
        self.stream.close()


class Reader:
    """Reads the documents of a file in order, or any block alone."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        blocks, docs, magic = np.frombuffer(source.read_at(24, size - 24), "<i8")
        if magic != MAGIC:
            raise ValueError("not a Simple-8b id file")
        tail = np.frombuffer(source.read_at(int(8 * (3 * blocks + 2 * docs)), int(size - 24 - 8 * (3 * blocks + 2 * docs))), "<i8")
        self.offsets, self.counts, self.words = tail[: 3 * blocks].reshape(3, -1)
        self.ends, self.keys = tail[3 * blocks :].reshape(2, -1)
        self.end = (size - 24) // 8 - len(tail)

    def block(self, number: int) -> np.ndarray:
        """The ids of one block."""
        begin = int(self.offsets[number])
        end = int(self.offsets[number + 1]) if number + 1 < len(self.offsets) else self.end
        data = np.frombuffer(self.source.read_at(8 * (end - begin), 8 * begin), "<u8")
        return decode_block(data[: self.words[number]], data[self.words[number] :])

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Key, start within the file, and ids of each document."""
        number, at, held, start = 0, 0, np.zeros(0, np.uint64), 0
        for key, end in zip(self.keys.tolist(), self.ends.tolist()):
            parts = []
            while start + sum(map(len, parts)) < end:
                if at == len(held):
                    held, at, number = self.block(number), 0, number + 1
                parts.append(held[at : at + end - start - sum(map(len, parts))])
                at += len(parts[-1])
            yield key, start, np.concatenate(parts) if len(parts) != 1 else parts[0]
            start = end


def write_ids(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize every document, append ``end_id``, and write the ids in ascending key order.

    ``tokenizer`` is the text of a tokenizer file; keys are integers.  Returns one row per file:
    ``part`` (its place in the order), ``file``, ``docs`` and ``n_ids``.  A null or empty text is
    ``end_id`` alone.  A null key is stored as the smallest integer and so comes first.  Rows of one key
    follow each other by text.  An empty table gives no files.
    """
    spark = docs.sparkSession
    folder = file_uri(spark, new_folder(spark, "token-ids"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, uri = None, ""
        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode_all(batch.column(1))):
                if writer is None:
                    uri, stream = create(folder, ".s8b")
                    writer = Writer(stream)
                writer.add(name, np.append(ids, np.uint32(end_id)))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "file": [uri], "docs": [len(writer.keys)], "n_ids": [writer.total]})

    smallest = F.lit(-(1 << 63)).cast("long")
    rows = docs.select(F.coalesce(F.col(f"`{key}`").cast("long"), smallest).alias("key"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    return stored(map_batches(ordered, task, "part long, file string, docs long, n_ids long"), "token-id-files")


def read_ids(files: DataFrame) -> DataFrame:
    """Read files of :func:`write_ids` back.

    Returns per document ``doc_id``, ``start`` (ids of all documents before it, over all files),
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers.
    """
    spark = files.sparkSession
    found = files.orderBy("part").collect()  # one small row per file
    starts = np.cumsum([0, *[row.n_ids for row in found]]).tolist()
    known = spark.createDataFrame([(n, row.file, start) for n, (row, start) in enumerate(zip(found, starts))], "n long, file string, start long")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["file"]) as source:
                    out = [(None if key == -(1 << 63) else key, row["start"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for key, start, ids in Reader(source).documents()]
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*out)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return map_batches(known.repartitionByRange(max(len(found), 1), "n"), task, "doc_id long, start long, n_tokens long, ids_crc32 long")
