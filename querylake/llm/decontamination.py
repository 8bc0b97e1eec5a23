"""Benchmark passages in training documents, found by greedy string tiling.

Word runs that a document shares with a benchmark item are found with a rolling (Karp-Rabin) hash.
From these seeds the longest matches are taken first, each time marking their words on both sides as used,
until none of ``MIN_TILE`` words is left.  The share of the item's words that got marked is its
coverage, so a passage is also caught when its parts appear in another order.

Documents are read where they lie and never shuffled.  The benchmark travels to them in blocks of
bounded size.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from querylake.llm.tables import map_batches, where_text

#: Words of the shortest match; an item with fewer words must occur whole.
MIN_TILE = 5

#: Characters of benchmark text that travel to the tasks at once.
BLOCK_CHARS = 20_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)

_word = re.compile(r"\w+")


def rolling(ids: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` numbers."""
    total = np.zeros(max(len(ids) - width + 1, 0), np.uint64)
    for k in range(width):
        total = total * _BASE + ids[k : k + len(total)]
    return total


def tile(seeds: list[tuple[int, int]], width: int) -> list[tuple[int, int, int]]:
    """Tiles (place in the document, place in the item, length) from pairs of places where ``width`` words agree."""
    diagonals = defaultdict(list)
    for i, j in seeds:
        diagonals[i - j].append(i)
    heap = []
    for shift, places in diagonals.items():
        places.sort()
        first = places[0]
        for i, after in zip(places, [*places[1:], None]):
            if after != i + 1:
                heap.append((first - i - width, first, first - shift))
                first = after
    heapq.heapify(heap)
    used_i: set[int] = set()
    used_j: set[int] = set()
    tiles = []
    while heap:
        size, i, j = heapq.heappop(heap)
        free = [k for k in range(-size) if i + k not in used_i and j + k not in used_j]
        if len(free) == -size:
            tiles.append((i, j, -size))
            used_i.update(range(i, i - size))
            used_j.update(range(j, j - size))
            continue
        run = []
        for k, after in zip(free, [*free[1:], None]):
            run.append(k)
            if after != k + 1:
                if len(run) >= width:
                    heapq.heappush(heap, (-len(run), i + run[0], j + run[0]))
                run = []
    return tiles


class Matcher:
    """Finds the items of one benchmark block in documents."""

    def __init__(self, items: list[tuple], coverage: float):
        self.coverage = coverage
        self.number: dict[str, int] = {}
        self.items = []
        seeds = defaultdict(list)
        for key, text in items:
            words = [self.number.setdefault(word, len(self.number) + 1) for word in _word.findall(text.lower())]
            if words:
                ids, width = np.array(words, np.uint64), min(MIN_TILE, len(words))
                for place, value in enumerate(rolling(ids, width).tolist()):
                    seeds[width, value].append((len(self.items), place))
                self.items.append((key, ids, width))
        self.seeds = seeds
        self.values = {width: np.array(sorted(value for w, value in seeds if w == width), np.uint64) for width in {w for w, _ in seeds}}

    def find(self, text: str) -> list[tuple]:
        """(item key, coverage, spans) of each item that the text covers; spans are (start, end) in characters."""
        lower = text.lower()
        number = self.number
        words = _word.findall(lower)
        ids = np.fromiter(map(number.get, words, repeat(0)), np.uint64, len(words))
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        shared: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for width, values in self.values.items():
            whole = np.flatnonzero(unknown[width:] == unknown[:-width])
            hashes = rolling(ids, width)[whole]
            hit = values[np.minimum(np.searchsorted(values, hashes), len(values) - 1)] == hashes
            for i, value in zip(whole[hit].tolist(), hashes[hit].tolist()):
                for item, j in self.seeds[width, value]:
                    if (ids[i : i + width] == self.items[item][1][j : j + width]).all():
                        shared[item].append((i, j))
        found, spans = [], None
        for item, seeds in shared.items():
            key, words, width = self.items[item]
            if len({j + k for _, j in seeds for k in range(width)}) < self.coverage * len(words):
                continue
            tiles = tile(seeds, width)
            covered = sum(size for *_, size in tiles) / len(words)
            if covered >= self.coverage:
                if spans is None:
                    spans = [match.span() for match in _word.finditer(lower)]
                found.append((key, covered, [(spans[i][0], spans[i + size - 1][1]) for i, _, size in sorted(tiles)]))
        return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """The benchmark's items in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        if block and size + len(row.text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    yield block


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Documents that hold at least ``coverage`` of a benchmark item's words in matching runs.

    Returns one row per document and item: ``doc_id``, ``item_id``, ``coverage`` and ``spans``, the
    matched places in the lower-cased text.  Words are runs of letters, digits and underscores,
    compared without case.  Null texts, and items without words, match nothing.  Repeated rows each get
    their own result.
    """
    types = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    texts = docs.selectExpr("doc_id", "CAST(text AS STRING) AS text").where("text IS NOT NULL")

    def search(items: list[tuple]) -> DataFrame:
        shipped = docs.sparkSession.sparkContext.broadcast(items)

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find = Matcher(shipped.value, coverage).find
            for batch in batches:
                rows = [(key, *match) for key, text in zip(batch.column(0).to_pylist(), batch.column(1)) for match in find(text.as_py())]
                if rows:
                    keys, items, covered, spans = zip(*rows)
                    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                    spans = [[{"start": a, "end": b} for a, b in each] for each in spans]
                    yield pa.RecordBatch.from_arrays([pa.array(keys, batch.column(0).type), pa.array(items), pa.array(covered), pa.array(spans, span)], names=["doc_id", "item_id", "coverage", "spans"])

        return map_batches(texts, task, f"doc_id {types[0]}, item_id {types[1]}, coverage double, spans array<struct<start: int, end: int>>")

    return reduce(DataFrame.union, map(search, _blocks(benchmark)))


def uncontaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that :func:`contaminated` finds nothing in, each judged by its own text."""
    for items in _blocks(benchmark):
        shipped = docs.sparkSession.sparkContext.broadcast(items)

        def test(shipped=shipped) -> Callable[[str], bool]:
            find = Matcher(shipped.value, coverage).find
            return lambda text: not find(text)

        docs = where_text(docs, test)
    return docs
