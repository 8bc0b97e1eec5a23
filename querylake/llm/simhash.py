"""SimHash near-duplicates through a hierarchical index in Gray order.

Two fingerprints within ``d`` bits agree on at least two of ``d + 2`` blocks of bits.  Each
choice of two blocks is a bit mask, and the fingerprints that share a masked pattern form an upper
node of the index; Spark shuffles by these nodes.  Within a node, fingerprints are sorted by Gray
rank, so neighbours share most bits.  Runs of neighbours are factored into further nodes that hold
the bits all their members share.  A pair of nodes whose shared bits already differ in more than
``d`` places is pruned with everything below it.

Within a node only a spanning set of links is returned, never all pairs.  A node with very many
fingerprints is split into parts, and each pair of parts becomes a node of its own, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylake.llm.components import components
from querylake.llm.tables import map_batches, stored

#: Fingerprints in one part of a large node.
PART = 4096

#: Members of a lowest node, and children of each node above.
FANOUT = 16

#: Pairs of nodes whose children are compared at once.
PAIRS = 4096

#: Shingles whose bits are counted at once.
CHUNK = 1 << 18


def fingerprint(text: str, width: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, each hashed with XXH64 (seed 42).

    Words are runs of characters other than space and the controls 0x09 to 0x0D, with A-Z
    lower-cased.  A bit is 1 if more than half of the hashes have it.  A text of fewer words than
    ``width`` is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[: max(len(words) - width + 1, 1)].tolist()
    ends = ends[min(width, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        hashes = [digest(joined[a:b], 42) for a, b in zip(starts[at : at + CHUNK], ends[at : at + CHUNK])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a BIGINT of the same bits) of every row; a null text counts as empty."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(body.as_py() or "", width) for body in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], names=["doc_id", "fingerprint"])

    columns = docs.selectExpr(f"`{key}` AS doc_id", f"CAST(`{text}` AS STRING) AS text")
    return map_batches(columns, task, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """The position of each 64-bit pattern in the reflected Gray sequence."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked members one label, the smallest, and carry it through all that already share theirs."""
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label[:] = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]


def link_node(members: np.ndarray, distance: int) -> np.ndarray:
    """Components among distinct fingerprints: for each, the index of the first one of its component."""
    order = np.argsort(gray_rank(members), kind="stable")
    sorted_bits = members[order]
    levels = [(np.full(len(members), ~np.uint64(0)), sorted_bits)]
    while len(levels[-1][0]) > FANOUT:
        shared, pattern = levels[-1]
        first = np.arange(0, len(shared), FANOUT)
        common = np.bitwise_and.reduceat(shared, first) & ~(np.bitwise_or.reduceat(pattern, first) ^ np.bitwise_and.reduceat(pattern | ~shared, first))
        levels.append((common, np.bitwise_and.reduceat(pattern, first) & common))
    label = np.arange(len(members))
    top = np.arange(len(levels[-1][0]))
    stack = [(len(levels) - 1, *(x.ravel() for x in np.meshgrid(top, top, indexing="ij")))]
    children = np.arange(FANOUT)
    while stack:
        level, a, b = stack.pop()
        shared, pattern = levels[level]
        near = (a <= b) & (np.bitwise_count((pattern[a] ^ pattern[b]) & shared[a] & shared[b]) <= distance)
        a, b = a[near], b[near]
        if level == 0:
            _merge(label, a, b)
            continue
        if len(a) > PAIRS:
            stack.append((level, a[PAIRS:], b[PAIRS:]))
        below = len(levels[level - 1][0])
        x = np.broadcast_to(a[:PAIRS, None, None] * FANOUT + children[:, None], (len(a[:PAIRS]), FANOUT, FANOUT)).ravel()
        y = np.broadcast_to(b[:PAIRS, None, None] * FANOUT + children, (len(b[:PAIRS]), FANOUT, FANOUT)).ravel()
        inside = (x < below) & (y < below)
        stack.append((level - 1, x[inside], y[inside]))
    root = np.empty(len(members), np.int64)
    root[order] = order[label]
    return root


def _link_sorted(group: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal ``group`` numbers: the smaller runs all at once, larger ones by the index."""
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[first, len(group)])
    size_of = np.repeat(sizes, sizes)
    a_all, b_all = [], []
    at = np.flatnonzero((size_of > 1) & (size_of <= FANOUT))
    step = 1
    while len(at):
        at = at[at + step < len(group)]
        at = at[group[at + step] == group[at]]
        near = np.bitwise_count(bits[at] ^ bits[at + step]) <= distance
        a_all.append(bits[at[near]])
        b_all.append(bits[at[near] + step])
        step += 1
    for begin, size in zip(first[sizes > FANOUT], sizes[sizes > FANOUT]):
        members = bits[begin : begin + size]
        root = link_node(members, distance)
        linked = root != np.arange(size)
        a_all.append(members[linked])
        b_all.append(members[root[linked]])
    return np.concatenate(a_all or [bits[:0]]), np.concatenate(b_all or [bits[:0]])


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits, directly or through others.

    ``prints`` has distinct ``fingerprint`` values.
    """
    blocks = [sum(1 << bit for bit in part.tolist()) for part in np.array_split(np.arange(64), distance + 2)]
    masks = [int(np.array([a | b], np.uint64).view(np.int64)[0]) for a, b in combinations(blocks, 2)]
    nodes = prints.select("fingerprint", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask", "shared"))
    nodes = nodes.select("fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("shared")).alias("pattern"))
    large = nodes.groupBy("mask", "pattern").count().where(F.col("count") > PART)
    large = large.select("mask", "pattern", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(own, other).alias("p"), F.greatest(own, other).alias("q")))
    single = F.array(F.struct(F.lit(0).alias("p"), F.lit(0).alias("q")))
    parts = nodes.join(large, ["mask", "pattern"], "left").withColumn("pair", F.explode(F.when(F.col("parts").isNull(), single).otherwise(pairs)))
    node = ["mask", "pattern", "pair"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            columns = [np.asarray(batch.column(i)).astype(np.int64) for i in range(5)]
            rows = np.stack(columns) if not held else np.concatenate([*held, np.stack(columns)], axis=1)
            keys = rows[:4]
            changes = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))
            if not len(changes):
                held = [rows]
                continue
            end = changes[-1] + 1
            yield linked(rows[:, :end])
            held = [rows[:, end:]]
        if held and held[0].shape[1]:
            yield linked(held[0])

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        group = np.cumsum(np.r_[0, (rows[:4, 1:] != rows[:4, :-1]).any(axis=0)])
        a, b = _link_sorted(group, rows[4].view(np.uint64), distance)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    dealt = parts.repartition(*node).sortWithinPartitions(*node).select("mask", "pattern", "pair.p", "pair.q", "fingerprint")
    return map_batches(dealt, task, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, distance: int = 4, width: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of near-duplicates of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and linked
    documents form a group.  Returns one row per row of ``docs``: ``doc_id`` (the key),
    ``fingerprint`` and ``component_id``, the smallest key of the group.  Null and empty texts have
    fingerprint 0 and are linked like any other.  A group in which every key is null has a null
    ``component_id``.  An empty table gives no rows.
    """
    prints = stored(fingerprints(docs, width, key, text), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(roots.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
