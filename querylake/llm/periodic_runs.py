"""Stretches of text that repeat one passage several times in a row, such as looping model output.

Such a run is found from its Lyndon root.  The first phase of Baier's suffix sorter groups a word's suffixes by the
longest Lyndon word that each begins with.  Done once under the order of the words and once under its
reverse, it gives a root of every run.  Each root is extended in both directions by the longest common extension.

Words that occur too rarely to be part of a run are taken out first; they part a text into the stretches to search.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from querylake.llm.tables import map_batches

#: How often a text is parted again at words that became rare within their stretch; more saves time only.
PARTINGS = 4

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_lengths(letters: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place.

    Groups of suffixes lie side by side in ``order``, lowest first, and are named by where they begin.  The
    highest group not yet done passes its Lyndon word on to the suffixes just before that are in lower groups:
    those move into a new group right above their old one.
    """
    size = len(letters)
    order = sorted(range(size), key=letters.__getitem__)
    place, group, before, found = [0] * size, [0] * size, [-1] * size, [1] * size
    members, length = [0] * size, [1] * size  # of the group that begins there
    first, last = 0, None
    for at, suffix in enumerate(order):
        if letters[suffix] != last:
            first, last = at, letters[suffix]
        place[suffix], group[suffix] = at, first
        members[first] += 1
    end = size
    while end:
        first = group[order[end - 1]]
        passed = length[first]
        reached: dict[int, int] = {}
        for suffix in sorted(order[first:end]):
            found[suffix] = passed
            lower = suffix - 1
            while lower >= 0 and group[lower] >= first:
                lower = before[lower]
            before[suffix] = lower
            if lower >= 0:
                reached[lower] = reached.get(lower, 0) + 1
        end = first
        moves: dict[tuple[int, int], list[int]] = defaultdict(list)
        for suffix, times in reached.items():
            moves[-times, group[suffix]].append(suffix)
        for (times, old), moving in sorted(moves.items()) if len(moves) > 1 else moves.items():
            stop = old + members[old]
            new = stop - len(moving)
            for suffix in moving:
                stop -= 1
                other, free = order[stop], place[suffix]
                order[free], place[other] = other, free
                order[stop], place[suffix] = suffix, stop
                group[suffix] = new
            members[old] -= len(moving)
            members[new], length[new] = len(moving), length[old] - times * passed
    return found


def _common(text: bytes, a: int, b: int, most: int, step: int) -> int:
    """How many letters of four bytes agree from ``a`` and ``b`` on, in the direction of ``step``, up to ``most``."""
    known, tried = 0, 1
    while known < most:
        tried = min(tried, most - known)
        low, high = (known, known + tried) if step > 0 else (-known - tried, -known)
        if text[4 * (a + low) : 4 * (a + high)] == text[4 * (b + low) : 4 * (b + high)]:
            known += tried
            tried *= 2
        elif tried == 1:
            break
        else:
            tried //= 2
            most = min(most, known + 2 * tried + 1)
    return known


def runs_of(letters: list[int], times: int = 4, least: int = 6) -> set[tuple[int, int, int]]:
    """Start, length and smallest period of every run of at least ``least`` letters and ``times`` periods (2 or more)."""
    size, found = len(letters), set()
    text = np.array(letters, "<i4").tobytes()
    for order in (letters, [-letter for letter in letters]):
        lengths = np.array(lyndon_lengths(order), np.int64)
        roots = _repeated(lengths, times - 1)  # a run holds so many roots one after another, from its first one on
        reach: dict[int, int] = {}
        for root, period in zip(roots.tolist(), lengths[roots].tolist()):
            if root + period <= reach.get(period, 0):
                continue  # within the last run of this period
            right = _common(text, root, root + period, size - root - period, 1)
            left = _common(text, root, root + period, root, -1)
            reach[period] = root + period + right
            if left + period + right >= max(least, times * period):
                found.add((root - left, left + period + right, period))
    return found


def _repeated(lengths: np.ndarray, times: int) -> np.ndarray:
    """Places whose Lyndon word is followed by others of its length, ``times`` in all."""
    places = np.flatnonzero(np.arange(len(lengths)) + times * lengths <= len(lengths))
    for n in range(1, times):
        places = places[lengths[places + n * lengths[places]] == lengths[places]]
    return places


def stretches(words: list, times: int, least: int) -> Iterator[tuple[int, int]]:
    """Stretches that together hold all runs: rarer words can't be part of one."""
    waiting = [(0, len(words), 0)]
    while waiting:
        start, end, parted = waiting.pop()
        counts = Counter(words[start:end])
        rare = {word for word, count in counts.items() if count < times}
        if not rare or parted == PARTINGS:
            yield start, end
            continue
        cuts = [start - 1, *[n for n in range(start, end) if words[n] in rare], end]
        waiting += [(a + 1, b, parted + 1) for a, b in zip(cuts, cuts[1:]) if b - a > least]


def text_runs(words: list, times: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """The runs of a text's words, in order of start and period."""
    found = []
    for start, end in stretches(words, times, least) if len(words) >= least else ():
        number = {word: n for n, word in enumerate(dict.fromkeys(words[start:end]))}
        found += [(start + at, length, period) for at, length, period in runs_of([number[word] for word in words[start:end]], times, least)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text with only the first period of each run."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[n] for n in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, times: int = 4, least: int = 6, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` (the key), ``runs`` and ``collapsed`` of every document.

    A run is a stretch of at least ``least`` words in which each word equals the one ``period`` words before, that
    can't be extended and repeats its period at least ``times`` times (2 or more).  ``runs`` has ``start`` (from 0), ``length`` and the smallest
    ``period`` of each, in words, by start and period.  ``collapsed`` is the text with only the first period of each
    run and single spaces between words.

    Words are parted by ASCII white space.  A null, empty or blank text has no runs and collapses to an empty one.
    Repeated rows and null keys are treated like any others.  An empty table gives no rows.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for body in batch.column(1).cast(pa.binary()).to_numpy(zero_copy_only=False).tolist():
                words = (body or b"").split()
                found = text_runs(words, times, least)
                runs.append([{"start": start, "length": length, "period": period} for start, length, period in found])
                texts.append(_collapsed(words, found))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, RUNS), pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    columns = docs.selectExpr(f"`{key}` AS doc_id", f"CAST(`{text}` AS STRING) AS text")
    return map_batches(columns, task, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
