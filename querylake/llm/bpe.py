"""Byte-pair encoding of whole columns of text, and back.

A short word is a row of a matrix: its parts, and beside them the rank of each adjacent pair.  The
lowest rank of a row is found by scanning it, the boundary within that pair is deleted, and the ranks of
the two neighbours are looked up again, for thousands of words at a time.  Only words that a worker
does not remember are merged.  Long words, for which scanning would take too long, keep their pairs in a heap.

Ids and texts equal those of the tokenizers library for the same tokenizer file.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from querylake.llm.tables import map_batches
from querylake.llm.tokenizing import Encoder, byte_letters, cut_bytes

#: Rank of a pair that is never merged.
NEVER = np.int32((1 << 31) - 1)

#: Words of up to this many bytes are merged side by side.
SHORT = 32

#: Words merged at a time, so that their matrices stay in the processor's cache.
SIDE_BY_SIDE = 4096


class Merges:
    """The merge rules of a tokenizer file, for words given as UTF-8 bytes."""

    #: Slots of the table of pairs, as a power of two.
    SLOTS = 20

    def __init__(self, model: dict):
        ids, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        letters = [letter for _, letter in sorted(byte_letters().items())]
        self.inner = np.array([ids[letter] for letter in letters], np.int32)
        self.last = np.array([ids[letter + suffix] for letter in letters], np.int32)
        pairs = [rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]]
        left, right, self.merged = (np.array(column, np.int64) for column in zip(*[(ids[a], ids[b], ids[a + b]) for a, b in pairs]))
        keys = left << 32 | right
        slots = self._slot(keys)
        self.keys = np.full(1 << self.SLOTS, -1, np.int64)
        self.ranks = np.full(1 << self.SLOTS, NEVER, np.int32)
        _, first = np.unique(slots, return_index=True)
        self.keys[slots[first]], self.ranks[slots[first]] = keys[first], first
        rest = np.setdiff1d(np.arange(len(keys)), first)  # pairs whose slot was taken
        rest = rest[np.argsort(keys[rest])]
        self.rest_keys, self.rest_ranks = np.append(keys[rest], 1 << 62), np.append(rest, NEVER).astype(np.int32)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.SLOTS)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of adjacent parts; a part of -1 stands for none and is in no pair."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slot(keys)
        found = self.keys[slots]
        ranks = np.where(found == keys, self.ranks[slots], NEVER)
        other = np.flatnonzero((found != keys) & (found != -1))
        at = np.searchsorted(self.rest_keys, keys[other])
        ranks[other] = np.where(self.rest_keys[at] == keys[other], self.rest_ranks[at], NEVER)
        return ranks

    def encode(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word."""
        out: list[np.ndarray] = [self.inner[:0]] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        short = order[np.searchsorted(sizes[order], 1) : np.searchsorted(sizes[order], SHORT, "right")]
        for at in range(0, len(short), SIDE_BY_SIDE):
            rows = short[at : at + SIDE_BY_SIDE]
            self._merge_rows([words[n] for n in rows.tolist()], sizes[rows], rows.tolist(), out)
        for n in order[np.searchsorted(sizes[order], SHORT, "right") :].tolist():
            out[n] = self._merge_long(words[n])
        return out

    def _merge_rows(self, words: list[bytes], sizes: np.ndarray, places: list[int], out: list[np.ndarray]) -> None:
        width = int(sizes.max())
        columns = np.arange(width)
        inside = columns < sizes[:, None]
        letters = np.zeros(inside.shape, np.uint8)
        letters[inside] = np.frombuffer(b"".join(words), np.uint8)
        parts = np.where(inside, self.inner[letters], -1).astype(np.int32)
        ends = np.arange(len(words)), sizes - 1
        parts[ends] = self.last[letters[ends]]
        parts = np.hstack([parts, np.full((len(words), 1), -1, np.int32)])
        ranks = np.hstack([self.rank(parts[:, :-1].ravel(), parts[:, 1:].ravel()).reshape(len(words), width), np.full((len(words), 1), NEVER)])
        left = np.arange(len(words))  # rows that can still change
        finished = np.zeros((len(words), width + 1), np.int32)
        while len(left):
            rows = np.arange(len(left))
            at = ranks.argmin(1)
            lowest = ranks[rows, at]
            going = lowest < NEVER
            if not going.all():
                finished[left[~going]] = parts[~going]
                left, parts, ranks, at, lowest = left[going], parts[going], ranks[going], at[going], lowest[going]
                rows = rows[: len(left)]
            if not len(left):
                break
            behind = columns > at[:, None]
            np.copyto(parts[:, :-1], parts[:, 1:].copy(), where=behind)
            np.copyto(ranks[:, :-1], ranks[:, 1:].copy(), where=behind)
            parts[rows, at] = self.merged[lowest]
            before = np.maximum(at - 1, 0)
            here = self.rank(parts[rows, at], parts[rows, at + 1])
            ranks[rows, before] = self.rank(parts[rows, before], parts[rows, before + 1])
            ranks[rows, at] = here
        kept = finished >= 0
        ids, stop = finished[kept], np.cumsum(kept.sum(1)).tolist()
        start = 0
        for place, end in zip(places, stop):
            out[place] = ids[start:end]
            start = end

    def _merge_long(self, word: bytes) -> np.ndarray:
        parts = self.inner[np.frombuffer(word, np.uint8)]
        parts[-1] = self.last[word[-1]]
        ranks = self.rank(parts[:-1], parts[1:])
        part, size = parts.tolist(), len(word)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(int(ranks[n]), n) for n in np.flatnonzero(ranks < NEVER)]
        heapq.heapify(heap)
        known: dict[tuple[int, int], int] = {}

        def rank(a: int, b: int) -> int:
            if (pair := (part[a], part[b])) not in known:
                known[pair] = int(self.rank(np.array(pair[:1]), np.array(pair[1:]))[0])
            return known[pair]

        while heap:
            lowest, n = heapq.heappop(heap)
            right = after[n]
            if part[n] < 0 or right >= size or rank(n, right) != lowest:
                continue  # one of the two has changed since
            part[n], part[right], after[n] = int(self.merged[lowest]), -1, after[right]
            if after[n] < size:
                before[after[n]] = n
                if (new := rank(n, after[n])) < NEVER:
                    heapq.heappush(heap, (new, n))
            if before[n] >= 0 and (new := rank(before[n], n)) < NEVER:
                heapq.heappush(heap, (new, before[n]))
        return np.array([p for p in part if p >= 0], np.int32)


class Codec(Encoder):
    """Encodes texts by the merge rules of one tokenizer file, and decodes ids again."""

    #: Documents whose results are passed on together.
    ROWS = 1000

    def __init__(self, spec: str):
        super().__init__(spec)
        if not self.split:
            raise ValueError("only byte-level BPE files with a known split pattern can be used")
        steps = json.loads(spec)
        self.merges = Merges(steps["model"])
        self.bytes = {letter: bytes([byte]) for byte, letter in byte_letters().items()}
        self.marks = re.compile("|".join(re.escape(token) for token in sorted(self.added, key=len, reverse=True)) or "(?!)")
        size = self.tokenizer.get_vocab_size()
        self.tokens = pa.array([self.tokenizer.id_to_token(n) or "" for n in range(size)])
        self.joined = steps["decoder"] is None  # then a decoded text is the tokens with spaces between

    def _merge(self, words: list[list[bytes]]) -> list[bytes]:
        """Ids of each list of words; a word that occurs more than once is merged once."""
        place: dict[bytes, int] = {}
        order = [place.setdefault(word, len(place)) for inside in words for word in inside]
        made = [ids.astype(self.dtype).tobytes() for ids in self.merges.encode(list(place))]
        taken = iter(map(made.__getitem__, order))
        return [b"".join([next(taken) for _ in inside]) for inside in words]

    def _new(self, pieces: list[str]) -> list[bytes]:
        return self._merge([[word.encode() for word in words] for words in self._words(pieces)])

    def _whole(self, text: str) -> np.ndarray:
        """Ids of a text that holds added tokens, unusual characters, or white space that belongs to its words."""
        ids, start = [], 0
        for mark in [*self.marks.finditer(text), None]:
            part = self.normalize(text[start : mark.start() if mark else len(text)])
            words = [b"".join(map(self.bytes.__getitem__, word)) for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]
            ids.append(self._merge([words])[0])
            if mark:
                ids.append(np.array([self.tokenizer.token_to_id(mark[0])], self.dtype).tobytes())
                start = mark.end()
        return np.frombuffer(b"".join(ids), self.dtype)

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, special tokens included."""
        if not self.joined:
            return pa.array([self.tokenizer.decode(one, skip_special_tokens=False) for one in ids.to_pylist()], pa.string())
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ")


_codecs: dict[int, Codec] = {}


def codec(spec: str) -> Codec:
    """The worker's codec for a tokenizer file's text, made once and kept with what it remembers."""
    key = hash(spec)
    if key not in _codecs:
        _codecs[key] = Codec(spec)
    return _codecs[key]


def encode_and_decode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` (the key), ``ids`` and ``decoded``, the text that the ids stand for, of every document.

    ``tokenizer`` is the text of a tokenizer file; no special tokens are added.  A null or empty text has
    no ids and an empty decoded text.  Repeated rows and null keys are treated like any others.  An empty
    table gives no rows.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = codec(tokenizer)
        for batch in batches:
            found = made.encode_all(batch.column(1))
            for at in range(0, len(found), Codec.ROWS):
                some = found[at : at + Codec.ROWS]
                offsets = np.cumsum([0, *map(len, some)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(some).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(some)), ids, made.decode_all(ids)], names=["doc_id", "ids", "decoded"])

    columns = docs.selectExpr(f"`{key}` AS doc_id", f"CAST(`{text}` AS STRING) AS text")
    return map_batches(columns, task, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")
