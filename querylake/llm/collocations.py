"""Phrases whose words occur together far more often than apart, for every language of a corpus.

Three passes read the texts:

1. Words are counted by their text.  Frequent ones are numbered, over all languages.
2. Pairs of frequent words are counted by the two numbers.
3. So are longer phrases, where every pair within is frequent; others can't be frequent themselves.

Numbers stand for one word each, so counts are exact, and a phrase's text is put together only once, when its
count is known.  Words are looked up by their Rabin-Karp fingerprints, taken from prefix sums of a polynomial over a
whole section of text at once, and then compared with the word found, so it doesn't matter whether fingerprints coincide.

Frequent pairs are passed on as a bitmap of fixed size.  It may let a rare phrase through, never hold a
frequent one back.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querylake.llm.tables import map_batches, stored

#: Bytes of text that are fingerprinted at once.
SECTION = 1 << 19

#: Phrases that a task counts before it passes the counts on.
COUNTED = 1_500_000

#: Rows that a task passes on at a time.
ROWS = 100_000

#: Different words that a task counts before it passes the counts on.
HELD_WORDS = 300_000

#: The bitmap of frequent pairs has two to the power of this many bits (16 MiB), at any size of corpus.
BITMAP_BITS = 27

#: Pairs are dealt over the bitmap by their remainder; the greatest prime that fits.
BITMAP_PRIME = 134_217_689

#: Bits in a row of a bitmap that Spark builds.
ROW_BITS = 15

#: Parts in which the phrases of a language are ranked before their best are ranked together.
RANKED_PARTS = 256

LONGEST = 4

#: Phrases don't go beyond these characters.
ENDS = b".,;:!?\n\x0b\x0c\r"

_BREAK = b"\xff"  # occurs in no UTF-8 text
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + ENDS, b"abcdefghijklmnopqrstuvwxyz " + _BREAK * len(ENDS))
_BASE = 0x9E3779B97F4A7C17
_MIX = np.uint64(0xD6E8FEB86659FD93)


def sections(texts: list[bytes]) -> Iterator[tuple[bytes, int]]:
    """Texts in lower case with single spaces between words and breaks, and after each.  The first is a break.

    A section of a long text ends with words that belong to the next: only phrases that start within the
    given number of bytes are its own.
    """
    text = _BREAK.join([b"", *texts, b""]).translate(_LOWER).replace(_BREAK, b" " + _BREAK + b" ").lstrip()
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    start = 0
    while len(text) - start > SECTION:
        own = end = text.find(b" ", start + SECTION) + 1
        for _ in range(LONGEST - 1):
            end = text.find(b" ", end) + 1 or len(text)
        yield text[start:end], own - start
        start = own
        if start >= len(text):
            return
    yield text[start:], len(text) - start


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, np.uint64(base))))


class Section:
    """The phrases of one section: where each starts and ends, and its fingerprint."""

    powers = inverse = np.ones(1, np.uint64)

    def __init__(self, text: bytes, own: int, language: str, bits: int = 64):
        self.text = text
        letters = np.frombuffer(text, np.uint8)
        if len(self.powers) <= len(letters):
            Section.powers, Section.inverse = (_powers(base, max(len(letters), SECTION)) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        self.sums = np.append(np.uint64(0), np.cumsum(letters * self.powers[: len(letters)]))
        self.ends = np.flatnonzero(letters == 32)
        self.starts = np.append(0, self.ends[:-1] + 1)[: len(self.ends)]
        is_break = letters[self.starts] == _BREAK[0] if len(self.starts) else np.zeros(0, bool)
        self.breaks = np.append(0, np.cumsum(is_break))
        self.own = int(np.searchsorted(self.starts, own))
        self.seed = np.uint64(int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little"))
        self.cut = np.uint64(64 - bits)

    def phrases(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The number of the first word of each phrase of ``n`` words, and the phrase's fingerprint."""
        first = np.arange(max(min(self.own, len(self.starts) - n + 1), 0))
        first = first[self.breaks[first + n] == self.breaks[first]]
        return first, self.fingerprints(first, n)

    def fingerprints(self, first: np.ndarray, n: int) -> np.ndarray:
        start = self.starts[first]
        value = ((self.sums[self.ends[first + n - 1]] - self.sums[start]) * self.inverse[start]) ^ self.seed
        value = (value ^ value >> np.uint64(32)) * _MIX
        return (value ^ value >> np.uint64(32)) * _MIX >> self.cut << self.cut

    def count(self, first: np.ndarray, n: int, marks: np.ndarray, counts: Counter) -> None:
        """Add phrases to ``counts`` by their text; those with equal fingerprints are compared with their first."""
        _, pointer, group, size = np.unique(marks, return_index=True, return_inverse=True, return_counts=True)
        start, length = self.starts[first], self.ends[first + n - 1] - self.starts[first]
        told = pointer[group]
        letters = _eights(self.text + bytes(8))
        other = np.flatnonzero(~_equal(letters, start, length, letters, start[told], length[told]))
        size = size - np.bincount(group[other], minlength=len(size))
        for begin, end, times in zip(start[pointer].tolist(), (start + length)[pointer].tolist(), size.tolist()):
            counts[self.text[begin:end]] += times
        for begin, end in zip(start[other].tolist(), (start + length)[other].tolist()):
            counts[self.text[begin:end]] += 1


def _eights(padded: bytes) -> np.ndarray:
    """The eight bytes from every place on of a text with eight bytes added."""
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def _equal(ours: np.ndarray, start: np.ndarray, length: np.ndarray, theirs: np.ndarray, their_start: np.ndarray, their_length: np.ndarray) -> np.ndarray:
    """Whether each stretch of one text equals that of another."""
    equal = length == their_length
    rest, at = np.flatnonzero(equal), 0
    while len(rest):
        unread = np.maximum(8 - (length[rest] - at), 0).astype(np.uint64) * np.uint64(8)
        same = (ours[start[rest] + at] ^ theirs[their_start[rest] + at]) << unread == 0
        equal[rest[~same]] = False
        at += 8
        rest = rest[same & (length[rest] > at)]
    return equal


class Vocabulary:
    """Frequent words, numbered from 1 in the order of their fingerprints."""

    def __init__(self, languages: pa.Array, words: pa.Array, bits: int = 64):
        marks = np.zeros(len(words), np.uint64)
        self.names = languages.unique().to_pylist()
        language = np.zeros(len(words), np.int32)
        for number, name in enumerate(self.names):
            own = np.flatnonzero(pc.equal(languages, name).to_numpy(zero_copy_only=False))
            text = b" ".join(words.take(pa.array(own)).cast(pa.binary()).to_pylist())
            marks[own] = np.concatenate([Section(*section, name, bits).phrases(1)[1] for section in sections([text])])
            language[own] = number
        order = np.argsort(marks)
        self.marks, self.language = marks[order], language[order]
        self.words = words.take(pa.array(order))
        self.length = pc.binary_length(self.words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.text = b"".join(self.words.cast(pa.binary()).to_pylist()) + bytes(8)

    def numbers(self, name: str, section: Section) -> np.ndarray:
        """The number of each word of a section; breaks and rare words have 0."""
        found = np.zeros(len(section.starts), np.int64)
        if name not in self.names:
            return found
        start, length = section.starts, section.ends - section.starts
        marks = section.fingerprints(np.arange(len(start)), 1)
        place = np.searchsorted(self.marks, marks)
        ours, theirs, language = _eights(section.text + bytes(8)), _eights(self.text), self.names.index(name)
        rest = np.arange(len(start))
        while len(rest):  # once, unless different words share a fingerprint
            rest = rest[place[rest] < len(self.marks)]
            rest = rest[self.marks[place[rest]] == marks[rest]]
            at = place[rest]
            fits = _equal(ours, start[rest], length[rest], theirs, self.start[at], self.length[at]) & (self.language[at] == language)
            found[rest[fits]] = at[fits] + 1
            rest = rest[~fits]
            place[rest] += 1
        return found

    def phrases(self, head: np.ndarray, tail: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Language, text and number of words of phrases given by their words' numbers."""
        numbers = np.stack([head >> 32, head & 0xFFFFFFFF, tail >> 32, tail & 0xFFFFFFFF])
        words = [self.words.take(pa.array(row - 1, mask=row == 0)) for row in numbers]
        languages = pa.array(self.names, pa.string()).take(pa.array(self.language[numbers[0] - 1]))
        return languages, pc.binary_join_element_wise(*words, " ", null_handling="skip"), pa.array((numbers > 0).sum(axis=0), pa.int32())


def _is_set(bitmap: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    bit = pairs % BITMAP_PRIME
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _read(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[str, Section]]:
    """The sections of a task's texts; a batch holds ``language`` and ``text``."""
    waiting: dict[str, list[bytes]] = defaultdict(list)
    size: Counter = Counter()
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()):
            waiting[language].append(text)
            size[language] += len(text)
            if size[language] >= SECTION:
                for section in sections(waiting.pop(language)):
                    yield language, Section(*section, language, bits)
                size[language] = 0
    for language, texts in waiting.items():
        for section in sections(texts):
            yield language, Section(*section, language, bits)


def _word_counts(texts: DataFrame, least: int, bits: int) -> DataFrame:
    """The frequent words of each language, and a row of no words with the number of all."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)
        for name, section in _read(batches, bits):
            first, marks = section.phrases(1)
            held[name][b""] += len(first)
            section.count(first, 1, marks, held[name])
            if sum(map(len, held.values())) >= HELD_WORDS:
                yield from rows(held)
                held.clear()
        yield from rows(held)

    def rows(held: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for name, found in held.items():
            columns = [pa.array([name] * len(found), pa.string()), pa.array(list(found), pa.binary()).cast(pa.string()), pa.array(list(found.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "times"])

    counts = map_batches(texts, task, "lang string, phrase string, times long").groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
    words = F.when(F.col("phrase") == "", 0).otherwise(1).alias("words")
    return counts.select("lang", "phrase", words, "times").where((F.col("words") == 0) | (F.col("times") >= least))


def _frequent(texts: DataFrame, least: int, bits: int, chosen: Callable[[str, Section], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """The phrases from ``chosen`` that occur at least ``least`` times: the numbers of their first two words in ``head``,
    of the others in ``tail``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for name, section in _read(batches, bits):
            for phrases in chosen(name, section):
                held.append(phrases)
                size += len(phrases[0])
            if size >= COUNTED:
                yield from counted(held)
                held, size = [], 0
        if held:
            yield from counted(held)

    def counted(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        head, tail = (np.concatenate(column) for column in zip(*held))
        held.clear()
        order = np.lexsort((tail, head)) if tail.any() else np.argsort(head)
        head, tail = head[order], tail[order]
        first = np.flatnonzero(np.append(True, (head[1:] != head[:-1]) | (tail[1:] != tail[:-1]))[: len(head)])
        columns = [head[first], tail[first], np.diff(first, append=len(head))]
        for at in range(0, len(first), ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(column[at : at + ROWS]) for column in columns], names=["head", "tail", "times"])

    counts = map_batches(texts, task, "head long, tail long, times long").groupBy("head", "tail")
    return counts.agg(F.sum("times").alias("times")).where(F.col("times") >= least)


def _bitmap(pairs: DataFrame) -> np.ndarray:
    bit = F.col("head") % BITMAP_PRIME
    rows = pairs.groupBy(F.shiftright(bit, ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit((1 << ROW_BITS) - 1))).alias("bits"))
    bitmap = np.zeros((1 << BITMAP_BITS - ROW_BITS, 1 << ROW_BITS - 3), np.uint8)
    for row in rows.toLocalIterator():
        bitmap[row.row] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def phrase_counts(docs: DataFrame, least: int = 30, language: str = "lang", text: str = "text", bits: int = 64) -> DataFrame:
    """``lang``, ``phrase``, ``words`` (1 to 4) and ``times`` of every phrase that occurs at least ``least`` times in its language.

    A row of no words has the number of all words of the language.  ``bits`` of each fingerprint are kept;
    fewer cost time but change no result.
    """
    lang = F.coalesce(F.col(f"`{language}`").cast("string"), F.lit("und")).alias("lang")
    texts = docs.select(lang, F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    context = docs.sparkSession.sparkContext
    words = stored(_word_counts(texts, least, bits), "word-counts")
    frequent = words.where("words = 1").select("lang", "phrase").toArrow().combine_chunks()
    vocabulary = context.broadcast(Vocabulary(*(pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string()) for column in frequent.columns), bits))

    def pairs_of(name: str, section: Section) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's number, the pair that it begins, and whether both are frequent; also of words of the next section."""
        numbers = np.append(vocabulary.value.numbers(name, section), np.zeros(LONGEST, np.int64))
        return numbers, numbers[:-1] << 32 | numbers[1:], (numbers[:-1] > 0) & (numbers[1:] > 0)

    def short(name: str, section: Section) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        _, pairs, whole = pairs_of(name, section)
        pairs = pairs[: section.own][whole[: section.own]]
        yield pairs, np.zeros(len(pairs), np.int64)

    pairs = stored(_frequent(texts, least, bits, short), "pair-counts")
    bitmap = context.broadcast(_bitmap(pairs))

    def long(name: str, section: Section) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The longer phrases of which every pair of neighbours is frequent."""
        numbers, pairs, whole = pairs_of(name, section)
        whole[whole] = _is_set(bitmap.value, pairs[whole])
        first = np.flatnonzero(whole[: section.own])
        first = first[whole[first + 1]]
        yield pairs[first], numbers[first + 2] << 32
        first = first[whole[first + 2]]
        yield pairs[first], pairs[first + 2]

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = vocabulary.value.phrases(batch.column("head").to_numpy(), batch.column("tail").to_numpy())
            yield pa.RecordBatch.from_arrays([*columns, batch.column("times")], names=["lang", "phrase", "words", "times"])

    phrases = pairs.unionByName(_frequent(texts, least, bits, long))
    return words.unionByName(map_batches(phrases, spelled, "lang string, phrase string, words int, times long"))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, language: str = "lang", text: str = "text", bits: int = 64) -> DataFrame:
    """The ``top`` phrases of two to four words of each language whose words belong together most.

    A phrase that occurs ``a`` times is cut in two where its parts, which occur ``l`` and ``r`` times, hold together
    least; its score is ``2,000,000 * a / (l + r)``, rounded down.  Phrases are left out if ``covered``
    percent of their occurrences or more lie within one longer phrase.  Returns ``lang``, ``rank`` (from 1), ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.

    Words are in lower case (A-Z only); no phrase goes beyond a line or punctuation mark.  A null language
    is ``und``, a null text is empty, repeated rows count each time, and an empty table gives no rows.
    """
    counts = stored(phrase_counts(docs, least, language, text, bits), "phrase-counts")
    times = counts.where("words > 0").select("lang", "phrase", "times")
    found = counts.where("words > 1").select("lang", "phrase", F.col("times").alias("a"), F.split("phrase", " ").alias("word"))

    def part(start, length):
        return F.array_join(F.slice("word", start, length), " ")

    size = F.size("word")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
    cuts = cuts.join(times.toDF("lang", "left", "l"), ["lang", "left"]).join(times.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr("CAST(2000000 * CAST(a AS DECIMAL(20, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r) AS BIGINT)")  # products may pass 64 bits
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = found.where(size > 2).withColumn("length", F.explode(F.sequence(F.lit(2), size - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
    inner = inner.select("lang", part(F.col("start"), F.col("length")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    is_covered = F.expr(f"100 * CAST(longer AS DECIMAL(20, 0)) >= {covered} * CAST(a AS DECIMAL(20, 0))")
    kept = scored.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(is_covered, F.lit(False)))

    best = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    for group in (["lang", "part"], ["lang"]):  # so no task sorts all phrases of a language
        order = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("words = 0").select("lang", F.col("times").alias("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
