"""Phrase collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from querylake.llm import collocations

WORD = re.compile(r"[^\x20\x09]+")
ENDS = re.compile(r"[.,;:!?\x0A-\x0D]")


def _wanted(rows, least, top, covered):
    times, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in ENDS.split(lower):
            found = WORD.findall(piece)
            words[lang or "und"] += len(found)
            for n in range(1, 5):
                times[lang or "und"].update(tuple(found[i : i + n]) for i in range(len(found) - n + 1))
    out = []
    for lang, counts in times.items():
        chosen = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in chosen.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i : i + n]] = max(longer[p[i : i + n]], a)
        scored = []
        for p, a in chosen.items():
            if p in longer and 100 * longer[p] >= covered * a:
                continue
            score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def _rows():
    rng = random.Random(5)
    words = ["New", "york", "city", "hall", "é", "Ab", "a", "b", "ab", "longer-word-of-many-letters", "longer-word-of-many-letterz", "日本"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) + rng.choice([".", " , x", "\n", "\t"]) for _ in range(300)]
    texts += ["new  york city\thall"] * 40 + [None, "", " \t\n", "." * 50, "one", "a b a b a b a b a b"]
    return [(rng.choice(["en", "de", None, "und"]), text) for text in texts]


# With few bits, many different phrases share a fingerprint.
@pytest.mark.parametrize("bits", [64, 6])
def test_equal_to_counting_all_phrases(spark, bits):
    rows = _rows()
    docs = spark.createDataFrame([(lang, text, "x", 1) for lang, text in rows], "lang string, text string, phrase string, score int")
    found = collocations.collocations(docs.repartition(3), least=5, top=60, bits=bits)
    assert sorted(map(tuple, found.collect())) == _wanted(rows, 5, 60, 80)


def test_sections_of_a_long_text_give_each_phrase_once(monkeypatch):
    monkeypatch.setattr(collocations, "SECTION", 40)
    texts = [text.encode() for _, text in _rows() if text]
    whole = Counter()
    for part in collocations.sections(texts):
        section = collocations.Section(*part, "en")
        for n in range(1, 5):
            first, marks = section.phrases(n)
            section.count(first, n, marks, whole)
    monkeypatch.setattr(collocations, "SECTION", 1 << 30)
    section, once = collocations.Section(*next(collocations.sections(texts)), "en"), Counter()
    for n in range(1, 5):
        first, marks = section.phrases(n)
        section.count(first, n, marks, once)
    assert whole == once and sum(once.values()) > 5000


def test_no_documents_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_the_text_of_a_phrase_is_put_together_once(spark, monkeypatch):
    made, plain = [], collocations.map_batches
    monkeypatch.setattr(collocations, "map_batches", lambda *given: made.append(plain(*given)) or made[-1])
    docs = spark.createDataFrame([("en", "new york city hall")] * 64, "lang string, text string").repartition(8)
    assert collocations.phrase_counts(docs, least=5).where("words > 1").count() == 6
    phrases = [row.phrase for rows in made if "phrase" in rows.columns for row in rows.where("phrase LIKE '% %'").collect()]
    assert sorted(phrases) == ["city hall", "new york", "new york city", "new york city hall", "york city", "york city hall"]
