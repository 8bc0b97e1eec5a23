"""Toxicity by a factorization machine over hashed terms.

Each term has a weight and a short vector.  The score adds the weights of a text's terms and the
products of the vectors of every pair of them, so that terms which are harmless alone, such as an
insult and the name of a group, can count together.  Terms are the distinct words, lower-cased,
and their first five letters, which inflected forms share.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame

from querylake.llm import labelled
from querylake.llm.memory import Memory

#: Numbers that terms are hashed to.
BUCKETS = 1 << 24

#: Length of a term's vector.
FACTORS = 8

PASSES = 6

_words = re.compile(r"\w+").findall


def _hashed(word: str) -> tuple[int, int]:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS, zlib.crc32(f"^{word[:5]}".encode("utf-8", "surrogatepass")) % BUCKETS


def terms(text: str) -> np.ndarray:
    """The distinct hashed terms of a text."""
    return np.unique(np.array([number for word in set(_words(text.lower())) for number in _hashed(word)], np.int64))


def train(examples: list[np.ndarray], target: np.ndarray) -> labelled.Model:
    """Fit by stochastic gradient steps on the log loss.

    Only terms that occur in five or more examples and lean towards one label by two standard
    errors take part; the many others would add noise to long texts.
    """
    share = target.mean()
    found, place = np.unique(np.concatenate(examples), return_inverse=True)
    label = np.repeat(target, [len(x) for x in examples])
    total, toxic = np.bincount(place, minlength=len(found)), np.bincount(place, label, minlength=len(found))
    leaning = np.abs(toxic - total * share) >= 2 * np.sqrt(total * share * (1 - share))
    known = found[(total >= 5) & leaning]
    slots = labelled.as_slots(examples, known)

    rng = np.random.default_rng(7)
    bias, weight, vector = np.log(share / (1 - share)), np.zeros(len(known)), rng.normal(0, 0.01, (len(known), FACTORS))
    weight_sum, vector_sum = np.full(len(known), 0.01), np.full(len(known), 0.01)
    for _ in range(PASSES):
        for i in rng.permutation(len(slots)):
            x = slots[i]
            if not len(x):
                continue
            own = vector[x]
            joint = own.sum(axis=0)
            error = labelled.sigmoid(bias + weight[x].sum() + (joint @ joint - (own * own).sum()) / 2) - target[i]
            step = error + 0.001 * weight[x]
            weight_sum[x] += step * step
            weight[x] -= 0.1 * step / np.sqrt(weight_sum[x])
            step = error * (joint - own) + 0.001 * own
            vector_sum[x] += (step * step).mean(axis=1)
            vector[x] -= 0.05 * step / np.sqrt(vector_sum[x])[:, None]
            bias -= 0.01 * error
    return {"known": known, "bias": np.array(bias), "weight": weight, "vector": vector}


def scorer(model: labelled.Model):
    """A function from a text to the probability that it is toxic."""
    known = {number: slot for slot, number in enumerate(model["known"].tolist())}
    bias, weight, vector = float(model["bias"]), model["weight"], model["vector"]
    slots_of = Memory(lambda word: tuple(known[number] for number in _hashed(word) if number in known))

    def rate(text: str) -> float:
        x = list({slot for word in set(_words(text.lower())) for slot in slots_of[word]})
        own = vector[x]
        joint = own.sum(axis=0)
        return labelled.sigmoid(bias + weight[x].sum() + (joint @ joint - (own * own).sum()) / 2)

    return rate


def toxicity(docs: DataFrame, labels: DataFrame, usable: str = "true", examples: DataFrame | None = None) -> DataFrame:
    """``doc_id`` and the toxicity ``score`` of every document.

    Learns from the ``toxic`` column of ``labels``, from rows whose ``doc_id`` meets ``usable``; their
    texts are in ``examples``, by default ``docs``.  Without rows of both labels, every score is the share of toxic rows.
    """
    model = labelled.fit(labelled.training_rows(docs if examples is None else examples, labels, "toxic", usable), terms, train)
    return labelled.score(docs, model, scorer)
