"""Text quality by naive-Bayes support vectors.

Features are indicators of n-grams: single words, and runs of one to three word shapes.  A shape
keeps the kinds of characters of a word (``Hello!!`` is ``Aa!``), and a word that repeats the one
before it has a shape of its own.  Very long words, such as paragraphs of a script without spaces,
count as several words.  Each indicator is scaled by its class log-count ratio, as naive Bayes
would weigh it; a linear model with hinge loss is then fitted by dual coordinate descent.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame

from querylake.llm import labelled
from querylake.llm.memory import Memory

PASSES = 10

#: Penalty of a misplaced example, shared out so that both labels weigh the same.
COST = 1.0

#: Characters of a word; longer ones are cut into consecutive words.
WORD_LENGTH = 40

_pieces = re.compile(rf"\S{{1,{WORD_LENGTH}}}").findall
_kinds = re.compile(r"[^\W\d_]+|\d+|(.)\1*", re.DOTALL)


def _kind(text: str) -> str:
    """The shape of a run of letters, of digits, or of one repeated sign."""
    if text[0].isalpha():
        return "a" if text.islower() else "A" if text.isupper() else "Aa" if text[0].isupper() else "aA"
    return "9" if text[0].isdigit() else text[0]


def _shape(word: str) -> str:
    return _kind(word) if word.isalpha() else _kinds.sub(lambda run: _kind(run.group()), word)


def _number(word: str) -> int:
    """A word's hash in the high half and its shape's hash in the low half."""
    raw = word.encode("utf-8", "surrogatepass")
    return (zlib.crc32(raw.lower()) >> 1) << 32 | zlib.crc32(_shape(word).encode("utf-8", "surrogatepass"))


_numbers = Memory(_number)


def ngrams(text: str) -> np.ndarray:
    """The distinct hashed n-grams of a text."""
    words = text.split()
    if max(map(len, words), default=0) > WORD_LENGTH:
        words = _pieces(text)
    both = np.fromiter(map(_numbers.__getitem__, words), np.int64, len(words))
    shape = both & 0xFFFFFFFF
    shape[1:][both[1:] == both[:-1]] = 1
    pair = (shape[:-1] * 31 + shape[1:]) * 0x9E3779B1
    triple = (pair[:-1] * 31 + shape[2:]) * 0x85EBCA6B
    single = np.unique(both >> 32)
    return np.unique(np.concatenate([single, np.unique(shape) | 1 << 40, np.unique(pair) & 0xFFFFFFFFFF | 1 << 41, np.unique(triple) & 0xFFFFFFFFFF | 1 << 42]))


def _descend(rows: list[np.ndarray], scale: np.ndarray, sign: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights, the last being the bias, of a linear hinge-loss model by dual coordinate descent."""
    weight, dual = np.zeros(len(scale) + 1), np.zeros(len(rows))
    values = [np.append(scale[x] / np.sqrt(max(len(x), 1)), 1.0) for x in rows]
    places = [np.append(x, len(scale)) for x in rows]
    curve = [float(v @ v) for v in values]
    rng = np.random.default_rng(7)
    for _ in range(PASSES):
        for i in rng.permutation(len(rows)):
            x, v = places[i], values[i]
            slope = sign[i] * (weight[x] @ v) - 1
            moved = min(max(dual[i] - slope / curve[i], 0.0), cost[i])
            if moved != dual[i]:
                weight[x] += (moved - dual[i]) * sign[i] * v
                dual[i] = moved
    return weight


def train(examples: list[np.ndarray], target: np.ndarray) -> labelled.Model:
    """Fit on four fifths of the examples; the others turn margins into probabilities."""
    apart = np.arange(len(examples)) % 5 == 4 if len(examples) >= 50 else np.zeros(len(examples), bool)
    if len(set(target[~apart])) < 2 or len(set(target[apart])) < 2:
        apart[:] = False
    found, place = np.unique(np.concatenate([x for x, a in zip(examples, apart) if not a]), return_inverse=True)
    label = np.repeat(target[~apart], [len(x) for x, a in zip(examples, apart) if not a])
    total, good = np.bincount(place, minlength=len(found)), np.bincount(place, label, minlength=len(found))
    often = total >= min(5, len(examples) // 4)
    known, good, bad = found[often], good[often] + 1, (total - good)[often] + 1
    ratio = np.log(good / good.sum()) - np.log(bad / bad.sum())

    rows = labelled.as_slots(examples, known)
    sign = np.where(target > 0, 1.0, -1.0)
    cost = COST / (2 * np.where(target > 0, target[~apart].mean(), 1 - target[~apart].mean()))
    weight = _descend([x for x, a in zip(rows, apart) if not a], ratio, sign[~apart], cost[~apart])
    model = {"known": known, "weight": weight[:-1] * ratio, "bias": np.array(weight[-1])}
    tried = apart if apart.any() else ~apart
    margins = np.array([_margin(x, model["weight"], weight[-1]) for x, t in zip(rows, tried) if t])
    slope, level = _calibrate(margins, target[tried])
    return model | {"slope": np.array(slope), "level": np.array(level)}


def _margin(x: np.ndarray, weight: np.ndarray, bias: float) -> float:
    return float(weight[x].sum() / np.sqrt(max(len(x), 1)) + bias)


def _calibrate(margins: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """Slope and level of the logistic curve through the margins, by Newton steps with a slight pull to slope 1."""
    good, bad = target.sum(), len(target) - target.sum()
    soft = np.where(target > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    at, x = np.array([1.0, 0.0]), np.stack([margins, np.ones(len(margins))], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - soft) + 0.01 * (at - [1.0, 0.0])
        at = at - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    return float(at[0]), float(at[1])


def scorer(model: labelled.Model):
    """A function from a text to the probability that its quality is good."""
    known, weight, bias = model["known"], model["weight"], float(model["bias"])
    slope, level = float(model["slope"]), float(model["level"])
    return lambda text: labelled.sigmoid(slope * _margin(labelled.find_slots(ngrams(text), known), weight, bias) + level)


def quality(docs: DataFrame, labels: DataFrame, usable: str = "true", examples: DataFrame | None = None) -> DataFrame:
    """``doc_id`` and the quality ``score`` of every document.

    Learns from the ``quality`` column of ``labels``, from rows whose ``doc_id`` meets ``usable``; their
    texts are in ``examples``, by default ``docs``.  Without rows of both labels, every score is the share of good rows.
    """
    return labelled.score(docs, _model(docs if examples is None else examples, labels, usable), scorer)


def of_quality(docs: DataFrame, threshold: float, labels: DataFrame, usable: str, examples: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose quality score reaches ``threshold``, learnt as in :func:`quality`."""
    return labelled.reaching(docs, threshold, _model(examples, labels, usable), scorer)


def _model(examples: DataFrame, labels: DataFrame, usable: str) -> labelled.Model:
    return labelled.fit(labelled.training_rows(examples, labels, "quality", usable), ngrams, train)
