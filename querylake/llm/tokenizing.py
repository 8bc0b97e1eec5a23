"""Token ids by tokenizer files of the tokenizers library, fast enough for whole corpora.

Most of a text consists of words seen before.  The encoder therefore cuts many texts at once at single spaces
between visible characters, where byte-level tokenizers never join two sides, and encodes each distinct
piece once.  It remembers pieces, and merges those not seen before in one call.  Ids equal those of the library's own
``encode`` on the whole text, also where a text holds one of the tokenizer's added tokens, such as
``<|endoftext|>``.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from querylake.llm.memory import LIMIT

#: How byte-level tokenizers split a text when their file gives no pattern of its own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, which tasks take along, so executors need no copy of the file.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write for bytes: visible ones as they are, others from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_SPACING = dict.fromkeys(map(ord, "\n\r\t"))


def _is_usual(piece: str) -> bool:
    """False if a piece holds characters that libraries may class apart, as they follow other versions of Unicode."""
    return piece.isprintable() or piece.translate(_SPACING).isprintable()


def cut_bytes(ids: np.ndarray, ends: list[int]) -> list[bytes]:
    """The bytes of consecutive stretches of ``ids``."""
    size, held = ids.itemsize, ids.tobytes()
    return [held[start * size : end * size] for start, end in zip([0, *ends], ends)]


def _word_pattern(steps: dict) -> str | None:
    """The pattern whose matches the tokenizer encodes one by one; None if its file splits otherwise."""
    parts = steps.get("pretokenizers", [steps]) if steps else []
    kinds = [part["type"] for part in parts]
    if kinds == ["ByteLevel"] and parts[0].get("use_regex", True) and not parts[0]["add_prefix_space"]:
        return BYTE_LEVEL_PATTERN
    if kinds == ["Split", "ByteLevel"] and parts[0]["behavior"] == "Removed" and parts[0]["invert"] and not parts[1].get("use_regex", True) and not parts[1]["add_prefix_space"]:
        return parts[0]["pattern"].get("Regex")
    return None


def _ranked(model: dict) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The model's merges as an encoding of words in a row, and the model's id for each of its ranks.

    A vocabulary that marks word ends has a space for the mark here, which no word contains.
    """
    ids, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
    letters = {letter: bytes([byte]) for byte, letter in byte_letters().items()}

    def spelled(token: str) -> bytes:
        ends = suffix and token.endswith(suffix)
        return b"".join(map(letters.__getitem__, token[: -len(suffix)] if ends else token)) + b" " * bool(ends)

    order = [*letters, *[letter + suffix for letter in letters if suffix]]
    order += ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
    ranks = {spelled(token): rank for rank, token in enumerate(order)}
    pattern = "[^ ]+ " if suffix else BYTE_LEVEL_PATTERN
    return tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), np.array([ids[token] for token in order])


class Encoder:
    """Encodes texts with one tokenizer file; ids are unsigned integers of ``dtype``."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        steps = json.loads(spec)
        pattern = _word_pattern(steps["pre_tokenizer"])
        marks_ends = bool(steps["model"].get("end_of_word_suffix"))
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [token.content for token in added]  # the library looks for these before it splits a text
        if steps["normalizer"] and any(token.normalized for token in added):
            pattern = None  # they can also arise from other characters
        if marks_ends != (pattern != BYTE_LEVEL_PATTERN) or steps["normalizer"] and not marks_ends:
            pattern = None  # a kind of file that only the library reads
        self.spaced = pattern == BYTE_LEVEL_PATTERN  # whether a word keeps the space before it
        self.split = regex.compile(pattern).findall if pattern else None
        self.normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        if self.split:
            self.words, ids = _ranked(steps["model"])
            self.ids = ids.astype(self.dtype)
            tokens = [self.words.decode_single_token_bytes(rank) for rank in range(len(ids))]
            self.edge = np.array([token[:1] == b" " if self.spaced else token[-1:] == b" " for token in tokens])
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without special tokens."""
        return self.encode_all(pa.array([text], pa.string()))[0]

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, without special tokens; a null text has none."""
        texts = texts.fill_null("")
        if not self.split or not len(texts):
            return [self._whole(text.as_py()) for text in texts]
        lists = pc.split_pattern(texts if self.spaced else pc.replace_substring(texts, "\n", " "), " ")
        found = lists.flatten().dictionary_encode()
        starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        piece = found.indices.to_numpy().copy()
        made = self._pieces(found.dictionary.to_numpy(zero_copy_only=False).tolist())
        whole = np.zeros(len(texts), bool)
        for token in self.added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if self.spaced:  # no space comes before the first piece, and pieces between other white space don't stand alone
            apart = np.array([ids is not None for ids in made])
            whole |= ~np.logical_and.reduceat(apart[piece], starts[:-1])
            first = found.dictionary.take(pa.array(piece[starts[:-1]])).to_pylist()
            piece[starts[:-1]] = np.arange(len(made), len(made) + len(first))
            made = [ids or b"" for ids in made] + [b"" if skip else self._whole(text).tobytes() for text, skip in zip(first, whole.tolist())]
        joined = pa.array(made, pa.large_binary()).take(pa.array(piece))
        stops = np.frombuffer(joined.buffers()[1], np.int64, len(piece) + 1)[starts] // self.dtype.itemsize
        ids = np.frombuffer(joined.buffers()[2] or b"", self.dtype, stops[-1])
        return [self._whole(texts[k].as_py()) if skip else ids[stops[k] : stops[k + 1]] for k, skip in enumerate(whole.tolist())]

    def _pieces(self, pieces: list[str]) -> list[bytes | None]:
        """Ids of pieces that follow a space; None for those with white space at an edge, whose neighbours matter."""
        made = list(map(self.known.get, pieces))
        new = [n for n, ids in enumerate(made) if ids is None]
        if self.spaced:
            new = [n for n in new if pieces[n] and len(pieces[n].strip()) == len(pieces[n])]
        for n in [n for n in new if not _is_usual(pieces[n])]:
            made[n] = self._whole(" " * self.spaced + pieces[n]).tobytes()
        new = [n for n in new if made[n] is None]
        for at in range(0, len(new), 50_000):
            some = new[at : at + 50_000]
            for n, ids in zip(some, self._new([pieces[n] for n in some])):
                made[n] = ids
                if len(self.known) < LIMIT:
                    self.known[pieces[n]] = ids
        return made

    def _words(self, pieces: list[str]) -> list[list[str]]:
        """The words that are merged on their own, of each piece."""
        if self.spaced:
            return [self.split(" " + piece) for piece in pieces]
        texts = self.normalize(" ".join(pieces)).split(" ")
        if len(texts) != len(pieces):  # some hold white space of their own
            texts = [self.normalize(piece) for piece in pieces]
        return [[text] if text.isalpha() else [text[:-1], text[-1]] if text[:-1].isalpha() and text[-1] in ".," else self.split(text) for text in texts]

    def _new(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces not seen before, all merged in one go."""
        if self.spaced:
            ranks = self.words.encode_to_numpy(" " + " ".join(pieces))
            ends = [*np.flatnonzero(self.edge[ranks])[1:].tolist(), len(ranks)]
        else:
            words = self._words(pieces)
            ranks = self.words.encode_to_numpy("".join([word + " " for inside in words for word in inside]))
            ends = np.append(0, np.flatnonzero(self.edge[ranks]) + 1)[np.cumsum(list(map(len, words)))].tolist()
        return cut_bytes(self.ids[ranks], ends)

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)


_encoders: dict[int, Encoder] = {}


def encoder(spec: str) -> Encoder:
    """The worker's encoder for a tokenizer file's text, made once and kept with what it remembers."""
    key = hash(spec)
    if key not in _encoders:
        _encoders[key] = Encoder(spec)
    return _encoders[key]
