"""Token ids of whole texts with a byte-level BPE tokenizer file."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

CACHE_WORDS = 1 << 20  # words whose ids a worker remembers
PIECES = 1 << 14  # parts of words whose ids a worker remembers
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
#: Words of Latin letters, digits and ASCII marks, after at most one space or line end.
LATIN = re.compile(rf"[ \n]?[!-~{LETTERS}]+").fullmatch
#: Where byte-level tokenizers cut such words: English endings, letters, digits, marks.
CUT = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[0-9]+| ?[^ \n0-9{LETTERS}]+|\n").findall


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """How byte-level tokenizers spell bytes: printable Latin-1 as itself, the others as the letters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(sorted({*range(256)} - {*plain}))}


class Encoder(dict):
    """Encodes texts to little-endian 32-bit ids, remembering the ids of words.

    A byte-level BPE never merges across the tokenizer's own word boundaries,
    and a space between two visible characters is such a boundary. Texts are
    therefore cut at single spaces and line ends, and each distinct word is
    encoded once. Texts with other white space, or with the spelling of a
    special token, go to the tokenizer whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.odd = re.compile("|".join([r"[^\S \n]|  |\n\n| \n|\n ", *map(re.escape, special)])).search
        self.piece = lru_cache(PIECES)(self._piece)

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece that the tokenizer would not cut: straight from its merges."""
        if piece.isascii() and piece != "\n":
            spelled = piece.replace(" ", self.letters[ord(" ")])
        else:
            spelled = piece.encode().decode("latin-1").translate(self.letters)
        ids = [t.id for t in self.model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def word(self, word: str) -> bytes:
        """Ids of a word with the space or line end before it; words of other scripts go to the tokenizer."""
        return b"".join(map(self.piece, CUT(word))) if LATIN(word) else self.whole(word)

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.word(word if word[:1] == "\n" else f" {word}")
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text``; none for NULL or an empty text."""
        if not text:
            return b""
        if self.odd(text):
            return self.whole(text)
        if len(self) > CACHE_WORDS:
            self.clear()
        first, *words = text.replace("\n", " \n").split(" ")
        return b"".join([self.word(first) if first else b"", *map(self.__getitem__, words)])


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def documents_ids(path: str, texts: Iterable[str | None], end_id: int) -> Iterator[bytes]:
    """Ids of each text followed by ``end_id``."""
    encode, end = encoder(path).encode, np.array([end_id], "<u4").tobytes()
    for text in texts:
        yield encode(text) + end
