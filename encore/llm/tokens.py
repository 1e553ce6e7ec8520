"""Token ids of whole texts with a public tokenizer, each distinct chunk encoded once.

Tokenizers of the ``tokenizers`` library never merge across the start of a word,
so a text's ids are those of its chunks in a row.  Words repeat, so a task keeps
the ids of the chunks it has seen.  The store holds at most ``MAX_CHUNKS``: when half
of these are new, those not asked for since the last time are forgotten, which bounds
memory and changes no result.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer

MAX_CHUNKS = 500_000
_MARKS = tuple(".,;:!?")
#: White space other than a single space or line feed between words.
_IRREGULAR = ["  ", "\n\n", " \n", "\n "] + [
    c for c in map(chr, [*range(9, 14), *range(28, 32), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
    if c != "\n"
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in ``path`` without its truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def byte_characters() -> dict[int, str]:
    """The characters that stand for bytes in vocabularies of byte-level tokenizers:
    printable ones for themselves, the others for those from U+0100 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class Chunks(dict):
    """Ids of chunks as little-endian 32-bit integers, encoded when first asked for.

    ``merge`` gives the ids of one word in the vocabulary's characters, ``encode``
    those of any text; ``spaced`` chunks are strings with the space before them,
    others are bytes without white space whose case doesn't matter.

    A word of Latin letters needs no normalising beyond its case and isn't cut, so
    it is merged directly; a mark after such a word is a
    word of its own.  All else is encoded as a text.
    """

    def __init__(self, merge: Callable[[str], list[int]], encode: Callable[[str], list[int]], spaced: bool):
        self._merge, self._encode, self._spaced = merge, encode, spaced
        self._older: dict[str | bytes, bytes] = {}

    @classmethod
    def of(cls, path: str, spaced: bool) -> Chunks:
        tokenizer = load_tokenizer(path)
        merge = tokenizer.model.tokenize
        return cls(lambda word: [t.id for t in merge(word)], _whole(tokenizer), spaced)

    def __missing__(self, chunk: str | bytes) -> bytes:
        if len(self) >= MAX_CHUNKS // 2:
            self._older = dict(self)
            self.clear()
        if (ids := self._older.pop(chunk, None)) is not None:
            self[chunk] = ids
            return ids
        text = chunk if self._spaced else chunk.decode().lower()
        word = text.removeprefix(" ") if self._spaced else text
        if _is_latin(word):
            ids = _packed(self._merge(text.encode().decode("latin-1").translate(byte_characters())))
        elif word[-1:] in _MARKS and _is_latin(word[:-1]):
            ids = self[chunk[:-1]] + self[chunk[-1:]]
        else:
            text = chunk if self._spaced else chunk.decode()
            ids = _packed(self._encode(text))
        self[chunk] = ids
        return ids


def _whole(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def _is_latin(word: str) -> bool:
    """Whether a word has letters only, all of them in the basic Latin blocks."""
    return word.isalpha() and max(word) < "\u0250"


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Encode with a tokenizer that drops white space: chunks are what lies between it."""

    def __init__(self, path: str):
        self._chunks = Chunks.of(path, spaced=False)

    def __call__(self, text: str) -> bytes:
        return b"".join(map(self._chunks.__getitem__, text.encode().split()))


class SpacedEncoder:
    """Encode with a byte-level tokenizer whose words carry the space before them.

    Chunks are words with that space, and single line feeds.  Texts with any other
    white space are encoded in one piece.
    """

    def __init__(self, path: str):
        self._chunks, self._encode = Chunks.of(path, spaced=True), _whole(load_tokenizer(path))

    def __call__(self, text: str) -> bytes:
        if any(found in text for found in _IRREGULAR):
            return _packed(self._encode(text))
        chunks = text.replace(" ", "\x1f ").replace("\n", "\x1f\n\x1f").split("\x1f")
        return b"".join(map(self._chunks.__getitem__, chunks))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder for ``path``; tasks of one worker share what it has seen."""
    return WordEncoder(path)


@lru_cache(maxsize=2)
def spaced_encoder(path: str) -> SpacedEncoder:
    """The process's encoder for ``path``; tasks of one worker share what it has seen."""
    return SpacedEncoder(path)
