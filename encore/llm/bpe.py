"""Byte-pair encoding and decoding with a segment tree over adjacent pair ranks.

The tree's leaves hold, for each symbol of a word, the rank of the merge with its
right neighbour; every inner node holds the lowest rank below it, leftmost first.
The root therefore names the next merge, and a merge changes three leaves, each
repaired in logarithmic time, until no pair can be merged.

The vocabulary file says how texts are normalised and cut into words; its own
normaliser and word splitter are used for that.  Merging and decoding are done here.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.tokens import Chunks, load_tokenizer

_NO_MERGE = 1 << 62


def merge_pairs(symbols: list[int], ranks: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge the leftmost lowest-ranked adjacent pair until none is left.

    ``ranks`` maps a pair of symbols to its rank and the symbol it becomes.
    """
    count = len(symbols)
    if count < 2:
        return symbols
    symbols = list(symbols)
    size = 1 << (count - 1).bit_length()
    tree = [_NO_MERGE] * (2 * size)
    for at in range(count - 1):
        if (found := ranks.get((symbols[at], symbols[at + 1]))) is not None:
            tree[size + at] = found[0] * size + at
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    after = list(range(1, count + 1))
    before = list(range(-1, count - 1))

    def update(at: int) -> None:
        right = after[at]
        found = ranks.get((symbols[at], symbols[right])) if right < count else None
        node = size + at
        tree[node] = _NO_MERGE if found is None else found[0] * size + at
        while node > 1:
            node >>= 1
            left, other = tree[2 * node], tree[2 * node + 1]
            lowest = left if left < other else other
            if tree[node] == lowest:
                return
            tree[node] = lowest

    while tree[1] != _NO_MERGE:
        at = tree[1] % size
        gone = after[at]
        symbols[at] = ranks[symbols[at], symbols[gone]][1]
        symbols[gone] = -1
        after[at] = after[gone]
        if after[at] < count:
            before[after[at]] = at
        update(gone)
        update(at)
        if before[at] >= 0:
            update(before[at])
    return [s for s in symbols if s >= 0]


class PairEncoder:
    """Encode and decode with the merges of a vocabulary file that drops white space."""

    def __init__(self, path: str):
        tokenizer = load_tokenizer(path)
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        self._vocabulary = vocabulary = model["vocab"]
        self._suffix = model["end_of_word_suffix"] or ""
        self._ranks = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(model["merges"])
        }
        self._special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self._cut = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self._normalise, self._split = tokenizer.normalizer, tokenizer.pre_tokenizer
        names = {i: t for t, i in [*vocabulary.items(), *self._special.items()]}
        self._tokens = [names.get(i, "") for i in range(max(names) + 1)]
        self._chunks = Chunks(self._word, self._text, spaced=False)

    def _word(self, word: str) -> list[int]:
        symbols = [self._vocabulary[c] for c in word[:-1]] + [self._vocabulary[word[-1] + self._suffix]]
        return merge_pairs(symbols, self._ranks)

    def _text(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self._cut.split(text) if self._cut else [text]:
            if part in self._special:
                ids.append(self._special[part])
            elif part:
                for word, _ in self._split.pre_tokenize_str(self._normalise.normalize_str(part)):
                    ids += self._word(word)
        return ids

    def encode(self, text: str) -> list[int]:
        packed = b"".join(map(self._chunks.__getitem__, text.encode().split()))
        return list(struct.unpack(f"<{len(packed) // 4}I", packed))

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids`` joined by spaces, special ones included, as this
        kind of vocabulary, which names no decoder, is decoded."""
        return " ".join(map(self._tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def pair_encoder(path: str) -> PairEncoder:
    return PairEncoder(path)


def _digests(path: str):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = pair_encoder(path)
        decimals = [str(i) for i in range(len(coder._tokens))]
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for text in batch.column(1):
                ids = coder.encode(text.as_py() or "")
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(" ".join(map(decimals.__getitem__, ids)).encode()).hexdigest())
                text_sha.append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                names=["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return digest


def _encoded(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = pair_encoder(path)
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                ids = [coder.encode(text.as_py() or "") for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(map(coder.decode, ids), pa.string())],
                    names=["id", "ids", "decoded"],
                )

    return encode


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids, decoded)``: the token ids of each whole text and what they decode to.

    NULL counts as an empty text, which has no ids.  Rows are returned as often as
    they occur, with any id, NULL too; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_encoded(tokenizer_path), "id long, ids array<int>, decoded string").withColumnRenamed("id", id_col)


def encoding_digests(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_tokens, ids_sha256, decoded_sha256)`` of what ``encode_texts`` gives.

    The digests are of the decimal ids joined by spaces and of the decoded text.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return texts.mapInArrow(_digests(tokenizer_path), schema).withColumnRenamed("id", id_col)
