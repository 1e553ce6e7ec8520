"""Language identification by unigram models summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  A
word's likelihood is the sum over all ways to cut it into pieces, which a forward
pass over its bytes computes; a text's is the product over its words.  The piece
probabilities are learned by expectation maximisation over the same segmentations.
Scripts without spaces give very long words; learning cuts these into parts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.tokens import MAX_CHUNKS, byte_characters, load_tokenizer
from encore.llm.words import PrefixHash, seeded

UNDETERMINED = "und"
#: The fit uses this many texts of each language, and as many of their most frequent words.
SAMPLE_TEXTS = 300
SAMPLE_WORDS = 50_000
FIT_ROUNDS = 3
SLICE_TEXTS = 500
#: Words scored at once; each takes about two kilobytes meanwhile.
SLICE_WORDS = 20_000
#: Learning cuts longer words, so that their likelihood doesn't underflow.
PART_BYTES = 24
_TINY = 1e-100

#: ASCII bytes other than letters become spaces; all other bytes stay.
_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """The lower-cased runs of letters (and other characters beyond ASCII) of a text."""
    return text.lower().encode().translate(_LETTERS).split()


def parts_of(word: bytes) -> list[tuple[bytes, bool]]:
    """Cut a word between characters into parts of at most ``PART_BYTES``; tell which don't end it."""
    parts = []
    while len(word) > PART_BYTES:
        cut = next(n for n in range(PART_BYTES, 0, -1) if word[n] & 0xC0 != 0x80)
        parts.append((word[:cut], True))
        word = word[cut:]
    return [*parts, (word, False)]


@lru_cache(maxsize=2)
def _pieces(path: str) -> tuple[np.ndarray, int]:
    """Hashes of the pieces that words can have, sorted, and the length of the longest;
    the hash of one that ends a word is one higher."""
    byte_of = {c: b for b, c in byte_characters().items()}
    found = set()
    for token in load_tokenizer(path).get_vocab(with_added_tokens=False):
        plain = token.removesuffix("</w>")
        piece = bytes(byte_of[c] for c in plain)
        if piece and piece == piece.translate(_LETTERS):
            found.add((piece, plain != token))
    pieces, ends = zip(*sorted(found))
    bounds = np.concatenate(([0], np.cumsum([len(p) for p in pieces])))
    hashes = _hashes(b"".join(pieces)).of(bounds[:-1], bounds[1:]) + np.array(ends, np.uint64)
    return np.sort(hashes), max(map(len, pieces))


def _hashes(data: bytes) -> PrefixHash:
    return PrefixHash(np.frombuffer(data, np.uint8), seeded(256, 53))


class Segmentations:
    """All pieces that can end at each byte of many words, longest words first.

    ``unfinished`` marks words that are parts, after which the word goes on.
    """

    def __init__(self, words: list[bytes], path: str, unfinished: np.ndarray | None = None):
        self.order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        ordered = [words[i] for i in self.order]
        self.lengths = np.array([len(w) for w in ordered])
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._finished = np.ones(len(words), dtype=bool) if unfinished is None else ~unfinished[self.order]
        self._sums = _hashes(b"".join(ordered))
        self._known, self.longest = _pieces(path)

    def ending_at(self, end: int) -> tuple[int, np.ndarray]:
        """How many words reach byte ``end``, and their pieces that end there by size;
        the number of pieces stands for none."""
        active = int(np.searchsorted(-self.lengths, -end, side="right"))
        stops = (self._starts[:active] + end)[:, None]
        hashes = self._sums.of(stops - np.arange(1, min(end, self.longest) + 1), stops)
        hashes += (self._finished[:active] & (self.lengths[:active] == end))[:, None].astype(np.uint64)
        at = np.minimum(np.searchsorted(self._known, hashes), len(self._known) - 1)
        return active, np.where(self._known[at] == hashes, at, len(self._known))


def word_scores(words: list[bytes], chances: np.ndarray, path: str) -> np.ndarray:
    """Log likelihood of each word in each language, summed over all segmentations."""
    lattice, languages = Segmentations(words, path), chances.shape[1]
    logs = np.zeros((len(words), languages))
    last = [np.ones((len(words), languages))]
    for end in range(1, int(lattice.lengths.max(initial=0)) + 1):
        active, pieces = lattice.ending_at(end)
        now = sum(last[-k - 1][:active] * chances[pieces[:, k]] for k in range(pieces.shape[1]))
        last = [*(a[:active] for a in last[1 - lattice.longest :]), now]
        low = np.flatnonzero(now.max(axis=1) < _TINY)
        if len(low):
            scale = np.maximum(now[low].max(axis=1, keepdims=True), 1e-300)
            logs[low] += np.log(scale)
            for a in last:
                a[low] /= scale
        done = np.flatnonzero(lattice.lengths[:active] == end)
        logs[done] += np.log(np.maximum(now[done], 1e-300))
    out = np.empty_like(logs)
    out[lattice.order] = logs
    return out


def fit_pieces(parts: list[tuple[bytes, bool]], counts: np.ndarray, path: str) -> np.ndarray:
    """Piece probabilities for each language from its counts of parts, ``counts[part, language]``."""
    words, unfinished = zip(*parts)
    lattice = Segmentations(list(words), path, np.array(unfinished))
    counts = counts[lattice.order]
    steps = [lattice.ending_at(end) for end in range(1, int(lattice.lengths.max(initial=0)) + 1)]
    size, languages = len(_pieces(path)[0]), counts.shape[1]
    used = np.zeros((size + 1, languages))
    for active, pieces in steps:
        for k in range(pieces.shape[1]):
            np.add.at(used, pieces[:, k], counts[:active])
    chances = _smoothed(used)
    for _ in range(FIT_ROUNDS):
        ahead = [np.ones((len(words), languages))]
        for active, pieces in steps:
            ahead.append(sum(ahead[-k - 1][:active] * chances[pieces[:, k]] for k in range(pieces.shape[1])))
        behind = [np.zeros_like(a) for a in ahead]
        used = np.zeros((size + 1, languages))
        for end in range(len(steps), 0, -1):
            active, pieces = steps[end - 1]
            done = lattice.lengths[:active] == end
            behind[end][done] = counts[:active][done] / np.maximum(ahead[end][done], 1e-300)
            for k in range(pieces.shape[1]):
                before, chance = end - k - 1, chances[pieces[:, k]]
                behind[before][:active] += chance * behind[end]
                np.add.at(used, pieces[:, k], ahead[before][:active] * chance * behind[end])
        chances = _smoothed(used)
    return chances


def _smoothed(used: np.ndarray) -> np.ndarray:
    """Shares of the expected counts, with a little of the shares over all languages."""
    used[-1] = 0
    overall = used.sum(axis=1, keepdims=True) + 0.1
    shares = (used + 20 * overall / overall.sum()) / (used.sum(axis=0) + 20)
    shares[-1] = 0
    return shares


def _found(ids: pa.Array, languages: list[str], sure: list[float | None]) -> pa.RecordBatch:
    columns = [ids, pa.array(languages, pa.string()), pa.array(sure, pa.float64())]
    return pa.RecordBatch.from_arrays(columns, names=["id", "lang_pred", "score"])


def _predict(path: str, languages: list[str], chances: np.ndarray):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        scores = np.empty((0, len(languages)))
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE_TEXTS):
                part = batch.slice(begin, SLICE_TEXTS)
                texts = [t or "" for t in part.column(1).to_pylist()]
                lists = [words_of(t) if any(map(str.isalpha, t)) else [] for t in texts]
                if not languages:
                    sure = [None if words else 0.0 for words in lists]
                    yield _found(part.column(0), [UNDETERMINED] * len(sure), sure)
                    continue
                if len(known) > MAX_CHUNKS:
                    known, scores = {}, scores[:0]
                fresh = list(set().union(*lists) - known.keys())
                if fresh:
                    known.update(zip(fresh, range(len(known), len(known) + len(fresh))))
                    parts = (fresh[at : at + SLICE_WORDS] for at in range(0, len(fresh), SLICE_WORDS))
                    scores = np.concatenate((scores, *(word_scores(part, chances, path) for part in parts)))
                found, sure = [], []
                for words in lists:
                    if not words:
                        found.append(UNDETERMINED)
                        sure.append(0.0)
                        continue
                    total = scores[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(axis=0)
                    best = int(total.argmax())
                    found.append(languages[best])
                    sure.append(float(1 / np.exp(total - total[best]).sum()))
                yield _found(part.column(0), found, sure)

    return predict


def _listed_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts = Counter(part for word in words_of(text) for part in parts_of(word))
            words, unfinished = zip(*counts) if counts else ((), ())
            columns = [
                pa.array([lang] * len(words), pa.string()),
                pa.array(words, pa.binary()),
                pa.array(unfinished, pa.bool_()),
                pa.array(counts.values(), pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "unfinished", "n"])


def _sampled_parts(labelled: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``unfinished``, ``n`` of the texts that each language learns from.

    The texts with the smallest hashes are chosen by these alone, so that only the chosen
    ones are moved.  Repeated rows count once.
    """
    hashed = labelled.select("lang", "text", F.xxhash64("id", "text").alias("hash"))
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = (
        hashed.select("lang", "hash")
        .distinct()
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= SAMPLE_TEXTS)
        .drop("place")
    )
    texts = hashed.join(F.broadcast(chosen), ["lang", "hash"]).dropDuplicates(["lang", "hash"]).select("lang", "text")
    counted = (
        texts.mapInArrow(_listed_parts, "lang string, word binary, unfinished boolean, n long")
        .groupBy("lang", "word", "unfinished")
        .agg(F.sum("n").alias("n"))
    )
    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "word", "unfinished")
    return counted.withColumn("place", F.row_number().over(frequent)).where(F.col("place") <= SAMPLE_WORDS).drop("place")


def held_out(id_col: str, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from learning, by the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def identify_language(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """``(id_col, held_out, lang_pred, score)``, one row per document.

    Learns from a sample of the labelled texts that aren't held out and predicts
    for all, from the text alone.  ``score`` is the probability of the language
    among those learned.  A text that is NULL or has no letter is ``und`` with score
    0.  When no language was learned, all other texts are ``und`` with score NULL.
    Rows are returned as often as they occur, with any id; other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).cast("string").alias("text"),
        F.col(lang_col).cast("string").alias("lang"),
        held_out(id_col).alias("held_out"),
    )
    listed = _sampled_parts(rows.where("not held_out and lang is not null and text is not null")).toPandas()
    languages = sorted(set(listed["lang"]))
    keys = list(zip(map(bytes, listed["word"]), listed["unfinished"]))
    parts = sorted(set(keys))
    at = {part: i for i, part in enumerate(parts)}
    counts = np.zeros((len(parts), len(languages)))
    counts[[at[key] for key in keys], [languages.index(lang) for lang in listed["lang"]]] = listed["n"]
    chances = fit_pieces(parts, counts, tokenizer_path) if parts else np.zeros((1, 0))

    predicted = rows.select("id", "text").mapInArrow(
        _predict(tokenizer_path, languages, chances), "id long, lang_pred string, score double"
    )
    return predicted.select(F.col("id").alias(id_col), held_out("id").alias("held_out"), "lang_pred", "score")
