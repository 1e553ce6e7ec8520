"""Score texts with a bigram model whose counts lie in a log-frequency Bloom filter.

A count is stored as its level, 1 + floor(log2(count)): the filter holds the pairs
(n-gram, 1) to (n-gram, level).  Asking for level after level until one is missing
gives the count back within a factor of two (Talbot and Osborne, 2007).

A token's probability mixes its share after the word before it with its own share,

    0.2 * c(before, word) / c(before) + 0.8 * (c(word) + 0.5) / (N + 0.5 * (V + 1)).

The filter goes to every worker, so its size is bounded by ``FILTER_BYTES``.  On a
corpus too large for that it starts at the least level from which all higher ones fit,
and n-grams that it doesn't hold are joined with the table of all counts.  The
``FREQUENT`` most frequent words go along with exact counts.  Rarer words are joined
with the table where an exact count is asked for.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count as count_from

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.words import mix, seeded, text_slices, word_hashes
from encore.session import shared_root

PAIR_WEIGHT = 0.2
FREQUENT = 500_000
FILTER_BYTES = 1 << 26
FLUSH_TOKENS = 2_000_000
_SEGMENT_BITS = 1 << 19
_PROBES = 3
_BITS_PER_PROBE = 2.8
_GAIN = PAIR_WEIGHT / (1 - PAIR_WEIGHT)
_TEXT_END = np.uint64(0x5EED5EED5EED5EEE)
_ONE = np.uint64(1)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and where each text begins."""
    words, begins = word_hashes(data, offsets)
    return np.insert(words & ~_ONE, begins[1:], _TEXT_END), begins + np.arange(len(begins))


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hashes of each token with the one before; a text's first follows an end.

    Words have an even hash and pairs an odd one, so both share a table.
    """
    before = np.concatenate(([_TEXT_END], tokens[:-1]))
    return (mix(before) * np.uint64(3) + tokens) | _ONE


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], names=["gram", "n"])

    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0)):
            tokens, _ = _tokens(data, offsets)
            held += [tokens, _pairs(tokens)]
            size += len(tokens)
            if size >= FLUSH_TOKENS:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


def _positions(grams: np.ndarray, level: int, segments: int) -> Iterator[np.ndarray]:
    """The bits of a level; the first has twice the probes, as it tells seen from unseen."""
    home = (grams >> _ONE) % np.uint64(segments) * np.uint64(_SEGMENT_BITS)
    for seed in seeded(_PROBES * (2 if level == 1 else 1), 61 + level):
        yield home + (mix(grams ^ seed) & np.uint64(_SEGMENT_BITS - 1))


def _fill_segments(segments: int):
    """Set the bits of the given n-grams; all bits of an n-gram lie in one segment."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits: dict[int, np.ndarray] = {}
        for batch in batches:
            grams, levels = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
            for level in range(1, int(levels.max(initial=0)) + 1):
                for at in _positions(grams[levels >= level], level, segments):
                    at = np.unique(at)
                    homes, firsts = np.unique(at // np.uint64(_SEGMENT_BITS), return_index=True)
                    for home, part in zip(homes.tolist(), np.split(at, firsts[1:])):
                        bits.setdefault(home, np.zeros(_SEGMENT_BITS, bool))[part % np.uint64(_SEGMENT_BITS)] = True
        for home, segment in bits.items():
            columns = [pa.array([home], pa.int64()), pa.array([np.packbits(segment).tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["segment", "bits"])

    return fill


class CountFilter:
    """Approximate counts of n-grams from the filter's bytes, which start at level ``least``."""

    def __init__(self, data: np.ndarray, least: int):
        self._data, self._segments, self._least = data, len(data) * 8 // _SEGMENT_BITS, least

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """The typical count of each n-gram's level, 0 for those not in the filter."""
        levels, open_rows, level = np.zeros(len(grams), np.int64), np.arange(len(grams)), 0
        while len(open_rows) and self._segments:
            level += 1
            found = np.ones(len(open_rows), bool)
            for at in _positions(grams[open_rows], level, self._segments):
                bit = (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)
                found &= (self._data[at >> np.uint64(3)] >> bit & 1).astype(bool)
            open_rows = open_rows[found]
            levels[open_rows] = level + self._least - 1
        return np.where(levels < 2, levels, 1.3 * 2.0 ** (levels - 1))


def _lists(rows: np.ndarray, begins: np.ndarray, values: pa.Array) -> pa.Array:
    """The values of the given token rows as one list per text."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, begins), pa.int32()), values)


def _score(words: np.ndarray, counts: np.ndarray, stored, least: int, total: int, distinct: int):
    """Score texts as far as the frequent words and the filter tell.

    A token's share is its word's own share, weighted, times ``1 + gain * c(before, word)``.
    ``bonus`` sums the logarithms of the latter factor.  Returned for the exact joins are
    the words outside the frequent ones, as ``rare``, and the tokens with an n-gram that
    the filter may lack, as ``open``: ``gain`` leaves out the words named beside it.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = CountFilter(stored.value, least)
        for batch in batches:
            learned = ~batch.column(2).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_slices(batch.column(1)):
                tokens, begins = _tokens(data, offsets)
                own, place = np.unique(tokens, return_inverse=True)
                at = np.minimum(np.searchsorted(words, own), max(len(words) - 1, 0))
                frequent = words[at] == own if len(words) else np.zeros(len(own), bool)
                count = np.zeros(len(own))
                count[frequent] = counts[at[frequent]]
                base = np.log10(_share(count, total, distinct))
                count[~frequent] = grams.counts(own[~frequent])

                known, count, pairs = frequent[place], count[place], _pairs(tokens)
                together = grams.counts(pairs)
                if least == 2:  # what the filter lacks of a text learned from was counted there, once
                    once = np.repeat(learned[first:end], np.diff(begins)).astype(float)
                    together, count = np.maximum(together, once), np.maximum(count, once)
                before = np.roll(count, 1)  # the last token is an end, as the one before the first
                gain = _GAIN / np.where(before > 0, before, 1) / np.where(count > 0, _share(count, total, distinct), 1)
                found = (together > 0) & (before > 0) & (count > 0)
                bonus = np.where(found, np.log10(1 + gain * np.minimum(together, before)), 0.0)
                rare, lacking = np.flatnonzero(~known), np.flatnonzero(~found if least > 1 else [])
                asked = [
                    pa.array(pairs[lacking].view(np.int64)),
                    pa.array(np.roll(tokens, 1)[lacking].view(np.int64), mask=before[lacking] > 0),
                    pa.array(tokens[lacking].view(np.int64), mask=count[lacking] > 0),
                    pa.array(gain[lacking].astype(np.float32)),
                ]
                rows = {
                    "id": batch.column(0).slice(first, end - first),
                    "n_tokens": pa.array(np.diff(begins)),
                    "n_known": pa.array(np.add.reduceat(known.astype(np.int64), begins[:-1])),
                    "base": pa.array(np.add.reduceat(np.where(known, base[place], 0.0), begins[:-1])),
                    "bonus": pa.array(np.add.reduceat(bonus, begins[:-1])),
                    "rare": _lists(rare, begins, pa.array(tokens[rare].view(np.int64))),
                    "open": _lists(lacking, begins, pa.StructArray.from_arrays(asked, ["pair", "before", "word", "gain"])),
                }
                yield pa.RecordBatch.from_arrays(list(rows.values()), names=list(rows))

    return score


def _share(count, total: int, distinct: int):
    return (count + 0.5) / (total + 0.5 * (distinct + 1))


def _least_level(sizes: dict[int, int], room: float, cost: Callable[[int], float]) -> int:
    """The lowest level from which all higher ones together fit into ``room``; ``cost``
    is that of an n-gram by how many levels it lies above the lowest."""
    return next(k for k in count_from(1) if sum(n * cost(at - k) for at, n in sizes.items() if at >= k) <= room)


def _filter_bits(above: int) -> float:
    return (above + 2) * _PROBES * _BITS_PER_PROBE


def _open_bonus(scored: DataFrame, pairs: DataFrame, words: DataFrame) -> DataFrame:
    """``(row, bonus)`` of the open tokens whose pair was counted, by exact counts."""
    asked = scored.select("row", F.explode("open").alias("o")).select("row", "o.*")
    pairs = pairs.select(F.col("gram").alias("pair"), "n")
    plain = asked.where("before is null and word is null").select("row", "pair", "gain").join(pairs, "pair")
    rest = asked.where("before is not null or word is not null").join(pairs, "pair")
    for name, value in (("before", "n"), ("word", "share")):
        # a word that isn't asked for has the pair as its key, which no word equals
        found = words.select(F.col("gram").alias(name), F.col(value).cast("double").alias("by"))
        rest = rest.withColumn(name, F.coalesce(name, "pair")).join(found, name, "left")
        rest = rest.withColumn("gain", F.col("gain") / F.coalesce("by", F.lit(1.0))).drop("by")
    both = plain.select("row", "gain", "n").union(rest.select("row", "gain", "n"))
    return both.select("row", F.log10(1 + F.col("gain") * F.col("n")).alias("bonus"))


def held_out(id_col: str, folds: int = 5, fold: int = 1) -> Column:
    """Whether a document is kept from learning, by the checksum of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, held_out, n_tokens, n_known, train_tokens, base_score, score)`` per document.

    Tokens are words, split at ASCII white space with A-Z as a-z, and one end per
    text.  Counts come from the documents that aren't held out.  ``base_score`` is
    the log10 probability of the text by the exact share of each token,
    ``score`` that of the bigram model.  NULL counts as an empty text, which is one end.
    Rows that repeat an id are scored one by one, and so are rows without an id;
    other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    folder = f"{shared_root(spark)}/ngrams-{uuid.uuid4().hex}"
    counted = rows.where(~held_out("id")).select("text").mapInArrow(_grams, "gram long, n long")
    counted.groupBy("gram").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")

    is_pair = F.col("gram") % 2 != 0
    level = (F.floor(F.log2("n") + 1e-9) + 1).cast("int")
    table = spark.read.schema("gram long, n long").parquet(f"{folder}/counts")
    table = table.select("gram", "n", is_pair.alias("pair"), level.alias("level"))
    sizes = table.groupBy("pair", "level").agg(F.count("*").alias("grams"), F.sum("n").alias("n")).collect()
    total, distinct = (sum(r[c] for r in sizes if not r["pair"]) for c in ("n", "grams"))
    word_level = _least_level({r["level"]: r["grams"] for r in sizes if not r["pair"]}, FREQUENT, lambda _: 1)
    frequent = table.where(~F.col("pair") & (F.col("level") >= word_level)).select("gram", "n").toPandas()
    words, counts = frequent["gram"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(words)

    stored: dict[int, int] = defaultdict(int)
    for r in sizes:
        if r["pair"] or r["level"] < word_level:
            stored[r["level"]] += r["grams"]
    least = _least_level(stored, 8 * FILTER_BYTES, _filter_bits)
    used = sum(n * _filter_bits(at - least) for at, n in stored.items() if at >= least)
    segments = math.ceil(used / _SEGMENT_BITS)
    data = np.zeros((segments, _SEGMENT_BITS // 8), np.uint8)
    if segments:
        kept = table.where((F.col("pair") | (F.col("level") < word_level)) & (F.col("level") >= least))
        home = F.shiftrightunsigned("gram", 1) % segments
        filled = kept.select("gram", F.col("level") - (least - 1)).repartition(home).mapInArrow(_fill_segments(segments), "segment long, bits binary")
        for segment, bits in filled.toLocalIterator():
            data[segment] = np.frombuffer(bits, np.uint8)

    shared = spark.sparkContext.broadcast(data.ravel())
    schema = (
        "id long, n_tokens long, n_known long, base double, bonus double, rare array<long>, "
        "open array<struct<pair: long, before: long, word: long, gain: float>>"
    )
    score = _score(words[order], counts[order], shared, least, total, distinct)
    scored = rows.withColumn("held_out", held_out("id")).mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id())
    scored.write.parquet(f"{folder}/scored")
    scored = spark.read.schema(scored.schema).parquet(f"{folder}/scored")
    share = _share(F.coalesce("n", F.lit(0)), total, distinct)
    known = table.where("not pair").select("gram", "n")
    exact = (
        scored.select("row", F.explode("rare").alias("gram"))
        .join(known, "gram", "left")
        .select("row", F.col("n").isNotNull().cast("long").alias("known"), F.log10(share).alias("base"), F.lit(0.0).alias("bonus"))
    )
    if least > 1:
        found = _open_bonus(scored, table.where(F.col("pair") & (F.col("level") < least)), known.withColumn("share", share))
        exact = exact.union(found.select("row", F.lit(0).cast("long"), F.lit(0.0), "bonus"))
    exact = exact.groupBy("row").agg(*[F.sum(c).alias(f"more_{c}") for c in ("known", "base", "bonus")])
    base = F.col("base") + F.coalesce("more_base", F.lit(0.0))
    bonus = F.col("bonus") + F.coalesce("more_bonus", F.lit(0.0))
    return scored.join(exact, "row", "left").select(
        F.col("id").alias(id_col),
        held_out("id").alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("n_tokens") * math.log10(1 - PAIR_WEIGHT) + bonus).alias("score"),
    )
