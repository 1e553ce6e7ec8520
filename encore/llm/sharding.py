"""Deal documents over shards by a computable shuffle of their row numbers.

Documents are numbered in id order.  A Feistel network over pairs ``(left, right)``
of numbers below ``side`` permutes the numbers 0 to ``side * side - 1``; a result
beyond the last row is permuted again until it falls inside (cycle walking), which
leaves a permutation of the row numbers.  The permuted number gives shard and slot,
so both can be computed for any row from the row count and the seed alone, and
shard sizes differ by one row at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.ids import ordered_index

FEISTEL_ROUNDS = 4


def _permuted(number: Column, side: int, seed: int) -> Column:
    rounds = F.array(*[F.lit(seed * FEISTEL_ROUNDS + k).cast("long") for k in range(FEISTEL_ROUNDS)])
    start = F.struct(F.floor(number / side).cast("long").alias("left"), (number % side).alias("right"))

    def swap(pair: Column, key: Column) -> Column:
        scrambled = (pair["left"] + F.pmod(F.xxhash64(pair["right"], key), F.lit(side).cast("long"))) % side
        return F.struct(pair["right"].alias("left"), scrambled.alias("right"))

    return F.aggregate(rounds, start, swap, lambda pair: pair["left"] * side + pair["right"])


def shuffled_position(number: Column, count: int, seed: int = 42) -> Column:
    """A pseudo-random permutation of the numbers 0 to ``count - 1``, as an expression.

    A walk leaves the range at most as often as there are numbers beyond it, about
    twice the root of ``count``; nearly every walk ends after one step.
    """
    side = max(1, math.isqrt(max(count, 1) - 1) + 1)
    once = _permuted(number.cast("long"), side, seed)
    outside = F.sequence(F.lit(1), F.lit(max(1, side * side - count)))
    walked = F.aggregate(outside, once, lambda at, _: F.when(at < count, at).otherwise(_permuted(at, side, seed)))
    return F.when(once < count, once).otherwise(walked)


def shuffled_shards(
    docs: DataFrame, shards: int, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, size, text_crc32, law, shard, slot, grown_shard)``, one row per document.

    The law is ``rows``: shard sizes differ by one row at most, and slots count
    from 0 without gaps.  ``size`` is the text's UTF-8 bytes plus 16 and
    ``text_crc32`` the checksum of these bytes; NULL counts as an empty text.
    ``grown_shard`` is NULL, as another shard count deals all rows anew.  Rows
    with a NULL id come first; rows that repeat an id are placed one by one, in
    an order given by size and checksum.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    numbered = ordered_index(rows, [F.col("id").asc_nulls_first(), F.col("size"), F.col("text_crc32")], "number")
    count = numbered.count()
    placed = numbered.withColumn("place", shuffled_position(F.col("number"), count, seed))
    return placed.select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
