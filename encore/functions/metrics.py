"""Ranking-metric expressions with binary relevance.

For one user with relevant set G and hit ranks r_1 < ... < r_h (1-based):

    AP@k   = (sum_j j / r_j) / min(|G|, k)
    NDCG@k = (sum_j 1 / log2(r_j + 1)) / (sum_{i <= min(|G|, k)} 1 / log2(i + 1))

Both are 0 when G or the ranking is empty.  The expressions guard every
division, so they are safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hit_precision(hits) -> Column:
    """Sum of the precision at each hit; ``hits`` are ascending 1-based ranks."""
    parts = F.transform(_col(hits), lambda rank, place: (place + F.lit(1)) / rank)
    return F.aggregate(parts, F.lit(0.0), lambda total, part: total + part)


def hit_gain(hits) -> Column:
    """Discounted gain of the hits at 1-based ranks ``hits``."""
    return F.aggregate(_col(hits), F.lit(0.0), lambda total, rank: total + F.lit(1.0) / F.log2(rank + F.lit(1)))


def ideal_dcg(m) -> Column:
    """Sum of 1 / log2(i + 1) for i = 1..m, and 0 when m < 1."""
    m = _col(m)
    series = F.sequence(F.lit(1), F.greatest(m, F.lit(1)).cast("int"))
    total = F.aggregate(series, F.lit(0.0), lambda acc, i: acc + F.lit(1.0) / F.log2(i + F.lit(1)))
    return F.when(m >= 1, total).otherwise(F.lit(0.0))


def average_precision(precision_sum, denominator) -> Column:
    """``precision_sum`` divided by ``denominator``, 0 when the latter is 0."""
    d = _col(denominator)
    return F.when(d > 0, _col(precision_sum) / d).otherwise(F.lit(0.0))


def ratio(numerator, denominator) -> Column:
    d = _col(denominator)
    return F.when(d > 0, _col(numerator) / d).otherwise(F.lit(0.0))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
