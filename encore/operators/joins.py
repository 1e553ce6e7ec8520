"""Skew-safe lookup joins.

A play log is heavily skewed: one recording can hold a large share of all
plays, one listener a large share of all rows.  A plain shuffle join on such a
key sends every row of the hot key to a single task.  ``lookup_join`` splits
the join in two:

* the ``hot_keys`` most frequent keys of the fact side (a bounded set, found
  with a frequent-items sketch, so that no row moves for it) join through a broadcast of
  their dimension rows, so their fact rows never move;
* every other key joins normally; no remaining key can hold more than
  1 / ``hot_keys`` of the rows, and adaptive execution picks a broadcast or a
  sort-merge join by the runtime size of the dimension.

Fact rows with a NULL key can never match; they skip the join altogether
instead of piling up in the one task that NULL hashes to.

When the dimension is small - its row count is at most
``broadcast_rows`` - the whole dimension is broadcast instead and no fact row moves at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import keep_unions_unpartitioned

DEFAULT_HOT_KEYS = 256
BROADCAST_ROWS = 500_000
TRACKED_KEYS = 10_000


def fits_in_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; only one count per partition moves."""
    return df.count() <= max_rows


def hot_key_set(facts: DataFrame, key: str, hot_keys: int = DEFAULT_HOT_KEYS) -> DataFrame:
    """About the ``hot_keys`` most frequent non-NULL values of ``key`` (at most that many rows).

    The sketch misses no value that holds more than a few in ``TRACKED_KEYS`` of the rows.
    """
    known = facts.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"))
    top = known.agg(F.expr(f"approx_top_k(_key, {hot_keys}, {max(TRACKED_KEYS, hot_keys)})").alias("_top"))
    return top.select(F.explode("_top.item").alias(key))


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    hot_keys: int = DEFAULT_HOT_KEYS,
    broadcast_rows: int | None = None,
    dim_rows_bound: int | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dim`` on ``key``, where ``dim`` has one row per key.

    ``how`` is one of ``left``, ``inner``, ``left_semi`` and ``left_anti``.
    The result equals ``facts.join(dim, key, how)``; only the physical plan
    differs.  ``broadcast_rows`` defaults to the module's ``BROADCAST_ROWS``;
    ``hot_keys=0`` and ``broadcast_rows=0`` give the plain join.
    ``dim_rows_bound``, an upper bound on the rows of ``dim`` known from its
    inputs (such as the row count of the table it aggregates), replaces the
    size check: within the limit the dimension is broadcast, beyond it the
    hot-key split is used without computing the dimension an extra time.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if broadcast_rows is None:
        broadcast_rows = BROADCAST_ROWS
    if broadcast_rows > 0:
        if dim_rows_bound is not None:
            small = dim_rows_bound <= broadcast_rows
        else:
            small = fits_in_broadcast(dim, broadcast_rows)
        if small:
            return facts.join(F.broadcast(dim), key, how)
    if hot_keys <= 0:
        return facts.join(dim, key, how)

    keep_unions_unpartitioned(facts.sparkSession)
    hot = F.broadcast(hot_key_set(facts, key, hot_keys))
    keyed = facts.where(F.col(key).isNotNull())
    hot_facts = keyed.join(hot, key, "left_semi")
    cold_facts = keyed.join(hot, key, "left_anti")
    hot_dim = dim.join(hot, key, "left_semi")
    cold_dim = dim.join(hot, key, "left_anti")

    parts = [
        hot_facts.join(F.broadcast(hot_dim), key, how),
        cold_facts.join(cold_dim, key, how),
    ]
    if how in ("left", "left_anti"):
        null_facts = facts.where(F.col(key).isNull())
        if how == "left":
            extra = [c for c in dim.columns if c != key]
            types = dict(dim.dtypes)
            null_facts = null_facts.select(
                "*", *[F.lit(None).cast(types[c]).alias(c) for c in extra]
            )
        parts.append(null_facts)
    columns = parts[0].columns
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part.select(*columns))
    return result
