"""Approximate nearest neighbours by inner product with a forest of hash prefixes.

Every tree gives each vector a long hash string, one bit per random hyperplane, and is
kept as the sorted array of these strings (LSH Forest, Bawa et al., 2005).  A search
descends each tree to the longest prefix that its rows share with the query, and then
ascends all trees together, one bit at a time: each step adds the rows that share the
shorter prefix.  It ends as soon as a row as near as the worst one listed would have been
missed by all trees with a probability of at most ``MISSED``.  So clear neighbours are
found among a few rows, while queries without any see a large part of them; no limit
on rows cuts a search short.

Hyperplanes tell angles, not inner products.  Each row therefore gets one more component,
which makes all rows of a block equally long and is 0 in queries; the angle then orders
rows as the inner product does (Bachrach et al., 2014).

Rows are dealt over blocks with a forest each, and queries pass through all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.joins import lookup_join

TREES = 64
HASH_BITS = 32
MISSED = 0.1
#: Rows of one forest; each takes about a kilobyte at 64 components.
BLOCK_ROWS = 100_000
#: Each block is sent to this many tasks, which share its queries.
QUERY_PARTS = 8
_SLICE = 512


def _hash_strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The hash strings of each row as 32-bit numbers, one column per tree."""
    found = np.empty((len(vectors), TREES), dtype=np.uint32)
    for begin in range(0, len(vectors), _SLICE):
        bits = vectors[begin : begin + _SLICE] @ planes >= 0
        found[begin : begin + _SLICE] = np.packbits(bits, axis=1).view(">u4")
    return found


class PrefixForest:
    """Sorted hash strings of a block of vectors, one array per tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 42):
        self._ids, self._vectors = ids, vectors
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self._length = np.sqrt(squares.max())
        levelled = np.column_stack((vectors, np.sqrt(np.maximum(squares.max() - squares, 0))))
        self._planes = np.random.default_rng(seed).normal(size=(levelled.shape[1], TREES * HASH_BITS))
        hashes = _hash_strings(levelled, self._planes).T
        self._order = np.argsort(hashes, axis=1).astype(np.int32)
        self._hashes = np.take_along_axis(hashes, self._order, axis=1)

    def _ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the rows sharing the first 0, 1, 2, ... bits begin and end, for each query and tree."""
        hashes = _hash_strings(queries, self._planes[:-1])
        free = np.array([(1 << (HASH_BITS - n)) - 1 for n in range(HASH_BITS + 1)], dtype=np.uint32)
        begins = np.empty((*hashes.shape, HASH_BITS + 1), dtype=np.int64)
        ends = np.empty_like(begins)
        for tree, sorted_hashes in enumerate(self._hashes):
            own = hashes[:, tree, None]
            begins[:, tree] = np.searchsorted(sorted_hashes, own & ~free)
            ends[:, tree] = np.searchsorted(sorted_hashes, own | free, side="right")
        return begins, ends

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and inner products of the ``k`` nearest rows found for each query,
        nearest first and by id if equal; rows with the query's own id don't count."""
        begins, ends = self._ranges(queries)
        sharing = (ends - begins).sum(axis=1)
        for own, query, begin, end, shared in zip(ids, queries, begins, ends, sharing):
            bits = int(np.flatnonzero(shared > min(k, shared[0] - 1))[-1])
            scale = np.linalg.norm(query) * self._length
            while True:
                rows = self._sharing(begin[:, bits], end[:, bits])
                rows = rows[self._ids[rows] != own]
                scores = self._vectors[rows] @ query
                worst = np.partition(scores, -k)[-k] if len(rows) >= k else -np.inf
                if bits <= _bits_needed(worst / scale):
                    break
                bits -= 1
            rows = rows[scores >= worst - 1e-9 * scale]
            scores = (self._vectors[rows] * query).sum(axis=1)
            first = np.lexsort((self._ids[rows], -scores))[:k]
            yield self._ids[rows[first]], scores[first]

    def _sharing(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = np.zeros(len(self._ids), dtype=bool)
        for order, begin, end in zip(self._order, begins, ends):
            found[order[begin:end]] = True
        return np.flatnonzero(found)


def _bits_needed(cosine: float) -> int:
    """The longest prefix at which a row of this cosine is missed by all trees rarely enough."""
    alike = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
    if alike in (0, 1):
        return HASH_BITS * int(alike)
    return int(np.log(1 - MISSED ** (1 / TREES)) / np.log(alike))


def _search_blocks(k: int):
    """Search streams of blocks, each with its rows ahead of its queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, rows, forest = None, [], None
        for batch in batches:
            units = np.column_stack([batch.column(n).to_numpy() for n in range(4)])
            cuts = np.flatnonzero((units[1:] != units[:-1]).any(axis=1)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(units)]):
                if begin == end:
                    continue
                *of, is_query = units[begin].tolist()
                if of != unit:
                    unit, rows, forest = of, [], None
                ids = batch.column(4)[begin:end].to_numpy()
                vectors = batch.column(5)[begin:end].flatten().to_numpy().astype(np.float64).reshape(-1, of[0])
                if not is_query:
                    rows.append((ids, vectors))
                    continue
                if rows:
                    forest, rows = PrefixForest(*map(np.concatenate, zip(*rows))), []
                for at in range(0, len(ids) if forest else 0, _SLICE):
                    asked = ids[at : at + _SLICE]
                    found = list(forest.search(asked, vectors[at : at + _SLICE], k))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(asked, [len(near) for near, _ in found])),
                            pa.array(np.concatenate([near for near, _ in found])),
                            pa.array(np.concatenate([scores for _, scores in found])),
                        ],
                        names=["query_id", "id", "score"],
                    )

    return search


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``(query_id, rank, id_col, score)``: the ``k`` rows of ``vectors`` with the largest
    inner product found for each query, nearest first, equal ones by id.

    ``score`` is the inner product in double precision.  A query isn't compared with rows of
    its own id, nor with vectors of another length; with fewer than ``k`` others it gets
    all of them, with none it is absent.  Vectors that are NULL, all zeros or hold a
    NULL, NaN or infinite component take no part, nor do rows without an id.  Of rows
    that repeat an id, all can be found, but only the smallest vector is a query.
    Other columns are ignored.
    """

    stored_type = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"

    def usable(rows: DataFrame) -> DataFrame:
        v = F.col("v")
        finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(stored_type).alias("v"))
        return rows.where(F.col("id").isNotNull() & finite & F.exists(v, lambda x: x != 0)).select(
            F.size(v).cast("long").alias("size"), "id", "v"
        )

    def numbers(upto: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), upto - 1))

    rows = usable(vectors)
    blocks = rows.groupBy("size").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    part = F.pmod(F.xxhash64("id"), F.lit(QUERY_PARTS)).cast("long")
    asked = usable(queries).groupBy("size", "id").agg(F.min("v").alias("v"))
    stored = lookup_join(rows, blocks, "size", "inner").select(
        "size",
        F.pmod(F.xxhash64("id", "v"), F.col("blocks")).alias("block"),
        numbers(F.lit(QUERY_PARTS)).alias("part"),
        F.lit(0).cast("long").alias("is_query"),
        "id",
        "v",
    )
    sent = lookup_join(asked, blocks, "size", "inner").select(
        "size", numbers(F.col("blocks")).alias("block"), part.alias("part"), F.lit(1).cast("long").alias("is_query"), "id", "v"
    )
    unit = ["size", "block", "part"]
    placed = stored.union(sent).repartition(*unit).sortWithinPartitions(*unit, "is_query")
    found = placed.mapInArrow(_search_blocks(k), "query_id long, id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
