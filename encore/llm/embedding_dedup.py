"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Iterative quantisation (Gong and Lazebnik, 2011) learns a rotation of the centred
vectors whose signs give balanced binary codes with little quantisation error.
Codes of several such rotations are cut into chunks of ``CHUNK_BITS``; every
chunk is the key of one table.  Vectors that share a key in any table meet and are
compared by cosine on the original vectors.  Vectors at a cosine of 0.98 differ
in about 6 % of the bits, so they share no key of the 16 tables with probability
0.001, and closer ones far less often.

Equal vectors count as one with a weight, so any number of copies costs one comparison.
The rotations are fitted on at most ``FIT_ROWS`` vectors of each length; every vector is
indexed.  A table key that many vectors share is dealt over blocks of rows, each pair
of blocks in a task of its own.  Tasks return counts and connecting links, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.grouped_links import spanning_links, whole_units
from encore.operators.joins import lookup_join
from encore.session import materialize

CHUNK_BITS = 16
TABLES = 16
FIT_ROWS = 10_000
FIT_ROUNDS = 50
BLOCK_ROWS = 1_000
MIN_COSINE = 0.98
#: Linked vectors sent to all tasks at the end; more of them are joined.
BROADCAST_VECTORS = 100_000


def fit_rotations(sample: np.ndarray, bits: int, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """The mean of ``sample`` and a matrix whose ``bits`` columns give the code bits by sign.

    Each rotation gives as many bits as the vectors have dimensions; as many
    rotations as needed are learned from different random starts.
    """
    mean = sample.mean(axis=0)
    centred = sample - mean
    axes = np.linalg.eigh(centred.T @ centred)[1]
    projected = centred @ axes
    rng, columns = np.random.default_rng(seed), []
    while sum(c.shape[1] for c in columns) < bits:
        rotation = np.linalg.qr(rng.normal(size=axes.shape))[0]
        for _ in range(FIT_ROUNDS):
            left, _, right = np.linalg.svd(projected.T @ np.where(projected @ rotation >= 0, 1.0, -1.0))
            rotation = left @ right
        columns.append(axes @ rotation)
    return mean, np.hstack(columns)[:, :bits]


def _table_keys(mean: np.ndarray, matrix: np.ndarray):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bits = (_directions(batch.column("v")) - mean) @ matrix >= 0
                codes = np.packbits(bits.reshape(len(bits), TABLES, CHUNK_BITS), axis=2).view(">u2")[:, :, 0]
                numbered = codes.astype(np.int32) + (np.arange(TABLES, dtype=np.int32) << CHUNK_BITS)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(numbered), pa.list_(pa.int32()))], names=[*batch.schema.names, "keys"]
                )

    return keys


def _matrix(lists: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _directions(vectors: pa.Array) -> np.ndarray:
    """The vectors with length 1; the largest component is scaled first, so that no square overflows."""
    found = _matrix(vectors)
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _compare(min_cosine: float):
    """Add up the weights linked with each row of a unit; a pair counts only in the first table it shares."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_units(batches, ["bucket", "key", "unit"]):
            ids, side, crossed, weights = (table[c].to_numpy() for c in ("id", "side", "crossed", "weight"))
            number = table["key"].to_numpy() >> CHUNK_BITS
            out: list[tuple[int, int, int]] = []
            for begin, end in zip(bounds[:-1], bounds[1:]):
                if end - begin < 2:
                    continue
                rows = slice(begin, end)
                vectors = _directions(table["v"].slice(begin, end - begin).combine_chunks())
                near = vectors @ vectors.T >= min_cosine
                np.fill_diagonal(near, False)
                if not near.any():
                    continue
                spanning = spanning_links(ids[rows], near.__getitem__)
                links = [(int(ids[begin + i]), int(ids[begin + j]), 0) for i, j in spanning]
                if crossed[begin]:
                    near &= side[rows][:, None] != side[rows][None, :]
                a, b = np.nonzero(near)
                keys = _matrix(table["keys"].slice(begin, end - begin).combine_chunks())[:, : number[begin]]
                fresh = ~(keys[a] == keys[b]).any(axis=1)
                counts = np.bincount(a[fresh], weights[rows][b[fresh]], end - begin)
                out += links + [(int(ids[begin + i]), None, int(counts[i])) for i in np.flatnonzero(counts)]
            if out:
                yield pa.RecordBatch.from_pylist([dict(zip("abn", row)) for row in out], schema=_FOUND)

    return compare


_FOUND = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """``(id_col, n_links, component_id, kept)``, one row per vector.

    Vectors of equal label and length link when their cosine, in double precision, is at
    least ``min_cosine``.  ``n_links`` counts the linked vectors, ``component_id`` is the
    smallest id reachable over links and ``kept`` marks its row.  A vector links with
    nothing if its id or label is NULL, if it is NULL or all zeros, or holds a NULL, NaN
    or infinite component.  Rows that repeat an id are vectors of their own; one without
    an id is kept.  Other columns are ignored.
    """
    stored = "array<float>" if dict(vectors.dtypes)[vector_col] == "array<float>" else "array<double>"
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast(stored).alias("v"),
        F.col(label_col).cast("string").alias("label"),
    ).select("id", F.when(usable, F.struct("label", "v")).alias("content"))

    copies = rows.where("content is not null").groupBy("content").agg(F.min("id").alias("first"), F.count("*").alias("weight"))
    distinct = materialize(copies.select(F.monotonically_increasing_id().alias("id"), "content.*", "first", "weight"))
    sizes = [r[0] for r in distinct.select(F.size("v")).distinct().orderBy(F.size("v")).collect()]
    if not sizes:
        return rows.select(
            F.col("id").alias(id_col),
            F.lit(0).cast("long").alias("n_links"),
            F.col("id").alias("component_id"),
            F.lit(True).alias("kept"),
        )

    def coded_vectors(size: int) -> DataFrame:
        own = distinct.where(F.size("v") == size).drop("first")
        sample = own.orderBy(F.xxhash64("v"), "v").limit(FIT_ROWS).select("v").toArrow()["v"].combine_chunks()
        mean, matrix = fit_rotations(_directions(sample), TABLES * CHUNK_BITS)
        schema = f"id long, label string, v {stored}, weight long, keys array<int>"
        return own.mapInArrow(_table_keys(mean, matrix), schema)

    coded = materialize(reduce(DataFrame.union, map(coded_vectors, sizes)))

    filed = coded.select("id", "label", F.size("v").alias("size"), F.explode("keys").alias("key"))
    filed = filed.select("id", "key", F.xxhash64("size", "label", "key").alias("bucket"))
    blocks = materialize(
        filed.groupBy("bucket")
        .agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"), F.count("*").alias("rows"))
        .where("rows > 1")
        .select("bucket", "blocks")
    )
    side, other = F.col("side"), F.col("other")
    units = (
        lookup_join(filed, blocks, "bucket", "inner")
        .withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("unit", F.least(side, other) * F.col("blocks") + F.greatest(side, other))
        .withColumn("crossed", (side != other).cast("int"))
        .join(coded.drop("label"), "id")
        .select("bucket", "key", "unit", "id", "side", "crossed", "weight", "v", "keys")
    )
    units = units.repartition("bucket", "unit").sortWithinPartitions("bucket", "key", "unit")
    found = materialize(units.mapInArrow(_compare(min_cosine), "a long, b long, n long"))

    counts = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    parts = connected_components(found.where("b is not null").select("a", "b"))
    classes = distinct.join(counts, "id", "left").join(parts, "id", "left")
    classes = classes.withColumn("component", F.coalesce("component", "id"))
    lowest = classes.where("others is not null").groupBy("component").agg(F.min("first").alias("lowest"))
    linked = (
        lookup_join(classes, lowest, "component")
        .select(
            F.struct("label", "v").alias("content"),
            (F.coalesce("others", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("lowest", "first").alias("component"),
        )
        .where("n_links > 0")
    )
    component = F.coalesce("component", "id")
    return lookup_join(rows, materialize(linked), "content", broadcast_rows=BROADCAST_VECTORS).select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
