"""Token-id files: ids in byte planes, compressed plane by plane, with a chunk index.

Documents are written in ascending id order.  A chunk holds the ids of whole
documents, about ``CHUNK_IDS`` together, in blocks of ``BLOCK_IDS``.  A block's
32-bit ids are transposed, so that all lowest bytes come first, then all second
bytes, and so on; each of the four planes is compressed with zstandard.  The high
planes are nearly constant and shrink to a few bytes.

Chunks are rows of Parquet files, which any store that Spark reaches can hold and
which are committed as a whole.  Beside its compressed planes a chunk has the
ends of these planes (the index), its documents' ids and their token counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tokens import spaced_encoder
from encore.operators.ids import value_by_partition
from encore.session import shared_root

BLOCK_IDS = 65_536
CHUNK_IDS = 262_144
_BYTES = 4

_CHUNK = pa.schema(
    [
        ("part", pa.int32()),
        ("first", pa.int64()),
        ("docs", pa.list_(pa.int64())),
        ("counts", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())),
        ("planes", pa.binary()),
    ]
)
_CHUNK_DDL = "part int, first long, docs array<long>, counts array<long>, ends array<long>, planes binary"


def pack_planes(ids: bytes) -> tuple[list[int], bytes]:
    """Compress little-endian 32-bit ids by block and byte plane; returns plane ends and bytes."""
    compress = zstandard.ZstdCompressor(level=3).compress
    planes = []
    for begin in range(0, len(ids), _BYTES * BLOCK_IDS):
        block = np.frombuffer(ids, np.uint8)[begin : begin + _BYTES * BLOCK_IDS].reshape(-1, _BYTES)
        planes += [compress(np.ascontiguousarray(block[:, k]).tobytes()) for k in range(_BYTES)]
    return np.cumsum([len(p) for p in planes]).tolist(), b"".join(planes)


def unpack_planes(ends: list[int], planes: bytes) -> bytes:
    """The ids that ``pack_planes`` compressed."""
    decompress = zstandard.ZstdDecompressor().decompress
    columns = [np.frombuffer(decompress(planes[a:b]), np.uint8) for a, b in zip([0, *ends[:-1]], ends)]
    blocks = [np.stack(columns[k : k + _BYTES], axis=1).tobytes() for k in range(0, len(columns), _BYTES)]
    return b"".join(blocks)


def _chunks(path: str, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = spaced_encoder(path), TaskContext.get().partitionId()
        first, docs, held = 0, [], []

        def chunk() -> pa.RecordBatch:
            ends, planes = pack_planes(b"".join(held))
            row = {"part": part, "first": first, "docs": docs, "counts": [len(h) // _BYTES for h in held]}
            return pa.RecordBatch.from_pylist([row | {"ends": ends, "planes": planes}], schema=_CHUNK)

        size = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                held.append(encode(text.as_py() or "") + end)
                size += len(held[-1]) // _BYTES
                if size >= CHUNK_IDS:
                    yield chunk()
                    first, size, docs, held = first + size, 0, [], []
        if docs:
            yield chunk()

    return chunks


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the token ids of every document, each followed by ``end_id``, to a new ``folder``.

    NULL counts as an empty text.  Rows without an id come first; rows that repeat
    an id are all written, in no fixed order among themselves.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = texts.repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first())
    ordered.mapInArrow(_chunks(tokenizer_path, end_id), _CHUNK_DDL).write.option("compression", "none").parquet(folder)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, counts = unpack_planes(row["ends"], row["planes"]), row["counts"]
            ends = np.cumsum(counts).tolist()
            begins = [e - n for e, n in zip(ends, counts)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["docs"], pa.int64()),
                    pa.array([row["part"]] * len(counts), pa.int32()),
                    pa.array([row["first"] + b for b in begins], pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array([ids[_BYTES * b : _BYTES * e] for b, e in zip(begins, ends)], pa.binary()),
                ],
                names=["id", "part", "start", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, start, n_tokens, ids)`` of every document in the files.

    ``ids`` are little-endian 32-bit integers; ``start`` counts the ids of all
    documents before it.
    """
    chunks = spark.read.schema(_CHUNK_DDL).parquet(folder)
    sizes = chunks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before, total = {}, 0
    for part, n in sorted(map(tuple, sizes.collect())):
        before[part], total = total, total + n
    rows = chunks.mapInArrow(_documents, "id long, part int, start long, n_tokens long, ids binary")
    start = F.col("start") + value_by_partition(before, "part")
    return rows.select(F.col("id").alias(id_col), start.alias("start"), "n_tokens", "ids")


def token_file_digests(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write token files under the shared folder, read them back and return
    ``(id_col, start, n_tokens, ids_crc32)`` per document; other columns are ignored."""
    spark = docs.sparkSession
    folder = f"{shared_root(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(docs, tokenizer_path, folder, id_col=id_col, text_col=text_col)
    return read_token_files(spark, folder, id_col).select(id_col, "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
