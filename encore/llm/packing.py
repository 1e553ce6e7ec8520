"""Pack tokenised documents into few sequences of fixed length: large-item matching.

How full sequences get depends only on how many pieces there are of each length,
a table no longer than a sequence.  ``plan_sequences`` works on that table:

* pieces over a third of the capacity share a sequence with at most one other such
  piece; greedily, each longest one gets the longest partner that still fits;
* shorter pieces, longest first, go where the gap left is tightest.

The plan says for the n-th piece of each length where it goes, and every task places
its own pieces by it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.tokens import word_encoder
from encore.operators.ids import ordered_index
from encore.session import materialize


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length in sequences of ``capacity``.

    Returns rows ``(length, pieces, repeats, sequence, offset)``: the next
    ``pieces`` pieces of that length go to ``pieces / repeats`` sequences
    numbered from ``sequence``, ``repeats`` in a row in each, from ``offset`` on.
    """
    counts = {length: n for length, n in counts.items() if n}
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> (first sequence, sequences)
    gaps: list[int] = []
    rows, used = [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if not groups[gap]:
                insort(gaps, gap)
            groups[gap].append((first, n))

    large = sorted(length for length in counts if 3 * length > capacity)
    while large:
        longest = large[-1]
        n = counts[longest]
        at = bisect_left(large, capacity - longest + 1) - 1
        if at >= 0 and large[at] == longest and n == 1:
            at -= 1
        partner = large[at] if at >= 0 else 0
        if partner == longest:
            n //= 2
            rows.append((longest, 2 * n, 2, used, 0))
        elif partner:
            n = min(n, counts[partner])
            rows += [(longest, n, 1, used, 0), (partner, n, 1, used, longest)]
        else:
            rows.append((longest, n, 1, used, 0))
        counts[longest] -= n
        if partner:
            counts[partner] -= n
        leave(capacity - longest - partner, used, n)
        used += n
        large = [length for length in large if counts[length]]

    for length in sorted((s for s in counts if 3 * s <= capacity), reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                first, n = used, -(-left // (capacity // length))
                used += n
                leave(capacity, first, n)
                continue
            gap = gaps[at]
            first, n = groups[gap].pop()
            if not groups[gap]:
                gaps.pop(at)
            repeats = min(gap // length, left)
            filled = min(n, left // repeats)
            rows.append((length, filled * repeats, repeats, first, capacity - gap))
            left -= filled * repeats
            leave(gap - repeats * length, first, filled)
            leave(gap, first + filled, n - filled)
    return rows


def _cut_pieces(path: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(path)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for piece, begin in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[begin : begin + 4 * capacity]
                    rows.append((doc, piece, begin // 4, len(part) // 4, zlib.crc32(part)))
            names = ["id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return cut


def _place(plan: list[tuple[int, int, int, int, int]], capacity: int):
    """Tell each piece, by its rank among all pieces in ascending length, where it goes."""
    table = np.array(sorted(plan, key=lambda row: row[0]), dtype=np.int64).reshape(-1, 5)
    begins = np.cumsum(table[:, 1]) - table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column(batch.schema.get_field_index("rank")).to_numpy()
            at = np.searchsorted(begins, rank, side="right") - 1
            length, _, repeats, first, offset = table[at].T
            turn = rank - begins[at]
            kept = batch.select(["id", "piece", "start", "length", "ids_crc32"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(first + turn // repeats), pa.array(offset + turn % repeats * length)],
                names=[*kept.schema.names, "sequence_id", "offset"],
            )

    return place


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id_col, piece, start, length, ids_crc32, sequence_id, offset)``, one row per piece.

    A document is its token ids and ``end_id``; only documents longer than
    ``capacity`` are cut, into full pieces and a rest.  ``start`` is the piece's
    place in its document, ``offset`` its place in the sequence; sequences have
    no gaps before their last piece.  NULL counts as an empty text, which still has its
    end.  Rows that repeat an id, and rows without one, are packed like any others;
    other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, piece int, start long, length long, ids_crc32 long"
    pieces = materialize(texts.mapInArrow(_cut_pieces(tokenizer_path, capacity, end_id), schema))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    ranked = ordered_index(pieces, [F.col("length"), F.col("id"), F.col("piece")], "rank")
    placed = ranked.mapInArrow(_place(plan_sequences(counts, capacity), capacity), f"{schema}, sequence_id long, offset long")
    return placed.withColumnRenamed("id", id_col)
