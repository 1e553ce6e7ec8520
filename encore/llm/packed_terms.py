"""Count terms by sorting them as machine words, in buckets of equal length class.

A term is a run of letters A-Z and of characters beyond ASCII; A-Z count as a-z.  Terms of up
to eight bytes become one 64-bit number, those of up to sixteen two; a radix sort brings
equal ones together and a pass over the runs counts them.  Longer terms are sorted as byte
strings, in a bucket for each power of two in length, so that padding at most doubles them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from encore.llm.words import text_slices

#: Distinct terms that a task gathers before it hands them on.
HELD_TERMS = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_TERM = np.array([c > 127 or chr(c).isalpha() for c in range(256)])


def term_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the terms of consecutive texts begin and end; none crosses from text to text."""
    inside = _IN_TERM[data]
    changes = np.zeros(len(data) + 1, dtype=bool)
    changes[1:-1] = inside[1:] != inside[:-1]
    changes[offsets] = True
    changes[[0, -1]] = True
    cuts = np.flatnonzero(changes)
    starts, ends = cuts[:-1], cuts[1:]
    return starts[inside[starts]], ends[inside[starts]]


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by several unsigned columns, the most significant first."""
    order = np.arange(len(keys[0]))
    for key in reversed(keys):
        for shift in range(0, 8 * key.itemsize, 16):
            digits = (key >> key.dtype.type(shift)).astype(np.uint16)
            if (digits != digits[0]).any():
                order = order[np.argsort(digits[order], kind="stable")]
    return order


def _words(padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each start as one number in which byte order is numeric order."""
    at_every_byte = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    unused = 8 * (8 - np.clip(lengths, 1, 8)).astype(np.uint64)
    found = at_every_byte[starts].astype(np.uint64) >> unused << unused
    return np.where(lengths > 0, found, np.uint64(0))


def _runs(groups: np.ndarray, keys: list[np.ndarray], rows: np.ndarray, order: np.ndarray):
    """Count equal terms of a group, ``(first of each run, occurrences, rows with one)``."""
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = np.any([(k[order][1:] != k[order][:-1]) for k in (groups, *keys)], axis=0)
    firsts = np.flatnonzero(fresh)
    other_row = fresh.copy()
    other_row[1:] |= rows[order][1:] != rows[order][:-1]
    return order[firsts], np.diff(firsts, append=len(order)), np.add.reduceat(other_row.astype(np.int64), firsts)


def count_terms(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Count the terms of consecutive texts by group, one bucket after another.

    ``groups`` has each text's group.  Yields ``(groups, terms, occurrences, texts)`` with the
    terms as fixed-width byte strings.
    """
    starts, ends = term_bounds(data, offsets)
    padded = np.concatenate((_LOWER[data], np.zeros(16, np.uint8)))
    lengths = ends - starts
    rows = np.searchsorted(offsets, starts, side="right") - 1
    widths = np.where(lengths <= 8, 8, 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64))
    for width in np.unique(widths).tolist():
        chosen = np.flatnonzero(widths == width)
        at, size, row = starts[chosen], lengths[chosen], rows[chosen]
        group = groups[row].astype(np.uint32)
        if width <= 16:
            keys = [_words(padded, at + 8 * n, size - 8 * n) for n in range(width // 8)]
            order = radix_order([group, *keys])
            terms = np.column_stack(keys).astype(">u8").view(f"S{width}")[:, 0]
        else:
            terms = np.array([padded[a : a + n].tobytes() for a, n in zip(at, size)], dtype=f"S{width}")
            keys, order = [terms], np.lexsort((terms, group))
        first, occurrences, texts = _runs(group, keys, row, order)
        yield group[first], terms[first], occurrences, texts


def _merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Add up the counts of terms that several slices have, for terms of one width."""
    groups, terms, occurrences, texts = map(np.concatenate, zip(*parts))
    width = terms.dtype.itemsize
    if width <= 16:
        keys = list(terms.view(">u8").reshape(-1, width // 8).T.astype(np.uint64))
        order = radix_order([groups, *keys])
    else:
        keys, order = [terms], np.lexsort((terms, groups))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = np.any([k[order][1:] != k[order][:-1] for k in (groups, *keys)], axis=0)
    firsts = np.flatnonzero(fresh)
    kept = order[firsts]
    return groups[kept], terms[kept], *(np.add.reduceat(n[order], firsts) for n in (occurrences, texts))


def _strings(terms: np.ndarray) -> pa.Array:
    """Fixed-width byte strings as text; terms hold no NUL bytes, so these are padding."""
    table = terms.view(np.uint8).reshape(len(terms), -1)
    used = table != 0
    offsets = np.concatenate(([0], np.cumsum(used.sum(axis=1)))).astype(np.int64)
    plain = pa.LargeStringArray.from_buffers(len(terms), pa.py_buffer(offsets), pa.py_buffer(table[used]))
    return plain.cast(pa.string())


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn ``(text, lang, source)`` into ``(lang, source, term, n, docs)``.

    Counts of one task are added up while it holds at most ``HELD_TERMS`` distinct
    terms; callers add up the rest.
    """
    held: dict[int, list[tuple[np.ndarray, ...]]] = {}
    numbers: dict[tuple[str, str], int] = {}

    def hand_on() -> Iterator[pa.RecordBatch]:
        langs, sources = (pa.array(x, pa.string()) for x in zip(*numbers))
        for parts in held.values():
            groups, terms, occurrences, texts = _merged(parts)
            for begin in range(0, len(terms), 100_000):
                rows = slice(begin, begin + 100_000)
                group = pa.array(groups[rows])
                columns = [langs.take(group), sources.take(group), _strings(terms[rows])]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(occurrences[rows]), pa.array(texts[rows])], names=["lang", "source", "term", "n", "docs"]
                )

    fresh = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        named = zip(*(batch.column(n).to_pylist() for n in (1, 2)))
        groups = np.array([numbers.setdefault(name, len(numbers)) for name in named])
        for first, end, data, offsets in text_slices(batch.column(0)):
            if not len(data):
                continue
            for counted in count_terms(data, offsets, groups[first:end]):
                parts = held.setdefault(counted[1].dtype.itemsize, [])
                parts.append(counted)
                fresh += len(counted[0])
            if fresh > HELD_TERMS:
                held = {width: [_merged(parts)] for width, parts in held.items()}
                fresh = 0
                if sum(len(parts[0][0]) for parts in held.values()) > HELD_TERMS:
                    yield from hand_on()
                    held = {}
    if held:
        yield from hand_on()
