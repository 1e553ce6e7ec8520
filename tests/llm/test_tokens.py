"""Encoding, packing and token files against the tokenizers library and exact round trips."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from encore.llm.bpe import PairEncoder, encode_texts, encoding_digests
from encore.llm.packing import pack_documents, plan_sequences
from encore.llm.token_files import pack_planes, token_file_digests, unpack_planes
from encore.llm.tokens import SpacedEncoder, WordEncoder, load_tokenizer, tokenizer_file

WORDS, BYTES = tokenizer_file("word_bpe_49k.json"), tokenizer_file("byte_bpe_50k.json")
DOCS = "doc_id long, text string, id string, start int"


def _odd_texts():
    """Made-up texts of awkward characters, control strings and white space."""
    rng = random.Random(2)
    parts = "aA b'\n\t.é́<|>1²Σ \x1c x,"
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(400)]
    texts += ["", "a<|endoftext|>b <|startoftext|>", "Don't I'LL", "日本語 \U0001f642", "The end. Of it, all!", "ab" * 2_000]
    return [*texts, "one two  three\n\nfour", "the cat\nsat on the mat", "word " * 9_000]


def test_encoders_equal_the_library():
    texts = _odd_texts()
    own, words, spaced = PairEncoder(WORDS), WordEncoder(WORDS), SpacedEncoder(BYTES)
    for text in texts:
        ids = load_tokenizer(WORDS).encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids
        assert own.decode(ids) == load_tokenizer(WORDS).decode(ids, skip_special_tokens=False)
        assert words(text) == np.array(ids, "<u4").tobytes()
        assert spaced(text) == np.array(load_tokenizer(BYTES).encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_encoded_documents(spark):
    docs = spark.createDataFrame([(1, "The cat", "x", 0), (None, None, None, None), (1, "The cat", "y", 1)], DOCS)
    rows = encode_texts(docs, WORDS).collect()
    ids = load_tokenizer(WORDS).encode("The cat", add_special_tokens=False).ids
    assert sorted((r["ids"], r["decoded"]) for r in rows) == [([], ""), (ids, "the</w> cat</w>"), (ids, "the</w> cat</w>")]
    digest = encoding_digests(docs, WORDS).where("doc_id = 1").first()
    assert digest["n_tokens"] == len(ids)
    assert digest["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert digest["decoded_sha256"] == hashlib.sha256(b"the</w> cat</w>").hexdigest()


@pytest.mark.parametrize("capacity", [6, 31, 100, 4096])
def test_plan_fills_sequences_without_gaps(capacity):
    rng = random.Random(capacity)
    for n in (0, 1, 2, 30, 3_000):
        counts = defaultdict(int)
        for _ in range(n):
            counts[min(capacity, max(1, int(rng.lognormvariate(2, 1))))] += 1
        placed, sequences = defaultdict(int), defaultdict(list)
        for length, pieces, repeats, first, offset in plan_sequences(dict(counts), capacity):
            placed[length] += pieces
            for k in range(pieces):
                sequences[first + k // repeats].append((offset + k % repeats * length, length))
        assert placed == counts
        for pieces in sequences.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= capacity
        total = sum(length * k for length, k in counts.items())
        assert len(sequences) <= 1.25 * total / capacity + 2


def test_packed_documents(spark):
    texts = _odd_texts()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate([*texts, None])], DOCS).repartition(5)
    rows = pack_documents(docs, WORDS, capacity=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate([*texts, ""]):
        ids = np.array(load_tokenizer(WORDS).encode(text, add_special_tokens=False).ids + [1], "<u4")
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [(r["start"], r["length"]) for r in pieces] == [(s, min(64, len(ids) - s)) for s in range(0, len(ids), 64)]
        assert all(r["ids_crc32"] == zlib.crc32(ids[r["start"] :][: r["length"]].tobytes()) for r in pieces)
    for pieces in by_sequence.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(p[1] for p in pieces[:k]) for k in range(len(pieces))]
        assert sum(p[1] for p in pieces) <= 64
    assert pack_documents(docs.limit(0), WORDS).count() == 0


@pytest.mark.parametrize("n", [0, 1, 65_536, 70_001])
def test_planes_round_trip(n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32).astype("<u4").tobytes()
    assert unpack_planes(*pack_planes(ids)) == ids


def test_token_files_read_back(spark):
    texts = _odd_texts()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate([*texts, None])], DOCS).repartition(7)
    rows, start = token_file_digests(docs, BYTES).orderBy("doc_id").collect(), 0
    for row, text in zip(rows, [*texts, ""], strict=True):
        ids = np.array(load_tokenizer(BYTES).encode(text, add_special_tokens=False).ids + [2], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_file_digests(docs.limit(0), BYTES).count() == 0
