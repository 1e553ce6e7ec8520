"""Language, language-model scores, chat formatting and sharding."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import lm_scoring
from encore.llm.chat import escape, format_conversations, format_digests, format_turns, read_turns, unescape
from encore.llm.language_id import PART_BYTES, fit_pieces, identify_language, parts_of, word_scores
from encore.llm.lm_scoring import score_texts
from encore.llm.sharding import shuffled_position, shuffled_shards
from encore.llm.tokens import byte_characters, load_tokenizer, tokenizer_file

WORDS = tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))


def test_language_of_held_out_documents(spark, documents):
    more = spark.createDataFrame([(-1, None, None), (-2, "12 + 3!", "en"), (-3, "", None)], "doc_id long, text string, lang string")
    docs = documents.select(more.columns).union(more).withColumn("score", F.lit("x"))
    rows = {r["doc_id"]: r for r in identify_language(docs, WORDS).collect()}
    truth = {r["doc_id"]: r["lang"] for r in documents.where("text is not null and lang is not null").collect()}
    held = [i for i in truth if rows[i]["held_out"]]
    assert len(held) > 100 and all(zlib.crc32(str(i).encode()) % 4 == 2 for i in held)
    assert sum(rows[i]["lang_pred"] == truth[i] for i in held) >= 0.95 * len(held)
    assert [(rows[i]["lang_pred"], rows[i]["score"]) for i in (-1, -2, -3)] == [("und", 0.0)] * 3
    assert all(0 <= r["score"] <= 1 for r in rows.values())
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["lang_pred"] for r in identify_language(unlabelled, WORDS).collect()} == {"und"}
    assert identify_language(docs.limit(0), WORDS).count() == 0


def test_word_scores_sum_over_all_segmentations():
    words = [b"the", b"internationalization", "größe".encode(), "中文".encode(), b"zzz", b"a"]
    chances = fit_pieces([(w, False) for w in words], np.eye(len(words)), WORDS)
    byte_of = {c: b for b, c in byte_characters().items()}
    vocabulary = load_tokenizer(WORDS).get_vocab(with_added_tokens=False)
    pieces = {(bytes(byte_of[c] for c in t.removesuffix("</w>")), t.endswith("</w>")) for t in vocabulary}

    def likelihood(word, chance_of):
        ways = [1.0] + [0.0] * len(word)
        for end in range(1, len(word) + 1):
            for begin in range(end):
                piece = (word[begin:end], end == len(word))
                if piece in pieces:
                    ways[end] += ways[begin] * chance_of(piece)
        return ways[-1]

    # with equal chances for all pieces, likelihoods are sums over the ways to cut a word
    equal = np.full_like(chances[:, :1], 0.01)
    equal[-1] = 0
    found = word_scores(words, equal, WORDS)[:, 0]
    assert np.allclose(found, [math.log(likelihood(w, lambda _: 0.01)) for w in words])
    # what was learned from a word alone makes that word likelier than others do
    assert (word_scores(words, chances, WORDS).argmax(axis=1) == np.arange(len(words))).all()


def test_languages_without_spaces(spark):
    """Two made-up languages that share half of their letters and have no spaces."""
    rng = random.Random(2)
    letters = {"a": "あいうえおかきくけこ", "b": "かきくけこさしすせそ"}
    rows = [(i, "".join(rng.choices(letters["ab"[i % 2]], k=rng.randrange(40, 200))), "ab"[i % 2]) for i in range(240)]
    found = identify_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"), WORDS)
    held = found.where("held_out").collect()
    assert len(held) > 40 and all(r["lang_pred"] == "ab"[r["doc_id"] % 2] for r in held)
    for _, text, _ in rows[:20]:
        parts = parts_of(text.encode())
        assert b"".join(p for p, _ in parts).decode() == text and all(p.decode() and len(p) <= PART_BYTES for p, _ in parts)
        assert [unfinished for _, unfinished in parts] == [True] * (len(parts) - 1) + [False]


@pytest.mark.parametrize("frequent, filter_bytes", [(500_000, 1 << 26), (50, 1 << 26), (50, 0), (500_000, 0), (2_000, 20_000)])
def test_scores(spark, documents, monkeypatch, frequent, filter_bytes):
    monkeypatch.setattr(lm_scoring, "FREQUENT", frequent)
    monkeypatch.setattr(lm_scoring, "FILTER_BYTES", filter_bytes)
    tokens = {
        r["doc_id"]: [*re.findall(rb"[^\x20\x09-\x0D]+", (r["text"] or "").encode().lower()), None]
        for r in documents.select("doc_id", "text").collect()
    }
    held = {i for i in tokens if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = Counter(t for i, ts in tokens.items() if i not in held for t in ts)
    pairs = Counter(p for i, ts in tokens.items() if i not in held for p in zip([None, *ts], ts))
    total = sum(counts.values())
    rows = score_texts(documents).collect()
    assert len(rows) == len(tokens)
    exact = 0.0
    for r in rows:
        ts = tokens[r["doc_id"]]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in ts)
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (r["doc_id"] in held, len(ts), total)
        assert r["n_known"] == sum(counts[t] > 0 for t in ts)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0
        score = 0.0
        for before, t in zip([None, *ts], ts):
            share = (counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))
            score += math.log10(0.2 * pairs[before, t] / max(counts[before], 1) + 0.8 * share)
        # the filter gives counts within a factor of two, the joins exact ones
        within = len(ts) * math.log10(2) if filter_bytes else 0.0
        assert math.isclose(r["score"], score, rel_tol=1e-6, abs_tol=within)
        exact += score
    assert math.isclose(sum(r["score"] for r in rows), exact, rel_tol=0.02)
    if filter_bytes:
        known = [r for r in rows if r["held_out"]]
        assert sum(r["score"] for r in known) > sum(r["base_score"] for r in known)


@pytest.mark.parametrize("filter_bytes", [1 << 26, 12, 0])
def test_scores_use_pairs_seen_once(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(lm_scoring, "FILTER_BYTES", filter_bytes)
    held = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 5 == 1)
    learned = [i for i in range(100) if zlib.crc32(str(i).encode()) % 5 != 1][:2]
    rows = [(learned[0], "red fox"), (learned[1], "old owl"), (held, "red fox"), (held, "red owl")]
    scores = [r["score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    share = lambda pair, before, n: math.log10(0.2 * pair / before + 0.8 * (n + 0.5) / (6 + 0.5 * 6))
    seen = share(1, 2, 1) + share(1, 1, 1) + share(1, 1, 2)
    mixed = share(1, 2, 1) + share(0, 1, 1) + share(1, 1, 2)
    assert sorted(scores) == pytest.approx(sorted([seen, seen, seen, mixed]), rel=1e-6)


def test_scores_of_no_documents(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _made_up_turns(rng):
    """Made-up chat turns full of control strings."""
    parts = ["<", "|", "\\", "<|im_end|>", "\n", "%", "0", "1", "<|im_start|>", "a", "%0A", "<|im_end|>\n<|im_start|>assistant\n"]
    text = lambda n: "".join(rng.choice(parts) for _ in range(rng.randrange(n)))
    return [(rng.choice(["user", "assistant", text(4)]), text(8)) for _ in range(rng.randrange(1, 6))]


def test_formatting_reads_back(spark):
    rng = random.Random(1)
    talks = {i: _made_up_turns(rng) for i in range(300)}
    rows = [(i, n, role, text, "x") for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    rows += [(None, 0, None, None, "x"), (None, None, "assistant", "first", "x")]
    rng.shuffle(rows)
    found = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, turns string"))
    for r in found.collect():
        turns = talks.get(r["conv_id"], [("assistant", "first"), ("", "")])
        assert not r["rewrites_history"] and read_turns(r["formatted"]) == turns
        loss = [unescape(r["formatted"][a:b]) for a, b in r["loss_spans"]]
        assert loss == [text for role, text in turns if role == "assistant"]
    assert format_digests(found).count() == 301


def test_templates_that_rewrite_history_are_reported():
    def last_first(turns):
        return "|".join(text for _, text in reversed(turns))

    assert format_turns([("user", "a"), ("assistant", "b")], last_first).rewrites_history
    assert unescape(escape("<\\|im_end|>")) == "<\\|im_end|>"


@pytest.mark.parametrize("count", [1, 2, 3, 10, 101, 5_000])
def test_positions_are_a_permutation(spark, count):
    places = spark.range(count).select(shuffled_position(F.col("id"), count)).collect()
    assert sorted(r[0] for r in places) == list(range(count))


def test_shards(spark, documents):
    rows = shuffled_shards(documents, 40).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    sizes = [len(s) for s in slots.values()]
    assert len(slots) == 40 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in documents.select("doc_id", "text").collect()}
    assert all((r["size"], r["text_crc32"]) == (len(t) + 16, zlib.crc32(t)) for r in rows for t in [texts[r["doc_id"]]])
    assert sorted(rows) == sorted(shuffled_shards(documents.repartition(9), 40).collect())
    assert shuffled_shards(documents.limit(0), 40).count() == 0
