"""Audits of filters and sources against plain Python on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from encore.llm import packed_terms, source_audit
from encore.llm.filter_audit import audit_filters
from encore.llm.source_audit import source_divergence

DOCS = "doc_id long, text string, lang string, source string, mask int, n string, rank int"
LABELS = "doc_id long, quality int, toxic int, mask string"


def _docs():
    """Made-up texts of all kinds: few or repeated words, capitals, markup, copies, odd rows."""
    rng = random.Random(8)
    words = ["tree", "Tree", "RIVER", "é", "Éa", "中文字", "a|b", "$", "x9", "it's", "w" * 9, "W" * 17, "z" * 40]
    rows = []
    for n in range(260):
        some = rng.sample(words, rng.randrange(1, 8)) + [f"v{rng.randrange(500)}q" for _ in range(rng.choice([0, 250]))]
        text = rng.choice([" ", "\n", "\x0b "]).join(rng.choices(some, k=rng.randrange(0, 400)))
        rows.append((n, text, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None])))
    rows += [(300 + n, rows[n][1], "fr", "s1") for n in range(0, 60, 2)]
    rows += [rows[7], rows[7], (7, "other", "en", "s1"), (None, rows[7][1], "en", "s1"), (None, None, "", "")]
    rows += [(400, "", "en", "s2"), (401, None, "en", "s2"), (402, "long " * 50_000, "de", "s9"), (403, "中" * 9_000, "de", "s9")]
    return rows


def _expected_audit(rows, labels):
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    parts = defaultdict(list)
    for i, text, lang, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
        fails += "E" * (i is not None and first[text] < i)
        marks = [any(row[0] == i is not None and row[column] == 1 for row in labels) for column in (1, 2)]
        parts[lang or ""].append((fails, *marks))
    want = {}
    for part, docs in parts.items():
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, letter in enumerate(order, 1):
                removed = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                shapley[letter] += len(removed)
                want[part, order, step] = [
                    len(left),
                    len(removed),
                    sum(letter in d[0] for d in docs) - len(removed),
                    sum(d[0] == letter for d in docs),
                    sum(d[1] for d in removed),
                    sum(d[2] for d in removed),
                ]
        for (of, order, step), counts in want.items():
            if of == part:
                counts.append(shapley[order[step - 1]])
    return want


def test_filter_audit(spark):
    rows = _docs()
    labels = [(i, i % 2, i % 3 == 0) for i in range(0, 320, 3)] + [(6, 0, 1), (6, 1, None), (None, 1, 1), (9999, 1, 1)]
    labels = [(i, good, None if toxic is None else int(toxic)) for i, good, toxic in labels]
    docs = spark.createDataFrame([(*row, 1, "x", 2) for row in rows], DOCS)
    found = audit_filters(docs, spark.createDataFrame([(*row, "x") for row in labels], LABELS)).collect()
    want = _expected_audit(rows, labels)
    assert len(found) == len(want) == 4 * 600
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in found} == want


def _expected_divergence(rows):
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = Counter(re.sub("[A-Z]", lambda letter: letter[0].lower(), term) for term in found)
        sources[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(terms.keys())
    want = set()
    for lang, names in sources.items():
        kept = [term for term, n in documents[lang].items() if n >= 3]
        whole = Counter({term: sum(counts[lang, name][term] for name in names) for term in kept})
        share = {}
        for name in [*names, None]:
            of = whole if name is None else counts[lang, name]
            total = sum(of[term] for term in kept) + len(kept)
            share[name] = {term: 1 + 10**9 * (of[term] + 1) // total for term in kept}
        for name in names:
            p, q = share[name], share[None]
            pairs = [(-sum((p[t] - share[o][t]) ** 2 // share[o][t] for t in kept), o) for o in names - {name}]
            more = [(-((p[t] - q[t]) ** 2 // q[t]), t) for t in kept if counts[lang, name][t] and p[t] > q[t]]
            for part, listed in (("pair", pairs), ("term", more)):
                for rank, (value, item) in enumerate(sorted(listed)[: 200 if part == "term" else None], 1):
                    want.add((lang, name, part, item, -value, rank))
    return want


@pytest.mark.parametrize("small", [False, True])
def test_source_divergence(spark, monkeypatch, small):
    if small:  # many blocks, and tasks that hand on terms early
        monkeypatch.setattr(source_audit, "BLOCK_CELLS", 10)
        monkeypatch.setattr(packed_terms, "HELD_TERMS", 40)
    rows = [*_docs(), (1, "unique words only", "it", "s1"), (2, "12 34", "it", "s2"), (3, "alone", "pt", "s1")]
    found = source_divergence(spark.createDataFrame([(*row, 1, "x", 2) for row in rows], DOCS)).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _expected_divergence(rows)


def test_audits_of_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert audit_filters(docs, spark.createDataFrame([], LABELS)).count() == source_divergence(docs).count() == 0
