"""Ranked search by words, against scoring every document for every item."""

import math
import re
from collections import Counter

import pytest

from followgraph.llm import lexical_search
from followgraph.llm.lexical_search import search, terms_of

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, items, most):
    docs = [(doc, Counter(t.translate(CAPITALS) for t in TERM.findall(text or ""))) for doc, text, *_ in rows]
    docs = [(doc, uses) for doc, uses in docs if uses]
    total, words = len(docs), sum(sum(uses.values()) for _, uses in docs)
    holding = Counter(t for _, uses in docs for t in uses)
    for item, text in items:
        found = []
        for doc, uses in docs:
            m = 100 - 50 + 50 * sum(uses.values()) * total // words
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * uses[t] // (1000 * uses[t] + 20 * m))
                        for t in {t.translate(CAPITALS) for t in TERM.findall(text or "")} if t in uses)
            if score > 0:
                found.append((-score, doc is None, doc or 0, doc))
        yield from ((item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(found)[:most], 1))


def test_terms():
    text = "Ångström's É_x1\x00Ω—ß\x7fİI"
    assert [t.decode() for t in terms_of(text)] == [t.translate(CAPITALS) for t in TERM.findall(text)]
    assert terms_of(None) == terms_of(" .,") == []


@pytest.mark.parametrize("at_once", [1 << 16, 20])
def test_best_documents(spark, docs, rows, no_docs, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", at_once)
    items = [(n, rows[n + 8][1]) for n in range(6)] + [(20, "elm ELM elm naïve"), (21, None), (22, ""), (23, "nowhere"), (None, "text no id"), (24, rows[35][1])]
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, score string")
    for most in (3, 50):
        got = [tuple(r) for r in search(spark, docs, asked, most).collect()]
        assert sorted(got, key=str) == sorted(brute_force(rows, items, most), key=str)
    assert search(spark, no_docs, asked).count() == 0
    assert search(spark, docs, asked.limit(0)).count() == 0


def test_ties_and_long_documents(spark):
    rows = [(n, "same words here") for n in range(200, 0, -1)] + [(500, "word " * 50_000), (501, "other text")]
    items = [(1, "same here"), (2, "word")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = [tuple(r) for r in search(spark, docs, spark.createDataFrame(items, "item_id long, text string")).collect()]
    assert sorted(got) == sorted(brute_force(rows, items, 50))
