"""Periodic runs of words, against trying every period at every place."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from followgraph.llm import runs
from followgraph.llm.runs import find_runs, periodic_runs


def brute_force(words, shortest, times):
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(shortest, times * period):
                    found.setdefault((start, i - start), period)  # the smallest period comes first
                start = i - period + 1
    return sorted((start, length, period) for (start, length), period in found.items()
                  if not any(s <= start and start + length <= s + n and p < period and period % p == 0 for (s, n), p in found.items()))


def collapsed(words, found):
    again = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in again)


blocks = st.tuples(st.lists(st.sampled_from("abc"), min_size=1, max_size=6), st.integers(1, 9), st.integers(0, 5))


@settings(max_examples=500, deadline=None)
@given(st.lists(blocks, max_size=5), st.sampled_from([(1, 3), (8, 3), (24, 3), (5, 4)]))
def test_runs_equal_brute_force(parts, limits):
    words = [w for block, n, more in parts for w in (block * (n + 1))[:len(block) * n + more]]
    assert periodic_runs(np.array([ord(w) for w in words], np.int64), *limits) == brute_force(words, *limits)


@pytest.mark.parametrize("at_once", [200_000, 50])
def test_documents(spark, docs, rows, no_docs, monkeypatch, at_once):
    monkeypatch.setattr(runs, "WORDS_AT_ONCE", at_once)
    more = [(900, "a " * 24), (901, "a " * 23), (902, "x " + "one two three " * 8 + "y"), (903, "a b " * 12 + "c " + "b a " * 30), (904, "é\x85 e " * 40),
            (905, " ".join(str(i % 700) for i in range(2500)))]
    found = {r.doc_id: r for r in find_runs(docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))).collect()}
    for doc, text, *_ in [*rows, *more]:
        words = [w.decode() for w in (text or "").encode().split()]
        want = brute_force(words, 24, 3)
        got = [(r.start, r.length, r.period) for r in found[doc].runs]
        assert got == want and found[doc].collapsed == collapsed(words, want)
        best = min(want, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert best == (found[doc].strongest and tuple(found[doc].strongest))
    assert len(found[905].runs) == 1 and not found[901].runs
    assert find_runs(no_docs).count() == 0
