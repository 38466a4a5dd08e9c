"""Steps to the most followed account, and two-step paths through busy accounts."""

from collections import Counter, deque
from itertools import product

import pytest

from builders import edges
from followgraph.operators.graph_algorithms import audience_reach, follow_suggestions, steps_to, two_step_paths

PAIRS = [(1, 9), (2, 9), (3, 1), (9, 4), (4, 9), (5, 6), (6, 5), (3, 2)]


def test_reach(spark):
    found = {tuple(r) for r in audience_reach(edges(spark, [(a, b, 0) for a, b in PAIRS])).collect()}
    assert found == {(9, 0), (1, 1), (2, 1), (4, 1), (3, 2)}
    assert {tuple(r) for r in audience_reach(edges(spark, [(1, 8, 0), (2, 7, 0)])).collect()} == {(7, 0), (2, 1)}
    assert audience_reach(edges(spark, [])).count() == 0


def test_reach_along_a_chain_with_cycles(spark):
    pairs = [(n + 1, n) for n in range(40)] + [(n, n + 3) for n in range(0, 37, 5)]
    hops, waiting = {0: 0}, deque([0])
    while waiting:
        at = waiting.popleft()
        for a, b in pairs:
            if b == at and a not in hops:
                hops[a] = hops[at] + 1
                waiting.append(a)
    assert {r.userId: r.hops for r in steps_to(edges(spark, [(a, b, 0) for a, b in pairs]), 0).collect()} == hops


@pytest.mark.parametrize("at_once", [1, 7, 1000, 10 ** 6])
def test_paths_do_not_depend_on_how_busy_accounts_are_split(spark, at_once):
    pairs = [*PAIRS, *((n, 50) for n in range(100, 130)), *((50, n) for n in range(120, 145))]
    want = Counter((a, b, d) for (a, b), (c, d) in product(pairs, pairs) if b == c and a != d)
    assert Counter(map(tuple, two_step_paths(edges(spark, [(a, b, 0) for a, b in pairs]), at_once).collect())) == want


def test_suggestions(spark):
    got = [tuple(r) for r in follow_suggestions(edges(spark, [(1, 2, 0), (1, 3, 0), (2, 4, 0), (3, 4, 0), (3, 5, 0), (3, 1, 0)]), k=1).collect()]
    assert sorted(got) == [(1, 1, 4, 2), (3, 1, 2, 1)]
