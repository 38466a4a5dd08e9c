"""Exact and near-duplicates and repeated passages against brute force."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from followgraph.llm import exact_dedup, repeats
from followgraph.llm.components import connected_components
from followgraph.llm.simhash import fingerprint, near_duplicates


def test_exact_duplicates(spark, docs, rows, no_docs):
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()].append((-len(text or ""), doc is None, doc))
    found = exact_dedup.exact_duplicates(spark, docs)
    assert Counter((r.digest, r.keep_id, r.group_size) for r in found.collect()) == Counter((d, min(g)[2], len(g)) for d, g in groups.items() for _ in g)
    left = exact_dedup.without_exact_duplicates(spark, docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.exact_duplicates(spark, no_docs).count() == 0


def test_texts_that_share_a_digest_are_found(spark, docs, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda *_: exact_dedup.F.lit("same"))
    with pytest.raises(ValueError, match="digest"):
        exact_dedup.exact_duplicates(spark, docs).count()


def test_fingerprint():
    text = "The  quick\nbrown FOX jumps over the lazy dog É"
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.split(r"[\x20\x09-\x0D]+", text)]
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    assert fingerprint(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("One two") == xxh64_intdigest("one two", 42)


@pytest.mark.parametrize("max_bits", [2, 4])
def test_near_duplicates(spark, docs, rows, no_docs, max_bits):
    prints = [(doc, fingerprint(text)) for doc, text, *_ in rows if doc is not None]
    component = {doc: doc for doc, _ in prints}
    for _ in prints:
        for (a, x), (b, y) in combinations(prints, 2):
            if (x ^ y).bit_count() <= max_bits:
                component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates(spark, docs, max_bits=max_bits).where("doc_id is not null").collect()
    assert Counter((r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in found) == Counter((doc, x, component[doc]) for doc, x in prints)
    assert near_duplicates(spark, no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(0).permutation(300).tolist()
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (501, 500), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(spark, links).collect()}
    assert found == {**{n: 0 for n in range(300)}, 500: 500, 501: 500}


@pytest.mark.parametrize("most", [50_000, 1])
def test_repeated_passages(spark, docs, rows, no_docs, most, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_PHRASES", most)
    texts = [(doc, (text or "").encode()) for doc, text, *_ in rows]
    counts = Counter(data[i:i + 400] for _, data in texts for i in range(len(data) - 399))
    want = Counter()
    for doc, data in texts:
        removed = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 399):
            if counts[data[i:i + 400]] > 1:
                removed[i:i + 400] = True
        want[doc, len(data), int(removed.sum()), int((np.diff(removed.astype(int), prepend=0) == 1).sum()),
             np.frombuffer(data, np.uint8)[~removed[:-1]].tobytes()] += 1
    found = repeats.remove_repeats(spark, docs, length=400).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == want
    assert repeats.remove_repeats(spark, no_docs).count() == 0
