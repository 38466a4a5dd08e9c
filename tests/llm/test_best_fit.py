"""Whole documents packed by length: nothing lost, nothing cut without need, few sequences."""

import os
from collections import Counter

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from followgraph.llm.best_fit import Packing, pack, places

FILE = "word_bpe_49k.json"


def laid_out(lengths, size):
    """Sequence and offset of each of ``lengths``."""
    packing = Packing(np.bincount(lengths, minlength=size + 1), size)
    numbers = pd.Series(lengths).groupby(lengths).cumcount() if lengths else pd.Series([], dtype=int)
    return packing, places(packing.placements)(pd.Series(lengths, dtype=np.int64), numbers.astype(np.int64))


def fewest(lengths, size):
    """The smallest number of sequences, by trying all ways."""
    best = len(lengths)

    def place(rest, gaps):
        nonlocal best
        if len(gaps) >= best and rest:
            return
        if not rest:
            best = min(best, len(gaps))
            return
        first, *others = rest
        for gap in set(g for g in gaps if g >= first):
            left = [*gaps]
            left.remove(gap)
            place(others, [*left, gap - first])
        place(others, [*gaps, size - first])

    place(sorted(lengths, reverse=True), [])
    return best


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_places_do_not_overlap(lengths):
    packing, found = laid_out(lengths, 20)
    used = {}
    for sequence, offset, length in sorted(zip(found.sequence_id, found.offset, lengths)):
        assert offset == used.get(sequence, 0)
        used[sequence] = offset + length
    assert max(used.values()) <= 20 and len(used) == packing.sequences


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(7, 20), min_size=1, max_size=8))
def test_large_documents_take_the_fewest_sequences(lengths):
    assert laid_out(lengths, 20)[0].sequences == fewest(lengths, 20)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_small_documents_need_at_most_one_more(lengths):
    assert laid_out(lengths, 20)[0].sequences <= fewest(lengths, 20) + 1


def test_every_id_lies_in_one_piece(spark, docs, rows, no_docs):
    path, size = os.path.join(os.environ["TOKENIZER_DIR"], FILE), 256
    tokenizer = Tokenizer.from_file(path)
    pieces = pack(spark, docs, path, end_id=1, size=size).collect()
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0) and len(p.ids) == 4 * p.length
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= size
    assert all(p.start == size * p.piece for p in pieces)
    got = Counter((p.doc_id, p.piece, p.ids) for p in pieces)
    want = Counter()
    for doc, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        want.update((doc, n, ids[at:at + 4 * size]) for n, at in enumerate(range(0, len(ids), 4 * size)))
    assert got == want
    assert pack(spark, no_docs, path, end_id=1).count() == 0
