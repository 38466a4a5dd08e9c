"""Token files and packed sequences hold exactly the tokenizer's ids."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from followgraph.llm import tokens
from followgraph.llm.packing import pack
from followgraph.llm.token_files import decode, encode, read_token_files, write_token_files
from followgraph.llm.tokens import ids_of_rows, text_encoder
from followgraph.session import run_dir

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
PIECES = ["a", "The", "é", "Σ", "İ", "ñ", "ö", "Å", "ﬁ", "ß", "ʰ", "ǅ", "12", "²", ".", ",", "'s", "!!", "_", " ", "  ", "\n", "\t", "\x85", "́", "中", "😀", "\0", "<|endoftext|>"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=300, deadline=None)
@given(found=st.lists(st.lists(st.sampled_from(PIECES), max_size=9), min_size=1, max_size=4))
def test_ids_equal_those_of_the_library(name, found):
    texts = ["".join(parts) for parts in found]
    ids = text_encoder(path(name))(pa.array([*texts, None], pa.string()))
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [*(Tokenizers.get(name).encode(text, add_special_tokens=False).ids for text in texts), []]


def test_texts_are_looked_up_in_parts(monkeypatch):
    rows = pa.record_batch([pa.array(range(7)), pa.array(["one two", None, "", "x" * 90, "three", "four", "five five"])], names=["doc_id", "text"])
    whole = list(ids_of_rows([rows, rows.slice(0, 0)], path(FILES[0])))
    monkeypatch.setattr(tokens, "TEXT_AT_ONCE", 10)
    assert list(ids_of_rows([rows], path(FILES[0]))) == whole and len(whole) == 7


class Tokenizers:
    known: dict = {}

    @classmethod
    def get(cls, name):
        return cls.known.setdefault(name, None) or cls.known.update({name: Tokenizer.from_file(path(name))}) or cls.known[name]


@settings(deadline=None)
@given(codes=st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2 ** 32 - 1))))
def test_codes_survive_a_round_trip(codes):
    control, data = encode(np.array(codes, np.uint32))
    assert decode(control, data, len(codes)).tolist() == codes
    assert len(control) == -(-len(codes) // 4)


def expected(rows, name):
    return [(doc, Tokenizers.get(name).encode(text or "", add_special_tokens=False).ids + [2]) for doc, text, *_ in rows]


def test_token_files(spark, docs, rows):
    folder = run_dir(spark, "token-files-test")
    write_token_files(spark, docs, folder, path(FILES[0]), end_id=2, shard_tokens=5000)
    read = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in read) == Counter((doc, *ids) for doc, ids in expected(rows, FILES[0]))
    assert [r.start for r in read] == np.cumsum([0, *(r.n_tokens for r in read)])[:-1].tolist()
    assert [r.doc_id for r in read] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)


def test_no_documents(spark, no_docs):
    folder = run_dir(spark, "token-files-test")
    write_token_files(spark, no_docs, folder, path(FILES[0]), end_id=2)
    assert read_token_files(spark, folder).count() == 0
    assert pack(no_docs, path(FILES[1]), end_id=2).count() == 0


@pytest.mark.parametrize("max_open", [1024, 2])
def test_packing(docs, rows, max_open):
    pieces = pack(docs, path(FILES[1]), end_id=2, size=256, max_open=max_open).collect()
    sequences, whole = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0) and len(p.ids) == 4 * p.length
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n == 256 or n & (n - 1) == 0 and n < 256 for n in sequences.values())
    for p in sorted(pieces, key=lambda p: p.start):
        whole.setdefault(p.doc_id, []).append(p.ids)
    want = {}
    for doc, ids in expected(rows, FILES[1]):
        want.setdefault(doc, []).extend(ids)
    for doc, ids in want.items():
        got = np.frombuffer(b"".join(whole[doc]), "<u4").tolist()
        assert got == ids if [r[0] for r in rows].count(doc) == 1 else sorted(got) == sorted(ids)
