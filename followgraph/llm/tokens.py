"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

A byte-pair tokenizer first cuts a text into words and then merges each word on its own, so a
word's ids never depend on its neighbours.  Corpora repeat their words: Arrow finds the distinct
words of many texts at once, each Python worker keeps the ids of the words it has met, and the
library only sees new ones.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words whose ids a worker remembers: two generations of this many, about 200 bytes each.
REMEMBERED_WORDS = 500_000
#: Bytes of text that are looked up together, or one text.
TEXT_AT_ONCE = 2 << 20

_SPACES = r"[\s\x85]"
# White space beside a space: there a word's ids could depend on what stands before it.
_UNEVEN_SPACE = re.compile(f" (?:{_SPACES}|(?<={_SPACES} ))")
_SPACE_RUN = re.compile(_SPACES * 2)
# A word and the signs behind it, which no tokenizer merges.  An apostrophe may start a suffix.
_SIGNS_BEHIND = re.compile(r"( ?[^\W\d_]+)([!-&(-/:-@\[-`{-~]+)")

# Byte-level tokenizers write each byte of a word as one character: visible bytes as themselves, others from 256 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_SIGNS = {b: 0x100 + n for n, b in enumerate(b for b in range(0x100) if b not in _VISIBLE)}

_encoders: dict[str, Callable[[pa.Array], list[bytes]]] = {}


class _Words(dict):
    """Ids of words as little-endian unsigned 32-bit integers, computed when first asked for.  A
    word has the space before it and the signs behind it."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.split, self.merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.space = self.split(self.normalize(" a"))[0][0][:-1]  # what stands for a space before a word
        self.normalize_ascii = {ascii_letters: str, ascii_letters.lower(): str.lower}.get(self.normalize(ascii_letters), self.normalize)

    def __missing__(self, word: str) -> bytes:
        if "\n" in word[1:-1] and not _SPACE_RUN.search(word):  # words around a line end; hardly ever the same again
            return self["\n"].join([self[part] for part in word.split("\n")])
        ids = self.older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(self) >= REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        bare = word[1:] if word[:1] == " " else word
        if bare.isalpha():  # one piece, unless normalizing splits a letter from its accent
            space = self.space if bare is not word else ""
            if bare.isascii():
                return self._merged(space + self.normalize_ascii(bare))
            if (usual := self.normalize(bare)).isalpha():
                return self._merged(space + usual.encode().decode("latin-1").translate(_BYTE_SIGNS))
        if (signs := _SIGNS_BEHIND.fullmatch(word)) and (signs[1].isascii() or self.normalize(signs[1])[-1].isalpha()):
            return self[signs[1]] + self[signs[2]]
        return b"".join([self._merged(piece) for piece, _ in self.split(self.normalize(word))])

    def _merged(self, piece: str) -> bytes:
        return array("I", [t.id for t in self.merge(piece)]).tobytes()


def text_encoder(path: str) -> Callable[[pa.Array], list[bytes]]:
    """A function from texts to their ids, without special tokens, as little-endian unsigned
    32-bit integers.  Null counts as empty.  ``path``: the JSON file of a byte-level tokenizer that
    splits words from signs, which every executor must have there."""
    if path not in _encoders:
        tokenizer = Tokenizer.from_file(path)
        words = _Words(tokenizer)
        reserved = re.compile("|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) or "(?!)")

        def encode(texts: pa.Array) -> list[bytes]:
            plain = texts.to_pylist()
            odd = {n: text for n, text in enumerate(plain) if text and (_UNEVEN_SPACE.search(text) or reserved.search(text) or "\0" in text)}
            for n in odd:
                plain[n] = None
            found = _look_up(pa.array(plain, pa.large_string()), words)
            for n, text in odd.items():
                found[n] = array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
            return found

        _encoders[path] = encode
    return _encoders[path]


def ids_of_rows(incoming: Iterable[pa.RecordBatch], path: str) -> Iterator[tuple[int | None, bytes]]:
    """``doc_id`` and the ids of ``text`` for each row of record batches."""
    encode = text_encoder(path)
    for batch in incoming:
        ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64)
        start = done = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, done + TEXT_AT_ONCE, "right")))
            part = batch.slice(start, stop - start)
            yield from zip(part["doc_id"].to_pylist(), encode(part["text"]))
            start, done = stop, int(ends[stop - 1])


def _look_up(texts: pa.Array, words: _Words) -> list[bytes]:
    """Ids of texts, put together from those of their words."""
    parts = pc.split_pattern(pc.replace_substring(texts.fill_null(""), " ", "\0 "), "\0")
    coded = parts.flatten().dictionary_encode()
    known = list(map(words.__getitem__, coded.dictionary.to_numpy(zero_copy_only=False)))  # much faster than ``to_pylist``
    ids = np.frombuffer(b"".join(known), "<u4")
    lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
    first = np.cumsum(lengths) - lengths

    word = coded.indices.to_numpy()
    ends = np.cumsum(lengths[word])
    source = np.repeat(first[word] - ends + lengths[word], lengths[word])
    source += np.arange(len(source))
    joined = ids[source].tobytes()
    bounds = (4 * np.concatenate([[0], ends]))[parts.offsets.to_numpy()].tolist()
    return [joined[a:b] for a, b in zip(bounds, bounds[1:])]
