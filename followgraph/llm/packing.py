"""Packing documents into training sequences of one length, by sum of squares.

Documents are placed as they come.  Each goes where the sum, over all fill levels, of the
squared number of sequences at that level grows least: this keeps open sequences spread over
many levels, so a later document nearly always finds a gap of its own size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from followgraph.llm.arrow import batches
from followgraph.llm.tokens import ids_of_rows

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_SCHEMA = pa.schema([(f.split()[0], pa.binary() if f.endswith("binary") else pa.int64()) for f in PIECES.split(", ")])


@dataclass
class Piece:
    """Consecutive ids of one document; four bytes each."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:4 * n]),
                Piece(self.doc_id, self.start + n, self.doc_tokens, self.ids[4 * n:]))

    def __len__(self) -> int:
        return len(self.ids) // 4


class Packer:
    """Packs a stream of documents.  At most ``max_open`` sequences wait for more; beyond that,
    and at the end, the emptiest are cut up to fill the gaps of the fullest."""

    def __init__(self, size: int, max_open: int):
        self.size, self.max_open = size, max_open
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)  # by fill level
        self.counts = np.zeros(size + 1, np.int64)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a document; yields the sequences that this completes."""
        while len(piece) >= self.size:
            full, piece = piece.cut(self.size)
            yield [full]
        if n := len(piece):
            level = self._best_level(n)
            sequence = self._take(level) if level else []
            sequence.append(piece)
            if level + n == self.size:
                yield sequence
            else:
                self._put(level + n, sequence)
                if self.counts.sum() > self.max_open:
                    yield from self._fill_gaps()

    def finish(self) -> Iterator[list[Piece]]:
        """The remaining sequences.  The last, if not full, is cut into lengths that are powers
        of two, which need no padding."""
        yield from self._fill_gaps()
        for level in np.flatnonzero(self.counts):
            pieces = self._take(int(level))
            for bit in reversed(range(int(level).bit_length())):
                if level >> bit & 1:
                    part, pieces = _split(pieces, 1 << bit)
                    yield part

    def _best_level(self, n: int) -> int:
        """The fill level at which a piece of ``n`` ids adds least to the sum of squares; 0: a new
        sequence.  Of equal levels the fullest."""
        levels = np.flatnonzero(self.counts[:self.size - n + 1])[::-1]
        if not len(levels):
            return 0
        growth = 2 * (self.counts[levels + n] - self.counts[levels]) + 2
        growth[levels + n == self.size] -= 1  # full sequences no longer count
        best = int(growth.argmin())
        return int(levels[best]) if growth[best] <= 2 * self.counts[n] + 1 else 0

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        return self.open[level].pop()

    def _put(self, level: int, sequence: list[Piece]) -> None:
        self.counts[level] += 1
        self.open[level].append(sequence)

    def _fill_gaps(self) -> Iterator[list[Piece]]:
        """Fill the fullest sequences with what the emptiest hold, until at most one is open."""
        while self.counts.sum() > 1:
            levels = np.flatnonzero(self.counts)
            fullest, gap = self._take(int(levels[-1])), self.size - int(levels[-1])
            level = int(np.flatnonzero(self.counts)[0])
            emptiest = self._take(level)
            moved, rest = _split(emptiest, min(gap, level))
            fullest += moved
            if rest:
                self._put(level - gap, rest)
            if level >= gap:
                yield fullest
            else:
                self._put(self.size - gap + level, fullest)


def _split(pieces: list[Piece], n: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``n`` ids of a sequence and the others; cuts at most one piece."""
    for i, piece in enumerate(pieces):
        if n < len(piece):
            head, tail = piece.cut(n)
            return pieces[:i] + [head] * bool(n), [tail, *pieces[i + 1:]]
        n -= len(piece)
    return pieces, []


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096, max_open: int = 1024) -> DataFrame:
    """Pack all ``docs`` (``doc_id`` long, ``text`` string; other columns are ignored).

    One row for each piece: ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids`` (little-endian
    unsigned 32-bit integers).  Every document ends with ``end_id``; a null or empty text is that
    id alone.  Documents longer than ``size`` are cut, others seldom.  Each partition is packed on
    its own and wastes nothing, so no document moves between machines.  A sequence shorter than
    ``size`` has a power of two of ids.
    """
    end = end_id.to_bytes(4, "little")

    def pieces(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, max_open)

        def sequences() -> Iterator[list[Piece]]:
            for doc, ids in ids_of_rows(incoming, tokenizer):
                ids += end
                yield from packer.add(Piece(doc, 0, len(ids) // 4, ids))
            yield from packer.finish()

        def rows() -> Iterator[tuple]:
            for k, sequence in enumerate(sequences(), TaskContext.get().partitionId() << 36):
                offset = 0
                for p in sequence:
                    yield p.doc_id, p.start, len(p), p.doc_tokens, k, offset, p.ids
                    offset += len(p)

        return batches(rows(), _SCHEMA)

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)
