"""Packing whole documents into as few sequences of one length as possible.

Only lengths decide how documents fit together, so the packing is worked out on the histogram of
lengths: at most one entry for each length, whatever the corpus.  Documents above a third of a
sequence come first.  At most two of them share one, so each goes with the longest that still
fits.  Shorter ones then go, longest first, where they leave the smallest gap.  Equal documents
take equal places in a run of sequences, so a few thousand placements describe any number of
sequences.  A document finds its own by its number among the documents of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followgraph.llm.arrow import batches
from followgraph.llm.tokens import ids_of_rows
from followgraph.llm.workspace import saved


@dataclass(frozen=True)
class Placement:
    """Where pieces of one length go, from number ``first`` among them on: ``each`` to a sequence,
    side by side from ``offset`` on, starting with sequence ``sequence``."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


class Packing:
    """Places for ``counts[n]`` pieces of each length ``n`` in sequences of ``size``."""

    def __init__(self, counts: np.ndarray, size: int):
        self.size, self.sequences = size, 0
        self.placements: list[Placement] = []
        self.left, self.placed = counts.astype(object), [0] * (size + 1)
        self.gaps: list[int] = []
        self.open: dict[int, list[tuple[int, int]]] = {}  # by gap: first sequence, number of sequences
        for length in range(size, size // 3, -1):
            while self.left[length]:
                self._match(length)
        for length in range(size // 3, 0, -1):
            while self.left[length]:
                self._fill(length)

    def _match(self, length: int) -> None:
        """New sequences for a large length, each with the largest other piece that fits."""
        size, third = self.size, self.size // 3
        others = third + 1 + np.flatnonzero(self.left[third + 1:min(length, size - length) + 1])
        if len(others) and others[-1] == length and self.left[length] == 1:
            others = others[:-1]
        partner = int(others[-1]) if len(others) else 0
        if partner == length:
            n = self.left[length] // 2
            self._put(length, n, 2, self.sequences, 0)
        else:
            n = min(self.left[length], self.left[partner]) if partner else self.left[length]
            self._put(length, n, 1, self.sequences, 0)
            if partner:
                self._put(partner, n, 1, self.sequences, length)
        self._leave(size - length - partner, self.sequences, n)
        self.sequences += n

    def _fill(self, length: int) -> None:
        """Put pieces into the sequences with the smallest gap that takes them, or into new ones."""
        at = bisect_left(self.gaps, length)
        if at == len(self.gaps):
            n = -(-self.left[length] // (self.size // length))
            self._leave(self.size, self.sequences, n)
            self.sequences += n
        gap = self.gaps[at]
        first, n = self.open[gap].pop()
        if not self.open[gap]:
            del self.open[gap], self.gaps[at]
        each = min(gap // length, self.left[length])
        used = min(n, self.left[length] // each)
        self._put(length, used, each, first, self.size - gap)
        self._leave(gap - each * length, first, used)
        self._leave(gap, first + used, n - used)

    def _put(self, length: int, sequences: int, each: int, sequence: int, offset: int) -> None:
        self.placements.append(Placement(length, self.placed[length], each, sequence, offset))
        self.placed[length] += sequences * each
        self.left[length] -= sequences * each

    def _leave(self, gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in self.open:
                insort(self.gaps, gap)
            self.open.setdefault(gap, []).append((first, n))


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096) -> DataFrame:
    """Pack all ``docs`` (``doc_id`` long, ``text`` string; other columns are ignored).

    One row for each piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of its document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and
    ``offset`` in the sequence.  Every document ends with ``end_id``; a null or empty text is that
    id alone.  Only documents longer than ``size`` are cut, into pieces of ``size`` and a shorter
    last one.  Rows with a null or repeated id are packed like any other.  ``tokenizer``: path of
    the JSON file.
    """
    end = end_id.to_bytes(4, "little")

    def cut(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = [0] * (size + 1), TaskContext.get().partitionId()
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("task", pa.int32()), ("nth", pa.int64())])

        def rows() -> Iterator[tuple]:
            for doc, ids in ids_of_rows(incoming, tokenizer):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[start:start + 4 * size]
                    length = len(part) // 4
                    yield doc, piece, start // 4, length, part, task, seen[length]
                    seen[length] += 1

        return batches(rows(), schema)

    pieces = saved(spark, docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary, task int, nth long"), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier_tasks = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier_tasks), F.lit(0)).alias("before"))

    counts = np.zeros(size + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``size`` rows
        counts[row.length] = row.n
    place = F.pandas_udf(places(Packing(counts, size).placements), "sequence_id long, offset long")
    return (pieces.join(before, ["length", "task"])
            .withColumn("place", place("length", F.col("before") + F.col("nth")))
            .select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset"))


def places(placements: list[Placement]):
    """A function from lengths and numbers among the pieces of a length to sequences and offsets."""
    table = np.array([(p.length, p.first, p.each, p.sequence, p.offset) for p in placements], np.int64).reshape(-1, 5)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    keys = table[:, 0] << 48 | table[:, 1]

    def look_up(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        _, first, each, sequence, offset = table[np.searchsorted(keys, length.to_numpy() << 48 | number.to_numpy(), "right") - 1].T
        nth = number.to_numpy() - first
        return pd.DataFrame({"sequence_id": sequence + nth // each, "offset": offset + nth % each * length.to_numpy()})

    return look_up
