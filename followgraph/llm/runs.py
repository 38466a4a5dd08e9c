"""Periodic runs: stretches of words that repeat themselves over and over.

The search names equal stretches of 1, 2, 4, 8, ... words: two neighbouring names of one length
make a name of the next.  A stretch that occurs again within twice its length lies in a periodic
part, and where consecutive stretches all recur at one distance, that distance is the period.
Stretches that occur once are never looked at again, so ordinary text is done after a few lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from followgraph.llm.arrow import batches, rows_of

#: Words that are searched together; a longer document is searched alone.
WORDS_AT_ONCE = 200_000

_RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())


def periodic_runs(words: np.ndarray, shortest: int, times: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every maximal run of at least ``shortest`` words and
    ``times`` periods (3 or more), by start, then period.  ``words``: equal numbers for equal words."""
    found: set[tuple[int, int, int]] = set()
    at, keys, size = np.arange(len(words)), words, 1
    while len(at) and size * times < 2 * len(words):
        order = np.argsort(keys, kind="stable")
        again = keys[order[1:]] == keys[order[:-1]]
        place, distance = at[order[:-1][again]], at[order[1:][again]] - at[order[:-1][again]]
        for first, last, period in _progressions(place[near := distance <= 2 * size], distance[near]):
            if last - first + size + period >= max(shortest, times * period):
                start = first - _agreeing(words[:first][::-1], words[period:first + period][::-1])
                end = last + size + period
                end += _agreeing(words[end:], words[end - period:])
                found.add((start, end - start, period))

        names = np.zeros(len(at), np.int64)
        names[order[1:]] = np.cumsum(~again)
        repeated = np.zeros(len(at), bool)
        repeated[order[1:][again]] = repeated[order[:-1][again]] = True
        at, names = at[repeated], names[repeated]
        second = np.searchsorted(at, at + size)
        second[second == len(at)] = 0
        both = at[second] == at + size
        at, keys, size = at[both], names[both] * len(words) + names[second[both]], 2 * size
    return sorted((start, length, period) for start, length, period in found)


def _progressions(place: np.ndarray, distance: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """First and last of consecutive places with one distance, and that distance."""
    order = np.argsort(place)
    place, distance = place[order], distance[order]
    ends = np.flatnonzero((np.diff(place, append=-1) != 1) | (np.diff(distance, append=-1) != 0))
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    return zip(place[starts].tolist(), place[ends].tolist(), distance[starts].tolist())


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences have in common from their start on."""
    done, step, n = 0, 16, min(len(a), len(b))
    while done < n:
        differ = np.flatnonzero(a[done:min(n, done + step)] != b[done:min(n, done + step)])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return n


def find_runs(docs: DataFrame, shortest: int = 24, times: int = 3) -> DataFrame:
    """One row for each of ``docs`` (``doc_id`` long, ``text`` string; other columns are ignored):
    ``doc_id``, ``runs`` (``start`` as a word number from 0, ``length`` and ``period``, by start,
    then period), ``strongest`` (the run with the most periods, then the earliest, then the one
    with the shortest period; null without runs) and ``collapsed``, the words without the
    repetitions, joined by spaces.

    Words are separated by ASCII white space.  A run has at least ``shortest`` words and ``times``
    periods (3 or more) and cannot be extended; overlapping runs all count.  Of each run its first
    period stays.  Null counts as empty.
    """
    if times < 3:
        raise ValueError("a run needs three periods or more")
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(run)), ("strongest", run), ("collapsed", pa.string())])
    returned = StructType().add("doc_id", LongType()).add("runs", ArrayType(_RUN)).add("strongest", _RUN).add("collapsed", StringType())

    def search(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            group, n = [], 0
            for doc, text in rows_of(incoming):
                words = (text or "").encode().split()
                if group and n + len(words) > WORDS_AT_ONCE:
                    yield from _searched(group, shortest, times)
                    group, n = [], 0
                group.append((doc, words))
                n += len(words)
            yield from _searched(group, shortest, times)

        return batches(rows(), schema)

    return docs.select("doc_id", "text").mapInArrow(search, returned)


def _searched(group: list[tuple[int | None, list[bytes]]], shortest: int, times: int) -> Iterator[tuple]:
    """Results for some documents.  Words of different documents get different numbers, so no run
    goes beyond its document."""
    numbers: dict[bytes, int] = {}
    for _, words in group:
        for word in words:
            numbers.setdefault(word, len(numbers))
    starts = np.cumsum([0, *(len(words) for _, words in group)])
    joined = np.fromiter((numbers[word] for _, words in group for word in words), np.int64, starts[-1])
    joined += np.repeat(np.arange(len(group)) * len(numbers), np.diff(starts))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in group]
    for start, length, period in periodic_runs(joined, shortest, times):
        doc = int(np.searchsorted(starts, start, "right")) - 1
        runs[doc].append((start - int(starts[doc]), length, period))
    for (doc, words), own in zip(group, runs):
        strongest = min(own, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        yield doc, [_named(r) for r in own], strongest and _named(strongest), b" ".join(_without(words, own)).decode()


def _named(run: tuple[int, int, int]) -> dict[str, int]:
    return dict(zip(("start", "length", "period"), run))


def _without(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run repeats."""
    if not runs:
        return words
    covered = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        covered[start + period] += 1
        covered[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0)]
