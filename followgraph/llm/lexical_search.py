"""Documents that match items best by their words, in the manner of BM25 with whole numbers.

Each item splits the documents by the terms that they share with it.  Documents with the same
terms differ only in how often they use them and in length, so one bound on the score holds for
all of them.  Groups are scored by falling bound, until no further one can reach the results.
Which documents hold which terms is kept as bitmaps, so the groups of an item come from a few
operations on whole rows of bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followgraph.llm.arrow import batches, rows_of
from followgraph.llm.workspace import saved

#: Distinct terms of the items that are searched for in one pass over the documents.
TERMS_AT_ONCE = 1 << 16
#: Bits of a bitmap of documents by terms: 32 MB.
_BITMAP_BITS = 1 << 28
#: Documents that are scored before the bound is looked at again.
_STEP = 1024
#: Groups of tasks whose lists are merged first.
_PARTS = 64
#: Lower-cases A-Z and turns all other ASCII signs but digits and letters into spaces.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

_COUNTS = "doc_id long, n long, terms array<int>, uses array<int>"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of letters, digits and signs beyond ASCII."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def search(spark: SparkSession, docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` best documents for each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``docs``: ``doc_id`` long, ``text`` string; ``items``: ``item_id`` long, ``text`` string; other
    columns are ignored.  Equal scores go by ascending id, null ids last.  Documents without a
    common term, or only with terms that nearly all documents have, score 0 and are left out; so
    null and empty texts find nothing and are never found.  Items that share an id get a list each.

    Items are read in blocks with at most ``TERMS_AT_ONCE`` distinct terms (or one item), and each
    block is one pass over all documents.
    """
    found = [_search_block(spark, docs, block, most) for block in _blocks(items)]
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionByName(more)
    return whole


def _blocks(items: DataFrame) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """Items with their distinct terms."""
    block, seen = [], set()
    for row in items.select("item_id", "text").toLocalIterator():
        terms = sorted(set(terms_of(row.text)))
        if block and len(seen.union(terms)) > TERMS_AT_ONCE:
            yield block
            block, seen = [], set()
        block.append((row.item_id, terms))
        seen.update(terms)
    if block:
        yield block


def _search_block(spark: SparkSession, docs: DataFrame, items: list[tuple[int | None, list[bytes]]], most: int) -> DataFrame:
    number_of = {term: n for n, term in enumerate(sorted({t for _, terms in items for t in terms}))}

    def count(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many terms a document has, which of them some item has too, and how often."""
        for batch in incoming:
            lengths, found = [], []
            for text in batch["text"]:
                words = terms_of(text.as_py())
                numbers = np.fromiter(map(number_of.get, words, repeat(-1)), np.int32, len(words))
                lengths.append(len(words))
                found.append(np.unique(numbers[numbers >= 0], return_counts=True))
            terms, uses = (pa.array([pair[k].astype(np.int32) for pair in found], pa.list_(pa.int32())) for k in (0, 1))
            yield pa.record_batch([batch["doc_id"], pa.array(lengths, pa.int64()), terms, uses], names=["doc_id", "n", "terms", "uses"])

    counted = saved(spark, docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, _COUNTS), "term-uses").where("n > 0")
    total, words = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.full(len(number_of), math.floor(1000 * math.log(2 * total + 2)), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most all terms of the block
        weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1)))
    wanted = [np.array([number_of[t] for t in terms], np.int64) for _, terms in items]
    ids = [item for item, _ in items]

    def best(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [_Top(most) for _ in items]
        at_once = max(64, _BITMAP_BITS // max(1, len(weights)))
        for batch in incoming:
            for first in range(0, len(batch), at_once):
                documents = _Documents(batch.slice(first, at_once), total, words, len(weights))
                for terms, top in zip(wanted, tops):
                    documents.search(terms, weights[terms], top)
        schema = pa.schema([("item", pa.int32()), ("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])
        return batches(((n, ids[n], doc, score) for n, top in enumerate(tops) for doc, score in top.rows()), schema)

    found = counted.mapInArrow(best, "item int, item_id long, doc_id long, score long")
    # Each task has a list for every item.  They are merged in two steps, so that no task reads all lists of an item.
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    some = Window.partitionBy("item", "part").orderBy(*order)
    merged = found.withColumn("part", F.spark_partition_id() % _PARTS).withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= most)
    ranked = merged.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order)))
    return ranked.where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


class _Top:
    """The best documents of an item so far."""

    def __init__(self, most: int):
        self.most = most
        self.scores, self.docs, self.no_id = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    @property
    def least(self) -> int:
        """The score that another document needs; at the same score its id may still be smaller."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, scores: np.ndarray, docs: np.ndarray, no_id: np.ndarray) -> None:
        good = scores >= self.least
        self.scores, self.docs, self.no_id = (np.concatenate([old, new[good]]) for old, new in ((self.scores, scores), (self.docs, docs), (self.no_id, no_id)))
        order = np.lexsort((self.docs, self.no_id, -self.scores))[:self.most]
        self.scores, self.docs, self.no_id = self.scores[order], self.docs[order], self.no_id[order]

    def rows(self) -> Iterator[tuple[int | None, int]]:
        return ((None if no_id else doc, score) for doc, no_id, score in zip(self.docs.tolist(), self.no_id.tolist(), self.scores.tolist()))


class _Documents:
    """Some documents with the share of a score that each term brings them, and with a bitmap of
    the documents that hold it."""

    def __init__(self, batch: pa.RecordBatch, total: int, words: int, n_terms: int):
        self.no_id = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        self.ids = batch["doc_id"].fill_null(0).to_numpy()
        self.n = len(batch)
        terms, uses = (batch[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "uses"))
        doc = np.repeat(np.arange(self.n), batch["terms"].value_lengths().to_numpy())
        length = 100 - 50 + 50 * batch["n"].to_numpy() * total // words
        share = 1_000_000_000 * uses // (1000 * uses + 20 * length[doc])
        order = np.argsort(terms, kind="stable")
        #: By term, then document.
        self.places, self.shares = terms[order] * self.n + doc[order], share[order]
        self.largest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.largest, terms, share)
        self.bitmaps = np.zeros((n_terms, -(-self.n // 8)), np.uint8)
        np.bitwise_or.at(self.bitmaps, (terms, doc >> 3), (1 << (doc & 7)).astype(np.uint8))

    def search(self, terms: np.ndarray, weights: np.ndarray, top: _Top) -> None:
        """Add to the best documents of an item with these terms."""
        if not len(terms):
            return
        holds = np.unpackbits(self.bitmaps[terms], axis=1, count=self.n, bitorder="little")
        masks = np.zeros((self.n, -(-len(terms) // 64) * 8), np.uint8)
        masks[:, :-(-len(terms) // 8)] = np.packbits(holds, axis=0, bitorder="little").T
        masks = masks.view("<u8")
        masks = masks.ravel() if masks.shape[1] == 1 else masks.view(f"V{8 * masks.shape[1]}").ravel()
        _, example, group = np.unique(masks, return_index=True, return_inverse=True)
        bounds = (weights * self.largest[terms]) @ holds[:, example]
        groups = np.flatnonzero(bounds >= top.least)
        groups = groups[np.argsort(-bounds[groups], kind="stable")]
        turn = np.full(len(bounds), len(groups))
        turn[groups] = np.arange(len(groups))
        turns = turn[group]
        left = np.flatnonzero(turns < len(groups))
        left = left[np.argsort(turns[left], kind="stable")]
        for first in range(0, len(left), _STEP):
            docs = left[first:first + _STEP]
            docs = docs[bounds[group[docs]] >= top.least]
            if not len(docs):
                break
            top.add(self._scores(terms, weights, docs), self.ids[docs], self.no_id[docs])

    def _scores(self, terms: np.ndarray, weights: np.ndarray, docs: np.ndarray) -> np.ndarray:
        places = terms[:, None] * self.n + docs
        at = np.minimum(np.searchsorted(self.places, places), len(self.places) - 1)
        return weights @ np.where(self.places[at] == places, self.shares[at], 0)
