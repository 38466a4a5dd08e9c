"""Toxicity of documents by their nearest labelled examples.

Terms are beginnings of words, so one term covers a word's inflected and compound forms.  Only
terms that toxic examples use markedly more often than others span the vector space; everyday
words would drown them.  An example's neighbours are exact by TF-IDF cosine: an inverted index
holds the examples in blocks with the largest weight of each term in each block, and blocks that
cannot reach the current nearest ones are never scored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from followgraph.llm.arrow import batches, rows_of
from followgraph.llm.workspace import saved

BLOCK = 64
SHORTEST, LONGEST = 3, 9
#: Likelihood ratio that one in 10,000 terms reaches by chance.
SURE = 15.14


@dataclass
class Index:
    """Examples as unit vectors in an inverted index with block maxima, and their labels."""

    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    #: By term and block: examples and the term's weight in them.
    postings: dict[tuple[int, int], list[tuple[int, float]]]
    neighbours: int
    block_max: np.ndarray = field(init=False)
    #: Share of toxic examples among those without any term.
    without_terms: float = 0.0
    #: Votes and the probabilities that they stand for, both rising.
    votes: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))
    chances: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))

    def __post_init__(self) -> None:
        self.block_max = np.zeros((len(self.idf), -(-len(self.ids) // BLOCK)))
        for place, entries in self.postings.items():
            self.block_max[place] = max(weight for _, weight in entries)

    def nearest(self, terms: list[int], counts: list[int], leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the nearest examples, nearest first; ties to the earlier one."""
        weights = unit(terms, counts, self.idf)
        bounds = weights @ self.block_max[terms]
        terms_weights = list(zip(terms, weights.tolist()))
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(best) == self.neighbours and bounds[block] < -best[-1][0]:
                break
            sums: dict[int, float] = {}
            for term, weight in terms_weights:
                for example, theirs in self.postings.get((term, block), ()):
                    sums[example] = sums.get(example, 0.0) + weight * theirs
            sums.pop(leave_out, None)
            best = sorted(best + [(-cosine, example) for example, cosine in sums.items()])[:self.neighbours]
        return np.array([example for _, example in best], np.int64), np.array([-cosine for cosine, _ in best])

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic neighbours, each weighing the less the farther it is."""
        weights = 1 / (1.02 - np.minimum(cosines, 1))
        return float(weights @ self.toxic[found] / weights.sum()) if len(found) else self.without_terms

    def score(self, terms: list[int], counts: list[int]) -> tuple[float, list[int]]:
        """Probability of a toxic label, and the ids of the examples that it rests on."""
        if not terms:
            return self.without_terms, []
        found, cosines = self.nearest(terms, counts)
        return float(np.interp(self.vote(found, cosines), self.votes, self.chances)), self.ids[found].tolist()


def unit(terms: list[int], counts: list[int], idf: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[terms]
    return weights / np.sqrt(weights @ weights)


def _beginnings(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic (``a``) and other (``b``) examples have each beginning of a word."""
    uses: tuple[Counter, Counter] = Counter(), Counter()
    for toxic, text in rows_of(incoming):
        words = {word[:LONGEST] for word in re.findall(r"[^\W\d_]+", text.lower())}
        uses[0 if toxic else 1].update({word[:n] for word in words for n in range(SHORTEST, len(word) + 1)})
    schema = pa.schema([("term", pa.string()), ("a", pa.int64()), ("b", pa.int64())])
    yield from batches(((term, uses[0][term], uses[1][term]) for term in uses[0]), schema)
    yield from batches(((term, 0, n) for term, n in uses[1].items() if term not in uses[0]), schema)


def telling_terms(examples: DataFrame) -> list[str]:
    """Word beginnings that markedly more of the toxic examples (``text``, ``toxic`` 0 or 1) have,
    by a likelihood-ratio test.  It also holds for beginnings that no other example has.

    Longer beginnings that say nothing beyond a shorter one are left out.
    """
    counted = (examples.select("toxic", "text").mapInArrow(_beginnings, "term string, a long, b long")
               .groupBy("term").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).where("a > 0"))
    toxic, others = (n or 0 for n in examples.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first())

    def surprise(seen: Column, share: Column, of: int) -> Column:
        return F.when(seen > 0, seen * F.log(seen / (share * of))).otherwise(0.0)

    a, b, share = F.col("a"), F.col("b"), (F.col("a") + F.col("b")) / (toxic + others or 1)
    ratio = 2 * (surprise(a, share, toxic) + surprise(b, share, others) + surprise(toxic - a, 1 - share, toxic) + surprise(others - b, 1 - share, others))
    odds = F.log((a + 0.5) / (toxic + 1)) - F.log((b + 0.5) / (others + 1))
    uses = {row.term: row.a + row.b for row in counted.where((odds > 1.5) & (ratio > SURE)).orderBy("term").collect()}
    return [t for t in uses if not any(uses.get(t[:n], 0) and uses[t[:n]] <= 1.2 * uses[t] for n in range(SHORTEST, len(t)))]


def count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``docs`` with ``text`` replaced by ``terms`` and ``counts``: which terms begin how many of
    its words.  A null text has none."""
    schema = docs.drop("text").schema.add("terms", ArrayType(IntegerType())).add("counts", ArrayType(IntegerType()))
    others = docs.drop("text").columns

    def count(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            finder.add_word(term, (number, len(term)))
        finder.make_automaton()
        for batch in incoming:
            found = []
            for text in batch["text"]:
                text = (text.as_py() or "").lower()
                hits = finder.iter(text) if terms else ()
                found.append(sorted(Counter(number for end, (number, n) in hits if end < n or not text[end - n].isalpha()).items()))
            columns = [pa.array([[pair[k] for pair in pairs] for pairs in found], pa.list_(pa.int32())) for k in (0, 1)]
            yield pa.record_batch([*(batch[c] for c in others), *columns], names=[*others, "terms", "counts"])

    return docs.select(*others, "text").mapInArrow(count, schema)


def fit(examples: DataFrame, idf: np.ndarray, neighbours: int) -> Index:
    """Index and calibration from a bounded table of ``doc_id``, ``toxic``, ``terms``, ``counts``."""
    rows = sorted((r for r in examples.collect()), key=lambda r: (r.doc_id, r.toxic))
    empty = [r.toxic for r in rows if not r.terms]
    rows = [r for r in rows if r.terms]
    postings: dict[tuple[int, int], list[tuple[int, float]]] = {}
    for n, r in enumerate(rows):
        for term, weight in zip(r.terms, unit(r.terms, r.counts, idf).tolist()):
            postings.setdefault((term, n // BLOCK), []).append((n, weight))
    index = Index(idf, np.array([r.doc_id for r in rows], np.int64), np.array([r.toxic for r in rows], np.float64),
                  postings, neighbours)
    index.without_terms = (sum(empty) + 0.1) / (len(empty) + 2)
    if rows:
        votes = np.array([index.vote(*index.nearest(r.terms, r.counts, leave_out=n)) for n, r in enumerate(rows)])
        index.votes, index.chances = rising(votes, index.toxic)
    return index


def rising(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function from votes to label shares that fits best, as points to join up."""
    groups: list[list[float]] = []  # sum of votes, of labels, number
    order = np.argsort(votes, kind="stable")
    for vote, label in zip(votes[order], toxic[order]):
        groups.append([vote, label, 1])
        while len(groups) > 1 and groups[-2][1] * groups[-1][2] >= groups[-1][1] * groups[-2][2]:
            last = groups.pop()
            groups[-1] = [a + b for a, b in zip(groups[-1], last)]
    sums = np.array(groups)
    return sums[:, 0] / sums[:, 2], (sums[:, 1] + 0.05) / (sums[:, 2] + 0.1)


def score_toxicity(spark: SparkSession, docs: DataFrame, labelled: DataFrame, max_examples: int = 12_000, neighbours: int = 15) -> DataFrame:
    """One row for each of ``docs`` (``doc_id`` long, ``text`` string; other columns are ignored):
    ``doc_id``, ``score`` from 0 to 1 and ``evidence``, the ids of the nearest examples.

    ``labelled``: ``doc_id``, ``text`` and ``toxic``; rows with nulls are left out.  Terms, examples
    and calibration come from at most ``max_examples`` of them, chosen by a hash of their id; term
    frequencies come from all ``docs``.  Texts without any telling term, empty and null ones too,
    get the rate of toxic labels among such examples.
    """
    chosen = labelled.select("doc_id", "toxic", "text").dropna().orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_examples)
    examples = saved(spark, chosen, "toxicity-examples")
    terms = telling_terms(examples)
    counted = saved(spark, count_terms(docs.select("doc_id", "text"), terms), "term-counts")

    uses = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row a term
    idf = np.log((1 + counted.count()) / (1 + np.array([uses.get(n, 0) for n in range(len(terms))], float))) + 1
    index = fit(count_terms(examples, terms), idf, neighbours)

    def score(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("evidence", pa.list_(pa.int64()))])
        return batches(((doc, *index.score(found, counts)) for doc, found, counts in rows_of(incoming)), schema)

    return counted.mapInArrow(score, "doc_id long, score double, evidence array<long>")
