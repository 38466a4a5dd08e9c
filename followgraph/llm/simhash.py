"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Two fingerprints within ``2 h`` bits have a 64-bit number between them that lies within ``h``
bits of both.  So every distinct fingerprint is sent to all numbers within ``h`` bits of it, and
fingerprints that meet there are linked.  As many documents as like may share a fingerprint, yet
no meeting point ever holds more fingerprints than lie within ``h`` bits of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from followgraph.llm.arrow import batches, rows_of
from followgraph.llm.components import connected_components
from followgraph.llm.workspace import saved

_SEED = 42
_LOW_BITS = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles, repeats included.

    A to Z count as lower case; words lie between ASCII white space; a text with fewer words than
    a shingle is one shingle.  A bit is set if more than half of the shingles' XXH64 hashes set
    it.  Without words (or a text) it is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle_words)))) if len(words) > shingle_words else iter([b" ".join(words)])
    counts, n = np.zeros(64, np.int64), 0
    while part := [xxh64_intdigest(s, _SEED) for s in islice(shingles, 255 * 256)]:
        hashes = np.zeros(-(-len(part) // 255) * 255, np.uint64)
        hashes[:len(part)] = part
        for bit in range(8):  # eight counters of one byte each in a number; 255 rows cannot overflow them
            sums = (hashes >> np.uint64(bit) & _LOW_BITS).reshape(-1, 255).sum(1)
            counts[bit::8] += sums.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
        n += len(part)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * counts > n))


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row for each of ``docs`` (``doc_id`` long, ``text`` string; other columns are ignored):
    ``doc_id``, ``fingerprint`` (long, the same 64 bits) and ``component_id``, the smallest
    ``doc_id`` that links of at most ``max_bits`` bits reach.

    Rows that share a ``doc_id`` count as one document.  A row without one gets the component of
    equal fingerprints, or null.  ``max_bits`` must be even; work grows with the number of
    64-bit numbers within half of it (65 for 2, 2081 for 4).
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even")

    def prints(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])
        found = ((doc, fingerprint(text, shingle_words)) for doc, text in rows_of(incoming))
        return batches(((doc, bits - (bits >> 63 << 64)) for doc, bits in found), schema)

    printed = saved(spark, docs.select("doc_id", "text").mapInArrow(prints, "doc_id long, fingerprint long"), "fingerprints")
    distinct = saved(spark, printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")

    flips = [sum(1 << b for b in bits) for k in range(max_bits // 2 + 1) for bits in combinations(range(64), k)]
    masks = F.array(*(F.lit(flip - (flip >> 63 << 64)) for flip in flips))
    met = distinct.where("first_id is not null").select("first_id", "fingerprint", F.explode(masks).alias("mask"))
    met = met.select("first_id", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    met = met.withColumn("other", F.min(F.struct("first_id", "fingerprint")).over(Window.partitionBy("variant")))
    links = (met.where("first_id <> other.first_id").select("first_id", "fingerprint", "other").distinct()
             .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other.fingerprint"))) <= max_bits))
    components = connected_components(spark, links.select("first_id", "other.first_id"))

    grouped = distinct.join(components, distinct.first_id == components.node, "left")
    grouped = saved(spark, grouped.select("fingerprint", F.coalesce("component", "first_id").alias("component_id")), "fingerprint-components")
    return printed.join(grouped, "fingerprint").select("doc_id", "fingerprint", "component_id")
