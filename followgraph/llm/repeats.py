"""Removing passages that a corpus repeats, by prefix-free parsing.

Texts are parsed into phrases (see ``phrases``).  The dictionary of distinct phrases is far
smaller than the corpus where it repeats itself, and shows most repeats at once: every stretch of
a phrase that occurs twice is repeated.  Only where a repeat begins or ends do different phrases
share stretches.  Such phrases have the same trigger, so the dictionary's suffixes are sorted
trigger by trigger, and neighbours in that order that agree over the whole length are repeats too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followgraph.llm.arrow import batches, rows_of
from followgraph.llm.phrases import SEGMENT, phrases, rolling
from followgraph.llm.workspace import saved

#: Bits of the filter for triggers with several phrases: 16 MB, whatever the corpus.
_FILTER_BITS = 1 << 27
#: Phrases of one trigger that are sorted in one task; more are compared by a shuffle.
MOST_PHRASES = 50_000

_SHARED = "digest binary, first long, last long"


def _suffixes(data: bytes, length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes in a phrase."""
    table = rolling(1, SEGMENT + length)
    return table.hashes(table.sums(np.frombuffer(data, np.uint8)), length)


def shared_stretches(dictionary: dict[bytes, bytes], length: int) -> Iterator[tuple[bytes, int, int]]:
    """Runs of stretches that a phrase has in common with another: its digest, the first and the
    last.  ``dictionary``: phrases with one trigger by their digests."""
    hashes = [_suffixes(data, length) for data in dictionary.values()]
    suffixes = np.concatenate(hashes)
    order = np.argsort(suffixes, kind="stable")
    equal = suffixes[order[1:]] == suffixes[order[:-1]]
    common = np.zeros(len(suffixes), np.int8)
    common[order[1:][equal]] = common[order[:-1][equal]] = 1
    start = 0
    for digest, own in zip(dictionary, hashes):
        edges = np.diff(common[start:start + len(own)], prepend=0, append=0)
        yield from ((digest, int(a), int(b) - 1) for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)))
        start += len(own)


def cut(text: bytes, stretches: Iterable[tuple[int, int]], length: int) -> tuple[bytes, int]:
    """What is left of a text without the bytes of the given runs of stretches, and how many
    separate passages that removes."""
    kept, end, passages = [], 0, 0
    for first, last in sorted(stretches):
        if first > end or not passages:
            kept.append(text[end:first])
            passages += 1
        end = max(end, last + length)
    return b"".join([*kept, text[end:]]), passages


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = 400) -> DataFrame:
    """One row for each of ``docs`` (``doc_id`` long, ``text`` string; other columns are ignored):
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes.

    Removes each byte in a string of ``length`` UTF-8 bytes that also starts anywhere else, in the
    same document or another; overlaps count.  A cut may split a character.  Null counts as empty.
    """
    def parse(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("text_key", pa.binary()), ("start", pa.int64()), ("stretches", pa.int32()), ("trigger", pa.int64()), ("digest", pa.binary())])

        def rows() -> Iterator[tuple]:
            for text, in rows_of(incoming):
                data = (text or "").encode()
                key = _key(data)
                yield from ((key, p.start, p.stretches, p.trigger, p.digest()) for p in phrases(data, length))

        return batches(rows(), schema)

    parsed = saved(spark, docs.select("text").mapInArrow(parse, "text_key binary, start long, stretches int, trigger long, digest binary"), "phrases")
    dictionary = parsed.groupBy("digest", "trigger", "stretches").agg(F.count("*").alias("n"))
    dictionary = saved(spark, dictionary, "dictionary")
    triggers = dictionary.groupBy("trigger").agg(F.count("*").alias("phrases"), F.min("n").alias("n")).where("phrases > 1 and n = 1")
    triggers = saved(spark, triggers.select("trigger", "phrases"), "triggers")
    ends = _phrase_texts(spark, docs, triggers, length)

    whole = dictionary.where("n > 1").select("digest", F.lit(0).cast("long").alias("first"), (F.col("stretches") - 1).cast("long").alias("last"))
    shared = saved(spark, whole.union(_sorted_suffixes(ends, triggers, length)).union(_hot_suffixes(ends, triggers, length)), "shared-stretches")
    removed = (parsed.join(shared, "digest").select("text_key", F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last")).alias("run"))
               .distinct().groupBy("text_key").agg(F.collect_list("run").alias("runs")))
    removed = saved(spark, removed, "repeats")

    def key(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("data", pa.binary()), ("text_key", pa.binary())])
        encoded = ((doc, (text or "").encode()) for doc, text in rows_of(incoming))
        return batches(((doc, data, _key(data)) for doc, data in encoded), schema)

    def remove(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
        left = ((doc, data, *cut(data, ((r["first"], r["last"]) for r in runs or ()), length)) for doc, data, runs in rows_of(incoming))
        return batches(((doc, len(data), len(data) - len(kept), n, kept) for doc, data, kept, n in left), schema)

    keyed = docs.select("doc_id", "text").mapInArrow(key, "doc_id long, data binary, text_key binary")
    return keyed.join(removed, "text_key", "left").select("doc_id", "data", "runs").mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _key(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def _phrase_texts(spark: SparkSession, docs: DataFrame, triggers: DataFrame, length: int) -> DataFrame:
    """``trigger``, ``digest`` and ``data`` of all phrases with one of these triggers, and a few
    others.  Each task gives a phrase once, however often it meets it."""
    bit = F.pmod("trigger", F.lit(_FILTER_BITS)) + 1  # Spark counts the bits of bitmaps from 1
    buckets = triggers.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros((_FILTER_BITS // 8 // 4096, 4096), np.uint8)
    for row in buckets.toLocalIterator():  # at most 4096 rows of 4 kB
        bits[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    shared_bits = spark.sparkContext.broadcast(bits.ravel())

    def texts(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, given = shared_bits.value, set()

        def rows() -> Iterator[tuple]:
            for text, in rows_of(incoming):
                for p in phrases((text or "").encode(), length):
                    place = p.trigger % _FILTER_BITS
                    if wanted[place >> 3] >> (place & 7) & 1 and (digest := p.digest()) not in given:
                        given.add(digest)
                        yield p.trigger, digest, p.data

        return batches(rows(), pa.schema([("trigger", pa.int64()), ("digest", pa.binary()), ("data", pa.binary())]))

    found = docs.select("text").mapInArrow(texts, "trigger long, digest binary, data binary")
    return saved(spark, found, "phrase-texts")


def _sorted_suffixes(ends: DataFrame, triggers: DataFrame, length: int) -> DataFrame:
    """Shared stretches of phrases whose triggers have few enough of them to sort in one task."""
    def compare(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            trigger, group = None, {}
            for now, digest, data in rows_of(incoming):
                if now != trigger and group:
                    yield from shared_stretches(group, length)
                    group = {}
                trigger = now
                group[digest] = data
            if group:
                yield from shared_stretches(group, length)

        return batches(rows(), pa.schema([("digest", pa.binary()), ("first", pa.int64()), ("last", pa.int64())]))

    few = ends.join(triggers.where(F.col("phrases") <= MOST_PHRASES).select("trigger"), "trigger", "left_semi")
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return few.repartition(parts, "trigger").sortWithinPartitions("trigger").mapInArrow(compare, _SHARED)


def _hot_suffixes(ends: DataFrame, triggers: DataFrame, length: int) -> DataFrame:
    """The same for the other triggers: equal suffixes meet in a shuffle of their hashes."""
    def explode(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((trigger, digest, n, h) for trigger, digest, data in rows_of(incoming) for n, h in enumerate(_suffixes(data, length).view(np.int64).tolist()))
        return batches(rows, pa.schema([("trigger", pa.int64()), ("digest", pa.binary()), ("first", pa.int64()), ("suffix", pa.int64())]))

    many = ends.join(triggers.where(F.col("phrases") > MOST_PHRASES).select("trigger"), "trigger", "left_semi")
    suffixes = many.mapInArrow(explode, "trigger long, digest binary, first long, suffix long")
    common = suffixes.groupBy("trigger", "suffix").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a <> b")
    return suffixes.join(common, ["trigger", "suffix"], "left_semi").select("digest", "first", F.col("first").alias("last"))
