"""Quality of documents by co-training: one classifier reads the text, one the page's metadata.

Both start from the labelled documents.  In each round, each passes its most confident guesses
among all unlabelled documents to the other as labels.  At the end, labelled documents that
neither has seen show how far each can be trusted, and both together score every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followgraph.llm.arrow import batches, rows_of
from followgraph.llm.workspace import saved

#: Groups that pairs of neighbouring bytes are counted in.
PAIRS = 256
#: Groups of sources and languages.
NAMES = 64


def text_view(text: str) -> np.ndarray:
    """How a text is written: frequencies of byte pairs, and how much its words repeat."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    pairs = (data[:-1] * 256 + data[1:]) * np.uint32(2654435761) >> np.uint32(24)
    counts = np.sqrt(np.bincount(pairs, minlength=PAIRS) / max(1, len(pairs)))
    words = text.split()
    n = max(1, len(words))
    return np.concatenate([counts, [len(set(words)) / n, len(set(words)) / n ** 0.8, min(len(text) / n, 40) / 10, 1]])


def metadata_view(source: str | None, language: str | None, text: str) -> np.ndarray:
    """What is known of a page without reading it: its source, language, length and lines."""
    view = np.zeros(NAMES + 4)
    view[zlib.crc32(f"source {source}".encode()) % NAMES] = 1
    view[zlib.crc32(f"language {language}".encode()) % NAMES] = 1
    lines = text.count("\n") + 1
    view[NAMES:] = np.log1p(len(text)) / 10, np.log1p(lines) / 5, np.log1p(len(text) / lines) / 10, 1
    return view


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, penalty: float = 1.0) -> np.ndarray:
    """Coefficients of a ridge-penalised logistic regression, by Newton's method."""
    weight = np.ones(len(y)) if weight is None else weight
    beta, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    for _ in range(12):
        p = chance(x @ beta)
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (y - p)) - penalty * beta)
        beta += step
        if np.abs(step).max() < 1e-4:
            break
    return beta


def chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


@dataclass
class Model:
    text: np.ndarray
    metadata: np.ndarray
    #: Weights of both logits and a constant.
    both: np.ndarray


@dataclass
class Examples:
    """What one view learns from: rows of both views, their labels and weights."""

    views: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def add(self, views: np.ndarray, label: int) -> None:
        self.views = np.concatenate([self.views, views])
        self.labels = np.concatenate([self.labels, np.full(len(views), float(label))])
        self.weights = np.concatenate([self.weights, np.full(len(views), 0.3)])


#: The columns of either view among those of both.
TEXT, METADATA = slice(0, PAIRS + 4), slice(PAIRS + 4, None)


def co_train(known: np.ndarray, labels: np.ndarray, surest: Callable[[list[np.ndarray], list[set[bytes]], int, int], list[tuple[np.ndarray, np.ndarray]]],
             rounds: int = 4, per_round: int = 400) -> Model:
    """Fit both views.  ``known``: both views of labelled documents; ``labels``: 1 good, 0 bad.

    Every fourth labelled document only serves to weigh the views at the end.  In each round each
    view labels ``per_round`` others, in the proportions of the known labels.  ``surest`` finds
    them: for the coefficients of both views and what each has labelled so far, the surest bad and
    good ones of each.
    """
    judges = np.arange(len(labels)) % 4 == 0
    good = labels[~judges].mean()
    taught = [Examples(known[~judges], labels[~judges].astype(float), np.ones((~judges).sum())) for _ in range(2)]
    passed_on: list[set[bytes]] = [set(), set()]
    for turn in range(rounds + 1):
        fits = [logistic(x.views[:, view], x.labels, x.weights) for x, view in zip(taught, (TEXT, METADATA))]
        if turn == rounds:
            break
        found = surest(fits, passed_on, round(per_round * (1 - good)), round(per_round * good))
        for others, done, guesses in zip(taught[::-1], passed_on, found):
            for label, views in enumerate(guesses):
                others.add(views.astype(np.float64), label)
                done.update(v.tobytes() for v in views)
    logits = np.column_stack([known[judges, TEXT] @ fits[0], known[judges, METADATA] @ fits[1], np.ones(judges.sum())])
    return Model(*fits, logistic(logits, labels[judges].astype(float), penalty=0.1))


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_labelled: int = 8_000, per_round: int = 400) -> DataFrame:
    """One row for each of ``docs`` (``doc_id`` long, ``text``, ``source`` and ``lang`` strings;
    other columns are ignored): ``doc_id``, ``score`` from 0 to 1, and ``text_score`` and
    ``metadata_score``, what each view says alone.

    ``labels``: ``doc_id`` and ``quality``, 0 or 1; nulls are left out.  The views start from at
    most ``max_labelled`` labelled documents, chosen by a hash of their id, and in each round pass on
    the ``per_round`` surest guesses among all others; equal documents count once.  Null texts count
    as empty.  Without labels of both kinds every score is null.
    """
    chosen = saved(spark, labels.select("doc_id", "quality").dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).limit(max_labelled), "quality-labels")

    def see(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("views", pa.binary())])
        return batches(((doc, np.concatenate([text_view(text or ""), metadata_view(source, lang, text or "")]).astype("<f2").tobytes())
                        for doc, text, source, lang in rows_of(incoming)), schema)

    seen = saved(spark, docs.select("doc_id", "text", "source", "lang").mapInArrow(see, "doc_id long, views binary"), "quality-views")
    known = seen.join(F.broadcast(chosen), "doc_id").toPandas().sort_values(["doc_id", "quality", "views"])
    if known.quality.nunique() < 2 or min(known.quality.iloc[::4].nunique(), known.quality.drop(known.index[::4]).nunique()) < 2:
        return docs.select("doc_id", *(F.lit(None).cast("double").alias(c) for c in ("score", "text_score", "metadata_score")))
    unknown = seen.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti").select("views")

    def surest(fits: list[np.ndarray], passed_on: list[set[bytes]], n_bad: int, n_good: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each task names its surest documents, and the surest of those are the surest of all."""
        wanted = [(view, label, n) for view in (0, 1) for label, n in ((0, n_bad), (1, n_good))]

        def name(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best: dict[tuple[int, int], dict[bytes, float]] = {(view, label): {} for view, label, _ in wanted}
            for batch in incoming:
                views = _matrix(batch["views"])
                for view, label, n in wanted:
                    doubt = (1 - 2 * label) * (views[:, (TEXT, METADATA)[view]].astype(np.float64) @ fits[view])
                    own = best[view, label]
                    for i in np.argsort(doubt, kind="stable").tolist():
                        if len(own) >= 2 * n:
                            break
                        if (key := views[i].tobytes()) not in passed_on[view]:
                            own[key] = float(doubt[i])
                    best[view, label] = dict(sorted(own.items(), key=lambda entry: (entry[1], entry[0]))[:n])
            rows = ((view, label, doubt, key) for (view, label), own in best.items() for key, doubt in own.items())
            yield from batches(rows, pa.schema([("view", pa.int32()), ("label", pa.int32()), ("doubt", pa.float64()), ("views", pa.binary())]))

        named = unknown.mapInArrow(name, "view int, label int, doubt double, views binary").groupBy("view", "label", "views").agg(F.min("doubt").alias("doubt"))
        place = F.row_number().over(Window.partitionBy("view", "label").orderBy("doubt", "views"))
        most = F.when(F.col("label") == 0, n_bad).otherwise(n_good)
        found = named.withColumn("place", place).where(F.col("place") <= max(n_bad, n_good)).where(F.col("place") <= most).toPandas()
        return [tuple(_matrix(pa.array(found["views"][(found["view"] == view) & (found["label"] == label)], pa.binary())) for label in (0, 1)) for view in (0, 1)]

    model = co_train(_matrix(pa.array(known["views"], pa.binary())).astype(np.float64), known.quality.to_numpy(), surest, per_round=per_round)

    def score(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in incoming:
            views = _matrix(batch["views"]).astype(np.float64)
            logits = np.column_stack([views[:, TEXT] @ model.text, views[:, METADATA] @ model.metadata, np.ones(len(views))])
            scores = (chance(logits @ model.both), chance(logits[:, 0]), chance(logits[:, 1]))
            yield pa.record_batch([batch["doc_id"], *map(pa.array, scores)], names=["doc_id", "score", "text_score", "metadata_score"])

    return seen.mapInArrow(score, "doc_id long, score double, text_score double, metadata_score double")


def _matrix(views: pa.Array) -> np.ndarray:
    """One row for each document's views."""
    return np.frombuffer(b"".join(views.to_pylist()), "<f2").reshape(len(views), PAIRS + 4 + NAMES + 4)
