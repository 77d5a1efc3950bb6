"""Toxic documents by a factorization machine over hashed terms.

A linear model adds up single terms. A factorization machine also gives every
term a short vector, and the product of two vectors weighs their meeting in one
document: an insult beside the mention of a group counts for more than both apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import pieces, read
from tripflow.llm.hashing import ALNUM, U64, hash_spans, text_bytes, words

TERM_BITS = 22
#: Besides whole words, their beginnings count, so that inflected forms share a term.
BEGINNINGS = (4, 5, 6)
#: The model is fitted on at most this many labelled documents, drawn by a hash of their ids.
TRAINING_ROWS = 12_000
#: Terms that tell toxic from other training documents best.
MODEL_TERMS = 1024
FACTORS = 8


class Machine(NamedTuple):
    """A fitted model: ascending term numbers, their weights and vectors, and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def score(self, rows: np.ndarray, columns: np.ndarray, count: int) -> np.ndarray:
        """Probabilities for ``count`` documents that hold the given terms (each pair once)."""
        linear = np.bincount(rows, self.weights[columns], count)
        vectors = self.vectors[columns]
        pairs = sum(np.bincount(rows, v, count) ** 2 - np.bincount(rows, v * v, count) for v in vectors.T)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs / 2, -30, 30)))


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and number of each word and word beginning, repeats included."""
    found = words(column, ALNUM)
    data, _ = text_bytes(column)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    rows, values = [found.row], [found.hash]
    for n in BEGINNINGS:
        longer = found.end - found.start > n
        start = found.start[longer]
        rows.append(found.row[longer])
        values.append(hash_spans(data, start, start + n) + U64(n))
    return np.concatenate(rows), (np.concatenate(values) >> U64(64 - TERM_BITS)).astype(np.int64)


def _distinct_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        row, term = terms(batch.column("text"))
        pairs = np.unique(row << TERM_BITS | term)
        ends = (pairs >> TERM_BITS).searchsorted(np.arange(len(batch) + 1)).astype(np.int32)
        values = pa.array((pairs & (1 << TERM_BITS) - 1).astype(np.int32))
        yield pa.record_batch([batch.column("toxic"), pa.ListArray.from_arrays(pa.array(ends), values)], names=["toxic", "terms"])


def fit_machine(rows: np.ndarray, numbers: np.ndarray, labels: np.ndarray, epochs: int = 40, seed: int = 7) -> Machine:
    """Choose terms by their association with the label, then fit by gradient steps on small batches.

    Without examples of both labels every text gets the share of toxic ones, and without any example none is toxic.
    """
    count, positive = len(labels), int(labels.sum())
    prior = float(np.log((positive + 0.5) / (count - positive + 1)))
    seen = np.bincount(numbers, minlength=1 << TERM_BITS)
    toxic = np.bincount(numbers[labels[rows] == 1], minlength=1 << TERM_BITS)
    expected = seen * (positive / max(count, 1))
    surprise = (toxic - expected) ** 2 / np.maximum(expected * (1 - seen / max(count, 1)), 0.5)
    surprise[seen < 3] = 0
    chosen = np.sort(np.argsort(-surprise, kind="stable")[:MODEL_TERMS])
    chosen = chosen[surprise[chosen] > 15]
    if not 0 < positive < count or not len(chosen):
        return Machine(chosen[:0], np.zeros(0), np.zeros((0, FACTORS)), prior)

    column = chosen.searchsorted(numbers).clip(max=len(chosen) - 1)
    use = chosen[column] == numbers
    rows, column = rows[use], column[use]
    bounds = rows.searchsorted(np.arange(count + 1))
    rng = np.random.default_rng(seed)
    w, v, b = np.zeros(len(chosen)), rng.normal(0, 0.02, (len(chosen), FACTORS)), prior
    w2, v2, b2 = np.full(w.shape, 1e-6), np.full(v.shape, 1e-6), 1e-6
    for _ in range(epochs):
        order = rng.permutation(count)
        for batch in np.array_split(order, max(1, count // 256)):
            x = np.zeros((len(batch), len(chosen)))
            for i, row in enumerate(batch):
                x[i, column[bounds[row] : bounds[row + 1]]] = 1
            total = x @ v
            raw = b + x @ w + ((total**2).sum(axis=1) - x @ (v**2).sum(axis=1)) / 2
            miss = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]) / len(batch)
            gw = x.T @ miss + 1e-5 * w
            gv = x.T @ (miss[:, None] * total) - v * (x.T @ miss)[:, None] + 1e-4 * v
            gb = miss.sum()
            w2, v2, b2 = w2 + gw**2, v2 + gv**2, b2 + gb**2
            w, v, b = w - 0.1 * gw / np.sqrt(w2), v - 0.02 * gv / np.sqrt(v2), b - 0.1 * gb / np.sqrt(b2)
    return Machine(chosen, w, v, float(b))


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, whose labels the model never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> Machine:
    """A model fitted on labelled documents outside the held-out fifth, at most ``TRAINING_ROWS`` of them."""
    known = labels.where("toxic IN (0, 1)").where(~held_out(F.col("doc_id")))
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(known), "doc_id")
    found = texts.select("toxic", "text").mapInArrow(_distinct_terms, "toxic int, terms array<int>").toArrow()
    lists = found.column("terms").combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return fit_machine(rows, lists.flatten().to_numpy(), found.column("toxic").to_numpy())


def scores(machine: Machine, column: pa.Array) -> np.ndarray:
    """The score of each text of a batch."""
    row, term = terms(column)
    if not len(machine.terms):
        row, term = row[:0], term[:0]
    place = machine.terms.searchsorted(term).clip(max=max(len(machine.terms) - 1, 0))
    use = machine.terms[place] == term
    pairs = np.unique(row[use] * MODEL_TERMS + place[use])
    return machine.score(pairs // MODEL_TERMS, pairs % MODEL_TERMS, len(column))


def score_toxicity(documents: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of each row; a null or empty text gets the score of no terms."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores(machine, batch.column("text")))], names=["doc_id", "score"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, score double")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score and verdict, and whether its label was held out from learning."""
    documents = read(spark, root, "documents")
    scores = score_toxicity(documents, fit_toxicity(documents, read(spark, root, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows whose text the model does not call toxic, with all their columns."""
    machine = fit_toxicity(documents, labels)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield batch.filter(pa.array(scores(machine, batch.column("text")) < 0.5))

    return documents.mapInArrow(run, documents.schema)
