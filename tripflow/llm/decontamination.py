"""Benchmark passages in documents, found by winnowing.

Of every window of consecutive phrases only the smallest phrase hash is kept.
Any two texts that share a whole window keep the same hash for it, so joining
the few kept hashes finds every shared window. Hits are then extended: all
windows that a shared hash stands for are compared whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import pieces, read
from tripflow.llm.hashing import ALNUM, U64, Words, mix, words
from tripflow.sources.storage import stored

WINDOW_WORDS = 10


def winnow(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every ``n``-word window and the smallest phrase hash in it.

    Phrases take half the window, so a window holds about as many of them as
    they have words.
    """
    phrase = (n + 1) // 2
    width = n - phrase + 1
    count = len(found.row) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, U64)
    least = np.full(len(found.row) - phrase + 1, np.iinfo(U64).max, U64)
    at, value = found.phrases(phrase)
    least[at] = value
    span = 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    inside = np.flatnonzero(found.row[:count] == found.row[n - 1 :])
    return inside, mix(least[inside] + U64(n))


def _document_prints(lengths: list[int]) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = words(batch.column("text"), ALNUM)
            bounds = found.bounds()
            rows, values = [np.zeros(0, np.int64)], [np.zeros(0, U64)]
            for n in lengths:
                at, least = winnow(found, n)
                row = found.row[at]
                new = np.ones(len(at), bool)
                new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
                rows.append(row[new])
                values.append(least[new])
            row, value = np.concatenate(rows), np.concatenate(values).view(np.int64)
            order = np.argsort(row, kind="stable")
            ends = row[order].searchsorted(np.arange(len(batch) + 1)).astype(np.int32)
            prints = pa.ListArray.from_arrays(pa.array(ends), pa.array(value[order]))
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("text_id"), pa.array(np.diff(bounds)), prints],
                names=["doc_id", "text_id", "n_words", "prints"],
            )

    return run


def _item_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each window of an item: its length, its kept hash and the hash of all its words."""
    for batch in pieces(batches, "text"):
        found = words(batch.column("text"), ALNUM)
        length = np.minimum(np.diff(found.bounds()), WINDOW_WORDS)
        for n in np.unique(length[length > 0]).tolist():
            at, least = winnow(found, n)
            _, whole = found.phrases(n)
            own = length[found.row[at]] == n
            at, least, whole = at[own], least[own], whole[own]
            yield pa.record_batch(
                [
                    batch.column("item_id").take(pa.array(found.row[at])),
                    pa.array(np.full(len(at), n, np.int32)),
                    pa.array(least.view(np.int64)),
                    pa.array(whole.view(np.int64)),
                ],
                names=["item_id", "length", "print", "window"],
            )


def _shared_windows(lengths: list[int]) -> Callable:
    """All windows of a text whose kept hash is among those that the benchmark shares."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = words(batch.column("text"), ALNUM)
            bounds, text_id = found.bounds(), batch.column("text_id")
            shared = np.unique(batch.column("prints").flatten().to_numpy())
            for n in lengths:
                at, least = winnow(found, n)
                _, whole = found.phrases(n)
                hit = np.isin(least.view(np.int64), shared)
                at, whole = at[hit], whole[hit]
                row = found.row[at]
                yield pa.record_batch(
                    [
                        text_id.take(pa.array(row)),
                        pa.array(at - bounds[row]),
                        pa.array(np.full(len(at), n, np.int32)),
                        pa.array(whole.view(np.int64)),
                    ],
                    names=["text_id", "start", "length", "window"],
                )

    return run


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which words of each document lie in a window that a benchmark item holds too.

    ``documents`` needs ``doc_id`` (long) and ``text``, ``benchmark`` needs
    ``item_id`` and ``text``; other columns are ignored. Words are runs of
    letters, digits and non-ASCII characters, A-Z lower-cased. A window is ten
    consecutive words of an item, or all of a shorter item. Returns one row per
    document row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any window),
    ``items`` (ids of the items hit, as sorted strings) and ``text_id`` (a hash of the text). Null and empty texts
    have no words; items without words or id are never listed, and with an empty
    benchmark nothing is hit. Equal texts get equal results.
    """
    items = benchmark.select("item_id", F.col("text").cast("string"))
    kind = items.schema["item_id"].dataType.simpleString()
    windows = stored(items.mapInArrow(_item_windows, f"item_id {kind}, length int, print long, window long").distinct(), "item-windows")
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())  # ten at most

    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), F.col("text").cast("string"))
    prints = texts.mapInArrow(_document_prints(lengths), "doc_id long, text_id long, n_words long, prints array<long>")
    prints = stored(prints, "document-prints")

    shared = prints.select("text_id", F.explode("prints").alias("print")).join(windows.select("print").distinct(), "print")
    shared = shared.groupBy("text_id").agg(F.collect_set("print").alias("prints"))
    near = texts.select("text_id", "text").join(shared, "text_id")
    near = near.mapInArrow(_shared_windows(lengths), "text_id long, start long, length int, window long")
    hits = near.join(windows.select("window", "length", "item_id").distinct(), ["window", "length"])
    hits = hits.groupBy("text_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    covered = F.expr(
        "aggregate(spans, struct(0L AS hit, 0L AS upto), (a, s) -> struct("
        "a.hit + greatest(0L, s.start + s.length - greatest(a.upto, s.start)) AS hit, "
        "greatest(a.upto, s.start + s.length) AS upto), a -> a.hit)"
    )
    found = hits.select("text_id", covered.alias("n_hit"), "items")
    return prints.join(found, "text_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        "text_id",
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the number of its words that repeat benchmark items, and which items."""
    hits = benchmark_hits(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows whose text shares no window with the benchmark, with all their columns."""
    hit = benchmark_hits(documents, benchmark).where("n_hit > 0").select("text_id").distinct()
    return documents.join(hit, F.xxhash64(documents["text"]) == hit.text_id, "left_anti")
