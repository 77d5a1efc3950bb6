"""Draws documents that resemble a target collection, by importance resampling on word statistics.

Every word or phrase falls into one of a fixed number of buckets. A bucket's gain
tells how much more frequent it is in the target than in the documents. The sum
of gains, plus noise that follows from the document's id, ranks the documents; the
first ones are a random sample that is distributed like the target.

Line breaks end words, so texts can be counted by their lines: equal lines are
first brought together, each distinct one is counted once, and the result is
multiplied by how often the line occurs. Phrases across line ends are added apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.common import pieces, read
from tripflow.sources.storage import stored

#: Words are ASCII letters and digits and anything beyond ASCII; no character holds bytes of both kinds.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Phrases whose gain a task remembers before it starts over.
REMEMBERED = 200_000
COUNTS = "bucket long, n long"


def _words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def _phrases(words: list[bytes], most: int) -> list[bytes]:
    """All runs of 1 to ``most`` consecutive words."""
    return words + [b" ".join(words[i : i + n]) for n in range(2, most + 1) for i in range(len(words) - n + 1)]


def _across(text: str | None, most: int) -> Iterator[bytes]:
    """Runs of up to ``most`` words that begin on one line and end on another."""
    lines = [_words(line) for line in (text or "").split("\n")]
    words, line = [w for x in lines for w in x], [i for i, x in enumerate(lines) for _ in x]
    for n in range(2, most + 1):
        yield from (b" ".join(words[i : i + n]) for i in range(len(words) - n + 1) if line[i] != line[i + n - 1])


def _count(phrases: Callable[[str], Iterable[bytes]], buckets: int) -> Callable:
    """Phrases per bucket of the texts in ``text``, each as often as ``n`` says."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in pieces(batches, "text"):
            found: Counter[bytes] = Counter()
            for text, n in zip(batch.column("text").to_pylist(), batch.column("n").to_pylist()):
                if n == 1:
                    found.update(phrases(text))
                else:
                    for phrase in phrases(text):
                        found[phrase] += n
            at = np.fromiter((crc32(p) % buckets for p in found), np.int64, len(found))
            np.add.at(total, at, np.fromiter(found.values(), np.int64, len(found)))
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held, pa.int64()), pa.array(total[held])], names=["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, most: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many phrases of 1 to ``most`` words fall into each bucket, over the column ``text`` of all rows."""
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).where("text != ''").groupBy("text").agg(F.count("*").alias("n"))
    counts = lines.mapInArrow(_count(lambda line: _phrases(_words(line), most), buckets), COUNTS)
    if most > 1:
        whole = texts.select("text", F.lit(1).cast("long").alias("n"))
        counts = counts.union(whole.mapInArrow(_count(lambda text: _across(text, most), buckets), COUNTS))
    out = np.zeros(buckets, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row for each bucket at most
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the source, each count plus one."""
    size, in_source, in_target = len(source), float(source.sum()), float(target.sum())
    return [floor(1000 * log((t + 1) * (in_source + size) / ((s + 1) * (in_target + size)))) for s, t in zip(source.tolist(), target.tolist())]


class Gains(dict):
    """The gain of each phrase, as far as asked for lately."""

    def __init__(self, gains: list[int]):
        super().__init__()
        self.gains = gains

    def __missing__(self, phrase: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[phrase] = gain = self.gains[crc32(phrase) % len(self.gains)]
        return gain


def _weigh(gains: list[int], most: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = Gains(gains).__getitem__
        for batch in pieces(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                words = _words(text)
                phrases = _phrases(words, most)
                rows.append((len(words), len(phrases), sum(map(gain, phrases))))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight"])

    return run


def noise(seed: int) -> F.Column:
    """Thousandths of a standard Gumbel number drawn from the seed and ``doc_id``; a null id counts as empty text."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000) * F.log(-F.log((drawn + 0.5) / F.lit(2.0**32))))


def first_rows(rows: DataFrame, order: list[F.Column], wanted: int) -> DataFrame:
    """``rows`` (a stored table) with ``rank``: 1, 2, 3, ... for the first ``wanted`` ones in order, null for the others.

    Rows are dealt out by ranges of the order. Each is numbered within its range,
    after all rows of the ranges before, so no task sees more than one range.
    """
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    dealt = stored(dealt.withColumns({"range": F.shiftright("at", 33), "at": F.col("at").bitwiseAND((1 << 33) - 1)}), "ranges")
    before = F.sum("n").over(Window.orderBy("range")) - F.col("n")  # over one row for each range
    sizes = dealt.groupBy("range").agg(F.count("*").alias("n")).select("range", before.alias("before"))
    rank = F.col("before") + F.col("at") + 1
    return dealt.join(F.broadcast(sizes), "range").withColumn("rank", F.when(rank <= wanted, rank)).drop("range", "at", "before")


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, most: int = 1, buckets: int = 10_000, least_words: int = 20) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; those drawn have a rank.

    Of the documents with at least ``least_words`` words, ``percent`` percent
    (rounded down) are drawn: the highest scores, ties to the smaller id. The
    features of a text are its runs of 1 to ``most`` words, A-Z lower-cased.

    ``documents`` needs ``doc_id`` (long) and ``text``, ``target`` only ``text``;
    other columns are ignored. A null or empty text has no features and weight 0.
    Rows that repeat count as documents of their own. An empty target makes every
    bucket's gain follow from the documents alone.
    """
    gains = bucket_gains(bucket_counts(documents, most, buckets), bucket_counts(target, most, buckets))
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    weighed = texts.mapInArrow(_weigh(gains, most), "doc_id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + noise(seed)), "scored")
    enough = F.col("n_words") >= least_words
    wanted = percent * scored.where(enough).count() // 100
    return first_rows(scored, [enough.desc(), F.desc("score"), F.asc("doc_id")], wanted).select("doc_id", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are distributed like those of the benchmark."""
    return resample(read(spark, root, "documents"), read(spark, root, "benchmark"))
