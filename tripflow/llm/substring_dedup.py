"""Repeated passages removed from documents, byte by byte.

The suffixes of all documents are put into buckets by their first bytes, and
buckets are refined by the identifiers that later offsets of the same text
already have: equal first halves and equal second halves make equal wholes, so
every round doubles the depth, up to the length of a passage. Identifiers are
hashes, so tasks name a bucket alike without a common order.

Passages go by the smallest bucket among the short strings in them. Neighbours
mostly share it, so a stretch of them travels as one row with its text, and only
where another document has that short string too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.common import pieces, read
from tripflow.llm.hashing import BASE, TERMS, U64, mix, text_bytes
from tripflow.sources.storage import stored

PASSAGE_BYTES = 50
#: Length of the strings that first tell documents apart.
FIRST_BYTES = 20
#: Identifiers take eight bytes a position; small pieces stay in the processor's cache.
REFINED_BYTES = 1 << 17
#: Documents with one short string from which its passages travel one by one, each under its own bucket.
COMMON = 100_000

#: Stretches in one batch of rows.
STRETCHES = 100_000


def _refined(ids: np.ndarray, offset: int) -> np.ndarray:
    """Buckets of greater depth: by a suffix's identifier and that of the suffix ``offset`` bytes later."""
    return ids[: max(len(ids) - offset, 0)] * U64(pow(BASE, 2 * offset + 1, 1 << 64)) + ids[offset:]


def _buckets(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of the ``size`` bytes from each position on."""
    ids, depth = TERMS[data], 1
    while depth < size:
        offset = min(depth, size - depth)
        ids, depth = _refined(ids, offset), depth + offset
    return ids


class Stretches(NamedTuple):
    """Neighbouring passages of one text whose smallest short string is the same."""

    row: np.ndarray  # the text
    start: np.ndarray  # first passage, as a position in the batch
    end: np.ndarray  # behind the last passage's start
    bucket: np.ndarray


def stretches(data: np.ndarray, offsets: np.ndarray) -> Stretches:
    """All passages of a batch of texts, in stretches."""
    first = _buckets(data, FIRST_BYTES)
    span, width = 1, PASSAGE_BYTES - FIRST_BYTES + 1
    while span < width and len(first):
        step = min(span, width - span)
        first = np.minimum(first[: max(len(first) - step, 0)], first[step:])
        span += step
    new = np.ones(len(first) + 1, bool)
    new[1:-1] = first[1:] != first[:-1]
    limits = np.concatenate([offsets, np.maximum(offsets[1:] - PASSAGE_BYTES + 1, offsets[:-1])])
    new[limits[limits < len(new)]] = True
    at = np.flatnonzero(new)
    start, end = at[:-1], at[1:]
    row = offsets.searchsorted(start, side="right") - 1
    inside = start + PASSAGE_BYTES <= offsets[row + 1]
    row, start, end = row[inside], start[inside], end[inside]
    return Stretches(row, start, end, (mix(first[start]) >> U64(16)).view(np.int64))


def _first_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", REFINED_BYTES):
        found = stretches(*text_bytes(batch.column("text")))
        yield pa.record_batch([batch.column("doc_id").take(pa.array(found.row)), pa.array(found.bucket)], names=["doc_id", "bucket"])


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of the given spans, one span after another."""
    before = np.cumsum(size) - size
    return np.repeat(start - before, size) + np.arange(int(size.sum()))


def _open_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches whose short string another document has too: with their text or, for common strings, passage by passage."""
    for batch in pieces((b.filter(b.column("shared").is_valid()) for b in batches), "text", REFINED_BYTES):
        shared, common = (np.unique(batch.column(c).flatten().to_numpy()) for c in ("shared", "common"))
        data, offsets = text_bytes(batch.column("text"))
        found = stretches(data, offsets)
        single = np.isin(found.bucket, common)
        use = np.flatnonzero(np.isin(found.bucket, shared) & ~single)
        for at in range(0, len(use), STRETCHES):
            row, start, end, bucket = (x[use[at : at + STRETCHES]] for x in found)
            size = end - start + PASSAGE_BYTES - 1
            ends = pa.py_buffer(np.concatenate([[0], np.cumsum(size)]).astype(np.int32))
            part = pa.Array.from_buffers(pa.binary(), len(row), [None, ends, pa.py_buffer(data[_spread(start, size)])])
            yield _stretch_rows(batch, bucket, row, start - offsets[row], part)
        if single.any():
            row, start, end, _ = (x[single] for x in found)
            row, start = np.repeat(row, end - start), _spread(start, end - start)
            bucket = _buckets(data, PASSAGE_BYTES)[start].view(np.int64)
            yield _stretch_rows(batch, bucket, row, start - offsets[row], pa.nulls(len(row), pa.binary()))


def _stretch_rows(batch: pa.RecordBatch, bucket: np.ndarray, row: np.ndarray, start: np.ndarray, part: pa.Array) -> pa.RecordBatch:
    columns = [pa.array(bucket), batch.column("doc_id").take(pa.array(row)), pa.array(start.astype(np.int32)), part]
    return pa.record_batch(columns, names=["bucket", "doc_id", "start", "part"])


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of passages that a smaller document has too; rows come by bucket, then document.

    Equal passages have equal buckets, so only those of the last bucket are kept for the next batch.
    """
    last, seen, owner = None, np.zeros(0, U64), np.zeros(0, np.int64)
    for batch in pieces(batches, "part"):
        bucket, doc, first = (batch.column(c).to_numpy() for c in ("bucket", "doc_id", "start"))
        data, offsets = text_bytes(batch.column("part"))
        count = np.maximum(np.diff(offsets) - PASSAGE_BYTES + 1, 1)  # a row without text is one passage
        row = np.repeat(np.arange(len(doc)), count)
        passage = bucket.view(U64)[row]
        texts = np.diff(offsets) > 0
        passage[texts[row]] = _buckets(data, PASSAGE_BYTES)[_spread(offsets[:-1][texts], count[texts])]
        if last != bucket[0]:
            seen, owner = seen[:0], owner[:0]
        every, owners = np.concatenate([seen, passage]), np.concatenate([owner, doc[row]])
        _, earliest, same = np.unique(every, return_index=True, return_inverse=True)
        gone = (owners[earliest][same] < owners)[len(seen) :]

        last = bucket[-1]
        keep = earliest[np.concatenate([np.full(len(seen), bucket[0] == last), (bucket == last)[row]])[earliest]]
        seen, owner = every[keep], owners[keep]

        edge = np.flatnonzero(np.diff(row, prepend=-1))
        before, after = np.zeros(len(gone), bool), np.zeros(len(gone), bool)
        before[1:], after[:-1] = gone[:-1], gone[1:]
        before[edge], after[edge[1:] - 1] = False, False
        start, end = np.flatnonzero(gone & ~before), np.flatnonzero(gone & ~after)
        at = first[row[start]] + start - edge[row[start]]
        size = end - start + PASSAGE_BYTES
        yield pa.record_batch([pa.array(doc[row[start]]), pa.array(at.astype(np.int32)), pa.array((at + size).astype(np.int32))], names=["doc_id", "start", "end"])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        sizes, removed, spans, kept = [], [], [], []
        for text, copy, starts, ends in zip(batch.column("text").to_pylist(), *(batch.column(c) for c in ("copy", "starts", "ends"))):
            data = (text or "").encode()
            change = np.zeros(len(data) + 1, np.int32)
            if copy.as_py() and len(data) >= PASSAGE_BYTES:
                change[0], change[-1] = 1, -1
            elif starts.is_valid:
                np.add.at(change, starts.values.to_numpy(), 1)
                np.add.at(change, ends.values.to_numpy(), -1)
            gone = np.cumsum(change[:-1]) > 0
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) and gone[0]))
            kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
        values = [pa.array(x, pa.int64()) for x in (sizes, removed, spans)]
        yield pa.record_batch([batch.column("doc_id"), *values, pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Documents without the passages that a document with a smaller id holds too.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored. A passage is any 50 bytes of UTF-8 within one text; every byte of a
    repeated one goes. Returns for each row ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the remaining bytes,
    which can begin or end inside a character. Null is an empty text. Rows
    without an id lose nothing and take nothing from others; rows that repeat an
    id must be equal. Copies of a whole text are settled by its hash, so only
    one of them is searched.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ids = texts.select("doc_id", F.xxhash64("text").alias("text_id"))
    originals = ids.groupBy("text_id").agg(F.min("doc_id").alias("original"))
    copies = stored(ids.join(originals, "text_id").where("doc_id > original").select("doc_id").distinct(), "copies")

    searched = texts.where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti")
    buckets = searched.mapInArrow(_first_buckets, "doc_id long, bucket long")
    same = Window.partitionBy("bucket")
    buckets = buckets.withColumns({"low": F.min("doc_id").over(same), "high": F.max("doc_id").over(same), "n": F.count("*").over(same)})
    common = F.when(F.col("n") > COMMON, F.col("bucket"))
    lists = buckets.where("low < high").groupBy("doc_id").agg(F.collect_set("bucket").alias("shared"), F.collect_set(common).alias("common"))
    # A left join here and below reads the same texts, so they are sent once.
    open_texts = texts.join(stored(lists, "shared-buckets"), "doc_id", "left").select("doc_id", "text", "shared", "common")
    parts = open_texts.mapInArrow(_open_stretches, "bucket long, doc_id long, start int, part binary").repartition("bucket").sortWithinPartitions("bucket", "doc_id")
    repeats = parts.mapInArrow(_repeated, "doc_id long, start int, end int")
    repeats = repeats.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    changes = repeats.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)
    rows = texts.join(changes, "doc_id", "left").select("doc_id", "text", "copy", "starts", "ends")
    return rows.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what stays."""
    return remove_repeats(read(spark, root, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
