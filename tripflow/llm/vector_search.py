"""Exact search for the vectors with the greatest inner products with each query.

Candidates are packed into blocks that hold one dimension after another. A block
adds up products for some dimensions of all its vectors at a time. What the
other dimensions can still add is bounded by the lengths of the remaining parts;
candidates that cannot reach a query's current ranking any more are left out,
and the others are moved together before the next dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.common import read
from tripflow.sources.storage import stored

#: Vectors in a block of queries, and at most in one of candidates (which no Arrow batch exceeds either).
QUERIES, CANDIDATES = 256, 16_384
#: Dimensions added up between two looks at what can be left out.
STEP = 16
#: Candidates whose full products give a query its first bound.
FIRST = 1024
#: Blocks of queries whose current rankings a task keeps at a time.
KEPT_BLOCKS = 128
BLOCK = "dims int, ids binary, columns binary"


def _pack(size: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            ids, lengths = batch.column("id").to_numpy(), np.diff(vectors.offsets.to_numpy())
            values, ends = vectors.flatten().to_numpy(), np.cumsum(lengths)
            for dims in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == dims)
                most = isqrt((2**63 - 1) // max(1, dims))
                for at in range(0, len(rows), size):
                    some = rows[at : at + size]
                    table = values[(ends[some] - dims)[:, None] + np.arange(dims)].clip(-most, most).T
                    width = next(t for t in (np.int8, np.int16, np.int64) if not table.size or np.abs(table).max() <= np.iinfo(t).max)
                    row = [[dims], [ids[some].tobytes()], [np.ascontiguousarray(table, width).tobytes()]]
                    yield pa.record_batch([pa.array(row[0], pa.int32()), *(pa.array(x, pa.binary()) for x in row[1:])], names=["dims", "ids", "columns"])

    return run


def blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors (``id`` long, ``vector`` array of long) packed by length into blocks of columns."""
    return vectors.select("id", "vector").mapInArrow(_pack(size), BLOCK)


def _unpack(dims: int, ids: bytes, columns: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(columns, f"i{len(columns) // max(1, dims * len(ids)) or 8}").reshape(dims, len(ids))


class Ranking:
    """The best candidates so far of each query in a block."""

    def __init__(self, ids: np.ndarray, columns: np.ndarray, k: int):
        self.ids, self.columns, self.k = ids, columns, k
        self.query = np.zeros(0, np.int64)  # position in the block, candidate and score, best first
        self.found, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.floor = np.full(len(ids), -np.inf)  # a candidate below this can't be among the k best

    def add(self, query: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        """Take in scored candidates and keep the k best of each query, ties to the smaller id."""
        other = self.ids[query] != found
        query, found = np.append(self.query, query[other]), np.append(self.found, found[other])
        score = np.append(self.score, score[other].astype(np.int64))
        order = np.lexsort((found, ~score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < self.k
        self.query, self.found, self.score = query[best], found[order][best], score[order][best]
        full = place == self.k - 1
        self.floor[query[full]] = np.maximum(self.floor[query[full]], score[order][full])

    def search(self, ids: np.ndarray, columns: np.ndarray) -> None:
        """Rank the candidates of one block."""
        lengths = [np.sqrt((m.astype(np.float64) ** 2).sum(axis=0)) for m in (self.columns, columns)]
        largest = lengths[0].max(initial=0) * lengths[1].max(initial=0)
        if largest >= 2**52:  # beyond exact floating point: whole products in integers
            scores = self.columns.T.astype(np.int64) @ columns.astype(np.int64)
            for i, row in enumerate(scores):
                near = np.lexsort((ids, ~row))[: self.k + (ids == self.ids[i]).sum()]
                self.add(np.full(len(near), i), ids[near], row[near])
            return
        kind = np.float32 if largest < 2**23 else np.float64
        queries, columns = self.columns.T.astype(kind), columns.astype(kind)
        first = min(FIRST, len(ids))
        if first > self.k and not np.isfinite(self.floor).all():
            scores = queries @ columns[:, :first]
            scores[self.ids[:, None] == ids[:first]] = -np.inf
            self.floor = np.maximum(self.floor, np.partition(scores, first - self.k, axis=1)[:, first - self.k])
        self._narrow(queries, ids, columns)

    def _narrow(self, queries: np.ndarray, ids: np.ndarray, columns: np.ndarray) -> None:
        dims = len(columns)
        rows, score = np.arange(len(queries)), np.zeros((len(queries), len(ids)), queries.dtype)
        for at in range(0, dims, STEP):
            score += queries[:, at : at + STEP] @ columns[at : at + STEP]
            rest = [np.sqrt((m**2).sum(axis=axis)) for m, axis in ((queries[:, at + STEP :], 1), (columns[at + STEP :], 0))]
            reach = score + np.outer(rest[0] * 1.001, rest[1])  # more than rounding takes away
            alive = reach >= self.floor[rows, None].astype(score.dtype)
            if alive.sum() * 2 * STEP < alive.size:  # few enough to go on pair by pair
                q, c = np.nonzero(alive)
                total = score[q, c]
                for i in range(at + STEP, dims):
                    total += queries[q, i] * columns[i, c]
                return self.add(rows[q], ids[c], total)
            keep = alive.any(axis=0)
            if not keep.all():
                score, columns, ids, alive = score[:, keep], columns[:, keep], ids[keep], alive[:, keep]
        q, c = np.nonzero(alive if dims else np.ones(score.shape, bool))
        self.add(rows[q], ids[c], score[q, c])

    def rows(self) -> pa.RecordBatch:
        return pa.record_batch([self.ids[self.query], self.found, self.score], names=["query_id", "vec_id", "score"])


def _search(k: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: dict[bytes, Ranking] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["q_dims"] != row["dims"]:
                    continue
                if row["q_ids"] not in current:
                    if len(current) == KEPT_BLOCKS:
                        yield current.pop(next(iter(current))).rows()
                    current[row["q_ids"]] = Ranking(*_unpack(row["q_dims"], row["q_ids"], row["q_columns"]), k)
                current[row["q_ids"]].search(*_unpack(row["dims"], row["ids"], row["columns"]))
        for ranking in current.values():
            yield ranking.rows()

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` greatest inner products of each query with the other vectors: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``id`` (long) and ``vector`` (array of long); ``is_query``
    picks the queries by these columns. Every block of queries meets every block
    of candidates. Ties go to the smaller id. Fewer than ``k`` rows come back
    where there are fewer candidates.

    Rows with a null id, a null vector or a null in it take no part. Vectors are
    only compared with those of their own length. An id never finds itself, also
    where it repeats; repeated rows count one by one. Numbers too large for a
    product of 63 bits count as the largest that fits.
    """
    whole = vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))
    candidates = stored(blocks(whole, CANDIDATES), "vector-blocks")
    queries = stored(blocks(whole.where(is_query), QUERIES), "query-blocks").toDF("q_dims", "q_ids", "q_columns")
    found = queries.crossJoin(candidates).mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``id`` and ``vector`` for :func:`nearest` from ``vec_id`` and ``embedding``: components times ``scale``, rounded down.

    A vector with a null or non-finite component becomes null.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    broken = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vector = F.when(~broken, F.transform(numbers, lambda x: F.floor(x * scale)))
    return vectors.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product in sixty-fourths."""
    return nearest(whole_numbers(read(spark, root, "embeddings")), F.col("id") % 20 == 0, 20)
