"""Near-duplicate vectors by p-stable hashing.

Random projections of the normalised vectors, cut into steps, put close vectors
into the same bucket of at least one of several tables. Vectors that point the same way are one
with a count, so copies cost no comparisons. Inside a bucket all vectors are
compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import read
from tripflow.llm.hashing import BASE, U64, mix
from tripflow.operators.graph import components
from tripflow.sources.storage import stored

#: Vectors at the threshold of 0.9 share a bucket of some table with probability 0.97, at 0.95 almost surely.
TABLES, PROJECTIONS, STEP = 40, 8, 1.45
THRESHOLD = 0.9
#: A bucket with more vectors is dealt into blocks, and each pair of blocks is compared by its own task.
BLOCK_ROWS = 1500


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors, which ones have a direction, and these at length one in double precision."""
    rows = column.to_pylist()
    by_size: dict[int, list[int]] = {}
    for i, r in enumerate(rows):
        if r and None not in r:
            by_size.setdefault(len(r), []).append(i)
    for good in by_size.values():
        x = np.array([rows[i] for i in good], np.float64)
        finite = np.isfinite(x).all(axis=1) & (x != 0).any(axis=1)
        if finite.any():
            x = x[finite]
            x = x / np.abs(x).max(axis=1, keepdims=True)
            yield np.array(good, np.int64)[finite], x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def bucket_keys(x: np.ndarray) -> np.ndarray:
    """For each vector its bucket in every table."""
    rng = np.random.default_rng(11)
    lines = rng.normal(size=(x.shape[1], TABLES * PROJECTIONS))
    steps = np.floor((x @ lines) / STEP + rng.random(TABLES * PROJECTIONS)).astype(np.int64).view(U64)
    key = np.broadcast_to(np.arange(TABLES, dtype=U64) + U64(x.shape[1] << 32), (len(x), TABLES))
    for i in range(PROJECTIONS):
        key = mix(key * U64(BASE) + steps.reshape(len(x), TABLES, PROJECTIONS)[:, :, i])
    return key.view(np.int64)


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for good, x in unit_vectors(batch.column("embedding")):
            same = pa.array([blake2b(v, digest_size=16).digest() for v in x + 0.0], pa.binary())  # a negative zero is none
            keys = pa.array(list(bucket_keys(x)), pa.list_(pa.int64()))
            yield pa.record_batch([batch.column("vec_id").take(pa.array(good)), pa.array(list(x), pa.list_(pa.float64())), keys, same], names=["vec_id", "unit", "keys", "same"])


def _compared(group: pa.Table) -> pa.Table:
    """Links within one bucket, or between two of its blocks.

    A pair that met in an earlier table is left to that one, so each counts
    once. For every vector: its number of links, copies of the others included,
    and the smallest id of its group.
    """
    group = group.combine_chunks()
    ids, block, table, copies = (group.column(c).to_numpy() for c in ("vec_id", "block", "at", "copies"))
    x = np.stack(group.column("unit").to_numpy())
    keys = np.stack(group.column("keys").to_numpy())
    low, high = np.flatnonzero(block == block.min()), np.flatnonzero(block == group.column("other")[0].as_py())
    close = x[low] @ x[high].T >= THRESHOLD
    for t in range(int(table[0])):
        close &= keys[low, t][:, None] != keys[high, t][None, :]
    close &= ids[low][:, None] != ids[high][None, :]
    links = np.zeros(len(ids), np.int64)
    links[low] += close @ copies[high]
    if len(high) and len(low) and high[0] != low[0]:
        links[high] += copies[low] @ close
    root, a, b = ids.copy(), *np.nonzero(close)
    a, b = low[a], high[b]
    while len(a):
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        if (root == before).all():
            break
    found = links > 0
    return pa.table({"vec_id": ids[found], "links": links[found], "root": root[found]})


def similar_vectors(embeddings: DataFrame) -> DataFrame:
    """Groups of vectors linked by a cosine of at least 0.9.

    ``embeddings`` needs ``vec_id`` (long) and ``embedding`` (array of numbers);
    other columns are ignored. Returns ``vec_id``, ``n_links``, ``component_id``
    and ``kept`` for each row. Vectors that are null, zero or hold null or
    non-finite numbers are linked with nothing, and vectors of different lengths
    not with each other; rows that repeat an id are one vector.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    hashed = stored(rows.dropDuplicates(["vec_id"]).mapInArrow(_hashed, "vec_id long, unit array<double>, keys array<long>, same binary"), "vectors")
    firsts = stored(hashed.groupBy("same").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct-vectors")
    members_of = hashed.select("vec_id", "same").join(firsts, "same").drop("same")
    hashed = hashed.drop("same").join(firsts.select(F.col("first_id").alias("vec_id"), "copies"), "vec_id")
    keyed = hashed.select("vec_id", F.posexplode("keys").alias("at", "bucket"))
    sizes = keyed.groupBy("at", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    members = keyed.join(sizes, ["at", "bucket"]).select("vec_id", "at", "bucket", blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    members = members.withColumn("block", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.withColumn("first", F.least("block", "with")).withColumn("other", F.greatest("block", "with"))
    members = members.select("vec_id", "at", "bucket", "block", "first", "other").join(hashed, "vec_id")
    found = members.groupBy("at", "bucket", "first", "other").applyInArrow(_compared, "vec_id long, links long, root long")
    found = stored(found, "vector-links")
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    linked = counts.join(groups.withColumnRenamed("node", "vec_id"), "vec_id").withColumnRenamed("vec_id", "first_id")
    links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    linked = members_of.join(linked, "first_id", "left").select("vec_id", links.alias("n_links"), F.coalesce("component", "first_id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's number of near duplicates and its group."""
    return similar_vectors(read(spark, root, "embeddings"))
