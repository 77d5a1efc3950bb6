"""Near-duplicate documents by one-permutation MinHash.

Each document's set of five-word shingles is sketched in one pass: the hash
range is cut into bins, each bin keeps its smallest hash, and an empty bin
takes the value of another one that a fixed random order names. Sketches are
cut into bands; documents that agree on a band are candidates. Within such a
bucket star-shaped pairs to one centre are made first, so their number follows
the bucket's size and not its square. What large buckets still hold apart then
meets by its rarest shingles, of which similar sets always share one.
Candidates are confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import pieces, read
from tripflow.llm.hashing import BASE, SPACED, U64, mix, words
from tripflow.operators.graph import components
from tripflow.sources.storage import stored

SHINGLE_WORDS = 5
#: Two documents whose sets overlap by exactly the threshold of 0.75 miss all 32 bands of 4 bins once in 200,000 times.
BANDS, BINS_PER_BAND = 32, 4
BINS = BANDS * BINS_PER_BAND
PERCENT = 75
#: Buckets of this many distinct sets may be compared member by member.
SMALL_BUCKET = 8
#: Places in which shingles are counted to tell rare from common ones. Their number changes the work, never the result.
PLACES_BITS = 18
#: Groups of shingles that are searched together, and pairs that are looked at in one step.
SHINGLE_GROUPS, GROUP_ROWS, STEP_PAIRS = 1024, 100_000, 1 << 20

#: For every bin, the order in which it asks the others when it is empty.
_DONORS = np.random.default_rng(1).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def shingles(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles as ascending hashes; fewer words than a shingle count as one."""
    found = words(column, SPACED)
    at, phrases = found.phrases(SHINGLE_WORDS)
    bounds = found.bounds()
    for first, last, a, b in zip(bounds[:-1], bounds[1:], at.searchsorted(bounds[:-1]), at.searchsorted(bounds[1:])):
        if last - first >= SHINGLE_WORDS:
            yield np.unique(phrases[a:b])
        elif last > first:
            value = np.full(1, last - first, U64)
            for k in range(first, last):
                value = value * U64(BASE) + found.hash[k : k + 1]
            yield mix(value)
        else:
            yield np.zeros(0, U64)


def set_id(hashes: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(mix(hashes).sum(dtype=U64, keepdims=True)).view(np.int64)[0])


def bands(hashes: np.ndarray) -> np.ndarray:
    """The hashes of a set's bands, from its ascending, non-empty hashes."""
    home = (hashes >> U64(64 - BINS.bit_length() + 1)).astype(np.int64)
    filled, first = np.unique(home, return_index=True)
    sketch, full = np.zeros(BINS, U64), np.zeros(BINS, bool)
    sketch[filled], full[filled] = hashes[first], True
    empty = np.flatnonzero(~full)
    donor = _DONORS[empty, full[_DONORS[empty]].argmax(axis=1)]
    sketch[empty] = sketch[donor]
    value = np.arange(BANDS, dtype=U64)
    for column in sketch.reshape(BANDS, BINS_PER_BAND).T:
        value = mix(value * U64(BASE) + column)
    return value.view(np.int64)


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("bands", pa.list_(pa.int64()))])
    for batch in pieces(batches, "text"):
        sets = list(shingles(batch.column("text")))
        yield pa.record_batch(
            [
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([bands(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ],
            schema=schema,
        )


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        sets = [s for s in shingles(batch.column("text")) if len(s)]
        yield pa.record_batch(
            [pa.array([set_id(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
            names=["node", "hashes"],
        )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` whose full sets overlap enough."""
    left = sets.select(F.col("node").alias("a"), F.col("hashes").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("hashes").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    enough = 100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)
    return stored(both.where(enough).select("a", "b"), "similar")


def similar_documents(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Groups of documents linked by shingle sets with at least ``percent`` of their union in common.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored. Returns one row per row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id of its group) and ``kept`` (whether it is
    that one). Case of A-Z and white space do not matter. A text that is null or
    has no words has an empty set and is linked with nothing. A row without an
    id gets the group of its text and is always kept. Equal sets are one node,
    so thousands of copies cost one row in all later steps.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(texts.mapInArrow(_sketch, "doc_id long, n_shingles long, set_id long, bands array<long>"), "sketches")
    nodes = sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    buckets = nodes.select("doc_id", F.col("set_id").alias("node"), F.explode("bands").alias("bucket"))
    centres = buckets.groupBy("bucket").agg(F.count("*").alias("size"), F.min("node").alias("centre")).where("size > 1")
    members = stored(buckets.join(centres, "bucket").select("bucket", "node", "centre", "doc_id"), "buckets")

    needed = members.select("doc_id").distinct()
    sets = texts.join(needed, "doc_id", "left_semi").mapInArrow(_sets, "node long, hashes array<long>")
    sets = stored(sets.dropDuplicates(["node"]), "shingles")

    links = _confirmed(members.where("node <> centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct(), sets, percent)
    groups = stored(components(links), "groups")
    for choose in (_hub_pairs, _near_pairs, lambda apart, _links: _rare_pairs(apart, sets, percent)):
        apart = _unsettled(members, groups)
        if apart.isEmpty():
            break
        links = links.union(_confirmed(choose(apart, links), sets, percent))
        groups = stored(components(links), "groups")

    own = nodes.select(F.col("set_id").alias("node"), "doc_id").join(groups, "node", "left")
    own = own.select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    smallest = own.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = own.join(smallest, "component").select(F.col("node").alias("set_id"), "component_id")
    out = sketches.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def _unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members, with their groups, of the buckets that still hold several groups."""
    known = members.select("bucket", "node").join(groups, "node", "left")
    known = known.select("bucket", "node", F.coalesce("component", "node").alias("component"))
    apart = known.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return stored(known.join(apart.select("bucket"), "bucket"), "unsettled")


def _hub_pairs(apart: DataFrame, links: DataFrame) -> DataFrame:
    """Each bucket's most linked member with the members of other groups.

    Edited copies of one text can be too far from each other, and yet all be
    near the text that they came from; that one has the most links.
    """
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    hub = apart.join(degree, "node", "left").groupBy("bucket").agg(
        F.max(F.struct(F.coalesce("degree", F.lit(0)).alias("degree"), "node", "component")).alias("hub")
    )
    pairs = apart.join(hub, "bucket").where("component <> hub.component")
    return pairs.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct()


def _near_pairs(apart: DataFrame, _links: DataFrame) -> DataFrame:
    """In small buckets all members of different groups, in others a centre that each bucket draws anew.

    Similar documents meet in about ten buckets, and so with as many centres.
    """
    drawn = apart.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min(F.struct(F.xxhash64("node", "bucket"), "node", "component")).alias("centre")
    )
    marked = apart.join(drawn, "bucket")
    small = marked.where(F.col("size") <= SMALL_BUCKET).select("bucket", "node", "component")
    other = small.select("bucket", F.col("node").alias("b"), F.col("component").alias("with"))
    pairs = small.join(other, "bucket").where("component <> with AND node < b").select(F.col("node").alias("a"), "b")
    star = marked.where((F.col("size") > SMALL_BUCKET) & (F.col("component") != F.col("centre.component")))
    return pairs.union(star.select(F.least("node", "centre.node"), F.greatest("node", "centre.node"))).distinct()


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(U64) >> U64(64 - PLACES_BITS)).astype(np.int64)


def _place_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << PLACES_BITS, np.int64)
    for batch in batches:
        total += np.bincount(_places(batch.column("hashes").flatten().to_numpy()), minlength=len(total))
    place = np.flatnonzero(total)
    yield pa.record_batch([pa.array(place.astype(np.int32)), pa.array(total[place])], names=["place", "n"])


def _rarest(counts: np.ndarray, percent: int) -> Callable:
    """For each set its rarest shingles: so many that a similar set must hold one of them among its own rarest."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, hashes in enumerate(batch.column("hashes")):
                value = hashes.values.to_numpy()
                count = counts[_places(value)]
                first = np.lexsort((value, count))[: len(value) + percent * -len(value) // 100 + 1]
                at = np.flatnonzero(count[first] > 1)  # others are in no second set
                found.append((np.full(len(at), row), np.full(len(at), len(value)), at, value[first[at]]))
            if found:
                row, size, at, value = (np.concatenate(x) for x in zip(*found))
                own = [batch.column(c).take(pa.array(row)) for c in ("node", "component")]
                yield pa.record_batch([*own, *map(pa.array, (size, at, value))], names=["node", "component", "size", "at", "shingle"])

    return run


def _meeting(percent: int) -> Callable:
    """Pairs of different groups that share a rare shingle and can overlap enough by what follows it in both."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("shingle", "ascending"), ("component", "ascending")])
        node, component, size, at, shingle = (group.column(c).to_numpy() for c in ("node", "component", "size", "at", "shingle"))
        new = np.r_[True, shingle[1:] != shingle[:-1]]
        part = np.flatnonzero(new | np.r_[True, component[1:] != component[:-1]])
        new = np.flatnonzero(new)
        rows = np.arange(len(node))
        low, high = new[new.searchsorted(rows, "right") - 1], np.r_[new, len(node)][new.searchsorted(rows, "right")]
        inner, outer = part[part.searchsorted(rows, "right") - 1], np.r_[part, len(node)][part.searchsorted(rows, "right")]
        # the smaller set of a pair must have enough left for one of its own size
        a = np.flatnonzero(((100 + percent) * (size - at) >= 2 * percent * size) & (high - low > outer - inner))
        upto = np.cumsum((high - low - outer + inner)[a])
        pairs, begin = [np.zeros((0, 2), np.int64)], 0
        while begin < len(a):
            done = upto[begin - 1] if begin else 0
            end = max(begin + 1, int(upto.searchsorted(done + STEP_PAIRS, "right")))
            x = np.repeat(a[begin:end], np.diff(upto[begin:end], prepend=done))
            y = low[x] + np.arange(len(x)) - (np.r_[done, upto[begin : end - 1]] - done).repeat(np.diff(upto[begin:end], prepend=done))
            y += np.where(y >= inner[x], outer[x] - inner[x], 0)
            left = np.minimum(size[x] - at[x], size[y] - at[y])
            good = (size[x] <= size[y]) & ((100 + percent) * left >= percent * (size[x] + size[y]))
            pairs.append(np.unique(np.sort(np.stack([node[x[good]], node[y[good]]], axis=1), axis=1), axis=0))
            begin = end
        found = np.unique(np.concatenate(pairs), axis=0)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return run


def _rare_pairs(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of different groups in large buckets that can be similar.

    Shingles have one common order, rare ones first. Two sets that overlap by
    three quarters share one within the first quarter of each, so text that many
    documents have in common brings no unlike ones together.
    """
    large = apart.groupBy("bucket").count().where(F.col("count") > SMALL_BUCKET)
    nodes = apart.join(large, "bucket", "left_semi").select("node", "component").distinct()
    left = stored(sets.join(nodes, "node"), "large-buckets")
    found = left.select("hashes").mapInArrow(_place_counts, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << PLACES_BITS, np.int64)
    counts[found.column("place").to_numpy()] = found.column("n").to_numpy()
    rare = left.select("node", "component", "hashes").mapInArrow(
        _rarest(counts, percent), "node long, component long, size long, at long, shingle long"
    )
    groups = SHINGLE_GROUPS + int(counts.sum()) // GROUP_ROWS
    return rare.groupBy(F.pmod("shingle", F.lit(groups))).applyInArrow(_meeting(percent), "a long, b long").distinct()


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's near-duplicate group and whether it is the one to keep."""
    return similar_documents(read(spark, root, "documents"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Rows that repeat an id are told apart by their text; equal ones count once.
    """
    groups = stored(similar_documents(documents), "near-duplicates")
    removed = groups.where("NOT kept").select("doc_id").distinct()
    kept = documents.join(removed, "doc_id", "left_anti").select(documents.columns)
    repeated = stored(groups.where("kept AND doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(documents.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(documents.columns).union(once)
