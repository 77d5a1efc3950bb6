"""Runs of words that repeat with a fixed period, such as looped output or pasted rows.

A run with period ``p`` holds whole blocks of every size up to ``p``, and each of
these occurs again ``p`` words later. So for block sizes 1, 2, 4, ... each block
is compared with the words that follow it, at all distances from one to two
block sizes at once: the sum of squared differences is a convolution, computed
exactly with number-theoretic transforms. It is zero where the block recurs.
Such distances are the seeds, and the words around them tell how far a run goes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.common import pieces

#: Primes p with a generator of their residues; p - 1 is divisible by 2^25 at least, the longest transform.
FIELDS = [(2013265921, 31), (1811939329, 13), (469762049, 3), (2113929217, 5)]
#: Numbers that one round of transforms or comparisons works on.
ROOM = 1 << 19
#: A run is at least this many words and this many periods long.
LEAST_WORDS, LEAST_PERIODS = 6, 4
COLLAPSED = "doc_id long, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


@lru_cache(maxsize=16)
def _powers(prime: int, root: int, size: int) -> np.ndarray:
    """The first powers of a root."""
    out = np.ones(1, np.uint64)
    while len(out) < size:
        out = np.concatenate([out, out * np.uint64(pow(root, len(out), prime)) % np.uint64(prime)])
    return out[:size]


def transform(rows: np.ndarray, prime: int, root: int) -> np.ndarray:
    """The number-theoretic transform of each row; ``root`` has the order of the row length, a power of two."""
    count, size = rows.shape
    p, powers, out = np.uint64(prime), _powers(prime, root, max(1, size // 2)), rows.reshape(count, size, 1)
    while (half := out.shape[1] // 2) > 0:
        a, b = out[:, :half], out[:, half:]
        turned = (a + p - b) % p * powers[:: size // (2 * half), None] % p
        out = np.stack([(a + b) % p, turned], axis=2).reshape(count, half, -1)
    return out.reshape(count, size)


def _differences(needles: np.ndarray, follow: np.ndarray, prime: int, generator: int) -> np.ndarray:
    """Sums of squared differences of each needle and the words from every offset on, modulo a prime."""
    count, size = needles.shape
    p, root = np.uint64(prime), pow(generator, (prime - 1) // (2 * size), prime)
    turned = np.zeros((count, 2 * size), np.uint64)
    turned[:, -np.arange(size)] = needles % p
    product = transform(turned, prime, root) * transform(follow % p, prime, root) % p
    product = transform(product, prime, pow(root, -1, prime))[:, :size]
    squares = np.zeros((count, 2 * size + 1), np.uint64)
    np.cumsum((follow % p) ** np.uint64(2) % p, axis=1, out=squares[:, 1:])
    own = ((needles % p) ** np.uint64(2) % p).sum(axis=1, keepdims=True)
    twice = np.uint64(2 * pow(2 * size, -1, prime) % prime)
    return (own + squares[:, size : 2 * size] - squares[:, :size] + p - product * twice % p) % p


def recurrences(codes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a block occurs again: its start, and each distance from ``size`` to ``2 * size - 1`` without a mismatch.

    As many primes are used as it takes for no other sum than zero to leave no remainder.
    """
    largest, fields = size * int(codes.max()) ** 2, FIELDS
    for upto in range(len(FIELDS), 0, -1):
        if np.prod([p for p, _ in FIELDS[:upto]], dtype=object) > largest:
            fields = FIELDS[:upto]
    found = []
    for at in range(0, len(starts), max(1, ROOM // size)):
        chosen = starts[at : at + max(1, ROOM // size)]
        needles = codes[chosen[:, None] + np.arange(size)]
        follow = codes[np.minimum(chosen[:, None] + np.arange(size, 3 * size), len(codes) - 1)]
        same = np.ones((len(chosen), size), bool)
        for prime, generator in fields:
            same &= _differences(needles, follow, prime, generator) == 0
        block, distance = np.nonzero(same)
        found.append((chosen[block], distance + size))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _widened(words: np.ndarray, first: np.ndarray, last: np.ndarray, period: np.ndarray, size: int) -> np.ndarray:
    """Runs (start, end, period) around chains of recurring blocks; the words next to a chain end it within a block."""
    out, step = [], np.arange(size)
    for at in range(0, len(first), max(1, ROOM // size)):
        a, b, p = (x[at : at + max(1, ROOM // size), None] for x in (first, last + size, period))
        left = np.maximum(a - 1 - step, -1)
        right = np.minimum(b + step, len(words) - 1)
        before = words[left] != words[np.maximum(a - 1 - step + p, -1)]
        after = words[right] != words[np.minimum(b + step + p, len(words) - 1)]
        ends = before.any(axis=1) & after.any(axis=1)
        run = np.stack([a[:, 0] - before.argmax(axis=1), b[:, 0] + after.argmax(axis=1) + p[:, 0], p[:, 0]], axis=1)
        out.append(run[ends])
    return np.concatenate(out)


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs in a sequence of word numbers, as rows (start, end, smallest period) in order.

    ``longest`` bounds the length of a run. A number that occurs once ends every run.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = words[order[1:]] == words[order[:-1]]
    gap = np.full(n, n)
    gap[order[:-1][again]] = np.diff(order)[again]
    repeated = np.bincount(words, minlength=1) > 1
    codes = np.append((np.cumsum(repeated) * repeated)[words], 0).astype(np.uint64)
    words = np.append(words, -1)
    runs, reach, size = np.zeros((0, 3), np.int64), np.zeros(n + 1, np.int64), 1
    while LEAST_PERIODS * size <= longest:
        # A block within a run holds only words that soon return. One deep inside a known run would only find that again.
        starts = np.flatnonzero(gap < 2 * size) * size
        starts = starts[reach[starts] < starts + 3 * size]
        start, period = recurrences(codes, starts, size) if len(starts) else (starts, starts)
        new = reach[start] < start + period + size
        start, period = start[new], period[new]
        if len(start):
            order = np.lexsort((start, period))
            start, period = start[order], period[order]
            cut = np.flatnonzero((np.diff(period) != 0) | (np.diff(start) != size)) + 1
            first, last = start[np.append(0, cut)], start[np.append(cut - 1, len(start) - 1)]
            period = period[np.append(0, cut)]
            enough = last - first + 3 * size - 2 + period >= LEAST_PERIODS * period
            if enough.any():
                found = _widened(words, first[enough], last[enough], period[enough], size)
                length = found[:, 1] - found[:, 0]
                found = found[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * found[:, 2])]
                runs = np.concatenate([runs, found])
                np.maximum.at(reach, found[:, 0], found[:, 1])
                reach = np.maximum.accumulate(reach)
        gap = np.maximum(gap[: len(gap) // 2 * 2 : 2], gap[1::2])
        size *= 2
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    own = np.ones(len(runs), bool)  # a multiple of a period spans the same words
    own[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    runs = runs[own]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        texts = [(text or "").encode().split() for text in batch.column("text").to_pylist()]
        number = {word: i for i, word in enumerate(dict.fromkeys(word for words in texts for word in words))}
        begin, flat = [], []
        for i, words in enumerate(texts):  # a number of its own after each text
            begin.append(len(flat))
            flat += map(number.__getitem__, words)
            flat.append(len(number) + i)
        runs = find_runs(np.array(flat, np.int64), max(map(len, texts)))
        covered = np.zeros(len(flat) + 1, np.int64)
        np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
        np.add.at(covered, runs[:, 1], -1)
        covered = np.cumsum(covered) > 0
        owner = np.searchsorted(begin, runs[:, 0], side="right") - 1
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
        kept = []
        for at, words in zip(begin, texts):
            gone = covered[at : at + len(words)]
            kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words).decode())
        found = [runs[:, 0] - np.array(begin)[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
        found = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], ["start", "length", "period"])
        yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds), found), pa.array(kept, pa.string())], names=["doc_id", "runs", "collapsed"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, its ``runs`` and the text without their repeats, ``collapsed``, one row for each document.

    Words are divided by ASCII white space. A run is a longest stretch of at
    least 6 words and 4 periods in which words one period apart are equal. Of
    each run the first period stays, and the words left are joined by one blank.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored. A null or empty text has no runs and an empty result. Equal rows
    give equal rows. A text is worked on as a whole, so a task's memory follows
    its longest text.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(_collapse, COLLAPSED)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of the smallest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(documents).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(F.lit(1000) * F.col("longest.length") / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
