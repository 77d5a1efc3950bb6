"""Periodic runs against a plain search over every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F
from tripflow.llm import periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run, by comparing all words at all distances."""
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                runs.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((s, e - s, p) for (s, e), p in runs.items())


def repeating(rng: random.Random, size: int, letters: int) -> list[int]:
    """Made-up words, often with repeats at the end or a single word out of place."""
    words = [rng.randrange(letters) for _ in range(size)]
    if words and rng.random() < 0.6:
        at = rng.randrange(size)
        period = rng.randint(1, max(1, (size - at) // 3))
        words = [words[i if i < at else at + (i - at) % period] for i in range(size)]
    if words and rng.random() < 0.3:
        words[rng.randrange(size)] = 9
    return words


def test_all_runs_of_small_texts():
    rng = random.Random(3)
    for _ in range(1500):
        words = repeating(rng, rng.randint(0, 120), rng.choice([1, 2, 3, 5]))
        found = periodic_runs.find_runs(np.array([*words, 1000]), len(words))
        assert [(s, e - s, p) for s, e, p in found.tolist()] == plain_runs(words), words


def test_transforms_of_all_fields_multiply_polynomials():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 1 << 20, (2, 3, 8))
    for prime, generator in periodic_runs.FIELDS:
        root = pow(generator, (prime - 1) // 16, prime)
        assert pow(root, 8, prime) == prime - 1
        left, right = (periodic_runs.transform(np.pad(x, ((0, 0), (0, 8))).astype(np.uint64), prime, root) for x in (a, b))
        back = periodic_runs.transform(left * right % np.uint64(prime), prime, pow(root, -1, prime)) * np.uint64(pow(16, -1, prime)) % np.uint64(prime)
        for x, y, z in zip(a, b, back):
            assert z[:15].tolist() == [int(v) % prime for v in np.convolve(x, y)]


def test_long_periods_and_many_edges():
    once = np.arange(30_000)
    assert periodic_runs.find_runs(np.append(np.tile(once, 5), 30_000), 150_000).tolist() == [[0, 150_000, 30_000]]
    combs = np.append(np.tile([0] * 20 + [1], 300), 2)
    found = periodic_runs.find_runs(combs, 6300).tolist()
    assert [0, 6300, 21] in found and len(found) == 301


def test_texts_without_their_repeats(spark):
    texts = {1: None, 2: "", 3: " \n ", 4: "one", 5: "so " * 6, 6: "so\tso\nso so so", 7: "é e " * 5 + "end", 8: "x " + "a b c d " * 2000 + "y", 9: "Ab ab " * 4}
    rows = [(i, t, "x", [1]) for i, t in texts.items()] + [(5, "so " * 6, "x", [1])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed array<int>").repartition(3)
    got = periodic_runs.collapse_runs(documents).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.collapsed, [tuple(x) for x in r.runs]) for r in got} == {
        1: ("", []), 2: ("", []), 3: ("", []), 4: ("one", []), 5: ("so", [(0, 6, 1)]), 6: ("so so so so so", []),
        7: ("é e end", [(0, 10, 2)]), 8: ("x a b c d y", [(1, 8000, 4)]), 9: ("Ab ab", [(0, 8, 2)]),
    }
    assert periodic_runs.collapse_runs(documents.limit(0)).count() == 0


def test_report_names_the_longest_run(spark):
    text = "a a a a a a b " + "c d " * 4 + "e " + "f " * 8
    documents = spark.createDataFrame([(1, text), (2, "plain words")], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in periodic_runs.run_report(documents).collect()}
    runs = hashlib.sha256(b"0,6,1\n7,8,2\n16,8,1\n").hexdigest()
    assert got[1] == (3, 7, 8, 2, 4000, runs, hashlib.sha256(b"a b c d e f").hexdigest())
    assert got[2] == (0, None, None, None, None, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"plain words").hexdigest())
    assert documents.transform(lambda d: periodic_runs.run_report(d.where(F.lit(False)))).count() == 0
