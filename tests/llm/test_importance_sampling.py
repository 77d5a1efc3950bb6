"""Importance resampling against a plain version that counts every text by itself."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tripflow.llm import importance_sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None, most: int, buckets: int) -> list[int]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def plain(documents, target, percent: int, most: int, buckets: int) -> dict[int, tuple]:
    source = Counter(b for _, t in documents for b in features(t, most, buckets))
    wanted = Counter(b for t in target for b in features(t, most, buckets))
    s, t = source.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((source[b] + 1) * (t + buckets)))) for b in range(buckets)]
    out, long = {}, []
    for i, text in documents:
        found = features(text, most, buckets)
        drawn = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        out[i] = (len(found), weight, score)
        if len(features(text, 1, buckets)) >= 20:
            long.append((-score, i))
    ranks = {i: at + 1 for at, (_, i) in enumerate(sorted(long)[: percent * len(long) // 100])}
    return {i: (*row, ranks.get(i)) for i, row in out.items()}


@pytest.mark.parametrize("most", [1, 3])
def test_draws_what_the_plain_version_draws(spark, most):
    rng = random.Random(most)
    lines = [" ".join(rng.choices(["Alpha", "beta", "gámma", "delta9", "tau", "x"], k=rng.randint(0, 12))) for _ in range(30)]
    documents = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 9)))) for i in range(300)]
    documents += [(1000, None), (1001, ""), (1002, "\n \n"), (1003, "ß-ß/É\r\nTAU"), (1004, "beta " * 50_000), (1005, "tau\n" * 30)]
    target = [lines[0], lines[1] + "\n" + lines[2], None, ""]
    frame = spark.createDataFrame([(i, t, 1, "x", 0) for i, t in documents], "doc_id long, text string, n int, bucket string, weight int").repartition(5)
    got = importance_sampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, most=most, buckets=500)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == plain(documents, target, 30, most, 500)


def test_sample_resembles_the_target(spark):
    """Two made-up topics: nearly all drawn documents are on the target's."""
    rng = random.Random(9)
    topics = [[f"{name}{i}" for i in range(50)] for name in ("sea", "law")]
    documents = [(i, " ".join(rng.choices(topics[i % 10 == 0], k=60))) for i in range(1000)]
    target = spark.createDataFrame([(" ".join(rng.choices(topics[1], k=400)),) for _ in range(5)], "text string")
    drawn = importance_sampling.resample(spark.createDataFrame(documents, "doc_id long, text string"), target, percent=8).where("rank IS NOT NULL").collect()
    assert sorted(r["rank"] for r in drawn) == list(range(1, 81))
    assert sum(r.doc_id % 10 == 0 for r in drawn) >= 78


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(25))
    documents = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "few words")], "doc_id long, text string")
    target = documents.select("text")
    got = importance_sampling.resample(documents, target.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3] and len(got) == 4
    assert importance_sampling.resample(documents.where(F.lit(False)), target).count() == 0
