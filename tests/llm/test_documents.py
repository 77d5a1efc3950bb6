"""Text operators against plain versions, on small texts that the tests make up.

The insults, addresses and card numbers here are invented for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tripflow.llm import bpe, class_lm, decontamination, minhash_dedup, pii, substring_dedup, toxicity
from tripflow.sources.storage import stored

WORDS = [f"{a}{b}" for a in ("ba", "ko", "ti", "ré", "zu", "mal") for b in ("no", "ra", "si", "ße", "tun", "x")]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, text_id string, node string, spans string"


def prose(seed: int, n: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def frame(spark, texts):
    """Documents whose other columns are null or have names that operators use inside."""
    return spark.createDataFrame([(i, t, None, None, None, "x", "y", "z") for i, t in texts], COLUMNS).repartition(3)


LONG = prose(1, 30_000)
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, prose(5)), (6, prose(5)), (7, prose(5).replace("bano", "BANO")), (8, LONG), (9, LONG + " end")]


def test_near_duplicates_on_odd_rows(spark):
    rows = [*ODD, (5, prose(5)), (None, prose(5)), (10, "one"), (11, prose(11)), (12, prose(11) + " " + prose(12, 60))]
    got = minhash_dedup.similar_documents(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    group = {r.doc_id: r.component_id for r in got}
    assert {k: v for k, v in group.items() if k} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 5, 8: 8, 9: 8, 10: 4, 11: 11, 12: 12}
    assert sorted(r.doc_id or 0 for r in got if r.kept) == [0, 1, 2, 3, 4, 5, 5, 8, 11, 12]
    kept = minhash_dedup.drop_near_duplicates(frame(spark, rows))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 8, 11, 12]


def test_near_duplicates_find_edited_copies_of_one_text(spark):
    """Copies that are too far from each other meet through the text they come from."""
    base = prose(3, 400).split()
    texts = [(100, " ".join(base))]
    for i in range(40):
        words = list(base)
        for at in random.Random(i).sample(range(400), 10):
            words[at] = f"edit{i}"
        texts.append((i, " ".join(words)))
    got = minhash_dedup.similar_documents(frame(spark, texts)).collect()
    assert {r.component_id for r in got} == {0}


def test_near_duplicates_among_texts_of_one_template(spark):
    """Unlike texts fill every large bucket, and yet each edited copy finds its original."""
    template = prose(4, 254)
    texts = []
    for i in range(300):
        own = [f"own{i}x{k}" for k in range(46)]
        texts.append((i, f"{template} {' '.join(own)}"))
        if i % 3 == 0:
            texts.append((300 + i, f"{template} {' '.join(own[:6])} {' '.join(f'new{i}x{k}' for k in range(40))}"))
    got = {r.doc_id: r.component_id for r in minhash_dedup.similar_documents(frame(spark, texts)).collect()}
    assert got == {i: i % 300 for i, _ in texts}


def test_passages_of_a_benchmark(spark):
    items = [(1, prose(50, 30)), (2, "kora tisi bano"), (3, None), (4, " "), (5, prose(51, 10)), (5, prose(51, 10))]
    shared = " ".join(prose(50, 30).split()[7:20])
    texts = [*ODD, (20, "start " + re.sub("[a-z]+", lambda m: m[0].upper(), shared) + " stop"), (21, " ".join(prose(50, 30).split()[:9])), (22, f"a-kora/tisi,BANO b {prose(51, 10)}")]
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("print", F.lit(1))
    got = {r.doc_id: (r.n_hit, r["items"]) for r in decontamination.benchmark_hits(frame(spark, texts), benchmark).collect()}
    assert got[21] == (0, []) and got[22] == (13, ["2", "5"]) and got[1] == (0, [])
    assert got[20][1] == ["1"] and got[20][0] >= 11
    assert decontamination.benchmark_hits(frame(spark, texts), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_repeated_passages_against_a_plain_version(spark):
    shared = prose(60, 20)
    texts = [*ODD, (30, f"{prose(61)}{shared}{prose(62)}"), (31, f"{shared}{shared}é"), (32, "x" * 49), (33, "x" * 49), (34, "y" * 200), (35, "y" * 51)]
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(frame(spark, texts)).collect()}
    seen: set[bytes] = set()
    for doc_id, text in sorted(texts):
        data = (text or "").encode()
        passages = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for i, p in enumerate(passages):
            if p in seen:
                gone[i : i + 50] = True
        seen.update(passages)
        runs = int(np.diff(np.concatenate([[0], gone, [0]])).clip(min=0).sum())
        r = got[doc_id]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), gone.sum(), runs)
        assert bytes(r.kept) == bytes(np.frombuffer(data, np.uint8)[~gone])


def test_long_repeats_travel_in_few_rows():
    text = prose(63, 3000)
    (found,) = substring_dedup._first_buckets([pa.record_batch([pa.array([1]), pa.array([text])], names=["doc_id", "text"])])
    lists = [pa.array([found.column("bucket").to_pylist()]), pa.array([[]], pa.list_(pa.int64()))]
    rows = pa.record_batch([pa.array([1]), pa.array([text]), *lists], names=["doc_id", "text", "shared", "common"])
    assert 0 < sum(b.num_rows for b in substring_dedup._open_stretches([rows])) < len(text.encode()) / 8


def test_common_strings_lose_no_repeat(spark, monkeypatch):
    texts = frame(spark, [*ODD, *[(40 + i, f"{prose(64 + i, 30)} {prose(60, 20)} {prose(80 + i, 30)}") for i in range(6)]])
    want = sorted(tuple(r) for r in substring_dedup.remove_repeats(texts).collect())
    monkeypatch.setattr(substring_dedup, "COMMON", 2)
    assert sorted(tuple(r) for r in substring_dedup.remove_repeats(texts).collect()) == want


def test_toxicity_learns_pairs_of_terms():
    """Two terms are toxic only together, which no sum of single weights can tell."""
    rng = np.random.default_rng(0)
    has = rng.random((3000, 6)) < 0.5
    rows, numbers = np.nonzero(has)
    labels = (has[:, 0] & has[:, 1]).astype(int)
    model = toxicity.fit_machine(rows, numbers * 7, labels)
    column = model.terms.searchsorted(numbers * 7).clip(max=len(model.terms) - 1)
    use = model.terms[column] == numbers * 7
    score = model.score(rows[use], column[use], len(labels))
    assert ((score >= 0.5) == labels).mean() > 0.99


def test_toxic_documents_go(spark):
    texts = [(i, prose(i, 60) + (" you vile grubtoad" if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, 0, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in toxicity.drop_toxic(frame(spark, [*texts, (None, "fine"), (500, None)]), labels).collect()}
    assert kept == {i for i in range(400) if i % 4} | {None, 500}
    assert toxicity.drop_toxic(frame(spark, texts), labels.limit(0)).count() == 400


def test_personal_data(spark):
    text = "é Mail a.b@c.example.org, call +1 (555) 010-9999 or 10.0.0.256 and 10.0.0.25; card 4111 1111 1111 1111."
    out = pii.redact(frame(spark, [*ODD, (40, text), (41, "7" * 20_000), (42, "a" * 50_000 + "@")]))
    got = {r.doc_id: r.text for r in out.collect()}
    assert got[40] == "é Mail [EMAIL], call [PHONE] or 10.0.0.256 and [IP]; card [CARD]."
    assert {k: v for k, v in got.items() if k < 10} == dict(ODD)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_tokenizers_library(spark, tokenizer):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(tokenizer)
    texts = [*ODD, (50, "a" * 5000), (51, " \n\n  x  <|endoftext|>'ll 12½  日本 🙂"), (52, "ab" * 3000 + " " * 999), (53, "\u0000́é")]
    for r in bpe.encode_and_decode(frame(spark, texts), tokenizer).collect():
        text = dict(texts)[r.doc_id] or ""
        assert r.tokens == library.encode(text, add_special_tokens=False).ids
        assert r.decoded == text


def test_tokens_do_not_depend_on_how_bytes_arrive(tokenizer):
    merges = bpe.load_merges(tokenizer)
    rng = random.Random(4)
    data = "".join(rng.choice("thena ") for _ in range(6000)).encode()
    whole = list(merges.encode([data]))
    assert list(merges.encode(data[i : i + 7] for i in range(0, len(data), 7))) == whole
    assert b"".join(merges.bytes[t] for t in whole) == data


def test_class_model_beats_single_words_on_unseen_texts(spark):
    """Texts of two vocabularies: the class of a word tells what follows it."""
    texts = [(i, " ".join(random.Random(i).choices(WORDS[i % 2 :: 2], k=80))) for i in range(300)]
    got = class_lm.score_documents(frame(spark, [*texts, (900, None), (901, "unseen words")])).collect()
    unseen = [r for r in got if r.held_out and r.doc_id < 300]
    assert len(got) == 302 and sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.2 * len(unseen) * 80
    tokens = {r.doc_id: r.n_tokens for r in got}
    assert tokens[900] == 1 and tokens[901] == 3


def test_probabilities_of_single_words(spark):
    rows = [(i, t) for i, t in enumerate(["A b", "b", "c", "b b", None, "d"])]
    got = class_lm.score_documents(frame(spark, rows)).collect()
    known = [w for r in got if not r.held_out for w in [*re.findall(r"\S+", (dict(rows)[r.doc_id] or "").lower()), ""]]
    for r in got:
        words = [*re.findall(r"\S+", (dict(rows)[r.doc_id] or "").lower()), ""]
        want = sum(np.log10((known.count(w) + 1) / (len(known) + len(set(known)) + 1)) for w in words)
        assert r.base_score == pytest.approx(want) and r.train_tokens == len(known)


def test_class_scores_equal_a_plain_count(spark, monkeypatch):
    """Scores counted step by step from the classes that the words were given."""
    tables = {}
    monkeypatch.setattr(class_lm, "stored", lambda df, label: tables.setdefault(label, stored(df, label)))
    texts = [(i, " ".join(random.Random(i).choices(WORDS[i % 2 :: 2], k=30))) for i in range(60)] + [(900, None), (901, "unseen words")]
    got = class_lm.score_documents(frame(spark, texts)).collect()
    words = {r.word: r for r in tables["word-classes"].collect()}
    tokens = {i: [words[w] for w in class_lm.tokens(pa.array([t], pa.string()))[1].tolist()] for i, t in texts}
    learnt = [tokens[r.doc_id] for r in got if not r.held_out]
    for w in words.values():
        assert w.n == sum(t.count(w) for t in learnt)
    steps = Counter((a["class"], b["class"]) for t in learnt for a, b in zip([t[-1], *t], t))
    starts, ends, total = Counter(), Counter(), sum(steps.values())
    for (a, b), n in steps.items():
        starts[a] += n
        ends[b] += n
    mass = Counter()
    for w in words.values():
        mass[w["class"]] += w.n + (w.n > 0)
    for r in got:
        want = 0
        for a, b in zip([tokens[r.doc_id][-1], *tokens[r.doc_id]], tokens[r.doc_id]):
            share = (ends[b["class"]] + 1) / (total + class_lm.CLASSES)
            want += np.log10((steps[a["class"], b["class"]] + 10 * share) / (starts[a["class"]] + 10))
            want += np.log10((b.n + 1) / (mass[b["class"]] + 1))
        assert r.score == pytest.approx(want)


def test_exchange_parts_words_by_their_neighbours(spark):
    """Words start in one class; those that follow different neighbours end in different ones."""
    c = class_lm.CONTEXTS
    rows = [(w, 0, 100, [100 * c + w % 2, 100 * c + class_lm.CLASSES + w % 2]) for w in range(40)]
    words = spark.createDataFrame(rows, "word long, ending short, n long, contexts array<long>")
    first = np.zeros((c, class_lm.CLASSES))
    first[[0, class_lm.CLASSES], 0] = 2100
    first[[1, class_lm.CLASSES + 1], 0] = 1900
    first[[0, class_lm.CLASSES], 1] = 100
    steps = class_lm.exchange_all_words(words, first)
    found = words.mapInArrow(class_lm._with_class(steps, np.zeros(class_lm.UNITS, int)), "word long, n long, class byte").collect()
    assert len({r["class"] for r in found if r.word % 2}) == 1 and len({r["class"] for r in found}) == 2


def test_rows_of_one_word_are_added_over_batches():
    """Made-up rows sorted by word, cut inside a word."""
    c = class_lm.CONTEXTS
    batch = lambda w, n, lists: pa.record_batch([pa.array(w), pa.array([0] * len(w), pa.int16()), pa.array(n), pa.array(lists, pa.list_(pa.int64()))], names=class_lm._WORD)
    got = list(class_lm._add_up([batch([1, 2], [1, 1], [[c], [c + 5]]), batch([2, 2], [0, 3], [[], [3 * c + 5, c + 7]])]))
    assert pa.Table.from_batches(got).select(["word", "n", "contexts"]).to_pylist() == [
        {"word": 1, "n": 1, "contexts": [c]},
        {"word": 2, "n": 4, "contexts": [4 * c + 5, c + 7]},
    ]


def test_pipeline_stages_keep_the_columns(spark, tmp_path):
    texts = [(i, prose(i, 60)) for i in range(30)]
    frame(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose(3, 60))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} == {i for i in range(30)} - {3} and all(r.restored for r in got)


def test_empty_table(spark, tokenizer):
    empty = frame(spark, ODD).limit(0)
    for run in (
        minhash_dedup.similar_documents,
        minhash_dedup.drop_near_duplicates,
        substring_dedup.remove_repeats,
        class_lm.score_documents,
        pii.redact,
        lambda d: bpe.encode_and_decode(d, tokenizer),
    ):
        assert run(empty).count() == 0

