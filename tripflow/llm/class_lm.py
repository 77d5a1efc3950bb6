"""Documents scored by a class-based bigram model.

Words are put into classes by exchange: each moves to the class that makes the
training text likeliest, until few gain by moving. A text's probability is then
the product of its steps from class to class and of each word within its class.

The exchange starts on a small table, in which frequent words stand for
themselves and all others for how they end. That gives the first classes. Then
every training word takes part by itself: it is one row with the counts of
classes before and after it. Tasks get the table of class steps, move their
words and return the table that results, so no list of words leaves them. Word
counts and classes meet the documents in blocks by joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import pieces, read
from tripflow.llm.hashing import LOWER, SPACED, U64, hash_spans, text_bytes, words
from tripflow.sources.storage import stored

CLASSES = 48
#: A word's neighbours: classes before it, then classes after it.
CONTEXTS = 2 * CLASSES
#: Rounds in which all words may move end when fewer than this share of steps changes, or after so many.
FEW_MOVES, ROUNDS = 0.01, 12
#: Words with a place of their own in the first table, and places for the endings of all others.
OWN_WORDS, ENDINGS = 768, 256
ENDING_BYTES = 3
UNITS = OWN_WORDS + ENDINGS
#: The token after the last word of each text.
END = 0
#: Each piece of text names this many of its words when the most frequent ones are chosen.
NAMED_WORDS = 4096
#: About as many training tokens fall on each block of documents that one task scores.
BLOCK_TOKENS = 2_000_000


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, word (as a number) and ending of each token in order; every text closes with an end token."""
    found = words(column, SPACED)
    data = LOWER[text_bytes(column)[0]]
    ending = hash_spans(data, np.maximum(found.start, found.end - ENDING_BYTES), found.end) % U64(ENDINGS)
    at = found.bounds()[1:]
    row = np.insert(found.row, at, np.arange(len(column)))
    return row, np.insert(found.hash.view(np.int64), at, END), np.insert(ending.astype(np.int16), at, 0)


def held_out(doc_id: Column) -> Column:
    """A seventh of the ids, from whose texts the model learns nothing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


class Units(NamedTuple):
    """Which unit of the clustering each token belongs to."""

    words: np.ndarray  # ascending

    def of(self, word: np.ndarray, ending: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return OWN_WORDS + ending.astype(np.int64)
        place = self.words.searchsorted(word).clip(max=len(self.words) - 1)
        return np.where(self.words[place] == word, place, OWN_WORDS + ending.astype(np.int64))


def _unit_pairs(units: Units) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(UNITS * UNITS, np.int64)
        for batch in pieces(batches, "text"):
            _, word, ending = tokens(batch.column("text"))
            if len(word):
                unit = units.of(word, ending)
                before = np.concatenate([units.of(np.array([END]), np.array([0])), unit[:-1]])  # each text follows an end token
                total += np.bincount(before * UNITS + unit, minlength=UNITS * UNITS)
        pair = np.flatnonzero(total)
        yield pa.record_batch([pa.array(pair.astype(np.int32)), pa.array(total[pair])], names=["pair", "n"])

    return run


def _neighbours(kind: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What stands before and after each token; texts are closed circles, as an end token also stands before the first word."""
    first = np.flatnonzero(np.diff(row, prepend=-1))
    last = np.append(first[1:], len(row)) - 1
    before, after = np.roll(kind, 1), np.roll(kind, -1)
    before[first], after[last] = kind[last], kind[first]
    return before, after


def _frequent_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        word, n = np.unique(tokens(batch.column("text"))[1], return_counts=True)
        most = np.argsort(-n, kind="stable")[:NAMED_WORDS]
        yield pa.record_batch([pa.array(word[most]), pa.array(n[most])], names=["word", "n"])


def _context_lists(place: np.ndarray, context: np.ndarray, n: np.ndarray, size: int) -> pa.ListArray:
    """For each of ``size`` words the contexts it has, each packed with its count into one number."""
    key, back = np.unique(place * CONTEXTS + context, return_inverse=True)
    total = np.bincount(back, n, len(key)).astype(np.int64)
    ends = key.searchsorted(np.arange(size + 1) * CONTEXTS).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(total * CONTEXTS + key % CONTEXTS))


def _unpacked(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, context and count of every entry."""
    packed = lists.flatten().to_numpy()
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()), packed % CONTEXTS, packed // CONTEXTS


_WORD = ["word", "ending", "n", "contexts"]


def _one_row_per_word(rows: pa.Table) -> pa.RecordBatch:
    """Rows of equal words added up."""
    rows = rows.combine_chunks()
    word, first, place = np.unique(rows.column("word").to_numpy(), return_index=True, return_inverse=True)
    n = np.bincount(place, rows.column("n").to_numpy(), len(word)).astype(np.int64)
    lists = rows.column("contexts")
    row, context, count = _unpacked(lists.chunk(0) if lists.num_chunks else pa.array([], lists.type))
    return pa.record_batch([pa.array(word), rows.column("ending").to_numpy()[first], pa.array(n), _context_lists(place[row], context, count, len(word))], names=_WORD)


def _block_words(units: Units, seeds: np.ndarray) -> Callable:
    """The distinct words of a block with their training counts and neighbours."""

    def run(key: tuple, group: pa.Table) -> pa.Table:
        parts = []
        for batch in pieces(group.to_batches(), "text"):
            row, word, ending = tokens(batch.column("text"))
            learnt = ~batch.column("held_out").to_numpy(zero_copy_only=False)[row]
            before, after = _neighbours(seeds[units.of(word, ending)], row)
            distinct, first, place = np.unique(word, return_index=True, return_inverse=True)
            n = np.bincount(place, learnt, len(distinct)).astype(np.int64)
            place, context = np.tile(place[learnt], 2), np.concatenate([before[learnt], after[learnt] + CLASSES])
            lists = _context_lists(place, context, np.ones(len(place)), len(distinct))
            parts.append(pa.record_batch([pa.array(distinct), pa.array(ending[first]), pa.array(n), lists], names=_WORD))
        found = _one_row_per_word(pa.Table.from_batches(parts))
        return pa.Table.from_batches([found]).add_column(0, "block", pa.array(np.full(len(found), key[0].as_py(), np.int32)))

    return run


def _add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per word from rows sorted by word; the last word of a batch waits for the next one."""
    rest = None
    for batch in batches:
        if len(batch):
            rows = pa.Table.from_batches([batch] if rest is None else [rest, batch])
            found = _one_row_per_word(rows)
            yield found.slice(0, len(found) - 1)
            rest = found.slice(len(found) - 1)
    if rest is not None:
        yield rest


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, rounds: int = 12) -> np.ndarray:
    """The class of each unit, from counts of which unit follows which."""
    log = lambda x: x * np.log(np.maximum(x, 1))
    units = len(pairs)
    order = np.argsort(-pairs.sum(axis=0), kind="stable")
    of = np.empty(units, np.int64)
    of[order] = np.arange(units) % classes
    member = np.eye(classes)[of]
    joint = member.T @ pairs @ member
    for _ in range(rounds):
        moved = 0
        for u in order:
            if not pairs[u].any() and not pairs[:, u].any():
                continue
            own = pairs[u, u]
            after, before = pairs[u] @ member, pairs[:, u] @ member
            after[of[u]] -= own
            before[of[u]] -= own
            old = of[u]
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= own
            diagonal = joint.diagonal()
            gain = (log(joint + after) - log(joint)).sum(axis=1) + (log(joint + before[:, None]) - log(joint)).sum(axis=0)
            gain += log(diagonal + after + before + own) + log(diagonal) - log(diagonal + after) - log(diagonal + before)
            left, right = joint.sum(axis=1), joint.sum(axis=0)
            gain -= log(left + after.sum() + own) - log(left) + log(right + before.sum() + own) - log(right)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-9 else old
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += own
            if new != old:
                member[u, old], member[u, new], of[u] = 0, 1, new
                moved += 1
        if not moved:
            break
    return of


def best_classes(contexts: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The likeliest class of each word, given its counts of contexts and how often each context meets each class."""
    size = steps[:CLASSES].sum(axis=0)
    return (contexts @ np.log((steps + 1) / (size + CLASSES))).argmax(axis=1)


def _contexts(batch: pa.RecordBatch) -> np.ndarray:
    row, context, n = _unpacked(batch.column("contexts"))
    return np.bincount(row * CONTEXTS + context, n, len(batch) * CONTEXTS).reshape(len(batch), CONTEXTS)


def _moved(steps: np.ndarray) -> Callable:
    """How often contexts and classes meet once every word has moved to its best class."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CONTEXTS, CLASSES))
        for batch in batches:
            contexts = _contexts(batch)
            kind, words = best_classes(contexts, steps), batch.column("words").to_numpy()
            row, context, n = _unpacked(batch.column("contexts"))
            total += np.bincount(context * CLASSES + kind[row], n * words[row], total.size).reshape(total.shape)
        step = np.flatnonzero(total)
        yield pa.record_batch([pa.array(step.astype(np.int32)), pa.array(total.ravel()[step].astype(np.int64))], names=["step", "n"])

    return run


def _table(counts: DataFrame, rows: int, columns: int) -> np.ndarray:
    """Counts by cell number, added up over all tasks, as a table."""
    found = counts.groupBy(counts.columns[0]).agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(rows * columns)
    table[found.column(0).to_numpy()] = found.column("n").to_numpy()
    return table.reshape(rows, columns)


def exchange_all_words(words: DataFrame, steps: np.ndarray) -> np.ndarray:
    """The table of class steps when hardly any word gains by moving; ``steps`` is the first one.

    Words with the same neighbours move alike. Most words are rare, so they share few such lists.
    """
    alike = stored(words.groupBy("contexts").agg(F.count("*").alias("words")), "neighbours")
    for _ in range(ROUNDS):
        old, steps = steps, _table(alike.mapInArrow(_moved(steps), "step int, n long"), CONTEXTS, CLASSES)
        if np.abs(steps - old).sum() <= FEW_MOVES * steps.sum():
            break
    return steps


def _with_class(steps: np.ndarray, seeds: np.ndarray) -> Callable:
    """Each word's class; words without training text go by their ending."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n").to_numpy()
            ending = seeds[OWN_WORDS + batch.column("ending").to_numpy().astype(np.int64)]
            kind = np.where(n > 0, best_classes(_contexts(batch), steps), ending)
            yield pa.record_batch([batch.column("word"), batch.column("n"), pa.array(kind.astype(np.int8))], names=["word", "n", "class"])

    return run


_SCORED = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "inside", "classes"]


def _within_classes(mass: np.ndarray, base_mass: float) -> Callable:
    """Each text's score by single words and by words within their classes, and its tokens' classes."""

    def run(documents: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("word")
        known, n, kinds = (found.column(c).to_numpy() for c in ("word", "n", "class"))
        out = []
        for batch in pieces(documents.to_batches(), "text"):
            row, word, _ = tokens(batch.column("text"))
            place, size = known.searchsorted(word), len(batch)
            count, kind = n[place], kinds[place]
            seen = np.log10(count + 1.0)
            ends = pa.py_buffer(row.searchsorted(np.arange(size + 1)).astype(np.int32))
            values = [
                pa.array(np.bincount(row, minlength=size)),
                pa.array(np.bincount(row, count > 0, size).astype(np.int64)),
                pa.array(np.bincount(row, seen - base_mass, size)),
                pa.array(np.bincount(row, seen - mass[kind], size)),
                pa.Array.from_buffers(pa.binary(), size, [None, ends, pa.py_buffer(kind.tobytes())]),
            ]
            out.append(pa.record_batch([batch.column("doc_id"), batch.column("held_out"), *values], names=_SCORED))
        return pa.Table.from_batches(out)

    return run


def _class_steps(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The text and the step, from the class before to its own, of every token."""
    kind = np.frombuffer(b"".join(batch.column("classes").to_pylist()), np.int8).astype(np.int64)
    row = np.repeat(np.arange(len(batch)), batch.column("n_tokens").to_numpy())
    return row, _neighbours(kind, row)[0] * CLASSES + kind


def _count_steps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES * CLASSES, np.int64)
    for batch in pieces(batches, "classes"):
        total += np.bincount(_class_steps(batch)[1], minlength=len(total))
    yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["step", "n"])


def _add_steps(steps: np.ndarray) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "classes"):
            row, step = _class_steps(batch)
            score = batch.column("inside").to_numpy() + np.bincount(row, steps.ravel()[step], len(batch))
            yield pa.record_batch([*batch.columns[:5], pa.array(score)], names=[*_SCORED[:5], "score"])

    return run


def step_scores(joint: np.ndarray) -> np.ndarray:
    """Log10 probability of each class after each; rare steps lean on the class's overall share."""
    share = (joint.sum(axis=0) + 1) / (joint.sum() + CLASSES)
    return np.log10((joint + 10 * share) / (joint.sum(axis=1, keepdims=True) + 10))


def score_documents(documents: DataFrame) -> DataFrame:
    """Log10 probabilities of each text by the class model and by single words.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored. Words are divided by white space, A-Z lower-cased. A null or empty
    text is an end token alone. Rows without an id are learnt from. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` and ``score``.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("held_out", held_out(F.col("doc_id")))
    learnt = texts.where("NOT held_out").select("text")
    named = learnt.mapInArrow(_frequent_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    own = named.orderBy(F.desc("n"), "word").limit(OWN_WORDS).select("word").toArrow()
    units = Units(np.sort(own.column("word").to_numpy()))
    pairs = _table(learnt.mapInArrow(_unit_pairs(units), "pair int, n long"), UNITS, UNITS)
    seeds = exchange_classes(pairs)
    member = np.eye(CLASSES)[seeds]
    joint = member.T @ pairs @ member

    size = texts.agg(F.sum(F.octet_length("text") / 6 + 1)).first()[0] or 0
    blocks = int(size // BLOCK_TOKENS) + 1
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    word = "word long, ending short, n long, contexts array<long>"
    by_block = stored(dealt.groupBy("block").applyInArrow(_block_words(units, seeds), f"block int, {word}"), "block-words")
    sorted_words = by_block.drop("block").repartition("word").sortWithinPartitions("word")
    words = stored(sorted_words.mapInArrow(_add_up, word), "words")
    steps = exchange_all_words(words.where("n > 0"), np.concatenate([joint, joint.T]))
    classes = stored(words.mapInArrow(_with_class(steps, seeds), "word long, n long, class byte"), "word-classes")

    totals = classes.where("n > 0").groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    mass = np.zeros(CLASSES)
    for t in totals:
        mass[t["class"]] = t.n + t.v
    train_tokens, vocabulary = sum(t.n for t in totals), sum(t.v for t in totals)
    inside = _within_classes(np.log10(mass + 1), float(np.log10(train_tokens + vocabulary + 1)))

    wanted = by_block.select("block", "word").join(classes, "word")
    columns = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double"
    scored = dealt.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(inside, f"{columns}, inside double, classes binary")
    scored = stored(scored, "texts-as-classes")
    transitions = _table(scored.where("NOT held_out").select("n_tokens", "classes").mapInArrow(_count_steps, "step int, n long"), CLASSES, CLASSES)
    scored = scored.mapInArrow(_add_steps(step_scores(transitions)), f"{columns}, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under the class model and under single words."""
    return score_documents(read(spark, root, "documents"))
