"""Byte-pair encoding as a stream, and decoding back to text.

A token sequence is an encoding exactly when each pair of neighbours is: the
merges of the two tokens' bytes must leave the boundary between them alone. So
the last token of every prefix of a text follows from those before it, byte by
byte. Later bytes can only change the tokens near the end: how near, the
lookahead, follows from the merge list. Tokens farther back are emitted, and
nothing but the part within the lookahead is kept, however long the text.
"""

from __future__ import annotations

import codecs
import json
import os
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import pieces, read

#: How byte-level vocabularies cut text before merging: contractions, words, numbers, signs and white space.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space before anything but white space always begins a new token, so a long text can be cut there.
WORD_START = regex.compile(r" (?=\S)")
#: Encodings of recent words that a task remembers before it starts over.
REMEMBERED = 100_000
SLICE = 1 << 16


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a vocabulary file: printable ones for themselves, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Merges:
    """A merge list prepared for streaming: token bytes, the lookahead and the test for neighbours."""

    def __init__(self, tokenizer: dict):
        model, letters = tokenizer["model"], byte_letters()
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.bytes = {i: bytes(letters[c] for c in t) for t, i in model["vocab"].items() if t not in self.special}
        self.bytes |= {i: t.encode() for t, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b = model["vocab"][left], model["vocab"][right]
            self.rank[a, b] = rank
            self.parts[model["vocab"][left + right]] = (a, b, rank)
        self.lookahead = self._lookahead()
        self.tokens = {self.bytes[t]: t for t in model["vocab"].values() if t not in self.parts}
        for t, (a, b, rank) in self.parts.items():  # in order of rank; a token that its own bytes don't yield never occurs
            if self.bytes[a] in self.tokens and self.bytes[b] in self.tokens and self.boundary_breaks(a, b) == rank:
                self.tokens[self.bytes[t]] = t
        self.longest_from: dict[bytes, int] = {}  # by the first four bytes
        for t in self.tokens:
            if len(t) >= 4:
                self.longest_from[t[:4]] = max(self.longest_from.get(t[:4], 0), len(t))
        self.neighbours: dict[int, bool] = {}

    def _lookahead(self) -> int:
        """How many bytes at the end of a text can still change their tokens when more follow.

        New bytes act leftward only through a chain of merges of rising rank: each
        takes the token left of the changed part, and the right side of the next
        merge begins with that token. The longest such chain bounds the reach.
        """
        reach: dict[int, int] = {}
        for (a, b), _ in sorted(self.rank.items(), key=lambda x: x[1]):
            before, first = reach.get(b, 0), b
            while first in self.parts:
                first = self.parts[first][0]
                before = max(before, reach.get(first, 0))
            reach[a] = max(reach.get(a, 0), before + len(self.bytes[a]))
        return max(reach.values(), default=0)

    def boundary_breaks(self, a: int, b: int) -> int | None:
        """The rank of the merge that joins the bytes of two neighbours across their boundary, if any does."""
        end = found = len(self.rank)
        x, x_until = a, end
        while True:  # the tokens that end token a while it is built, each until a merge consumes it
            y, y_until = b, end
            while True:  # likewise those that begin token b
                rank = self.rank.get((x, y), end)
                if rank < found and rank < x_until and rank <= y_until:
                    found = rank
                if y not in self.parts:
                    break
                y, _, y_until = self.parts[y]
            if x not in self.parts:
                break
            _, x, x_until = self.parts[x]
        return found if found < end else None

    def stay(self, key: int) -> bool:
        """Whether two tokens, packed into ``key``, can stand side by side; recent answers are remembered."""
        if len(self.neighbours) > 2 * REMEMBERED:
            self.neighbours.clear()
        self.neighbours[key] = found = self.boundary_breaks(key >> 32, key & 0xFFFFFFFF) is None
        return found

    def _tokens(self, data: bytes, before: int | None) -> list[int]:
        """The encoding of the bytes that follow token ``before``.

        Tries the longest token first and steps back where no token fits. Each
        prefix has one encoding, so an end that led nowhere is not tried again.
        """
        token_of, longest_from, neighbours = self.tokens.get, self.longest_from.get, self.neighbours.get
        whole = token_of(data)
        if whole is not None and before is None:
            return [whole]
        out: list[int] = []
        dead: set[int] = set()
        at, end, last = 0, longest_from(data[:4], 3), before
        length = len(data)
        while at < length:
            if end > length:
                end = length
            while end > at:
                token = token_of(data[at:end])
                if token is not None and end not in dead:
                    if last is None:
                        break
                    key = last << 32 | token
                    fits = neighbours(key)
                    if fits or fits is None and self.stay(key):
                        break
                end -= 1
            if end > at:
                out.append(token)
                at, last = end, token
                end += longest_from(data[at : at + 4], 3)
            else:
                dead.add(at)
                end = at - 1
                at -= len(self.bytes[out.pop()])
                last = out[-1] if out else before
        return out

    def encode(self, parts: Iterable[bytes]) -> Iterator[int]:
        """Tokens of the bytes that ``parts`` hold one after another, each emitted once nothing can change it."""
        data, last = b"", None
        for part in parts:
            data += part
            if len(data) > 2 * self.lookahead:
                stable, upto = [], 0
                for token in self._tokens(data, last):
                    if upto + len(self.bytes[token]) > len(data) - self.lookahead:
                        break
                    upto += len(self.bytes[token])
                    stable.append(token)
                yield from stable
                data, last = data[upto:], stable[-1] if stable else last
        yield from self._tokens(data, last)


def load_merges(path: str) -> Merges:
    """The merge list of a tokenizer file.

    Each task reads it anew and drops it at its end: workers live on, and what
    they keep would be missing in later stages.
    """
    with open(path, encoding="utf-8") as f:
        return Merges(json.load(f))


class Recent(dict):
    """Results of ``work`` by argument: of the last ``REMEMBERED`` arguments, and as many from before them."""

    def __init__(self, work: Callable[[str], bytes]):
        super().__init__()
        self.work, self.older = work, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.work(key)
            if len(key) > 64:
                return found
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


def encoder(merges: Merges) -> Callable[[str], bytes]:
    """A function from a text to its tokens, packed as 32-bit numbers.

    The strings of special tokens stand for those tokens.
    """
    special = regex.compile("|".join(regex.escape(s) for s in sorted(merges.special, key=len, reverse=True)) or "(?!)")
    words = Recent(lambda word: array("i", merges.encode(word[i : i + SLICE].encode() for i in range(0, len(word), SLICE))).tobytes())

    def plain(text: str) -> Iterator[bytes]:
        at = 0
        while at < len(text):
            cut = WORD_START.search(text, at + SLICE)
            upto = cut.start() if cut else len(text)
            yield from map(words.__getitem__, SPLIT.findall(text, at, upto))
            at = upto

    def encode(text: str) -> bytes:
        out, at = [], 0
        for found in special.finditer(text):
            out += plain(text[at : found.start()])
            out.append(array("i", [merges.special[found.group()]]).tobytes())
            at = found.end()
        return b"".join([*out, *plain(text[at:] if at else text)])

    return encode


def decode(tokens: np.ndarray, pieces_of: list[bytes]) -> Iterator[str]:
    """The text of a token sequence in parts.

    The decoder keeps the bytes of an unfinished character between parts, and
    puts the replacement character where bytes are no UTF-8.
    """
    state = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(tokens), SLICE):
        yield state.decode(b"".join(map(pieces_of.__getitem__, tokens[at : at + SLICE].tolist())))
    yield state.decode(b"", final=True)


def _encoded(batches: Iterable[pa.RecordBatch], merges: Merges) -> Iterator[pa.RecordBatch]:
    encode = encoder(merges)
    for batch in pieces(batches, "text"):
        packed = [encode(text or "") for text in batch.column("text").to_pylist()]
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
        yield pa.record_batch([*batch.columns, tokens], names=[*batch.schema.names, "tokens"])


def _decoded(batches: Iterable[pa.RecordBatch], merges: Merges) -> Iterator[pa.RecordBatch]:
    pieces_of = [merges.bytes[i] for i in range(len(merges.bytes))]
    for batch in batches:
        tokens = batch.column("tokens")
        flat, ends = tokens.values.to_numpy(), tokens.offsets.to_numpy()
        texts = ["".join(decode(flat[a:b], pieces_of)) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])


def _with_merges(path: str, *steps: Callable) -> Callable:
    """The steps one after another in one worker, over one merge list."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = load_merges(path)
        for step in steps:
            batches = step(batches, merges)
        yield from batches

    return run


ENCODED = "doc_id long, text string, tokens array<int>"


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``text`` and ``tokens`` (array of token ids) of each row.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored. A null or empty text has no tokens. The file is read by every
    task and must be a byte-level BPE tokenizer in JSON form.
    """
    return _texts(documents).mapInArrow(_with_merges(tokenizer_file, _encoded), ENCODED)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Rows with a column ``tokens``, and ``decoded``, the text that these stand for, special tokens included."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(_with_merges(tokenizer_file, _decoded), f"{fields}, decoded string")


def encode_and_decode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``text``, ``tokens`` and ``decoded`` of each row."""
    return _texts(documents).mapInArrow(_with_merges(tokenizer_file, _encoded, _decoded), f"{ENCODED}, decoded string")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, and digests of its tokens and of the text decoded from them."""
    return encode_and_decode(read(spark, root, "documents"), default_tokenizer()).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
