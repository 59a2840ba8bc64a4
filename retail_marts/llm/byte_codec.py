"""Encoding and decoding with a byte-level byte-pair vocabulary, in time that grows linearly with a word's length.

Bytes are mapped to the Latin-1 characters of the same number, so one automaton
over strings finds every token inside a word. Encoding takes the longest token
at each place, and goes back to the next shorter one where two neighbours could
not stand side by side after merging. Whether two tokens can is decided once from
their own merges and then remembered. Only one token can end a
correctly encoded beginning of a word, so a place that led nowhere is never
tried again and the result is exactly that of merging.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from retail_marts.llm.batches import slices

#: How the byte-level vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words and pairs of tokens that a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Longer words are encoded each time instead of remembered.
LONGEST_REMEMBERED = 64
#: Characters of a text that are split into words at once.
PART = 1 << 20


class Remembered(dict):
    """A bounded table that computes what it doesn't hold."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        found = self.compute(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = found
        return found


class ByteCodec:
    """A vocabulary given as ranks: lines of a base64 token and its id, where lower ids merge first."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.packed = {rank: rank.to_bytes(4, "little") for rank in self.tokens}
        self.sizes = {rank: len(token) for rank, token in self.tokens.items()}
        self.never = max(self.tokens) + 1
        self.halves: dict[int, tuple[int, int] | None] = {}  # the two tokens that merge into each one; None for bytes
        for rank, token in sorted(self.tokens.items()):
            splits = ((self.ranks.get(token[:k], rank), self.ranks.get(token[k:], rank)) for k in range(1, len(token)))
            halves = next((pair for pair in splits if pair[0] in self.halves and pair[1] in self.halves and self.apart(pair, rank)), None)
            if halves or len(token) == 1:
                self.halves[rank] = halves  # any other token only stands for a whole word
        self.automaton = ahocorasick.Automaton()
        for rank in self.halves:
            self.automaton.add_word(self.tokens[rank].decode("latin-1"), (self.sizes[rank] - 1, rank))
        self.automaton.make_automaton()
        self.shorter = {i: next((j for n in range(len(t) - 1, 0, -1) if (j := self.ranks.get(t[:n])) in self.halves), None) for i, t in self.tokens.items()}
        self.pattern = regex.compile(PATTERN)
        self.fits = Remembered(self.apart)
        self.words = Remembered(lambda word: b"".join(map(self.packed.__getitem__, self.encode_word(word.encode()))))

    def apart(self, pair: tuple[int, int], until: int | None = None) -> bool:
        """Whether two tokens stay side by side, as no merge below ``until`` crosses the border between them.

        Undoes their merges, the latest first, and looks at the two symbols
        that meet at the border each time. They would have been merged if that
        came before the merge that used either up; of equal merges the left
        one comes first.
        """
        left, right = pair
        left_used = right_used = self.never if until is None else until
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right], self.never)
            if joined < left_used and joined <= right_used:
                return False
            inner, outer = self.halves[left], self.halves[right]
            if inner and (left > right or not outer):
                left_used, left = left, inner[1]
            elif outer:
                right_used, right = right, outer[0]
            else:
                return True

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one word, of any length."""
        if word in self.ranks:
            return [self.ranks[word]]
        longest = [0] * len(word)
        for last, (before, token) in self.automaton.iter(word.decode("latin-1")):
            longest[last - before] = token  # matches that end later are longer
        found: list[int] = []
        size, sizes, fits, shorter = len(word), self.sizes, self.fits, self.shorter
        lost = bytearray(size + 1)  # places from which there is no way to the end
        at, token, last = 0, longest[0], None
        while at < size:
            while token is not None and (lost[at + sizes[token]] or (last is not None and not fits[last, token])):
                token = shorter[token]
            if token is None:
                lost[at] = 1
                token = found.pop()
                at -= sizes[token]
                last = found[-1] if found else None
                token = shorter[token]
            else:
                found.append(token)
                at += sizes[token]
                last, token = token, longest[at] if at < size else None
        return found

    def parts(self, text: str) -> Iterator[str]:
        """The text in parts of about PART characters, cut before single spaces, where no word goes on."""
        start = 0
        while len(text) - start > PART and (cut := regex.search(r"(?<=\S) (?=\S)", text, pos=start + PART)):
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers; special strings are ordinary text."""
        return b"".join(b"".join(map(self.words.__getitem__, self.pattern.findall(part))) for part in self.parts(text))

    def decode(self, ids: bytes) -> bytes:
        """The bytes of packed ids."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=4)
def codec(ranks_file: str) -> ByteCodec:
    """The worker process's codec for a file, kept from task to task."""
    return ByteCodec(ranks_file)


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """The ids of every row's whole text: doc_id, ids (binary, four little-endian bytes for each id).

    A null text counts as empty and has no ids. Every row gives one row,
    repeated or null doc_ids included; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = codec(ranks_file)
        for batch in slices(batches, "text"):
            ids = [tokenizer.encode(text or "") for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "ids": pa.array(ids, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """The UTF-8 bytes that packed ids stand for: doc_id, ids, decoded. Null ids count as none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = codec(ranks_file)
        for batch in slices(batches, "ids"):
            decoded = [tokenizer.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "ids": batch.column("ids"), "decoded": pa.array(decoded, pa.binary())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")
