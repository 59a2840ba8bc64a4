"""Counting tokens with a finite-state transducer compiled from a byte-pair vocabulary.

The transducer reads characters. Its states know, for the places where a token
that is still open may have begun, which token ended there and how many came
before, so each transition carries the change in the number of tokens. States
and transitions are compiled when first reached.

No token holds a space after another character, so a space sets the transducer
back to one state whatever came before. A text cut before its spaces gives
chunks whose state maps are constant; they compose by a running sum over the
counts of all chunks, taken in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from retail_marts.llm.batches import slices

LIMIT = 4096
SPACE = "▁"
#: Counted chunks that a worker remembers, and compiled states that it keeps, before it starts afresh with them.
CHUNKS, STATES = 500_000, 300_000


class CountingTransducer:
    """Token counts of a sentencepiece byte-pair model with byte fallback."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
        self.openings = {piece[:n] for piece in self.scores for n in range(len(piece))}
        self.chunks: dict[str, int] = {}
        self.forget()

    def forget(self) -> None:
        """Drop what is compiled; the start state is 0: nothing open, no token before."""
        self.fits: dict[tuple[str, str], bool] = {}
        self.states: list[tuple] = [("", (("", 0),))]
        self.numbers = {self.states[0]: 0}
        self.steps: list[dict[str, tuple[int, int]]] = [{}]

    def merge(self, text: str) -> list[str]:
        """Exact merging: always the best-scored pair, the leftmost of equal ones."""
        parts = list(text)
        while True:
            best = min(((-self.scores[p], k) for k, p in enumerate(map(str.__add__, parts, parts[1:])) if p in self.scores), default=None)
            if best is None:
                return parts
            parts[best[1] : best[1] + 2] = ["".join(parts[best[1] : best[1] + 2])]

    def follows(self, before: str, token: str) -> bool:
        """Whether merging the text of both tokens gives these two again."""
        if (before, token) not in self.fits:
            self.fits[before, token] = self.merge(before + token) == ([before, token] if before else [token])
        return self.fits[before, token]

    def step(self, state: int, char: str) -> tuple[int, int]:
        """The next state, and how many tokens more there are."""
        open_, ends = self.states[state]  # ends: for each place from where open_ begins, the token ending there and its count
        if char not in self.scores:
            found = 0, len(char.encode())
        else:
            text = open_ + char
            token, count = next((text[k:], n + 1) for k, (before, n) in enumerate(ends) if text[k:] in self.scores and self.follows(before, text[k:]))
            keep = next(k for k in range(len(text) + 1) if text[k:] in self.openings)
            ends = (*ends, (token, count))[keep:]
            new = text[keep:], tuple((t, n - count) for t, n in ends)
            if new not in self.numbers:
                self.numbers[new] = len(self.states)
                self.states.append(new)
                self.steps.append({})
            found = self.numbers[new], count
        self.steps[state][char] = found
        return found

    def count(self, text: str) -> int:
        """Tokens of a text in which spaces are already written as the vocabulary has them."""
        state, total = 0, 0
        for char in text:
            state, more = self.steps[state].get(char) or self.step(state, char)
            total += more
        return total

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text, null counting as empty."""
        if len(self.states) > STATES:
            self.forget()
        if len(self.chunks) > CHUNKS:
            self.chunks.clear()
        texts = pc.fill_null(texts, "")
        parts = pc.split_pattern(texts, " ")
        coded = parts.flatten().dictionary_encode()
        chunks = coded.dictionary.to_pylist()
        for chunk in chunks:
            if chunk not in self.chunks:
                self.chunks[chunk] = self.count(SPACE + chunk)
        counts = np.array([self.chunks[c] for c in chunks], np.int64)[coded.indices.to_numpy()]
        before = np.concatenate([[0], np.cumsum(counts)])
        offsets = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        total = np.diff(before[offsets])
        # spaces in a row belong to one chunk, so those texts are read through
        joined = pc.or_(pc.match_substring(texts, "  "), pc.or_(pc.starts_with(texts, " "), pc.match_substring(texts, SPACE)))
        for k in np.flatnonzero(joined.to_numpy(zero_copy_only=False)):
            total[k] = self.count(SPACE + texts[k].as_py().replace(" ", SPACE))
        total[pc.equal(texts, "").to_numpy(zero_copy_only=False)] = 0
        return total


@lru_cache(maxsize=4)
def transducer(model_file: str) -> CountingTransducer:
    """The worker process's transducer for a file, compiled further from task to task."""
    return CountingTransducer(model_file)


def count_tokens(docs: DataFrame, model_file: str, limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of every whole text, and whether the tokens exceed ``limit``.

    A null text counts as empty. Every row gives one row, repeated or null ids included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text = batch.column("text")
            counts = transducer(model_file).count_texts(text)
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "n_bytes": pc.fill_null(pc.binary_length(text), 0).cast(pa.int64()), "n_tokens": counts, "over_limit": counts > limit})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
