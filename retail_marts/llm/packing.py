"""Packing tokenized documents into training windows by non-negative least squares.

A document's ids are cut into whole windows and a shorter rest. For the rests
of a partition, all pairs and triples of lengths that exactly fill a window
are enumerated, a non-negative least squares fit finds how often each should
be used to reproduce the histogram of lengths, the solution is rounded down to
what is there, and the few rests left over are packed greedily, largest first, and
cut where nothing else fits.

Each partition is tokenized once and packed by itself: nothing is shuffled, a
lost task is repeated alone, and a window's padding comes only from the last
few windows of a partition.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from retail_marts.llm.batches import slices
from retail_marts.llm.byte_codec import PATTERN, codec

WINDOW = 1024
#: The id that ends each document.
END = 0
#: The byte-level vocabulary's own special string and its id.
SPECIAL = {"<|endoftext|>": 50256}
#: White space longer than this overflows the library's matcher; such texts go through the codec that has no such limit.
LONGEST_BLANK = 300_000
#: Steps of the least squares solver.
STEPS = 30
#: A window counts as filled once less than this part of it is empty.
LOOSE = 64

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def byte_tokenizer(ranks_file: str) -> tiktoken.Encoding:
    """The tokenizer of a file of base64 tokens and their ids."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_ids(tokenizer: tiktoken.Encoding, ranks_file: str, text: str) -> list[int]:
    """The ids of a text of any kind; special strings inside it are recognised."""
    if len(text) <= LONGEST_BLANK or not regex.search(r"\s{%d}" % LONGEST_BLANK, text):
        return tokenizer.encode(text, allowed_special="all")
    (string, special), = SPECIAL.items()
    found = []
    for part in text.split(string):
        found += [special, *np.frombuffer(codec(ranks_file).encode(part), "<u4").tolist()]
    return found[1:]


def fills(present: np.ndarray, window: int) -> np.ndarray:
    """All pairs and triples of the lengths in ``present`` that sum to ``window``; pairs have a 0 first."""
    known = np.zeros(window + 1, bool)
    known[present] = True
    known[0] = True
    smaller = np.flatnonzero(known)
    third = window - smaller[:, None] - present
    first, second = np.nonzero((smaller[:, None] <= present) & (present <= third) & known[third])
    return np.stack([smaller[first], present[second], third[first, second]], axis=1)


def repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to the histogram, by multiplicative steps."""
    size, flat = len(histogram), combinations.ravel()
    used = histogram.astype(float)
    used[0] = 0

    def back(per_length: np.ndarray) -> np.ndarray:
        return per_length[combinations].sum(axis=1)

    target = back(used)
    found = target / max(1, len(combinations))
    for _ in range(STEPS):
        made = np.bincount(flat, np.repeat(found, 3), size)
        made[0] = 0
        found *= target / np.maximum(back(made), 1e-12)
    return found


def pack(lengths: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Place pieces shorter than ``window``; a row for each placed part: its piece, start there, length, sequence, offset.

    Pieces stay whole in the exact fills. Among the rest, one is cut where no
    other fits and more than 1/LOOSE of the window would stay empty.
    """
    histogram = np.bincount(lengths, minlength=window)
    order = np.argsort(lengths, kind="stable").tolist()
    taken = np.concatenate([[0], np.cumsum(histogram)])[:-1].tolist()  # the next piece of each length
    left, placed, made = histogram.tolist(), [], 0

    def place(parts: list[tuple[int, int, int]]) -> None:
        nonlocal made
        at = 0
        for length, piece, start in parts:
            placed.append((piece, start, length, made, at))
            at += length
        made += 1

    def take(length: int) -> tuple[int, int, int]:
        taken[length] += 1
        left[length] -= 1
        return length, order[taken[length] - 1], 0

    combinations = fills(np.flatnonzero(histogram), window)
    wanted = repeats(combinations, histogram)
    for k in np.argsort(-wanted, kind="stable"):
        members = [x for x in combinations[k].tolist() if x]
        for _ in range(max(1, round(wanted[k]))):
            if any(left[x] < members.count(x) for x in members):
                break
            place([take(x) for x in members])
    rest = [take(x) for x in range(window) for _ in range(left[x])]
    while rest:
        parts = [rest.pop()]
        room = window - parts[0][0]
        while rest and room:
            if k := bisect_right(rest, (room, len(lengths), 0)):
                parts.append(rest.pop(k - 1))
            elif room > window // LOOSE:
                length, piece, start = rest.pop(0)
                parts.append((room, piece, start))
                insort(rest, (length - room, piece, start + room))
            else:
                break
            room -= parts[-1][0]
        place(parts)
    return np.array(placed, np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, ranks_file: str, window: int = WINDOW) -> DataFrame:
    """Pack every row's whole text; one row per piece.

    A null text is an empty document, of which only the end id is packed. A
    null or repeated doc_id is carried along: each row is a document of its own.
    ``sequence_id`` holds the partition in its upper bits, so it is unique and
    the same when a task is repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(ranks_file)
        end = np.array([END], np.uint32)
        names, whole, rests, rows = [], [], [], 0
        for batch in slices(batches, "text"):
            names.append(batch.column("doc_id").cast(pa.int64()))
            for text in batch.column("text").to_pylist():
                ids = np.array([*token_ids(tokenizer, ranks_file, text or ""), END], "<u4")
                full = len(ids) // window * window
                whole += [(rows, start, window, zlib.crc32(ids[start : start + window]), len(ids)) for start in range(0, full, window)]
                if full < len(ids):
                    rests.append((rows, full, len(ids), ids[full:].astype(np.uint16)))
                rows += 1
        if not rows:
            return
        del batch, text  # packing needs only the ids
        placed = pack(np.array([len(r[3]) for r in rests], np.int64), window)
        parts = []
        for piece, start, length, _, _ in placed.tolist():
            row, before, tokens, ids = rests[piece]
            parts.append((row, before + start, length, zlib.crc32(ids[start : start + length].astype("<u4")), tokens))
        row, start, length, checksum, tokens = np.array(whole + parts, np.int64).T
        sequence = np.concatenate([np.arange(len(whole)), placed[:, 3] + len(whole)]) + (TaskContext.get().partitionId() << 40)
        yield pa.record_batch(
            {
                "doc_id": pa.concat_arrays(names).take(pa.array(row)),
                "start": start,
                "length": length,
                "ids_crc32": checksum,
                "doc_tokens": tokens,
                "sequence_id": sequence,
                "offset": np.concatenate([np.zeros(len(whole), np.int64), placed[:, 4]]),
            }
        )

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def ranks_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in the folder of tokenizers, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
