"""Helpers for functions that Spark runs over Arrow batches of texts."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, so that a task's arrays stay small whatever Spark's batch size is.
SLICE_BYTES = 4 << 20

#: A byte table that lower-cases A-Z and leaves every other byte (so all non-ASCII text) alone.
LOWER_ASCII = bytes(range(256)).lower()


def give_back() -> None:
    """Return freed memory to the system. Spark uses a worker process for many tasks, and it would keep the most that any of them took."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of ``column``; one longer text stays whole."""
    give_back()
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(lengths, dtype=np.int64) // size
        starts = np.flatnonzero(np.diff(groups, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)
    give_back()


def words(texts: pa.Array, table: bytes = LOWER_ASCII) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of every text, split at ASCII white space after mapping its bytes by ``table``.

    Returns where each text's words start (one more than there are texts), a
    code for each word, and the distinct words that the codes index. A null
    text has no words.
    """
    texts = pa.concat_arrays([pc.fill_null(texts, "")]).cast(pa.large_string())
    data = (texts.buffers()[2] or pa.py_buffer(b"")).to_pybytes().translate(table)
    mapped = pa.LargeStringArray.from_buffers(len(texts), texts.buffers()[1], pa.py_buffer(data), offset=texts.offset)
    parts = pc.ascii_split_whitespace(mapped)
    found = parts.flatten()
    is_word = pc.greater(pc.binary_length(found), 0)
    ends = np.concatenate([[0], np.cumsum(is_word.to_numpy(zero_copy_only=False))])
    offsets = parts.offsets.to_numpy()
    coded = found.filter(is_word).dictionary_encode()
    return ends[offsets - offsets[0]], coded.indices.to_numpy(), coded.dictionary


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """The batch with further columns at its end."""
    return pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], names=[*batch.schema.names, *columns])
