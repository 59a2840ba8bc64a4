"""Document fingerprints from spot signatures: chains of content words that follow common words.

Common words occur everywhere in running text, so the chains that they anchor
sample a text evenly and survive edits elsewhere. A fingerprint is the set of
a text's chains, kept as sorted 32-bit hashes. Fingerprints are compared by
Jaccard similarity, within a row or with the row that follows.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_marts.llm.batches import LOWER_ASCII, slices, with_columns, words

#: Common words of English, French, German and Spanish.
ANCHORS = frozenset(
    """a an and are as at be by for from has he in is it of on or that the this to was were will with
    au aux ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une
    als auf aus das dem den der die ein eine für im ist mit nicht sich sie und von zu
    al como con del el es lo los las más no para por su sus una y""".split()
)
#: One word in so many is an anchor too, for texts such as tables that have few common words.
SPARSE = 8
#: Content words in a chain.
CHAIN = 2

def signatures(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct chain hashes of each text.

    A text without a chain is hashed whole, so equal texts always have equal
    fingerprints; a text without words has none.
    """
    starts, codes, distinct = words(pa.array(texts, pa.large_string()), LOWER_ASCII)
    plain = [w.strip(punctuation) for w in distinct.to_pylist()]
    is_common = np.array([w in ANCHORS for w in plain], bool)
    hashes = pd.util.hash_array(np.array(plain, object), categorize=False) if plain else np.zeros(0, np.uint64)
    common, word = is_common[codes], hashes[codes]
    rows = np.repeat(np.arange(len(texts)), np.diff(starts))
    content = np.flatnonzero(~common)
    at = np.flatnonzero(common | (word % np.uint64(SPARSE) == 0))
    follows = np.searchsorted(content, at, "right")  # the first content word after each anchor
    whole = follows + CHAIN <= len(content)
    at, follows = at[whole], follows[whole]
    same = rows[content[follows + CHAIN - 1]] == rows[at] if len(at) else np.zeros(0, bool)
    at, follows = at[same], follows[same]
    mixed = word[at]
    for k in range(CHAIN):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word[content[follows + k]]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)
    edges = np.searchsorted(rows[at], np.arange(len(texts) + 1))
    found = [np.unique(mixed[a:b]).astype("<u4") for a, b in zip(edges, edges[1:])]
    for k, text in enumerate(texts):
        if not len(found[k]) and starts[k] < starts[k + 1]:
            found[k] = np.frombuffer(hashlib.sha256(text.encode()).digest()[:4], "<u4")
    return found


def jaccard(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Similarity of two fingerprints; 0 if their sizes already rule ``least`` out."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column: ``columns`` maps the texts' names to the new ones.

    A null text counts as empty, whose fingerprint is the empty string. Other
    columns pass through; columns that already have the new names are replaced.
    """
    docs = docs.drop(*columns.values())
    schema = T.StructType([*docs.schema.fields, *(T.StructField(name, T.StringType()) for name in columns.values())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, next(iter(columns))):
            new = {}
            for text, name in columns.items():
                found = signatures([t or "" for t in batch.column(text).to_pylist()])
                new[name] = encoded(found)
            yield with_columns(batch, **new)

    return docs.mapInArrow(run, schema)


def encoded(found: list[np.ndarray]) -> pa.Array:
    return pa.array([base64.b64encode(x.tobytes()).decode() for x in found], pa.string())


def compare_in_order(docs: DataFrame, text: str, other: str) -> DataFrame:
    """Fingerprint two texts of every row, and compare them and the first text with that of the row that follows.

    Replaces both texts by fingerprint, other_fingerprint, near_other and
    near_next. Rows follow each other as they are sorted within partitions; the
    last one of a partition has no near_next. Null texts count as empty.
    """
    kept = [f for f in docs.schema.fields if f.name not in (text, other)]
    new = "fingerprint string, other_fingerprint string, near_other double, near_next double"
    schema = T.StructType([*kept, *T.StructType.fromDDL(new).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, last = None, None  # a part without its last near_next, and that row's signature
        for batch in slices(batches, text):
            own, others = (signatures([t or "" for t in batch.column(c).to_pylist()]) for c in (text, other))
            if waiting:
                yield finished(*waiting, jaccard(last, own[0]))
            near = [jaccard(a, b) for a, b in zip(own, own[1:])]
            columns = {"fingerprint": encoded(own), "other_fingerprint": encoded(others), "near_other": pa.array(map(jaccard, own, others), pa.float64())}
            waiting, last = (with_columns(batch.select([f.name for f in kept]), **columns), near), own[-1]
        if waiting:
            yield finished(*waiting, None)

    def finished(batch: pa.RecordBatch, near: list[float], after: float | None) -> pa.RecordBatch:
        return with_columns(batch, near_next=pa.array([*near, after], pa.float64()))

    return docs.mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprint columns; null counts as empty."""

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        sets = ([np.frombuffer(base64.b64decode(x or ""), "<u4") for x in side] for side in (left, right))
        return pd.Series([jaccard(x, y) for x, y in zip(*sets, strict=True)], dtype=float)

    return compare(a, b)
