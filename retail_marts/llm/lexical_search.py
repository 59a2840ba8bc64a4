"""Exact ranked search of all documents for a set of query items, as blocked matrix products.

Each document is reduced once to its length and to how often it holds the words
of the items. Scores are then products of two dense tiles: how often each item
holds each word, times the impact of each word in each document. Impacts are
whole numbers; a tile takes only so many repeats of a word that no sum reaches
2^53, so double precision gives exact scores and tiles add up in 64-bit
integers. Each tile keeps what may still be among an item's best, ties at the
last place included, and Spark ranks what the tasks kept.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_marts.llm.batches import slices, words
from retail_marts.llm.components import stored

#: Bytes of words: digits, letters in lower case and all that isn't ASCII; the others separate words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Items, and bytes of their texts, that are searched in one pass over the documents; one longer item is a pass of its own.
ITEMS_AT_ONCE, BYTES_AT_ONCE = 2048, 8 << 20
#: Words in a tile, and cells in a tile of documents.
TILE_WORDS, TILE_CELLS = 4096, 1 << 22
#: No impact of a word in a document, before its weight, is larger.
MOST_IMPACT = 10**6
#: Groups in which an item's candidates are ranked before they meet.
GROUPS = 64


def passes(items: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """The distinct items (item_id, text) in blocks of a bounded size."""
    names, texts, size = [], [], 0
    for name, text in items.select("item_id", "text").distinct().toLocalIterator():
        if names and (len(names) == ITEMS_AT_ONCE or size + len(text or "") > BYTES_AT_ONCE):
            yield names, texts
            names, texts, size = [], [], 0
        names.append(name)
        texts.append(text or "")
        size += len(texts[-1])
    if names:
        yield names, texts


def postings(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """For each row: doc_id, n_terms (all words with repeats), and which words of the vocabulary it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.to_pylist())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(shared.value, pa.large_string())
        for batch in slices(batches, "text"):
            starts, codes, distinct = words(batch.column("text"), WORD_BYTES)
            number = pc.fill_null(pc.index_in(distinct.cast(pa.large_string()), wanted), -1).to_numpy(zero_copy_only=False)
            term = number[codes] if len(codes) else np.zeros(0, np.int64)
            row = np.repeat(np.arange(batch.num_rows), np.diff(starts))[term >= 0]
            cells, times = np.unique(row * len(wanted) + term[term >= 0], return_counts=True)
            edges = pa.array(np.searchsorted(cells, np.arange(batch.num_rows + 1) * len(wanted)), pa.int32())
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").cast(pa.int64()),
                    "n_terms": pa.array(np.diff(starts), pa.int64()),
                    "terms": pa.ListArray.from_arrays(edges, pa.array(cells % len(wanted), pa.int32())),
                    "times": pa.ListArray.from_arrays(edges, pa.array(times, pa.int64())),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_terms long, terms array<int>, times array<long>")


def item_tiles(counts: list[Counter], size: int, most_weight: int) -> list[tuple[int, np.ndarray]]:
    """The items' word counts as (first word, matrix), where no row of a matrix can bring a sum to 2^53."""
    repeats = max(1, 2**53 // (max(1, most_weight) * MOST_IMPACT * TILE_WORDS) - 1)
    tiles = []
    for start in range(0, size, TILE_WORDS):
        left = np.zeros((len(counts), min(TILE_WORDS, size - start)), np.int64)
        for row, count in enumerate(counts):
            for term, times in count.items():
                if 0 <= term - start < left.shape[1]:
                    left[row, term - start] = times
        while left.any():
            part = np.minimum(left, repeats)
            tiles.append((start, part.astype(float)))
            left -= part
    return tiles


def best_documents(rows: DataFrame, counts: list[Counter], weights: np.ndarray, documents: int, total: int, k: int) -> DataFrame:
    """For each task and item, the ``k`` best documents of the task: item (its place in the block), doc_id, score."""
    shared = rows.sparkSession.sparkContext.broadcast((counts, weights))

    def impacts(n_terms: np.ndarray, row: np.ndarray, term: np.ndarray, times: np.ndarray, weights: np.ndarray) -> np.ndarray:
        lengths, which = np.unique(n_terms, return_inverse=True)
        norm = np.array([75 + 25 * n * documents // max(1, total) for n in lengths.tolist()], np.int64)[which]  # in Python's unbounded integers
        return weights[term] * (10**9 * times // (1000 * times + 12 * norm[row]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, weights = shared.value
        tiles = item_tiles(counts, len(weights), int(weights.max(initial=0)))
        item, unnamed, doc, score = np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64), np.zeros(0, np.int64)
        least = np.ones(len(counts), np.int64)  # a lower score can't be among the item's best any more
        width = max(16, TILE_CELLS // max(1, len(weights)))
        for batch in (b.slice(at, width) for b in batches for at in range(0, b.num_rows, width)):
            terms = batch.column("terms")
            row = np.repeat(np.arange(batch.num_rows), np.diff(terms.offsets.to_numpy()))
            term, times = terms.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            tile = np.zeros((len(weights), batch.num_rows))
            tile[term, row] = impacts(batch.column("n_terms").to_numpy(), row, term, times, weights)
            scores = np.zeros((len(counts), batch.num_rows), np.int64)
            for start, part in tiles:
                scores += (part @ tile[start : start + part.shape[1]]).astype(np.int64)
            if batch.num_rows > k:
                least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
            new, at = np.nonzero(scores >= least[:, None])
            names = batch.column("doc_id")
            item, score = np.concatenate([item, new]), np.concatenate([score, scores[new, at]])
            unnamed = np.concatenate([unnamed, names.is_null().to_numpy(zero_copy_only=False)[at]])
            doc = np.concatenate([doc, pc.fill_null(names, 0).to_numpy()[at]])
            order = np.lexsort((doc, unnamed, -score, item))
            edges = np.searchsorted(item[order], np.arange(len(counts)))
            order = order[np.arange(len(order)) - edges[item[order]] < k]
            item, unnamed, doc, score = item[order], unnamed[order], doc[order], score[order]
            ends = np.searchsorted(item, np.arange(len(counts)), "right")
            full = np.bincount(item, minlength=len(counts)) == k
            least[full] = np.maximum(least[full], score[ends[full] - 1])
        yield pa.record_batch({"item": item, "doc_id": pa.array(doc, mask=unnamed), "score": score})

    return rows.mapInArrow(run, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents (doc_id, text) with the highest scores above 0 for each item (item_id, text).

    Returns item_id, rank (from 1), doc_id, score; equal scores are ranked by
    ascending doc_id, null ones last. Null texts have no words. Repeated
    documents are ranked one by one; an item repeated with the same text is one
    item, with another text it has a ranking of its own.
    """
    spark, found = docs.sparkSession, []
    for names, texts in passes(items):
        starts, codes, vocabulary = words(pa.array(texts), WORD_BYTES)
        counts = [Counter(codes[a:b].tolist()) for a, b in zip(starts, starts[1:])]
        rows = stored(postings(docs, vocabulary), "postings")
        documents, total = rows.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        held = np.zeros(len(vocabulary), np.int64)
        for term, count in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
        kept = best_documents(rows, counts, weights, documents, total, k)
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        group = F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS))
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("item", group).orderBy(*order))).where(F.col("rank") <= k)
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)
        named = spark.createDataFrame([*enumerate(names)], f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(kept.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result
