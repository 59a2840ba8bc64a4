"""Language identification: multinomial naive Bayes over hashed character n-grams.

``fit`` counts n-grams of labelled texts in Spark and keeps a matrix of
log-probabilities (hash buckets by languages), whose size is fixed by the
parameters; ``identify`` broadcasts it and scores every whole text in numpy:
each text is a sparse row of n-gram counts, multiplied by the matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_marts.llm.batches import slices, with_columns

#: Hash buckets of character n-grams, a power of two.
BUCKETS = 1 << 16
#: Lengths of the n-grams.
ORDERS = (2, 3)
#: At most about this many labelled texts of each language are learned from.
TEXTS_PER_LANGUAGE = 20_000
#: What a text without letters is labelled.
UNDETERMINED = "und"
#: N-grams scored at once.
BLOCK = 1 << 19
#: Odd multipliers that mix the characters of an n-gram.
MIX = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)

LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray  # BUCKETS by languages
    expected: np.ndarray  # mean log-probability of an n-gram in a language's own texts


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the lower-cased texts, and where each text's begin.

    Each text is framed by spaces, so that it has n-grams however short it is.
    """
    framed = [f"  {t.lower()} " for t in texts]
    starts = np.cumsum([0, *map(len, framed)])
    points = np.frombuffer("".join([*framed, "  "]).encode("utf-32-le", "replace"), np.uint32)
    size = starts[-1]
    hashed = np.empty((size, len(ORDERS)), np.uint32)
    for k, n in enumerate(ORDERS):
        mixed = np.full(size, n, np.uint32)
        for i in range(n):
            mixed += points[i : size + i] * MIX[i]
        mixed ^= mixed >> 15
        hashed[:, k] = mixed * MIX[0] >> np.uint32(32 - BUCKETS.bit_length() + 1)
    return hashed.reshape(-1), starts[:-1] * len(ORDERS)


def scores(texts: list[str], log_prob: np.ndarray) -> np.ndarray:
    """Log-likelihood of each text under each language."""
    hashed, starts = ngrams(texts)
    total = np.zeros((len(texts), log_prob.shape[1]))
    for begin in range(0, len(hashed), BLOCK):
        end = min(begin + BLOCK, len(hashed))
        first = np.searchsorted(starts, begin, "right") - 1
        inside = np.unique(np.maximum(starts[first : np.searchsorted(starts, end)], begin))
        total[first : first + len(inside)] += np.add.reduceat(log_prob[hashed[begin:end]], inside - begin, axis=0)
    return total


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from the rows of ``labelled`` that have a text and a language; None if there are none.

    Of a language with more than ``per_language`` texts, a share chosen by a
    hash of the text is used, so the fit costs the same on any table.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.lit(1.0)
    for name in languages:
        share = F.when(F.col("lang") == name, per_language / sizes[name]).otherwise(share)
    used = rows.where((F.xxhash64("text") / 2.0**64 + 0.5) <= share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in slices(batches, "text"):
            texts, labels = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist())
            for k, name in enumerate(languages):
                own = [texts[i] for i in np.flatnonzero(labels == name)]
                if own:
                    counts[k] += np.bincount(ngrams(own)[0], minlength=BUCKETS)
        k, bucket = np.nonzero(counts)
        yield pa.record_batch({"k": k.astype(np.int32), "bucket": bucket.astype(np.int32), "n": counts[k, bucket]})

    found = used.mapInArrow(count, "k int, bucket int, n long").groupBy("k", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((BUCKETS, len(languages)))
    counts[found["bucket"], found["k"]] = found["n"]
    log_prob = np.log((counts + 0.5) / (counts + 0.5).sum(axis=0))
    weight = np.array([float(sizes[name]) for name in languages])
    return LanguageModel(languages, np.log(weight / weight.sum()), log_prob.astype(np.float32), (counts * log_prob).sum(axis=0) / counts.sum(axis=0))


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (the posterior probability of that language) and ``fit`` to every row.

    The score only compares the learned languages. ``fit`` tells whether the
    text is in any of them: by how much the mean log-probability of its
    n-grams exceeds that of the language's own texts, so it is about 0 for
    those and far below for a language that was never learned.

    A text that is null or has no letters gets ``und`` and zeros, as does every
    text without a model. Other columns pass through; columns that already
    have these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "fit")
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("fit", T.DoubleType())])
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "fit": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for batch in slices(batches, text):
            texts = [t or "" for t in batch.column(text).to_pylist()]
            likely = scores(texts, known.log_prob)
            logs = likely + known.log_prior
            best = logs.argmax(axis=1)
            sizes = len(ORDERS) * np.array([len(t) + 3 for t in texts])
            fit = likely[np.arange(len(best)), best] / sizes - known.expected[best]
            sure = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            lettered = np.array([LETTER.search(t) is not None for t in texts])
            yield with_columns(
                batch,
                lang_pred=pa.array(names[np.where(lettered, best, len(names) - 1)], pa.string()),
                score=pa.array(np.where(lettered, sure, 0.0)),
                fit=pa.array(np.where(lettered, fit, 0.0)),
            )

    return docs.mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a quarter of the ids, by their checksum; a null id isn't."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """Learn from the documents that aren't held out and predict the language of all.

    A document without an id takes no part in learning. Repeated rows are each
    predicted; an empty table gives an empty result.
    """
    model = fit(docs.where(F.col("doc_id").isNotNull() & ~held_out()))
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return identify(rows, model).select("doc_id", "held_out", "lang_pred", "score")
