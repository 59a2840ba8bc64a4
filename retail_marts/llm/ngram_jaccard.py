"""Grouping documents whose sets of word n-grams are alike, exactly.

The overlaps of all documents are a sparse matrix product: the incidence of
documents by n-grams times its transpose. Only cells that can reach the
similarity are computed. Two sets that are alike enough share one of their few
rarest n-grams, so blocks of the product are formed by documents that share
one; bounds from the sets' sizes, and from how many of the rarest n-grams they
share, discard pairs before their whole overlap is counted.

Documents with equal sets are one row of the matrix. Within a block only enough
links are kept to connect what belongs together, so a large group of copies
yields as many links as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.batches import slices, words
from retail_marts.llm.components import components, release, stored

#: N-grams found in at least so many documents count as frequent and come last in a set's order.
FREQUENT = 16
#: As many frequent n-grams at most are told apart; beyond, rarer ones count as not frequent.
MOST_FREQUENT = 1 << 20
#: Documents sharing an n-gram that are compared pair by pair; more are compared in blocks.
PAIRWISE = 16
#: Documents on a side of a block, and n-grams of all of them.
BLOCK, BLOCK_NGRAMS = 256, 1 << 21
#: Documents of a component that are compared with others before all are.
SPEAKERS = 4
#: Flags in a broadcast table of hashes, a multiple of 64.
SLOTS = 1 << 24
#: N-grams multiplied at once in a block.
COLUMNS = 4096
#: Bytes of text whose n-grams are hashed at once; the arrays for it take more than twenty times as much.
HASHED = 1 << 20

M1, M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text's words are one n-gram, no words give none."""
    starts, codes, distinct = words(texts)
    if not len(codes):
        return [np.zeros(0, np.int64)] * len(texts)
    word = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False)[codes]
    padded = np.concatenate([word, np.zeros(n - 1, np.uint64)])
    mixed = np.full(len(word), n, np.uint64)
    for k in range(n):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * M1 + padded[k : k + len(word)]
    mixed = ((mixed ^ (mixed >> np.uint64(32))) * M2).view(np.int64)
    found = []
    for start, end in zip(starts, starts[1:]):
        if end - start >= n:
            found.append(np.unique(mixed[start : end - n + 1]))
        else:
            found.append(np.array([xxhash.xxh64_intdigest(word[start:end].tobytes()) - (1 << 63)] if end > start else [], np.int64))
    return found


def met_twice(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that occur more than once, in order, and how often; sorts the array in place, as it may be large."""
    ngrams.sort()
    same = np.concatenate([[False], ngrams[1:] == ngrams[:-1], [False]])
    first, last = np.flatnonzero(same[1:] & ~same[:-1]), np.flatnonzero(same[:-1] & ~same[1:])
    return ngrams[first], last - first + 1


def node_of(ngrams: np.ndarray) -> int:
    """The name of a set: a hash of all of it."""
    return xxhash.xxh64_intdigest(ngrams.tobytes(), len(ngrams) & 0xFFFF) - (1 << 63)


def most_frequent(counts: DataFrame) -> np.ndarray:
    """The n-grams of ``counts`` (ngram, times), rarest first; of more than MOST_FREQUENT, the most frequent."""
    counts = stored(counts, "frequent")
    size = F.floor(4 * F.log2("times"))
    sizes = counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()
    least, total = 0, 0
    for row in sizes:
        total += row["count"]
        if total > MOST_FREQUENT:
            least = row["size"] + 1
            break
    return counts.where(size >= least).toPandas().sort_values(["times", "ngram"])["ngram"].to_numpy(np.int64)


def frequent_ngrams(docs: DataFrame, n: int, percent: int) -> np.ndarray:
    """Hashes of frequent n-grams, the most frequent last.

    First each task counts the documents of each n-gram and passes on those
    that it met twice, so few are shuffled. What this leaves among the rarest
    n-grams of the sets is counted exactly. The order only decides how much
    work is done, never the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.concatenate(ngram_sets(part.column("text"), n)) for part in slices([batch], "text", HASHED)]
            found, times = met_twice(np.concatenate([np.zeros(0, np.int64), *sets]))
            yield pa.record_batch({"ngram": found, "times": times})

    total = F.sum("times").alias("times")
    first = docs.select("text").mapInArrow(count, "ngram long, times long").groupBy("ngram").agg(total).where(F.col("times") >= FREQUENT)
    first = stored(first, "frequent")
    rarest = prefixes(docs, n, percent, most_frequent(first)).select(F.explode("rarest").alias("ngram"), F.lit(1).alias("times"))
    more = rarest.groupBy("ngram").agg(total).where(F.col("times") >= FREQUENT)
    return most_frequent(first.union(more).groupBy("ngram").agg(F.max("times").alias("times")))


def prefixes(docs: DataFrame, n: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """For each row: doc_id, n_shingles, ``node`` (a hash of the whole set), and its rarest n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_hash = np.argsort(shared.value)
        hashes = shared.value[by_hash]
        for batch in slices(batches, "text", HASHED):
            sets, rarest = ngram_sets(batch.column("text"), n), []
            for own in sets:
                at = np.minimum(np.searchsorted(hashes, own), max(0, len(hashes) - 1))
                rank = np.where(hashes[at] == own, by_hash[at] + 1, 0) if len(hashes) else np.zeros(len(own), np.int64)
                length = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
                rarest.append(own[np.argsort(rank, kind="stable")[:length]])
            node = [node_of(s) for s in sets]
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "node": pa.array(node, pa.int64()), "rarest": pa.array(rarest, pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, node long, rarest array<long>")


def slots(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint64) % np.uint64(SLOTS)


def seen(frame: DataFrame, column: str) -> np.ndarray:
    """A table of SLOTS flags that says which hashes may be in the column: never wrong about one that is."""
    slot = frame.select(F.pmod(F.col(column), F.lit(SLOTS)).alias("slot"))
    found = slot.groupBy(F.expr("slot div 64 AS word")).agg(F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits")).toPandas()
    flags = np.zeros(SLOTS // 64, np.int64)
    flags[found["word"].to_numpy(np.int64)] = found["bits"]
    return np.unpackbits(flags.view(np.uint8), bitorder="little").astype(bool)


def places(rows: DataFrame, repeated: np.ndarray) -> DataFrame:
    """Where each set has the n-grams that may be ``repeated``: node, size, ngram."""
    shared = rows.sparkSession.sparkContext.broadcast(repeated)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams, sizes = batch.column("rarest").flatten().to_numpy(), np.diff(batch.column("rarest").offsets.to_numpy())
            row, kept = np.repeat(np.arange(batch.num_rows), sizes), shared.value[slots(ngrams)]
            yield pa.record_batch({"node": batch.column("node").to_numpy()[row[kept]], "size": batch.column("n_shingles").to_numpy()[row[kept]], "ngram": ngrams[kept]})

    return rows.select("node", "n_shingles", "rarest").mapInArrow(run, "node long, size long, ngram long")


def block_links(percent: int):
    """A function that multiplies one block: its rows have node, side (0, 1) and the set of n-grams."""

    def run(table: pa.Table) -> pa.Table:
        nodes, sides = table.column("node").to_numpy(), table.column("side").to_numpy()
        sets = [np.asarray(s, np.int64) for s in table.column("ngrams").to_numpy()]
        sizes = np.array([len(s) for s in sets])
        columns, inverse = np.unique(np.concatenate(sets), return_inverse=True)
        rows = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(inverse, kind="stable")
        rows, inverse = rows[order], inverse[order]
        overlap = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, len(columns), COLUMNS):
            begin, end = np.searchsorted(inverse, [start, start + COLUMNS])
            part = np.zeros((len(sets), min(COLUMNS, len(columns) - start)), np.float32)
            part[rows[begin:end], inverse[begin:end] - start] = 1
            part = part[:, part.sum(axis=0) > 1]
            overlap += part @ part.T
        union = sizes[:, None] + sizes[None, :] - overlap
        linked = (100 * overlap >= percent * union) & ((sides[:, None] != sides[None, :]) | (sides.max() == 0))
        group = np.full(len(sets), -1)
        first, second = [], []
        for root in range(len(sets)):
            if group[root] >= 0:
                continue
            group[root], open_ = root, [root]
            while open_:
                for k in np.flatnonzero(linked[open_.pop()] & (group < 0)):
                    group[k] = root
                    open_.append(k)
                    first.append(nodes[root])
                    second.append(nodes[k])
        return pa.table({"a": pa.array(first, pa.int64()), "b": pa.array(second, pa.int64())})

    return run


def block_count(n: Column, ngrams: Column) -> Column:
    """In how many parts a group of ``n`` sets with so many n-grams in all is compared."""
    return F.greatest(F.ceil(n / BLOCK), F.ceil(ngrams / BLOCK_NGRAMS), F.lit(1)).cast("int")


def star_cells(members: DataFrame) -> DataFrame:
    """Blocks in which each group's members (ngram, node, size) meet one part of the group: as many rows as members, twice at most."""
    groups = members.groupBy("ngram").agg(block_count(F.count("*"), F.sum("size")).alias("parts"))
    dealt = members.join(groups, "ngram").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    places = F.when(F.col("part") == 0, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    return dealt.select("ngram", F.lit(0).alias("i"), F.explode(places).alias("j"), "node", (F.col("part") > 0).cast("int").alias("side"))


def apart_cells(members: DataFrame) -> DataFrame:
    """Blocks in which the members outside a group's largest component meet the whole group (ngram, node, size, component)."""
    sizes = members.groupBy("ngram", "component").agg(F.count("*").alias("n"), F.sum("size").alias("ngrams"))
    groups = sizes.groupBy("ngram").agg(F.max(F.struct("n", "ngrams", "component")).alias("most"), F.sum("n").alias("n"), F.sum("ngrams").alias("ngrams"))
    rest = block_count(F.col("n") - F.col("most.n"), F.col("ngrams") - F.col("most.ngrams"))
    groups = groups.where("n > most.n").select("ngram", F.col("most.component").alias("most"), block_count(F.col("n"), F.col("ngrams")).alias("parts"), rest.alias("rest"))
    dealt = members.join(groups, "ngram")
    hashed, count = F.xxhash64("node"), lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    whole = dealt.select("ngram", F.explode(count("rest")).alias("i"), F.pmod(hashed, F.col("parts")).cast("int").alias("j"), "node", F.lit(0).alias("side"))
    outside = dealt.where("component <> most").select("ngram", F.pmod(hashed, F.col("rest")).cast("int").alias("i"), F.explode(count("parts")).alias("j"), "node", F.lit(1).alias("side"))
    return whole.union(outside)


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One of the blocks that hold the same sets, as n-grams of a shared passage give."""
    content = F.sum(F.xxhash64("node", "side").cast("decimal(20,0)")).alias("content")
    same = cells.groupBy("ngram", "i", "j").agg(content).groupBy("content").agg(F.min(F.struct("ngram", "i", "j")).alias("cell")).select("cell.*")
    return cells.join(same, ["ngram", "i", "j"])


def link(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group rows of (doc_id, text) whose n-gram sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns doc_id, n_shingles (the size of the set) and component_id (the
    smallest doc_id reachable by links). A null text and one without words have
    an empty set and are linked with nothing. A null doc_id is linked like any
    other and never names a component unless all its members are null.
    """
    rows = stored(prefixes(docs, n, percent, frequent_ngrams(docs, n, percent)), "prefixes")
    repeated = rows.select(F.explode("rarest").alias("ngram")).groupBy("ngram").agg(F.count("*").alias("n")).where("n > 1")
    own = stored(places(rows, seen(repeated, "ngram")).dropDuplicates(["ngram", "node"]), "places")
    named = stored(rows.select("doc_id", "n_shingles", "node"), "named")
    release(rows)
    shared = stored(own.join(own.groupBy("ngram").agg(F.count("*").alias("n")).where("n > 1"), "ngram"), "shared")
    release(own)

    # What two sets share stands among the rarest n-grams of both, or after those of one of them.
    few = shared.where(F.col("n") <= PAIRWISE).groupBy("ngram").agg(F.array_sort(F.collect_list(F.struct("node", "size"))).alias("members"))
    near = lambda a, b: (a["node"] < b["node"]) & (100 * F.least(a["size"], b["size"]) >= percent * F.greatest(a["size"], b["size"]))
    pairs = F.flatten(F.transform("members", lambda a: F.transform(F.filter("members", lambda b: near(a, b)), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    counted = few.select(F.explode(pairs).alias("p")).groupBy("p.a", "p.b").agg(F.count("*").alias("common"))
    most = F.col("common") + F.ceil(percent * F.greatest("a.size", "b.size") / 100) - 1
    pairs = stored(counted.where((100 + percent) * most >= percent * (F.col("a.size") + F.col("b.size"))).select("a.node", F.col("b.node").alias("other")).toDF("a", "b"), "pairs")
    many = shared.where(F.col("n") > PAIRWISE).select("ngram", "node", "size")

    needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).union(many.select("node"))
    sets = stored(ngram_sets_of(docs, seen(needed, "node"), n), "sets")
    one, two = (sets.select(F.col("node").alias(x), F.col("ngrams").alias(f"set_{x}")) for x in "ab")
    overlap = F.size(F.array_intersect("set_a", "set_b"))
    alike = 100 * overlap >= percent * (F.size("set_a") + F.size("set_b") - overlap)
    links = stored(pairs.join(one, "a").join(two, "b").where(alike).select("a", "b"), "links")

    def compared(cells: DataFrame) -> DataFrame:
        return cells.join(sets, "node").groupBy("ngram", "i", "j").applyInArrow(block_links(percent), "a long, b long")

    def apart(links: DataFrame) -> DataFrame:
        """The members of large groups that links leave in several components."""
        labelled = many.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
        several = labelled.groupBy("ngram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        return stored(labelled.join(several.select("ngram"), "ngram", "left_semi"), "apart")

    # Copies choose the same of their n-grams, so one comparison each links most of them. Then a few members speak for
    # each component, and last all that is still apart is compared: what links have joined needs no comparison.
    chosen = many.groupBy("node").agg(F.min(F.struct(F.xxhash64("ngram"), "ngram", "size")).alias("c")).select("c.ngram", "node", "c.size")
    links = stored(links.union(compared(star_cells(chosen))), "links")
    speakers = apart(links).groupBy("ngram", "component", F.pmod(F.xxhash64("node"), F.lit(SPEAKERS))).agg(F.min(F.struct("node", "size")).alias("s"))
    links = stored(links.union(compared(distinct_cells(star_cells(speakers.select("ngram", "s.node", "s.size"))))), "links")
    links = stored(links.union(compared(distinct_cells(apart_cells(apart(links))))), "links")
    release(sets)

    grouped = named.join(components(links), "node", "left").withColumn("group", F.coalesce("component", "node"))
    full = grouped.where("n_shingles > 0")
    smallest = full.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    empty = grouped.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return full.join(smallest, "group").select("doc_id", "n_shingles", "component_id").union(empty)


def ngram_sets_of(docs: DataFrame, needed: np.ndarray, n: int) -> DataFrame:
    """The distinct n-gram sets whose node may be ``needed``."""
    shared = docs.sparkSession.sparkContext.broadcast(needed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", HASHED):
            sets = ngram_sets(batch.column("text"), n)
            nodes = np.array([node_of(s) for s in sets], np.int64)
            kept = np.flatnonzero(shared.value[slots(nodes)])
            yield pa.record_batch({"node": nodes[kept], "ngrams": pa.array([sets[k] for k in kept], pa.list_(pa.int64()))})

    return docs.select("text").mapInArrow(run, "node long, ngrams array<long>").dropDuplicates(["node"])
