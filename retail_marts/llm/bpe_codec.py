"""Encoding and decoding with a byte-pair vocabulary: guess each word's tokens, verify them, merge only what fails.

The longest tokens that match from the left are usually the ones that merging
would give. They are exactly those if no merge could ever have crossed a border
between two of them, which depends on the two tokens alone. That test runs in
numpy over all distinct adjacent pairs of a batch; words with a failing pair
are merged step by step, very long ones by a queue of their merges.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from retail_marts.llm.batches import slices, words

#: Distinct words that a task remembers before it starts afresh.
REMEMBERED = 300_000
#: Words with more characters are merged by themselves, as a step for all words at once takes time for each of their characters.
LONG_WORD = 500
#: Later than any merge.
NEVER = np.int64(1 << 40)
SAME_BYTES = bytes(range(256))
#: Texts of these characters are split here; normalizing changes nothing in them but their case.
LATIN = regex.compile("[!-~¡-¬®-ÿ]*")


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: printable ones as themselves, the others as letters from U+0100 on."""
    others = iter(range(256, 512))
    return {b: chr(b if LATIN.fullmatch(chr(b)) else next(others)) for b in range(256)}


class BpeCodec:
    """A tokenizer file of the kind that lower-cases text and marks the end of words by a suffix, without a decoder."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        self.normalizer, self.splitter = (t := Tokenizer.from_file(path)).normalizer, t.pre_tokenizer
        self.suffix = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.pieces = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = byte_letters()
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        self.last = {t.removesuffix(self.suffix): i for t, i in self.vocab.items() if t.endswith(self.suffix)}
        self.inner = {t: i for t, i in self.vocab.items() if not t.endswith(self.suffix)}
        self.longest: dict[str, int] = {}  # the longest inner token that starts with these three characters
        for token in self.inner:
            self.longest[token[:3]] = max(len(token), self.longest.get(token[:3], 0))
        self.longest_last = max(map(len, self.last))
        size = self.size = max(self.tokens) + 1
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.born = np.full(size, -1, np.int64)  # the merge that makes a token; -1 for single symbols
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        twice = set()
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            a, b, made = self.vocab[a], self.vocab[b], self.vocab[a + b]
            self.merges[a, b] = rank, made
            if self.born[made] >= 0:
                twice.add(made)
            self.born[made], self.left[made], self.right[made] = rank, a, b
        keys = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks, self.results = np.array([*self.merges.values()], np.int64)[order].T
        made = np.flatnonzero(self.born >= 0)
        kept = np.isin(made, [*twice], invert=True) & self.apart(self.left[made], self.right[made], self.born[made])
        self.whole = self.born < 0  # tokens that merging their own text gives back
        self.whole[made[kept]] = True
        for token in made[np.argsort(self.born[made])]:
            self.whole[token] &= self.whole[self.left[token]] & self.whole[self.right[token]]

    def merges_of(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """When each pair of tokens is merged (after NEVER if it isn't), and into what."""
        at = np.minimum(np.searchsorted(self.keys, a * self.size + b), len(self.keys) - 1)
        return np.where(self.keys[at] == a * self.size + b, self.ranks[at], NEVER + 1), self.results[at]

    def apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge before ``until`` joins the end of token a with the start of token b.

        Goes back in time: of the two symbols that meet at the border, the one
        made last is replaced by its part there. A merge of the two happens if
        its turn comes before either is used up by a merge of its own token;
        among equal merges the leftmost goes first.
        """
        a, b = a.copy(), b.copy()
        a_used = np.full(len(a), NEVER) if until is None else until.copy()
        b_used = a_used.copy()
        if until is not None:
            b_used -= 1
        good, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            rank, _ = self.merges_of(x, y)
            good[open_] = ok = ~((rank < a_used[open_]) & (rank <= b_used[open_]))
            more = ok & ((self.born[x] >= 0) | (self.born[y] >= 0))
            open_, x, y = open_[more], x[more], y[more]
            later = self.born[x] > self.born[y]
            i, j = open_[later], open_[~later]
            a_used[i], a[i] = self.born[x[later]], self.right[x[later]]
            b_used[j], b[j] = self.born[y[~later]], self.left[y[~later]]
        return good

    def guess(self, word: str) -> list[int] | None:
        """The longest tokens from the left; None if they don't end with the word."""
        found, at, end = [], 0, len(word)
        last, inner, longest = self.last, self.inner, self.longest
        while at < end:
            if end - at <= self.longest_last and (token := last.get(word[at:])) is not None:
                found.append(token)
                return found
            for stop in range(min(end - 1, at + longest.get(word[at : at + 3], 2)), at, -1):
                if (token := inner.get(word[at:stop])) is not None:
                    found.append(token)
                    at = stop
                    break
            else:
                return None
        return found

    def merge(self, found: list[str]) -> list[list[int]]:
        """Exact merging: in every word the earliest merge, the leftmost of equal ones, until none is left.

        All words take a step at once; those without a merge are done.
        """
        done: list[list[int]] = [[]] * len(found)
        ids = np.array([i for w in found for i in (*map(self.vocab.__getitem__, w[:-1]), self.vocab[w[-1] + self.suffix])], np.int64)
        owner = np.repeat(np.arange(len(found)), [len(w) for w in found])

        def ranks(at: np.ndarray) -> np.ndarray:
            after = np.minimum(at + 1, len(ids) - 1)
            return np.where((owner[at] == owner[after]) & (after > at), self.merges_of(ids[at], ids[after])[0], NEVER + 1)

        rank = ranks(np.arange(len(ids)))
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(ids))
            least = np.minimum.reduceat(rank, starts)
            if (over := least > NEVER).any():
                for k, start, size in zip(owner[starts[over]].tolist(), starts[over].tolist(), sizes[over].tolist(), strict=True):
                    done[k] = ids[start : start + size].tolist()
                kept = np.repeat(~over, sizes)
                ids, owner, rank = ids[kept], owner[kept], rank[kept]
                continue
            at = np.flatnonzero(rank == np.repeat(least, sizes))
            at = at[np.diff(owner[at], prepend=-1) > 0]
            ids[at] = self.merges_of(ids[at], ids[at + 1])[1]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            ids, owner, rank = ids[kept], owner[kept], rank[kept]
            at -= np.arange(len(at))
            near = np.concatenate([at, at[at > 0] - 1])
            rank[near] = ranks(near)
        return done

    def merge_long(self, word: str) -> list[int]:
        """Exact merging of one word; the time hardly grows faster than its length."""
        ids = [*map(self.vocab.__getitem__, word[:-1]), self.vocab[word[-1] + self.suffix]]
        before, after = [*range(-1, len(ids) - 1)], [*range(1, len(ids) + 1)]
        ids.append(-1)  # what follows the word merges with nothing
        none = (NEVER, -1)
        queue = [(rank, at) for at in range(len(ids) - 1) if (rank := self.merges.get((ids[at], ids[at + 1]), none)[0]) < NEVER]
        heapq.heapify(queue)
        while queue:
            rank, at = heapq.heappop(queue)
            used = after[at]
            now, made = self.merges.get((ids[at], ids[used]), none)
            if now != rank:  # one of the two was merged otherwise since
                continue
            ids[at], ids[used] = made, -1
            after[at] = after[used]
            if after[at] < len(before):
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and (rank := self.merges.get((ids[left], ids[after[left]]), none)[0]) < NEVER:
                    heapq.heappush(queue, (rank, left))
        return [token for token in ids if token >= 0]

    def encode_words(self, found: list[str]) -> list[list[int]]:
        """The ids of words written in the vocabulary's byte letters."""
        guesses = [self.guess(w) for w in found]
        sizes = np.array([len(g) if g else 0 for g in guesses], np.int64)
        flat = np.fromiter((i for g in guesses if g for i in g), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(found)), sizes)
        inside = owner[1:] == owner[:-1]
        pairs, which = np.unique(flat[:-1][inside] * self.size + flat[1:][inside], return_inverse=True)
        failed = sizes == 0
        failed[owner[1:][inside][~self.apart(pairs // self.size, pairs % self.size)[which]]] = True
        failed[owner[~self.whole[flat]]] = True
        failed = np.flatnonzero(failed).tolist()
        for k in failed:
            if len(found[k]) > LONG_WORD:
                guesses[k] = self.merge_long(found[k])
        failed = [k for k in failed if len(found[k]) <= LONG_WORD]
        for k, ids in zip(failed, self.merge([found[k] for k in failed]), strict=True):
            guesses[k] = ids
        return guesses

    def split(self, text: str) -> list[str]:
        """The words of a text in the vocabulary's byte letters."""
        if text.isascii() and text.isalpha():
            return [text.lower()]
        if LATIN.fullmatch(text):
            found = self.pieces.findall(text.lower())
            return found if text.isascii() else [w.encode().decode("latin-1").translate(self.letters) for w in found]
        return [w for w, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def parts(self, text: str) -> list[str | int]:
        """The words of a text, and the ids of the special strings inside it."""
        if not self.special_split.search(text):
            return self.split(text)
        return [x for p in self.special_split.split(text) if p for x in ([self.special[p]] if p in self.special else self.split(p))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, without added special tokens; special strings inside a text are recognised."""
        parts = [self.parts(t) for t in texts]
        known: dict[str | int, list[int]] = {i: [i] for i in self.special.values()}
        distinct = list(dict.fromkeys(w for found in parts for w in found if w not in known))
        known.update(zip(distinct, self.encode_words(distinct), strict=True))
        return [known[found[0]] if len(found) == 1 else [i for w in found for i in known[w]] for found in parts]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, special tokens included."""
        return " ".join(map(self.tokens.__getitem__, ids))


def round_trips(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every whole text; digests of the ids and of the decoded text.

    A null text counts as empty. Every row gives one row, repeated or null ids included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(tokenizer_file)
        known: dict[str, tuple[int, str, str]] = {}
        for batch in slices(batches, "text"):
            starts, codes, distinct = words(batch.column("text"), SAME_BYTES)
            spelled = distinct.to_pylist()
            if len(known) > REMEMBERED:
                known.clear()
            new = [w for w in spelled if w not in known]
            for word, ids in zip(new, codec.encode(new), strict=True):
                known[word] = len(ids), " ".join(map(str, ids)), codec.decode(ids)
            of = [known[w] for w in spelled]
            sizes = np.array([x[0] for x in of], np.int64)
            ids_text, decoded = (np.array([x[k] for x in of], object) for k in (1, 2))
            total, digests = [], ([], [])
            for start, end in zip(starts, starts[1:]):
                own = codes[start:end]
                own = own[sizes[own] > 0]
                total.append(int(sizes[own].sum()))
                for out, parts in zip(digests, (ids_text, decoded), strict=True):
                    out.append(hashlib.sha256(" ".join(parts[own].tolist()).encode()).hexdigest())
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "n_tokens": pa.array(total, pa.int64()), "ids_sha256": digests[0], "decoded_sha256": digests[1]})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
