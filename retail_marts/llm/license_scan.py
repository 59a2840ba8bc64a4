"""Finding licence notices: matching statistics against a suffix automaton of licence templates.

All templates share one generalised suffix automaton over their words. A text
is streamed through it, which yields the longest template passage ending at
each word. Long matches are chained, in the template's order, into spans; a
template whose words a span covers well enough labels the text, if the words
that tell licences apart are the same in both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retail_marts.llm.batches import slices, words

#: A-Z in lower case; everything in ASCII but letters and digits separates words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

#: Phrases that are counted and labelled wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: The whole text of short licences, without the copyright line.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"),
to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE.
"""
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

#: Words that tell similar licences apart: a span must have the same ones as its template.
TELLING = frozenset("1 2 3 4 affero apache eclipse lesser library mozilla nc nd noncommercial noderivatives noderivs sa sharealike".split())

#: Licences and well-known notices that name them, some by their opening words.
TEMPLATES = [
    ("mit", MIT),
    ("isc", ISC),
    ("mit", "released under the MIT License"),
    ("mit", "licensed under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"),
    ("apache-2.0", "licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("lgpl-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("agpl-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("epl-2.0", "licensed under the Eclipse Public License, version 2.0"),
    ("epl-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("cc-by-nc-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nd-4.0", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("cc-by-nc-sa-4.0", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("cc-by-nc-4.0", "licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "licensed under CC BY-SA 4.0"),
    ("cc-by-4.0", "licensed under CC BY 4.0"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

#: Words in a row that a match needs to count.
LONG_MATCH = 3
#: Part of a template's words that a span must cover.
COVERED = 0.85
#: Words that may lie between two chained matches, in the text and in the template.
GAP = 4


def plain_words(text: str) -> list[str]:
    return text.encode().translate(WORD_BYTES).decode().split()


class TemplateAutomaton:
    """Generalised suffix automaton of word sequences."""

    def __init__(self, texts: list[str]):
        self.templates = [plain_words(t) for t in texts]
        self.symbols = {w: k + 1 for k, w in enumerate(dict.fromkeys(w for t in [*self.templates, sorted(TELLING)] for w in t))}  # 0 is any other word
        self.telling = {self.symbols[w] for w in TELLING}
        self.told = [self.telling.intersection(map(self.symbols.__getitem__, t)) for t in self.templates]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]  # (template, words read) where the state's passages end
        for number, template in enumerate(self.templates):
            last = 0
            for at, word in enumerate(template):
                last = self.extend(last, self.symbols[word])
                self.ends[last].add((number, at + 1))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def state(self, length: int, steps: dict[int, int], link: int) -> int:
        self.next.append(steps)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.next) - 1

    def split(self, parent: int, symbol: int) -> int:
        """The state that ``symbol`` leads to, cloned if it also stands for longer passages."""
        old = self.next[parent][symbol]
        if self.length[old] == self.length[parent] + 1:
            return old
        clone = self.state(self.length[parent] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = clone
        while parent >= 0 and self.next[parent].get(symbol) == old:
            self.next[parent][symbol] = clone
            parent = self.link[parent]
        return clone

    def extend(self, last: int, symbol: int) -> int:
        if symbol in self.next[last]:
            return self.split(last, symbol)
        new = self.state(self.length[last] + 1, {}, 0)
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self.split(last, symbol)
        return new

    def matches(self, symbols: list[int]) -> list[tuple[int, int, int]]:
        """The matches that can't be made longer: end in the text, length, state."""
        found, state, length = [], 0, 0
        for at, symbol in enumerate(symbols):
            if length >= LONG_MATCH and symbol not in self.next[state]:
                found.append((at, length, state))
            while state and symbol not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.next[state]:
                state, length = self.next[state][symbol], length + 1
        if length >= LONG_MATCH:
            found.append((len(symbols), length, state))
        return found

    def spans(self, symbols: list[int]) -> list[tuple[int, int, int, float]]:
        """Template spans in a text: template, first word, word after the last, part of the template covered."""
        chains: dict[int, list[tuple[int, int, int, int]]] = {}  # by template: text begin, text end, template end, words covered
        found = []
        for end, length, state in self.matches(symbols):
            for template, at in self.ends[state]:
                best = (end - length, end, at, length)
                near = [c for c in chains.get(template, ()) if c[1] >= end - length - GAP]
                for begin, before, template_at, covered in near:
                    new = min(length, end - before, at - template_at)
                    if new > 0 and at - length - template_at <= GAP and covered + new > best[3]:
                        best = (begin, end, at, covered + new)
                chains[template] = [*near, best]
                if best[3] >= COVERED * len(self.templates[template]) and self.told[template] == self.telling.intersection(symbols[best[0] : end]):
                    found.append((template, best[0], end, best[3] / len(self.templates[template])))
        return found


def passages(symbols: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, list[int]]]:
    """The stretches of each text that may hold a chain of matches: its row and symbols.

    They have LONG_MATCH template words in a row and nowhere more than GAP other words.
    """
    at = np.flatnonzero(symbols)
    row = np.searchsorted(begins, at, "right") - 1
    first = np.flatnonzero(np.concatenate([[True], (np.diff(at) > GAP + 1) | (np.diff(row) > 0)])[: len(at)])
    last = np.append(first[1:], len(at))[: len(first)] - 1
    runs = np.concatenate([[0], np.cumsum(at[LONG_MATCH - 1 :] - at[: len(at) - LONG_MATCH + 1] == LONG_MATCH - 1)])
    long_enough = last - first >= LONG_MATCH - 1
    for begin, end in zip(first[long_enough], last[long_enough], strict=True):
        if runs[end - LONG_MATCH + 2] > runs[begin]:
            yield row[begin], symbols[at[begin] : at[end] + 1].tolist()


def scan(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Licence labels of every whole text, with the places of the plain phrases.

    ``score`` is the best cover of any template, 1 for a plain phrase, 0 for
    neither. A null text counts as empty. Every row gives one row, repeated or
    null ids included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TemplateAutomaton([text for _, text in templates])
        phrases = [([automaton.symbols.setdefault(w, len(automaton.symbols) + 1) for w in p.split()], label) for p, label in PHRASES.items()]
        for batch in slices(batches, "text"):
            starts, codes, distinct = words(batch.column("text"), WORD_BYTES)
            known = np.array([automaton.symbols.get(w, 0) for w in distinct.to_pylist()], np.int64)
            rows = len(starts) - 1
            # a border after each text keeps matches inside it
            symbols = np.insert(known[codes] if len(codes) else np.zeros(0, np.int64), starts[1:], 0)
            begins = starts + np.arange(rows + 1)
            places, labels = [], [set() for _ in range(rows)]
            for phrase, label in phrases:
                hit = np.ones(max(0, len(symbols) - len(phrase) + 1), bool)
                for k, symbol in enumerate(phrase):
                    hit &= symbols[k : k + len(hit)] == symbol
                places.append(np.flatnonzero(hit))
                for row in np.unique(np.searchsorted(begins, places[-1], "right") - 1):
                    labels[row].add(label)
            at = np.sort(np.concatenate(places))
            row = np.searchsorted(begins, at, "right") - 1
            total = np.bincount(row, minlength=rows)
            ends = np.cumsum(total)
            none = total == 0
            at = np.append(at - begins[row], 0)
            base = [",".join(sorted(x)) for x in labels]
            score = np.where(none, 0.0, 1.0)
            for row, passage in passages(symbols, begins):
                for template, _, _, cover in automaton.spans(passage):
                    labels[row].add(templates[template][0])
                    score[row] = max(score[row], cover)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").cast(pa.int64()),
                    "n_words": np.diff(starts),
                    "n_base": total,
                    "first_word": pa.array(at[np.where(none, -1, ends - total)], mask=none),
                    "last_word": pa.array(at[np.where(none, -1, ends - 1)], mask=none),
                    "base_labels": base,
                    "labels": [",".join(sorted(x)) for x in labels],
                    "score": score,
                }
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
