"""What a worker process holds while it handles texts, and after."""

from __future__ import annotations

import os
import subprocess
import sys
import tracemalloc

import numpy as np

from retail_marts.llm import ngram_jaccard, packing

#: Frees many small blocks below one that stays, as a task does, and prints how many MB the next task's slices return.
LEFTOVERS = """
import re
import pyarrow as pa
from retail_marts.llm.batches import slices

def held():
    return sum(map(int, re.findall(r"Private_Dirty: +([0-9]+)", open("/proc/self/smaps_rollup").read()))) // 1024

blocks = [bytes([k % 256]) * 2000 for k in range(100_000)]
last = blocks.pop()
del blocks
before = held()
assert [b.num_rows for b in slices(iter([pa.record_batch({"text": ["a", None]})]), "text")] == [2]
print(before - held())
"""


def traced_peak(run) -> int:
    tracemalloc.start()
    run()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_memory_of_earlier_tasks_is_returned():
    path = os.pathsep.join(p for p in sys.path if p)
    found = subprocess.run([sys.executable, "-c", LEFTOVERS], env=os.environ | {"PYTHONPATH": path}, cwd=os.getcwd(), capture_output=True, text=True, check=True)
    assert int(found.stdout) > 100


def test_counting_ngrams_takes_little_more_than_they_do():
    ngrams = np.random.default_rng(1).integers(0, 1 << 20, 1 << 21)
    expected, times = np.unique(ngrams, return_counts=True)
    found = []
    assert traced_peak(lambda: found.extend(ngram_jaccard.met_twice(ngrams))) < 2.5 * ngrams.nbytes
    assert np.array_equal(found[0], expected[times > 1]) and np.array_equal(found[1], times[times > 1])


def test_ngrams_met_once_or_never_are_left_out():
    for ngrams, expected in (([], ([], [])), ([5], ([], [])), ([7, -1, 7, 3, -1, 7], ([-1, 7], [2, 3]))):
        found = ngram_jaccard.met_twice(np.array(ngrams, np.int64))
        assert tuple(x.tolist() for x in found) == expected


def test_exact_fills_of_all_lengths_take_little_memory():
    window = packing.WINDOW
    found = []
    assert traced_peak(lambda: found.append(packing.fills(np.arange(1, window), window))) < 24 << 20
    assert len(found[0]) == sum((window - a) // 2 - max(a, 1) + 1 for a in range(window // 3 + 1))
    assert (found[0].sum(axis=1) == window).all() and (np.diff(found[0], axis=1) >= 0).all()
