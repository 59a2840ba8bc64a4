"""Licences that differ by one word get their own names, and phrases are found wherever a plain scan finds them."""

from __future__ import annotations

import random
import re

from retail_marts.llm import license_scan

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NOTICES = {
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc-4.0",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa-4.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by-4.0",
    "Licensed under the GNU Lesser General Public License, version 3.": "gpl,lgpl-3.0",
    "Licensed under the GNU Affero General Public License, version 3.": "agpl-3.0,gpl",
    "Licensed under the GNU General Public License, version 2.": "gpl,gpl-2.0",
    "You may not use this file except in compliance with the License. You may obtain a copy of the License at https://www.eclipse.org/legal/epl-2.0": "",
    f"Copyright someone\n{license_scan.MIT}": "mit",
}


def test_similar_licences_keep_their_names(spark):
    docs = spark.createDataFrame(list(enumerate(NOTICES)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in license_scan.scan(docs).collect()}
    assert [found[k] for k in range(len(NOTICES))] == [*NOTICES.values()]


def test_phrases_equal_a_plain_scan(spark):
    rng = random.Random(6)
    parts = ["cc", "BY", "by", "general", "public", "License", "all", "rights", "reserved", "-", ". ", "é", "x"]
    rows = [(k, " ".join(rng.choices(parts, k=rng.randint(0, 60)))) for k in range(300)]
    found = {r.doc_id: r for r in license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, text in rows:
        words = re.findall(WORD, text.lower())
        places = sorted((at, label) for phrase, label in license_scan.PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split())
        r = found[k]
        assert (r.n_words, r.n_base, r.base_labels) == (len(words), len(places), ",".join(sorted({label for _, label in places})))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
