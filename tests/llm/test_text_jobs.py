"""Each text job against a plain computation of the same result, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retail_marts.llm import bpe_codec, html_text, language_id, license_scan, ngram_jaccard, packing, quality_rules, spot_signatures, token_counts, warc
from retail_marts.llm.components import components

TOKENIZERS = os.environ["TOKENIZER_DIR"]

# Made-up texts for the tests.
ENGLISH = "the cat sat on the mat and looked at the dog that was with it . "
GERMAN = "der hund und die katze sind nicht mit dem kind auf der wiese . "
ODD = ["", " ", "a", "  two  spaces ", "\n\n\t", "<|endoftext|>x<|endoftext|>", "ΑΣ ΟΔΟΣ İ é", "日本語 😀", "▁a▁ b", "\x00x\u0085y", "aaaa" * 40, "Word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(k, (ENGLISH if k % 2 else GERMAN) * rng.randint(1, 30) + str(k), "en" if k % 2 else "de") for k in range(60)]
    rows += [(100 + k, text, None) for k, text in enumerate(ODD)]
    rows += [(200, None, "en"), (None, ENGLISH, None), (1, rows[1][1], "en"), (1, ENGLISH, "en")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("n", F.lit(1)).withColumn("node", F.lit("x"))


@pytest.fixture(scope="module")
def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def ordered(rows):
    return sorted(rows, key=repr)


def test_languages_of_held_out_texts(docs):
    found = language_id.document_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL AND doc_id < 60").collect()
    assert len(found) > 5 and all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    blank = {r.doc_id: r.lang_pred for r in language_id.document_languages(docs).collect()}
    assert blank[200] == blank[101] == blank[104] == "und"
    assert language_id.document_languages(docs.limit(0)).count() == 0


def test_quality_counts(docs, texts, spark):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = {}
        for k in range(len(words) - 2):
            places.setdefault(tuple(words[k : k + 3]), []).append(k)
        repeated = {k + i for found in places.values() if len(found) > 1 for k in found for i in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed

    labels = spark.createDataFrame([(1, 1, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    found = quality_rules.document_quality(docs, labels).collect()
    assert ordered((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found) == ordered((i, *plain(t)) for i, t in texts)
    assert not any(r.kept and r.base_failed for r in found)


def test_quality_tells_junk_from_trusted_text(spark):
    rng = random.Random(1)
    words = ENGLISH.split()[:-1]
    good = [(k, " ".join(f"{rng.choice(words)}{rng.choice('abcdef')}{rng.choice('ghijk')}" for _ in range(150))) for k in range(40)]
    junk = [(100 + k, " ".join(f"{w}***" for w in text.split())) for k, text in good[:10]]
    rows = spark.createDataFrame(good + junk, "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(20)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality_rules.document_quality(rows, labels).where("kept").collect()}
    assert kept == set(range(40))


def test_page_text(spark):
    page = '<html><head><title>t</title></head><body><nav>menu</nav><div class="ad">buy</div><article><h1>A &amp; B</h1><p>one\n <b>two</b><br><p>three</article><footer>f</footer>'
    site = "<body><div><p>Hello from our site</div><div><p>story {0} is {0} and it goes on for a while</div>"
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "x", "")] + [(10 + k, f"http://b.example/{k}", site.format(k)) for k in range(8)]
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == ("A & B\n\none two\n\nthree", 21)
    assert found[2] == found[3] == ("", 0)
    assert found[12][0] == "story 2 is 2 and it goes on for a while"


def page_texts(spark, pages):
    rows = [(k, f"http://c.example/{k}", page) for k, page in enumerate(pages)]
    return [r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_template_inside_articles_goes(spark):
    article = "<article><h1>Story {0}</h1><p>it is about {0} and goes on for a while</p><p>Tell your friends</p></article>"
    assert page_texts(spark, [article.format(k) for k in range(25)])[3] == "Story 3\n\nit is about 3 and goes on for a while"
    mentioned = "<!-- <main> --><div>Hello from our site</div><div>story {0} is {0} and it goes on for a while</div>"
    assert page_texts(spark, [mentioned.format(k) for k in range(8)])[3] == "story 3 is 3 and it goes on for a while"


def test_articles_keep_sentences_that_others_have_too(spark):
    pages = []
    for k in range(60):
        own = [f"<p>paragraph {n} of story {k}, which goes on for a while</p>" for n in range(2 + k % 5)]
        own.insert(k % len(own), "<p>Nobody knew.</p>")
        pages.append(f"<article>{''.join(own)}<p>Tell your friends</p></article>")
    for text in page_texts(spark, pages):
        assert "Nobody knew." in text and "Tell your friends" not in text


def test_compound_names_and_broken_attributes(spark):
    text = "the main text of this page, which is longer than the rest"
    pages = [
        f"<article><p>{text}</p><div class='user-comments'>so true</div><section id='readerComments'>no</section></article>",
        f"<p>{text}</p><div class='top advertising'>buy</div><div class='page_ads'>buy</div>",
        f"<div class='page-with-comments'>{text}</div>",
        f'<p title="it>{text}</p><p class="x">and more</p>',
        f'<p title="it>{text}',
        f"<p title='a > b'class=x>{text}<p title='a > b'>and more",
    ]
    assert page_texts(spark, pages) == [text, text, text, f"{text}\n\nand more", text, f"{text}\n\nand more"]


def test_versions_of_an_article_keep_their_text(spark):
    version = "<article><p>{0}</p><p>the first part</p><p>the second part</p><p>the third part</p></article>"
    assert page_texts(spark, [version.format(k) for k in range(25)])[7] == "7\n\nthe first part\n\nthe second part\n\nthe third part"


def test_markup_of_pages_is_not_shuffled(spark, capsys):
    pages = spark.createDataFrame([(1, "http://a.example/1", "<p>one</p>")], "page_id long, url string, html string")
    html_text.extract(pages).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", capsys.readouterr().out)
    assert any("page_id#" in columns for columns in shuffled)
    assert not any("html#" in columns for columns in shuffled)


def test_copied_pages_keep_their_text(spark):
    copied = "<div><p>the first part</p><p>the second part</p><p>the third part</p></div>"
    assert set(page_texts(spark, [copied] * 12)) == {"the first part\n\nthe second part\n\nthe third part"}


def test_main_text_beside_teasers_and_in_named_elements(spark):
    text = "the main text of this page, which is longer than the rest"
    pages = [
        f"<div><p>{text}</p></div><aside><article>a teaser</article></aside>",
        f"<div><p>{text}</p></div><article>a teaser</article>",
        f"<div class='content has-sidebar'><p>{text}</p></div>",
        f"<div class='container no-banner'><article>{text}</article></div>",
        f"<div class='banner'><div class='menu'>a menu</div><article>{text}</article></div><div class='comments'>{text * 3}</div>",
    ]
    assert page_texts(spark, pages) == [text, f"{text}\n\na teaser", text, text, text]


def test_template_on_a_small_part_of_a_large_site_goes(spark):
    pages = [f"<div>story {k} is {k} and it goes on for a while</div>" + "<div>Closed on Monday</div>" * (k < 9) for k in range(120)]
    assert page_texts(spark, pages)[3] == "story 3 is 3 and it goes on for a while"


def test_archives_give_pages_back(spark, scratch):
    long = "<p>" + "x" * 9000
    rows = [(3, "u", long), (1, "u", long), (2, None, "short"), (4, "u", "short"), (5, "u", None), (None, "u", long), (6, "ü", "é" * 70)]
    warc.write(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{scratch}/archives")
    found = {r.page_id: tuple(r)[1:] for r in warc.archive_index(spark, f"file://{scratch}/archives").collect()}
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    assert len(found) == 7
    for page_id, _, text in rows:
        copy = text == long and page_id != 1
        assert found[page_id] == (len((text or "").encode()), digest(text), "revisit" if copy else "response", 1 if copy else None)
    one = warc.read(spark, f"file://{scratch}/archives").where("record_id = 'urn:page:1' AND record_type = 'response'").collect()
    assert [bytes(r.payload).decode() for r in one] == [long]


def test_packing_places_every_token_once(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    found = [r.asDict() for r in packing.pack_documents(docs.where("doc_id <> 1").repartition(2), packing.ranks_path()).collect()]
    sequences, documents = {}, {}
    for r in found:
        sequences.setdefault(r["sequence_id"], []).append(r)
        documents.setdefault(r["doc_id"], []).append(r)
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r["offset"]):
            assert r["offset"] == at and r["length"] > 0
            at += r["length"]
        assert at <= 1024
    for doc_id, text in texts:
        if doc_id in (None, 1):
            continue
        ids, at = [*tokenizer.encode(text, add_special_tokens=False).ids, 0], 0
        for r in sorted(documents[doc_id], key=lambda r: r["start"]):
            part = b"".join(i.to_bytes(4, "little") for i in ids[at : at + r["length"]])
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(part))
            at += r["length"]
        assert at == len(ids)


def random_texts():
    rng = random.Random(2)
    return ODD + ["".join(rng.choice("abcdefghitherons  ngéÜ\n.,!'12▁") for _ in range(rng.randint(1, 60))) for _ in range(1500)]


def test_word_vocabulary_ids_and_decoding(docs, texts):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    codec, library = bpe_codec.BpeCodec(path), Tokenizer.from_file(path)
    given = random_texts()
    expected = [e.ids for e in library.encode_batch(given, add_special_tokens=False)]
    assert codec.encode(given) == expected
    assert [codec.decode(ids) for ids in expected] == [library.decode(ids, skip_special_tokens=False) for ids in expected]

    def plain(text):
        ids = library.encode(text, add_special_tokens=False).ids
        return len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)))

    assert ordered(map(tuple, bpe_codec.round_trips(docs, path).collect())) == ordered((i, *plain(t)) for i, t in texts)


def test_very_long_words():
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    codec, library, rng = bpe_codec.BpeCodec(path), Tokenizer.from_file(path), random.Random(8)
    given = ["".join(rng.choices(letters, k=n)) for letters in ("a", "ab", "thein", "abcdefghijklmnopqrstuvwxyz", "aé日") for n in (501, 1000, 5001)]
    given.append("".join(rng.choices("etaoinshrdlu", k=1_000_000)))  # would take hours if the time grew with the square
    assert codec.encode(given) == [e.ids for e in library.encode_batch(given, add_special_tokens=False)]


def test_token_counts(docs, texts):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library, given = sentencepiece.SentencePieceProcessor(model_file=path), random_texts()
    assert token_counts.CountingTransducer(path).count_texts(pa.array(given)).tolist() == [len(x) for x in library.encode(given)]
    expected = [(i, len(t.encode()), n := len(library.encode(t)), n > 100) for i, t in texts]
    assert ordered(map(tuple, token_counts.count_tokens(docs, path, limit=100).collect())) == ordered(expected)


def grouped(rows, n, percent):
    """Sizes and smallest linked ids by comparing all pairs."""
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    return [(doc_id, len(s), min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None)) for (doc_id, _), s, g in zip(rows, sets, group)]


@pytest.mark.parametrize("percent", [85, 80])
def test_similar_documents_match_all_pairs(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{k}" for k in range(300)]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    rows = [(None, "a b c d e f"), (900, "A b c D e f"), (901, None), (902, " "), (903, "one two"), (904, "ONE two"), (904, "other")]
    for k in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(5, 150))]
        for j in range(rng.choice([1, 2, 3, 40])):
            words = list(base)
            for _ in range(rng.randint(0, 1 + len(words) // 25)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((20 * k * 10 + j, " ".join(words + (passage if k % 3 == 0 else []))))
    found = ngram_jaccard.link(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), n=4, percent=percent).collect()
    assert ordered(map(tuple, found)) == ordered(grouped(rows, 4, percent))
    assert ngram_jaccard.link(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(0, 70) if k != 40], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {k: 0 if k <= 40 else 41 for k in range(71)}


def test_fingerprints(spark):
    text = " ".join(f"the w{k} of v{k} u{k}" for k in range(80))
    rows = [(1, text, text), (2, text, text[: len(text) * 3 // 4]), (3, text, GERMAN), (4, None, ""), (5, "x", "y")]
    found = spot_signatures.fingerprints(spark.createDataFrame(rows, "doc_id long, a string, b string"), {"a": "fa", "b": "fb"})
    near = {r.doc_id: r.near for r in found.select("doc_id", spot_signatures.likeness(F.col("fa"), F.col("fb")).alias("near")).collect()}
    assert near[1] == near[4] == 1 and 0.6 < near[2] < 0.9 and near[3] < 0.05 and near[5] == 0


def test_licence_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this program and associated documentation files (the Software), to deal in the Software without restriction"
    rows = [(1, f"x {notice} y"), (2, "All rights reserved. This work is licensed under CC BY-NC 4.0."), (3, None), (4, "licensed under the table"), (5, "under the GNU General Public License")]
    found = {r.doc_id: r for r in license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].labels == "mit" and found[1].base_labels == "" and found[1].score > 0.85
    assert (found[2].labels, found[2].n_base, found[2].first_word, found[2].last_word) == ("cc-by,cc-by-nc-4.0,reserved", 2, 0, 8)
    assert (found[3].labels, found[3].n_words, found[3].first_word) == ("", 0, None) and found[4].labels == ""
    assert found[5].base_labels == "gpl"
