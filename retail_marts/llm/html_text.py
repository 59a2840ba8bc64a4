"""Main text of web pages: what a site repeats on many pages is template, the rest is the article.

Each page is cut into blocks, and every element's subtree is hashed. Spark
counts how many different pages of a host have each hash, and blocks inside
subtrees that several share are deleted. Elements that the markup itself declares
to be menus, headers, footers, sidebars, notices, adverts, forms or comments go in
any case, unless they are around the article. Inside the article that the markup
names, texts may quote each other, so recurring is not enough: a line is template
there only if the site puts it at the same place of its articles, counted from
their start or end. If more than half of an article recurs, the pages are versions
of one text, not a template.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, compress

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.batches import SLICE_BYTES, slices
from retail_marts.llm.components import stored

#: A subtree is template if at least so many pages of its host have it; inside an article, so many at the same place.
TEMPLATE_PAGES, ARTICLE_TEMPLATE_PAGES = 5, 20
#: The places of a subtree are the same if those at these two parts of all its places in order are.
SAME_PLACE = (0.05, 0.95)
#: A subtree with more than this part of a page's text isn't template, nor is more than this part of an article.
LARGEST_TEMPLATE = 0.5

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose text isn't part of the page.
TEXTLESS = frozenset("button embed iframe noscript object script select style svg template textarea title".split())
#: Elements beside the main text.
DROPPED = frozenset("aside dialog footer form header menu nav".split())
#: Whole names in class, id or role that say the same of an element.
DROPPED_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies footer header masthead menu modal nav navbar navigation "
    "newsletter notice popup promo promotion related share sharing sidebar social sponsor sponsored subscribe toolbar "
    "ad-banner ad-container ad-slot comment-list comments-area comments-section cookie-banner cookie-notice main-menu main-nav nav-menu newsletter-signup "
    "related-articles related-posts share-buttons sidebar-left sidebar-right site-footer site-header site-nav social-links social-share complementary contentinfo".split()
)
#: Names put together from several words say so too if they end with one of these, as user-comments does.
DROPPED_ENDINGS = frozenset("ad ads advert adverts advertisement advertising breadcrumbs comment comments newsletter sidebar sponsored".split())
#: Words that make such a name a remark on the element instead.
REMARKS = frozenset("has hide is no not show with without".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
ARTICLE = frozenset(["article", "main"])
#: Elements whose names say nothing against them.
NEVER_DROPPED = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())
#: Elements that end an open one of the same kind.
CLOSES_ITSELF = frozenset("dd dt li option p td th tr".split())

#: The subtrees of a page, with the blocks between each and the start and end of the article.
PLACED = pa.list_(pa.struct([("subtree", pa.int64()), ("before", pa.int32()), ("after", pa.int32())]))

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:"[^"<]*"|'[^'<]*'|"[^"]*"(?=[\s/>])|'[^']*'(?=[\s/>])|[^'">])*+(?=>)|[^>]*)>""",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@lru_cache(10_000)
def dropped_name(name: str) -> bool:
    """Whether a name in class, id or role says that the element is beside the main text."""
    parts = [x.lower() for x in NAME_PARTS.findall(name)]
    return name.lower() in DROPPED_NAMES or (bool(parts) and parts[-1] in DROPPED_ENDINGS and REMARKS.isdisjoint(parts))


def named_dropped(attributes: str) -> bool:
    return any(dropped_name(name) for m in NAMES.finditer(attributes) for name in "".join(x or "" for x in m.groups()).split())


def blocks(page: str) -> tuple[list[str], list[tuple[int, int, str]], range]:
    """The page's blocks of text in order, the blocks and tag of each element, and which blocks are its article.

    An article or main element is the page's article if it holds most of the
    text outside menus, notices and the like. What is around it is then kept,
    whatever its name.
    """
    found: list[str] = []
    text: list[str] = []
    stack: list[tuple[str, int, bool, bool]] = []  # tag, blocks before, dropped, its text is skipped
    regions: list[tuple[int, int, str, bool]] = []  # blocks of each closed element, inner ones first; tag, dropped

    def flush() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            found.append(line)

    def close(depth: int) -> None:
        while len(stack) > depth:
            tag, start, dropped, _ = stack.pop()
            if tag not in INLINE and start < len(found):
                regions.append((start, len(found), tag, dropped))

    at = 0
    for markup in MARKUP.finditer(page):
        if not (stack and stack[-1][3]):
            text.append(page[at : markup.start()])
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br":
            text.append(" ")
        if markup["end"]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                if any(x[0] not in INLINE for x in stack[depth:]):
                    flush()
                close(depth)
        elif tag not in VOID:
            if tag in CLOSES_ITSELF:
                depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] not in INLINE), None)
                if depth is not None and stack[depth][0] == tag:
                    close(depth)
            dropped = tag in DROPPED or (tag not in NEVER_DROPPED and named_dropped(markup["rest"]))
            skipped = tag in TEXTLESS or (dropped and tag in INLINE) or bool(stack and stack[-1][3])
            stack.append((tag, len(found), dropped, skipped))
    if not (stack and stack[-1][3]):
        text.append(page[at:])
    flush()
    close(0)

    def kept(article: int) -> list[bool]:
        """Which blocks are outside dropped elements, if those around the article are kept."""
        flags = [True] * len(found)
        for k, (start, end, _, dropped) in enumerate(regions):
            if dropped and not (k > article >= 0 and start <= regions[article][0]):
                flags[start:end] = [False] * (end - start)
        return flags

    ends = list(accumulate(map(len, found), initial=0))
    article = max((k for k, r in enumerate(regions) if r[2] in ARTICLE), key=lambda k: ends[regions[k][1]] - ends[regions[k][0]], default=-1)
    flags, inside = kept(article), range(0)
    if article >= 0:
        inside = range(*regions[article][:2])
        if 2 * sum(len(found[k]) for k in inside if flags[k]) <= sum(map(len, compress(found, flags))):
            flags, inside = kept(-1), range(0)
    before = list(accumulate(flags, initial=0))
    elements = [(before[start], before[end], tag) for start, end, tag, _ in regions if before[start] < before[end]]
    return list(compress(found, flags)), elements, range(before[inside.start], before[inside.stop])


def subtrees(lines: list[str], elements: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, int]]:
    """The hash of each element that may be template, and its blocks."""
    ends = list(accumulate(map(len, lines), initial=0))
    for start, end, tag in elements:
        if ends[end] - ends[start] <= LARGEST_TEMPLATE * ends[-1]:
            yield xxhash.xxh64_intdigest("\n".join([tag, *lines[start:end]])) - (1 << 63), start, end


def without_template(lines: list[str], elements: list[tuple[int, int, int]], article: range, shared: dict[int, bool]) -> list[str]:
    """A page's blocks without template.

    ``elements`` has the hash and blocks of each subtree; ``shared`` has the
    recurring ones, and whether they are template inside articles too.
    """
    deleted: set[int] = set()
    for digest, start, end in elements:
        if shared.get(digest, False) or (digest in shared and not (article.start <= start and end <= article.stop)):
            deleted.update(range(start, end))
    own = deleted.intersection(article)
    if sum(len(lines[k]) for k in own) > LARGEST_TEMPLATE * sum(len(lines[k]) for k in article):
        deleted -= own
    return [line for k, line in enumerate(lines) if k not in deleted]


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every row of (page_id, url, html), and its length in characters.

    A null page has an empty text. A page without a readable host shares
    templates with all such pages. Every row gives one row.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            contents, found = [], []
            for page in batch.column("html").to_pylist():
                lines, elements, article = blocks(page or "")
                contents.append(xxhash.xxh64_intdigest("\n".join(lines)) - (1 << 63))
                places = {digest: (start - article.start, article.stop - end) for digest, start, end in subtrees(lines, elements)}
                found.append([{"subtree": digest, "before": before, "after": after} for digest, (before, after) in places.items()])
            yield pa.record_batch({"host": batch.column("host"), "page": batch.column("page"), "content": pa.array(contents, pa.int64()), "subtrees": pa.array(found, PLACED)})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts, found, articles = [], [], []
            for page in batch.column("html").to_pylist():
                lines, elements, article = blocks(page or "")
                # no block has a line break; the shuffle alone compresses texts by much less
                texts.append(zlib.compress("\n".join(lines).encode(), 1))
                found.append([number for element in subtrees(lines, elements) for number in element])
                articles.append([article.start, article.stop])
            columns = {name: batch.column(name) for name in ("url", "host", "page")}
            yield pa.record_batch({"page_id": batch.column("page_id").cast(pa.int64()), **columns, "blocks": pa.array(texts, pa.binary()), "subtrees": pa.array(found, pa.list_(pa.int64())), "article": pa.array(articles, pa.list_(pa.int32()))})

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, size, start = [], 0, 0
            for end, row in enumerate(zip(*(batch.column(name) for name in ("blocks", "subtrees", "article", "shared")), strict=True), 1):
                text, found, article, shared = (value.as_py() for value in row)
                lines = zlib.decompress(text).decode().split("\n")
                if shared:
                    lines = without_template(lines, list(zip(found[::3], found[1::3], found[2::3], strict=True)), range(*article), dict(shared))
                texts.append("\n\n".join(lines))
                size += len(texts[-1])
                if size >= SLICE_BYTES or end == batch.num_rows:
                    done = batch.slice(start, end - start)
                    yield pa.record_batch({"page_id": done.column("page_id"), "url": done.column("url"), "text": pa.array(texts, pa.string())})
                    texts, size, start = [], 0, end

    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    rows = pages.select("page_id", "url", "html", host.alias("host"), F.xxhash64("html").alias("page"))
    found = stored(rows.select("host", "page", "html").mapInArrow(find, "host string, page long, content long, subtrees array<struct<subtree: long, before: int, after: int>>"), "subtrees")
    each = found.select("host", "page", "content", F.inline("subtrees"))
    # copies of a page count once
    once = each.groupBy("host", "subtree", "content").agg(F.min("before").alias("before"), F.min("after").alias("after"))
    ends = [F.percentile(side, [*SAME_PLACE]) for side in ("before", "after")]
    steady = (ends[0][0] == ends[0][1]) | (ends[1][0] == ends[1][1])
    counted = once.groupBy("host", "subtree").agg(F.count("*").alias("n"), steady.alias("steady")).where(F.col("n") >= TEMPLATE_PAGES)
    recurring = counted.select("host", "subtree", (F.col("steady") & (F.col("n") >= ARTICLE_TEMPLATE_PAGES)).alias("anywhere"))
    of_page = F.map_from_entries(F.collect_set(F.struct("subtree", "anywhere"))).alias("shared")
    shared = each.join(recurring, ["host", "subtree"]).groupBy("host", "page").agg(of_page)
    # only the blocks move to their templates, not the markup; hashed, so that they are neither sorted nor spilled
    texts = rows.mapInArrow(read, "page_id long, url string, host string, page long, blocks binary, subtrees array<long>, article array<int>")
    cleaned = texts.join(shared.hint("shuffle_hash"), ["host", "page"], "left").drop("host", "page").mapInArrow(clean, "page_id long, url string, text string")
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))
