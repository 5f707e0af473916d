"""Main text of web pages, by what their site repeats and by their markup.

Outside the article, a page is a stream of words.  The streams of a site are put into a
suffix array: all their suffixes, sorted, with the number of words that each has in common
with the one before.  Neighbours that begin with the same words show the long strings that
the site repeats, of any length, and on how many pages.  A block of text that one such string
covers for the most part is boilerplate.  What is left is the page's own, and is kept unless
its markup says that it is a menu, notice, advert or the like, or stands beside a marked article.

Pages with the same longest block of their own are copies of one text and count once, so a
text doesn't become boilerplate by being copied.  Text in an article or main element is kept in
any case.  The pages of a large site are dealt at random into parts of some thousands, each with
a suffix array and judged by its own pages.  A page without html, or without main text, gives
an empty text.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicode.llm.batches import slices
from lexicode.llm.url_filter import split_url
from lexicode.llm.words import NOT_SPACE, mix, split_words
from lexicode.session import written

#: Words that a repeated string has at least.
DEPTH = 6

#: A string is boilerplate on more than this share of a site's pages, and on two at least.
LEAST_SHARE = 0.01

#: A block on more than this share of a site's pages doesn't tell which pages are copies.
COMMON_SHARE = 0.1

#: Words in a suffix array, about; larger sites have several.
PART_WORDS = 1 << 19

#: A comment, a tag, other markup, or text.
PIECE = re.compile(
    r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*+)>"
    r"|<[!?][^>]*>|[^<]+|<", re.S)
MARKS = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Elements whose content is no text.
NO_TEXT = {"script", "style", "title", "textarea", "xmp", "noembed", "noframes"}

#: Elements without an end.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: Elements within a line; all others begin and end a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
    "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr",
}

#: Elements that end where the next of their kind begins.
SIBLINGS = {"p", "li", "dt", "dd", "option", "tr", "td", "th"}

#: Elements beside the main text.  A header within an article belongs to it.
BESIDE = {
    "aside", "button", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav", "noscript",
    "object", "select", "svg", "template",
}
MAIN = {"article", "main"}

#: Words in a class, id or role that mark an element beside the main text.
BESIDE_MARKS = {
    "ad", "ads", "advert", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus",
    "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "search", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}


@dataclass
class Block:
    """text with single spaces; main: in an article; beside: marked as something else."""

    text: str
    main: bool
    beside: bool


def _marked(attributes: str) -> bool:
    return any(word in BESIDE_MARKS for found in MARKS.findall(attributes)
               for word in re.split(r"[\s_-]+", "".join(found).lower()))


def page_blocks(page: str) -> list[Block]:
    """The blocks of text of a page, in order."""
    blocks: list[Block] = []
    text: list[str] = []
    open_elements: list[tuple[str, bool, bool]] = []
    main = beside = False
    skip = None

    def end_block() -> None:
        joined = " ".join("".join(text).split())
        if joined:
            blocks.append(Block(joined, main, beside))
        text.clear()

    for found in PIECE.finditer(page):
        tag = found[2]
        if tag is None:
            piece = found[0]
            if skip is None and (piece[0] != "<" or piece == "<"):
                text.append(references.unescape(piece) if "&" in piece else piece)
            continue
        tag = tag.lower()
        if skip is not None:
            if found[1] and tag == skip:
                skip = None
            continue
        if tag not in INLINE:
            end_block()
        elif tag == "br":
            text.append(" ")
        if found[1]:
            for i in range(len(open_elements) - 1, -1, -1):
                if open_elements[i][0] == tag:
                    if tag in INLINE and (beside, main) != open_elements[i][1:]:
                        end_block()
                    beside, main = open_elements[i][1:]
                    del open_elements[i:]
                    break
            continue
        if tag in NO_TEXT:
            skip = tag
            continue
        if tag in EMPTY:
            continue
        if tag in SIBLINGS and open_elements and open_elements[-1][0] == tag:
            _, beside, main = open_elements.pop()  # its end was left out
        marked = tag in BESIDE and not (main and tag == "header") or found[3] and _marked(found[3])
        if tag in INLINE and not marked:
            continue
        if marked and not beside:
            end_block()
        open_elements.append((tag, beside, main))
        beside = beside or bool(marked)
        main = main or tag in MAIN
    end_block()
    return blocks


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page, the words outside its article as 32-bit hashes, and the size and number
    of each block there; the number is -1 if markup rules the block out."""
    for batch in batches:
        for part in slices(batch.column("html")):
            rows = batch.slice(*part)
            streams, sizes, numbers = [], [], []
            for page in rows.column("html").to_pylist():
                blocks = page_blocks(page) if page else []
                has_main = any(b.main and not b.beside for b in blocks)
                outside = [(i, b) for i, b in enumerate(blocks) if not b.main]
                streams.append(" ".join(b.text for _, b in outside))
                sizes.append([b.text.count(" ") + 1 for _, b in outside])
                numbers.append([-1 if has_main or b.beside else i for i, b in outside])
            words = split_words(pa.array(streams, pa.string()), NOT_SPACE)
            codes = words.hashes.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("site"), rows.column("page"), pa.array(np.diff(words.first)),
                 pa.array([codes[a:b].tobytes() for a, b in zip(words.first, words.first[1:])], pa.binary()),
                 pa.array(sizes, pa.list_(pa.int32())), pa.array(numbers, pa.list_(pa.int32()))],
                ["site", "page", "n_words", "words", "sizes", "numbers"])


def suffix_array(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each suffix starts, in sorted order, and how many letters it shares with the one before.

    Each round compares twice as many letters, by the ranks of the round before, and sorts
    only the suffixes that are still equal to others.
    """
    n = len(letters)
    order = np.argsort(letters, kind="stable")
    rank = np.full(n + 1, -1, np.int32)  # the last is for the end
    place, key, ranks, width = np.arange(n), letters[order], [], 1
    while True:
        new = np.ones(len(place) + 1, bool)
        new[1:-1] = key[1:] != key[:-1]
        rank[order[place]] = np.maximum.accumulate(np.where(new[:-1], place, 0))
        ranks.append(rank.copy())
        place = place[~(new[:-1] & new[1:])]
        if not len(place):
            break
        start = order[place]
        key = rank[start].astype(np.int64) * (n + 1) + rank[np.minimum(start + width, n)] + 1
        again = np.argsort(key, kind="stable")
        order[place], key = start[again], key[again]
        width *= 2
    common = np.zeros(n, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        same = ranks[level][order[1:] + common[1:]] == ranks[level][order[:-1] + common[1:]]
        common[1:] += same * (1 << level)
    return order, common


def repeated_lengths(order: np.ndarray, common: np.ndarray, text: np.ndarray, least: np.ndarray) -> np.ndarray:
    """For each place, the length of a longest string from there that enough texts have, or 0.

    text: the number of the text at each place; least: how many texts must have a string from
    there.  Lengths are looked for from DEPTH on, in steps that double.
    """
    out, depth = np.zeros(len(order), np.int64), DEPTH
    while True:
        starts = np.flatnonzero(common < depth)
        sizes = np.diff(np.append(starts, len(order)))
        starts, sizes = starts[sizes > 1], sizes[sizes > 1]
        if not len(starts):
            return out
        run = np.repeat(np.arange(len(starts)), sizes)
        at = np.arange(len(run)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        texts = text.max() + 1
        held = np.bincount(np.unique(run * texts + text[order[at]]) // texts, minlength=len(starts))
        shared = common[at]
        shared[np.cumsum(sizes) - sizes] = len(order)
        length = np.minimum.reduceat(shared, np.cumsum(sizes) - sizes)
        found = (held >= least[order[starts]])[run]
        if not found.any():
            return out
        out[order[at[found]]] = length[run[found]]
        depth *= 2


def own_blocks(streams: list[np.ndarray], sites: np.ndarray, sizes: list[np.ndarray],
               numbers: list[np.ndarray]) -> list[np.ndarray]:
    """For each page, the numbers of the blocks that its site doesn't repeat.

    streams: the pages' words; sites: a number for each page's site, in order.
    """
    n = len(streams)
    ends = np.cumsum([len(x) + 1 for x in streams])
    page = np.repeat(np.arange(n), np.diff(ends, prepend=0))
    # A letter of its own ends each page, so no string goes on to the next.
    letters = np.concatenate([x for i, words in enumerate(streams) for x in (
        words.astype(np.uint64) | np.uint64(int(sites[i]) << 32), np.array([1 << 63 | i], np.uint64))])
    size, number = np.concatenate(sizes).astype(np.int64), np.concatenate(numbers)
    of = np.repeat(np.arange(n), [len(x) for x in sizes])
    start = np.cumsum(size) - size + of
    if not len(size):
        return [np.zeros(0, np.int32)] * n

    # Copies have the same text number: that of their longest block which is not on most pages.
    pages = np.bincount(sites)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(letters))))
    _, block, count = np.unique(total[start + size] - total[start], return_inverse=True, return_counts=True)
    open_ = np.flatnonzero(number >= 0)
    often = (count[block] > 1) & (count[block] > COMMON_SHARE * pages[sites[of]])
    open_ = open_[np.lexsort((block[open_], -size[open_], often[open_], of[open_]))]
    with_open, first = np.unique(of[open_], return_index=True)
    text = np.arange(n) + len(count)
    text[with_open] = block[open_[first]]
    _, one, text = np.unique(text, return_index=True, return_inverse=True)
    texts = np.bincount(sites[one], minlength=len(pages))
    least = np.maximum(2, np.floor(texts * LEAST_SHARE).astype(np.int64) + 1)

    order, common = suffix_array(letters)
    length = repeated_lengths(order, common, text[page], least[sites[page]])
    # The most words of each block that one string covers, from before the block or within it.
    place = np.arange(len(letters))
    reach = np.maximum.accumulate(place + length)
    end = start + size
    before = np.where(start > 0, np.minimum(reach[start - 1], end) - start, 0)
    block_of = np.repeat(np.arange(len(size)), size)
    inside = place[np.arange(len(block_of)) + of[block_of]]
    within = np.maximum.reduceat(np.minimum(inside + length[inside], end[block_of]) - inside, np.cumsum(size) - size)
    own = (number >= 0) & (np.maximum(before, within) * 2 < size)
    return np.split(number[own], np.cumsum(np.bincount(of[own], minlength=n))[:-1])


def _own_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """own_blocks of pages sorted by site, part and page, for whole parts together."""
    def judged(rows: list[tuple]) -> pa.RecordBatch:
        _, pages, words, sizes, numbers = zip(*rows)
        new = [a[0] != b[0] for a, b in zip(rows[1:], rows)]
        found = own_blocks([np.frombuffer(x, np.uint32) for x in words], np.cumsum([0, *new]),
                           [np.array(x, np.int32) for x in sizes], [np.array(x, np.int32) for x in numbers])
        return pa.RecordBatch.from_arrays(
            [pa.array(pages, pa.int64()), pa.array(found, pa.list_(pa.int32()))], ["page", "unique_blocks"])

    waiting, size = [], 0
    for batch in batches:
        for site, part, page, *row in zip(*(batch.column(c).to_pylist() for c in (
                "site", "part", "page", "words", "sizes", "numbers"))):
            if waiting and waiting[-1][:2] == ((site, part), page):
                continue  # a repeated row
            if size >= PART_WORDS and waiting[-1][0] != (site, part):
                yield judged(waiting)
                waiting, size = [], 0
            waiting.append(((site, part), page, *row))
            size += len(row[0]) // 4 + 1
    if waiting:
        yield judged(waiting)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, unique in zip(batch.column("html"), batch.column("unique_blocks").to_pylist()):
            page, unique = page.as_py(), set(unique or ())
            texts.append("\n".join(b.text for i, b in enumerate(page_blocks(page) if page else [])
                                   if b.main and not b.beside or i in unique))
        yield batch.drop_columns(["html", "unique_blocks"]).append_column("main_text", pa.array(texts, pa.string()))


def unique_blocks(pages: DataFrame) -> DataFrame:
    """(page, unique_blocks): blocks outside an article that may be main text and are not
    repeated within their site.  pages has site, html and page, a hash that tells pages apart."""
    streams = written(pages.mapInArrow(
        _streams, "site string, page bigint, n_words bigint, words binary, sizes array<int>, numbers array<int>"),
        "page_streams")
    parts = streams.groupBy("site").agg((1 + F.floor(F.sum("n_words") / PART_WORDS)).alias("parts")).where("parts > 1")
    return (streams.join(parts.withColumnRenamed("site", "in_site"), F.col("site") == F.col("in_site"), "left")
            .withColumn("part", F.pmod(F.xxhash64("page"), F.coalesce("parts", F.lit(1))))
            .select("site", "part", "page", "words", "sizes", "numbers")
            .repartition("site", "part").sortWithinPartitions("site", "part", "page")
            .mapInArrow(_own_blocks, "page bigint, unique_blocks array<int>").where(F.size("unique_blocks") > 0))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """pages with the column text instead of html."""
    page = F.xxhash64(url, html)
    host, _ = split_url(F.col(url))
    found = written(unique_blocks(pages.select(host.alias("site"), page.alias("page"), F.col(html).alias("html"))),
                    "unique_blocks").toDF("page_", "unique_blocks")
    others = [c for c in pages.columns if c not in (html, "text")]
    number = [f"c{i}" for i in range(len(others))]
    joined = (pages.select(*(F.col(c).alias(n) for c, n in zip(others, number)),
                           F.col(html).alias("html"), page.alias("page"))
              .join(found, F.col("page") == F.col("page_"), "left").select(*number, "html", "unique_blocks"))
    fields = "".join(f"{n} {pages.schema[c].dataType.simpleString()}, " for c, n in zip(others, number))
    return joined.mapInArrow(_texts, f"{fields}main_text string").toDF(*others, "text")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
