"""The main text of web pages.

Menus, adverts, notices and footers recur on many pages of a host, articles do
not.  The pages of a host are therefore read together: their words form one
stream, a suffix array brings equal strings next to each other, and blocks that
consist mostly of strings found on several different pages are removed.  Large
hosts are read in groups, but the pages of a string are counted on the whole
host.  What stays is checked against the markup, which also knows what does not
recur, such as reader comments, and the elements of hosts that have a single page.

Text inside an ``article`` or ``main`` element is kept even if it recurs, since
copies of an article may lie on one host; it needs no comparison.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.llm.common import checkpoint, lookup, text_or_empty
from valora.sources.tables import read_table

# Words of a string that recurs, and the share of a host's pages it must be on, two at least.
RUN = 5
PAGE_SHARE = 0.01
# Pages read together; larger hosts are dealt into groups of about this size by a hash.
GROUP_PAGES = 1000

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<unread>script|style|title|noscript|template|textarea|select|iframe|svg|object)\b[^>]*+>.*?(?:</(?P=unread)\s*+>|\Z)"
    r"|<[!?][^>]*+>"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>])*+)>",
    re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6
head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
LISTS = frozenset("ul ol menu".split())
# Elements, and words in class, id or role, that hold something other than the article.
OTHER_ELEMENTS = frozenset("aside button dialog footer form head menu nav".split())
OTHER_NAMES = frozenset("""
ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login menu
nav navbar navigation newsletter notice notices pagination popup promo related replies reply search share sharing sidebar signup social
sponsor sponsored subscribe toolbar widget
""".split())
# Outside an article, headers belong to the page.
HEADERS = frozenset("header masthead".split())
ABOUT_LAYOUT = re.compile(r"(?:has|with|no|without)[-_]", re.IGNORECASE)


def _names(attributes: str) -> set[str]:
    """The words in class, id and role; names such as ``has-sidebar`` describe the layout only."""
    found = [name for values in NAMES.findall(attributes) for name in "".join(values).split() if not ABOUT_LAYOUT.match(name)]
    return {word.lower() for name in found for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}


def _mark(name: str, attributes: str, around: str) -> str:
    """What an element holds: ``article``, ``other`` or, where the markup doesn't tell, nothing."""
    if around == "other" or name in OTHER_ELEMENTS:
        return "other"
    names = _names(attributes) if "=" in attributes and name not in ("html", "body") else set()
    if not OTHER_NAMES.isdisjoint(names) or not around and (name in HEADERS or not HEADERS.isdisjoint(names)):
        return "other"
    return "article" if name in ("article", "main") or "main" in names and "role" in attributes.lower() else around


def blocks(html: str) -> list[tuple[str, str]]:
    """The text blocks of a page in order, each with its mark.

    References are decoded, white space becomes one space, and blocks without text are left out.
    """
    found: list[tuple[str, str]] = []
    pieces: list[tuple[str, str]] = []
    opened: list[tuple[str, str]] = [("", "")]
    depth: Counter[str] = Counter()

    def close(name: str) -> None:
        while depth[name]:
            last, _ = opened.pop()
            depth[last] -= 1
            if last == name:
                break

    def flush() -> None:
        # An advert within a paragraph doesn't end the paragraph.
        for mark in dict.fromkeys(mark for _, mark in pieces):
            if text := " ".join("".join(piece for piece, own in pieces if own == mark).split()):
                found.append((text, mark))
        pieces.clear()

    at = 0
    for tag in MARKUP.finditer(html):
        pieces.append((unescape(html[at : tag.start()]), opened[-1][1]))
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name in BLOCKS:
            flush()
            if not tag["end"]:
                close("p")
                if name == "li" and next((n for n, _ in reversed(opened) if n in LISTS or n == "li"), "") == "li":
                    close("li")
        elif name == "br":
            pieces.append((" ", opened[-1][1]))
        if tag["end"]:
            close(name)
        elif name and name not in VOID:
            opened.append((name, _mark(name, tag["attributes"], opened[-1][1])))
            depth[name] += 1
    pieces.append((unescape(html[at:]), opened[-1][1]))
    flush()
    return found


def string_name(words: list[str]) -> int:
    """A number that stands for a string of words in all tasks."""
    return int.from_bytes(blake2b(" ".join(words).encode(), digest_size=8).digest(), "little", signed=True)


def recurring(streams: list[list[str]], pages: np.ndarray, known: set[int] | None = None) -> list[np.ndarray]:
    """For every word of each stream: whether it lies in a string of RUN words that is on several different ``pages``.

    The suffixes of all streams are sorted as far as RUN words decide, by
    doubling the length that their ranks cover.  A sign of its own after each
    stream keeps strings from reaching into the next one.  Where the streams are
    only some of a host's, ``known`` names the strings that recur on the host.
    """
    sizes = np.fromiter(map(len, streams), np.int64, len(streams)) + 1
    numbers: dict[str, int] = {}
    ends = np.cumsum(sizes)
    words = np.fromiter((n for i, stream in enumerate(streams) for n in (*[numbers.setdefault(w, len(numbers)) for w in stream], -1 - i)),
                        np.int64, int(ends[-1]) if len(ends) else 0)
    _, ranks = np.unique(words, return_inverse=True)
    covers = 1
    while covers < RUN:
        step = min(covers, RUN - covers)
        following = np.append(ranks, np.zeros(step, np.int64))[step:]
        _, ranks = np.unique(ranks * (len(words) + 1) + following, return_inverse=True)
        covers += step
    stream_of = np.repeat(np.arange(len(streams)), sizes)
    if known is None:
        owner = pages[stream_of]
        order = np.lexsort((owner, ranks))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (ranks[order][1:] != ranks[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        often = (np.bincount(ranks[order][fresh], minlength=1) >= least_pages(len(np.unique(pages))))[ranks]
    else:
        _, firsts = np.unique(ranks, return_index=True)
        within = firsts - (ends - sizes)[stream_of[firsts]]
        strings = (streams[i][at : at + RUN] for i, at in zip(stream_of[firsts].tolist(), within.tolist()))
        often = np.fromiter((len(string) == RUN and string_name(string) in known for string in strings), bool, len(firsts))[ranks]
    edges = np.zeros(len(words) + RUN + 1, np.int64)
    edges[: len(words)] += often
    edges[RUN : len(words) + RUN] -= often
    covered = np.cumsum(edges)[: len(words)] > 0
    return [part[:-1] for part in np.split(covered, ends[:-1])] if len(ends) else []


def least_pages(n: int) -> float:
    """Different pages that a string must be on to recur on a host of ``n`` different pages."""
    return max(2, PAGE_SHARE * n)


PARSED = "struct<article: string, rest: array<struct<text: string, other: boolean>>>"


def _parsed(html: Column) -> Column:
    @F.arrow_udf(PARSED)
    def parse(pages: pa.Array) -> pa.Array:
        rows = []
        for page in pages.to_pylist():
            found = blocks(page)
            rows.append({"article": "\n\n".join(text for text, mark in found if mark == "article"),
                         "rest": [{"text": text, "other": mark == "other"} for text, mark in found if mark != "article"]})
        return pa.array(rows, pa.struct([("article", pa.string()),
                                         ("rest", pa.list_(pa.struct([("text", pa.string()), ("other", pa.bool_())])))]))

    return parse(html)


def _strings(html: Column) -> Column:
    """A number for the page's texts, equal for equal pages, and the names of the strings outside its article."""
    @F.arrow_udf("struct<page: bigint, strings: array<bigint>>")
    def name(pages: pa.Array) -> pa.Array:
        rows = []
        for page in pages.to_pylist():
            found = blocks(page)
            article, rest = ([text for text, mark in found if (mark == "article") == own] for own in (True, False))
            words = [word for text in rest for word in text.split()]
            strings = {string_name(words[at : at + RUN]) for at in range(len(words) - RUN + 1)}
            rows.append({"page": string_name(["\n\n".join(article), *(f"\n{text}" for text in rest)]), "strings": sorted(strings)})
        return pa.array(rows, pa.struct([("page", pa.int64()), ("strings", pa.list_(pa.int64()))]))

    return name(html)


def recurring_strings(named: DataFrame, large: DataFrame) -> DataFrame:
    """``host`` and ``known``, the names of all strings that recur on it, for every host of ``large``.

    A host has at most 1 / PAGE_SHARE times as many of them as its average page has strings.
    """
    own = named.join(F.broadcast(large.select("host")), "host", "left_semi")
    pages = checkpoint(own.select("host", _strings(F.col("html")).alias("_s")).select("host", "_s.page", "_s.strings").distinct())
    least = pages.groupBy("host").agg(F.greatest(F.lit(2), PAGE_SHARE * F.count("*")).alias("least"))
    counts = pages.select("host", F.explode("strings").alias("string")).groupBy("host", "string").agg(F.count("*").alias("n"))
    often = counts.join(F.broadcast(least), "host").filter("n >= least")
    return large.select("host").join(often.groupBy("host").agg(F.collect_list("string").alias("known")), "host", "left") \
        .select("host", F.coalesce("known", F.array().cast("array<bigint>")).alias("known"))


def _main_texts(group: pa.Table, host: pa.Table) -> pa.Table:
    articles, rests = group["article"].to_pylist(), group["rest"].to_pylist()
    # Equal pages are one page.
    seen: dict[tuple, int] = {}
    pages = [seen.setdefault((article, *(b["text"] for b in rest)), len(seen)) for article, rest in zip(articles, rests)]
    streams = [[word for block in rest for word in block["text"].split()] for rest in rests]
    known = set(host["known"][0].as_py()) if host.num_rows else None
    texts, removed = [], []
    for article, rest, covered in zip(articles, rests, recurring(streams, np.array(pages, np.int64), known)):
        kept, gone, at = [], 0, 0
        for block in rest:
            n = block["text"].count(" ") + 1
            if 2 * covered[at : at + n].sum() > n:
                gone += n
            elif not block["other"]:
                kept.append(block["text"])
            at += n
        texts.append(article or "\n\n".join(kept))
        removed.append(gone)
    return pa.table({"page_id": group["page_id"], "url": group["url"], "text": pa.array(texts, pa.string()),
                     "n_recurring": pa.array(removed, pa.int64())})


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and ``n_recurring`` (words removed since they recur on the host) of every row.

    Where a page marks its article, only that is its main text; elsewhere it is
    all that neither recurs nor is marked as something else.  Null, empty and
    textless pages give an empty text.  Repeated rows all stay and count as one
    page; pages without a host are compared with each other.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    hosts = pages.select(host.alias("host")).groupBy("host").agg(F.count("*").alias("n")).filter(F.col("n") > GROUP_PAGES)
    large = checkpoint(hosts.select("host", F.ceil(F.col("n") / GROUP_PAGES).alias("groups")))
    named = pages.select("page_id", "url", host.alias("host"), text_or_empty("html").alias("html"))
    dealt = lookup(named, large, ["host"]).withColumn("deal", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("groups", F.lit(1))))
    parsed = dealt.select("page_id", "url", "host", "deal", _parsed(F.col("html")).alias("_parsed")) \
        .select("page_id", "url", "host", "deal", "_parsed.*")
    # Each group of a large host gets the strings that recur on the whole host.
    known = large.join(recurring_strings(named, large), "host") \
        .select("host", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1)).alias("deal"), "known")
    kinds = dict(pages.select("page_id", "url").dtypes)
    return parsed.groupBy("host", "deal").cogroup(known.groupBy("host", "deal")).applyInArrow(
        _main_texts, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_recurring bigint")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    found = extract(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"), "n_recurring")
