"""Main text of web pages: remove what a site repeats on many pages, and what markup names as no article.

Element subtrees are hashed and counted per host in Spark. One found on many
pages of its host is part of the site's template and is deleted. Menus or
adverts that differ on each page never recur, so elements that their tag, role
or class names as such go as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrid.llm.storage import column, map_batches, stored

#: A subtree belongs to the template if this share of a host's pages has it, and so many pages at least.
PAGES_SHARE, MIN_PAGES = 0.05, 5

DROPPED_TAGS = frozenset("head script style noscript template nav footer aside form iframe object svg canvas "
                         "button select textarea dialog menu audio video".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu form".split())
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo cookie cookies consent gdpr notice newsletter subscribe "
    "popup modal overlay sidebar menu navbar nav navigation breadcrumb breadcrumbs pagination footer comment comments "
    "disqus share sharing social related widget toolbar".split())
MAIN_TAGS = frozenset({"article", "main"})
#: Names that drop even an article: readers' comments are often articles of their own.
DROPPED_ARTICLES = frozenset({"comment", "comments"})
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong "
                   "sub sup time tt u var wbr".split())
#: Running text; such a subtree inside an article is never taken for template.
CONTENT = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd table tbody thead tr td th figure figcaption".split())
#: An opening tag of the group ends an open element of the same group.
ENDS = {**{t: "p" for t in CONTENT | {"div", "section", "article", "main", "footer", "header", "nav", "aside", "form", "hr"}},
        "li": "li", "tr": "tr", "td": "td", "th": "td", "dt": "dt", "dd": "dt", "option": "option"}

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>|<[a-zA-Z/!?][^>]*\Z""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|(hidden)\b""")


@dataclass
class Element:
    tag: str
    parent: int
    start: int
    end: int = -1
    main: bool = False
    dropped: bool = False


def _is_dropped(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in DROPPED_TAGS or tag == "header" and not in_main:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    for name, *values, hidden in _ATTRIBUTE.findall(attributes):
        value = "".join(values).lower()
        if hidden or name.lower() == "hidden" or name.lower() == "aria-hidden" and value == "true" \
                or name.lower() == "style" and re.search(r"display\s*:\s*none", value) \
                or name.lower() == "role" and value in DROPPED_ROLES:
            return True
        # Whole names only: "no-sidebar" says that there is none.
        if name.lower() in ("class", "id") and not (DROPPED_ARTICLES if tag in MAIN_TAGS else DROPPED_NAMES).isdisjoint(value.split()):
            return True
    return False


def parse(html: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Elements in order of their start, and runs of (element, text); a block's edge is a run of one space.

    Forgives what browsers do: elements left open, stray end tags, markup cut off at the end."""
    elements = [Element("", 0, 0)]
    runs: list[tuple[int, str]] = []
    open_, open_tags = [0], Counter({"": 1})
    at = 0

    def close(depth: int, end: int) -> None:
        while len(open_) > depth:
            last = elements[open_.pop()]
            last.end = end
            open_tags[last.tag] -= 1

    while found := _MARKUP.search(html, at):
        if found.start() > at:
            runs.append((open_[-1], unescape(html[at:found.start()])))
        at = found.end()
        slash, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            runs.append((open_[-1], " "))
        if slash:
            if open_tags[tag]:  # a stray end tag ends nothing
                close(next(d for d in range(len(open_) - 1, 0, -1) if elements[open_[d]].tag == tag), at)
            continue
        if group := ENDS.get(tag):
            for depth in range(len(open_) - 1, 0, -1):
                above = elements[open_[depth]].tag
                if above == group or group != "p" and ENDS.get(above) == group:
                    close(depth, found.start())
                    break
                if above not in INLINE:
                    break
        if tag in VOID or attributes.endswith("/") and tag not in CONTENT:
            continue
        parent = elements[open_[-1]]
        main = parent.main or tag in MAIN_TAGS
        elements.append(Element(tag, open_[-1], found.start(), main=main,
                                dropped=parent.dropped or _is_dropped(tag, attributes, parent.main)))
        open_.append(len(elements) - 1)
        open_tags[tag] += 1
        if tag in ("script", "style", "textarea", "title"):
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
    if at < len(html):
        runs.append((open_[-1], unescape(html[at:])))
    close(0, len(html))
    return elements, runs


def _template_candidates(html: str, elements: list[Element]) -> Iterator[tuple[int, int]]:
    """(element, hash of its subtree) for all that could be part of a site's template."""
    for i, e in enumerate(elements):
        if e.tag and e.tag not in ("html", "body", *MAIN_TAGS) and e.tag not in INLINE and not e.dropped \
                and not (e.main and e.tag in CONTENT):
            yield i, xxhash.xxh64_intdigest(html[e.start:e.end].encode("utf-8", "replace")) - (1 << 63)


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """The page's main text without the subtrees whose hashes are in ``template``."""
    html = html or ""
    elements, runs = parse(html)
    if template:
        for i, digest in _template_candidates(html, elements):
            elements[i].dropped = digest in template
        for e in elements[1:]:
            e.dropped = e.dropped or elements[e.parent].dropped
    has_main = any(e.main and not e.dropped for e in elements)
    return " ".join("".join(text for i, text in runs
                            if not elements[i].dropped and (elements[i].main or not has_main) or text == " ").split())


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) of every page: its article's text, in page order, with single spaces.

    If a page marks an article or main part, the text comes from there, and
    only containers in it can be template; paragraphs and lists stay, however
    many pages share them. A missing page gives an empty text, a missing or odd
    address belongs to one host without a name. One row per input row, repeated
    ones included; other columns are not read.

    A host's template holds at most an average page's elements divided by
    PAGES_SHARE, so a large host costs no more than a small one. The templates
    are stored, so that Spark knows their size and broadcasts them if they are
    small; otherwise pages are joined by host and large hosts are split."""
    given = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                         F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][^:]*://([^/?#:]+)", 1)), F.lit("")).alias("host"))

    def subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(host, digest) for host, html in zip(batch["host"], batch["html"]) if html
                    for digest in {d for _, d in _template_candidates(html, parse(html)[0])}]
            yield pd.DataFrame(rows, columns=["host", "digest"])

    counts = map_batches(given.select("host", "html"), subtrees, "host string, digest long").groupBy("host", "digest").count()
    sizes = given.groupBy("host").agg(F.count("*").alias("pages"))
    many = F.greatest(F.lit(MIN_PAGES), F.col("pages") * PAGES_SHARE)
    templates = stored(counts.where(F.col("count") >= MIN_PAGES).join(sizes, "host").where(F.col("count") >= many)
                       .groupBy("host").agg(F.collect_list("digest").alias("template")), "templates")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = {host: frozenset(t) if t is not None else frozenset()
                     for host, t in batch.drop_duplicates("host")[["host", "template"]].itertuples(index=False)}
            texts = [main_text(html, known[host]) for host, html in zip(batch["host"], batch["html"])]
            yield batch[["id", "url"]].assign(text=texts)

    return map_batches(given.join(templates, "host", "left"), extract, f"id {column(given, 'id')}, url string, text string") \
        .withColumnRenamed("id", id_col).withColumnRenamed("url", url_col)
