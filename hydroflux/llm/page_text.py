"""Main text of web pages, with site templates found by counting element subtrees per host.

Menus, footers and notices are the same on many pages of a site. Every page's element subtrees
are hashed and counted per host; subtrees that recur over many different pages of the host are
deleted, besides what its tags or names already mark as no content.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroflux.llm.frames import materialised, packed, table, text_of

#: A subtree is site template if this many different pages of a host have it, whatever the host's size.
MIN_PAGES = 5

#: Templates of up to this many subtree hashes are sent to every executor. Beyond that, the pages'
#: subtrees are joined with them.
BROADCAST_HASHES = 1_000_000

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|[!?/][^>]*(?:>|\Z))""", re.S)
_CLASSES = re.compile(r"""\b(?:class|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_IDS = re.compile(r"""\bid\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Elements whose content is raw text, elements without content, and elements that are no article text.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
NO_TEXT = RAW | set("head nav aside footer form button select svg canvas object audio video menu dialog".split())
CONTAINERS = set("div section ul ol dl table main article header figure blockquote details body html".split()) | (NO_TEXT - RAW)
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption figcaption pre address hr summary".split())
#: Elements that start inside a paragraph without ending it.
INLINE = set("button select svg canvas object audio video".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Open elements that end, without an end tag, where another one starts.
ENDED_BY = {name: {"p"} for name in BLOCKS - INLINE} | {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"caption", "tr", "td", "th"}}
ENDED_BY |= {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}} | {name: {"p"} | HEADINGS for name in HEADINGS}
ENDED_BY |= {name: {"thead", "tbody", "tfoot", "caption", "tr"} for name in ("thead", "tbody", "tfoot")}
#: Words in class, id and role names that mark menus, adverts, notices and reader comments.
NO_TEXT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|alert|comments?|disqus|repl(?:y|ies)|"
    r"sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|share|sharing|social|newsletter|subscribe|related|popup|modal)(?=$|[\s_-])",
    re.I,
)


def _values(pattern: re.Pattern[str], attributes: str) -> str:
    """The values of the attributes that a pattern finds, in one line."""
    return " ".join(v.strip("\"'") for v in pattern.findall(attributes))


class Page:
    """Text blocks of a page, each with the element subtree around it.

    ``blocks`` holds the text, whether it lies in the article, and the number of its innermost subtree;
    ``trees`` the subtrees' hashes, which differ between hosts, and ``parents`` the number of the subtree
    around each. A hash is made from the element's own texts and the hashes of the elements in it. What
    tags or names exclude has no block but a subtree; elements smaller than a container, left out by their
    names, have neither.
    """

    def __init__(self, html: str, host: str = "") -> None:
        self._host = host
        self.blocks: list[tuple[str, str, int]] = []
        self.trees: list[int] = []
        self.parents: list[int] = []
        self._text: list[str] = []
        # Name, number, whether it is left out, "article", "main" or "" around it, names, and content, from the outside in.
        self._open: list[tuple[str, int, bool, str, str, list[str]]] = [("", -1, False, "", "", [])]
        self._opened: dict[str, int] = defaultdict(int)
        # Per open container, the smaller elements open in it with whether their text is left out, and their number by name.
        self._inner: list[tuple[list[tuple[str, bool]], dict[str, int]]] = [([("", False)], defaultdict(int))]
        at = 0
        while True:
            m = _TAG.search(html, at)
            if not self._inner[-1][0][-1][1]:
                self._text.append(html[at : m.start() if m else len(html)])
            if not m:
                break
            at = m.end()
            if name := (m[2] or "").lower():
                if name in RAW and not m[1]:
                    end = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
                    at = end.end() if end else len(html)
                elif m[1]:
                    self._close(name)
                else:
                    self._start(name, m[3])
        self._flush()
        while len(self._open) > 1:
            self._close(self._open[-1][0])

    def _flush(self) -> None:
        text = " ".join(unescape("".join(self._text)).split())
        self._text.clear()
        if text:
            _, number, out, place, _, content = self._open[-1]
            content.append(text)
            if not out:
                self.blocks.append((text, place, number))

    def _start(self, name: str, attributes: str) -> None:
        if name == "br":
            self._text.append(" ")
        if name in BLOCKS:
            self._flush()
        if name in ENDED_BY:
            self._end(ENDED_BY[name])
        if name in CONTAINERS:
            names = _values(_NAMES, attributes)
            _, parent, left_out, place, _, _ = self._open[-1]
            root = name in ("article", "main", "body", "html")
            # The id of a section is mostly made from its heading, as in "related-work"; it must be a marking word alone.
            marking = _values(_CLASSES, attributes) if name == "section" else names
            marked = bool(NO_TEXT_NAMES.search(marking)) or name == "section" and bool(NO_TEXT_NAMES.fullmatch(_values(_IDS, attributes)))
            out = name in NO_TEXT or name == "header" and not place or not root and marked
            place = "article" if "article" in (name, place) else "main" if "main" in (name, place) else ""
            self._open.append((name, len(self.trees), out or left_out, place, names, []))
            self._opened[name] += 1
            self.trees.append(0)
            self.parents.append(parent)
            self._inner.append(([("", self._inner[-1][0][-1][1])], defaultdict(int)))
        elif name not in VOID and not attributes.endswith("/"):
            inner, number = self._inner[-1]
            inner.append((name, inner[-1][1] or bool(attributes) and self._marks(name, attributes)))
            number[name] += 1

    def _marks(self, name: str, attributes: str) -> bool:
        """Whether the names of an element smaller than a container mark it as no article text."""

        def found(pattern: re.Pattern[str]) -> bool:
            return bool(NO_TEXT_NAMES.search(_values(pattern, attributes)))

        if not found(_NAMES):
            return False
        around = {name, *(n for _, number in self._inner for n, k in number.items() if k)}
        # Names in program listings mark syntax, such as comments; ids of headings are mostly their own words.
        return not around & {"pre", "code"} and (not around & HEADINGS or found(_CLASSES))

    def _end(self, names: Collection[str]) -> None:
        """End all of these elements in the current container, with what is open inside them."""
        inner, number = self._inner[-1]
        while any(number[n] for n in names):
            number[inner.pop()[0]] -= 1

    def _close(self, name: str) -> None:
        if name in BLOCKS:
            self._flush()
        if name not in CONTAINERS:
            inner, number = self._inner[-1]
            last = "" if number[name] else name
            while last != name:
                last = inner.pop()[0]
                number[last] -= 1
        elif self._opened[name]:
            while True:
                self._inner.pop()
                tag, number, _, _, names, content = self._open.pop()
                self._opened[tag] -= 1
                tree = xxhash.xxh3_64_intdigest("\0".join([self._host, tag, names, *content]).encode("utf-8", "replace")) >> 1
                self.trees[number] = tree
                if content:
                    self._open[-1][5].append(f"\1{tree}")
                if tag == name:
                    return

    def text(self, template: Collection[int] = frozenset()) -> str:
        """The article's blocks outside the template; the whole page's where it marks no article."""
        places = {place for _, place, _ in self.blocks}
        wanted = "article" if "article" in places else "main" if "main" in places else ""
        deleted = [False]
        for tree, parent in zip(self.trees, self.parents):
            deleted.append(deleted[parent + 1] or tree in template)
        return "\n\n".join(t for t, place, number in self.blocks if place == wanted and not deleted[number + 1])


def host_of(url: str):
    """The host of a URL column, in lower case; empty without one."""
    return F.lower(F.regexp_extract(text_of(url), r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def site_templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``tree``, the hashes of subtrees that recur over the pages of a host.

    Pages with the same article text count once, so copies of a page are no template.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees, texts = [], []
            for host, html_ in zip(batch["host"].to_pylist(), batch["html"]):
                page = Page(html_.as_py(), host)
                own = xxhash.xxh3_64_intdigest(page.text().encode("utf-8", "replace")) >> 1
                found = set(page.trees)
                trees += found
                texts += [own] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(trees, pa.int64()), pa.array(texts, pa.int64())], ["tree", "page"])

    df = pages.select(host_of(url).alias("host"), text_of(html).alias("html"))
    seen = df.mapInArrow(run, "tree bigint, page bigint").distinct().groupBy("tree").agg(F.count("*").alias("pages"))
    return seen.where(F.col("pages") >= MIN_PAGES).select("tree")


def _templates_by_page(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """``page`` and ``template``, the template subtrees in it, from ``page``, ``host`` and ``html``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, trees = [], []
            for key, host, html in zip(batch["page"].to_pylist(), batch["host"].to_pylist(), batch["html"]):
                found = set(Page(html.as_py(), host).trees)
                keys += [key] * len(found)
                trees += found
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(trees, pa.int64())], ["page", "tree"])

    return pages.mapInArrow(run, "page bigint, tree bigint").join(templates, "tree").groupBy("page").agg(F.collect_set("tree").alias("template"))


def page_texts(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``row`` (all input columns as a struct) and the page's main ``text``.

    Null or empty html gives an empty text. Blocks are joined by an empty line; white space
    within a block is one space.
    """
    templates = materialised(site_templates(pages, url, html), "templates")
    df = packed(pages, host=host_of(url))
    shared = None
    if templates.count() <= BROADCAST_HASHES:
        # Sorted, with an end mark above every hash, so that a search always lands on an entry.
        hashes = np.sort(np.append(templates.toArrow()["tree"].to_numpy(), np.iinfo(np.int64).max))
        shared = pages.sparkSession.sparkContext.broadcast(hashes)
    else:
        key = F.xxhash64(host_of(url), text_of(html))
        found = _templates_by_page(pages.select(key.alias("page"), host_of(url).alias("host"), text_of(html).alias("html")), templates)
        df = packed(pages, host=host_of(url), own=key).join(found, F.col("own") == F.col("page"), "left").select("row", "host", "template")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for k, (html_, host) in enumerate(zip(batch["row"].field(html), batch["host"].to_pylist())):
                page = Page(html_.as_py() or "", host)
                if shared is None:
                    template = set(batch["template"][k].as_py() or ())
                else:
                    trees = np.array(page.trees, np.int64)
                    template = set(trees[shared.value[np.searchsorted(shared.value, trees)] == trees].tolist())
                texts.append(page.text(template).encode("utf-8", "replace").decode())
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])

    return df.mapInArrow(run, f"row {df.schema['row'].dataType.simpleString()}, text string")


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    df = page_texts(table(spark, root, "pages").select("page_id", "url", "html"))
    return df.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
