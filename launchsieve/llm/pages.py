"""Main text of web pages, found by agreement among the pages of a host.

Every page names the container that holds its prose, as a path of tags and classes
without numbers. The pages of a host vote on these paths, and each page is then read
again at the path that won, so a page with little text of its own is cut like its
neighbours. A page without that path is cut at its own container.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchsieve.llm.scratch import Scratch

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that run on inside a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Blocks that hold prose; text elsewhere counts as prose only if it is long.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre td th dd dt figcaption caption summary".split())
#: Open elements that the start of another one ends, and those that shield what is open around them.
CLOSES = {tag: frozenset(ended.split()) for tag, ended in {"li": "li", "tr": "tr td th", "td": "td th", "th": "td th", "dt": "dt dd", "dd": "dt dd"}.items()}
LISTS = frozenset("ul ol dl table".split())
SCOPES = frozenset("div section article main td th li body ul ol table blockquote nav footer header aside form".split())
#: Elements that never belong to an article.
REMOVED = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu audio video map".split()
)
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
#: Words in classes and ids that mark parts around an article.
MARKS = frozenset(
    """ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner nav navbar navigation menu
    submenu sidebar breadcrumb breadcrumbs footer masthead comment comments commentlist reply replies respond disqus discussion cookie
    cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login share sharing social
    related recommended recommendations widget widgets search pagination pager toolbar""".split()
)
#: Elements that a class never removes, and words that make a class describe the page's layout.
KEPT = frozenset({"html", "body", "main"})
LAYOUT = frozenset({"has", "with", "no", "without"})
LONG = 80  # characters from which text outside prose blocks counts as prose
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBERS = re.compile(r"[-_]*\d[\w-]*")


HEAD = frozenset("title style script noscript template meta link base".split())
GONE, HEADINGS_ONLY, READ = "gone", "headings only", "read"


class Block(NamedTuple):
    """One block of a page's text, the container it stands in, and how many of its characters are prose."""

    node: int
    text: str
    prose: int


class Open(NamedTuple):
    """An open element with what it takes over from those around it."""

    tag: str
    node: int = 0  # innermost container
    mode: str = READ
    article: bool = False
    link: bool = False
    prose: bool = False  # whether the innermost block usually holds prose


class Page(HTMLParser):
    """Containers and text blocks of one page; what surrounds an article is left out while reading."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.labels, self.blocks = [-1], [""], []
        self._open = [Open("")]
        self._text: list[str] = []
        self._linked = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            last, own = self._open[-1], len(text) - self._linked
            counts = own * 2 > len(text) and (last.prose or own >= LONG)
            self.blocks.append(Block(last.node, text, own if counts else 0))
        self._text, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self._end(frozenset({"head"}), frozenset({"body"}))
        if tag in VOID:
            if tag in ("br", "hr"):
                self._text.append(" ")
            return
        given = dict(attrs)
        if tag not in INLINE:
            self._end_block()
            self._end(frozenset({"p"}), SCOPES)
            self._end(CLOSES.get(tag, frozenset()), LISTS)
        around = self._open[-1]
        mode, article = around.mode, around.article or tag in ("article", "main")
        if tag in REMOVED or mode != GONE and _surrounds(tag, given):
            mode = GONE
        elif tag == "header" and mode == READ:
            mode = HEADINGS_ONLY if around.article else GONE
        elif tag in ("h1", "h2") and mode == HEADINGS_ONLY:
            mode = READ
        node, prose = around.node, around.prose
        if tag not in INLINE:
            prose = tag in PROSE
            if not prose and mode != GONE:
                classes = {_NUMBERS.sub("", name) for name in (given.get("class") or "").split()} - {""}
                self.parents.append(node)
                self.labels.append(".".join([tag, *sorted(classes)]))
                node = len(self.labels) - 1
        self._open.append(Open(tag, node, mode, article, around.link or tag == "a", prose))

    def _end(self, tags: frozenset[str], within: frozenset[str]) -> None:
        """End the innermost open element of ``tags`` unless one of ``within`` was opened in it."""
        if not tags:
            return
        for place in range(len(self._open) - 1, 0, -1):
            if self._open[place].tag in tags:
                del self._open[place:]
                return
            if self._open[place].tag in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._end(frozenset({tag}), SCOPES if tag in INLINE or tag == "p" else frozenset())

    def handle_data(self, data: str) -> None:
        if self._open[-1].mode == READ:
            self._text.append(data)
            if self._open[-1].link:
                self._linked += len(data.strip())

    def path(self, node: int) -> str:
        labels = []
        while node > 0:
            labels.append(self.labels[node])
            node = self.parents[node]
        return "/".join(reversed(labels))

    def container(self) -> tuple[int, int]:
        """The deepest of the containers that hold the most prose, and how much; the whole page if it has none."""
        held = [0] * len(self.parents)
        for block in self.blocks:
            held[block.node] += block.prose or -len(block.text)
        for node in range(len(held) - 1, 0, -1):
            held[self.parents[node]] += held[node]
        best = max(range(len(held)), key=lambda node: (held[node], node))
        return (best, held[best]) if held[best] > 0 else (0, 0)

    def text(self, path: str | None) -> str:
        """Blocks inside the containers at ``path``, or in the page's own container if it has none there."""
        last = path.rsplit("/", 1)[-1] if path else None
        chosen = [node for node, label in enumerate(self.labels) if node and label == last and self.path(node) == path]
        inside = [False] * len(self.parents)
        for node in chosen or [self.container()[0]]:
            inside[node] = True
        for node in range(1, len(inside)):
            inside[node] = inside[node] or inside[self.parents[node]]
        return "\n".join(block.text for block in self.blocks if inside[block.node])


def _surrounds(tag: str, given: dict[str, str | None]) -> bool:
    """Whether role, class or id say that an element belongs to the page around an article."""
    if tag in KEPT:
        return False
    if given.get("role") in ROLES or "hidden" in given or given.get("aria-hidden") == "true":
        return True
    for name in f"{given.get('class') or ''} {given.get('id') or ''}".split():
        words = {word.lower() for word in _WORDS.findall(name)}
        if words & MARKS and not words & LAYOUT:
            return True
    return False


def host(url: str) -> Column:
    """Lower-cased host name of an address; null if it has none."""
    name = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(name != "", name)


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [Page(html or "") for html in batch["html"].to_pylist()]
        found = [(page.path(node), prose) for page in pages for node, prose in [page.container()]]
        columns = [batch["host"], pa.array([path for path, _ in found], pa.string()), pa.array([prose for _, prose in found], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["host", "path", "prose"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [Page(html or "").text(path) for html, path in zip(batch["html"].to_pylist(), batch["path"].to_pylist(), strict=True)]
        columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): where most pages of a host hold their prose; ties go to the path with more prose, then the longer one."""
    named = pages.select(host("url").alias("host"), "html").where("host is not null")
    votes = named.mapInArrow(_vote, "host string, path string, prose long").where("prose > 0")
    paths = votes.groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages"), F.sum("prose").alias("prose"))
    return paths.groupBy("host").agg(F.max_by("path", F.struct("pages", "prose", F.length("path"), "path")).alias("path"))


def main_texts(pages: DataFrame) -> DataFrame:
    """Article text of every page (page_id, url, html): page_id, url, text and its length n_chars.

    Blocks are joined by line breaks, white space inside them is one space, and
    character references are decoded. A null or empty page has an empty text; a page
    without a host in its url is read at its own container. Other columns are ignored
    and repeated rows are read like any others.
    """
    paths = Scratch(pages.sparkSession, "pages").store(host_paths(pages), "paths")
    kept = pages.select("page_id", "url", "html", host("url").alias("host")).join(paths, "host", "left")
    schema = pages.select("page_id", "url").schema.add("text", "string").add("n_chars", "long")
    return kept.select("page_id", "url", "html", "path").mapInArrow(_read, schema)
