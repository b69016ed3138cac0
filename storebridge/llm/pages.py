"""Main text of web pages.

A page is parsed into a tree of blocks.  Boosted trees judge each block by its
tag and attributes, its depth, the density of text and links below it, and how
it compares with its siblings.  A judgement is conditional on the parent being
kept, in training as in use: blocks are decided from the top down, and a dropped
block takes all below it along, so ancestors and descendants never contradict
each other.

The classifier is trained on layouts composed at random from the ways in which
pages commonly mark up articles and what surrounds them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storebridge.llm.boosting import BoostedTrees
from storebridge.llm.tables import slices

# A quote in a tag opens a value if another one of its kind follows, and is a plain
# character otherwise.  A tag that nothing closes reaches to the end of the page.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
TOKENS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = ("body", "main", "article", "section", "div", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt",
          "dd", "table", "tbody", "thead", "tr", "td", "th", "blockquote", "pre", "figure", "figcaption", "nav", "header",
          "footer", "aside", "form", "fieldset", "address", "details", "hr", "html", "center", "summary", "dialog")
PLACE = {t: n for n, t in enumerate(BLOCKS)}
# Everything up to the closing tag, or else the rest of the page, is content of these.
RAW = ("script", "style", "iframe", "title", "textarea")
# These hold markup.  What stands in them is dropped once they are closed; one that
# is never closed does not take along what follows it.
ASIDE = frozenset(("noscript", "template", "svg", "select", "button", "object"))
VOID = frozenset(("br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"))
# What a new element of the first kind ends if it is still open, looking no
# further up than an element of the third kind.
ENDS = {"p": (("p",), ()), "li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
        "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table"))}
ENDS |= {t: (("p",), ()) for t in BLOCKS if t not in ENDS and t not in ("html", "body")}
HASHED = 96
NUMBERS = 12  # features of a block that are numbers; the others are yes or no


class OpenElements:
    """The elements that are open at some place of a page, the outermost first, each with
    its block.  Looking one up by its tag takes the same time however many are open."""

    def __init__(self):
        self.stack = [("html", 0)]
        self.blocks = [0]  # how many elements up to each one are blocks
        self.places: dict[str, list[int]] = {}

    def push(self, tag: str, block: int) -> None:
        self.places.setdefault(tag, []).append(len(self.stack))
        self.stack.append((tag, block))
        self.blocks.append(self.blocks[-1] + (tag in PLACE))

    def cut(self, depth: int) -> None:
        """Close all elements from ``depth`` on."""
        for tag, _ in self.stack[depth:]:
            self.places[tag].pop()
        del self.stack[depth:], self.blocks[depth:]

    def last(self, tag: str) -> int:
        """Depth of the innermost open ``tag``, 0 if there is none."""
        found = self.places.get(tag)
        return found[-1] if found else 0


class Page:
    """Blocks of a page in order of appearance: parents, tags, attribute tokens, and
    the page's text as pieces, each with the block it stands in (-1: a break)."""

    def __init__(self, html: str):
        self.parents, self.tags, self.tokens, self.links = [-1], ["html"], [()], [0]
        self.pieces: list[tuple[int, str]] = []
        opened, at, size = OpenElements(), 0, len(html)
        stack = opened.stack
        in_link = 0
        before = {}  # by place in the stack: the page's state where an element of ASIDE began
        while at < size:
            m = MARKUP.search(html, at)
            start = m.start() if m else size
            if start > at:
                text = unescape(html[at:start])
                self.pieces.append((stack[-1][1], text))
                if in_link:
                    self.links[stack[-1][1]] += len(text.strip())
            if not m:
                break
            at = m.end()
            tag = (m.group(2) or "").lower()
            if not tag:
                continue
            if m.group(1):
                depth = opened.last(tag)
                if depth and (tag in PLACE or tag in ASIDE or opened.blocks[-1] == opened.blocks[depth - 1]):
                    opened.cut(depth)
                    if tag in ASIDE:
                        blocks, pieces, self.links[stack[-1][1]], in_link = before[depth]
                        del self.parents[blocks:], self.tags[blocks:], self.tokens[blocks:], self.links[blocks:]
                        del self.pieces[pieces:]
                if tag == "a":
                    in_link = 0
                if tag in PLACE:
                    self.pieces.append((-1, ""))
            elif tag in RAW or tag == "head":
                # Their content is not text of the page, whatever it looks like.
                end = re.compile(rf"</{tag}\b[^>]*>" + (r"|(?=<body\b)" if tag == "head" else ""), re.I).search(html, at)
                at = end.end() if end else (at if tag == "head" else size)
            elif tag in ASIDE:
                if tag != "svg" or not m.group(3).endswith("/"):
                    before[len(stack)] = len(self.parents), len(self.pieces), self.links[stack[-1][1]], in_link
                    opened.push(tag, stack[-1][1])
            elif tag == "br":
                self.pieces.append((-1, ""))
            elif tag in PLACE and tag not in ("html", "hr"):
                ended, within = ENDS.get(tag, ((), ()))
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] in ended:
                        opened.cut(k)
                        break
                    if stack[k][0] in within or stack[k][0] in ASIDE or not within and stack[k][0] in PLACE:
                        break
                names = " ".join(v.strip("\"'") for v in ATTRIBUTE.findall(m.group(3))) if m.group(3) else ""
                self.parents.append(stack[-1][1])
                self.tags.append(tag)
                self.tokens.append(tuple(t.lower() for t in TOKENS.findall(names)))
                self.links.append(0)
                opened.push(tag, len(self.parents) - 1)
                self.pieces.append((-1, ""))
                in_link = 0
            elif tag == "a":
                in_link = 1
            elif tag == "hr":
                self.pieces.append((-1, ""))
            elif tag not in VOID and not m.group(3).endswith("/"):
                opened.push(tag, stack[-1][1])

    def features(self) -> np.ndarray:
        """One row per block."""
        n = len(self.parents)
        parent = np.array(self.parents)
        own, marks, chunks = np.zeros(n), np.zeros(n), np.zeros(n)
        for k, text in self.pieces:
            if k >= 0 and (size := len(text.strip())):
                own[k] += size
                marks[k] += sum(map(text.count, ".,;:!?"))
                chunks[k] += 1
        below = np.stack([own, np.array(self.links, float), marks, chunks, np.ones(n)], axis=1)
        depth, nth, same = np.zeros(n), np.zeros(n), np.zeros(n)
        children = np.zeros(n)
        for k in range(n - 1, 0, -1):
            below[parent[k]] += below[k]
        counts: dict[tuple[int, str], int] = {}
        for k in range(1, n):
            depth[k] = depth[parent[k]] + 1
            nth[k] = children[parent[k]]
            children[parent[k]] += 1
            counts[self.parents[k], self.tags[k]] = counts.get((self.parents[k], self.tags[k]), 0) + 1
        for k in range(1, n):
            same[k] = counts[self.parents[k], self.tags[k]]
        text, link, mark, chunk, tags = below.T
        up = np.maximum(parent, 0)
        wide = np.zeros((n, len(BLOCKS) + 2 * HASHED))
        for k, (tag, tokens) in enumerate(zip(self.tags, self.tokens)):
            wide[k, PLACE[tag]] = 1
            for t in tokens:
                wide[k, len(BLOCKS) + crc32(t.encode()) % HASHED] = 1
            if k:  # what ancestors are called counts for all below them
                above = wide[parent[k], len(BLOCKS):]
                wide[k, len(BLOCKS) + HASHED:] = np.maximum(above[:HASHED], above[HASHED:])
        dense = np.stack([
            np.log1p(text), np.log1p(own), link / np.maximum(1, text), np.log1p(text / tags), np.log1p(text / np.maximum(1, chunk)),
            mark / np.maximum(1, text), depth, children, nth / np.maximum(1, children[up]), same,
            text / max(1.0, text[0]), text / np.maximum(1, text[up])], axis=1)
        return np.concatenate([dense, wide], axis=1)

    def text(self, kept: np.ndarray) -> str:
        """The text of the kept blocks, white space collapsed, blocks parted by one space."""
        return " ".join("".join(" " if k < 0 else t if kept[k] else "" for k, t in self.pieces).split())

    def decoded(self, scores: np.ndarray) -> np.ndarray:
        """The kept blocks, decided from the top down: a score holds for a block whose
        parent is kept, and everything inside a dropped block is dropped."""
        kept = np.ones(len(scores), bool)
        for k in range(1, len(scores)):
            kept[k] = kept[self.parents[k]] and scores[k] > 0
        return kept


def sample_page(rng: np.random.Generator) -> str:
    """A made-up page.  Main text is marked by the character U+2460 at its start."""
    pick = lambda *x: x[rng.integers(len(x))]
    some = lambda lo, hi: range(int(rng.integers(lo, hi + 1)))
    word = lambda: "".join(pick("an", "be", "co", "du", "er", "fi", "ga", "ho", "in", "ka", "lo", "mi", "ne", "or", "ti") for _ in some(1, 3))
    say = lambda lo, hi: (" ".join(word() for _ in some(lo, hi)) + pick(".", ".", ".", "?", "!")).capitalize()
    prose = lambda: " ".join(say(3, 14) for _ in some(1, 6))
    links = lambda lo=3, hi=9: "<ul>" + "".join(f'<li><a href="/{word()}">{word()}</a></li>' for _ in some(lo, hi)) + "</ul>"

    def box(tags: str, names: str, inside: str) -> str:
        tag = pick(*tags.split())
        name = f' {pick("class", "class", "id")}="{pick("", "", "site-", "page-", "js-")}{pick(*names.split())}"'
        return f"<{tag}{name if tag in ('div', 'section') or rng.random() < 0.3 else ''}>{inside}</{tag}>"

    comment = lambda: box("div li section", "comment reply comment-body user-comment", pick("", f"<b>{word()}</b> ") + f"<p>{prose()}</p>")
    around = {
        "menu": lambda: box("nav nav div", "nav menu navbar navigation breadcrumb topnav main-menu", links()),
        "header": lambda: box("header header div", "header masthead banner site-header top", pick(f"<h1>{word()}</h1>", f"<a href='/'>{word()}</a>", f"<p>{say(2, 7)}</p>") + pick("", links(2, 5))),
        "footer": lambda: box("footer footer div", "footer site-footer bottom copyright legal colophon", pick("&copy; 2024 ", "", "<p>") + pick(say(2, 9), prose()) + pick("", links(2, 5))),
        "side": lambda: box("aside aside div", "sidebar side related widget popular recommended trending", f"<h3>{word()}</h3>" + pick(links(), f"<p>{prose()}</p>", f"<p>{say(4, 9)}</p>" + links(2, 4))),
        "notice": lambda: box("div section aside", "cookie cookie-notice consent notice alert gdpr popup modal cookie-banner", pick("<p>", "") + pick(say(5, 14), prose()) + pick("", "<button>ok</button>")),
        "advert": lambda: box("div div aside", "ad ads advert advertisement sponsor sponsored promo ad-slot banner-ad", pick("<p>", "") + pick(say(3, 10), prose())),
        "form": lambda: box("form form div", "form newsletter subscribe search signup login contact-form", f"<label>{say(2, 6)}</label><input name='x'><p>{say(2, 8)}</p>"),
        "comments": lambda: box("section div div ol", "comments comment-list discussion responses comments-area", pick("", f"<h3>{word()}</h3>") + "".join(comment() for _ in some(1, 6))),
        "share": lambda: box("div div ul", "share social sharing toolbar tags meta byline", links(2, 5)),
    }
    mark = lambda text: f"①{text}"
    part = lambda: pick(
        *[lambda: f"<p>{mark(prose())}</p>"] * 6, lambda: f"<p>{mark(prose())}", lambda: f"<p><b>{mark(say(2, 12))}<br>",
        lambda: f"<h2>{mark(say(1, 6))}</h2>", lambda: "<ul>" + "".join(f"<li>{mark(say(2, 12))}</li>" for _ in some(2, 5)) + "</ul>",
        lambda: f"<blockquote><p>{mark(prose())}</p></blockquote>", lambda: f"<pre>{mark(prose())}</pre>", lambda: f"<p>{mark(word())}.</p>",
        lambda: f"<p>{mark(say(2, 8))} <a href='/x'>{mark(word())}</a> {mark(prose())}</p>",
        lambda: "<table>" + "".join(f"<tr><td>{mark(word())}</td><td>{mark(say(1, 5))}</td></tr>" for _ in some(2, 4)) + "</table>")()
    inner = [f"<h1>{mark(say(2, 10))}</h1>"] * pick(0, 1, 1, 1) + [part() for _ in some(1, 12)]
    for kind in ("advert", "share", "side", "form", "notice"):
        if rng.random() < 0.12:
            inner.insert(int(rng.integers(len(inner) + 1)), around[kind]())
    if rng.random() < 0.15:
        inner.append(around["comments"]())
    article = box("article article article div div main section", "article content post entry-content story article-body main-content text post-body", "".join(inner))
    if rng.random() < 0.4:
        article = box("div main section", "wrapper container content main page row layout", article + "".join(around[k]() for k in ("side", "comments") if rng.random() < 0.4))
    before = [around[k]() for k in rng.permutation(["menu", "header", "notice", "advert", "form"]) if rng.random() < 0.5]
    after = [around[k]() for k in rng.permutation(["side", "comments", "share", "advert", "notice", "form", "menu"]) if rng.random() < 0.35]
    return "<html><body>" + "".join(before) + article + "".join(after) + (around["footer"]() if rng.random() < 0.85 else "") + "</body></html>"


def train(n_pages: int = 500, seed: int = 17) -> BoostedTrees:
    """Fit the block classifier on made-up pages."""
    rng, x, y = np.random.default_rng(seed), [], []
    for _ in range(n_pages):
        html = sample_page(rng)
        marked, page = Page(html), Page(html.replace("①", ""))
        main = np.zeros(len(page.parents))
        for k, text in marked.pieces:
            if k >= 0 and "①" in text:
                while k >= 0 and not main[k]:
                    main[k] = 1
                    k = page.parents[k]
        asked = np.array([k > 0 and (page.parents[k] == 0 or main[page.parents[k]] > 0) for k in range(len(main))])
        x.append(page.features()[asked])
        y.append(main[asked])
    return BoostedTrees(NUMBERS).fit(np.concatenate(x), np.concatenate(y))


def main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Main text of each page."""
    parsed = [Page(p) for p in pages]
    rows = [p.features() for p in parsed]
    scores = np.split(model.scores(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1]) if rows else []
    return [p.text(p.decoded(s)) for p, s in zip(parsed, scores)]


def extract(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """page_id, url and main text of every page; trains a model if none is given.

    A null, empty or all-boilerplate page gives an empty text; one without markup is
    all text.  Repeated rows each give a row.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html", 1 << 20):
            texts = main_texts([h or "" for h in part.column("html").to_pylist()], shared.value)
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).mapInArrow(run, "page_id long, url string, text string")
