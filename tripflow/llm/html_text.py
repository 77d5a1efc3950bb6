"""Main text of web pages, by the containers that the pages of a host agree on.

Pages of one host share a layout. Every page scores its containers by the text
they hold; the scores are votes for generalised paths of tags and classes, and
the winning path of the host tells where the text of each of its pages is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.common import pieces, read
from tripflow.sources.storage import stored
from tripflow.sources.tables import broadcast_checked

#: A raw element or comment with all it holds, a declaration, or a tag. Only quotes in a tag may hold "<" and ">".
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>",
    re.DOTALL | re.IGNORECASE,
)
#: The end of a raw element or comment that is not left open.
CLOSED = re.compile(r"(?:-->|</[a-z]+\s*>)\Z", re.IGNORECASE)
CLASS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
CONTAINERS = frozenset("html body main article section div td center".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Tags that end a block of text; others stand inside one.
BLOCKS = CONTAINERS | HEADINGS | frozenset("p ul ol li dl dt dd table tr th thead tbody blockquote pre hr figure figcaption".split())
VOID = frozenset("br hr img input meta link area base col embed source track wbr".split())
#: Parts of a page that are not its article, by tag and by the words of class, id and role.
ASIDE_TAGS = frozenset("nav footer aside form button dialog menu head".split())
#: Tags whose name alone decides, however much text they hold.
FIXED = ASIDE_TAGS - {"form"} | {"header"}
REMARKS = r"comments?|disqus|replies"
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsored|promo|banner|cookies?|consent|notice|popup|modal|menu|nav|navbar|navigation|"
    rf"breadcrumbs?|sidebar|footer|masthead|{REMARKS}|share|social|related|newsletter|subscribe|pagination|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
REMARK_WORDS = re.compile(rf"(?:^|[\s_-])(?:{REMARKS})(?:$|[\s_-])", re.IGNORECASE)
#: Names that tell what an element has or lacks, and not what it is.
ABOUT = re.compile(r"(?<![\w-])(?:no|has|with|without)-[\w-]*", re.IGNORECASE)
#: Names of elements whose header is that of the article.
ARTICLE_WORDS = re.compile(r"(?:^|[\s_-])(?:post|article|entry|story|content)(?:$|[\s_-])", re.IGNORECASE)
BLOCKS |= ASIDE_TAGS | {"header"}
SPACE = re.compile(r"\s+")
#: Where a tag begins that the page does not finish; any other "<" is a plain character.
UNFINISHED = re.compile(r"<[a-z/!?]", re.IGNORECASE)


class Block(NamedTuple):
    """A run of text between block tags, and the element around it."""

    text: str
    linked: int
    element: int


class Element:
    """An element that can hold or leave out text: a container, or one whose name speaks of something beside the article."""

    __slots__ = ("parent", "tag", "path", "named", "remarks", "article", "heads", "aside", "score", "text", "linked", "plain", "plain_linked", "left_out")

    def __init__(self, parent: int, tag: str, path: str, named: bool = False, remarks: bool = False, article: int = 0):
        self.parent, self.tag, self.path, self.named, self.remarks, self.article = parent, tag, path, named, remarks, article
        # article: 2 inside an article by its tag, 1 by its name
        self.heads = tag == "main" or tag == "article" and not named  # whether the article's heading may be inside
        self.aside, self.score = False, 0.0
        self.text = self.linked = 0  # letters of all blocks inside
        self.plain = self.plain_linked = self.left_out = 0  # letters of those not aside, and number of the others


class Page:
    """The blocks of a page in order, and the elements around them, outer ones first.

    Elements refer to the one around them by number, and a path is a digest of the
    tags and classes down to its container. So work and memory follow the page's
    length, however deep it is nested.
    """

    def __init__(self, html: str):
        self.elements = [Element(0, "", "")]
        self.blocks: list[Block] = []
        self._parse(html)
        self._mark()

    def _parse(self, html: str) -> None:
        stack: list[tuple[str, int]] = [("", 0)]  # open tags, each with the element around its text
        opened: Counter[str] = Counter()
        outer = [0]  # places of block tags in the stack
        text: list[str] = []
        linked = at = 0
        last = html.rfind(">") + 1  # nothing after it can be a tag
        token = None

        def close(depth: int) -> None:
            opened.subtract(tag for tag, _ in stack[depth:])
            del stack[depth:]
            while outer[-1] >= depth:
                outer.pop()

        def block() -> None:
            nonlocal linked
            found = SPACE.sub(" ", unescape("".join(text))).strip()
            if found:
                self.blocks.append(Block(found, min(linked, len(found)), stack[-1][1]))
            text.clear()
            linked = 0

        for token in TOKEN.finditer(html, 0, last):
            part = html[at : token.start()]
            text.append(part)
            linked += len(part) if any(tag == "a" for tag, _ in stack[-4:]) else 0
            at = token.end()
            tag = (token[3] or "").lower()
            if tag in BLOCKS:
                block()
            elif tag == "br":
                text.append(" ")
            if not tag or tag in VOID:
                continue
            if token[2]:
                if opened[tag] > 0:
                    close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
                continue
            if tag in BLOCKS and (stack[outer[-1]][0] == "p" or stack[outer[-1]][0] == tag == "li"):
                close(outer[-1])  # a new block ends an open paragraph and what hangs in it
            stack.append((tag, self._element(stack[-1][1], tag, token[4])))
            opened[tag] += 1
            if tag in BLOCKS:
                outer.append(len(stack) - 1)
        raw = token is not None and token.end() == last and (token[1] or token[0].startswith("<!--"))
        if not raw or CLOSED.search(token[0]):  # else the page ends within a script or the like
            text.append(UNFINISHED.split(html[at:], maxsplit=1)[0])
        block()

    def _element(self, parent: int, tag: str, attributes: str) -> int:
        """The number of the element that an opened tag is, or of the one around it where the tag makes no difference."""
        around = self.elements[parent]
        if tag == "h1":
            around.heads = True
        names = ABOUT.sub("", " ".join(filter(None, (x for found in CLASS.findall(attributes) for x in found)))) if attributes else ""
        named = tag in ASIDE_TAGS or tag == "header" and around.article < 2 or tag not in HEADINGS and bool(ASIDE_WORDS.search(names))
        if not named and tag not in CONTAINERS:
            return parent
        path, article = around.path, around.article
        if tag in CONTAINERS:
            name = ".".join([tag, *sorted(re.sub(r"\d+", "0", names.lower()).split())[:3]])
            path = blake2b(f"{path}/{name}".encode(), digest_size=12).hexdigest()
            by_name = tag not in ("html", "body") and bool(ARTICLE_WORDS.search(names))
            article = max(article, 2 if tag in ("article", "main") else int(by_name))
        self.elements.append(Element(parent, tag, path, named, bool(REMARK_WORDS.search(names)), article))
        return len(self.elements) - 1

    def _mark(self) -> None:
        """Decide which elements stand beside the article, and add up text and scores from the innermost ones outward.

        A name alone does not decide: an element with most of the page's text is its
        frame, say a form around everything. Only readers' comments may be that long.
        """
        elements = self.elements
        for b in self.blocks:
            elements[b.element].text += len(b.text)
            elements[b.element].linked += b.linked
        for e in reversed(elements[1:]):
            around = elements[e.parent]
            around.text += e.text
            around.linked += e.linked
            around.heads |= e.heads
        whole = elements[0].text - elements[0].linked
        for e in elements[1:]:
            own = e.text - e.linked
            titled = e.tag == "header" and e.article and e.heads
            frame = titled or e.tag in ("html", "body", "main") or e.tag not in FIXED and 2 * own >= whole and own >= e.linked and (e.heads or not e.remarks)
            e.aside = elements[e.parent].aside or e.named and not frame
        for b in self.blocks:
            e = elements[b.element]
            if e.aside:
                e.left_out += 1
            else:
                e.plain += len(b.text)
                e.plain_linked += b.linked
                e.score += len(b.text) - 2 * b.linked
        for e in reversed(elements[1:]):
            around = elements[e.parent]
            around.plain += e.plain
            around.plain_linked += e.plain_linked
            around.left_out += e.left_out
            around.score += e.score * (0.7 if e.tag in CONTAINERS else 1.0)  # the closest container counts most

    def scores(self) -> dict[str, float]:
        """Text outside links of each container path."""
        scores: dict[str, float] = {}
        for e in self.elements[1:]:
            if e.tag in CONTAINERS:
                scores[e.path] = scores.get(e.path, 0.0) + e.score
        return scores

    def _inside(self, path: str | None) -> list[bool]:
        """Whether each element is, or is in, a container of the path."""
        inside = [path is None]
        for e in self.elements[1:]:
            inside.append(inside[e.parent] or e.path == path)
        return inside

    def _widened(self, path: str, element: int) -> str:
        """The outermost container around the one of ``path`` at ``element`` that still belongs to the article.

        Titles and leads often stand beside the container with most of the text.
        What a wider container adds must be mostly outside links, and nothing of it
        aside, which is how the frame of a page shows. An article element may hold
        comments and the like; they are left out anyway.
        """
        around: dict[str, str] = {}  # path and tag of the containers, inner ones first
        while element:
            e = self.elements[element]
            if e.tag in CONTAINERS:
                around[e.path] = e.tag
            element = e.parent
        paths = list(around)
        outside = paths[paths.index(path) + 1 :]
        totals = {p: [0, 0, 0] for p in [path, *outside]}
        for e in self.elements[1:]:
            if e.tag in CONTAINERS and e.path in totals:
                totals[e.path] = [a + b for a, b in zip(totals[e.path], (e.plain, e.plain_linked, e.left_out))]
        for outer in reversed(outside):
            text, linked, left_out = (a - b for a, b in zip(totals[outer], totals[path]))
            if (around[outer] == "article" or not left_out) and 2 * linked <= text:
                return outer
        return path

    def main_text(self, path: str | None) -> str:
        """The text of the article around the container ``path``; where the page has none, around its own best one."""
        shown = [b for b in self.blocks if not self.elements[b.element].aside]
        inside = self._inside(path) if path else []
        first = next((b for b in shown if inside and inside[b.element]), None)
        if first is None:
            scores = self.scores()
            path = max(sorted(scores), key=scores.__getitem__, default=None)
            inside = self._inside(path)
            first = next((b for b in shown if inside[b.element]), None)
        if first is not None and path is not None:
            inside = self._inside(self._widened(path, first.element))
        return "\n\n".join(b.text for b in shown if inside[b.element])


def _votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "html"):
        votes: dict[tuple[str, str], float] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            scores = Page(html or "").scores()
            total = sum(max(0.0, s) for s in scores.values())
            for path, score in scores.items():
                if score > total / 1000:  # containers far out, or with next to no text, never win
                    votes[host, path] = votes.get((host, path), 0.0) + score / total
        hosts, paths = zip(*votes) if votes else ((), ())
        yield pa.record_batch(
            [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(votes.values(), pa.float64())], names=["host", "path", "votes"]
        )


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "html"):
        pages = zip(batch.column("html").to_pylist(), batch.column("path").to_pylist())
        texts = [Page(html or "").main_text(path) for html, path in pages]
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of each page.

    ``pages`` needs ``page_id`` (long), ``url`` and ``html``; other columns are
    ignored. A null or empty page has an empty text. Pages without a url vote as
    one host. Votes of a host are summed before they are sent, and ties go to
    the path that sorts first, so hosts of any size and repeated rows are safe.
    Time and memory grow with a page's length, however it is nested or cut off.
    """
    host = F.coalesce(F.regexp_extract("url", "://([^/?#]*)", 1), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), host.alias("host"))
    votes = rows.select("host", "html").mapInArrow(_votes, "host string, path string, votes double")
    votes = votes.groupBy("host", "path").agg(F.round(F.sum("votes"), 6).alias("votes"))
    winners = votes.groupBy("host").agg(F.min(F.struct(-F.col("votes"), "path")).alias("best")).select("host", "best.path")
    winners = broadcast_checked(stored(winners, "host-paths"))  # few hosts: the pages stay where they are
    return rows.join(winners, "host", "left").select("page_id", "url", "html", "path").mapInArrow(_extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text and its length."""
    return extract_pages(read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
