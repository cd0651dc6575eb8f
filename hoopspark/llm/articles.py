"""The main text of web pages, separated from boilerplate by a minimum cut."""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, replace
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is plain characters up to their end tag, or else to the end of the page.
RAW = "script|style|noscript|title|textarea|iframe"
#: Elements whose content isn't text of the page, up to their end tag if there is one.
HIDDEN = "template|select|svg|object|button|canvas|video|audio"
HIDDEN_ENDS = re.compile(rf"</({HIDDEN})\s*>", re.I)
#: A comment, an element of plain characters, or a tag. A tag never runs past the next one outside
#: quotes, so that markup without ends is read in one pass.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>])[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/<>]*)((?:"[^"]*"|'[^']*'|[^"'<>])*+)>|<[!?/][^<>]*>""",
    re.I | re.S,
)
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that a new one of the same kind ends.
SELF_CLOSING = frozenset("p li dt dd tr td th".split())
EMPTY = frozenset(["hr"])
BOILERPLATE = frozenset("nav header footer aside form menu dialog".split())
#: Words in class and id attributes that mark boilerplate.
BOILERPLATE_WORDS = re.compile(
    r"(?<![a-z])(?:nav(?:bar|igation)?|menu|header|footer|side-?bar|banner|ads?|adverts?|advertisements?|sponsor(?:ed)?|promo(?:tion)?"
    r"|cookies?|consent|gdpr|notices?|alert|newsletter|subscribe|sign-?up|log-?in|share|sharing|social|related|recommended|comments?|disqus"
    r"|repl(?:y|ies)|breadcrumbs?|widget|pop-?up|modal|overlay|pagination|pager|copyright|toolbar|search|skip)(?![a-z])",
    re.I,
)
#: Words that say what the page has or shows, not what the element is, such as ``has-sidebar`` or ``comments-open``.
STATES = re.compile(r"^(?:has|no|with|without|is|not|show|hide)-|-(?:open|closed?|enabled|disabled|active|visible|hidden|on|off)$", re.I)
ATTRIBUTES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


@dataclass
class Element:
    """An open element: where it stands, and what it says about the text inside."""

    tag: str
    number: int
    article: bool = False
    boilerplate: bool = False
    mark: int = 0


@dataclass
class Block:
    """A run of text without a block boundary inside."""

    text: str
    parent: int
    tag: str
    article: bool
    boilerplate: bool
    linked: float
    #: The innermost element around it whose attributes speak of boilerplate, or 0.
    mark: int


def _marked(attributes: str, article: bool) -> bool:
    """Whether an element's attributes call it boilerplate; an article may have a header of its own."""
    words = " ".join(value.strip("\"'") for value in ATTRIBUTES.findall(attributes)).split()
    found = (BOILERPLATE_WORDS.search(word) for word in words if not STATES.search(word))
    return any(match and not (article and match[0].lower() == "header") for match in found)


def blocks(html: str) -> list[Block]:
    """Cut a page into blocks of text in page order."""
    found: list[Block] = []
    stack = [Element("", 0)]
    pieces: list[str] = []
    linked = at = numbers = 0
    in_link = False
    open_tags: Counter[str] = Counter()
    outer: dict[int, int] = {}
    last_ends = {end[1].lower(): end.start() for end in HIDDEN_ENDS.finditer(html)}

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            top, parent = stack[-1], stack[-2] if len(stack) > 1 else stack[-1]
            found.append(Block(text, parent.number, top.tag, top.article, top.boilerplate, min(1.0, linked / len(text)), top.mark))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        text = unescape(text)
        pieces.append(text)
        linked += len(text) * in_link

    def close() -> str:
        tag = stack.pop().tag
        open_tags[tag] -= 1
        return tag

    while mark := MARKUP.search(html, at):
        add(html[at : mark.start()])
        at = mark.end()
        ends, tag = mark[2], (mark[3] or "").lower()
        if tag in last_ends and not ends and not mark[4].endswith("/") and last_ends[tag] >= at:
            at = next(end.end() for end in HIDDEN_ENDS.finditer(html, at) if end[1].lower() == tag)
        elif tag == "a":
            in_link = not ends
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            flush()
            if ends:
                if open_tags[tag]:
                    while close() != tag:
                        pass
                continue
            if tag in SELF_CLOSING and stack[-1].tag == tag or stack[-1].tag == "p":
                close()
            if tag in EMPTY:
                continue
            numbers += 1
            top = stack[-1]
            article = top.article or tag in ("article", "main")
            if mark[4] and tag not in ("html", "body", "article", "main") and _marked(mark[4], article):
                outer[numbers] = top.mark
            boilerplate = top.boilerplate or tag in BOILERPLATE and not (tag == "header" and article)
            stack.append(Element(tag, numbers, article, boilerplate, numbers if numbers in outer else top.mark))
            open_tags[tag] += 1
    add(html[at:])
    flush()
    return _settled(found, outer) if outer else found


def _settled(found: list[Block], outer: dict[int, int]) -> list[Block]:
    """Decide what attributes say: an element with the headline and most running text is no boilerplate, whatever its name.

    ``outer`` leads from each marked element to the next one around it.
    """
    running, headed = Counter(), set()
    for block in found:
        running[block.mark] += round(len(block.text) * (1 - block.linked))
        if block.tag == "h1" or block.article:
            headed.add(block.mark)
    page = running.total()
    for mark in reversed(outer):
        running[outer[mark]] += running[mark]
        if mark in headed:
            headed.add(outer[mark])
    plain = {0}
    plain.update(mark for mark in outer if outer[mark] in plain and mark in headed and 2 * running[mark] > page)
    return [block if block.mark in plain else replace(block, boilerplate=True) for block in found]


def content_odds(block: Block, has_article: bool) -> float:
    """How strongly a block looks like content (above 0) or boilerplate (below)."""
    if block.boilerplate:
        return -20.0
    odds = 4.0 if block.article else -3.0 if has_article else 0.0
    odds += min(len(block.text) / 80, 3.0) - 0.5 - 5.0 * block.linked
    if re.search(r"[.!?…:;]['\")\]»”]*$", block.text):
        odds += 1.0
    return odds + (1.0 if block.tag in ("h1", "h2", "h3") else 0.0)


def minimum_cut(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes so that odds given up plus edges between unlike labels cost least; true is the side of positive odds.

    Pushes flow from each positive node along shortest free paths to negative ones. Nodes
    that can't reach any more of those stay on the positive side and are never visited again.
    """
    room = list(odds)
    free: list[dict[int, float]] = [{} for _ in odds]
    for a, b, weight in edges:
        free[a][b] = free[a].get(b, 0.0) + weight
        free[b][a] = free[b].get(a, 0.0) + weight
    settled = [False] * len(odds)
    for start in range(len(odds)):
        while room[start] > 1e-9 and not settled[start]:
            came, queue, end = {start: start}, deque([start]), -1
            while queue and end < 0:
                node = queue.popleft()
                for other, capacity in free[node].items():
                    if capacity > 1e-9 and other not in came and not settled[other]:
                        came[other] = node
                        if room[other] < -1e-9:
                            end = other
                            break
                        queue.append(other)
            if end < 0:
                for node in came:
                    settled[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(room[start], -room[end], *(free[a][b] for b, a in zip(path, path[1:])))
            for b, a in zip(path, path[1:]):
                free[a][b] -= flow
                free[b][a] += flow
            room[start] -= flow
            room[end] += flow
    return settled


def main_text(html: str | None, adjacent: float = 0.5, siblings: float = 0.5) -> str:
    """The article of a page, one line per block; empty for a null page or one without an article."""
    found = blocks(html or "")
    has_article = any(b.article for b in found)
    edges = [(i, i + 1, adjacent) for i in range(len(found) - 1)]
    latest: dict[int, int] = {}
    for i, block in enumerate(found):
        if block.parent in latest:
            edges.append((latest[block.parent], i, siblings))
        latest[block.parent] = i
    kept = minimum_cut([content_odds(b, has_article) for b in found], edges)
    return "\n".join(b.text for b, k in zip(found, kept) if k)


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Returns one row
    per input row: ``page_id, url, text, n_chars``. A null or empty page has an empty text.

    Each block of text gets odds of being content from its elements, attributes, links,
    length and punctuation. These are the terminal capacities of a graph in which
    neighbours on the page and neighbours under the same parent element are joined; its
    minimum cut parts content from boilerplate, so that a doubtful block follows those around it.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.record_batch(columns, names=["page_id", "url", "text", "n_chars"])

    schema = "page_id long, url string, text string, n_chars long"
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(compute, schema)
