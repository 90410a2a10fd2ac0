"""Main text of a web page: the best-scoring stretch of its words and tags.

Read from top to bottom, a page is a row of words, which score above zero, and tags, which score below.
The main text is the contiguous stretch with the highest sum, found in one pass. How much a word
counts under each block tag, and how much each tag costs, is learned from pages that mark their own
article with ``<article>`` or ``<main>``. Parts that never belong to an article, such as forms or
reader comments, are left out wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import add_columns, texts_of

#: Marked pages used to learn weights: those whose ids hash lowest.
SAMPLE_ROWS = 2_000

# Elements whose content isn't text for readers.
UNREAD = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "select", "textarea", "canvas", "math"}
# Elements that never belong to an article.
ASIDE = {"nav", "aside", "footer", "form", "button", "dialog", "menu"}
# Words in class, id or role that mark such a part.
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sharing",
    "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
# Elements that stand in a line of text; all others begin and end a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
MARKS = {"article", "main"}
HEAD_PARTS = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
TABLE_PARTS = {"caption", "tbody", "td", "tfoot", "th", "thead", "tr"}
# What a start tag closes implicitly, and the elements beyond which it doesn't reach (None: any block).
CLOSED_BY = {
    name: [({"p"}, None)]
    for name in (
        "address", "article", "aside", "blockquote", "center", "details", "dialog", "div", "dl", "fieldset", "figcaption", "figure", "footer", "form",
        "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
    )
} | {
    "li": [({"li"}, {"ul", "ol", "menu"})],
    "dt": [({"dt", "dd"}, {"dl"})],
    "dd": [({"dt", "dd"}, {"dl"})],
    "option": [({"option"}, {"select"})],
    "td": [({"td", "th"}, {"table", "tr"})],
    "th": [({"td", "th"}, {"table", "tr"})],
    "tr": [({"tr"}, {"table"})],
    "tbody": [({"thead", "tbody"}, {"table"})],
    "tfoot": [({"thead", "tbody"}, {"table"})],
}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.DOTALL,
)
_NAMING = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}


@dataclass(frozen=True)
class Tag:
    name: str
    marked: bool  # inside an <article> or <main>


@dataclass(frozen=True)
class Text:
    raw: str
    block: str  # the innermost block element around it
    marked: bool


def _outline(page: str) -> tuple[list[tuple[int, int, str, bool, str]], dict[int, tuple[int, int]]]:
    """Tags as ``(start, end, name, closing, attributes)``, and the next tag and position after each hidden part.

    Comments and raw elements such as scripts are tags without a name. A part ends after its own end
    tag, or before the tag that closes it implicitly or closes its parent. Parts that stand aside
    aren't hidden if they hold an article.
    """
    tags: list[tuple[int, int, str, bool, str]] = []
    ends: dict[int, tuple[int, int]] = {}
    opened: list[tuple[str, int]] = []
    holding: set[int] = set()

    def close(depth: int, tag: int, position: int) -> None:
        for _, part in opened[depth:]:
            if part in ends:
                ends[part] = tag, position
        del opened[depth:]

    found = _TOKEN.search(page)
    while found:
        at, name, closing, rest = found.end(), (found["name"] or "").lower(), bool(found["close"]), found["rest"] or ""
        if name in _RAW and not closing:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            at, name = end.end() if end else len(page), ""
        here = len(tags)
        tags.append((found.start(), at, name, closing, rest))
        if name and closing:
            depth = _innermost(opened, {name}, _end_bounds(name))
            if depth is not None:
                own = opened[depth][1]
                close(depth, here, found.start())
                if own in ends:
                    ends[own] = here + 1, at
        elif name:
            if opened and opened[-1][0] == "head" and name not in HEAD_PARTS:
                close(len(opened) - 1, here, found.start())
            for closed, bounds in CLOSED_BY.get(name, ()):
                while (depth := _innermost(opened, closed, bounds)) is not None:
                    close(depth, here, found.start())
            if name not in VOID and not rest.endswith("/"):
                if name in MARKS and not _named_aside(rest):
                    holding.update(part for _, part in opened)
                if name in UNREAD or name in ASIDE or _aside(rest, name):
                    ends[here] = here + 1, at
                opened.append((name, here))
        found = _TOKEN.search(page, at)
    close(0, len(tags), len(page))
    return tags, {part: end for part, end in ends.items() if part not in holding or tags[part][2] in UNREAD}


def _innermost(opened: list[tuple[str, int]], names: set[str], bounds: set[str] | None) -> int | None:
    """Depth of the innermost open element of ``names`` within ``bounds``; None: within any block."""
    for depth in range(len(opened) - 1, -1, -1):
        name = opened[depth][0]
        if name in names:
            return depth
        if name not in INLINE if bounds is None else name in bounds:
            return None
    return None


def _end_bounds(name: str) -> set[str] | None:
    if name in INLINE:
        return None
    return {"table"} if name in TABLE_PARTS else set() if name in {"table", "body", "html"} else {"td", "th", "caption"}


def read_page(page: str) -> Iterator[Tag | Text]:
    """Tags and pieces of text in page order, without what readers don't see or what stands aside."""
    tags, ends = _outline(page)
    at, here, blocks, marked = 0, 0, [], 0
    while here < len(tags):
        start, end, name, closing, rest = tags[here]
        if start > at:
            yield Text(page[at:start], blocks[-1] if blocks else "", marked > 0)
        at, following = end, here + 1
        if name and closing:
            if name in blocks:
                while blocks.pop() != name:
                    pass
            marked -= name in MARKS and marked > 0
            yield Tag("/" + name, marked > 0)
        elif name:
            yield Tag(name, marked > 0)
            if here in ends:
                following, at = ends[here]
            elif name not in VOID and not rest.endswith("/"):
                if name not in INLINE:
                    blocks.append(name)
                marked += name in MARKS
        here = following
    if len(page) > at:
        yield Text(page[at:], blocks[-1] if blocks else "", marked > 0)


def _aside(attributes: str, name: str) -> bool:
    return name not in MARKS and name not in {"body", "html"} and _named_aside(attributes)


def _named_aside(attributes: str) -> bool:
    """Whether a whole class, id or role is one of ``ASIDE_NAMES``; "has-sidebar" isn't."""
    if "=" not in attributes:
        return False
    return any(not ASIDE_NAMES.isdisjoint(value.strip("\"'").lower().split()) for value in _NAMING.findall(attributes))


@dataclass
class Weights:
    """What a word under each block tag is worth, and what each tag costs."""

    words: dict[str, float]
    tags: dict[str, float]

    def of(self, part: Tag | Text) -> float:
        if isinstance(part, Tag):
            return self.tags.get(part.name, -0.5)
        return self.words.get(part.block, 0.5) * len(part.raw.split())


def learn(counts: Counter) -> Weights:
    """Weights from how often words and tags stand inside and outside of marked articles.

    Both are log ratios of the two shares. A word is worth 0.05 at least and a tag costs 0.01 at
    least, so that words stay above zero and tags below.
    """
    totals = {(kind, inside): 1 + sum(n for (k, _, i), n in counts.items() if (k, i) == (kind, inside)) for kind in ("word", "tag") for inside in (True, False)}

    def ratio(kind: str, name: str) -> float:
        inside, outside = (counts[kind, name, i] + 0.5 for i in (True, False))
        return log(inside / totals[kind, True]) - log(outside / totals[kind, False])

    names = {kind: {name for k, name, _ in counts if k == kind} for kind in ("word", "tag")}
    return Weights({n: max(ratio("word", n), 0.05) for n in names["word"]}, {n: min(ratio("tag", n), -0.01) for n in names["tag"]})


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Bounds of the contiguous stretch with the highest sum above zero; the first of equals."""
    best, bounds, running, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if running <= 0:
            running, start = 0.0, i
        running += score
        if running > best:
            best, bounds = running, (start, i + 1)
    return bounds


def main_text(page: str, weights: Weights) -> str:
    """The page's main text: a line per block, character references decoded, white space as one space."""
    parts = list(read_page(page))
    start, end = best_stretch([weights.of(part) for part in parts])
    blocks: list[list[str]] = [[]]
    for part in parts[start:end]:
        if isinstance(part, Text):
            blocks[-1].append(unescape(part.raw))
        elif part.name == "br":
            blocks[-1].append(" ")
        elif part.name.removeprefix("/") not in INLINE:
            blocks.append([])
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def count_parts(page: str) -> Counter:
    """Words by block tag and tags by name, each inside or outside of a marked article."""
    counts: Counter = Counter()
    for part in read_page(page):
        if isinstance(part, Tag):
            counts["tag", part.name, part.marked and part.name not in MARKS] += 1
        else:
            counts["word", part.block, part.marked] += len(part.raw.split())
    return counts


def train(pages: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Weights:
    """Learn weights from up to ``sample_rows`` pages that mark their article."""

    def compute(batch: pa.RecordBatch) -> dict:
        total: list[str] = []
        for page in texts_of(batch, "html"):
            counts = count_parts(page.decode("utf-8", "replace"))
            total.append("\n".join(f"{kind}\t{name}\t{int(inside)}\t{n}" for (kind, name, inside), n in counts.items()))
        return {"counts": total}

    chosen = (
        pages.where(F.col("html").rlike("(?i)<(article|main)[ >]")).select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample_rows)
    )
    sample = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id", "left_semi")
    lines = add_columns(sample, {"counts": "string"}, compute, drop=("html",)).select(F.explode(F.split("counts", "\n")).alias("line"))
    cells = F.split("line", "\t")
    rows = lines.where("line <> ''").select(cells[0].alias("kind"), cells[1].alias("name"), cells[2].alias("inside"), cells[3].cast("long").alias("n"))
    summed = rows.groupBy("kind", "name", "inside").agg(F.sum("n").alias("n")).collect()
    return learn(Counter({(r["kind"], r["name"], r["inside"] == "1"): r["n"] for r in summed}))


def extract_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """``pages`` with ``html`` replaced by its main ``text`` and ``n_chars``, the code points of it.

    A null or empty page, or one without words, has an empty text.
    """

    def compute(batch: pa.RecordBatch) -> dict:
        texts = [main_text(page.decode("utf-8", "replace"), weights) for page in texts_of(batch, "html")]
        return {"text": texts, "n_chars": list(map(len, texts))}

    return add_columns(pages, {"text": "string", "n_chars": "bigint"}, compute, drop=("html",))
