"""Main text of web pages by composite text density."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomwise.llm.common import text_slices

_MARKUP = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(?P<raw>script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
  | <(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*+)>
  | <[a-zA-Z/!?][^>]*(?:>|\Z)
""", re.DOTALL | re.IGNORECASE | re.VERBOSE)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset(("h1", "h2", "h3"))
ARTICLES = frozenset(("article", "main"))
# A start tag in the first column ends an open element of the second.
ENDS_OPEN = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
             "th": ("td", "th"), "option": ("option",)}
# Elements that never hold article text; those that hold it only when they wrap the page; and names of such parts.
SKIPPED = frozenset("button dialog footer head input menu nav select".split())
WRAPPERS = frozenset(("aside", "form"))
PARTS = re.compile(
    r"(?:site|page|top|global|main)?[-_]?(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav(?:bar|igation)?|menu|"
    r"breadcrumbs?|side-?bar|footer|header|masthead|contentinfo|complementary|cookies?|consent|notices?|alert|pop-?up|"
    r"modal|newsletter|subscri\w+|sign-?up|login|social|shar(?:e|ing)|replies|respond|related|widget|"
    r"toolbar|pagination)(?:[-_]\w*)*|(?:\w+[-_])*comments?(?:[-_]?(?:list|area|section|thread|box)s?)?|"
    r"(?:left|right)[-_]?(?:col(?:umn)?|rail|bar)", re.IGNORECASE)
# A part holds less than this share of the page's text; what holds more is a wrapper, whatever its name.
PART = 0.5
# Text beside the densest element needs this share of its characters per tag.
ALIKE = 0.25


class Page:
    """Elements of a page in document order, each with its parent, and the text pieces in them."""

    def __init__(self, html: str):
        self.names, self.parents, self.skipped, self.parts = ["#page"], [-1], [False], [False]
        self.pieces: list[tuple[int, int, str]] = []  # element, block, raw text
        stack, open_, block, last = [0], Counter(), 0, 0

        def close(name: str) -> None:
            while stack[-1]:
                ended = self.names[stack.pop()]
                open_[ended] -= 1
                if ended == name:
                    break

        for tag in _MARKUP.finditer(html):
            if tag.start() > last:
                self.pieces.append((stack[-1], block, html[last:tag.start()]))
            last = tag.end()
            if not tag["name"]:
                continue
            name = tag["name"].lower()
            if name not in INLINE:
                block += 1
            if name == "br":
                self.pieces.append((stack[-1], block, " "))
            if tag["close"]:
                if open_[name]:
                    close(name)
                continue
            if name not in INLINE and open_["p"]:
                close("p")
            for other in ENDS_OPEN.get(name, ()):
                if self.names[stack[-1]] == other:
                    close(other)
            self.parents.append(stack[-1])
            self.names.append(name)
            self.skipped.append(self.skipped[stack[-1]] or name in SKIPPED)
            self.parts.append(self._is_part(name, tag["attributes"], open_))
            if name not in VOID:
                open_[name] += 1
                stack.append(len(self.names) - 1)
        if last < len(html):
            self.pieces.append((stack[-1], block, html[last:]))
        self._skip_parts()

    def _skip_parts(self) -> None:
        """Leave out the parts beside the article, but no element that wraps it.

        A wrapper holds most of the page's text, and the page's ``article`` or ``main`` if there is one.
        """
        chars = [0] * len(self.names)
        articles = [int(name in ARTICLES) for name in self.names]
        for element, _, piece in self.pieces:
            if not self.skipped[element]:
                chars[element] += len(piece.strip())
        for i in range(len(chars) - 1, 0, -1):
            chars[self.parents[i]] += chars[i]
            articles[self.parents[i]] += articles[i]
        for i in range(1, len(chars)):
            part = self.parts[i] and (chars[i] < PART * chars[0] or articles[0] > 0 == articles[i])
            self.skipped[i] = self.skipped[i] or part or self.skipped[self.parents[i]]

    @staticmethod
    def _is_part(name: str, attributes: str, open_: Counter) -> bool:
        """Whether an element looks like a menu, notice, advert or another part beside the article."""
        if name in WRAPPERS or name == "header" and not (open_["article"] or open_["main"]):
            return True
        if not attributes or name in ("html", "body", "main", "article"):
            return False
        return any(PARTS.fullmatch(label) for found in _LABELS.finditer(attributes)
                   for label in (found[1] or found[2] or found[3] or "").split())

    def text(self, chosen: list[bool]) -> str:
        """Text of the chosen elements: references decoded, white space collapsed, one line per block."""
        blocks: dict[int, list[str]] = {}
        for element, block, piece in self.pieces:
            if chosen[element]:
                blocks.setdefault(block, []).append(piece)
        lines = (" ".join(unescape("".join(b)).split()) for b in blocks.values())
        return "\n".join(line for line in lines if line)


def main_elements(page: Page) -> list[bool]:
    """Which elements belong to the main text.

    An element's density is its characters per tag, lowered by the share that lies
    in links.  The element whose children's densities have the largest sum lies in the
    article.  If an ``article`` or ``main`` is around it, all such elements belong to
    the text as a whole; else the whole page does, except blocks of links beside the
    path to that element and text that is much thinner than it.  Headings beside the path
    always belong to it, and so do elements there that reach the lowest density on the
    path.  Skipped parts never do.
    """
    n = len(page.names)
    chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    for element, _, piece in page.pieces:
        if not page.skipped[element]:
            chars[element] += len(piece.strip())
    for i in range(n - 1, 0, -1):
        if page.skipped[i]:
            continue
        link = page.names[i] == "a"
        if link:
            link_chars[i], link_tags[i] = chars[i], tags[i] + 1
        above = page.parents[i]
        chars[above] += chars[i]
        tags[above] += tags[i] + (link or page.names[i] not in INLINE)
        link_chars[above] += link_chars[i]
        link_tags[above] += link_tags[i]
    share = link_chars[0] / max(1, chars[0])
    density, total = [0.0] * n, [0.0] * n
    # Formatting inside a block is neither a tag that thins the text nor a part of its own.
    for i in range(n - 1, -1, -1):
        c, t, lc, lt = chars[i], max(1, tags[i]), link_chars[i], link_tags[i]
        if c:
            adjusted = log(max(1.0, c / max(1, lc) * t / max(1, lt)))
            density[i] = c / t * adjusted / log(c * lc / max(1, c - lc) + share * c + e)
        if i and page.names[i] not in INLINE:
            total[page.parents[i]] += density[i]
    best = max(range(n), key=lambda i: (total[i], -i))
    path = [best]
    while page.parents[path[-1]] >= 0:
        path.append(page.parents[path[-1]])
    threshold = min(density[i] for i in path)
    marked = any(page.names[i] in ARTICLES for i in path)
    above_best, chosen = set(path[1:]), [False] * n
    thin = ALIKE * chars[best] / max(1, tags[best])
    for i in range(n):
        name, above = page.names[i], page.parents[i]
        if name in ARTICLES or i == best:
            keep = True
        elif i in above_best:
            keep = not marked or chosen[above]
        elif above in above_best:
            keep = name in HEADINGS or density[i] >= threshold > 0 or chosen[above] and (
                marked or name in INLINE or 2 * link_chars[i] <= chars[i] and (
                    tags[i] < 2 or chars[i] >= thin * tags[i]))
        else:
            keep = chosen[above]
        chosen[i] = keep and not page.skipped[i]
    return chosen


def main_text(html: str) -> str:
    """The article text of one page; empty for a page without text."""
    page = Page(html)
    return page.text(main_elements(page))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main text to every page.

    Takes ``page_id``, ``url`` and ``html``; returns ``page_id``, ``url``, ``text`` and
    ``n_chars`` (code points).  A null, empty or text-free page has an empty text;
    unclosed tags, cut-off pages and plain text are read as browsers do; repeated
    rows stay repeated; an empty table gives no rows.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text=2):
            texts = [main_text(html) if html else "" for html in part.column(2).to_pylist()]
            yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extracted, "page_id long, url string, text string, n_chars long")
