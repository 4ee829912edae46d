"""Main text of web pages by composite text density.

A page becomes a tree of its tags.  A node's density is its characters per tag,
lowered for links: navigation is short and linked, an article long and plain.
Each node's children's densities are summed, and the node with the greatest sum
holds the text.  The least density on the path from there up to the page's body
is the threshold that other parts must reach to belong to the text as well.

Parts whose tag, role or class names say that they are menus, notices, adverts,
comments and the like are taken out before anything is measured.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from math import e, log

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tasteflow.llm.common import each_text

_TAG = re.compile(
    r"""<!--(?:.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"'=]|=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|["'=])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
_HEAD = frozenset("html head title base link meta script style noscript template".split())
_BLOCKS = frozenset(
    "html head body address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table caption tbody thead tfoot tr ul".split()
)
#: An opening tag ends an open tag of the first group, unless one of the second was opened after that.
_ENDS = {
    "a": ("a", "table td th"),
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "tr": ("tr td th", "table"),
    "td": ("td th", "table tr"),
    "th": ("td th", "table tr"),
    "option": ("option", "select"),
}
_ENDS = {tag: (ended.split(), within.split()) for tag, (ended, within) in _ENDS.items()}
_IN_CELL = "table td th button object caption".split()

#: Elements that never hold article text.
_DROPPED = frozenset(
    "head script style noscript template svg nav footer aside form button select textarea iframe object audio video canvas dialog menu search".split()
)
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog menu menubar toolbar form".split())
#: Words in class names and ids of parts that are not the article.
_HINTS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices "
    "hidden alert popup modal overlay nav navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar aside widget footer masthead "
    "comment comments disqus respond replies social share sharing related recommended newsletter subscribe subscription signup login search".split()
)


class _Page:
    """A page's tags in page order: each node's children follow it, up to ``end``."""

    def __init__(self, page: str):
        self.tags, self.parents, self.end, self.names = ["body"], [0], [0], [frozenset()]
        self.pieces: list[tuple[int, int, str]] = []
        self.open, self.depths, self.block = [0], defaultdict(list), 0
        at = 0
        while at < len(page):
            found = _TAG.search(page, at)
            self.add_text(html.unescape(page[at : found.start() if found else len(page)]))
            if not found:
                break
            at = found.end()
            if found[2]:
                tag = found[2].lower()
                if found[1]:
                    self.close_tag(tag)
                else:
                    self.open_tag(tag, found[3])
                    if tag in _RAW:
                        closing = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(page, at)
                        at = closing.start() if closing else len(page)
        self.close_to(0)

    def add_text(self, text: str) -> None:
        if text:
            self.pieces.append((self.open[-1], self.block, text))

    def close_to(self, depth: int) -> None:
        """Close all open nodes at ``depth`` and below."""
        while len(self.open) > depth:
            node = self.open.pop()
            self.end[node] = len(self.tags)
            if self.open:
                self.depths[self.tags[node]].pop()

    def last(self, tags: list[str]) -> int:
        """Depth of the innermost open node with one of ``tags``; 0 if there is none."""
        return max((self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0)

    def end_open(self, tags: list[str], within: list[str]) -> None:
        while (depth := self.last(tags)) > self.last(within):
            self.close_to(depth)

    def open_tag(self, tag: str, attributes: str) -> None:
        if tag not in _HEAD:
            self.end_open(["head"], [])
        if tag in _BLOCKS:
            self.end_open(["p"], _IN_CELL)
            self.block += 1
        if tag in _ENDS:
            self.end_open(*_ENDS[tag])
        if tag in ("br", "td", "th"):
            self.add_text(" ")
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.end.append(len(self.tags))
        self.names.append(_names(attributes))
        if tag not in _VOID:
            self.depths[tag].append(len(self.open))
            self.open.append(len(self.tags) - 1)

    def close_tag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.block += 1
        if self.depths[tag]:
            self.close_to(self.depths[tag][-1])


def _names(attributes: str) -> frozenset[str]:
    """Lower-case words of an element's class names and id, and ``search`` or the like for its role."""
    words = set()
    for name, *values in _NAMES.findall(attributes):
        value, name = "".join(values), name.lower()
        if name in ("class", "id"):
            words.update(word.lower() for word in _WORDS.findall(value))
        elif name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value.lower() in _ROLES):
            words.add("hidden")
    return frozenset(words)


def _sums(page: _Page, own: list[int]) -> list[int]:
    """Per node, the sum of ``own`` over it and all nodes below."""
    total = own.copy()
    for node in range(len(total) - 1, 0, -1):
        total[page.parents[node]] += total[node]
    return total


def _kept_nodes(page: _Page, chars: list[int]) -> list[bool]:
    """Nodes that are not inside a menu, advert, comment or the like.

    A name does not count on an element that encloses an article or most of the
    page's characters, as with ``class="with-sidebar"`` around everything.
    """
    articles = _sums(page, [int(tag in ("article", "main", "body")) for tag in page.tags])
    total = _sums(page, chars)
    kept, inside = [True] * len(page.tags), [False] * len(page.tags)
    for node in range(1, len(page.tags)):
        tag, parent = page.tags[node], page.parents[node]
        inside[node] = inside[parent] or tag in ("article", "main")
        encloses = articles[node] > (tag == "article") or (tag != "article" and 2 * total[node] > total[0])
        named = not (encloses or _HINTS.isdisjoint(page.names[node]))
        heads_page = not inside[node] and (tag == "header" or (not encloses and "header" in page.names[node]))
        kept[node] = kept[parent] and not (tag in _DROPPED or named or heads_page)
    return kept


def _densities(page: _Page, kept: list[bool], chars: list[int]) -> list[float]:
    """Link-adjusted characters per tag of every kept node."""
    linked = [False] * len(kept)
    for node in range(1, len(kept)):
        linked[node] = linked[page.parents[node]] or page.tags[node] == "a"
    text, tags = _sums(page, [n * k for n, k in zip(chars, kept)]), _sums(page, [int(k) for k in kept])
    link_text = _sums(page, [n * (k and a) for n, k, a in zip(chars, kept, linked)])
    links = _sums(page, [int(k and tag == "a") for k, tag in zip(kept, page.tags)])
    share = link_text[0] / max(text[0], 1)
    found = []
    for c, t, lc, lt in zip(text, tags, link_text, links):
        base = log(log(c / max(c - lc, 1) * lc + share * c + e)) or 1
        found.append(c / max(t, 1) * log(max(c, 1) / max(lc, 1) * max(t, 1) / max(lt, 1)) / base if c else 0.0)
    return found


def _holds_text(page: _Page, kept: list[bool], density: list[float]) -> list[bool]:
    """Whether each node belongs to the text.

    An ``article`` or ``main`` element around the node with the greatest sum
    belongs to it as a whole.
    """
    sums = [0.0] * len(kept)
    for node in range(1, len(kept)):
        sums[page.parents[node]] += density[node]
    path = [max(range(len(kept)), key=lambda node: (sums[node], density[node]))]
    while path[-1]:
        path.append(page.parents[path[-1]])
    threshold, whole = min(density[node] for node in path), [path[0]]
    for tag in ("main", "article"):
        whole = [node for node in path if page.tags[node] == tag][-1:] or whole
    marked = page.tags[whole[0]] in ("main", "article")
    chosen, above = [False] * len(kept), set(path) - set(whole)
    for node in range(len(kept)):
        dense = not marked and density[node] >= threshold > 0
        chosen[node] = kept[node] and (node in whole or chosen[page.parents[node]] or (dense and node not in above))
    return chosen


def main_text(source: str | None) -> str:
    """The article of one HTML page: its blocks in page order, one per line.

    Character references are decoded and white space inside a block becomes one
    space.  Null, empty and text-free pages give an empty text.  Unclosed,
    misnested and unknown tags are accepted, and a page without tags is one
    block.  The time is linear in the page's length.
    """
    page = _Page(source or "")
    chars = [0] * len(page.tags)
    for node, _, text in page.pieces:
        chars[node] += len(text) - text.count(" ")
    kept = _kept_nodes(page, chars)
    chosen = _holds_text(page, kept, _densities(page, kept, chars))
    blocks: dict[int, list[str]] = defaultdict(list)
    for node, block, text in page.pieces:
        if chosen[node]:
            blocks[block].append(text)
    return "\n".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def extract_text(source: Column) -> Column:
    """Main text column of a column of HTML pages; see :func:`main_text`."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(map(main_text, each_text(pages)), pa.string())

    return extract(source)
