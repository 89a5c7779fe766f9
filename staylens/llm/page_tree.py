"""Web pages as trees of text blocks, and the alignment of two such trees.

A tree has the elements that stand for themselves on a page. What only formats text within a line, such
as ``b``, belongs to the text around it, so the leaves are whole stretches of text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var".split())
VOID = frozenset("area base col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text of the page.
UNSEEN = frozenset("head script style noscript template title iframe object svg math canvas audio video".split())
#: An element of these kinds ends an open one of the second kinds, up to the nearest of the third kinds.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
CELLS = frozenset(("td", "th", "table"))
#: Deeper elements count as part of the one at this depth.
DEEPEST = 100
#: Parts of a page that are not its article, by element, by ARIA role, and by words in class names and ids.
OTHER_PARTS = frozenset("nav footer aside form button select textarea menu dialog".split())
OTHER_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar".split())
OTHER_NAMES = frozenset(
    "ad ads adv advert adverts advertisement alert aside banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer disqus footer form "
    "gdpr login menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promotion recommended related replies "
    "reply share sharing sidebar signup social sponsor sponsored subscribe subscription teaser toolbar topbar trending widget".split())
#: Words that make a class name speak of what stands beside an element, as in ``has-sidebar``.
STATES = frozenset("has is no with without not".split())
ARTICLE, PAGE = "article", frozenset(("html", "body", "main", "article"))


class Node:
    """An element with its children, or a stretch of text (``tag`` is empty)."""

    __slots__ = ("tag", "other", "children", "text")

    def __init__(self, tag: str, other: bool = False) -> None:
        self.tag, self.other, self.children, self.text = tag, other, [], ""


def is_other_part(tag: str, attributes: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element announces itself as something else than the article of its page.

    A page header is such a part; the header of the article itself belongs to it.
    """
    if tag in OTHER_PARTS or (tag == "header" and not in_article):
        return True
    for name, value in attributes:
        if name == "hidden" or (name == "role" and (value or "").strip().lower() in OTHER_ROLES):
            return True
        if name in ("class", "id") and value and tag not in PAGE:
            for label in value.split():
                words = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", label).lower().replace("_", "-").split("-")
                if STATES.isdisjoint(words) and (not OTHER_NAMES.isdisjoint(words) or ("header" in words and not in_article)):
                    return True
    return False


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open: list[tuple[str, Node | None]] = [("html", self.root)]  # None: formatting, or too deep
        self.blocks = [self.root]
        self.parts: list[str] = []
        self.unseen: str | None = None
        self.articles = 0

    def end_text(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                leaf = Node("")
                leaf.text = text
                self.blocks[-1].children.append(leaf)
            self.parts = []

    def close_through(self, place: int) -> None:
        for tag, node in reversed(self.open[place:]):
            if node is not None:
                self.end_text()
                self.blocks.pop()
            self.articles -= tag == ARTICLE
        del self.open[place:]

    def find(self, wanted: set[str] | frozenset[str], stops: set[str] | frozenset[str]) -> int:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in wanted:
                return i
            if self.open[i][0] in stops:
                return 0
        return 0

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            if self.unseen != "head" or tag != "body":
                return
            self.unseen = None
        if tag == "br" or tag in VOID:
            self.parts.append(" " if tag in ("br", "hr") else "")
            if tag == "hr":
                self.end_text()
            return
        if tag in UNSEEN:
            self.unseen = tag
            return
        other = bool(attributes or tag not in INLINE) and is_other_part(tag, attributes, self.articles > 0)
        if tag in ("html", "body") and len(self.open) > 1:
            return
        if tag in INLINE and not other:
            self.open.append((tag, None))
            return
        if place := self.find({"p"}, CELLS | {"button"}) if tag not in INLINE else 0:
            self.close_through(place)
        if tag in ENDS and (place := self.find(*ENDS[tag])):
            self.close_through(place)
        self.end_text()
        self.articles += tag == ARTICLE
        if len(self.blocks) > DEEPEST:
            self.open.append((tag, None))
            return
        node = Node(tag, other)
        self.blocks[-1].children.append(node)
        self.blocks.append(node)
        self.open.append((tag, node))

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)  # only void elements end themselves

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            self.unseen = None if tag == self.unseen else self.unseen
            return
        if tag in INLINE:
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] == tag:
                    self.close_through(i)
                    return
                if self.open[i][1] is not None:
                    return
        elif place := self.find({tag}, set() if tag in CELLS or tag in ("tr", "tbody", "thead", "tfoot") else CELLS):
            self.close_through(place)
        elif tag not in ("html", "body"):
            self.end_text()

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)


def parse_page(html: str) -> Node:
    """The tree of a page. Markup that is cut off or wrongly nested is read as far as it goes."""
    last = html.rfind("<")
    if last > html.rfind(">") and re.match(r"<[A-Za-z/!?]", html[last : last + 2]):
        html = html[:last]  # a tag that the end of the page cuts off
    builder = _Builder()
    builder.feed(html)
    builder.close()
    builder.close_through(1)
    builder.end_text()
    return builder.root


def leaves(node: Node) -> list[Node]:
    """All stretches of text, in page order."""
    if not node.tag:
        return [node]
    return [leaf for child in node.children for leaf in leaves(child)]


def _table(a: Node, b: Node) -> list[list[int]]:
    """The best score of aligning the first i children of ``a`` with the first j of ``b``."""
    rows = [[0] * (len(b.children) + 1)]
    for x in a.children:
        above, row, best = rows[-1], [0], 0
        for j, y in enumerate(b.children):
            best = max(best, above[j + 1])
            if x.tag == y.tag:
                best = max(best, above[j] + similarity(x, y))
            row.append(best)
        rows.append(row)
    return rows


def similarity(a: Node, b: Node) -> int:
    """Simple tree matching: the most nodes of two trees that can be paired without changing their
    order or their parents. Equal texts count twice."""
    if a.tag != b.tag:
        return 0
    if not a.tag:
        return 1 + (a.text == b.text)
    if len(a.children) == 1 and len(b.children) == 1:
        return 1 + similarity(a.children[0], b.children[0])
    return 1 + (_table(a, b)[-1][-1] if a.children and b.children else 0)


def align(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """The pairs of texts in the best alignment of two trees, in no particular order."""
    pairs, waiting = [], [(a, b)]
    while waiting:
        a, b = waiting.pop()
        if not a.tag:
            pairs.append((a, b))
            continue
        rows, i, j = _table(a, b), len(a.children), len(b.children)
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                waiting.append((a.children[i], b.children[j]))
    return pairs
