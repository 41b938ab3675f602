"""Text blocks of a web page and the outline of its block elements.

The outline is the page's DOM tree without inline elements. Siblings that repeat, like the
paragraphs of an article or the items of a list, share one outline node.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold an article's text.
NOT_TEXT = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe object svg canvas "
    "audio video dialog menu".split()
)
# Of these, the ones whose content is never shown as text, not even an article in them.
INERT = NOT_TEXT - frozenset("nav footer aside form dialog menu".split())
# Classes, ids and roles of comments and of lists that point to other articles.
OTHER_ARTICLES = frozenset(
    "aside nav footer menu comment comments comments-area comment-list commentlist complementary discussion "
    "disqus disqus_thread recommended related related-posts replies reply respond sidebar".split()
)
# Classes, ids and roles of menus, headers, sidebars, notices, adverts and comments.
NOT_TEXT_NAMES = OTHER_ARTICLES | frozenset(
    "ad ads adslot advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs consent "
    "contentinfo cookie cookies cookie-banner cookie-consent cookie-notice dialog gdpr hidden login masthead "
    "menubar modal navbar navigation newsletter notice notification notifications overlay pager pagination popup "
    "privacy promo promotion search share sharing signup site-footer site-header social sponsor sponsored subscribe "
    "subscription toolbar widget widgets widget-area".split()
)
HEADER_NAMES = frozenset({"header", "topbar"})
MAIN = frozenset({"article", "main"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# What an element's start tag closes, up to the nearest of the elements that hold it.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, {"html"}),
}
PARAGRAPH_HOLDERS = MAIN | {"div", "section", "td", "th", "li", "blockquote", "body"}
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    """One block's text, its outline node, and whether it stands in an article or main element."""

    node: int
    text: str
    in_main: bool


@dataclass
class _Open:
    number: int
    tag: str
    node: int
    kept: bool
    in_main: bool
    in_article: bool = False
    in_inert: bool = False
    in_others: bool = False
    place: int = 0


@dataclass
class _Node:
    label: str
    depth: int
    children: list[int] = field(default_factory=list)


class PageOutline(HTMLParser):
    """Parses a page, broken markup included, into ``blocks`` and an ``outline``.

    Blocks that can't belong to an article are left out. An element that holds an article or main
    element is never left out as a whole, unless it lists comments or other articles beside the
    page's own.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.holders: set[int] = set()
        self._parse(html)
        holders = self.own_holders or self.other_holders
        if self.left_out & holders:
            # Whether an element holds an article is known only after its start tag was judged.
            self.holders = holders
            self.reset()
            self._parse(html)

    def _parse(self, html: str) -> None:
        self.nodes = [_Node("page", 0)]
        self.stack = [_Open(0, "page", 0, True, False)]
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.n_elements = 0
        # Numbers of the elements judged to be no text, and of those that hold the page's own or other articles.
        self.left_out: set[int] = set()
        self.own_holders: set[int] = set()
        self.other_holders: set[int] = set()
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces = []
        if text:
            top = self.stack[-1]
            self.blocks.append(Block(top.node, text, top.in_main))

    def _pop_to(self, depth: int) -> None:
        if any(e.tag not in INLINE for e in self.stack[depth:]):
            self._end_block()
        del self.stack[depth:]

    def _close_implied(self, tag: str) -> None:
        ends, holders = CLOSES.get(tag, ({"p"}, PARAGRAPH_HOLDERS))
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag in ends:
                self._pop_to(depth)
                return
            if self.stack[depth].tag in holders:
                return

    @staticmethod
    def _names(tag: str, attrs: dict[str, str | None], in_article: bool) -> set[str]:
        """The tag, classes, id and roles. Ids of headings, and of sections in an article, are only anchors."""
        names = {tag, *" ".join(attrs.get(a) or "" for a in ("class", "role")).lower().split()}
        if tag not in HEADINGS and not (in_article and tag == "section"):
            names.add((attrs.get("id") or "").strip().lower())
        return names

    def _is_text(self, tag: str, names: set[str], attrs: dict[str, str | None], in_main: bool) -> bool:
        if tag in NOT_TEXT or "hidden" in attrs or attrs.get("aria-hidden") == "true":
            return False
        if "display:none" in (attrs.get("style") or "").replace(" ", "").lower():
            return False
        if tag in MAIN or tag in ("html", "body"):
            return True
        return not (names & NOT_TEXT_NAMES or (not in_main and names & HEADER_NAMES))

    def _note_holders(self, tag: str) -> None:
        """Remember the open elements as holders of the article or main element that starts here."""
        if self.stack[-1].in_inert:
            return
        holders = self.other_holders if tag == "article" and self.stack[-1].in_others else self.own_holders
        for element in reversed(self.stack):
            if element.number in holders:
                break
            holders.add(element.number)

    def _child(self, parent: _Open, label: str) -> int:
        """The outline node for a new element: one of its repeated siblings' or a new one."""
        siblings = self.nodes[parent.node].children
        for place in range(parent.place, len(siblings)):
            if self.nodes[siblings[place]].label == label:
                parent.place = place
                return siblings[place]
        self.nodes.append(_Node(label, self.nodes[parent.node].depth + 1))
        siblings.append(len(self.nodes) - 1)
        parent.place = len(siblings) - 1
        return siblings[-1]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            self.pieces.append(" ")
            return
        inline = tag in INLINE
        if not inline:
            self._close_implied(tag)
            self._end_block()
        parent, given = self.stack[-1], dict(attrs)
        self.n_elements += 1
        number, names = self.n_elements, self._names(tag, given, parent.in_article) if attrs else {tag}
        if tag in MAIN:
            self._note_holders(tag)
        is_text = number in self.holders or self._is_text(tag, names, given, parent.in_main)
        if not is_text:
            self.left_out.add(number)
        kept = parent.kept and is_text
        node = parent.node
        if not inline and kept:
            first_class = attrs and _WORD.search((given.get("class") or given.get("id") or "").lower())
            node = self._child(parent, f"{tag}.{first_class[0]}" if first_class else tag)
        self.stack.append(
            _Open(
                number,
                tag,
                node,
                kept,
                in_main=parent.in_main or (tag in MAIN and kept),
                in_article=parent.in_article or tag == "article",
                in_inert=parent.in_inert or tag in INERT,
                in_others=parent.in_others or (tag not in ("html", "body") and not names.isdisjoint(OTHER_ARTICLES)),
            )
        )

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                self._pop_to(depth)
                return

    def handle_data(self, data: str) -> None:
        if self.stack[-1].kept:
            self.pieces.append(data)

    def outline(self) -> str:
        """Depth and label of every node, parents first; ``numbers`` maps nodes to their places."""
        self.numbers: dict[int, int] = {}
        lines, pending = [], [0]
        while pending:
            node = pending.pop()
            self.numbers[node] = len(lines)
            lines.append(f"{self.nodes[node].depth} {self.nodes[node].label}")
            pending.extend(reversed(self.nodes[node].children))
        return "\n".join(lines)
