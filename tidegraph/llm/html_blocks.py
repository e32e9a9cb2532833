"""Parse an HTML page into a sequence of text blocks, each with its path of ancestor elements."""

import re
from bisect import bisect_right
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

# HTML tag categories.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Start tag -> (open tags it implicitly closes, scope boundary tags that prevent this if opened in between).
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ("li", "td", "div")),
}

# Roles declared by semantic HTML tags and ARIA role attributes.
DECLARED_ROLES = {
    **dict.fromkeys(("dialog", "alert", "alertdialog"), "notice"),
    **dict.fromkeys(("nav", "navigation", "menu", "menubar", "toolbar"), "menu"),
    **dict.fromkeys(("form", "search"), "form"),
    **dict.fromkeys(("aside", "complementary"), "sidebar"),
    **dict.fromkeys(("footer", "contentinfo"), "footer"),
    **dict.fromkeys(("header", "banner"), "header"),
    "article": "article",
    "main": "main",
}

# Class and id keywords that hint at a role, possibly incorrectly. If a name matches several roles, the first listed wins.
ROLE_KEYWORDS = {
    "comments": "comment comments commentlist discussion disqus replies reply respond responses",
    "advert": "ad ads adbox adsbygoogle adslot advert advertisement advertising adverts promo sponsor sponsored",
    "notice": "alert alertdialog announcement consent cookie cookies dialog disclaimer gdpr modal notice paywall popup",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination toolbar topnav",
    "form": "form login newsletter search signup subscribe",
    "sidebar": "aside complementary popular rail recommended related share side sidebar social tags trending widget",
    "footer": "colophon contentinfo copyright foot footer legal",
    "header": "banner byline header masthead meta topbar",
    "article": "article entry post story",
    "main": "content main",
}
ROLES = tuple(ROLE_KEYWORDS)
KEYWORD_RANKS = {
    word: rank
    for rank, words in enumerate(ROLE_KEYWORDS.values())
    for word in words.split()
}
CONTENT_ROLES = ("article", "main")
BOILERPLATE_ROLES = tuple(
    role for role in ROLES if role not in ("header", *CONTENT_ROLES)
)

# Tokens after these words describe an element's contents or category (e.g. `has-sidebar`), not its role.
MODIFIERS = frozenset("category has no tag with without".split())

NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
LONG_CHAR_REF_PATTERN = re.compile("&#([0-9]{9,})")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element(NamedTuple):
    """An HTML element. `parent` is an earlier index in `Page.elements`; index 0 is the document root.

    `role` is declared by the tag or ARIA role. `hints` are the roles inferred from its classes and id.
    """

    tag: str
    role: str | None
    hints: tuple[str, ...]
    parent: int


class Block(NamedTuple):
    """The text between two block boundaries, the innermost `element` containing all of it, and its link density."""

    text: str
    element: int
    link_share: float


class Page(NamedTuple):
    """A parsed page's elements and blocks, both in document order."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse HTML, tolerating malformed markup. Character references are decoded and whitespace is collapsed.

    Text in scripts, styles, controls and hidden elements is skipped. Line breaks become spaces.
    """
    parser = _BlockParser()
    # Truncate long character references: eight digits already exceed the Unicode range, and int() rejects thousands.
    html = LONG_CHAR_REF_PATTERN.sub(
        lambda match: "&#0" + match[1].lstrip("0")[:8], html
    )
    parser.feed(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    parser.close()
    parser.end_block()
    return _strip_wrapper_roles(Page(parser.elements, parser.blocks))


def subtree_text_lengths(page: Page) -> list[int]:
    """Return the number of text characters in each element's subtree."""
    text_lengths = [0] * len(page.elements)
    for block in page.blocks:
        text_lengths[block.element] += len(block.text)
    for index in range(len(text_lengths) - 1, 0, -1):
        text_lengths[page.elements[index].parent] += text_lengths[index]
    return text_lengths


def _strip_wrapper_roles(page: Page) -> Page:
    """Remove boilerplate roles from wrappers (e.g. `<form>`, `.nav-open`) around an `h1` or `main` and most of the text.

    An element keeps its roles if everything the page marks as content is outside it, as with a long sidebar.
    """
    text_lengths = subtree_text_lengths(page)
    has_h1_or_main = [element.tag in ("h1", "main") for element in page.elements]
    has_content = [
        not {role, *hints}.isdisjoint(CONTENT_ROLES)
        for _, role, hints, _ in page.elements
    ]
    no_content_markup = not any(has_content)
    for index in range(len(text_lengths) - 1, 0, -1):
        tag, role, hints, parent = page.elements[index]
        has_h1_or_main[parent] |= has_h1_or_main[index]
        has_content[parent] |= has_content[index]
        if (
            has_h1_or_main[index]
            and (has_content[index] or no_content_markup)
            and 2 * text_lengths[index] > text_lengths[0]
        ):
            remaining_hints = tuple(
                hint for hint in hints if hint not in BOILERPLATE_ROLES
            )
            page.elements[index] = Element(
                tag,
                None if role in BOILERPLATE_ROLES else role,
                remaining_hints,
                parent,
            )
    return page


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("", None, (), 0)]
        self.blocks = []
        self.open = [0]
        self.depths = (
            {}
        )  # Maps each tag to the positions of its open elements in the `open` stack.
        self.unread_from = None
        self.parts = []
        self.link_chars = 0
        self.holder = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if self.unread_from is None or self._innermost(("p",)) >= self.unread_from:
                self._close_from(self._innermost(("p",)))
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, IMPLIED_END_TAGS[tag])
            self._close_from(close_depth if close_depth > scope_depth else 0)
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID_TAGS or tag == "head":
            return
        attributes = dict(attrs)
        if self.unread_from is None and (
            tag in SKIPPED_TAGS or (attributes and _is_hidden(attributes))
        ):
            self.unread_from = len(self.open)
        self.depths.setdefault(tag, []).append(len(self.open))
        role = DECLARED_ROLES.get(attributes.get("role")) or DECLARED_ROLES.get(tag)
        self.elements.append(
            Element(tag, role, _extract_role_hints(tag, attributes), self.open[-1])
        )
        self.open.append(len(self.elements) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close_from(self._innermost((tag,)))

    def handle_data(self, data: str) -> None:
        if self.unread_from is not None:
            return
        self.parts.append(data)
        if not data.isspace():
            if self.depths.get("a"):
                self.link_chars += len(data.strip())
            if self.holder is None:
                self.holder = self.open[-1]
            else:
                # Find the lowest common ancestor. Elements are indexed in opening order, so the stack is sorted.
                self.holder = self.open[bisect_right(self.open, self.holder) - 1]

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        # Browsers treat any `<![...>` as a comment; the base class raises on sections that SGML does not define.
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self.holder is not None and (text := " ".join("".join(self.parts).split())):
            self.blocks.append(
                Block(text, self.holder, min(1.0, self.link_chars / len(text)))
            )
        self.parts, self.link_chars, self.holder = [], 0, None

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [self.depths[tag][-1] for tag in tags if self.depths.get(tag)], default=0
        )

    def _close_from(self, depth: int) -> None:
        if not depth:
            return
        while len(self.open) > depth:
            self.depths[self.elements[self.open.pop()].tag].pop()
        if self.unread_from is not None and depth <= self.unread_from:
            self.unread_from = None


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _extract_role_hints(tag: str, attributes: dict[str, str | None]) -> tuple[str, ...]:
    if not attributes or tag in ("html", "body", "main", "h1"):
        return ()
    hints = []
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = takewhile(
            lambda word: word not in MODIFIERS,
            map(str.lower, NAME_TOKEN_PATTERN.findall(name)),
        )
        if ranks := [KEYWORD_RANKS[word] for word in words if word in KEYWORD_RANKS]:
            hints.append(ROLES[min(ranks)])
    return tuple(hints)
