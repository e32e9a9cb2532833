"""Synthetic training data for the block classifier, with no manual labelling.

`Composer` generates random page layouts from the words of the sampled pages, so the main text labels are known
regardless of the markup. The markup is then randomly augmented with the labels held fixed: roles become class
names, misleading classes are added and others are dropped, so that the classifier learns how reliable markup
is. The sampled pages themselves are used for training only when their markup is unambiguous.
"""

import html
from collections.abc import Callable
from random import Random

import numpy as np

from tidegraph.llm.html_blocks import (
    CONTENT_ROLES,
    BOILERPLATE_ROLES,
    Element,
    Page,
    parse_page,
)
from tidegraph.llm.html_features import COMMENT_HEADING_PATTERN, PATH_BITS, block_paths

# Candidate rates for dropping roles. One is sampled per example.
ROLE_DROPOUT_RATES = (0.0, 0.0, 0.2, 0.6, 1.0)

# Candidate rates for rewriting roles as class names and for adding misleading hints, sampled per example.
ROLE_AS_CLASS_RATES = (0.0, 0.3, 1.0)
MISLEADING_HINT_RATES = (0.0, 0.0, 0.6)

# Private-use character that prefixes all generated main text. It is stripped before classification.
MAIN_TEXT_MARKER = "\ue000"

# Fallback vocabulary for when the sampled pages contain no prose.
FILLER_WORDS = (
    "some plain words stand here in place of a text that the pages did not have".split()
)


def infer_labels_from_markup(page: Page) -> np.ndarray | None:
    """Return a per-block main text mask from the page's markup, or None if the markup is missing or ambiguous.

    Main text is the content of the article, falling back to the main element, excluding boilerplate
    such as menus, adverts and comments. Within a nested header, only the headings count.
    """
    paths = block_paths(page)

    def is_inside(*names: str) -> np.ndarray:
        return (
            paths
            & sum(PATH_BITS[name] | PATH_BITS.get(f"{name}?", 0) for name in names)
            > 0
        )

    if is_inside("disputed").any() or any(
        COMMENT_HEADING_PATTERN.fullmatch(block.text) for block in page.blocks
    ):
        return None
    eligible = ~is_inside("furniture") & (
        ~is_inside("header") | is_inside("headline", "heading")
    )
    return next(
        (
            mask
            for mask in (eligible & is_inside("article"), eligible & is_inside("main"))
            if mask.any()
        ),
        None,
    )


def augment_markup(page: Page, labels: np.ndarray, rng: Random) -> Page:
    """Return the page with roles randomly dropped, rewritten as class names or contradicted by misleading hints."""
    dropout_rate, class_rate, misleading_rate = map(
        rng.choice, (ROLE_DROPOUT_RATES, ROLE_AS_CLASS_RATES, MISLEADING_HINT_RATES)
    )
    main_block_counts = np.bincount(
        [block.element for block in page.blocks], labels, len(page.elements)
    )
    for index in range(len(page.elements) - 1, 0, -1):
        main_block_counts[page.elements[index].parent] += main_block_counts[index]

    def augment_element(element: Element, main_block_count: float) -> Element:
        tag, role, hints, parent = element
        if rng.random() < dropout_rate:
            return Element(tag, None, (), parent)
        if role and rng.random() < class_rate:
            role, hints = rng.choice([None, None, role]), (*hints, role)
        if (
            role in CONTENT_ROLES or tag in ("div", "article")
        ) and rng.random() < misleading_rate:
            if main_block_count and (main_block_count > 1 or tag == "article"):
                hints += (rng.choice(CONTENT_ROLES),) * (not role or rng.random() < 0.5)
                hints += (rng.choice(BOILERPLATE_ROLES[1:]),)
            elif hints and not main_block_count:
                hints += (rng.choice(CONTENT_ROLES),)
        return Element(tag, role, hints, parent)

    return Page(
        list(map(augment_element, page.elements, main_block_counts)), page.blocks
    )


def parse_synthetic_example(synthetic_html: str) -> tuple[Page, np.ndarray]:
    """Parse HTML generated by `Composer` into a page and its per-block main text labels."""
    page = parse_page(synthetic_html)
    blocks = [
        block._replace(text=block.text.replace(MAIN_TEXT_MARKER, ""))
        for block in page.blocks
    ]
    return Page(page.elements, blocks), np.array(
        [MAIN_TEXT_MARKER in block.text for block in page.blocks]
    )


def furniture(compose: Callable[["Composer"], str]) -> Callable[["Composer"], str]:
    """Decorate a `Composer` method to label its output as boilerplate by stripping the main text markers."""
    return lambda composer: compose(composer).replace(MAIN_TEXT_MARKER, "")


class Composer:
    """Generates random page layouts from a sequence of `words`, to be parsed by `parse_synthetic_example`."""

    def __init__(self, words: list[str], rng: Random):
        self.words = [
            html.escape(word) for word in words if MAIN_TEXT_MARKER not in word
        ] or FILLER_WORDS
        self.random = rng

    def page(self) -> str:
        """Generate the HTML of a full page or, occasionally, of a standalone article fragment."""
        if self.random.random() < 0.1:
            return self.random.choice([self._article, self._brief])()
        article = self._brief() if self.random.random() < 0.15 else self._article()
        before = self._some(self._notice, self._advert, self._form, chance=0.3)
        before += self._some(self._header, self._menu, chance=0.8)
        self.random.shuffle(before)
        after = self._some(self._teasers, chance=0.2)
        after += self._some(
            self._links, self._comments, self._advert, self._form, chance=0.4
        )
        column = "".join(
            [*self._some(self._menu, self._advert, chance=0.15), article, *after]
        )
        columns = [
            self._maybe_wrapped(column, "main", "div"),
            *self._some(self._sidebar, chance=0.6),
        ]
        self.random.shuffle(columns)
        if self.random.random() < 0.1:
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        footer_parts = self._some(self._footer, chance=0.9) + self._some(
            self._notice, chance=0.15
        )
        body = "".join(
            [
                *before,
                self._maybe_wrapped("".join(columns), "div", "main"),
                *footer_parts,
            ]
        )
        return f"<html><body>{self._maybe_wrapped(body, 'div')}</body></html>"

    def snippet(self) -> str:
        """Generate a short standalone fragment that is entirely main text."""
        return self._maybe_wrapped(self._prose(1, 30), "p", "p", "div")

    def _article(self) -> str:
        tag = self.random.choice(["p"] * 8 + ["div", "span"])
        parts = []
        for _ in range(self._amount(1, 30)):
            parts += self._some(
                self._heading, self._list, self._table, self._quotation, chance=0.05
            )
            parts.append(
                f"<{tag}>{self._prose(1 if self.random.random() < 0.2 else 12, 160)}</{tag}>"
            )
            parts += self._some(self._citation, self._exhibit, chance=0.05)
            parts += self._some(self._advert, self._links, chance=0.025)
        headline = f"<h1>{self._phrase(2, 14)}</h1>"
        with_byline = f"<header>{headline}{self._byline()}</header>"
        header = self.random.choice([headline] * 5 + ["", self._heading(), with_byline])
        footer_parts = self._some(
            self._links, self._footer, self._form, chance=0.08
        ) + self._some(self._comments, chance=0.2)
        return f"<article>{header}{self._maybe_wrapped(''.join(parts), 'div')}{''.join(footer_parts)}</article>"

    def _brief(self) -> str:
        """Generate a very short article, distinguishable from a menu item only by its position and markup."""
        headline = self.random.choice(["", f"<h1>{self._phrase(1, 6)}</h1>"])
        body = self.random.choice(["<p>{}</p>", "<p>{}</p>", "{}"]).format(
            self._phrase(1, 10)
        )
        return f"<article>{headline}{body}</article>"

    @furniture
    def _byline(self) -> str:
        return f"<p>{self._phrase(2, 6)}</p>"

    def _citation(self) -> str:
        return f"<p>{self._link(1, 12)}</p>"

    def _exhibit(self) -> str:
        template = self.random.choice(
            ["<pre>{}</pre>", "<figure><figcaption>{}</figcaption></figure>"]
        )
        return template.format(self._phrase(1, 30))

    def _heading(self) -> str:
        return f"<h2>{self._phrase(1, 8)}</h2>"

    def _list(self) -> str:
        return (
            f"<ul>{self._several(2, 6, lambda: f'<li>{self._prose(2, 25)}</li>')}</ul>"
        )

    def _table(self) -> str:
        return f"<table>{self._several(2, 4, lambda: f'<tr><td>{self._phrase(1, 5)}<td>{self._phrase(1, 8)}')}</table>"

    def _quotation(self) -> str:
        return (
            f"<blockquote>{self._maybe_wrapped(self._prose(5, 50), 'p')}</blockquote>"
        )

    @furniture
    def _header(self) -> str:
        site_name = self.random.choice(
            ["{}", "<div>{}</div>", "<a>{}</a>", "<h1><a>{}</a></h1>"]
        ).format(self._phrase(1, 4))
        return f"<header>{site_name}{''.join(self._some(self._remark, self._menu, chance=0.4))}</header>"

    @furniture
    def _menu(self) -> str:
        return f"<nav>{self._link_list(1, 3)}</nav>"

    @furniture
    def _links(self) -> str:
        return f"<aside>{''.join(self._some(self._heading, chance=0.6))}{self._link_list(1, 10)}</aside>"

    @furniture
    def _teasers(self) -> str:
        """Generate linked titles and excerpts of other articles, with no role or class marking them as boilerplate."""
        card_tag = self.random.choice(["div", "article", "li"])
        title_tag = self.random.choice(["h2", "h3", "h4"])
        cards = self._several(
            2,
            6,
            lambda: f"<{card_tag}><{title_tag}>{self._link(3, 10)}</{title_tag}>{self._remark()}</{card_tag}>",
        )
        return f"<section>{''.join(self._some(self._heading, chance=0.6))}{self._maybe_wrapped(cards, 'div')}</section>"

    @furniture
    def _sidebar(self) -> str:
        def build_teaser() -> str:
            tag = self.random.choice(["div", "div", "article"])
            return f"<{tag}><h3>{self._link(3, 9)}</h3>{self._remark()}</{tag}>"

        def build_about() -> str:
            return self._maybe_wrapped(
                f"{self._heading()}<p>{self._prose(8, 60)}</p>", "div"
            )

        def build_profile() -> str:
            return f"<h1>{self._phrase(1, 4)}</h1>{self._several(1, 25, lambda: f'<p>{self._prose(8, 80)}</p>')}"

        if self.random.random() < 0.12:
            return f"<aside>{build_profile()}</aside>"
        widget_builders = [self._links, self._advert, build_teaser, build_about]
        return f"<aside>{self._several(1, 4, lambda: self.random.choice(widget_builders)())}</aside>"

    @furniture
    def _comments(self) -> str:
        tag = self.random.choice(["div", "div", "li", "article", ""])
        author_tag = self.random.choice(["b", "a", "div", "small", "h4", ""])
        body_tag = self.random.choice(["p", "p", "div", "span"])
        class_attr = self.random.choice(["", "", "class=comment"])

        def build_comment() -> str:
            author = (
                f"<{author_tag}>{self._phrase(1, 4)}</{author_tag}> "
                if author_tag
                else ""
            )
            content = f"{author}<{body_tag}>{self._prose(3, 200)}</{body_tag}>"
            return f"<{tag} {class_attr}>{content}</{tag}>" if tag else content

        thread = self._several(1, self.random.choice([8, 8, 8, 50]), build_comment)
        title = self.random.choice(
            ["<h2>Comments</h2>", "<h2>{} Comments</h2>", "<h3>Replies ({})</h3>"]
        )
        title = title.format(self._amount(1, 99))
        if self.random.random() < 0.4:
            return f"<section>{title}{thread}</section>"
        return f"<div id='comments'>{self.random.choice(['', title, self._heading()])}{thread}</div>"

    @furniture
    def _advert(self) -> str:
        return f"<div class='ad'>{self.random.choice([self._prose(2, 20), self._link(2, 10), self._remark()])}</div>"

    @furniture
    def _notice(self) -> str:
        return f"<div class='notice'>{self._maybe_wrapped(f'{self._prose(6, 40)} {self._link(1, 3)}', 'p')}</div>"

    @furniture
    def _form(self) -> str:
        introduction = "".join(self._some(self._heading, self._remark, chance=0.4))
        return f"<form>{introduction}<label>{self._phrase(1, 4)}</label></form>"

    @furniture
    def _footer(self) -> str:
        parts = "".join(self._some(self._menu, self._remark, chance=0.4))
        return f"<footer>{parts}{self._maybe_wrapped(self._prose(3, 25), 'p')}</footer>"

    def _remark(self) -> str:
        return f"<p>{self._prose(3, 30)}</p>"

    def _link_list(self, min_words: int, max_words: int) -> str:
        template = self.random.choice(
            ["<li>{}</li>", "<li>{}</li>", "{} ", "{} | ", "<div>{}</div>"]
        )
        links = self._several(
            2, 9, lambda: template.format(self._link(min_words, max_words))
        )
        return f"<ul>{links}</ul>" if "li" in template else links

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a>{self._phrase(min_words, max_words)}</a>"

    def _prose(self, min_words: int, max_words: int) -> str:
        link = (
            f" {self._link(1, 4)} {self._phrase(1, 20)}"
            if self.random.random() < 0.12
            else ""
        )
        return (
            self._phrase(min_words, max_words)
            + link
            + "." * (self.random.random() < 0.85)
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        start = self.random.randrange(len(self.words))
        count = self._amount(min_words, max_words)
        return MAIN_TEXT_MARKER + " ".join(
            self.words[(start + offset) % len(self.words)] for offset in range(count)
        )

    def _amount(self, min_count: int, max_count: int) -> int:
        return round(min_count * (max_count / min_count) ** self.random.random())

    def _several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(builder() for _ in range(self._amount(min_count, max_count)))

    def _some(self, *builders: Callable[[], str], chance: float) -> list[str]:
        return [builder() for builder in builders if self.random.random() < chance]

    def _maybe_wrapped(self, inner_html: str, *tags: str) -> str:
        tag = self.random.choice(tags)
        return (
            f"<{tag}>{inner_html}</{tag}>" if self.random.random() < 0.4 else inner_html
        )
