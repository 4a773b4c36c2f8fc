"""Synthetic training pages for an unlabelled crawl, built from its words in random layouts with known main text.

Each layout component is marked by a semantic element, a descriptive class name, or neither, so that a model learns to
use both markup and structure. Hand-labelled pages can supplement or replace the synthetic ones.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterable, Iterator, Sequence
from html import escape
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame

from depmine.llm.fitting import sample_rows_by_hash
from depmine.llm.frames import text_column
from depmine.llm.html_tree import HINTS, parse_page
from depmine.sources.workspace import materialise

FILLER = ["Lorem", "ipsum", "dolor", "sit", "amet."]
NEUTRAL_NAMES = ["box", "col", "container", "inner", "row", "wrapper"]


def compose_labelled_pages(pages: DataFrame, n_pages: int = 1_200) -> DataFrame:
    """Generate about `n_pages` (html, main_text) rows from words in a deterministic sample of up to `n_pages` pages."""
    sample = materialise(
        sample_rows_by_hash(pages.select(text_column("html").alias("html")), n_pages)
    )
    layouts_per_page = math.ceil(n_pages / max(sample.count(), 1))

    def generate_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html, seed in zip(batch["html"].to_pylist(), batch["lot"].to_pylist()):
                words = " ".join(parse_page(html).texts).split() or FILLER
                yield pa.RecordBatch.from_pylist(
                    [
                        RandomPageLayout(words, seed + i).page()
                        for i in range(layouts_per_page)
                    ]
                )

    return materialise(
        sample.mapInArrow(generate_pages, "html string, main_text string")
    )


class RandomPageLayout:
    """Builds one synthetic page from random layout components."""

    def __init__(self, words: Sequence[str], seed: int) -> None:
        self._words = cycle(words)
        self._random = random.Random(seed)
        self._style = self._random.choice(
            ["elements", "elements", "names", "names", "unmarked"]
        )
        self._paragraph_tag = self._random.choice(["p", "p", "p", "p", "div", "span"])
        self._main_blocks: list[str] = []
        self._n_said, self._in_article = 0, False

    def page(self) -> dict[str, str]:
        """Generate the page and return its html and main_text."""
        boilerplate_prob = self._random.choice([0.0, 0.2, 0.5, 0.5, 0.8, 0.8])
        middle = self._some(
            boilerplate_prob / 2, self._sidebar, self._advert
        ) + self._article(bare=not boilerplate_prob)
        middle += self._some(
            boilerplate_prob, self._comments, self._sidebar, self._advert
        )
        if self._chance(0.4):
            middle = self._wrapped(middle)
        html = (
            self._some(boilerplate_prob, self._notice, self._header, self._menu)
            + middle
        )
        html += self._some(boilerplate_prob, self._form, self._footer, self._notice)
        html = (
            f"<body>{self._wrapped(html) if self._chance(0.3) else html}</body>"
            if self._chance(0.7)
            else html
        )
        return {"html": html, "main_text": "\n\n".join(self._main_blocks)}

    def _article(self, bare: bool) -> str:
        self._in_article = True
        html = (
            self._main("h1" if self._chance(0.8) else "h2", 1, 12)
            if self._chance(0.4 if bare else 0.8)
            else ""
        )
        if html and self._style != "unmarked" and not bare and self._chance(0.25):
            html = self._marked(html, "header", "header")
        body = self._paragraph() + "".join(
            self._section() for _ in range(self._count(1, 16) - 1)
        )
        html += self._marked(body, "section", "content") if self._chance(0.25) else body
        if self._style != "unmarked":
            html += self._some(0.12, self._footer, self._form, self._comments)
        if self._chance(0.4 if bare else 0.85):
            html = self._marked(html, "article article main", "content")
        self._in_article = False
        return html

    def _section(self) -> str:
        builders = [
            lambda: self._main(self._random.choice(["h2", "h3"]), 1, 8),
            lambda: f"<ul>{self._several(lambda: self._main('li', 1, 20))}</ul>",
            lambda: f"<table><tr>{self._several(lambda: self._main('td', 1, 5))}</tr></table>",
            lambda: f"<blockquote>{self._paragraph()}</blockquote>",
            lambda: f"<figure><img>{self._main('figcaption', 2, 15)}</figure>",
            lambda: f"<section>{self._main('h2', 1, 8)}{self._several(self._paragraph)}</section>",
            self._menu,
            *(
                []
                if self._style == "unmarked"
                else [self._advert, self._notice, self._sidebar]
            ),
        ]
        return (
            self._paragraph() if self._chance(0.65) else self._random.choice(builders)()
        )

    def _paragraph(self) -> str:
        tag = (
            self._paragraph_tag
            if self._chance(0.9)
            else self._random.choice(["p", "div", "span"])
        )
        separator = "<hr>" if tag == "span" and self._main_blocks else ""
        return separator + self._main(tag, 1 if self._chance(0.3) else 15, 200)

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        words = self._take(min_words, max_words)
        self._main_blocks.append(" ".join(words))
        words = list(map(escape, words))
        if self._chance(0.15):
            words[:3] = [f"<a href='/'>{' '.join(words[:3])}</a>"]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _header(self) -> str:
        site_name = self._other(self._random.choice(["h1", "div", "a"]), 1, 4)
        return self._marked(
            site_name + self._some(0.5, lambda: self._other("p", 3, 20), self._menu),
            "header",
            "header",
        )

    def _menu(self) -> str:
        return self._marked(self._links(1, 3), "nav", "margin")

    def _sidebar(self) -> str:
        html = self._some(
            0.6,
            lambda: self._other("h3", 1, 4),
            lambda: self._links(1, 10),
            self._blurb,
        )
        return self._marked(html or self._blurb(), "aside", "sidebar")

    def _advert(self) -> str:
        return self._marked(
            self._blurb() + self._some(0.3, lambda: self._other("a", 1, 4)),
            "",
            "margin",
        )

    def _notice(self) -> str:
        return self._marked(
            self._blurb(), "", self._random.choice(["margin", "margin", "header"])
        )

    def _form(self) -> str:
        return f"<form>{self._some(0.5, self._blurb)}{self._other('label', 1, 6)}<input></form>"

    def _footer(self) -> str:
        return self._marked(
            self._some(0.4, lambda: self._links(1, 3)) + self._blurb(),
            "footer",
            "margin",
        )

    def _comments(self) -> str:
        tag = self._random.choice(["div", "li", "article", ""])
        class_name = self._random.choice(["comment", "item"])

        def build_comment() -> str:
            text = self._other("p", 4, 150)
            html = self._some(0.6, lambda: self._other("b", 1, 3))
            html += f"<div class='text'>{text}</div>" if self._chance(0.3) else text
            return f"<{tag} class='{class_name}'>{html}</{tag}>" if tag else html

        thread = "".join(build_comment() for _ in range(self._count(1, 8)))
        return self._marked(
            self._some(0.6, lambda: self._other("h3", 1, 3)) + thread, "", "comments"
        )

    def _links(self, min_words: int, max_words: int) -> str:
        if self._chance(0.6):
            return f"<ul>{self._several(lambda: '<li>' + self._other('a', min_words, max_words))}</ul>"
        return f"<div>{self._several(lambda: self._other('a', min_words, max_words) + ' | ')}</div>"

    def _blurb(self) -> str:
        return self._other(self._random.choice(["p", "span"]), 2, 80)

    def _other(self, tag: str, min_words: int, max_words: int) -> str:
        return f"<{tag}>{escape(' '.join(self._take(min_words, max_words)))}</{tag}>"

    def _marked(self, html: str, tags: str, hint: str) -> str:
        """Wrap `html` in one of the semantic `tags`, or in a div whose class name matches `hint` or is neutral."""
        if self._style == "elements" and tags and self._chance(0.9):
            tag = self._random.choice(tags.split())
            return f"<{tag}>{html}</{tag}>"
        # Inside the article, only the class name can distinguish a component from the surrounding text.
        is_neutral = self._style == "unmarked" or (
            not self._in_article and self._chance(0.25)
        )
        class_names = NEUTRAL_NAMES if is_neutral else HINTS[hint].split()
        return f"<div class='{self._random.choice(class_names)}'>{html}</div>"

    def _wrapped(self, html: str) -> str:
        """Wrap `html` in a layout-only container whose tag, id or class may be misleading."""
        wrappers = [
            "div",
            "div",
            "div",
            "main",
            "div id='content'",
            "div class='with-sidebar'",
            "form",
            "td",
        ]
        start_tag = self._random.choice(
            wrappers if self._style != "unmarked" else ["div", "td"]
        )
        return f"<{start_tag}>{html}</{start_tag.split()[0]}>"

    def _take(self, min_words: int, max_words: int) -> list[str]:
        """Return the next words. A sequence number prevents duplicate blocks, whose labels would be ambiguous."""
        self._n_said += 1
        first, *rest = islice(self._words, self._count(min_words, max_words))
        return [f"{first}{self._n_said}", *rest]

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _several(self, builder: Callable[[], str]) -> str:
        return "".join(builder() for _ in range(self._count(2, 6)))

    def _count(self, min_count: int, max_count: int) -> int:
        return int(min_count * ((max_count + 1) / min_count) ** self._random.random())

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
