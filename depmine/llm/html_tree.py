"""Parse HTML into a tree of block elements and text blocks, and extract features for classifying its nodes."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from depmine.llm.arrays import segment_bounds, segment_ids
from depmine.llm.crf import Forest

# HTML block elements grouped by role. All other elements are treated as inline.
ROLES = {
    "page": "",
    "text": "",
    "article": "article",
    "main": "main",
    "section": "body center details div hgroup hr section summary",
    "paragraph": "blockquote p pre",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "dd dl dt li ol ul",
    "table": "caption table tbody td tfoot th thead tr",
    "figure": "figcaption figure",
    "header": "header",
    "form": "fieldset form legend",
    "margin": "address aside dialog footer menu nav",
}

# Keywords in a class, id or ARIA role that hint at an element's purpose.
HINTS = {
    "content": "article blog body content entry main post prose story text",
    "header": "banner brand head header logo masthead top topbar",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond responses",
    "margin": (
        "ad ads adsbygoogle advert advertisement advertising adverts alert bottom breadcrumb breadcrumbs colophon "
        "consent contentinfo cookie cookies copyright crumbs dialog disclaimer foot footer gdpr legal login menu modal "
        "nav navbar navigation newsletter notice overlay pager pagination popular popup promo promoted recommended "
        "related search share sharing signup skip social sponsor sponsored subscribe tags teaser toolbar trending"
    ),
}

# Void elements, elements without readable text, and elements implicitly closed by another start tag.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

TAG_TO_ROLE = {
    tag: index for index, tags in enumerate(ROLES.values()) for tag in tags.split()
}
WORD_TO_HINT = {
    word: 1 << index
    for index, words in enumerate(HINTS.values())
    for word in words.split()
}
PAGE, TEXT = 0, 1
MARKERS = [*ROLES, *[f"{name} hint" for name in HINTS]]
CONTENT_MARKERS = [MARKERS.index(name) for name in ("article", "main", "content hint")]
BOILERPLATE_MARKERS = [
    MARKERS.index(name)
    for name in ("header", "form", "margin", *MARKERS[len(ROLES) + 1 :])
]
ASIDE_MARKERS = [
    MARKERS.index(name) for name in ("margin", "margin hint", "comments hint")
]
TITLE_MARKER = MARKERS.index("title")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node(NamedTuple):
    """A block element, or a text block with its total and link-text character counts."""

    parent: int
    depth: int
    role: int
    hints: int
    n_chars: int = 0
    n_linked: int = 0


class Page(NamedTuple):
    """A parsed page: its nodes in document order, and the text of each TEXT node."""

    nodes: list[Node]
    texts: list[str]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, closing unclosed elements as a browser would and ignoring unmatched end tags."""
    builder = _TreeBuilder()
    # Browsers treat a marked section such as <![if IE]> as a comment, but HTMLParser can raise an error on it.
    builder.feed(html.removeprefix("\ufeff").replace("<![", "<!_["))
    builder.close()
    builder.end_block()
    return builder.page


def extract_page_features(pages: Sequence[Page]) -> tuple[Forest, np.ndarray]:
    """Return a forest of all pages' nodes with their features, and the node indices of the text blocks."""
    node_table = np.array(
        [node for page in pages for node in page.nodes], np.int64
    ).reshape(-1, len(Node._fields))
    parents, depths, roles, hints, n_chars, n_linked = node_table.T
    n_nodes = np.array([len(page.nodes) for page in pages], np.int64)
    roots = segment_bounds(n_nodes)[segment_ids(n_nodes)]
    parents = parents + roots
    levels = Forest(node_table, parents, depths).levels()[1:]

    markers = np.hstack(
        [
            np.eye(len(ROLES), dtype=bool)[roles],
            hints[:, None] >> np.arange(len(HINTS)) & 1 > 0,
        ]
    )
    # 1 if the nearest informative marker on the node or its ancestors indicates content, -1 if boilerplate.
    polarity = np.where(
        markers[:, BOILERPLATE_MARKERS].any(axis=1),
        -1,
        markers[:, CONTENT_MARKERS].any(axis=1),
    )
    inherited = markers.copy()
    for nodes in levels:
        inherited[nodes] |= inherited[parents[nodes]]
        polarity[nodes] = np.where(
            polarity[nodes], polarity[nodes], polarity[parents[nodes]]
        )

    # Landmarks are candidate article containers: elements marked as content, and parents of titles.
    has_title = (
        np.bincount(
            parents[markers[:, TITLE_MARKER] & (polarity >= 0)], minlength=len(parents)
        )
        > 0
    )
    landmarks = (
        np.column_stack([markers[:, CONTENT_MARKERS], has_title])
        & ~inherited[:, ASIDE_MARKERS].any(axis=1)[:, None]
    )
    subtree_totals = np.column_stack([n_chars, n_linked, roles == TEXT, landmarks])
    for top_down_nodes, bottom_up_nodes in zip(levels, reversed(levels)):
        landmarks[top_down_nodes] |= landmarks[parents[top_down_nodes]]
        np.add.at(
            subtree_totals, parents[bottom_up_nodes], subtree_totals[bottom_up_nodes]
        )
    (total_chars, link_chars, n_blocks), contains_landmark = (
        subtree_totals.T[:3],
        subtree_totals[:, 3:] > 0,
    )
    cumulative_titles = np.cumsum(markers[:, TITLE_MARKER])

    subtree_features = [
        np.log1p(total_chars / np.maximum(n_blocks, 1)).clip(0, 6) / 3,
        np.log1p(n_blocks).clip(0, 3) / 2,
        link_chars / np.maximum(total_chars, 1),
        (total_chars - link_chars) / np.maximum((total_chars - link_chars)[roots], 1),
        contains_landmark,
    ]
    context_features = [
        inherited[:, BOILERPLATE_MARKERS],
        polarity > 0,
        polarity < 0,
        landmarks,
        contains_landmark[roots] & ~contains_landmark & ~landmarks,
        cumulative_titles > cumulative_titles[roots],
        n_blocks == 0,
    ]
    features = np.column_stack(
        [
            markers,
            *subtree_features,
            *[column[parents] for column in subtree_features],
            *context_features,
        ]
    )
    return Forest(features, parents, depths), np.flatnonzero(roles == TEXT)


class _OpenElement(NamedTuple):
    """An open element on the parser stack, with the state that its text inherits.

    `node` and `block` are the node index and stack position of the nearest block element, which may be this one.
    """

    tag: str
    node: int
    block: int
    hints: int = 0
    linked: bool = False
    unseen: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page([Node(0, 0, PAGE, 0)], [])
        self._stack = [_OpenElement("", 0, 0)]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._n_linked, self._hints = 0, -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in TAG_TO_ROLE and self._stack[self._stack[-1].block].tag in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close_from(self._stack[-1].block)
        parent, (hints, hidden) = self._stack[-1], _parse_attributes(attrs)
        in_link = parent.linked or tag == "a"
        invisible = parent.unseen or hidden or tag in INVISIBLE_TAGS
        if tag in TAG_TO_ROLE and not invisible:
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return

        if tag in TAG_TO_ROLE:
            self._stack.append(
                _OpenElement(
                    tag, len(self.page.nodes), len(self._stack), 0, in_link, invisible
                )
            )
            self._add_node(parent.node, TAG_TO_ROLE[tag], 0 if tag == "body" else hints)
        else:
            self._stack.append(
                _OpenElement(
                    tag,
                    parent.node,
                    parent.block,
                    parent.hints | hints,
                    in_link,
                    invisible,
                )
            )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        position = len(self._stack) - 1
        while self._stack[position].tag != tag:
            position -= 1
        self._close_from(position)

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not current.unseen:
            self._pieces.append(data)
            if not data.isspace():
                self._n_linked += len(data) * current.linked
                self._hints &= current.hints

    def end_block(self) -> None:
        """Flush any text buffered since the last block boundary into a new TEXT node."""
        if text := " ".join("".join(self._pieces).split()):
            self._add_node(
                self._stack[-1].node,
                TEXT,
                self._hints,
                len(text),
                min(self._n_linked, len(text)),
            )
            self.page.texts.append(text)
        self._pieces, self._n_linked, self._hints = [], 0, -1

    def _add_node(self, parent: int, *fields: int) -> None:
        self.page.nodes.append(Node(parent, self.page.nodes[parent].depth + 1, *fields))

    def _close_from(self, position: int) -> None:
        if position <= self._stack[-1].block and not self._stack[position].unseen:
            self.end_block()
        while len(self._stack) > position:
            self._n_open[self._stack.pop().tag] -= 1


def _parse_attributes(attributes: Sequence[tuple[str, str | None]]) -> tuple[int, bool]:
    """Return an element's hint bitmask and whether it is hidden."""
    hints, hidden = 0, False
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop"):
            for word in NAME_WORD_PATTERN.findall(value or ""):
                hints |= WORD_TO_HINT.get(word.lower(), 0)
        hidden |= name == "hidden" or (
            name == "style" and bool(HIDDEN_STYLE_PATTERN.search(value or ""))
        )
    return hints, hidden
