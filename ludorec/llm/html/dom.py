"""Parse HTML into a tree of block elements whose leaves are blocks of visible text.

The parser tolerates unclosed and unmatched tags, runs in linear time, and does not recurse.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from enum import IntFlag, auto
from functools import lru_cache
from typing import NamedTuple

# Annotated pages set this attribute to 1 on main text, and to 0 on nested elements to exclude.
ANNOTATION_ATTRIBUTE = "data-main-text"


class Role(IntFlag):
    """Semantic role of an element, inferred from its tag or keywords in its attributes."""

    PARAGRAPH = auto()
    TITLE = auto()
    HEADING = auto()
    ITEM = auto()
    ARTICLE = auto()
    CONTENT = auto()
    HEADER = auto()
    FORM = auto()
    CLUTTER = auto()


# The tags for each role, and the keywords that suggest it in a class, id or role attribute.
ROLE_TAGS = {
    Role.PARAGRAPH: "blockquote figcaption p pre",
    Role.TITLE: "h1",
    Role.HEADING: "h2 h3 h4 h5 h6",
    Role.ITEM: "dd dt li td th",
    Role.ARTICLE: "article",
    Role.CONTENT: "main",
    Role.HEADER: "header",
    Role.FORM: "fieldset form",
    Role.CLUTTER: "aside dialog footer menu nav",
}
ROLE_WORDS = {
    Role.ARTICLE: "article entry post story",
    Role.CONTENT: "body content main text",
    Role.HEADER: "head header masthead top",
    Role.FORM: "form login search signup",
    Role.CLUTTER: """
        ad ads adv advert advertisement alert aside banner bottom breadcrumb breadcrumbs comment
        comments complementary consent contentinfo cookie cookies copyright crumbs discussion disqus
        foot footer gdpr legal menu modal nav navbar navigation newsletter notice pager pagination
        popular popup promo rail recommended related replies reply respond share sharing side
        sidebar social sponsor sponsored subscribe tags teaser toolbar topbar trending widget
    """,
}
OTHER_BLOCK_TAGS = """
    address body caption center details div dl figure hgroup hr html legend ol section summary table
    tbody tfoot thead tr ul
"""
BLOCK_TAGS = frozenset(" ".join([*ROLE_TAGS.values(), OTHER_BLOCK_TAGS]).split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# The open elements that each start tag implicitly closes if they are the innermost blocks.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
        | (iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_TAG_ROLES = {
    tag: int(role) for role, tags in ROLE_TAGS.items() for tag in tags.split()
}
_WORD_ROLES = {
    word: int(role) for role, words in ROLE_WORDS.items() for word in words.split()
}


class Node(NamedTuple):
    """A block element or text block. ``linked`` is the fraction of ``text`` inside links."""

    parent: int
    roles: int
    text: str = ""
    linked: float = 0.0
    annotated_main: bool = False


class _OpenElement(NamedTuple):
    """An open element and the state its content inherits. ``block`` is an index into the stack."""

    tag: str
    node: int
    block: int
    in_link: bool
    hidden: bool
    annotated_main: bool
    inline_roles: int


def parse(page: str) -> list[Node]:
    """Parse a page into nodes in document order. The root is at index 0 and is its own parent."""
    parser = _DomParser()
    leading_text, *parts = _MARKUP.split(page.removeprefix("\ufeff"))
    parser.add_text(leading_text)
    for slash, tag, attributes, tail_text in zip(
        *(parts[offset::5] for offset in range(1, 5))
    ):
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if tail_text:
            parser.add_text(tail_text)
    parser.end_block()
    return parser.nodes


@dataclass
class _DomParser:
    nodes: list[Node] = field(default_factory=lambda: [Node(0, 0)])
    stack: list[_OpenElement] = field(
        default_factory=lambda: [_OpenElement("", 0, 0, False, False, False, 0)]
    )
    places: dict[str, list[int]] = field(default_factory=lambda: defaultdict(list))
    runs: list[tuple[str, _OpenElement]] = field(default_factory=list)

    def add_text(self, run: str) -> None:
        if not self.stack[-1].hidden:
            if "&" in run:
                run = html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", run))
            self.runs.append((run, self.stack[-1]))

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            for implied_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self.stack[self.stack[-1].block].tag == implied_tag:
                    self._close_from(self.stack[-1].block)
        elif tag == "a":
            self.end(tag)
        elif tag == "br":
            self.add_text(" ")
        if tag in VOID_TAGS or tag in IGNORED_TAGS and attributes.endswith("/"):
            return
        roles, hidden, is_main = _parse_attributes(attributes)
        _, node, block, in_link, parent_hidden, parent_is_main, inline_roles = (
            self.stack[-1]
        )
        inline_roles |= roles
        if tag in BLOCK_TAGS:
            self.nodes.append(Node(node, roles | _TAG_ROLES.get(tag, 0)))
            node = len(self.nodes) - 1
            block = len(self.stack)
            inline_roles = 0
        in_link = in_link or tag == "a"
        hidden = hidden or parent_hidden or tag in IGNORED_TAGS
        is_main = parent_is_main if is_main is None else is_main
        self.places[tag].append(len(self.stack))
        self.stack.append(
            _OpenElement(tag, node, block, in_link, hidden, is_main, inline_roles)
        )

    def end(self, tag: str) -> None:
        if stack_indices := self.places[tag]:
            if tag in BLOCK_TAGS:
                self.end_block()
            if (
                tag in BLOCK_TAGS
                or stack_indices[-1] > self.stack[-1].block
                or self.stack[stack_indices[-1]].hidden
            ):
                self._close_from(stack_indices[-1])

    def end_block(self) -> None:
        if not self.runs:
            return
        raw_text = "".join(run for run, _ in self.runs)
        if text := " ".join(raw_text.split()):
            n_link_chars = sum(
                len(run.strip()) for run, element in self.runs if element.in_link
            )
            link_density = min(n_link_chars / len(text), 1)
            _, dominant_element = max(self.runs, key=lambda pair: len(pair[0].strip()))
            self.nodes.append(
                Node(
                    dominant_element.node,
                    dominant_element.inline_roles,
                    text,
                    link_density,
                    dominant_element.annotated_main,
                )
            )
        self.runs.clear()

    def _close_from(self, stack_index: int) -> None:
        while len(self.stack) > stack_index:
            self.places[self.stack.pop().tag].pop()


@lru_cache(maxsize=256)
def _parse_attributes(attributes: str) -> tuple[int, bool, bool | None]:
    """Return an element's inferred roles, whether it is hidden, and its annotation, if any."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    role_hints = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    roles = sum(
        {_WORD_ROLES.get(word.lower(), 0) for word in _WORD.findall(role_hints)}
    )
    hidden = "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    return (
        roles,
        hidden,
        values[ANNOTATION_ATTRIBUTE] != "0" if ANNOTATION_ATTRIBUTE in values else None,
    )
