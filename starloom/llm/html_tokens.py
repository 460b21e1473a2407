"""Tokenize an HTML page into tags and text segments.

Drops scripts, styles, HTML comments and elements marked up as boilerplate (menus, ads, reader
comments, etc.). Malformed markup is parsed much as a browser would parse it, in linear time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML elements grouped by their role in a page.
TEXT_BLOCKS = frozenset(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary table tbody td tfoot th thead tr ul".split()
)
LAYOUT_BLOCKS = frozenset(
    "article aside body center details dialog div fieldset footer form head header hgroup html "
    "main menu nav section".split()
)
_BLOCKS = TEXT_BLOCKS | LAYOUT_BLOCKS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg "
    "template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
# Class and id keywords that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs byline "
    "comment comments consent cookie cookies copyright disqus foot footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Classes like "has-sidebar" or "tag-social" describe an element's contents, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Token(NamedTuple):
    """A tag (``name``) or decoded text segment (``text``) at ``offset`` in the source."""

    offset: int
    name: str = ""
    text: str = ""
    in_link: bool = False
    starts_block: bool = False


class Page(NamedTuple):
    """A page's tokens, each with a zone label derived from the markup.

    A token is ``inside`` if it is in any article, or in a main element with more words of its own
    than any article. Other tokens are ``beside`` if there is exactly one such element and no ``h1``
    appears anywhere but in it (it must contain one), and ``unmarked`` otherwise.
    """

    tokens: list[Token]
    zones: list[str]


@dataclass(slots=True)
class _Element:
    name: str
    parent: _Element | None
    start: int
    end: int
    block_depth: int = 0
    is_furniture: bool = False
    in_link: bool = False
    # Nearest enclosing article or main element, possibly this element itself.
    container: _Element | None = None
    words: int = 0


def read_page(html: str) -> Page:
    """Parse HTML into tokens and zones, dropping boilerplate."""
    tree = _Tree(len(html))
    token_elements = list(_tokenize_with_elements(html, tree))
    for element in tree.elements[1:]:
        element.is_furniture |= element.parent.is_furniture

    tokens = []
    token_containers = []
    block_ended = False
    for token, element in token_elements:
        block_ended |= token.name in _BLOCKS
        if not element.is_furniture:
            tokens.append(Token(*token[:3], element.in_link, block_ended))
            is_container_tag = (
                element is element.container and token.name == element.name
            )
            token_containers.append(None if is_container_tag else element.container)
            block_ended = False
            if element.container and not element.in_link:
                element.container.words += len(token.text.split())
    return Page(
        tokens,
        _assign_zones(tokens, token_containers, [e for e in tree.elements if e.words]),
    )


def _assign_zones(
    tokens: list[Token],
    token_containers: list[_Element | None],
    containers: list[_Element],
) -> list[str]:
    largest_container = max(containers, key=lambda e: e.words, default=None)
    content_ids = {
        id(e) for e in containers if e.name == "article" or e is largest_container
    }
    h1_container_ids = {
        id(e)
        for token, e in zip(tokens, token_containers, strict=True)
        if token.name == "h1"
    }
    default_zone = (
        "beside"
        if len(content_ids) == 1 and h1_container_ids == content_ids
        else "unmarked"
    )
    return [
        "inside" if id(container) in content_ids else default_zone
        for container in token_containers
    ]


def _tokenize_with_elements(html: str, tree: _Tree) -> Iterator[tuple[Token, _Element]]:
    offset = 0
    for match in _MARKUP.finditer(html):
        if match.start() > offset:
            yield Token(
                offset, text=_decode_entities(html[offset : match.start()])
            ), tree.open[-1]
        offset = match.end()
        if name := (match["name"] or "").lower():
            if match["end"]:
                yield Token(match.start(), name), tree.leave(name, match.start())
            else:
                yield Token(match.start(), name), tree.enter(
                    name, match["attributes"], offset
                )
    if offset < len(html):
        yield Token(offset, text=_decode_entities(html[offset:])), tree.open[-1]


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))


class _Tree:
    """Tracks the parsed elements (parents before children) and the stack of open elements."""

    def __init__(self, length: int):
        self.elements = [_Element("", None, 0, length)]
        self.open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def enter(self, name: str, attributes: str, offset: int) -> _Element:
        """Handle a start tag that ends at ``offset``, and return its element."""
        if name in _BLOCKS:
            for tag_to_close in (
                "p",
                name if name in _IMPLICITLY_CLOSED_TAGS else None,
            ):
                if self.open[depth := self.open[-1].block_depth].name == tag_to_close:
                    self._close(depth, offset)
        parent = self.open[-1]
        role = _classify_tag(name, attributes)
        depth = len(self.open) if name in _BLOCKS else parent.block_depth
        element = _Element(name, parent, offset, self.elements[0].end, depth)
        element.in_link = name == "a" or (parent.in_link and name != "article")
        element.container = parent.container
        in_article = parent.container is not None and parent.container.name == "article"

        # Inside an article, drop nested articles (reader comments) but keep headers (the title).
        element.is_furniture = role in (
            "furniture",
            "article" if in_article else "header",
        )
        if role in ("article", "main") and not in_article:
            element.container = element
        if role == "main" or (name == "h1" and in_article):
            self._clear_wrappers(element.container)

        self.elements.append(element)
        if (
            name not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._depths[name].append(len(self.open))
            self.open.append(element)
        return element

    def leave(self, name: str, offset: int) -> _Element:
        """Handle an end tag, and return the closed element, or the enclosing one if unmatched."""
        depths = self._depths[name]
        if not depths or (
            name not in _BLOCKS and depths[-1] < self.open[-1].block_depth
        ):
            return self.open[-1]
        element = self.open[depths[-1]]
        self._close(depths[-1], offset)
        return element

    def _close(self, depth: int, offset: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            element.end = offset
            self._depths[element.name].pop()

    def _clear_wrappers(self, container: _Element) -> None:
        """Clear the boilerplate flag on ancestors of the main content, even if misnamed or unclosed."""
        ancestor = container.parent
        for _ in range(64):
            if ancestor is None or ancestor.name == "aside":
                return
            ancestor.is_furniture, ancestor = False, ancestor.parent


@lru_cache(maxsize=4096)
def _classify_tag(name: str, attributes: str) -> str | None:
    """Classify a start tag as ``furniture`` (boilerplate), ``header``, ``article``, ``main`` or None."""
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    if name == "main" or role == "main":
        return "main"
    if name in ("html", "body"):
        return None
    # Ignore heading ids because they are generated from the heading text.
    labels = (
        attrs.get("class", "")
        + " "
        + ("" if name[1:].isdigit() else attrs.get("id", ""))
    )
    words = {
        word.lower() for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", labels))
    }
    boilerplate_signals = (
        words & _BOILERPLATE_NAMES
        | {name} & _BOILERPLATE_TAGS
        | {role} & _BOILERPLATE_ROLES
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in attrs.get("style", "").replace(" ", "").lower()
    )
    if is_hidden or boilerplate_signals:
        return (
            "header"
            if boilerplate_signals == {"header"} and not is_hidden
            else "furniture"
        )
    if attrs.get("itemprop") == "articleBody" and name != "article":
        return "main"
    return "article" if name == "article" else None
