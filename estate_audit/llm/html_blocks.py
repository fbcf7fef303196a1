"""Parse HTML into blocks of visible text, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Matches comments, non-content elements, tags and declarations, any of which may be truncated.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{64,};?")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# HTML tags grouped by their effect on text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_BLOCK_LEVEL_TAGS = _PROSE_TAGS | set(
    "address article aside body br caption center details dialog div fieldset footer form header "
    "hgroup hr html legend main menu nav section summary table tbody td tfoot th thead tr".split()
)
_CONTAINER_TAGS = _BLOCK_LEVEL_TAGS - _PROSE_TAGS
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option td th tr".split())
_LANDMARK_TAGS = ("article", "main")
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg".split()
)
# Any other element without a class, id or role simply inherits its parent's state.
_SEMANTIC_TAGS = _BOILERPLATE_TAGS | {"h1", *_LANDMARK_TAGS}

# Tokens in class names, ids and roles that indicate boilerplate.
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu nav navbar "
    "navigation newsletter notice popup promo related replies share sidebar social sponsor "
    "sponsored subscribe".split()
)
_HIDDEN_MARKER = "(unseen)"


class TextBlock(NamedTuple):
    """A span of text with no line breaks.

    ``container`` is the ID of the nearest enclosing container (a non-prose block-level element).
    ``article`` and ``main`` are the IDs of the enclosing elements with those tags, or 0 if none.
    ``is_furniture`` flags boilerplate markup, and ``is_links`` flags text that is mostly links.
    """

    tag: str
    text: str
    container: int
    article: int
    main: int
    is_furniture: bool
    is_links: bool


@dataclass
class _Element:
    """An open element and the state its text inherits. Inline boilerplate has an empty ``tag``."""

    name: str
    tag: str = "body"
    container: int = 0
    article: int = 0
    main: int = 0
    is_furniture: bool = False
    is_byline: bool = False


def parse_blocks(html: str) -> list[TextBlock]:
    """Return text blocks in document order, with entities decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        start, end = match.span()
        if start > position:
            parser.add_text(html[position:start])
        position = end
        _, is_end_tag, name, attributes = match.groups()
        if name and is_end_tag:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    """Tracks the stack of open elements and accumulates text into blocks."""

    def __init__(self) -> None:
        self.blocks: list[TextBlock] = []
        self._open = [_Element("html")]
        self._open_names: defaultdict[str, int] = defaultdict(int)
        self._elements = 0
        self._parts: list[str] = []
        self._linked = 0

    def add_text(self, text: str) -> None:
        current = self._open[-1]
        if not (current.is_furniture and current.tag == ""):
            self._parts.append(_unescape_text(text))
            self._linked += len(self._parts[-1].strip()) if self._open_names["a"] else 0

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := _normalize_whitespace("".join(self._parts)):
            elem = self._open[-1]
            is_boilerplate = elem.is_furniture or (
                elem.is_byline and elem.tag not in _HEADING_TAGS
            )
            is_link_heavy = 2 * self._linked > len(text)
            self.blocks.append(
                TextBlock(
                    elem.tag,
                    text,
                    elem.container,
                    elem.article,
                    elem.main,
                    is_boilerplate,
                    is_link_heavy,
                )
            )
        self._parts, self._linked = [], 0

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_LEVEL_TAGS:
            self.end_block()
            if name not in _VOID_TAGS and self._open[-1].tag == "p":
                self.close("p")
        if name in _IMPLICITLY_CLOSED_TAGS and name in (
            self._open[-1].tag,
            self._open[-1].name,
        ):
            self.close(name)
        if (
            name not in _VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            self._open.append(self._element(name, attributes))
            self._open_names[name] += 1

    def close(self, name: str) -> None:
        """Close the innermost ``name`` element and its children. Inline tags never end a block."""
        is_block = name in _BLOCK_LEVEL_TAGS
        open_count = self._open_names[name]
        if is_block:
            self.end_block()
        while open_count and self._open_names[name] == open_count:
            if not is_block and self._open[-1].name in _BLOCK_LEVEL_TAGS:
                break
            self._open_names[self._open.pop().name] -= 1

    def _element(self, name: str, attributes: str) -> _Element:
        parent = self._open[-1]
        self._elements += 1
        tag = name if name in _BLOCK_LEVEL_TAGS else parent.tag
        container = self._elements if name in _CONTAINER_TAGS else parent.container
        attr_tokens = _names(attributes) if attributes else set()
        if not attr_tokens and name not in _SEMANTIC_TAGS:
            return _Element(
                name,
                tag,
                container,
                parent.article,
                parent.main,
                parent.is_furniture,
                parent.is_byline,
            )
        if parent.is_furniture and (
            name == "main" or (name == "h1" and parent.article)
        ):
            self._unmark_wrappers()
        is_boilerplate = name in _BOILERPLATE_TAGS or (
            name not in ("html", "body", *_LANDMARK_TAGS)
            and not attr_tokens.isdisjoint(_BOILERPLATE_NAMES)
        )
        is_byline = bool(parent.article or parent.main) and (
            name == "header" or "header" in attr_tokens
        )
        is_boilerplate = (
            is_boilerplate and not is_byline
        ) or _HIDDEN_MARKER in attr_tokens
        is_boilerplate |= name == "article" and (
            parent.article > 0 or "comment" in attr_tokens
        )
        return _Element(
            name,
            tag="" if is_boilerplate and name not in _BLOCK_LEVEL_TAGS else tag,
            container=container,
            article=parent.article or self._elements * (name == "article"),
            main=parent.main or self._elements * (name == "main"),
            is_furniture=parent.is_furniture or is_boilerplate,
            is_byline=parent.is_byline or is_byline,
        )

    def _unmark_wrappers(self) -> None:
        """Clear the boilerplate flag on elements wrapping the article, such as a page-wide form."""
        for element in reversed(self._open):
            if not element.is_furniture:
                break
            element.is_furniture = False


def _unescape_text(text: str) -> str:
    """Strip BOMs and decode entities, replacing numeric references too long for Python to parse."""
    text = text.replace("\ufeff", "")
    return unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)) if "&" in text else text


def _normalize_whitespace(text: str) -> str:
    """Trim and collapse whitespace. The fast path works as no whitespace but space is printable."""
    text = text.strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def _names(attributes: str) -> set[str]:
    """Return the tokens in an element's class, id and role, plus a marker if it is hidden."""
    tokens = set()
    for key, value in _ATTRIBUTE.findall(attributes):
        key = key.lower()
        if key in ("class", "id", "role"):
            tokens.update(part.lower() for part in _NAME_PART.findall(value))
        elif key == "hidden" or (key == "style" and _INVISIBLE.search(value.lower())):
            tokens.add(_HIDDEN_MARKER)
    return tokens
