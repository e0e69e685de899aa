"""Parse real-world HTML into an element tree, inferring omitted optional tags."""

from __future__ import annotations

import re
from collections.abc import Container
from html import unescape

# Element categories, based on the parsing and rendering sections of the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
SPACED_BLOCK_TAGS = (
    HEADING_TAGS | LIST_TAGS | frozenset("blockquote dl figure hr p pre table".split())
)
BLOCK_TAGS = SPACED_BLOCK_TAGS | frozenset(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form header hgroup "
    "legend li main nav optgroup option search section summary".split()
)

# Elements nested deeper than this become siblings, as in browsers. This bounds recursion and open-element lookups.
MAX_DEPTH = 128

_TABLE_SCOPE_TAGS = frozenset({"table", "template"})
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
_SCOPE_TAGS = _TABLE_SCOPE_TAGS | CELL_TAGS | {"caption", "object"}

# Maps a start tag to the open tags it implicitly closes and the scope boundary tags that stop the search.
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, _SCOPE_TAGS | {"select"}),
    "optgroup": ({"option", "optgroup"}, _SCOPE_TAGS | {"select"}),
    "tr": (CELL_TAGS | {"caption", "tr"}, _TABLE_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, _TABLE_SCOPE_TAGS)),
    **dict.fromkeys(ROW_GROUP_TAGS, (_TABLE_PART_TAGS, _TABLE_SCOPE_TAGS)),
}

# Matches a tag, comment or declaration without backtracking. Unterminated markup extends to the end of the input.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?"""
    r"|!(?=--).*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_OVERSIZED_ENTITY = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element with its tag, raw attribute markup and children (elements and text nodes)."""

    __slots__ = ("tag", "markup", "children")

    def __init__(self, tag: str, markup: str = ""):
        self.tag, self.markup = tag, markup
        self.children: list[Element | str] = []

    def attribute(self, name: str) -> str | None:
        """Return an attribute's lowercased value, or None if absent. Parsing is lazy because few are ever read."""
        markup = self.markup.lower()
        if name in markup:
            for attr_name, *values in _ATTRIBUTE.findall(markup):
                if attr_name == name:
                    return "".join(values)
        return None


def parse(html: str) -> Element:
    """Parse any string into an element tree, ignoring unmatched end tags and closing elements left open."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(html, position):
        builder.text(html[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups()
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
            if builder.open[-1].tag in RAW_TEXT_TAGS:
                end_match = _RAW_TEXT_END[builder.open[-1].tag].search(html, position)
                builder.text(html[position : end_match.start() if end_match else None])
                builder.open.pop()
                position = end_match.end() if end_match else len(html)
    builder.text(html[position:])
    return builder.open[0]


class _TreeBuilder:
    """Maintains the open-element stack. ``html``, ``head`` and ``body`` don't affect rendering and are not pushed."""

    def __init__(self) -> None:
        self.open = [Element("body")]

    def text(self, text: str) -> None:
        if text:
            self.open[-1].children.append(_decode_entities(text))

    def start(self, tag: str, attributes: str = "") -> None:
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS | {"button", "select"})
        if tag in _IMPLIED_END_TAGS:
            while self._close(*_IMPLIED_END_TAGS[tag]):
                pass
        if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
            self.open.pop()
        if tag in CELL_TAGS and not self._find({"tr"}, _TABLE_SCOPE_TAGS):
            self.start("tr")

        element = Element(tag, attributes)
        if len(self.open) > MAX_DEPTH:
            self.open.pop()
        self.open[-1].children.append(element)
        self_closing = attributes.endswith("/") and (
            tag in ("math", "svg") or self._find(("math", "svg"), ())
        )
        if not (tag in VOID_TAGS or tag in ("html", "head", "body") or self_closing):
            self.open.append(element)

    def end(self, tag: str) -> None:
        if self.open[-1].tag == tag and len(self.open) > 1:
            self.open.pop()
        elif tag == "br":
            self.start(tag)
        elif tag in _TABLE_SCOPE_TAGS or tag in _TABLE_PART_TAGS:
            self._close({tag}, _TABLE_SCOPE_TAGS)
        elif tag in BLOCK_TAGS or tag in ("button", "datalist", "object", "select"):
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else {tag}, _SCOPE_TAGS
                )
                and tag == "p"
            ):
                self.open[-1].children.append(Element("p"))
        elif depth := self._find({tag}, _SCOPE_TAGS):
            # Blocks opened inside a misnested inline element stay open.
            self.open[depth:] = [
                element for element in self.open[depth:] if element.tag in BLOCK_TAGS
            ]

    def _find(self, tags: Container[str], scope_tags: Container[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none is in scope."""
        for depth in range(len(self.open) - 1, 0, -1):
            if (tag := self.open[depth].tag) in tags:
                return depth
            if tag in scope_tags:
                break
        return 0

    def _close(self, tags: Container[str], scope_tags: Container[str]) -> bool:
        if depth := self._find(tags, scope_tags):
            del self.open[depth:]
        return depth > 0


def _decode_entities(text: str) -> str:
    return unescape(_OVERSIZED_ENTITY.sub("\ufffd", text)) if "&" in text else text
