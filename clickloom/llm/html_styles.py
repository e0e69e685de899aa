"""Resolve the CSS that controls text visibility, from a page's embedded stylesheets and inline styles.

Rules with tag, id and class selectors are applied in cascade order. All other rules depend on DOM context, the
device or user interaction, so they may make text visible but never hide it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from clickloom.llm.html_tree import Element

# CSS properties used by the renderer, and the values that hide text.
PROPERTIES = ("display", "visibility", "white-space", "text-align")
HIDDEN_VALUES = {"display": ("none",), "visibility": ("hidden", "collapse")}

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"(?:[^"\\\n]|\\.)*+"?|'(?:[^'\\\n]|\\.)*+'?""", re.DOTALL
)
_IMPORTANT = re.compile(r"!\s*important")
_PLAIN_SELECTOR = re.compile(r"\*|[.#]?[\w-]++(?:[.#][\w-]++)*+")
_NAME = re.compile(r"[.#]?[\w-]++")
_CONDITION = re.compile(r"\[[^\]]*+\]?|\([^)]*+\)?|(?<!:):(?!before|after)[\w-]++")


class _Declaration(NamedTuple):
    important: bool
    name: str
    value: str

    def reveals(self) -> bool:
        return self.name in HIDDEN_VALUES and self.value not in HIDDEN_VALUES[self.name]


class _Rule(NamedTuple):
    specificity: tuple[int, int, int]
    position: int
    names: frozenset[str]
    declarations: list[_Declaration]


class StyleSheet:
    """The rules from a page's ``style`` elements, each indexed by its most specific id, class or tag."""

    def __init__(self, page: Element):
        self._rules: dict[str, list[_Rule]] = defaultdict(list)
        blocks = (
            block
            for element in _iter_style_elements(page)
            for block in _iter_rule_blocks(element)
        )
        for position, (selectors, body, unconditional) in enumerate(blocks):
            if declarations := _parse_declarations(body):
                for selector in _CONDITION.sub("?", selectors).split(","):
                    # A remaining colon marks a pseudo-element, which styles generated content, not the element's text.
                    if ":" not in selector:
                        self._add(
                            selector.strip(), declarations, position, unconditional
                        )

    def style_of(self, element: Element) -> dict[str, str]:
        """Return the cascaded value of each property set on the element."""
        declarations = []
        if self._rules:
            classes = (element.attribute("class") or "").split()
            names = {
                "*",
                element.tag,
                f"#{element.attribute('id') or ''}",
                *(f".{name}" for name in classes),
            }
            rules = sorted(
                rule
                for name in names
                for rule in self._rules.get(name, ())
                if rule.names <= names
            )
            declarations = [decl for rule in rules for decl in rule.declarations]
        if element.markup and (inline_style := element.attribute("style")):
            declarations += _parse_declarations(inline_style)
        return {
            decl.name: decl.value
            for decl in sorted(declarations, key=lambda decl: decl.important)
        }

    def _add(
        self,
        selector: str,
        declarations: list[_Declaration],
        position: int,
        unconditional: bool,
    ) -> None:
        if not (unconditional and _PLAIN_SELECTOR.fullmatch(selector)):
            declarations = [decl for decl in declarations if decl.reveals()]
        names = _NAME.findall(re.split(r"[\s>+~]", selector)[-1]) or (
            ["*"] if selector == "*" else []
        )
        if names and declarations:
            specificity = (
                selector.count("#"),
                selector.count(".") + selector.count("?"),
                len(_NAME.findall(selector)),
            )
            # min() picks the most specific name: ids sort before classes, and classes before tags.
            self._rules[min(names)].append(
                _Rule(specificity, position, frozenset(names), declarations)
            )


def _iter_style_elements(element: Element) -> Iterator[Element]:
    for child in element.children:
        if isinstance(child, Element) and child.tag != "template":
            yield from [child] if child.tag == "style" else _iter_style_elements(child)


def _iter_rule_blocks(style_element: Element) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(selectors, body, unconditional)`` for each rule that may apply to screen media."""
    media = style_element.attribute("media") or "all"
    preludes = []
    tokens = re.split(
        "([{}])", _COMMENT_OR_STRING.sub("", "".join(style_element.children)).lower()
    )
    for text, brace in zip(tokens[::2], tokens[1::2], strict=False):
        if brace == "{":
            preludes.append(text.rpartition(";")[2].strip())
        elif preludes:
            outermost, selectors = preludes[0], preludes.pop()
            if (
                media != "print"
                and outermost != "@media print"
                and not selectors.startswith("@")
            ):
                yield selectors, text, media in ("all", "screen") and not preludes


def _parse_declarations(body: str) -> list[_Declaration]:
    declarations = []
    for name, _, raw_value in (decl.partition(":") for decl in body.split(";")):
        if name.strip() in PROPERTIES:
            value, num_important = _IMPORTANT.subn("", raw_value)
            declarations.append(
                _Declaration(num_important > 0, name.strip(), value.strip())
            )
    return declarations
