"""Resolve element visibility from tags, attributes and the page's own CSS rules."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Elements whose content is never rendered as text.
UNRENDERED_TAGS = frozenset(
    "script style title template noscript noembed noframes iframe datalist audio video canvas rp desc metadata".split()
)
# The `display` values that are treated as block-level.
BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-row".split()
)
DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|opacity)\s*+:\s*+([\w.-]++)[^;!]*+(!\s*+important)?"
)
COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
SELECTOR_PART = re.compile(r"[.#]?[\w-]++|\[[\w-]++(?:=[^\[\]]*+)?\]|[* >]")
ZERO = re.compile(r"0*+\.?0*+")
DESCENDANT, CHILD = " ", ">"
# Inline styles rank as (1,). Stylesheet rules rank as (0, id count, class count, tag count, source order).
STYLE_ATTRIBUTE_RANK = (1,)


class _Declaration(NamedTuple):
    """A CSS declaration. For a given property, the one that sorts last takes precedence."""

    important: bool
    rank: tuple[int, ...]
    place: int
    name: str
    value: str


class _Selector:
    """A selector trie node: its declarations, and its child nodes in `longer`, keyed by the next selector part."""

    def __init__(self) -> None:
        self.declared: dict[str, _Declaration] = {}
        self.longer: dict[str, _Selector] = defaultdict(_Selector)


class ComputedStyle(NamedTuple):
    """An element's style, and the partial selector matches its `descendants` or direct `children` may complete."""

    display: str
    visible: bool
    descendants: frozenset[_Selector]
    children: tuple[_Selector, ...] = ()


class StyleResolver:
    """Resolves a page's CSS cascade by importance, specificity and source order.

    Selectors may combine the tags, ids, classes and attributes of an element and its ancestors. Those
    with pseudo-classes or sibling combinators are ignored, as are rules inside at-rules like `@media`.
    The `body` is always visible, since pages hide it only until their scripts have run.
    """

    def __init__(self, sheets: Iterable[str]):
        self._root = _Selector()
        for source_order, (selectors, block) in enumerate(
            rule for sheet in sheets for rule in _parse_rules(sheet)
        ):
            if declarations := {
                decl.name: decl for decl in sorted(_parse_declarations(block, ()))
            }:
                for selector in selectors.split(","):
                    self._add(selector, declarations.values(), source_order)
        html_style = self.judge(
            "html", {}, ComputedStyle("block", True, frozenset([self._root]))
        )
        self.body = self.judge("body", {}, html_style)._replace(
            display="block", visible=True
        )

    def judge(
        self, tag: str, attributes: dict[str, str], parent: ComputedStyle
    ) -> ComputedStyle:
        """Compute an element's style. A `display` of "none" excludes it from the layout."""
        hidden_by_default = (
            "hidden" in attributes or tag == "dialog" and "open" not in attributes
        )
        matched = (
            list(self._matches(tag, attributes, parent)) if self._root.longer else []
        )
        if not matched and "style" not in attributes:
            return ComputedStyle(
                "none" if hidden_by_default or tag in UNRENDERED_TAGS else "",
                parent.visible,
                parent.descendants,
            )
        declarations = [
            decl for selector in matched for decl in selector.declared.values()
        ]
        declarations += _parse_declarations(
            attributes.get("style", ""), STYLE_ATTRIBUTE_RANK
        )
        style = {"display": "none" if hidden_by_default else ""} | {
            decl.name: decl.value for decl in sorted(declarations)
        }
        is_unrendered = tag in UNRENDERED_TAGS or ZERO.fullmatch(
            style.get("opacity", "1")
        )
        visible = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), parent.visible
        )
        descendant_selectors, child_selectors = (
            tuple(
                selector.longer[combinator]
                for selector in matched
                if combinator in selector.longer
            )
            for combinator in (DESCENDANT, CHILD)
        )
        descendants = (
            parent.descendants
            if parent.descendants.issuperset(descendant_selectors)
            else parent.descendants.union(descendant_selectors)
        )
        return ComputedStyle(
            "none" if is_unrendered else style["display"],
            visible,
            descendants,
            child_selectors,
        )

    def _add(
        self,
        selector_text: str,
        declarations: Iterable[_Declaration],
        source_order: int,
    ) -> None:
        normalized = CHILD.join(
            " ".join(segment.split())
            for segment in re.sub("[\"']", "", selector_text).split(CHILD)
        )
        parts = SELECTOR_PART.findall(normalized)
        if not parts or "".join(parts) != normalized:
            return
        selector = self._root
        prefixes = [part[0] for part in parts]
        for part in parts:
            selector = selector.longer[part.lower() if part[0].isalpha() else part]
        rank = (
            0,
            prefixes.count("#"),
            prefixes.count(".") + prefixes.count("["),
            sum(map(str.isalpha, prefixes)),
            source_order,
        )
        for decl in declarations:
            ranked = decl._replace(rank=rank)
            selector.declared[decl.name] = max(
                ranked, selector.declared.get(decl.name, ranked)
            )

    @staticmethod
    def _matches(
        tag: str, attributes: dict[str, str], parent: ComputedStyle
    ) -> Iterator[_Selector]:
        parts = {"*", tag, f"#{attributes.get('id', '')}"}
        parts.update(f".{name}" for name in attributes.get("class", "").split())
        parts.update(
            part
            for name, value in attributes.items()
            for part in (f"[{name}]", f"[{name}={value}]")
        )
        stack = [*parent.descendants, *parent.children]
        while stack:
            transitions = stack.pop().longer
            matched = [transitions[part] for part in parts if part in transitions]
            stack += matched
            yield from matched


def _parse_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and declaration block of each top-level rule."""
    open_rules = []
    for content, brace in UP_TO_BRACE.findall(COMMENT.sub("", sheet)):
        if brace == "{":
            open_rules.append(content.rpartition(";")[2])
        elif open_rules:
            selectors = open_rules.pop()
            if not open_rules:
                yield selectors, content


def _parse_declarations(block: str, rank: tuple[int, ...]) -> list[_Declaration]:
    matches = enumerate(DECLARATION.findall(block.lower()))
    return [
        _Declaration(bool(important), rank, position, name, value)
        for position, (name, value, important) in matches
    ]
