"""Parse HTML into a tree of visible content, inferring omitted optional tags."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

from rackrank.llm.html.visibility import BLOCK_DISPLAYS, ComputedStyle, StyleResolver

# The element categories of the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = (
    "script style title textarea xmp iframe noembed noframes noscript".split()
)
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
LIST_TAGS = ("ul", "ol", "menu", "dir")
CELL_TAGS = ("td", "th")
ROW_GROUP_TAGS = ("thead", "tbody", "tfoot")
TABLE_PART_TAGS = frozenset(("caption", "colgroup", "tr", *CELL_TAGS, *ROW_GROUP_TAGS))
BLOCK_TAGS = frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main nav p pre search section summary table xmp".split()
).union(HEADING_TAGS, LIST_TAGS)
SCOPE_TAGS = ("table", "template", "button", "object")
FOREIGN_TAGS = ("svg", "math")
DOCUMENT_TAGS = ("html", "head", "body")

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
IMPLIED_END_TAGS = {
    "li": (("li",), LIST_TAGS + SCOPE_TAGS),
    "a": (("a",), tuple(BLOCK_TAGS)),
    "option": (("option",), ("select",)),
    "optgroup": (("option", "optgroup"), ("select",)),
    "tr": (("caption", "colgroup", "tr"), ("table", "template")),
    **dict.fromkeys(("rt", "rp"), (("rt", "rp"), ("ruby",))),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl", *SCOPE_TAGS))),
    **dict.fromkeys(
        CELL_TAGS, (("caption", "colgroup", *CELL_TAGS), ("table", "template"))
    ),
    **dict.fromkeys(
        ROW_GROUP_TAGS,
        (("caption", "colgroup", *ROW_GROUP_TAGS), ("table", "template")),
    ),
}
# Maps a start tag to its allowed parents. If none is open, the first is opened implicitly.
IMPLIED_PARENTS = {"tr": ("tbody", "thead", "tfoot"), "td": ("tr",), "th": ("tr",)}

MARKUP = re.compile(
    r"""<(?: (?P<slash>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<rest>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
LONG_NUMERIC_CHARREF = re.compile(r"&#0*([0-9]{8})[0-9]*")
MAX_DEPTH = 200


class Element(NamedTuple):
    """An element that participates in layout, with its visible text nodes and child elements in document order."""

    tag: str
    attributes: dict[str, str]
    children: list[Element | str]
    styled_as_block: bool = False


class Page(NamedTuple):
    """A parsed page."""

    title: str | None
    body: Element


class _OpenElement(NamedTuple):
    """An element that is not yet closed. `block` is the depth of the innermost block, which may be this element."""

    tag: str
    content: list[Element | str]
    look: ComputedStyle
    folded: bool
    block: int


def parse(source: str) -> Page:
    """Parse any text as HTML, in one pass over its tags."""
    tokens = list(
        _tokenize(
            source.replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
            .lstrip("\ufeff")
        )
    )
    builder = _TreeBuilder(
        StyleResolver(
            text for slash, tag, _, text in tokens if tag == "style" and not slash
        )
    )
    title = None
    for slash, tag, raw_attrs, text in tokens:
        if (
            tag == "title"
            and not slash
            and title is None
            and not builder.innermost(FOREIGN_TAGS)
        ):
            title = " ".join(text.split())
        if slash:
            builder.end(tag)
        elif tag:
            builder.start(tag, raw_attrs)
        if text:
            builder.add_text(text)
    return Page(title, builder.body)


def _tokenize(source: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield (slash, tag name, raw attributes, following text) for each tag. Comments have an empty name."""
    slash, tag, raw_attrs, position = "", "", "", 0
    while True:
        is_raw_text = not slash and tag in RAW_TEXT_END and not raw_attrs.endswith("/")
        markup = MARKUP.search(
            source,
            (
                RAW_TEXT_END[tag].search(source, position).start()
                if is_raw_text
                else position
            ),
        )
        text = source[position : markup.start() if markup else None]
        if "&" in text and not (is_raw_text and tag not in ("title", "textarea")):
            text = unescape(LONG_NUMERIC_CHARREF.sub(r"&#\1", text))
        yield slash, tag, raw_attrs, text
        if not markup:
            return
        slash, tag, raw_attrs = markup.groups("")
        tag, position = tag.lower(), markup.end()


class _TreeBuilder:
    """Builds the tree using a stack of open elements.

    Content nested beyond `MAX_DEPTH` is flattened to that depth in document order and takes on the ancestors there.
    """

    def __init__(self, styles: StyleResolver):
        self.body = Element("body", {}, [])
        self._styles = styles
        self._stack = [_OpenElement("body", self.body.children, styles.body, False, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching one of `tags`, or 0 if there is none."""
        return max(
            [depths[-1] for depths in map(self._depths.get, tags) if depths], default=0
        )

    def add_text(self, text: str) -> None:
        parent = self._stack[-1]
        if parent.look.visible and not parent.folded:
            parent.content.append(text)

    def start(self, tag: str, raw_attrs: str = "") -> None:
        if tag in DOCUMENT_TAGS or tag in TABLE_PART_TAGS and not self._depths["table"]:
            return
        self._imply_tags(tag)
        parent, depth = self._stack[-1], len(self._stack)
        attributes = {
            name.lower(): "".join(values)
            for name, *values in reversed(ATTRIBUTE.findall(raw_attrs))
        }
        style = self._styles.judge(tag, attributes, parent.look)
        element = Element(tag, attributes, [], style.display in BLOCK_DISPLAYS)
        in_layout = style.display != "none" and (not parent.folded or tag == "summary")
        if in_layout:
            parent.content.append(element)
        if (
            tag in VOID_TAGS
            or raw_attrs.endswith("/")
            and (
                tag in FOREIGN_TAGS
                or tag in RAW_TEXT_END
                or self.innermost(FOREIGN_TAGS)
            )
        ):
            return
        content = (
            parent.content if in_layout and depth > MAX_DEPTH else element.children
        )
        is_collapsed = tag == "details" and "open" not in attributes
        if depth > MAX_DEPTH:
            style = style._replace(descendants=parent.look.descendants)
        self._stack.append(
            _OpenElement(
                tag,
                content,
                style,
                is_collapsed,
                depth if tag in BLOCK_TAGS else parent.block,
            )
        )
        self._depths[tag].append(depth)

    def end(self, tag: str) -> None:
        if tag == "br" or tag == "p" and not self._depths["p"]:
            self.start(tag)
        if tag in HEADING_TAGS:
            self._close(self._stack[self.innermost(HEADING_TAGS)].tag, SCOPE_TAGS)
        elif tag in TABLE_PART_TAGS:
            self._close(tag, ("table", "template"))
        elif tag in BLOCK_TAGS or tag in SCOPE_TAGS:
            self._close(tag, () if tag in ("table", "template") else SCOPE_TAGS)
        elif (depth := self.innermost((tag,))) > self._stack[-1].block:
            self._close_from(depth)

    def _imply_tags(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._close("p", SCOPE_TAGS)
        if tag in HEADING_TAGS and self._stack[-1].tag in HEADING_TAGS:
            self._close_from(len(self._stack) - 1)
        end_tags, scope_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
        for end_tag in end_tags:
            self._close(end_tag, scope_tags)
        if (
            tag in IMPLIED_PARENTS
            and self.innermost(IMPLIED_PARENTS[tag]) < self._depths["table"][-1]
        ):
            self.start(IMPLIED_PARENTS[tag][0])

    def _close(self, tag: str, scope_tags: Iterable[str]) -> None:
        """Close the innermost open `tag` element, unless one of `scope_tags` is open inside it."""
        if (depths := self._depths.get(tag)) and depths[-1] >= self.innermost(
            scope_tags
        ):
            self._close_from(depths[-1])

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()
