"""Parse HTML into a tree of block elements and a list of text blocks.

Inline markup is flattened. Sibling prose elements with the same label are merged into one node, so
pages that differ only in paragraph count have the same tree. Elements that the markup identifies as
boilerplate stay in the tree to help alignment, but their text is dropped.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption".split()
)
CELL_TAGS = frozenset("td th".split())
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog address".split())
LAYOUT_TAGS = frozenset(
    "div main article section table tr center details summary".split()
)
CONTAINER_TAGS = LAYOUT_TAGS | CELL_TAGS | BOILERPLATE_TAGS
NON_CONTENT_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas audio video "
    "button select textarea label".split()
)
BREAK_TAGS = frozenset("br hr".split())
VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
IGNORED_TAGS = VOID_TAGS | {"html", "head", "body"}

# Words in a class, id or role that indicate boilerplate, unless they follow a prefix like "has-".
BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:"
    r"nav|navbar|navigation|menu|breadcrumb|pagination|pager|toolbar|"
    r"footer|contentinfo|copyright|"
    r"sidebar|aside|complementary|widget|related|recommended|share|sharing|social|"
    r"cookie|consent|gdpr|notice|alert|popup|modal|dialog|newsletter|subscribe|signup|"
    r"ad|advert|advertisement|advertising|sponsor|sponsored|promo|"
    r"comment|reply|replies|response|discussion"
    r")s?(?![a-z])"
)
# Names that identify the site header, whose heading is not an article title.
MASTHEAD_NAME_PATTERN = re.compile(r"masthead|banner|logo|site-(?:header|title|name)")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# As in browsers, elements nested deeper than this are attached to an ancestor. No text is lost.
MAX_DEPTH = 100
# Once a parent has this many children, containers with the same label are also merged.
MAX_DISTINCT_SIBLINGS = 32

TEXT = "#text"
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{20,};?")

Shape = tuple[str, tuple["Shape", ...]]


@dataclass(slots=True, eq=False)
class Node:
    """An element or text node.

    ``size`` and ``linked`` count its total and link-text characters, excluding descendants.
    """

    tag: str
    label: str
    parent: "Node | None" = None
    depth: int = 0
    classes: str = ""
    children: list["Node"] = field(default_factory=list)
    latest: dict[str, "Node"] = field(default_factory=dict)
    size: int = 0
    linked: int = 0

    def child(self, tag: str, label: str, classes: str = "") -> "Node":
        """Get or create the node for the next child element."""
        if self.depth >= MAX_DEPTH:
            return self
        is_distinct = (
            tag in CONTAINER_TAGS and len(self.children) < MAX_DISTINCT_SIBLINGS
        )
        if is_distinct or label not in self.latest:
            self.latest[label] = Node(tag, label, self, self.depth + 1, classes)
            self.children.append(self.latest[label])
        return self.latest[label]

    def preorder(self) -> Iterator["Node"]:
        """Yield this node and its descendants in preorder."""
        yield self
        for child in self.children:
            yield from child.preorder()

    def shape(self) -> Shape:
        """Return the subtree as nested ``(label, children)`` tuples."""
        return self.label, tuple(child.shape() for child in self.children)


def parse_html(html: str) -> tuple[Node, list[tuple[Node, str]]]:
    """Parse possibly malformed HTML into a root node and text blocks in document order."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("�", html))
    builder.close()
    builder.end_block()
    return builder.open[0].node, builder.blocks


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    muted: bool = False
    named_furniture: bool = False
    in_link: bool = False
    in_article: bool = False
    headings_only: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [_OpenElement("", Node("", ""))]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.blocks: list[tuple[Node, str]] = []
        self.linked = 0

    def handle_starttag(self, tag, attrs):
        if tag in BREAK_TAGS:
            self.end_block()
        if tag in BREAK_TAGS or tag in IGNORED_TAGS:
            return
        is_block = tag in PROSE_TAGS or tag in CONTAINER_TAGS
        if is_block:
            self.end_block()
            self._close_implied_by(tag)
        if tag == "h1" and self.open[-1].named_furniture:
            # A name like "sidebar-layout" describes the surrounding layout, not the element itself.
            self.open = [
                element._replace(named_furniture=False) for element in self.open
            ]
        parent = self.open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_article_header = tag == "header" and parent.in_article
        names = _normalize_element_names(tag, attributes)
        suppress_text = (
            tag in NON_CONTENT_TAGS
            or (tag in BOILERPLATE_TAGS and not is_article_header)
            or (tag == "article" and parent.in_article)
            or bool(
                attributes
                and (_is_hidden(attributes) or MASTHEAD_NAME_PATTERN.search(names))
            )
        )
        has_boilerplate_name = parent.named_furniture or bool(
            names and BOILERPLATE_NAME_PATTERN.search(names)
        )
        node = parent.node
        if is_block:
            node = node.child(
                tag, _build_node_label(tag, attributes), attributes.get("class", "")
            )
        self.open_tags[tag] += 1
        self.open.append(
            _OpenElement(
                tag,
                node,
                suppress_text or (parent.muted and tag != "main"),
                has_boilerplate_name and tag != "main",
                parent.in_link or (tag == "a" and "href" in attributes),
                parent.in_article or tag == "article",
                parent.headings_only or is_article_header,
            )
        )

    def handle_endtag(self, tag):
        if tag in PROSE_TAGS or tag in CONTAINER_TAGS:
            self.end_block()
        elif tag not in NON_CONTENT_TAGS and not self._is_open_in_block(tag):
            return
        self._close(tag)

    def handle_data(self, data):
        element = self.open[-1]
        suppress_text = element.muted or element.named_furniture
        if not suppress_text and (
            not element.headings_only or element.node.tag in HEADING_TAGS
        ):
            self.pieces.append(data)
            self.linked += len(data.strip()) * element.in_link

    def parse_marked_section(self, i, report=1):
        # The base class raises on unknown marked sections. Skip them, as browsers do.
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            node = self.open[-1].node
            node = node if node.tag in PROSE_TAGS else node.child(TEXT, TEXT)
            node.size += len(text)
            node.linked += self.linked
            self.blocks.append((node, text))
        self.pieces, self.linked = [], 0

    def _is_open_in_block(self, tag: str) -> bool:
        if self.open_tags[tag]:
            for element in reversed(self.open):
                if element.tag in (tag, element.node.tag):
                    return element.tag == tag
        return False

    def _close_implied_by(self, tag: str) -> None:
        """Close open elements whose end tag may be omitted before ``tag``."""
        if (current := self.open[-1].node.tag) == "p" or (
            current in HEADING_TAGS and tag in PROSE_TAGS
        ):
            self._close(current)
        for closable_tags, trigger_tags in (
            (CELL_TAGS, CELL_TAGS),
            (CELL_TAGS, ["tr"]),
            (["dt", "dd"], ["dt", "dd"]),
        ):
            if (
                current := self.open[-1].node.tag
            ) in closable_tags and tag in trigger_tags:
                self._close(current)
        if tag in ("li", "tr") and self.open[-1].node.tag == tag:
            self._close(tag)

    def _close(self, tag: str) -> None:
        remaining = self.open_tags[tag] - 1
        while self.open_tags[tag] > max(remaining, 0):
            self.open_tags[self.open.pop().tag] -= 1


def _build_node_label(tag: str, attributes: dict[str, str]) -> str:
    """Join the tag with its first class or id, stripped of digits, which often vary by page."""
    names = (attributes.get("class") or attributes.get("id", "")).split()
    return f"{tag}.{re.sub(r'\d+', '', names[0])}" if names else tag


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _normalize_element_names(tag: str, attributes: dict[str, str]) -> str:
    """Return the element's classes, id and role in lowercase, with camelCase hyphenated."""
    names = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    if tag in ("article", "main"):
        # Keep only the first name, since these elements often list topics as extra classes.
        names = names.partition(" ")[0]
    return names and re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower()
