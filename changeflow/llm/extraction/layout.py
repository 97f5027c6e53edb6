"""Convert a page to a row holding its *layout* (the shape of its tree) and its text blocks."""

import json
from functools import cache
from itertools import filterfalse
from typing import NamedTuple

from changeflow.llm.extraction.dom import (
    CELL_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Node,
    Shape,
    parse_html,
)

# Elements above this link density are treated as navigation, regardless of their name.
MAX_LINK_DENSITY = 0.6

BLOCKS_TYPE = """array<struct<
    text: string, node: int, node_size: int, first: int, last: int, headed: boolean,
    prose: boolean, title: boolean
>>"""


class Block(NamedTuple):
    """A text block and its position in the tree. Nodes are indexed in preorder.

    Nodes ``first`` to ``last`` span the candidate article that encloses this block. ``headed`` is
    true if an ``article`` element or a main heading also identifies that span as an article.
    """

    text: str
    node: int
    node_size: int
    first: int
    last: int
    headed: bool
    prose: bool
    title: bool


def read_page(html: str) -> tuple[str, list[Block]]:
    """Parse a page into its JSON layout and candidate content blocks."""
    root, text_blocks = parse_html(html)
    node_indices = {node: idx for idx, node in enumerate(root.preorder())}

    @cache
    def get_block_metadata(node: Node) -> tuple:
        article = _find_enclosing_article(node)
        last_node = article
        while last_node.children:
            last_node = last_node.children[-1]
        is_prose = node.tag in PROSE_TAGS or node.parent.tag in CELL_TAGS
        article_fields = (
            node_indices[article],
            node_indices[last_node],
            _has_main_heading(article),
        )
        return (
            node_indices[node],
            node.size,
            *article_fields,
            is_prose,
            node.tag == "h1",
        )

    blocks = [
        Block(text, *get_block_metadata(node))
        for node, text in text_blocks
        if node.tag in HEADING_TAGS or node.linked <= MAX_LINK_DENSITY * node.size
    ]
    return json.dumps(root.shape()), blocks


def shape_from(layout: str) -> Shape:
    """Deserialize a JSON layout into a ``Shape``."""

    def to_shape(label: str, children: list) -> Shape:
        return label, tuple(to_shape(*child) for child in children)

    return to_shape(*json.loads(layout))


def _has_main_heading(container: Node) -> bool:
    """Return whether the container is an ``article`` or has an ``h1`` child or previous sibling."""
    siblings = container.parent.children if container.parent else [container]
    neighbours = [*container.children, *siblings[: siblings.index(container)][-1:]]
    return container.tag == "article" or any(node.tag == "h1" for node in neighbours)


def _find_enclosing_article(node: Node) -> Node:
    """Return the enclosing ``article``, else the nearest non-fragment container, else the root."""
    containers = []
    while node.parent:
        containers += [node] * (node.tag in CONTAINER_TAGS)
        node = node.parent
    articles = [container for container in containers if container.tag == "article"]
    return next(iter(articles or filterfalse(_is_article_fragment, containers)), node)


def _is_article_fragment(container: Node) -> bool:
    """Return whether the container repeats among its siblings or has ``h1`` and ``p`` siblings."""
    siblings = container.parent.children
    if {"h1", "p"} <= {sibling.tag for sibling in siblings}:
        return True
    signature = container.label, container.classes
    matches = [
        sibling for sibling in siblings if (sibling.label, sibling.classes) == signature
    ]
    if container.tag == "section":
        return len(matches) > 1
    if container.classes:
        return (
            sum(
                all(child.tag != "div" for child in sibling.children)
                for sibling in matches
            )
            > 1
        )
    return (
        len(matches) > 2
        and [sibling.shape() for sibling in matches].count(container.shape()) > 2
    )
