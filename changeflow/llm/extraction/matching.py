"""Simple tree matching (Yang, 1991) and merging of page trees into a single wrapper tree.

Two nodes match if their labels are equal and their parents match. Matches preserve sibling order.
The maximum matching is found by dynamic programming over the children.
"""

from collections import Counter
from functools import lru_cache

from xxhash import xxh64_intdigest

from changeflow.llm.extraction.dom import Shape

Siblings = tuple[Shape, ...]

UNMATCHED = -1


def count_matched_nodes(a: Shape, b: Shape) -> int:
    """Return the number of node pairs in the maximum matching."""
    return 1 + _match_children(a[1], b[1])[0] if a[0] == b[0] else 0


def merge(wrapper: Shape, page: Shape) -> Shape:
    """Merge the page's unmatched nodes into the wrapper, each before its next matched sibling."""
    wrapper_children = wrapper[1]
    page_children = page[1]
    children, wrapper_pos, page_pos = [], 0, 0
    for i, j in _match_children(wrapper_children, page_children)[1]:
        children += [
            *wrapper_children[wrapper_pos:i],
            *page_children[page_pos:j],
            merge(wrapper_children[i], page_children[j]),
        ]
        wrapper_pos, page_pos = i + 1, j + 1
    return wrapper[0], (
        *children,
        *wrapper_children[wrapper_pos:],
        *page_children[page_pos:],
    )


def align(page: Shape, wrapper: Shape) -> list[int]:
    """Return the matching wrapper node index, or ``UNMATCHED``, for each page node in preorder."""
    slots = [UNMATCHED] * _subtree_size(page)
    stack = [(page, 0, wrapper, 0)]
    while stack:
        (_, page_children), node_idx, (_, wrapper_children), slot = stack.pop()
        slots[node_idx] = slot
        child_indices = _preorder_indices(page_children, node_idx)
        child_slots = _preorder_indices(wrapper_children, slot)
        for i, j in _match_children(page_children, wrapper_children)[1]:
            stack.append(
                (
                    page_children[i],
                    child_indices[i],
                    wrapper_children[j],
                    child_slots[j],
                )
            )
    return slots


def slots_of(page: Shape, wrapper: Shape) -> list[int]:
    """Assign slots as in :func:`align`, but give each unmatched node its own negative slot.

    That slot is a hash of the nearest matched ancestor and the path from it, so it is stable across
    pages. Each path step is a node's signature and its position among unmatched siblings with the
    same signature.
    """
    slots, stack = align(page, wrapper), [(page, 0)]
    while stack:
        (_, children), parent_idx = stack.pop()
        signature_counts = Counter()
        for child, node_idx in zip(children, _preorder_indices(children, parent_idx)):
            if slots[node_idx] == UNMATCHED:
                signature = _node_signature(child)
                signature_counts[signature] += 1
                path_key = ascii(
                    (slots[parent_idx], signature, signature_counts[signature])
                )
                slots[node_idx] = ~(xxh64_intdigest(path_key.encode()) >> 1)
            stack.append((child, node_idx))
    return slots


def _node_signature(shape: Shape) -> tuple[str, ...]:
    """Return the node's label, plus its first child's label if the node has no class or id."""
    label, children = shape
    return (label,) if "." in label or not children else (label, children[0][0])


@lru_cache(maxsize=20_000)
def _match_children(a: Siblings, b: Siblings) -> tuple[int, list[tuple[int, int]]]:
    """Return the size and index pairs of the maximum matching between two sibling sequences."""
    scores = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in reversed(range(len(a))):
        for j in reversed(range(len(b))):
            match_score = count_matched_nodes(a[i], b[j]) + scores[i + 1][j + 1]
            scores[i][j] = max(match_score, scores[i + 1][j], scores[i][j + 1])

    pairs, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        if (match_count := count_matched_nodes(a[i], b[j])) and scores[i][
            j
        ] == match_count + scores[i + 1][j + 1]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif scores[i][j] == scores[i][j + 1]:
            j += 1
        else:
            i += 1
    return scores[0][0], pairs


def _subtree_size(shape: Shape) -> int:
    return 1 + sum(map(_subtree_size, shape[1]))


def _preorder_indices(children: Siblings, parent_idx: int) -> list[int]:
    indices = [parent_idx + 1]
    for child in children:
        indices.append(indices[-1] + _subtree_size(child))
    return indices
