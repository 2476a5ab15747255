"""Text-free page outlines with everything needed to induce and apply a wrapper.

A *node* is a position in a page's collapsed shape tree, numbered in document order. Pages with the
same shape have the same nodes, so aligning that shape once gives the slots for all of them.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import xxhash

from shoptrail.llm.html_tree import Block, Element, Page
from shoptrail.llm.wrappers import Layout, Shape, Slot, Template, compute_shapes, spread


@dataclass(eq=False, slots=True)
class _TextPlaceholder:
    """Placeholder for a block's text, holding the block index (`number`) and text length."""

    number: int
    chars: int

    def __len__(self) -> int:
        return self.chars


def build_outline(page: Page) -> dict:
    """Return the page's `shape`, `skeleton` and a summary of content not marked as boilerplate."""

    def assign_node_ids(shape: Shape) -> tuple[int, list]:
        return next(counter), [assign_node_ids(child) for child in shape.children]

    counter, (shapes, positions) = count(), compute_shapes(page)
    shape = shapes[page.elements[0]]
    node_ids = spread(page, positions, assign_node_ids(shape))
    layout = Layout(page, {})
    element_indices = {element: index for index, element in enumerate(page.elements)}
    skeleton = (
        [
            (
                e.tag,
                e.label,
                sorted(e.names),
                element_indices.get(e.parent),
                node_ids[e],
            )
            for e in page.elements
        ],
        [
            (element_indices[element], len(text), link_chars)
            for element, text, link_chars in page.blocks
        ],
    )
    return {
        "shape": json.dumps(shape),
        "skeleton": json.dumps(skeleton, separators=(",", ":")),
        "wording": xxhash.xxh3_128_digest(
            "\n".join(b.text for b in layout.blocks).encode()
        ),
        "size": layout.size(),
        "nodes": [node_ids[element] for element in layout.holders],
        "blocks": [
            (
                node_ids[element],
                node_ids[layout.holders[element]],
                _hash(text),
                len(text),
                link_chars,
            )
            for element, text, link_chars in layout.blocks
        ],
    }


def align_shapes(shapes: Iterable[tuple[int, str]]) -> Iterator[dict]:
    """Align one site's shapes, yielding the `slots` per `shape_id`, then each template `slot`."""

    def iter_slot_ids(slot: Slot, children: list) -> Iterator[int]:
        yield slot_ids.setdefault(slot, len(slot_ids))
        for child in children:
            yield from iter_slot_ids(*child)

    template, slot_ids = Template(), {}
    for shape_id, shape in shapes:
        placement = template.place(_build_shape(*json.loads(shape)))
        yield {"shape_id": shape_id, "slots": list(iter_slot_ids(*placement))}
    for parent, parent_id in slot_ids.items():
        for slot in parent.children:
            yield {"slot": slot_ids[slot], "parent": parent_id, "tag": slot.tag}


def article_blocks(
    skeleton: str, slot_totals: list[dict], constant_indices: list[int]
) -> list[int]:
    """Return the indices of the page blocks that make up the article.

    `slot_totals` holds the totals of each node's slot. `constant_indices` holds the positions of
    constant text in the outline's `blocks`.
    """
    element_records, block_records = json.loads(skeleton)
    page = Page([], [])
    slots_by_node = {}
    slots_by_element = {}
    for tag, label, names, parent_index, node_id in element_records:
        parent = None if parent_index is None else page.elements[parent_index]
        page.elements.append(Element(tag, label, frozenset(names), parent))
        if node_id not in slots_by_node:
            slots_by_node[node_id] = Slot(tag, label, **slot_totals[node_id])
        slots_by_element[page.elements[-1]] = slots_by_node[node_id]
    for block_index, (element_index, chars, link_chars) in enumerate(block_records):
        page.blocks.append(
            Block(
                page.elements[element_index],
                _TextPlaceholder(block_index, chars),
                link_chars,
            )
        )
    layout = Layout(page, slots_by_element)
    article = layout.article(
        {layout.key(layout.blocks[index]) for index in constant_indices}
    )
    return [block.text.number for block in article]


def _build_shape(tag: str, label: str, children: list) -> Shape:
    return Shape(tag, label, tuple(_build_shape(*child) for child in children))


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63
