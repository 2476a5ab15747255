"""Wrapper induction: infer a site's template from the structure its pages share.

Each page's tree is aligned with a growing template tree by simple tree matching (Yang, 1991), and
unmatched nodes are inserted, as in partial tree alignment (Zhai and Liu, 2005). A template node,
or *slot*, is constant if its text recurs across pages. The variable slot with the most prose per
occurrence contains the article. Markup that identifies menus, ads or comments is also used, since
such boilerplate often varies like content.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from statistics import median

import numpy as np
from typing import NamedTuple

from shoptrail.llm.html_tree import (
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    Block,
    Element,
    Page,
)

# Siblings with the same shape are collapsed, but up to this many unlabeled ones stay distinct.
DISTINCT_NAMELESS = 4
# Longer sibling lists use the vectorized matcher, which is faster and gives the same result.
FEW_SIBLINGS = 32
# Text is recurring if it appears in the same slot on half of the pages, or on this many pages.
RECURRING_PAGES = 5
# A slot is constant if this fraction of its blocks recur, as is text on this fraction of pages.
CONSTANT_SHARE = 0.9
# If more than this fraction of the article text recurs, the pages are versions of one article.
VERSIONS_SHARE = 2 / 3
# A slot is a menu if its link density exceeds this threshold.
MENU_LINK_SHARE = 0.7
# A repeated container is a record, such as a comment, if it has a field shorter than this.
SHORT_FIELD_CHARS = 40
FIELD_TAGS = ("div", "p")
# Content score multipliers for recurring text, text in a container directly below a headline,
# and text inside <article> or <main>.
RECURRING_WEIGHT = 0.1
HEADLINE_WEIGHT = 3
DECLARED_WEIGHT = 4
# Pages above this multiple of the site's median text length are down-weighted proportionally so
# they cannot dominate. Weights are integers, which keeps their sums independent of order.
OUTSIZED_FROM, FULL_WEIGHT = 2, 1 << 20


class Shape(NamedTuple):
    """An element's structure, with text removed and repeated children collapsed."""

    tag: str
    label: str
    children: tuple["Shape", ...]


@dataclass(eq=False)
class Slot:
    """A template node with aggregate statistics for the elements aligned to it."""

    tag: str
    label: str
    children: list["Slot"] = field(default_factory=list)
    occurrences: int = 0
    held_prose: float = 0
    chars: int = 0
    link_chars: int = 0
    recurring_chars: int = 0
    blocks: int = 0
    recurring_blocks: int = 0
    has_fields: bool = False

    def is_record_in(self, parent: "Slot") -> bool:
        """Return whether this slot repeats and has a short non-heading field, such as a date."""
        return (
            self.tag in ("div", "li", "article")
            and self.occurrences > parent.occurrences
            and self.has_fields
        )

    def find_fields(self) -> None:
        """Recursively flag slots that have multiple children, including a short field."""
        self.has_fields = len(self.children) > 1 and any(
            child.tag in FIELD_TAGS and child.chars < SHORT_FIELD_CHARS * child.blocks
            for child in self.children
        )
        for child in self.children:
            child.find_fields()


def extract_articles(pages: list[Page]) -> list[str]:
    """Induce a wrapper from one site's pages and return each page's article text."""
    template = Template()
    layouts = [Layout(page, template.align(page)) for page in pages]
    unique_layouts = {
        tuple(block.text for block in layout.blocks): layout for layout in layouts
    }
    page_counts = Counter(
        key
        for layout in unique_layouts.values()
        for key in set(map(layout.key, layout.blocks))
    )
    min_recurring_pages = min(
        RECURRING_PAGES, max(2, math.ceil(len(unique_layouts) / 2))
    )
    recurring = {
        key for key, count in page_counts.items() if count >= min_recurring_pages
    }
    median_size = median(
        [layout.size() for layout in unique_layouts.values() if layout.blocks] or [1]
    )
    for layout in unique_layouts.values():
        scale = min(1, OUTSIZED_FROM * median_size / max(layout.size(), 1))
        layout.add_to_slots(recurring, math.ceil(FULL_WEIGHT * scale))
    template.root.find_fields()

    min_constant_pages = max(RECURRING_PAGES, CONSTANT_SHARE * len(unique_layouts))
    constant = {
        (slot, text)
        for slot, text in recurring
        if slot.recurring_blocks >= CONSTANT_SHARE * slot.blocks
        or page_counts[slot, text] >= min_constant_pages
    }
    return [
        "\n".join(block.text for block in layout.article(constant))
        for layout in layouts
    ]


def match_trees(slot: Slot, shape: Shape) -> tuple[int, dict[int, int]]:
    """Return the best ordered top-down matching's score and its shape-to-slot child index map.

    Nodes match by tag. Equal labels earn a bonus, which breaks ties between similar siblings.
    """
    if slot.tag != shape.tag:
        return 0, {}
    child_score, pairs = 0, {}
    if min_children := min(len(slot.children), len(shape.children)):
        matcher = (
            _match_siblings if min_children <= FEW_SIBLINGS else _match_many_siblings
        )
        child_score, pairs = matcher(slot.children, shape.children)
    return 1 + 2 * (slot.label == shape.label) + child_score, pairs


def _match_siblings(
    slots: Sequence[Slot], shapes: Sequence[Shape]
) -> tuple[int, dict[int, int]]:
    dp = [[0] * (len(shapes) + 1)]
    for slot in slots:
        row = [0]
        for column, shape in enumerate(shapes):
            match_score = dp[-1][column] + match_trees(slot, shape)[0]
            row.append(max(match_score, row[-1], dp[-1][column + 1]))
        dp.append(row)

    pairs, row, column = {}, len(slots), len(shapes)
    while row and column:
        if dp[row][column] == dp[row - 1][column]:
            row -= 1
        elif dp[row][column] == dp[row][column - 1]:
            column -= 1
        else:
            row, column = row - 1, column - 1
            pairs[column] = row
    return dp[-1][-1], pairs


def _match_many_siblings(
    slots: Sequence[Slot], shapes: Sequence[Shape]
) -> tuple[int, dict[int, int]]:
    """Vectorized `_match_siblings` that checkpoints rows and recomputes the rest on traceback."""

    def compute_rows(start: int, first_row: np.ndarray) -> list[np.ndarray]:
        dp = [first_row]
        for row in range(start, min(start + step, len(slots))):
            candidates = np.maximum(dp[-1][:-1] + score_row(row), dp[-1][1:])
            dp.append(
                np.concatenate([first_row[:1], np.maximum.accumulate(candidates)])
            )
        return dp

    score_row = _build_pair_scorer(slots, shapes)
    step = math.isqrt(len(slots))
    checkpoints = {}
    last_row = np.zeros(len(shapes) + 1, np.int32)
    for start in range(0, len(slots), step):
        checkpoints[start], last_row = last_row, compute_rows(start, last_row)[-1]

    pairs, column = {}, len(shapes)
    for start, first_row in reversed(checkpoints.items()):
        dp = compute_rows(start, first_row)
        row = len(dp) - 1
        while row and column:
            if dp[row][column] == dp[row - 1][column]:
                row -= 1
            elif dp[row][column] == dp[row][column - 1]:
                column -= 1
            else:
                row, column = row - 1, column - 1
                pairs[column] = start + row
    return int(last_row[-1]), pairs


def _build_pair_scorer(
    slots: Sequence[Slot], shapes: Sequence[Shape]
) -> Callable[[int], np.ndarray]:
    """Return a function that scores the slot at a given index against all shapes.

    Siblings share a *signature* if they differ only in their own label and in descendant labels
    absent from the other side. Each pair of signatures only needs to be matched once.
    """

    def collect_labels(nodes) -> set[str]:
        children = [child for node in nodes for child in node.children]
        return (
            {child.label for child in children} | collect_labels(children)
            if children
            else set()
        )

    def get_signature(node, side: str, label: str = "") -> Shape:
        children = (
            get_signature(
                child, side, f"={child.label}" if child.label in shared_labels else side
            )
            for child in node.children
        )
        return Shape(node.tag, label, tuple(children))

    shared_labels = collect_labels(slots) & collect_labels(shapes)
    signatures = {}
    names = {}
    signature_ids = np.array(
        [
            signatures.setdefault(get_signature(shape, "new"), len(signatures))
            for shape in shapes
        ]
    )
    name_ids = np.array([names.setdefault(shape[:2], len(names)) for shape in shapes])

    @lru_cache(maxsize=256)
    def score_signature(signature: Shape) -> np.ndarray:
        return np.array(
            [match_trees(signature, other)[0] for other in signatures], np.int32
        )

    def score_row(row: int) -> np.ndarray:
        slot = slots[row]
        scores = np.maximum(score_signature(get_signature(slot, "old")) - 2, 0)[
            signature_ids
        ]
        scores[name_ids == names.get((slot.tag, slot.label), -1)] += 2
        return scores

    return score_row


class Template:
    """The union of the page trees aligned so far."""

    def __init__(self):
        self.root = Slot("body", "")
        self._placements: dict[Shape, tuple] = {}

    def align(self, page: Page) -> dict[Element, Slot]:
        """Map each element to a slot, adding slots as needed. Alignments are cached by shape."""
        shapes, child_indices = compute_shapes(page)
        shape = shapes[page.elements[0]]
        if shape not in self._placements:
            self._placements[shape] = self.place(shape)
        return spread(page, child_indices, self._placements[shape])

    def place(self, shape: Shape) -> tuple[Slot, list]:
        """Align a new shape and return its *placement*, a (slot, child placements) tuple."""
        return self._merge(self.root, shape)

    def _merge(self, slot: Slot, shape: Shape) -> tuple[Slot, list]:
        matched = {i: slot.children[j] for i, j in match_trees(slot, shape)[1].items()}
        placements, position = [], 0
        for index, child in enumerate(shape.children):
            if index in matched:
                position = slot.children.index(matched[index], position)
            else:
                slot.children.insert(position, Slot(child.tag, child.label))
            placements.append(self._merge(slot.children[position], child))
            position += 1
        return slot, placements


def compute_shapes(page: Page) -> tuple[dict[Element, Shape], dict[Element, int]]:
    """Return each element's shape and its child index within its parent's shape."""
    shapes, child_indices = {}, {}
    for element in reversed(page.elements):
        distinct, counts = {}, {}
        for child in element.children:
            shape = shapes[child]
            if _is_anonymous(child):
                counts[shape] = min(counts.get(shape, 0) + 1, DISTINCT_NAMELESS)
            child_indices[child] = distinct.setdefault(
                (shape, counts.get(shape)), len(distinct)
            )
        shapes[element] = Shape(
            element.tag, element.label, tuple(shape for shape, _ in distinct)
        )
    return shapes, child_indices


def spread(page: Page, child_indices: dict[Element, int], placement: tuple) -> dict:
    """Map each element to its value in the placement tree for the page's shape."""
    placements = {page.elements[0]: placement}
    for element in page.elements[1:]:
        placements[element] = placements[element.parent][1][child_indices[element]]
    return {element: value for element, (value, _) in placements.items()}


def _ancestors(elements) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _find_lead_paragraphs(blocks: list[Block]) -> list[Element]:
    """Return the elements containing the first prose after each headline."""
    prose = [
        b.element
        for b in blocks
        if b.element.tag == "h1" or 2 * b.link_chars < len(b.text)
    ]
    return [element for previous, element in pairwise(prose) if previous.tag == "h1"]


class Layout:
    """An aligned page, excluding elements whose markup identifies them as boilerplate."""

    def __init__(self, page: Page, slots: dict[Element, Slot]):
        headline_ancestors, main_ancestors = (
            _ancestors(element for element in page.elements if element.tag == tag)
            for tag in ("h1", "main")
        )
        # A form, or an element with a class such as "has-sidebar", may wrap the whole article.
        wrappers = main_ancestors | (
            headline_ancestors & _ancestors(_find_lead_paragraphs(page.blocks))
        )

        root = page.elements[0]
        paragraphs = _find_paragraph_divs(page)
        self._slots = slots
        self.holders = {root: root}
        self._declared = {root: None}
        for element in page.elements[1:]:
            if element.parent not in self.holders or element.tag in BOILERPLATE_TAGS:
                continue
            is_boilerplate = element.tag == "form" or element.names & BOILERPLATE_WORDS
            if is_boilerplate and element not in wrappers:
                continue
            content_root = self._declared[element.parent]
            if element.tag == "header" or "header" in element.names:
                if not (content_root and element in headline_ancestors):
                    continue
            self._declared[element] = (
                element if element.tag in ("article", "main") else content_root
            )
            is_container = element.tag in CONTAINER_TAGS and element not in paragraphs
            self.holders[element] = (
                element if is_container else self.holders[element.parent]
            )
        self.blocks = [block for block in page.blocks if block.element in self.holders]
        self._under_headline = {
            self.holders[element] for element in _find_lead_paragraphs(self.blocks)
        }

    def key(self, block: Block) -> tuple[Slot, str]:
        return self._slots[block.element], block.text

    def size(self) -> int:
        return sum(len(block.text) for block in self.blocks)

    def add_to_slots(self, recurring: set[tuple[Slot, str]], weight: int) -> None:
        for element in self.holders:
            self._slots[element].occurrences += weight
        for element, text, link_chars in self.blocks:
            slot = self._slots[element]
            is_recurring = (slot, text) in recurring
            slot.blocks += weight
            slot.chars += weight * len(text)
            slot.link_chars += weight * link_chars
            slot.recurring_blocks += weight * is_recurring
            slot.recurring_chars += weight * is_recurring * len(text)
            prose_score = (len(text) - link_chars) * (
                RECURRING_WEIGHT if is_recurring else 1
            )
            self._slots[self.holders[element]].held_prose += weight * prose_score

    def article(self, constant: set[tuple[Slot, str]]) -> list[Block]:
        best = max(self.holders, key=self._promise)
        if self._declared[best] and self._declared[best].tag == "article":
            best = self._declared[best]
        region = self._region(best)
        slots = {self._slots[element] for element in region}
        recurring_chars = sum(slot.recurring_chars for slot in slots)
        are_near_duplicates = recurring_chars > VERSIONS_SHARE * sum(
            slot.chars for slot in slots
        )

        def is_content(block: Block) -> bool:
            slot = self._slots[block.element]
            is_menu = slot.link_chars > MENU_LINK_SHARE * slot.chars
            is_template = self.key(block) in constant and not are_near_duplicates
            if block.element.tag == "h1":
                return block.element in region or not is_template
            return not (is_menu or is_template)

        return self._from_headline(
            list(filter(is_content, self.blocks)), region, best.parent
        )

    def _region(self, best: Element) -> set[Element]:
        """Return `best`, its repeats and their descendants, excluding lists of records."""
        region, slots = set(), self._slots
        for element in self.holders:
            if element.parent in region:
                in_region = not slots[element].is_record_in(slots[element.parent])
            elif element.parent is best.parent and not _is_anonymous(best):
                in_region = (element.tag, element.label) == (best.tag, best.label)
            else:
                in_region = slots[element] is slots[best]
            if in_region:
                region.add(element)
        return region

    def _promise(self, element: Element) -> float:
        slot = self._slots[element]
        weight = DECLARED_WEIGHT if self._declared[element] else 1
        weight *= HEADLINE_WEIGHT if element in self._under_headline else 1
        return weight * slot.held_prose / max(slot.occurrences, 1)

    def _from_headline(
        self, blocks: list[Block], region: set[Element], parent: Element | None
    ) -> list[Block]:
        """Return the region's blocks plus the adjacent headline, lead and subheadings."""
        region_indices = [
            i for i, block in enumerate(blocks) if block.element in region
        ]
        if not region_indices:
            return []
        h1_indices = [
            i for i in range(region_indices[0] + 1) if blocks[i].element.tag == "h1"
        ]
        start = h1_indices[-1] if h1_indices else region_indices[0]
        adjacent_containers = {
            self.holders.get(parent),
            self.holders[blocks[start].element],
        }
        return [
            block
            for block in blocks[start : region_indices[-1] + 1]
            if block.element in region
            or self.holders[block.element] in adjacent_containers
        ]


def _is_anonymous(element: Element) -> bool:
    """Return whether the element is an unlabeled <div> or <td>, identifiable only by position."""
    return element.tag in ("div", "td") and not element.label


def _find_paragraph_divs(page: Page) -> set[Element]:
    """Return <div> elements used as paragraphs: text-only siblings that share a label."""
    leaves = [
        element
        for element in page.elements
        if element.tag == "div" and not element.children
    ]
    sibling_counts = Counter((leaf.parent, leaf.label) for leaf in leaves)
    return {leaf for leaf in leaves if sibling_counts[leaf.parent, leaf.label] > 1}
