"""A lenient HTML parser that extracts block elements and their text."""

import re
import string
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements nested beyond this depth become siblings, as in browsers. No text is lost.
MAX_DEPTH = 100

# HTML tags grouped by role. Unlisted tags are treated as inline.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section "
    "td".split()
)
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p "
    "pre summary table th tr ul".split()
)
BREAK_TAGS = frozenset({"br", "hr"})
IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noscript script style template textarea title".split()
)
WIDGET_TAGS = frozenset("audio button canvas label object select svg video".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Tokens in a class, id or role attribute that commonly indicate non-article content.
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies dialog foot footer masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup related replies reply share sharing side sidebar signup social "
    "subscribe widget".split()
)
# Maps a start tag to the elements it implicitly closes, in addition to any open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_]\d{3,}|\d{5,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")
_RAW_TEXT_TAG_PATTERNS = {
    tag: re.compile(rf"<(?:{tag}\b|(/){tag}\b[^>]*+>?)", re.I) for tag in RAW_TEXT_TAGS
}


@dataclass(eq=False, slots=True)
class Element:
    """A block element, with its `label` (class or id) and `names` (class, id and role tokens)."""

    tag: str
    label: str = ""
    names: frozenset[str] = frozenset()
    parent: "Element | None" = None
    depth: int = 0
    children: list["Element"] = field(default_factory=list)


class Block(NamedTuple):
    """The text between two block boundaries, with the number of characters inside links."""

    element: Element
    text: str
    link_chars: int


class Page(NamedTuple):
    """A parsed page: all elements (root first) and non-blank blocks, both in document order."""

    elements: list[Element]
    blocks: list[Block]


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    muted: bool
    linked: bool


def parse_page(html: str) -> Page:
    """Parse any string as HTML, skipping text in scripts, styles, widgets and hidden elements."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        builder.text(html[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups()
        tag = tag and tag.lower()
        if not tag or tag in IGNORED_TAGS:
            continue
        if tag in BREAK_TAGS:
            builder.end_block()
        elif closing_slash:
            builder.close(tag)
        elif tag in RAW_TEXT_TAGS:
            position = _find_raw_text_end(html, position, tag, attributes.endswith("/"))
        elif attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a":
            continue
        else:
            builder.open(tag, *_parse_attributes(attributes, tag in CONTAINER_TAGS))
    builder.text(html[position:])
    builder.end_block()
    return builder.page


def _find_raw_text_end(html: str, start: int, tag: str, is_self_closing: bool) -> int:
    """Find the end of a raw text element. Only templates nest, and an end tag overrides "/>"."""
    depth = 1
    for match in _RAW_TEXT_TAG_PATTERNS[tag].finditer(html, start):
        if match[1]:
            depth -= 1
            if not depth:
                return match.end()
        elif is_self_closing:
            break
        elif tag == "template":
            depth += 1
    return start if is_self_closing else len(html)


def _decode_char_refs(raw: str) -> str:
    """Decode character references, even those with more digits than `int` accepts.

    Eight significant digits already exceed the Unicode range, so the rest can be safely truncated.
    """
    if "&" not in raw:
        return raw
    return unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], raw)
    )


@lru_cache(maxsize=256)
def _parse_attributes(
    attributes: str, is_container: bool
) -> tuple[str, frozenset[str], bool]:
    """Return an element's label, its class, id and role tokens, and whether it is hidden."""
    values = defaultdict(str)
    values.update(
        (name.lower(), "".join(value))
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    )
    label = _SERIAL_NUMBER_PATTERN.sub(
        "", values["class"] or (values["id"] if is_container else "")
    )
    tokens = re.findall(
        "[A-Z]?[a-z0-9]+|[A-Z]+", "{class} {id} {role}".format_map(values)
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values["style"])
    )
    return (
        label,
        frozenset(token.lower().rstrip(string.digits) for token in tokens),
        is_hidden,
    )


class _TreeBuilder:
    def __init__(self):
        self.page = Page([Element("body")], [])
        self._stack = [_OpenElement("body", self.page.elements[0], False, False)]
        self._places = defaultdict(list)
        self._pieces, self._link_chars = [], 0

    def text(self, raw: str) -> None:
        if raw and not self._stack[-1].muted:
            self._pieces.append(_decode_char_refs(raw))
            if self._stack[-1].linked:
                self._link_chars += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if self._pieces and not self._stack[-1].muted:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._link_chars, len(text))
                self.page.blocks.append(
                    Block(self._stack[-1].element, text, link_chars)
                )
            self._pieces, self._link_chars = [], 0

    def open(
        self, tag: str, label: str, tokens: frozenset[str], is_hidden: bool
    ) -> None:
        if tag in BLOCK_TAGS:
            tags_to_close = IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self._stack[-1].element.tag
            ) == "p" or open_tag in tags_to_close:
                self.close(open_tag)
            self.end_block()
        _, element, skip_text, in_link = self._stack[-1]
        if tag in BLOCK_TAGS:
            parent = element if element.depth < MAX_DEPTH else element.parent
            element = Element(tag, label, tokens, parent, parent.depth + 1)
            parent.children.append(element)
            self.page.elements.append(element)
        elif tag in WIDGET_TAGS or tokens & ADVERT_WORDS:
            skip_text = True
        self._places[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(tag, element, skip_text or is_hidden, in_link or tag == "a")
        )

    def close(self, tag: str) -> None:
        """Close the innermost `tag`. Ignore unmatched tags and inline tags that cross blocks."""
        if not self._places[tag]:
            return
        index = self._places[tag][-1]
        if (
            tag in BLOCK_TAGS
            or tag in WIDGET_TAGS
            or self._stack[index].element is self._stack[-1].element
        ):
            while len(self._stack) > index:
                if self._stack[-1].tag in BLOCK_TAGS:
                    self.end_block()
                self._places[self._stack.pop().tag].pop()
