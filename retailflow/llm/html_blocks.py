"""Parse an HTML page, even a malformed one, into a flat list of visible text blocks."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

from retailflow.llm.html_hints import Region, RegionTree

BLOCKS_SCHEMA = (
    "array<struct<text: string, words: int, link_density: double, tag: string, placement: int, "
    "doubt: int, doubted_words: int>>"
)
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
PROSE_TAGS = ("p", "blockquote", "pre")

# HTML tags grouped by how they render. Unlisted tags are inline, like unknown tags in browsers.
_BLOCK_TAGS = frozenset(
    "address article aside body caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form head header hgroup hr html legend li main menu nav ol search section "
    "summary table tbody td tfoot th thead tr ul".split()
).union(HEADING_TAGS, PROSE_TAGS)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
# Elements that are implicitly closed by a sibling's start tag.
_AUTO_CLOSING_TAGS = frozenset("a dd dt li td th tr".split())
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def text_blocks(html: str) -> list[tuple]:
    """Return the non-empty text blocks in document order, as tuples matching `BLOCKS_SCHEMA`."""
    parser = _BlockParser()
    # Browsers treat a marked section as a comment; Python's parser raises on unknown ones.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()
    hints = parser.regions.hints()
    return [(*block, *hints[region]) for *block, region in parser.blocks]


class _Element(NamedTuple):
    tag: str
    region: Region
    block_tag: str = "body"
    in_link: bool = False
    unread: bool = False

    def parts_blocks(self) -> bool:
        return self.tag == self.block_tag and not self.unread


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple] = []
        self.regions = RegionTree()
        self._open = [_Element("", self.regions.page)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._holders: list[Region] = []
        self._linked_characters = 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        if (
            tag in _BLOCK_TAGS
            and self._open[-1].block_tag == "p"
            and not self._open[-1].unread
        ):
            self.handle_endtag("p")
        if tag in _AUTO_CLOSING_TAGS and self._open[-1].tag == tag:
            self.handle_endtag(tag)
        element = self._child(self._open[-1], tag, dict(attrs))
        if element.parts_blocks():
            self.end_block()
        if tag not in _VOID_TAGS:
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        remaining_open = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining_open, 0):
            if self._open[-1].parts_blocks():
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def handle_data(self, data):
        element = self._open[-1]
        if not element.unread:
            self._parts.append(data)
            if not data.isspace():
                self._holders.append(element.region)
            if element.in_link:
                self._linked_characters += sum(map(len, data.split()))

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            tag = self._open[-1].block_tag
            link_density = self._linked_characters / (len(text) - len(words) + 1)
            region = self.regions.take(
                self._holders, text, tag, len(words) * (1 - link_density)
            )
            self.blocks.append((text, len(words), link_density, tag, region))
        self._parts, self._holders, self._linked_characters = [], [], 0

    def _child(self, parent: _Element, tag: str, attributes: dict) -> _Element:
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        # Within prose or a heading, a class only styles a few words and does not define a region.
        is_inline_text = (
            tag not in _BLOCK_TAGS and parent.block_tag in PROSE_TAGS + HEADING_TAGS
        )
        # Treat a custom element between blocks as block-level.
        is_block = tag in _BLOCK_TAGS or (
            "-" in tag and not is_inline_text and not self._holders
        )
        return _Element(
            tag,
            (
                parent.region
                if is_inline_text
                else self.regions.open(parent.region, tag, attributes)
            ),
            tag if is_block else parent.block_tag,
            parent.in_link or (tag == "a" and "href" in attributes),
            parent.unread or tag in _SKIPPED_TAGS or bool(hidden),
        )
