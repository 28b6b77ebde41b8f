"""Derive block features from page markup. These are inputs to the decision tree, not hard rules.

Markup is unreliable: a wrapper may be named after the sidebar next to the text, and a teaser may
also be tagged as an article. The primary region is therefore selected by weighted word count, and
boilerplate roles on that region and its ancestors are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

# Region roles, ordered from comment thread to article. FURNITURE is boilerplate; ANCHOR is a weaker
# boilerplate signal, such as a match on the id alone, which is often just a link target.
THREAD, FURNITURE, ANCHOR, UNMARKED, CONTENT, ARTICLE = range(-3, 3)

# Tags, ARIA roles and class/id tokens, grouped by the type of content they usually indicate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies "
    "copyright disclaimer discussion foot footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_COMMENT_SECTION_NAMES = frozenset("comment comments replies reply".split())
_CONTENT_NAMES = frozenset("article articlebody content entry main post story".split())
# Modifier classes such as `has-sidebar` or `tag-cookies` do not describe the element's own role.
_MODIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Comment section headings in English, German, French and Spanish.
_COMMENT_HEADING_PATTERN = re.compile(
    r"(\d+ |readers?'? |leave a )?(?:comments?|reply|replies|responses?|kommentare?|commentaires?"
    r"|comentarios?)( \(\d+\))?:?",
    re.IGNORECASE,
)

# Word count weights used to select the primary region.
_ROLE_WEIGHTS = {
    THREAD: 0.05,
    FURNITURE: 0.25,
    ANCHOR: 0.5,
    UNMARKED: 1,
    CONTENT: 2,
    ARTICLE: 2.5,
}
_HEADLINE_WEIGHT = 8
_MIN_PROSE_WORDS = 25


@dataclass(eq=False, slots=True)
class Region:
    """An element with a role (`claim`) and counts of the blocks and non-link words directly in it."""

    claim: int
    parent: Region | None
    depth: int = 0
    blocks: int = 0
    words: float = 0.0
    has_headline: bool = False
    # Child region opened by a comment section heading. It receives this region's remaining content.
    rest: Region | None = None


class RegionTree:
    """The regions of one page, stored with parents before their children."""

    def __init__(self):
        self.page = Region(UNMARKED, None)
        self._all, self._longest = [self.page], 0.0

    def open(self, parent: Region, tag: str, attributes: dict) -> Region:
        """Return a new region if the element has a role, otherwise its parent's region."""
        role = _infer_role(tag, attributes)
        return parent if role == UNMARKED else self._add(role, parent.rest or parent)

    def take(
        self, text_regions: Sequence[Region], text: str, tag: str, word_count: float
    ) -> Region:
        """Assign a block to the outermost of the regions containing its text, and return it."""
        outermost = min(text_regions, key=lambda region: region.depth)
        may_start_thread = (
            word_count and self._longest >= _MIN_PROSE_WORDS and not outermost.rest
        )
        if may_start_thread and (
            heading_match := _COMMENT_HEADING_PATTERN.fullmatch(text)
        ):
            outermost.rest = self._add(
                THREAD if any(heading_match.groups()) else ANCHOR, outermost
            )
        region, self._longest = outermost.rest or outermost, max(
            self._longest, word_count
        )
        region.blocks += 1
        region.words += word_count
        region.has_headline |= tag == "h1"
        return region

    def hints(self) -> dict[Region, tuple[int, int, int]]:
        """Compute the `placement`, `doubt` and `doubted_words` features for each region.

        `placement` is 1 inside the main content and -1 outside it, or 0 if neither the primary
        region nor an ancestor is marked as content. `doubt` is a boilerplate score from 0 to 3,
        set by the strongest boilerplate role of the region or its ancestors. `doubted_words` is the
        region's word count if that score is nonzero, otherwise 0.
        """
        for region in reversed(self._all[1:]):
            region.parent.has_headline |= region.has_headline
        primary_path = [self._lead()]
        while primary_path[-1].parent:
            primary_path.append(primary_path[-1].parent)
        content_regions = (region for region in primary_path if region.claim > UNMARKED)
        main_region = max(
            content_regions,
            key=lambda region: (region.has_headline, region.claim),
            default=None,
        )

        hints = {None: (-1 if main_region else 0, 0)}
        off_path_regions = set(self._all) - set(primary_path)
        for region in self._all:
            placement, penalty = hints[region.parent][:2]
            penalty = max(penalty, -region.claim) if region in off_path_regions else 0
            hints[region] = (
                1 if region is main_region else placement,
                penalty,
                penalty and round(region.words),
            )
        return hints

    def _lead(self) -> Region:
        path_weights, scores = {None: 1.0}, {}
        for region in self._all:
            weight = _ROLE_WEIGHTS[region.claim] * (
                _HEADLINE_WEIGHT if region.has_headline else 1
            )
            has_text = region.blocks > 1 and region.words >= _MIN_PROSE_WORDS
            if region.claim >= UNMARKED or has_text:
                scores[region] = path_weights[region.parent] * weight * region.words
            path_weights[region] = path_weights[region.parent] * (
                1 if region.has_headline else min(weight, 1)
            )
        return max(scores, key=scores.get)

    def _add(self, role: int, parent: Region) -> Region:
        self._all.append(Region(role, parent, parent.depth + 1))
        return self._all[-1]


def _infer_role(tag: str, attributes: dict) -> int:
    aria_role = attributes.get("role")
    if tag in ("article", "main") or aria_role in ("article", "main"):
        return ARTICLE if "article" in (tag, aria_role) else CONTENT
    if tag in _BOILERPLATE_TAGS or aria_role in _BOILERPLATE_ROLES:
        return FURNITURE
    if not attributes or tag in ("html", "body"):
        return UNMARKED
    classes = _tokenize_attributes(attributes, "class", "itemprop")
    ids = _tokenize_attributes(attributes, "id")
    role_matches = (
        (THREAD, (classes | ids) & _COMMENT_SECTION_NAMES),
        (FURNITURE, classes & _BOILERPLATE_NAMES),
        (ANCHOR, ids & _BOILERPLATE_NAMES),
        (CONTENT, (classes | ids) & _CONTENT_NAMES),
    )
    return next((role for role, matches in role_matches if matches), UNMARKED)


def _tokenize_attributes(attributes: dict, *keys: str) -> set[str]:
    values = " ".join(attributes.get(key) or "" for key in keys)
    return {
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(_MODIFIER_PATTERN.sub("", values))
    }
