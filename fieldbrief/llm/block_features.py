"""Extract features for each block of a page. None is a hard rule; their weights are learned."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate, groupby
from typing import NamedTuple

from fieldbrief.llm.markup import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Block,
    Element,
    ParsedPage,
)

_WRAPPER_TAGS = frozenset("article main section header form".split())
_LANDMARK_TAGS = _WRAPPER_TAGS | frozenset("nav aside footer menu dialog".split())
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CAPTION_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_MIN_UNPUNCTUATED_WORDS = 8
_MAX_NAMES = 12
_MAX_CAPTION_WORDS = 4
_SENTENCE_TERMINATORS = tuple(".!?。！？")


class _ElementContext(NamedTuple):
    """An element's context in the DOM tree.

    ``branch`` is its outermost ancestor that does not contain the headline. ``marks`` are its
    enclosing landmarks. ``names`` and ``depth`` are its class name tokens and container nesting
    depth within the branch.
    """

    branch: Element | None = None
    marks: frozenset[str] = frozenset()
    names: tuple[str, ...] = ()
    depth: int = 0


def extract_block_features(page: ParsedPage) -> list[list[str]]:
    """Return features for each block's structure, context and position relative to the headline."""
    layout, headings, features, previous = _PageLayout(page), [], [], None
    for block in page.blocks:
        tag = block.holder.block.name
        if tag in HEADING_TAGS and block is not layout.headline:
            headings = [*(h for h in headings if h.holder.block.name < tag), block]
        headings = [h for h in headings if h.holder.container.holds(block.place)]
        captions = " ".join(h.text for h in headings if h.words <= _MAX_CAPTION_WORDS)
        heading_features = dict.fromkeys(
            f"under:{word}" for word in _CAPTION_WORD_PATTERN.findall(captions.lower())
        )
        continuation = (
            "first"
            if not previous
            else _get_sibling_key(previous) == _get_sibling_key(block)
        )
        features.append(
            [*layout.describe(block), f"continues:{continuation}", *heading_features]
        )
        previous = block
    return features


def _is_prose(block: Block) -> bool:
    tag = block.holder.block.name
    is_body_text = tag == "p" or (
        block.words >= _MIN_UNPUNCTUATED_WORDS and tag not in HEADING_TAGS
    )
    return is_body_text and 2 * block.linked < block.words


def _get_sibling_key(block: Block) -> tuple:
    element = block.holder.block
    return element.parent, element.name, element.naming


def _get_element_signature(element: Element) -> tuple:
    """Return a key shared by sibling sections, or by siblings with the same tag and class."""
    class_key = "" if element.name == "section" else element.naming or element.first
    return element.parent, element.name, class_key


class _PageLayout:
    """A page's headline, the context of each element, and cumulative prose word counts."""

    def __init__(self, page: ParsedPage):
        self._prose = [block for block in page.blocks if _is_prose(block)]
        self._places = [block.place for block in self._prose]
        self._words = list(
            accumulate((block.words for block in self._prose), initial=0)
        )
        self._own_words = Counter()
        self._paragraphs = Counter()
        self._last_own = {}
        for block in self._prose:
            self._own_words[
                _get_element_signature(block.holder.container)
            ] += block.words
            self._paragraphs[block.holder.container] += 1
            self._last_own[block.holder.container] = block.place

        self._run_lengths = {}
        for _, run in groupby(page.blocks, _get_sibling_key):
            positions = [block.place for block in run]
            self._run_lengths |= dict.fromkeys(positions, len(positions))
        self._last = page.blocks[-1] if page.blocks else None
        self._is_bare = len({block.holder.container for block in page.blocks}) == 1
        self.headline = self._headline_of(page)
        self._anchor = self.headline.place if self.headline else None
        following_prose = self._prose[bisect_left(self._places, self._anchor or 0) :]
        lead_candidates = (
            b
            for b in following_prose[:2]
            if b.holder.block.parent is b.holder.container
        )
        paragraphs = (
            block for block in lead_candidates if block.holder.block.name == "p"
        )
        self._lead = next(paragraphs, following_prose[0] if following_prose else None)
        if self._anchor is None:
            self._anchor = next((b.place for b in [self._lead, *page.blocks] if b), 0)
        self._settings = {page.elements[0]: _ElementContext()}
        self._towards_anchor = {}
        for element in page.elements[1:]:
            self._settings[element] = self._setting_of(element)

    def describe(self, block: Block) -> list[str]:
        """Return a block's features, including feature crosses."""
        context = self._settings[block.holder]
        container = block.holder.container
        kind = self._kind(block)
        size = f"size:{bisect_right([3, 8, 20, 45], block.words)}"
        link_density = (
            f"links:{bisect_right([0.01, 0.5, 0.8], block.linked / block.words)}"
        )
        prose_fraction = self._own_words[_get_element_signature(container)] / (
            self._words[-1] or 1
        )
        prose_bucket = f"mass:{bisect_right([0.01, 0.15, 0.4, 0.7], prose_fraction)}"
        side = self._side(block, context)
        is_last = f"last:{block is self._last}"
        location = f"{side} depth:{min(context.depth, 3)}"
        lead_relation = self._company(container)
        parent = context.branch.parent.container if context.branch else container
        prose_follows = f"goes-on:{self._last_own.get(parent, -1) > block.place}"
        return [
            "any",
            *(
                kind,
                size,
                link_density,
                prose_bucket,
                side,
                location,
                lead_relation,
                prose_follows,
            ),
            f"{kind} {size} {block.text.endswith(_SENTENCE_TERMINATORS)}",
            *(
                f"{kind} {other}"
                for other in (link_density, prose_bucket, location, lead_relation)
            ),
            *(
                f"{location} {other}"
                for other in (lead_relation, prose_follows, prose_bucket)
            ),
            f"{lead_relation} {prose_bucket}",
            f"{kind} {side} {is_last}",
            f"{kind} {lead_relation} {self._lead and self._lead.holder.block.name == 'p'}",
            f"{kind} {lead_relation} {prose_follows} {min(self._paragraphs[parent], 2)}",
            f"{kind} bare:{self._is_bare and not self.headline}",
            *sorted(context.marks),
            *dict.fromkeys(context.names),
        ]

    def _kind(self, block: Block) -> str:
        """Classify a block by tag. Text directly in a container is bucketed by its run length."""
        element = block.holder.block
        if element.name in HEADING_TAGS:
            return "headline" if block is self.headline else "heading"
        if element.name in CONTAINER_TAGS and element.name != "td":
            return f"loose:{bisect_right([2, 4], self._run_lengths[block.place])}"
        return element.name

    def _side(self, block: Block, context: _ElementContext) -> str:
        """Label a block as before or after the headline; if after, add the headline branch's prose count."""
        if block.place < self._anchor:
            return "before" if self.headline else "before-untitled"
        anchor_branch = context.branch and self._towards_anchor.get(
            context.branch.parent
        )
        return f"after:{min(len(self._prose_in(anchor_branch)), 2) if anchor_branch else 0}"

    def _company(self, container: Element) -> str:
        """Classify a container relative to that of the lead (first paragraph after the headline)."""
        if self._lead is None:
            return "no-lead"
        lead_container = self._lead.holder.container
        if container is lead_container:
            return "with-lead"
        if _get_element_signature(container) == _get_element_signature(lead_container):
            return "like-lead"
        if container.parent is lead_container.parent:
            return f"beside-lead:{lead_container.holds(self._anchor)}"
        if container.holds(lead_container.first):
            return "around-lead"
        return "within-lead" if lead_container.holds(container.first) else "off-lead"

    def _setting_of(self, element: Element) -> _ElementContext:
        parent_context = self._settings[element.parent]
        is_landmark = element.name in _LANDMARK_TAGS
        if element.holds(self._anchor):
            self._towards_anchor[element.parent] = element
            landmark = (
                f"{'around' if element.name in _WRAPPER_TAGS else 'in'}:{element.name}"
            )
            return (
                _ElementContext(marks=parent_context.marks | {landmark})
                if is_landmark
                else parent_context
            )
        if parent_context.branch and not (
            element.naming or is_landmark or element.name in CONTAINER_TAGS
        ):
            return parent_context
        names = ()
        if element.naming:
            is_major = 2 * self._words_in(element) > self._words_in(element.parent)
            role = "major" if is_major and len(self._prose_in(element)) > 1 else "minor"
            words = map(str.lower, _NAME_PART_PATTERN.findall(element.naming))
            names = tuple(f"{role}:{word}" for word in words)
        return _ElementContext(
            parent_context.branch or element,
            (
                parent_context.marks | {f"in:{element.name}"}
                if is_landmark
                else parent_context.marks
            ),
            (parent_context.names + names)[-_MAX_NAMES:],
            parent_context.depth + (element.name in CONTAINER_TAGS),
        )

    def _headline_of(self, page: ParsedPage) -> Block | None:
        """Return whichever of the first two ``h1``s prose follows most closely, else the first ``h2``."""

        def distance_to_prose(heading: Block) -> float:
            idx = bisect_left(self._places, heading.place)
            return (
                self._places[idx] - heading.place
                if idx < len(self._places)
                else float("inf")
            )

        for tag in ("h1", "h2"):
            if headings := [
                block for block in page.blocks if block.holder.block.name == tag
            ]:
                return (
                    min(headings[:2], key=distance_to_prose)
                    if tag == "h1"
                    else headings[0]
                )
        return None

    def _prose_in(self, element: Element) -> range:
        return range(
            *(bisect_left(self._places, pos) for pos in (element.first, element.last))
        )

    def _words_in(self, element: Element) -> int:
        prose_range = self._prose_in(element)
        return self._words[prose_range.stop] - self._words[prose_range.start]
