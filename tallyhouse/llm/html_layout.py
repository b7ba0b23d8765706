"""Select candidate article blocks using a page's structure.

Comments, notices and sidebars are also prose, so text features cannot distinguish them from the
article, but their position in the DOM can. Many sites mark such boilerplate by tag or class name.
Unmarked boilerplate is detected from structural patterns: a leading label, a button, a list of
links, or a sequence of entries with bylines.

Only an unambiguous signal removes a block. A signal that could also occur in article content marks
the block as *doubtful* and defers the decision to block classification.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

from tallyhouse.llm.html_blocks import (
    ARTICLE,
    DOUBTFUL,
    FURNITURE,
    HEADINGS,
    Block,
    Element,
    Page,
    with_ancestors,
)

SUSPECT = "suspect"
WRAPPER_TAGS = ("article", "div", "form", "main", "section")
# These tags structure body text, so their content is attributed to the enclosing element.
TEXT_STRUCTURE_TAGS = frozenset(
    "blockquote dl figure ol table tbody tfoot thead tr ul".split()
)

# Score multiplier applied for each signal that a text belongs to the article.
ARTICLE_SIGNAL_WEIGHT = 4
HEADLINE_SIGNALS = {"h1": 2, "h2": 1}
# Lengths in characters: minimum for a paragraph, maximum for a site tagline and for a lead.
PARAGRAPH, MOTTO, LEAD = 70, 140, 250
LINK_BOX_DENSITY = 0.25

# Comment section headings and advert labels, in the languages covered by the stop words.
COMMENTS_LABEL = re.compile(
    r"(\d+ |readers?'? |user |leave a )?(comments?|repl(y|ies)|kommentare?|commentaires?"
    r"|comentarios?)[ (:\d)]*"
    r"|(\d+|one) (comments?|repl(y|ies)|responses?|thoughts?)( (to|on) [\"“].*)?",
    re.IGNORECASE,
)
ADVERT_LABEL = re.compile(
    r"(ad|advert|advertisement|sponsored( content| links?)?|anzeige|werbung|publicité|publicidad)"
    r" ?(:|$)",
    re.IGNORECASE,
)
_NUMBERING = re.compile(r"([^\W\d]+ )?\d+s?([.:)]( .*)?)?")
_DATE_OR_COLON = re.compile(r"\d|:$")


class CandidateBlocks(NamedTuple):
    """The blocks to classify, and whether the page structure identifies them as the article.

    ``doubtful`` and ``suspect`` hold block indices within the page. Doubtful blocks should take
    their neighbours' label. Suspect blocks resemble trailing boilerplate and belong to the article
    only if it continues after them.
    """

    blocks: list[Block]
    in_article: bool
    doubtful: set[int]
    suspect: set[int]


class Layout:
    """Analyses a page's structure to locate the article and detect boilerplate."""

    def __init__(self, page: Page, max_link_density: float):
        self._tree = page
        self._page = page.blocks
        self._max_link_density = max_link_density
        self._container = _find_containers(page)
        self._blocks = _drop_marked_boilerplate(page)
        self._gap_ends = {
            a.at + 1: b.at for a, b in pairwise(self._blocks) if a.at + 1 < b.at
        }
        self._prose = [block for block in self._blocks if not self._is_links(block)]
        self._sizes: Counter[Element] = Counter()
        for block in self._prose:
            weight = ARTICLE_SIGNAL_WEIGHT if len(block.text) >= PARAGRAPH else 1
            self._sizes[self._container[block.element]] += weight * len(block.text)
        self._siblings = defaultdict(list)
        for container in self._sizes:
            self._siblings[container.parent].append(container)

        self._headlines = self._find_headlines()
        self._verdicts = dict(self._judged_by_shape())
        self._boxes = set(self._verdicts) - with_ancestors(self._headlines)

    def candidates(self) -> CandidateBlocks:
        if not self._prose:
            return CandidateBlocks([], False, set(), set())
        flagged = self._tree.within(self._boxes)
        body = max(
            self._sizes,
            key=lambda container: self._weight(container, container in flagged),
        )
        article = self._extent(body)
        headline = self._headlines.get(body)
        start, end = article.span() if article else (0, len(self._page))
        if headline and (not article or headline.at < start):
            start = headline.at

        def get_block_indices(label: str) -> set[int]:
            roots = (
                e
                for e in self._boxes - with_ancestors([body])
                if self._verdicts[e] == label
            )
            elements = self._tree.within(roots)
            return {block.at for block in self._blocks if block.element in elements}

        boilerplate = get_block_indices(FURNITURE)
        blocks = [
            b for b in self._blocks if start <= b.at < end and b.at not in boilerplate
        ]
        suspect = get_block_indices(SUSPECT) | _find_comment_blocks(blocks)
        return CandidateBlocks(
            blocks, bool(article), get_block_indices(DOUBTFUL), suspect
        )

    def _weight(self, container: Element, is_flagged: bool) -> float:
        headline = self._headlines.get(container)
        n_signals = HEADLINE_SIGNALS[headline.element.tag] if headline else 0
        n_signals += container.in_marked_article + container.in_article - is_flagged
        return self._sizes[container] * ARTICLE_SIGNAL_WEIGHT**n_signals

    def _extent(self, body: Element) -> Element | None:
        """Return the element enclosing the whole article, given the one with most of its text."""
        ancestors = [
            element for element in body.path() if element.n_blocks < len(self._page)
        ]
        self_contained = [
            element for element in ancestors if not self._is_continued(element)
        ]
        headline_ancestors = with_ancestors(
            headline.element for headline in self._headlines.values()
        )
        is_dominant = (
            body in self._headlines or self._sizes[body] > self._sizes.total() / 2
        )
        candidates = [
            *(element for element in body.path() if element.tag == "article"),
            *(element for element in self_contained if element in headline_ancestors),
            *(element for element in body.path() if element.role == ARTICLE),
            *(element for element in self_contained if is_dominant),
        ]
        return candidates[0] if candidates else None

    def _is_continued(self, element: Element) -> bool:
        """Return whether a sibling's role, tag or position shows it is part of the same text."""
        for sibling in self._siblings[element.parent]:
            if sibling is element or sibling in self._boxes:
                continue
            follows_lead = (
                element.n_chars <= LEAD < sibling.n_chars
                and (element.first, element.span()[1])
                == (element.parent.first, sibling.first)
                and element.n_blocks + sibling.n_blocks == element.parent.n_blocks
                and len(self._page[sibling.first].text) >= PARAGRAPH
            )
            if (
                follows_lead
                or sibling.role == ARTICLE
                or sibling.tag == element.tag == "section"
            ):
                return True
            if self._resumes(element, sibling) or self._resumes(sibling, element):
                return True
        return False

    def _resumes(self, earlier: Element, later: Element) -> bool:
        """Return whether ``later`` continues ``earlier`` with only boilerplate between them.

        Both must have the same tag and classes, and ``later`` must start with a paragraph.
        """
        first_block = self._page[later.first]
        return (
            (earlier.tag, earlier.classes) == (later.tag, later.classes)
            and self._gap_ends.get(earlier.span()[1]) == later.first
            and first_block.element.tag == "p"
            and len(first_block.text) >= PARAGRAPH
        )

    def _find_headlines(self) -> dict[Element, Block]:
        """Map each container to the headline that it contains or that its text directly follows.

        An ``h2`` counts only if it precedes every ``h1`` and has at least three words.
        """
        headlines: dict[Element, Block] = {}
        site_name_end = self._end_of_site_name()
        pending_headline = None
        seen_h1 = False
        for block in self._prose:
            tag = block.element.tag
            if block.at < site_name_end:
                continue
            is_first_phrase = (
                not (seen_h1 or pending_headline or headlines)
                and block.text.count(" ") > 1
            )
            if tag == "h1" or (tag == "h2" and is_first_phrase):
                pending_headline = block
                seen_h1 = seen_h1 or tag == "h1"
                headlines.setdefault(self._container[block.element], block)
            elif pending_headline and len(block.text) >= PARAGRAPH:
                headlines.setdefault(self._container[block.element], pending_headline)
                pending_headline = None
        return headlines

    def _end_of_site_name(self) -> int:
        """Return the first menu's index if it follows an ``h1`` and optional tagline, else 0."""
        pairs = pairwise(self._page)
        menu_start = next(
            (a.at for a, b in pairs if self._is_links(a) and self._is_links(b)), 0
        )
        for block in reversed(self._page[max(menu_start - 2, 0) : menu_start]):
            if block.element.tag == "h1":
                return menu_start
            if len(block.text) > MOTTO:
                break
        return 0

    def _judged_by_shape(self) -> Iterator[tuple[Element, str]]:
        """Yield possible boilerplate elements with labels. Stronger signals come last to override."""
        for element in self._tree.elements:
            if (
                element.tag in WRAPPER_TAGS
                and element.controls
                and not element.holds_code
            ):
                yield element, SUSPECT if element.controls == {"button"} else FURNITURE
            elif element.role == DOUBTFUL:
                is_section = (
                    element.tag == "section"
                    or self._page[element.first].element.tag in HEADINGS
                )
                yield element, DOUBTFUL if is_section else FURNITURE
        yield from self._entries()
        yield from (
            (element, FURNITURE)
            for element in (*self._labelled_boxes(), *self._link_boxes())
        )

    def _labelled_boxes(self) -> Iterator[Element]:
        """Yield wrappers that start with a comments or advert label, up to the label's container."""
        label_depths = {
            block.at: self._container[block.element].depth
            for block in self._blocks
            if ADVERT_LABEL.match(block.text) or COMMENTS_LABEL.fullmatch(block.text)
        }
        for element in self._tree.elements if label_depths else ():
            first_block = self._page[element.first]
            is_article_section = (
                element.in_article
                and element.tag == "section"
                and _is_comments_heading(first_block)
            )
            if (
                element.tag in WRAPPER_TAGS
                and element.depth >= label_depths.get(first_block.at, math.inf)
                and not is_article_section
            ):
                yield element

    def _link_boxes(self) -> Iterator[Element]:
        """Yield innermost wrappers where link blocks exceed ``LINK_BOX_DENSITY`` of the text."""
        link_chars: Counter[Element] = Counter()
        for block in filter(self._is_links, self._blocks):
            link_chars[self._container[block.element]] += len(block.text)
        ancestors = with_ancestors(container.parent for container in self._sizes)
        for element, n_link_chars in link_chars.items():
            if (
                element.tag in WRAPPER_TAGS
                and element not in ancestors
                and n_link_chars > LINK_BOX_DENSITY * element.n_chars
            ):
                yield element

    def _entries(self) -> list[tuple[Element, str]]:
        """Label repeated siblings that each start with a short line, as in a comment thread.

        A comment has an author link, a reply link, or at least a date. A bare number may instead
        be a step in a guide or a year in a timeline.
        """
        entries = []
        for entry in (container for container in self._sizes if container.n_blocks > 1):
            first_block = self._page[entry.first]
            last_block = self._page[entry.span()[1] - 1]
            if (
                len(first_block.text) >= PARAGRAPH
                or first_block.element.tag in HEADINGS
            ):
                continue
            has_reply_link = (
                self._is_links(last_block) and len(last_block.text) < PARAGRAPH
            )
            is_byline = first_block.text[-1] not in ".?!"
            if has_reply_link or (is_byline and first_block.link_density > 0):
                entries.append((entry, FURNITURE))
            elif is_byline and _DATE_OR_COLON.search(first_block.text):
                entries.append(
                    (
                        entry,
                        DOUBTFUL if _NUMBERING.fullmatch(first_block.text) else SUSPECT,
                    )
                )
        sibling_counts = Counter((entry.parent, entry.tag) for entry, _ in entries)
        return [
            (e, label) for e, label in entries if sibling_counts[e.parent, e.tag] > 1
        ]

    def _is_links(self, block: Block) -> bool:
        return block.link_density > self._max_link_density and not block.ends_sentence


def _drop_marked_boilerplate(page: Page) -> list[Block]:
    """Return the blocks that lie outside elements marked as boilerplate.

    Markers are ignored on page wrappers, which contain an ``h1`` or ``main`` and most of the text.
    If no article content remains, other wrappers around most of the text are also exempted,
    provided that they contain boilerplate of their own and their name is ambiguous.
    """
    half_page_chars = sum(len(block.text) for block in page.blocks) / 2
    marked = {element for element in page.elements if element.role == FURNITURE}
    large_wrappers = {
        e for e in marked if e.tag in WRAPPER_TAGS and e.n_chars > half_page_chars
    }

    def filter_blocks(exempt: set[Element]) -> list[Block]:
        boilerplate = page.within(marked - exempt)
        return [block for block in page.blocks if block.element not in boilerplate]

    page_wrappers = {e for e in large_wrappers if e.holds_article}
    ambiguous_wrappers = {
        e for e in large_wrappers if e.holds_furniture and not e.plainly_named
    }
    blocks = filter_blocks(page_wrappers)
    if ambiguous_wrappers and not any(map(_suggests_article, blocks)):
        fallback_blocks = filter_blocks(page_wrappers | ambiguous_wrappers)
        return (
            fallback_blocks if any(map(_suggests_article, fallback_blocks)) else blocks
        )
    return blocks


def _suggests_article(block: Block) -> bool:
    is_paragraph = len(block.text) * (1 - block.link_density) >= PARAGRAPH
    return is_paragraph or block.element.in_marked_article


def _is_comments_heading(block: Block) -> bool:
    return block.element.tag in HEADINGS and bool(COMMENTS_LABEL.fullmatch(block.text))


def _find_comment_blocks(blocks: list[Block]) -> set[int]:
    """Return block indices from a comments heading up to the next heading of equal or higher rank.

    The first two blocks are skipped because comments must follow some article text.
    """
    indices, heading_tag = set(), None
    for block in blocks[2:]:
        tag = block.element.tag
        if tag in HEADINGS and (heading_tag is None or tag <= heading_tag):
            heading_tag = tag if _is_comments_heading(block) else None
        if heading_tag:
            indices.add(block.at)
    return indices


def _find_containers(page: Page) -> dict[Element, Element]:
    """Map each element to its nearest ancestor-or-self that groups blocks or marks the article."""
    containers = {}
    for element in page.elements:
        groups_blocks = element.n_blocks > 1 and element.tag not in TEXT_STRUCTURE_TAGS
        is_container = (
            groups_blocks or element.tag in ("article", "main") or not element.parent
        )
        containers[element] = element if is_container else containers[element.parent]
    return containers
